"""Column functions: date conversion and calendar parts, value parsing, missing-value tests."""

from lakeport.functions.dates import (
    SAS_EPOCH, calendar_columns, date_range, from_epoch_days, parse_date, parse_text_date,
)
from lakeport.functions.values import (
    is_missing, parse_decimal, parse_point, split_at, strip_ws, whole_int, whole_long,
)

__all__ = [
    "SAS_EPOCH", "calendar_columns", "date_range", "from_epoch_days", "parse_date",
    "parse_text_date", "is_missing", "parse_decimal", "parse_point", "split_at", "strip_ws",
    "whole_int", "whole_long",
]
