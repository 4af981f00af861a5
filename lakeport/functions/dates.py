"""Date column functions: SAS day numbers, text dates, calendar parts."""

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeport.functions.values import _col

# Day numbers in the arrival files count days since this date.
SAS_EPOCH = "1960-01-01"


def from_epoch_days(c, epoch: str = SAS_EPOCH, missing=None) -> Column:
    """Days since ``epoch`` (a double) to a date; fractions round down.

    NULL or NaN gives ``missing`` (a date string) or NULL. NaN is tested
    before ``floor``, which would otherwise turn it into day 0.
    """
    c = _col(c)
    converted = F.date_add(F.lit(epoch).cast("date"), F.floor(c).try_cast("int"))
    gone = c.isNull() | F.isnan(c)
    fallback = F.lit(missing).cast("date") if missing is not None else F.lit(None).cast("date")
    return F.when(gone, fallback).otherwise(converted)


def parse_date(c, fmt: str = "yyyy-MM-dd") -> Column:
    """Text to date with a pattern; text that is not a real date gives NULL."""
    return F.try_to_date(_col(c), fmt)


def parse_text_date(c, fmt: str) -> Column:
    """Fixed-width numeric text dates (``yyyyMMdd``, ``MMddyyyy``) to dates.

    Only eight digits are accepted, and the result must round-trip to the same
    text, so ``00000000``, ``D/S`` or 13th months give NULL.
    """
    c = _col(c)
    d = F.try_to_date(c, fmt)
    return F.when(c.rlike(r"^[0-9]{8}$") & (F.date_format(d, fmt) == c), d)


def date_range(start, end, step_days: int = 1) -> Column:
    """Inclusive array of dates from start to end with a step in days."""
    return F.sequence(F.to_date(F.lit(start)) if isinstance(start, str) else start,
                      F.to_date(F.lit(end)) if isinstance(end, str) else end,
                      F.expr(f"INTERVAL {int(step_days)} DAY"))


def date_spine(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per day from start to end inclusive, in a column ``date``.

    Generated from ``spark.range`` so the rows are spread over partitions
    rather than exploded from one array in one task.
    """
    n = (_dt.date.fromisoformat(end) - _dt.date.fromisoformat(start)).days
    if n < 0:
        return spark.range(0).select(F.lit(None).cast("date").alias("date"))
    return spark.range(0, n + 1).select(
        F.date_add(F.lit(start).cast("date"), F.col("id").cast("int")).alias("date"))


def calendar_columns(c) -> dict:
    """Day of month, ISO week, month, calendar year and weekday (1 Sunday .. 7 Saturday)."""
    c = _col(c)
    return {
        "day": F.dayofmonth(c),
        "week": F.weekofyear(c),
        "month": F.month(c),
        "year": F.year(c),
        "weekday": F.dayofweek(c),
    }
