"""Value-level column functions. All are built-in Spark expressions, so they
stay inside whole-stage code generation and behave the same with ANSI mode on
or off (bad input gives NULL, never an exception)."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove white space (spaces, tabs, line breaks) at both ends."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def is_missing(c, dtype: T.DataType = T.DoubleType()) -> Column:
    """NULL, or NaN for floating-point columns; never true for empty text."""
    c = _col(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def whole_int(c) -> Column:
    """Double to int by its whole part (toward zero); NULL, NaN or out of range give NULL."""
    c = _col(c)
    return F.when(~F.isnan(c), c.try_cast(T.IntegerType()))


def whole_long(c) -> Column:
    """Double to bigint by its whole part; NULL, NaN or out of range give NULL."""
    c = _col(c)
    return F.when(~F.isnan(c), c.try_cast(T.LongType()))


def parse_decimal(c) -> Column:
    """Text holding a plain decimal number (outer white space allowed) to double, else NULL."""
    s = strip_ws(_col(c))
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast(T.DoubleType()))


def split_at(c, sep: str, i: int) -> Column:
    """The zero-based i-th part of text split at a literal separator; NULL if absent."""
    return F.get(F.split(_col(c), re.escape(sep)), F.lit(i))


def parse_point(c):
    """``"x, y"`` text to two doubles (x, y); a missing or non-numeric part gives NULL."""
    c = _col(c)
    return parse_decimal(split_at(c, ",", 0)), parse_decimal(split_at(c, ",", 1))
