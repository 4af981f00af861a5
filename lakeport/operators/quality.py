"""Profiling and data-quality checks.

Every check returns a small DataFrame ``(check_name, column_name, n_rows,
n_violations, passed)``; ``enforce`` raises when a row failed. Profiles stay
distributed: only per-column totals ever reach the driver.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeport.functions.values import is_missing
from lakeport.operators.transform import cluster

CHECK_COLUMNS = ["check_name", "column_name", "n_rows", "n_violations", "passed"]


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def count_by(df: DataFrame, *keys: str) -> DataFrame:
    """Rows per key; NULL is a group. Partial counts are combined map-side."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def _has_null(column: Column) -> Column:
    """1 if any row is NULL, else 0, also over no rows."""
    return F.coalesce(F.max(column.isNull().cast("bigint")), F.lit(0))


def distinct_count(df: DataFrame, column: str) -> DataFrame:
    """Exact distinct values of a column, NULL counting as one value."""
    c = F.col(column)
    return df.agg((F.count_distinct(c) + _has_null(c)).alias("n_distinct"))


def _unpivot(row_df: DataFrame, names: Sequence[str], value: str) -> DataFrame:
    """Turn a one-row frame with one column per name into (column_name, value) rows."""
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return row_df.selectExpr(f"stack({len(names)}, {pairs}) AS (column_name, {value})")


def missing_profile(df: DataFrame) -> DataFrame:
    """NULL-or-NaN count of every column in one pass; ``isnan`` only on floating columns."""
    aggs = [F.count_if(is_missing(f.name, f.dataType)).alias(f.name) for f in df.schema.fields]
    return _unpivot(df.agg(*aggs), df.columns, "n_missing")


def distinct_profile(df: DataFrame) -> DataFrame:
    """Exact distinct values of every column; NULL counts as one value, NaN is one
    value apart from NULL, text compares exactly.

    Each column is read and folded on its own, so no row is copied and a columnar
    source is read once in all."""
    counts = None
    for name in df.columns:
        values = df.groupBy(F.col(f"`{name}`").alias("value")).agg(F.count(F.lit(1)))
        count = values.agg(F.count(F.lit(1)).alias("n_distinct")).select(F.lit(name).alias("column_name"), "n_distinct")
        counts = count if counts is None else counts.union(count)
    return counts


def _row_digest(df: DataFrame) -> Column:
    """SHA-256 of the whole row, equal where all columns are (NULL equals NULL, NaN equals NaN)."""
    values = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = c + F.lit(0.0)  # -0.0 equals 0.0
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = c.cast("string")  # JSON would cut the microseconds
        values.append(c.alias(f.name))
    return F.unhex(F.sha2(F.to_json(F.struct(*values), {"ignoreNullFields": "false"}), 256))


def duplicate_count(df: DataFrame) -> DataFrame:
    """Rows, distinct rows and surplus copies (rows minus distinct rows).

    NULL equals NULL and NaN equals NaN. Rows are told apart by their SHA-256 digests,
    so wide rows are neither moved nor held. The partial aggregate folds copies before the
    shuffle."""
    groups = df.groupBy(_row_digest(df).alias("_row")).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
                      F.count(F.lit(1)).alias("n_distinct_rows")).withColumn(
        "n_duplicates", F.col("n_rows") - F.col("n_distinct_rows"))


def profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, missing values per column and surplus duplicate rows."""
    return missing_profile(df).crossJoin(duplicate_count(df)).select(
        F.lit(table_name).alias("table_name"), "column_name", "n_rows", "n_missing",
        F.col("n_duplicates").alias("n_duplicate_rows"))


def _report(df: DataFrame, check_name: str, column_name: str) -> DataFrame:
    return df.select(F.lit(check_name).alias("check_name"), F.lit(column_name).alias("column_name"),
                     F.col("n_rows").cast("bigint").alias("n_rows"),
                     F.col("n_violations").cast("bigint").alias("n_violations"),
                     (F.col("n_violations") == 0).alias("passed"))


def key_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One grouping on the key gives rows, NULL-key rows and distinct keys
    (NULL counting as one value) together."""
    columns = list(columns)
    any_null = F.lit(False)
    for c in columns:
        any_null = any_null | F.col(c).isNull()
    per_key = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.when(any_null, F.col("_n"))), F.lit(0)).cast("bigint").alias("n_null"),
        F.count(F.lit(1)).alias("n_keys"))


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Passes when no key column is NULL (NaN is not NULL here)."""
    columns = [columns] if isinstance(columns, str) else list(columns)
    any_null = F.lit(False)
    for c in columns:
        any_null = any_null | F.col(c).isNull()
    s = df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(any_null).alias("n_violations"))
    return _report(s, "not_null", ",".join(columns))


def check_unique(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Passes when distinct keys equal rows; one NULL key passes, two fail."""
    columns = [columns] if isinstance(columns, str) else list(columns)
    s = key_stats(df, columns).select("n_rows", (F.col("n_rows") - F.col("n_keys")).alias("n_violations"))
    return _report(s, "unique", ",".join(columns))


def check_key(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Not-null and uniqueness of a key from one grouping: two report rows."""
    columns = [columns] if isinstance(columns, str) else list(columns)
    s = key_stats(df, columns)
    name = ",".join(columns)
    nn = _report(s.select("n_rows", F.col("n_null").alias("n_violations")), "not_null", name)
    uq = _report(s.select("n_rows", (F.col("n_rows") - F.col("n_keys")).alias("n_violations")), "unique", name)
    return nn.unionByName(uq)


def check_stored_key(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``check_key`` for a stored table, whose rows are cheap to count and read again.

    Its keys are brought together before they are grouped, so the memory of a task doesn't
    grow with the table."""
    return check_key(cluster(df.select(*columns), *columns), columns)


def check_not_empty(df: DataFrame) -> DataFrame:
    """Passes when the table has a row."""
    s = df.agg(F.count(F.lit(1)).alias("_any"))
    return s.select(F.lit("not_empty").alias("check_name"), F.lit(None).cast(T.StringType()).alias("column_name"),
                    F.col("_any").alias("n_rows"), F.when(F.col("_any") == 0, 1).otherwise(0).cast("bigint").alias("n_violations"),
                    (F.col("_any") > 0).alias("passed"))


def check_no_duplicates(df: DataFrame) -> DataFrame:
    """Fails when any whole row repeats; n_violations = surplus copies."""
    s = duplicate_count(df).select("n_rows", F.col("n_duplicates").alias("n_violations"))
    return _report(s, "no_duplicate_rows", None)


class CheckFailed(RuntimeError):
    """A data-quality check did not pass."""


def enforce(report: DataFrame) -> DataFrame:
    """Raise ``CheckFailed`` when any report row did not pass; return the report.
    Reports are a handful of rows, so they are collected."""
    rows = report.collect()
    failed = [r.asDict() for r in rows if not r["passed"]]
    if failed:
        raise CheckFailed(f"{len(failed)} check(s) failed: {failed}")
    return report
