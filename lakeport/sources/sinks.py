"""Parquet sinks: plain, partitioned and period-refresh writes."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows per output file; keeps hot partitions (one port, one state) from
# producing a single huge file.
MAX_RECORDS_PER_FILE = 5_000_000


# Shuffled bytes, about, that a task sorts by folder. Rows that are alike shrink to a small
# part of their size in a shuffle, so this is much less than the memory they take.
SORTED_BYTES = "8m"

EMPTY_FLAG = "__empty_"


def _flag_empty_text(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Directory names cannot tell empty text from NULL, so a string partition
    column gets a boolean data column marking empty text; ``read_table``
    restores it."""
    text = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    flags = {f"{EMPTY_FLAG}{c}": F.col(c) == F.lit("") for c in partition_by if c in text}
    return df.withColumns(flags) if flags else df


@contextmanager
def _with_setting(spark, setting: str, value: str) -> Iterator[None]:
    before = spark.conf.get(setting)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = None,
                mode: str = "errorifexists", sort_within: Sequence[str] = None) -> None:
    """Write a table as Parquet, optionally one directory per partition value.

    Rows are clustered by the partition columns first (a ``rebalance`` that
    adaptive execution can split when one value is hot), so each task writes
    few directories instead of every task writing to every directory.
    ``mode`` is ``errorifexists`` (the default: a second run fails) or
    ``overwrite``. Partition values keep their text: read the table back with
    ``read_table`` and its declared schema.
    """
    out = _flag_empty_text(df, partition_by) if partition_by else df
    if partition_by:
        out = out.hint("rebalance", *partition_by)
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    writer = out.write.mode(mode).option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    if partition_by:
        # Writing many folders costs time per file, not per row, and so needs many tasks: small
        # ones are not merged. Large ones are split, so that no task sorts many rows.
        with (_with_setting(df.sparkSession, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
              _with_setting(df.sparkSession, "spark.sql.adaptive.advisoryPartitionSizeInBytes", SORTED_BYTES)):
            writer.partitionBy(*partition_by).parquet(path)
    else:
        writer.parquet(path)


def refresh_periods(df: DataFrame, path: str, period_cols: Sequence[str],
                    partition_by: Sequence[str] = ()) -> None:
    """Replace exactly the periods present in ``df`` under ``path``, leaving
    every other period untouched (dynamic partition overwrite). Periods lead
    the partition path; repeating a load rewrites the same periods with the
    same rows, so it changes nothing."""
    cols = list(period_cols) + [c for c in partition_by if c not in period_cols]
    (df.hint("rebalance", *period_cols).write
     .mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
     .partitionBy(*cols)
     .parquet(path))


def read_table(spark, path: str, schema: T.StructType, partition_by: Sequence[str] = ()) -> DataFrame:
    """Read a table written by ``write_table`` with its declared schema and the
    same ``partition_by``; nothing is inferred, and a folder without rows is fine.

    Partition columns take their declared types (codes such as '007' stay
    text) and filters on them prune directories. Empty text in a partition
    column, which lands in the same directory as NULL, comes back as empty
    text: those rows are read in a separate union branch, so a filter on the
    column still reaches the directory listing in the main branch."""
    flagged = [c for c in partition_by if schema[c].dataType == T.StringType()]
    full = T.StructType(list(schema.fields) + [T.StructField(f"{EMPTY_FLAG}{c}", T.BooleanType(), True)
                                               for c in flagged])
    df = spark.read.schema(full).parquet(path)
    for c in flagged:
        empty = F.col(c).isNull() & F.coalesce(F.col(f"{EMPTY_FLAG}{c}"), F.lit(False))
        df = df.filter(~empty).unionByName(df.filter(empty).withColumn(c, F.lit("")))
    return df.select(*schema.fieldNames())


def path_exists(spark, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def remove_folder(spark, path: str) -> None:
    """Remove a folder that the same run has made for its own intermediate rows."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
