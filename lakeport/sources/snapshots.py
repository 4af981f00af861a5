"""Committed snapshots of a stored table: each update writes a new numbered
folder and counts only once its commit marker exists, so a stopped update
leaves the previous snapshot current and can simply run again."""

from pyspark.sql import SparkSession

MARKER = "_commit"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def snapshot_numbers(spark: SparkSession, root: str, committed: bool = True) -> list:
    """Snapshot numbers under ``root`` (committed ones only by default), ascending."""
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("snapshot="):
            n = int(name.split("=", 1)[1])
            if not committed or fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
                    f"{root}/snapshot={n}/{MARKER}/_SUCCESS")):
                out.append(n)
    return sorted(out)


def latest_snapshot(spark: SparkSession, root: str):
    """Path of the newest committed snapshot, or None."""
    nums = snapshot_numbers(spark, root)
    return f"{root}/snapshot={nums[-1]}" if nums else None


def new_snapshot(spark: SparkSession, root: str) -> str:
    """Path of a fresh snapshot folder, numbered after every existing one."""
    nums = snapshot_numbers(spark, root, committed=False)
    return f"{root}/snapshot={(nums[-1] + 1) if nums else 0}"


def commit(spark: SparkSession, snapshot: str) -> None:
    """Mark a fully written snapshot as committed (a tiny Spark write whose
    own success file is the marker)."""
    spark.range(1).write.mode("overwrite").parquet(f"{snapshot}/{MARKER}")
