"""The merged arrival fact: a stored table with the latest version of every record.

Each merge adds one snapshot to the store: the records that it adds or replaces and, per
file month loaded, what the month did to the fact, so that a copy elsewhere can follow
without reading the fact again. What earlier merges stored is never written again, so a
merge's cost in writing depends on what it brings, not on the fact's size. A record's
current version is the greatest in all snapshots.

A snapshot counts once it is whole. A merge that is stopped before that has changed
nothing and can simply run again.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeport import schemas
from lakeport.operators.quality import check_stored_key, enforce
from lakeport.operators.transform import cluster
from lakeport.plans.lake import FACT_COLUMNS_SQL
from lakeport.plans.tables import arrival_columns
from lakeport.session import new_work_dir, shared_dir
from lakeport.sources.raw import read_source
from lakeport.sources.sinks import remove_folder
from lakeport.sources.snapshots import commit, new_snapshot, snapshot_numbers

VALUES = [c for c in schemas.IMMIGRATION_COLUMNS if c != "immi_id"]
VERSION = ["version_year", "version_month", "filed"]
LOAD = ["file_year", "file_month"]


def _schema(whole: list, text: str) -> T.StructType:
    return T.StructType([*[T.StructField(c, T.IntegerType()) for c in whole], T.StructField(text, T.StringType()),
                         *schemas.IMMIGRATION.fields])


# Columns of the two tables, and which of a merge's rows belong to them.
STORED = {
    "fact": (_schema(VERSION[:2], "filed"), "latest"),
    "changes": (_schema(LOAD, "change"), "change IS NOT NULL"),
}
ROWS = T.StructType([*_schema([*LOAD, *VERSION[:2]], "filed").fields, T.StructField("change", T.StringType()),
                     T.StructField("latest", T.BooleanType())])


def _read(spark: SparkSession, store: str, table: str) -> tuple[DataFrame, int]:
    """A table's rows from all merges, with their ``snapshot``, and the number of merges."""
    merges = [f"{store}/snapshot={n}/rows" for n in snapshot_numbers(spark, store)]
    schema, belongs = STORED[table]
    numbered = T.StructType([*ROWS.fields, T.StructField("snapshot", T.IntegerType())])
    rows = (spark.read.schema(numbered).option("basePath", store).parquet(*merges) if merges
            else spark.createDataFrame([], numbered))
    return rows.where(belongs).select("snapshot", *schema.fieldNames()), len(merges)


def _current(rows: DataFrame) -> DataFrame:
    """The greatest version of each record."""
    return rows.groupBy("immi_id").agg(F.max(F.struct(*VERSION, *VALUES)).alias("last")).select("immi_id", "last.*")


def month_versions(raw: DataFrame) -> DataFrame:
    """The last version of each record in each file month: by filing text (NULL lowest),
    then by the fact columns, so that remaining ties resolve alike in every run.

    All months of a record are in the same task, so merging them moves no row again."""
    rows = raw.select(F.col("i94yr").try_cast("int").alias("version_year"),
                      F.col("i94mon").try_cast("int").alias("version_month"), F.col("dtadfile").alias("filed"),
                      *[c.alias(name) for name, c in arrival_columns().items()])
    return cluster(rows, "immi_id").groupBy("immi_id", "version_year", "version_month").agg(
        F.max(F.struct("filed", *VALUES)).alias("last")).select(
        "immi_id", "version_year", "version_month", "last.*")


def successive_states(stored: DataFrame, versions: DataFrame) -> DataFrame:
    """What each record becomes with each file month of ``versions``, merged in file order.

    ``before`` and ``after`` are the record's version and values around the load, and
    ``was`` those in ``stored``; NULL where there is no record. ``last`` marks the
    record's last load here. A record has one row per month at most."""
    state = F.struct(*VERSION, *VALUES).alias("state")
    rows = (stored.select("immi_id", F.lit(0).alias("loaded"), state)
            .unionByName(versions.select("immi_id", F.lit(1).alias("loaded"), state)))
    steps = Window.partitionBy("immi_id").orderBy("loaded", F.col("state.version_year"), F.col("state.version_month"))
    merged = rows.select("immi_id", "loaded",
                         F.col("state.version_year").alias("file_year"),
                         F.col("state.version_month").alias("file_month"),
                         F.max("state").over(steps).alias("after"),
                         F.first(F.when(F.col("loaded") == 0, F.col("state"))).over(steps).alias("was"))
    again = Window.partitionBy("immi_id").orderBy("loaded", "file_year", "file_month")
    return merged.select("*", F.lag("after").over(again).alias("before"),
                         F.lead("loaded").over(again).isNull().alias("last")).where("loaded = 1")


def _values(state: str) -> Column:
    return F.struct(*[F.col(f"{state}.{c}") for c in VALUES])


def _known(spark: SparkSession, store: str, raw: DataFrame, staged: str) -> DataFrame:
    """The current versions of the stored records that ``raw`` brings again.

    These are few, so their ids are found first, from the ids alone; the whole rows of the
    other records are then neither moved nor sorted."""
    stored, merges = _read(spark, store, "fact")
    if not merges:
        return stored.where("false")  # known to be empty while planning, so it costs no shuffle
    brought = raw.select(arrival_columns()["immi_id"].alias("immi_id"))
    stored.select("immi_id").join(brought.hint("shuffle_hash"), "immi_id", "left_semi").write.parquet(f"{staged}/again")
    again = spark.read.schema("immi_id bigint").parquet(f"{staged}/again")
    return _current(stored.join(again, "immi_id", "left_semi"))


def _put_in_place(spark: SparkSession, staged: str) -> None:
    commit(spark, staged)


def merge_into_fact(spark: SparkSession, store: str, raw: DataFrame) -> DataFrame:
    """Merge raw monthly records, of one file month or of many, into the fact at ``store``.

    New records are added and older versions replaced; the months may come in any order
    and any grouping. Stored files stay as they are, and loading a month again changes
    nothing. The key is checked before anything is put in place. Returns the check's
    report on the added and replaced records."""
    shared_dir(spark)
    staged = new_snapshot(spark, store)
    states = successive_states(_known(spark, store, raw, staged), month_versions(raw))
    changed = ~_values("after").eqNullSafe(_values("before")) | F.col("before").isNull()
    change = F.when(F.col("before").isNull(), "insert").when(changed, "update")
    (states.select("immi_id", *LOAD, "after.*", change.alias("change"),
                   (F.col("last") & ~F.col("after").eqNullSafe(F.col("was"))).alias("latest"))
     .where("change IS NOT NULL OR latest").select(*ROWS.fieldNames()).write.parquet(f"{staged}/rows"))
    remove_folder(spark, f"{staged}/again")
    rows = spark.read.schema(ROWS).parquet(f"{staged}/rows")
    report = check_stored_key(rows.where("latest"), ["immi_id"])
    report = spark.createDataFrame(report.collect(), report.schema)
    if rows.isEmpty() or not report.where("NOT passed").isEmpty():
        remove_folder(spark, staged)
        enforce(report)
    else:
        _put_in_place(spark, staged)
    return report


def read_merged(spark: SparkSession, store: str) -> DataFrame:
    """The merged fact at ``store``, one row per record; empty if nothing was merged yet."""
    rows, merges = _read(spark, store, "fact")
    if merges > 1:  # one merge stores a record's latest version once
        rows = _current(cluster(rows, "immi_id"))
    return rows.select(*schemas.IMMIGRATION_COLUMNS)


def read_changes(spark: SparkSession, store: str) -> DataFrame:
    """All loads' changes to the fact at ``store``. Applied in file order they give the fact."""
    rows, merges = _read(spark, store, "changes")
    if merges > 1:  # a month that is loaded again, with other values, still brought the record
        rows = cluster(rows, "immi_id").groupBy(*LOAD, "immi_id").agg(
            F.min("change").alias("change"), F.max_by(F.struct(*VALUES), "snapshot").alias("last")).select(
            *LOAD, "immi_id", "change", "last.*")
    return rows.select(*LOAD, "immi_id", "change", *VALUES)


def immigration_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """The arrival fact keeping only the latest version of each record, built
    by merging the monthly files into a stored fact."""
    store = new_work_dir(spark, "arrival_fact")
    merge_into_fact(spark, store, read_source(spark, source_dir, "arrivals"))
    return read_merged(spark, store)


def fact_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each monthly file, the records that it adds to the merged fact or changes there."""
    store = new_work_dir(spark, "arrival_changes")
    merge_into_fact(spark, store, read_source(spark, source_dir, "arrivals"))
    return read_changes(spark, store)


# What the feed holds: a record's state after each file month, where it differs from the one before.
_STATE = f"row({', '.join(VALUES)})"

FACT_CHANGE_FEED_SQL = f"""
WITH rows AS (
  SELECT CAST(trunc(i94yr) AS INTEGER) AS file_year, CAST(trunc(i94mon) AS INTEGER) AS file_month, dtadfile, {FACT_COLUMNS_SQL}
  FROM arrivals),
months AS (
  SELECT *, row_number() OVER (PARTITION BY immi_id, file_year, file_month ORDER BY dtadfile DESC NULLS LAST, {', '.join(f'{c} DESC NULLS LAST' for c in VALUES)}) AS place
  FROM rows),
states AS (
  SELECT *, {_STATE} AS state, row_number() OVER steps AS step, lag({_STATE}) OVER steps AS earlier
  FROM months WHERE place = 1
  WINDOW steps AS (PARTITION BY immi_id ORDER BY file_year, file_month))
SELECT file_year, file_month, immi_id, CASE WHEN step = 1 THEN 'insert' ELSE 'update' END AS change, {', '.join(VALUES)}
FROM states WHERE step = 1 OR state IS DISTINCT FROM earlier
"""
