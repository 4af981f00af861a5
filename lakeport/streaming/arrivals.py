"""Streaming jobs: monthly arrival files land in a folder and are processed
as they arrive.

Every job reads the landing folder with the declared raw schema, keeps its
progress in a checkpoint folder, and writes through ``foreachBatch`` in a way
that makes replaying a batch harmless: a restart after a stop resumes from
the checkpoint, and a batch that ran again after its output was written adds
nothing. State that must outlive a batch (the latest version of each record)
is itself a stored table keyed by record id, updated as committed snapshots.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeport import schemas
from lakeport.functions.dates import from_epoch_days
from lakeport.plans.merged_fact import merge_into_fact
from lakeport.plans.tables import conform_arrivals
from lakeport.sources.sinks import path_exists, read_table
from lakeport.sources.snapshots import commit, latest_snapshot, new_snapshot, snapshot_numbers


def arrival_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Raw records from files landing in ``landing_dir``, oldest file first,
    read with the declared schema (no inference)."""
    return (spark.readStream.schema(schemas.ARRIVALS)
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(landing_dir))


def _start(df: DataFrame, fn, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


# ---------------------------------------------------------------------------
# Ingest: conformed, deduplicated, append-only raw table


def append_new_rows(spark: SparkSession, batch: DataFrame, sink: str) -> None:
    """Append the batch's conformed rows that the sink does not hold yet.

    Whole-row equality includes the file year and month, so only the sink's
    partitions for the batch's months are compared (partition pruning). A
    replayed batch finds its rows already present and appends nothing."""
    rows = conform_arrivals(batch)
    if path_exists(spark, sink):
        cond = F.lit(False)
        for y, m in rows.select("i94yr", "i94mon").distinct().collect():
            cond = cond | (F.col("i94yr").eqNullSafe(y) & F.col("i94mon").eqNullSafe(m))
        there = read_table(spark, sink, schemas.ARRIVALS_CONFORMED).filter(cond)
        if not there.isEmpty():
            rows = rows.subtract(there)
    rows = rows.dropDuplicates()
    (rows.write.mode("append").option("maxRecordsPerFile", 5_000_000)
     .partitionBy("i94yr", "i94mon").parquet(sink))


def ingest_stream(spark: SparkSession, landing_dir: str, sink: str, checkpoint: str,
                  available_now: bool = True, files_per_trigger: int = 1) -> StreamingQuery:
    """Append conformed arrival rows to the raw table at ``sink`` (partitioned
    by file year and month), dropping any row equal to one already accepted."""
    return _start(arrival_stream(spark, landing_dir, files_per_trigger),
                  lambda df, _: append_new_rows(spark, df, sink), checkpoint, available_now)


def read_ingested(spark: SparkSession, sink: str) -> DataFrame:
    cols = schemas.ARRIVALS_CONFORMED.fieldNames()
    return read_table(spark, sink, schemas.ARRIVALS_CONFORMED).select(*cols)


# ---------------------------------------------------------------------------
# Latest version of every record, upserted by record id


def latest_stream(spark: SparkSession, landing_dir: str, store: str, checkpoint: str,
                  available_now: bool = True, files_per_trigger: int = 1) -> StreamingQuery:
    """Keep the merged fact at ``store`` (one row per record, its latest
    version) up to date as files and corrections arrive. The merge takes the
    maximum version per record, so late corrections win, older versions never
    replace newer ones, and a replayed batch changes nothing."""
    return _start(arrival_stream(spark, landing_dir, files_per_trigger),
                  lambda df, _: merge_into_fact(spark, store, df), checkpoint, available_now)


# ---------------------------------------------------------------------------
# Running counts of current records per port and arrival day

STATE_SCHEMA = "cicid double, i94yr double, i94mon double, dtadfile string, i94port string, arrdate double"
MOVES_SCHEMA = f"{STATE_SCHEMA}, known boolean, was_port string, was_arrdate double"
COUNTS_SCHEMA = "entry_port string, arrival_date date, arrivals bigint"
_VERSION = ["i94yr", "i94mon", "dtadfile", "i94port", "arrdate"]


def _latest(df: DataFrame) -> DataFrame:
    best = F.max(F.struct(*[F.col(c) for c in _VERSION])).alias("_b")
    return df.groupBy("cicid").agg(best).select("cicid", *[F.col(f"_b.{c}").alias(c) for c in _VERSION])


def update_port_day_counts(spark: SparkSession, batch: DataFrame, root: str) -> None:
    """Fold one batch into the stored record versions and port-day counts.

    A snapshot stores only the versions that its batch brought, so the cost of storing a
    batch doesn't grow with the records already held; a record's current version is the
    greatest in all snapshots. Each new version gives a +1 and the one that it replaces a
    -1, and the counts change by the sum. A replayed batch brings nothing newer. Versions
    and counts are written together as one committed snapshot."""
    stored = [f"{root}/snapshot={n}" for n in snapshot_numbers(spark, root)]
    touched = _latest(batch.select("cicid", *_VERSION))
    version = F.struct(*_VERSION)
    moves = touched.select("cicid", version.alias("new"), F.lit(None).cast(touched.select(version.alias("v")).schema["v"].dataType).alias("old"))
    if stored:
        state = spark.read.schema(STATE_SCHEMA).parquet(*[f"{s}/state" for s in stored])
        known = _latest(state.join(touched.select("cicid").hint("shuffle_hash"), "cicid", "left_semi"))
        moves = (moves.drop("old").join(known.select("cicid", version.alias("old")), "cicid", "left")
                 .where("old IS NULL OR new > old"))
    snap = new_snapshot(spark, root)
    moves.select("cicid", "new.*", F.col("old").isNotNull().alias("known"), F.col("old.i94port").alias("was_port"),
                 F.col("old.arrdate").alias("was_arrdate")).write.parquet(f"{snap}/state")
    moved = spark.read.schema(MOVES_SCHEMA).parquet(f"{snap}/state")

    def keyed(df, port, day, sign):
        return df.select(F.col(port).alias("entry_port"), from_epoch_days(day).alias("arrival_date"),
                         F.lit(sign).cast("bigint").alias("arrivals"))
    counts = keyed(moved, "i94port", "arrdate", 1).unionByName(keyed(moved.where("known"), "was_port", "was_arrdate", -1))
    if stored:
        counts = counts.unionByName(spark.read.schema(COUNTS_SCHEMA).parquet(f"{stored[-1]}/counts"))
    (counts.groupBy("entry_port", "arrival_date").agg(F.sum("arrivals").alias("arrivals"))
     .filter(F.col("arrivals") != 0).write.parquet(f"{snap}/counts"))
    commit(spark, snap)


def port_day_counts_stream(spark: SparkSession, landing_dir: str, root: str, checkpoint: str,
                           available_now: bool = True, files_per_trigger: int = 1) -> StreamingQuery:
    """Maintain current-record counts per (entry port, arrival day) under ``root``."""
    return _start(arrival_stream(spark, landing_dir, files_per_trigger),
                  lambda df, _: update_port_day_counts(spark, df, root), checkpoint, available_now)


def read_port_day_counts(spark: SparkSession, root: str) -> DataFrame:
    snap = latest_snapshot(spark, root)
    if snap is None:
        return spark.createDataFrame([], COUNTS_SCHEMA)
    return spark.read.schema(COUNTS_SCHEMA).parquet(f"{snap}/counts")


# ---------------------------------------------------------------------------
# Weekly counts per port with an event-time watermark

WEEK_SCHEMA = "entry_port string, week_start date, week_end date, arrivals bigint"


def weekly_port_windows(stream: DataFrame, delay: str = "21 days") -> DataFrame:
    """Arrival records per port and ISO week (Monday to Monday, UTC) by event
    time. The watermark trails the latest arrival day seen by ``delay``: a
    week is final once the watermark reaches its end, and rows for a final
    week are dropped as too late (Spark tests late rows against the watermark
    in force for the previous batch). State holds only weeks not yet final."""
    d = from_epoch_days("arrdate")
    ev = stream.select(F.col("i94port").alias("entry_port"),
                       F.timestamp_seconds(F.unix_date(d).cast("bigint") * 86400).alias("event_time"))
    ev = ev.filter(F.col("event_time").isNotNull())
    counted = (ev.withWatermark("event_time", delay)
               .groupBy(F.window("event_time", "7 days", startTime="4 days"), "entry_port")
               .agg(F.count(F.lit(1)).alias("arrivals")))

    def day(ts):
        return F.date_from_unix_date((F.unix_seconds(ts) / 86400).cast("int"))
    return counted.select("entry_port", day(F.col("window.start")).alias("week_start"),
                          day(F.col("window.end")).alias("week_end"), "arrivals")


def weekly_watermark_stream(spark: SparkSession, landing_dir: str, sink: str, checkpoint: str,
                            delay: str = "21 days", available_now: bool = True,
                            files_per_trigger: int = 1) -> StreamingQuery:
    """Write final weekly port counts to ``sink`` (append mode: each week once)."""
    out = weekly_port_windows(arrival_stream(spark, landing_dir, files_per_trigger), delay)
    w = out.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start(sink)


def read_weekly_windows(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.schema(WEEK_SCHEMA).parquet(sink)
