"""Streaming jobs on small monthly files written by the tests (made-up records)."""

import datetime as dt

from lakeport import schemas
from lakeport.plans.merged_fact import read_merged
from lakeport.session import new_work_dir
from lakeport.sources.snapshots import latest_snapshot
from lakeport.streaming import arrivals as streams


def rec(cicid, mon, port="AAA", arr=20460.0, dep=None, filed=None, admnum=1.0):
    names = schemas.ARRIVALS.fieldNames()
    vals = {"cicid": float(cicid), "i94yr": 2016.0, "i94mon": float(mon), "i94port": port, "arrdate": arr,
            "depdate": dep, "dtadfile": filed or f"2016{mon:02d}01", "admnum": admnum}
    return tuple(vals.get(n) for n in names)


def land(spark, landing, rows):
    spark.createDataFrame(rows, schemas.ARRIVALS).coalesce(1).write.mode("append").parquet(landing)


def run(query):
    query.awaitTermination()


def test_ingest_drops_repeats_however_late_and_resumes(spark):
    w = new_work_dir(spark, "s")
    land(spark, f"{w}/in", [rec(1, 1), rec(1, 1), rec(2, 1)])
    run(streams.ingest_stream(spark, f"{w}/in", f"{w}/raw", f"{w}/ck"))
    land(spark, f"{w}/in", [rec(2, 1), rec(3, 2), rec(1, 2, dep=20470.0)])
    run(streams.ingest_stream(spark, f"{w}/in", f"{w}/raw", f"{w}/ck"))
    got = sorted((r.cicid, r.i94mon) for r in streams.read_ingested(spark, f"{w}/raw").collect())
    assert got == [(1, 1), (1, 2), (2, 1), (3, 2)]


def test_latest_version_wins_regardless_of_arrival_order(spark):
    w = new_work_dir(spark, "s")
    land(spark, f"{w}/in", [rec(1, 1, port="OLD")])
    land(spark, f"{w}/in", [rec(1, 3, port="NEW", dep=20500.0)])
    land(spark, f"{w}/in", [rec(1, 2, port="MID")])  # an older version arriving late
    run(streams.latest_stream(spark, f"{w}/in", f"{w}/fact", f"{w}/ck"))
    rows = read_merged(spark, f"{w}/fact").collect()
    assert [(r.immi_id, r.entry_port) for r in rows] == [(1, "NEW")]


def test_port_day_counts_move_with_corrections(spark):
    w = new_work_dir(spark, "s")
    land(spark, f"{w}/in", [rec(1, 1, port="AAA"), rec(2, 1, port="AAA"), rec(2, 1, port="AAA")])
    run(streams.port_day_counts_stream(spark, f"{w}/in", f"{w}/c", f"{w}/ck"))
    first = {(r.entry_port, r.arrival_date): r.arrivals for r in streams.read_port_day_counts(spark, f"{w}/c").collect()}
    assert first == {("AAA", dt.date(2016, 1, 7)): 2}
    land(spark, f"{w}/in", [rec(2, 2, port="BBB", arr=20461.0), rec(1, 1, port="AAA")])
    run(streams.port_day_counts_stream(spark, f"{w}/in", f"{w}/c", f"{w}/ck"))
    got = {(r.entry_port, r.arrival_date): r.arrivals for r in streams.read_port_day_counts(spark, f"{w}/c").collect()}
    assert got == {("AAA", dt.date(2016, 1, 7)): 1, ("BBB", dt.date(2016, 1, 8)): 1}


def test_weekly_watermark_finalises_and_drops_late_rows(spark):
    w = new_work_dir(spark, "s")
    # 20457 is Monday 2016-01-04; 20600 is far later, so that week closes.
    land(spark, f"{w}/in", [rec(1, 1, arr=20457.0), rec(2, 1, arr=20458.0)])
    land(spark, f"{w}/in", [rec(3, 5, arr=20600.0)])
    land(spark, f"{w}/in", [rec(4, 5, arr=20601.0)])
    land(spark, f"{w}/in", [rec(5, 1, arr=20459.0)])  # too late: its week is final
    run(streams.weekly_watermark_stream(spark, f"{w}/in", f"{w}/out", f"{w}/ck", delay="7 days"))
    got = {(r.entry_port, r.week_start): r.arrivals for r in streams.read_weekly_windows(spark, f"{w}/out").collect()}
    assert got == {("AAA", dt.date(2016, 1, 4)): 2}


def test_port_day_counts_store_only_what_a_batch_brings(spark):
    """Made-up records: the second batch corrects one of three and repeats another."""
    root, names = new_work_dir(spark, "counts"), schemas.ARRIVALS.fieldNames()
    for rows in ([(1.0, 1.0, "NYC"), (2.0, 1.0, "NYC"), (3.0, 1.0, "NYC")], [(1.0, 2.0, "MIA"), (2.0, 1.0, "NYC")]):
        batch = [tuple({"i94yr": 2016.0, "arrdate": 20454.0, "cicid": c, "i94mon": m, "i94port": p}.get(n) for n in names)
                 for c, m, p in rows]
        streams.update_port_day_counts(spark, spark.createDataFrame(batch, schemas.ARRIVALS), root)
    counts = {r.entry_port: r.arrivals for r in streams.read_port_day_counts(spark, root).collect()}
    assert counts == {"NYC": 2, "MIA": 1}
    stored = spark.read.parquet(f"{latest_snapshot(spark, root)}/state")
    assert [r.cicid for r in stored.collect()] == [1.0]
