"""Jobs on a few rows written by hand, with the results that they must give."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from lakeport import schemas
from lakeport.operators import quality, transform
from lakeport.plans import code_lists, profiling
from lakeport.plans.arrival_reports import arrivals_sample
from lakeport.session import new_work_dir
from lakeport.sources import sinks

# Made up for the tests, in the layout of the code-label files.
LABELS = "\r\n".join([
    "value i94cntyl", "   582 = 'MEXICO'", ";",
    "value $i94prtl", "   'NYC' = 'NEW YORK, NY'", ";",
    "value i94addrl", "   'NY' = 'NEW YORK'", ";"])


def arrival(**values):
    row = {"cicid": 1.0, "i94yr": 2016.0, "i94mon": 1.0, "i94port": "NYC", "i94addr": "NY", "arrdate": 20454.0,
           "i94bir": 30.0, "biryear": 1986.0, "gender": "F", "dtadfile": "20160101"} | values
    return tuple(row.get(f.name) for f in schemas.ARRIVALS.fields)


@pytest.fixture
def folder(spark, tmp_path):
    """Writes arrivals and the code lists to a folder of raw tables."""
    def write(*rows):
        spark.createDataFrame(list(rows), schemas.ARRIVALS).write.parquet(f"{tmp_path}/arrivals.parquet")
        spark.createDataFrame([("labels.txt", LABELS)], "file_name string, content string").write.parquet(
            f"{tmp_path}/label_files.parquet")
        return str(tmp_path)
    return write


def test_a_departure_on_day_zero_is_not_a_missing_one(spark, folder):
    source = folder(arrival(depdate=None), arrival(i94mon=2.0, depdate=0.0))
    row = profiling.correction_history(spark, source).first()
    assert (row.versions, row.first_departure, row.last_departure) == (2, None, date(1960, 1, 1))


def test_coverage_lists_fields_without_values(spark, folder):
    source = folder(arrival())
    got = {r.field: (r.n_rows, r.n_listed, r.n_valid) for r in code_lists.code_coverage_report(spark, source).collect()}
    assert len(got) == 5
    assert got["port"] == (1, 1, 1) and got["mode"] == (0, 0, 0)


def test_clean_records_are_written_as_fact_rows(spark, folder):
    source = folder(arrival(), arrival(cicid=2.0, arrdate=float("nan"), depdate=20460.0))
    clean, bad = code_lists.split_quarantine(spark, source)
    assert clean.columns == schemas.IMMIGRATION.fieldNames()
    assert [r.immi_id for r in clean.collect()] == [1]
    assert [(r.immi_id, r.rule) for r in bad.collect()] == [(2, "no_arrival_date")]


def test_an_edition_without_entries_closes_all_rows(spark):
    history = spark.createDataFrame([("f", "A", "e1", "e1", "x", True)], code_lists.HISTORY_SCHEMA)
    none = spark.createDataFrame([], "format_name string, code string, label string")
    closed = code_lists.merge_edition(history, none, "e2")
    assert [(r.last_edition, r.is_current) for r in closed.collect()] == [("e1", False)]
    again = spark.createDataFrame([("f", "A", "x")], none.schema)
    rows = code_lists.merge_edition(closed, again, "e3").collect()
    assert sorted((r.first_edition, r.last_edition, r.is_current) for r in rows) == [
        ("e1", "e1", False), ("e3", "e3", True)]


def test_counts_over_no_rows(spark):
    none = spark.createDataFrame([], "a int")
    assert quality.distinct_count(none, "a").first()[0] == 0
    assert quality.distinct_profile(none).first()["n_distinct"] == 0
    assert quality.check_not_empty(spark.range(50)).first()["n_rows"] == 50


def test_a_seed_picks_the_same_sample_on_any_partitioning(spark, folder):
    source = folder(*[arrival(cicid=float(k)) for k in range(500)])
    chosen = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    for partitions in ("3", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        chosen.append({r.immi_id for r in arrivals_sample(spark, source, 0.2, seed=1).collect()})
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert chosen[0] == chosen[1] and 60 < len(chosen[0]) < 140
    assert chosen[0] != {r.immi_id for r in arrivals_sample(spark, source, 0.2, seed=2).collect()}


def test_keys_tell_which_column_is_null(spark):
    df = spark.createDataFrame([(None, "a"), ("a", None)], "x string, y string")
    assert transform.with_surrogate_key(df, "id", ["x", "y"]).select("id").distinct().count() == 2


def test_a_written_table_without_rows_reads_as_empty(spark):
    path = new_work_dir(spark, "t") + "/empty"
    df = spark.range(1).select("id", F.lit("a").alias("s"))
    sinks.write_table(df.where("id > 5"), path, partition_by=["s"])
    assert sinks.read_table(spark, path, df.schema, ["s"]).count() == 0
