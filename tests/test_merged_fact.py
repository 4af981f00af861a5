"""The merged fact and its change feed on records written by hand."""

import glob
import os

import pytest

from lakeport import schemas
from lakeport.operators.quality import CheckFailed
from lakeport.plans import merged_fact
from lakeport.session import new_work_dir


def records(spark, *rows):
    """Rows of (record, month of 2016, filed, state); the rest is the same on all."""
    same = {"i94yr": 2016.0, "i94port": "NYC", "arrdate": 20454.0, "gender": "F"}
    return spark.createDataFrame([tuple((same | dict(zip(("cicid", "i94mon", "dtadfile", "i94addr"), row))).get(f.name)
                                        for f in schemas.ARRIVALS.fields) for row in rows], schemas.ARRIVALS)


JANUARY = [(1.0, 1.0, "20160101", "NY"), (1.0, 1.0, "20160102", "CA"), (2.0, 1.0, None, "NY"), (2.0, 1.0, None, "NY")]
FEBRUARY = [(3.0, 2.0, "20160201", "NY")]
MARCH = [(3.0, 3.0, "20160301", "TX"), (2.0, 3.0, "20160301", "NY"), (4.0, 3.0, "20160301", None)]

FEED = [(1, 1, "insert", "CA"), (1, 2, "insert", "NY"), (2, 3, "insert", "NY"), (3, 3, "update", "TX"),
        (3, 4, "insert", None)]


def feed(spark, store):
    rows = merged_fact.read_changes(spark, store).select("file_month", "immi_id", "change", "arrival_state").collect()
    return sorted(map(tuple, rows), key=str)


def fact(spark, store):
    rows = merged_fact.read_merged(spark, store).select("immi_id", "arrival_state").collect()
    return sorted(map(tuple, rows))


def files(store):
    return {path: os.stat(path).st_mtime_ns for path in
            glob.glob(f"{store.removeprefix('file:')}/**/*.parquet", recursive=True)}


def test_changes_of_each_load(spark):
    month_by_month, at_once = new_work_dir(spark, "fact"), new_work_dir(spark, "fact")
    for month in (JANUARY, FEBRUARY, MARCH):
        merged_fact.merge_into_fact(spark, month_by_month, records(spark, *month))
    merged_fact.merge_into_fact(spark, at_once, records(spark, *MARCH, *JANUARY, *FEBRUARY))
    for store in (month_by_month, at_once):
        assert feed(spark, store) == sorted(FEED, key=str)
        assert fact(spark, store) == [(1, "CA"), (2, "NY"), (3, "TX"), (4, None)]


def test_other_months_keep_their_files_and_a_repeated_load_changes_nothing(spark):
    store = new_work_dir(spark, "fact")
    merged_fact.merge_into_fact(spark, store, records(spark, *JANUARY, *FEBRUARY))
    before = files(store)
    merged_fact.merge_into_fact(spark, store, records(spark, (3.0, 3.0, "20160301", "TX")))
    after = files(store)
    assert before and {path for path in before if before[path] == after.get(path)} == set(before)
    assert set(after) > set(before)
    for month in (JANUARY, FEBRUARY, [(3.0, 3.0, "20160301", "TX")]):
        merged_fact.merge_into_fact(spark, store, records(spark, *month))
    assert files(store) == after


def test_a_merge_stores_each_row_once(spark):
    """The fact and the change feed are read from the same rows."""
    store = new_work_dir(spark, "fact")
    merged_fact.merge_into_fact(spark, store, records(spark, *JANUARY, *FEBRUARY))
    stored = [path for path in files(store) if "_commit" not in path]
    assert spark.read.parquet(*stored).count() == 3 == len(feed(spark, store)) == len(fact(spark, store))


def test_the_months_of_a_record_are_merged_where_they_were_gathered(spark):
    """One shuffle brings the rows together; neither merging nor storing them needs another."""
    versions = merged_fact.month_versions(records(spark, *JANUARY, *MARCH))
    none = spark.createDataFrame([], merged_fact.STORED["fact"][0]).where("false")
    plan = merged_fact.successive_states(none, versions)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_a_first_merge_shuffles_its_rows_once(spark):
    raw, store = records(spark, *JANUARY, *MARCH), new_work_dir(spark, "fact")
    states = merged_fact.successive_states(merged_fact._known(spark, store, raw, store), merged_fact.month_versions(raw))
    assert states._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_an_older_month_never_replaces_a_newer_version(spark):
    store = new_work_dir(spark, "fact")
    for month in (MARCH, FEBRUARY, JANUARY):
        merged_fact.merge_into_fact(spark, store, records(spark, *month))
    assert fact(spark, store) == [(1, "CA"), (2, "NY"), (3, "TX"), (4, None)]


def test_a_stopped_merge_is_completed_by_the_next_one(spark, monkeypatch):
    store = new_work_dir(spark, "fact")
    merged_fact.merge_into_fact(spark, store, records(spark, *JANUARY, *FEBRUARY))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as broken:
        broken.setattr(merged_fact, "_put_in_place", stop)
        with pytest.raises(KeyboardInterrupt):
            merged_fact.merge_into_fact(spark, store, records(spark, *MARCH))
    assert fact(spark, store) == [(1, "CA"), (2, "NY"), (3, "NY")]
    merged_fact.merge_into_fact(spark, store, records(spark, *MARCH))
    assert feed(spark, store) == sorted(FEED, key=str)
    assert fact(spark, store) == [(1, "CA"), (2, "NY"), (3, "TX"), (4, None)]


def test_records_without_an_id_are_rejected_before_any_change(spark):
    store = new_work_dir(spark, "fact")
    merged_fact.merge_into_fact(spark, store, records(spark, *FEBRUARY))
    with pytest.raises(CheckFailed):
        merged_fact.merge_into_fact(spark, store, records(spark, (None, 3.0, None, "NY"), *JANUARY))
    assert fact(spark, store) == [(3, "NY")]
