"""Hot keys: one record id, one port and one group of copies holding a third
of the rows (made-up records). Results stay exact, the latest versions fold
map-side before the shuffle, and the fact is grouped by tasks of bounded size."""

import pytest

from lakeport import schemas
from lakeport.operators import quality, transform
from lakeport.operators.records import latest_versions
from lakeport.plans import lake, tables


def _raw(spark, n=3000):
    names = schemas.ARRIVALS.fieldNames()
    rows = []
    for i in range(n):
        hot = i % 3 == 0
        v = {"cicid": -1.0 if hot else float(i), "i94yr": 2016.0, "i94mon": float(1 + i % 12),
             "i94port": "HOT" if hot else f"P{i % 50}", "arrdate": 20454.0 + (i % 300),
             "dtadfile": f"2016{1 + i % 12:02d}01"}
        rows.append(tuple(v.get(c) for c in names))
    copies = [rows[0]] * (n // 3)
    return spark.createDataFrame(rows + copies, schemas.ARRIVALS)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_record_and_copies_stay_exact_and_fold_map_side(spark):
    raw = _raw(spark)
    latest = latest_versions(raw, ["i94mon", "i94port"])
    hot = [r for r in latest.collect() if r.cicid == -1.0]
    assert len(hot) == 1 and hot[0].i94mon == max(1 + i % 12 for i in range(0, 3000, 3))
    assert latest.count() == 2000 + 1
    assert "partial_max" in _plan(latest)
    fact = tables.build_arrivals(raw)
    distinct = {(-1 if i % 3 == 0 else i, 1 + i % 12, i % 300, "HOT" if i % 3 == 0 else f"P{i % 50}") for i in range(3000)}
    assert fact.count() == len(distinct)
    plan = _plan(fact.groupBy("entry_port").count())
    assert plan.count("HashAggregate") >= 2


@pytest.mark.parametrize("build", [tables.build_arrivals, lambda raw: lake.merge_latest(lake.versioned_arrivals(raw))],
                         ids=["build_arrivals", "merge_latest"])
def test_tasks_that_group_the_fact_grow_in_number_and_not_in_size(spark, monkeypatch, build):
    raw, numbers = _raw(spark), []
    for rows_per_task in (4000, 100):
        monkeypatch.setattr(transform, "ROWS_PER_TASK", rows_per_task)
        fact = build(raw)
        numbers.append(fact.rdd.getNumPartitions())
        plan = _plan(fact)
        assert "Aggregate" not in plan[plan.rindex("Exchange"):]  # no task groups rows as they are read
    assert numbers[1] - numbers[0] == 4000 // 100 - 1


def test_the_keys_of_a_stored_table_are_grouped_in_bounded_tasks(spark, monkeypatch):
    monkeypatch.setattr(transform, "ROWS_PER_TASK", 10)
    rows = spark.createDataFrame([(k,) for k in range(200)] + [(7,), (None,)], "id int")
    report = quality.check_stored_key(rows, ["id"])
    assert {(r.check_name, r.n_rows, r.n_violations) for r in report.collect()} == {("not_null", 202, 1), ("unique", 202, 1)}
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert f", {202 // 10 + spark.sparkContext.defaultParallelism})" in plan
