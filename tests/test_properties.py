"""Properties on generated rows (all values made up by Hypothesis)."""

import datetime as dt
import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakeport import schemas
from lakeport.functions import from_epoch_days, parse_decimal, whole_int
from lakeport.operators import transform
from lakeport.plans import arrival_reports, tables

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

days = st.one_of(st.none(), st.just(float("nan")), st.floats(min_value=-30000, max_value=40000, allow_nan=False))


@SETTINGS
@given(st.lists(days, min_size=1, max_size=30))
def test_epoch_days_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "d double")
    got = [r[0] for r in df.select(from_epoch_days("d")).collect()]
    want = [None if v is None or math.isnan(v) else dt.date(1960, 1, 1) + dt.timedelta(days=math.floor(v))
            for v in values]
    assert got == want


rows = st.lists(st.tuples(st.integers(1, 40), st.sampled_from([1.0, 2.0, 3.0]),
                          st.one_of(st.none(), st.integers(20400, 20900).map(float)),
                          st.sampled_from(["AAA", "BBB", None])), min_size=0, max_size=40)


def raw_from(spark, recs):
    names = schemas.ARRIVALS.fieldNames()
    out = []
    for cicid, mon, arr, port in recs:
        v = {"cicid": float(cicid), "i94yr": 2016.0, "i94mon": mon, "arrdate": arr, "i94port": port}
        out.append(tuple(v.get(n) for n in names))
    return spark.createDataFrame(out, schemas.ARRIVALS)


@SETTINGS
@given(rows)
def test_weekly_counts_sum_to_fact_and_dedupe_is_idempotent(spark, recs):
    fact = tables.build_arrivals(raw_from(spark, recs))
    n = fact.count()
    weekly = arrival_reports.arrivals_by_calendar(fact, tables.build_dates(spark)).collect()
    assert sum(r["count"] for r in weekly) == n
    assert transform.dedupe(fact).count() == n


@SETTINGS
@given(rows)
def test_latest_versions_one_per_record(spark, recs):
    from lakeport.operators.records import latest_versions
    raw = raw_from(spark, recs)
    got = {r.cicid: r.i94mon for r in latest_versions(raw, ["i94mon", "i94port"]).collect()}
    want = {}
    for cicid, mon, _, _ in recs:
        want[float(cicid)] = max(want.get(float(cicid), 0.0), mon)
    assert got == want


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_value_functions_same_with_and_without_ansi(spark, ansi):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([("12.5", 1.9), ("n/a", float("nan")), (None, 3e12), (" 7 ", -0.5)], "t string, d double")
        got = [tuple(r) for r in df.select(parse_decimal("t"), whole_int("d")).collect()]
        assert got == [(12.5, 1), (None, None), (None, None), (7.0, 0)]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
