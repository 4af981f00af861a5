"""Queries without an exact statement: checked against their error bounds,
against exact DuckDB results, or against a brute-force computation."""

import math

import numpy as np
import pytest

from lakeport.plans import arrival_reports as ar
from lakeport.plans import profiling
from tests.conftest import sf_dir

SF = ["sf0.01", "odd"]


def _cur(con, columns):
    return ar._current_sql(columns)


@pytest.mark.parametrize("sf", SF)
def test_distinct_flights_within_error(spark, duck, sf):
    con = duck(sf_dir(sf))
    exact = dict(con.execute(f"""WITH {_cur(con, ['i94port', 'airline', 'fltno'])}
        SELECT i94port, count(DISTINCT (airline, fltno)) FROM cur
        WHERE i94port IS NOT NULL AND airline IS NOT NULL AND fltno IS NOT NULL GROUP BY 1""").fetchall())
    got = {r[0]: r[1] for r in ar.approx_distinct_flights_by_port(spark, sf_dir(sf)).collect()}
    assert set(got) == set(exact)
    errs = [abs(got[p] - exact[p]) / exact[p] for p in exact]
    assert sum(e <= 0.10 for e in errs) >= 0.99 * len(errs)
    assert max(errs) <= 0.25
    assert all(abs(got[p] - exact[p]) <= 0.05 * exact[p] for p in exact if exact[p] < 50)


@pytest.mark.parametrize("sf", SF)
def test_distinct_records_by_month_within_two_percent(spark, duck, sf):
    con = duck(sf_dir(sf))
    exact = {(int(a), int(b)): (n, d) for a, b, n, d in con.execute(
        "SELECT i94yr, i94mon, count(*), count(DISTINCT cicid) FROM arrivals GROUP BY ALL").fetchall()}
    got = profiling.approx_distinct_records_by_month(spark, sf_dir(sf)).collect()
    assert len(got) == len(exact)
    for r in got:
        n, d = exact[(r.file_year, r.file_month)]
        assert r.n_rows == n
        assert abs(r.records_estimate - d) <= 0.02 * d


@pytest.mark.parametrize("sf", SF)
def test_stay_quantiles_rank_error(spark, duck, sf):
    con = duck(sf_dir(sf))
    rows = con.execute(f"""WITH {_cur(con, ['i94port', 'arrdate', 'depdate'])}
        SELECT i94port, CAST({ar._day_sql('depdate')} - {ar._day_sql('arrdate')} AS INTEGER) AS s FROM cur
        WHERE i94port IS NOT NULL""").fetchall()
    stays = {}
    for p, s in rows:
        if s is not None and s >= 0:
            stays.setdefault(p, []).append(s)
    got = ar.approx_stay_quantiles_by_port(spark, sf_dir(sf)).collect()
    assert {r.entry_port for r in got} == set(stays)
    for r in got:
        v = np.array(stays[r.entry_port])
        n = len(v)
        assert r.n_stays == n
        for q, x in ((0.5, r.p50_days), (0.9, r.p90_days)):
            assert x in set(v.tolist())
            assert (v < x).sum() <= (q + 0.01) * n
            assert (v <= x).sum() >= (q - 0.01) * n


@pytest.mark.parametrize("sf", SF)
def test_top_carriers_bounds(spark, duck, sf):
    con = duck(sf_dir(sf))
    counts = dict(con.execute(f"WITH {_cur(con, ['airline'])} SELECT airline, count(*) FROM cur GROUP BY 1").fetchall())
    total = sum(counts.values())
    counts.pop(None, None)
    got = {r.airline: r for r in ar.approx_top_carriers(spark, sf_dir(sf)).collect()}
    for a, c in counts.items():
        if c >= 0.015 * total:
            assert a in got
        if c < 0.005 * total:
            assert a not in got
    for a, r in got.items():
        assert abs(r.arrivals_estimate - counts[a]) <= 0.005 * total
        assert r.share == pytest.approx(r.arrivals_estimate / total)


@pytest.mark.parametrize("sf", SF)
def test_sample_size_and_months(spark, duck, sf):
    con = duck(sf_dir(sf))
    from lakeport.plans.lake import IMMIGRATION_TABLE_SQL
    per_month = dict(con.execute(
        f"SELECT month(arrival_date), count(*) FROM ({IMMIGRATION_TABLE_SQL}) GROUP BY 1").fetchall())
    n = sum(per_month.values())
    f = 0.05
    s = ar.arrivals_sample(spark, sf_dir(sf), f, seed=11)
    rows = s.collect()

    def bound(m):
        return 5 * math.sqrt(m * f * (1 - f)) + 1
    assert abs(len(rows) - f * n) <= bound(n)
    kept = {}
    for r in rows:
        m = r.arrival_date.month if r.arrival_date else None
        kept[m] = kept.get(m, 0) + 1
    for m, total in per_month.items():
        assert abs(kept.get(m, 0) - f * total) <= bound(total)
    again = ar.arrivals_sample(spark, sf_dir(sf), f, seed=11).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, again), key=str)
    assert s.subtract(ar.fact(spark, sf_dir(sf))).count() == 0


@pytest.mark.parametrize("sf", ["sf0.01"])
def test_forecast_matches_dense_least_squares(spark, sf):
    records = ar.current(spark, sf_dir(sf), ["i94port", "arrdate"])
    weekly = ar.weekly_port_counts(records).toPandas()
    # The last week counts only if records reach its Sunday.
    last_day = records.selectExpr("date_add(date '1960-01-01', cast(max(nullif(arrdate, double('NaN'))) AS int))").first()[0]
    weekly = weekly[[(last_day - start).days >= 6 for start in weekly.week_start]]
    last = weekly.week_start.max()
    got = ar.arrival_volume_forecast(spark, sf_dir(sf), 52, 4).toPandas()
    for port in weekly.entry_port.value_counts().index[:5]:
        w = weekly[weekly.entry_port == port]
        y = np.zeros(52)
        for ws, a in zip(w.week_start, w.arrivals):
            t = 51 - (last - ws).days // 7
            if 0 <= t < 52:
                y[t] = a
        slope, icpt = np.polyfit(np.arange(52), y, 1)
        for h in range(1, 5):
            want = max(icpt + slope * (51 + h), 0.0)
            row = got[(got.entry_port == port) & (got.weeks_ahead == h)]
            assert len(row) == 1
            assert row.forecast_arrivals.iloc[0] == pytest.approx(want, rel=1e-9, abs=1e-9)
