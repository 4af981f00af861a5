"""Edge cases on small rows built by the tests (all values are made up)."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from lakeport import schemas
from lakeport.functions import calendar_columns, from_epoch_days, parse_point, split_at
from lakeport.operators import codes, quality, transform
from lakeport.plans import arrival_reports, lake, merged_fact, tables
from lakeport.session import new_work_dir
from lakeport.sources import sinks

D = dt.date


def arrivals_rows(spark, rows):
    """Raw arrival rows from dicts; unspecified columns are NULL."""
    names = schemas.ARRIVALS.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.ARRIVALS)


def test_epoch_days(spark):
    vals = [20555.0, 20559.0, 20569.0, 0.0, -1.0, 3653.0, 1.9, -0.5, None, float("nan")]
    df = spark.createDataFrame([(v,) for v in vals], "d double")
    got = [r[0] for r in df.select(from_epoch_days("d")).collect()]
    assert got == [D(2016, 4, 11), D(2016, 4, 15), D(2016, 4, 25), D(1960, 1, 1), D(1959, 12, 31),
                   D(1970, 1, 1), D(1960, 1, 2), D(1959, 12, 31), None, None]


def test_fact_departure_default_and_dedupe(spark):
    base = {"cicid": 1.0, "i94yr": 2016.0, "i94mon": 4.0, "arrdate": 20559.0, "depdate": None, "i94res": 112.0,
            "fltno": "00076"}
    raw = arrivals_rows(spark, [dict(base, admnum=1.0), dict(base, admnum=2.0)])
    out = tables.build_arrivals(raw).collect()
    assert len(out) == 1 and out[0].departure_date == D(1960, 1, 1) and out[0].flight_number == "00076"
    keep_null = tables.build_arrivals(raw, missing_departure="null").collect()
    assert keep_null[0].departure_date is None


def test_calendar_parts(spark):
    df = spark.createDataFrame([(D(2019, 5, 2),), (D(2016, 1, 1),), (D(2019, 12, 30),)], "d date")
    rows = df.select(*[c.alias(n) for n, c in calendar_columns("d").items()]).collect()
    assert tuple(rows[0]) == (2, 18, 5, 2019, 5)
    assert (rows[1].week, rows[1].year) == (53, 2016)
    assert (rows[2].week, rows[2].year) == (1, 2019)
    assert tables.build_dates(spark).count() == 2224


def test_weekly_counts_keep_unmatched_dates(spark):
    raw = arrivals_rows(spark, [
        {"cicid": 1.0, "i94yr": 2016.0, "i94mon": 6.0, "arrdate": 20606.0},   # 2016-06-01, week 22
        {"cicid": 2.0, "i94yr": 2016.0, "i94mon": 6.0, "arrdate": 30000.0},   # far outside the calendar
        {"cicid": 3.0, "i94yr": 2016.0, "i94mon": 6.0, "arrdate": None}])
    got = {r.week: r["count"] for r in arrival_reports.arrivals_by_calendar(
        tables.build_arrivals(raw), tables.build_dates(spark)).collect()}
    assert got == {22: 1, None: 2}


def test_split_and_point(spark):
    df = spark.createDataFrame([("US-IA",), ("US",), ("US-U-A",)], "c string")
    assert [r[0] for r in df.select(split_at("c", "-", 1)).collect()] == ["IA", None, "U"]
    pts = spark.createDataFrame([("-70.25, 31.5",), ("n/a",), ("12.5",)], "c string")
    x, y = parse_point("c")
    assert [tuple(r) for r in pts.select(x, y).collect()] == [(-70.25, 31.5), (None, None), (12.5, None)]


def test_airports_keep_exact_country(spark):
    raw = spark.createDataFrame([
        ("A1", "small", "One", None, "NA", "US", "US-IA", None, None, None, None, "-70.25, 31.5"),
        ("A2", "small", "Two", None, "NA", "us", "US-IA", "X", None, None, None, "1, 2"),
        ("A3", "small", "Three", None, "NA", None, "US-IA", "X", None, None, None, "1, 2"),
        ("A1", "small", "One", None, "NA", "US", "US-IA", None, None, None, None, "-70.25, 31.5")],
        schemas.AIRPORT_CODES)
    out = tables.build_airports(raw).collect()
    assert len(out) == 1 and out[0].municipality == "NA" and out[0].coordinate_x == -70.25


def test_countries_keep_text(spark):
    raw = spark.createDataFrame([("Namibia", "NA"), ("Korea, Republic of", "KR"), ("Côte d'Ivoire", "CI"),
                                 ("Namibia", "NA")], schemas.COUNTRY_CODES)
    out = {r.country_name: r.country_code for r in tables.build_countries(raw).collect()}
    assert out == {"Namibia": "NA", "Korea, Republic of": "KR", "Côte d'Ivoire": "CI"}


def test_demographics_fill_and_dedupe(spark):
    row = ("City", "State", "41.5", "10", "11", "21", None, None, "2.5", "SA", "R1", "5")
    raw = spark.createDataFrame([row, row], schemas.CITY_DEMOGRAPHICS)
    out = tables.build_demographics(raw).collect()
    assert len(out) == 1 and out[0].foreign_born == 0 and out[0].id is not None


def test_fill_strings_only(spark):
    df = spark.createDataFrame([(None, None)], "s string, d double")
    r = transform.fill_missing(df, "NA").collect()[0]
    assert r.s == "NA" and r.d is None


def test_missing_and_duplicates(spark):
    df = spark.createDataFrame([(1.0, "x"), (float("nan"), None), (None, "y")], "d double, s string")
    got = {r.column_name: r.n_missing for r in quality.missing_profile(df).collect()}
    assert got == {"d": 2, "s": 1}
    three = spark.createDataFrame([(1, "a")] * 3, "a int, b string")
    assert quality.duplicate_count(three).collect()[0].n_duplicates == 2
    empty = spark.createDataFrame([], "a int")
    assert quality.duplicate_count(empty).collect()[0].n_duplicates == 0
    nan_rows = spark.createDataFrame([(float("nan"),), (float("nan"),), (None,), (None,)], "d double")
    assert quality.duplicate_count(nan_rows).collect()[0].n_distinct_rows == 2
    assert quality.distinct_count(spark.createDataFrame([(1,), (None,), (None,)], "a int"), "a").collect()[0][0] == 2


def test_key_checks(spark):
    one_null = spark.createDataFrame([(1,), (None,)], "k int")
    r = {x.check_name: x.passed for x in quality.check_key(one_null, ["k"]).collect()}
    assert r == {"not_null": False, "unique": True}
    two_null = spark.createDataFrame([(None,), (None,)], "k int")
    u = quality.check_unique(two_null, ["k"]).collect()[0]
    assert not u.passed and u.n_violations == 1
    empty = spark.createDataFrame([], "k int")
    r = {x.check_name: x.passed for x in quality.check_key(empty, ["k"]).unionByName(quality.check_not_empty(empty)).collect()}
    assert r == {"not_null": True, "unique": True, "not_empty": False}
    with pytest.raises(quality.CheckFailed):
        quality.enforce(quality.check_not_empty(empty))


def test_partition_values_round_trip(spark):
    path = new_work_dir(spark, "t") + "/p"
    df = spark.createDataFrame([(1, None), (2, ""), (3, "007"), (4, " RL"), (5, "  ")], "id int, s string")
    sinks.write_table(df, path, partition_by=["s"])
    back = sinks.read_table(spark, path, spark.createDataFrame([], "id int, s string").schema, ["s"])
    assert sorted(map(tuple, back.collect())) == [(1, None), (2, ""), (3, "007"), (4, " RL"), (5, "  ")]
    pruned = back.filter(F.col("s") == "007")
    assert [tuple(r) for r in pruned.collect()] == [(3, "007")]
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(s" in plan and "= 007)" in plan


def test_period_refresh_replaces_one_month(spark):
    path = new_work_dir(spark, "t") + "/fact"

    def month(m, cicids, dep):
        return arrivals_rows(spark, [{"cicid": float(c), "i94yr": 2016.0, "i94mon": float(m),
                                      "arrdate": 20500.0, "depdate": dep} for c in cicids])
    lake.refresh_months(month(1, [1, 2], 20501.0).unionByName(month(2, [3], 20502.0)), path)
    lake.refresh_months(month(2, [4, 5], 20503.0), path)
    lake.refresh_months(month(2, [4, 5], 20503.0), path)
    got = sorted((r.file_month, r.immi_id) for r in lake.read_periods(spark, path).collect())
    assert got == [(1, 1), (1, 2), (2, 4), (2, 5)]


# Invented label text in the layout of the code-label file.
LABELS = (
    "/* Lists for a test; not real codes */\r\n"
    "value i94cntyl\r\n"
    "   101 =  'ISLE D''ELM'\r\n"
    "   102 =  'INVALID: OLD'\r\n"
    "   103 =  'Collapsed (QU) 02/07'\r\n"
    "   104 =  'No Country Code (104)' ;\r\n"
    "/* VISA - purposes\r\n   1 = Business\r\n*/\r\n"
    "value $i94prtl\r\n"
    "\t'ELA'\t=\t'ELM, AZ (BPS)'\r\n"
    "\t'ELB'\t=\t'ELM AZ'\r\n"
    "\t'ELC '\t=\t'ELM,AZ'\r\n"
    "\t'ELD'\t=\t'ELM, MX'\r\n"
    "\t'ABC'\t=\t'Collapsed into ELA, AZ'\r\n"
    "\t'ABD'\t=\t'Collapsed (ABC) 06/15'\r\n"
    "\t'CY1'\t=\t'Collapsed into CY2, AZ'\r\n"
    "\t'CY2'\t=\t'Collapsed into CY1, AZ'\r\n"
    "\t'NX1'\t=\t'Collapsed into ZZZ, AZ'\r\n"
    "\t'UNK'\t=\t'UNKNOWN POE ELM'\r\n"
    ";\r\n"
    "value i94addrl\r\n"
    "\t'AZ'='ARIZONA'\r\n"
    "\t'99'='All Other Codes'\r\n"
    ";\r\n")


def label_df(spark, editions=(("ed1", LABELS),)):
    return spark.createDataFrame(list(editions), schemas.LABEL_FILES)


def test_label_catalog_edge_cases(spark):
    cat = {(r.format_name, r.code): r.label for r in codes.extract_labels(label_df(spark)).collect()}
    assert cat[("i94cntyl", "101")] == "ISLE D'ELM"
    assert cat[("$i94prtl", "ELC")] == "ELM,AZ"
    assert ("i94cntyl", "1") not in cat
    assert cat[("i94cntyl", "104")] == "No Country Code (104)"
    assert len(cat) == 16


def test_classify_and_locations(spark):
    cls = codes.classify_codes(codes.extract_labels(label_df(spark)))
    st = {r.code: (r.status, r.successor) for r in cls.collect()}
    assert st["102"] == ("invalid", None) and st["103"] == ("collapsed", None)
    assert st["104"] == ("unassigned", None) and st["UNK"] == ("unknown", None)
    assert st["ABC"] == ("collapsed", "ELA") and st["ABD"] == ("collapsed", "ABC")
    locs = {r.port_code: r.state for r in codes.port_locations(cls).collect()}
    assert locs == {"ELA": "AZ", "ELB": "AZ", "ELC": "AZ", "ELD": None}


def test_collapsed_chains(spark):
    from lakeport.plans.code_lists import resolve_collapsed
    cls = codes.classify_codes(codes.extract_labels(label_df(spark)))
    got = {r.port_code: (r.final_port, r.final_status, r.hops) for r in resolve_collapsed(cls).collect()}
    assert got["ABC"] == ("ELA", "valid", 1)
    assert got["ABD"] == ("ELA", "valid", 2)
    assert got["CY1"] == (None, None, 2) and got["CY2"] == (None, None, 2)
    assert got["NX1"] == ("ZZZ", None, 1)


def test_code_history_is_idempotent(spark):
    from lakeport.plans.code_lists import code_list_history_build
    ed2 = LABELS.replace("'ELM AZ'", "'ELM TOWN AZ'").replace("\t'ELD'\t=\t'ELM, MX'\r\n", "")
    files = label_df(spark, (("ed1", LABELS), ("ed2", ed2)))
    store = new_work_dir(spark, "hist")
    first = sorted(map(tuple, code_list_history_build(spark, files, store).collect()), key=str)
    again = sorted(map(tuple, code_list_history_build(spark, files, store).collect()), key=str)
    assert first == again
    rows = {(r[0], r[1], r[2]): r for r in first}
    assert rows[("$i94prtl", "ELB", "ed1")][3] == "ed1" and rows[("$i94prtl", "ELB", "ed2")][5] is True
    assert rows[("$i94prtl", "ELD", "ed1")][5] is False


def test_bucket_unknown_states(spark):
    df = spark.createDataFrame([("AZ",), ("az",), (None,), ("99",)], "arrival_state string")
    valid = spark.createDataFrame([("AZ",), ("99",)], "code string")
    got = [r[0] for r in codes.bucket_unknown(df, "arrival_state", valid).collect()]
    assert sorted(got, key=str) == sorted(["AZ", "99", None, "99"], key=str)


def test_city_counted_once(spark):
    from lakeport.plans.demographics import state_city_population
    rows = [("Elm", "S", "30", "50", "50", "100", None, "10", "2.0", "SA", "R1", "60"),
            ("Elm", "S", "30", "50", "50", "100", None, "10", "2.0", "SA", "R2", "40")]
    demo = tables.build_demographics(spark.createDataFrame(rows, schemas.CITY_DEMOGRAPHICS))
    r = state_city_population(demo).collect()[0]
    assert r.population == 100 and r.foreign_born == 10


def _sources(spark, dup_airport=False):
    arr = arrivals_rows(spark, [{"cicid": 1.0, "i94yr": 2016.0, "i94mon": 1.0, "arrdate": 20460.0, "dtadfile": "20160101"},
                                {"cicid": 1.0, "i94yr": 2016.0, "i94mon": 2.0, "arrdate": 20460.0, "depdate": 20470.0,
                                 "dtadfile": "20160201"}])
    ap = [("A1", "small", "One", None, "NA", "US", "US-IA", None, None, None, None, "1, 2")]
    if dup_airport:
        ap.append(("A1", "small", "Other name", None, "NA", "US", "US-IA", None, None, None, None, "1, 2"))
    return {
        "arrivals": arr,
        "airport_codes": spark.createDataFrame(ap, schemas.AIRPORT_CODES),
        "city_demographics": spark.createDataFrame(
            [("Elm", "S", "30", "50", "50", "100", None, "10", "2.0", "IA", "R1", "60")], schemas.CITY_DEMOGRAPHICS),
        "country_codes": spark.createDataFrame([("Namibia", "NA")], schemas.COUNTRY_CODES),
        "subdivisions": spark.createDataFrame([("US", "Iowa", "US-IA", "state")], schemas.SUBDIVISIONS),
    }


def test_build_lake_writes_nothing_on_failure_and_refuses_rerun(spark):
    out = new_work_dir(spark, "lake")
    with pytest.raises(quality.CheckFailed):
        lake.build_lake(spark, _sources(spark, dup_airport=True), out)
    assert not sinks.path_exists(spark, f"{out}/airport_table.parquet")
    summary = {r.table_name: r.n_rows for r in lake.build_lake(spark, _sources(spark), out).collect()}
    assert summary["immigration"] == 1 and summary["date"] == 2224
    with pytest.raises(FileExistsError):
        lake.build_lake(spark, _sources(spark), out)
    lake.build_lake(spark, _sources(spark), out, mode="overwrite")
    fact = spark.read.parquet(f"{out}/immigration_table.parquet").collect()
    assert fact[0].departure_date == D(1960, 1, 1) + dt.timedelta(days=20470)


def test_merge_any_grouping_same_result(spark, tmp_path):
    import os
    from tests.conftest import sf_dir
    raw = spark.read.schema(schemas.ARRIVALS).parquet(os.path.join(sf_dir("sf0.001"), "arrivals.parquet"))
    all_at_once = new_work_dir(spark, "m1")
    merged_fact.merge_into_fact(spark, all_at_once, raw)
    by_month = new_work_dir(spark, "m2")
    months = sorted({(r[0], r[1]) for r in raw.select("i94yr", "i94mon").distinct().collect()})
    for y, m in months + months[-2:]:
        merged_fact.merge_into_fact(spark, by_month, raw.filter((F.col("i94yr") == y) & (F.col("i94mon") == m)))
    a = sorted(map(tuple, merged_fact.read_merged(spark, all_at_once).collect()), key=str)
    b = sorted(map(tuple, merged_fact.read_merged(spark, by_month).collect()), key=str)
    assert a == b and len(a) == len({r[0] for r in a})


def test_plans_stay_native(spark):
    import os
    from tests.conftest import sf_dir
    folder = sf_dir("sf0.001")
    plan = lake.immigration_table(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    scan = lake.immigration_table(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in scan and "admnum" not in scan.split("ReadSchema")[1].split("\n")[0]
    weekly = arrival_reports.weekly_arrivals(spark, folder)
    weekly.collect()
    assert "BroadcastHashJoin" in weekly._jdf.queryExecution().executedPlan().toString()
    assert math.isfinite(1.0)


def test_duplicates_are_counted_without_moving_wide_rows(spark):
    nan = float("nan")
    rows = [("a", None, 0.0), ("a", None, -0.0), (None, "a", 0.0), ("a", "", 0.0), ("a", None, nan), ("a", None, nan),
            ("a", None, None), ('a","b', "c", 1.0), ("a", 'b","c', 1.0)]
    df = spark.createDataFrame(rows, "wide_text string, other string, number double")
    counted = quality.duplicate_count(df)
    assert tuple(counted.first()) == (9, 7, 2)
    found = {r.column_name: tuple(r)[2:] for r in quality.profile(df, "t").collect()}
    assert found == {"wide_text": (9, 1, 2), "other": (9, 5, 2), "number": (9, 3, 2)}
    for report in (counted, quality.profile(df, "t"), quality.check_no_duplicates(df)):
        plan = report._jdf.queryExecution().executedPlan().toString()
        keys = [line for line in plan.splitlines() if "hashpartitioning" in line]
        assert keys and not any("wide_text" in line for line in keys)
