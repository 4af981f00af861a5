"""Stored lake tables and the reports over them, on rows written by hand."""

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from lakeport import schemas
from lakeport.operators.quality import CheckFailed
from lakeport.plans import arrival_reports, code_lists, demographics, lake, stored_lake
from lakeport.session import new_work_dir
from lakeport.sources import raw
from tests.conftest import normalise, sf_dir


def table(spark, schema, *rows):
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields) for row in rows], schema)


def airport(ident, region, country="US"):
    return {"ident": ident, "name": "x", "type": "heliport", "iso_region": region, "iso_country": country}


def test_a_stored_table_has_its_check_and_its_folders(spark):
    folder = new_work_dir(spark, "lake")
    stored = lake.store_table(lake.build_airports(table(
        spark, schemas.AIRPORT_CODES, airport("A", "US-NY"), airport("A", "US-NY"), airport("B", "US-CA"))), "airport", folder)
    assert sorted(r.airport_id for r in stored.collect()) == ["A", "B"]
    path = lake.lake_path(folder, "airport").removeprefix("file:")
    assert {"region=US-NY", "region=US-CA"} <= set(os.listdir(path))
    checks = spark.read.parquet(f"{folder}/airport_checks").collect()
    assert {(r.check_name, r.column_name, r.n_rows, r.passed) for r in checks} == {
        ("not_null", "airport_id", 2, True), ("unique", "airport_id", 2, True)}


def test_a_failed_key_check_stops_the_write_unless_it_only_reports(spark):
    folder = new_work_dir(spark, "lake")
    twice = lake.build_airports(table(spark, schemas.AIRPORT_CODES, airport("A", "US-NY"), airport("A", "US-CA")))
    with pytest.raises(CheckFailed):
        lake.store_table(twice, "airport", folder)
    assert not os.path.exists(lake.lake_path(folder, "airport").removeprefix("file:"))
    assert not spark.read.parquet(f"{folder}/airport_checks").where("passed").where("check_name = 'unique'").count()
    versions = spark.createDataFrame([(1, 5), (1, 6)], "immi_id bigint, age int").select(*[
        F.col(f.name) if f.name in ("immi_id", "age") else F.lit(None).cast(f.dataType).alias(f.name)
        for f in schemas.IMMIGRATION.fields])
    assert lake.store_table(versions, "immigration", folder, enforced=False).count() == 2


def test_repeated_parents_count_a_child_once(spark):
    regions = [{"country_code": "US", "code": code, "subdivision_name": name}
               for code, name in (("US-NY", "New York"), ("US-NY", "Again"), ("US", "Country"), ("US-TX", "Texas"))]
    cities = [{"city": city, "state_code": state, "race": "A"} for city, state in (
        ("a", "NY"), ("b", "NY"), ("c", "ny"), ("d", "ny"), ("e", "CA"), ("f", None))]
    people = [{"cicid": float(k), "i94yr": 2016.0, "i94mon": 1.0, "i94addr": state, "arrdate": day} for k, (state, day) in
              enumerate([("NY", 20454.0), ("NY", None), (None, 20454.0), (" NY", 1.0)])]
    sources = {"subdivisions": table(spark, schemas.SUBDIVISIONS, *regions),
               "city_demographics": table(spark, schemas.CITY_DEMOGRAPHICS, *cities),
               "arrivals": table(spark, schemas.ARRIVALS, *people),
               "airport_codes": table(spark, schemas.AIRPORT_CODES, airport("A", "US-NY"), airport("B", "US-TX"))}
    folder = new_work_dir(spark, "lake")
    tables = lake.build_tables(spark, sources)
    # The region key would fail on the repeated code, so this lake is written without checks.
    for name, df in tables.items():
        lake.write_table(df, lake.lake_path(folder, name), partition_by=lake.PARTITIONS[name])
    report = {(r.child_table, r.child_column): tuple(r)[4:] for r in stored_lake.relationship_check(spark, folder).collect()}
    assert report == {("immigration", "arrival_date"): (4, 1, 1, 1), ("immigration", "arrival_state"): (4, 1, 1, 1),
                      # A missing state code is stored as 'NA'.
                      ("demographics", "state_code"): (6, 0, 4, 3), ("airport", "region"): (2, 0, 0, 0)}


def test_reports_on_a_stored_lake_equal_those_on_raw_files(spark):
    """A lake that holds the fact as the raw reports build it gives the same reports."""
    source, folder = sf_dir("sf0.001"), new_work_dir(spark, "lake")
    files = {name: raw.read_source(spark, source, name) for name in (
        "airport_codes", "city_demographics", "country_codes", "subdivisions", "label_files")}
    lake.store_lake(spark, lake.build_tables(spark, files), folder)
    lake.store_table(lake.build_arrivals(raw.read_source(spark, source, "arrivals")), "immigration", folder, enforced=False)
    for name, job in {"weekly_arrivals": arrival_reports, "busiest_period_by_port": arrival_reports,
                      "top_origin_countries": code_lists, "arrivals_vs_demographics": demographics,
                      "airline_origin_by_state": demographics}.items():
        stored = stored_lake.REPORTS[name](spark, folder).collect()
        assert stored and normalise(stored) == normalise(getattr(job, name)(spark, source).collect()), name


def test_visitors_stay_from_arrival_to_departure(spark):
    never = date(1960, 1, 1)
    stays = [("NY", date(2015, 12, 1), date(2016, 1, 2)), ("NY", date(2016, 1, 2), date(2016, 1, 2)),
             ("NY", date(2016, 1, 5), never), ("NY", date(2015, 1, 1), date(2015, 2, 1)), ("NY", None, never),
             ("NY", date(2016, 1, 4), date(2016, 1, 3)), (None, date(2016, 1, 6), date(2017, 5, 1)),
             ("CA", date(2016, 1, 7), never)]
    fact = spark.createDataFrame(stays, "arrival_state string, arrival_date date, departure_date date")
    got = stored_lake.visitors_present(fact, "2016-01-01", "2016-01-06")
    assert {(r.date.day, r.arrival_state): (r.present, r.arrived) for r in got.collect()} == {
        (1, "NY"): (1, 0), (2, "NY"): (2, 1), (5, "NY"): (1, 1), (6, "NY"): (1, 0), (6, None): (1, 1)}


def test_files_are_read_as_their_publishers_deliver_them(spark, tmp_path):
    """Line breaks, separators, quotes and white space belong to the text; 'NA' is a code."""
    (tmp_path / "countries.csv").write_text(
        'Name,Code\n"Korea, ""North""",KP\n"Côte\r\nd\'Ivoire",CI\n" Namibia ",NA\nback\\slash,\n"",X\n', newline="")
    (tmp_path / "cities.csv").write_text(
        ";".join(raw.HEADERS["city_demographics"]) + "\nCañon;Colorado;41.5;;;16400;;;2.18;CO;Group A;10\n", newline="")
    countries = raw.read_delimited(spark, str(tmp_path / "countries.csv"), "country_codes")
    assert [tuple(r) for r in countries.collect()] == [
        ('Korea, "North"', "KP"), ("Côte\r\nd'Ivoire", "CI"), (" Namibia ", "NA"), ("back\\slash", None), (None, "X")]
    city = raw.read_delimited(spark, str(tmp_path / "cities.csv"), "city_demographics").first()
    assert (city.city, city.male_population, city.total_population, city.state_code) == ("Cañon", None, "16400", "CO")
    (tmp_path / "other.csv").write_text("Code,Name\nKP,Korea\n")
    with pytest.raises(Exception, match="(?i)header"):
        raw.read_delimited(spark, str(tmp_path / "other.csv"), "country_codes").collect()
    (tmp_path / "labels").mkdir()
    (tmp_path / "labels" / "first edition.txt").write_text("value a\r\n 1 = 'é'\r\n;", newline="", encoding="utf-8")
    assert [tuple(r) for r in raw.read_label_files(spark, str(tmp_path / "labels")).collect()] == [
        ("first edition.txt", "value a\r\n 1 = 'é'\r\n;")]
