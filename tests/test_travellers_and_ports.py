"""Repeat visitors, busiest months and entry ports beside their places, on rows written by hand."""

from lakeport import schemas
from lakeport.plans import port_places, travellers

NAN = float("nan")


def arrivals(spark, *rows):
    """Rows of (record, file month, arrival day after 1 January 2016, residence, port)."""
    return spark.createDataFrame([
        tuple({"cicid": c, "i94yr": 2016.0, "i94mon": m, "arrdate": d if d is None else 20454.0 + d,
               "i94res": r, "i94port": p}.get(f.name) for f in schemas.ARRIVALS.fields)
        for c, m, d, r, p in rows], schemas.ARRIVALS)


def test_a_date_counts_once_whichever_source_it_is_in(spark):
    first = arrivals(spark, (1.0, 1.0, 0.0, 100.0, "A"), (1.0, 2.0, 3.0, 582.0, "A"), (1.0, 2.0, 3.0, 582.0, "A"),
                     (2.0, 1.0, 5.0, 582.0, "A"), (3.0, 1.0, None, 582.0, "A"), (4.0, 1.0, 5.0, NAN, "A"))
    later = spark.createDataFrame([
        (1, 1, 20457.9), (2, 1, 20460.0), (2, 1, 20460.0), (3, 2, 20459.0), (4, 3, NAN), (5, None, 20460.0),
        (6, 9, 20460.0), (7, 9, 20461.0), (8, 9, None)], "reentry_id bigint, cicid bigint, arrdate double")
    got = {r.residency: tuple(r)[1:] for r in travellers.repeat_visitors(first, later).collect()}
    # Record 1 came on two dates; 2 on one, in both sources; 3 on none; 9 is in one source only.
    assert got == {582: (3, 1, 3, 1 / 3), None: (2, 1, 3, 0.5)}


def test_busiest_months_keep_ties_and_tell_years_apart(spark, tmp_path):
    arrivals(spark, (1.0, 1.0, 0.0, None, "A"), (2.0, 1.0, 5.0, None, "A"), (3.0, 1.0, 31.0, None, "A"),
             (4.0, 1.0, 366.0, None, "A"), (5.0, 1.0, 40.0, None, None), (6.0, 1.0, 0.0, None, None),
             (7.0, 1.0, None, None, "B"), (8.0, 1.0, -1.0, None, "C")).write.parquet(f"{tmp_path}/arrivals.parquet")
    got = {tuple(r) for r in travellers.busiest_month_by_port(spark, str(tmp_path)).collect()}
    assert got == {("A", 2016, 1, 2), (None, 2016, 2, 1), (None, 2016, 1, 1), ("C", 2015, 12, 1)}


def test_places_are_linked_by_name_and_state(spark):
    ports = spark.createDataFrame([("NYC", "NEW YORK", "NY"), ("SJU", "SAN JOSÉ", "CA"), ("XXX", "NOWHERE", "CA")],
                                  "port_code string, place string, state string")
    records = spark.createDataFrame([("NYC", 582.0), (" NYC ", 582.0), ("NYC", 111.0), ("NYC", NAN), ("nyc", 1.0), (None, 1.0)],
                                    "i94port string, i94res double")
    cities = spark.createDataFrame(
        [("New York", "NY", 80, 8), ("New York", "NY", 90, 7), (" new york", "NY", 5, 1), ("New York", "TX", 1, 1),
         ("San José", "CA", 40, 4), ("San Jose", "CA", 7, 7)],
        "city_name string, state_code string, total_population int, foreign_born int")
    airports = spark.createDataFrame([("US-NY", "New York"), ("US-NY", "NEW YORK "), ("US-CA", "New York"), ("CA-NY", "New York")],
                                     "region string, municipality string")
    got = {tuple(r) for r in port_places.port_profile(ports, records, cities, airports).collect()}
    assert got == {("NYC", "NEW YORK", "NY", 4, 2, 95, 9, 2), ("SJU", "SAN JOSÉ", "CA", 0, 0, 40, 4, 0),
                   ("XXX", "NOWHERE", "CA", 0, 0, None, None, 0)}
