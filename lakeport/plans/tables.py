"""Builders of the six lake tables (plus the city dimension) from raw inputs.

Each builder is a pure DataFrame -> DataFrame function; reading and writing
happen elsewhere, so the same builder serves batch, refresh and stream jobs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeport.functions.dates import SAS_EPOCH, calendar_columns, date_spine, from_epoch_days, parse_text_date
from lakeport.functions.values import parse_decimal, parse_point, split_at, whole_int, whole_long
from lakeport.operators.transform import cluster, dedupe, fill_missing, with_surrogate_key

HOME_COUNTRY = "US"
CALENDAR_START = "2015-12-01"
CALENDAR_END = "2022-01-01"

DEMOGRAPHIC_COLUMNS = [
    "city_name", "state_code", "median_age", "male_population", "female_population",
    "total_population", "foreign_born", "avg_household_size", "race", "race_population"]


def arrival_columns(missing_departure: str = "epoch") -> dict:
    """The 14 fact columns, converted from the raw record.

    ``missing_departure='epoch'`` turns a missing departure into 1960-01-01,
    as the published fact does; ``'null'`` keeps it missing.
    """
    dep_default = SAS_EPOCH if missing_departure == "epoch" else None
    return {
        "immi_id": whole_long("cicid"),
        "residency": whole_int("i94res"),
        "entry_port": F.col("i94port"),
        "arrival_date": from_epoch_days("arrdate"),
        "transportation": whole_int("i94mode"),
        "arrival_state": F.col("i94addr"),
        "departure_date": from_epoch_days("depdate", missing=dep_default),
        "age": whole_int("i94bir"),
        "travel_purpose": whole_int("i94visa"),
        "birth_year": whole_int("biryear"),
        "gender": F.col("gender"),
        "airline": F.col("airline"),
        "flight_number": F.col("fltno"),
        "visa_type": F.col("visatype"),
    }


def arrival_rows(raw: DataFrame, missing_departure: str = "epoch") -> DataFrame:
    """Raw records as fact rows, one per input row (no dedupe)."""
    return raw.select(*[c.alias(n) for n, c in arrival_columns(missing_departure).items()])


def build_arrivals(raw: DataFrame, missing_departure: str = "epoch") -> DataFrame:
    """The arrival fact: dates converted, 14 of 28 columns renamed, whole-row
    duplicates removed. Rows differing only in dropped columns merge; a record
    corrected in a later file keeps both versions."""
    rows = arrival_rows(raw, missing_departure)
    return dedupe(cluster(rows, *rows.columns))


def conform_arrivals(raw: DataFrame) -> DataFrame:
    """All 28 raw columns with conformed types: ids bigint, codes and counts
    int by whole part, day numbers and text dates as dates, NaN as NULL, other
    text unchanged."""
    ints = {"i94yr", "i94mon", "i94cit", "i94res", "i94mode", "i94bir", "i94visa", "count", "biryear"}
    out = []
    for c in raw.columns:
        if c in ("cicid", "admnum"):
            e = whole_long(c)
        elif c in ints:
            e = whole_int(c)
        elif c in ("arrdate", "depdate"):
            e = from_epoch_days(c)
        elif c == "dtadfile":
            e = parse_text_date(c, "yyyyMMdd")
        elif c == "dtaddto":
            e = parse_text_date(c, "MMddyyyy")
        else:
            e = F.col(c)
        out.append(e.alias(c))
    return raw.select(*out)


def build_airports(raw: DataFrame, country: str = HOME_COUNTRY) -> DataFrame:
    """Home-country airports: municipality filled with 'NA', coordinates split
    into two doubles, repeated rows removed."""
    x, y = parse_point("coordinates")
    shaped = (fill_missing(raw, {"municipality": "NA"})
              .filter(F.col("iso_country") == F.lit(country))
              .select(F.col("ident").alias("airport_id"), F.col("name").alias("airport_name"),
                      F.col("type").alias("airport_type"), F.col("iso_region").alias("region"),
                      "municipality", x.alias("coordinate_x"), y.alias("coordinate_y")))
    return dedupe(shaped)


def build_countries(raw: DataFrame) -> DataFrame:
    """Country list renamed, repeated rows removed; text kept exactly ('NA' is a code)."""
    return dedupe(raw.select(F.col("name").alias("country_name"), F.col("code").alias("country_code")))


def build_regions(raw: DataFrame, country: str = HOME_COUNTRY) -> DataFrame:
    """Home-country subdivisions with the state code split out of ``CC-SUB``."""
    shaped = (raw.filter(F.col("country_code") == F.lit(country))
              .select(F.col("subdivision_name").alias("state_name"),
                      split_at("code", "-", 1).alias("state_code"),
                      "country_code", F.col("code").alias("country_state")))
    return dedupe(shaped)


def demographic_rows(raw: DataFrame) -> DataFrame:
    """City-by-race rows with typed numbers; text NULL -> 'NA', number NULL -> 0."""
    def whole(c):
        return whole_int(parse_decimal(c))
    typed = raw.select(
        F.col("city").alias("city_name"), "state_code",
        parse_decimal("median_age").alias("median_age"),
        whole("male_population").alias("male_population"),
        whole("female_population").alias("female_population"),
        whole("total_population").alias("total_population"),
        whole("foreign_born").alias("foreign_born"),
        parse_decimal("average_household_size").alias("avg_household_size"),
        "race", whole("count").alias("race_population"))
    filled = fill_missing(typed, {
        "city_name": "NA", "state_code": "NA", "race": "NA",
        "median_age": 0.0, "avg_household_size": 0.0, "male_population": 0,
        "female_population": 0, "total_population": 0, "foreign_born": 0, "race_population": 0})
    return filled


def build_demographics(raw: DataFrame) -> DataFrame:
    """Demographics fact: one row per distinct typed row, with a repeatable
    64-bit id hashed from the row."""
    return with_surrogate_key(dedupe(demographic_rows(raw)), "id", DEMOGRAPHIC_COLUMNS)


def build_dates(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """Calendar: date, day, ISO week, month, year, weekday (1 Sunday .. 7 Saturday)."""
    spine = date_spine(spark, start, end)
    return spine.select("date", *[c.alias(n) for n, c in calendar_columns("date").items()])


def city_rows(raw: DataFrame) -> DataFrame:
    """One row per city (city, state_code) with the largest non-NULL value of
    each number over its race rows (totals repeat on every race row)."""
    def num(c):
        return F.max(parse_decimal(c))
    return raw.groupBy(F.col("city").alias("city_name"), "state_code").agg(
        num("median_age").alias("median_age"),
        num("total_population").alias("total_population"),
        num("male_population").alias("male_population"),
        num("female_population").alias("female_population"),
        num("number_of_veterans").alias("veterans"),
        num("foreign_born").alias("foreign_born"),
        num("average_household_size").alias("avg_household_size"))


def state_names(regions: DataFrame) -> DataFrame:
    """One name per state code; NULL when the region rows disagree."""
    n_values = F.count_distinct("state_name") + F.max(F.col("state_name").isNull().cast("int"))
    return (regions.groupBy("state_code")
            .agg(F.when(n_values == 1, F.max("state_name")).alias("state_name")))


def build_cities(demographics_raw: DataFrame, subdivisions_raw: DataFrame,
                 country: str = HOME_COUNTRY) -> DataFrame:
    """City dimension: one row per city with its totals, state name and a
    stable 64-bit id hashed from (city, state_code)."""
    cities = city_rows(demographics_raw)
    names = state_names(build_regions(subdivisions_raw, country))
    big = T.LongType()
    return (cities.join(names, "state_code", "left")
            .select(F.xxhash64("city_name", "state_code").alias("city_id"), "city_name", "state_code",
                    "state_name", "median_age",
                    F.col("total_population").try_cast(big).alias("total_population"),
                    F.col("male_population").try_cast(big).alias("male_population"),
                    F.col("female_population").try_cast(big).alias("female_population"),
                    F.col("veterans").try_cast(big).alias("veterans"),
                    F.col("foreign_born").try_cast(big).alias("foreign_born"),
                    "avg_household_size"))


# DuckDB statement for the city dimension without its generated id (ids are
# xxhash64 values that DuckDB does not compute).
CITY_TABLE_NO_ID_SQL = r"""
WITH num AS (
  SELECT city, state_code,
    CASE WHEN regexp_full_match(regexp_replace(median_age, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(median_age, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS median_age,
    CASE WHEN regexp_full_match(regexp_replace(total_population, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(total_population, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS total_population,
    CASE WHEN regexp_full_match(regexp_replace(male_population, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(male_population, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS male_population,
    CASE WHEN regexp_full_match(regexp_replace(female_population, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(female_population, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS female_population,
    CASE WHEN regexp_full_match(regexp_replace(number_of_veterans, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(number_of_veterans, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS veterans,
    CASE WHEN regexp_full_match(regexp_replace(foreign_born, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(foreign_born, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS foreign_born,
    CASE WHEN regexp_full_match(regexp_replace(average_household_size, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(average_household_size, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS avg_household_size
  FROM city_demographics),
c AS (SELECT city AS city_name, state_code, max(median_age) AS median_age, max(total_population) AS total_population,
        max(male_population) AS male_population, max(female_population) AS female_population,
        max(veterans) AS veterans, max(foreign_born) AS foreign_born, max(avg_household_size) AS avg_household_size
      FROM num GROUP BY ALL),
r AS (SELECT DISTINCT subdivision_name AS state_name, string_split(code, '-')[2] AS state_code
      FROM subdivisions WHERE country_code = 'US'),
n AS (SELECT state_code, CASE WHEN count(DISTINCT state_name) + max(CASE WHEN state_name IS NULL THEN 1 ELSE 0 END) = 1
                          THEN max(state_name) END AS state_name FROM r GROUP BY state_code)
SELECT c.city_name, c.state_code, n.state_name, c.median_age, CAST(trunc(c.total_population) AS BIGINT) AS total_population,
  CAST(trunc(c.male_population) AS BIGINT) AS male_population, CAST(trunc(c.female_population) AS BIGINT) AS female_population,
  CAST(trunc(c.veterans) AS BIGINT) AS veterans, CAST(trunc(c.foreign_born) AS BIGINT) AS foreign_born, c.avg_household_size
FROM c LEFT JOIN n ON c.state_code = n.state_code
"""
