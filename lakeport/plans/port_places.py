"""Entry ports beside the places they lie in: their cities, airports and states.

Arrivals are counted per port before they meet any place, so no join multiplies them.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeport.functions.values import strip_ws, whole_int
from lakeport.operators.codes import port_locations
from lakeport.operators.records import latest_versions
from lakeport.plans.code_lists import _LOCATIONS_CTE, _WS, CATALOG_CTE, _cur_sql, current_catalog
from lakeport.plans.demographics import state_city_population
from lakeport.plans.lake import AIRPORT_TABLE_SQL, DEMOGRAPHIC_ROWS_SQL
from lakeport.plans.tables import build_airports, build_demographics
from lakeport.sources.raw import read_source


def same_name(name: str) -> Column:
    """A place name for comparison: case and outer white space don't count, accents do."""
    return F.lower(strip_ws(name))


def current_ports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Home-country ports of the current code lists: port_code, place and state."""
    return port_locations(current_catalog(spark, source_dir)).where("state IS NOT NULL").select(
        "port_code", "place", "state")


def port_profile(ports: DataFrame, records: DataFrame, demographics: DataFrame, airports: DataFrame) -> DataFrame:
    """One row per port with its arrivals and their countries, the people of the cities of
    its name in its state, and the airports there.

    ``records`` has i94port and i94res, one row per arrival. Cities and airports are each
    reduced to one row per name and state first."""
    arrivals = records.groupBy(strip_ws("i94port").alias("port_code")).agg(
        F.count("*").alias("arrivals"), F.count_distinct(whole_int("i94res")).alias("countries"))
    cities = (demographics.groupBy("city_name", "state_code")
              .agg(F.max("total_population").alias("population"), F.max("foreign_born").alias("foreign_born"))
              .groupBy(same_name("city_name").alias("name"), F.col("state_code").alias("state"))
              .agg(F.sum("population").alias("population"), F.sum("foreign_born").alias("foreign_born")))
    fields = airports.where("region LIKE 'US-%'").groupBy(
        same_name("municipality").alias("name"), F.substring("region", 4, 1000).alias("state")).agg(
        F.count("*").alias("airports"))
    found = (ports.withColumn("name", same_name("place")).join(arrivals, "port_code", "left")
             .join(cities, ["name", "state"], "left").join(fields, ["name", "state"], "left"))
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return found.select("port_code", "place", "state", zero("arrivals"), zero("countries"), "population",
                        "foreign_born", zero("airports"))


def port_city_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Home-country entry ports linked to their city and airports by name, beside their arrivals."""
    return port_profile(current_ports(spark, source_dir),
                        latest_versions(read_source(spark, source_dir, "arrivals"), ["i94port", "i94res"]),
                        build_demographics(read_source(spark, source_dir, "city_demographics")),
                        build_airports(read_source(spark, source_dir, "airport_codes")))


def port_state_race_composition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Race groups of each state beside the arrivals through the ports in that state.

    States with ports but without demographics have one row, whose race is NULL."""
    demographics = build_demographics(read_source(spark, source_dir, "city_demographics"))
    races = demographics.groupBy("state_code", "race").agg(F.sum("race_population").alias("race_population"))
    people = state_city_population(demographics).select("state_code", "population")
    records = latest_versions(read_source(spark, source_dir, "arrivals"), ["i94port"])
    arrivals = (records.groupBy(strip_ws("i94port").alias("port_code")).agg(F.count("*").alias("arrivals"))
                .join(current_ports(spark, source_dir), "port_code")
                .groupBy(F.col("state").alias("state_code")).agg(F.sum("arrivals").alias("arrivals")))
    # These windows hold one row per state, or per state and race, however many records there are.
    everywhere = Window.partitionBy(F.lit(0))
    arrivals = arrivals.withColumn("total", F.sum("arrivals").over(everywhere))
    found = (races.join(people, "state_code").join(arrivals, "state_code", "full")
             .withColumn("total", F.max("total").over(everywhere)))
    count = F.coalesce("arrivals", F.lit(0))
    return found.select("state_code", "race", count.alias("arrivals"), (count / F.col("total")).alias("arrivals_share"),
                        "population", "race_population",
                        F.when(F.col("population") != 0, F.col("race_population") / F.col("population")).alias("race_share"))


def _places_sql(columns: list) -> str:
    """Current records with ``columns``, ports of the current edition, and cities."""
    return f"""
WITH {CATALOG_CTE}, {_LOCATIONS_CTE}, {_cur_sql(columns)},
ports AS (SELECT port_code, place, state FROM locations
          WHERE state IS NOT NULL AND source = (SELECT max(file_name) FROM label_files)),
records AS (SELECT *, regexp_replace(i94port, {_WS}, '', 'g') AS port_code FROM cur),
demographics AS ({DEMOGRAPHIC_ROWS_SQL}),
cities AS (SELECT city_name, state_code, max(total_population) AS people, max(foreign_born) AS born_abroad
           FROM demographics GROUP BY ALL)"""


PORT_CITY_PROFILE_SQL = _places_sql(["i94port", "i94res"]) + f""",
airport AS ({AIRPORT_TABLE_SQL})
SELECT port_code, place, state,
  (SELECT count(*) FROM records r WHERE r.port_code = p.port_code) AS arrivals,
  (SELECT count(DISTINCT CASE WHEN NOT isnan(i94res) THEN i94res END) FROM records r WHERE r.port_code = p.port_code) AS countries,
  (SELECT CAST(sum(people) AS BIGINT) FROM cities c WHERE c.state_code = p.state
     AND lower(regexp_replace(c.city_name, {_WS}, '', 'g')) = lower(p.place)) AS population,
  (SELECT CAST(sum(born_abroad) AS BIGINT) FROM cities c WHERE c.state_code = p.state
     AND lower(regexp_replace(c.city_name, {_WS}, '', 'g')) = lower(p.place)) AS foreign_born,
  (SELECT count(*) FROM airport a WHERE a.region = 'US-' || p.state
     AND lower(regexp_replace(a.municipality, {_WS}, '', 'g')) = lower(p.place)) AS airports
FROM ports p
"""

PORT_STATE_RACE_COMPOSITION_SQL = _places_sql(["i94port"]) + """,
arrivals AS (SELECT state AS state_code, count(*) AS n FROM records JOIN ports USING (port_code) GROUP BY state),
races AS (SELECT state_code, race, CAST(sum(race_population) AS BIGINT) AS race_population FROM demographics GROUP BY ALL),
people AS (SELECT state_code, CAST(sum(people) AS BIGINT) AS population FROM cities GROUP BY ALL)
SELECT coalesce(r.state_code, a.state_code) AS state_code, race, coalesce(n, 0) AS arrivals,
  coalesce(n, 0) / (SELECT sum(n) FROM arrivals) AS arrivals_share, population, race_population,
  CASE WHEN population <> 0 THEN race_population / population END AS race_share
FROM races r JOIN people USING (state_code) FULL JOIN arrivals a ON a.state_code = r.state_code
"""
