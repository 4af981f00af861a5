"""Reports joining arrivals to city demographics and to the airport and
state dimensions.

City totals repeat on every race row of a city, so each city is first reduced
to one row (its largest value per field) before any state total is summed.
Both facts are aggregated to the state before they meet, so the join sees one
row per state (or per state and race), never one row per arrival.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeport.plans.tables import build_airports, build_arrivals, build_demographics, build_regions, city_rows
from lakeport.sources.raw import read_source


def state_city_population(demographics: DataFrame) -> DataFrame:
    """Per state: population and foreign-born summed over its cities, each
    city (city_name, state_code) counted once with its largest values."""
    cities = demographics.groupBy("city_name", "state_code").agg(
        F.max("total_population").alias("_pop"), F.max("foreign_born").alias("_fb"))
    return cities.groupBy("state_code").agg(
        F.sum("_pop").cast("bigint").alias("population"), F.sum("_fb").cast("bigint").alias("foreign_born"))


def arrivals_vs_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per destination state and race group: fact rows beside population,
    foreign-born share and race share."""
    return state_race_arrivals(build_arrivals(read_source(spark, source_dir, "arrivals")),
                               build_demographics(read_source(spark, source_dir, "city_demographics")))


def state_race_arrivals(fact: DataFrame, demo: DataFrame) -> DataFrame:
    """Rows of ``fact`` per destination state beside the race groups of its cities."""
    states = state_city_population(demo)
    races = demo.groupBy("state_code", "race").agg(F.sum("race_population").cast("bigint").alias("race_population"))
    arrivals = (fact.groupBy(F.col("arrival_state").alias("state_code")).agg(F.count(F.lit(1)).alias("_n")))
    out = races.join(states, "state_code", "left").join(arrivals, "state_code", "left")
    pop = F.col("population")
    return out.select(
        "state_code", "race", F.coalesce("_n", F.lit(0)).cast("bigint").alias("arrivals"), "population",
        "foreign_born", F.when(pop != 0, F.col("foreign_born") / pop).alias("foreign_born_share"),
        "race_population", F.when(pop != 0, F.col("race_population") / pop).alias("race_share"))


def airline_origin_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows per destination state, carrier and residence, beside the
    state's city population (NULL without demographics)."""
    return state_airline_origins(build_arrivals(read_source(spark, source_dir, "arrivals")),
                                 build_demographics(read_source(spark, source_dir, "city_demographics")))


def state_airline_origins(fact: DataFrame, demo: DataFrame) -> DataFrame:
    """Rows of ``fact`` per destination state, carrier and residence, beside the state's people."""
    pop = state_city_population(demo).select(F.col("state_code").alias("_state"), "population")
    flows = fact.groupBy("arrival_state", "airline", "residency").agg(F.count(F.lit(1)).alias("arrivals"))
    j = flows.join(pop, flows["arrival_state"] == pop["_state"], "left")
    return j.select("arrival_state", "airline", "residency", "arrivals", F.col("population").alias("state_population"))


def state_demographics_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """State totals from city demographics, each city counted once; median
    age is the population-weighted mean over cities with both values."""
    cities = city_rows(read_source(spark, source_dir, "city_demographics"))
    both = F.col("median_age").isNotNull() & F.col("total_population").isNotNull()
    weight = F.sum(F.when(both, F.col("total_population")))
    return cities.groupBy("state_code").agg(
        F.count(F.lit(1)).alias("cities"),
        F.sum("total_population").cast("bigint").alias("population"),
        F.sum("male_population").cast("bigint").alias("male"),
        F.sum("female_population").cast("bigint").alias("female"),
        F.sum("veterans").cast("bigint").alias("veterans"),
        F.sum("foreign_born").cast("bigint").alias("foreign_born"),
        F.when(weight != 0, F.sum(F.when(both, F.col("median_age") * F.col("total_population"))) / weight)
        .alias("median_age"))


RACE_GROUPS = ["Group A", "Group B", "Group C", "Group D", "Group E"]


def race_share_by_state(spark: SparkSession, source_dir: str, groups=tuple(RACE_GROUPS)) -> DataFrame:
    """Per state, the share of its city population in each listed race group
    (one column per group)."""
    from lakeport.functions.values import parse_decimal
    raw = read_source(spark, source_dir, "city_demographics").dropDuplicates()
    pop = (city_rows(raw).groupBy("state_code").agg(F.sum("total_population").alias("_pop")))
    people = (raw.filter(F.col("race").isin(list(groups)))
              .groupBy("state_code").pivot("race", list(groups)).agg(F.sum(parse_decimal("count"))))
    states = raw.select("state_code").distinct()
    j = states.join(pop, "state_code", "left").join(people, "state_code", "left")
    cols = []
    for g in groups:
        name = "group_" + g.split()[-1].lower()
        cols.append(F.when((F.col("_pop").isNotNull()) & (F.col("_pop") != 0), F.col(f"`{g}`") / F.col("_pop")).alias(name))
    return j.select("state_code", *cols)


def airports_per_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Home-country airports per state and airport type."""
    airports = build_airports(read_source(spark, source_dir, "airport_codes"))
    regions = build_regions(read_source(spark, source_dir, "subdivisions"))
    j = airports.join(regions, airports["region"] == regions["country_state"], "left")
    return j.groupBy("state_code", "state_name", "airport_type").agg(F.count(F.lit(1)).alias("airports"))


# ---------------------------------------------------------------------------
# DuckDB statements giving the same rows.


def _sql():
    from lakeport.plans.lake import AIRPORT_TABLE_SQL, DEMOGRAPHIC_ROWS_SQL, IMMIGRATION_TABLE_SQL, REGION_TABLE_SQL, _decimal_sql
    num = _decimal_sql
    cities = f"""cities AS (SELECT city AS city_name, state_code,
        max({num('median_age')}) AS median_age, max({num('total_population')}) AS total_population,
        max({num('male_population')}) AS male_population, max({num('female_population')}) AS female_population,
        max({num('number_of_veterans')}) AS veterans, max({num('foreign_born')}) AS foreign_born
      FROM city_demographics GROUP BY city, state_code)"""
    demo = f"demo AS ({DEMOGRAPHIC_ROWS_SQL})"
    states = """states AS (SELECT state_code, CAST(sum(p) AS BIGINT) AS population, CAST(sum(fb) AS BIGINT) AS foreign_born
      FROM (SELECT city_name, state_code, max(total_population) AS p, max(foreign_born) AS fb FROM demo GROUP BY ALL)
      GROUP BY state_code)"""
    out = {}
    out["arrivals_vs_demographics"] = f"""
WITH {demo}, {states}, fact AS ({IMMIGRATION_TABLE_SQL}),
races AS (SELECT state_code, race, CAST(sum(race_population) AS BIGINT) AS race_population FROM demo GROUP BY ALL),
a AS (SELECT arrival_state, count(*) AS n FROM fact GROUP BY arrival_state)
SELECT r.state_code, r.race, coalesce(a.n, 0) AS arrivals, s.population, s.foreign_born,
  CASE WHEN s.population <> 0 THEN s.foreign_born / s.population END AS foreign_born_share,
  r.race_population, CASE WHEN s.population <> 0 THEN r.race_population / s.population END AS race_share
FROM races r LEFT JOIN states s USING (state_code) LEFT JOIN a ON a.arrival_state = r.state_code
"""
    out["airline_origin_by_state"] = f"""
WITH {demo}, {states}, fact AS ({IMMIGRATION_TABLE_SQL})
SELECT f.arrival_state, f.airline, f.residency, count(*) AS arrivals, any_value(s.population) AS state_population
FROM fact f LEFT JOIN states s ON s.state_code = f.arrival_state
GROUP BY f.arrival_state, f.airline, f.residency
"""
    out["state_demographics_rollup"] = f"""
WITH {cities}
SELECT state_code, count(*) AS cities, CAST(sum(total_population) AS BIGINT) AS population,
  CAST(sum(male_population) AS BIGINT) AS male, CAST(sum(female_population) AS BIGINT) AS female,
  CAST(sum(veterans) AS BIGINT) AS veterans, CAST(sum(foreign_born) AS BIGINT) AS foreign_born,
  CASE WHEN sum(total_population) FILTER (WHERE median_age IS NOT NULL AND total_population IS NOT NULL) <> 0
       THEN sum(median_age * total_population) FILTER (WHERE median_age IS NOT NULL AND total_population IS NOT NULL)
            / sum(total_population) FILTER (WHERE median_age IS NOT NULL AND total_population IS NOT NULL) END AS median_age
FROM cities GROUP BY state_code
"""
    group_cols = ", ".join(
        f"CASE WHEN p.pop IS NOT NULL AND p.pop <> 0 THEN sum({num('count')}) FILTER (WHERE race = '{g}') / p.pop END "
        f"AS group_{g.split()[-1].lower()}" for g in RACE_GROUPS)
    out["race_share_by_state"] = f"""
WITH d AS (SELECT DISTINCT * FROM city_demographics), {cities.replace('FROM city_demographics', 'FROM d')},
p AS (SELECT state_code, sum(total_population) AS pop FROM cities GROUP BY state_code)
SELECT d.state_code, {group_cols}
FROM d LEFT JOIN p USING (state_code) GROUP BY d.state_code, p.pop
"""
    out["airports_per_state"] = f"""
WITH a AS ({AIRPORT_TABLE_SQL}), r AS ({REGION_TABLE_SQL})
SELECT r.state_code, r.state_name, a.airport_type, count(*) AS airports
FROM a LEFT JOIN r ON a.region = r.country_state GROUP BY ALL
"""
    return out


_S = _sql()
ARRIVALS_VS_DEMOGRAPHICS_SQL = _S["arrivals_vs_demographics"]
AIRLINE_ORIGIN_BY_STATE_SQL = _S["airline_origin_by_state"]
STATE_DEMOGRAPHICS_ROLLUP_SQL = _S["state_demographics_rollup"]
RACE_SHARE_BY_STATE_SQL = _S["race_share_by_state"]
AIRPORTS_PER_STATE_SQL = _S["airports_per_state"]
