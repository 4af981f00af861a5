"""Reports over stored tables: they read the lake or the merged fact, never the raw files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeport.functions.dates import SAS_EPOCH
from lakeport.operators.codes import latest_edition
from lakeport.plans.arrival_reports import arrivals_by_calendar, busiest_weeks
from lakeport.plans.code_lists import top_origins
from lakeport.plans.demographics import state_airline_origins, state_race_arrivals
from lakeport.plans.lake import (
    AIRPORT_TABLE_SQL, DEMOGRAPHIC_ROWS_SQL, IMMIGRATION_MERGE_SQL, REGION_TABLE_SQL, build_tables, read_lake_table,
    store_lake,
)
from lakeport.plans.merged_fact import merge_into_fact, read_merged
from lakeport.session import new_work_dir
from lakeport.sources.raw import read_source

# Child table and column, parent table and column.
RELATIONSHIPS = [
    ("immigration", "arrival_date", "date", "date"),
    ("immigration", "arrival_state", "region", "state_code"),
    ("demographics", "state_code", "region", "state_code"),
    ("airport", "region", "region", "country_state"),
]


def weekly_arrivals(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Arrivals per ISO week number."""
    return arrivals_by_calendar(read_lake_table(spark, lake_dir, "immigration"), read_lake_table(spark, lake_dir, "date"))


def busiest_period_by_port(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each entry port's busiest ISO week, keeping ties."""
    return busiest_weeks(read_lake_table(spark, lake_dir, "immigration"))


def top_origin_countries(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The ten countries of residence with most arrivals, named by the lake's code lists."""
    return top_origins(read_lake_table(spark, lake_dir, "immigration"),
                       latest_edition(read_lake_table(spark, lake_dir, "code_list")))


def arrivals_vs_demographics(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Arrivals per destination state beside its race groups."""
    return state_race_arrivals(read_lake_table(spark, lake_dir, "immigration"),
                               read_lake_table(spark, lake_dir, "demographics"))


def airline_origin_by_state(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Arrivals per destination state, carrier and residence."""
    return state_airline_origins(read_lake_table(spark, lake_dir, "immigration"),
                                 read_lake_table(spark, lake_dir, "demographics"))


def relationship_check(spark: SparkSession, lake_dir: str, relationships=tuple(RELATIONSHIPS)) -> DataFrame:
    """How many rows of a stored lake have no partner, for each relationship.

    Child rows are counted per value and parent values taken once before they meet, so
    neither a frequent value nor a repeated parent multiplies rows. NULL has no partner
    and is counted apart. Text compares exactly."""
    report = None
    for child, column, parent, key in relationships:
        values = read_lake_table(spark, lake_dir, child).groupBy(F.col(column).alias("value")).count()
        known = read_lake_table(spark, lake_dir, parent).select(F.col(key).alias("value"), F.lit(True).alias("known"))
        orphan = F.col("value").isNotNull() & F.col("known").isNull()
        counts = values.join(known.distinct(), "value", "left").agg(*[
            F.coalesce(F.sum(rows), F.lit(0)).alias(name) for name, rows in (
                ("n_rows", F.col("count")), ("n_missing", F.when(F.col("value").isNull(), F.col("count"))),
                ("n_orphans", F.when(orphan, F.col("count"))), ("n_orphan_values", F.when(orphan, 1)))])
        row = counts.select(F.lit(child).alias("child_table"), F.lit(column).alias("child_column"),
                            F.lit(parent).alias("parent_table"), F.lit(key).alias("parent_column"), "*")
        report = row if report is None else report.union(row)
    return report


# Reports that take a stored lake's folder.
REPORTS = {
    "weekly_arrivals": weekly_arrivals,
    "busiest_period_by_port": busiest_period_by_port,
    "top_origin_countries": top_origin_countries,
    "arrivals_vs_demographics": arrivals_vs_demographics,
    "airline_origin_by_state": airline_origin_by_state,
    "relationship_check": relationship_check,
}


def lake_relationship_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store a lake, then check that its tables join."""
    lake_dir = new_work_dir(spark, "lake")
    sources = ("arrivals", "airport_codes", "city_demographics", "subdivisions")
    store_lake(spark, build_tables(spark, {name: read_source(spark, source_dir, name) for name in sources}), lake_dir)
    return relationship_check(spark, lake_dir)


def visitors_present(fact: DataFrame, start: str, end: str) -> DataFrame:
    """Per day from ``start`` to ``end`` and arrival state, the visitors present and arrived.

    A visitor is present from the arrival to the departure, both included, or for good
    without a departure (1960-01-01); without an arrival, or with a departure before it,
    on no day. Each stay gives two events, +1 and -1, summed over the days; those who came
    before ``start`` are carried in. States without visitors on a day have no row then."""
    first, stop = F.lit(start).cast("date"), F.date_add(F.lit(end).cast("date"), 1)
    left = F.when(F.col("departure_date") != F.lit(SAS_EPOCH).cast("date"), F.date_add("departure_date", 1))
    stays = (fact.select("arrival_state", "arrival_date", left.alias("left"))
             .where("arrival_date IS NOT NULL AND (left IS NULL OR left > arrival_date)")
             .groupBy("arrival_state", "arrival_date", "left").count())
    event = lambda day, change, arrived: F.struct(F.greatest(day, first).alias("day"), change.alias("change"),
                                                  arrived.cast("bigint").alias("arrived"))
    events = stays.select("arrival_state", F.inline(F.array(
        event(F.col("arrival_date"), F.col("count"), F.when(F.col("arrival_date") >= first, F.col("count")).otherwise(0)),
        event(F.coalesce("left", stop), -F.col("count"), F.lit(0)))))
    daily = events.where(F.col("day") < stop).groupBy("arrival_state", "day").agg(
        F.sum("change").alias("change"), F.sum("arrived").alias("arrived"))
    days = Window.partitionBy("arrival_state").orderBy("day")
    counted = daily.select("arrival_state", "day", "arrived", F.sum("change").over(days).alias("present"),
                           F.coalesce(F.lead("day").over(days), stop).alias("next")).where("present > 0")
    # The count holds until the next day with an event.
    return counted.select("*", F.explode(F.sequence("day", F.date_sub("next", 1))).alias("date")).select(
        "date", "arrival_state", "present", F.when(F.col("date") == F.col("day"), F.col("arrived")).otherwise(0).alias("arrived"))


def visitors_present_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the monthly files into a stored fact, then report from it the visitors in the
    country on every day of 2016."""
    store = new_work_dir(spark, "arrival_fact")
    merge_into_fact(spark, store, read_source(spark, source_dir, "arrivals"))
    return visitors_present(read_merged(spark, store), "2016-01-01", "2016-12-31")


VISITORS_PRESENT_BY_STATE_SQL = f"""
WITH fact AS ({IMMIGRATION_MERGE_SQL}),
days AS (SELECT CAST(t AS DATE) AS date FROM range(DATE '2016-01-01', DATE '2017-01-01', INTERVAL 1 DAY) r(t))
SELECT date, arrival_state, count(*) AS present, count(*) FILTER (WHERE arrival_date = date) AS arrived
FROM fact JOIN days ON date >= arrival_date AND (departure_date = DATE '1960-01-01' OR date <= departure_date)
GROUP BY date, arrival_state
"""

LAKE_RELATIONSHIP_CHECK_SQL = f"""
WITH immigration AS ({IMMIGRATION_MERGE_SQL}), airport AS ({AIRPORT_TABLE_SQL}), region AS ({REGION_TABLE_SQL}),
demographics AS ({DEMOGRAPHIC_ROWS_SQL}),
date AS (SELECT CAST(t AS DATE) AS date FROM range(DATE '2015-12-01', DATE '2022-01-02', INTERVAL 1 DAY) r(t))
""" + " UNION ALL ".join(f"""
SELECT '{child}' AS child_table, '{column}' AS child_column, '{parent}' AS parent_table, '{key}' AS parent_column,
  count(*) AS n_rows, count(*) FILTER (WHERE c.{column} IS NULL) AS n_missing,
  count(*) FILTER (WHERE c.{column} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)) AS n_orphans,
  count(DISTINCT c.{column}) FILTER (WHERE c.{column} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)) AS n_orphan_values
FROM {child} c""" for child, column, parent, key in RELATIONSHIPS)
