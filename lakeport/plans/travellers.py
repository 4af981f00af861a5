"""Reports on travellers: how often they come, and when most of them do."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeport.functions.dates import from_epoch_days
from lakeport.functions.values import whole_int, whole_long
from lakeport.operators.records import latest_versions
from lakeport.sources.raw import read_source


def repeat_visitors(arrivals: DataFrame, reentries: DataFrame) -> DataFrame:
    """Per country of residence, the visitors and those seen on two arrival dates or more.

    A visitor is a record id of either source. Residence and first arrival come from the
    id's current record; ids known from later entries only have none. Each (visitor, date)
    pair counts once, whichever source it is in and however often."""
    current = latest_versions(arrivals, ["i94res", "arrdate"])
    entries = current.select(whole_long("cicid").alias("cicid"), whole_int("i94res").alias("residency"),
                             from_epoch_days("arrdate").alias("day"))
    later = reentries.select("cicid", F.lit(None).cast("int").alias("residency"), from_epoch_days("arrdate").alias("day"))
    days = entries.union(later).where("cicid IS NOT NULL").groupBy("cicid", "day").agg(
        F.max("residency").alias("residency"))
    visitors = days.groupBy("cicid").agg(F.max("residency").alias("residency"), F.count("day").alias("visits"))
    return visitors.groupBy("residency").agg(
        F.count("*").alias("visitors"), F.count_if(F.col("visits") >= 2).alias("repeat_visitors"),
        F.sum("visits").alias("visits"), F.avg((F.col("visits") >= 2).cast("int")).alias("repeat_share"))


def repeat_visitors_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visitors seen on more than one arrival date, per country of residence."""
    return repeat_visitors(read_source(spark, source_dir, "arrivals"), read_source(spark, source_dir, "reentries"))


def busiest_month_by_port(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each entry port's calendar month with most arrivals by current records; ties all appear.

    Late records count in the month of their arrival, whichever file they came in."""
    current = latest_versions(read_source(spark, source_dir, "arrivals"), ["i94port", "arrdate"])
    day = from_epoch_days("arrdate")
    months = current.where(day.isNotNull()).groupBy(
        F.col("i94port").alias("entry_port"), F.year(day).alias("year"), F.month(day).alias("month")).agg(
        F.count("*").alias("arrivals"))
    most = F.max("arrivals").over(Window.partitionBy("entry_port"))
    return months.withColumn("most", most).where("arrivals = most").drop("most")


_CURRENT_SQL = """
current AS (
  SELECT * FROM arrivals
  QUALIFY row_number() OVER (PARTITION BY cicid ORDER BY i94yr DESC, i94mon DESC, dtadfile DESC NULLS LAST, {ties}) = 1)"""
_DAY_SQL = "CASE WHEN NOT isnan(arrdate) THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END"

REPEAT_VISITORS_BY_COUNTRY_SQL = f"""
WITH {_CURRENT_SQL.format(ties="i94res DESC NULLS LAST, arrdate DESC NULLS LAST")},
entries AS (
  SELECT CAST(cicid AS BIGINT) AS cicid, CASE WHEN NOT isnan(i94res) THEN CAST(trunc(i94res) AS INTEGER) END AS residency,
    {_DAY_SQL} AS day FROM current
  UNION ALL SELECT cicid, NULL, {_DAY_SQL} FROM reentries WHERE cicid IS NOT NULL),
visitors AS (SELECT cicid, max(residency) AS residency, count(DISTINCT day) AS visits FROM entries GROUP BY cicid)
SELECT residency, count(*) AS visitors, count(*) FILTER (WHERE visits > 1) AS repeat_visitors,
  CAST(sum(visits) AS BIGINT) AS visits, count(*) FILTER (WHERE visits > 1) / count(*) AS repeat_share
FROM visitors GROUP BY residency
"""

BUSIEST_MONTH_BY_PORT_SQL = f"""
WITH {_CURRENT_SQL.format(ties="i94port DESC NULLS LAST, arrdate DESC NULLS LAST")},
months AS (
  SELECT i94port AS entry_port, CAST(year({_DAY_SQL}) AS INTEGER) AS year, CAST(month({_DAY_SQL}) AS INTEGER) AS month,
    count(*) AS arrivals
  FROM current WHERE {_DAY_SQL} IS NOT NULL GROUP BY ALL)
SELECT * FROM months QUALIFY arrivals = max(arrivals) OVER (PARTITION BY entry_port)
"""
