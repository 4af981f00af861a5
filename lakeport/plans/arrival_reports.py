"""Analytic reports over the arrival fact.

Two inputs recur. The *fact* is the arrival table as published (whole-row
deduplicated, so a corrected record counts once per version). *Current
records* keep only the latest version of each record (see
``lakeport.operators.records``). Every report aggregates before it joins, so
joins see one row per group, never one row per arrival.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeport.functions.dates import date_spine, from_epoch_days, parse_text_date
from lakeport.functions.values import is_missing, whole_int, whole_long
from lakeport.operators.records import latest_versions
from lakeport.operators.transform import fill_missing, preview, sample
from lakeport.plans.tables import build_arrivals, build_dates
from lakeport.schemas import ARRIVALS, IMMIGRATION_COLUMNS
from lakeport.sources.raw import read_source


def fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_arrivals(read_source(spark, source_dir, "arrivals"))


def arrivals_by_calendar(fact_df: DataFrame, dates: DataFrame, by=("week",), name: str = "count") -> DataFrame:
    """Left-join the fact to the calendar on the arrival date and count per
    calendar attribute. Arrivals without a calendar day (NULL date or outside
    the calendar) keep NULL attributes and are counted in a NULL group.

    The fact is first reduced to one row per arrival date (a partial
    aggregate), so the join sees at most one row per day."""
    daily = fact_df.groupBy("arrival_date").agg(F.count(F.lit(1)).alias("_n"))
    joined = daily.join(dates, daily["arrival_date"] == dates["date"], "left")
    return joined.groupBy(*by).agg(F.sum("_n").alias(name))


def weekly_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals per ISO week number over the calendar 2015-12-01..2022-01-01;
    years are merged and unmatched arrivals form a NULL week."""
    return arrivals_by_calendar(fact(spark, source_dir), build_dates(spark), ("week",))


# DuckDB statement over the raw tables that gives the same rows as weekly_arrivals.
FACT_SQL = """
SELECT DISTINCT
  CAST(trunc(cicid) AS BIGINT) AS immi_id,
  CASE WHEN isnan(i94res) THEN NULL ELSE CAST(trunc(i94res) AS INTEGER) END AS residency,
  i94port AS entry_port,
  CASE WHEN isnan(arrdate) THEN NULL ELSE DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END AS arrival_date,
  CASE WHEN isnan(i94mode) THEN NULL ELSE CAST(trunc(i94mode) AS INTEGER) END AS transportation,
  i94addr AS arrival_state,
  CASE WHEN depdate IS NULL OR isnan(depdate) THEN DATE '1960-01-01'
       ELSE DATE '1960-01-01' + CAST(floor(depdate) AS INTEGER) END AS departure_date,
  CASE WHEN isnan(i94bir) THEN NULL ELSE CAST(trunc(i94bir) AS INTEGER) END AS age,
  CASE WHEN isnan(i94visa) THEN NULL ELSE CAST(trunc(i94visa) AS INTEGER) END AS travel_purpose,
  CASE WHEN isnan(biryear) THEN NULL ELSE CAST(trunc(biryear) AS INTEGER) END AS birth_year,
  gender, airline, fltno AS flight_number, visatype AS visa_type
FROM arrivals
"""

WEEKLY_ARRIVALS_SQL = f"""
WITH fact AS ({FACT_SQL}),
cal AS (SELECT CAST(d AS DATE) AS date, CAST(weekofyear(d) AS INTEGER) AS week
        FROM range(DATE '2015-12-01', DATE '2022-01-02', INTERVAL 1 DAY) t(d))
SELECT cal.week, count(*) AS count
FROM fact LEFT JOIN cal ON fact.arrival_date = cal.date
GROUP BY cal.week
"""


# ---------------------------------------------------------------------------
# Shared pieces


def current(spark: SparkSession, source_dir: str, columns) -> DataFrame:
    """Current records (latest version per cicid) carrying only ``columns``."""
    return latest_versions(read_source(spark, source_dir, "arrivals"), columns)


def _day(c: str):
    return from_epoch_days(c)


def _day_sql(c: str) -> str:
    return f"(CASE WHEN isnan({c}) THEN NULL ELSE DATE '1960-01-01' + CAST(floor({c}) AS INTEGER) END)"


def _int_sql(c: str) -> str:
    return f"(CASE WHEN isnan({c}) THEN NULL ELSE CAST(trunc({c}) AS INTEGER) END)"


def _current_sql(columns) -> str:
    """DuckDB CTE ``cur``: the latest version per cicid, ties broken by the
    carried columns in order, highest first (NULL lowest), as the Spark side."""
    order = ["i94yr", "i94mon", "dtadfile"] + [c for c in columns if c not in ("i94yr", "i94mon", "dtadfile", "cicid")]
    keys = ", ".join(f'"{c}" DESC NULLS LAST' for c in order)
    return (f"cur AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER "
            f"(PARTITION BY cicid ORDER BY {keys}) AS _rn FROM arrivals) WHERE _rn = 1)")


def _with_total(df: DataFrame, value: str, name: str = "_total") -> DataFrame:
    """Attach the grand total of ``value`` to every row of a small aggregate
    through a one-row broadcast equi-join (no cross join, no global window)."""
    total = df.agg(F.sum(value).alias(name)).withColumn("_one", F.lit(1))
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one").drop("_one")


# ---------------------------------------------------------------------------
# Reports on current records

MONTHLY_PORT_COLS = ["i94port", "arrdate"]


def monthly_arrivals_by_port(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current records per entry port and calendar month of arrival (late
    records fall in their arrival month, not their file month)."""
    cur = current(spark, source_dir, MONTHLY_PORT_COLS)
    d = _day("arrdate")
    return (cur.groupBy(F.col("i94port").alias("entry_port"), F.year(d).alias("year"), F.month(d).alias("month"))
            .agg(F.count(F.lit(1)).alias("arrivals")))


MONTHLY_ARRIVALS_BY_PORT_SQL = f"""
WITH {_current_sql(MONTHLY_PORT_COLS)}
SELECT i94port AS entry_port, CAST(year({_day_sql('arrdate')}) AS INTEGER) AS year,
       CAST(month({_day_sql('arrdate')}) AS INTEGER) AS month, count(*) AS arrivals
FROM cur GROUP BY ALL
"""

MODE_LABELS = {1: "Air", 2: "Sea", 3: "Land", 9: "Not reported"}
PURPOSE_LABELS = {1: "Business", 2: "Pleasure", 3: "Student"}


def _label(c, labels: dict):
    return F.element_at(F.create_map(*[F.lit(x) for kv in labels.items() for x in kv]), c)


MODE_PURPOSE_COLS = ["i94mode", "i94visa"]


def arrivals_by_mode_and_purpose(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current records per travel mode and visa purpose, with readable labels."""
    cur = current(spark, source_dir, MODE_PURPOSE_COLS)
    g = (cur.groupBy(whole_int("i94mode").alias("transportation"), whole_int("i94visa").alias("travel_purpose"))
         .agg(F.count(F.lit(1)).alias("arrivals")))
    return g.select("transportation", _label(F.col("transportation"), MODE_LABELS).alias("mode_label"),
                    "travel_purpose", _label(F.col("travel_purpose"), PURPOSE_LABELS).alias("purpose_label"),
                    "arrivals")


ARRIVALS_BY_MODE_AND_PURPOSE_SQL = f"""
WITH {_current_sql(MODE_PURPOSE_COLS)},
g AS (SELECT {_int_sql('i94mode')} AS transportation, {_int_sql('i94visa')} AS travel_purpose, count(*) AS arrivals
      FROM cur GROUP BY ALL)
SELECT transportation,
  CASE transportation WHEN 1 THEN 'Air' WHEN 2 THEN 'Sea' WHEN 3 THEN 'Land' WHEN 9 THEN 'Not reported' END AS mode_label,
  travel_purpose,
  CASE travel_purpose WHEN 1 THEN 'Business' WHEN 2 THEN 'Pleasure' WHEN 3 THEN 'Student' END AS purpose_label,
  arrivals
FROM g
"""

STAY_COLS = ["visatype", "arrdate", "depdate"]


def _stay_days():
    """Departure day minus arrival day; NULL unless both day numbers are present."""
    return F.datediff(_day("depdate"), _day("arrdate"))


def stay_length_by_visa_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stay statistics per class of admission over current records with both
    days present and a non-negative stay. The median is the lower median,
    computed exactly from a per-group value histogram (partial aggregates
    merge, so a large class never sits whole in one task)."""
    cur = current(spark, source_dir, STAY_COLS)
    stays = cur.select(F.col("visatype").alias("visa_type"), _stay_days().alias("stay")).filter(F.col("stay") >= 0)
    return stays.groupBy("visa_type").agg(
        F.count(F.lit(1)).alias("records"),
        F.avg("stay").alias("avg_stay_days"),
        F.min("stay").alias("min_stay_days"),
        F.max("stay").alias("max_stay_days"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY stay)").cast("int").alias("median_stay_days"))


STAY_LENGTH_BY_VISA_TYPE_SQL = f"""
WITH {_current_sql(STAY_COLS)},
s AS (SELECT visatype AS visa_type, CAST({_day_sql('depdate')} - {_day_sql('arrdate')} AS INTEGER) AS stay FROM cur)
SELECT visa_type, count(*) AS records, avg(stay) AS avg_stay_days, min(stay) AS min_stay_days,
       max(stay) AS max_stay_days, CAST(quantile_disc(stay, 0.5) AS INTEGER) AS median_stay_days
FROM s WHERE stay >= 0 GROUP BY visa_type
"""

OVERSTAY_COLS = ["visatype", "dtaddto", "depdate"]


def overstay_records(spark: SparkSession, source_dir: str, as_of: str = "2016-12-31") -> DataFrame:
    """Current records that left after their admitted-until date, or had not
    left by ``as_of`` although that date had passed."""
    cur = current(spark, source_dir, OVERSTAY_COLS)
    until = parse_text_date("dtaddto", "MMddyyyy")
    dep = _day("depdate")
    asof = F.lit(as_of).cast("date")
    rows = cur.select(whole_long("cicid").alias("immi_id"), F.col("visatype").alias("visa_type"),
                      until.alias("admitted_until"), dep.alias("departure_date"))
    listed = rows.filter(F.col("admitted_until").isNotNull() & (
        (F.col("departure_date") > F.col("admitted_until"))
        | (F.col("departure_date").isNull() & (F.col("admitted_until") < asof))))
    return listed.withColumn(
        "days_over", F.datediff(F.coalesce("departure_date", asof), "admitted_until"))


OVERSTAY_RECORDS_SQL = f"""
WITH {_current_sql(OVERSTAY_COLS)},
r AS (SELECT CAST(cicid AS BIGINT) AS immi_id, visatype AS visa_type,
        CASE WHEN regexp_full_match(dtaddto, '[0-9]{{8}}') THEN try_strptime(dtaddto, '%m%d%Y')::DATE END AS admitted_until,
        {_day_sql('depdate')} AS departure_date FROM cur)
SELECT immi_id, visa_type, admitted_until, departure_date,
       CAST(coalesce(departure_date, DATE '2016-12-31') - admitted_until AS INTEGER) AS days_over
FROM r WHERE admitted_until IS NOT NULL
  AND (departure_date > admitted_until OR (departure_date IS NULL AND admitted_until < DATE '2016-12-31'))
"""

DEPARTURE_COLS = ["i94port", "depdate", "matflag"]


def departure_match_by_port(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per entry port: current records, those with a recorded departure, those
    matched ('M'), and the departed share."""
    cur = current(spark, source_dir, DEPARTURE_COLS)
    g = cur.groupBy(F.col("i94port").alias("entry_port")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(~is_missing("depdate")).alias("departed"),
        F.count_if(F.col("matflag") == "M").alias("matched"))
    return g.withColumn("departed_share", F.col("departed") / F.col("records"))


DEPARTURE_MATCH_BY_PORT_SQL = f"""
WITH {_current_sql(DEPARTURE_COLS)}
SELECT i94port AS entry_port, count(*) AS records,
       count(*) FILTER (WHERE depdate IS NOT NULL AND NOT isnan(depdate)) AS departed,
       count(*) FILTER (WHERE matflag = 'M') AS matched,
       (count(*) FILTER (WHERE depdate IS NOT NULL AND NOT isnan(depdate)))::DOUBLE / count(*) AS departed_share
FROM cur GROUP BY i94port
"""

VISA_MIX_COLS = ["i94res", "visatype"]


def visa_mix_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Admission classes per country of residence, as counts and shares."""
    cur = current(spark, source_dir, VISA_MIX_COLS)
    g = cur.groupBy(whole_int("i94res").alias("residency"), F.col("visatype").alias("visa_type")).agg(
        F.count(F.lit(1)).alias("arrivals"))
    # After the aggregate a residency holds one row per admission class, so
    # this window partition is bounded by the number of classes.
    w = Window.partitionBy("residency")
    return g.withColumn("share", F.col("arrivals") / F.sum("arrivals").over(w))


VISA_MIX_BY_COUNTRY_SQL = f"""
WITH {_current_sql(VISA_MIX_COLS)},
g AS (SELECT {_int_sql('i94res')} AS residency, visatype AS visa_type, count(*) AS arrivals FROM cur GROUP BY ALL)
SELECT residency, visa_type, arrivals, arrivals / sum(arrivals) OVER (PARTITION BY residency) AS share FROM g
"""

AGE_COLS = ["i94bir", "i94visa"]
AGE_BANDS = [(0, 17, "0-17"), (18, 34, "18-34"), (35, 54, "35-54"), (55, 74, "55-74"), (75, 110, "75-110")]


def age_band(c):
    """Age band by whole years, bounds included; 'unknown' for NULL, NaN, negative or above 110."""
    age = F.when(~F.isnan(c), F.floor(c))
    band = F.lit("unknown")
    for lo, hi, name in reversed(AGE_BANDS):
        band = F.when((age >= lo) & (age <= hi), F.lit(name)).otherwise(band)
    return band


def age_bands_by_purpose(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current records per age band and visa purpose."""
    cur = current(spark, source_dir, AGE_COLS)
    return (cur.groupBy(age_band(F.col("i94bir")).alias("age_band"), whole_int("i94visa").alias("travel_purpose"))
            .agg(F.count(F.lit(1)).alias("arrivals")))


AGE_BANDS_BY_PURPOSE_SQL = f"""
WITH {_current_sql(AGE_COLS)},
a AS (SELECT CASE WHEN isnan(i94bir) THEN NULL ELSE floor(i94bir) END AS age, i94visa FROM cur)
SELECT CASE WHEN age BETWEEN 0 AND 17 THEN '0-17' WHEN age BETWEEN 18 AND 34 THEN '18-34'
            WHEN age BETWEEN 35 AND 54 THEN '35-54' WHEN age BETWEEN 55 AND 74 THEN '55-74'
            WHEN age BETWEEN 75 AND 110 THEN '75-110' ELSE 'unknown' END AS age_band,
       {_int_sql('i94visa')} AS travel_purpose, count(*) AS arrivals
FROM a GROUP BY ALL
"""

GENDER_COLS = ["i94port", "gender"]


def gender_mix_by_port(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gender composition of current records per entry port."""
    cur = current(spark, source_dir, GENDER_COLS)
    g = F.col("gender")
    return cur.groupBy(F.col("i94port").alias("entry_port")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(g == "F").alias("female"),
        F.count_if(g == "M").alias("male"),
        F.count_if(g.isNotNull() & ~g.isin("F", "M")).alias("other"),
        F.count_if(g.isNull()).alias("missing"))


GENDER_MIX_BY_PORT_SQL = f"""
WITH {_current_sql(GENDER_COLS)}
SELECT i94port AS entry_port, count(*) AS records,
  count(*) FILTER (WHERE gender = 'F') AS female, count(*) FILTER (WHERE gender = 'M') AS male,
  count(*) FILTER (WHERE gender IS NOT NULL AND gender NOT IN ('F', 'M')) AS other,
  count(*) FILTER (WHERE gender IS NULL) AS missing
FROM cur GROUP BY i94port
"""

DAY_COLS = ["arrdate"]


def daily_arrivals_calendar(spark: SparkSession, source_dir: str, year: int = 2016) -> DataFrame:
    """Every day of a year with its ISO week, weekday and current records
    arriving that day (0 if none)."""
    cur = current(spark, source_dir, DAY_COLS)
    start, end = f"{year}-01-01", f"{year}-12-31"
    daily = (cur.select(_day("arrdate").alias("date"))
             .filter(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
             .groupBy("date").agg(F.count(F.lit(1)).alias("arrivals")))
    days = date_spine(spark, start, end)
    return (days.join(daily, "date", "left")
            .select("date", F.weekofyear("date").alias("week"), F.dayofweek("date").alias("weekday"),
                    F.coalesce("arrivals", F.lit(0)).cast("bigint").alias("arrivals")))


DAILY_ARRIVALS_CALENDAR_SQL = f"""
WITH {_current_sql(DAY_COLS)},
d AS (SELECT {_day_sql('arrdate')} AS date, count(*) AS n FROM cur GROUP BY ALL),
cal AS (SELECT CAST(t AS DATE) AS date FROM range(DATE '2016-01-01', DATE '2017-01-01', INTERVAL 1 DAY) r(t))
SELECT cal.date, CAST(weekofyear(cal.date) AS INTEGER) AS week, CAST(dayofweek(cal.date) + 1 AS INTEGER) AS weekday,
       coalesce(d.n, 0) AS arrivals
FROM cal LEFT JOIN d ON cal.date = d.date
"""


def arrivals_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current records per day of the week (1 Sunday .. 7 Saturday)."""
    cur = current(spark, source_dir, DAY_COLS)
    d = _day("arrdate")
    return (cur.filter(d.isNotNull()).groupBy(F.dayofweek(d).alias("weekday"))
            .agg(F.count(F.lit(1)).alias("arrivals")))


ARRIVALS_BY_WEEKDAY_SQL = f"""
WITH {_current_sql(DAY_COLS)}
SELECT CAST(dayofweek({_day_sql('arrdate')}) + 1 AS INTEGER) AS weekday, count(*) AS arrivals
FROM cur WHERE {_day_sql('arrdate')} IS NOT NULL GROUP BY ALL
"""

FLIGHT_COLS = ["airline", "fltno"]


def top_flights(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The k busiest (carrier, flight number) pairs by current records; ties
    by carrier then flight number. Planned as a top-k over the aggregate."""
    cur = current(spark, source_dir, FLIGHT_COLS)
    g = (cur.filter(F.col("airline").isNotNull() & F.col("fltno").isNotNull())
         .groupBy("airline", F.col("fltno").alias("flight_number")).agg(F.count(F.lit(1)).alias("arrivals")))
    top = g.orderBy(F.desc("arrivals"), "airline", "flight_number").limit(k)
    # The window sees only the k rows kept by the limit.
    w = Window.orderBy(F.desc("arrivals"), "airline", "flight_number")
    return top.select(F.row_number().over(w).alias("rank"), "airline", "flight_number", "arrivals")


TOP_FLIGHTS_SQL = f"""
WITH {_current_sql(FLIGHT_COLS)},
g AS (SELECT airline, fltno AS flight_number, count(*) AS arrivals FROM cur
      WHERE airline IS NOT NULL AND fltno IS NOT NULL GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY arrivals DESC, airline, flight_number) AS INTEGER) AS rank,
       airline, flight_number, arrivals
FROM g ORDER BY rank LIMIT 20
"""

CUBE_COLS = ["i94port", "i94mode", "i94visa"]


def port_mode_purpose_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts for every subset of (entry port, mode, purpose), with a level
    bit-mask telling a rolled-up NULL (bit set) from a NULL value."""
    cur = current(spark, source_dir, CUBE_COLS).select(
        F.col("i94port").alias("entry_port"), whole_int("i94mode").alias("transportation"),
        whole_int("i94visa").alias("travel_purpose"))
    # Counted first: the cube then copies one row per combination, not every record.
    counts = cur.groupBy("entry_port", "transportation", "travel_purpose").agg(F.count(F.lit(1)).alias("_n"))
    return (counts.cube("entry_port", "transportation", "travel_purpose")
            .agg(F.grouping_id().cast("int").alias("level"), F.sum("_n").alias("arrivals")))


PORT_MODE_PURPOSE_CUBE_SQL = f"""
WITH {_current_sql(CUBE_COLS)},
c AS (SELECT i94port AS entry_port, {_int_sql('i94mode')} AS transportation, {_int_sql('i94visa')} AS travel_purpose FROM cur)
SELECT entry_port, transportation, travel_purpose,
       CAST(grouping(entry_port, transportation, travel_purpose) AS INTEGER) AS level, count(*) AS arrivals
FROM c GROUP BY CUBE (entry_port, transportation, travel_purpose)
"""

PORT_DAY_COLS = ["i94port", "arrdate"]


def _port_days(spark, source_dir):
    cur = current(spark, source_dir, PORT_DAY_COLS)
    return (cur.select(F.col("i94port").alias("entry_port"), _day("arrdate").alias("arrival_date"))
            .filter(F.col("entry_port").isNotNull() & F.col("arrival_date").isNotNull()))


def rolling_7day_port_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per port and arrival day: records that day and over the 7 days ending
    that day. The range window runs on the daily aggregate, so a port's
    window partition holds at most one row per day."""
    daily = _port_days(spark, source_dir).groupBy("entry_port", "arrival_date").agg(
        F.count(F.lit(1)).alias("arrivals"))
    day_no = F.unix_date("arrival_date")
    w = Window.partitionBy("entry_port").orderBy(day_no).rangeBetween(-6, 0)
    return daily.withColumn("arrivals_7d", F.sum("arrivals").over(w))


ROLLING_7DAY_PORT_ARRIVALS_SQL = f"""
WITH {_current_sql(PORT_DAY_COLS)},
d AS (SELECT i94port AS entry_port, {_day_sql('arrdate')} AS arrival_date, count(*) AS arrivals FROM cur
      WHERE i94port IS NOT NULL AND {_day_sql('arrdate')} IS NOT NULL GROUP BY ALL)
SELECT a.entry_port, a.arrival_date, a.arrivals, CAST(sum(b.arrivals) AS BIGINT) AS arrivals_7d
FROM d a JOIN d b ON a.entry_port = b.entry_port AND b.arrival_date BETWEEN a.arrival_date - 6 AND a.arrival_date
GROUP BY a.entry_port, a.arrival_date, a.arrivals
"""


def _week_start(c):
    """Monday of the ISO week holding the date."""
    return F.date_sub(F.col(c), (F.dayofweek(c) + 5) % 7)


def week_over_week_port_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly current records per port (ISO weeks identified by their Monday)
    beside the previous week's count and the change."""
    weekly = (_port_days(spark, source_dir)
              .groupBy("entry_port", _week_start("arrival_date").alias("week_start"))
              .agg(F.count(F.lit(1)).alias("arrivals")))
    prev = weekly.select("entry_port", F.date_add("week_start", 7).alias("week_start"),
                         F.col("arrivals").alias("prev_arrivals"))
    out = weekly.join(prev, ["entry_port", "week_start"], "left")
    return out.select("entry_port", "week_start", "arrivals",
                      F.coalesce("prev_arrivals", F.lit(0)).cast("bigint").alias("prev_arrivals"),
                      (F.col("arrivals") - F.coalesce("prev_arrivals", F.lit(0))).cast("bigint").alias("change"))


WEEK_OVER_WEEK_PORT_CHANGE_SQL = f"""
WITH {_current_sql(PORT_DAY_COLS)},
w AS (SELECT i94port AS entry_port, CAST(date_trunc('week', {_day_sql('arrdate')}) AS DATE) AS week_start, count(*) AS arrivals
      FROM cur WHERE i94port IS NOT NULL AND {_day_sql('arrdate')} IS NOT NULL GROUP BY ALL)
SELECT a.entry_port, a.week_start, a.arrivals, coalesce(b.arrivals, 0) AS prev_arrivals,
       a.arrivals - coalesce(b.arrivals, 0) AS change
FROM w a LEFT JOIN w b ON a.entry_port = b.entry_port AND b.week_start = a.week_start - 7
"""

RESIDENCY_MONTH_COLS = ["i94res", "arrdate"]


def monthly_residency_pivot(spark: SparkSession, source_dir: str, year: int = 2016) -> DataFrame:
    """Current records per country of residence, one column per arrival month of a year."""
    cur = current(spark, source_dir, RESIDENCY_MONTH_COLS)
    d = _day("arrdate")
    rows = cur.filter(F.year(d) == year).select(whole_int("i94res").alias("residency"), F.month(d).alias("m"))
    months = list(range(1, 13))
    p = rows.groupBy("residency").pivot("m", months).agg(F.count(F.lit(1)))
    cols = [F.coalesce(F.col(str(m)), F.lit(0)).cast("bigint").alias(f"m{m:02d}") for m in months]
    out = p.select("residency", *cols)
    return out.withColumn("total", sum((F.col(f"m{m:02d}") for m in months), F.lit(0)).cast("bigint"))


MONTHLY_RESIDENCY_PIVOT_SQL = f"""
WITH {_current_sql(RESIDENCY_MONTH_COLS)},
r AS (SELECT {_int_sql('i94res')} AS residency, month({_day_sql('arrdate')}) AS m FROM cur
      WHERE year({_day_sql('arrdate')}) = 2016)
SELECT residency,
  {", ".join(f"count(*) FILTER (WHERE m = {m}) AS m{m:02d}" for m in range(1, 13))},
  count(*) AS total
FROM r GROUP BY residency
"""


# ---------------------------------------------------------------------------
# Fact reports: busiest week, preview, sample, filled strings


def busiest_period_by_port(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each entry port's busiest ISO week by fact rows, keeping ties."""
    return busiest_weeks(fact(spark, source_dir))


def busiest_weeks(fact_df: DataFrame) -> DataFrame:
    """Each entry port's ISO week (week-numbering year and week) with most fact
    rows; ties all appear. The per-port window runs on the weekly aggregate, so
    it holds at most one row per week of the port."""
    f = fact_df.filter(F.col("arrival_date").isNotNull())
    weekly = f.groupBy("entry_port", F.expr("extract(YEAROFWEEK FROM arrival_date)").cast("int").alias("week_year"),
                       F.weekofyear("arrival_date").alias("week")).agg(F.count(F.lit(1)).alias("arrivals"))
    w = Window.partitionBy("entry_port")
    return (weekly.withColumn("_top", F.max("arrivals").over(w)).filter(F.col("arrivals") == F.col("_top"))
            .drop("_top"))


BUSIEST_PERIOD_BY_PORT_SQL = f"""
WITH fact AS ({FACT_SQL}),
w AS (SELECT entry_port, CAST(isoyear(arrival_date) AS INTEGER) AS week_year, CAST(weekofyear(arrival_date) AS INTEGER) AS week,
             count(*) AS arrivals FROM fact WHERE arrival_date IS NOT NULL GROUP BY ALL)
SELECT * FROM w QUALIFY arrivals = max(arrivals) OVER (PARTITION BY entry_port)
"""

PREVIEW_ORDER = ["immi_id", "arrival_date", "departure_date"]


def arrivals_preview(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """The first n fact rows in a repeatable order (immi_id, arrival date,
    departure date, then the other columns; NULLs first), as a top-k."""
    return preview(fact(spark, source_dir), n, PREVIEW_ORDER)


def _preview_sql():
    order = PREVIEW_ORDER + [c for c in IMMIGRATION_COLUMNS if c not in PREVIEW_ORDER]
    return f"SELECT * FROM ({FACT_SQL}) ORDER BY {', '.join(c + ' ASC NULLS FIRST' for c in order)} LIMIT 20"


ARRIVALS_PREVIEW_SQL = _preview_sql()


def arrivals_sample(spark: SparkSession, source_dir: str, fraction: float = 0.05, seed: int = 7) -> DataFrame:
    """Bernoulli sample of the fact: each row kept independently with
    probability ``fraction``. A seed picks the same rows on any cluster."""
    rows = fact(spark, source_dir)
    return sample(rows, fraction, seed=seed, key=rows.columns)


def arrivals_fill_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw records with every missing text value replaced by 'NA'; numbers untouched."""
    return fill_missing(read_source(spark, source_dir, "arrivals"), "NA")


def _fill_sql():
    cols = [f'coalesce("{f.name}", \'NA\') AS "{f.name}"' if f.dataType.simpleString() == "string" else f'"{f.name}"'
            for f in ARRIVALS.fields]
    return f"SELECT {', '.join(cols)} FROM arrivals"


ARRIVALS_FILL_STRINGS_SQL = _fill_sql()


# ---------------------------------------------------------------------------
# Approximate reports: mergeable sketches, one pass, skew-safe


def approx_distinct_flights_by_port(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct (carrier, flight number) pairs per entry port over
    current records (HyperLogLog++ with relative standard deviation ``rsd``;
    near exact for small counts)."""
    cur = current(spark, source_dir, ["i94port", "airline", "fltno"])
    ok = cur.filter(F.col("i94port").isNotNull() & F.col("airline").isNotNull() & F.col("fltno").isNotNull())
    return ok.groupBy(F.col("i94port").alias("entry_port")).agg(
        F.approx_count_distinct(F.struct("airline", "fltno"), rsd).alias("flights_estimate"))


def approx_stay_quantiles_by_port(spark: SparkSession, source_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per entry port: exact number of non-negative stays and approximate
    median and 90th percentile (Greenwald-Khanna summaries, rank error at
    most 1/accuracy; the returned values are observed stays)."""
    cur = current(spark, source_dir, ["i94port", "arrdate", "depdate"])
    stays = (cur.select(F.col("i94port").alias("entry_port"), _stay_days().alias("stay"))
             .filter(F.col("entry_port").isNotNull() & (F.col("stay") >= 0)))
    q = F.percentile_approx("stay", [0.5, 0.9], accuracy)
    return stays.groupBy("entry_port").agg(F.count(F.lit(1)).alias("n_stays"), q.alias("_q")).select(
        "entry_port", "n_stays", F.col("_q")[0].cast("int").alias("p50_days"), F.col("_q")[1].cast("int").alias("p90_days"))


def approx_top_carriers(spark: SparkSession, source_dir: str, min_share: float = 0.01) -> DataFrame:
    """Carriers with at least ``min_share`` of current records. Counts come
    from one aggregate whose partial step folds each carrier map-side (so
    the counts are exact, well inside the allowed error); the total joins as
    a one-row broadcast."""
    cur = current(spark, source_dir, ["airline"])
    per = cur.groupBy("airline").agg(F.count(F.lit(1)).alias("arrivals_estimate"))
    with_total = _with_total(per, "arrivals_estimate", "_n")
    return (with_total.filter(F.col("airline").isNotNull())
            .withColumn("share", F.col("arrivals_estimate") / F.col("_n"))
            .filter(F.col("share") >= min_share).drop("_n"))


# ---------------------------------------------------------------------------
# Forecast


def weekly_port_counts(cur: DataFrame) -> DataFrame:
    """Current records per port and ISO week (identified by its Monday)."""
    d = _day("arrdate")
    return (cur.select(F.col("i94port").alias("entry_port"), d.alias("_d"))
            .filter(F.col("entry_port").isNotNull() & F.col("_d").isNotNull())
            .groupBy("entry_port", _week_start("_d").alias("week_start")).agg(F.count(F.lit(1)).alias("arrivals")))


def finished_weeks(weekly: DataFrame, last_day) -> DataFrame:
    """Weeks (from Monday) that end by ``last_day``, the last day with records. A week
    that has only begun would pull every trend down."""
    return weekly.filter(F.date_add("week_start", 6) <= F.lit(last_day).cast("date"))


def forecast_weekly(weekly: DataFrame, history_weeks: int = 52, horizon: int = 4) -> DataFrame:
    """Least-squares trend per port over the ``history_weeks`` weeks ending at
    the last week in the data (weeks without arrivals count as zero), then
    ``horizon`` weeks ahead; negative forecasts are floored at zero.

    Zero weeks add nothing to the sums of y and t*y, and the sums of t and t^2
    over the full window are closed-form, so no port-by-week grid is built:
    the fit is a single aggregate per port."""
    last = weekly.agg(F.max("week_start").alias("_last"))
    w = weekly.withColumn("_one", F.lit(1)).join(F.broadcast(last.withColumn("_one", F.lit(1))), "_one")
    t = (F.datediff("week_start", "_last") / 7 + (history_weeks - 1)).cast("int")
    hist = w.withColumn("t", t).filter(F.col("t") >= 0)
    n = float(history_weeks)
    st = n * (n - 1) / 2
    stt = (n - 1) * n * (2 * n - 1) / 6
    sums = hist.groupBy("entry_port").agg(
        F.sum("arrivals").alias("sy"), F.sum(F.col("t") * F.col("arrivals")).alias("sty"),
        F.first("_last").alias("_last"))
    slope = (F.lit(n) * F.col("sty") - F.lit(st) * F.col("sy")) / F.lit(n * stt - st * st)
    level = (F.col("sy") - slope * F.lit(st)) / F.lit(n)
    fit = sums.select("entry_port", "_last", slope.alias("slope"), level.alias("intercept"))
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    y = F.col("intercept") + F.col("slope") * (F.lit(history_weeks - 1) + F.col("h"))
    return ahead.select("entry_port", F.date_add("_last", F.col("h") * 7).alias("week_start"),
                        F.col("h").alias("weeks_ahead"), F.greatest(y, F.lit(0.0)).alias("forecast_arrivals"),
                        "slope")


def arrival_volume_forecast(spark: SparkSession, source_dir: str, history_weeks: int = 52, horizon: int = 4) -> DataFrame:
    """Weekly arrivals per entry port forecast ``horizon`` weeks past the last
    whole week of current records, from a linear trend over the past year."""
    cur = current(spark, source_dir, ["i94port", "arrdate"])
    last_day = cur.agg(F.max(_day("arrdate"))).first()[0]
    return forecast_weekly(finished_weeks(weekly_port_counts(cur), last_day), history_weeks, horizon)


OVERSTAY_RATE_COLS = ["i94res", "dtaddto", "depdate"]


def overstay_rate_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per country of residence: current records that departed, how many of
    those carry a real admitted-until date, how many left after it, and the
    overstay rate among them (NULL when none carry a date)."""
    cur = current(spark, source_dir, OVERSTAY_RATE_COLS)
    until = parse_text_date("dtaddto", "MMddyyyy")
    departed = ~is_missing("depdate")
    dated = departed & until.isNotNull()
    over = dated & (_day("depdate") > until)
    g = cur.groupBy(whole_int("i94res").alias("residency")).agg(
        F.count_if(departed).alias("departed"), F.count_if(dated).alias("with_admitted_until"),
        F.count_if(over).alias("overstayed"))
    rate = F.when(F.col("with_admitted_until") > 0, F.col("overstayed") / F.col("with_admitted_until"))
    return g.withColumn("overstay_rate", rate)


OVERSTAY_RATE_BY_COUNTRY_SQL = f"""
WITH {_current_sql(OVERSTAY_RATE_COLS)},
r AS (SELECT {_int_sql('i94res')} AS residency,
        depdate IS NOT NULL AND NOT isnan(depdate) AS departed,
        CASE WHEN regexp_full_match(dtaddto, '[0-9]{{8}}') THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END AS until,
        {_day_sql('depdate')} AS dep FROM cur)
SELECT residency, count(*) FILTER (WHERE departed) AS departed,
  count(*) FILTER (WHERE departed AND until IS NOT NULL) AS with_admitted_until,
  count(*) FILTER (WHERE departed AND until IS NOT NULL AND dep > until) AS overstayed,
  CASE WHEN count(*) FILTER (WHERE departed AND until IS NOT NULL) > 0
       THEN (count(*) FILTER (WHERE departed AND until IS NOT NULL AND dep > until))::DOUBLE
            / count(*) FILTER (WHERE departed AND until IS NOT NULL) END AS overstay_rate
FROM r GROUP BY residency
"""


PORT_PURPOSE_STAY_COLS = ["i94port", "i94visa", "arrdate", "depdate"]


def stay_length_by_port_and_purpose(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per entry port and visa purpose: current records with both days and a
    non-negative stay, their mean stay and exact lower-median stay (from a
    per-group histogram of stay values, merged across partitions)."""
    cur = current(spark, source_dir, PORT_PURPOSE_STAY_COLS)
    stays = (cur.select(F.col("i94port").alias("entry_port"), whole_int("i94visa").alias("travel_purpose"),
                        _stay_days().alias("stay")).filter(F.col("stay") >= 0))
    return stays.groupBy("entry_port", "travel_purpose").agg(
        F.count(F.lit(1)).alias("records"), F.avg("stay").alias("avg_stay_days"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY stay)").cast("int").alias("median_stay_days"))


STAY_LENGTH_BY_PORT_AND_PURPOSE_SQL = f"""
WITH {_current_sql(PORT_PURPOSE_STAY_COLS)},
s AS (SELECT i94port AS entry_port, {_int_sql('i94visa')} AS travel_purpose,
             CAST({_day_sql('depdate')} - {_day_sql('arrdate')} AS INTEGER) AS stay FROM cur)
SELECT entry_port, travel_purpose, count(*) AS records, avg(stay) AS avg_stay_days,
       CAST(quantile_disc(stay, 0.5) AS INTEGER) AS median_stay_days
FROM s WHERE stay >= 0 GROUP BY ALL
"""
