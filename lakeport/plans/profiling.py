"""Profiling and data-quality jobs over the raw tables.

Profiles are computed with one aggregate per table and never collect a table
to one machine; only per-column totals leave the executors.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeport import schemas
from lakeport.functions.dates import from_epoch_days
from lakeport.functions.values import parse_decimal, split_at
from lakeport.operators.quality import (
    CheckFailed, check_no_duplicates, distinct_profile, duplicate_count, missing_profile, profile,
)
from lakeport.session import new_work_dir
from lakeport.sources.raw import read_source

RAW_TABLES = ["arrivals", "airport_codes", "city_demographics", "country_codes", "subdivisions", "label_files"]


def _union(frames):
    out = None
    for f in frames:
        out = f if out is None else out.unionByName(f)
    return out


def missing_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values (NULL, or NaN in doubles) of every arrival column, one pass."""
    return missing_profile(read_source(spark, source_dir, "arrivals"))


def distinct_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact distinct values of every arrival column, NULL counting as one value."""
    return distinct_profile(read_source(spark, source_dir, "arrivals"))


def duplicate_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct rows and surplus copies of each raw table."""
    return _union(duplicate_count(read_source(spark, source_dir, t)).select(
        F.lit(t).alias("table_name"), "n_rows", "n_distinct_rows", "n_duplicates") for t in RAW_TABLES)


def table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, missing values per column and surplus duplicate rows of every raw table."""
    return _union(profile(read_source(spark, source_dir, t), t) for t in RAW_TABLES)


def duplicate_guard(spark: SparkSession, df: DataFrame, table_name: str, report_dir: str = None) -> DataFrame:
    """Report surplus whole-row copies of a table and fail when there are any.

    The one-row report is written to ``report_dir`` (when given) before the
    error is raised, so a failed run still leaves its evidence."""
    report = check_no_duplicates(df).select(
        "check_name", F.lit(table_name).alias("table_name"), "n_rows", "n_violations", "passed")
    rows = report.collect()
    if report_dir:
        spark.createDataFrame(rows, report.schema).write.mode("errorifexists").parquet(report_dir)
    if not rows[0]["passed"]:
        raise CheckFailed(f"{table_name}: {rows[0]['n_violations']} surplus duplicate row(s)")
    return spark.createDataFrame(rows, report.schema)


def arrivals_duplicate_guard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the guard on the arrivals and return the report that it has stored, whether
    or not the run failed on repeated rows."""
    report = f"{new_work_dir(spark, 'duplicate_guard')}/report"
    try:
        duplicate_guard(spark, read_source(spark, source_dir, "arrivals"), "arrivals", report)
    except CheckFailed:
        pass  # the report tells
    return spark.read.parquet(report)


ARRIVALS_DUPLICATE_GUARD_SQL = """
WITH n AS (SELECT (SELECT count(*) FROM arrivals) AS n_rows,
                  (SELECT count(*) FROM arrivals) - (SELECT count(*) FROM (SELECT DISTINCT * FROM arrivals)) AS n_violations)
SELECT 'no_duplicate_rows' AS check_name, 'arrivals' AS table_name, n_rows, n_violations, n_violations = 0 AS passed FROM n
"""


CITY_TOTALS = ["median_age", "male_population", "female_population", "total_population",
               "number_of_veterans", "foreign_born", "average_household_size"]


def city_total_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cities whose repeated city-level totals disagree across race rows
    ('inconsistent_totals'), or with a row where male + female differs from
    the total ('sex_sum_mismatch'). Repeated rows do not change either test,
    so no dedupe pass is needed."""
    raw = read_source(spark, source_dir, "city_demographics")
    differs = F.lit(False)
    for c in CITY_TOTALS:
        differs = differs | ((F.count_distinct(c) + F.max(F.col(c).isNull().cast("int"))) > 1)
    m, f, t = (parse_decimal(c) for c in ("male_population", "female_population", "total_population"))
    mismatch = m.isNotNull() & f.isNotNull() & t.isNotNull() & ((m + f) != t)
    per_city = raw.groupBy("city", "state_code").agg(
        differs.alias("_totals"), F.max(mismatch).alias("_sex"))
    issues = F.filter(F.array(F.when(F.col("_totals"), F.lit("inconsistent_totals")),
                              F.when(F.col("_sex"), F.lit("sex_sum_mismatch"))), lambda x: x.isNotNull())
    return per_city.select("city", "state_code", F.explode(issues).alias("issue"))


def coordinate_reason(c):
    """Why coordinate text gives no usable (longitude, latitude), or NULL."""
    col = F.col(c)
    parts = F.split(col, ",")
    x, y = parse_decimal(split_at(col, ",", 0)), parse_decimal(split_at(col, ",", 1))
    return (F.when(col.isNull(), "missing")
            .when(F.size(parts) != 2, "parts")
            .when(x.isNull() | y.isNull(), "unparsed")
            .when(~x.between(-180, 180) | ~y.between(-90, 90), "out_of_range"))


def airport_coordinate_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airports (all countries) whose coordinates are unusable, with the first reason."""
    raw = read_source(spark, source_dir, "airport_codes")
    return (raw.select("ident", "coordinates").dropDuplicates()
            .select("ident", "coordinates", coordinate_reason("coordinates").alias("reason"))
            .filter(F.col("reason").isNotNull()))


def _period(yr="i94yr", mon="i94mon"):
    return (F.col(yr).try_cast("int") * 100 + F.col(mon).try_cast("int"))


def late_record_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose arrival month differs from their file month, per file month
    and arrival month, and how many of them belong to a record already seen
    in an earlier file month."""
    raw = read_source(spark, source_dir, "arrivals")
    d = from_epoch_days("arrdate")
    rows = raw.select("cicid", F.col("i94yr").try_cast("int").alias("file_year"),
                      F.col("i94mon").try_cast("int").alias("file_month"),
                      F.year(d).alias("arrival_year"), F.month(d).alias("arrival_month"))
    late = rows.filter(F.col("arrival_year").isNull()
                       | (F.col("arrival_year") != F.col("file_year"))
                       | (F.col("arrival_month") != F.col("file_month")))
    late = late.groupBy("cicid", "file_year", "file_month", "arrival_year", "arrival_month").agg(
        F.count(F.lit(1)).alias("_n"))
    first_seen = raw.groupBy("cicid").agg(F.min(_period()).alias("_first"))
    joined = late.join(first_seen, "cicid", "left")
    earlier = F.col("_first") < (F.col("file_year") * 100 + F.col("file_month"))
    return joined.groupBy("file_year", "file_month", "arrival_year", "arrival_month").agg(
        F.sum("_n").alias("rows"), F.coalesce(F.sum(F.when(earlier, F.col("_n"))), F.lit(0)).cast("bigint").alias("corrected"))


def correction_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records that came in more than one version, with their first and last
    file months and the departure of the first and of the last version."""
    from lakeport.plans.tables import arrival_columns
    raw = read_source(spark, source_dir, "arrivals")
    cols = arrival_columns()
    # Versions are told apart as the fact has them; a real departure on 1960-01-01 stays one.
    known = arrival_columns("null")["departure_date"].alias("_known")
    versions = raw.select(_period().alias("file"), *[c.alias(n) for n, c in cols.items()], known).groupBy(
        "file", *cols).agg(F.max("_known").alias("_known"))
    dep = F.col("_known")
    per_file = versions.groupBy("immi_id", "file").agg(
        F.count(F.lit(1)).alias("_v"),
        F.when((F.count_distinct(dep) + F.max(dep.isNull().cast("int"))) == 1, F.max(dep)).alias("_dep"))
    per_record = per_file.groupBy("immi_id").agg(
        F.sum("_v").alias("versions"), F.min("file").alias("first_file"), F.max("file").alias("last_file"),
        F.min_by("_dep", "file").alias("first_departure"), F.max_by("_dep", "file").alias("last_departure"))
    return per_record.filter(F.col("versions") > 1)


def approx_distinct_records_by_month(spark: SparkSession, source_dir: str, rsd: float = 0.004) -> DataFrame:
    """Rows and estimated distinct record ids per monthly file (HyperLogLog++,
    relative standard deviation ``rsd``; mergeable, so one pass)."""
    raw = read_source(spark, source_dir, "arrivals")
    return raw.groupBy(F.col("i94yr").try_cast("int").alias("file_year"),
                       F.col("i94mon").try_cast("int").alias("file_month")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct("cicid", rsd).alias("records_estimate"))


# ---------------------------------------------------------------------------
# DuckDB statements giving the same rows.


def _missing_sql(table: str, schema) -> str:
    parts = []
    for f in schema.fields:
        cond = f'"{f.name}" IS NULL' + (f' OR isnan("{f.name}")' if f.dataType.simpleString() == "double" else "")
        parts.append(f"SELECT '{f.name}' AS column_name, count(*) FILTER (WHERE {cond}) AS n_missing FROM {table}")
    return " UNION ALL ".join(parts)


MISSING_PROFILE_SQL = _missing_sql("arrivals", schemas.ARRIVALS)

DISTINCT_VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(DISTINCT \"{c}\") + max(CASE WHEN \"{c}\" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM arrivals"
    for c in schemas.ARRIVALS.fieldNames())

DUPLICATE_ROW_COUNT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS n_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS n_distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS n_duplicates"
    for t in RAW_TABLES)

TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, m.column_name, (SELECT count(*) FROM {t}) AS n_rows, m.n_missing, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS n_duplicate_rows "
    f"FROM ({_missing_sql(t, schemas.RAW[t])}) m"
    for t in RAW_TABLES)

CITY_TOTAL_CONSISTENCY_SQL = f"""
WITH c AS (
  SELECT city, state_code,
    {" OR ".join(f"(count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END)) > 1" for c in CITY_TOTALS)} AS totals,
    bool_or(coalesce(m + f <> t, false)) AS sex
  FROM (SELECT *,
      CASE WHEN regexp_full_match(trim(male_population), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN CAST(trim(male_population) AS DOUBLE) END AS m,
      CASE WHEN regexp_full_match(trim(female_population), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN CAST(trim(female_population) AS DOUBLE) END AS f,
      CASE WHEN regexp_full_match(trim(total_population), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN CAST(trim(total_population) AS DOUBLE) END AS t
    FROM city_demographics) GROUP BY city, state_code)
SELECT city, state_code, 'inconsistent_totals' AS issue FROM c WHERE totals
UNION ALL SELECT city, state_code, 'sex_sum_mismatch' FROM c WHERE sex
"""

_NUM = "[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)"

AIRPORT_COORDINATE_QUALITY_SQL = f"""
WITH a AS (SELECT DISTINCT ident, coordinates FROM airport_codes),
p AS (SELECT ident, coordinates, len(string_split(coordinates, ',')) AS n,
        regexp_replace(string_split(coordinates, ',')[1], '^\\s+|\\s+$', '', 'g') AS xs,
        regexp_replace(string_split(coordinates, ',')[2], '^\\s+|\\s+$', '', 'g') AS ys FROM a),
q AS (SELECT *, CASE WHEN regexp_full_match(xs, '{_NUM}') THEN CAST(xs AS DOUBLE) END AS x,
               CASE WHEN regexp_full_match(ys, '{_NUM}') THEN CAST(ys AS DOUBLE) END AS y FROM p),
r AS (SELECT ident, coordinates,
        CASE WHEN coordinates IS NULL THEN 'missing' WHEN n <> 2 THEN 'parts'
             WHEN x IS NULL OR y IS NULL THEN 'unparsed'
             WHEN NOT (x BETWEEN -180 AND 180) OR NOT (y BETWEEN -90 AND 90) THEN 'out_of_range' END AS reason FROM q)
SELECT * FROM r WHERE reason IS NOT NULL
"""

LATE_RECORD_REPORT_SQL = """
WITH r AS (SELECT cicid, CAST(trunc(i94yr) AS INTEGER) AS file_year, CAST(trunc(i94mon) AS INTEGER) AS file_month,
             CASE WHEN isnan(arrdate) THEN NULL ELSE DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END AS d FROM arrivals),
f AS (SELECT cicid, min(CAST(trunc(i94yr) AS INTEGER) * 100 + CAST(trunc(i94mon) AS INTEGER)) AS first FROM arrivals GROUP BY cicid),
l AS (SELECT r.*, CAST(year(d) AS INTEGER) AS arrival_year, CAST(month(d) AS INTEGER) AS arrival_month FROM r
      WHERE d IS NULL OR year(d) <> file_year OR month(d) <> file_month)
SELECT file_year, file_month, arrival_year, arrival_month, count(*) AS rows,
       count(*) FILTER (WHERE f.first < file_year * 100 + file_month) AS corrected
FROM l LEFT JOIN f USING (cicid) GROUP BY ALL
"""


def _correction_history_sql() -> str:
    from lakeport.plans.lake import FACT_COLUMNS_SQL
    return f"""
WITH v AS (SELECT DISTINCT CAST(trunc(i94yr) AS INTEGER) * 100 + CAST(trunc(i94mon) AS INTEGER) AS file, {FACT_COLUMNS_SQL} FROM arrivals),
p AS (SELECT immi_id, file, count(*) AS nv,
        CASE WHEN count(DISTINCT nullif(departure_date, DATE '1960-01-01'))
                  + max(CASE WHEN nullif(departure_date, DATE '1960-01-01') IS NULL THEN 1 ELSE 0 END) = 1
             THEN max(nullif(departure_date, DATE '1960-01-01')) END AS dep
      FROM v GROUP BY immi_id, file)
SELECT immi_id, sum(nv) AS versions, min(file) AS first_file, max(file) AS last_file,
       arg_min_null(dep, file) AS first_departure, arg_max_null(dep, file) AS last_departure
FROM p GROUP BY immi_id HAVING sum(nv) > 1
"""


CORRECTION_HISTORY_SQL = _correction_history_sql()
