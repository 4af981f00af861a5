"""Lake jobs: build the six tables, check their keys, write them; refresh and
land the arrival fact.

Jobs take ``(spark, source_dir)``: ``source_dir`` holds the raw tables as
``<name>.parquet``. Jobs that write put their output under a fresh folder in
the shared folder named by ``spark.checkpoint.dir`` and return what they
read back.
"""


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeport import schemas
from lakeport.operators.codes import extract_labels
from lakeport.operators.quality import CheckFailed, check_key, check_not_empty, check_stored_key, enforce
from lakeport.operators.transform import cluster
from lakeport.plans.tables import (
    arrival_columns, build_airports, build_arrivals, build_cities, build_countries, build_dates,
    build_demographics, build_regions, conform_arrivals,
)
from lakeport.session import new_work_dir
from lakeport.sources.raw import read_delimited, read_label_files, read_source
from lakeport.sources.sinks import path_exists, read_table, refresh_periods, remove_folder, write_table


# ---------------------------------------------------------------------------
# The lake's tables: key, partition columns and declared schema

LAKE_KEYS = [
    ("airport", "airport_id", ("region",)),
    ("country", "country_name", ()),
    ("region", "country_state", ()),
    ("demographics", "id", ("state_code",)),
    ("immigration", "immi_id", ("residency", "arrival_state")),
    ("date", "date", ("month",)),
]
PARTITIONS = {name: parts for name, _, parts in LAKE_KEYS}
SCHEMAS = {"airport": schemas.AIRPORT, "country": schemas.COUNTRY, "region": schemas.REGION,
           "demographics": schemas.DEMOGRAPHICS, "immigration": schemas.IMMIGRATION, "date": schemas.DATES,
           "code_list": schemas.CODE_LIST}


def lake_path(lake_dir: str, name: str) -> str:
    return f"{lake_dir.rstrip('/')}/{name}_table.parquet"


def read_lake_table(spark: SparkSession, lake_dir: str, name: str) -> DataFrame:
    """A table of a stored lake, with its declared schema and its values as they were written."""
    return read_table(spark, lake_path(lake_dir, name), SCHEMAS[name], PARTITIONS.get(name, ()))


def store_table(df: DataFrame, name: str, lake_dir: str, enforced: bool = True) -> DataFrame:
    """Check a table's key, store the report and then the table, and read the table back.

    Nothing but the report is stored when ``enforced`` and the key has NULLs or repeats.
    The rows are built once: the check and the write read the same intermediate copy."""
    spark, key = df.sparkSession, next(k for n, k, _ in LAKE_KEYS if n == name)
    copy = new_work_dir(spark, f"{name}_rows")
    try:
        df.write.parquet(f"{copy}/rows")
        rows = spark.read.schema(df.schema).parquet(f"{copy}/rows")
        write_table(check_stored_key(rows, [key]), f"{lake_dir}/{name}_checks")
        if enforced:
            enforce(spark.read.parquet(f"{lake_dir}/{name}_checks"))
        write_table(rows, lake_path(lake_dir, name), partition_by=PARTITIONS[name])
    finally:
        remove_folder(spark, copy)
    return read_lake_table(spark, lake_dir, name)


def airport_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Home-country airport dimension, checked and stored by region."""
    return store_table(build_airports(read_source(spark, source_dir, "airport_codes")), "airport",
                       new_work_dir(spark, "lake"))


def country_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country dimension, checked and stored."""
    return store_table(build_countries(read_source(spark, source_dir, "country_codes")), "country",
                       new_work_dir(spark, "lake"))


def region_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Home-country state dimension, checked and stored."""
    return store_table(build_regions(read_source(spark, source_dir, "subdivisions")), "region",
                       new_work_dir(spark, "lake"))


def demographics_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """City demographics fact with typed numbers and a generated id, checked and stored by state."""
    return store_table(build_demographics(read_source(spark, source_dir, "city_demographics")), "demographics",
                       new_work_dir(spark, "lake"))


def immigration_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrival fact, whole-row deduplicated, stored by residency and state. Corrected
    records keep each version, so the key check is stored but not enforced."""
    return store_table(build_arrivals(read_source(spark, source_dir, "arrivals")), "immigration",
                       new_work_dir(spark, "lake"), enforced=False)


def city_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """City dimension: one row per (city, state_code) with totals and a stable id."""
    return build_cities(read_source(spark, source_dir, "city_demographics"),
                        read_source(spark, source_dir, "subdivisions"))


# ---------------------------------------------------------------------------
# Record versions: the merged (latest-version) fact

VERSION_COLUMNS = ["_file_year", "_file_month", "_filed"]


def versioned_arrivals(raw: DataFrame) -> DataFrame:
    """Fact rows with the version order of their record: file year, file
    month and the filing text (NULL lowest)."""
    cols = arrival_columns()
    return raw.select(F.col("i94yr").alias("_file_year"), F.col("i94mon").alias("_file_month"),
                      F.col("dtadfile").alias("_filed"), *[c.alias(n) for n, c in cols.items()])


def merge_latest(candidates: DataFrame) -> DataFrame:
    """One row per immi_id: the candidate that sorts last by version, then by
    the fact columns (so remaining ties resolve the same way in every run).

    ``max`` is associative and commutative, so merging months one at a time,
    in any grouping, or twice gives the same table. Rows are brought together by
    key first, so a task sorts a bounded number of them."""
    payload = VERSION_COLUMNS + [c for c in schemas.IMMIGRATION_COLUMNS if c != "immi_id"]
    best = F.max(F.struct(*[F.col(c) for c in payload])).alias("_best")
    return cluster(candidates, "immi_id").groupBy("immi_id").agg(best).select(
        "immi_id", *[F.col(f"_best.{c}").alias(c) for c in payload])


# ---------------------------------------------------------------------------
# Checks on the six tables

def check_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Not-null and uniqueness of the key of each of the six tables as the
    builders shape them (the published fact keeps corrected versions, so its
    key can repeat). Reports only; nothing is raised."""
    tables = {
        "airport": build_airports(read_source(spark, source_dir, "airport_codes")),
        "country": build_countries(read_source(spark, source_dir, "country_codes")),
        "region": build_regions(read_source(spark, source_dir, "subdivisions")),
        "demographics": build_demographics(read_source(spark, source_dir, "city_demographics")),
        "immigration": build_arrivals(read_source(spark, source_dir, "arrivals")),
        "date": build_dates(spark),
    }
    out = None
    for name, key, _ in LAKE_KEYS:
        r = check_key(tables[name], [key]).select(F.lit(name).alias("table_name"), "check_name", "column_name",
                                                   "n_rows", "n_violations", "passed")
        out = r if out is None else out.unionByName(r)
    return out


def build_tables(spark: SparkSession, sources: dict) -> dict:
    """The lake's tables by name, as far as ``sources`` (raw tables by name) has what they
    need. The fact keeps the latest version of each record, so its key holds over many
    monthly files; the calendar needs no source."""
    builders = {
        "airport": ("airport_codes", build_airports),
        "country": ("country_codes", build_countries),
        "region": ("subdivisions", build_regions),
        "demographics": ("city_demographics", build_demographics),
        "immigration": ("arrivals", lambda raw: merge_latest(versioned_arrivals(raw)).select(
            *schemas.IMMIGRATION_COLUMNS)),
        "code_list": ("label_files", extract_labels),
    }
    built = {name: build(sources[source]) for name, (source, build) in builders.items() if source in sources}
    return built | {"date": build_dates(spark)}


def store_lake(spark: SparkSession, tables: dict, output: str, mode: str = "errorifexists") -> dict:
    """Check all tables (non-empty, key non-NULL and unique), then write them; rows by table.

    No table is written unless every check passes, and with ``mode='errorifexists'`` the
    job fails before any work if an output table already exists. Each table is built once
    into an intermediate copy, which the checks (all in one job) and the write read."""
    if mode == "errorifexists":
        existing = [p for p in (lake_path(output, name) for name in tables) if path_exists(spark, p)]
        if existing:
            raise FileExistsError(f"output exists: {existing}; pass mode='overwrite' to replace it")
    keys = {name: [key] for name, key, _ in LAKE_KEYS} | {"code_list": ["source", "format_name", "code"]}
    copy = new_work_dir(spark, "lake_rows")
    try:
        built, reports = {}, None
        for name, df in tables.items():
            df.write.parquet(f"{copy}/{name}")
            built[name] = spark.read.schema(df.schema).parquet(f"{copy}/{name}")
            r = (check_stored_key(built[name], keys[name]).unionByName(check_not_empty(built[name]))
                 .withColumn("table_name", F.lit(name)))
            reports = r if reports is None else reports.unionByName(r)
        rows = reports.collect()
        failed = [r.asDict() for r in rows if not r["passed"]]
        if failed:
            raise CheckFailed(f"lake not written, checks failed: {failed}")
        for name, df in built.items():
            write_table(df, lake_path(output, name), partition_by=PARTITIONS.get(name), mode=mode)
    finally:
        remove_folder(spark, copy)
    return {r["table_name"]: r["n_rows"] for r in rows if r["check_name"] == "not_null"}


def build_lake(spark: SparkSession, sources: dict, output: str, mode: str = "errorifexists") -> DataFrame:
    """Build the six tables from the raw ones (``sources``, by name), check and write them
    as ``store_lake`` does; one summary row per table."""
    tables = build_tables(spark, {name: df for name, df in sources.items() if name != "label_files"})
    rows = store_lake(spark, tables, output, mode)
    return spark.createDataFrame([(name, rows[name], key, True) for name, key, _ in LAKE_KEYS],
                                 "table_name string, n_rows bigint, key_column string, passed boolean")


def build_lake_from_files(spark: SparkSession, files: dict, arrivals: DataFrame, output: str,
                          mode: str = "errorifexists") -> DataFrame:
    """Build the lake and the code lists from delimited files, label texts and monthly records.

    ``files`` maps airport_codes, country_codes, subdivisions and city_demographics to
    delimited files with their publishers' headers, and label_files to a folder of label
    texts. All seven tables are checked and written as ``store_lake`` does. Returns per
    table the rows (for the code lists: files) read and the rows written."""
    sources = {name: read_delimited(spark, path, name) for name, path in files.items() if name != "label_files"}
    sources |= {"label_files": read_label_files(spark, files["label_files"]), "arrivals": arrivals}
    rows = store_lake(spark, build_tables(spark, sources), output, mode)
    read = {name: df.count() for name, df in sources.items()}
    of = {"airport": "airport_codes", "country": "country_codes", "region": "subdivisions",
          "demographics": "city_demographics", "immigration": "arrivals", "code_list": "label_files"}
    return spark.createDataFrame([(name, read[of[name]] if name in of else 0, n) for name, n in rows.items()],
                                 "table_name string, source_rows bigint, n_rows bigint")


def read_sources(spark: SparkSession, source_dir: str) -> dict:
    return {name: read_source(spark, source_dir, name)
            for name in ("arrivals", "airport_codes", "city_demographics", "country_codes", "subdivisions")}


def build_lake_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the whole lake from the raw tables into a fresh output folder."""
    return build_lake(spark, read_sources(spark, source_dir), new_work_dir(spark, "lake"))


# ---------------------------------------------------------------------------
# Landing and refreshing the fact


def land_arrivals(spark: SparkSession, raw: DataFrame, path: str) -> None:
    """Conform raw monthly records and write them partitioned by file year
    then month; loading a month again replaces only that month."""
    refresh_periods(conform_arrivals(raw), path, ["i94yr", "i94mon"])


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.ARRIVALS_CONFORMED)


def arrivals_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the raw arrival files with conformed types and read them back."""
    path = f"{new_work_dir(spark, 'arrivals_raw')}/arrivals"
    land_arrivals(spark, read_source(spark, source_dir, "arrivals"), path)
    return read_landed(spark, path)


PERIOD_COLUMNS = ["file_year", "file_month"]


def period_rows(raw: DataFrame) -> DataFrame:
    """Fact rows of each file month, deduplicated within the month."""
    cols = arrival_columns()
    rows = raw.select(F.col("i94yr").try_cast("int").alias("file_year"),
                      F.col("i94mon").try_cast("int").alias("file_month"),
                      *[c.alias(n) for n, c in cols.items()])
    return rows.dropDuplicates()


def refresh_months(raw_months: DataFrame, path: str) -> None:
    """Load or reload whole file months into the period-partitioned fact;
    other months are untouched and a repeated load changes nothing."""
    refresh_periods(period_rows(raw_months), path, PERIOD_COLUMNS)


def read_periods(spark: SparkSession, path: str) -> DataFrame:
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("file_year", T.IntegerType()), T.StructField("file_month", T.IntegerType())]
                          + list(schemas.IMMIGRATION.fields))
    return read_table(spark, path, schema)


def incremental_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every file month into the period-partitioned fact and read it back."""
    path = f"{new_work_dir(spark, 'arrival_periods')}/fact"
    refresh_months(read_source(spark, source_dir, "arrivals"), path)
    return read_periods(spark, path)


def partitioned_fact_readback(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the fact partitioned by residency then arrival state and read it
    back with its declared schema; values come back unchanged."""
    path = f"{new_work_dir(spark, 'fact_readback')}/immigration"
    write_table(build_arrivals(read_source(spark, source_dir, "arrivals")), path,
                partition_by=["residency", "arrival_state"])
    return read_table(spark, path, schemas.IMMIGRATION, ["residency", "arrival_state"])


# ---------------------------------------------------------------------------
# DuckDB statements over the raw tables giving the same rows as the jobs above.

_NUM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def _decimal_sql(expr: str) -> str:
    t = f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"
    return f"(CASE WHEN regexp_full_match({t}, '{_NUM}') THEN CAST({t} AS DOUBLE) END)"


def _whole_sql(c: str) -> str:
    return f"(CASE WHEN isnan({c}) THEN NULL ELSE CAST(trunc({c}) AS {{t}}) END)"


def _fact_cols_sql() -> str:
    def i(c):
        return _whole_sql(c).format(t="INTEGER")

    def day(c):
        return f"(CASE WHEN isnan({c}) THEN NULL ELSE DATE '1960-01-01' + CAST(floor({c}) AS INTEGER) END)"
    return f"""{_whole_sql('cicid').format(t='BIGINT')} AS immi_id, {i('i94res')} AS residency, i94port AS entry_port,
  {day('arrdate')} AS arrival_date, {i('i94mode')} AS transportation, i94addr AS arrival_state,
  coalesce({day('depdate')}, DATE '1960-01-01') AS departure_date, {i('i94bir')} AS age,
  {i('i94visa')} AS travel_purpose, {i('biryear')} AS birth_year, gender, airline,
  fltno AS flight_number, visatype AS visa_type"""


FACT_COLUMNS_SQL = _fact_cols_sql()

AIRPORT_TABLE_SQL = f"""
SELECT DISTINCT ident AS airport_id, name AS airport_name, type AS airport_type, iso_region AS region,
  coalesce(municipality, 'NA') AS municipality,
  {_decimal_sql("string_split(coordinates, ',')[1]")} AS coordinate_x,
  {_decimal_sql("string_split(coordinates, ',')[2]")} AS coordinate_y
FROM airport_codes WHERE iso_country = 'US'
"""

COUNTRY_TABLE_SQL = "SELECT DISTINCT name AS country_name, code AS country_code FROM country_codes"

REGION_TABLE_SQL = """
SELECT DISTINCT subdivision_name AS state_name, string_split(code, '-')[2] AS state_code,
       country_code, code AS country_state
FROM subdivisions WHERE country_code = 'US'
"""

DEMOGRAPHIC_ROWS_SQL = f"""
SELECT DISTINCT coalesce(city, 'NA') AS city_name, coalesce(state_code, 'NA') AS state_code,
  coalesce({_decimal_sql('median_age')}, 0.0) AS median_age,
  coalesce(CAST(trunc({_decimal_sql('male_population')}) AS INTEGER), 0) AS male_population,
  coalesce(CAST(trunc({_decimal_sql('female_population')}) AS INTEGER), 0) AS female_population,
  coalesce(CAST(trunc({_decimal_sql('total_population')}) AS INTEGER), 0) AS total_population,
  coalesce(CAST(trunc({_decimal_sql('foreign_born')}) AS INTEGER), 0) AS foreign_born,
  coalesce({_decimal_sql('average_household_size')}, 0.0) AS avg_household_size,
  coalesce(race, 'NA') AS race,
  coalesce(CAST(trunc({_decimal_sql('count')}) AS INTEGER), 0) AS race_population
FROM city_demographics
"""

IMMIGRATION_TABLE_SQL = f"SELECT DISTINCT {FACT_COLUMNS_SQL} FROM arrivals"

PARTITIONED_FACT_READBACK_SQL = IMMIGRATION_TABLE_SQL

_MERGE_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in
                         ["i94yr", "i94mon", "dtadfile"] + [c for c in schemas.IMMIGRATION_COLUMNS if c != "immi_id"])

IMMIGRATION_MERGE_SQL = f"""
WITH v AS (SELECT i94yr, i94mon, dtadfile, {FACT_COLUMNS_SQL} FROM arrivals),
r AS (SELECT *, row_number() OVER (PARTITION BY immi_id ORDER BY {_MERGE_ORDER}) AS _rn FROM v)
SELECT {", ".join(schemas.IMMIGRATION_COLUMNS)} FROM r WHERE _rn = 1
"""

INCREMENTAL_REFRESH_SQL = f"""
SELECT DISTINCT CAST(trunc(i94yr) AS INTEGER) AS file_year, CAST(trunc(i94mon) AS INTEGER) AS file_month,
  {FACT_COLUMNS_SQL}
FROM arrivals
"""


def _text_date_sql(c: str, fmt: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '[0-9]{{8}}') THEN CAST(try_strptime({c}, '{fmt}') AS DATE) END)"


def _conformed_sql() -> str:
    out = []
    for f in schemas.ARRIVALS.fields:
        c = f'"{f.name}"'
        if f.name in ("cicid", "admnum"):
            e = _whole_sql(c).format(t="BIGINT")
        elif f.name in ("arrdate", "depdate"):
            e = f"(CASE WHEN isnan({c}) THEN NULL ELSE DATE '1960-01-01' + CAST(floor({c}) AS INTEGER) END)"
        elif f.name == "dtadfile":
            e = _text_date_sql(c, "%Y%m%d")
        elif f.name == "dtaddto":
            e = _text_date_sql(c, "%m%d%Y")
        elif f.dataType.simpleString() == "double":
            e = _whole_sql(c).format(t="INTEGER")
        else:
            e = c
        out.append(f"{e} AS {c}")
    return ", ".join(out)


ARRIVALS_INGEST_SQL = f"SELECT {_conformed_sql()} FROM arrivals"

_KEY_CHECK_SQL = """
SELECT '{name}' AS table_name, 'not_null' AS check_name, '{key}' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE {key} IS NULL) AS n_violations,
       count(*) FILTER (WHERE {key} IS NULL) = 0 AS passed FROM {name}_t
UNION ALL
SELECT '{name}', 'unique', '{key}', count(*),
       count(*) - (count(DISTINCT {key}) + max(CASE WHEN {key} IS NULL THEN 1 ELSE 0 END)),
       count(*) - (count(DISTINCT {key}) + max(CASE WHEN {key} IS NULL THEN 1 ELSE 0 END)) = 0 FROM {name}_t
"""

_CALENDAR_SQL = ("SELECT CAST(t AS DATE) AS date FROM range(DATE '2015-12-01', DATE '2022-01-02', INTERVAL 1 DAY) r(t)")

_LAKE_CTES = f"""
airport_t AS ({AIRPORT_TABLE_SQL}), country_t AS ({COUNTRY_TABLE_SQL}), region_t AS ({REGION_TABLE_SQL}),
demographics_t AS (SELECT 1 AS id FROM ({DEMOGRAPHIC_ROWS_SQL})), date_t AS ({_CALENDAR_SQL})"""

CHECK_PRIMARY_KEY_SQL = f"""
WITH {_LAKE_CTES}, immigration_t AS ({IMMIGRATION_TABLE_SQL})
""" + " UNION ALL ".join(
    _KEY_CHECK_SQL.format(name=n, key=k) for n, k, _ in LAKE_KEYS
).replace("count(DISTINCT id) + max(CASE WHEN id IS NULL THEN 1 ELSE 0 END)", "count(*)")

BUILD_LAKE_SQL = f"""
WITH {_LAKE_CTES}, immigration_t AS ({IMMIGRATION_MERGE_SQL})
""" + " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS n_rows, '{k}' AS key_column, true AS passed FROM {n}_t"
    for n, k, _ in LAKE_KEYS)
