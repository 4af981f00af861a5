"""Jobs over the code-label text: the catalog, code status, port locations,
retired-port chains, edition history, and the arrival reports that read
coded columns through the current edition's lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeport.functions.values import is_missing, strip_ws, whole_int, whole_long
from lakeport.operators.codes import (
    COUNTRY_LIST, MODE_LIST, PORT_LIST, STATE_LIST, bucket_unknown, classify_codes, code_list, decode,
    extract_labels, latest_edition, port_locations, whole_number_text,
)
from lakeport.operators.records import latest_versions
from lakeport.plans.arrival_reports import PURPOSE_LABELS, _label
from lakeport.plans.tables import arrival_rows, build_arrivals
from lakeport.session import new_work_dir
from lakeport.sources.raw import read_source


def catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return extract_labels(read_source(spark, source_dir, "label_files"))


def current_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classified entries of the current edition (the file name sorting last)."""
    files = read_source(spark, source_dir, "label_files")
    return latest_edition(classify_codes(extract_labels(files)), files.select("file_name"))


def label_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per list entry of every edition: source, list name, code, label."""
    return catalog(spark, source_dir)


def classify_codes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every catalog entry with its status and a retired port's successor."""
    return classify_codes(catalog(spark, source_dir))


def port_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid ports of every edition split into place and home-country state."""
    return port_locations(classify_codes(catalog(spark, source_dir)))


def resolve_collapsed(classified: DataFrame) -> DataFrame:
    """Follow each retired port's successors, within its edition, to the port
    that finally replaces it.

    A frontier of unfinished chains is joined to the port list once per step
    (pointer chasing); each step is a distributed join and only the count of
    unfinished chains reaches the driver. A chain ends at a port that is not
    collapsed, at a NULL or unlisted successor, or when a port repeats (a
    cycle: final port NULL, hops = distinct ports visited)."""
    from lakeport.session import shared_dir
    shared_dir(classified.sparkSession)
    ports = classified.filter(F.col("format_name") == PORT_LIST).select(
        F.col("source").alias("_src"), F.col("code").alias("_code"), F.col("status").alias("_status"),
        F.col("successor").alias("_next")).dropDuplicates(["_src", "_code"])
    frontier = classified.filter((F.col("format_name") == PORT_LIST) & (F.col("status") == "collapsed")).select(
        "source", F.col("code").alias("port_code"), F.col("successor").alias("current"),
        F.array(F.col("code")).alias("visited"), F.lit(1).alias("hops"))
    done = None
    while True:
        j = frontier.join(ports, (frontier["source"] == ports["_src"]) & (frontier["current"] == ports["_code"]), "left")
        cycle = F.array_contains("visited", F.col("current"))
        finished = j.filter(F.col("current").isNull() | F.col("_code").isNull() | cycle
                            | (F.col("_status") != "collapsed"))
        ended = finished.select(
            "source", "port_code",
            F.when(cycle, F.lit(None)).otherwise(F.col("current")).alias("final_port"),
            F.when(cycle, F.lit(None)).otherwise(F.col("_status")).alias("final_status"),
            F.when(cycle, F.size("visited")).otherwise(F.col("hops")).cast("int").alias("hops"))
        done = ended if done is None else done.unionByName(ended)
        frontier = j.filter(F.col("current").isNotNull() & F.col("_code").isNotNull() & ~cycle
                            & (F.col("_status") == "collapsed")).select(
            "source", "port_code", F.col("_next").alias("current"),
            F.concat("visited", F.array(F.col("current"))).alias("visited"), (F.col("hops") + 1).alias("hops"))
        frontier = frontier.checkpoint()
        if frontier.isEmpty():
            break
    return done


def collapsed_port_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Final replacement of every retired port, per edition."""
    return resolve_collapsed(classify_codes(catalog(spark, source_dir)))


def edition_diff(cat: DataFrame, editions: DataFrame) -> DataFrame:
    """Entries added, removed or relabelled between the first and the last edition."""
    bounds = editions.agg(F.min("file_name").alias("_first"), F.max("file_name").alias("_last"))
    tagged = cat.join(F.broadcast(bounds), (cat["source"] == F.col("_first")) | (cat["source"] == F.col("_last")))
    old = tagged.filter((F.col("source") == F.col("_first")) & (F.col("_first") != F.col("_last"))).select(
        "format_name", "code", F.col("label").alias("old_label"))
    new = tagged.filter((F.col("source") == F.col("_last")) & (F.col("_first") != F.col("_last"))).select(
        "format_name", "code", F.col("label").alias("new_label"))
    both = old.join(new, ["format_name", "code"], "full")
    change = (F.when(F.col("old_label").isNull(), "added").when(F.col("new_label").isNull(), "removed")
              .when(F.col("old_label") != F.col("new_label"), "changed"))
    return both.select("format_name", "code", change.alias("change"), "old_label", "new_label").filter(
        F.col("change").isNotNull())


def label_edition_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """What changed in the code lists between the earliest and the latest edition."""
    files = read_source(spark, source_dir, "label_files")
    return edition_diff(extract_labels(files), files.select("file_name"))


# ---------------------------------------------------------------------------
# Code history: editions merged in order into a dimension keeping every label


def merge_edition(history: DataFrame, entries: DataFrame, edition: str) -> DataFrame:
    """Merge one edition's entries ``(format_name, code, label)`` into the
    history ``(format_name, code, first_edition, last_edition, label, is_current)``.

    An open row with the same label is extended, other open rows close, and
    new or changed labels open rows. An edition without entries closes all. One
    that is not newer than the last one applied changes nothing, so a rerun is
    idempotent."""
    applied = history.agg(F.max("last_edition")).first()[0]
    if applied is not None and edition <= applied:
        return history
    opened = history.filter("is_current")
    closed = history.filter(~F.col("is_current"))
    keys = ["format_name", "code", "label"]
    j = opened.join(entries.withColumn("_seen", F.lit(True)), keys, "full")
    out = j.select(
        "format_name", "code",
        F.coalesce("first_edition", F.lit(edition)).alias("first_edition"),
        F.when(F.col("_seen"), F.lit(edition)).otherwise(F.col("last_edition")).alias("last_edition"),
        "label",
        F.col("_seen").isNotNull().alias("is_current"))
    return closed.unionByName(out)


HISTORY_SCHEMA = ("format_name string, code string, first_edition string, last_edition string, "
                  "label string, is_current boolean")


def code_list_history_build(spark: SparkSession, files: DataFrame, store: str) -> DataFrame:
    """Apply every edition, in file-name order, to the stored history at
    ``store`` (one committed snapshot per applied edition; editions already
    applied change nothing)."""
    from lakeport.sources.snapshots import commit, latest_snapshot, new_snapshot
    cat = extract_labels(files).select("source", "format_name", "code", "label")
    names = [r[0] for r in files.select("file_name").distinct().orderBy("file_name").collect()]
    snap = latest_snapshot(spark, store)
    history = (spark.read.schema(HISTORY_SCHEMA).parquet(f"{snap}/history") if snap
               else spark.createDataFrame([], HISTORY_SCHEMA))
    for name in names:
        entries = cat.filter(F.col("source") == name).drop("source")
        snap = new_snapshot(spark, store)
        merge_edition(history, entries, name).write.parquet(f"{snap}/history")
        commit(spark, snap)
        history = spark.read.schema(HISTORY_SCHEMA).parquet(f"{snap}/history")
    return history


def code_list_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Code dimension with the history of every label across the editions."""
    store = new_work_dir(spark, "code_history")
    return code_list_history_build(spark, read_source(spark, source_dir, "label_files"), store)


# ---------------------------------------------------------------------------
# Arrival reports that read codes through the current edition


def arrivals_decoded(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every fact row with readable labels for its coded columns; the row
    count never changes."""
    cat = current_catalog(spark, source_dir)
    df = build_arrivals(read_source(spark, source_dir, "arrivals"))
    df = decode(df, "residency", cat, COUNTRY_LIST, "residency_label", F.col("residency").cast("string"))
    df = decode(df, "entry_port", cat, PORT_LIST, "port_label", strip_ws("entry_port"))
    df = decode(df, "transportation", cat, MODE_LIST, "mode_label", F.col("transportation").cast("string"))
    df = decode(df, "arrival_state", cat, STATE_LIST, "state_label")
    df = df.withColumn("purpose_label", _label(F.col("travel_purpose"), PURPOSE_LABELS))
    return df.select("immi_id", "residency", "residency_label", "entry_port", "port_label", "arrival_date",
                     "transportation", "mode_label", "arrival_state", "state_label", "departure_date", "age",
                     "travel_purpose", "purpose_label", "birth_year", "gender", "airline", "flight_number",
                     "visa_type")


def arrival_state_bucketed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows with destination states outside the state list replaced by '99'."""
    cat = current_catalog(spark, source_dir)
    df = build_arrivals(read_source(spark, source_dir, "arrivals"))
    return bucket_unknown(df, "arrival_state", code_list(cat, STATE_LIST))


def top_origin_countries(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The k countries of residence with most fact rows, ties by code, with labels."""
    return top_origins(build_arrivals(read_source(spark, source_dir, "arrivals")), current_catalog(spark, source_dir), k)


def top_origins(fact: DataFrame, current_labels: DataFrame, k: int = 10) -> DataFrame:
    """The k residences with most rows of ``fact``, ties by code, with their labels from
    one edition's code lists."""
    from pyspark.sql import Window
    counts = (fact.filter(F.col("residency").isNotNull()).groupBy("residency")
              .agg(F.count(F.lit(1)).alias("arrivals")))
    top = counts.orderBy(F.desc("arrivals"), "residency").limit(k)
    labels = (code_list(current_labels, COUNTRY_LIST).groupBy("code")
              .agg(F.max("label").alias("country_label")))
    named = top.join(labels, top["residency"].cast("string") == labels["code"], "left")
    # The window ranks only the k rows kept by the limit.
    w = Window.orderBy(F.desc("arrivals"), "residency")
    return named.select(F.row_number().over(w).alias("rank"), "residency", "country_label", "arrivals")


CODED_FIELDS = [
    ("citizenship", "i94cit", COUNTRY_LIST),
    ("residency", "i94res", COUNTRY_LIST),
    ("port", "i94port", PORT_LIST),
    ("mode", "i94mode", MODE_LIST),
    ("state", "i94addr", STATE_LIST),
]


def coded_values(cur: DataFrame) -> DataFrame:
    """Current records as ``(field, format_name, code, match, records)``:
    ``code`` is each coded field's value as text (whole numbers for numeric
    codes, text as stored otherwise) and ``match`` the text looked up in the
    list (ports without outer white space). Unpivoted in one pass and counted
    per value before any join."""
    def text(field, column):
        if field in ("citizenship", "residency", "mode"):
            return F.when(~is_missing(column), whole_number_text(column))
        return F.col(column)
    pairs = F.array(*[F.struct(F.lit(field).alias("field"), F.lit(fmt).alias("format_name"),
                               text(field, column).alias("code"))
                      for field, column, fmt in CODED_FIELDS])
    stacked = cur.select(F.inline(pairs))
    match = F.when(F.col("field") == "port", strip_ws("code")).otherwise(F.col("code"))
    return (stacked.filter(F.col("code").isNotNull()).groupBy("field", "format_name", "code")
            .agg(F.count(F.lit(1)).alias("records")).withColumn("match", match))


def _coded_with_status(spark, source_dir):
    cur = latest_versions(read_source(spark, source_dir, "arrivals"), [c for _, c, _ in CODED_FIELDS])
    values = coded_values(cur)
    lists = (current_catalog(spark, source_dir).groupBy("format_name", "code")
             .agg(F.max("status").alias("status")).withColumnRenamed("code", "match"))
    return values.join(lists, ["format_name", "match"], "left")


def code_coverage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per coded field: current records with a value, how many values are
    listed, and how many are valid. A field without any value has zeros."""
    fields = spark.range(1).select(F.explode(F.array(*[F.lit(f) for f, _, _ in CODED_FIELDS])).alias("field"))
    v = fields.join(_coded_with_status(spark, source_dir), "field", "left")
    return v.groupBy("field").agg(
        F.coalesce(F.sum("records"), F.lit(0)).alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("status").isNotNull(), F.col("records"))), F.lit(0)).cast("bigint").alias("n_listed"),
        F.coalesce(F.sum(F.when(F.col("status") == "valid", F.col("records"))), F.lit(0)).cast("bigint").alias("n_valid"))


def invalid_code_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every coded value that is unlisted or not valid, with its current records."""
    v = _coded_with_status(spark, source_dir)
    return v.filter(F.col("status").isNull() | (F.col("status") != "valid")).select(
        "field", "code", "status", "records")


def residency_country_iso(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid residence codes mapped to two-letter country codes by name
    (trimmed, case folded; ambiguous names give NULL), with current records."""
    cat = current_catalog(spark, source_dir)
    valid = code_list(cat, COUNTRY_LIST).filter(F.col("status") == "valid").select(
        F.col("code").try_cast("int").alias("residency"), "label")

    def fold(c):
        return F.lower(F.upper(strip_ws(c)))
    countries = (read_source(spark, source_dir, "country_codes")
                 .groupBy(fold("name").alias("_name"))
                 .agg(F.when(F.count_distinct("code") + F.max(F.col("code").isNull().cast("int")) == 1,
                             F.max("code")).alias("country_code")))
    named = valid.join(countries, fold("label") == F.col("_name"), "left").drop("_name")
    cur = latest_versions(read_source(spark, source_dir, "arrivals"), ["i94res"])
    counts = cur.groupBy(whole_int("i94res").alias("residency")).agg(F.count(F.lit(1)).alias("_n"))
    return (named.join(counts, "residency", "left")
            .select("residency", "label", "country_code", F.coalesce("_n", F.lit(0)).cast("bigint").alias("arrivals")))


def arrivals_by_port_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current records per home-country state of the entry port (NULL for
    unlisted, non-valid, foreign or missing ports)."""
    cur = latest_versions(read_source(spark, source_dir, "arrivals"), ["i94port"])
    per_port = cur.groupBy("i94port").agg(F.count(F.lit(1)).alias("_n"))
    files = read_source(spark, source_dir, "label_files")
    locs = latest_edition(port_locations(classify_codes(extract_labels(files))), files.select("file_name"))
    locs = locs.select(F.col("port_code"), F.col("state").alias("port_state"))
    j = per_port.join(locs, strip_ws("i94port") == F.col("port_code"), "left")
    return j.groupBy("port_state").agg(F.sum("_n").alias("arrivals"),
                                        F.count("i94port").alias("ports"))


# What the rules read, and the other columns that the fact is made of.
QUARANTINE_COLUMNS = ["i94yr", "arrdate", "depdate", "i94bir", "biryear", "gender", "i94addr", "i94port",
                      "i94res", "i94mode", "i94visa", "airline", "fltno", "visatype"]


def quarantine_rules(listed_state: str = "_state_ok", listed_port: str = "_port_ok"):
    """(rule name, broken?) pairs over a current record."""
    age = F.col("i94bir")
    return [
        ("no_arrival_date", is_missing("arrdate")),
        ("departure_before_arrival", ~is_missing("depdate") & ~is_missing("arrdate")
         & (F.col("depdate") < F.col("arrdate"))),
        ("bad_age", is_missing("i94bir") | (age < 0) | (age > 110)),
        ("birth_year_mismatch", ~is_missing("biryear") & ~is_missing("i94bir")
         & ~(F.col("i94yr") - F.col("biryear") - age).isin(0, 1)),
        ("bad_gender", F.col("gender").isNull() | ~F.col("gender").isin("F", "M")),
        ("unlisted_state", ~F.col(listed_state)),
        ("unlisted_port", ~F.col(listed_port)),
    ]


def split_quarantine(spark: SparkSession, source_dir: str) -> tuple:
    """Current records split into clean fact rows and ``(immi_id, rule)`` rows
    of broken rules. The code lists are joined as small sides."""
    cur = latest_versions(read_source(spark, source_dir, "arrivals"), QUARANTINE_COLUMNS)
    cat = current_catalog(spark, source_dir)
    states = code_list(cat, STATE_LIST).select(F.col("code").alias("_s")).dropDuplicates()
    ports = code_list(cat, PORT_LIST).select(F.col("code").alias("_p")).dropDuplicates()
    j = (cur.join(states, cur["i94addr"] == states["_s"], "left")
            .join(ports, strip_ws(cur["i94port"]) == ports["_p"], "left")
            .withColumn("_state_ok", F.col("_s").isNotNull()).withColumn("_port_ok", F.col("_p").isNotNull()))
    broken = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in quarantine_rules()]),
                      lambda x: x.isNotNull())
    flagged = j.withColumn("_rules", broken).withColumn("immi_id", whole_long("cicid"))
    # Both outputs come from the same flagged records: cut them from their
    # lineage once (a checkpoint in the shared folder) instead of computing
    # the current versions twice.
    from lakeport.session import shared_dir
    shared_dir(spark)
    flagged = flagged.checkpoint()
    clean = arrival_rows(flagged.filter(F.size("_rules") == 0))
    bad = flagged.select("immi_id", F.explode("_rules").alias("rule"))
    return clean, bad


def arrivals_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate current records: clean ones go to the fact, broken ones to a
    quarantine table with one row per broken rule, which is returned."""
    from lakeport.sources.sinks import write_table
    out = new_work_dir(spark, "quarantine")
    clean, bad = split_quarantine(spark, source_dir)
    write_table(clean, f"{out}/fact")
    write_table(bad, f"{out}/quarantine")
    return spark.read.schema("immi_id bigint, rule string").parquet(f"{out}/quarantine")


# ---------------------------------------------------------------------------
# DuckDB statements over the raw tables giving the same rows.


def _q(pattern: str) -> str:
    """A regular expression as a SQL string literal."""
    return "'" + pattern.replace("'", "''") + "'"


_SQL_QUOTED = r"'(?:[^']|'')*'"
_SQL_BLOCK = r"(?s)\bvalue\s+(\S+)\s((?:[^;']|" + _SQL_QUOTED + r")*);"
_SQL_ENTRY = r"(" + _SQL_QUOTED + r"|[^\s=';]+)\s*=\s*'((?:[^']|'')*)'"
_WS = r"'^\s+|\s+$'"

CATALOG_CTE = f"""
_f AS (SELECT file_name, regexp_replace(content, {_q(r'(?s)/\*.*?\*/')}, ' ', 'g') AS t FROM label_files),
_b AS (SELECT file_name AS source, unnest(regexp_extract_all(t, {_q(_SQL_BLOCK)}, 1)) AS format_name,
              unnest(regexp_extract_all(t, {_q(_SQL_BLOCK)}, 2)) AS body FROM _f),
_e AS (SELECT source, format_name, unnest(regexp_extract_all(body, {_q(_SQL_ENTRY)}, 1)) AS c,
              unnest(regexp_extract_all(body, {_q(_SQL_ENTRY)}, 2)) AS l FROM _b),
catalog AS (SELECT source, format_name,
  regexp_replace(regexp_replace(regexp_replace(c, {_WS}, '', 'g'), '^''|''$', '', 'g'), {_WS}, '', 'g') AS code,
  replace(l, '''''', '''') AS label FROM _e),
classified AS (SELECT *,
  CASE WHEN starts_with(lower(regexp_replace(label, '^\\s+', '')), 'invalid') THEN 'invalid'
       WHEN starts_with(lower(regexp_replace(label, '^\\s+', '')), 'collapsed') THEN 'collapsed'
       WHEN starts_with(lower(regexp_replace(label, '^\\s+', '')), 'no ')
            AND contains(lower(regexp_replace(label, '^\\s+', '')), 'code') THEN 'unassigned'
       WHEN starts_with(lower(regexp_replace(label, '^\\s+', '')), 'unknown') THEN 'unknown'
       ELSE 'valid' END AS status,
  CASE WHEN starts_with(lower(regexp_replace(label, '^\\s+', '')), 'collapsed') AND format_name = '$i94prtl'
       THEN coalesce(nullif(regexp_extract(label, {_q(r'(?i)^\s*collapsed\s+(?:into\s+([^\s,()]+)|\(([^\s,()]+)\))')}, 1), ''),
                     nullif(regexp_extract(label, {_q(r'(?i)^\s*collapsed\s+(?:into\s+([^\s,()]+)|\(([^\s,()]+)\))')}, 2), ''))
       END AS successor
  FROM catalog),
current_cat AS (SELECT * FROM classified WHERE source = (SELECT max(file_name) FROM label_files))"""

LABEL_CATALOG_SQL = f"WITH {CATALOG_CTE} SELECT source, format_name, code, label FROM catalog"

CLASSIFY_CODES_SQL = f"WITH {CATALOG_CTE} SELECT source, format_name, code, label, status, successor FROM classified"

_LOCATIONS_CTE = f"""
_p AS (SELECT source, code AS port_code, label, contains(label, ',') AS hc FROM classified
       WHERE format_name = '$i94prtl' AND status = 'valid'),
_p2 AS (SELECT source, port_code,
   regexp_replace(CASE WHEN hc THEN regexp_extract(label, {_q(r'(?s)^(.*),[^,]*$')}, 1)
                       ELSE regexp_extract(label, {_q(r'(?s)^(.*?)\S+\s*$')}, 1) END, {_WS}, '', 'g') AS place,
   nullif(CASE WHEN hc THEN regexp_extract(regexp_extract(label, {_q(r',([^,]*)$')}, 1), {_q(r'^\s*(\S+)')}, 1)
               ELSE regexp_extract(label, {_q(r'(\S+)\s*$')}, 1) END, '') AS cand FROM _p),
_st AS (SELECT DISTINCT source, code FROM classified WHERE format_name = 'i94addrl' AND code <> '99'),
locations AS (SELECT _p2.source, port_code, place, _st.code AS state FROM _p2
              LEFT JOIN _st ON _p2.source = _st.source AND _p2.cand = _st.code)"""

PORT_LOCATION_SQL = f"WITH {CATALOG_CTE}, {_LOCATIONS_CTE} SELECT * FROM locations"

COLLAPSED_PORT_RESOLUTION_SQL = f"""
WITH RECURSIVE {CATALOG_CTE},
ports AS (SELECT DISTINCT ON (source, code) source, code, status, successor FROM classified WHERE format_name = '$i94prtl'),
chain AS (
  SELECT source, code AS port_code, successor AS cur, [code] AS visited, 1 AS hops FROM ports WHERE status = 'collapsed'
  UNION ALL
  SELECT c.source, c.port_code, p.successor, list_append(c.visited, c.cur), c.hops + 1
  FROM chain c JOIN ports p ON c.source = p.source AND c.cur = p.code
  WHERE p.status = 'collapsed' AND NOT list_contains(c.visited, c.cur)),
last AS (SELECT * FROM chain QUALIFY row_number() OVER (PARTITION BY source, port_code ORDER BY hops DESC) = 1)
SELECT l.source, l.port_code,
  CASE WHEN list_contains(l.visited, l.cur) THEN NULL ELSE l.cur END AS final_port,
  CASE WHEN list_contains(l.visited, l.cur) THEN NULL ELSE p.status END AS final_status,
  CAST(CASE WHEN list_contains(l.visited, l.cur) THEN len(l.visited) ELSE l.hops END AS INTEGER) AS hops
FROM last l LEFT JOIN ports p ON l.source = p.source AND l.cur = p.code
"""

LABEL_EDITION_DIFF_SQL = f"""
WITH {CATALOG_CTE},
b AS (SELECT min(file_name) AS f, max(file_name) AS l FROM label_files),
o AS (SELECT format_name, code, label FROM catalog, b WHERE source = b.f AND b.f <> b.l),
n AS (SELECT format_name, code, label FROM catalog, b WHERE source = b.l AND b.f <> b.l),
j AS (SELECT coalesce(o.format_name, n.format_name) AS format_name, coalesce(o.code, n.code) AS code,
             o.label AS old_label, n.label AS new_label
      FROM o FULL JOIN n ON o.format_name = n.format_name AND o.code = n.code)
SELECT format_name, code,
  CASE WHEN old_label IS NULL THEN 'added' WHEN new_label IS NULL THEN 'removed' ELSE 'changed' END AS change,
  old_label, new_label
FROM j WHERE old_label IS NULL OR new_label IS NULL OR old_label <> new_label
"""

CODE_LIST_HISTORY_SQL = f"""
WITH {CATALOG_CTE},
ed AS (SELECT file_name, dense_rank() OVER (ORDER BY file_name) AS idx FROM label_files),
e AS (SELECT ed.idx, ed.file_name, c.format_name, c.code, c.label FROM catalog c JOIN ed ON c.source = ed.file_name),
g AS (SELECT *, idx - row_number() OVER (PARTITION BY format_name, code, label ORDER BY idx) AS grp FROM e)
SELECT format_name, code, arg_min(file_name, idx) AS first_edition, arg_max(file_name, idx) AS last_edition,
       label, max(idx) = (SELECT max(idx) FROM ed) AS is_current
FROM g GROUP BY format_name, code, label, grp
"""


def _fact_sql():
    from lakeport.plans.lake import IMMIGRATION_TABLE_SQL
    return IMMIGRATION_TABLE_SQL


def _lists_cte():
    return """
lab AS (SELECT format_name, code, max(label) AS label FROM current_cat GROUP BY ALL),
st AS (SELECT max(status) AS status, format_name, code FROM current_cat GROUP BY format_name, code)"""


ARRIVALS_DECODED_SQL = f"""
WITH {CATALOG_CTE}, {_lists_cte()}, fact AS ({_fact_sql()})
SELECT f.immi_id, f.residency, r.label AS residency_label, f.entry_port, p.label AS port_label, f.arrival_date,
  f.transportation, m.label AS mode_label, f.arrival_state, s.label AS state_label, f.departure_date, f.age,
  f.travel_purpose,
  CASE f.travel_purpose WHEN 1 THEN 'Business' WHEN 2 THEN 'Pleasure' WHEN 3 THEN 'Student' END AS purpose_label,
  f.birth_year, f.gender, f.airline, f.flight_number, f.visa_type
FROM fact f
LEFT JOIN lab r ON r.format_name = 'i94cntyl' AND r.code = CAST(f.residency AS VARCHAR)
LEFT JOIN lab p ON p.format_name = '$i94prtl' AND p.code = regexp_replace(f.entry_port, {_WS}, '', 'g')
LEFT JOIN lab m ON m.format_name = 'i94model' AND m.code = CAST(f.transportation AS VARCHAR)
LEFT JOIN lab s ON s.format_name = 'i94addrl' AND s.code = f.arrival_state
"""

ARRIVAL_STATE_BUCKETED_SQL = f"""
WITH {CATALOG_CTE}, fact AS ({_fact_sql()}),
s AS (SELECT DISTINCT code FROM current_cat WHERE format_name = 'i94addrl')
SELECT immi_id, residency, entry_port, arrival_date, transportation,
  CASE WHEN arrival_state IS NULL THEN NULL WHEN s.code IS NULL THEN '99' ELSE arrival_state END AS arrival_state,
  departure_date, age, travel_purpose, birth_year, gender, airline, flight_number, visa_type
FROM fact LEFT JOIN s ON fact.arrival_state = s.code
"""

TOP_ORIGIN_COUNTRIES_SQL = f"""
WITH {CATALOG_CTE}, {_lists_cte()}, fact AS ({_fact_sql()}),
c AS (SELECT residency, count(*) AS arrivals FROM fact WHERE residency IS NOT NULL GROUP BY residency
      ORDER BY arrivals DESC, residency LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY arrivals DESC, residency) AS INTEGER) AS rank, c.residency,
       lab.label AS country_label, c.arrivals
FROM c LEFT JOIN lab ON lab.format_name = 'i94cntyl' AND lab.code = CAST(c.residency AS VARCHAR)
"""


def _cur_sql(columns):
    from lakeport.plans.arrival_reports import _current_sql
    return _current_sql(columns)


_CODED_CTE = f"""
{_cur_sql(['i94cit', 'i94res', 'i94port', 'i94mode', 'i94addr'])},
v AS (
  SELECT 'citizenship' AS field, 'i94cntyl' AS format_name, CAST(CAST(trunc(i94cit) AS BIGINT) AS VARCHAR) AS code FROM cur WHERE NOT isnan(i94cit)
  UNION ALL SELECT 'residency', 'i94cntyl', CAST(CAST(trunc(i94res) AS BIGINT) AS VARCHAR) FROM cur WHERE NOT isnan(i94res)
  UNION ALL SELECT 'port', '$i94prtl', i94port FROM cur WHERE i94port IS NOT NULL
  UNION ALL SELECT 'mode', 'i94model', CAST(CAST(trunc(i94mode) AS BIGINT) AS VARCHAR) FROM cur WHERE NOT isnan(i94mode)
  UNION ALL SELECT 'state', 'i94addrl', i94addr FROM cur WHERE i94addr IS NOT NULL),
vs AS (SELECT v.field, v.code, st.status FROM v LEFT JOIN st ON v.format_name = st.format_name
       AND (CASE WHEN v.field = 'port' THEN regexp_replace(v.code, {_WS}, '', 'g') ELSE v.code END) = st.code)"""

CODE_COVERAGE_REPORT_SQL = f"""
WITH {CATALOG_CTE}, {_lists_cte()}, {_CODED_CTE}
SELECT field, count(*) AS n_rows, count(status) AS n_listed, count(*) FILTER (WHERE status = 'valid') AS n_valid
FROM vs GROUP BY field
"""

INVALID_CODE_COUNTS_SQL = f"""
WITH {CATALOG_CTE}, {_lists_cte()}, {_CODED_CTE}
SELECT field, code, status, count(*) AS records FROM vs
WHERE status IS NULL OR status <> 'valid' GROUP BY ALL
"""

RESIDENCY_COUNTRY_ISO_SQL = f"""
WITH {CATALOG_CTE}, {_cur_sql(['i94res'])},
valid AS (SELECT TRY_CAST(code AS INTEGER) AS residency, label FROM current_cat WHERE format_name = 'i94cntyl' AND status = 'valid'),
cc AS (SELECT lower(upper(regexp_replace(name, {_WS}, '', 'g'))) AS n,
              CASE WHEN count(DISTINCT code) + max(CASE WHEN code IS NULL THEN 1 ELSE 0 END) = 1 THEN max(code) END AS country_code
       FROM country_codes GROUP BY 1),
a AS (SELECT CASE WHEN isnan(i94res) THEN NULL ELSE CAST(trunc(i94res) AS INTEGER) END AS residency, count(*) AS n FROM cur GROUP BY 1)
SELECT valid.residency, valid.label, cc.country_code, coalesce(a.n, 0) AS arrivals
FROM valid LEFT JOIN cc ON lower(upper(regexp_replace(valid.label, {_WS}, '', 'g'))) = cc.n
LEFT JOIN a ON a.residency = valid.residency
"""

ARRIVALS_BY_PORT_STATE_SQL = f"""
WITH {CATALOG_CTE}, {_LOCATIONS_CTE}, {_cur_sql(['i94port'])},
loc AS (SELECT port_code, state FROM locations WHERE source = (SELECT max(file_name) FROM label_files))
SELECT loc.state AS port_state, count(*) AS arrivals, count(DISTINCT cur.i94port) AS ports
FROM cur LEFT JOIN loc ON regexp_replace(cur.i94port, {_WS}, '', 'g') = loc.port_code
GROUP BY loc.state
"""

ARRIVALS_QUARANTINE_SQL = f"""
WITH {CATALOG_CTE}, {_cur_sql(QUARANTINE_COLUMNS)},
s AS (SELECT DISTINCT code FROM current_cat WHERE format_name = 'i94addrl'),
p AS (SELECT DISTINCT code FROM current_cat WHERE format_name = '$i94prtl'),
r AS (SELECT CAST(trunc(cicid) AS BIGINT) AS immi_id, [
    CASE WHEN arrdate IS NULL OR isnan(arrdate) THEN 'no_arrival_date' END,
    CASE WHEN depdate IS NOT NULL AND NOT isnan(depdate) AND NOT isnan(arrdate) AND depdate < arrdate THEN 'departure_before_arrival' END,
    CASE WHEN i94bir IS NULL OR isnan(i94bir) OR i94bir < 0 OR i94bir > 110 THEN 'bad_age' END,
    CASE WHEN biryear IS NOT NULL AND NOT isnan(biryear) AND i94bir IS NOT NULL AND NOT isnan(i94bir)
          AND (i94yr - biryear - i94bir) NOT IN (0, 1) THEN 'birth_year_mismatch' END,
    CASE WHEN gender IS NULL OR gender NOT IN ('F', 'M') THEN 'bad_gender' END,
    CASE WHEN s.code IS NULL THEN 'unlisted_state' END,
    CASE WHEN p.code IS NULL THEN 'unlisted_port' END] AS rules
  FROM cur LEFT JOIN s ON cur.i94addr = s.code LEFT JOIN p ON regexp_replace(cur.i94port, {_WS}, '', 'g') = p.code)
SELECT immi_id, rule FROM (SELECT immi_id, unnest(rules) AS rule FROM r) WHERE rule IS NOT NULL
"""


# ---------------------------------------------------------------------------
# Port dimension


def port_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per port code of the current edition: label, status, named
    successor, the port that finally replaces a retired one (with its status
    and the number of hops), and for valid ports the place and home-country
    state. Lets the fact's entry ports be read, grouped by state, and
    retired codes mapped to their live successor in one join."""
    files = read_source(spark, source_dir, "label_files")
    cls = latest_edition(classify_codes(extract_labels(files)), files.select("file_name"))
    ports = cls.filter(F.col("format_name") == PORT_LIST).select(
        "source", F.col("code").alias("port_code"), "label", "status", "successor")
    chains = resolve_collapsed(cls)
    locs = port_locations(cls)
    out = ports.join(chains, ["source", "port_code"], "left").join(locs, ["source", "port_code"], "left")
    return out.select("port_code", "label", "status", "successor", "final_port", "final_status", "hops",
                      "place", "state")


PORT_DIMENSION_SQL = f"""
WITH RECURSIVE {CATALOG_CTE}, {_LOCATIONS_CTE},
ports AS (SELECT DISTINCT ON (source, code) source, code, label, status, successor FROM current_cat
          WHERE format_name = '$i94prtl'),
chain AS (
  SELECT source, code AS port_code, successor AS cur, [code] AS visited, 1 AS hops FROM ports WHERE status = 'collapsed'
  UNION ALL
  SELECT c.source, c.port_code, p.successor, list_append(c.visited, c.cur), c.hops + 1
  FROM chain c JOIN ports p ON c.source = p.source AND c.cur = p.code
  WHERE p.status = 'collapsed' AND NOT list_contains(c.visited, c.cur)),
last AS (SELECT * FROM chain QUALIFY row_number() OVER (PARTITION BY source, port_code ORDER BY hops DESC) = 1),
res AS (SELECT l.source, l.port_code,
          CASE WHEN list_contains(l.visited, l.cur) THEN NULL ELSE l.cur END AS final_port,
          CASE WHEN list_contains(l.visited, l.cur) THEN NULL ELSE p.status END AS final_status,
          CAST(CASE WHEN list_contains(l.visited, l.cur) THEN len(l.visited) ELSE l.hops END AS INTEGER) AS hops
        FROM last l LEFT JOIN ports p ON l.source = p.source AND l.cur = p.code)
SELECT p.code AS port_code, p.label, p.status, p.successor, res.final_port, res.final_status, res.hops,
       loc.place, loc.state
FROM ports p LEFT JOIN res ON res.source = p.source AND res.port_code = p.code
LEFT JOIN locations loc ON loc.source = p.source AND loc.port_code = p.code
"""


# ---------------------------------------------------------------------------
# Destination states over time


def arrivals_by_state_and_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current records per destination state and arrival month, states outside
    the current state list bucketed to '99' (missing states stay missing),
    beside the state's city population (each city counted once; NULL when
    the state has no demographics). Records are counted per raw state and
    month before the small state list and population are joined."""
    from lakeport.functions.dates import from_epoch_days
    from lakeport.plans.demographics import state_city_population
    from lakeport.plans.tables import build_demographics
    cur = latest_versions(read_source(spark, source_dir, "arrivals"), ["i94addr", "arrdate"])
    d = from_epoch_days("arrdate")
    per_raw = cur.groupBy(F.col("i94addr").alias("arrival_state"), F.year(d).alias("year"),
                          F.month(d).alias("month")).agg(F.count(F.lit(1)).alias("arrivals"))
    states = code_list(current_catalog(spark, source_dir), STATE_LIST)
    bucketed = bucket_unknown(per_raw, "arrival_state", states)
    per_state = bucketed.groupBy("arrival_state", "year", "month").agg(F.sum("arrivals").alias("arrivals"))
    pop = state_city_population(build_demographics(read_source(spark, source_dir, "city_demographics")))
    j = per_state.join(pop.select(F.col("state_code").alias("_s"), "population"),
                       per_state["arrival_state"] == F.col("_s"), "left")
    return j.select("arrival_state", "year", "month", "arrivals", F.col("population").alias("state_population"))


def _state_month_sql():
    from lakeport.plans.arrival_reports import _current_sql, _day_sql
    from lakeport.plans.lake import DEMOGRAPHIC_ROWS_SQL
    return f"""
WITH {CATALOG_CTE}, {_current_sql(['i94addr', 'arrdate'])},
s AS (SELECT DISTINCT code FROM current_cat WHERE format_name = 'i94addrl'),
demo AS ({DEMOGRAPHIC_ROWS_SQL}),
pop AS (SELECT state_code, CAST(sum(p) AS BIGINT) AS population
        FROM (SELECT city_name, state_code, max(total_population) AS p FROM demo GROUP BY ALL) GROUP BY state_code),
b AS (SELECT CASE WHEN cur.i94addr IS NULL THEN NULL WHEN s.code IS NULL THEN '99' ELSE cur.i94addr END AS arrival_state,
             CAST(year({_day_sql('arrdate')}) AS INTEGER) AS year, CAST(month({_day_sql('arrdate')}) AS INTEGER) AS month
      FROM cur LEFT JOIN s ON cur.i94addr = s.code)
SELECT b.arrival_state, b.year, b.month, count(*) AS arrivals, any_value(pop.population) AS state_population
FROM b LEFT JOIN pop ON pop.state_code = b.arrival_state
GROUP BY b.arrival_state, b.year, b.month
"""


ARRIVALS_BY_STATE_AND_MONTH_SQL = _state_month_sql()


def arrivals_by_citizenship_vs_residency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current records per (country of citizenship, country of residence),
    with both labels from the current edition and whether the two differ
    (travellers living outside their country of citizenship). Counted per
    code pair first; the country list is then joined twice as a small side."""
    cur = latest_versions(read_source(spark, source_dir, "arrivals"), ["i94cit", "i94res"])
    pairs = cur.groupBy(whole_int("i94cit").alias("citizenship"), whole_int("i94res").alias("residency")).agg(
        F.count(F.lit(1)).alias("arrivals"))
    labels = (code_list(current_catalog(spark, source_dir), COUNTRY_LIST).groupBy("code")
              .agg(F.max("label").alias("label")))
    cit = labels.select(F.col("code").alias("_c"), F.col("label").alias("citizenship_label"))
    res = labels.select(F.col("code").alias("_r"), F.col("label").alias("residency_label"))
    j = (pairs.join(cit, pairs["citizenship"].cast("string") == cit["_c"], "left")
         .join(res, pairs["residency"].cast("string") == res["_r"], "left"))
    differs = F.when(F.col("citizenship").isNotNull() & F.col("residency").isNotNull(),
                     F.col("citizenship") != F.col("residency"))
    return j.select("citizenship", "citizenship_label", "residency", "residency_label",
                    differs.alias("lives_abroad"), "arrivals")


def _cit_res_sql():
    from lakeport.plans.arrival_reports import _current_sql, _int_sql
    return f"""
WITH {CATALOG_CTE}, {_lists_cte()}, {_current_sql(['i94cit', 'i94res'])},
p AS (SELECT {_int_sql('i94cit')} AS citizenship, {_int_sql('i94res')} AS residency, count(*) AS arrivals FROM cur GROUP BY ALL)
SELECT p.citizenship, c.label AS citizenship_label, p.residency, r.label AS residency_label,
       CASE WHEN p.citizenship IS NOT NULL AND p.residency IS NOT NULL THEN p.citizenship <> p.residency END AS lives_abroad,
       p.arrivals
FROM p LEFT JOIN lab c ON c.format_name = 'i94cntyl' AND c.code = CAST(p.citizenship AS VARCHAR)
LEFT JOIN lab r ON r.format_name = 'i94cntyl' AND r.code = CAST(p.residency AS VARCHAR)
"""


ARRIVALS_BY_CITIZENSHIP_VS_RESIDENCY_SQL = _cit_res_sql()
