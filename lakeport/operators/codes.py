"""Code lists: the label description text turned into tables, and operators
that use them to read coded fact columns.

The label text holds blocks ``value NAME`` followed by ``code = 'label'``
lines and ended by ``;``; comments ``/* */`` sit between them. A doubled
quote inside a label stands for one quote.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeport.functions.values import strip_ws

PORT_LIST = "$i94prtl"
COUNTRY_LIST = "i94cntyl"
MODE_LIST = "i94model"
STATE_LIST = "i94addrl"
CATCH_ALL_STATE = "99"

# A quoted text with doubled quotes as escapes.
_QUOTED = r"'(?:[^']|'')*+'"
# One block: the list name, then everything up to the first ';' outside quotes.
_BLOCK = r"(?s)\bvalue\s+(\S+)\s((?:[^;']++|" + _QUOTED + r")*+);"
# One entry: a bare or quoted code, '=', a quoted label.
_ENTRY = r"(" + _QUOTED + r"|[^\s=';]+)\s*=\s*'((?:[^']|'')*+)'"
_COMMENT = r"(?s)/\*.*?\*/"


def extract_labels(df: DataFrame, text_col: str = "content", source_col: str = "file_name") -> DataFrame:
    """One row per list entry: ``(source, format_name, code, label)``.

    ``format_name`` is the list name as written (a leading ``$`` kept);
    ``code`` loses its quotes and surrounding white space; ``label`` is the
    text between the outer quotes with doubled quotes read as one, not
    trimmed. Comments are dropped first, so codes mentioned in them give no
    rows. Each text is parsed in its own task row; nothing is collected."""
    text = F.regexp_replace(F.col(text_col), _COMMENT, " ")
    blocks = df.select(
        F.col(source_col).alias("source"),
        F.arrays_zip(F.regexp_extract_all(text, F.lit(_BLOCK), 1).alias("name"),
                     F.regexp_extract_all(text, F.lit(_BLOCK), 2).alias("body")).alias("_b"))
    per_block = blocks.select("source", F.explode("_b").alias("_b")).select(
        "source", F.col("_b.name").alias("format_name"), F.col("_b.body").alias("body"))
    entries = per_block.select(
        "source", "format_name",
        F.arrays_zip(F.regexp_extract_all("body", F.lit(_ENTRY), 1).alias("code"),
                     F.regexp_extract_all("body", F.lit(_ENTRY), 2).alias("label")).alias("_e"))
    flat = entries.select("source", "format_name", F.explode("_e").alias("_e"))
    code = strip_ws(F.regexp_replace(strip_ws(F.col("_e.code")), r"^'|'$", ""))
    label = F.regexp_replace(F.col("_e.label"), "''", "'")
    return flat.select("source", "format_name", code.alias("code"), label.alias("label"))


def status_of(label: Column) -> Column:
    """valid, invalid, collapsed, unassigned or unknown, from the label text."""
    t = F.lower(F.regexp_replace(label, r"^\s+", ""))
    return (F.when(t.startswith("invalid"), "invalid")
            .when(t.startswith("collapsed"), "collapsed")
            .when(t.startswith("no ") & t.contains("code"), "unassigned")
            .when(t.startswith("unknown"), "unknown")
            .otherwise("valid"))


def classify_codes(catalog: DataFrame) -> DataFrame:
    """Catalog rows with a status and, for retired ports, the successor port
    named in 'Collapsed into ABC...' or 'Collapsed (ABC)...'."""
    status = status_of(F.col("label"))
    named = F.regexp_extract(F.col("label"), r"(?i)^\s*collapsed\s+(?:into\s+([^\s,()]+)|\(([^\s,()]+)\))", 1)
    named2 = F.regexp_extract(F.col("label"), r"(?i)^\s*collapsed\s+(?:into\s+([^\s,()]+)|\(([^\s,()]+)\))", 2)
    succ = F.when((status == "collapsed") & (F.col("format_name") == PORT_LIST),
                  F.coalesce(F.nullif(named, F.lit("")), F.nullif(named2, F.lit(""))))
    return catalog.select("source", "format_name", "code", "label", status.alias("status"), succ.alias("successor"))


def latest_edition(catalog: DataFrame, editions: DataFrame = None) -> DataFrame:
    """Catalog rows of the edition whose name sorts last (the current edition).

    The edition names are aggregated to one row and joined back through a
    one-row broadcast, so the catalog never passes through the driver."""
    names = (editions if editions is not None else catalog.select(F.col("source").alias("file_name")))
    last = names.agg(F.max("file_name").alias("_latest"))
    return catalog.join(F.broadcast(last), catalog["source"] == F.col("_latest")).drop("_latest")


def code_list(catalog: DataFrame, format_name: str) -> DataFrame:
    return catalog.filter(F.col("format_name") == F.lit(format_name))


def port_locations(classified: DataFrame) -> DataFrame:
    """Valid port labels split into place and home-country state.

    With a comma, the candidate state is the first word after the last comma
    and the place is the text before it; otherwise the last word and the text
    before it. The state is kept only when it is a code of the state list of
    the same edition other than the catch-all."""
    ports = classified.filter((F.col("format_name") == PORT_LIST) & (F.col("status") == "valid"))
    lab = F.col("label")
    has_comma = lab.contains(",")
    after = F.regexp_extract(lab, r",([^,]*)$", 1)
    cand = F.when(has_comma, F.regexp_extract(after, r"^\s*(\S+)", 1)).otherwise(F.regexp_extract(lab, r"(\S+)\s*$", 1))
    place = F.when(has_comma, F.regexp_extract(lab, r"(?s)^(.*),[^,]*$", 1)).otherwise(
        F.regexp_extract(lab, r"(?s)^(.*?)\S+\s*$", 1))
    shaped = ports.select("source", F.col("code").alias("port_code"), strip_ws(place).alias("place"),
                          F.nullif(cand, F.lit("")).alias("_cand"))
    states = (classified.filter((F.col("format_name") == STATE_LIST) & (F.col("code") != CATCH_ALL_STATE))
              .select(F.col("source").alias("_src"), F.col("code").alias("_state")).dropDuplicates())
    joined = shaped.join(states, (shaped["source"] == states["_src"]) & (shaped["_cand"] == states["_state"]), "left")
    return joined.select("source", "port_code", "place", F.col("_state").alias("state"))


def decode(df: DataFrame, column, catalog: DataFrame, format_name: str, label_name: str,
           code_text: Column = None) -> DataFrame:
    """Add the label of ``column`` from one list; unmatched or NULL codes give
    NULL and the row count never changes (the list is first reduced to one
    label per code)."""
    key = code_text if code_text is not None else F.col(column)
    labels = (code_list(catalog, format_name).groupBy("code").agg(F.max("label").alias(label_name))
              .withColumnRenamed("code", f"_{label_name}_code"))
    with_key = df.withColumn(f"_{label_name}_key", key)
    out = with_key.join(labels, with_key[f"_{label_name}_key"] == labels[f"_{label_name}_code"], "left")
    return out.drop(f"_{label_name}_key", f"_{label_name}_code")


def bucket_unknown(df: DataFrame, column: str, valid: DataFrame, other: str = CATCH_ALL_STATE) -> DataFrame:
    """Replace values of ``column`` not found in ``valid.code`` (exact match)
    by ``other``; NULL stays NULL."""
    codes = valid.select(F.col("code").alias("_known")).dropDuplicates()
    j = df.join(codes, df[column] == codes["_known"], "left")
    fixed = F.when(F.col(column).isNull(), F.lit(None)).when(F.col("_known").isNull(), F.lit(other)).otherwise(F.col(column))
    return j.withColumn(column, fixed).drop("_known").select(*df.columns)


def whole_number_text(c) -> Column:
    """A double code as whole-number text ('112', never '112.0')."""
    from lakeport.functions.values import whole_long
    return whole_long(c).cast("string")
