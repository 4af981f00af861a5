"""Raw-source readers. Every read declares its schema; nothing is inferred."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeport import schemas


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one landed raw table (``<source_dir>/<name>.parquet``) with its declared schema."""
    return spark.read.schema(schemas.RAW[name]).parquet(source_path(source_dir, name))


def read_csv(spark: SparkSession, path, schema: T.StructType = None, sep: str = ",") -> DataFrame:
    """Read delimited text with a header row.

    Every column is text unless a schema says otherwise; an empty field is
    NULL; the text ``NA`` is kept as a value (it is a real country code).
    Headers with spaces or hyphens are kept as written.
    """
    reader = spark.read.option("header", True).option("sep", sep).option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False)
    return reader.csv(path)


# Delimited files whose separator or header differs from a comma and the column names.
SEPARATORS = {"city_demographics": ";"}
HEADERS = {
    "country_codes": ["Name", "Code"],
    "city_demographics": [
        "City", "State", "Median Age", "Male Population", "Female Population", "Total Population",
        "Number of Veterans", "Foreign-born", "Average Household Size", "State Code", "Race", "Count"],
}


def read_delimited(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a lookup table from delimited files as its publisher delivers them.

    The header must be the expected one; columns get the raw table's names. Quoted fields
    may hold separators, doubled quotes and line breaks, so each file is read by one task.
    Text is kept as it is, outer white space included; an empty field is NULL."""
    columns = schemas.RAW[name].fieldNames()
    header = T.StructType([T.StructField(c, T.StringType()) for c in HEADERS.get(name, columns)])
    rows = (spark.read.schema(header).csv(
        path, header=True, enforceSchema=False, sep=SEPARATORS.get(name, ","), quote='"', escape='"',
        multiLine=True, lineSep="\n", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, mode="FAILFAST")
        .toDF(*columns))
    return rows.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in columns])


def read_label_files(spark: SparkSession, path: str) -> DataFrame:
    """The code-label texts of a folder, one row per file, line ends as they are."""
    # Spark gives the name as in a URL, where only '+' stands for itself.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    return spark.read.text(path, wholetext=True).select(name.alias("file_name"), F.col("value").alias("content"))


def register_views(tables: dict) -> None:
    """Name DataFrames as session views so they can be queried with ``spark.sql``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
