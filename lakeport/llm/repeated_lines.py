"""Lines that many documents repeat, found batch by batch through sorted runs.

The lines seen so far are kept as hashes in sorted runs. Each new batch of documents
is anti-joined with all runs; the lines that none of them holds form the batch's own
run. Runs of one level are merged into one of the next as soon as there are enough,
so a batch meets few runs however many came before it.
"""

import hashlib
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeport.llm.stages import new_folder, staged


def line_keys(text: str | None, min_chars: int) -> list[bytes]:
    """A 128-bit hash for each line of ``text``, empty for lines that are too short.

    White space (space, 0x09 to 0x0D) at both ends and the case of A-Z don't count.
    """
    keys = []
    for line in (text or "").encode("utf-8", "surrogatepass").split(b"\n"):
        line = line.strip(b" \t\n\v\f\r").lower()
        long = len(line) >= min_chars and len(line.decode("utf-8", "surrogatepass")) >= min_chars
        keys.append(hashlib.blake2b(line, digest_size=16).digest() if long else b"")
    return keys


class LineRuns:
    """The lines seen so far, each with the document (``id``) that brought it.

    Runs are bucketed by line, so that a join with them moves the new lines only. They
    live in a database of their own in the shared folder, which ``drop`` removes.
    """

    def __init__(self, spark: SparkSession, width: int = 2):
        """``width`` runs of one level make one of the next."""
        self.spark, self.width, self.levels = spark, width, [[]]
        self.database = f"line_runs_{uuid.uuid4().hex[:12]}"
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        spark.sql(f"CREATE DATABASE {self.database} LOCATION '{new_folder(spark, 'line_runs')}'")

    def _write(self, lines: DataFrame) -> str:
        name = f"{self.database}.run_{uuid.uuid4().hex[:12]}"
        (lines.select("line", "id").repartition(self.buckets, "line")
         .write.bucketBy(self.buckets, "line").sortBy("line").saveAsTable(name))
        return name

    def runs(self) -> list[DataFrame]:
        return [self.spark.table(name) for level in self.levels for name in level]

    def add(self, batch: DataFrame) -> None:
        """Add the lines (``line``, ``id``) that no run holds, each with its largest id."""
        unseen = batch.groupBy("line").agg(F.max("id").alias("id"))
        for run in self.runs():
            unseen = unseen.join(run, "line", "left_anti")
        self.levels[0].append(self._write(unseen))
        for level, names in enumerate(self.levels):
            if len(names) < self.width:
                break
            if level + 1 == len(self.levels):
                self.levels.append([])
            merged = self.spark.table(names[0])
            for name in names[1:]:
                merged = merged.union(self.spark.table(name))
            self.levels[level + 1].append(self._write(merged))
            self.levels[level] = []
            for name in names:
                self.spark.sql(f"DROP TABLE {name}")

    def repeated(self, lines: DataFrame) -> DataFrame:
        """The rows of ``lines`` that another document brought first."""
        for run in self.runs():
            lines = lines.join(run, ["line", "id"], "left_anti")
        return lines

    def drop(self) -> None:
        self.spark.sql(f"DROP DATABASE {self.database} CASCADE")


def _repeated_lines(docs: DataFrame, min_docs: int, min_chars: int, batches: int) -> DataFrame:
    """``id`` and ``line`` of the lines to drop. ``docs`` has the columns id and text."""
    keys = F.pandas_udf(lambda texts: pd.Series([list(set(line_keys(t, min_chars)) - {b""})
                                                 for t in texts], dtype=object), "array<binary>")
    spark, docs = docs.sparkSession, docs.where("id IS NOT NULL")
    cuts = docs.select(F.percentile_approx("id", [k / batches for k in range(1, batches)])).head()[0]
    # Batches go from large ids to small ones: who brings a line first keeps it.
    batch = sum((F.lit(cut) > F.col("id")).cast("int") for cut in cuts or []) + F.lit(0)
    path = new_folder(spark, "lines")
    docs.select("id", batch.alias("batch"), F.explode(keys("text")).alias("line")).write.partitionBy(
        "batch").option("compression", "zstd").parquet(path)
    lines = spark.read.schema(f"id {docs.schema['id'].dataType.simpleString()}, line binary, batch int").parquet(path)
    seen = LineRuns(spark)
    try:
        for number in range(batches):
            seen.add(lines.where(F.col("batch") == number))
        again = staged(seen.repeated(lines.select("line", "id")).distinct(), "repeated_lines")
    finally:
        seen.drop()
    # The first holder is not among the rows of ``again``.
    frequent = staged(again.groupBy("line").count().where(F.col("count") >= min_docs - 1)
                      .select("line"), "frequent_lines")
    return again.join(frequent, "line")


def without_repeated_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20, batches: int = 4,
                           id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Drop lines found in ``min_docs`` documents or more, except where the id is largest.

    Lines are compared as ``line_keys`` tells; those shorter than ``min_chars`` always
    stay. All rows and columns stay too. ``n_lines`` (before dropping) and ``n_dropped``
    are added and replace columns of those names. NULL counts as one empty line and stays
    NULL. Rows with the same id are one document; rows without an id keep all their
    lines and count for none. Ids are numbers; their range is cut into ``batches``.
    """
    drops = (_repeated_lines(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")),
                             min_docs, min_chars, batches)
             .groupBy("id").agg(F.collect_list("line").alias("lines")))

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def cleaned(texts: pd.Series, drops: pd.Series) -> pd.DataFrame:
        rows = []
        for text, drop in zip(texts, drops, strict=True):
            lines, drop = (text or "").split("\n"), set() if drop is None else set(drop)
            kept = [line for line, key in zip(lines, line_keys(text, min_chars), strict=True)
                    if key not in drop] if drop else lines
            rows.append((None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    rows = docs.select(F.struct("*").alias("row"))
    joined = rows.join(drops, F.col("row")[id_column] == F.col("id"), "left").select(
        "row", cleaned(F.col("row")[text_column], "lines").alias("new"))
    stay = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return joined.select(*[F.col("new.text" if c == text_column else f"row.`{c}`").alias(c) for c in stay],
                         "new.n_lines", "new.n_dropped")
