"""Turn raw documents into packed training sequences.

Every stage takes all rows that the one before it kept, and its result is stored
before the next one starts, so a lost executor costs no finished stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeport.llm import (benchmark_leaks, line_quality, packing, queries, secret_scan, set_join,
                          token_files)
from lakeport.llm.stages import staged
from lakeport.llm.tokens import default_tokenizer


def good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave out documents that the quality model takes for bad."""
    model = queries.quality_model(spark, source_dir)
    scored = line_quality.with_quality(docs, model, score_column="_quality_score")
    return scored.where("_quality_score >= 0.5").select(*docs.columns)


def different_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return set_join.without_near_duplicates(docs)


def unleaked_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark question."""
    return benchmark_leaks.without_leaks(
        docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def redacted_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Put a mark in the place of credentials; no document goes."""
    forest = secret_scan.train(secret_scan.labelled_findings(spark))
    return secret_scan.redact(docs, forest).withColumn("n_chars", F.length("text").cast("long"))


def packed_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of all documents, each closed by id 0, with their places in sequences
    of at most 2048 tokens."""
    tokens = token_files.tokenized(docs.select(F.col("doc_id").alias("id"), "text"),
                                   default_tokenizer(), end_id=0)
    return packing.packed_documents(tokens).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", different_documents),
    ("benchmark_leaks", unleaked_documents),
    ("secrets", redacted_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, source_dir), name)
    return docs
