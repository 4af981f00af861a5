"""Corpus jobs over the tables ``documents``, ``pages`` and ``embeddings`` of a source folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeport.llm import (benchmark_leaks, line_quality, packing, repeated_lines,
                          rule_cascade, secret_scan, set_join, sharding, token_files, warc,
                          whitening)
from lakeport.llm.stages import staged
from lakeport.llm.tokens import default_tokenizer


def _documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents grouped where their 3-word shingles have a Jaccard similarity of 0.9."""
    return set_join.similar_documents(_documents(spark, source_dir), shingle_words=3,
                                      part=90, whole=100)


def token_file_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as compressed token files, each closed by id 2, and list
    what the files hold: each document's place, length and checksum."""
    docs = _documents(spark, source_dir).select(F.col("doc_id").alias("id"), "text")
    written = staged(token_files.write_token_files(docs, default_tokenizer(), end_id=2), "token_files")
    return token_files.read_token_files(written).select(
        F.col("id").alias("doc_id"), "start",
        (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack all documents, each closed by id 0, into sequences of at most 2048 tokens."""
    docs = _documents(spark, source_dir).select(F.col("doc_id").alias("id"), "text")
    tokens = token_files.tokenized(docs, default_tokenizer(), end_id=0)
    pieces = packing.cut(tokens, 2048).select(
        F.col("id").alias("doc_id"), "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(staged(pieces, "pieces"), ["doc_id", "piece"])


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages as compressed web archives and list the records read back."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet")
    written = staged(warc.write_archives(pages), "archive_files")
    return warc.read_archives(written, [
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shuffle all documents into 40 shards whose row counts differ by one at most."""
    docs = _documents(spark, source_dir).select("doc_id", "text")
    payload = F.encode(F.coalesce("text", F.lit("")), "utf-8")
    return sharding.shuffle_into_shards(docs, 40).select(
        "doc_id", (F.length(payload) + 16).cast("long").alias("size"),
        F.crc32(payload).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def rule_checked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text figures of all documents and whether the quality rules keep them."""
    docs = _documents(spark, source_dir).select("doc_id", "text")
    rules = rule_cascade.BASE_RULES | rule_cascade.FURTHER_RULES
    sample = rule_cascade.measured(rule_cascade.stored_sample(docs))
    order = rule_cascade.order_rules(sample, rules)
    checked = rule_cascade.cascade(rule_cascade.measured(docs), rules, order)
    base = F.expr(" or ".join(f"({rule})" for rule in rule_cascade.BASE_RULES.values()))
    return checked.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                          "n_repeat_words", base.alias("base_failed"),
                          F.col("rejected_by").isNull().alias("kept"))


def _held_out() -> Column:
    """Documents that no model learns from, so that its scores can be judged on them."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def quality_model(spark: SparkSession, source_dir: str) -> line_quality.Quality:
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").where(~_held_out())
    return line_quality.learn_from_labels(_documents(spark, source_dir), labels)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document as the labels mark it, from a model of its lines."""
    scored = line_quality.with_quality(_documents(spark, source_dir).select("doc_id", "text"),
                                       quality_model(spark, source_dir), score_column="score")
    return scored.select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def leaked_questions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a benchmark question, as it is or with other numbers and names."""
    docs = _documents(spark, source_dir)
    leaks = benchmark_leaks.find_leaks(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    return (docs.select("doc_id", benchmark_leaks.text_key("text").alias("text_key"))
            .join(leaks, "text_key").select("doc_id", "item_id", "share", "refilled"))


def leaked_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in all documents: place, length, digest and probability, not the value."""
    forest = secret_scan.train(secret_scan.labelled_findings(spark))
    found = secret_scan.with_secrets(_documents(spark, source_dir).select("doc_id", "text"), forest)
    return found.select("doc_id", F.inline("secrets")).select(
        "doc_id", "start", F.length("value").alias("length"),
        F.sha2("value", 256).alias("value_sha256"), "probability")


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of all documents without the lines that three or more of them hold."""
    cleaned = repeated_lines.without_repeated_lines(_documents(spark, source_dir).select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped",
                          F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """All embeddings along their eight leading components, one row for each of them."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet").select("vec_id", "embedding")
    model = whitening.fit(vectors)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, "
                                         "whitened double, explained double, identity_error double")
    found = staged(whitening.with_whitened(vectors, model).where("whitened IS NOT NULL")
                   .select("vec_id", "whitened.*"), "whitened")
    error = whitening.identity_error(found.select("values"), len(model.variances))
    explained = F.array(*[F.lit(float(share)) for share in model.explained]).cast("array<double>")
    return found.select("vec_id", "deviation", F.posexplode("values")).select(
        "vec_id", (F.col("pos") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"), F.col("col").alias("whitened"),
        explained[F.col("pos")].alias("explained"), F.lit(error).alias("identity_error"))
