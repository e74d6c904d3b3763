"""Runnable jobs over a folder with the tables ``documents``, ``labels``, ``benchmark`` and ``pages``.

Each takes (spark, data_dir), reads whole tables, applies one operator with its production
settings and returns one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickledger.llm import bpe, contamination, divergence, language_model, licenses, passages, pii, quality, repetition, secrets, similarity, urls

# Hosts and paths to keep or drop; the longest fitting rule decides.
URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]

# Grades of the quality ratings: 0 toxic, 1 poor, 2 good.
GRADE = "CASE WHEN toxic = 1 THEN 0 WHEN quality = 0 THEN 1 WHEN quality = 1 THEN 2 END"
GOOD = 2
KEEP_FROM = 0.5


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_round_trip(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token count of every document, with checksums of its token ids and of the text decoded from them."""
    tokenizer = bpe.Tokenizer(spark, rank_file or default_rank_file())
    decoded = tokenizer.round_trip(read(spark, data_dir, "documents").select("doc_id", "text"))
    return decoded.select("doc_id", "n_tokens", bpe.sha256("token_ids").alias("ids_sha256"),
                          bpe.sha256("decoded").alias("decoded_sha256"))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document, the chance that it is good, and whether to keep it."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.fit(docs, read(spark, data_dir, "labels"), GRADE, GOOD)
    return quality.score(docs, model, GOOD).select(
        "doc_id", "expected_grade", "tail_probability", (F.col("tail_probability") >= KEEP_FROM).alias("kept"))


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether it passes the repetition rules."""
    found = repetition.repetition(read(spark, data_dir, "documents").select("doc_id", "text"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.select("doc_id", *repetition.COUNTS, failed.alias("base_failed"),
                        (~failed & ~F.col("repetitive")).alias("kept"), *repetition.SHARES)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses named in every document, with the places of the phrases that are always reported."""
    found = licenses.scan(read(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.expr("filter(detections, d -> d.priority = 0)")
    labels = lambda column: F.array_join(F.array_sort(F.array_distinct(F.expr(f"transform({column}, d -> d.label)"))), ",")
    # a longer phrase is surer evidence: twelve words or more give 1
    score = F.coalesce(F.expr("array_max(transform(detections, d -> least(1D, (d.end - d.start) / 12D)))"), F.lit(0.0))
    return found.withColumn("base", base).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.expr("array_min(base.start)").cast("long").alias("first_word"),
        F.expr("array_max(base.start)").cast("long").alias("last_word"),
        labels("base").alias("base_labels"), labels("detections").alias("labels"), score.alias("score"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return urls.judge(read(spark, data_dir, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")


def _named(spans: str) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")


def _span_report(found: DataFrame, spans: str, kinds: list[str]) -> DataFrame:
    """Counts by kind, checksum of the spans of those kinds, and all spans."""
    base = F.filter(spans, lambda s: s.kind.isin(kinds))
    counts = [F.expr(f"size(filter({spans}, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, bpe.sha256(_named(base)).alias("base_sha256"), _named(F.col(spans)).alias("spans"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: strong findings and linked credential parts."""
    found = secrets.scan(read(spark, data_dir, "documents").select("doc_id", "text"))
    return _span_report(found, "secrets", list(secrets.STRONG))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, also with some words replaced."""
    found = contamination.leaks(read(spark, data_dir, "documents").select("doc_id", "text"), read(spark, data_dir, "benchmark"))
    return found.select(F.col("document.id").alias("doc_id"), F.col("item").alias("item_id"), "first_word", "n_windows")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of five-word shingles and the smallest id of its near-duplicate group."""
    found = similarity.groups(read(spark, data_dir, "documents").select("doc_id", "text"))
    return found.withColumnRenamed("id", "doc_id")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: rule matches and what the span model adds."""
    return _span_report(pii.scan(read(spark, data_dir, "documents").select("doc_id", "text")), "pii", pii.KINDS)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document that lie in passages of 400 bytes found elsewhere, and a checksum of the rest."""
    found = passages.cut(read(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        "n_removed", "n_spans", bpe.sha256("kept").alias("kept_sha256"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the vocabularies of each language's sources lie apart, and the terms each source prefers."""
    return divergence.audit(read(spark, data_dir, "documents").select("lang", "source", "text"))


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 chance of every document by single words and by word pairs, learned from six documents in seven."""
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    scored = language_model.score(read(spark, data_dir, "documents").select("doc_id", "text"), remainder != 2)
    return scored.select("doc_id", (remainder == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
