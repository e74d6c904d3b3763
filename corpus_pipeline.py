"""Corpus preparation: from raw documents to tokens, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame that is written as Parquet and
read again as the next stage's documents.  ``run`` applies them all to the table ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickledger.llm import bpe, contamination, quality, queries, secrets, similarity
from tickledger.session import run_path

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_AT_A_TIME = 1000


def _small_batches(spark: SparkSession) -> None:
    """Hand whole texts to Python few at a time, or a task holds thousands of them several times over."""
    if not 0 < int(spark.conf.get(BATCH_ROWS)) <= TEXTS_AT_A_TIME:
        spark.conf.set(BATCH_ROWS, TEXTS_AT_A_TIME)


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier does not expect to be good."""
    _small_batches(spark)
    model = quality.fit(docs, queries.read(spark, data_dir, "labels"), queries.GRADE, queries.GOOD)
    scored = quality.score(docs, model, queries.GOOD)
    return scored.filter(F.col("tail_probability") >= queries.KEEP_FROM).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    _small_batches(spark)
    return similarity.one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return contamination.clean(docs, queries.read(spark, data_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts and count their characters again."""
    return secrets.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add token ids, their number, and whether they decode to the same text."""
    _small_batches(spark)
    decoded = bpe.Tokenizer(spark, queries.default_rank_file()).round_trip(docs)
    whole = F.col("decoded") == F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return decoded.withColumn("round_trip", whole).drop("decoded", "text")


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scans", redact_secrets),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the whole table ``documents`` of the folder."""
    docs, folder = queries.read(spark, data_dir, "documents"), run_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
