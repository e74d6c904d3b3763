"""Ledger validation as rows arrive: quarantine malformed or repeated rows, pass the rest on.

The per-row checks (null id, direction, time, amount) need no memory.  The
repeat checks need, per (case, tx_id), the rows delivered before.  A native
streaming aggregation keyed by (case, tx_id) keeps those rows in the state
store (a row without an id is a key of its own); in update mode each
micro-batch emits the full delivery list of only the ids it touched.  Those
lists are judged with the batch rules, inside each list's row, and the rows
not written before are kept.  Rows arrive in seq order as a rule, so only rows
at or below the highest seq written are looked up in the outputs; a late file is
judged against all that has arrived and loses no row.

Each micro-batch writes its rows and its highest seq to folders named by the
batch id, replaced on replay, so a restart from the checkpoint neither loses
nor duplicates rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from tickledger import schemas
from tickledger.operators.ledger import CONTENT, quarantine_reason
from tickledger.streaming.sources import landed_stream, trigger_options

_LEDGER = schemas.WALLET_LEDGER.fieldNames()


def deliveries_by_id(rows: DataFrame) -> DataFrame:
    """Streaming aggregation: per (case, tx_id) every row delivered so far."""
    key = F.coalesce(F.col("tx_id"), F.concat(F.lit("\u0000"), F.col("seq").cast("string")))
    return rows.groupBy("case_id", key.alias("_key")).agg(
        F.collect_list(F.struct(*[c for c in _LEDGER if c != "case_id"])).alias("rows"))


_SAME_CONTENT = " AND ".join(f"y.{c} <=> x.{c}" for c in CONTENT)
_FIRSTS = f"""transform(rows, x -> struct(
    x AS r,
    array_min(transform(rows, y -> y.seq)) AS first_id,
    array_min(transform(filter(rows, y -> {_SAME_CONTENT}), y -> y.seq)) AS first_content))"""


def judge_deliveries(touched: DataFrame) -> DataFrame:
    """The batch rules applied to delivery lists: every row of every list with ``reason``.

    A list holds every delivery of one id, so the first seq of the id and of each
    row's content are array functions inside the list's row: no shuffle.
    """
    rows = touched.select("case_id", F.explode(F.expr(_FIRSTS)).alias("j")).select(
        "case_id", "j.r.*", F.col("j.first_id").alias("_first_id"), F.col("j.first_content").alias("_first_content"))
    reason = quarantine_reason(F.col("_first_content") < F.col("seq"), F.col("_first_id") < F.col("seq"))
    return rows.select(*_LEDGER, reason.alias("reason"))


def _written_up_to(spark: SparkSession, out_path: str, batch_id: int) -> int | None:
    try:
        progress = spark.read.parquet(f"{out_path}/progress").filter(F.col("batch_id") < batch_id)
        return progress.agg(F.max("max_seq")).first()[0]
    except AnalysisException:
        return None


def _unwritten(judged: DataFrame, out_path: str, batch_id: int, done: int) -> DataFrame:
    """The judged rows that no earlier micro-batch wrote; ``done`` is the highest seq written."""
    spark = judged.sparkSession
    written = [spark.read.parquet(f"{out_path}/{table}").filter(F.col("batch_id") < batch_id).select("seq") for table in ("quarantine", "clean_ledger")]
    late = judged.filter(F.col("seq") <= done).join(written[0].unionByName(written[1]), "seq", "left_anti")
    return judged.filter(F.col("seq") > done).unionByName(late)


def judge_batch(touched: DataFrame, batch_id: int, out_path: str) -> None:
    """Judge the delivery lists of the ids a micro-batch touched and write its new rows."""
    spark = touched.sparkSession
    done = _written_up_to(spark, out_path, batch_id)
    judged = judge_deliveries(touched)
    if done is not None:
        judged = _unwritten(judged, out_path, batch_id, done)
    judged = judged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        folder = f"batch_id={batch_id:012d}"
        judged.filter(F.col("reason").isNotNull()).select("seq", "case_id", "tx_id", "reason") \
            .write.mode("overwrite").parquet(f"{out_path}/quarantine/{folder}")
        judged.filter(F.col("reason").isNull()).drop("reason") \
            .write.mode("overwrite").parquet(f"{out_path}/clean_ledger/{folder}")
        top = judged.agg(F.max("seq")).first()[0]
        top = done if top is None else (top if done is None else max(top, done))
        spark.createDataFrame([(top,)], "max_seq bigint").write.mode("overwrite") \
            .parquet(f"{out_path}/progress/{folder}")
    finally:
        judged.unpersist()


def start_quarantine(spark: SparkSession, landing_path: str, out_path: str, checkpoint_path: str,
                     trigger_seconds: int | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream; quarantined rows go to ``out_path/quarantine``, clean rows to ``out_path/clean_ledger``."""
    rows = landed_stream(spark, landing_path, schemas.WALLET_LEDGER, max_files_per_trigger)
    return (deliveries_by_id(rows).writeStream.outputMode("update")
            .foreachBatch(lambda batch, batch_id: judge_batch(batch, batch_id, out_path))
            .option("checkpointLocation", checkpoint_path)
            .trigger(**trigger_options(trigger_seconds))
            .start())


def read_quarantine(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.parquet(f"{out_path}/quarantine").select("seq", "case_id", "tx_id", "reason")


def read_clean_ledger(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.parquet(f"{out_path}/clean_ledger").select(*_LEDGER)
