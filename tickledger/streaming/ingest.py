"""Continuous ingest of landed provider responses into the price store.

Each micro-batch runs the batch ingest (validate, normalize, append, report).
Exactly-once comes from two sides: the stream's checkpoint records which files
each batch read, and the store skips loads it already holds, so a batch replayed
after a failure adds nothing; its reports are rewritten in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickledger import schemas
from tickledger.plans.ingest import run_ingest
from tickledger.streaming.sources import landed_stream, trigger_options

DEFAULT_POLL_SECONDS = 600


def start_ingest(spark: SparkSession, landing_path: str, store_path: str, report_path: str,
                 checkpoint_path: str, currency: str = "USD", trigger_seconds: int | None = DEFAULT_POLL_SECONDS,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the ingest stream; ``trigger_seconds=None`` processes what has landed and stops."""
    responses = landed_stream(spark, landing_path, schemas.QUOTE_RESPONSES, max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        run_ingest(batch, store_path, report_path, currency, run_tag=f"stream-{batch_id:012d}")

    return (responses.writeStream.foreachBatch(each_batch)
            .option("checkpointLocation", checkpoint_path)
            .trigger(**trigger_options(trigger_seconds))
            .start())
