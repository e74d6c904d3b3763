"""Hourly price bars maintained as observations arrive, late loads included.

The bars are a Structured Streaming aggregation in update mode with no
watermark: a row for an old hour still updates its bar, and nothing is dropped
for lateness (the price of that guarantee is that the aggregation state keeps
one entry per bar; use the RocksDB state store for large feeds).  Each
micro-batch's changed bars replace their old versions in a bar table
partitioned by day; only the days a batch touches are rewritten, and a replayed
batch writes the same bars again.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from tickledger import schemas
from tickledger.operators.prices import rollup
from tickledger.session import ensure_checkpoint_dir
from tickledger.streaming.sources import landed_stream, trigger_options

BAR_KEY = ["id", "currency", "bucket_start"]
BAR_COLUMNS = [*BAR_KEY, "open", "high", "low", "close", "mean", "n", "volume_24h", "circulating_supply"]


def merge_bars(changed: DataFrame, table_path: str) -> None:
    """Replace the bars in ``changed`` in the day-partitioned bar table at ``table_path``."""
    spark = changed.sparkSession
    ensure_checkpoint_dir(spark)
    changed = changed.select(*BAR_COLUMNS, F.to_date("bucket_start").alias("day")).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        days = [r[0] for r in changed.select("day").distinct().collect()]
        if not days:
            return
        try:
            current = spark.read.parquet(table_path).filter(F.col("day").isin(days)).select(*BAR_COLUMNS, "day")
            new = changed.select(*[F.col(k).alias(f"new_{k}") for k in BAR_KEY])
            # an id or currency may be null
            kept = current.join(new, [current[k].eqNullSafe(new[f"new_{k}"]) for k in BAR_KEY], "left_anti")
            merged = kept.unionByName(changed)
        except AnalysisException:
            merged = changed
        # materialize before overwriting the partitions the merge has just read
        merged = merged.checkpoint(eager=True)
        merged.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("day").parquet(table_path)
    finally:
        changed.unpersist()


def start_rollup(spark: SparkSession, landing_path: str, table_path: str, checkpoint_path: str,
                 trigger_seconds: int | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the hourly bar stream over landed price observations."""
    rows = landed_stream(spark, landing_path, schemas.PRICE_HISTORY, max_files_per_trigger)
    bars = rollup(rows, 3600)
    return (bars.writeStream.outputMode("update")
            .foreachBatch(lambda batch, batch_id: merge_bars(batch, table_path))
            .option("checkpointLocation", checkpoint_path)
            .trigger(**trigger_options(trigger_seconds))
            .start())


def read_bars(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(*BAR_COLUMNS)
