"""Price alerts kept up to date while observations arrive.

Each micro-batch stores its rows by day, then works out the days it touches anew, and those that its rows'
period reaches, from all rows received for them.  So a late row corrects the alerts after it, and a batch
that is repeated writes the same again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickledger import schemas
from tickledger.operators import alerts
from tickledger.sources.price_store import PARTITION, with_partition
from tickledger.streaming.sources import landed_stream, trigger_options


def update_alerts(batch: DataFrame, batch_id: int, root: str, move: float, period_seconds: int) -> None:
    """Fold one micro-batch into the received rows and the table of daily moves."""
    spark = batch.sparkSession
    arrived = f"{root}/received/batch_id={batch_id:012d}"
    with_partition(batch).repartition(PARTITION).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(PARTITION).parquet(arrived)
    stored = with_partition(spark.createDataFrame([], schemas.PRICE_HISTORY)).schema
    # one value for each day touched
    touched = {row[0] for row in spark.read.schema(stored).parquet(arrived).select(PARTITION).distinct().collect()}
    if not touched:
        return
    reach = alerts.days_back(period_seconds)
    changed = {day + dt.timedelta(days=n) for day in touched for n in range(reach + 1)}
    needed = {day - dt.timedelta(days=n) for day in changed for n in range(reach + 1)}
    received = spark.read.schema(stored).parquet(f"{root}/received").filter(F.col(PARTITION).isin(sorted(needed)))
    moves = alerts.daily_moves(received, move, period_seconds).filter(F.col("day").isin(sorted(changed)))
    moves.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{root}/moves")


def start_alerts(spark: SparkSession, landing_path: str, root: str, checkpoint_path: str, move: float = 0.05, period_seconds: int = alerts.DAY_SECONDS,
                 trigger_seconds: int | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the alert stream over landed price observations."""
    rows = landed_stream(spark, landing_path, schemas.PRICE_HISTORY, max_files_per_trigger)
    return (rows.writeStream.foreachBatch(lambda batch, batch_id: update_alerts(batch, batch_id, root, move, period_seconds))
            .option("checkpointLocation", checkpoint_path).trigger(**trigger_options(trigger_seconds)).start())


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts of all rows received so far."""
    return alerts.settled(spark.read.parquet(f"{root}/moves"))
