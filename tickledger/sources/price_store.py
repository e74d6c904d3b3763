"""The price time series store: Parquet partitioned by the UTC date of capture.

Appends are idempotent per load: rows of a ``load_id`` already stored are not
written again, so replaying a batch (a rerun, or a stream batch retried after a
failure) adds nothing.  Only the date partitions a batch touches are consulted.
Reads derive date bounds from a time range so the scan skips whole partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


PARTITION = "dt"


def exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


def with_partition(observations: DataFrame) -> DataFrame:
    return observations.withColumn(PARTITION, F.to_date(F.col("timestamp")))


def append(observations: DataFrame, path: str) -> DataFrame:
    """Append observations (must carry ``load_id``) to the store at ``path``; return the rows added.

    Loads already present in the touched date partitions are skipped.  Rows are
    clustered by (dt, load_id) before the write so each load lands in few files.
    """
    spark = observations.sparkSession
    batch = with_partition(observations)
    if exists(spark, path):
        days = [r[0] for r in batch.select(PARTITION).distinct().collect()]
        stored = (spark.read.parquet(path).filter(F.col(PARTITION).isin(days))
                  .select(PARTITION, "load_id").distinct())
        batch = batch.join(stored, on=[PARTITION, "load_id"], how="left_anti")
    batch = batch.repartition(PARTITION, "load_id")
    batch.write.mode("append").partitionBy(PARTITION).parquet(path)
    return batch


def read(spark: SparkSession, path: str, time_start=None, time_stop=None) -> DataFrame:
    """Stored rows, optionally only those whose date partition can hold [time_start, time_stop]."""
    df = spark.read.parquet(path)
    if time_start is not None:
        df = df.filter(F.col(PARTITION) >= F.to_date(F.lit(time_start).cast("timestamp")))
    if time_stop is not None:
        df = df.filter(F.col(PARTITION) <= F.to_date(F.lit(time_stop).cast("timestamp")))
    return df
