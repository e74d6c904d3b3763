"""Landed provider responses stored as raw files, one response per file.

A landing folder of raw response files becomes the ``quote_responses`` shape:
the file path is the response id, the file's modification time its capture
time, and the whole file text its body.  Each file is read whole (one row per
file), so a response is never split across rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickledger.session import use_utc


def read_landed_files(spark: SparkSession, path: str, convert: str = "USD") -> DataFrame:
    """Raw response files under ``path`` as rows (response_id, fetched_at, convert, body)."""
    use_utc(spark)
    files = spark.read.text(path, wholetext=True)
    return files.select(
        F.col("_metadata.file_path").alias("response_id"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.lit(convert).alias("convert"),
        F.col("value").alias("body"),
    )
