"""Streaming reads of landed tables."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickledger.session import use_utc


def landed_stream(spark: SparkSession, path: str, schema: StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files landing at ``path`` (a folder, or a single landed file).

    The schema is declared, so the stream never infers it.  A single file is
    watched through a one-file glob under its folder.
    """
    use_utc(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet"):
        folder, name = posixpath.split(path.rstrip("/"))
        return reader.option("basePath", folder).parquet(f"{folder}/{name[:-1]}[{name[-1]}]")
    return reader.parquet(path)


def trigger_options(trigger_seconds: int | None) -> dict:
    """``availableNow`` (process what has landed, then stop) or a fixed processing-time trigger."""
    if trigger_seconds is None:
        return {"availableNow": True}
    return {"processingTime": f"{trigger_seconds} seconds"}
