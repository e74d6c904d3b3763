"""Readers for the stored tables, always with a declared schema.

A declared schema skips inference (no extra pass over the files) and keeps the
column types stable whatever the files hold.  Filters and projections applied to
the returned DataFrames reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickledger import schemas
from tickledger.session import use_utc


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the stored tables of ``data_dir`` by name (the session is pinned to UTC)."""
    use_utc(spark)
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def quote_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quote_responses")


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_history")


def wallet_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wallet_ledger")


def ledger_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ledger_uploads")
