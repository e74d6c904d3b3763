"""Streaming jobs, run over everything landed so far (``availableNow``) and then stopped.

Each job keeps its checkpoint next to its output under the session's shared
folder, so running it again resumes from where it stopped: rows already
processed are not read again, and nothing is lost or written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickledger.plans.ingest import INGEST_COLUMNS
from tickledger.session import output_path
from tickledger.sources import price_store, tables
from tickledger.streaming import alerts
from tickledger.streaming import ingest as ingest_stream
from tickledger.streaming import quarantine, rollup
from tickledger.streaming import transfers as pair_stream


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_ingest_price_snapshots(spark: SparkSession, data_dir: str, currency: str = "USD",
                                  trigger_seconds: int | None = None) -> DataFrame:
    """Stream landed responses into the price store; returns the stored observations."""
    root = output_path(spark, "stream_price_ingest", data_dir, currency)
    _run(ingest_stream.start_ingest(spark, tables.table_path(data_dir, "quote_responses"), root + "/store",
                                    root + "/reports", root + "/checkpoint", currency, trigger_seconds))
    return price_store.read(spark, root + "/store").select(*INGEST_COLUMNS)


def stream_ledger_quarantine(spark: SparkSession, data_dir: str, trigger_seconds: int | None = None) -> DataFrame:
    """Validate ledger rows as they arrive; returns the quarantine table."""
    root = output_path(spark, "stream_ledger_quarantine", data_dir)
    _run(quarantine.start_quarantine(spark, tables.table_path(data_dir, "wallet_ledger"), root,
                                     root + "/checkpoint", trigger_seconds))
    return quarantine.read_quarantine(spark, root)


def stream_price_rollup(spark: SparkSession, data_dir: str, trigger_seconds: int | None = None) -> DataFrame:
    """Maintain hourly bars as observations arrive; returns the bar table."""
    root = output_path(spark, "stream_price_rollup", data_dir)
    _run(rollup.start_rollup(spark, tables.table_path(data_dir, "price_history"), root + "/bars",
                             root + "/checkpoint", trigger_seconds))
    return rollup.read_bars(spark, root + "/bars")


def stream_detect_transfers(spark: SparkSession, data_dir: str, trigger_seconds: int | None = None) -> DataFrame:
    """Maintain two-pass transfer pairs per case as ledger rows arrive; returns the pair table."""
    root = output_path(spark, "stream_transfer_pairs", data_dir)
    _run(pair_stream.start_pairs(spark, tables.table_path(data_dir, "wallet_ledger"), root,
                                 root + "/checkpoint", trigger_seconds))
    return pair_stream.read_pairs(spark, root)


def stream_price_alerts(spark: SparkSession, data_dir: str, move: float = 0.05, period_hours: int = 24, trigger_seconds: int | None = None) -> DataFrame:
    """Warn of prices that rose or fell by ``move`` within the period, as observations arrive; returns the alerts."""
    root = output_path(spark, "stream_price_alerts", data_dir, str(move), str(period_hours))
    _run(alerts.start_alerts(spark, tables.table_path(data_dir, "price_history"), root, root + "/checkpoint", move, period_hours * 3600, trigger_seconds))
    return alerts.read_alerts(spark, root)


# Reference SQL (DuckDB) for the alerts.
PRICE_ALERTS_SQL = """
WITH v AS (
  SELECT metadata.id AS id, metadata.currency AS currency, timestamp, price FROM price_history
  WHERE metadata.id IS NOT NULL AND price > 0 AND isfinite(price)
  QUALIFY row_number() OVER (PARTITION BY metadata.id, metadata.currency, timestamp ORDER BY last_updated DESC NULLS LAST, price DESC) = 1
),
r AS (
  SELECT *, min(price) OVER day AS low, max(price) OVER day AS high FROM v
  WINDOW day AS (PARTITION BY id, currency ORDER BY timestamp RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND CURRENT ROW)
),
d AS (
  SELECT id, currency, timestamp, 'up' AS direction, price, low AS base, price >= low * 1.05::DOUBLE AS moved FROM r
  UNION ALL SELECT id, currency, timestamp, 'down', price, high, price <= high * 0.95::DOUBLE FROM r
)
SELECT id, currency, timestamp, direction, price, base FROM d
QUALIFY moved AND NOT coalesce(lag(moved) OVER (PARTITION BY id, currency, direction ORDER BY timestamp), false)
"""
