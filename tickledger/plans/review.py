"""Jobs for reviewing detected transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickledger.operators import ledger as L
from tickledger.operators import review, transfers
from tickledger.plans.transfers import DETECT_TRANSFERS_BY_CASE_SQL
from tickledger.sources import tables


def transfer_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each case's transfer pairs with how many other rows could have taken either side."""
    ledger = tables.wallet_ledger(spark, data_dir)
    return review.confidence(ledger, transfers.detect_transfers(ledger, by=["case_id"]))


def round_trip_transfers(spark: SparkSession, data_dir: str, max_hops: int = 4, period_days: int = 7, max_loss: float = 0.1) -> DataFrame:
    """Money that leaves a wallet and comes back through other wallets, as chains of detected transfers."""
    ledger = tables.wallet_ledger(spark, data_dir)
    sides = L.pair_sides(ledger, transfers.detect_transfers(ledger, by=["case_id"]))
    return review.round_trips(sides, max_hops, period_days * 86_400, max_loss)


# Reference SQL (DuckDB), which lists all candidates.
TRANSFER_CONFIDENCE_SQL = """
WITH pairs AS (""" + DETECT_TRANSFERS_BY_CASE_SQL + """),
cand AS (
  SELECT i.case_id, coalesce('id ' || i.tx_id, '') AS into_id, coalesce('id ' || o.tx_id, '') AS out_id
  FROM wallet_ledger i JOIN wallet_ledger o
    ON i.case_id = o.case_id AND i.direction = 'in' AND o.direction = 'out' AND i.amount = o.amount AND i.timestamp = o.timestamp
  WHERE NOT isnan(i.amount) AND (i.wallet_id IS NULL OR o.wallet_id IS NULL OR i.wallet_id <> o.wallet_id)
),
outs AS (SELECT case_id, into_id, count(DISTINCT out_id) AS possible_out FROM cand GROUP BY ALL),
ins AS (SELECT case_id, out_id, count(DISTINCT into_id) AS possible_in FROM cand GROUP BY ALL)
SELECT p.case_id, tx_id_out, tx_id_in, possible_out, possible_in, possible_out = 1 AND possible_in = 1 AS certain
FROM pairs p JOIN outs o ON o.case_id = p.case_id AND o.into_id = coalesce('id ' || tx_id_in, '')
  JOIN ins i ON i.case_id = p.case_id AND i.out_id = coalesce('id ' || tx_id_out, '')
"""
