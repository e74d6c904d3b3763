"""Every job that has reference SQL must return exactly what the SQL returns.

Run on the sf0.01 tables and on the odd copy (nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

from functools import partial

import pytest

from tests.oracle import assert_same
from tickledger.plans import ingest, ledger, market, prices, review, streams, transfers

FEBRUARY = {"time_start": "2026-02-10 00:00:00", "time_stop": "2026-02-20 00:00:00"}
CASES = [
    (transfers.detect_transfers, transfers.DETECT_TRANSFERS_SQL),
    (transfers.detect_transfers_by_case, transfers.DETECT_TRANSFERS_BY_CASE_SQL),
    (transfers.transfer_candidates, transfers.TRANSFER_CANDIDATES_SQL),
    (transfers.transfer_first_pass, transfers.TRANSFER_FIRST_PASS_SQL),
    (transfers.transfer_last_pass, transfers.TRANSFER_LAST_PASS_SQL),
    (transfers.ordered_transfers, transfers.ORDERED_TRANSFERS_SQL),
    (transfers.transfer_match_capacity, transfers.TRANSFER_MATCH_CAPACITY_SQL),
    (transfers.transfer_group_sizes, transfers.TRANSFER_GROUP_SIZES_SQL),
    (transfers.unmatched_transactions, transfers.UNMATCHED_TRANSACTIONS_SQL),
    (ledger.ledger_quarantine, ledger.LEDGER_QUARANTINE_SQL),
    (ledger.duplicate_tx_ids, ledger.DUPLICATE_TX_IDS_SQL),
    (ledger.wallet_daily_activity, ledger.WALLET_DAILY_ACTIVITY_SQL),
    (ledger.wallet_pair_transfer_totals, ledger.WALLET_PAIR_TRANSFER_TOTALS_SQL),
    (ledger.wallet_net_flow, ledger.WALLET_NET_FLOW_SQL),
    (ledger.wallet_balance_usd_daily, ledger.WALLET_BALANCE_USD_DAILY_SQL),
    (ledger.transfer_match_rate_daily, ledger.TRANSFER_MATCH_RATE_DAILY_SQL),
    (ledger.transfer_value_usd, ledger.TRANSFER_VALUE_USD_SQL),
    (ledger.wallet_usd_flow_daily, ledger.WALLET_USD_FLOW_DAILY_SQL),
    (ledger.wallet_reachability, ledger.WALLET_REACHABILITY_SQL),
    (ledger.upload_validation_report, ledger.UPLOAD_VALIDATION_REPORT_SQL),
    (ledger.unnest_ledger_uploads, ledger.UNNEST_LEDGER_UPLOADS_SQL),
    (ingest.validate_responses, ingest.VALIDATE_RESPONSES_SQL),
    (ingest.listing_rejections, ingest.LISTING_REJECTIONS_SQL),
    (ingest.ingest_price_snapshots, ingest.INGEST_PRICE_SNAPSHOTS_SQL),
    (ingest.load_report, ingest.LOAD_REPORT_SQL),
    (ingest.top_listings, ingest.TOP_LISTINGS_SQL),
    (partial(prices.prices_between, **FEBRUARY), prices.PRICES_BETWEEN_SQL),
    (partial(prices.prices_for_symbol, **FEBRUARY), prices.PRICES_FOR_SYMBOL_SQL),
    (partial(prices.recent_prices, now="2026-02-15 12:00:00"), prices.RECENT_PRICES_SQL),
    (partial(prices.compact_price_history, now="2026-03-01 00:00:00"), prices.COMPACT_PRICE_HISTORY_SQL),
    (prices.rollback_prices, prices.ROLLBACK_PRICES_SQL),
    (prices.price_rollup, prices.PRICE_ROLLUP_SQL),
    (prices.check_prices, prices.CHECK_PRICES_SQL),
    (prices.latest_prices, prices.LATEST_PRICES_SQL),
    (prices.upsert_latest_prices, prices.LATEST_PRICES_SQL),
    (prices.stale_quotes, prices.STALE_QUOTES_SQL),
    (prices.price_returns, prices.PRICE_RETURNS_SQL),
    (prices.price_spikes, prices.PRICE_SPIKES_SQL),
    (prices.daily_volatility, prices.DAILY_VOLATILITY_SQL),
    (prices.duplicate_observations, prices.DUPLICATE_OBSERVATIONS_SQL),
    (prices.market_dominance, prices.MARKET_DOMINANCE_SQL),
    (prices.top_assets_daily, prices.TOP_ASSETS_DAILY_SQL),
    (prices.top100_churn, prices.TOP100_CHURN_SQL),
    (prices.symbol_collisions, prices.SYMBOL_COLLISIONS_SQL),
    (prices.market_cap_consistency, prices.MARKET_CAP_CONSISTENCY_SQL),
    (prices.asset_dimension_history, prices.ASSET_DIMENSION_HISTORY_SQL),
    (prices.price_resample_ffill, prices.PRICE_RESAMPLE_FFILL_SQL),
    (prices.return_correlation, prices.RETURN_CORRELATION_SQL),
    (market.prices_in_usd, market.PRICES_IN_USD_SQL),
    (market.hourly_market_index, market.MARKET_INDEX_SQL),
    (review.transfer_confidence, review.TRANSFER_CONFIDENCE_SQL),
    (streams.stream_price_alerts, streams.PRICE_ALERTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[getattr(job, "func", job).__name__ for job, _ in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = str(data_root / folder)
    assert_same(job(spark, data_dir), data_dir, sql)
