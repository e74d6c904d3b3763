"""Gap filling, dollar rates and the market index on made-up inputs and against plain Python."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.test_prices_and_wallets import price_rows
from tickledger.operators import conversion, dimension, market_index
from tickledger.plans import ingest, market
from tickledger.sources import tables


def at(*when):
    return dt.datetime(2026, 2, *when)


def _slot(row):
    return row.metadata.id, row.metadata.currency, row.timestamp.replace(minute=row.timestamp.minute // 10 * 10, second=0, microsecond=0)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_gaps_take_the_last_offered_row(spark, data_root, folder):
    data_dir = str(data_root / folder)
    stored = {_slot(r) for r in tables.price_history(spark, data_dir).collect() if r.price is not None}
    best = {}
    for row in ingest.ingest_all_currencies(spark, data_dir).collect():
        if row.metadata.id is not None and row.price is not None and _slot(row) not in stored:
            key = (row.timestamp, row.response_id, -row.pos)
            best[_slot(row)] = max(best.get(_slot(row), (key, row)), (key, row), key=lambda found: found[0])
    want = sorted(repr((slot[2], *row)) for slot, (_, row) in best.items())
    assert sorted(repr(tuple(r)) for r in market.backfill_price_gaps(spark, data_dir).collect()) == want
    # a second run finds nothing more to add
    assert sorted(repr(tuple(r)) for r in market.backfill_price_gaps(spark, data_dir).collect()) == want and want


def test_rates_of_the_same_moment_count_and_later_ones_do_not(spark):
    rows = price_rows(spark, [(1, "A", "EUR", at(1, 10), 6.0), (1, "A", "EUR", at(3, 9, 30), 6.0), (1, "A", "EUR", at(1, 9), 6.0), (1, "A", "eur", at(4, 9), 6.0),
                              (1, "A", None, at(4, 9), 6.0), (1, "A", "USD", at(1, 1), 6.0), (1, "A", "USD", at(1, 1), 6.0), (1, "A", "EUR", at(4, 9), None)])
    rates = spark.createDataFrame([("a", at(1, 10), "EUR", 4.0), ("b", at(1, 10), "EUR", 2.0), ("c", at(3, 9, 30, 1), "EUR", 3.0)],
                                  "response_id string, fetched_at timestamp, currency string, rate double")
    found = [(r.currency, r.timestamp.day, r.rate, r.price_usd) for r in conversion.in_dollars(rows, rates).collect()]
    assert sorted(found, key=repr) == sorted([("EUR", 1, 2.0, 3.0), ("EUR", 3, 2.0, 3.0), ("EUR", 1, None, None), ("eur", 4, None, None), (None, 4, None, None),
                                              ("USD", 1, 1.0, 6.0), ("USD", 1, 1.0, 6.0), ("EUR", 4, 3.0, None)], key=repr)


def test_index_follows_members_by_weight(spark):
    # the market cap equals the price in these rows
    rows = price_rows(spark, [(1, "A", "USD", at(1, 5), 30.0), (2, "B", "USD", at(1, 6), 10.0), (1, "A", "USD", at(2, 0, 30), 60.0), (3, "C", "USD", at(2, 1), 500.0),
                              (2, "B", "USD", at(2, 2), 5.0), (3, "C", "USD", at(3, 0), 1000.0)])
    found = [(r.hour, round(r.level, 6), r.members) for r in market_index.hourly_index(rows).orderBy("hour").collect()]
    assert len(found) == 25
    assert found[0] == (at(2, 0), 1750.0, 2) and found[2] == (at(2, 2), 1625.0, 2)
    # on the third day assets 3, 1 and 2 weigh 500, 60 and 5, and the first of them doubles
    assert found[24] == (at(3, 0), round(1625 * (500 * 2 + 65) / 565, 6), 3)
    assert market_index.hourly_index(rows.limit(0)).count() == 0


def test_names_at_one_moment_merge_twice_without_change(spark, tmp_path):
    rows = price_rows(spark, [(1, "B", "USD", at(1, 5), 1.0), (1, "A", "USD", at(1, 5), 1.0), (1, "B", "USD", at(2, 5), 1.0)])
    versions = lambda: sorted((r.version, r.symbol, r.valid_from, r.valid_to) for r in dimension.merge_dimension(str(tmp_path / "assets"), rows).collect())
    assert versions() == versions() == [(1, "A", at(1, 5), at(1, 5)), (2, "B", at(1, 5), None)]
