"""Price lookups, thinning and the copy laid out by date, on made-up observations."""

from __future__ import annotations

import datetime as dt

from tests.test_prices_and_wallets import price_rows
from tickledger import schemas
from tickledger.operators import lookups
from tickledger.plans import prices as jobs
from tickledger.sources import dated, price_store, tables

NOW = dt.datetime(2026, 2, 15, 12, tzinfo=dt.timezone.utc)


def at(*when):
    return dt.datetime(2026, 2, *when)


def test_each_bound_defaults_by_itself(spark):
    rows = price_rows(spark, [(1, "A", "USD", at(15, 11, 30), 1.0), (1, "A", "EUR", at(15, 11, 30), 2.0), (2, "B", "USD", at(10, 1), 3.0),
                              (2, "B", "USD", at(15, 11, 0), 4.0), (3, None, "USD", at(15, 12, 0), 5.0), (1, "A", "USD", at(20, 0), 6.0),
                              (1, "A", "USD", at(20, 0), 6.0)])
    requests = [{}, {"time_start": "2026-02-10"}, {"time_stop": "2026-02-20"}, {"time_stop": "2026-02-10"}, {"symbol": "A", "time_stop": "2026-03-20"},
                {"symbol": "A", "currency": "EUR", "time_start": "2020-01-01"}, {"symbol": "a"}]
    got = lookups.answer(price_store.with_partition(rows), requests, NOW).collect()
    by_request = {i: sorted(r.price for r in got if r.request == i) for i in range(len(requests))}
    assert by_request == {0: [1, 2, 4, 5], 1: [1, 2, 3, 4, 5], 2: [1, 2, 4, 5, 6, 6], 3: [], 4: [1, 6, 6], 5: [2], 6: []}
    assert lookups.answer(price_store.with_partition(rows), [], NOW).count() == 0


def test_lookups_equal_single_queries(spark, sf001):
    bounds = {"time_start": "2026-02-11 03:00:00", "time_stop": "2026-02-12 04:30:00"}
    symbol = jobs.first_asset_symbol(tables.price_history(spark, sf001)).first().symbol
    found = jobs.price_lookups(spark, sf001, [bounds, {"symbol": symbol, **bounds}]).collect()
    single = [jobs.prices_between(spark, sf001, **bounds), jobs.prices_for_symbol(spark, sf001, symbol, **bounds)]
    for i, want in enumerate(single):
        assert sorted(repr(tuple(r)[1:]) for r in found if r.request == i) == sorted(repr(tuple(r)) for r in want.collect())
    assert single[0].count() > single[1].count() > 0


def test_thinning_again_changes_nothing(spark, sf001):
    once = lookups.thinned(tables.price_history(spark, sf001), NOW)
    twice = lookups.thinned(once, NOW)
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()
    assert once.count() < tables.price_history(spark, sf001).count()


def test_the_copy_by_date_follows_the_files(spark, tmp_path):
    source, copy = str(tmp_path / "prices"), str(tmp_path / "copy")
    first = price_rows(spark, [(1, "A", "USD", at(1, 5), 1.0), (1, "A", "USD", at(2, 5), 2.0)])
    first.write.parquet(source)
    refresh = lambda: dated.refresh(spark, source, copy, schemas.PRICE_HISTORY)
    files = sorted(refresh().inputFiles())
    assert refresh().count() == 2 and sorted(refresh().inputFiles()) == files
    # the same load delivered again is stored twice, as in the source
    first.write.mode("append").parquet(source)
    assert refresh().count() == 4 and set(files) < set(refresh().inputFiles())
    price_rows(spark, [(2, "B", "USD", at(3, 5), 7.0)]).write.mode("overwrite").parquet(source)
    assert [r.price for r in refresh().collect()] == [7.0]
