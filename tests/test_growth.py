"""Plans whose work must grow no faster than their input."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.test_prices_and_wallets import price_rows
from tickledger import schemas
from tickledger.operators import alerts, matching, recovery, review, transfers
from tickledger.operators import ledger as L
from tickledger.plans import ledger as jobs
from tickledger.plans import transfers as transfer_jobs
from tickledger.sources import tables
from tickledger.streaming import transfers as pair_stream


@pytest.fixture
def plan(capsys):
    def text(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out
    return text


@pytest.mark.parametrize("job", [jobs.transfer_value_usd, jobs.wallet_usd_flow_daily])
def test_transfers_do_not_meet_all_prices_of_their_day(spark, sf0001, plan, job):
    joins = [line for line in plan(job(spark, sf0001)).splitlines() if "Join" in line]
    assert joins and not [line for line in joins if "<=" in line]


def test_prices_hold_from_their_own_moment(spark):
    sides = spark.createDataFrame([(1, f"o{i}", f"i{i}", 2.0, f"2026-02-01 {time} UTC") for i, time in enumerate(("09:59:59", "10:00:00", "10:00:01", "12:00:00"))],
                                  "case_id long, tx_id_out string, tx_id_in string, amount double, timestamp string")
    prices = price_rows(spark, [(1, "A", "USD", dt.datetime(2026, 2, 1, 10, 0, second, half * 500_000), price)
                                for second, half, price in ((0, 0, 5.0), (0, 1, 6.0), (1, 1, 7.0))])
    assert [r.value_usd for r in L.value_in_usd(sides, prices, 1).orderBy("tx_id_out").collect()] == [None, 10.0, 12.0, 14.0]


def test_both_passes_share_their_exchanges(spark, sf0001, plan):
    pairs = transfers.detect_transfers(tables.wallet_ledger(spark, sf0001), by=["case_id"])
    assert plan(pairs).count("Exchange hashpartitioning") <= 6


def test_ledger_rows_meet_their_group_once(spark, sf0001, plan):
    pairs = transfers.detect_transfers(tables.wallet_ledger(spark, sf0001), by=["case_id"])
    assert plan(pairs).count("Exchange hashpartitioning") <= 4


def test_largest_matching_moves_ledger_rows_a_few_times(spark, sf0001, plan):
    pairs = matching.maximum_matching(tables.wallet_ledger(spark, sf0001))
    assert plan(pairs).count("Exchange hashpartitioning") <= 7  # two of them are one exchange, listed twice


def test_two_pass_rule_brings_rows_together_once_for_both_ways_to_compare_times(spark, sf0001, plan):
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the plan then names shared exchanges as such
    try:
        moves = [line for line in plan(transfer_jobs.transfer_latency(spark, sf0001)).splitlines() if "Exchange hashpartitioning" in line and "Reused" not in line]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len([line for line in moves if "amount" in line]) == 3  # one for the two-pass rule, two for the other


@pytest.mark.parametrize("job", [jobs.transfer_value_usd, jobs.wallet_usd_flow_daily])
def test_transfers_are_found_once_to_be_valued(spark, sf0001, plan, job):
    assert "wallet_ledger" not in plan(job(spark, sf0001))


def test_rows_with_both_sides_are_found_once(spark, sf0001, plan):
    assert "wallet_ledger" not in plan(review.possible_partners(tables.wallet_ledger(spark, sf0001)))


def test_open_rows_read_the_ledger_once(spark, sf0001, plan):
    pairs = spark.createDataFrame([], "case_id long, tx_id_out string, tx_id_in string")
    assert plan(recovery.open_rows(tables.wallet_ledger(spark, sf0001), pairs)).count("FileScan parquet") == 1


def test_linked_groups_are_followed_without_reading_all_rows_again(spark):
    n, read = 12, spark.sparkContext.accumulator(0)
    # each id is used in two groups, so all groups hang together in one chain
    rows = [(2 * g + k, 1, f"t{g + k}", f"w{k}", f"time {g}", "in", 1.0) for g in range(n) for k in (0, 1)]
    received = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(lambda r: (read.add(1), r)[1]), schemas.WALLET_LEDGER)
    touched = spark.createDataFrame([(1, "time 0", 1.0)], "case_id long, timestamp string, amount double")
    assert pair_stream._id_closure(received, touched).count() == n
    assert read.value <= 2 * len(rows)


def test_traffic_of_a_busy_wallet_does_not_meet_itself(spark):
    n = 300
    rows = [(1, f"a{i}", f"b{i}", f"from{i}", "busy", 10.0, f"2026-02-01 10:{i // 60:02d}:{i % 60:02d} UTC") for i in range(n)]
    rows += [(1, f"c{i}", f"d{i}", "busy", f"to{i}", 10.0, f"2026-02-01 11:{i // 60:02d}:{i % 60:02d} UTC") for i in range(n)]
    rows += [(1, "e", "f", "to7", "from7", 10.0, "2026-02-01 12:00:00 UTC"), (1, "g", "h", "from7", "busy", 10.0, "2026-02-01 13:00:00 UTC")]
    sides = spark.createDataFrame(rows, "case_id long, tx_id_out string, tx_id_in string, wallet_out string, wallet_in string, amount double, timestamp string")
    chains = [c for half in review.open_chains(review.usable_hops(sides), 4, 7 * 86_400, 0.1) for c in half.values()]
    assert sum(c.count() for c in chains) < 2 * len(rows)
    assert sorted([t.tx_id_out for t in r.transfers] for r in review.round_trips(sides).collect()) == [["a7", "c7", "e"], ["c7", "e", "g"]]


def test_alerts_do_not_compare_each_row_with_its_whole_period(spark, sf0001, plan):
    assert "RangeFrame, -" not in plan(alerts.daily_moves(tables.price_history(spark, sf0001)))


def test_rows_paired_in_order_meet_their_group_once(spark, sf0001, plan):
    text = plan(matching.first_occurrence(tables.wallet_ledger(spark, sf0001)))
    # one exchange by id and one by group, shown for the rows walked in order and for those paired by rank
    assert "Join" not in text and text.count("Exchange hashpartitioning") == 4


def test_capacity_needs_only_groups_with_both_sides(spark, sf0001):
    unique = matching.matchable_unique_rows(tables.wallet_ledger(spark, sf0001))
    rows = matching.two_sided(unique)
    assert rows.count() < unique.count() and sorted(matching.capacity(rows).collect()) == sorted(matching.capacity(unique).collect())


def test_recovery_rounds_read_only_rows_that_fit_another(spark, monkeypatch):
    rows = [(1, i, f"t{i}", f"w{i}", "out", 10.0 * 2**i, 0) for i in range(40)] + [(1, 90, "late", "w", "in", 10.0, 30)]
    whole_round, read = recovery._round, []
    monkeypatch.setattr(recovery, "_round", lambda rows, fitting: (read.append(rows.count()), whole_round(rows, fitting))[1])
    ledger = spark.createDataFrame(rows, "case_id long, seq long, tx_id string, wallet_id string, direction string, amount double, time long")
    assert [tuple(r) for r in recovery.late_or_reduced(ledger).collect()] == [(0, 90)]
    assert read and max(read) == 2


def test_only_rows_that_fit_are_held_against_the_pairs_found(spark, monkeypatch):
    rows = [(1, i, f"w{i}", "out", 10.0 * 2**i, 0) for i in range(40)] + [(1, 90, "w", "in", 10.0, 30)]
    ledger = spark.createDataFrame(rows, "case_id long, seq long, wallet_id string, direction string, amount double, time long")
    whole_left, held = recovery._left, []
    monkeypatch.setattr(recovery, "_left", lambda rows, pairs: (held.append(rows.count()), whole_left(rows, pairs))[1])
    assert [tuple(r) for r in recovery.late_or_reduced(ledger).collect()] == [(0, 90)]
    assert held == [41, 2, 2, 41, 0]  # once for each span of delays all rows are needed, to find the groups that fit
