"""Round trips against a plain search over all chains, and alerts fed late and in parts."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest

from tests.test_prices_and_wallets import price_rows
from tickledger import schemas
from tickledger.functions.ledger import ledger_time
from tickledger.operators import alerts, review, transfers
from tickledger.operators import ledger as L
from tickledger.plans import review as jobs
from tickledger.sources import tables
from tickledger.streaming import alerts as stream

SIDES = "case_id long, tx_id_out string, tx_id_in string, wallet_out string, wallet_in string, amount double, timestamp string"


def chains(rows, max_hops=4, period=7 * 86_400, max_loss=0.1):
    """Every round trip found by following each transfer step by step."""
    usable = [r for r in rows if None not in (r["tx_id_out"], r["tx_id_in"], r["wallet_out"], r["wallet_in"], r["amount"], r["time"])
              and r["wallet_out"] != r["wallet_in"] and 0 < r["amount"] < float("inf")]
    leaving = {}
    for r in usable:
        leaving.setdefault(r["wallet_out"], []).append(r)
    found, open_chains = [], [[r] for r in usable]
    while open_chains:
        chain = open_chains.pop()
        first, last = chain[0], chain[-1]
        for r in leaving.get(last["wallet_in"], []):
            if (last["time"] < r["time"] and (r["time"] - first["time"]).total_seconds() <= period and r["amount"] <= last["amount"]
                    and last["amount"] - r["amount"] <= max_loss * last["amount"] and r["wallet_out"] not in {c["wallet_out"] for c in chain}):
                longer = [*chain, r]
                if r["wallet_in"] == first["wallet_out"]:
                    found.append((tuple((c["case_id"], c["tx_id_out"], c["tx_id_in"]) for c in longer), first["wallet_out"], first["amount"], r["amount"],
                                  int((r["time"] - first["time"]).total_seconds())))
                elif len(longer) < max_hops:
                    open_chains.append(longer)
    return sorted(found)


def found_trips(df):
    return sorted((tuple(tuple(t) for t in r.transfers), *r[1:]) for r in df.collect())


@pytest.mark.parametrize("max_hops", [2, 3, 4, 5])
def test_round_trips_equal_a_plain_search(spark, max_hops):
    pick = random.Random(max_hops)
    rows = [(pick.randrange(2), f"o{n}" if n % 40 else None, f"i{n}", pick.choice("abcdef"), pick.choice(["a", "b", "c", "d", "e", "f", None]),
             pick.choice([100.0, 100.0, 95.0, 90.0, 81.0, 50.0, -1.0, float("nan")]),
             f"2026-02-{pick.randrange(1, 20):02d} 10:00:0{pick.randrange(3)} UTC" if n % 30 else "soon") for n in range(140)]
    sides = spark.createDataFrame(rows, SIDES)
    want = chains([r.asDict() for r in sides.withColumn("time", ledger_time(sides.timestamp)).collect()], max_hops)
    assert found_trips(review.round_trips(sides, max_hops)) == want and want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_round_trips_of_stored_ledgers(spark, data_root, folder):
    data_dir = str(data_root / folder)
    ledger = tables.wallet_ledger(spark, data_dir)
    sides = L.pair_sides(ledger, transfers.detect_transfers(ledger, by=["case_id"]))
    want = chains([r.asDict() for r in sides.withColumn("time", ledger_time(sides.timestamp)).collect()])
    assert found_trips(jobs.round_trip_transfers(spark, data_dir)) == want


def test_late_rows_correct_earlier_alerts(spark):
    when = lambda day, hour=0: dt.datetime(2026, 2, day, hour)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = price_rows(spark, [(1, "A", "USD", when(1), 100.0), (1, "A", "USD", when(2), 106.0), (1, "A", "USD", when(9), 50.0), (None, "A", "USD", when(9), 1.0)])
    late = price_rows(spark, [(1, "A", "USD", when(1, 12), 105.5), (1, "A", "USD", when(8, 12), 60.0), (1, "A", "USD", when(2), 106.0)])
    told = lambda: sorted((r.timestamp, r.direction, r.base) for r in stream.read_alerts(spark, root).collect())
    for _ in range(2):  # a batch that is repeated changes nothing
        stream.update_alerts(first, 0, root, 0.05, alerts.DAY_SECONDS)
        assert told() == [(when(2), "up", 100.0)]
    stream.update_alerts(late, 1, root, 0.05, alerts.DAY_SECONDS)
    assert told() == [(when(1, 12), "up", 100.0), (when(9), "down", 60.0)]
    stream.update_alerts(spark.createDataFrame([], schemas.PRICE_HISTORY), 2, root, 0.05, alerts.DAY_SECONDS)
    whole = alerts.settled(alerts.daily_moves(first.unionByName(late)))
    assert told() == sorted((r.timestamp, r.direction, r.base) for r in whole.collect())
