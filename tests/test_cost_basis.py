"""First-in-first-out costs against a queue of purchases, on made-up ledgers."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict, deque
from fractions import Fraction

import pytest

from tests.test_prices_and_wallets import price_rows
from tickledger.operators import cost_basis, ordering

ROWS = "case_id long, seq long, tx_id string, direction string, amount double, time long, price_usd double"


def queued(rows):
    stock, found = defaultdict(deque), {}
    for r in sorted(rows, key=lambda r: (r["time"], r["seq"])):
        units = round(Fraction(repr(r["amount"])) * 10**8)
        if not units:
            continue
        if r["direction"] == "in":
            stock[r["case_id"]].append([units, r["price_usd"]])
            continue
        left, cost, queue = units, 0.0, stock[r["case_id"]]
        while left and queue:
            part = min(left, queue[0][0])
            cost = None if cost is None or queue[0][1] is None else cost + part / 1e8 * queue[0][1]
            left, queue[0][0] = left - part, queue[0][0] - part
            if not queue[0][0]:
                queue.popleft()
        proceeds = None if r["price_usd"] is None else units / 1e8 * r["price_usd"]
        found[r["seq"]] = (units / 1e8, (units - left) / 1e8, proceeds, cost)
    return found


@pytest.mark.parametrize("block_bits", [2, 16])
def test_costs_equal_a_queue_of_purchases(spark, monkeypatch, block_bits):
    monkeypatch.setattr(ordering, "BLOCK_BITS", block_bits)  # short blocks, so that stock passes between them
    pick = random.Random(block_bits)
    rows = [{"case_id": pick.choice([1, 1, 1, 2, 3]), "seq": seq, "tx_id": None, "direction": pick.choice(["in", "out"]),
             "amount": pick.choice([1.0, 2.5, 0.1, 1e-9, 3.33333333, 7.0]), "time": pick.randrange(60), "price_usd": pick.choice([None, 1.0, 2.0, 3.7, 10.0, 11.0])}
            for seq in range(300)]
    found = {r.seq: (r.amount, r.covered, r.proceeds_usd, r.cost_usd) for r in cost_basis.fifo(spark.createDataFrame(rows, ROWS)).collect()}
    want = queued(rows)
    assert found.keys() == want.keys()
    for seq, figures in want.items():
        assert found[seq] == tuple(None if f is None else pytest.approx(f) for f in figures), seq


def test_prices_reach_forward_until_the_next_one(spark):
    at = lambda *when: dt.datetime(2026, 2, *when)
    prices = price_rows(spark, [(1, "A", "USD", at(3, 10, 0), 5.0), (1, "A", "USD", at(3, 10, 30), 6.0), (1, "A", "EUR", at(3, 10, 40), 9.0),
                                (2, "B", "USD", at(3, 10, 45), 9.0), (1, "A", "USD", at(5, 0, 0), 7.0), (1, "A", "USD", at(5, 0, 1), None)])
    want = {at(3, 9, 59): None, at(3, 10, 0): 5.0, at(3, 10, 29, 59): 5.0, at(3, 10, 59): 6.0, at(4, 12): 6.0, at(5, 0): 7.0, at(9, 1): 7.0}
    seconds = {int(t.replace(tzinfo=dt.timezone.utc).timestamp()): price for t, price in want.items()}
    times = spark.createDataFrame([(t,) for t in seconds] * 2, "time long")
    assert {r.time: r.price_usd for r in cost_basis.prices_at(times, prices, 1).collect()} == seconds
