"""Recovered transfers against a plain greedy scan over all pairs, on made-up ledgers."""

from __future__ import annotations

import random

import pytest

from tickledger.operators import recovery
from tickledger.plans import transfers as jobs
from tickledger.sources import tables

ROWS = "case_id long, seq long, tx_id string, wallet_id string, direction string, amount double, time long"


def greedy(rows, max_delay, max_fee):
    outs, ins = ([r for r in rows if r["direction"] == side] for side in ("out", "in"))
    fitting = []
    for o in outs:
        for i in ins:
            delay, difference = i["time"] - o["time"], abs(i["amount"] - o["amount"])
            if (i["case_id"] == o["case_id"] and (i["wallet_id"] is None or i["wallet_id"] != o["wallet_id"])
                    and 0 <= delay <= max_delay and difference <= max_fee * o["amount"]):
                fitting.append((delay, difference, i["seq"], o["seq"]))
    used, kept = set(), set()
    for *_, i, o in sorted(fitting):
        if not used & {i, o}:
            used |= {i, o}
            kept.add((o, i))
    return kept


@pytest.mark.parametrize("seed", range(2))
def test_rounds_equal_a_greedy_scan(spark, seed):
    pick = random.Random(seed)
    # few times, amounts and wallets, so that ties, equal differences and large groups occur
    rows = [{"case_id": pick.randrange(3), "seq": seq, "tx_id": f"t{seq}", "wallet_id": pick.choice(["a", "a", "b", "c", None]),
             "direction": pick.choice(["in", "out"]), "amount": pick.choice([99.0, 100.0, 100.5, 101.0, 250.0]),
             "time": pick.choice([0, 0, 1, 30, 61, 500, 3600, 3700])} for seq in range(260)]
    found = recovery.late_or_reduced(spark.createDataFrame(rows, ROWS))
    assert {tuple(r) for r in found.select("seq_out", "seq_in").collect()} == greedy(rows, 3600, 0.01)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_recovered_transfers_of_stored_ledgers(spark, data_root, folder):
    data_dir = str(data_root / folder)
    ledger = tables.wallet_ledger(spark, data_dir)
    pairs = jobs.detect_transfers_by_case(spark, data_dir)
    rows = [r.asDict() for r in recovery.open_rows(ledger, pairs).collect()]
    found = jobs.recover_missed_transfers(spark, data_dir).collect()
    assert {(r.seq_out, r.seq_in) for r in found} == greedy(rows, 3600, 0.01)
    assert len(found) > 0 and all(0 <= r.delay_seconds <= 3600 for r in found)
