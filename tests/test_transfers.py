"""Transfer matching on hand-built ledgers, in both rules, plus laws on the stored ledger."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tickledger import schemas
from tickledger.operators import matching, transfers
from tickledger.operators.ordering import global_row_number
from tickledger.sources import tables

T1, A1 = "2026-02-07 08:00:00 UTC", 12.75
T2, A2 = "2026-02-07 08:00:01 UTC", 0.4


def ledger(spark, spec: str, case_id: int = 1):
    """Build a ledger from 'o1:A i3:B* ...': direction, id, wallet ('null' for none); '*' = second group."""
    rows = []
    for seq, token in enumerate(spec.split(), start=1):
        second = token.endswith("*")
        token = token.rstrip("*")
        tx, wallet = token.split(":")
        direction = "out" if tx[0] == "o" else "in"
        rows.append((seq, case_id, tx, None if wallet == "null" else wallet,
                     T2 if second else T1, direction, A2 if second else A1))
    return spark.createDataFrame(rows, schemas.WALLET_LEDGER)


def _null_first(row):
    return [(v is not None, v) for v in row]


def pairs(df):
    """(tx_id_out, tx_id_in) of every result row, sorted; null ids sort first."""
    return sorted(((r["tx_id_out"], r["tx_id_in"]) for r in df.collect()), key=_null_first)


def all_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=_null_first)


CASES = [
    ("two groups", "o1:P i2:Q o3:P* i4:R*", [("o1", "i2"), ("o3", "i4")], [("o1", "i2"), ("o3", "i4")]),
    ("one deposit", "i1:P o2:Q o3:Q i4:P*", [("o2", "i1")], [("o2", "i1")]),
    ("X1", "o1:A o2:B o3:C i1:D i2:E i3:F", [("o1", "i1"), ("o3", "i3")],
     [("o1", "i1"), ("o2", "i2"), ("o3", "i3")]),
    ("X2", "o1:A o2:A i1:B i2:C i3:D", [("o1", "i1"), ("o2", "i3")], [("o1", "i1"), ("o2", "i2")]),
    ("X3", "o1:A o2:B o3:A o4:B i1:A i2:B i3:A i4:B",
     [("o1", "i2"), ("o2", "i1"), ("o3", "i4"), ("o4", "i3")],
     [("o1", "i2"), ("o2", "i1"), ("o3", "i4"), ("o4", "i3")]),
    ("X4", "o1:A o2:B i1:C i2:B", [("o1", "i1")], [("o1", "i1")]),
    ("X5", "o1:A i1:A", [], []),
    ("X6", "o1:null i1:null", [("o1", "i1")], [("o1", "i1")]),
]


@pytest.mark.parametrize("name,spec,two_pass,first", CASES, ids=[c[0] for c in CASES])
def test_hand_built_cases(spark, name, spec, two_pass, first):
    df = ledger(spark, spec)
    assert pairs(transfers.detect_transfers(df)) == sorted(two_pass)
    assert pairs(matching.first_occurrence(df)) == sorted(first)


def test_repeated_id_couples_groups(spark):
    # X7: o1 appears in both groups; it may be used once only.
    assert pairs(transfers.detect_transfers(ledger(spark, "o1:A o1:A* i1:B i2:B*"))) == [("o1", "i1")]


@pytest.mark.parametrize("change", ["nan", "null", "time", "close", "case"])
def test_keys_that_never_match(spark, change):
    out = (1, 1, "o1", "A", T1, "out", 0.3)
    dep = (2, 1, "i1", "B", T1, "in", 0.3)
    if change == "nan":
        out, dep = out[:6] + (float("nan"),), dep[:6] + (float("nan"),)
    elif change == "null":
        out, dep = out[:6] + (None,), dep[:6] + (None,)
    elif change == "time":
        dep = dep[:4] + ("2026-02-07T08:00:00Z",) + dep[5:]
    elif change == "close":
        dep = dep[:6] + (0.30000000000000004,)
    elif change == "case":
        dep = dep[:5] + ("IN",) + dep[6:]
    df = spark.createDataFrame([out, dep], schemas.WALLET_LEDGER)
    assert pairs(transfers.detect_transfers(df)) == []
    assert pairs(matching.first_occurrence(df)) == []


def test_empty_and_one_sided_ledgers_keep_the_schema(spark):
    empty = spark.createDataFrame([], schemas.WALLET_LEDGER)
    only_out = ledger(spark, "o1:A o2:B")
    for df in (empty, only_out):
        result = transfers.detect_transfers(df)
        assert result.columns == ["tx_id_out", "tx_id_in"]
        assert result.count() == 0


def test_output_order_puts_pass_one_first(spark):
    df = transfers.two_pass_pairs(ledger(spark, "o1:A o2:A i1:B i2:C i3:D"))
    numbered = global_row_number(df, [F.col("match_pass"), F.col("seq_in")])
    got = [(r.position, r.tx_id_out, r.tx_id_in, r.match_pass) for r in numbered.orderBy("position").collect()]
    assert got == [(1, "o1", "i1", 1), (2, "o2", "i3", 2)]


def test_global_row_number_is_dense_across_partitions(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("k")).repartition(5)
    numbered = global_row_number(df, [F.col("k")])
    rows = numbered.orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, 1001))
    assert [r.k for r in rows] == list(range(1000))


def test_repartitioning_changes_nothing(spark, sf001):
    base = tables.wallet_ledger(spark, sf001)
    once = all_rows(transfers.detect_transfers(base, by=["case_id"]))
    again = all_rows(transfers.detect_transfers(base.repartition(13, "tx_id"), by=["case_id"]))
    assert once == again


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pair_laws(spark, data_root, folder):
    """No id twice per case; every pair is a candidate."""
    base = tables.wallet_ledger(spark, str(data_root / folder))
    found = transfers.detect_transfers(base, by=["case_id"])
    for side in ("tx_id_in", "tx_id_out"):
        assert found.groupBy("case_id", side).count().filter("count > 1").count() == 0
    cands = transfers.transfer_candidates(base, by=["case_id"]).select("case_id", "tx_id_out", "tx_id_in")
    missing = found.join(cands, [found.case_id == cands.case_id, found.tx_id_out.eqNullSafe(cands.tx_id_out),
                                 found.tx_id_in.eqNullSafe(cands.tx_id_in)], "left_anti")
    assert missing.count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_maximum_matching_reaches_capacity(spark, data_root, folder):
    base = tables.wallet_ledger(spark, str(data_root / folder))
    rows = matching.matchable_unique_rows(base)
    found = matching.maximum_matching(base)
    for side in ("tx_id_in", "tx_id_out"):
        assert found.groupBy("case_id", side).count().filter("count > 1").count() == 0
    ins = rows.filter("direction = 'in'").select("case_id", F.col("tx_id").alias("tx_id_in"),
                                                 F.col("wallet_id").alias("w_in"), "timestamp", "amount")
    outs = rows.filter("direction = 'out'").select("case_id", F.col("tx_id").alias("tx_id_out"),
                                                   F.col("wallet_id").alias("w_out"),
                                                   F.col("timestamp").alias("t_out"), F.col("amount").alias("a_out"))
    checked = found.join(ins, ["case_id", "tx_id_in"]).join(outs, ["case_id", "tx_id_out"])
    assert checked.count() == found.count()
    bad = checked.filter((F.col("timestamp") != F.col("t_out")) | (F.col("amount") != F.col("a_out"))
                         | (F.col("w_in") == F.col("w_out")))
    assert bad.count() == 0
    per_group = checked.groupBy("case_id", "timestamp", "amount").count()
    cap = matching.group_capacity(base).filter("max_pairs > 0")
    diff = cap.join(per_group, ["case_id", "timestamp", "amount"], "full").filter(
        F.coalesce(F.col("count"), F.lit(0)) != F.coalesce(F.col("max_pairs"), F.lit(0)))
    assert diff.count() == 0


def test_maximum_matching_of_odd_rows(spark):
    far = 1 << 16  # so many seq values lie in one bucket
    rows = [(1, 1, "o1", "a", "t", "out", 0.0), (far, 1, "o2", "a", "t", "out", -0.0), (3 * far, 1, "o3", None, "t", "out", 0.0),
            (2, 1, "i1", "a", "t", "in", 0.0), (2 * far, 1, "i2", None, "t", "in", 0.0), (4 * far, 1, "i3", "b", "t", "in", 0.0),
            (5 * far, 1, "i3", "c", "t", "in", 0.0), (3, 1, None, "c", "t", "in", 0.0), (4, 1, "n", "c", None, "in", 0.0),
            (5, 1, "m", "c", "t", "in", None), (6, 1, "x", "c", "t", "fee", 0.0), (7, 2, "o", "a", "t", "out", 0.0), (8, 2, "i", "a", "t", "in", 0.0)]
    ledger = spark.createDataFrame(rows, "seq long, case_id long, tx_id string, wallet_id string, timestamp string, direction string, amount double")
    found = matching.maximum_matching(ledger)
    assert sorted(tuple(r) for r in found.collect()) == [(1, "o1", "i3"), (1, "o2", "i2"), (1, "o3", "i1")]
    assert matching.maximum_matching(ledger.filter("seq < 0")).count() == 0


def test_first_occurrence_leaves_no_matchable_pair(spark, sf001):
    base = tables.wallet_ledger(spark, sf001)
    rows = matching.matchable_unique_rows(base)
    found = matching.first_occurrence(base)
    used = (found.select("case_id", F.col("tx_id_in").alias("tx_id"))
            .unionByName(found.select("case_id", F.col("tx_id_out").alias("tx_id"))))
    free = rows.join(used, ["case_id", "tx_id"], "left_anti")
    ins = free.filter("direction = 'in'").alias("i")
    outs = free.filter("direction = 'out'").alias("o")
    left = ins.join(outs, ["case_id", "timestamp", "amount"]).filter(
        F.col("i.wallet_id").isNull() | F.col("o.wallet_id").isNull() | (F.col("i.wallet_id") != F.col("o.wallet_id")))
    assert left.count() == 0


def test_first_occurrence_does_not_depend_on_batch_size(spark, odd):
    base = tables.wallet_ledger(spark, odd)
    usual = all_rows(matching.first_occurrence(base))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        small = all_rows(matching.first_occurrence(base))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert small == usual


def _payout_ledger(spark, stride):
    """One exchange wallet paying 30 equal amounts in one second, interleaved with deposits
    to distinct (and some null) wallets, plus a small group where a wallet is on both sides.
    ``stride`` spaces the seq values, so a large one spreads the group over many seq buckets."""
    rows, seq = [], 0
    for k in range(30):
        seq += stride
        rows.append((seq, 1, f"o{k}", "X", T1, "out", A1))
        if k % 3 != 2:
            seq += stride
            rows.append((seq, 1, f"i{k}", None if k % 7 == 0 else f"W{k}", T1, "in", A1))
    for k, (tx, wallet, direction) in enumerate([("o90", "A", "out"), ("o91", "B", "out"),
                                                  ("i90", "A", "in"), ("i91", "C", "in")]):
        rows.append((seq + stride * (k + 1), 1, tx, wallet, T2, direction, A2))
    return spark.createDataFrame(rows, schemas.WALLET_LEDGER)


@pytest.mark.parametrize("stride", [1, 40_000])
def test_first_occurrence_rank_path_equals_walk(spark, stride):
    base = _payout_ledger(spark, stride)
    walked = all_rows(matching.first_occurrence(base, zip_above=10**9))
    assert all_rows(matching.first_occurrence(base, zip_above=5)) == walked
    assert ("o0", "i0") in {(r[1], r[2]) for r in walked} and len(walked) == 20 + 2


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_first_occurrence_rank_path_on_stored_ledgers(spark, data_root, folder):
    base = tables.wallet_ledger(spark, str(data_root / folder))
    assert all_rows(matching.first_occurrence(base, zip_above=0)) == all_rows(matching.first_occurrence(base, zip_above=10**9))


def _first_occurrence_by_scan(path):
    """The first-occurrence rule read literally: each deposit in seq order scans the
    withdrawals of its ledger in seq order and takes the first unused one with the same
    time text and amount and a different wallet (a null wallet differs from all)."""
    import math

    import pandas as pd

    rows = pd.read_parquet(path).sort_values("seq")
    rows = rows[rows["tx_id"].notna()].drop_duplicates(["case_id", "tx_id"], keep="first")
    ok = (rows["direction"].isin(["in", "out"]) & rows["timestamp"].notna() & rows["amount"].notna()
          & ~rows["amount"].map(lambda a: isinstance(a, float) and math.isnan(a)))
    rows = rows[ok]
    outs = {}
    for r in rows[rows["direction"] == "out"].itertuples():
        outs.setdefault((r.case_id, r.timestamp, r.amount), []).append(r)
    used, found = set(), []
    for d in rows[rows["direction"] == "in"].itertuples():
        for w in outs.get((d.case_id, d.timestamp, d.amount), []):
            differ = d.wallet_id is None or w.wallet_id is None or d.wallet_id != w.wallet_id
            if (w.case_id, w.tx_id) not in used and differ:
                used.add((w.case_id, w.tx_id))
                found.append((d.case_id, w.tx_id, d.tx_id))
                break
    return sorted(found)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("zip_above", [0, 10_000])
def test_first_occurrence_equals_literal_scan(spark, data_root, folder, zip_above):
    path = str(data_root / folder / "wallet_ledger.parquet")
    found = matching.first_occurrence(tables.wallet_ledger(spark, str(data_root / folder)), zip_above=zip_above)
    assert sorted((r["case_id"], r["tx_id_out"], r["tx_id_in"]) for r in found.collect()) == \
        _first_occurrence_by_scan(path)
