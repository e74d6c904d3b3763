"""Range bounds, pruning, merges, sketches and wallet graphs on built inputs and brute force."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import defaultdict

import duckdb
from pyspark.sql import functions as F

from tickledger import schemas
from tickledger.operators import dimension, graph
from tickledger.operators import prices as P
from tickledger.plans import ledger as ledger_jobs
from tickledger.plans import prices as price_jobs
from tickledger.sources import tables, uploads, versioned


def price_rows(spark, rows):
    """Rows (id, symbol, currency, timestamp, price) as stored observations; made up for the test."""
    full = [((i, f"Asset {i}", sym, f"asset-{i}", cur), 1.0, 2.0, None, price, 1.0, price, "x", ts, "load")
            for i, sym, cur, ts, price in rows]
    return spark.createDataFrame(full, schemas.PRICE_HISTORY)


T0 = dt.datetime(2026, 2, 10, 0, 0, 0)
T1 = dt.datetime(2026, 2, 20, 0, 0, 0)


def test_bounds_are_inclusive_and_reversed_bounds_are_empty(spark):
    df = price_rows(spark, [(1, "A", "USD", T0, 1.0), (1, "A", "USD", T1, 2.0),
                            (1, "A", "USD", T1 + dt.timedelta(microseconds=1), 3.0)])
    assert P.between(df, T0, T1).count() == 2
    assert P.between(df, T1, T0).count() == 0


def test_symbol_query_is_exact_and_defaults_to_usd(spark):
    df = price_rows(spark, [(1, "S7", "USD", T0, 1.0), (2, "S7", "USD", T0, 1.0), (3, "s7", "USD", T0, 1.0),
                            (1, "S7", "EUR", T0, 1.0)])
    got = sorted(r.metadata.id for r in P.for_symbol(df, "S7").collect())
    assert got == [1, 2]
    assert P.between(df, T0, T0).count() == 4


def test_range_scan_reads_only_touched_partitions(spark, sf001):
    plan = price_jobs.prices_between(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "dt" in plan


def test_rollback_is_written_to_a_new_location(spark, sf001):
    first = price_jobs.rollback_prices(spark, sf001, to="2026-02-15 12:00:00")
    early = price_jobs.rollback_prices(spark, sf001, to="2020-01-01 00:00:00")
    assert first.inputFiles() != early.inputFiles()
    assert early.count() == 0 and early.columns == schemas.PRICE_HISTORY.fieldNames()
    assert tables.price_history(spark, sf001).count() > first.count() > 0


def test_latest_price_merges_in_any_order_and_twice(spark, sf001, tmp_path):
    history = tables.price_history(spark, sf001)
    loads = sorted(r.load_id for r in history.select("load_id").distinct().collect())
    root = str(tmp_path / "latest")
    for load in reversed(loads[:5]):
        dimension.merge_latest(root, history.filter(F.col("load_id") == load))
    dimension.merge_latest(root, history.filter(F.col("load_id") == loads[0]))
    dimension.merge_latest(root, history.filter(~F.col("load_id").isin(loads[:5])))
    merged = versioned.read_current(spark, root).select(*P.LATEST_COLUMNS)
    assert sorted(map(repr, merged.collect())) == sorted(map(repr, P.latest(history).collect()))


def test_dimension_merge_in_time_order_equals_one_pass(spark, sf001, tmp_path):
    history = tables.price_history(spark, sf001)
    cut = dt.datetime(2026, 2, 15)
    root = str(tmp_path / "dim")
    dimension.merge_dimension(root, history.filter(F.col("timestamp") < cut))
    merged = dimension.merge_dimension(root, history.filter(F.col("timestamp") >= cut))
    dimension.merge_dimension(root, history.filter(F.col("timestamp") >= cut))
    cols = ["id", "version", *dimension.IDENTITY, "valid_from", "valid_to"]
    again = versioned.read_current(spark, root).select(*cols)
    want = sorted(map(repr, dimension.asset_versions(history).select(*cols).collect()))
    assert sorted(map(repr, merged.select(*cols).collect())) == want
    assert sorted(map(repr, again.collect())) == want


def test_quantiles_are_exact_lower_quantiles_for_small_groups(spark, sf001):
    got = {(r.id, r.currency, r.day): (r.p50, r.p90, r.p99)
           for r in price_jobs.approx_price_quantiles(spark, sf001).collect()}
    rows = duckdb.sql(f"""SELECT metadata.id, metadata.currency, (timestamp AT TIME ZONE 'UTC')::DATE, price
                          FROM '{sf001}/price_history.parquet' WHERE price IS NOT NULL""").fetchall()
    groups = defaultdict(list)
    for i, c, d, p in rows:
        groups[(i, c, d)].append(p)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert n <= 100
        want = tuple(values[max(math.ceil(q * n), 1) - 1] for q in (0.5, 0.9, 0.99))
        assert got[key] == want, key


def test_distinct_assets_estimate_within_five_percent(spark, sf001):
    got = {(r.day, r.currency): r.est_assets for r in price_jobs.approx_distinct_assets_daily(spark, sf001).collect()}
    exact = duckdb.sql(f"""SELECT (timestamp AT TIME ZONE 'UTC')::DATE, metadata.currency, count(DISTINCT metadata.id)
                           FROM '{sf001}/price_history.parquet' WHERE metadata.id IS NOT NULL GROUP BY ALL""").fetchall()
    assert len(got) == len(exact)
    for day, cur, n in exact:
        assert math.floor(n * 0.95) <= got[(day, cur)] <= math.ceil(n * 1.05)


def _pair_sides(spark, data_dir):
    ledger = tables.wallet_ledger(spark, data_dir)
    return ledger_jobs._sides(ledger)


def test_heavy_wallets_meet_the_error_bounds(spark, sf001):
    got = {r.wallet_id: r.est_rows for r in ledger_jobs.approx_heavy_wallets(spark, sf001).collect()}
    counts = dict(duckdb.sql(f"""SELECT wallet_id, count(*) FROM '{sf001}/wallet_ledger.parquet'
                                 WHERE wallet_id IS NOT NULL GROUP BY 1""").fetchall())
    n = sum(counts.values())
    assert len(got) <= 100
    for wallet, est in got.items():
        assert abs(est - counts[wallet]) <= 0.001 * n
        assert counts[wallet] >= 0.001 * n
    for wallet, c in counts.items():
        if c > 0.01 * n:
            assert wallet in got


def test_counterparty_counts_are_exact_when_small(spark, sf001):
    sides = [r for r in _pair_sides(spark, sf001).collect() if r.wallet_out is not None and r.wallet_in is not None]
    others = defaultdict(set)
    for r in sides:
        others[r.wallet_out].add(r.wallet_in)
        others[r.wallet_in].add(r.wallet_out)
    got = {r.wallet_id: r.est_counterparties for r in ledger_jobs.approx_counterparty_counts(spark, sf001).collect()}
    assert set(got) == set(others)
    for wallet, s in others.items():
        n = len(s)
        if n <= 100:
            assert got[wallet] == n
        else:
            assert math.floor(n * 0.95) <= got[wallet] <= math.ceil(n * 1.05)


def test_clusters_match_union_find(spark, sf001):
    sides = _pair_sides(spark, sf001)
    edges = [(r.wallet_out, r.wallet_in) for r in sides.collect() if r.wallet_out and r.wallet_in]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        parent[find(a)] = find(b)
    members = defaultdict(list)
    for node in parent:
        members[find(node)].append(node)
    want = {n: (min(m, key=lambda s: s.encode()), len(m)) for m in members.values() for n in m}
    got = {r.wallet_id: (r.cluster, r.size) for r in graph.clusters(graph.transfer_edges(sides)).collect()}
    assert got == want


def test_clusters_of_a_long_chain(spark):
    # a made-up chain w000 -> w001 -> ... -> w099 and a separate pair
    chain = [(f"w{i:03d}", f"w{i + 1:03d}") for i in range(99)] + [("z1", "z0")]
    edges = spark.createDataFrame(chain, "src string, dst string")
    got = {r.wallet_id: (r.cluster, r.size) for r in graph.clusters(edges).collect()}
    assert got["w099"] == ("w000", 100) and got["z1"] == ("z0", 2)


def test_reachability_on_a_small_graph(spark):
    edges = spark.createDataFrame([("s", "a"), ("a", "b"), ("b", "c"), ("c", "d"), ("s", "c"), ("b", "s")],
                                  "src string, dst string")
    got = {r.wallet_id: r.hops for r in graph.reachable(edges, "s", 3).collect()}
    assert got == {"a": 1, "c": 1, "b": 2, "d": 2}
    assert graph.reachable(edges, "nobody", 3).count() == 0


def test_upload_shapes_and_tuples(spark):
    # made-up uploads covering each document shape and malformed tuples
    docs = [
        json.dumps({"cases": [{"transactions": [["t1", "a", "2026-02-01 00:00:00 UTC", "out", 1.5],
                                                ["t2", "b", "2026-02-01 00:00:00 UTC", "in", "1.5"]]},
                              {"transactions": [["t1", "a", "x", "in", 1.0, "extra"]]},
                              {"transactions": []}]}),
        json.dumps([["t9", None, "2026-02-01T00:00:00Z", "IN", None]]),
        '{"cases": [{"transactions": [["t1"',
        json.dumps({"cases": [{"no": []}]}),
    ]
    df = spark.createDataFrame([(i, dt.datetime(2026, 2, 1), d) for i, d in enumerate(docs)], schemas.LEDGER_UPLOADS)
    decoded = uploads.decode(df)
    report = {r.upload_id: tuple(r)[1:] for r in uploads.validation_report(decoded).collect()}
    assert report == {0: ("cases", 3, 3, 1, 1, 2), 1: ("array", 1, 1, 0, 0, 1),
                      2: ("invalid", 0, 0, 0, 0, 0), 3: ("invalid", 0, 0, 0, 0, 0)}
    rows = {(r.upload_id, r.case_no, r.seq): (r.ok, r.tx_id, r.wallet_id, r.direction, r.amount)
            for r in uploads.transactions(decoded).collect()}
    assert rows[(0, 0, 1)] == (True, "t2", "b", "in", 1.5)
    assert rows[(0, 1, 0)] == (False, None, None, None, None)
    assert rows[(1, 0, 0)] == (True, "t9", None, "IN", None)
    assert len(rows) == 4


def test_quarantine_treats_null_wallets_as_equal_content(spark):
    """A repeat with a null wallet is the same content; NaN amounts fail before any repeat check."""
    from tickledger.operators import ledger as L

    t = "2020-01-01 15:30:20 UTC"
    nan = float("nan")
    rows = [
        (1, 1, "a", None, t, "in", nan),     # first delivery of a: nan_amount
        (2, 1, "a", None, t, "in", nan),     # the same nan row again: still nan_amount (earlier check)
        (3, 1, "b", None, t, "in", 2.0),     # first of b, null wallet: clean
        (4, 1, "b", None, t, "in", 2.0),     # same content with null wallet: repeated_row
        (5, 1, "b", "w", t, "in", 2.0),      # same id, other content: conflicting_tx_id
        (6, 2, "b", None, t, "in", 2.0),     # same id in another ledger: clean
        (7, 1, None, "w", t, "in", 2.0),     # null id
        (8, 1, None, "w", t, "in", 2.0),     # null id again: still null_tx_id
    ]
    df = spark.createDataFrame(rows, schemas.WALLET_LEDGER)
    got = {r["seq"]: r["reason"] for r in L.judge_rows(df).collect()}
    assert got == {1: "nan_amount", 2: "nan_amount", 3: None, 4: "repeated_row", 5: "conflicting_tx_id",
                   6: None, 7: "null_tx_id", 8: "null_tx_id"}
