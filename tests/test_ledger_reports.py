"""Time spellings, ledger files, page churn and empty wallets on made-up inputs."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tickledger import schemas
from tickledger.operators import ingest, listings
from tickledger.operators import ledger as L
from tickledger.plans import ledger as jobs
from tickledger.plans import transfers


def test_time_spellings_count_as_equal(spark, tmp_path):
    spaced, zulu = "2026-02-01 10:00:00 UTC", "2026-02-01T10:00:00Z"
    rows = [(1, 1, "o1", "a", spaced, "out", 5.0), (2, 1, "i1", "b", spaced, "in", 5.0), (3, 1, "o2", "a", spaced, "out", 6.0),
            (4, 1, "i2", "b", zulu, "in", 6.0), (5, 1, "o3", "a", "soon", "out", 7.0), (6, 1, "i3", "b", "soon", "in", 7.0),
            (7, 1, "o4", "a", None, "out", 8.0), (8, 1, "i4", "b", None, "in", 8.0), (9, 2, None, None, None, None, None)]
    spark.createDataFrame(rows, schemas.WALLET_LEDGER).write.parquet(str(tmp_path / "wallet_ledger.parquet"))
    found = {tuple(r) for r in transfers.transfer_latency(spark, str(tmp_path)).collect()}
    assert found == {(1, "two_pass", 2, 3, 1), (1, "first_occurrence", 2, 3, 1), (2, "two_pass", 0, 0, 0), (2, "first_occurrence", 0, 0, 0)}


def test_unusable_ledger_files_stop_nothing(spark, tmp_path):
    when = "2026-02-01 10:00:00 UTC"
    good = [["o", "a", when, "out", 5], ["i", "b", when, "in", "5.0"]]
    files = {"1.json": json.dumps({"cases": [{"transactions": good}, {"transactions": [*good, ["short"]]}, {"transactions": good}]}, indent=1).encode(),
             "two words.json": json.dumps(good).encode(), "broken.json": b'{"cases": [', "empty.json": b"", "latin.json": b"\xff\xfe\x00"}
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    found = jobs.detect_transfers_from_files(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect())) == [("1.json", 0, "o", "i"), ("1.json", 2, "o", "i"), ("two words.json", 0, "o", "i")]
    root = found.inputFiles()[0].rsplit("/pairs", 1)[0]
    assert {r[0] for r in spark.read.parquet(root + "/unreadable_uploads").collect()} == {"broken.json", "latin.json"}
    assert [tuple(r) for r in spark.read.parquet(root + "/dropped_cases").collect()] == [("1.json", 1, 1)]


def test_wallets_without_usable_amounts_have_zeros(spark):
    rows = [(1, 1, "t1", "a", "2026-02-01 10:00:00 UTC", "in", None), (2, 1, "t2", "a", "x", "out", float("nan")), (3, 1, "t3", "b", None, "in", 2.0)]
    ledger = spark.createDataFrame(rows, schemas.WALLET_LEDGER)
    pairs = spark.createDataFrame([], "case_id long, tx_id_out string, tx_id_in string")
    assert sorted(map(tuple, L.wallet_net_flow(ledger, pairs).collect())) == [("a", 0, 0, 0, 0, 0), ("b", 2, 0, 2, 0, 0)]


def test_top_pages_are_compared_to_the_depth_both_reach(spark):
    def page(name, when, ranks):
        data = [{"id": i, "market_rank": r} for i, r in ranks]
        return (name, when, "USD", json.dumps({"status": {"error_code": 0}, "data": data}))

    at = lambda *when: dt.datetime(2026, 2, *when)
    pages = [page("b", at(1, 10), [(1, 1), (2, 2), (3, 3), (4, 4)]), page("a", at(1, 10), [(1, 1), (2, 2), (9, 3)]), page("other", at(1, 11), [(5, 101)]),
             page("c", at(3, 0), [(4, 1), (1, 2), (1, 7), (2, 3)])]
    decoded = ingest.decode(spark.createDataFrame(pages, schemas.QUOTE_RESPONSES))
    found = sorted(tuple(r) for r in listings.top_page_churn(decoded).drop("fetched_at").collect())
    # page c reaches rank 3, as asset 1 counts with its best rank there
    assert found == [("b", 3, "entered", 3, 3, "a"), ("b", 9, "left", 3, 3, "a"), ("c", 3, "left", 3, 3, "b"), ("c", 4, "entered", 1, 3, "b")]
