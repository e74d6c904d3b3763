"""Streams fed in several micro-batches, stopped and restarted, must end equal to the batch jobs."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tickledger import schemas
from tickledger.operators import ledger as L
from tickledger.operators import prices as P
from tickledger.operators import transfers
from tickledger.plans import ingest
from tickledger.sources import price_store, tables
from tickledger.streaming import ingest as ingest_stream
from tickledger.streaming import quarantine, rollup
from tickledger.streaming import transfers as pair_stream


def _land(df, folder: str, order: str, parts: int) -> list[str]:
    """Write ``df`` in ``order`` as ``parts`` numbered files; return them in arrival order."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    paths = []
    for i in range(1, parts + 1):
        path = f"{folder}/staged/part-{i:03d}"
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _arrive(spark, staged: str, landing: str, schema) -> None:
    spark.read.schema(schema).parquet(staged).coalesce(1).write.mode("append").parquet(landing)


def _rows(df):
    return sorted(map(repr, df.collect()))


def _two_sessions_of(spark, staged, landing, schema, start):
    """Land the first half of the files, run to completion, land the rest, restart from the checkpoint."""
    half = len(staged) // 2
    for path in staged[:half]:
        _arrive(spark, path, landing, schema)
    start().awaitTermination()
    for path in staged[half:]:
        _arrive(spark, path, landing, schema)
    start().awaitTermination()
    start().awaitTermination()  # nothing new: a third run must change nothing


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_ingest_stream_equals_batch(spark, sf001, scratch):
    source = tables.quote_responses(spark, sf001)
    staged = _land(source, scratch, "response_id", 4)
    landing = f"{scratch}/landing"

    def start():
        return ingest_stream.start_ingest(spark, landing, f"{scratch}/store", f"{scratch}/reports",
                                          f"{scratch}/ck", trigger_seconds=None, max_files_per_trigger=1)

    _two_sessions_of(spark, staged, landing, schemas.QUOTE_RESPONSES, start)
    streamed = price_store.read(spark, f"{scratch}/store").select(*ingest.INGEST_COLUMNS)
    batch_store = f"{scratch}/batch_store"
    ingest.run_ingest(source, batch_store, f"{scratch}/batch_reports")
    ingest.run_ingest(source, batch_store, f"{scratch}/batch_reports")  # a rerun adds nothing
    assert _rows(streamed) == _rows(price_store.read(spark, batch_store).select(*ingest.INGEST_COLUMNS))


def test_quarantine_stream_equals_batch(spark, odd, scratch):
    source = tables.wallet_ledger(spark, odd)
    staged = _land(source, scratch, "seq", 5)
    landing = f"{scratch}/landing"

    def start():
        return quarantine.start_quarantine(spark, landing, f"{scratch}/out", f"{scratch}/ck",
                                           max_files_per_trigger=1)

    _two_sessions_of(spark, staged, landing, schemas.WALLET_LEDGER, start)
    assert _rows(quarantine.read_quarantine(spark, f"{scratch}/out")) == _rows(L.quarantine(source))
    clean = quarantine.read_clean_ledger(spark, f"{scratch}/out")
    assert clean.count() + L.quarantine(source).count() == source.count()


def test_rollup_stream_equals_batch_with_late_loads(spark, sf001, scratch):
    source = tables.price_history(spark, sf001)
    # land in load order; loads are not in time order, so later files update earlier hours
    staged = _land(source, scratch, "load_id", 5)
    landing = f"{scratch}/landing"

    def start():
        return rollup.start_rollup(spark, landing, f"{scratch}/bars", f"{scratch}/ck", max_files_per_trigger=1)

    _two_sessions_of(spark, staged, landing, schemas.PRICE_HISTORY, start)
    bars = rollup.read_bars(spark, f"{scratch}/bars")
    assert _rows(bars) == _rows(P.rollup(source, 3600).select(*rollup.BAR_COLUMNS))


def test_pair_stream_equals_batch(spark, sf001, scratch):
    source = tables.wallet_ledger(spark, sf001)
    staged = _land(source, scratch, "seq", 4)
    landing = f"{scratch}/landing"

    def start():
        return pair_stream.start_pairs(spark, landing, f"{scratch}/out", f"{scratch}/ck", max_files_per_trigger=1)

    _two_sessions_of(spark, staged, landing, schemas.WALLET_LEDGER, start)
    streamed = pair_stream.read_pairs(spark, f"{scratch}/out")
    assert _rows(streamed) == _rows(transfers.detect_transfers(source, by=["case_id"]))


def test_a_late_file_is_judged_and_written(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    # made-up rows; the second file holds lower positions than the first
    files = [[(5, 1, "t5", "a", "2026-02-01 10:00:00 UTC", "in", 1.0), (6, 1, "t6", "a", "2026-02-01 10:00:00 UTC", "sideways", 1.0)],
             [(2, 1, "t2", "a", "2026-02-01 10:00:00 UTC", "in", 1.0), (3, 1, None, "a", "2026-02-01 10:00:00 UTC", "in", 1.0),
              (7, 1, "t5", "a", "2026-02-01 10:00:00 UTC", "in", 1.0)]]
    for rows in files:
        spark.createDataFrame(rows, schemas.WALLET_LEDGER).write.mode("append").parquet(landing)
        quarantine.start_quarantine(spark, landing, out, str(tmp_path / "checkpoint")).awaitTermination()
    assert sorted(r.seq for r in quarantine.read_clean_ledger(spark, out).collect()) == [2, 5]
    assert {(r.seq, r.reason) for r in quarantine.read_quarantine(spark, out).collect()} == {(3, "null_tx_id"), (6, "bad_direction"), (7, "repeated_row")}
