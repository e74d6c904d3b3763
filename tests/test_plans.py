"""Plan shape and accounting laws: the properties that keep jobs scalable and consistent."""

from __future__ import annotations

from pyspark.sql import functions as F

from tickledger.operators import ingest, transfers
from tickledger.plans import ingest as ingest_jobs
from tickledger.plans import transfers as transfer_jobs
from tickledger.sources import responses, tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_matcher_plan_has_no_pair_join_and_no_python(spark, sf001):
    ledger = tables.wallet_ledger(spark, sf001)
    plan = _plan(transfers.detect_transfers(ledger, by=["case_id"]))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan
    scans = plan.count("FileScan parquet")
    assert scans > 0 and "PushedFilters" in plan


def test_candidates_are_an_equi_join(spark, sf001):
    plan = _plan(transfer_jobs.transfer_candidates(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(ingest.validate(tables.quote_responses(spark, sf001)))
    assert "ReadSchema: struct<response_id:string,body:string>" in plan


def test_load_report_accounts_for_every_listing(spark, sf001):
    report = ingest_jobs.load_report(spark, sf001)
    assert report.filter(F.col("listings") != F.col("loaded") + F.col("rejected")).count() == 0
    totals = report.agg(F.sum("loaded").alias("loaded"), F.sum("rejected").alias("rejected")).first()
    decoded = ingest.decode(tables.quote_responses(spark, sf001))
    judged = ingest.judged_listings(decoded)
    assert totals.loaded == judged.filter(F.col("reason").isNull()).count()
    assert totals.rejected == ingest_jobs.listing_rejections(spark, sf001).count()
    assert report.count() == tables.quote_responses(spark, sf001).count()


def test_raw_files_read_whole(spark, tmp_path):
    # two made-up response files, one pretty-printed over several lines
    (tmp_path / "a.json").write_text('{"status": {"error_code": 0},\n "data": []}\n')
    (tmp_path / "b.json").write_text("<html>bad gateway</html>")
    df = responses.read_landed_files(spark, str(tmp_path))
    got = {r.response_id.rsplit("/", 1)[-1]: r.accepted
           for r in ingest.validate(df).join(df.select("response_id"), "response_id").collect()}
    assert got == {"a.json": True, "b.json": False}
