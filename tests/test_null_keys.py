"""Series with a null id or currency, text behind a JSON value, and reruns that leave partitions empty."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tickledger import schemas
from tickledger.functions import json as J
from tickledger.operators import prices
from tickledger.sources.sinks import write_table


def _prices(spark, asset, currency):
    rows = [((asset, "n", "s", "g", currency), 1.0, 1.0, None, float(p), 1.0, 1.0, "t", dt.datetime(2026, 2, d, 1), "l")
            for d, p in ((1, 10), (2, 20), (4, 30))]
    return spark.createDataFrame(rows, schemas.PRICE_HISTORY)


def test_returns_and_resampling_keep_series_with_null_keys(spark):
    for asset, currency in ((None, "USD"), (7, None)):
        rows = _prices(spark, asset, currency)
        assert sorted(r.ret for r in prices.returns(rows).collect()) == [0.5, 1.0]
    filled = prices.resample_ffill(_prices(spark, 7, None), 86400)
    assert [r.price for r in filled.orderBy("bucket_start").collect()] == [10.0, 20.0, 20.0, 30.0]


def test_only_one_whole_json_value_counts(spark):
    texts = ['{"a": 1}', '{"a": 1} x', '{"a": 1}{"b": 2}', "[1]", "1, 2", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(J.parse(F.col("t")).isNotNull().alias("ok")).collect()
    assert [r.ok for r in rows] == [True, False, False, True, False, False, False]


def test_overwrite_removes_partitions_without_rows(spark, tmp_path):
    for keys in (["a", "b"], ["a"]):
        left = write_table(spark.createDataFrame([(k, 1) for k in keys], "k string, n int"), str(tmp_path / "t"), ["k"])
    assert [r.k for r in left.collect()] == ["a"]


def test_buckets_longer_than_a_day_start_from_the_epoch(spark):
    row = spark.sql("SELECT timestamp'2026-02-10 13:00:00' AS t")
    week, hour = row.select(prices.bucket_start(F.col("t"), 7 * 86_400).cast("string"), prices.bucket_start(F.col("t"), 3600).cast("string")).first()
    assert (week, hour) == ("2026-02-05 00:00:00", "2026-02-10 13:00:00")
