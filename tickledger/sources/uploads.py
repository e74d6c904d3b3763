"""Decode uploaded ledger documents into typed transaction rows.

A body is ``{"cases": [{"transactions": [...]}, ...]}`` (cases numbered 0, 1, ...
in list order) or a bare transactions array (case 0).  A transaction is a
5-element array ``[tx_id, wallet_id, timestamp, direction, amount]``.  Every
count of the validation report is taken inside the upload's row with array
functions; only the per-transaction rows are exploded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickledger.functions import json as J

TUPLE_SIZE = 5


def ledger_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file of ``folder`` that is not empty: its name as ``upload_id`` and its whole text as ``body``.

    A file that cannot be read gives no row and stops nothing.
    """
    # names come as in an address, with a blank as %20
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    return spark.read.option("ignoreCorruptFiles", "true").text(folder, wholetext=True).select(name.alias("upload_id"), F.col("value").alias("body"))


def _as_array(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>")


def _good_tuple(t: Column) -> Column:
    return F.coalesce(F.size(_as_array(t)) == TUPLE_SIZE, F.lit(False))


def decode(uploads: DataFrame) -> DataFrame:
    """Add ``shape`` ('cases', 'array' or 'invalid') and ``cases``: per case, its transactions array."""
    parsed = J.with_parsed(uploads, "body", "_v")
    case_list = J.get(F.col("_v"), "cases", as_type="array<variant>")
    case_txs = F.transform(case_list, lambda c: J.get(c, "transactions", as_type="array<variant>"))
    is_cases = (J.is_object(F.col("_v")) & case_list.isNotNull()
                & F.coalesce(F.forall(case_txs, lambda t: t.isNotNull()), F.lit(False)))
    bare = _as_array(F.col("_v"))
    shape = (F.when(is_cases, F.lit("cases"))
             .when(bare.isNotNull(), F.lit("array"))
             .otherwise(F.lit("invalid")))
    cases = (F.when(shape == "cases", case_txs)
             .when(shape == "array", F.array(bare)))
    return parsed.select(*uploads.columns, shape.alias("shape"), cases.alias("cases"))


def validation_report(decoded: DataFrame) -> DataFrame:
    """Per upload: shape, cases, transactions, bad tuples, dropped cases and usable transactions."""
    cases = F.coalesce(F.col("cases"), F.array().cast("array<array<variant>>"))
    bad_per_case = F.transform(cases, lambda txs: F.size(F.filter(txs, lambda t: ~_good_tuple(t))))
    sizes = F.transform(cases, lambda txs: F.size(txs))
    total = F.aggregate(sizes, F.lit(0).cast("bigint"), lambda acc, n: acc + n)
    bad = F.aggregate(bad_per_case, F.lit(0).cast("bigint"), lambda acc, n: acc + n)
    dropped = F.size(F.filter(bad_per_case, lambda n: n > 0)).cast("bigint")
    usable = F.aggregate(F.arrays_zip(sizes.alias("n"), bad_per_case.alias("b")), F.lit(0).cast("bigint"),
                         lambda acc, z: acc + F.when(z["b"] == 0, z["n"]).otherwise(0))
    return decoded.select("upload_id", "shape", F.size(cases).cast("bigint").alias("cases"),
                          total.alias("transactions"), bad.alias("bad_tuples"),
                          dropped.alias("dropped_cases"), usable.alias("usable_transactions"))


def _element_text(t: Column, i: int) -> Column:
    return F.try_variant_get(t, f"$[{i}]", "string")


def _amount(t: Column) -> Column:
    e = F.try_variant_get(t, "$[4]", "variant")
    kind = J.kind(e)
    return (F.when(kind == "number", F.try_variant_get(e, "$", "double"))
            .when(kind == "string", F.try_variant_get(e, "$", "string").try_cast("double")))


def transactions(decoded: DataFrame) -> DataFrame:
    """One typed row per transaction element of every readable case.

    Columns: upload_id, case_no, seq (0-based list position), ok (a 5-element
    array), tx_id, wallet_id, timestamp, direction, amount (null when not ok),
    case_ok (no element of the case is malformed).
    """
    cases = decoded.filter(F.col("cases").isNotNull()).select(
        "upload_id", F.posexplode("cases").alias("case_no", "txs"))
    cases = cases.withColumn("case_ok", F.forall("txs", _good_tuple))
    rows = cases.select("upload_id", F.col("case_no").cast("bigint"), "case_ok",
                        F.posexplode("txs").alias("seq", "t"))
    ok = _good_tuple(F.col("t"))
    fields = [F.when(ok, _element_text(F.col("t"), i)).alias(name)
              for i, name in enumerate(["tx_id", "wallet_id", "timestamp", "direction"])]
    return rows.select("upload_id", "case_no", F.col("seq").cast("bigint"), ok.alias("ok"), *fields,
                       F.when(ok, _amount(F.col("t"))).alias("amount"), "case_ok")
