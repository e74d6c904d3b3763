"""Pairwise correlation of hourly returns between assets, computed block-wise.

All-pairs correlation needs, for every pair of assets, sums over the hours both
have a return: n, sum x, sum y, sum x^2, sum y^2 and sum xy.  Joining every
asset to every other asset per hour would emit N^2 rows per hour.  Instead assets
are numbered densely and cut into blocks of ``block``; each (hour, block) becomes one
row holding that block's returns, blocks are joined pairwise per hour, and each
(block pair, month) is reduced with six small matrix products in numpy
(masked Gram matrices).  The partial sums of each month are added up by an
ordinary aggregation, so memory per task is bounded by one month of hours times
the block size, whatever the span or the number of assets.
"""

from __future__ import annotations

import sys
import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickledger.operators import prices as P
from tickledger.operators.ordering import global_row_number

# Ship this module's code with its pandas functions, so executors need no install of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SUMS = ["n", "sx", "sy", "sxx", "syy", "sxy"]
_PARTIAL_SCHEMA = T.StructType(
    [T.StructField("id_a", T.LongType()), T.StructField("id_b", T.LongType())]
    + [T.StructField(s, T.DoubleType()) for s in _SUMS])


def hourly_log_returns(prices: DataFrame, currency: str = "USD") -> DataFrame:
    """ln(close_h / close_(h - 1 hour)) per asset, when both hourly closes exist and are positive."""
    closes = P.rollup(prices.filter(F.col("metadata.currency") == currency), 3600) \
        .select("id", F.col("bucket_start").alias("hour"), "close")
    prev = closes.select("id", (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("hour"),
                         F.col("close").alias("prev_close"))
    joined = closes.join(prev, on=["id", "hour"])
    ok = (F.col("close") > 0) & (F.col("prev_close") > 0)
    return joined.filter(ok).select("id", "hour", F.ln(F.col("close") / F.col("prev_close")).alias("r"))


def _block_sums(block: int):
    def reduce(group: pd.DataFrame) -> pd.DataFrame:
        hours = len(group)
        xa = np.zeros((hours, block)); ma = np.zeros((hours, block))
        xb = np.zeros((hours, block)); mb = np.zeros((hours, block))
        for h, (sa, ra, sb, rb) in enumerate(zip(group["slots_a"], group["r_a"], group["slots_b"], group["r_b"])):
            sa = np.asarray(sa, dtype=np.int64); sb = np.asarray(sb, dtype=np.int64)
            xa[h, sa] = ra; ma[h, sa] = 1.0
            xb[h, sb] = rb; mb[h, sb] = 1.0
        sums = {
            "n": ma.T @ mb, "sx": xa.T @ mb, "sy": ma.T @ xb,
            "sxx": (xa * xa).T @ mb, "syy": ma.T @ (xb * xb), "sxy": xa.T @ xb,
        }
        ba = int(group["block_a"].iloc[0]); bb = int(group["block_b"].iloc[0])
        keep = sums["n"] > 0
        if ba == bb:
            keep &= np.triu(np.ones((block, block), dtype=bool), k=1)
        i, j = np.nonzero(keep)
        out = {"id_a": ba * block + i, "id_b": bb * block + j}
        out.update({name: m[i, j] for name, m in sums.items()})
        return pd.DataFrame(out)
    return reduce


def hourly_return_correlation(prices: DataFrame, currency: str = "USD", min_hours: int = 24,
                              block: int = 128) -> DataFrame:
    """Pearson correlation of hourly log returns for every pair id_a < id_b with at least
    ``min_hours`` common hours; null when either side is constant over those hours."""
    returns = hourly_log_returns(prices, currency)
    # number the assets densely (in id order) so blocks are full whatever the id range
    dense = global_row_number(returns.select("id").distinct(), [F.col("id")], "rank") \
        .select("id", (F.col("rank") - 1).alias("pos"))
    # one row per asset: joined plainly, so it is broadcast only when its measured size allows
    r = returns.join(dense, "id").select(
        "hour", "r", F.floor(F.col("pos") / block).cast("bigint").alias("blk"),
        F.pmod(F.col("pos"), F.lit(block)).cast("int").alias("slot"))
    per_block = r.groupBy("hour", "blk").agg(F.collect_list(F.struct("slot", "r")).alias("v")) \
        .select("hour", "blk", F.col("v.slot").alias("slots"), F.col("v.r").alias("rs"))
    a = per_block.select("hour", F.col("blk").alias("block_a"), F.col("slots").alias("slots_a"),
                         F.col("rs").alias("r_a"))
    b = per_block.select("hour", F.col("blk").alias("block_b"), F.col("slots").alias("slots_b"),
                         F.col("rs").alias("r_b"))
    pairs = a.join(b, on="hour").filter(F.col("block_a") <= F.col("block_b")) \
        .withColumn("month", F.date_trunc("month", "hour"))
    partial = pairs.groupBy("block_a", "block_b", "month").applyInPandas(_block_sums(block), _PARTIAL_SCHEMA)
    ids_a = dense.select(F.col("pos").alias("id_a"), F.col("id").alias("asset_a"))
    ids_b = dense.select(F.col("pos").alias("id_b"), F.col("id").alias("asset_b"))
    totals = (partial.groupBy("id_a", "id_b").agg(*[F.sum(s).alias(s) for s in _SUMS])
              .join(ids_a, "id_a").join(ids_b, "id_b")
              .drop("id_a", "id_b").withColumnRenamed("asset_a", "id_a").withColumnRenamed("asset_b", "id_b"))
    n = F.col("n")
    var_a = n * F.col("sxx") - F.col("sx") * F.col("sx")
    var_b = n * F.col("syy") - F.col("sy") * F.col("sy")
    cov = n * F.col("sxy") - F.col("sx") * F.col("sy")
    tiny = 1e-12
    constant = (var_a <= tiny * n * F.col("sxx")) | (var_b <= tiny * n * F.col("syy"))
    corr = F.when(~constant, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cov / F.sqrt(var_a * var_b))))
    return totals.filter(n >= min_hours).select("id_a", "id_b", n.cast("bigint").alias("n"), corr.alias("corr"))
