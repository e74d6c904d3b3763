"""Transfers that exact matching leaves unpaired: deposits that arrive later or differ by a fee.

Fitting pairs are taken greedily: smallest delay first, then smallest difference in amount, then the
earliest deposit and withdrawal; a row is used once.  The same result comes from rounds in which every
pair that is the best one for both its rows is taken at once, so the work stays parallel.

Rows of one case, side, time and amount form a group, and all pairs between two groups rank alike up to
their order in the ledger.  Rounds therefore compare groups, never all pairs of rows: when two groups
are each other's only best partner, their rows are paired in ledger order in one step, as many as there are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickledger.functions.ledger import DEPOSIT, WITHDRAWAL, ledger_time, wallets_differ
from tickledger.operators import matching
from tickledger.session import ensure_checkpoint_dir

GROUP = ["case_id", "time", "amount"]


def open_rows(ledger: DataFrame, pairs: DataFrame) -> DataFrame:
    """First deliveries without a partner in ``pairs`` that have a usable amount and time.

    Columns: case_id, seq, tx_id, wallet_id, direction, amount, time (seconds since 1970).
    """
    used = (pairs.select("case_id", F.col("tx_id_in").alias("tx_id"), F.lit(DEPOSIT).alias("side"))
            .unionByName(pairs.select("case_id", F.col("tx_id_out").alias("tx_id"), F.lit(WITHDRAWAL).alias("side")))
            .groupBy("case_id", "tx_id").agg(F.collect_set("side").alias("used")))
    usable = F.col("direction").isin(DEPOSIT, WITHDRAWAL) & (F.col("amount") > 0) & (F.col("amount") < float("inf"))
    # first rows already lie by case and id, so they meet the used ids without moving again
    free = (matching.first_rows_per_id(ledger).filter(usable).join(used, ["case_id", "tx_id"], "left")
            .filter(~F.coalesce(F.array_contains("used", F.col("direction")), F.lit(False))))
    return (free.withColumn("time", F.unix_timestamp(ledger_time(F.col("timestamp")))).filter(F.col("time").isNotNull())
            .select("case_id", "seq", "tx_id", "wallet_id", "direction", "amount", "time"))


def _in_ledger_order(rows: DataFrame, group: Column, amount: Column | None = None) -> DataFrame:
    """(seq_out, seq_in) when each deposit of a group, or of an amount in it, takes its earliest free withdrawal of another wallet."""
    named = rows.select("case_id", "seq", F.col("seq").cast("string").alias("tx_id"), "wallet_id", "direction",
                        group.cast("string").alias("timestamp"), (F.lit(1.0) if amount is None else amount).alias("amount"))
    found = matching.pairs_in_order(named)
    return found.select(F.col("tx_id_out").cast("long").alias("seq_out"), F.col("tx_id_in").cast("long").alias("seq_in"))


def _fitting_groups(rows: DataFrame, shortest: int, longest: int, max_fee: float) -> DataFrame:
    """Groups of withdrawals and deposits that fit by time and amount: case_id, time/amount of both, delay, difference.

    Both are filed under bins as wide as a fitting range, so each group meets only its neighbours.
    """
    width = longest - shortest + 1
    groups = rows.select(*GROUP, "direction").distinct()
    outs, ins = (groups.filter(F.col("direction") == side).select("case_id", F.col("time").alias(f"time_{side}"), F.col("amount").alias(f"amount_{side}"))
                 for side in (WITHDRAWAL, DEPOSIT))
    bins = lambda low, high, size: F.explode(F.sequence(F.floor(low / size), F.floor(high / size)))
    outs = outs.withColumn("time_bin", bins(F.col("time_out") + shortest, F.col("time_out") + longest, width))
    ins = ins.withColumn("time_bin", F.floor(F.col("time_in") / width))
    keys = ["case_id", "time_bin"]
    if max_fee < 1:
        # a little wider than the fee, so that rounding puts no fitting amount into another bin
        low, high = math.log(1 - max_fee) - 1e-9, math.log(1 + max_fee) + 1e-9
        outs = outs.withColumn("amount_bin", bins(F.log("amount_out") + low, F.log("amount_out") + high, high - low))
        ins = ins.withColumn("amount_bin", F.floor(F.log("amount_in") / (high - low)))
        keys.append("amount_bin")
    difference = F.abs(F.col("amount_in") - F.col("amount_out"))
    return (outs.join(ins, keys).withColumn("delay", F.col("time_in") - F.col("time_out")).withColumn("difference", difference)
            .filter(F.col("delay").between(shortest, longest) & (F.col("difference") <= max_fee * F.col("amount_out"))).drop("time_bin", "amount_bin"))


def _fronts(rows: DataFrame, side: str) -> DataFrame:
    """Per group of one side: its size, its first row, and its first row of another wallet."""
    own = F.struct("wallet_id", F.when(F.col("wallet_id").isNull(), F.col("seq")))
    wallets = rows.filter(F.col("direction") == side).groupBy(*GROUP, own.alias("wallet")).agg(
        F.min(F.struct("seq", "wallet_id")).alias("row"), F.count("*").alias("n"))
    group = Window.partitionBy(*GROUP)
    ranked = wallets.withColumn("size", F.sum("n").over(group)).withColumn("place", F.row_number().over(group.orderBy("row.seq")))
    front = lambda place: F.max(F.when(F.col("place") == place, F.col("row")))
    return (ranked.filter("place <= 2").groupBy(*GROUP).agg(F.max("size").alias(f"size_{side}"), front(1).alias(f"first_{side}"), front(2).alias(f"other_{side}"))
            .withColumnsRenamed({"time": f"time_{side}", "amount": f"amount_{side}"}))


def _round(rows: DataFrame, fitting: DataFrame) -> DataFrame:
    """Groups that are each other's best partner, with their first pair; ``alone`` if no other partner is as good."""
    sides = {side: ["case_id", f"time_{side}", f"amount_{side}"] for side in (WITHDRAWAL, DEPOSIT)}
    live = fitting
    for side, keys in sides.items():
        live = live.join(_fronts(rows, side), keys)
    first_in, first_out = F.col("first_in"), F.col("first_out")
    differ = wallets_differ(first_in.wallet_id, first_out.wallet_id)
    # the first deposit with its first withdrawal of another wallet, else the first deposit of another wallet
    seqs = lambda deposit, withdrawal: F.struct(deposit.seq.alias("seq_in"), withdrawal.seq.alias("seq_out"))
    pair = (F.when(differ, seqs(first_in, first_out)).when(F.col("other_out").isNotNull(), seqs(first_in, F.col("other_out")))
            .when(F.col("other_in").isNotNull(), seqs(F.col("other_in"), first_out)))
    live = live.withColumn("pair", pair).filter(F.col("pair").isNotNull()).withColumn("rank", F.struct("delay", "difference", "pair"))
    best, alone = F.lit(True), F.lit(True)
    for side, keys in sides.items():
        best = best & (F.col("rank") == F.col(f"best_{side}"))
        alone = alone & (F.col(f"equal_{side}") == 1)
        live = (live.withColumn(f"best_{side}", F.min("rank").over(Window.partitionBy(*keys)))
                .withColumn(f"equal_{side}", F.count("*").over(Window.partitionBy(*keys, "delay", "difference"))))
    return live.filter(best).withColumn("alone", alone & (F.least("size_in", "size_out") > 1)).select(*fitting.columns, "pair.seq_out", "pair.seq_in", "alone")


def _left(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Rows that are in none of the pairs."""
    return rows.join(pairs.select(F.explode(F.array("seq_out", "seq_in")).alias("seq")), "seq", "left_anti")


def _rows_that_fit(rows: DataFrame, fitting: DataFrame) -> DataFrame:
    """Rows of the groups in ``fitting``."""
    groups = fitting.select("case_id", F.explode(F.array(*[
        F.struct(F.lit(side).alias("direction"), F.col(f"time_{side}").alias("time"), F.col(f"amount_{side}").alias("amount"))
        for side in (WITHDRAWAL, DEPOSIT)])).alias("g")).select("case_id", "g.*").distinct()
    return rows.join(groups, [*GROUP, "direction"], "left_semi")


def late_or_reduced(rows: DataFrame, max_delay: int = 3600, max_fee: float = 0.01) -> DataFrame:
    """(seq_out, seq_in) of the recovered pairs among ``open_rows``."""
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.select(*GROUP, "seq", "wallet_id", "direction").checkpoint()
    found = _in_ledger_order(rows, F.col("time"), F.col("amount")).checkpoint()
    # pairs with a short delay go first, so most rows are gone when the long ones are compared
    for shortest, longest in ((0, min(60, max_delay)), (61, max_delay)):
        if longest < shortest:
            continue
        fitting = _fitting_groups(_left(rows, found), shortest, longest, max_fee).checkpoint()
        # rounds read and write the rows of fitting groups only, which are few
        active = _left(_rows_that_fit(rows, fitting), found).checkpoint()
        while not (chosen := _round(active, fitting).checkpoint()).isEmpty():
            pairs, many = chosen.filter("not alone").select("seq_out", "seq_in"), chosen.filter("alone")
            if not many.isEmpty():
                edge = F.struct("time_out", "amount_out", "time_in", "amount_in")
                members = many.select("case_id", edge.alias("edge"), F.explode(F.array(
                    F.struct(F.lit(WITHDRAWAL).alias("direction"), F.col("time_out").alias("time"), F.col("amount_out").alias("amount")),
                    F.struct(F.lit(DEPOSIT).alias("direction"), F.col("time_in").alias("time"), F.col("amount_in").alias("amount")))).alias("g")).select("case_id", "edge", "g.*")
                pairs = pairs.unionByName(_in_ledger_order(active.join(members, [*GROUP, "direction"]), F.col("edge")))
            pairs = pairs.checkpoint()
            found, active = found.unionByName(pairs), _left(active, pairs).checkpoint()
    return found


def recovered(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Recovered pairs with both transactions' ids and amounts and the delay between them."""
    one, two = (rows.filter(F.col("direction") == side).select(
        "case_id", F.col("seq").alias(f"seq_{side}"), F.col("tx_id").alias(f"tx_id_{side}"), F.col("time").alias(f"time_{side}"), F.col("amount").alias(f"amount_{side}"))
        for side in (WITHDRAWAL, DEPOSIT))
    return pairs.join(one, "seq_out").join(two.drop("case_id"), "seq_in").select(
        "case_id", "seq_out", "seq_in", "tx_id_out", "tx_id_in", (F.col("time_in") - F.col("time_out")).alias("delay_seconds"), "amount_out", "amount_in")
