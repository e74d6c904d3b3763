"""Reviewing detected transfers: how certain each pair is, and money that comes back."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickledger.functions.ledger import DEPOSIT, WITHDRAWAL, ledger_time
from tickledger.operators.ledger import id_key
from tickledger.operators.transfers import matchable_rows
from tickledger.session import ensure_checkpoint_dir

GROUP = ["case_id", "timestamp", "amount"]


def possible_partners(ledger: DataFrame) -> DataFrame:
    """Per case, direction and transaction id: how many ids of the other side it could be paired with.

    Candidates are counted, not listed.  In a group of equal time and amount, an id can be paired with all
    of the other side but the ids seen only in its own wallet.  Ids of one group add up over groups; the
    few found in several groups (reused or null ones) are listed, so that each counts once.  Groups without
    both sides hold no candidates and are left out first; the ids of the others are stored for all steps.
    """
    ensure_checkpoint_dir(ledger.sparkSession)
    group = Window.partitionBy(*GROUP)
    rows = (matchable_rows(ledger).select(*GROUP, "direction", id_key("tx_id").alias("id"), "wallet_id")
            .withColumns({"_least": F.min("direction").over(group), "_most": F.max("direction").over(group)}).filter("_least != _most"))
    one_wallet = F.when((F.count("*") == F.count("wallet_id")) & (F.min("wallet_id") == F.max("wallet_id")), F.min("wallet_id"))
    ids = rows.groupBy(*GROUP, "direction", "id").agg(one_wallet.alias("wallet")).checkpoint()
    spread = ids.groupBy("case_id", "direction", "id").agg(F.count("*").alias("groups")).filter("groups > 1").drop("groups")
    across = F.when(F.col("direction") == DEPOSIT, WITHDRAWAL).otherwise(DEPOSIT).alias("direction")
    single = ids.join(spread, ["case_id", "direction", "id"], "left_anti")
    in_wallet = single.groupBy(*GROUP, across, "wallet").agg(F.count("*").alias("own"))
    in_group = in_wallet.groupBy(*GROUP, "direction").agg(F.sum("own").alias("all"))
    counted = (ids.join(in_group, [*GROUP, "direction"]).join(in_wallet, [*GROUP, "direction", "wallet"], "left")
               .select("case_id", "direction", "id", (F.col("all") - F.coalesce("own", F.lit(0))).alias("partners")))
    repeated = ids.join(spread, ["case_id", "direction", "id"], "left_semi").select(*GROUP, across, F.col("id").alias("other"), F.col("wallet").alias("other_wallet"))
    listed = (ids.join(repeated, [*GROUP, "direction"]).filter(F.coalesce(F.col("wallet") != F.col("other_wallet"), F.lit(True)))
              .select("case_id", "direction", "id", "other").distinct().select("case_id", "direction", "id", F.lit(1).alias("partners")))
    return counted.unionByName(listed).groupBy("case_id", "direction", "id").agg(F.sum("partners").alias("partners"))


def confidence(ledger: DataFrame, pairs: DataFrame) -> DataFrame:
    """Pairs with the number of withdrawals and deposits that could have stood in their place."""
    partners = possible_partners(ledger)

    def of(direction: str, id_column: str, name: str) -> DataFrame:
        return partners.filter(F.col("direction") == direction).select("case_id", F.col("id").alias(id_column), F.col("partners").alias(name))

    keyed = pairs.select("case_id", "tx_id_out", "tx_id_in", id_key("tx_id_out").alias("out"), id_key("tx_id_in").alias("in"))
    return (keyed.join(of(DEPOSIT, "in", "possible_out"), ["case_id", "in"]).join(of(WITHDRAWAL, "out", "possible_in"), ["case_id", "out"])
            .select("case_id", "tx_id_out", "tx_id_in", "possible_out", "possible_in", ((F.col("possible_out") == 1) & (F.col("possible_in") == 1)).alias("certain")))


QUIET = 256  # transfers of a wallet that may meet each other whatever their time and amount


def _lighter(busy: Column, wallet: Column, than_busy: Column, than: Column) -> Column:
    """Whether a wallet has less traffic than another; ids decide between equal ones."""
    return (busy < than_busy) | ((busy == than_busy) & (wallet < than))


def _weighed(hops: DataFrame) -> DataFrame:
    """Transfers with the traffic of both wallets, counted as 0 up to ``QUIET``; the others are few, at most 2 in ``QUIET`` transfers."""
    traffic = (hops.select(F.explode(F.array("start", "end")).alias("wallet")).groupBy("wallet").agg(F.count("*").alias("n"))
               .filter(F.col("n") > QUIET))
    for side in ("start", "end"):
        hops = hops.join(F.broadcast(traffic.select(F.col("wallet").alias(side), F.col("n").alias(f"busy_{side}"))), side, "left")
    return hops.fillna(0, ["busy_start", "busy_end"])


def _met(first: DataFrame, second: DataFrame, seconds: int, max_loss: float, max_hops: int, closed: bool = False) -> DataFrame:
    """Chains of ``first`` continued by those of ``second`` at the wallet where they meet; with ``closed``, only full circles.

    The next transfer either follows the last one, or it is the first of the trip and the last one the end of it.
    At a busy wallet the join key also holds a band of amounts and a stretch of time as wide as the limits, so a
    transfer meets its own band and stretch and the next ones, not all traffic of the wallet.
    """
    width = max(-math.log1p(-max_loss), 1e-6) * (1 + 1e-9)
    a, b = (lambda c: F.col(f"a.{c}")), (lambda c: F.col(f"b.{c}"))
    wide_gap = width * (max_hops - 1)
    last, following = F.element_at(a("hops"), -1), b("hops")[0]
    near = (F.abs(following.time - last.time) <= seconds * 1_000_000)
    follows = (following.time > last.time) & (following.amount <= last.amount) & (last.amount - following.amount <= max_loss * last.amount)
    restarts = (following.time < last.time) & (following.amount >= last.amount) & (F.log(following.amount) - F.log(last.amount) <= wide_gap)
    apart = (F.size(F.array_intersect(a("wallets"), b("wallets"))) == (2 if closed else 1))
    found = None
    for fits, wide, step in ((follows, width, -1), (restarts, wide_gap, 1)):
        # bands and stretches are 0 at a quiet wallet, where a transfer is filed once
        place = lambda hop: (F.floor(F.log(hop.amount) / wide), F.floor(hop.time / (max(seconds, 1) * 1_000_000)))
        nothing = F.struct(F.lit(0).cast("long").alias("band"), F.lit(0).cast("long").alias("stretch"))
        spot = lambda band, stretch: F.struct(band.alias("band"), stretch.alias("stretch"))
        band, stretch = place(F.element_at("hops", -1))
        spots = F.array(*[spot(band + i, stretch + j) for i in (0, step) for j in (0, -step)])
        left = first.withColumn("spot", F.explode(F.when(F.col("busy_end") > 0, spots).otherwise(F.array(nothing)))).alias("a")
        right = second.withColumn("spot", F.when(F.col("busy_start") > 0, spot(*place(F.col("hops")[0]))).otherwise(nothing)).alias("b")
        meet = (a("end") == b("start")) & (a("spot") == b("spot")) & near & fits & apart
        if closed:
            meet = meet & (a("start") == b("end"))
        chains = left.join(right, meet).select(
            a("start").alias("start"), b("end").alias("end"), a("busy_start").alias("busy_start"), b("busy_end").alias("busy_end"),
            F.array_union(a("wallets"), b("wallets")).alias("wallets"), F.concat(a("hops"), b("hops")).alias("hops"))
        found = chains if found is None else found.unionByName(chains)
    return found


def open_chains(hops: DataFrame, max_hops: int, seconds: int, max_loss: float) -> tuple[dict[int, DataFrame], dict[int, DataFrame]]:
    """Chains by length that leave, and that enter, the wallet with most traffic among their own."""
    end_lighter = _lighter(F.col("busy_end"), F.col("end"), F.col("busy_start"), F.col("start"))
    leaving, entering = {1: hops.filter(end_lighter)}, {1: hops.filter(~end_lighter)}
    for length in range(2, (max_hops + 1) // 2 + 1):
        leaving[length] = _met(leaving[length - 1], hops, seconds, max_loss, max_hops).filter(end_lighter).checkpoint()
        if length <= max_hops // 2:
            entering[length] = _met(hops, entering[length - 1], seconds, max_loss, max_hops).filter(~end_lighter).checkpoint()
    return leaving, entering


def usable_hops(sides: DataFrame) -> DataFrame:
    """Pairs as chains of one transfer, without those that no trip can hold."""
    time = F.unix_micros(ledger_time(F.col("timestamp")))
    usable = sides.withColumn("time", time).filter("case_id is not null and tx_id_out is not null and tx_id_in is not null and wallet_out != wallet_in and time is not null "
                                                   "and amount > 0 and amount < double('infinity')")
    stored = usable.select(F.col("wallet_out").alias("start"), F.col("wallet_in").alias("end"), "case_id", "tx_id_out", "tx_id_in", "amount", "time").checkpoint()
    return _weighed(stored).select("start", "end", "busy_start", "busy_end", F.array("start", "end").alias("wallets"),
                                   F.array(F.struct(F.col("start").alias("wallet"), "time", "amount", "case_id", "tx_id_out", "tx_id_in")).alias("hops"))


def round_trips(sides: DataFrame, max_hops: int = 4, period_seconds: int = 7 * 86_400, max_loss: float = 0.1) -> DataFrame:
    """Chains of 2 to ``max_hops`` transfers through different wallets back to the first.

    ``sides`` are pairs with wallets, amount and time text.  Each transfer follows later, with at most
    ``max_loss`` less.  A trip is a circle, put together from two halves that leave and enter its busiest
    wallet.  Open chains so pass only through wallets with less traffic than the one they hang on, and
    what one busy wallet receives never meets all that it sends.  Unusable rows (null ids or wallets,
    unreadable times, amounts not finite and positive) are left out.
    """
    if not 0 <= max_loss < 1:
        raise ValueError("max_loss is a share from 0 to below 1")
    ensure_checkpoint_dir(sides.sparkSession)
    leaving, entering = open_chains(usable_hops(sides), max_hops, period_seconds, max_loss)
    circles = None
    for length in range(2, max_hops + 1):
        closed = _met(leaving[(length + 1) // 2], entering[length // 2], period_seconds, max_loss, max_hops, closed=True)
        circles = closed if circles is None else circles.unionByName(closed)
    # the trip starts with the earliest transfer; from there on each one must follow the one before
    start = F.array_position(F.transform("hops", lambda h: h.time), F.array_min(F.transform("hops", lambda h: h.time))).cast("int")
    trips = circles.withColumn("at", start).select(F.expr("concat(slice(hops, at, size(hops)), slice(hops, 1, at - 1))").alias("hops"))
    follows = lambda h, i: (i == 0) | ((h.time > F.col("hops")[i - 1].time) & (h.amount <= F.col("hops")[i - 1].amount)
                                       & (F.col("hops")[i - 1].amount - h.amount <= max_loss * F.col("hops")[i - 1].amount))
    first, last = F.col("hops")[0], F.element_at("hops", -1)
    in_order = F.forall(F.transform("hops", follows), lambda ok: ok) & (last.time - first.time <= period_seconds * 1_000_000)
    return trips.filter(in_order).select(
        F.transform("hops", lambda h: F.struct(h.case_id.alias("case_id"), h.tx_id_out.alias("tx_id_out"), h.tx_id_in.alias("tx_id_in"))).alias("transfers"),
        first.wallet.alias("wallet_id"), first.amount.alias("amount_out"), last.amount.alias("amount_back"),
        F.floor((last.time - first.time) / 1_000_000).cast("long").alias("seconds"))
