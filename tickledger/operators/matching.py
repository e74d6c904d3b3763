"""Other transfer-matching rules and matching statistics.

``first_occurrence`` follows the matcher's documented rule: deposits in ledger
order each take the earliest unused eligible withdrawal.  ``maximum_matching``
finds as many pairs as any one-to-one matcher could.  Both work per
(ledger, time, amount) group after ids are made unique (the first row of each
``tx_id`` in its ledger wins, null ids are dropped), so groups are independent.
"""

from __future__ import annotations

import sys
from collections import deque
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickledger.functions.ledger import DEPOSIT, WITHDRAWAL, has_matchable_keys

# Ship this module's code with its pandas functions, so executors need no install of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LEDGER_COLS = ("seq", "tx_id", "wallet_id", "timestamp", "direction", "amount")


def first_rows_per_id(ledger: DataFrame, by: Sequence[str] = ("case_id",)) -> DataFrame:
    """Keep the lowest-seq row of each non-null tx_id per ledger; drop null ids.

    An aggregation (``min`` of a struct led by seq) rather than a window, so a
    frequently repeated id is combined map-side.
    """
    first = F.min(F.struct(*[F.col(c) for c in _LEDGER_COLS if c != "tx_id"]))
    return (ledger.filter(F.col("tx_id").isNotNull())
            .groupBy(*by, "tx_id").agg(first.alias("r"))
            .select(*by, "r.seq", "tx_id", "r.wallet_id", "r.timestamp", "r.direction", "r.amount"))


def matchable_unique_rows(ledger: DataFrame, by: Sequence[str] = ("case_id",)) -> DataFrame:
    rows = first_rows_per_id(ledger, by)
    return rows.filter(F.col("direction").isin(DEPOSIT, WITHDRAWAL) & has_matchable_keys(rows))


def _greedy_pairs(seq_sorted: pd.DataFrame) -> tuple[list, list]:
    """Deposits in seq order take the earliest unused withdrawal of another wallet.

    Withdrawals skipped by a deposit all share that deposit's wallet, and a queue
    of them stays single-wallet: a later deposit of another wallet takes its head,
    one of the same wallet scans on.  So the pass is linear after sorting.
    """
    is_out = (seq_sorted["direction"] == WITHDRAWAL).to_numpy()
    outs = seq_sorted[is_out]
    ins = seq_sorted[~is_out]
    o_wallet = outs["wallet_id"].tolist()
    o_tx = outs["tx_id"].tolist()
    n_out = len(o_tx)
    pos = 0
    skipped: deque[int] = deque()
    skipped_wallet = None
    pairs_out, pairs_in = [], []
    for d_tx, d_wallet in zip(ins["tx_id"].tolist(), ins["wallet_id"].tolist()):
        if skipped and (d_wallet is None or d_wallet != skipped_wallet):
            pairs_out.append(o_tx[skipped.popleft()])
            pairs_in.append(d_tx)
            continue
        while pos < n_out and d_wallet is not None and o_wallet[pos] == d_wallet:
            skipped.append(pos)
            skipped_wallet = d_wallet
            pos += 1
        if pos < n_out:
            pairs_out.append(o_tx[pos])
            pairs_in.append(d_tx)
            pos += 1
    return pairs_out, pairs_in


_GROUP = ["case_id", "timestamp", "amount"]


def _first_occurrence_partition(batches):
    """Run the greedy rule over a partition sorted by (group, seq, tx_id), batch by batch.

    A group may continue into the next Arrow batch, so the pieces of the open
    group are kept until a new group starts and then joined once; a partition
    never holds more than its largest group plus one batch.
    """
    cases, outs, ins = [], [], []
    pending, pending_key = [], None

    def finish(pieces):
        group = pieces[0] if len(pieces) == 1 else pd.concat(pieces, ignore_index=True)
        o, i = _greedy_pairs(group)
        cases.extend([int(group["case_id"].iat[0])] * len(o))
        outs.extend(o)
        ins.extend(i)

    def flush():
        frame = pd.DataFrame({"case_id": pd.Series(cases, dtype="int64"),
                              "tx_id_out": pd.Series(outs, dtype=object),
                              "tx_id_in": pd.Series(ins, dtype=object)})
        cases.clear(), outs.clear(), ins.clear()
        return frame

    for batch in batches:
        if batch.empty:
            continue
        keys = list(zip(batch["case_id"].tolist(), batch["timestamp"].tolist(), batch["amount"].tolist()))
        starts = [0] + [i for i in range(1, len(keys)) if keys[i] != keys[i - 1]]
        for begin, stop in zip(starts, starts[1:] + [len(keys)]):
            if pending and keys[begin] != pending_key:
                finish(pending)
                pending = []
            pending.append(batch.iloc[begin:stop])
            pending_key = keys[begin]
        if cases:
            yield flush()
    if pending:
        finish(pending)
    if cases:
        yield flush()


FIRST_OCCURRENCE_SCHEMA = T.StructType([
    T.StructField("case_id", T.LongType()),
    T.StructField("tx_id_out", T.StringType()),
    T.StructField("tx_id_in", T.StringType()),
])


_SEQ_BUCKET_BITS = 16


def rank_by_seq(df: DataFrame, keys: Sequence[str], name: str, starts: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Add ``name``: each row's 0-based place within ``keys`` in (seq, tx_id) order.

    The place is the number of rows in earlier seq buckets of 2^16 consecutive seq
    values plus the row's place inside its own bucket.  Since seq is unique, a
    bucket holds at most 65,536 rows, and the running count over buckets sees one
    row per non-empty bucket, so a key larger than any task is still split
    across tasks instead of being sorted by one.  Rows with a null key are dropped.

    ``starts`` may set other places: it gets the number of rows ``n`` of each bucket
    and returns the place ``_offset`` of its first row, with further columns if
    needed; buckets that it leaves out are dropped.
    """
    part = [*keys, "_bucket"]
    # stated here, or the join adds it to one of its inputs and they no longer share one exchange of the rows
    rows = df.withColumn("_bucket", F.shiftright("seq", _SEQ_BUCKET_BITS)).filter(" and ".join(f"{c} is not null" for c in part))
    local = rows.withColumn("_local", F.row_number().over(Window.partitionBy(*part).orderBy("seq", "tx_id")) - 1)
    counts = local.withColumn("n", F.max("_local").over(Window.partitionBy(*part)).cast("long") + 1).filter("_local = 0").select(*part, "n")
    if starts is None:
        offsets = counts.select(*part, (F.sum("n").over(Window.partitionBy(*keys).orderBy("_bucket")) - F.col("n")).alias("_offset"))
    else:
        offsets = starts(counts)
    return (local.join(offsets, part).withColumn(name, F.col("_offset") + F.col("_local"))
            .drop("_bucket", "_offset", "_local"))


def _zip_by_rank(rows: DataFrame) -> DataFrame:
    """Pair the k-th deposit with the k-th withdrawal (by seq) of each group; rows that lie by group do not move."""
    group = Window.partitionBy(*_GROUP)
    ranked = rows.withColumn("_rank", F.row_number().over(Window.partitionBy(*_GROUP, "direction").orderBy("seq", "tx_id")))
    # in order of rank and side, a deposit comes right before its withdrawal
    paired = ranked.withColumn("_next", F.lead(F.struct("_rank", "tx_id")).over(group.orderBy("_rank", "direction")))
    return (paired.filter((F.col("direction") == DEPOSIT) & (F.col("_next._rank") == F.col("_rank")))
            .select("case_id", F.col("_next.tx_id").alias("tx_id_out"), F.col("tx_id").alias("tx_id_in")))


def first_occurrence(ledger: DataFrame, zip_above: int = 0) -> DataFrame:
    """Pairs of the first-occurrence rule per ``case_id``: case_id, tx_id_out, tx_id_in."""
    return pairs_in_order(matchable_unique_rows(ledger), zip_above)


def two_sided(rows: DataFrame, marked: Sequence[str] = ()) -> DataFrame:
    """Rows of the groups with both deposits and withdrawals, brought together by group, and their group's size.

    Further columns in ``marked`` are kept.
    A group's rows come sorted by ``marked`` and wallet, so looking closer at those needs no further sort.
    """
    group = Window.partitionBy(*_GROUP).orderBy(*marked, "wallet_id").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    side = F.col("direction")
    return (rows.select(*_GROUP, "seq", "tx_id", "wallet_id", "direction", *marked)
            .withColumns({"_first": F.min(side).over(group), "_last": F.max(side).over(group), "_size": F.count(F.lit(1)).over(group)})
            .filter(F.col("_first") != F.col("_last")).drop("_first", "_last"))


def pairs_in_order(rows: DataFrame, zip_above: int = 0) -> DataFrame:
    """The first-occurrence rule over deposits and withdrawals that each count: case_id, tx_id_out, tx_id_in.

    The rule is sequential inside a (case, time, amount) group, with one exception:
    when no wallet of the group has both a deposit and a withdrawal, no deposit
    ever skips a withdrawal, so the k-th deposit takes the k-th withdrawal.  Groups
    of more than ``zip_above`` rows (by default all) with that property, such as one exchange wallet
    paying out thousands of equal amounts in one second, are paired by rank in SQL.  The other groups with both sides are sorted by (group, seq, tx_id)
    where they are; one Arrow-batched pandas function per partition then
    walks the groups in order, so Python sees only seq, id, wallet and direction
    and never a whole partition at once.  Rows are brought together by group once,
    and most of them, having no other side, go no further.
    """
    group, wallet = Window.partitionBy(*_GROUP), Window.partitionBy(*_GROUP, "wallet_id")
    side = F.col("direction")
    both_sides = F.col("wallet_id").isNotNull() & (F.min(side).over(wallet) != F.max(side).over(wallet))
    judged = two_sided(rows).withColumn("_both", both_sides).withColumn("_conflict", F.max("_both").over(group))
    by_rank = (F.col("_size") > zip_above) & ~F.col("_conflict")
    work = judged.filter(~by_rank).select(*_GROUP, "seq", "tx_id", "wallet_id", "direction").sortWithinPartitions(*_GROUP, "seq", "tx_id")
    return work.mapInPandas(_first_occurrence_partition, FIRST_OCCURRENCE_SCHEMA).unionByName(_zip_by_rank(judged.filter(by_rank)))


def group_capacity(ledger: DataFrame, counted: bool = False) -> DataFrame:
    """Per (case_id, timestamp, amount) group with both sides: the size of a maximum matching.

    max_pairs = min(I, O, I + O - M) for I deposits, O withdrawals and M rows in
    the busiest wallet (a null-wallet row is a wallet of its own).  Two
    aggregations: per (group, wallet), then per group.  ``counted`` as in ``capacity``.
    """
    return capacity(ledger if counted else matchable_unique_rows(ledger), counted)


def capacity(rows: DataFrame, counted: bool = False) -> DataFrame:
    """``group_capacity`` of matchable rows with an id each.

    If they are ``counted``, each of ``rows`` stands for ``n`` ledger rows of one group, wallet ``wkey`` and
    side ``is_in``.  All these are kept, with the figures of their group and wallet, and move once.
    """
    if counted:
        group, wallet, is_in = Window.partitionBy(*_GROUP), Window.partitionBy(*_GROUP, "wkey"), F.col("is_in")
        total = lambda side, over: F.sum(F.when(side, F.col("n")).otherwise(0)).over(over)
        # groups come first: later windows find their rows where this one has brought them, and most rows end here
        groups = (rows.withColumns({"deposits": total(is_in, group), "withdrawals": total(~is_in, group)}).filter("deposits > 0 and withdrawals > 0")
                  .withColumns({"wallet_in": total(is_in, wallet), "wallet_out": total(~is_in, wallet)})
                  .withColumn("busiest", F.min(F.struct((-F.col("wallet_in") - F.col("wallet_out")).alias("less"), "wkey")).over(group))
                  .withColumns({"busiest_wallet_rows": -F.col("busiest.less"), "is_busiest": F.col("wkey") == F.col("busiest.wkey")}).drop("busiest"))
    else:
        wallet_key = F.struct(F.col("wallet_id"), F.when(F.col("wallet_id").isNull(), F.struct("seq", "tx_id")))
        per_wallet = rows.groupBy(*_GROUP, wallet_key.alias("wkey")).agg(
            F.count_if(F.col("direction") == DEPOSIT).alias("i"),
            F.count_if(F.col("direction") == WITHDRAWAL).alias("o"))
        groups = per_wallet.groupBy(*_GROUP).agg(
            F.sum("i").alias("deposits"), F.sum("o").alias("withdrawals"),
            F.max(F.col("i") + F.col("o")).alias("busiest_wallet_rows"))
        groups = groups.filter((F.col("deposits") > 0) & (F.col("withdrawals") > 0))
    return groups.withColumn("max_pairs", F.least(F.col("deposits"), F.col("withdrawals"),
                                                  F.col("deposits") + F.col("withdrawals") - F.col("busiest_wallet_rows")))


def maximum_matching(ledger: DataFrame) -> DataFrame:
    """A largest set of one-to-one pairs per group: case_id, tx_id_out, tx_id_in.

    Choose k = max_pairs deposits and k withdrawals so that no wallet holds more
    than k of the chosen rows, sort both lists by the same wallet order and pair
    deposit i with withdrawal (i + t) mod k, where t = max over wallets of
    (withdrawal block end - deposit block start).  Each wallet's deposit block
    then lands in the complement of its withdrawal block, so no pair shares a
    wallet.  Selection: when k = I + O - M < min(I, O) every row outside the
    busiest wallet is used and that wallet fills the rest; when k equals the
    deposit (withdrawal) count every deposit (withdrawal) is used and the other
    side is capped per wallet at k minus that wallet's used rows.

    All this is decided from row counts: each wallet, side and seq bucket of a
    group sends its size there and gets back the slot of its first chosen row.
    """
    wkey = F.coalesce(F.col("wallet_id"), F.concat(F.lit("\u0000"), F.col("seq").cast("string")))
    rows = matchable_unique_rows(ledger).select(*_GROUP, wkey.alias("wkey"), (F.col("direction") == DEPOSIT).alias("is_in"), "seq", "tx_id")
    placed = (rank_by_seq(rows, [*_GROUP, "wkey", "is_in"], "place", _first_slots).filter("place < stop")
              .select(*_GROUP, F.pmod("place", "max_pairs").alias("slot"), "is_in", "tx_id"))
    # a slot holds one withdrawal and one deposit
    deposit = F.lead("tx_id").over(Window.partitionBy(*_GROUP, "slot").orderBy("is_in"))
    return placed.withColumn("tx_id_in", deposit).filter("tx_id_in is not null").select("case_id", F.col("tx_id").alias("tx_id_out"), "tx_id_in")


def _first_slots(counts: DataFrame) -> DataFrame:
    """The slots that ``maximum_matching`` gives to each wallet, side and seq bucket: from ``_offset`` up to ``stop``, modulo max_pairs."""
    k, n, is_in = F.col("max_pairs"), F.col("n"), F.col("is_in")
    of_side = lambda deposits, withdrawals: F.when(is_in, F.col(deposits)).otherwise(F.col(withdrawals))
    own, other, all_own = of_side("wallet_in", "wallet_out"), of_side("wallet_out", "wallet_in"), of_side("deposits", "withdrawals")
    # how many rows a wallet may give to its side; when neither side is used up, only the busiest wallet is cut
    side_is_used_up = F.when(k == F.col("deposits"), is_in).otherwise((k == F.col("withdrawals")) & ~is_in)
    allowed = (F.when(side_is_used_up, own).when((k == F.col("deposits")) | (k == F.col("withdrawals")), k - other)
               .when(F.col("is_busiest"), k - (all_own - own)).otherwise(own))
    earlier = F.sum("n").over(Window.partitionBy(*_GROUP, "wkey", "is_in").orderBy("_bucket")) - n
    given = group_capacity(counts, counted=True).filter("max_pairs > 0").withColumn("given", F.greatest(F.least(allowed - earlier, n), F.lit(0)))
    # each side fills its slots in wallet order until all are taken; a wallet's withdrawals come before its deposits
    so_far = Window.partitionBy(*_GROUP).orderBy("wkey", "is_in", "_bucket")
    filled = lambda side: F.sum(F.when(side, F.col("given")).otherwise(0)).over(so_far)
    filling = given.withColumns({"ins": filled(is_in), "outs": filled(~is_in)})
    shift = F.max(F.least("outs", k) - F.least("ins", k)).over(Window.partitionBy(*_GROUP))
    shifted = filling.withColumn("shift", F.when(is_in, shift).otherwise(0))
    start, stop = of_side("ins", "outs") - F.col("given"), F.least(of_side("ins", "outs"), k)
    return (shifted.filter(start < stop)
            .select(*_GROUP, "wkey", "is_in", "_bucket", "max_pairs", (start + F.col("shift")).alias("_offset"), (stop + F.col("shift")).alias("stop")))
