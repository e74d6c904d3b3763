"""Transfer detection: pair withdrawals with deposits one-to-one.

A *candidate* is a (deposit, withdrawal) pair of one ledger with equal amount,
equal time text and different wallets (a null wallet differs from everything).
Candidates are ordered by (deposit seq, withdrawal seq); ``tx_id`` values are the
ids, with rows sharing an id, and null ids, counting as one id.

The two-pass rule:

1. pass 1 keeps, per deposit id, its first candidate, then per withdrawal id the
   first survivor;
2. pass 2 does the same with "last", starting again from all candidates;
3. the result is pass 1 plus the pass-2 pairs sharing no id with pass 1.

Listing every candidate is quadratic in the size of a (time, amount) group, and
one exchange wallet can put thousands of equal payouts in one second.  The
matcher therefore never builds candidates.  A deposit's first eligible
withdrawal is the group's first withdrawal unless that one sits in the
deposit's own wallet, in which case it is the first withdrawal of any other
wallet; the same holds for the last.  So rows are brought together by group once,
each deposit reads its first and last candidate from figures of its group, and
the two id-level selections of each pass are plain aggregations.  Groups without
both sides, most of a ledger, go no further, a hot group never meets itself, and
no step emits more rows than the ledger holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickledger.functions.ledger import DEPOSIT, WITHDRAWAL, has_matchable_keys, wallets_differ


def _group_keys(by: Sequence[str]) -> list[str]:
    return [*by, "timestamp", "amount"]


def matchable_rows(ledger: DataFrame) -> DataFrame:
    """Deposits and withdrawals whose time and amount can match another row."""
    return ledger.filter(F.col("direction").isin(DEPOSIT, WITHDRAWAL) & has_matchable_keys(ledger))


def transfer_candidates(ledger: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every (deposit, withdrawal) pair that could be the same transfer.

    This lists pairs on purpose, so its output is quadratic in group size; it is
    an equi-join on (``by``, timestamp, amount) with the wallet test as a residual
    filter.  Adaptive execution splits a skewed group across tasks.
    """
    keys = _group_keys(by)
    rows = matchable_rows(ledger)
    ins = rows.filter(F.col("direction") == DEPOSIT).select(
        *keys, F.col("seq").alias("seq_in"), F.col("tx_id").alias("tx_id_in"),
        F.col("wallet_id").alias("wallet_id_in"))
    outs = rows.filter(F.col("direction") == WITHDRAWAL).select(
        *keys, F.col("seq").alias("seq_out"), F.col("tx_id").alias("tx_id_out"),
        F.col("wallet_id").alias("wallet_id_out"))
    pairs = ins.join(outs, on=keys, how="inner").filter(
        wallets_differ(F.col("wallet_id_in"), F.col("wallet_id_out")))
    return pairs.select(*by, "seq_in", "seq_out", "tx_id_in", "tx_id_out",
                        "wallet_id_in", "wallet_id_out", "timestamp", "amount")


def deposit_choices(ledger: DataFrame, by: Sequence[str] = (), marked: Sequence[str] = (), within: Sequence[str] = ()) -> DataFrame:
    """Each deposit row with a candidate, and its first and last candidate withdrawal.

    Columns: ``by``, timestamp, amount, ``marked``, seq_in, tx_id_in, wallet_id_in, first (seq,
    tx_id, wallet_id, ``marked``), last (same).  ``first`` and ``last`` are both null exactly when
    the deposit has no candidate, and such rows are dropped.

    ``lo1``/``hi1`` are the group's first/last withdrawal; ``lo2``/``hi2`` the first/last one of
    another wallet than theirs.  All are taken over the same groups, so rows move once.
    ``within`` names columns that are the same in all rows of a group; rows that larger
    groups of these columns have brought together do not move again.
    """
    keys = list(dict.fromkeys([*by, *within, *_group_keys(by)]))
    group = Window.partitionBy(*keys)
    wallet, is_out = F.col("wallet_id"), F.col("direction") == WITHDRAWAL
    row = F.struct("seq", "tx_id", "wallet_id", *marked)
    rows = matchable_rows(ledger).select(*keys, "seq", "tx_id", "wallet_id", "direction", *marked)
    both_sides = (rows.withColumns({"_least": F.min("direction").over(group), "_most": F.max("direction").over(group)})
                  .filter(F.col("_least") != F.col("_most")).drop("_least", "_most"))
    ends = both_sides.withColumns({"lo1": F.min(F.when(is_out, row)).over(group), "hi1": F.max(F.when(is_out, row)).over(group)})
    other = lambda end: F.when(is_out & wallets_differ(wallet, F.col(f"{end}.wallet_id")), row)
    ends = ends.withColumns({"lo2": F.min(other("lo1")).over(group), "hi2": F.max(other("hi1")).over(group)})
    first = F.when(wallets_differ(wallet, F.col("lo1.wallet_id")), F.col("lo1")).otherwise(F.col("lo2"))
    last = F.when(wallets_differ(wallet, F.col("hi1.wallet_id")), F.col("hi1")).otherwise(F.col("hi2"))
    return ends.filter(~is_out).select(
        *by, "timestamp", "amount", *marked,
        F.col("seq").alias("seq_in"), F.col("tx_id").alias("tx_id_in"), F.col("wallet_id").alias("wallet_id_in"),
        first.alias("first"), last.alias("last"),
    ).filter(F.col("first").isNotNull())


def _deposit_id_picks(choices: DataFrame, by: Sequence[str], carried: Sequence[str] = (), marked: Sequence[str] = ()) -> DataFrame:
    """Step 1 of both passes: per deposit id its first and its last candidate, with ``carried`` columns of the
    deposit and ``marked`` ones of both rows."""
    pick = lambda end: F.struct("seq_in", F.col(f"{end}.seq").alias("seq_out"), F.col(f"{end}.tx_id").alias("tx_id_out"), *carried,
                                *[c for m in marked for c in (F.col(f"{end}.{m}").alias(f"{m}_out"), F.col(m).alias(f"{m}_in"))])
    return choices.groupBy(*by, "tx_id_in").agg(F.min(pick("first")).alias("f"), F.max(pick("last")).alias("l"))


def _withdrawal_id_picks(step1: DataFrame, by: Sequence[str], side: str, agg) -> DataFrame:
    """Step 2 of a pass: per withdrawal id keep the first (or last) surviving candidate."""
    kept = step1.select(*by, "tx_id_in", f"{side}.*").groupBy(*by, "tx_id_out").agg(
        agg(F.struct("seq_in", "seq_out", "tx_id_in")).alias("k"))
    return kept.select(*by, "k.seq_in", "k.seq_out", "k.tx_id_in", "tx_id_out")


def first_pass(ledger: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Pass 1 of the two-pass rule: columns ``by``, seq_in, seq_out, tx_id_in, tx_id_out."""
    return _withdrawal_id_picks(_deposit_id_picks(deposit_choices(ledger, by), by), by, "f", F.min)


def last_pass(ledger: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Pass 2 of the two-pass rule, over all candidates: same columns as ``first_pass``."""
    return _withdrawal_id_picks(_deposit_id_picks(deposit_choices(ledger, by), by), by, "l", F.max)


def two_pass_pairs(ledger: DataFrame, by: Sequence[str] = (), carried: Sequence[str] = ("timestamp", "amount"),
                   marked: Sequence[str] = (), within: Sequence[str] = ()) -> DataFrame:
    """The two-pass matcher with the pass that found each pair.

    Columns: ``by``, tx_id_out, tx_id_in, match_pass (1 or 2), seq_in, seq_out, and
    ``carried`` (by default the pair's group key: timestamp, amount).  Each further
    ledger column in ``marked`` is given for both rows, as ``<name>_out`` and ``<name>_in``.
    ``within`` as in ``deposit_choices``.

    Both passes share every step, so the ledger is read and exchanged once.  An id
    has at most one pair of each pass: a withdrawal id keeps that of pass 1 if there
    is one, and then so does a deposit id.
    """
    step1 = _deposit_id_picks(deposit_choices(ledger, by, marked, within), by, carried, marked)
    carried = [*carried, *[f"{m}_{side}" for m in marked for side in ("out", "in")]]
    ends = step1.select(*by, "tx_id_in", F.posexplode(F.array("f", "l")).alias("last", "pick"))
    survivor = F.struct((F.col("last") + 1).alias("match_pass"), "pick.seq_in", "pick.seq_out", "tx_id_in", *[f"pick.{c}" for c in carried])
    per_withdrawal = ends.groupBy(*by, F.col("pick.tx_id_out").alias("tx_id_out")).agg(F.coalesce(
        F.min(F.when(F.col("last") == 0, survivor)), F.max(F.when(F.col("last") == 1, survivor))).alias("k"))
    per_deposit = per_withdrawal.groupBy(*by, F.col("k.tx_id_in").alias("tx_id_in")).agg(
        F.min(F.struct("k.match_pass", "k.seq_in", "k.seq_out", "tx_id_out", *[f"k.{c}" for c in carried])).alias("p"))
    return per_deposit.select(*by, "p.tx_id_out", "tx_id_in", *[f"p.{c}" for c in ("match_pass", "seq_in", "seq_out", *carried)])


def detect_transfers(ledger: DataFrame, by: Sequence[str] = (), within: Sequence[str] = ()) -> DataFrame:
    """One-to-one (tx_id_out, tx_id_in) pairs by the two-pass rule, per ``by`` ledger; ``within`` as in ``deposit_choices``."""
    return two_pass_pairs(ledger, by, carried=(), within=within).select(*by, "tx_id_out", "tx_id_in")


def rows_with_candidate(ledger: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``seq`` of every deposit or withdrawal that has at least one candidate partner.

    A row has a partner when the other side of its group holds a row of another
    wallet: either two or more distinct wallets, or one wallet different from the
    row's.  One aggregation per (group, side, wallet), one per (group, side), and a
    join against that one-row-per-group-side summary.
    """
    keys = _group_keys(by)
    rows = matchable_rows(ledger)
    wallet_key = F.struct(F.col("wallet_id"), F.when(F.col("wallet_id").isNull(), F.col("seq")))
    sides = (rows.groupBy(*keys, "direction", wallet_key.alias("wkey")).agg(F.count(F.lit(1)).alias("n"))
             .groupBy(*keys, "direction").agg(F.count(F.lit(1)).alias("wallets"),
                                             F.min("wkey").alias("any_wallet")))
    other = sides.select(*keys, F.when(F.col("direction") == DEPOSIT, F.lit(WITHDRAWAL))
                         .otherwise(F.lit(DEPOSIT)).alias("direction"), "wallets", "any_wallet")
    joined = rows.select(*keys, "direction", "seq", "wallet_id").join(other, on=[*keys, "direction"])
    ok = (F.col("wallets") >= 2) | wallets_differ(F.col("wallet_id"), F.col("any_wallet.wallet_id"))
    return joined.filter(ok).select("seq", F.lit(True).alias("has_candidate"))
