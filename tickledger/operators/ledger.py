"""Ledger validation and per-wallet accounting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickledger.functions.ledger import DEPOSIT, FEE, WITHDRAWAL, ledger_day, ledger_time
from tickledger.operators.cost_basis import prices_at
from tickledger.session import ensure_checkpoint_dir

CONTENT = ["wallet_id", "timestamp", "direction", "amount"]
STANDARD_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC\z"
QUARANTINE_REASONS = ["null_tx_id", "bad_direction", "null_timestamp", "nonstandard_timestamp",
                      "null_amount", "nan_amount", "repeated_row", "conflicting_tx_id"]


def quarantine_reason(earlier_same_content: Column, earlier_same_id: Column) -> Column:
    """First failing ledger check of a row, given whether its id occurred earlier in its case
    with the same content, or at all."""
    return (F.when(F.col("tx_id").isNull(), F.lit("null_tx_id"))
            .when(~F.coalesce(F.col("direction").isin(DEPOSIT, WITHDRAWAL, FEE), F.lit(False)), F.lit("bad_direction"))
            .when(F.col("timestamp").isNull(), F.lit("null_timestamp"))
            .when(~F.col("timestamp").rlike(STANDARD_TIME), F.lit("nonstandard_timestamp"))
            .when(F.col("amount").isNull(), F.lit("null_amount"))
            .when(F.isnan("amount"), F.lit("nan_amount"))
            .when(earlier_same_content, F.lit("repeated_row"))
            .when(earlier_same_id, F.lit("conflicting_tx_id")))


def judge_rows(ledger: DataFrame) -> DataFrame:
    """All ledger rows with ``reason`` (null for a clean row).

    The first seq and the row count of every (case, tx_id) is an aggregation,
    combined map-side.  Only rows of ids delivered more than once need the first
    seq of their content too: a second aggregation and join over just those rows,
    so the rest of the ledger is shuffled once.  Each row meets the firsts of its
    own key in equi-joins (null-safe on content), which adaptive execution splits
    when one id is heavily repeated, so no task gathers all copies of an id.  Rows
    with a null id fail the first check whatever their firsts are, so they are not
    aggregated.
    """
    ids = ["case_id", "tx_id"]
    per_id = (ledger.filter(F.col("tx_id").isNotNull()).groupBy(*ids)
              .agg(F.min("seq").alias("_first_id"), F.count(F.lit(1)).alias("_copies")))
    rows = ledger.join(per_id, on=ids, how="left")
    repeated = rows.filter(F.col("_copies") > 1)
    single = rows.filter(F.coalesce(F.col("_copies") <= 1, F.lit(True))) \
        .withColumn("_first_content", F.lit(None).cast("bigint"))
    keys = [*ids, *CONTENT]
    per_content = repeated.groupBy(*keys).agg(F.min("seq").alias("_first_content")).alias("f")
    checked = (repeated.alias("r")
               .join(per_content, [F.col(f"r.{c}").eqNullSafe(F.col(f"f.{c}")) for c in keys])
               .select("r.*", "f._first_content"))
    judged = single.unionByName(checked)
    reason = quarantine_reason(F.col("_first_content") < F.col("seq"), F.col("_first_id") < F.col("seq"))
    return judged.withColumn("reason", reason).drop("_first_id", "_first_content", "_copies")


def quarantine(ledger: DataFrame) -> DataFrame:
    """Rows failing a check: seq, case_id, tx_id, reason."""
    return judge_rows(ledger).filter(F.col("reason").isNotNull()).select("seq", "case_id", "tx_id", "reason")


def duplicate_tx_ids(ledger: DataFrame) -> DataFrame:
    """Non-null tx_ids delivered in more than one row, with how many cases and contents they span."""
    rows = ledger.filter(F.col("tx_id").isNotNull())
    return rows.groupBy("tx_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("case_id").alias("cases"),
        F.count_distinct(F.struct(*CONTENT)).alias("contents"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    ).filter(F.col("rows") > 1)


def first_deliveries(ledger: DataFrame) -> DataFrame:
    """Rows whose tx_id has not occurred at a lower seq anywhere in the table; null ids all kept.

    The first row per id is an aggregation (combined map-side), so a heavily
    repeated id never gathers in one task.
    """
    cols = [c for c in ledger.columns if c != "tx_id"]
    firsts = (ledger.filter(F.col("tx_id").isNotNull())
              .groupBy("tx_id").agg(F.min(F.struct("seq", *[c for c in cols if c != "seq"])).alias("r"))
              .select("tx_id", "r.*"))
    return firsts.select(*ledger.columns).unionByName(ledger.filter(F.col("tx_id").isNull()))


def wallet_daily_activity(ledger: DataFrame) -> DataFrame:
    """Per (wallet, day): deposits, withdrawals, fees and the amounts in and out."""
    rows = first_deliveries(ledger).filter(
        F.col("timestamp").isNotNull() & F.col("direction").isin(DEPOSIT, WITHDRAWAL, FEE))
    summable = F.col("amount").isNotNull() & ~F.isnan("amount")
    zero = F.lit(0.0)
    return rows.groupBy("wallet_id", ledger_day(F.col("timestamp")).alias("day")).agg(
        F.count_if(F.col("direction") == DEPOSIT).alias("deposits"),
        F.count_if(F.col("direction") == WITHDRAWAL).alias("withdrawals"),
        F.count_if(F.col("direction") == FEE).alias("fees"),
        F.coalesce(F.sum(F.when((F.col("direction") == DEPOSIT) & summable, F.col("amount"))), zero).alias("amount_in"),
        F.coalesce(F.sum(F.when((F.col("direction") == WITHDRAWAL) & summable, F.col("amount"))), zero).alias("amount_out"),
    )


def id_key(column: str) -> Column:
    """A transaction id as a join key; null is an id like any other."""
    return F.coalesce(F.concat(F.lit("id "), F.col(column)), F.lit(""))


def pair_sides(ledger: DataFrame, pairs: DataFrame, by: Sequence[str] = ("case_id",)) -> DataFrame:
    """Pairs with each side's wallet, and the withdrawal's amount and time, from the lowest-seq
    row of the ledger carrying that id in that direction.  Columns: ``by``, tx_id_out,
    tx_id_in, wallet_out, wallet_in, amount, timestamp.

    First rows are joined by the key that they were found by, so the ledger moves once."""
    def firsts(direction: str, *columns: str) -> DataFrame:
        return (ledger.filter(F.col("direction") == direction).groupBy(*by, id_key("tx_id").alias(f"_{direction}"))
                .agg(F.min(F.struct("seq", *columns)).alias(f"_first_{direction}")))

    keyed = pairs.select(*by, "tx_id_out", "tx_id_in", id_key("tx_id_out").alias("_out"), id_key("tx_id_in").alias("_in"))
    found = (keyed.join(firsts(WITHDRAWAL, "wallet_id", "amount", "timestamp"), [*by, "_out"], "left")
             .join(firsts(DEPOSIT, "wallet_id"), [*by, "_in"], "left"))
    return found.select(*by, "tx_id_out", "tx_id_in", F.col("_first_out.wallet_id").alias("wallet_out"), F.col("_first_in.wallet_id").alias("wallet_in"),
                        "_first_out.amount", "_first_out.timestamp")


def wallet_pair_totals(sides: DataFrame) -> DataFrame:
    """Transfers and value per ordered (wallet_out, wallet_in)."""
    return sides.groupBy("wallet_out", "wallet_in").agg(
        F.count(F.lit(1)).alias("transfers"), F.sum("amount").alias("total_amount"))


def _paired_ids(pairs: DataFrame) -> DataFrame:
    """(case_id, direction, tx_id) of every id used by a pair."""
    return (pairs.select("case_id", F.lit(DEPOSIT).alias("direction"), F.col("tx_id_in").alias("tx_id"))
            .unionByName(pairs.select("case_id", F.lit(WITHDRAWAL).alias("direction"),
                                      F.col("tx_id_out").alias("tx_id"))))


def flag_paired(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Rows with ``paired``: their tx_id is on their side of a pair of their case (null equals null)."""
    used = _paired_ids(pairs).select(F.col("case_id").alias("_p_case"), F.col("direction").alias("_p_dir"),
                                     F.col("tx_id").alias("_p_id"), F.lit(True).alias("paired"))
    cond = ((F.col("case_id") == F.col("_p_case")) & (F.col("direction") == F.col("_p_dir"))
            & F.col("tx_id").eqNullSafe(F.col("_p_id")))
    joined = rows.join(used, cond, "left")
    return joined.withColumn("paired", F.coalesce(F.col("paired"), F.lit(False))).drop("_p_case", "_p_dir", "_p_id")


def wallet_net_flow(ledger: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per wallet: total in, total out, net, and the matched part of each side."""
    rows = flag_paired(first_deliveries(ledger).filter(F.col("direction").isin(DEPOSIT, WITHDRAWAL)), pairs)
    rows = rows.withColumn("amount", F.nanvl("amount", F.lit(None)))  # a wallet without usable amounts has zeros
    zero = F.lit(0.0)
    is_in = F.col("direction") == DEPOSIT
    is_out = F.col("direction") == WITHDRAWAL
    agg = rows.groupBy("wallet_id").agg(
        F.coalesce(F.sum(F.when(is_in, F.col("amount"))), zero).alias("total_in"),
        F.coalesce(F.sum(F.when(is_out, F.col("amount"))), zero).alias("total_out"),
        F.coalesce(F.sum(F.when(is_in & F.col("paired"), F.col("amount"))), zero).alias("matched_in"),
        F.coalesce(F.sum(F.when(is_out & F.col("paired"), F.col("amount"))), zero).alias("matched_out"))
    return agg.select("wallet_id", "total_in", "total_out", (F.col("total_in") - F.col("total_out")).alias("net"),
                      "matched_in", "matched_out")


def daily_balances(ledger: DataFrame) -> DataFrame:
    """Every wallet's balance at the end of each day, from its first counted row to the ledger's last day.

    Days are summed first, so the running balance and its days without rows follow from one row for
    each wallet and active day.
    """
    summable = F.col("amount").isNotNull() & ~F.isnan("amount")
    signed = F.when(summable, F.when(F.col("direction") == DEPOSIT, F.col("amount")).otherwise(-F.col("amount")))
    daily = (first_deliveries(ledger).filter(F.col("direction").isin(DEPOSIT, WITHDRAWAL)).withColumn("day", ledger_day(F.col("timestamp")))
             .filter(F.col("day").isNotNull()).groupBy("wallet_id", "day").agg(F.coalesce(F.sum(signed), F.lit(0.0)).alias("change")))
    by_day = Window.partitionBy("wallet_id").orderBy("day")
    last = daily.agg(F.max("day").alias("last_day"))
    held = (daily.withColumn("total", F.sum("change").over(by_day)).withColumn("next_day", F.lead("day").over(by_day))
            .join(F.broadcast(last)).withColumn("until", F.coalesce(F.date_sub("next_day", 1), "last_day")))
    # adding zero turns a negative zero into a plain one
    return held.select("wallet_id", F.explode(F.sequence("day", "until")).alias("day"), (F.round("total", 8) + 0.0).alias("balance"))


def match_rate_daily(ledger: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per day: deposits, withdrawals, how many of them were paired, and the match rate."""
    rows = ledger.filter(F.col("direction").isin(DEPOSIT, WITHDRAWAL) & F.col("timestamp").isNotNull())
    rows = flag_paired(rows, pairs)
    is_in = F.col("direction") == DEPOSIT
    is_out = F.col("direction") == WITHDRAWAL
    agg = rows.groupBy(ledger_day(F.col("timestamp")).alias("day")).agg(
        F.count_if(is_in).alias("deposits"), F.count_if(is_out).alias("withdrawals"),
        F.count_if(is_in & F.col("paired")).alias("paired_deposits"),
        F.count_if(is_out & F.col("paired")).alias("paired_withdrawals"))
    rate = (F.col("paired_deposits") + F.col("paired_withdrawals")) / (F.col("deposits") + F.col("withdrawals"))
    return agg.withColumn("match_rate", rate)


def value_in_usd(sides: DataFrame, prices: DataFrame, asset_id: Column | int,
                 extra: Sequence[str] = ()) -> DataFrame:
    """Each pair's withdrawal amount valued at the asset's latest USD price at or before the
    transfer time (an as-of lookup).

    Prices are looked up once for each second with a transfer and joined back, so no
    transfer meets more than one price.  The pairs are stored first, since both steps
    read them and finding them again would take most of the work twice.
    """
    ensure_checkpoint_dir(sides.sparkSession)
    keys = ["case_id", "tx_id_out", "tx_id_in", "amount", *extra]
    timed = sides.select(*keys, F.unix_seconds(ledger_time(F.col("timestamp"))).alias("time")).checkpoint()
    priced = timed.join(prices_at(timed.filter(F.col("time").isNotNull()), prices, asset_id), "time", "left")
    return priced.select("case_id", "tx_id_out", "tx_id_in", "amount", "price_usd",
                         (F.col("amount") * F.col("price_usd")).alias("value_usd"), *extra)


def wallet_usd_flow_daily(valued: DataFrame) -> DataFrame:
    """Per (wallet, day of the transfer): transfers and USD value sent and received.

    ``valued`` holds valued pairs with wallet_out, wallet_in and the withdrawal's
    time text.  Each pair counts once for its sender and once for its receiver;
    pairs without a price add to the counts but not to the values.
    """
    day = ledger_day(F.col("timestamp")).alias("day")
    sent = valued.select(F.col("wallet_out").alias("wallet_id"), day, F.lit(1).alias("n_out"),
                         F.lit(0).alias("n_in"), F.col("value_usd").alias("usd_out"),
                         F.lit(None).cast("double").alias("usd_in"))
    got = valued.select(F.col("wallet_in").alias("wallet_id"), day, F.lit(0).alias("n_out"),
                        F.lit(1).alias("n_in"), F.lit(None).cast("double").alias("usd_out"),
                        F.col("value_usd").alias("usd_in"))
    zero = F.lit(0.0)
    return sent.unionByName(got).groupBy("wallet_id", "day").agg(
        F.sum("n_out").cast("bigint").alias("transfers_out"),
        F.sum("n_in").cast("bigint").alias("transfers_in"),
        F.coalesce(F.sum("usd_out"), zero).alias("usd_out"),
        F.coalesce(F.sum("usd_in"), zero).alias("usd_in"))
