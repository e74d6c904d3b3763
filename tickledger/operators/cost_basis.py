"""What sold amounts had cost, first in first out.

Purchases of a ledger lie end to end on an axis of units, and each sale takes the next free stretch of
it, as far as purchases reach.  With B and S for all units bought and sold so far, the stretch taken ends
at S + min(0, least B - S so far): what a sale could not cover is not owed later.  Cutting the axis at the
ends of purchases and sales gives pieces with one purchase and one sale each, at most as many as there are
rows.  All steps are running values, so one ledger with most of the rows is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickledger.functions.ledger import DEPOSIT, WITHDRAWAL
from tickledger.operators.ordering import global_row_number, running

UNITS = 100_000_000  # amounts count to eight decimals
_EXACT = "decimal(38,0)"


def prices_at(times: DataFrame, prices: DataFrame, asset_id: Column | int) -> DataFrame:
    """(time, price_usd): the asset's latest USD price at or before each second of ``times``, null if none.

    Prices are filed under the first full second that they hold for, so an hour has at most one price and
    one question for each of its seconds, however many rows ask or quote.  Each hour looks back over its own
    seconds; if none has a price, it takes the last one of the hours before, carried over a calendar with
    one row for each hour.
    """
    asset = asset_id if isinstance(asset_id, Column) else F.lit(asset_id)
    hour = F.floor(F.col("time") / 3600).alias("hour")
    quotes = (prices.filter((F.col("metadata.id") == asset) & (F.col("metadata.currency") == "USD") & F.col("price").isNotNull())
              .groupBy(F.ceil(F.unix_micros("timestamp") / 1_000_000).alias("time")).agg(F.max(F.struct("timestamp", "last_updated", "price")).alias("quote")))
    asked = times.select("time").distinct()
    marks = (asked.select("time", F.lit(True).alias("asked")).join(quotes, "time", "full").select("time", hour, "asked", "quote"))
    until = Window.partitionBy("hour").orderBy("time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = marks.withColumn("own", F.last("quote", ignorenulls=True).over(until))
    closes = own.groupBy("hour").agg(F.max_by("own", "time").alias("close"))
    before = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = closes.select("hour", F.last("close", ignorenulls=True).over(before).alias("carried"))
    return (own.filter("asked").join(carried, "hour", "left")
            .select("time", F.when(F.col("own").isNotNull(), F.col("own.price")).otherwise(F.col("carried.price")).alias("price_usd")))


def fifo(rows: DataFrame) -> DataFrame:
    """Per sale: amount, the part covered by purchases, proceeds and cost in US dollars.

    ``rows`` has case_id, seq, tx_id, direction, amount, time and price_usd; deposits are purchases and
    withdrawals sales, taken by time, then seq.  A missing price makes the figure that needs it null.
    """
    counted = rows.withColumn("units", (F.col("amount").try_cast("decimal(38,8)") * UNITS).cast(_EXACT)).filter("units > 0")
    counted = counted.select("case_id", "seq", "tx_id", "direction", "time", "price_usd", "units")
    ordered = global_row_number(counted, ["case_id", "time", "seq"])
    bought, sold = (F.when(F.col("direction") == side, F.col("units")) for side in (DEPOSIT, WITHDRAWAL))
    totals = running(ordered, ["case_id"], "position", {"bought": ("sum", bought), "sold": ("sum", sold)})
    taken = running(totals, ["case_id"], "position", {"short": ("min", F.col("bought") - F.col("sold"))})

    end = F.when(F.col("direction") == DEPOSIT, F.col("bought")).otherwise(F.col("sold") + F.least("short", F.lit(0)))
    axis = global_row_number(taken.select("case_id", "seq", "direction", "price_usd", "position", end.cast(_EXACT).alias("at")), ["case_id", "at", "position"], "place")
    # a piece reaches from the mark before to its own; it belongs to the next purchase and the next sale to end
    purchase = F.when(F.col("direction") == DEPOSIT, F.struct("price_usd"))
    sale = F.when(F.col("direction") == WITHDRAWAL, F.col("seq"))
    pieces = running(axis, ["case_id"], "place", {"purchase": ("last", purchase), "sale": ("last", sale)}, backwards=True)
    previous = axis.select("case_id", (F.col("place") + 1).alias("place"), F.col("at").alias("from"))
    pieces = (pieces.join(previous, ["case_id", "place"], "left").withColumn("length", F.col("at") - F.coalesce("from", F.lit(0)))
              .filter("length > 0 and sale is not null"))
    part = F.col("length").cast("double") / UNITS
    costs = pieces.groupBy("case_id", F.col("sale").alias("seq")).agg(
        F.sum("length").alias("covered"), F.sum(part * F.col("purchase.price_usd")).alias("cost"), F.bool_or(F.col("purchase.price_usd").isNull()).alias("unpriced"))
    amount = F.col("units").cast("double") / UNITS
    return ordered.filter(F.col("direction") == WITHDRAWAL).join(costs, ["case_id", "seq"], "left").select(
        "seq", "case_id", "tx_id", amount.alias("amount"), (F.coalesce("covered", F.lit(0)).cast("double") / UNITS).alias("covered"),
        (amount * F.col("price_usd")).alias("proceeds_usd"), F.when(F.coalesce("unpriced", F.lit(False)), None).otherwise(F.coalesce("cost", F.lit(0.0))).alias("cost_usd"))
