"""Price alerts: rises and falls within a period, per asset and currency.

A day's part of the alerts follows from the rows of that day and of the period before it.  Only one thing
crosses days without a limit: an alert is given when a move begins, and the row before may lie any number
of days back.  So each day keeps, besides its alerts, one row for each series that says how it ended, and
``settled`` drops the alerts at a day's first row that only continue a move.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["id", "currency"]
ALERT_COLUMNS = [*SERIES, "timestamp", "direction", "price", "base"]
DIRECTIONS = ["up", "down"]
DAY_SECONDS = 86_400


def days_back(period_seconds: int) -> int:
    """How many earlier days a row's period can reach into."""
    return math.ceil(period_seconds / DAY_SECONDS)


def _ranges(rows: DataFrame, period: int) -> DataFrame:
    """Rows with the smallest and greatest price of the ``period`` microseconds up to each, bound included.

    Time is cut into blocks as long as the period, so a row's period is the start of its own block up to the
    row and the end of the block before.  Both are running values: each row asks the block before from the
    moment where its period begins, and no row is compared with all others of its period.
    """
    time = F.unix_micros("timestamp")
    block = time - F.pmod(time, F.lit(period))
    marks = rows.select(*SERIES, "timestamp", F.explode(F.array(
        F.struct(block.alias("block"), time.alias("at"), F.col("price")),
        F.struct((block - period).alias("block"), (time - period).alias("at"), F.lit(None).cast("double").alias("price")))).alias("mark")).select(*SERIES, "timestamp", "mark.*")
    in_block = Window.partitionBy(*SERIES, "block")
    until = in_block.orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    since = in_block.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    part = lambda extreme: F.when(F.col("price").isNotNull(), extreme("price").over(until)).otherwise(extreme("price").over(since))
    return (marks.withColumns({"low": part(F.min), "high": part(F.max)}).groupBy(*SERIES, "timestamp")
            .agg(F.max("price").alias("price"), F.min("low").alias("low"), F.max("high").alias("high")))


def daily_moves(prices: DataFrame, move: float = 0.05, period_seconds: int = DAY_SECONDS) -> DataFrame:
    """Alerts by day, and how each series ended the day.

    Rows with ``direction`` are alerts; ``opening`` marks those at the series' first row of the day.  Rows
    without one hold the directions of the day's last row in ``ended``.  Rows without an asset id or a
    finite positive price are ignored, and of rows at one time the greatest quote time and price counts.
    """
    rows = (prices.filter((F.col("price") > 0) & (F.col("price") < float("inf")) & F.col("metadata.id").isNotNull())
            .groupBy(F.col("metadata.id").alias("id"), F.col("metadata.currency").alias("currency"), "timestamp")
            .agg(F.max(F.struct("last_updated", "price"))["price"].alias("price")))
    ranged = _ranges(rows, period_seconds * 1_000_000).withColumn("day", F.to_date("timestamp"))
    states = ranged.withColumn("state", F.array_compact(F.array(
        F.when(F.col("price") >= F.col("low") * (1 + move), "up"), F.when(F.col("price") <= F.col("high") * (1 - move), "down"))))
    in_day = Window.partitionBy(*SERIES, "day").orderBy("timestamp")
    states = states.withColumns({"before": F.lag("state").over(in_day), "next": F.lead("timestamp").over(in_day)})
    begun = F.array_except("state", F.coalesce("before", F.array().cast("array<string>")))
    alerts = states.select("day", *SERIES, "timestamp", F.explode(begun).alias("direction"), "price", "low", "high", F.col("before").isNull().alias("opening"))
    alerts = alerts.withColumn("base", F.when(F.col("direction") == "up", F.col("low")).otherwise(F.col("high"))).drop("low", "high")
    ends = states.filter("next is null").select("day", *SERIES, F.col("state").alias("ended"))
    return alerts.unionByName(ends, allowMissingColumns=True)


def settled(moves: DataFrame) -> DataFrame:
    """The alerts of ``daily_moves`` without those that continue a move of an earlier day."""
    ends = moves.filter("direction is null")
    before = ends.select("day", *SERIES, F.lag("ended").over(Window.partitionBy(*SERIES).orderBy("day")).alias("before"))
    opening = moves.filter("direction is not null and opening").alias("o").join(
        before.alias("b"), (F.col("o.day") == F.col("b.day")) & (F.col("o.id") == F.col("b.id")) & F.col("o.currency").eqNullSafe(F.col("b.currency")))
    begun = opening.filter(~F.coalesce(F.array_contains("before", F.col("direction")), F.lit(False))).select(*[f"o.{c}" for c in ALERT_COLUMNS])
    return moves.filter("direction is not null and not opening").select(*ALERT_COLUMNS).unionByName(begun)
