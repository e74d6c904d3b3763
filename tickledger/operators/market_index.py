"""An hourly index of the largest assets, weighted by market capitalization."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickledger.operators.prices import ROW_ORDER, top_assets

START_LEVEL = 1000.0


def _finite(column: str) -> Column:
    return (F.col(column) > 0) & (F.col(column) < float("inf"))


def hourly_index(prices: DataFrame, k: int = 100) -> DataFrame:
    """Per hour: the index at its end and the day's number of members.

    A day's members are the ``k`` largest assets of the latest earlier day that has any.  The series is
    first reduced to one price for each asset and hour; everything after that works on members only,
    at most ``k`` for each day, and on one row for each hour.
    """
    rows = (prices.filter((F.col("metadata.currency") == "USD") & F.col("metadata.id").isNotNull() & _finite("price"))
            .select(F.col("metadata.id").alias("id"), F.date_trunc("hour", "timestamp").alias("hour"), *ROW_ORDER))
    hours = rows.groupBy("id", "hour").agg(F.max_by("price", F.struct(*ROW_ORDER)).alias("close"))
    days = hours.groupBy("id", F.to_date("hour").alias("day")).agg(F.max_by("close", "hour").alias("day_close"))

    largest = top_assets(prices, k, "USD").select(F.col("day").alias("ranked_on"), "id", "market_cap")
    end = hours.agg(F.max("hour").alias("last_hour"))
    ranked = largest.select("ranked_on").distinct()
    # the days from one ranking to the next take their members from it
    following = F.coalesce(F.lead("ranked_on").over(Window.orderBy("ranked_on")), F.to_date("last_hour"))
    spans = ranked.join(F.broadcast(end)).select("ranked_on", "last_hour", following.alias("until")).filter("ranked_on < until")
    calendar = spans.select("ranked_on", "last_hour", F.explode(F.sequence(F.date_add("ranked_on", 1), "until")).alias("day")).filter("day <= to_date(last_hour)")
    chosen = calendar.join(largest, "ranked_on").filter(_finite("market_cap")).select("day", "id", "market_cap")

    # each member's last price before the day
    placed = days.unionByName(chosen, allowMissingColumns=True).withColumn("number", F.unix_date("day"))
    before = Window.partitionBy("id").orderBy("number").rangeBetween(Window.unboundedPreceding, -1)
    members = (placed.withColumn("base", F.last("day_close", ignorenulls=True).over(before))
               .filter("market_cap is not null and base is not null").select("day", "id", "market_cap", "base"))

    clock = calendar.select("day", F.explode(F.sequence(F.col("day").cast("timestamp"), F.least(F.col("day").cast("timestamp") + F.expr("INTERVAL 23 HOURS"), "last_hour"),
                                                        F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    so_far = Window.partitionBy("day", "id").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    moves = (members.join(clock, "day").join(hours, ["id", "hour"], "left")
             .withColumn("move", F.coalesce(F.last("close", ignorenulls=True).over(so_far), "base") / F.col("base")))
    means = moves.groupBy("hour").agg((F.sum(F.col("market_cap") * F.col("move")) / F.sum("market_cap")).alias("mean"), F.count("*").alias("members"))
    hourly = clock.join(means, "hour", "left").select("day", "hour", F.coalesce("mean", F.lit(1.0)).alias("mean"), F.coalesce("members", F.lit(0)).alias("members"))

    ends = hourly.groupBy("day").agg(F.max_by("mean", "hour").alias("day_mean"), F.max("members").alias("day_members"))
    by_day = Window.orderBy("day")
    starts = ends.select("day", F.coalesce(F.product("day_mean").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(1.0)).alias("start"),
                         F.max("day_members").over(by_day).alias("ever"))
    return hourly.join(starts.filter("ever > 0"), "day").select("hour", (START_LEVEL * F.col("start") * F.col("mean")).alias("level"), "members")
