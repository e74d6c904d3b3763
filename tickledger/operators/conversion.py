"""Prices in US dollars, and holes in the price series that landed responses can fill."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickledger import schemas
from tickledger.functions import json as J
from tickledger.operators import ingest
from tickledger.operators.prices import bucket_start


def dollar_rates(decoded: DataFrame) -> DataFrame:
    """Per accepted response and currency but the dollar: the median of its prices over the dollar prices.

    Only listings that quote a positive number in both count.  Columns: response_id, fetched_at, currency, rate.
    """
    quotes = J.get(F.col("listing"), "quote", as_type="map<string,variant>")
    dollars = J.number(J.get(F.col("listing"), "quote", "USD", "price"))
    quoted = (ingest.explode_listings(decoded).withColumn("dollars", dollars).filter("dollars > 0")
              .select("response_id", "fetched_at", "dollars", F.explode(quotes).alias("currency", "quote")).filter("currency != 'USD'")
              .withColumn("price", J.number(J.get(F.col("quote"), "price"))).filter("price > 0"))
    return quoted.groupBy("response_id", "fetched_at", "currency").agg(F.median(F.col("price") / F.col("dollars")).alias("rate"))


def in_dollars(prices: DataFrame, rates: DataFrame) -> DataFrame:
    """Every stored row with its figures in dollars, at the last rate known when it was captured.

    Rows already in dollars are not shuffled.  The others are lined up with the rates within a currency
    and minute, and start from the last rate of an earlier minute, so no task holds a whole currency.
    A row without an earlier rate, or without a currency, has null figures.
    """
    rows = prices.select(F.col("metadata.id").alias("id"), F.col("metadata.currency").alias("currency"), "timestamp", "load_id", "price", "volume_24h", "market_cap")
    dollar = F.col("currency").eqNullSafe(F.lit("USD"))
    events = (rows.filter(~dollar).withColumn("stored", F.lit(True))
              .unionByName(rates.withColumnRenamed("fetched_at", "timestamp").withColumn("stored", F.lit(False)), allowMissingColumns=True)
              .withColumn("minute", F.date_trunc("minute", "timestamp")))
    # a rate of the same moment comes before the row
    so_far = Window.partitionBy("currency", "minute").orderBy("timestamp", "stored", "response_id").rowsBetween(Window.unboundedPreceding, 0)
    minutes = events.groupBy("currency", "minute").agg(F.max_by("rate", F.when(~F.col("stored"), F.struct("timestamp", "response_id"))).alias("last_rate"))
    earlier = Window.partitionBy("currency").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = minutes.select("currency", "minute", F.last("last_rate", ignorenulls=True).over(earlier).alias("carried"))
    rated = (events.withColumn("rate", F.last("rate", ignorenulls=True).over(so_far)).filter("stored")
             .join(carried, ["currency", "minute"], "left").withColumn("rate", F.coalesce("rate", "carried")))
    every = rows.filter(dollar).withColumn("rate", F.lit(1.0)).unionByName(rated.select(*rows.columns, "rate"))
    return every.select("id", "currency", "timestamp", "load_id", "rate",
                        *[(F.col(c) / F.col("rate")).alias(f"{c}_usd") for c in ("price", "volume_24h", "market_cap")])


def missing_observations(offered: DataFrame, stored: DataFrame, every_seconds: int = 600) -> DataFrame:
    """The last offered row of every asset, currency and time slot for which no price is stored.

    ``offered`` are normalized listings; rows without an asset id or price neither fill nor close a gap.
    """
    slot = bucket_start(F.col("timestamp"), every_seconds)
    series = [F.col("metadata.id").alias("id"), F.col("metadata.currency").alias("currency"), slot.alias("slot_start")]
    columns = ["response_id", "pos", *schemas.OBSERVATION_COLUMNS]
    last = F.max_by(F.struct(*columns), F.struct("timestamp", "response_id", -F.col("pos")))
    best = offered.filter("metadata.id is not null and price is not null").groupBy(*series).agg(last.alias("row"))
    held = stored.filter("price is not null").select(*series).distinct()
    return best.join(held, ["id", "currency", "slot_start"], "left_anti").select("slot_start", "row.*")
