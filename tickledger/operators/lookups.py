"""Many price lookups, and thinning of old prices."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickledger import schemas
from tickledger.sources.price_store import PARTITION

HOUR = dt.timedelta(hours=1)
REQUEST_FIELDS = {"symbol", "currency", "time_start", "time_stop"}


def utc(value: str | dt.datetime) -> dt.datetime:
    """A time given as ISO text or datetime; without a zone it is read as UTC."""
    time = dt.datetime.fromisoformat(value) if isinstance(value, str) else value
    return time.replace(tzinfo=dt.timezone.utc) if time.tzinfo is None else time.astimezone(dt.timezone.utc)


def completed(request: Mapping, now: dt.datetime) -> tuple:
    """(symbol, currency, time_start, time_stop) with each omitted value at its own default."""
    if unknown := set(request) - REQUEST_FIELDS:
        raise ValueError(f"unknown fields in a price request: {sorted(unknown)}")
    symbol = request.get("symbol")
    currency = (request.get("currency") or "USD") if symbol is not None else None
    start, stop = request.get("time_start"), request.get("time_stop")
    return symbol, currency, now - HOUR if start is None else utc(start), now if stop is None else utc(stop)


def answer(prices: DataFrame, requests: Sequence[Mapping], now: dt.datetime) -> DataFrame:
    """All stored rows that answer each request, with the request's place in the list.

    ``prices`` carries its UTC date.  A request is filed under every day it touches, and under its
    symbol and currency if it names them; a price row is looked up under its day with and without
    them.  So all requests are answered by one equi-join over one scan, which reads only the days
    between the first and the last request bound.
    """
    spark = prices.sparkSession
    wanted = [(i, *completed(request, now)) for i, request in enumerate(requests)]
    wanted = [row for row in wanted if row[3] <= row[4]]
    asked = spark.createDataFrame(wanted, "request long, symbol string, currency string, time_start timestamp, time_stop timestamp")
    if wanted:
        first, last = min(row[3] for row in wanted), max(row[4] for row in wanted)
        prices = prices.filter(F.col(PARTITION).between(F.lit(first.date()), F.lit(last.date())) & F.col("timestamp").between(F.lit(first), F.lit(last)))
    # days beyond the stored ones match nothing, so a request's days end with them
    span = prices.agg(F.min(PARTITION).alias("first"), F.max(PARTITION).alias("last"))
    named = F.struct("symbol", "currency")
    days = (asked.crossJoin(F.broadcast(span)).withColumn("from", F.greatest(F.to_date("time_start"), "first")).withColumn("to", F.least(F.to_date("time_stop"), "last"))
            .filter(F.col("from") <= F.col("to"))
            .select("request", "time_start", "time_stop", F.when(F.col("symbol").isNotNull(), named).alias("asset"),
                    F.explode(F.sequence("from", "to")).alias("day")))
    key = lambda day, asset: F.struct(F.col(day).alias("day"), F.coalesce(asset["symbol"], F.lit("")).alias("symbol"), F.coalesce(asset["currency"], F.lit("")).alias("currency"), asset.isNull().alias("any"))
    own = F.struct(F.col("metadata.symbol").alias("symbol"), F.col("metadata.currency").alias("currency"))
    nobody = F.lit(None).cast("struct<symbol: string, currency: string>")
    keys = F.when(F.col("metadata.symbol").isNotNull() & F.col("metadata.currency").isNotNull(), F.array(key(PARTITION, nobody), key(PARTITION, own))) \
        .otherwise(F.array(key(PARTITION, nobody)))
    filed = prices.select(*schemas.OBSERVATION_COLUMNS, F.explode(keys).alias("key"))
    return (filed.join(days.select("request", "time_start", "time_stop", key("day", F.col("asset")).alias("key")), "key")
            .filter(F.col("timestamp").between(F.col("time_start"), F.col("time_stop"))).select("request", *schemas.OBSERVATION_COLUMNS))


def thinned(prices: DataFrame, now, keep: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """Recent rows, and of the older ones the last of each hour for each asset and currency.

    Rows equal in all columns count once.  Running it again on its result changes nothing.
    """
    stored = schemas.PRICE_HISTORY.fieldNames()
    recent = F.col("timestamp") >= F.lit(now).cast("timestamp") - F.lit(keep)
    # the greatest row in this order stays; nulls are lowest
    order = ["timestamp", "last_updated", "price", "volume_24h", "market_cap", "circulating_supply", "total_supply", "max_supply",
             "metadata.name", "metadata.symbol", "metadata.slug", "load_id"]
    last = F.max(F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)], F.struct(*stored).alias("row")))
    old = (prices.filter(~recent).groupBy("metadata.id", "metadata.currency", F.date_trunc("hour", "timestamp").alias("hour"))
           .agg(last.alias("last")).select("last.row.*"))
    return prices.filter(recent).select(*stored).distinct().unionByName(old)
