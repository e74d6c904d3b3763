"""Questions about the listings inside accepted provider responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickledger.functions import json as J
from tickledger.operators import ingest

# The provider's documented top-level listing keys and their JSON types.
DOCUMENTED_LISTING_KEYS = {
    "id": "number",
    "market_rank": "number",
    "num_market_pairs": "number",
    "circulating_supply": "number",
    "total_supply": "number",
    "max_supply": "number",
    "name": "string",
    "symbol": "string",
    "slug": "string",
    "last_updated": "string",
    "date_added": "string",
    "platform": "string",
    "self_reported_circulating_supply": "string",
    "self_reported_market_cap": "string",
    "tags": "array",
    "quote": "object",
}


def schema_drift(decoded: DataFrame) -> DataFrame:
    """Per (UTC day, key, issue): listings whose top-level keys are missing, unexpected or retyped.

    Each object listing becomes a map of its top-level keys; missing keys come from
    an array difference against the documented key list, the rest from exploding
    the map.  One aggregation counts them.
    """
    listings = ingest.explode_listings(decoded)
    as_map = J.get(F.col("listing"), as_type="map<string,variant>")
    objects = listings.select(F.to_date("fetched_at").alias("day"), as_map.alias("m")).filter(F.col("m").isNotNull())
    expected = F.array(*[F.lit(k) for k in DOCUMENTED_LISTING_KEYS])
    missing = objects.select("day", F.explode(F.array_except(expected, F.map_keys("m"))).alias("key"),
                             F.lit("missing").alias("issue"))
    doc_type = F.create_map(*[x for k, t in DOCUMENTED_LISTING_KEYS.items() for x in (F.lit(k), F.lit(t))])
    entries = objects.select("day", F.explode("m").alias("key", "value"))
    want = F.try_element_at(doc_type, F.col("key"))
    got = J.kind(F.col("value"))
    issue = (F.when(want.isNull(), F.lit("unexpected"))
             .when((got != "null") & (got != want), F.lit("retyped")))
    present = entries.select("day", "key", issue.alias("issue")).filter(F.col("issue").isNotNull())
    return (missing.unionByName(present).groupBy("day", "key", "issue")
            .agg(F.count(F.lit(1)).alias("listings")))


def rank_history(decoded: DataFrame) -> DataFrame:
    """Per (asset id, UTC day): best, worst and last provider rank."""
    listings = ingest.explode_listings(decoded)
    rows = listings.select(
        ingest.listing_id(F.col("listing")).alias("id"),
        F.to_date("fetched_at").alias("day"),
        J.integer(J.get(F.col("listing"), "market_rank")).alias("market_rank"),
        "fetched_at", "response_id", "pos",
    ).filter(F.col("id").isNotNull() & F.col("market_rank").isNotNull())
    latest = F.struct("fetched_at", "response_id", (-F.col("pos")).alias("neg_pos"))
    return rows.groupBy("id", "day").agg(
        F.min("market_rank").alias("best_rank"),
        F.max("market_rank").alias("worst_rank"),
        F.max_by("market_rank", latest).alias("last_rank"))


def assets_per_tag(decoded: DataFrame) -> DataFrame:
    """Per provider tag: the number of distinct asset ids that carried it."""
    listings = ingest.explode_listings(decoded)
    tags = J.get(F.col("listing"), "tags", as_type="array<variant>")
    rows = listings.select(ingest.listing_id(F.col("listing")).alias("id"),
                           F.explode(F.transform(tags, J.text)).alias("tag"))
    rows = rows.filter(F.col("id").isNotNull() & F.col("tag").isNotNull())
    return rows.groupBy("tag").agg(F.count_distinct("id").alias("assets"))


def implied_fx_rates(decoded: DataFrame) -> DataFrame:
    """Per response: how many listings quote positive numeric USD and EUR prices, and the
    min and max EUR-per-USD rate they imply.  Computed inside each response row."""
    accepted = decoded.filter(F.col("reason").isNull())

    def rate(listing: Column) -> Column:
        usd = J.number(J.get(listing, "quote", "USD", "price"))
        eur = J.number(J.get(listing, "quote", "EUR", "price"))
        return F.when((usd > 0) & (eur > 0), eur / usd)

    rates = F.filter(F.transform("data", rate), lambda r: r.isNotNull())
    per = accepted.select("response_id", "fetched_at", rates.alias("rates"))
    return per.filter(F.size("rates") > 0).select(
        "response_id", "fetched_at", F.size("rates").cast("bigint").alias("n"),
        F.array_min("rates").alias("min_rate"), F.array_max("rates").alias("max_rate"))


def feed_gaps(decoded: DataFrame, max_gap_seconds: int = 1200) -> DataFrame:
    """Consecutive accepted capture times more than ``max_gap_seconds`` apart.

    Consecutive times are found per UTC day with a window partitioned by day; the
    gap across each day boundary pairs a day's first time with the last time of the
    previous day that has data, found on the per-day summary (one row per day).
    """
    times = (decoded.filter(F.col("reason").isNull()).select(F.col("fetched_at").alias("t"))
             .distinct().withColumn("day", F.to_date("t")))
    within = times.select(F.lag("t").over(Window.partitionBy("day").orderBy("t")).alias("a"), F.col("t").alias("b"))
    days = times.groupBy("day").agg(F.min("t").alias("first"), F.max("t").alias("last"))
    across = days.select(F.lag("last").over(Window.orderBy("day")).alias("a"), F.col("first").alias("b"))
    pairs = within.unionByName(across).filter(F.col("a").isNotNull())
    seconds = (F.unix_micros("b") - F.unix_micros("a")) / 1_000_000
    return pairs.select(F.col("a").alias("gap_start"), F.col("b").alias("gap_end"),
                        F.floor(seconds).cast("bigint").alias("gap_seconds")).filter(seconds > max_gap_seconds)


def top_page_churn(decoded: DataFrame) -> DataFrame:
    """Assets on just one of two consecutive top pages, compared to the depth that both reach.

    A top page is an accepted response in which some asset has rank 1.  Each page finds the one before it
    within its day, and across days over a summary with one row for each day; its assets then count as
    later ones for itself and as earlier ones for the next page.
    """
    listings = ingest.explode_listings(decoded)
    ranks = (listings.select("response_id", "fetched_at", ingest.listing_id(F.col("listing")).alias("id"),
                             J.integer(J.get(F.col("listing"), "market_rank")).alias("market_rank"))
             .filter("id is not null and market_rank is not null").groupBy("response_id", "fetched_at", "id").agg(F.min("market_rank").alias("market_rank")))
    page = F.struct("fetched_at", "response_id", "reach")
    pages = (ranks.groupBy("response_id", "fetched_at").agg(F.max("market_rank").alias("reach"), F.count_if(F.col("market_rank") == 1).alias("tops"))
             .filter("tops > 0").select(F.to_date("fetched_at").alias("day"), page.alias("page")))
    days = pages.groupBy("day").agg(F.max("page").alias("last"))
    days = days.select("day", F.lag("last").over(Window.orderBy("day")).alias("day_before"))
    before = F.coalesce(F.lag("page").over(Window.partitionBy("day").orderBy("page")), "day_before")
    steps = (pages.join(days, "day").select("page", before.alias("before")).filter("before is not null")
             .select("page.response_id", "page.fetched_at", F.col("before.response_id").alias("previous_response_id"), F.least("page.reach", "before.reach").alias("depth")))
    shown = ranks.select(F.col("response_id").alias("shown_id"), "id", "market_rank")
    sides = steps.withColumn("side", F.explode(F.array(F.struct(F.col("response_id").alias("shown_id"), F.lit("entered").alias("change")),
                                                       F.struct(F.col("previous_response_id").alias("shown_id"), F.lit("left").alias("change")))))
    placed = sides.select("*", "side.*").drop("side").join(shown, "shown_id").filter("market_rank <= depth")
    return (placed.groupBy("response_id", "id", "depth", "fetched_at", "previous_response_id")
            .agg(F.count("*").alias("pages"), F.max("change").alias("change"), F.max("market_rank").alias("market_rank")).filter("pages = 1")
            .select("response_id", "id", "change", "market_rank", "depth", "fetched_at", "previous_response_id"))
