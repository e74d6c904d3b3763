"""Validate provider responses and normalize their listings into price observations.

A response is one row holding the whole provider page as text.  It is parsed
once; its listings are then either exploded into rows (one per listing, a narrow
step that keeps them in the response's partition) or handled inside the row
with array functions (counts, paging), which needs no shuffle at all.

Envelope rules, in order: the body must be a JSON object, ``status`` an object,
``status.error_code`` present and numerically 0 (the string "0" fails), and
``data`` present as an array or null.  Listing rules: the keys below must exist
(explicit nulls pass) and non-null values must cast to their column type;
``quote`` must be an object holding the requested currency.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickledger.functions import json as J

# Required listing keys, in the order they are checked, with their column types.
LISTING_KEYS = [
    ("id", "bigint"),
    ("name", "string"),
    ("symbol", "string"),
    ("slug", "string"),
    ("circulating_supply", "double"),
    ("total_supply", "double"),
    ("max_supply", "double"),
]
# Required keys of the chosen quote, in check order, with their column types.
QUOTE_KEYS = [
    ("price", "double"),
    ("volume_24h", "double"),
    ("market_cap", "double"),
    ("last_updated", "string"),
]

RESPONSE_REASONS = ["malformed_json", "no_status", "no_error_code", "bad_error_code", "no_data", "bad_data"]


def _present_and_castable(v: Column, key_path: tuple[str, ...], as_type: str) -> Column:
    value = J.get(v, *key_path)
    return value.isNotNull() & J.castable(value, as_type)


def decode(responses: DataFrame) -> DataFrame:
    """Add the parsed envelope: ``v`` (VARIANT), ``status``, ``data`` (array of listings) and ``reason``.

    ``reason`` is the first failing envelope rule, null for an accepted response.
    """
    parsed = J.with_parsed(responses, "body", "v")
    status = J.get(F.col("v"), "status")
    code = J.get(F.col("v"), "status", "error_code")
    data = J.get(F.col("v"), "data")
    data_array = J.get(F.col("v"), "data", as_type="array<variant>")
    is_object_body = F.col("v").isNotNull() & F.col("body").rlike(r"^\s*\{")
    reason = (F.when(~is_object_body, F.lit("malformed_json"))
              .when(~J.is_object(status), F.lit("no_status"))
              .when(code.isNull(), F.lit("no_error_code"))
              .when(~F.coalesce(J.number(code) == 0, F.lit(False)), F.lit("bad_error_code"))
              .when(data.isNull(), F.lit("no_data"))
              .when(~(F.is_variant_null(data) | data_array.isNotNull()), F.lit("bad_data")))
    return parsed.select(
        *responses.columns, "v",
        F.when(is_object_body, status).alias("status"),
        data_array.alias("data"),
        reason.alias("reason"),
    )


def envelope(responses: DataFrame) -> DataFrame:
    """Per response: is_json, integer error_code and the number of data elements."""
    decoded = decode(responses)
    code = J.get(F.col("status"), "error_code")
    return decoded.select(
        "response_id", "fetched_at",
        F.col("v").isNotNull().alias("is_json"),
        F.when(J.is_object(F.col("status")), J.integer(code)).alias("error_code"),
        F.when(F.col("data").isNotNull(), F.size("data")).cast("bigint").alias("n_data"),
    )


def validate(responses: DataFrame) -> DataFrame:
    """Per response: accepted and the first failing envelope rule."""
    return decode(responses).select("response_id", F.col("reason").isNull().alias("accepted"), "reason")


def listing_reason(listing: Column, currency: str) -> Column:
    """First failing required key of a listing for ``currency``; null when it loads."""
    checks = [(key, _present_and_castable(listing, (key,), t)) for key, t in LISTING_KEYS]
    checks.append(("quote", J.is_object(J.get(listing, "quote"))))
    checks.append((currency, J.has(listing, "quote", currency)))
    checks += [(key, _present_and_castable(listing, ("quote", currency, key), t)) for key, t in QUOTE_KEYS]
    reason = None
    for key, ok in checks:
        reason = (F.when(~ok, F.lit(key)) if reason is None else reason.when(~ok, F.lit(key)))
    return reason


def listing_id(listing: Column) -> Column:
    """The listing's ``id`` when it is a JSON integer."""
    return J.integer(J.get(listing, "id"))


def listing_symbol(listing: Column) -> Column:
    """The listing's ``symbol`` when it is a JSON string, kept exactly."""
    return J.text(J.get(listing, "symbol"))


def explode_listings(decoded: DataFrame) -> DataFrame:
    """One row per element of ``data`` of every accepted response: response columns, pos, listing."""
    accepted = decoded.filter(F.col("reason").isNull())
    rows = accepted.select("response_id", "fetched_at", F.posexplode("data").alias("pos", "listing"))
    return rows.withColumn("pos", F.col("pos").cast("bigint"))


def observation(listing: Column, currency: Column | str, quote: Column, fetched_at: Column) -> list[Column]:
    """The stored observation columns of one listing and one currency's quote."""
    cur = F.lit(currency) if isinstance(currency, str) else currency
    metadata = F.struct(
        J.get(listing, "id", as_type="bigint").alias("id"),
        J.get(listing, "name", as_type="string").alias("name"),
        J.get(listing, "symbol", as_type="string").alias("symbol"),
        J.get(listing, "slug", as_type="string").alias("slug"),
        cur.alias("currency"),
    )
    return [
        metadata.alias("metadata"),
        J.get(listing, "circulating_supply", as_type="double").alias("circulating_supply"),
        J.get(listing, "total_supply", as_type="double").alias("total_supply"),
        J.get(listing, "max_supply", as_type="double").alias("max_supply"),
        J.get(quote, "price", as_type="double").alias("price"),
        J.get(quote, "volume_24h", as_type="double").alias("volume_24h"),
        J.get(quote, "market_cap", as_type="double").alias("market_cap"),
        J.get(quote, "last_updated", as_type="string").alias("last_updated"),
        fetched_at.alias("timestamp"),
    ]


def judged_listings(decoded: DataFrame, currency: str = "USD") -> DataFrame:
    """Listings of accepted responses with their rejection ``reason`` (null = loaded)."""
    return explode_listings(decoded).withColumn("reason", listing_reason(F.col("listing"), currency))


def normalize(judged: DataFrame, currency: str = "USD") -> DataFrame:
    """Loaded listings as observations: response_id, pos, then the stored observation columns."""
    loaded = judged.filter(F.col("reason").isNull())
    quote = J.get(F.col("listing"), "quote", currency)
    return loaded.select("response_id", "pos",
                         *observation(F.col("listing"), currency, quote, F.col("fetched_at")))


def rejections(judged: DataFrame) -> DataFrame:
    """Rejected listings: response_id, pos, listing_id, reason."""
    return judged.filter(F.col("reason").isNotNull()).select(
        "response_id", "pos", listing_id(F.col("listing")).alias("listing_id"), "reason")


def load_report(decoded: DataFrame, currency: str = "USD") -> DataFrame:
    """Per response: outcome, envelope reason, listings seen, loaded and rejected.

    Counted inside each response row with array functions, so no shuffle.
    """
    data = F.when(F.col("reason").isNull(), F.col("data"))
    listings = F.coalesce(F.when(data.isNotNull(), F.size(data)), F.lit(0)).cast("bigint")
    loaded = F.coalesce(F.when(data.isNotNull(), F.size(F.filter(data, lambda l: listing_reason(l, currency).isNull()))),
                         F.lit(0)).cast("bigint")
    report = decoded.select("response_id", "fetched_at", F.col("reason").alias("response_reason"),
                            listings.alias("listings"), loaded.alias("loaded"))
    outcome = (F.when(F.col("response_reason").isNotNull(), F.lit("rejected"))
               .when(F.col("loaded") == 0, F.lit("empty"))
               .otherwise(F.lit("loaded")))
    return report.select("response_id", "fetched_at", outcome.alias("outcome"), "response_reason",
                         "listings", "loaded", (F.col("listings") - F.col("loaded")).alias("rejected"))


def top_listings(decoded: DataFrame, currency: str = "USD", start: int = 1, limit: int = 200) -> DataFrame:
    """Each accepted page ranked by the currency's market cap (nulls last, ties by pos), ranks start..start+limit-1.

    The ranking sorts the listings array inside each response row and slices it,
    so the provider-style paging costs no shuffle.
    """
    if start < 1 or limit < 0:
        raise ValueError("start is a 1-based rank and limit must not be negative")
    accepted = decoded.filter(F.col("reason").isNull())

    def item(listing: Column, pos: Column) -> Column:
        cap = J.number(J.get(listing, "quote", currency, "market_cap"))
        return F.struct(cap.isNull().alias("no_cap"), (-cap).alias("neg_cap"), pos.cast("bigint").alias("pos"),
                        listing_id(listing).alias("listing_id"), cap.alias("market_cap"))

    ranked = F.array_sort(F.transform("data", item))
    page = F.slice(ranked, start, limit)
    rows = accepted.select("response_id", F.posexplode(page).alias("i", "item"))
    return rows.select("response_id", (F.col("i") + start).cast("bigint").alias("rank"),
                       "item.pos", "item.listing_id", "item.market_cap")


def all_currency_observations(decoded: DataFrame) -> DataFrame:
    """One observation per listing and quote currency present.

    A listing qualifies when its identity and supply keys pass and ``quote`` is an
    object; each quote entry that is an object with castable price, volume,
    market cap and last_updated gives a row, its key kept exactly as written.
    """
    listings = explode_listings(decoded)
    ok = F.lit(True)
    for key, t in LISTING_KEYS:
        ok = ok & _present_and_castable(F.col("listing"), (key,), t)
    quotes = J.get(F.col("listing"), "quote", as_type="map<string,variant>")
    qualified = listings.filter(ok & quotes.isNotNull())
    entries = qualified.select("response_id", "pos", "fetched_at", "listing",
                               F.explode(quotes).alias("currency", "quote"))
    quote_ok = J.is_object(F.col("quote"))
    for key, t in QUOTE_KEYS:
        quote_ok = quote_ok & _present_and_castable(F.col("quote"), (key,), t)
    return entries.filter(quote_ok).select(
        "response_id", "pos",
        *observation(F.col("listing"), F.col("currency"), F.col("quote"), F.col("fetched_at")))
