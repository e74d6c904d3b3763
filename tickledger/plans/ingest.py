"""Ingest jobs over landed provider responses."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickledger import schemas
from tickledger.operators import ingest, listings
from tickledger.session import output_path
from tickledger.sources import price_store, tables

INGEST_COLUMNS = ["response_id", "pos", *schemas.OBSERVATION_COLUMNS]


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.decode(tables.quote_responses(spark, data_dir))


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelope of every landed response: is_json, error_code, n_data."""
    return ingest.envelope(tables.quote_responses(spark, data_dir))


def validate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted flag and first failing envelope rule of every response."""
    return ingest.validate(tables.quote_responses(spark, data_dir))


def explode_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listing of every accepted response, with its page position, id and symbol."""
    rows = ingest.explode_listings(_decoded(spark, data_dir))
    return rows.select("response_id", "pos",
                       ingest.listing_id(F.col("listing")).alias("listing_id"),
                       ingest.listing_symbol(F.col("listing")).alias("symbol"))


def listing_rejections(spark: SparkSession, data_dir: str, currency: str = "USD") -> DataFrame:
    """Listings of accepted responses that the ingest rejects, with the first failing key."""
    return ingest.rejections(ingest.judged_listings(_decoded(spark, data_dir), currency))


def load_report(spark: SparkSession, data_dir: str, currency: str = "USD") -> DataFrame:
    """Per-response outcome of an ingest run."""
    return ingest.load_report(_decoded(spark, data_dir), currency)


def top_listings(spark: SparkSession, data_dir: str, currency: str = "USD",
                 start: int = 1, limit: int = 200) -> DataFrame:
    """Each accepted page ranked by market cap, ranks start..start+limit-1."""
    return ingest.top_listings(_decoded(spark, data_dir), currency, start, limit)


def run_ingest(responses: DataFrame, store_path: str, report_path: str, currency: str = "USD",
               run_tag: str = "batch") -> DataFrame:
    """Validate, normalize and append one batch of responses; write its rejections and load report.

    The decoded responses are persisted so each body is parsed once for all
    outputs.  Observations go to the date-partitioned store with
    ``load_id = response_id/currency``; a load already stored is skipped, so a rerun
    or a replayed stream batch adds nothing.  Rejected responses, rejected listings
    and the load report are written under ``report_path`` in a folder named by
    ``run_tag``, replaced if the same run is written again.  Returns the rows added.
    """
    decoded = ingest.decode(responses).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        judged = ingest.judged_listings(decoded, currency)
        observations = ingest.normalize(judged, currency).withColumn(
            "load_id", F.concat_ws("/", F.col("response_id"), F.lit(currency)))
        added = price_store.append(observations, store_path)
        decoded.filter(F.col("reason").isNotNull()).select("response_id", "fetched_at", "reason") \
            .write.mode("overwrite").parquet(f"{report_path}/rejected_responses/run={run_tag}")
        ingest.rejections(judged).write.mode("overwrite").parquet(f"{report_path}/rejected_listings/run={run_tag}")
        ingest.load_report(decoded, currency).write.mode("overwrite").parquet(
            f"{report_path}/load_report/run={run_tag}")
    finally:
        decoded.unpersist()
    return added


def ingest_price_snapshots(spark: SparkSession, data_dir: str, currency: str = "USD") -> DataFrame:
    """Batch ingest of all landed responses into the price store; returns the stored observations."""
    store = output_path(spark, "price_store", data_dir, currency)
    run_ingest(tables.quote_responses(spark, data_dir), store, store + "-reports", currency)
    return price_store.read(spark, store).select(*INGEST_COLUMNS)


def ingest_all_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every currency present in each valid listing's quote; returns the stored observations."""
    store = output_path(spark, "price_store_all_currencies", data_dir)
    observations = ingest.all_currency_observations(_decoded(spark, data_dir)).withColumn(
        "load_id", F.concat_ws("/", F.col("response_id"), F.lit("*")))
    price_store.append(observations, store)
    return price_store.read(spark, store).select(*INGEST_COLUMNS)


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, listings whose top-level keys are missing, unexpected or retyped."""
    return listings.schema_drift(_decoded(spark, data_dir))


def rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily best, worst and closing provider rank per asset."""
    return listings.rank_history(_decoded(spark, data_dir))


def listing_churn_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assets that entered or left the provider's top page from one accepted response to the next."""
    return listings.top_page_churn(_decoded(spark, data_dir))


def assets_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct assets per provider tag."""
    return listings.assets_per_tag(_decoded(spark, data_dir))


def implied_fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """EUR-per-USD rates implied by listings quoted in both currencies, per response."""
    return listings.implied_fx_rates(_decoded(spark, data_dir))


def feed_gaps(spark: SparkSession, data_dir: str, max_gap_seconds: int = 1200) -> DataFrame:
    """Periods longer than two poll intervals without an accepted response."""
    return listings.feed_gaps(_decoded(spark, data_dir), max_gap_seconds)


# Reference SQL (DuckDB) for the response and listing rules, written with DuckDB's
# own JSON functions.  `RESPONSES_SQL` parses and judges every response;
# `_LISTINGS_SQL` lists each element of accepted pages with its first failing key.
RESPONSES_SQL = """
r AS (
  SELECT response_id, fetched_at, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM quote_responses
),
judged AS (
  SELECT response_id, fetched_at, j,
    CASE
      WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'malformed_json'
      WHEN json_type(j, '$.status') IS DISTINCT FROM 'OBJECT' THEN 'no_status'
      WHEN json_type(j, '$.status.error_code') IS NULL THEN 'no_error_code'
      WHEN json_type(j, '$.status.error_code') NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
        OR (j ->> '$.status.error_code')::DOUBLE <> 0 THEN 'bad_error_code'
      WHEN json_type(j, '$.data') IS NULL THEN 'no_data'
      WHEN json_type(j, '$.data') NOT IN ('ARRAY', 'NULL') THEN 'bad_data'
    END AS reason
  FROM r
)"""

_LISTINGS_SQL = RESPONSES_SQL + """,
elems AS (
  SELECT response_id, fetched_at, p.pos, json_extract(j, '$.data[' || p.pos || ']') AS x
  FROM judged, LATERAL (SELECT unnest(range(json_array_length(j, '$.data')::BIGINT)) AS pos) p
  WHERE reason IS NULL AND json_type(j, '$.data') = 'ARRAY'
),
checked AS (
  SELECT *,
    CASE
      WHEN json_type(x, '$.id') IS NULL OR (json_type(x, '$.id') <> 'NULL' AND TRY_CAST(x ->> '$.id' AS BIGINT) IS NULL) THEN 'id'
      WHEN json_type(x, '$.name') IS NULL THEN 'name'
      WHEN json_type(x, '$.symbol') IS NULL THEN 'symbol'
      WHEN json_type(x, '$.slug') IS NULL THEN 'slug'
      WHEN json_type(x, '$.circulating_supply') IS NULL OR (json_type(x, '$.circulating_supply') <> 'NULL' AND TRY_CAST(x ->> '$.circulating_supply' AS DOUBLE) IS NULL) THEN 'circulating_supply'
      WHEN json_type(x, '$.total_supply') IS NULL OR (json_type(x, '$.total_supply') <> 'NULL' AND TRY_CAST(x ->> '$.total_supply' AS DOUBLE) IS NULL) THEN 'total_supply'
      WHEN json_type(x, '$.max_supply') IS NULL OR (json_type(x, '$.max_supply') <> 'NULL' AND TRY_CAST(x ->> '$.max_supply' AS DOUBLE) IS NULL) THEN 'max_supply'
      WHEN json_type(x, '$.quote') IS DISTINCT FROM 'OBJECT' THEN 'quote'
      WHEN json_type(x, '$.quote.USD') IS NULL THEN 'USD'
      WHEN json_type(x, '$.quote.USD.price') IS NULL OR (json_type(x, '$.quote.USD.price') <> 'NULL' AND TRY_CAST(x ->> '$.quote.USD.price' AS DOUBLE) IS NULL) THEN 'price'
      WHEN json_type(x, '$.quote.USD.volume_24h') IS NULL OR (json_type(x, '$.quote.USD.volume_24h') <> 'NULL' AND TRY_CAST(x ->> '$.quote.USD.volume_24h' AS DOUBLE) IS NULL) THEN 'volume_24h'
      WHEN json_type(x, '$.quote.USD.market_cap') IS NULL OR (json_type(x, '$.quote.USD.market_cap') <> 'NULL' AND TRY_CAST(x ->> '$.quote.USD.market_cap' AS DOUBLE) IS NULL) THEN 'market_cap'
      WHEN json_type(x, '$.quote.USD.last_updated') IS NULL THEN 'last_updated'
    END AS reason
  FROM elems
)"""

VALIDATE_RESPONSES_SQL = "WITH" + RESPONSES_SQL + """
SELECT response_id, reason IS NULL AS accepted, reason FROM judged
"""

LISTING_REJECTIONS_SQL = "WITH" + _LISTINGS_SQL + """
SELECT response_id, pos, CASE WHEN json_type(x, '$.id') IN ('UBIGINT', 'BIGINT') THEN (x ->> '$.id')::BIGINT END AS listing_id, reason
FROM checked WHERE reason IS NOT NULL
"""

INGEST_PRICE_SNAPSHOTS_SQL = "WITH" + _LISTINGS_SQL + """
SELECT response_id, pos,
  {'id': (x ->> '$.id')::BIGINT, 'name': x ->> '$.name', 'symbol': x ->> '$.symbol', 'slug': x ->> '$.slug', 'currency': 'USD'} AS metadata,
  TRY_CAST(x ->> '$.circulating_supply' AS DOUBLE) AS circulating_supply,
  TRY_CAST(x ->> '$.total_supply' AS DOUBLE) AS total_supply,
  TRY_CAST(x ->> '$.max_supply' AS DOUBLE) AS max_supply,
  TRY_CAST(x ->> '$.quote.USD.price' AS DOUBLE) AS price,
  TRY_CAST(x ->> '$.quote.USD.volume_24h' AS DOUBLE) AS volume_24h,
  TRY_CAST(x ->> '$.quote.USD.market_cap' AS DOUBLE) AS market_cap,
  x ->> '$.quote.USD.last_updated' AS last_updated,
  fetched_at AS timestamp
FROM checked WHERE reason IS NULL
"""

LOAD_REPORT_SQL = "WITH" + _LISTINGS_SQL + """,
counts AS (
  SELECT response_id, count(*) AS listings, count(*) FILTER (WHERE reason IS NULL) AS loaded FROM checked GROUP BY response_id
)
SELECT j.response_id, j.fetched_at,
  CASE WHEN j.reason IS NOT NULL THEN 'rejected' WHEN coalesce(c.loaded, 0) = 0 THEN 'empty' ELSE 'loaded' END AS outcome,
  j.reason AS response_reason,
  coalesce(c.listings, 0) AS listings, coalesce(c.loaded, 0) AS loaded,
  coalesce(c.listings, 0) - coalesce(c.loaded, 0) AS rejected
FROM judged j LEFT JOIN counts c USING (response_id)
"""

TOP_LISTINGS_SQL = "WITH" + RESPONSES_SQL + """,
elems AS (
  SELECT response_id, p.pos, json_extract(j, '$.data[' || p.pos || ']') AS x
  FROM judged, LATERAL (SELECT unnest(range(json_array_length(j, '$.data')::BIGINT)) AS pos) p
  WHERE reason IS NULL AND json_type(j, '$.data') = 'ARRAY'
),
ranked AS (
  SELECT response_id, pos,
    CASE WHEN json_type(x, '$.id') IN ('UBIGINT', 'BIGINT') THEN (x ->> '$.id')::BIGINT END AS listing_id,
    CASE WHEN json_type(x, '$.quote.USD.market_cap') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN (x ->> '$.quote.USD.market_cap')::DOUBLE END AS market_cap
  FROM elems
)
SELECT response_id, row_number() OVER (PARTITION BY response_id ORDER BY market_cap DESC NULLS LAST, pos) AS rank,
  pos, listing_id, market_cap
FROM ranked QUALIFY rank <= 200
"""
