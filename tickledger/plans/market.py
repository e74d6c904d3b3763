"""Jobs that join the price series with landed responses, and follow the market as a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickledger.operators import conversion, ingest, market_index
from tickledger.plans.ingest import INGEST_COLUMNS, RESPONSES_SQL
from tickledger.session import output_path
from tickledger.sources import price_store, tables


def prices_in_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored observation in US dollars, at the rate that responses implied when it was captured."""
    rates = conversion.dollar_rates(ingest.decode(tables.quote_responses(spark, data_dir)))
    return conversion.in_dollars(tables.price_history(spark, data_dir), rates)


def backfill_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add what landed responses hold for empty ten-minute slots to the series; returns all rows added so far.

    They are kept in a store of their own beside the price history and count as stored, so running the
    job again adds only what has become available since.
    """
    store = output_path(spark, "backfilled_prices", data_dir)
    known = tables.price_history(spark, data_dir).select("metadata", "timestamp", "price")
    if price_store.exists(spark, store):
        known = known.unionByName(price_store.read(spark, store).select(*known.columns))
    offered = ingest.all_currency_observations(ingest.decode(tables.quote_responses(spark, data_dir)))
    found = conversion.missing_observations(offered, known)
    price_store.with_partition(found).repartition(price_store.PARTITION).write.mode("append").partitionBy(price_store.PARTITION).parquet(store)
    return price_store.read(spark, store).select("slot_start", *INGEST_COLUMNS)


def hourly_market_index(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Hourly index of the ``k`` largest assets, chosen anew each day."""
    return market_index.hourly_index(tables.price_history(spark, data_dir), k)


# Reference SQL (DuckDB).
PRICES_IN_USD_SQL = "WITH" + RESPONSES_SQL + """,
elems AS (
  SELECT response_id, fetched_at, json_extract(j, '$.data[' || p.pos || ']') AS x
  FROM judged, LATERAL (SELECT unnest(range(json_array_length(j, '$.data')::BIGINT)) AS pos) p
  WHERE reason IS NULL AND json_type(j, '$.data') = 'ARRAY'
),
quoted AS (
  SELECT response_id, fetched_at, x, unnest(json_keys(x, '$.quote')) AS currency FROM elems WHERE json_type(x, '$.quote') = 'OBJECT'
),
priced AS (
  SELECT response_id, fetched_at, currency,
    CASE WHEN json_type(x, '$.quote.USD.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN (x ->> '$.quote.USD.price')::DOUBLE END AS dollars,
    CASE WHEN json_type(x, '$.quote."' || currency || '".price') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
      THEN (x ->> ('$.quote."' || currency || '".price'))::DOUBLE END AS price
  FROM quoted WHERE currency <> 'USD'
),
rates AS (
  SELECT response_id, fetched_at, currency, median(price / dollars) AS rate FROM priced WHERE dollars > 0 AND price > 0 GROUP BY response_id, fetched_at, currency
  QUALIFY row_number() OVER (PARTITION BY currency, fetched_at ORDER BY response_id DESC) = 1
),
rated AS (
  SELECT p.*, CASE WHEN p.metadata.currency = 'USD' THEN 1.0::DOUBLE ELSE r.rate END AS rate
  FROM price_history p ASOF LEFT JOIN rates r ON p.metadata.currency = r.currency AND p.timestamp >= r.fetched_at
)
SELECT metadata.id, metadata.currency, timestamp, load_id, rate, price / rate, volume_24h / rate, market_cap / rate FROM rated
"""

MARKET_INDEX_SQL = """
WITH p AS (
  SELECT metadata.id AS id, timestamp AS t, price FROM price_history
  WHERE metadata.currency = 'USD' AND metadata.id IS NOT NULL AND price > 0 AND isfinite(price)
  QUALIFY row_number() OVER (PARTITION BY metadata.id, timestamp ORDER BY last_updated DESC NULLS LAST, price DESC) = 1
),
caps AS (
  SELECT timestamp::DATE AS d, metadata.id AS id, max(market_cap) AS cap FROM price_history
  WHERE metadata.currency = 'USD' AND metadata.id IS NOT NULL AND market_cap IS NOT NULL
  GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY timestamp::DATE ORDER BY max(market_cap) DESC, metadata.id) <= 100
),
hours AS (
  SELECT unnest(generate_series((SELECT min(d) FROM caps)::TIMESTAMPTZ, (SELECT date_trunc('hour', max(t)) FROM p), INTERVAL 1 HOUR)) AS hour
),
days AS (SELECT day, (SELECT max(d) FROM caps WHERE d < day) AS d FROM (SELECT DISTINCT hour::DATE AS day FROM hours)),
chosen AS (SELECT day, day::TIMESTAMPTZ AS start, id, cap FROM days JOIN caps USING (d) WHERE cap > 0 AND isfinite(cap)),
members AS (SELECT c.*, p.price AS base FROM chosen c ASOF JOIN p ON c.id = p.id AND c.start > p.t),
wanted AS (SELECT hour, hour + INTERVAL 1 HOUR AS stop, m.* FROM hours JOIN members m ON hour::DATE = m.day),
means AS (
  SELECT hour, sum(cap * p.price / base) / sum(cap) AS mean, count(*) AS members
  FROM wanted w ASOF JOIN p ON w.id = p.id AND w.stop > p.t GROUP BY hour
),
hourly AS (SELECT hour, hour::DATE AS day, coalesce(mean, 1) AS mean, coalesce(members, 0) AS members FROM hours LEFT JOIN means USING (hour)),
starts AS (
  SELECT day, coalesce(product(arg_max(mean, hour)) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS start
  FROM hourly GROUP BY day
)
SELECT hour, 1000 * start * mean AS level, members FROM hourly JOIN starts USING (day)
WHERE day >= (SELECT min(day) FROM members)
"""
