"""Jobs over the stored price time series."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickledger import schemas
from tickledger.operators import correlation, dimension, forecast, lookups
from tickledger.operators import prices as P
from tickledger.session import output_path, run_path, use_utc
from tickledger.sources import dated, price_store, tables
from tickledger.sources.sinks import write_table

EXAMPLE_ROLLBACK_TO = "2026-02-15 12:00:00"


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.price_history(spark, data_dir)


def prices_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price history from its copy laid out by date, which first takes in files it does not hold yet."""
    return dated.refresh(spark, tables.table_path(data_dir, "price_history"), output_path(spark, "price_history_by_day", data_dir), schemas.PRICE_HISTORY)


def _range_scan(spark: SparkSession, data_dir: str, time_start, time_stop, now=None) -> DataFrame:
    """Rows captured in [time_start, time_stop], read from the days that the range touches.

    Each omitted bound has its own default: an hour before ``now``, and ``now`` (the current time).
    """
    use_utc(spark)
    now = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
    start = now - F.expr("INTERVAL 1 HOUR") if time_start is None else F.lit(time_start).cast("timestamp")
    stop = now if time_stop is None else F.lit(time_stop).cast("timestamp")
    days = F.col(price_store.PARTITION).between(F.to_date(start), F.to_date(stop))
    return P.between(prices_by_day(spark, data_dir).filter(days), start, stop)


def prices_between(spark: SparkSession, data_dir: str, time_start=None, time_stop=None) -> DataFrame:
    """All observations captured in [time_start, time_stop], repeated rows included."""
    return P.observations(_range_scan(spark, data_dir, time_start, time_stop))


def first_asset_symbol(prices: DataFrame) -> DataFrame:
    """One-row frame with the earliest symbol of the smallest asset id, among rows that have a symbol."""
    return prices.filter(F.col("metadata.id").isNotNull() & F.col("metadata.symbol").isNotNull()).select(
        F.min_by("metadata.symbol", F.struct("metadata.id", "timestamp", "metadata.symbol")).alias("symbol"))


def prices_for_symbol(spark: SparkSession, data_dir: str, symbol: str | None = None, currency: str = "USD",
                      time_start=None, time_stop=None) -> DataFrame:
    """Observations of one symbol and currency in [time_start, time_stop].

    Without a symbol, that of the smallest asset id is used; it is joined in as a one-row frame, so
    the plan stays lazy.
    """
    rows = _range_scan(spark, data_dir, time_start, time_stop)
    if symbol is not None:
        return P.observations(P.for_symbol(rows, symbol, currency))
    target = F.broadcast(first_asset_symbol(_history(spark, data_dir)))
    picked = rows.filter(F.col("metadata.currency") == currency).join(
        target, on=F.col("metadata.symbol") == target["symbol"], how="left_semi")
    return P.observations(picked)


def recent_prices(spark: SparkSession, data_dir: str, now=None, symbol: str | None = None, currency: str | None = None) -> DataFrame:
    """Observations of the hour up to ``now`` (None: the current time), all assets or one symbol."""
    rows = _range_scan(spark, data_dir, None, None, now)
    return P.observations(rows if symbol is None else P.for_symbol(rows, symbol, currency or "USD"))


def price_lookups(spark: SparkSession, data_dir: str, requests: Sequence[Mapping] = ({},), now=None) -> DataFrame:
    """Answers to many requests in one scan; each may give symbol, currency, time_start and time_stop."""
    use_utc(spark)
    now = dt.datetime.now(dt.timezone.utc) if now is None else lookups.utc(now)
    return lookups.answer(prices_by_day(spark, data_dir), requests, now)


def compact_price_history(spark: SparkSession, data_dir: str, now=None, keep: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """The series with rows older than ``keep`` thinned to the last of each hour, written to a new location by date."""
    use_utc(spark)
    now = dt.datetime.now(dt.timezone.utc) if now is None else now
    kept = lookups.thinned(_history(spark, data_dir), now, keep)
    return write_table(price_store.with_partition(kept), run_path(spark, "compact_prices"), [price_store.PARTITION]).select(*kept.columns)


def rollback_prices(spark: SparkSession, data_dir: str, to=EXAMPLE_ROLLBACK_TO) -> DataFrame:
    """The series as it stood at ``to``, written to a new date-partitioned location."""
    kept = P.rolled_back(_history(spark, data_dir), to).select(
        *schemas.PRICE_HISTORY.fieldNames(), F.to_date("timestamp").alias(price_store.PARTITION))
    target = run_path(spark, "price_rollback")
    kept.repartition(price_store.PARTITION, "load_id").write.mode("errorifexists") \
        .partitionBy(price_store.PARTITION).parquet(target)
    return spark.read.schema(kept.schema).parquet(target).select(*schemas.PRICE_HISTORY.fieldNames())


def price_rollup(spark: SparkSession, data_dir: str, every_seconds: int = 3600) -> DataFrame:
    """OHLC, mean, count, latest volume and supply per asset, currency and time bucket."""
    return P.rollup(_history(spark, data_dir), every_seconds)


def check_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row tagged with the sanity rules it fails."""
    return P.check(_history(spark, data_dir))


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent observation per asset and currency."""
    return P.latest(_history(spark, data_dir))


def upsert_latest_prices(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Merge the price history into a persistent latest-price table, a group of loads at a time.

    Loads are split into ``batches`` groups by a hash of their id; each group is one
    merge.  Because a merge keeps the greater row per key, the result does not
    depend on the grouping, the order, or on a group being merged twice.
    """
    history = _history(spark, data_dir)
    target = run_path(spark, "latest_prices")
    group = F.pmod(F.xxhash64("load_id"), F.lit(batches))
    table = None
    for b in range(batches):
        table = dimension.merge_latest(target, history.filter(group == b))
    return table.select(*P.LATEST_COLUMNS)


def stale_quotes(spark: SparkSession, data_dir: str, max_lag_seconds: int = 3600) -> DataFrame:
    """Observations whose quote time lags capture time by more than an hour."""
    return P.stale(_history(spark, data_dir), max_lag_seconds)


def price_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive price change of every asset and currency."""
    return P.returns(_history(spark, data_dir)).drop("day")


def price_spikes(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Returns whose absolute size exceeds ``threshold``."""
    return P.spikes(_history(spark, data_dir), threshold)


def daily_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sample standard deviation of log returns."""
    return P.daily_volatility(_history(spark, data_dir))


def duplicate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads holding fully repeated rows."""
    return P.duplicate_loads(_history(spark, data_dir))


def market_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each asset's share of its load's market capitalization."""
    return P.dominance(_history(spark, data_dir))


def top_assets_daily(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k largest assets by market cap per day and currency."""
    return P.top_assets(_history(spark, data_dir), k)


def top100_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assets entering or leaving the daily USD top 100."""
    return P.top_churn(_history(spark, data_dir), 100, "USD")


def symbol_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols shared by several asset ids."""
    return P.symbol_collisions(_history(spark, data_dir))


def market_cap_consistency(spark: SparkSession, data_dir: str, max_dev: float = 0.01) -> DataFrame:
    """Observations whose market cap disagrees with price times circulating supply."""
    return P.cap_deviations(_history(spark, data_dir), max_dev)


def price_resample_ffill(spark: SparkSession, data_dir: str, every_seconds: int = 600) -> DataFrame:
    """Regular 10-minute price series with the last price carried across gaps."""
    return P.resample_ffill(_history(spark, data_dir), every_seconds)


def asset_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versioned asset dimension, maintained by merging the stored observations into a table."""
    target = output_path(spark, "asset_dimension", data_dir)
    table = dimension.merge_dimension(target, _history(spark, data_dir))
    return table.select("id", "version", *dimension.IDENTITY, "valid_from", "valid_to")


def return_correlation(spark: SparkSession, data_dir: str, min_hours: int = 24) -> DataFrame:
    """Pairwise correlation of hourly USD log returns between assets."""
    return correlation.hourly_return_correlation(_history(spark, data_dir), min_hours=min_hours)


def approx_distinct_assets_daily(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct assets per day and currency."""
    rows = _history(spark, data_dir).filter(F.col("metadata.id").isNotNull())
    return rows.groupBy(F.to_date("timestamp").alias("day"), F.col("metadata.currency").alias("currency")) \
        .agg(F.approx_count_distinct("metadata.id", rsd).alias("est_assets"))


def approx_price_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate daily 50th, 90th and 99th percentile price per asset and currency.

    ``percentile_approx`` keeps a bounded quantile summary per group (rank error
    about 1/accuracy) and merges partial summaries map-side; small groups are exact.
    """
    rows = _history(spark, data_dir).filter(F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy(F.col("metadata.id").alias("id"), F.col("metadata.currency").alias("currency"),
                       F.to_date("timestamp").alias("day")).agg(q.alias("q"))
    return out.select("id", "currency", "day", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


# Reference SQL (DuckDB) for the price queries, over the stored table
# `price_history`; ascending orders put nulls first, as the jobs do.
_OBS = """metadata, circulating_supply, total_supply, max_supply, price, volume_24h, market_cap,
  last_updated, timestamp"""

PRICES_BETWEEN_SQL = f"""
SELECT {_OBS} FROM price_history
WHERE timestamp BETWEEN TIMESTAMPTZ '2026-02-10 00:00:00+00' AND TIMESTAMPTZ '2026-02-20 00:00:00+00'
"""

PRICES_FOR_SYMBOL_SQL = f"""
SELECT {_OBS} FROM price_history
WHERE metadata.symbol = (SELECT arg_min(metadata.symbol, (metadata.id, timestamp, metadata.symbol)) FROM price_history
                         WHERE metadata.id IS NOT NULL AND metadata.symbol IS NOT NULL)
  AND metadata.currency = 'USD'
  AND timestamp BETWEEN TIMESTAMPTZ '2026-02-10 00:00:00+00' AND TIMESTAMPTZ '2026-02-20 00:00:00+00'
"""

RECENT_PRICES_SQL = f"""
SELECT {_OBS} FROM price_history
WHERE timestamp BETWEEN TIMESTAMPTZ '2026-02-15 11:00:00+00' AND TIMESTAMPTZ '2026-02-15 12:00:00+00'
"""

COMPACT_PRICE_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT * FROM price_history)
SELECT * FROM d
QUALIFY timestamp >= TIMESTAMPTZ '2026-02-22 00:00:00+00' OR row_number() OVER (
  PARTITION BY metadata.id, metadata.currency, time_bucket(INTERVAL 1 HOUR, timestamp::TIMESTAMP),
    timestamp >= TIMESTAMPTZ '2026-02-22 00:00:00+00'
  ORDER BY timestamp DESC, last_updated DESC NULLS LAST, price DESC NULLS LAST, volume_24h DESC NULLS LAST,
    market_cap DESC NULLS LAST, circulating_supply DESC NULLS LAST, total_supply DESC NULLS LAST,
    max_supply DESC NULLS LAST, metadata.name DESC NULLS LAST, metadata.symbol DESC NULLS LAST,
    metadata.slug DESC NULLS LAST, load_id DESC NULLS LAST) = 1
"""

ROLLBACK_PRICES_SQL = """
SELECT * FROM price_history WHERE timestamp <= TIMESTAMPTZ '2026-02-15 12:00:00+00'
"""

PRICE_ROLLUP_SQL = """
WITH r AS (
  SELECT metadata.id AS id, metadata.currency AS currency,
    time_bucket(INTERVAL 1 HOUR, timestamp::TIMESTAMP) AS bucket_start,
    timestamp, last_updated, price, volume_24h, circulating_supply
  FROM price_history WHERE price IS NOT NULL
),
o AS (
  SELECT *,
    row_number() OVER (PARTITION BY id, currency, bucket_start
      ORDER BY timestamp, last_updated NULLS FIRST, price NULLS FIRST, volume_24h NULLS FIRST,
               circulating_supply NULLS FIRST) AS first_rank,
    row_number() OVER (PARTITION BY id, currency, bucket_start
      ORDER BY timestamp DESC, last_updated DESC NULLS LAST, price DESC NULLS LAST, volume_24h DESC NULLS LAST,
               circulating_supply DESC NULLS LAST) AS last_rank
  FROM r
)
SELECT id, currency, bucket_start,
  max(price) FILTER (WHERE first_rank = 1) AS open, max(price) AS high, min(price) AS low,
  max(price) FILTER (WHERE last_rank = 1) AS close, avg(price) AS mean, count(*) AS n,
  max(volume_24h) FILTER (WHERE last_rank = 1) AS volume_24h,
  max(circulating_supply) FILTER (WHERE last_rank = 1) AS circulating_supply
FROM o GROUP BY ALL
"""

CHECK_PRICES_SQL = """
SELECT *, list_filter([
    CASE WHEN price < 0 THEN 'price_nonnegative' END,
    CASE WHEN volume_24h < 0 THEN 'volume_nonnegative' END,
    CASE WHEN circulating_supply > total_supply THEN 'circulating_le_total' END,
    CASE WHEN total_supply > max_supply THEN 'total_le_max' END], lambda x: x IS NOT NULL) AS failed
FROM price_history
"""

LATEST_PRICES_SQL = """
SELECT metadata.id AS id, metadata.currency AS currency, metadata.symbol AS symbol, metadata.name AS name,
  price, market_cap, volume_24h, timestamp, last_updated
FROM price_history
QUALIFY row_number() OVER (PARTITION BY metadata.id, metadata.currency
  ORDER BY timestamp DESC, last_updated DESC NULLS LAST, price DESC NULLS LAST,
           market_cap DESC NULLS LAST, volume_24h DESC NULLS LAST) = 1
"""

STALE_QUOTES_SQL = """
WITH q AS (
  SELECT *, try_strptime(last_updated, ['%Y-%m-%dT%H:%M:%S.%gZ', '%Y-%m-%dT%H:%M:%SZ']) AS quoted FROM price_history
)
SELECT metadata.id AS id, metadata.currency AS currency, timestamp, last_updated,
  trunc((epoch_us(timestamp::TIMESTAMP) - epoch_us(quoted)) / 1000000)::BIGINT AS lag_seconds, load_id
FROM q WHERE quoted IS NOT NULL
  AND trunc((epoch_us(timestamp::TIMESTAMP) - epoch_us(quoted)) / 1000000) > 3600
"""

PRICE_RETURNS_SQL = """
WITH d AS (SELECT DISTINCT * FROM price_history WHERE price IS NOT NULL),
l AS (
  SELECT metadata.id AS id, metadata.currency AS currency, timestamp, price,
    lag(price) OVER (PARTITION BY metadata.id, metadata.currency
                     ORDER BY timestamp, last_updated NULLS FIRST, price) AS prev_price
  FROM d
)
SELECT id, currency, timestamp, price, prev_price,
  CASE WHEN prev_price <> 0 THEN price / prev_price - 1 END AS ret
FROM l WHERE prev_price IS NOT NULL
"""

PRICE_SPIKES_SQL = "SELECT * FROM (" + PRICE_RETURNS_SQL + ") WHERE ret IS NOT NULL AND abs(ret) > 0.5"

DAILY_VOLATILITY_SQL = """
SELECT id, currency, timestamp::DATE AS day, count(*) AS n, stddev_samp(ln(price / prev_price)) AS volatility
FROM (""" + PRICE_RETURNS_SQL + """) WHERE price > 0 AND prev_price > 0 GROUP BY ALL
"""

DUPLICATE_OBSERVATIONS_SQL = """
WITH c AS (SELECT load_id, count(*) AS copies FROM price_history GROUP BY load_id, metadata, circulating_supply,
  total_supply, max_supply, price, volume_24h, market_cap, last_updated, timestamp)
SELECT load_id, sum(copies)::BIGINT AS rows, count(*) AS distinct_rows, (sum(copies) - count(*))::BIGINT AS duplicate_rows
FROM c GROUP BY load_id HAVING sum(copies) > count(*)
"""

MARKET_DOMINANCE_SQL = """
WITH d AS (SELECT DISTINCT * FROM price_history WHERE market_cap IS NOT NULL AND metadata.id IS NOT NULL),
per AS (SELECT load_id, metadata.id AS id, sum(market_cap) AS cap, max(metadata.currency) AS currency FROM d GROUP BY ALL)
SELECT load_id, id, max(currency) OVER (PARTITION BY load_id) AS currency, cap,
  CASE WHEN sum(cap) OVER (PARTITION BY load_id) <> 0 THEN cap / sum(cap) OVER (PARTITION BY load_id) END AS share
FROM per
"""

TOP_ASSETS_DAILY_SQL = """
WITH s AS (
  SELECT timestamp::DATE AS day, metadata.currency AS currency, metadata.id AS id, max(market_cap) AS market_cap
  FROM price_history WHERE metadata.id IS NOT NULL AND market_cap IS NOT NULL GROUP BY ALL
)
SELECT day, currency, rank::INT AS rank, id, market_cap FROM (
  SELECT *, row_number() OVER (PARTITION BY day, currency ORDER BY market_cap DESC, id) AS rank FROM s
) WHERE rank <= 10
"""

TOP100_CHURN_SQL = """
WITH s AS (
  SELECT day, id FROM (
    SELECT day, id, row_number() OVER (PARTITION BY day ORDER BY market_cap DESC, id) AS rank FROM (
      SELECT timestamp::DATE AS day, metadata.id AS id, max(market_cap) AS market_cap
      FROM price_history WHERE metadata.id IS NOT NULL AND market_cap IS NOT NULL AND metadata.currency = 'USD'
      GROUP BY ALL)) WHERE rank <= 100
),
days AS (SELECT DISTINCT day FROM s),
valid AS (SELECT day FROM days WHERE day - INTERVAL 1 DAY IN (SELECT day FROM days))
SELECT s.day, s.id, 'entered' AS change FROM s JOIN valid USING (day)
WHERE NOT EXISTS (SELECT 1 FROM s p WHERE p.day = s.day - INTERVAL 1 DAY AND p.id = s.id)
UNION ALL
SELECT (p.day + INTERVAL 1 DAY)::DATE, p.id, 'left' FROM s p JOIN valid v ON v.day = p.day + INTERVAL 1 DAY
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.day = p.day + INTERVAL 1 DAY AND s.id = p.id)
"""

SYMBOL_COLLISIONS_SQL = """
SELECT metadata.symbol AS symbol, list_sort(list_distinct(list(metadata.id))) AS ids,
  count(DISTINCT metadata.id) AS n_ids, count(*) AS rows
FROM price_history WHERE metadata.symbol IS NOT NULL AND metadata.id IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT metadata.id) > 1
"""

MARKET_CAP_CONSISTENCY_SQL = """
SELECT metadata.id AS id, metadata.currency AS currency, timestamp, load_id,
  market_cap / (price * circulating_supply) - 1 AS deviation
FROM price_history
WHERE market_cap IS NOT NULL AND price > 0 AND circulating_supply > 0
  AND abs(market_cap / (price * circulating_supply) - 1) > 0.01
"""

ASSET_DIMENSION_HISTORY_SQL = """
WITH o AS (
  SELECT metadata.id AS id, timestamp, metadata.name AS name, metadata.symbol AS symbol, metadata.slug AS slug,
    lag((metadata.name, metadata.symbol, metadata.slug)) OVER w AS prev,
    row_number() OVER w AS rn
  FROM price_history WHERE metadata.id IS NOT NULL
  WINDOW w AS (PARTITION BY metadata.id ORDER BY timestamp, metadata.name NULLS FIRST,
               metadata.symbol NULLS FIRST, metadata.slug NULLS FIRST)
),
starts AS (
  SELECT * FROM o WHERE rn = 1 OR prev IS DISTINCT FROM (name, symbol, slug)
)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY timestamp)::INT AS version, name, symbol, slug,
  timestamp AS valid_from, lead(timestamp) OVER (PARTITION BY id ORDER BY timestamp) AS valid_to
FROM starts
"""

PRICE_RESAMPLE_FFILL_SQL = """
WITH r AS (
  SELECT metadata.id AS id, metadata.currency AS currency, time_bucket(INTERVAL 10 MINUTE, timestamp::TIMESTAMP) AS b,
    timestamp, last_updated, price
  FROM price_history WHERE price IS NOT NULL AND metadata.id IS NOT NULL
),
own AS (
  SELECT id, currency, b, price FROM r
  QUALIFY row_number() OVER (PARTITION BY id, currency, b
    ORDER BY timestamp DESC, last_updated DESC NULLS LAST, price DESC) = 1
),
span AS (SELECT id, currency, min(b) AS lo, max(b) AS hi FROM own GROUP BY ALL),
grid AS (
  SELECT id, currency, unnest(range(lo, hi + INTERVAL 10 MINUTE, INTERVAL 10 MINUTE)) AS b FROM span
)
SELECT g.id, g.currency, g.b AS bucket_start,
  last_value(o.price IGNORE NULLS) OVER (PARTITION BY g.id, g.currency ORDER BY g.b) AS price,
  o.price IS NULL AS filled
FROM grid g LEFT JOIN own o ON o.id = g.id AND o.currency = g.currency AND o.b = g.b
"""

RETURN_CORRELATION_SQL = """
WITH c AS (
  SELECT id, bucket_start AS hour, close FROM (""" + PRICE_ROLLUP_SQL + """) WHERE currency = 'USD'
),
r AS (
  SELECT a.id, a.hour, ln(a.close / b.close) AS r FROM c a JOIN c b ON a.id = b.id AND b.hour = a.hour - INTERVAL 1 HOUR
  WHERE a.close > 0 AND b.close > 0
)
SELECT x.id AS id_a, y.id AS id_b, count(*) AS n,
  CASE WHEN stddev_pop(x.r) > 0 AND stddev_pop(y.r) > 0 THEN corr(x.r, y.r) END AS corr
FROM r x JOIN r y ON x.hour = y.hour AND x.id < y.id
GROUP BY ALL HAVING count(*) >= 24
"""


def price_direction_forecast(spark: SparkSession, data_dir: str, currency: str = "USD") -> DataFrame:
    """Per asset, the learned probability that its USD price rises over the next hour,
    with the model's accuracy on held-out later hours."""
    return forecast.forecast_next_hour(_history(spark, data_dir), currency)
