"""Queries over the price time series (rows shaped like the stored observations).

Orderings inside a series use the stored columns with nulls lowest, so the
"latest" row is the greatest (timestamp, last_updated, price, ...) struct.

Series-wise steps (returns, versions) never put a whole asset history into one
task: they work per (asset, currency, day) and stitch days together through a
per-day summary with one row per asset-day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickledger import schemas

SERIES = ["id", "currency"]
ROW_ORDER = ["timestamp", "last_updated", "price"]


def _ts(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("timestamp")


def observations(prices: DataFrame) -> DataFrame:
    """Stored rows without the storage columns."""
    return prices.select(*schemas.OBSERVATION_COLUMNS)


def between(prices: DataFrame, time_start, time_stop) -> DataFrame:
    """Rows captured in [time_start, time_stop], both bounds inclusive."""
    return prices.filter(F.col("timestamp").between(_ts(time_start), _ts(time_stop)))


def for_symbol(prices: DataFrame, symbol, currency="USD") -> DataFrame:
    """Rows of one symbol in one quote currency, compared exactly."""
    sym = symbol if isinstance(symbol, Column) else F.lit(symbol)
    return prices.filter((F.col("metadata.symbol") == sym) & (F.col("metadata.currency") == F.lit(currency)))


def recent(prices: DataFrame, now=None, symbol=None, currency=None) -> DataFrame:
    """The hour up to ``now`` (default: the current time), for all assets or one symbol."""
    stop = F.current_timestamp() if now is None else _ts(now)
    start = stop - F.expr("INTERVAL 1 HOUR")
    rows = prices.filter(F.col("timestamp").between(start, stop))
    if symbol is not None:
        rows = for_symbol(rows, symbol, currency or "USD")
    return rows


def rolled_back(prices: DataFrame, to) -> DataFrame:
    """Rows captured at or before ``to``."""
    return prices.filter(F.col("timestamp") <= _ts(to))


def bucket_start(ts: Column, every_seconds: int) -> Column:
    """Start of the ``every_seconds`` bucket holding ``ts``, buckets aligned to UTC midnight.

    Buckets longer than a day are counted from 1970-01-01.
    """
    if every_seconds > 86_400:
        length = every_seconds * 1_000_000
        return F.timestamp_micros(F.floor(F.unix_micros(ts) / length).cast("bigint") * length)
    day = F.date_trunc("day", ts)
    step = every_seconds * 1_000_000
    offset = F.unix_micros(ts) - F.unix_micros(day)
    return F.timestamp_micros(F.unix_micros(day) + F.floor(offset / step).cast("bigint") * step)


def rollup(prices: DataFrame, every_seconds: int = 3600) -> DataFrame:
    """Open, high, low, close, mean and count per (id, currency, bucket), with the last row's
    volume and circulating supply.  One aggregation; ties in time go by last_updated,
    then price, then volume, then circulating supply, nulls first."""
    rows = prices.filter(F.col("price").isNotNull())
    order = F.struct("timestamp", "last_updated", "price", "volume_24h", "circulating_supply")
    return (rows.groupBy(F.col("metadata.id").alias("id"), F.col("metadata.currency").alias("currency"),
                         bucket_start(F.col("timestamp"), every_seconds).alias("bucket_start"))
            .agg(F.min_by("price", order).alias("open"),
                 F.max("price").alias("high"),
                 F.min("price").alias("low"),
                 F.max_by("price", order).alias("close"),
                 F.avg("price").alias("mean"),
                 F.count(F.lit(1)).alias("n"),
                 F.max_by("volume_24h", order).alias("volume_24h"),
                 F.max_by("circulating_supply", order).alias("circulating_supply")))


# Sanity rules in report order: (name, condition that must hold).
PRICE_RULES = [
    ("price_nonnegative", "price >= 0"),
    ("volume_nonnegative", "volume_24h >= 0"),
    ("circulating_le_total", "circulating_supply <= total_supply"),
    ("total_le_max", "total_supply <= max_supply"),
]


def check(prices: DataFrame, rules: Sequence[tuple[str, str | Column]] = PRICE_RULES) -> DataFrame:
    """All rows plus ``failed``: names of the rules they break (a null input passes)."""
    conds = [(name, F.expr(cond) if isinstance(cond, str) else cond) for name, cond in rules]
    failed = F.array_compact(F.array(*[F.when(~cond, F.lit(name)) for name, cond in conds]))
    return prices.select("*", failed.alias("failed"))


LATEST_ORDER = ["timestamp", "last_updated", "price", "market_cap", "volume_24h"]
LATEST_COLUMNS = ["id", "currency", "symbol", "name", "price", "market_cap", "volume_24h", "timestamp", "last_updated"]


def latest_rows(rows: DataFrame) -> DataFrame:
    """Greatest row per (id, currency) of flat latest-price rows; an aggregation, not a window."""
    order = F.struct(*LATEST_ORDER)
    payload = F.struct(*[c for c in LATEST_COLUMNS if c not in SERIES])
    best = rows.groupBy(*SERIES).agg(F.max_by(payload, order).alias("r"))
    return best.select(*SERIES, *[F.col(f"r.{c}").alias(c) for c in LATEST_COLUMNS if c not in SERIES])


def latest_flat(prices: DataFrame) -> DataFrame:
    """Stored rows in the flat latest-price layout."""
    return prices.select(F.col("metadata.id").alias("id"), F.col("metadata.currency").alias("currency"),
                         F.col("metadata.symbol").alias("symbol"), F.col("metadata.name").alias("name"),
                         "price", "market_cap", "volume_24h", "timestamp", "last_updated")


def latest(prices: DataFrame) -> DataFrame:
    """The most recent stored observation per asset and currency."""
    return latest_rows(latest_flat(prices))


def parse_quote_time(text: Column) -> Column:
    """Provider ISO time text ('yyyy-MM-ddTHH:mm:ss[.fraction]Z') as a UTC timestamp; null if unreadable."""
    return F.coalesce(
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")),
    )


def stale(prices: DataFrame, max_lag_seconds: int = 3600) -> DataFrame:
    """Rows whose quote time lags capture time by more than ``max_lag_seconds``."""
    quoted = parse_quote_time(F.col("last_updated"))
    lag = F.expr("(unix_micros(timestamp) - unix_micros(_quoted)) div 1000000")
    rows = prices.withColumn("_quoted", quoted).filter(F.col("_quoted").isNotNull())
    return rows.select(F.col("metadata.id").alias("id"), F.col("metadata.currency").alias("currency"),
                       "timestamp", "last_updated", lag.alias("lag_seconds"), "load_id") \
        .filter(F.col("lag_seconds") > max_lag_seconds)


def cap_deviations(prices: DataFrame, max_dev: float = 0.01) -> DataFrame:
    """Rows whose market cap differs from price x circulating supply by more than ``max_dev``."""
    ok = F.col("market_cap").isNotNull() & (F.col("price") > 0) & (F.col("circulating_supply") > 0)
    deviation = F.col("market_cap") / (F.col("price") * F.col("circulating_supply")) - 1
    return (prices.filter(ok)
            .select(F.col("metadata.id").alias("id"), F.col("metadata.currency").alias("currency"),
                    "timestamp", "load_id", deviation.alias("deviation"))
            .filter(F.abs(F.col("deviation")) > max_dev))


def duplicate_loads(prices: DataFrame) -> DataFrame:
    """Per load with repeated rows: rows, distinct rows and duplicate rows."""
    cols = schemas.PRICE_HISTORY.fieldNames()
    per_row = prices.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    per_load = per_row.groupBy("load_id").agg(F.sum("copies").alias("rows"),
                                              F.count(F.lit(1)).alias("distinct_rows"))
    return per_load.select("load_id", "rows", "distinct_rows",
                           (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows")) \
        .filter(F.col("duplicate_rows") > 0)


def symbol_collisions(prices: DataFrame) -> DataFrame:
    """Symbols carried by more than one asset id, with the sorted ids and row count."""
    rows = prices.filter(F.col("metadata.symbol").isNotNull() & F.col("metadata.id").isNotNull())
    per = rows.groupBy(F.col("metadata.symbol").alias("symbol"), F.col("metadata.id").alias("id")) \
        .agg(F.count(F.lit(1)).alias("rows"))
    out = per.groupBy("symbol").agg(F.sort_array(F.collect_list("id")).alias("ids"), F.sum("rows").alias("rows"))
    return out.select("symbol", "ids", F.size("ids").cast("bigint").alias("n_ids"), "rows") \
        .filter(F.col("n_ids") > 1)


def distinct_rows(prices: DataFrame) -> DataFrame:
    """Rows equal in every stored column count once."""
    return prices.dropDuplicates()


def _join_series(left: DataFrame, right: DataFrame, time: str, how: str) -> DataFrame:
    """Join on (id, currency, ``time``); a null id or currency is a series like any other."""
    keys = [*SERIES, time]
    other = right.withColumnsRenamed({k: f"right_{k}" for k in keys})
    same = [left[k].eqNullSafe(other[f"right_{k}"]) for k in keys]
    return left.join(other, same, how).drop(*[f"right_{k}" for k in keys])


def returns(prices: DataFrame) -> DataFrame:
    """Consecutive price change per (id, currency) over distinct, priced rows.

    Rows are ordered by (timestamp, last_updated, price).  The previous row is
    found per (asset, currency, day) with a window; the first row of a day takes
    the last price of the latest earlier day that has rows, from a per-day
    summary.  So no task holds more than one asset-day of rows.
    """
    rows = (distinct_rows(prices).filter(F.col("price").isNotNull())
            .select(F.col("metadata.id").alias("id"), F.col("metadata.currency").alias("currency"),
                    "timestamp", "last_updated", "price", F.to_date("timestamp").alias("day")))
    order = [F.col(c).asc_nulls_first() for c in ROW_ORDER]
    in_day = Window.partitionBy(*SERIES, "day").orderBy(*order)
    rows = rows.withColumn("prev_in_day", F.lag("price").over(in_day))
    day_last = rows.groupBy(*SERIES, "day").agg(
        F.max_by("price", F.struct(*ROW_ORDER)).alias("last_price"))
    prev_day = day_last.select(
        *SERIES, "day", F.lag("last_price").over(Window.partitionBy(*SERIES).orderBy("day")).alias("prev_day_last"))
    joined = _join_series(rows, prev_day, "day", "inner")
    prev = F.when(F.col("prev_in_day").isNotNull(), F.col("prev_in_day")).otherwise(F.col("prev_day_last"))
    ret = F.when(F.col("prev_price") != 0, F.col("price") / F.col("prev_price") - 1)
    out = joined.select(*SERIES, "timestamp", "price", prev.alias("prev_price"), "day")
    return out.filter(F.col("prev_price").isNotNull()).select(
        *SERIES, "timestamp", "price", "prev_price", ret.alias("ret"), "day")


def spikes(prices: DataFrame, threshold: float = 0.5) -> DataFrame:
    r = returns(prices)
    return r.filter(F.col("ret").isNotNull() & (F.abs(F.col("ret")) > threshold)).drop("day")


def daily_volatility(prices: DataFrame) -> DataFrame:
    """Sample standard deviation of log returns per (id, currency, day of the later row)."""
    r = returns(prices).filter((F.col("price") > 0) & (F.col("prev_price") > 0))
    logs = r.select(*SERIES, "day", F.ln(F.col("price") / F.col("prev_price")).alias("r"))
    return logs.groupBy(*SERIES, "day").agg(F.count(F.lit(1)).alias("n"),
                                            F.stddev_samp("r").alias("volatility"))


def dominance(prices: DataFrame) -> DataFrame:
    """Each asset's share of its load's total market cap, over distinct rows."""
    rows = distinct_rows(prices).filter(F.col("market_cap").isNotNull() & F.col("metadata.id").isNotNull())
    per = rows.groupBy("load_id", F.col("metadata.id").alias("id")).agg(
        F.sum("market_cap").alias("cap"), F.max("metadata.currency").alias("currency"))
    load = Window.partitionBy("load_id")
    total = F.sum("cap").over(load)
    load_currency = F.max("currency").over(load)
    return per.select("load_id", "id", load_currency.alias("currency"), "cap",
                      F.when(total != 0, F.col("cap") / total).alias("share"))


def top_assets(prices: DataFrame, k: int = 10, currency: str | None = None) -> DataFrame:
    """The ``k`` largest ids by their greatest market cap per (UTC day, currency).

    The rank filter becomes a partial window-group limit: each task keeps only its
    top ``k`` per day and currency before the shuffle.
    """
    rows = prices.filter(F.col("metadata.id").isNotNull() & F.col("market_cap").isNotNull())
    if currency is not None:
        rows = rows.filter(F.col("metadata.currency") == currency)
    scores = rows.groupBy(F.to_date("timestamp").alias("day"), F.col("metadata.currency").alias("currency"),
                          F.col("metadata.id").alias("id")).agg(F.max("market_cap").alias("market_cap"))
    rank = F.row_number().over(Window.partitionBy("day", "currency").orderBy(F.desc("market_cap"), "id"))
    return scores.select("day", "currency", rank.cast("int").alias("rank"), "id", "market_cap") \
        .filter(F.col("rank") <= k)


def top_churn(prices: DataFrame, k: int = 100, currency: str = "USD") -> DataFrame:
    """Ids entering or leaving the daily top ``k`` compared with the previous calendar day."""
    sets = top_assets(prices, k, currency).select("day", "id")
    days = sets.select("day").distinct()
    valid = days.join(days.select(F.date_add("day", 1).alias("day")), on="day", how="inner")
    today = sets.join(valid, on="day", how="left_semi")
    yesterday = sets.select(F.date_add("day", 1).alias("day"), "id").join(valid, on="day", how="left_semi")
    entered = today.join(yesterday, on=["day", "id"], how="left_anti").withColumn("change", F.lit("entered"))
    left = yesterday.join(today, on=["day", "id"], how="left_anti").withColumn("change", F.lit("left"))
    return entered.unionByName(left)


def resample_ffill(prices: DataFrame, every_seconds: int = 600) -> DataFrame:
    """Regular buckets per (id, currency) from first to last bucket, carrying the last price forward.

    The bucket grid of a series is generated with ``sequence`` (its size depends on
    the series' time span, not on its row count); each bucket's own last price is
    one aggregation, joined on (id, currency, bucket); the carry-forward is a
    window over the grid.
    """
    rows = prices.filter(F.col("price").isNotNull() & F.col("metadata.id").isNotNull())
    rows = rows.select(F.col("metadata.id").alias("id"), F.col("metadata.currency").alias("currency"),
                       bucket_start(F.col("timestamp"), every_seconds).alias("bucket_start"),
                       "timestamp", "last_updated", "price")
    own = rows.groupBy(*SERIES, "bucket_start").agg(
        F.max_by("price", F.struct(*ROW_ORDER)).alias("own_price"))
    span = own.groupBy(*SERIES).agg(F.min("bucket_start").alias("lo"), F.max("bucket_start").alias("hi"))
    step = F.expr(f"INTERVAL {every_seconds} SECONDS")
    grid = span.select(*SERIES, F.explode(F.sequence("lo", "hi", step)).alias("bucket_start"))
    filled = _join_series(grid, own, "bucket_start", "left")
    carry = Window.partitionBy(*SERIES).orderBy("bucket_start").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select(*SERIES, "bucket_start",
                         F.last("own_price", ignorenulls=True).over(carry).alias("price"),
                         F.col("own_price").isNull().alias("filled"))
