"""Declared schemas of the stored tables and of the main outputs."""

from pyspark.sql import types as T

ASSET_METADATA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("slug", T.StringType()),
    T.StructField("currency", T.StringType()),
])

# One provider response per row, as landed.
QUOTE_RESPONSES = T.StructType([
    T.StructField("response_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("convert", T.StringType()),
    T.StructField("body", T.StringType()),
])

# The measures of a price observation, in stored order.
OBSERVATION_FIELDS = [
    T.StructField("metadata", ASSET_METADATA),
    T.StructField("circulating_supply", T.DoubleType()),
    T.StructField("total_supply", T.DoubleType()),
    T.StructField("max_supply", T.DoubleType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("volume_24h", T.DoubleType()),
    T.StructField("market_cap", T.DoubleType()),
    T.StructField("last_updated", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
]
OBSERVATION_COLUMNS = [f.name for f in OBSERVATION_FIELDS]

PRICE_HISTORY = T.StructType(OBSERVATION_FIELDS + [T.StructField("load_id", T.StringType())])

WALLET_LEDGER = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("case_id", T.LongType()),
    T.StructField("tx_id", T.StringType()),
    T.StructField("wallet_id", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("direction", T.StringType()),
    T.StructField("amount", T.DoubleType()),
])

LEDGER_UPLOADS = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("uploaded_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

TABLES = {
    "quote_responses": QUOTE_RESPONSES,
    "price_history": PRICE_HISTORY,
    "wallet_ledger": WALLET_LEDGER,
    "ledger_uploads": LEDGER_UPLOADS,
}
