"""Column expressions for wallet ledgers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEPOSIT = "in"
WITHDRAWAL = "out"
FEE = "fee"


def wallets_differ(a: Column, b: Column) -> Column:
    """True when two wallets differ; a null wallet differs from every wallet, null included."""
    return F.coalesce(a != b, F.lit(True))


def has_matchable_keys(df: DataFrame, timestamp: str = "timestamp", amount: str = "amount") -> Column:
    """Rows whose time and amount can equal another row's: both non-null, amount not NaN."""
    cond = F.col(timestamp).isNotNull() & F.col(amount).isNotNull()
    if isinstance(df.schema[amount].dataType, (T.DoubleType, T.FloatType)):
        cond = cond & ~F.isnan(F.col(amount))
    return cond


def ledger_day(timestamp: Column) -> Column:
    """Calendar day of a ledger time text, from its first ten characters (both spellings)."""
    return F.try_to_date(F.substring(timestamp, 1, 10), "yyyy-MM-dd")


def ledger_time(timestamp: Column) -> Column:
    """Ledger time text read as a UTC timestamp, from 'yyyy-MM-dd HH:mm:ss UTC' or 'yyyy-MM-ddTHH:mm:ssZ'."""
    return F.coalesce(
        F.try_to_timestamp(timestamp, F.lit("yyyy-MM-dd HH:mm:ss 'UTC'")),
        F.try_to_timestamp(timestamp, F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'")),
    )


def same_time_text(timestamp: Column) -> Column:
    """One text for both spellings of a ledger time; any other text stays apart from all of these."""
    return F.coalesce(F.concat(F.lit("at "), F.unix_seconds(ledger_time(timestamp)).cast("string")), F.concat(F.lit("as written "), timestamp))


def spelling(timestamp: Column) -> Column:
    """A ledger time text without its digits; texts with equal ``same_time_text`` are equal exactly when these are."""
    return F.translate(timestamp, "0123456789", "")
