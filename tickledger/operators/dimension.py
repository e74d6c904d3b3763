"""Merged tables kept up to date from new price observations.

``latest prices``: one row per (asset, currency); a merge keeps, per key, the
greater of the stored row and the incoming rows under the latest-price order, so
merging loads in any order, or a load twice, converges to the same table.

``asset dimension``: the periods during which an asset id carried a given
(name, symbol, slug).  Versions are runs of equal identity in time order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickledger.operators import prices as P
from tickledger.sources import versioned

IDENTITY = ["name", "symbol", "slug"]


def merge_latest(target_root: str, new_prices: DataFrame) -> DataFrame:
    """Merge stored observations into the latest-price table at ``target_root``; return the new version."""
    spark = new_prices.sparkSession
    incoming = P.latest(new_prices)
    current = versioned.read_current(spark, target_root)
    rows = incoming if current is None else current.select(*P.LATEST_COLUMNS).unionByName(incoming)
    return versioned.write_next(P.latest_rows(rows), target_root)


def _same_identity(a: str, b: str) -> Column:
    cond = F.lit(True)
    for c in IDENTITY:
        cond = cond & F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return cond


def _change_points(points: DataFrame) -> DataFrame:
    """Rows (id, timestamp, identity) where the identity differs from the previous row of the id.

    First per (id, day) with a window, which keeps only each day's first row and
    in-day changes; then per id over those few rows, which drops a day's first row
    when it continues the previous day's identity.
    """
    order = [F.col("timestamp").asc()] + [F.col(c).asc_nulls_first() for c in IDENTITY]
    ident = F.struct(*IDENTITY)
    day = points.withColumn("day", F.to_date("timestamp")).withColumn("ident", ident)
    in_day = Window.partitionBy("id", "day").orderBy(*order)
    day = day.withColumn("prev", F.lag("ident").over(in_day))
    candidates = day.filter(F.col("prev").isNull() | ~_same_identity("ident", "prev")).drop("prev")
    across = Window.partitionBy("id").orderBy(*order)
    candidates = candidates.withColumn("prev", F.lag("ident").over(across))
    return candidates.filter(F.col("prev").isNull() | ~_same_identity("ident", "prev")).select(
        "id", "timestamp", *IDENTITY)


def versions_from_points(points: DataFrame) -> DataFrame:
    """Versions of each id from (id, timestamp, name, symbol, slug) points, with each version's last-seen time."""
    changes = _change_points(points)
    per_id = Window.partitionBy("id").orderBy("timestamp", *[F.col(c).asc_nulls_first() for c in IDENTITY])
    versions = changes.select(
        "id", F.row_number().over(per_id).cast("int").alias("version"), *IDENTITY,
        F.col("timestamp").alias("valid_from"),
        F.lead("timestamp").over(per_id).alias("valid_to"))
    # the last time each version was seen, so a later merge can extend it correctly
    seen = points.join(versions.select("id", "version", "valid_from", "valid_to"), on="id") \
        .filter((F.col("timestamp") >= F.col("valid_from")) &
                (F.col("valid_to").isNull() | (F.col("timestamp") < F.col("valid_to")))) \
        .groupBy("id", "version").agg(F.max("timestamp").alias("last_seen"))
    return versions.join(seen, on=["id", "version"], how="left")


def identity_points(prices: DataFrame) -> DataFrame:
    rows = prices.filter(F.col("metadata.id").isNotNull())
    return rows.select(F.col("metadata.id").alias("id"), "timestamp",
                       *[F.col(f"metadata.{c}").alias(c) for c in IDENTITY]).distinct()


def asset_versions(prices: DataFrame) -> DataFrame:
    """Versioned asset dimension computed from all stored rows at once."""
    return versions_from_points(identity_points(prices)).drop("last_seen")


def merge_dimension(target_root: str, new_prices: DataFrame) -> DataFrame:
    """Merge new observations into the asset dimension at ``target_root``; return the new version.

    The stored versions are re-expanded into their first and last-seen points and
    combined with the new rows, then the runs are recomputed: an open version is
    closed where a new identity starts, and rows already merged add no point that
    changes a run.  New rows interleaving inside an already closed period are placed
    by their own time, but rows merged earlier and not kept as points (the middle
    of a run) are not re-read.
    """
    spark = new_prices.sparkSession
    points = identity_points(new_prices)
    current = versioned.read_current(spark, target_root)
    if current is not None:
        starts = current.select("id", F.col("valid_from").alias("timestamp"), *IDENTITY)
        # a version replaced at the moment it began was never seen after its start
        ends = current.filter("last_seen is not null").select("id", F.col("last_seen").alias("timestamp"), *IDENTITY)
        points = points.unionByName(starts).unionByName(ends).distinct()
    return versioned.write_next(versions_from_points(points), target_root)
