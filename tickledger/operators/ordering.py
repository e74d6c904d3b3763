"""Global ordering helpers that stay distributed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickledger.session import ensure_checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def global_row_number(df: DataFrame, order: Sequence[Column | str], name: str = "position") -> DataFrame:
    """Number all rows from 1 in ``order`` without moving them into one partition.

    The rows are range-partitioned and sorted on ``order``; each row's id records
    its partition and its place in it.  After a checkpoint fixes those ids, the
    per-partition row counts (one row per partition, so their size is bounded by
    the partition count) give each partition's offset.  ``order`` must be a total
    order for the numbering to be deterministic.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    ranged = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_rid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    part = F.shiftright(F.col("_rid"), _ROW_BITS)
    counts = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_rid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    numbered = ranged.join(F.broadcast(offsets), part == F.col("_part"))
    return numbered.withColumn(name, F.col("_offset") + local + 1).drop("_rid", "_part", "_offset")


BLOCK_BITS = 16
# How a running value continues from the blocks before.
_JOINED = {
    "sum": (F.sum, lambda here, before: F.coalesce(here, F.lit(0)) + F.coalesce(before, F.lit(0))),
    "min": (F.min, lambda here, before: F.least(here, before)),
    "max": (F.max, lambda here, before: F.greatest(here, before)),
    "last": (lambda c: F.last(c, ignorenulls=True), lambda here, before: F.coalesce(here, before)),
}


def running(df: DataFrame, keys: Sequence[str], position: str, values: dict[str, tuple[str, Column]], backwards: bool = False) -> DataFrame:
    """Add running values of each key's rows up to the current one, in order of ``position``.

    ``values`` maps a column name to ("sum", "min", "max" or "last" non-null, column).  Positions number
    all rows, so blocks of 2^16 of them split a key of any size; a block starts from the summary of
    those before it, of which there is one row for each block.
    """
    place = -F.col(position) if backwards else F.col(position)
    rows = df.withColumns({"_block": F.shiftright(place, BLOCK_BITS), **{f"_v_{name}": column for name, (_, column) in values.items()}})
    inside = Window.partitionBy(*keys, "_block").orderBy(place).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    here = rows.withColumns({name: _JOINED[how][0](F.col(f"_v_{name}")).over(inside) for name, (how, _) in values.items()})
    # the summary of a block is what its last row says
    ends = here.groupBy(*keys, "_block").agg(*[F.max_by(name, place).alias(f"_b_{name}") for name in values])
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = ends.select(*keys, "_block", *[_JOINED[how][0](F.col(f"_b_{name}")).over(earlier).alias(f"_b_{name}") for name, (how, _) in values.items()])
    joined = here.join(before, [*keys, "_block"])
    return joined.select(*df.columns, *[_JOINED[how][1](F.col(name), F.col(f"_b_{name}")).alias(name) for name, (how, _) in values.items()])
