"""Transfer pairs kept current while ledger rows keep arriving.

Under the two-pass rule a group's pairs depend only on its own rows and on the
groups that share a tx_id with it (ids are deduplicated across a ledger; null
ids count as one id).  Each micro-batch therefore:

1. stores its rows in the received-ledger table (one folder per batch, replaced
   on replay);
2. finds the (case, time, amount) groups it touches and closes that set over
   shared ids (usually the set itself);
3. recomputes the pairs of exactly those groups from all rows received so far;
4. replaces those groups' pairs in the pair table, partitioned by day, so only
   the touched days are rewritten.

A pair can thus be withdrawn or replaced when a later or late row joins its
group, and after the whole ledger has arrived the table equals the batch result.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from tickledger import schemas
from tickledger.operators.ledger import id_key
from tickledger.operators.transfers import matchable_rows, two_pass_pairs
from tickledger.session import ensure_checkpoint_dir
from tickledger.streaming.sources import landed_stream, trigger_options

GROUP = ["case_id", "timestamp", "amount"]
PAIR_COLUMNS = ["case_id", "tx_id_out", "tx_id_in", "timestamp", "amount"]
_LEDGER = schemas.WALLET_LEDGER.fieldNames()


def _day(ts):
    return F.coalesce(F.substring(ts, 1, 10), F.lit("none"))


def _id_closure(received: DataFrame, touched: DataFrame) -> DataFrame:
    """Groups reachable from ``touched`` through tx_ids shared between groups of a case.

    Only ids found in several groups link any.  They are few, so they are set aside in one pass over the
    received rows, and the rounds follow these links alone.
    """
    group, same_id = F.struct(*GROUP), Window.partitionBy("case_id", "tx_id")
    links = (matchable_rows(received).select(*GROUP, "tx_id").withColumns({"_least": F.min(group).over(same_id), "_most": F.max(group).over(same_id)})
             .filter(F.col("_least") != F.col("_most")).select(*GROUP, id_key("tx_id").alias("_id")).distinct().checkpoint(eager=True))
    reached = links.join(touched, GROUP, "left_semi").select(*GROUP).distinct().checkpoint(eager=True)
    size = reached.count()
    while size:
        ids = links.join(reached, GROUP, "left_semi").select("case_id", "_id").distinct()
        grown = links.join(ids, ["case_id", "_id"], "left_semi").select(*GROUP).distinct().checkpoint(eager=True)
        grown_size = grown.count()
        reached = grown
        if grown_size == size:
            break
        size = grown_size
    return touched.unionByName(reached).distinct()


def update_pairs(batch: DataFrame, batch_id: int, ledger_path: str, pairs_path: str) -> None:
    """Fold one micro-batch of ledger rows into the received ledger and the pair table."""
    spark = batch.sparkSession
    ensure_checkpoint_dir(spark)
    batch.select(*_LEDGER).write.mode("overwrite").parquet(f"{ledger_path}/batch_id={batch_id:012d}")
    received = spark.read.schema(schemas.WALLET_LEDGER).parquet(ledger_path).select(*_LEDGER)
    touched = matchable_rows(batch.select(*_LEDGER)).select(*GROUP)
    groups = _id_closure(received, touched).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        days = [r[0] for r in groups.select(_day(F.col("timestamp"))).distinct().collect()]
        if not days:
            return
        part = received.join(groups, GROUP, "left_semi")
        fresh = two_pass_pairs(part, by=["case_id"]).select(*PAIR_COLUMNS)
        try:
            current = (spark.read.parquet(pairs_path).filter(F.col("day").isin(days) & F.col("case_id").isNotNull())
                       .select(*PAIR_COLUMNS))
            merged = current.join(groups, GROUP, "left_anti").unionByName(fresh)
        except AnalysisException:
            merged = fresh
        merged = merged.withColumn("day", _day(F.col("timestamp"))).checkpoint(eager=True)
        # one empty-key marker row per touched day, so a day whose pairs all went away is still rewritten
        markers = spark.createDataFrame([(d,) for d in days], "day string").select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in merged.schema.fields if f.name != "day"], "day")
        merged.unionByName(markers).repartition("day", F.pmod(F.xxhash64("tx_id_out"), F.lit(16))).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("day").parquet(pairs_path)
    finally:
        groups.unpersist()


def start_pairs(spark: SparkSession, landing_path: str, out_path: str, checkpoint_path: str,
                trigger_seconds: int | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream; the pair table is ``out_path/pairs``, the received rows ``out_path/ledger``."""
    rows = landed_stream(spark, landing_path, schemas.WALLET_LEDGER, max_files_per_trigger)
    return (rows.writeStream
            .foreachBatch(lambda batch, batch_id: update_pairs(batch, batch_id, f"{out_path}/ledger",
                                                              f"{out_path}/pairs"))
            .option("checkpointLocation", checkpoint_path)
            .trigger(**trigger_options(trigger_seconds))
            .start())


def read_pairs(spark: SparkSession, out_path: str) -> DataFrame:
    """Current pairs: case_id, tx_id_out, tx_id_in (placeholder rows of emptied days are skipped)."""
    try:
        table = spark.read.parquet(f"{out_path}/pairs")
    except AnalysisException:
        return spark.createDataFrame([], "case_id bigint, tx_id_out string, tx_id_in string")
    return table.filter(F.col("case_id").isNotNull()).select("case_id", "tx_id_out", "tx_id_in")
