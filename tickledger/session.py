"""Spark session settings and shared storage locations."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC times, adaptive execution with skew-join
# splitting, and Parquet timestamps that keep min/max statistics.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "tickledger", **conf: str) -> SparkSession:
    """Create or reuse a session with the package defaults; keyword settings win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: every day and bucket in this package is a UTC one."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """Root folder for tables the jobs write.

    The cluster's shared checkpoint folder (``spark.checkpoint.dir``) is used when
    set; otherwise the SQL warehouse folder, which is shared storage on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give ``DataFrame.checkpoint`` a folder when the session names none."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/tickledger-checkpoints")


def dataset_key(*parts: str) -> str:
    """Short stable name for a job's output folder, derived from its inputs."""
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:12]


def output_path(spark: SparkSession, job: str, *inputs: str) -> str:
    """Stable folder for a job's persistent output over the given inputs."""
    return f"{shared_dir(spark)}/tickledger/{job}/{dataset_key(*inputs)}"


def run_path(spark: SparkSession, job: str) -> str:
    """Fresh folder for one run of a job (never reused)."""
    return f"{shared_dir(spark)}/tickledger/{job}/run-{uuid.uuid4().hex[:12]}"
