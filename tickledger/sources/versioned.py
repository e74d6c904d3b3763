"""Tables kept as numbered versions, for merges that rewrite a small table.

A merge reads the current version and writes the next one beside it, so a
reader never sees a half-written table and a failed merge leaves the current
version untouched.  The current version is the highest-numbered folder whose
write completed (it holds Spark's ``_SUCCESS`` marker).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def current_version(spark: SparkSession, root: str) -> int | None:
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return None
    best = None
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX):
            done = fs.exists(status.getPath().suffix("/_SUCCESS"))
            number = int(name[len(_PREFIX):])
            if done and (best is None or number > best):
                best = number
    return best


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    version = current_version(spark, root)
    if version is None:
        return None
    return spark.read.parquet(f"{root}/{_PREFIX}{version:08d}")


def write_next(df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` as the next version of the table at ``root``; return it read back."""
    spark = df.sparkSession
    version = (current_version(spark, root) or 0) + 1
    path = f"{root}/{_PREFIX}{version:08d}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
