"""A stored table laid out by UTC date, for queries that read only the days they touch.

``refresh`` brings the copy up to date with the table's files: rows of files it does not hold yet are
added, and the files are noted down once their rows are written.  A refresh that finds no new file
writes nothing, and one that fails leaves rows that no reader sees.  A file that was removed or
rewritten starts a new copy.  Each stored row is copied once, so loads delivered twice stay twice.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickledger.sources import versioned
from tickledger.sources.price_store import PARTITION

_FILE = ["path", "length", "modificationTime"]


def source_files(spark: SparkSession, path: str) -> DataFrame:
    """Path, size and time of the data files under ``path``; their contents are not read."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "[!_.]*").option("recursiveFileLookup", "true").load(path)
            .select(*_FILE))


def refresh(spark: SparkSession, path: str, root: str, schema, time_column: str = "timestamp") -> DataFrame:
    """Add the rows of new files of the table at ``path`` to its copy under ``root``; return the copy."""
    files, held = source_files(spark, path), versioned.read_current(spark, root + "/files")
    if held is not None and not held.join(files, _FILE, "left_anti").isEmpty():
        held = None
    new = files if held is None else files.join(held, _FILE, "left_anti")
    # one path for each new file, as many as Spark itself lists to read the table
    paths = [row.path for row in new.select("path").collect()]
    if paths or held is None:
        part = uuid.uuid4().hex
        rows = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
        rows = rows.withColumn(PARTITION, F.to_date(time_column))
        # a day is spread over tasks, so that one busy day is not written by one
        (rows.repartition(F.col(PARTITION), F.pmod(F.xxhash64(*[c for c in rows.columns if c != PARTITION]), F.lit(8)))
         .write.partitionBy(PARTITION).parquet(f"{root}/rows/{part}"))
        noted = new.withColumn("part", F.lit(part))
        held = versioned.write_next(noted if held is None else held.unionByName(noted), root + "/files")
    dated = T.StructType([*schema.fields, T.StructField(PARTITION, T.DateType())])
    parts = [f"{root}/rows/{row.part}" for row in held.select("part").distinct().collect()]
    return reduce(DataFrame.unionByName, [spark.read.schema(dated).parquet(part) for part in parts])
