"""N-gram Jaccard join: near-duplicate groups of texts, exact, without pairing all copies.

A text's set holds the hashes of its word n-grams.  Two texts link when their sets overlap by
``THRESHOLD`` (Jaccard), and the result is the groups reachable over links.

1. Equal sets are one set from the start, however many texts share it.
2. Index lists.  Hashes are ordered by how common they are (a fixed-size count table), rarest
   first.  Two linked sets share a hash among their first quarter, so only that prefix is
   indexed, and hashes found in one set only are dropped.
3. Skipping inside lists.  Entries are kept in blocks by set size, so a list is only read in the
   two blocks that can link, and entries whose position leaves too few common hashes are skipped.
4. Deriving answers.  In each block of a list the set that shares most of its prefix with others
   is compared with all members.  Members linked to it have their answers through it and are not
   compared with each other; only pairs still in different groups are compared afterwards.

So a large family of near copies costs about one comparison for each member.  Comparisons are
exact, on whole sets.

Defined results: texts without words (and null texts) have an empty set and link with nothing; a
text of fewer than n words is one n-gram; repeated rows are kept and belong together; existing
columns with the output names are replaced.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickledger.operators.graph import connected_components
from tickledger.session import ensure_checkpoint_dir

WORDS = 5
THRESHOLD = 75  # per cent
BUCKETS = 1 << 22
_BLOCK = 1 << 15
_MARKS = 1 << 23
# Texts handled at a time, so that their n-grams stay few megabytes.
_TEXTS = 500
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def ngrams(text: str | None, n: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of a text's n-grams of words, A-Z in lower case."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, "int64")
    codes = np.fromiter(map(zlib.crc32, words), "uint64", len(words))
    size = min(n, len(words))
    rolled = codes[:len(words) - size + 1] + np.uint64(size << 40)
    for i in range(1, size):
        rolled = rolled * _ODD + codes[i:len(words) - size + 1 + i]
    return np.unique(_mixed(rolled).view("int64"))


def _few(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        for start in range(0, len(texts), _TEXTS):
            yield texts.iloc[start:start + _TEXTS]


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return hashes & (BUCKETS - 1)


def common_counts(docs: DataFrame, text: str) -> np.ndarray:
    """How often the n-grams of each hash bucket occur; the table's size is fixed."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, "uint32")
        for batch in batches:
            for value in batch.column(0):
                np.add.at(total, _bucket(ngrams(value.as_py())), 1)
        yield from packed({i: total[i * _BLOCK:(i + 1) * _BLOCK] for i in range(BUCKETS // _BLOCK)})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[block] = sums.get(block, 0) + unpacked(counts)
        yield from packed(sums)

    def packed(blocks: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        # the narrowest integers that hold a block's counts; their width follows from the length
        used = {k: v.astype(np.min_scalar_type(v.max())).tobytes() for k, v in blocks.items() if v.any()}
        yield pa.RecordBatch.from_pydict({"block": pa.array(list(used), pa.int32()), "counts": pa.array(list(used.values()), pa.binary())})

    def unpacked(counts: bytes) -> np.ndarray:
        return np.frombuffer(counts, f"u{len(counts) // _BLOCK}").astype("int64")

    shape = "block int, counts binary"
    rows = docs.select(text).mapInArrow(count, shape).repartition(BUCKETS // _BLOCK, "block").mapInArrow(add, shape).collect()
    total = np.zeros(BUCKETS, "int64")
    for row in rows:
        total[row.block * _BLOCK:(row.block + 1) * _BLOCK] += unpacked(row.counts)
    # every task keeps a copy, so it has the narrowest integers that hold the counts
    return total.astype(np.min_scalar_type(total.max()))


def _prefixes(docs: DataFrame, key: str, text: str, counts: np.ndarray) -> DataFrame:
    """(id, version, set, n, prefix): each text's hash, set hash, set size and rarest n-grams."""
    sent = docs.sparkSession.sparkContext.broadcast(counts)

    @F.pandas_udf("set long, n long, prefix array<long>")
    def first_quarter(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in _few(batches):
            rows = []
            for value in texts:
                grams = ngrams(value)
                n = len(grams)
                order = np.lexsort((grams, sent.value[_bucket(grams)]))
                whole = int(_mixed(grams.view("uint64")).sum(dtype="uint64").view("int64")) if n else 0
                rows.append((whole, n, grams[order[:n - -(-THRESHOLD * n // 100) + 1]] if n else []))
            yield pd.DataFrame(rows, columns=["set", "n", "prefix"])

    return (docs.select(F.col(key).alias("id"), F.xxhash64(F.col(text)).alias("version"), first_quarter(F.col(text)).alias("s"))
            .select("id", "version", "s.*"))


def _sets(docs: DataFrame, text: str, wanted: DataFrame) -> DataFrame:
    """(set, grams) of the wanted sets; a fixed-size bit map of them keeps other texts out of the shuffle."""
    place = F.pmod("set", F.lit(_MARKS))
    marks = np.zeros(_MARKS // 64, "int64")
    for word, bits in (wanted.select((place / 64).cast("int").alias("word"), F.pmod("set", F.lit(64)).cast("int").alias("bit"))
                       .groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))")).collect()):
        marks[word] = bits
    sent = docs.sparkSession.sparkContext.broadcast(marks)

    @F.pandas_udf("set long, grams array<long>")
    def marked(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in _few(batches):
            rows = []
            for value in texts:
                grams = ngrams(value)
                whole = int(_mixed(grams.view("uint64")).sum(dtype="uint64").view("int64")) if len(grams) else 0
                at = whole % _MARKS
                rows.append((whole, grams if int(sent.value[at // 64]) >> at % 64 & 1 else None))
            yield pd.DataFrame(rows, columns=["set", "grams"])

    # not deterministic to Spark: else the filter would hash every text a second time
    found = docs.select(marked.asNondeterministic()(F.col(text)).alias("s")).select("s.*").filter(F.col("grams").isNotNull())
    return found.join(wanted, "set", "left_semi").groupBy("set").agg(F.first("grams").alias("grams"))


def _can_link(a: str, b: str) -> Column:
    """Whether entries ``a`` and ``b`` of one list can belong to linked sets, by size and position."""
    both = F.col(f"{a}.n") + F.col(f"{b}.n")
    left = F.least(F.col(f"{a}.n") - F.col(f"{a}.at"), F.col(f"{b}.n") - F.col(f"{b}.at"))
    return ((100 * F.least(f"{a}.n", f"{b}.n") >= THRESHOLD * F.greatest(f"{a}.n", f"{b}.n"))
            & ((100 + THRESHOLD) * left >= THRESHOLD * both))


def _links(pairs: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """(src, dst) of the pairs whose whole sets overlap enough."""
    # both sides of the pairs read the sets from one shuffle, where they already lie by set
    sets = _sets(docs, text, pairs.select(F.explode(F.array("src", "dst")).alias("set")).distinct())
    one, two = sets.toDF("src", "one"), sets.toDF("dst", "two")
    common = F.size(F.array_intersect("one", "two"))
    return (pairs.join(one, "src").join(two, "dst").withColumn("common", common)
            .filter(100 * F.col("common") >= THRESHOLD * (F.size("one") + F.size("two") - F.col("common"))).select("src", "dst"))


def _entries(members: DataFrame) -> DataFrame:
    """(gram, set, n, at, block): the index lists, without n-grams of one set only; copies count as one set."""
    sets = members.filter("n > 0").groupBy("set").agg(F.first("n").alias("n"), F.first("prefix").alias("prefix"))
    everyone = sets.select("set", "n", F.posexplode("prefix").alias("at", "gram"))
    # a set has an n-gram once, so a neighbour in the list is another set; one exchange finds and keeps them
    beside = Window.partitionBy("gram").orderBy("set")
    return (everyone.withColumn("other", F.coalesce(F.lag("set").over(beside), F.lead("set").over(beside))).filter("other is not null").drop("other")
            .withColumn("block", F.floor(F.log(F.col("n")) / math.log(100 / THRESHOLD))))


def _clusters(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(id, version, n, cluster) for each row: its text's hash, its set's size and a number for its group."""
    ensure_checkpoint_dir(docs.sparkSession)
    members = _prefixes(docs, key, text, common_counts(docs, text)).checkpoint()

    entries = _entries(members).checkpoint()

    # the most central set of each block of a list is compared with the block's members
    sharing = entries.groupBy("set").agg((F.count("*") / F.first("n")).alias("share"))
    placed = entries.join(sharing, "set")
    hubs = placed.groupBy("gram", "block").agg(F.max(F.struct("share", "set", "n", "at")).alias("hub"))
    near = (placed.alias("m").join(hubs.alias("h"), ["gram", "block"]).select("m.set", "m.n", "m.at", "hub")
            .withColumn("m", F.struct("set", "n", "at")).filter((F.col("m.set") != F.col("hub.set")) & _can_link("m", "hub")))
    first = near.select(F.col("hub.set").alias("src"), F.col("m.set").alias("dst")).distinct().checkpoint()
    links = _links(first, docs, text).checkpoint()

    # only pairs that are still in different groups are left to compare
    labels = connected_components(links)
    open_entries = (entries.join(labels.withColumnRenamed("node", "set"), "set", "left")
                    .withColumn("cluster", F.coalesce("cluster", "set")))
    below = open_entries.withColumn("block", F.explode(F.array(F.col("block"), F.col("block") + 1)))
    rest = (below.alias("a").join(open_entries.alias("b"), ["gram", "block"])
            .filter((F.col("a.cluster") != F.col("b.cluster")) & _can_link("a", "b"))
            .select(F.least("a.set", "b.set").alias("src"), F.greatest("a.set", "b.set").alias("dst")).distinct()).checkpoint()
    if not rest.isEmpty():
        links = links.unionByName(_links(rest, docs, text)).checkpoint()

    labels = connected_components(links).withColumnRenamed("node", "set")
    return (members.join(labels, "set", "left").withColumn("cluster", F.coalesce("cluster", "set"))
            .select("id", "version", "n", "cluster"))


def groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) for each row: its set's size and the smallest id of its group."""
    named = _clusters(docs, key, text)
    smallest = named.filter("n > 0").groupBy("cluster").agg(F.min("id").alias("component_id"))
    return (named.join(smallest, "cluster", "left")
            .select("id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")))


def one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id.

    Rows are told apart by id and text, so different texts that share an id, or have none, are all
    judged by themselves.  Rows equal in both stay once.
    """
    row = F.struct(F.col("id").isNull().alias("unnamed"), "id", "version")
    named = _clusters(docs, key, text).select("n", "cluster", row.alias("row"))
    kept = (named.filter("n > 0").groupBy("cluster").agg(F.min("row").alias("row")).select("row")
            .unionByName(named.filter("n = 0").select("row").distinct()).select("row.id", "row.version"))
    version = "version_of_text"
    return (docs.withColumn(version, F.xxhash64(F.col(text)))
            .join(kept, F.col(key).eqNullSafe(F.col("id")) & (F.col(version) == F.col("version")), "left_semi")
            .dropDuplicates([key, version]).drop(version))
