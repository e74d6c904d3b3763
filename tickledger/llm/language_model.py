"""Language-model scores from an Elias-Fano trie of word pairs, dealt over tasks by context.

The model gives each word a chance after the word before it: seen pairs by their counts, drawn
towards the word's own chance, and other pairs by that alone (Dirichlet smoothing), so the chances
after every word sum to one.  A text ends with an end token, which is also what its first word follows.

1. Words are counted over all learned texts and kept as a table.  The ``COMMON_WORDS`` most common
   ones, a table of fixed size, go to all tasks; rarer words are looked up by a join.
2. The pairs of all texts are dealt by context into shards of about ``SHARD`` tokens.  A context
   that fills a shard is dealt by its next words too; its count is known from the table.
3. A shard is one trie in compact memory-mapped levels: contexts, monotone pointers to their next
   words, and quantised smoothed chances.  The next words of a context are numbered on from those of
   the context before, so the level is one rising sequence, and a pair is found by the successor of
   its number within the context's range.
4. Each shard scores the tokens dealt to it and sends the sums back to the block of texts they came from.

Words are runs of characters other than ASCII white space, A-Z in lower case.  Defined results: a null
or blank text is its end token only; without learned texts every chance is 1; repeated rows have equal
scores; existing columns with the output names are replaced.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickledger.llm.elias_fano import EliasFano
from tickledger.session import ensure_checkpoint_dir

END = b" "
COMMON_WORDS = 1 << 20
SHARD = 2_000_000
# Weight of a word's own chance among the pairs of a context, in tokens.
PRIOR = 200.0
# Steps of a stored chance for each power of ten.
STEPS = 4096
# Partial sums are sent back in millionths.
MICRO = 1_000_000
_HELD = 500_000
_RARE = 1 << 62
_ODD = np.uint64(0x9E3779B97F4A7C15)


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), "uint64", len(words)).view("int64")


def word_counts(docs: DataFrame, text: str, learn: Column) -> DataFrame:
    """(word, n, tokens): counts of word hashes in learned texts; rows without a word count all tokens."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            words, n = word_hashes(list(found)), np.fromiter(found.values(), "int64", len(found))
            return pa.RecordBatch.from_pydict({
                "word": pa.array([*words.tolist(), None], pa.int64()), "n": pa.array([*n.tolist(), 0], pa.int64()),
                "tokens": pa.array([*([0] * len(n)), seen], pa.int64())})

        found, seen = Counter(), 0
        for batch in batches:
            for value, learned in zip(batch.column(0), batch.column(1).to_pylist()):
                words = tokens(value.as_py())
                seen += len(words)
                if learned:
                    found.update(words)
            if len(found) > _HELD:
                yield counted()
                found, seen = Counter(), 0
        yield counted()

    return (docs.select(text, F.coalesce(learn, F.lit(False))).mapInArrow(count_words, "word long, n long, tokens long")
            .groupBy("word").agg(F.sum("n").alias("n"), F.sum("tokens").alias("tokens")))


class Vocabulary:
    """Totals and the most common words, sorted by hash; every task gets a copy of bounded size."""

    def __init__(self, counts: DataFrame, common_words: int):
        by_size = counts.groupBy(F.floor(F.log2(F.greatest("n", F.lit(1)))).alias("size"), F.col("word").isNull().alias("all")).agg(
            F.count("*").alias("words"), F.sum("n").alias("n"), F.sum("tokens").alias("tokens")).collect()
        self.tokens = sum(r["tokens"] for r in by_size)
        sizes = sorted(((r["size"], r["words"], r["n"]) for r in by_size if not r["all"]), reverse=True)
        self.learned, self.words = sum(n for _, _, n in sizes), sum(words for _, words, _ in sizes)
        self.least, held = 1 << 62, 0
        for size, words, _ in sizes:
            held += words
            if held > common_words:
                break
            self.least = 1 << size
        common = counts.filter(F.col("word").isNotNull() & (F.col("n") >= self.least)).select("word", "n").toArrow()
        words = common.column("word").to_numpy()
        order = np.argsort(words)
        self.common, self.counts = words[order], common.column("n").to_numpy()[order]

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Place of each word in the table, -1 for rarer ones."""
        if not len(self.common):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.common, hashes), len(self.common) - 1)
        return np.where(self.common[at] == hashes, at, -1)

    def log_chance(self, counts: np.ndarray) -> np.ndarray:
        """log10 of the add-one chance of words with these counts."""
        return np.log10((counts + 1) / (self.learned + self.words + 1))

    def chances(self, codes: np.ndarray) -> np.ndarray:
        """A word's own chance; rarer and unknown words share theirs equally."""
        room = self.learned + self.words + 1
        rare_words = self.words - len(self.common)
        rare = (self.learned - int(self.counts.sum()) + rare_words + 1) / (room * (rare_words + 1))
        if not len(self.common):
            return np.full(len(codes), rare)
        return np.where(codes < _RARE, (self.counts[np.minimum(codes, len(self.common) - 1)] + 1) / room, rare)

    def context_counts(self, codes: np.ndarray) -> np.ndarray:
        """How often common words were learned as contexts; 0 for rarer ones."""
        if not len(self.common):
            return np.zeros(len(codes), "int64")
        return np.where(codes < _RARE, self.counts[np.minimum(codes, len(self.common) - 1)], 0)


def _packed(*columns: np.ndarray) -> bytes:
    """Columns of 64-bit integers, byte by byte, so that equal high bytes compress to nothing."""
    return zstandard.ZstdCompressor(level=1).compress(b"".join(c.astype("<i8").view("uint8").reshape(-1, 8).T.tobytes() for c in columns))


def _unpacked(data: bytes, columns: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), "uint8").reshape(columns, 8, -1)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<i8").reshape(columns, -1)


def deal(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, shards: int, size: int) -> Iterator[pa.RecordBatch]:
    """(shard, home, rows, data): pairs dealt by context, a block of texts at a time.

    ``home`` names the block.  ``data`` packs contexts (inverted in texts that are not learned), words
    and the texts' numbers in the block; one row for each block has its ``rows`` in place of data.
    """
    schema = pa.schema([("shard", pa.int32()), ("home", pa.int64()), ("rows", pa.binary()), ("data", pa.binary())])
    task, blocks = TaskContext.get().partitionId(), count()

    def dealt(rows: list[int], learned: list[bool], words: list[bytes], lengths: list[int]) -> pa.RecordBatch:
        hashes = word_hashes(words)
        place = vocabulary.places(hashes)
        word = np.where(place < 0, hashes >> 2 & _RARE - 1 | _RARE, place)
        context = np.concatenate([word[-1:], word[:-1]])  # every text ends alike, so its first word follows an end
        parts = (1 + vocabulary.context_counts(context) // size).astype("uint64")
        mixed = context.view("uint64") * _ODD >> np.uint64(20)
        shard = ((mixed + (word.view("uint64") * _ODD >> np.uint64(24)) % parts) % np.uint64(shards)).astype("int64")
        context = np.where(np.repeat(np.array(learned, bool), lengths), context, ~context)
        order = np.argsort(shard, kind="stable")
        shard, context, word, doc = shard[order], context[order], word[order], np.repeat(np.arange(len(rows)), lengths)[order]
        begins = np.flatnonzero(np.diff(shard, prepend=-1))
        home = xxhash.xxh3_64_intdigest(f"{task} {next(blocks)}") >> 1
        out = [{"shard": home % shards, "home": home, "rows": np.array(rows, "<i8").tobytes()}]
        out += [{"shard": int(shard[a]), "home": home, "data": _packed(context[a:b], word[a:b], np.diff(doc[a:b], prepend=0))}
                for a, b in zip(begins, [*begins[1:], len(shard)])]
        return pa.RecordBatch.from_pylist(out, schema)

    rows, learned, words, lengths = [], [], [], []
    for batch in batches:
        for row, known, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            own = tokens(text.as_py())
            rows.append(row)
            learned.append(known)
            words += own
            lengths.append(len(own))
            if len(words) >= _HELD:
                yield dealt(rows, learned, words, lengths)
                rows, learned, words, lengths = [], [], [], []
    if rows:
        yield dealt(rows, learned, words, lengths)


class PairTrie:
    """Chances of the learned pairs of a shard, given sorted by context, then word."""

    def __init__(self, context: np.ndarray, word: np.ndarray, count: np.ndarray, vocabulary: Vocabulary, prior: float = PRIOR):
        begins = np.flatnonzero(np.diff(context, prepend=-1))
        ends = np.append(begins[1:], len(context)).astype("int64") if len(begins) else begins
        self.contexts, words = EliasFano(context[begins]), np.unique(word)
        self.words, self.pointers = EliasFano(words), EliasFano(np.append(begins, len(context)))
        number = np.searchsorted(words, word)
        # a context's numbers go on from the last one of the context before
        base = np.cumsum(np.concatenate([[0], number[ends - 1] + 1]))[:-1] if len(begins) else begins
        self.next_words = EliasFano(number + np.repeat(base, ends - begins))
        common = vocabulary.context_counts(context[begins])
        total = np.where(common > 0, common, np.add.reduceat(count, begins)) if len(begins) else common
        chance = (count + prior * vocabulary.chances(word)) / (np.repeat(total, ends - begins) + prior)
        self._stored = np.minimum(np.rint(-STEPS * np.log10(chance)), 65535).astype("uint16")
        self._left = np.minimum(np.rint(-STEPS * np.log10(prior / (total + prior))), 65535).astype("uint16")
        self._vocabulary, self._prior = vocabulary, prior

    def score(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """log10 of each word's chance after its context."""
        contexts, of = np.unique(context, return_inverse=True)
        node = self.contexts.find(contexts)
        seen = node >= 0
        left = np.log10(self._prior / (self._vocabulary.context_counts(contexts) + self._prior))
        left[seen] = self._left[node[seen]] / -STEPS
        begin, end, base = (np.zeros(len(contexts), "int64") for _ in range(3))
        begin[seen], end[seen] = self.pointers[node[seen]], self.pointers[node[seen] + 1]
        later = begin > 0
        base[later] = self.next_words[begin[later] - 1] + 1

        words, which = np.unique(word, return_inverse=True)
        number = self.words.find(words)
        scores = left[of] + np.log10(self._vocabulary.chances(words))[which]
        known = np.flatnonzero((number[which] >= 0) & seen[of])
        wanted = base[of[known]] + number[which[known]]
        at = self.next_words.successor(wanted)
        inside = at < end[of[known]]
        at, known, wanted = at[inside], known[inside], wanted[inside]
        found = self.next_words[at] == wanted
        scores[known[found]] = self._stored[at[found]] / -STEPS
        return scores


def score_shard(shard: pa.Table, vocabulary: Vocabulary) -> pa.Table:
    """(home, rows, data): for each block what the shard's tokens add to its texts; lists of rows pass through."""
    pairs = shard.filter(pc.is_valid(shard.column("data")))
    lists = shard.filter(pc.is_valid(shard.column("rows"))).select(["home", "rows", "data"])
    if not len(pairs):
        return lists
    parts = [_unpacked(data.as_py(), 3) for data in pairs.column("data")]
    lengths = [part.shape[1] for part in parts]
    context, word, doc = np.concatenate(parts, axis=1)
    del parts
    learned = context >= 0
    context = np.where(learned, context, ~context)
    order = np.lexsort((word, context))
    context, word = context[order], word[order]
    new = (np.diff(context, prepend=-1) != 0) | (np.diff(word, prepend=-1) != 0)
    first = np.flatnonzero(new)
    times = np.add.reduceat(learned[order].astype("int64"), first)
    context, word, kept = context[first], word[first], times > 0
    trie = PairTrie(context[kept], word[kept], times[kept], vocabulary)
    scores = np.empty(len(order))
    scores[order] = trie.score(context, word)[np.cumsum(new) - 1]
    added, at = [], 0
    for length in lengths:
        steps, own = doc[at:at + length], scores[at:at + length]
        begins = np.flatnonzero(np.concatenate([[True], steps[1:] > 0]))
        added.append(_packed(steps[begins], np.rint(np.add.reduceat(own, begins) * -MICRO)))
        at += length
    return pa.concat_tables([lists, pa.table({"home": pairs.column("home"), "rows": pa.nulls(len(pairs), pa.binary()), "data": pa.array(added, pa.binary())})])


def gather(block: pa.Table) -> pa.Table:
    """(row, score) of a block's texts, from what the shards sent back."""
    rows = np.concatenate([np.frombuffer(rows, "<i8") for rows in block.column("rows").drop_null().to_pylist()])
    total = np.zeros(len(rows))
    for data in block.column("data").drop_null():
        steps, scores = _unpacked(data.as_py(), 2)
        total[np.cumsum(steps)] -= scores / MICRO
    return pa.table({"row": rows, "score": total})


def score(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text", common_words: int = COMMON_WORDS,
          shard_tokens: int = SHARD) -> DataFrame:
    """Add what a model learned from the rows where ``learn`` is true says of every text.

    Columns: ``n_tokens``, ``n_known`` (tokens that occur in learned texts), ``train_tokens``,
    ``base_score`` (log10 of the add-one chances of single words) and ``score`` (of the pair model).
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    counts = word_counts(docs, text, learn).checkpoint()
    vocabulary = Vocabulary(counts, common_words)
    sent, shards = spark.sparkContext.broadcast(vocabulary), math.ceil(vocabulary.tokens / shard_tokens) or 1
    row = F.xxhash64(F.col(key), F.col(text))

    @F.pandas_udf("n_tokens long, n_known long, base_score double, rare array<long>")
    def single_words(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for value in texts:
                hashes = word_hashes(tokens(value))
                place = sent.value.places(hashes)
                known = place[place >= 0]
                rows.append((len(hashes), len(known), float(sent.value.log_chance(sent.value.counts[known]).sum()), hashes[place < 0]))
            yield pd.DataFrame(rows, columns=["n_tokens", "n_known", "base_score", "rare"])

    # equal rows have equal results, so one of them is looked up for all
    singles = docs.select(row.alias("row"), single_words(F.col(text)).alias("s")).groupBy("row").agg(F.first("s").alias("s")).select("row", "s.*").checkpoint()
    rare_counts = counts.filter(F.col("word").isNotNull() & (F.col("n") < vocabulary.least)).select("word", "n")
    n = F.coalesce("n", F.lit(0))
    rare = (singles.select("row", F.explode("rare").alias("word")).join(rare_counts, "word", "left").groupBy("row")
            .agg(F.sum(F.log10((n + 1) / F.lit(float(vocabulary.learned + vocabulary.words + 1)))).alias("rare_score"), F.count_if(n > 0).alias("rare_known")))

    pairs = (docs.select(row.alias("row"), F.coalesce(learn, F.lit(False)).alias("learned"), F.col(text).alias("text"))
             .mapInArrow(lambda batches: deal(batches, sent.value, shards, shard_tokens // 2), "shard int, home long, rows binary, data binary"))
    scored = (pairs.groupBy("shard").applyInArrow(lambda shard: score_shard(shard, sent.value), "home long, rows binary, data binary")
              .groupBy("home").applyInArrow(gather, "row long, score double").groupBy("row").agg(F.first("score").alias("score")))

    added = {"n_tokens": F.col("n_tokens"), "n_known": F.col("n_known") + F.coalesce("rare_known", F.lit(0)),
             "train_tokens": F.lit(vocabulary.learned).cast("long"),
             "base_score": F.col("base_score") + F.coalesce("rare_score", F.lit(0.0)), "score": F.col("score")}
    results = singles.join(rare, "row", "left").join(scored, "row").select("row", F.struct(*[c.alias(name) for name, c in added.items()]).alias("added"))
    kept = [F.col(f"doc.`{c}`") for c in docs.columns if c not in added]
    return docs.select(F.struct(*docs.columns).alias("doc"), row.alias("row")).join(results, "row").select(*kept, "added.*")
