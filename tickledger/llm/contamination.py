"""Benchmark decontamination with spaced seeds.

A seed is two blocks of ``BLOCK`` consecutive words, ``GAPS`` words apart; the words between them
may be anything.  Any ``WINDOW`` words hold four blocks in a row, and ``SUBSTITUTED`` replaced
words damage two of them at most, so two whole blocks are left and one of the seeds is intact,
wherever the replaced words stand.  Items shorter than ``WINDOW`` words have single blocks as
seeds, because one block always stays whole in them.

Equal seeds of a document and a benchmark item name one way to lay the item over the document.
Around each such hit the two are compared word by word, and the document is reported when
``WINDOW`` words in a row agree but for at most ``SUBSTITUTED``.  So chance hits are dropped.

Most document seeds match nothing.  Two bit maps, small and of fixed size, are tested while the
words are still an array in their row: first that of the benchmark's blocks, then, where a block
is known, that of its seeds.  Only seeds that pass become rows, each with the few words around
it.  Those are joined with the benchmark's seeds.

Words are runs of characters other than white space and ASCII punctuation, in lower case.
Defined results: null and short texts match nothing, and so do benchmark items of fewer than
``LEAST`` words, which are too short to tell a leak from a common phrase; items between ``LEAST``
and ``WINDOW`` words are compared as a whole; repeated documents are all reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 3
# From the start of a seed's first block to that of its second.
GAPS = (3, 6, 9)
LEAST = 10
WINDOW = 13
SUBSTITUTED = 2
# A bit map holds 64 * MAP_WORDS bits; each benchmark block or seed sets one.
MAP_WORDS = 16384
_BEFORE = WINDOW - BLOCK


def _blocks(texts: DataFrame, text: str) -> DataFrame:
    """Replace the text by ``words``, its word hashes, and ``blocks``, the hash of the block at each word."""
    codes = F.transform(F.split(F.lower(F.col(text)), r"[\s\p{Punct}]+"), lambda word: F.xxhash64(word))
    block = ", ".join(f"words[i + {k}]" for k in range(BLOCK))
    return (texts.withColumn("words", codes).drop(text)
            .withColumn("blocks", F.expr(f"transform(if(size(words) < {LEAST}, cast(array() as array<int>), "
                                         f"sequence(0, size(words) - {BLOCK})), i -> xxhash64({block}))")))


def _seeds(blocks: DataFrame, places: Column, known: Column | None = None) -> DataFrame:
    """(..., at, around, seed): the seeds that begin at the given word positions.

    With ``known``, only seeds in that bit map are kept.  ``around`` holds the words of every
    stretch of ``WINDOW`` words with the seed's first block.
    """
    pairs = [f"if(i + {gap} < size(blocks), xxhash64({gap}, blocks[i], blocks[i + {gap}]), null)" for gap in GAPS]
    made = F.expr(f"transform(places, i -> struct(i as at, array(xxhash64(0, blocks[i]), {', '.join(pairs)}) as seeds))")
    if known is None:
        # an item has seeds of one sort, by its length
        made = F.expr(f"transform(places, i -> struct(i as at, if(size(words) < {WINDOW}, array(xxhash64(0, blocks[i])), array({', '.join(pairs)})) as seeds))")
        wanted = lambda seed: seed.isNotNull()
    else:
        wanted = lambda seed: _is_marked(known, seed)
    some = F.transform(made, lambda p: F.struct(p.at.alias("at"), F.filter(p.seeds, wanted).alias("seeds")))
    around = f"transform(sequence(p.at - {_BEFORE}, p.at + {WINDOW - 1}), j -> if(j < 0, null, get(words, j)))"
    # a test for empty arrays before the explode would be pushed down and make all places twice
    return (blocks.withColumn("places", places).withColumn("place", some)
            .withColumn("place", F.expr(f"transform(filter(place, p -> size(p.seeds) > 0), p -> struct(p.at as at, p.seeds as seeds, {around} as around))"))
            .drop("words", "blocks", "places").withColumn("place", F.explode_outer("place"))
            .select("*", "place.*").drop("place").withColumn("seed", F.explode("seeds")).drop("seeds"))


def _map_word(value: Column) -> Column:
    return F.pmod(F.shiftright(value, 6), F.lit(MAP_WORDS)).cast("int")


def _map_bit(value: Column) -> Column:
    return value.bitwiseAND(63).cast("int")


def _is_marked(known: Column, value: Column) -> Column:
    return F.getbit(F.get(known, _map_word(value)), _map_bit(value)) == 1


def _bit_map(hashes: DataFrame) -> Column:
    """Constant array of longs with one bit set for each hash; its size does not depend on their number."""
    value = F.col(hashes.columns[0])
    marks = hashes.select(_map_word(value).alias("word"), _map_bit(value).alias("bit"))
    filled = dict(marks.groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))")).collect())
    return F.split(F.lit(",".join(str(filled.get(i, 0)) for i in range(MAP_WORDS))), ",").cast("array<bigint>")


def document_key(key: str, text: str) -> Column:
    """Tells rows apart that share an id but not the text."""
    return F.struct(F.col(key).alias("id"), F.xxhash64(F.col(text)).alias("text"))


def leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
          item: str = "item_id", item_text: str = "text") -> DataFrame:
    """(document, item, first_word, n_windows) for each benchmark item found in a document.

    ``document`` is the ``document_key``; ``first_word`` is where the first agreeing seed stands.
    """
    items = _blocks(benchmark.filter(F.col(item).isNotNull())
                    .select(F.col(item).alias("item"), F.col(item_text).alias("text")).distinct(), "text")
    every = F.expr("transform(blocks, (b, i) -> i)")
    theirs = _seeds(items, every).select("seed", "item", F.col("around").alias("theirs")).distinct()
    ours = _blocks(docs.select(document_key(key, text).alias("document"), F.col(text).alias("text")), "text")
    blocks = _bit_map(items.select(F.explode("blocks")))
    places = F.filter(every, lambda i: _is_marked(blocks, F.get("blocks", i)))
    hits = _seeds(ours, places, _bit_map(theirs.select("seed"))).join(theirs, "seed")
    # every stretch of WINDOW words that holds the block; an item shorter than that is compared as a whole
    agrees = F.expr(f"""exists(sequence(1, {_BEFORE + 1}), o -> aggregate(
        zip_with(slice(around, o, {WINDOW}), slice(theirs, o, {WINDOW}), (a, b) -> if(b is null or a = b, 0, 1)),
        0, (n, x) -> n + coalesce(x, 1)) <= {SUBSTITUTED}
        and size(filter(slice(theirs, o, {WINDOW}), b -> b is not null)) = least({WINDOW}, size(filter(theirs, b -> b is not null))))""")
    return (hits.filter(agrees).groupBy("document", "item")
            .agg(F.min("at").alias("first_word"), F.count_distinct("at").alias("n_windows")))


def clean(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", **columns: str) -> DataFrame:
    """The documents in which no benchmark item was found."""
    found = leaks(docs, benchmark, key, text, **columns).select(F.col("document").alias("leaked")).distinct()
    return docs.join(found, document_key(key, text).eqNullSafe(F.col("leaked")), "left_anti")
