"""Source divergence audit: how far the vocabularies of a language's sources lie apart.

Each source gives every kept term a smoothed share of its text, in billionths.  Two sources differ
by the sum of the absolute differences over all kept terms, and a source stands out by the terms it
uses more than its language does.

Most terms occur in few sources, and a source's share of an absent term is one constant.  The sum
over all terms is therefore two constants for each pair and corrections for the terms that occur:

1. Terms are counted inside each task before anything is exchanged.
2. A term becomes a row of its nonzero shares in the order of the sources; equal rows become one
   row with a multiplicity.
3. Sorted rows are inserted into a frequent-pattern tree, in which rows that begin alike share a
   path.  Each node adds its correction with each ancestor once, times the rows that pass through.

Terms are runs of letters (A-Z in lower case, and all characters beyond ASCII).  Defined results:
null text, language and source read as empty; a source without terms still takes part; without kept
terms all differences are 0; repeated rows count each time; other columns are not read.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickledger.session import ensure_checkpoint_dir

MIN_DOCUMENTS = 30
SMOOTHING = 5
TOP_TERMS = 50
UNIT = 1_000_000_000

# ASCII capitals to small letters, everything else in ASCII that is no letter to a space.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 97 <= b <= 122 else 32 for b in range(256))
# Distinct terms counted in a task before they are passed on.
_HELD = 500_000
# Items of rows, and nodes times ancestors, handled at a time.
_ITEMS = 2_000_000


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, term, n, docs) of a task's texts."""
    found: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), (terms, docs) in found.items():
            n = len(terms)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()), pa.array(list(terms), pa.binary()).cast(pa.string()),
                 pa.array(terms.values(), pa.int64()), pa.array([docs[t] for t in terms], pa.int64())], ["lang", "source", "term", "n", "docs"])
        found.clear()

    for batch in batches:
        texts = batch.column(2).cast(pa.binary())
        for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts):
            terms, docs = found.setdefault((lang, source), (Counter(), Counter()))
            words = text.as_py().translate(_LETTERS).split()
            terms.update(words)
            docs.update(set(words))
        if sum(len(terms) for terms, _ in found.values()) > _HELD:
            yield from counted()
    yield from counted()


def _share(count: Column | str, total: Column | str) -> Column:
    """1 + floor(UNIT * count / total) in whole numbers; three digits at a time, so that nothing overflows."""
    share, rest = F.lit(0).cast("long"), F.col(count) if isinstance(count, str) else count
    total = F.greatest(F.col(total) if isinstance(total, str) else total, F.lit(1).cast("long"))
    for _ in range(3):
        left = F.pmod(rest * 1000, total)
        # without the remainder the division is exact
        share, rest = share * 1000 + F.round((rest * 1000 - left) / total).cast("long"), left
    return share + 1


def _tree_corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, a, b, common) from sorted term rows; ``common`` is what the smaller share gains by both occurring."""
    for batch in batches:
        langs, times = batch.column("lang").dictionary_encode(), batch.column("times").to_numpy()
        path = batch.column("path")
        offsets = path.offsets.to_numpy().astype("int64")
        items = path.values
        source = items.field(0).dictionary_encode()
        names, source = source.dictionary, source.indices.to_numpy().astype("int64")
        absent, share = items.field(1).to_numpy(), items.field(2).to_numpy()
        if not len(times):
            continue
        sizes, lang = np.diff(offsets), langs.indices.to_numpy()
        # rows that agree with the row before in all items up to a depth share their nodes
        begins, width = offsets[:-1], int(sizes.max())
        alike = np.concatenate([[False], lang[1:] == lang[:-1]])
        pairs, sums = [], []
        for depth in range(width):
            # a row opens nodes from the depth on where it leaves the row before
            within = np.flatnonzero(alike)
            within = within[(sizes[within] > depth) & (sizes[within - 1] > depth)]
            here, before = begins[within] + depth, begins[within - 1] + depth
            within = within[(source[here] == source[before]) & (share[here] == share[before])]
            alike = np.zeros(len(sizes), bool)
            alike[within] = True
            if not depth:
                continue
            opened = np.flatnonzero(~alike)
            through = np.add.reduceat(times, opened)
            inner = sizes[opened] > depth
            opened, through = opened[inner], through[inner]
            for at in range(0, len(opened), max(1, _ITEMS // depth)):
                rows, many = opened[at:at + max(1, _ITEMS // depth)], through[at:at + max(1, _ITEMS // depth)]
                node = (begins[rows] + depth)[:, None]
                above = begins[rows][:, None] + np.arange(depth)
                gain = (np.minimum(share[above], share[node]) - np.minimum(share[above], absent[node])
                        - np.minimum(absent[above], share[node]) + np.minimum(absent[above], absent[node])) * many[:, None]
                key = (lang[rows][:, None] * len(names) + source[above]) * len(names) + source[node]
                which, place = np.unique(key.ravel(), return_inverse=True)
                total = np.zeros(len(which), "int64")
                np.add.at(total, place, gain.ravel())
                pairs.append(which)
                sums.append(total)
        if not pairs:
            continue
        which, place = np.unique(np.concatenate(pairs), return_inverse=True)
        total = np.zeros(len(which), "int64")
        np.add.at(total, place, np.concatenate(sums))
        pick = lambda values, at: values.take(pa.array(at)).cast(pa.string())
        yield pa.RecordBatch.from_arrays(
            [pick(langs.dictionary, which // len(names) ** 2), pick(names, which // len(names) % len(names)), pick(names, which % len(names)), pa.array(total)],
            ["lang", "a", "b", "common"])


def _singles(cells: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, a, b, common): what terms of ``a`` add to the smaller share where ``b`` lacks them.

    Only a source ``b`` whose share of absent terms is the larger one gains.  Its share is looked up
    in the running sums over the shares of ``a``, so a source meets every other one once.
    """
    shares = cells.groupBy("lang", "source", "absent", F.col("share").alias("at")).agg(F.count("*").alias("n"))
    asked = (groups.select("lang", "source", "absent").join(groups.select("lang", F.col("source").alias("b"), F.col("absent").alias("at")), "lang")
             .filter("at > absent"))
    rows = (shares.withColumn("b", F.lit(None).cast("string"))
            .unionByName(asked.withColumn("n", F.lit(0).cast("long"))))
    series = Window.partitionBy("lang", "source")
    upto = series.orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    below = F.sum(F.col("n") * (F.col("at") - F.col("absent"))).over(upto)
    above = F.sum("n").over(series) - F.sum("n").over(upto)
    return (rows.withColumn("common", below + above * (F.col("at") - F.col("absent"))).filter("b is not null")
            .select("lang", F.col("source").alias("a"), "b", "common"))


def audit(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text",
          min_documents: int = MIN_DOCUMENTS, smoothing: int = SMOOTHING, top: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank): distances to other sources, and the terms a source prefers.

    Part ``pair`` has every other source of the language, the farthest first; part ``term`` the
    ``top`` terms whose share in the source exceeds that in the language.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    named = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for name, c in (("lang", lang), ("source", source), ("text", text))])
    counts = (named.mapInArrow(_term_counts, "lang string, source string, term string, n long, docs long")
              .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    # one row for each kept term, with its counts by source: all that follows starts from these rows
    terms = (counts.groupBy("lang", "term").agg(F.sum("n").alias("total"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
             .filter(F.col("docs") >= min_documents).drop("docs")).checkpoint()

    kept = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_total"))
    cells = terms.select("lang", "term", "total", F.explode("counts").alias("c")).select("lang", "term", "total", "c.source", "c.n")
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("source_total"), F.count("*").alias("used"))
    zero = F.lit(0).cast("long")
    groups = (named.select("lang", "source").distinct().join(kept, "lang", "left").join(totals, ["lang", "source"], "left")
              .select("lang", "source", *[F.coalesce(c, zero).alias(c) for c in ("terms", "lang_total", "source_total", "used")])
              .withColumn("all", F.col("source_total") + smoothing * F.col("terms"))
              .withColumn("absent", _share(F.lit(smoothing).cast("long"), "all"))).checkpoint()
    cells = (cells.join(groups.select("lang", "source", "all", "absent", "terms", "lang_total"), ["lang", "source"])
             .withColumn("share", _share(F.col("n") + smoothing, "all")))

    rows = (cells.groupBy("lang", "term").agg(F.array_sort(F.collect_list(F.struct("source", "absent", "share"))).alias("path"))
            .groupBy("lang", "path").agg(F.count("*").alias("times")))
    shared = (rows.repartitionByRange("lang", "path").sortWithinPartitions("lang", "path")
              .mapInArrow(_tree_corrections, "lang string, a string, b string, common long"))
    common = (shared.unionByName(_singles(cells, groups)).select("lang", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "common")
              .groupBy("lang", "a", "b").agg(F.sum("common").alias("common")))

    # |p - q| is p + q less twice the smaller one
    sums = cells.groupBy("lang", "source").agg(F.sum(F.col("share") - F.col("absent")).alias("extra"))
    mass = (groups.join(sums, ["lang", "source"], "left")
            .select("lang", "source", "terms", "absent", (F.col("terms") * F.col("absent") + F.coalesce("extra", zero)).alias("mass")))
    one, two = mass.toDF("lang", "a", "terms", "absent_a", "mass_a"), mass.drop("terms").toDF("lang", "b", "absent_b", "mass_b")
    apart = F.col("mass_a") + F.col("mass_b") - 2 * (F.col("terms") * F.least("absent_a", "absent_b") + F.coalesce("common", zero))
    pairs = (one.join(two, "lang").filter("a < b").join(common, ["lang", "a", "b"], "left").withColumn("value", apart)
             .select("lang", F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
                                               F.struct(F.col("b").alias("source"), F.col("a").alias("item")))).alias("p"), "value")
             .select("lang", "p.source", F.lit("pair").alias("part"), "p.item", "value"))

    usual = _share(F.col("total") + smoothing, F.col("lang_total") + smoothing * F.col("terms"))
    preferred = (cells.withColumn("value", F.col("share") - usual).filter("value > 0")
                 .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value"))
    order = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", order).unionByName(preferred.withColumn("rank", order).filter(F.col("rank") <= top))
