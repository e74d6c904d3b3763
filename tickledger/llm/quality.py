"""Quality classifier: ordinal cumulative-link regression on graded ratings.

Texts are rated on ordered grades 0 < 1 < ... < K.  One weight vector over hashed text
features gives each text a score s, and ordered thresholds t1 < ... < tK split the score
line into grades:

    P(grade >= k) = sigmoid(s - t_k)

All thresholds share the weights, so every rating teaches every boundary.  Selection uses
the expected grade (the sum of those tail probabilities) and the tail probability of a
chosen grade.

Features are a text's distinct words in lower case, their first letters, its runs of signs, and
marks for how much of it repeats, is signs or is capitals, all hashed to ``N_FEATURES`` slots.

The model is fitted on at most ``max_rated`` rated texts, chosen by a hash of their id and so
independent of order and partitioning.  Scoring covers every row.

Defined results: a null text is scored like an empty one; ratings with a null grade are left
out; with no ratings at all there is nothing to reject by, so every probability is 1; existing
columns with the output names are replaced.
"""

from __future__ import annotations

import itertools
import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

N_FEATURES = 1 << 18
MAX_RATED = 10_000
MIN_TEXTS = 3
# Words whose weight a task keeps; common ones come early.
KNOWN_WORDS = 50_000
_WORDS = re.compile(r"[^\W\d_]+").findall
_SIGNS = re.compile(r"[^\w\s]+").findall
_CAPITALS = re.compile(r"[A-ZÀ-ÖØ-Þ]").findall
PREFIXES = (4, 6)


def _slot(feature: str) -> int:
    return zlib.crc32(feature.encode("utf-8", "surrogatepass")) % N_FEATURES


def _shares(name: str, share: float) -> list[str]:
    """One mark for every tenth that the share reaches."""
    return [f"0{name}{tenth}" for tenth in range(1, int(10 * share) + 1)]


def features(text: str) -> set[str]:
    """Distinct words, word beginnings and runs of signs, and marks of the text's shape.

    The leading digits keep the kinds apart, since words hold letters only.
    """
    words = _WORDS(text.lower())
    distinct, signs = set(words), _SIGNS(text)
    found = distinct | {"1" + w[:n] for w in distinct for n in PREFIXES if len(w) >= n} | {"2" + s[:4] for s in signs}
    if len(words) >= 20:
        found.update(_shares("repeated", 1 - len(distinct) / len(words)))
    found.update(_shares("signs", min(1.0, len(signs) / max(1, len(words)))))
    found.update(_shares("capitals", len(_CAPITALS(text)) / max(1, len(text))))
    return found


class _Weights(dict):
    """Weight by word, filled on demand from the hashed weights; when it is full, new words are looked up each time."""

    def __init__(self, weights: np.ndarray):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        value = float(self.weights[_slot(word)])
        if len(self) < KNOWN_WORDS:
            self[word] = value
        return value


@dataclass
class OrdinalModel:
    """Shared weights and ordered thresholds."""

    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(cls, texts: list[np.ndarray], grades: np.ndarray, top: int, rounds: int = 120, penalty: float = 1e-3,
            rate: float = 0.05) -> OrdinalModel:
        """Maximum likelihood by full-batch Adam; ``texts`` holds each text's distinct feature slots.

        Features found in fewer than ``MIN_TEXTS`` of the texts get no weight.
        """
        found = np.zeros(N_FEATURES, "int32")
        for t in texts:
            found[t] += 1
        seen = np.flatnonzero(found >= MIN_TEXTS)
        column = np.full(N_FEATURES, -1, "int32")
        column[seen] = np.arange(len(seen))
        parts = []  # a thousand texts at a time: first text, row and column of each feature
        for start in range(0, len(texts), 1000):
            own = [c[c >= 0] for c in (column[t] for t in texts[start:start + 1000])]
            parts.append((start, np.repeat(np.arange(len(own), dtype="int32"), [len(c) for c in own]), np.concatenate(own)))
        above = (grades[:, None] >= np.arange(1, top + 1)).mean(0).clip(0.01, 0.99)
        start = np.maximum.accumulate(-np.log(above / (1 - above)) + 1e-3 * np.arange(top))
        # the first threshold, then the logarithms of the gaps: any values keep the order
        p = np.concatenate([np.zeros(len(seen)), start[:1], np.log(np.diff(start) + 1e-3)])
        m, v = np.zeros_like(p), np.zeros_like(p)
        n, sigmoid = len(seen), lambda z: 1 / (1 + np.exp(-np.clip(z, -35, 35)))
        pick = np.arange(len(grades))
        for i in range(1, rounds + 1):
            gaps = np.exp(p[n + 1:])
            cuts = p[n] + np.concatenate([[0.0], np.cumsum(gaps)])
            score = np.concatenate([np.bincount(rows, p[columns], min(1000, len(texts) - start)) for start, rows, columns in parts])
            tail = np.column_stack([np.ones(len(texts)), sigmoid(score[:, None] - cuts), np.zeros(len(texts))])
            upper, lower = tail[pick, grades], tail[pick, grades + 1]
            chance = np.maximum(upper - lower, 1e-9)
            # derivative of -log(upper - lower) by the score and by the two cuts around the grade
            du, dl = upper * (1 - upper) / chance, lower * (1 - lower) / chance
            by_cut = np.bincount(grades, du, top + 1)[1:] - np.bincount(grades + 1, dl, top + 2)[1:top + 1]
            by_gap = np.cumsum(by_cut[::-1])[::-1]
            by_weight = sum(np.bincount(columns, (dl - du)[start:start + 1000][rows], n) for start, rows, columns in parts)
            g = np.concatenate([by_weight, by_gap[:1], by_gap[1:] * gaps]) / len(texts)
            g[:n] += penalty * p[:n]
            m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
            p = p - rate * (m / (1 - 0.9**i)) / (np.sqrt(v / (1 - 0.999**i)) + 1e-8)
        weights = np.zeros(N_FEATURES, "float32")
        weights[seen] = p[:n]
        return cls(weights, p[n] + np.concatenate([[0.0], np.cumsum(np.exp(p[n + 1:]))]))

    def tails(self, score: float) -> list[float]:
        """P(grade >= k) for k = 1 ... K."""
        return [1 / (1 + math.exp(min(700.0, t - score))) for t in self.thresholds]


def _sampled(docs: DataFrame, ratings: DataFrame, grade: str, key: str, text: str, max_rated: int) -> DataFrame:
    """(rated, grade, slots) of at most ``max_rated`` rated texts; a repeated id counts once."""
    chosen = (ratings.select(F.col(key).alias("rated"), F.expr(grade).cast("int").alias("grade"))
              .filter(F.col("rated").isNotNull() & F.col("grade").isNotNull())
              .groupBy("rated").agg(F.min("grade").alias("grade"))
              .orderBy(F.xxhash64("rated"), "rated").limit(max_rated))

    @F.pandas_udf("array<int>")
    def slots(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([sorted({_slot(f) for f in features(t or "")}) for t in texts], dtype=object)

    # at most max_rated small rows are sent to the executors
    return (docs.select(F.col(key).alias("rated"), F.col(text).alias("text"))
            .join(F.broadcast(chosen), "rated").groupBy("rated")
            .agg(F.min("text").alias("text"), F.first("grade").alias("grade"))
            .select("rated", "grade", slots.asNondeterministic()("text").alias("slots")))


def fit(docs: DataFrame, ratings: DataFrame, grade: str, top: int, key: str = "doc_id", text: str = "text",
        max_rated: int = MAX_RATED) -> OrdinalModel | None:
    """Fit the model on a bounded sample of rated texts; None when there are no ratings.

    ``grade`` is a SQL expression over ``ratings`` with values 0 to ``top``.
    """
    # Arrow keeps the slots as plain integers; in order of the ids the fit is the same each time
    rows = _sampled(docs, ratings, grade, key, text, max_rated).filter(F.size("slots") > 0).toArrow().sort_by("rated")
    if not len(rows):
        return None
    slots = [part.values.to_numpy()[start:end] for part in rows["slots"].chunks
             for start, end in itertools.pairwise(part.offsets.to_numpy())]
    return OrdinalModel.fit(slots, rows["grade"].to_numpy().astype("int64"), top)


def score(docs: DataFrame, model: OrdinalModel | None, keep_grade: int, text: str = "text") -> DataFrame:
    """Add ``expected_grade`` and ``tail_probability``, the chance of ``keep_grade`` or better."""
    if model is None:
        return docs.withColumns({"expected_grade": F.lit(None).cast("double"), "tail_probability": F.lit(1.0)})
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("expected_grade double, tail_probability double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        weights = _Weights(sent.value.weights)
        for texts in batches:
            tails = [sent.value.tails(sum(map(weights.__getitem__, features(t or "")))) for t in texts]
            yield pd.DataFrame({"expected_grade": [sum(t) for t in tails],
                                "tail_probability": [t[keep_grade - 1] for t in tails]}, dtype="float64")

    # not deterministic to Spark: else a filter on the result would score every text a second time
    judged = docs.withColumn("expected_grade", judge.asNondeterministic()(F.col(text)))
    return judged.withColumns({"tail_probability": F.col("expected_grade.tail_probability"),
                               "expected_grade": F.col("expected_grade.expected_grade")})
