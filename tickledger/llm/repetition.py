"""Repetition coverage: how much of a text lies inside repeated word sequences and lines.

For several lengths n, every window of n words gets a rolling hash (one multiply and add from
the hashes for n - 1), repeated hashes mark their windows, and the characters of all words in
marked windows are counted.  Lines are treated alike.  Shares leave the first occurrence out.  Everything is numpy over one text at a
time, so memory is bounded by the longest text.

Words are runs of characters other than ASCII white space.  Defined results: a null text has
no words and every share is 0; existing columns with the output names are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Greatest share of a text's word characters inside windows of so many words that stood before.
LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
LINE_LIMIT = 0.30
SHORT_WINDOW = 3
SYMBOLS = "#*$%&|<>"
_SPACES = " \t\n\r\x0b\x0c"
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _covered(hashes: np.ndarray, n: int, words: int, first: bool) -> np.ndarray | None:
    """Which words lie in a window whose hash occurs twice or more; None if there is none.

    The first occurrence of each window counts only with ``first``.
    """
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    same = ranked[1:] == ranked[:-1]
    if not same.any():
        return None
    starts = np.zeros(words + 1, "int32")
    repeated = np.zeros(len(hashes), bool)
    repeated[order[1:][same]] = True
    if first:
        repeated[order[:-1][same]] = True
    starts[:len(hashes)] += repeated
    starts[n:n + len(hashes)] -= repeated
    return np.cumsum(starts[:words]) > 0


def measure(text: str) -> tuple:
    """Counts and shares of one text, in the order of ``FIELDS``."""
    words = text.encode("utf-8", "surrogatepass").split()
    n_words, chars = len(words), len(text) - sum(map(text.count, _SPACES))
    lines = [line for line in text.split("\n") if line.strip(_SPACES)]
    seen, repeated_lines, line_chars = set(), 0, 0
    if len(set(lines)) < len(lines):
        for line in lines:
            if line in seen:
                repeated_lines += 1
                line_chars += len(line) - sum(map(line.count, _SPACES))
            seen.add(line)
    shares, repeat_words, lengths = dict.fromkeys(LIMITS, 0.0), 0, None
    word = np.fromiter(map(hash, words), "int64", n_words).view("uint64")
    rolling = word
    for n in range(2, min(n_words, max(LIMITS)) + 1):
        rolling = rolling[:-1] * _BASE + word[n - 1:]
        if n != SHORT_WINDOW and n not in LIMITS:
            continue
        covered = _covered(rolling, n, n_words, first=n == SHORT_WINDOW)
        if covered is None:
            break  # longer windows cannot repeat either
        if n == SHORT_WINDOW:
            repeat_words = int(covered.sum())
        if n in LIMITS:
            if lengths is None:
                lengths = np.fromiter((len(w.decode("utf-8", "surrogatepass")) for w in words), "int64", n_words)
            shares[n] = float(lengths[covered].sum() / chars)
    return (n_words, chars, sum(map(text.count, SYMBOLS)), repeated_lines, repeat_words,
            line_chars / max(1, chars), *shares.values())


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHARES = ["dup_line_share", *(f"dup_{n}gram_share" for n in LIMITS)]
FIELDS = COUNTS + SHARES


def repetition(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts and shares of ``FIELDS`` and ``repetitive``: whether a share is over its limit."""
    schema = ", ".join([f"{c} long" for c in COUNTS] + [f"{c} double" for c in SHARES])

    @F.pandas_udf(schema)
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([measure(t or "") for t in texts], columns=FIELDS).astype(
                {c: "int64" for c in COUNTS} | {c: "float64" for c in SHARES})

    # one column takes the struct first and its own field last, so no helper column is added
    last = FIELDS[-1]
    found = docs.withColumn(last, measured(F.col(text)))
    return found.withColumns({c: F.col(f"{last}.{c}") for c in FIELDS}).withColumn("repetitive", over_limit())


def over_limit() -> Column:
    """Whether any measured share is over its limit."""
    over = F.col("dup_line_share") > LINE_LIMIT
    for n, limit in LIMITS.items():
        over = over | (F.col(f"dup_{n}gram_share") > limit)
    return over
