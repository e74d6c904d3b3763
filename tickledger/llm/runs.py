"""Periodic runs: stretches of words that repeat with a fixed period, found by a suffix automaton.

A run is a stretch whose words equal those one smallest period earlier, at least twice the period
and ``MIN_LENGTH`` words long, and that no neighbouring word extends.

1. A run holds six words that stand again within half its length.  Rolling hashes in numpy leave
   only stretches with such words; the automaton is built for each of them alone.
2. The automaton's suffix links form a tree.  Each appended word accesses the path from its prefix
   to the root and recolours it with its place, as a link-cut tree does: a heavy path keeps its
   coloured segments as a stack, so an access costs about the logarithm of the stretch.
3. A segment last coloured at place e holds suffixes that ended there before.  When the distance to
   e is no more than the longest of them, the two occurrences touch: a square of that period.  It
   begins where the run begins, and the last place that shows it is the run's end.

Words are runs of characters other than ASCII white space.  Memory is bounded by the longest text.

Defined results: a null or blank text has no words, no runs and an empty collapsed text; repeated
rows have equal results; existing columns with the output names are replaced.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_LENGTH = 12
_BASE = np.uint64(0x9E3779B97F4A7C15)


def suffix_automaton(words: list[int]) -> tuple[array, array, array]:
    """(lengths, links, prefixes): each state's longest string and suffix link, and the state of each prefix.

    Most states have one transition, kept in two flat arrays; only the others get a table.
    """
    lengths, links, word, target, prefixes = (array("i", x) for x in ([0], [-1], [-1], [0], []))
    more: dict[int, dict[int, int]] = {}
    last = 0
    for c in words:
        state, at = len(lengths), last
        lengths.append(lengths[last] + 1)
        links.append(0)
        word.append(-1)
        target.append(0)
        while at >= 0:
            if word[at] == c:
                old = target[at]
                break
            if word[at] < 0:
                word[at], target[at] = c, state
            elif at not in more:
                more[at] = {c: state}
            elif c in more[at]:
                old = more[at][c]
                break
            else:
                more[at][c] = state
            at = links[at]
        if at >= 0:
            if lengths[old] != lengths[at] + 1:
                clone = len(lengths)
                lengths.append(lengths[at] + 1)
                links.append(links[old])
                word.append(word[old])
                target.append(target[old])
                if old in more:
                    more[clone] = dict(more[old])
                links[old] = clone
                while at >= 0:
                    if word[at] == c and target[at] == old:
                        target[at] = clone
                    elif at in more and more[at].get(c) == old:
                        more[at][c] = clone
                    else:
                        break
                    at = links[at]
                old = clone
            links[state] = old
        prefixes.append(state)
        last = state
    return lengths, links, prefixes


def heavy_paths(lengths: array, links: array) -> list[int]:
    """For each state the top of its heavy path in the tree of suffix links."""
    order = np.argsort(np.frombuffer(lengths, "int32"), kind="stable").tolist()
    sizes, heavy = [1] * len(order), [-1] * len(order)
    for state in reversed(order[1:]):
        parent = links[state]
        sizes[parent] += sizes[state]
        if heavy[parent] < 0 or sizes[state] > sizes[heavy[parent]]:
            heavy[parent] = state
    tops = list(range(len(order)))
    for state in order:
        if heavy[state] >= 0:
            tops[heavy[state]] = tops[state]
    return tops


def runs_of(words: list[int], min_length: int = MIN_LENGTH) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of a sequence, by start, then period."""
    lengths, links, prefixes = suffix_automaton(words)
    tops = heavy_paths(lengths, links)
    # segments of a heavy path, the one nearest to the root last: (length of its lowest state, place)
    paths: dict[int, list[tuple[int, int]]] = {}
    ends: dict[tuple[int, int], int] = {}
    for place, state in enumerate(prefixes, 1):
        below = 0  # newest place met further down, whose longest suffix is already known
        while state > 0:
            top, depth, newest = tops[state], lengths[state], below
            segments = paths.setdefault(top, [])
            while segments:
                longest, before = segments[-1]
                if before != below and place - before <= min(longest, depth):
                    ends[before - min(longest, depth), place - before] = place
                newest = max(newest, before)
                if longest <= depth:
                    segments.pop()
                if longest >= depth:
                    break
            segments.append((depth, place))
            below, state = newest, links[top]
    return sorted((start, end - start, period) for (start, period), end in ends.items() if end - start >= max(min_length, 2 * period))


def candidates(codes: np.ndarray, min_length: int) -> list[tuple[int, int]]:
    """(start, end) of the stretches that can hold runs.

    Half a shortest run of words, at every place of a run, stands again at most half the run away.
    """
    width = max(1, min_length // 2)
    if len(codes) < max(2, min_length):
        return []
    rolling = codes
    for n in range(1, width):
        rolling = rolling[:-1] * _BASE + codes[n:]
    order = np.argsort(rolling, kind="stable")
    same = rolling[order[1:]] == rolling[order[:-1]]
    if not same.any():
        return []
    gap, one, two = np.diff(order)[same], order[:-1][same], order[1:][same]
    nearest = np.full(len(rolling), len(codes))
    nearest[one] = gap
    nearest[two] = np.minimum(nearest[two], gap)
    kept = np.flatnonzero(nearest < len(codes))
    while len(kept):
        first = np.concatenate([[True], np.diff(kept) > width])
        starts, ends = kept[first], kept[np.append(first[1:], True)] + width
        near = 2 * nearest[kept] <= (ends - starts)[np.cumsum(first) - 1]
        if near.all():
            return list(zip(starts.tolist(), ends.tolist()))
        kept = kept[near]
    return []


def examine(text: str | None, min_length: int = MIN_LENGTH) -> tuple[int, list[tuple[int, int, int]], str]:
    """Number of words, runs, and the text without what its runs repeat."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    found = []
    for start, end in candidates(np.fromiter(map(hash, words), "int64", len(words)).view("uint64"), min_length):
        numbers: dict[bytes, int] = {}
        stretch = [numbers.setdefault(word, len(numbers)) for word in words[start:end]]
        found += [(start + at, length, period) for at, length, period in runs_of(stretch, min_length)]
    n_words = len(words)
    if found:
        edges = np.zeros(n_words + 1, "int64")
        for start, length, period in found:
            edges[start + period] += 1
            edges[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
    return n_words, found, b" ".join(words).decode("utf-8", "surrogatepass")


def periodic_runs(docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH) -> DataFrame:
    """Add ``n_words``, ``runs`` (start, length and period in words) and ``collapsed``.

    ``collapsed`` joins by one space the words left when every run keeps its first period only.
    """

    @F.pandas_udf("n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def examined(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [examine(value, min_length) for value in texts]
            yield pd.DataFrame({"n_words": [n for n, _, _ in rows],
                                "runs": [[dict(zip(("start", "length", "period"), run)) for run in found] for _, found, _ in rows],
                                "collapsed": [kept for _, _, kept in rows]})

    # one column takes the struct first and its own field last, so no helper column is added
    return docs.withColumn("collapsed", examined(F.col(text))).withColumns(
        {name: F.col(f"collapsed.{name}") for name in ("n_words", "runs", "collapsed")})
