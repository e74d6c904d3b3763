"""Removal of repeated passages by a merge sort of suffixes.

Every byte covered by a string of ``length`` bytes that also starts somewhere else, in any text,
is found and can be cut.  Not all suffixes are sorted.  Each window of ``length`` bytes names one
anchor, the least hash of 32 bytes inside it, so equal windows have their anchor at the same
place, and all windows of a text need only about one anchor in 200 bytes.

1. Anchors whose 32 bytes occur once are dropped; a fixed-size bit map tells the others.
2. Each task cuts the text around its other anchors, from the first byte of the anchor's windows
   to the last, sorts the pieces and writes them as front-coded runs: the length shared with the
   piece before, and the rest.  Equal pieces of a run are written once with all their places.
3. Runs are exchanged by anchor and merged with a loser tree that knows how much each piece
   shares with the last one put out, and so never compares known prefixes again.
4. A piece that the merge meets twice repeats as a whole.  Pieces of one anchor that differ are
   compared window by window, by hash.
5. Anchors in more than ``MANY`` places, as of a passage that much of the corpus quotes, are not
   merged.  ``STEP`` neighbouring windows share a core; where a core occurs once, so do its
   windows, and the piece is trimmed to the others.  What is left is spread by content, and the
   windows of pieces that occur once by window hash.  What repeats is joined before each
   exchange, so no task gets an anchor's list.

Texts are read as UTF-8 bytes and matches never cross them.  Defined results: a null text is
empty; repeated rows repeat each other; existing columns with the output names are replaced.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickledger.session import ensure_checkpoint_dir

LENGTH = 400
GRAM = 32
MANY = 4096
STEP = 16
# Pieces whose windows are hashed at a time.
_PIECES = 2000
_BITS = 1 << 24
_ODD = 0x9E3779B97F4A7C15


def window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` values, from hashes of doubled lengths."""
    if len(data) < length:
        return np.empty(0, "uint64")
    part, size, power = data.astype("uint64") + np.uint64(1), 1, _ODD
    out, done = None, 0
    while True:
        if length & size:
            if out is None:
                out, done = part, size
            else:
                n = len(data) - done - size + 1
                out, done = out[:n] * np.uint64(power) + part[done:done + n], done + size
        if done == length:
            out = (out ^ (out >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
            return out ^ (out >> np.uint64(29))
        part = part[:len(part) - size] * np.uint64(power) + part[size:]
        size, power = 2 * size, power * power % (1 << 64)


def anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash, place, first, last): each anchor's hash and place, and the range of windows that name it."""
    grams = window_hashes(np.frombuffer(text, "uint8"), GRAM)
    width, windows = length - GRAM + 1, len(text) - length + 1
    if windows < 1:
        return (np.empty(0, "int64"),) * 4
    # least hash in each window: running minima from both sides of fixed blocks; the place breaks ties
    ranked = np.full(-(-len(grams) // width) * width, np.iinfo("uint64").max, "uint64")
    ranked[:len(grams)] = (grams >> np.uint64(32) << np.uint64(32)) | np.arange(len(grams), dtype="uint64")
    blocks = ranked.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    at = (np.minimum(back[:windows], ahead[width - 1:width - 1 + windows]) & np.uint64(0xFFFFFFFF)).astype("int64")
    first = np.concatenate([[0], np.flatnonzero(np.diff(at)) + 1])
    return grams[at[first]].view("int64"), at[first], first, np.append(first[1:], windows) - 1


def cores(text: bytes, place: np.ndarray, first: np.ndarray, last: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, start, hash) of the bytes that each ``STEP`` neighbouring windows of an anchor share.

    Windows are grouped by their distance from the anchor, so equal windows have equal cores.
    """
    low, high = (place - last) // STEP, (place - first) // STEP
    sizes = high - low + 1
    anchor = np.repeat(np.arange(len(place)), sizes)
    start = place[anchor] - STEP * (np.arange(len(anchor)) - (np.cumsum(sizes) - sizes - low)[anchor])
    return anchor, start, window_hashes(np.frombuffer(text, "uint8"), length - STEP + 1)[start].view("int64")


def _marks(counts: DataFrame, many: int) -> np.ndarray:
    """Two bit maps of fixed size over (hash, n): hashes found more than once, and more than ``many`` times."""
    found = (counts.groupBy("hash").agg(F.sum("n").alias("n")).filter("n > 1")
             .select("n", (F.pmod("hash", F.lit(_BITS)) / 64).cast("int").alias("word"), F.pmod("hash", F.lit(64)).cast("int").alias("bit"))
             .groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"),
                                  F.expr(f"bit_or(if(n > {many}, shiftleft(1L, bit), 0L))").alias("crowded")).toPandas())
    marks = np.zeros((2, _BITS // 64), "int64")
    marks[:, found["word"].to_numpy("int64")] = found["bits"], found["crowded"]
    return marks


def _marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash is in a bit map."""
    place = hashes & (_BITS - 1)
    return (marks[place >> 6] >> (place & 63) & 1).astype(bool)


def shared_length(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix, of which ``known`` bytes need no comparison."""
    end = min(len(a), len(b))
    while known < end:
        x, y = a[known:known + 128], b[known:known + 128]
        if x != y:
            n = min(len(x), len(y))
            gap = int.from_bytes(x[:n], "big") ^ int.from_bytes(y[:n], "big")
            return known + n - (gap.bit_length() + 7) // 8
        known += 128
    return end


def front_coded(pieces: dict[bytes, list]) -> list[tuple[int, bytes, list]]:
    """A sorted run: (length shared with the piece before, the rest, places)."""
    run, last = [], b""
    for piece in sorted(pieces):
        shared = shared_length(last, piece)
        run.append((shared, piece[shared:], pieces[piece]))
        last = piece
    return run


def merge(runs: Iterable[list[tuple[int, bytes, list]]]) -> Iterator[tuple[bytes, list]]:
    """Pieces of all runs in order, equal ones joined.

    In the loser tree each waiting piece has the length it shares with the last piece put out.
    Of two pieces the one that shares more is smaller; only equal lengths need a comparison, and
    it begins after them.
    """
    streams = [iter(run) for run in runs]
    heads: list[bytes | None] = [b""] * len(streams)
    places, shares = [[] for _ in streams], [0] * len(streams)

    def advance(i: int) -> None:
        entry = next(streams[i], None)
        if entry is None:
            heads[i], shares[i] = None, -1
        else:
            shares[i], heads[i], places[i] = entry[0], heads[i][:entry[0]] + entry[1], entry[2]

    def play(a: int, b: int) -> tuple[int, int]:
        """(winner, loser); the loser's share is then with the winner."""
        if shares[a] != shares[b] or shares[a] < 0:
            return (a, b) if shares[a] > shares[b] else (b, a)
        shared = shared_length(heads[a], heads[b], shares[a])
        won, lost = (a, b) if heads[a][shared:shared + 1] <= heads[b][shared:shared + 1] else (b, a)
        shares[lost] = shared
        return won, lost

    n = len(streams)
    for i in range(n):
        advance(i)
        shares[i] = min(shares[i], 0)
    losers, best = [0] * n, [*([0] * n), *range(n)]
    for node in range(n - 1, 0, -1):
        best[node], losers[node] = play(best[2 * node], best[2 * node + 1])
    top = best[1] if n > 1 else 0
    last, found = None, []
    while n and heads[top] is not None:
        if last is not None and shares[top] == len(last) == len(heads[top]):
            found = found + places[top]
        else:
            if last is not None:
                yield last, found
            last, found = heads[top], places[top]
        advance(top)
        node = (top + n) // 2
        while node:
            top, losers[node] = play(top, losers[node])
            node //= 2
    if last is not None:
        yield last, found


def _resolved(pieces: list[tuple[bytes, list]], length: int) -> Iterator[tuple[int, int, int]]:
    """(row, start, end) of the repeated bytes among the pieces of one anchor."""
    if len(pieces) == 1 and len(pieces[0][1]) == 1:
        return
    hashes = [window_hashes(np.frombuffer(piece, "uint8")[8:], length) for piece, _ in pieces]
    values, counts = np.unique(np.concatenate(hashes), return_counts=True)
    for (_, places), own in zip(pieces, hashes):
        again = np.ones(len(own), bool) if len(places) > 1 else counts[np.searchsorted(values, own)] > 1
        edges = np.flatnonzero(np.diff(np.concatenate([[0], again.view("int8"), [0]])))
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
            for row, first in places:
                yield row, first + a, first + b - 1 + length


def _piece(anchor: int, text: bytes, start: int, end: int) -> bytes:
    """Bytes of a text after their anchor's hash, so that pieces of one anchor sort together."""
    return int(anchor).to_bytes(8, "big", signed=True) + text[start:end]


def joined_spans(row: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same bytes with the spans of a row that overlap or touch as one."""
    order = np.lexsort((start, row))
    row, start, end = row[order], start[order], end[order]
    fresh = np.append(True, row[1:] != row[:-1])[:len(row)]
    # each row gets its own stretch of one axis, so that one running maximum serves all
    shift = np.cumsum(fresh) * (int(end.max(initial=0)) + 1)
    reach = np.maximum.accumulate(end + shift)
    fresh[1:] |= (start + shift)[1:] > reach[:-1]
    first = np.flatnonzero(fresh)
    return row[first], start[first], (reach - shift)[np.append(first[1:], len(row))[:len(first)] - 1]


def _asked(pieces: pd.DataFrame, length: int) -> pd.DataFrame:
    """Spans of these pieces that are known to repeat, and their distinct windows.

    A span has ``n`` 0; a text that repeats one line names an anchor in each, and all their spans are joined.
    A window has ``n`` 1 and its place, or ``n`` 2 and no place (``end`` 0) when
    its places are already among the spans.
    """
    data = [piece[8:] for piece in pieces["data"]]
    sizes = np.fromiter(map(len, data), "int64", len(data))
    counts = sizes - length + 1
    begins = np.cumsum(counts) - counts
    piece = np.repeat(np.arange(len(data)), counts)
    offset = np.arange(len(piece)) - begins[piece]
    hashes = window_hashes(np.frombuffer(b"".join(data), "uint8"), length)[(np.cumsum(sizes) - sizes)[piece] + offset]
    _, one, which, often = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    whole = pieces["times"].to_numpy() > 1
    again = whole[piece] | (often[which] > 1)

    places = [np.frombuffer(p, "int64").reshape(-1, 2) for p in pieces["places"]]
    owner = np.repeat(np.arange(len(data)), [len(p) for p in places])
    row, first = np.concatenate(places).T
    of_piece = np.cumsum([0, *map(len, places)])[:-1]
    # pieces found once have one place and runs of repeated windows; the others repeat as a whole
    runs = again & ~whole[piece]
    starts = np.flatnonzero(runs & ((offset == 0) | ~np.roll(runs, 1)))
    ends = np.flatnonzero(runs & ((offset == counts[piece] - 1) | ~np.roll(runs, -1)))
    at, full = of_piece[piece[starts]], whole[owner]
    rows = np.concatenate([row[full], row[at]])
    start = np.concatenate([first[full], first[at] + offset[starts]])
    end = np.concatenate([first[full] + sizes[owner[full]], first[at] + offset[ends] + length])
    rows, start, end = joined_spans(rows, start, end)
    known = pd.DataFrame({"anchor": rows, "window": start, "n": 0, "row": rows, "start": start, "end": end})

    at, settled = of_piece[piece[one]], np.bincount(which, again, len(one)) > 0
    anchor = np.frombuffer(b"".join(p[:8] for p in pieces["data"]), ">i8").astype("int64")
    start = first[at] + offset[one]
    windows = pd.DataFrame({"anchor": anchor[piece[one]], "window": hashes[one].view("int64"), "n": 1 + settled,
                            "row": row[at], "start": start, "end": np.where(settled, 0, start + length)})
    return pd.concat([known, windows])


def _spread(rows: DataFrame, chosen, length: int) -> DataFrame:
    """(row, start, end) of the repeated bytes at the anchors that ``chosen`` gives, each with many places."""

    def core_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [cores(data, *where, length)[2] for _, data, _, *where in chosen(batch)]
            values, counts = np.unique(np.concatenate([np.empty(0, "int64"), *found]), return_counts=True)
            yield pd.DataFrame({"hash": values, "n": counts})

    sent = rows.sparkSession.sparkContext.broadcast(_marks(rows.mapInPandas(core_counts, "hash long, n long"), 1)[0])

    def distinct_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pieces: dict[bytes, list] = {}
            for row, data, found, place, first, last in chosen(batch):
                anchor, start, core = cores(data, place, first, last, length)
                again = _marked(sent.value, core)
                low, high = np.full(len(found), len(data)), np.full(len(found), -1)
                np.minimum.at(low, anchor[again], start[again] - STEP + 1)
                np.maximum.at(high, anchor[again], start[again])
                low, high = np.maximum(low, first), np.minimum(high, last)
                for i in np.flatnonzero(low <= high).tolist():
                    pieces.setdefault(_piece(found[i], data, low[i], high[i] + length), []).append((row, int(low[i])))
            yield pd.DataFrame({"piece": [blake2b(p, digest_size=16).digest() for p in pieces], "n": [len(p) for p in pieces.values()],
                                "data": list(pieces), "places": [np.array(p, "int64").tobytes() for p in pieces.values()]})

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), _PIECES):
                yield _asked(batch.iloc[i:i + _PIECES], length)

    pieces = (rows.mapInPandas(distinct_pieces, "piece binary, n long, data binary, places binary")
              .withColumn("times", F.sum("n").over(Window.partitionBy("piece"))).select("times", "data", "places"))
    asked = pieces.mapInPandas(windows, "anchor long, window long, n long, row long, start long, end long")
    return (asked.withColumn("times", F.sum("n").over(Window.partitionBy("anchor", "window")))
            .filter("end > 0 and (n = 0 or times > 1)").select("row", "start", "end"))


def repeated(docs: DataFrame, text: str = "text", key: str = "doc_id", length: int = LENGTH, many: int = MANY) -> DataFrame:
    """(row, spans): for each text with repeated passages, their byte ranges; ``row`` is ``row_key``."""
    spark = docs.sparkSession

    @F.pandas_udf("array<long>")
    def anchor_hashes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([anchors((t or "").encode(), length)[0] for t in texts], dtype=object)

    marks = _marks(docs.select(F.explode(anchor_hashes(F.col(text))).alias("hash"), F.lit(1).alias("n")), many)
    sent, targets = spark.sparkContext.broadcast(marks), 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def chosen(batch: pd.DataFrame, crowded: bool = True) -> Iterator[tuple]:
        """(row, text, hash, place, first, last) with the repeated anchors in many places, or the others."""
        for row, value in zip(batch["row"].tolist(), batch["text"]):
            data = (value or "").encode()
            found = anchors(data, length)
            often, many_places = (_marked(part, found[0]) for part in sent.value)
            wanted = many_places if crowded else often & ~many_places
            if wanted.any():
                yield row, data, *(part[wanted] for part in found)

    def sort_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            runs: dict[int, dict[bytes, list]] = {}
            for row, data, found, _, first, last in chosen(batch, False):
                for anchor, a, b in zip(found.tolist(), first.tolist(), last.tolist()):
                    runs.setdefault(anchor % targets, {}).setdefault(_piece(anchor, data, a, b + length), []).append((row, a))
            yield pd.DataFrame({"target": list(runs), "run": [pickle.dumps(front_coded(p)) for p in runs.values()]})

    def merge_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs = [pickle.loads(run) for batch in batches for run in batch["run"]]
        spans = []
        for _, pieces in groupby(merge(runs), key=lambda piece: piece[0][:8]):
            spans.extend(_resolved(list(pieces), length))
            if len(spans) > 100_000:
                yield pd.DataFrame(spans, columns=["row", "start", "end"])
                spans = []
        yield pd.DataFrame(spans, columns=["row", "start", "end"]).astype("int64")

    rows = docs.select(row_key(key, text).alias("row"), F.col(text).alias("text"))
    spans = (rows.mapInPandas(sort_pieces, "target int, run binary").repartition("target")
             .mapInPandas(merge_runs, "row long, start long, end long"))
    if marks[1].any():
        spans = spans.unionByName(_spread(rows, chosen, length))
    return spans.groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def row_key(key: str, text: str):
    """One number for a row's id and text."""
    return F.xxhash64(F.col(key), F.col(text))


def cut(docs: DataFrame, text: str = "text", key: str = "doc_id", length: int = LENGTH, many: int = MANY) -> DataFrame:
    """Add ``kept`` (the remaining bytes), ``n_removed`` and ``n_spans`` (bytes and runs cut out)."""
    ensure_checkpoint_dir(docs.sparkSession)
    found = repeated(docs, text, key, length, many).withColumnRenamed("row", "repeated_row")

    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    def without(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, spans in batches:
            out = []
            for value, own in zip(texts, spans):
                data, kept, at, runs, end = (value or "").encode(), [], 0, 0, -1
                for start, stop in sorted((s["start"], s["end"]) for s in (own if own is not None else ())):
                    runs += start > end
                    kept.append(data[at:max(at, start)])
                    at = end = max(at, stop)
                kept = b"".join([*kept, data[at:]])
                out.append((kept, len(data) - len(kept), runs))
            yield pd.DataFrame(out, columns=["kept", "n_removed", "n_spans"])

    joined = docs.join(found, row_key(key, text) == F.col("repeated_row"), "left")
    return (joined.withColumn("kept", without(F.col(text), F.col("spans"))).drop("repeated_row", "spans")
            .withColumns({"n_removed": F.col("kept.n_removed"), "n_spans": F.col("kept.n_spans"), "kept": F.col("kept.kept")}))
