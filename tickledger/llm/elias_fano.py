"""Sorted whole numbers in few bits, searched without unpacking them.

A number is cut into low bits, stored as they are, and a high part, stored in unary: a one for each
number and a zero for each step of the high part.  ``count`` numbers up to ``last`` take about
2 + log2(last / count) bits each.  All methods take and return numpy arrays.
"""

from __future__ import annotations

import mmap

import numpy as np

_WORD = 64


def mapped(arrays: list[np.ndarray]) -> list[np.ndarray]:
    """The arrays side by side in one memory map, as views."""
    sizes = [-(-a.nbytes // 8) * 8 for a in arrays]
    room, views, at = mmap.mmap(-1, max(8, sum(sizes))), [], 0
    for array, size in zip(arrays, sizes):
        view = np.frombuffer(room, array.dtype, len(array), at)
        view[:] = array
        views.append(view)
        at += size
    return views


def _select(words: np.ndarray, before: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Place of the one with each rank; ``before`` counts the ones in front of each word."""
    word = np.searchsorted(before, rank, "right") - 1
    bits, left, place = words[word], rank - before[word], word * _WORD
    for width in (32, 16, 8, 4, 2, 1):
        lower = np.bitwise_count(bits & np.uint64((1 << width) - 1)).astype("int64")
        beyond = left >= lower
        left -= lower * beyond
        bits = np.where(beyond, bits >> np.uint64(width), bits)
        place += width * beyond
    return place


class EliasFano:
    """A sorted sequence of non-negative 64-bit integers, repeats allowed."""

    def __init__(self, values: np.ndarray):
        values = np.asarray(values, "int64")
        self.count = len(values)
        last = int(values[-1]) if self.count else 0
        self._low = max(0, (last // max(1, self.count)).bit_length() - 1)
        high = values >> self._low
        self._top = int(high[-1]) if self.count else 0

        flags = np.zeros(-(-(self.count + self._top + 2) // _WORD) * _WORD, "uint8")
        flags[high + np.arange(self.count)] = 1
        unary = np.packbits(flags, bitorder="little").view("<u8").astype("uint64")
        ones = np.concatenate([[0], np.cumsum(np.bitwise_count(unary), dtype="int64")[:-1]])

        # low bits lie end to end; a number may begin in one word and end in the next
        low = np.zeros(self.count * self._low // _WORD + 2, "uint64")
        if self._low and self.count:
            part = (values & ((1 << self._low) - 1)).astype("uint64")
            at = np.arange(self.count) * self._low
            word, shift = at // _WORD, (at % _WORD).astype("uint64")
            first = np.flatnonzero(np.diff(word, prepend=-1))
            low[word[first]] = np.bitwise_or.reduceat(part << shift, first)
            low[word[first] + 1] |= np.bitwise_or.reduceat(np.where(shift > 0, part >> (np.uint64(_WORD) - shift), np.uint64(0)), first)
        self._unary, self._ones, self._lows = mapped([unary, ones, low])

    def _low_part(self, index: np.ndarray) -> np.ndarray:
        at = index * self._low
        word, shift = at // _WORD, (at % _WORD).astype("uint64")
        after = np.where(shift > 0, self._lows[word + 1] << (np.uint64(_WORD) - shift), np.uint64(0))
        return ((self._lows[word] >> shift | after) & np.uint64((1 << self._low) - 1)).astype("int64")

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        """The numbers at these places."""
        return _select(self._unary, self._ones, index) - index << self._low | self._low_part(index)

    def successor(self, values: np.ndarray) -> np.ndarray:
        """Place of the first number not below each value; ``count`` if there is none."""
        if not self.count:
            return np.zeros(len(values), "int64")
        high = np.minimum(values >> self._low, self._top + 1)
        zeros = np.arange(len(self._ones)) * _WORD - self._ones

        def upto(step: np.ndarray) -> np.ndarray:
            """How many numbers have at most this high part."""
            return _select(~self._unary, zeros, np.maximum(step, 0)) - step

        begin = np.where(high > 0, upto(high - 1), 0)
        end = np.where(high > self._top, begin, upto(np.minimum(high, self._top)))
        low = values & ((1 << self._low) - 1)
        for _ in range(int((end - begin).max(initial=0)).bit_length()):
            middle = (begin + end) // 2
            below = (begin < end) & (self._low_part(np.minimum(middle, self.count - 1)) < low)
            begin, end = np.where(below, middle + 1, begin), np.where(below, end, np.minimum(middle, end))
        return begin

    def find(self, values: np.ndarray) -> np.ndarray:
        """Place of each value, -1 if it is not there."""
        at = self.successor(values)
        there = at < self.count
        there[there] = self[at[there]] == values[there]
        return np.where(there, at, -1)
