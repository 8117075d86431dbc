"""A compressed index of passages, searched backwards: an FM-index over words.

The passages' suffixes are sorted; the word before each suffix, in that order,
is kept in a wavelet tree (levels of bits with running counts), and the text
itself isn't needed any more.  A search reads a text from its end: one step
narrows the range of suffixes that start with the words read so far to those
preceded by the next word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


class WaveletTree:
    """How often a symbol occurs before a place, for a fixed sequence of small integers."""

    def __init__(self, symbols: np.ndarray, largest: int):
        self.levels = []
        for level in reversed(range(int(largest).bit_length())):
            ones = (symbols >> level & 1).astype(bool)
            padded = np.zeros(-(-(len(symbols) + 1) // 64) * 64, dtype=bool)
            padded[: len(symbols)] = ones
            words = np.packbits(padded, bitorder="little").view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)[:-1]])
            self.levels.append((level, words, before, len(symbols) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        #: Where each symbol's occurrences begin once all levels are sorted.
        self.starts = self._walk(np.arange(largest + 1), np.zeros(largest + 1, dtype=np.int64))

    def _walk(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        for level, words, before, zeros in self.levels:
            block, bit = places >> 6, (places & 63).astype(np.uint64)
            ones = before[block] + np.bitwise_count(words[block] & ((np.uint64(1) << bit) - np.uint64(1)))
            places = np.where(symbols >> level & 1, zeros + ones, places - ones)
        return places

    def count(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        return self._walk(symbols, places) - self.starts[symbols]


class PassageIndex:
    """Index of passages for matches of ``window`` words (2 or more).

    ``codes`` holds the passages' words as positive integers, a 0 after each
    passage; ``owners`` an integer for each place, the document it comes from.
    """

    def __init__(self, codes: np.ndarray, owners: np.ndarray, window: int):
        self.window = window
        # Suffixes are sorted by their first 1, 2, 4, ... words, until these cover a window.
        rank, size = codes, 1
        while size < window:
            half, reach = rank, size
            pairs = rank * (int(rank.max(initial=0)) + 1) + self._from(rank, np.arange(len(rank)) + size)
            order = np.argsort(pairs, kind="stable")
            rank = np.empty_like(order)
            rank[order] = np.cumsum(np.diff(pairs[order], prepend=pairs[order[:1]]) != 0)
            size *= 2

        def ranges(length: int) -> np.ndarray:
            """First places of the runs of suffixes that share ``length`` words."""
            one, other = half[order], self._from(half, order + length - reach)
            return np.flatnonzero(np.concatenate([[True], (one[1:] != one[:-1]) | (other[1:] != other[:-1])]))

        whole, shorter = ranges(window), ranges(window - 1)
        #: The smallest owner among equal windows, and the range that shares all but a window's last word.
        self._owner = np.repeat(np.minimum.reduceat(owners[order], whole), np.diff(whole, append=len(codes)))
        self._low = np.repeat(shorter, np.diff(shorter, append=len(codes)))
        self._high = np.repeat(np.append(shorter[1:], len(codes)), np.diff(shorter, append=len(codes)))
        self._before = np.concatenate([[0], np.cumsum(np.bincount(codes))])
        self._tree = WaveletTree(codes[order - 1], int(codes.max()))

    @staticmethod
    def _from(rank: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Ranks at places, 0 beyond the end."""
        return np.where(places < len(rank), rank[np.minimum(places, len(rank) - 1)], 0)

    def first_owners(self, texts: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Stream texts, slices of an array of the index's codes, through the index, all of them at once.

        Yields (places, owners): where windows begin that the index holds, and the smallest owner of each.
        """
        # Each text has a match texts[at:end], shared by the suffixes from low to high.
        at, low, high = ends.copy(), np.zeros(len(ends), dtype=np.int64), np.full(len(ends), len(self._low), dtype=np.int64)
        while len(at):
            at = at - 1
            words = texts[at]
            low, high = (self._before[words] + self._tree.count(words, x) for x in (low, high))
            lost = np.flatnonzero(low >= high)
            if len(lost):  # no window holds this match: begin again, one word further left
                ends = ends.copy()
                ends[lost] -= 1
                at[lost], low[lost], high[lost] = ends[lost], 0, len(self._low)
            full = np.flatnonzero(ends - at == self.window)
            if len(full):
                yield at[full], self._owner[low[full]]
                ends = ends.copy()
                ends[full] -= 1
                low[full], high[full] = self._low[low[full]], self._high[low[full]]
            live = ends - starts >= self.window
            starts, ends, at, low, high = starts[live], ends[live], at[live], low[live], high[live]
