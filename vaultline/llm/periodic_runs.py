"""Periodic runs: passages that repeat a short stretch of words over and over.

A run repeats its period at least four times, so each of its words occurs at
least as often inside it.  Words that are rarer than that within the segment
they stand in belong to no run and split the segment; counting starts again
within the parts until nothing changes.  What survives is scanned for every
lag: a segment is cut into blocks as long as the lag, and only where two
neighbouring blocks are equal are words compared to find the run's two ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from vaultline.llm.tables import utf8

#: A run has at least so many words, and holds its period at least so many times.
LEAST_WORDS, LEAST_REPEATS = 6, 4
#: Recounting reads each word so many times on average; texts built to split ever
#: so slowly go on to the scan with the segments reached, which finds the same runs.
RECOUNTS = 64
_BASE = 0x9E3779B97F4A7C15


def word_codes(words: list[bytes]) -> np.ndarray:
    """A number for each word, equal for equal words."""
    places = {word: k for k, word in enumerate(dict.fromkeys(words))}
    return np.fromiter(map(places.__getitem__, words), np.int64, len(words))


def split_by_frequency(codes: np.ndarray) -> list[tuple[int, int]]:
    """The segments (start, end) in which every word occurs often enough to join a run."""
    segments, done, budget = [(0, len(codes))], [], RECOUNTS * len(codes)
    while segments:
        segments = [s for s in segments if s[1] - s[0] >= LEAST_WORDS]
        starts, ends = (np.array(x, dtype=np.int64) for x in (zip(*segments, strict=True) if segments else ((), ())))
        sizes = ends - starts
        budget -= int(sizes.sum())
        if not segments or budget < 0:
            return sorted(done + segments)
        owner = np.repeat(np.arange(len(segments)), sizes)
        places = np.arange(len(owner)) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        _, kind, counts = np.unique(owner * (int(codes.max()) + 1) + codes[places], return_inverse=True, return_counts=True)
        rare = counts[kind] < LEAST_REPEATS
        touched = np.zeros(len(segments), dtype=bool)
        touched[owner[rare]] = True
        done += [s for s, t in zip(segments, touched.tolist(), strict=True) if not t]
        keep = ~rare & touched[owner]
        kept, of = places[keep], owner[keep]
        cuts = np.flatnonzero((np.diff(kept) != 1) | (np.diff(of) != 0)) + 1
        edges = [0, *cuts.tolist(), len(kept)] if len(kept) else [0]
        segments = [(int(kept[a]), int(kept[b - 1]) + 1) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return sorted(done)


@cache
def _letters(size: int) -> np.ndarray:
    """Random odd multipliers, one for each word code below ``size`` (a power of two)."""
    return np.random.default_rng(7).integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _same_ahead(one: np.ndarray, other: np.ndarray) -> int:
    """How many leading elements two arrays have in common."""
    size, at, step = min(len(one), len(other)), 0, 64
    while at < size:
        differ = np.flatnonzero(one[at : min(size, at + step)] != other[at : min(size, at + step)])
        if len(differ):
            return at + int(differ[0])
        at, step = at + step, 4 * step
    return size


def scan_lags(codes: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """The runs (start, length, period) of a segment, by rising period."""
    n = len(codes)
    if n < LEAST_WORDS:
        return
    letters = _letters(1 << int(codes.max()).bit_length())[codes]
    powers = np.full(n, _BASE, dtype=np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters * powers, dtype=np.uint64)])
    reach = np.zeros(n, dtype=np.int64)  # for each word the furthest end of the runs found that hold it
    for lag in range(1, n // LEAST_REPEATS + 1):
        edges = sums[::lag]
        blocks = edges[1:] - edges[:-1]
        equal = np.flatnonzero(blocks[1:] == blocks[:-1] * powers[lag]) * lag
        if not len(equal):
            continue
        # Inside a run found before, a longer lag is only a multiple of its period.
        passed = 0
        for at in equal[reach[equal] < equal + 2 * lag].tolist():
            if at < passed:
                continue
            ahead = _same_ahead(codes[at:], codes[at + lag :])
            start = at - _same_ahead(codes[:at][::-1], codes[: at + lag][::-1][:at])
            passed, end = at + ahead + 1, at + ahead + lag
            if end - start >= max(LEAST_WORDS, LEAST_REPEATS * lag) and reach[start] < end:
                reach[start:end] = np.maximum(reach[start:end], end)
                yield start, end - start, lag


def periodic_runs(codes: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of a text's word codes, by start, then period."""
    if not len(codes):
        return []
    found = []
    for start, end in split_by_frequency(codes):
        _, own = np.unique(codes[start:end], return_inverse=True)
        found += [(start + at, length, period) for at, length, period in scan_lags(own)]
    return sorted(found, key=lambda run: (run[0], run[2]))


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words, each run reduced to its first period."""
    if not runs:
        return words
    keep = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return [words[i] for i in np.flatnonzero(keep).tolist()]


def collapse_runs(text: str | Column) -> Column:
    """The periodic runs of a whole text, and the text with each of them said once.

    Words are what stands between ASCII white space, compared as they are.  A
    run is a stretch of words with smallest period q that is at least 6 words
    and 4 q long and can't be made longer.  Returns a struct: ``runs``, an
    array of (start, length, period) in words from 0, by start and period, and
    ``text``, the words outside runs or in a run's first period, joined by one
    space.  NULL, empty and blank texts have no runs and an empty ``text``.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    @F.arrow_udf("struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,text:string>")
    def collapse(texts: pa.Array) -> pa.Array:
        runs, kept = [], []
        for text in utf8(texts):
            words = (text or b"").split()
            found = periodic_runs(word_codes(words))
            runs.append([dict(zip(("start", "length", "period"), r, strict=True)) for r in found])
            kept.append(b" ".join(without_repeats(words, found)).decode("utf-8", "replace"))
        return pa.StructArray.from_arrays([pa.array(runs, pa.list_(run)), pa.array(kept, pa.string())], ["runs", "text"])

    return collapse(text)
