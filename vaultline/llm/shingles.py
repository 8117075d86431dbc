"""Hashes of words and word shingles, computed on whole Arrow batches with NumPy.

A word is a run of bytes other than ASCII white space, with A-Z lower-cased;
UTF-8 keeps every other character's bytes apart from those, so working on
bytes gives the same words as working on characters.  A document's shingles
are its runs of ``SHINGLE_WORDS`` consecutive words; a shorter document has
one shingle, its whole word sequence, and a document without words has none.
Shingles are 64-bit hashes, the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SHINGLE_WORDS = 5
#: Bytes hashed at once, few enough for a processor's cache; longer texts are cut between words.
CHUNK_BYTES = 1 << 17

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_ROLES = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], dtype=np.uint64)
_LETTER = np.where(_SPACE, 0, _LOWER.astype(np.uint64) + np.uint64(1))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _chunks(text: bytes) -> Iterator[bytes]:
    """The text in pieces of about CHUNK_BYTES that end where a word ends."""
    at = 0
    while len(text) - at > CHUNK_BYTES:
        tail = np.frombuffer(text, dtype=np.uint8, offset=at + CHUNK_BYTES)
        end = len(text)
        for start in range(0, len(tail), 4096):
            if len(found := np.flatnonzero(_SPACE[tail[start : start + 4096]])):
                end = at + CHUNK_BYTES + start + int(found[0])
                break
        yield text[at:end]
        at = end
    yield text[at:] if at else text


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_UP = _powers(_BASE, 4 * CHUNK_BYTES)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), 4 * CHUNK_BYTES)


def _hash_words(buffer: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word in a buffer.

    A word's hash is the polynomial of its letters over a fixed base, taken
    from running sums over the buffer and shifted back by the word's start.
    """
    data = np.frombuffer(b" " + buffer + b" ", dtype=np.uint8)
    blank = _SPACE[data]
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = (_UP, _DOWN) if len(data) <= len(_UP) else (_powers(_BASE, len(data)), _powers(pow(_BASE, -1, 1 << 64), len(data)))
    sums = np.cumsum(_LETTER[data] * up[: len(data)], dtype=np.uint64)
    return starts, mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(texts: list[bytes | None]) -> Iterator[np.ndarray]:
    """The word hashes of each text, in order; None counts as empty."""
    held: list[bytes] = []
    size = 0

    def flush() -> Iterator[np.ndarray]:
        starts, hashes = _hash_words(b"\n".join(held))
        bounds = np.cumsum([0] + [len(t) + 1 for t in held])
        cuts = np.searchsorted(starts, bounds)
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            yield hashes[a:b]

    for text in texts:
        text = text or b""
        if len(text) > CHUNK_BYTES:
            if held:
                yield from flush()
                held, size = [], 0
            yield np.concatenate([_hash_words(piece)[1] for piece in _chunks(text)])
            continue
        held.append(text)
        size += len(text)
        if size >= CHUNK_BYTES:
            yield from flush()
            held, size = [], 0
    if held:
        yield from flush()


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    """The shingles of one document's words, in order, repeats included."""
    n = len(words)
    if n == 0:
        return words
    width = min(n, SHINGLE_WORDS)
    total = np.full(n - width + 1, width, dtype=np.uint64)
    for k in range(width):
        total += words[k : n - width + 1 + k] * _ROLES[k]
    return mix(total)


def distinct(shingles: np.ndarray) -> np.ndarray:
    """Sorted distinct shingles."""
    if len(shingles) < 2:
        return shingles
    ordered = np.sort(shingles)
    return ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])]


def shingle_sets(texts: list[bytes | None]) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text."""
    for words in word_hashes(texts):
        yield distinct(shingle_hashes(words))


class MinHasher:
    """Signatures of ``size`` 32-bit minima, one for each of as many hash functions."""

    def __init__(self, size: int, seed: int = 1):
        draw = np.random.default_rng(seed)
        self.size = size
        self._times = draw.integers(0, 1 << 31, size, dtype=np.uint32) * np.uint32(2) + np.uint32(1)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """The minima over a set of shingles; all ones for an empty set."""
        low = np.full(self.size, 0xFFFFFFFF, dtype=np.uint32)
        values = (shingles >> np.uint64(32)).astype(np.uint32)
        for at in range(0, len(values), 4096):
            part = values[at : at + 4096]
            least = (part[:, None] * self._times).min(axis=0) if len(part) < 1024 else np.multiply.outer(self._times, part).min(axis=1)
            np.minimum(low, least, out=low)
        return low
