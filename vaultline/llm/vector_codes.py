"""Vector compression by product quantization, in exact integer arithmetic.

Vectors of integers are cut into equal parts; every part is replaced by the
number of the nearest entry in the codebook of its position.  Codebooks start
from the first vectors and are refined in rounds: each task adds up the parts
that it assigns, and only these sums, a few for each entry, are shuffled.

Distances come from matrix products.  Floating-point products are only exact
below 2^53, so integers are split into limbs small enough for that; the limbs'
products are put together again in 64-bit integers.  Ties are therefore real
ties, and the same vectors get the same codes on every machine.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Parts of a vector, entries of a codebook, and times that entries are replaced.
PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Components beyond this size count as this large, so that squared distances fit 64 bits.
LARGEST = 1 << 24
#: Vectors compared with the codebooks at once.
ROWS_AT_ONCE = 2048


def limb_bits(size: int, width: int) -> int:
    """Bits of a limb whose products, added up over ``width`` places, stay below 2^53."""
    return min(size, (53 - max(1, width).bit_length()) // 2)


def exact_products(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """``left @ right`` for stacks of int64 matrices of components below 2^size in absolute value.

    A number is the sum of its limbs, each but the last (which keeps the sign)
    from 0 to 2^bits - 1, shifted by their places.
    """
    bits = limb_bits(size, left.shape[-1])

    def limbs(x: np.ndarray) -> list[np.ndarray]:
        places = range(0, size, bits)
        return [(x >> at if at == places[-1] else x >> at & ((1 << bits) - 1)).astype(np.float64) for at in places]

    total = np.zeros((*left.shape[:-1], right.shape[-1]), dtype=np.int64)
    others = limbs(right)
    for i, one in enumerate(limbs(left)):
        for j, other in enumerate(others):
            total += (one @ other).astype(np.int64) << bits * (i + j)
    return total


@dataclass
class Codebooks:
    """``entries``: an int64 array of parts x entries x components of a part."""

    entries: np.ndarray

    def cut(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors (rows) as parts x rows x components."""
        return vectors.reshape(len(vectors), len(self.entries), -1).transpose(1, 0, 2)

    def assign(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first nearest entry of every part, and its squared distance."""
        size = int(max(np.abs(parts).max(initial=1), np.abs(self.entries).max(initial=1))).bit_length()
        nearness = (self.entries**2).sum(axis=2)[:, None, :] - 2 * exact_products(parts, self.entries.transpose(0, 2, 1), size)
        codes = nearness.argmin(axis=2)
        return codes, np.take_along_axis(nearness, codes[:, :, None], axis=2)[:, :, 0] + (parts**2).sum(axis=2)

    def digest(self) -> str:
        """SHA-256 of all components in order, as decimals joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def usable(vector: str) -> Column:
    """Whether a vector is there and all its components are finite."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))), F.lit(False))


def _integers(column: pa.Array, width: int) -> np.ndarray:
    """Each component x as floor(256 x), in rows of ``width``; zeros follow a shorter vector."""
    sizes = np.diff(column.offsets.to_numpy())
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * 256)
    rows = np.zeros((len(column), width), dtype=np.int64)
    rows[np.arange(width) < sizes[:, None]] = np.clip(values, -LARGEST, LARGEST)
    return rows


def _blocks(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    for at in range(0, len(column), ROWS_AT_ONCE):
        yield _integers(column.slice(at, ROWS_AT_ONCE), width)


def _refined(vectors: DataFrame, books: Codebooks, width: int) -> Codebooks:
    """Every entry replaced by the floor of the mean of the parts assigned to it; unused entries stay."""
    shape = books.entries.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(shape[0] * shape[1], dtype=np.int64), np.zeros((shape[0] * shape[1], shape[2]), dtype=np.int64)
        for batch in batches:
            for rows in _blocks(batch["vector"], width):
                parts = books.cut(rows)
                slots = (books.assign(parts)[0] + np.arange(shape[0])[:, None] * shape[1]).ravel()
                order, whole = np.argsort(slots, kind="stable"), parts.reshape(-1, shape[2])
                used, first, n = np.unique(slots[order], return_index=True, return_counts=True)
                counts[used] += n
                sums[used] += np.add.reduceat(whole[order], first, axis=0)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"slot": used, "n": counts[used], "sums": pa.array(list(sums[used]), pa.list_(pa.int64()))})

    totals = [F.sum(F.col("sums")[k].cast("decimal(38,0)")).alias(f"s{k}") for k in range(shape[2])]
    added = vectors.select("vector").mapInArrow(add_up, "slot long, n long, sums array<long>").groupBy("slot").agg(F.sum("n").alias("n"), *totals)
    entries = books.entries.reshape(-1, shape[2]).copy()
    for slot, n, *sums in added.collect():  # a row for each codebook entry at most
        entries[slot] = [int(s) // n for s in sums]
    return Codebooks(entries.reshape(shape))


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks | None:
    """Codebooks for ``vectors`` (vec_id, vector), or None if none is usable.

    They start as the parts of the ``entries`` vectors of smallest vec_id
    (NULL ids come last, rows of one id in order of their components) and are
    refined ``rounds`` times over all vectors.
    """
    vectors = vectors.where(usable("vector")).select("vec_id", "vector")
    longest = vectors.agg(F.max(F.size("vector"))).first()[0]
    if longest is None:
        return None
    width = max(parts, -(-longest // parts) * parts)
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).toArrow()["vector"].combine_chunks()
    start = _integers(first, width).reshape(len(first), parts, -1).transpose(1, 0, 2)
    books = Codebooks(np.ascontiguousarray(start))
    for _ in range(rounds):
        books = _refined(vectors, books, width)
    return books


def encode_vectors(books: Codebooks, vector: str | Column) -> Column:
    """A vector's code and error, for vectors that :func:`usable` accepts and no longer than those fitted.

    A struct: ``code``, two hexadecimal digits (more for over 256 entries) for
    each part, and ``error``, the squared distance to the entries they name.
    """
    width = books.entries.shape[0] * books.entries.shape[2]
    digits = max(2, -(-(books.entries.shape[1] - 1).bit_length() // 4))

    @F.arrow_udf("struct<code:string,error:bigint>")
    def encode(column: pa.Array) -> pa.Array:
        names, codes, errors = np.array([f"{k:0{digits}x}" for k in range(books.entries.shape[1])]), [], []
        for rows in _blocks(column, width):
            best, away = books.assign(books.cut(rows))
            codes += ["".join(row) for row in names[best.T].tolist()]
            errors += away.sum(axis=0).tolist()
        return pa.StructArray.from_arrays([pa.array(codes, pa.string()), pa.array(errors, pa.int64())], ["code", "error"])

    return encode(vector)
