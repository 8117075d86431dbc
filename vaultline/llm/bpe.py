"""Byte-pair encoding and decoding with the word-based vocabulary file of a public tokenizer.

The file (JSON) lists tokens, merges in order of rank, and special tokens.
Text is normalised to composed, lower-cased characters and cut into words;
each word's UTF-8 bytes are merged into tokens, the last of which carries an
end-of-word mark.  White space is not encoded.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import unicodedata
from array import array

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.tables import utf8

#: Contractions, letters, single digits, other marks: the words of this kind of vocabulary.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
END_OF_WORD = "</w>"
#: A word of more parts than this is merged through a heap, whose cost grows more slowly.
SHORT_WORD = 64
#: Words whose tokens a task remembers.
CACHED_WORDS = 400_000
NO_RANK = 1 << 60


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in vocabularies of this kind."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class Tokenizer:
    """Encoder and decoder for one vocabulary; also a cache from words to their tokens."""

    def __init__(self, spec: dict):
        vocab = dict(spec["model"]["vocab"])
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: name for name, i in (vocab | special).items()}
        self.special = special
        self._special = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self._inner = [vocab[c] for c in byte_letters()]
        self._last = [vocab[c + END_OF_WORD] for c in byte_letters()]
        self.merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.merges.setdefault((vocab[left], vocab[right]), (rank, vocab[left + right]))
        self._cache: dict[str, bytes] = {}

    def _merge_short(self, parts: list[int]) -> list[int]:
        """Merge by a contiguous array of the ranks of adjacent parts.

        The lowest rank (the leftmost of equals) names the boundary to
        delete; then only the two neighbouring ranks are looked up again.
        """
        rank = lambda i: self.merges.get((parts[i], parts[i + 1]), (NO_RANK,))[0]
        ranks = [rank(i) for i in range(len(parts) - 1)]
        while ranks and (least := min(ranks)) < NO_RANK:
            i = ranks.index(least)
            parts[i : i + 2] = [self.merges[parts[i], parts[i + 1]][1]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank(i - 1)
            if i < len(ranks):
                ranks[i] = rank(i)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same merges in the same order, with a heap of boundaries and linked parts."""
        n = len(parts)
        after, before, live = [*range(1, n), -1], [-1, *range(n - 1)], [True] * n
        heap = [(m[0], i, parts[i], parts[i + 1]) for i in range(n - 1) if (m := self.merges.get((parts[i], parts[i + 1])))]
        heapq.heapify(heap)
        while heap:
            _, i, left, right = heapq.heappop(heap)
            j = after[i]
            if not live[i] or j < 0 or parts[i] != left or parts[j] != right:
                continue
            parts[i], live[j], after[i] = self.merges[left, right][1], False, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for a in (before[i], i):
                if a >= 0 and after[a] >= 0 and (m := self.merges.get((parts[a], parts[after[a]]))):
                    heapq.heappush(heap, (m[0], a, parts[a], parts[after[a]]))
        return [p for p, there in zip(parts, live, strict=True) if there]

    def _encode_word(self, word: str) -> bytes:
        data = word.encode("utf-8", "surrogatepass")
        parts = [self._inner[b] for b in data]
        parts[-1] = self._last[data[-1]]
        ids = array("I", self._merge_short(parts) if len(parts) <= SHORT_WORD else self._merge_long(parts)).tobytes()
        if len(data) <= SHORT_WORD:
            if len(self._cache) >= CACHED_WORDS:
                self._cache.clear()
            self._cache[word] = ids
        return ids

    def _encode_plain(self, text: str) -> list[bytes]:
        if not text.isascii():
            # Characters are lower-cased one by one, so a capital sigma never becomes a final one.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        known, new = self._cache.get, self._encode_word
        return [known(word) or new(word) for word in WORDS.findall(text.lower())]

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a text; a special token's name in the text becomes that token."""
        if not text:
            return np.zeros(0, dtype="<u4")
        pieces = self._special.split(text) if self._special else [text]
        out: list[bytes] = []
        for piece in pieces:
            if piece in self.special:
                out.append(array("I", [self.special[piece]]).tobytes())
            elif piece:
                out += self._encode_plain(piece)
        return np.frombuffer(b"".join(out), dtype="<u4")

    def decode(self, ids: np.ndarray) -> str:
        """Token names joined by spaces, as a vocabulary without decoding rules has it; unknown ids are skipped."""
        names = self.names
        return " ".join([names[i] for i in ids.tolist() if i in names])


class SharedTokenizer:
    """A vocabulary read once by the driver and sent to every executor; files have a few MB."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as file:
            self._spec = spark.sparkContext.broadcast(json.load(file))
        self._made: Tokenizer | None = None

    def __getstate__(self) -> dict:
        return {"_spec": self._spec, "_made": None}

    def get(self) -> Tokenizer:
        if self._made is None:
            self._made = Tokenizer(self._spec.value)
        return self._made


def default_vocabulary() -> str:
    """The word-based vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_ids(shared: SharedTokenizer, text: str | Column) -> Column:
    """array<int> of a text's token ids; NULL and empty texts have none."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        tokenizer = shared.get()
        ids = [tokenizer.encode(t.decode("utf-8", "replace") if t else "") for t in utf8(texts)]
        offsets = np.cumsum([0] + [len(x) for x in ids])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([np.zeros(0, "<u4"), *ids]).astype(np.int32), pa.int32()))

    return encode(text)


def round_trip(shared: SharedTokenizer, text: str | Column) -> Column:
    """n_tokens, ids_sha256 (ids as little-endian 32-bit integers) and decoded_sha256 of a text."""

    @F.arrow_udf("struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>")
    def digests(texts: pa.Array) -> pa.Array:
        tokenizer, rows = shared.get(), []
        for text in utf8(texts):
            ids = tokenizer.encode(text.decode("utf-8", "replace") if text else "")
            decoded = tokenizer.decode(ids).encode("utf-8")
            rows.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(decoded).hexdigest()))
        count, ids, decoded = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(count, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())], ["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(text)
