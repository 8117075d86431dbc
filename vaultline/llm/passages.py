"""Removal of passages that an earlier document has already said.

1. Of documents with the same words only the first needs comparing.
2. Every window of words has an anchor, the least hash among its word groups, so
   equal windows have equal anchors.  Only stretches around anchors that
   several documents share go on; all other text stays where it is.
3. Equal stretches collapse, and those of one anchor meet in one shard.  A
   shard's task indexes its stretches (see ``passage_index``) and streams them
   through the index, which tells the first document with each window.
4. An anchor in more stretches than an index should hold, as at the edge of a
   notice that very many documents bear, has the digests of its single windows
   compared in a distributed aggregation instead.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.llm.bloom import possible_hits, with_possible_hit
from vaultline.llm.passage_index import PassageIndex
from vaultline.llm.shingles import mix, word_hashes
from vaultline.llm.tables import utf8
from vaultline.sources.run_tables import RunTables

#: Different stretches that one index holds on average, and the most that one anchor may bring to it.
STRETCHES = 1 << 13
_STEP = np.uint64(0x9E3779B97F4A7C15)


def window_anchors(words: np.ndarray, window: int) -> np.ndarray:
    """The anchor of each window of a text's word hashes, in order."""
    if len(words) < window:
        return np.zeros(0, dtype=np.uint64)
    groups, size = words, 1
    while 8 * size <= window:  # groups of an eighth to a quarter of a window
        groups = mix(groups[:-size] * _STEP + groups[size:])
        size *= 2
    least, covered, places = groups, 1, window - size + 1
    while covered < places:
        step = min(covered, places - covered)
        least = np.minimum(least[: len(least) - step], least[step:])
        covered += step
    return least


def _stretches(anchors: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last window, the latter excluded, of each row of neighbouring windows with one anchor; ``window`` of them at most."""
    edges = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1], [True]]))
    long = np.flatnonzero(np.diff(edges) > window)
    if len(long):  # a text that repeats itself
        edges = np.unique(np.concatenate([edges, *[np.arange(edges[k], edges[k + 1], window) for k in long]]))
    return edges[:-1], edges[1:]


def _prints(window: int):
    @F.arrow_udf("struct<n_words:bigint,print:binary,anchors:array<bigint>>")
    def prints(texts: pa.Array) -> pa.Array:
        data = utf8(texts)
        counts, digests, anchors = [], [], []
        for text, hashes in zip(data, word_hashes(data), strict=True):
            counts.append(len(hashes))
            digests.append(hashlib.blake2b(b" ".join((text or b"").split()), digest_size=16).digest() if len(hashes) >= window else None)
            anchors.append(np.unique(window_anchors(hashes, window)).view(np.int64))
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.array(anchors, pa.list_(pa.int64()))], ["n_words", "print", "anchors"])

    return prints


def _cut(window: int):
    """Stretches around shared anchors: first word, words, anchor, digest and the words themselves."""

    @F.arrow_udf("array<struct<at:int,words:int,anchor:bigint,digest:binary,stretch:binary>>")
    def cut(texts: pa.Array, shared: pa.Array) -> pa.Array:
        data, ends, stretches = utf8(texts), [0], []
        at, sizes, found = [], [], []
        for text, hashes, wanted in zip(data, word_hashes(data), shared.to_pylist(), strict=True):
            words, anchors = text.split(), window_anchors(hashes, window).view(np.int64)
            starts, stops = _stretches(anchors, window)
            kept = np.isin(anchors[starts], np.array(wanted, dtype=np.int64))
            starts, stops = starts[kept], stops[kept] + window - 1
            at.append(starts), sizes.append(stops - starts), found.append(anchors[starts])
            stretches += [b" ".join(words[a:b]) for a, b in zip(starts.tolist(), stops.tolist(), strict=True)]
            ends.append(len(stretches))
        none = np.zeros(0, dtype=np.int64)
        at, sizes, found = (np.concatenate([none, *x]) for x in (at, sizes, found))
        digests = [hashlib.blake2b(s, digest_size=16).digest() for s in stretches]
        rows = [pa.array(at, pa.int32()), pa.array(sizes, pa.int32()), pa.array(found, pa.int64()), pa.array(digests, pa.binary()), pa.array(stretches, pa.binary())]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(rows, ["at", "words", "anchor", "digest", "stretch"]))

    return cut


def _covered(places: np.ndarray, window: int) -> Iterator[tuple[int, int]]:
    """The words (start, end) that windows beginning at rising places cover."""
    edges = np.flatnonzero(np.diff(places) > window) + 1
    for part in np.split(places, edges) if len(places) else []:
        yield int(part[0]), int(part[-1]) + window


def _search_shard(window: int):
    def search(shard: pa.Table) -> pa.Table:
        texts = [s.split() for s in shard["stretch"].to_pylist()]
        docs, digests = shard["doc_id"].to_numpy(), shard["digest"].to_pylist()
        known: dict[bytes, int] = {}
        sizes = np.array([len(t) for t in texts], dtype=np.int64)
        codes = np.zeros(int(sizes.sum()) + len(texts), dtype=np.int64)
        starts = np.cumsum(sizes + 1) - sizes - 1
        for at, text in zip(starts.tolist(), texts, strict=True):
            codes[at : at + len(text)] = [known.setdefault(w, len(known) + 1) for w in text]
        owners = np.repeat(docs, sizes + 1)
        index, found = PassageIndex(codes, owners, window), [np.zeros(0, dtype=np.int64)]
        for places, first in index.first_owners(codes, starts, starts + sizes):
            found.append(places[first < owners[places]])
        places = np.sort(np.concatenate(found))
        of = np.searchsorted(starts, places, side="right") - 1
        rows = [(digests[k], int(docs[k]), a, b) for k in np.unique(of).tolist() for a, b in _covered(places[of == k] - starts[k], window)] if len(places) else []
        return pa.table({name: pa.array([r[k] for r in rows], kind) for k, (name, kind) in enumerate({"digest": pa.binary(), "doc_id": pa.int64(), "start": pa.int32(), "end": pa.int32()}.items())})

    return search


def _window_digests(window: int):
    @F.arrow_udf("array<binary>")
    def digests(stretches: pa.Array) -> pa.Array:
        rows = []
        for stretch in stretches.to_pylist():
            words = stretch.split()
            rows.append([hashlib.blake2b(b" ".join(words[i : i + window]), digest_size=16).digest() for i in range(len(words) - window + 1)])
        return pa.array(rows, pa.list_(pa.binary()))

    return digests


def _without():
    @F.arrow_udf("struct<text:string,n_words:bigint,n_removed:bigint>")
    def without(texts: pa.Array, removed: pa.Array) -> pa.Array:
        kept, counts, gone = [], [], []
        for text, spans in zip(utf8(texts), removed.to_pylist(), strict=True):
            words = (text or b"").split()
            counts.append(len(words))
            if spans:
                keep = np.ones(len(words), dtype=bool)
                for span in spans:
                    keep[span["start"] : span["end"]] = False
                words = [words[i] for i in np.flatnonzero(keep).tolist()]
            gone.append(counts[-1] - len(words))
            kept.append(b" ".join(words).decode("utf-8", "replace"))
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(counts, pa.int64()), pa.array(gone, pa.int64())], ["text", "n_words", "n_removed"])

    return without


def repeated_spans(docs: DataFrame, tables: RunTables, window: int) -> DataFrame:
    """Stretches of words to remove: doc_id, row (a hash of the text), start, end; they may overlap."""
    row = ["doc_id", "row"]
    docs = docs.where("doc_id is not null and text is not null").select("doc_id", F.xxhash64("text").alias("row"), "text")
    printed = tables.store("prints", docs.select(*row, _prints(window)("text").alias("p")).select(*row, "p.*").where("print is not null"))
    firsts = printed.groupBy("print").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    copies = printed.join(firsts, "print").where("doc_id > first").select(*row, F.lit(0).alias("start"), F.col("n_words").cast("int").alias("end"))
    copies = tables.store("copies", copies)

    anchors = printed.join(copies, row, "left_anti").select(*row, F.explode("anchors").alias("anchor"))
    shared = tables.store("shared", anchors.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("anchor"))
    wanted = possible_hits(anchors, shared, "anchor").join(shared, "anchor").groupBy(*row).agg(F.collect_set("anchor").alias("shared"))
    wanted = tables.store("wanted", wanted)
    cut = possible_hits(docs, wanted.select("doc_id").distinct(), "doc_id").join(wanted, row).select(*row, F.explode(_cut(window)("text", "shared")).alias("s"))
    stretches = tables.store("stretches", cut.select(*row, "s.*"))

    classes = tables.store("classes", stretches.groupBy("anchor", "digest").agg(F.min("doc_id").alias("first")))
    varied = classes.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    varied = tables.store("varied", classes.join(varied, "anchor").select(F.xxhash64("digest", "first").alias("key"), "n"))
    # Only first copies are searched, and only they are shuffled; the few others that
    # the filter lets through cost time, as their results are not asked for below.
    keyed = stretches.select("anchor", "digest", "doc_id", "stretch", F.xxhash64("digest", "doc_id").alias("key"))
    small, busy = (possible_hits(keyed, varied.where(part).select("key"), "key") for part in (F.col("n") <= STRETCHES, F.col("n") > STRETCHES))
    shards = max(1, math.ceil(varied.where(F.col("n") <= STRETCHES).count() / STRETCHES))
    small = small.select(F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard"), "digest", "doc_id", "stretch")
    found = small.groupBy("shard").applyInArrow(_search_shard(window), "digest binary, doc_id long, start int, end int")

    busy = busy.select("digest", "doc_id", F.posexplode(_window_digests(window)("stretch")).alias("start", "window"))
    earliest = busy.groupBy("window").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")).where("earliest < latest").drop("latest")
    single = busy.join(earliest, "window").where("earliest < doc_id").select("digest", "doc_id", "start", (F.col("start") + window).alias("end"))
    found = tables.store("found", found.unionByName(single))

    # The first document with a stretch loses what the search found in it, any later one all of it.
    members = stretches.select(*row, "at", "words", "digest").join(classes.select("digest", "first"), "digest")
    later = members.where("doc_id > first").select(*row, F.col("at").alias("start"), F.expr("at + words").alias("end"))
    first = members.where("doc_id = first").join(found, ["digest", "doc_id"]).select(*row, F.expr("at + start").alias("start"), F.expr("at + end").alias("end"))
    return copies.unionByName(later).unionByName(first)


def drop_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove the words of every passage of ``window`` words or more that a document of smaller doc_id also has.

    Words are what stands between ASCII white space, compared as they are.
    Passages are judged on the documents given, not on what is left of them.
    Returns all columns of ``docs``, with ``text`` as the words left, joined by
    one space, plus n_words (before) and n_removed, which replace columns of
    those names.  NULL, empty and blank texts become empty.  Rows without a
    doc_id keep all words and count for no other row; rows that share a
    doc_id take nothing from each other.
    """
    tables = RunTables(docs.sparkSession, "passages")
    spans = repeated_spans(docs, tables, window).groupBy("doc_id", "row").agg(F.collect_set(F.struct("start", "end")).alias("_spans"))
    spans = tables.store("spans", spans.withColumnsRenamed({"doc_id": "_doc", "row": "_own"}))
    same = (F.col("doc_id") == F.col("_doc")) & (F.xxhash64("text") == F.col("_own"))
    # Documents that lose nothing needn't be shuffled to learn so.
    marked = with_possible_hit(docs, spans, "doc_id", "_hit", "_doc")
    joined = marked.where("_hit").join(spans, same, "left").drop("_doc", "_own")
    done = joined.unionByName(marked.where("not _hit").withColumn("_spans", F.lit(None).cast(spans.schema["_spans"].dataType)))
    done = done.withColumn("_new", _without()("text", "_spans"))
    kept = [F.col("_new.text") if c == "text" else F.col(c) for c in docs.columns if c not in ("n_words", "n_removed")]
    return done.select(*kept, "_new.n_words", "_new.n_removed")
