"""Line deduplication against levelled, sorted runs of line hashes.

Lines that many documents share (menus, notices, boilerplate) stay in one
document only.  An index of line hashes is kept as sorted runs, like a
log-structured table: every batch of documents is merge-anti-joined with the
runs, so that lines known to be common are not stored again, and adds a run
of its own; once a level holds ``FANOUT`` runs they are merged into one run
of the next level.  Batches come in falling order of doc_id, hence the first
run that holds a line also knows the last document with it.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.llm.tables import utf8
from vaultline.sources.run_tables import RunTables

BLANKS = b" \t\n\r\x0b\x0c"
FANOUT = 4


def line_key(line: bytes) -> bytes:
    """The line without outer white space, A-Z lower-cased."""
    return line.strip(BLANKS).lower()


def _long_enough(key: bytes, least: int) -> bool:
    return len(key) >= least and (len(key) >= 4 * least or len(key.decode("utf-8", "replace")) >= least)


def _digest(key: bytes) -> bytes:
    return hashlib.blake2b(key, digest_size=16).digest()


def _line_hashes(least: int):
    @F.arrow_udf("array<binary>")
    def hashes(texts: pa.Array) -> pa.Array:
        found = []
        for text in utf8(texts):
            keys = {line_key(line) for line in (text or b"").split(b"\n")}
            found.append([_digest(key) for key in keys if _long_enough(key, least)])
        return pa.array(found, pa.list_(pa.binary()))

    return hashes


def _without(least: int):
    @F.arrow_udf("struct<text:string,n_lines:bigint,n_dropped:bigint>")
    def without(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        rows = []
        for text, drop in zip(utf8(texts), dropped.to_pylist(), strict=True):
            lines = (text or b"").split(b"\n")
            kept = lines
            if drop:
                drop = set(drop)
                kept = [x for x in lines if not (_long_enough(key := line_key(x), least) and _digest(key) in drop)]
            rows.append(((b"\n".join(kept)).decode("utf-8", "replace"), len(lines), len(lines) - len(kept)))
        text, lines, gone = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(text, pa.string()), pa.array(lines, pa.int64()), pa.array(gone, pa.int64())], ["text", "n_lines", "n_dropped"])

    return without


class LineRuns:
    """The levelled runs: sorted tables of line, n_docs, last_doc."""

    def __init__(self, tables: RunTables, min_docs: int):
        self.tables, self.min_docs = tables, min_docs
        self.levels: list[list[DataFrame]] = [[]]
        self._made = 0

    def merged(self) -> DataFrame | None:
        """All runs as one table, a row for each line."""
        runs = [run for level in self.levels for run in level]
        return self._merge(runs) if runs else None

    @staticmethod
    def _merge(runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, runs).groupBy("line").agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))

    def _write(self, run: DataFrame, level: int) -> None:
        self._made += 1
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(self.tables.store(f"run-{self._made}-level-{level}", run.sortWithinPartitions("line")))
        if len(self.levels[level]) == FANOUT:
            runs, self.levels[level] = self.levels[level], []
            self._write(self._merge(runs), level + 1)

    def add(self, lines: DataFrame) -> None:
        """Add a batch of (doc_id, line), whose documents precede all those added before."""
        batch = lines.groupBy("line").agg(F.count("doc_id").alias("n_docs"), F.max("doc_id").alias("last_doc"))
        if (known := self.merged()) is not None:
            common = known.where(F.col("n_docs") >= self.min_docs).select("line")
            batch = batch.join(common.hint("merge"), "line", "left_anti")
        self._write(batch, 0)


def dedup_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, batches: int = 6) -> DataFrame:
    """Drop the lines that at least ``min_docs`` documents share, except in the last of these.

    Lines are compared without outer white space and with A-Z lower-cased;
    shorter ones than ``min_chars`` always stay.  Returns all columns of
    ``docs`` with the new ``text``, plus n_lines (before dropping) and
    n_dropped, which replace columns of those names.  A NULL or empty text is
    one empty line.  Rows of one doc_id count as one document.  Rows without
    a doc_id neither count nor lose lines.
    """
    spark = docs.sparkSession
    tables = RunTables(spark, "lines")
    lines = docs.where("doc_id is not null").select("doc_id", F.explode(_line_hashes(min_chars)("text")).alias("line")).distinct()
    lines = tables.store("lines", lines)
    steps = [i / batches for i in range(1, batches)]
    cuts = sorted({int(x) for x in docs.select(F.col("doc_id").cast("double")).approxQuantile("doc_id", steps, 0.01)})
    runs = LineRuns(tables, min_docs)
    for low, high in reversed(list(zip([None, *cuts], [*cuts, None], strict=True))):
        part = lines if low is None else lines.where(F.col("doc_id") > low)
        runs.add(part if high is None else part.where(F.col("doc_id") <= high))
    common = tables.store("common", runs.merged().where(F.col("n_docs") >= min_docs).select("line", "last_doc"))
    dropped = lines.join(common, "line").where("doc_id != last_doc").groupBy("doc_id").agg(F.collect_list("line").alias("_dropped"))
    kept = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    joined = docs.join(dropped.withColumnRenamed("doc_id", "_doc"), F.col("doc_id") == F.col("_doc"), "left")
    done = joined.withColumn("_new", _without(min_chars)("text", "_dropped"))
    return done.select(*[F.col("_new.text") if c == "text" else F.col(c) for c in docs.columns if c in kept or c == "text"], "_new.n_lines", "_new.n_dropped")
