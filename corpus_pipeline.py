"""From raw documents to training tokens, in stages that can each be rerun.

Every stage takes (spark, docs, folder) and works on all the documents that
the one before it kept; ``folder`` holds the tables they refer to.  Run it with

    corpus_pipeline.run(spark, "/data/landed")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm import bpe, decontaminate, lines, near_duplicates, quality
from vaultline.llm.tables import documents
from vaultline.sources.run_tables import RunTables
from vaultline.sources.tables import read_landed


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality.fit_quality(docs, read_landed(spark, folder, "labels"))
    return docs.where(quality.quality_score(model, "text") >= 0.5)


def drop_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave lines that many documents share in one of them."""
    new = lines.dedup_lines(docs)
    return new.select(*[F.length("text").cast(kind).alias(c) if c == "n_chars" else F.col(c) for c, kind in docs.dtypes])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    copies = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold an item of the benchmark."""
    leaks = decontaminate.find_leaks(docs, read_landed(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add every document's token ids as ``token_ids``."""
    return docs.withColumn("token_ids", bpe.token_ids(bpe.SharedTokenizer(spark, bpe.default_vocabulary()), "text"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_common_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each stored before the next begins."""
    tables, docs = RunTables(spark, "corpus"), documents(spark, folder)
    for name, stage in STAGES:
        docs = tables.store(name.replace(" ", "-"), stage(spark, docs, folder))
    return docs
