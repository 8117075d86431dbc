"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm import bpe, decontaminate, licenses, lines, near_duplicates, neighbors, passages, periodic_runs, quality, shards, vector_codes
from vaultline.llm.tables import documents
from vaultline.sources.run_tables import RunTables
from vaultline.sources.tables import read_landed

#: Bytes of text in a shard: a few row groups, quick to read again after a failure.
SHARD_BYTES = 64 << 20


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold items of the benchmark: doc_id, item_id, containment."""
    return decontaminate.find_leaks(documents(spark, folder), read_landed(spark, folder, "benchmark"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner products for every fiftieth vector: query_id, rank, vec_id, score."""
    vectors = read_landed(spark, folder, "embeddings").select("vec_id", neighbors.quantized("embedding").alias("vector"))
    return neighbors.top_k(vectors, vectors.where("vec_id % 50 = 0"), 5)


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and templates of every document, with their places."""
    found = documents(spark, folder).select("doc_id", licenses.scan_licenses("text").alias("found"))
    return found.select(
        "doc_id", *[f"found.{c}" for c in ("n_words", "n_base", "first_word", "last_word")],
        F.array_join("found.base_labels", ",").alias("base_labels"), F.array_join("found.labels", ",").alias("labels"), "found.score", "found.spans",
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, each shard within SHARD_BYTES of text: doc_id, n_bytes, shard."""
    docs, key = documents(spark, folder), ["doc_id", "text"]
    directory = shards.shard_directory(docs, key, F.octet_length("text"), SHARD_BYTES)
    return shards.with_shards(docs.select(*key), key, directory).select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "shard")


def common_lines_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Every document after line deduplication, as counts and a digest of its text."""
    kept = lines.dedup_lines(documents(spark, folder))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document: doc_id, held_out, score, predicted."""
    docs = documents(spark, folder)
    model = quality.fit_quality(docs, read_landed(spark, folder, "labels"))
    scored = docs.select("doc_id", quality.held_out("doc_id").alias("held_out"), quality.quality_score(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    shared = bpe.SharedTokenizer(spark, bpe.default_vocabulary())
    return documents(spark, folder).select("doc_id", bpe.round_trip(shared, "text").alias("t")).select("doc_id", "t.*")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups: doc_id, n_shingles, component_id, kept."""
    return near_duplicates.near_duplicates(documents(spark, folder))


def run_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document (doc_id, text): their number, the longest one, and digests of all of them and of the text without repeats."""
    found = docs.select("doc_id", periodic_runs.collapse_runs("text").alias("found")).select("doc_id", "found.*")
    # The longest run; of equally long ones the first, then the one of shorter period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    )


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable vector's code: vec_id, code, error, the error of all vectors of its label, and the codebooks' digest."""
    return encode_table(read_landed(spark, folder, "embeddings").withColumnRenamed("embedding", "vector"))


def encode_table(vectors: DataFrame) -> DataFrame:
    """Codes of a table of vectors (vec_id, vector, label).

    A table without usable vectors gives no rows; a label_error beyond a long is NULL.
    """
    spark, books = vectors.sparkSession, vector_codes.fit_codebooks(vectors)
    if books is None:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    coded = vectors.where(vector_codes.usable("vector")).select("vec_id", "label", vector_codes.encode_vectors(books, "vector").alias("c"))
    coded = RunTables(spark, "vector-codes").store("codes", coded.select("vec_id", "label", "c.*"))
    by_label = coded.groupBy(F.col("label").alias("own")).agg(F.try_sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("own"))).select("vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))


def passages_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without passages that earlier documents have, as counts and a digest of its text."""
    kept = passages.drop_repeated_passages(documents(spark, folder))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
