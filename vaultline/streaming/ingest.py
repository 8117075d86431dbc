"""Incremental ingestion of landing CSV files into append-only bronze tables.

One streaming query per source reads the source's folder as a file
stream, at most one file per micro-batch, and stops when the backlog is
done (``availableNow``).  The checkpoint records which files were
committed, so a rerun reads only new files.  The stream itself parses the
files: fields are matched to the pinned schema by sanitised
header name, never by position; unexpected fields go to
``_rescued_data``; rows whose field count differs from their header are
quarantined with file and line.  A batch is written once, to its own
``batch_id=N`` folder, so replaying a batch after a failure leaves the
same rows.  Each line carries its kind (bronze row, rejected row, marker
of a file).
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from vaultline.sources.landing import align_to_schema, file_lines, first_line, header_names
from vaultline.sources.tables import folder_names, path_exists, qualified, read_text, write_text

# The column list each raw source is pinned to, in order.
SOURCE_SCHEMAS = {
    "account": ["account_id", "customer_id", "account_type", "status", "opened_at", "branch_code"],
    "bank_details": ["client_id", "full_name", "gender", "country", "joined_bank"],
    "customer": ["customer_id", "full_name", "email", "dob", "risk_category", "updated_at"],
    "transactions": ["transaction_id", "account_id", "txn_date", "amount", "txn_type", "country", "channel"],
}

# Spark's choice of how checkpoint files are put in place, and the way that only needs a rename.
CHECKPOINT_FILES = "spark.sql.streaming.checkpointFileManagerClass"
PLAIN_RENAMES = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"

LOADS_SCHEMA = "batch_id bigint, source_file string, arrived_at timestamp, rows_appended bigint, rows_rejected bigint"


@dataclass(frozen=True)
class SourceSpec:
    """Where one raw source lands and where its bronze table lives."""

    name: str
    raw_root: str
    bronze_root: str

    @property
    def source_dir(self) -> str:
        return os.path.join(self.raw_root, "rawdata", self.name)

    @property
    def table_dir(self) -> str:
        return os.path.join(self.bronze_root, self.name)

    @property
    def lines_path(self) -> str:
        """Every ingested line with its kind (row, rejected, file), partitioned by micro-batch."""
        return os.path.join(self.table_dir, "lines")

    @property
    def schema_path(self) -> str:
        return os.path.join(self.table_dir, "schema.json")

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.table_dir, "checkpoint")


def landing_files_batch(spark: SparkSession, spec: SourceSpec) -> DataFrame:
    """All files of a source folder as a batch frame: ``source_file``, ``arrived_at``, ``content``."""
    prefix = qualified(spark, spec.raw_root).rstrip("/") + "/"
    df = spark.read.text(os.path.join(spec.source_dir, "*", "*.csv"), wholetext=True)
    return df.select(
        F.expr(f"substring(_metadata.file_path, {len(prefix) + 1})").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("value").alias("content"),
    )


def infer_first_file_schema(spark: SparkSession, spec: SourceSpec) -> list[str]:
    """Sanitised header names of the source's first file (by arrival, then name), repeated ones once."""
    files = landing_files_batch(spark, spec)
    first = files.orderBy("arrived_at", "source_file").limit(1)
    row = first.select(F.array_distinct(header_names(first_line(F.col("content")))).alias("n")).first()
    if row is None:
        raise FileNotFoundError(f"no landing file under {spec.source_dir}")
    return list(row["n"])


def pin_schema(spark: SparkSession, spec: SourceSpec, columns: list[str] | None = None) -> list[str]:
    """The source's pinned column list, stored as JSON beside its bronze table.

    The stored list wins on later runs.  On the first run ``columns`` is
    stored if given, else the first landing file's header is inferred.
    """
    if path_exists(spark, spec.schema_path):
        schema = StructType.fromJson(json.loads(read_text(spark, spec.schema_path)))
        return [f.name for f in schema.fields]
    cols = list(columns) if columns is not None else infer_first_file_schema(spark, spec)
    schema = StructType([StructField(c, StringType(), True) for c in cols])
    write_text(spark, spec.schema_path, schema.json())
    return cols


def parse_landing_batch(files: DataFrame, pinned: list[str]) -> DataFrame:
    """Lines of landing files aligned to ``pinned``, with field counts for rejection."""
    return align_to_schema(file_lines(files), pinned)


def parse_landing_files(files: DataFrame, pinned: list[str]) -> DataFrame:
    """Lines of landing files aligned to ``pinned``, each with its ``_kind``: ``row``, or ``rejected`` for a wrong field count.

    A file's header line becomes its marker (``file``), without values, so
    that a file without data rows still counts as read.
    """
    parsed = align_to_schema(file_lines(files, with_header=True), pinned)
    data = F.col("line_number") > 1
    kind = F.when(~data, "file").when(F.col("expected_fields") == F.col("found_fields"), "row").otherwise("rejected")
    of_data = lambda names: [F.when(data, F.col(c)).alias(c) for c in names]
    return parsed.select(
        *of_data([*pinned, "_rescued_data"]), "source_file", "arrived_at", "line_number",
        *of_data(["raw_line", "expected_fields", "found_fields"]), kind.alias("_kind"),
    )


def _kind_folders(spark: SparkSession, spec: SourceSpec) -> list[str]:
    """The partition column of a table begun with a folder for each kind of line; it has to keep them."""
    batch = next((name for name in folder_names(spark, spec.lines_path) if name.startswith("batch_id=")), None)
    names = folder_names(spark, os.path.join(spec.lines_path, batch)) if batch else []
    return ["_kind"] if any(name.startswith("_kind=") for name in names) else []


def _append_batch(spec: SourceSpec, folders: list[str]):
    """Store a micro-batch's lines in its own folder, whole, whatever an earlier attempt left there.

    A landing file is small, so all kinds of line share one file: each further file would take longer than its rows.
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        path = os.path.join(spec.lines_path, f"batch_id={batch_id}")
        batch.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*folders).parquet(path)

    return append


@contextmanager
def _quick_checkpoints(spark: SparkSession, path: str) -> Iterator[None]:
    """Put checkpoint files on a local disk in place by plain renames.

    By default each of them starts a process there, several for every
    micro-batch.  Other file systems and a setting made by the user are left alone.
    """
    if not qualified(spark, path).startswith("file:") or spark.conf.get(CHECKPOINT_FILES, None):
        yield
        return
    spark.conf.set(CHECKPOINT_FILES, PLAIN_RENAMES)
    try:
        yield
    finally:
        spark.conf.unset(CHECKPOINT_FILES)


def ingest_source(
    spark: SparkSession, spec: SourceSpec, columns: list[str] | None = None, files_per_batch: int = 1
) -> None:
    """Ingest every new landing file of one source into its bronze table, then stop."""
    with _quick_checkpoints(spark, spec.checkpoint):
        query = start_ingest(spark, spec, columns, files_per_batch)
        query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_ingest(spark: SparkSession, spec: SourceSpec, columns: list[str] | None = None, files_per_batch: int = 1):
    """Start the ingestion stream of one source; returns the running query."""
    pinned = pin_schema(spark, spec, columns)
    prefix = qualified(spark, spec.raw_root).rstrip("/") + "/"
    stream = (
        spark.readStream.format("text")
        .option("wholetext", True)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", "36500d")
        .load(os.path.join(spec.source_dir, "*", "*.csv"))
        .select(
            F.expr(f"substring(_metadata.file_path, {len(prefix) + 1})").alias("source_file"),
            F.col("_metadata.file_modification_time").alias("arrived_at"),
            F.col("value").alias("content"),
        )
    )
    # Parsed as part of the stream: an expression built for every micro-batch would take longer than its file.
    return (
        parse_landing_files(stream, pinned)
        .writeStream.foreachBatch(_append_batch(spec, _kind_folders(spark, spec)))
        .option("checkpointLocation", spec.checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _bronze_schema(pinned: list[str]) -> str:
    cols = ", ".join(f"`{c}` string" for c in pinned)
    return f"{cols}, _rescued_data map<string,string>, source_file string, batch_id bigint"


def _lines(spark: SparkSession, spec: SourceSpec, kind: str | None) -> DataFrame | None:
    if not path_exists(spark, spec.lines_path):
        return None
    lines = spark.read.parquet(spec.lines_path).withColumn("batch_id", F.col("batch_id").cast("bigint"))
    return lines if kind is None else lines.where(F.col("_kind") == kind)


def read_bronze(spark: SparkSession, spec: SourceSpec) -> DataFrame:
    """The bronze table of a source (empty with the pinned schema before the first load)."""
    pinned = pin_schema(spark, spec)
    lines = _lines(spark, spec, "row")
    if lines is None:
        return spark.createDataFrame([], _bronze_schema(pinned))
    return lines.select(*pinned, "_rescued_data", "source_file", "batch_id")


def read_quarantine(spark: SparkSession, spec: SourceSpec) -> DataFrame:
    """Rows left out of bronze because their field count differs from their file's header."""
    lines = _lines(spark, spec, "rejected")
    if lines is None:
        return spark.createDataFrame(
            [], "source_file string, line_number int, raw_line string, expected_fields int, found_fields int, batch_id bigint"
        )
    return lines.select("source_file", "line_number", "raw_line", "expected_fields", "found_fields", "batch_id")


def read_loads(spark: SparkSession, spec: SourceSpec) -> DataFrame:
    """One row per committed micro-batch and file, with rows appended and rejected."""
    lines = _lines(spark, spec, None)
    if lines is None:
        return spark.createDataFrame([], LOADS_SCHEMA)
    return lines.groupBy("batch_id", "source_file").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.count(F.when(F.col("_kind") == "row", 1)).alias("rows_appended"),
        F.count(F.when(F.col("_kind") == "rejected", 1)).alias("rows_rejected"),
    )


def ingest_history(spark: SparkSession, spec: SourceSpec) -> DataFrame:
    """The loads that built a bronze table, ordered by batch id."""
    bronze = read_bronze(spark, spec)
    counts = bronze.groupBy("batch_id", "source_file").agg(F.count(F.lit(1)).alias("rows_appended"))
    return counts.orderBy("batch_id", "source_file")


def ingest_all_sources(
    spark: SparkSession, raw_root: str, bronze_root: str, schemas: dict[str, list[str]] | None = None, files_per_batch: int = 1
) -> DataFrame:
    """Ingest each source with its own stream, checkpoint and table, all running at once.

    A backlog is done faster with more ``files_per_batch``; one file a batch
    keeps the loads apart in the history.  A failing source stops no other.  Returns one summary row per source:
    files read, rows appended and rows rejected, counted from the loads
    this call committed; a source whose ingestion failed has NULL counts
    and its error.
    """
    schemas = schemas or SOURCE_SCHEMAS
    specs = {name: SourceSpec(name, raw_root, bronze_root) for name in schemas}
    before, running, errors = {}, {}, {}
    with _quick_checkpoints(spark, bronze_root):
        for name, spec in specs.items():
            try:
                before[name] = read_loads(spark, spec).agg(F.max("batch_id")).first()[0] if path_exists(spark, spec.lines_path) else None
                if path_exists(spark, spec.source_dir):
                    running[name] = start_ingest(spark, spec, schemas[name], files_per_batch)
            except Exception as exc:
                errors[name] = f"{type(exc).__name__}: {exc}"
        for name, query in running.items():
            try:
                query.awaitTermination()
                if query.exception() is not None:
                    raise query.exception()
            except Exception as exc:
                errors[name] = f"{type(exc).__name__}: {exc}"
    rows = []
    for name, spec in specs.items():
        if name in errors:
            rows.append((name, None, None, None, errors[name]))
            continue
        loads = read_loads(spark, spec)
        if before.get(name) is not None:
            loads = loads.where(F.col("batch_id") > before[name])
        stats = loads.agg(
            F.count_distinct("source_file").alias("files"),
            F.sum("rows_appended").alias("rows"),
            F.sum("rows_rejected").alias("rejected"),
        ).first()
        rows.append((name, int(stats["files"] or 0), int(stats["rows"] or 0), int(stats["rejected"] or 0), None))
    return spark.createDataFrame(
        rows, "source string, files_ingested bigint, rows_ingested bigint, rows_rejected bigint, error string"
    )


def rescued_fields(bronze: DataFrame) -> DataFrame:
    """Per (source_file, rescued field): rows carrying it and rows where its value is not NULL."""
    entries = bronze.where(F.col("_rescued_data").isNotNull()).select(
        "source_file", F.explode("_rescued_data").alias("field", "value")
    )
    return entries.groupBy("source_file", "field").agg(
        F.count(F.lit(1)).alias("rows"), F.count("value").alias("non_null_rows")
    )


def onboard_sources(spark: SparkSession, raw_root: str, bronze_root: str, names: list[str]) -> DataFrame:
    """Ingest sources that have no prepared column list, and report their columns.

    A source's first file fixes its schema, which is stored beside its bronze
    table and kept by later runs; columns that only other files have go to
    ``_rescued_data``.  Returns :func:`source_columns` of all sources.
    """
    failed = ingest_all_sources(spark, raw_root, bronze_root, dict.fromkeys(names)).where("error is not null").collect()
    if failed:
        raise RuntimeError("ingestion failed: " + "; ".join(f"{r['source']}: {r['error']}" for r in failed))
    return reduce(DataFrame.unionByName, [source_columns(spark, SourceSpec(name, raw_root, bronze_root)) for name in names])


def source_columns(spark: SparkSession, spec: SourceSpec) -> DataFrame:
    """Per column name in any header of a source: whether the schema has it, its files, and bronze rows with a value."""
    pinned = pin_schema(spark, spec)
    headers = landing_files_batch(spark, spec).select(F.explode(F.array_distinct(header_names(first_line(F.col("content"))))).alias("column_name"))
    files = headers.groupBy("column_name").agg(F.count(F.lit(1)).alias("files"))
    bronze = read_bronze(spark, spec)
    own = bronze.select(F.explode(F.create_map(*[x for c in pinned for x in (F.lit(c), F.col(c))])).alias("_name", "_value"))
    values = own.unionByName(bronze.select(F.explode("_rescued_data").alias("_name", "_value")))
    filled = values.groupBy("_name").agg(F.count("_value").alias("_filled"))
    return files.join(filled, F.col("column_name") == F.col("_name"), "left").select(
        F.lit(spec.name).alias("source"), "column_name", F.col("column_name").isin(pinned).alias("in_schema"),
        "files", F.coalesce("_filled", F.lit(0)).cast("bigint").alias("filled_rows"),
    )
