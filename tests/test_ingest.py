"""Landing files and incremental ingestion on a small made-up raw folder."""

from __future__ import annotations

import datetime as dt
import os

from vaultline.session import new_run_dir
from vaultline.streaming import ingest
from vaultline.streaming.ingest import SourceSpec, ingest_history, ingest_source, read_bronze, read_quarantine

PINNED = ["transaction_id", "account_id", "txn_date", "amount", "txn_type", "country", "channel"]

# Made-up landing files: drifted headers, a quoted comma, short and long rows, CRLF.
FILES = {
    "rawdata/transactions/2025-01-01/a.csv": "transaction_id,account_id,txn_date,amount,txn_type,country,channel\r\nT1,A1,2025-01-01,\"1,234.50\",debit,US,web\r\nT2,A1,2025-01-02,5,credit,US\r\n",
    "rawdata/transactions/2025-01-02/b.csv": "country, Transaction ID ,account_id,Amount (USD),txn_type,device=id\nGB,T3,A2,7.00,Debit,d1\nFR,T4,A2,,payment,\nDE,T5,A3,1,debit,d2,extra",
    "rawdata/transactions/2025-01-03/c.csv": "transaction_id,account_id,txn_date,amount,txn_type,country,channel\nT6,A1,2025-01-03,9,debit,US,pos\n",
}


def _write(root: str, files: dict[str, str], start: dt.datetime) -> None:
    for i, (name, content) in enumerate(files.items()):
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as fh:
            fh.write(content)
        ts = (start + dt.timedelta(hours=i)).timestamp()
        os.utime(path, (ts, ts))


def test_ingest_matches_fields_by_name_and_restarts(spark):
    run = new_run_dir(spark, "test-ingest")
    raw = os.path.join(run, "raw")
    first = dict(list(FILES.items())[:2])
    _write(raw, first, dt.datetime(2025, 1, 1))
    spec = SourceSpec("transactions", raw, os.path.join(run, "bronze"))
    ingest_source(spark, spec, PINNED)
    rows = {r["transaction_id"]: r for r in read_bronze(spark, spec).collect()}
    assert set(rows) == {"T1", "T3", "T4"}
    assert rows["T1"]["amount"] == "1,234.50" and rows["T1"]["channel"] == "web"
    assert rows["T3"]["country"] == "GB" and rows["T3"]["txn_date"] is None
    assert rows["T3"]["_rescued_data"] == {"amount_usd": "7.00", "device_id": "d1"}
    assert rows["T4"]["_rescued_data"] == {"amount_usd": None, "device_id": None}
    rejected = sorted((r["source_file"][-5:], r["line_number"], r["found_fields"]) for r in read_quarantine(spark, spec).collect())
    assert rejected == [("a.csv", 3, 6), ("b.csv", 4, 7)]

    ingest_source(spark, spec, PINNED)
    assert read_bronze(spark, spec).count() == 3

    _write(raw, dict(list(FILES.items())[2:]), dt.datetime(2025, 1, 2))
    ingest_source(spark, spec, PINNED)
    history = [(r["batch_id"], r["rows_appended"]) for r in ingest_history(spark, spec).collect()]
    assert history == [(0, 1), (1, 2), (2, 1)]


def _files(spark):
    rows = [(name, "transactions", dt.datetime(2025, 1, 1 + i), content) for i, (name, content) in enumerate(FILES.items())]
    rows.append(("rawdata/transactions/2025-01-09/a_resent.csv", "transactions", dt.datetime(2025, 1, 9), list(FILES.values())[0]))
    return spark.createDataFrame(rows, "file_name string, source string, arrived_at timestamp, content string")


def test_replayed_batch_after_a_crash_adds_no_duplicates(spark):
    run = new_run_dir(spark, "test-replay")
    raw = os.path.join(run, "raw")
    _write(raw, FILES, dt.datetime(2025, 1, 1))
    spec = SourceSpec("transactions", raw, os.path.join(run, "bronze"))
    ingest_source(spark, spec, PINNED)
    before = sorted(tuple(r) for r in read_bronze(spark, spec).drop("_rescued_data").collect())
    # Forget that the last micro-batch was committed, as if the job died after
    # writing its rows: the restart replays that batch with the same id.
    commits = os.path.join(spec.checkpoint, "commits")
    last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    ingest_source(spark, spec, PINNED)
    after = sorted(tuple(r) for r in read_bronze(spark, spec).drop("_rescued_data").collect())
    assert after == before
    assert [r["batch_id"] for r in ingest_history(spark, spec).collect()] == [0, 1, 2]


def _stored_files(folder: str) -> list[str]:
    return [name for _, _, names in os.walk(folder) for name in names if name.endswith(".parquet")]


def test_a_micro_batch_is_stored_as_one_file(spark):
    run = new_run_dir(spark, "test-one-file")
    raw = os.path.join(run, "raw")
    _write(raw, FILES, dt.datetime(2025, 1, 1))
    spec = SourceSpec("transactions", raw, os.path.join(run, "bronze"))
    ingest_source(spark, spec, PINNED)
    assert [len(_stored_files(os.path.join(spec.lines_path, f"batch_id={i}"))) for i in range(3)] == [1, 1, 1]


def test_a_table_with_a_folder_for_each_kind_of_line_keeps_them(spark):
    run = new_run_dir(spark, "test-kind-folders")
    raw = os.path.join(run, "raw")
    _write(raw, dict(list(FILES.items())[:2]), dt.datetime(2025, 1, 1))
    spec = SourceSpec("transactions", raw, os.path.join(run, "bronze"))
    ingest_source(spark, spec, PINNED)
    lines = spark.read.parquet(spec.lines_path).localCheckpoint()
    lines.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("batch_id", "_kind").parquet(spec.lines_path)
    _write(raw, dict(list(FILES.items())[2:]), dt.datetime(2025, 1, 2))
    ingest_source(spark, spec, PINNED)
    assert {r["transaction_id"] for r in read_bronze(spark, spec).collect()} == {"T1", "T3", "T4", "T6"}
    assert read_quarantine(spark, spec).count() == 2


def test_the_checkpoint_setting_holds_only_while_ingesting(spark, monkeypatch):
    run = new_run_dir(spark, "test-checkpoint-setting")
    raw = os.path.join(run, "raw")
    _write(raw, FILES, dt.datetime(2025, 1, 1))
    start, seen = ingest.start_ingest, []
    monkeypatch.setattr(ingest, "start_ingest", lambda *args: seen.append(spark.conf.get(ingest.CHECKPOINT_FILES, None)) or start(*args))
    ingest_source(spark, SourceSpec("transactions", raw, os.path.join(run, "bronze")), PINNED)
    assert seen == [ingest.PLAIN_RENAMES]
    assert spark.conf.get(ingest.CHECKPOINT_FILES, None) is None
