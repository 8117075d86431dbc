"""The end-to-end job on a small made-up raw folder: reruns and split loads give the same gold."""

from __future__ import annotations

import datetime as dt
import os
from vaultline.session import new_run_dir
from vaultline.streaming.ingest import onboard_sources

# Made-up landing files for the four sources; the second transactions file
# re-sends T2 with a corrected amount and adds T4.
FIRST = {
    "rawdata/customer/2025-01-01/c.csv": "customer_id,full_name,email,dob,risk_category,updated_at\nC1,Ana Example,ANA@EXAMPLE.TEST ,01-02-1980, Low,05-01-2025\n",
    "rawdata/account/2025-01-01/a.csv": "account_id,customer_id,account_type,status,opened_at,branch_code\nA1,C1,Savings,active,2020-01-01,BR-1\n",
    "rawdata/bank_details/2025-01-01/b.csv": "client_id,full_name,gender,country,joined_bank\nK1,Ana Example,F,Spain,3-4-2020\n",
    "rawdata/transactions/2025-01-01/t.csv": "transaction_id,account_id,txn_date,amount,txn_type,country,channel\nT1,A1,2025-01-01,10,debit,ES,web\nT2,A1,2025-01-01,\"1,000.00\",debit,ES,web\nT3,AX,2025-01-02,5,credit,FR,pos\n",
}
SECOND = {
    "rawdata/transactions/2025-01-03/t2.csv": "Amount (USD),transaction_id,account_id,txn_date,amount,txn_type,country,channel\n9,T2,A1,2025-01-01,12.50,debit,ES,web\n1,T4,A1,2025-01-03,20,payment,ES,app\n",
}


def _write(root: str, files: dict[str, str], start: dt.datetime) -> None:
    for i, (name, content) in enumerate(files.items()):
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            fh.write(content)
        ts = (start + dt.timedelta(minutes=i)).timestamp()
        os.utime(path, (ts, ts))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_the_first_file_fixes_the_schema_of_a_new_source(spark):
    run = new_run_dir(spark, "test-onboard")
    raw = os.path.join(run, "raw")
    _write(raw, FIRST, dt.datetime(2025, 1, 1))
    _write(raw, SECOND, dt.datetime(2025, 1, 3))
    columns = onboard_sources(spark, raw, os.path.join(run, "bronze"), ["transactions"]).collect()
    found = {r.column_name: (r.in_schema, r.files, r.filled_rows) for r in columns}
    assert len(found) == 8 and found.pop("transaction_id") == (True, 2, 5)
    assert [v for v in found.values() if not v[0]] == [(False, 1, 2)]
