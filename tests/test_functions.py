"""Parsing and normalisation edge cases, on small made-up values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vaultline.functions import (
    normalize_header_name,
    normalize_text,
    parse_amount,
    parse_date,
    parse_date_fallback,
    parse_date_lenient,
)
from vaultline.functions.text import normalize_columns, sanitize_header_column


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_amounts(spark):
    values = ["1,234.50", " 7 ", "$5", "", "1.234,50", "-12", "5d", "1e3", "NaN", "N/A", None, "12"]
    assert _one(spark, values, parse_amount) == [1234.5, 7.0, None, None, 1.2345, -12.0, None, None, None, None, None, 12.0]


def test_day_first_dates(spark):
    out = _one(spark, ["03-04-2020", "2020-03-04", "3-4-2020", "31-02-2020", "01-01-0000", None], lambda c: parse_date(c, "dd-MM-yyyy"))
    assert out == [dt.date(2020, 4, 3), None, None, None, None, None]


def test_iso_dates(spark):
    out = _one(spark, ["2025-01-05", "2025-1-5", "05-01-2025", "2025/01/05", "", "0000-01-01", " 2025-01-05"], parse_date)
    assert out == [dt.date(2025, 1, 5), None, None, None, None, None, None]


def test_lenient_dates(spark):
    values = ["2020-03-04", "03-04-2020", "3-4-2020", "12-25-2020", "2020-3-4", "31-02-2020", "03-04-20", "", "2019/03/04", "yesterday", "13-13-2013", None]
    expected = [
        dt.date(2020, 3, 4), dt.date(2020, 4, 3), dt.date(2020, 4, 3), dt.date(2020, 12, 25), dt.date(2020, 3, 4),
        None, None, None, None, None, None, None,
    ]
    assert _one(spark, values, parse_date_lenient) == expected


def test_customer_date_fallback(spark):
    out = _one(spark, ["04-03-1990", "1990-03-04", "4-3-1990", "31-02-1990", "N/A", ""], parse_date_fallback)
    assert out == [dt.date(1990, 3, 4), dt.date(1990, 3, 4), None, None, None, None]


def test_normalize_text_keeps_tabs(spark):
    assert _one(spark, ["  Debit ", "credit\t", "PAY ment", None], normalize_text) == ["debit", "credit\t", "pay ment", None]


def test_header_names(spark):
    names = {" Amount (USD) ": "amount_usd", "a=b": "a_b", "Txn-Date": "txn-date", "Joined {Bank}": "joined_bank", "updated at;": "updated_at", "Customer ID\r": "customer_id"}
    assert _one(spark, list(names), sanitize_header_column) == list(names.values())
    assert normalize_header_name("Txn-Date") == "txn_date"


def test_renames_and_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`Txn-Date` int, `Amount (USD)` int")
    assert normalize_columns(df).columns == ["txn_date", "amount_(usd)"]
    with pytest.raises(ValueError, match="both become"):
        normalize_columns(spark.createDataFrame([(1, 2)], "`A B` int, `a-b` int"))
