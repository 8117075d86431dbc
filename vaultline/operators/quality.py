"""Data-quality measures over landed sources, and routing of unusable rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from vaultline.functions.parsing import parse_amount, parse_date, parse_date_lenient
from vaultline.functions.text import normalize_text
from vaultline.operators.dedup import latest_per_key

# Columns of each landed source that silver parses, with the parser used there.
PARSED_COLUMNS = {
    "bank_customers": {"dob": lambda c: parse_date(c, "dd-MM-yyyy"), "updated_at": lambda c: parse_date(c, "dd-MM-yyyy")},
    "bank_accounts": {"opened_at": parse_date},
    "bank_txns": {"txn_date": parse_date, "amount": parse_amount},
    "bank_details": {"joined_bank": parse_date_lenient},
}

# Reason codes for an unusable transaction, in reporting order.
QUARANTINE_REASONS = ["null_transaction_id", "null_account_id", "bad_amount", "bad_date", "null_txn_ts"]


def duplicate_keys(df: DataFrame, table_name: str) -> DataFrame:
    """Keys (first column, NULL included) delivered more than once, and how many distinct versions they have."""
    key = df.columns[0]
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = versions.groupBy(key).agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_versions"))
    return per_key.where(F.col("rows") > 1).select(
        F.lit(table_name).alias("table_name"),
        F.col(key).cast("string").alias("key_value"),
        F.col("rows").cast("bigint").alias("rows"),
        F.col("distinct_versions").cast("bigint").alias("distinct_versions"),
        (F.col("distinct_versions") > 1).alias("conflicting"),
    )


def duplicate_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """:func:`duplicate_keys` for several tables, stacked."""
    return reduce(DataFrame.unionByName, [duplicate_keys(df, name) for name, df in tables.items()])


def _empty(c: Column) -> Column:
    return F.trim(c) == ""


def column_quality(df: DataFrame, table_name: str, parsers: dict | None = None) -> DataFrame:
    """Per column of one table: rows, NULLs, empty values, non-empty unparseable values,
    plus the table's repeated rows and repeated keys.

    Equal rows are counted first, then summed up by key, then in all, so each
    row travels once at most, and only one copy of it from each partition.
    """
    parsers = parsers or {}
    key = df.columns[0]
    times = lambda met: F.sum(F.when(met, F.col("_n")).otherwise(0))
    sums = {"rows": F.sum("_n"), "_distinct_rows": F.count(F.lit(1))}
    for i, field in enumerate(df.schema.fields):
        c = F.col(field.name)
        text = isinstance(field.dataType, StringType)
        sums[f"_n{i}"] = times(c.isNull())
        sums[f"_e{i}"] = times(_empty(c)) if text else F.sum(F.lit(0))
        sums[f"_u{i}"] = times(c.isNotNull() & ~(_empty(c) if text else F.lit(False)) & parsers[field.name](c).isNull()) if field.name in parsers else F.sum(F.lit(0))
    by_key = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")).groupBy(F.col(key).alias("_key")).agg(*[total.alias(name) for name, total in sums.items()])
    wide = by_key.agg(F.count(F.lit(1)).alias("_distinct_keys"), *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in sums])
    per_column = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"_n{i}").cast("bigint").alias("nulls"),
                F.col(f"_e{i}").cast("bigint").alias("empties"),
                F.col(f"_u{i}").cast("bigint").alias("unparseable"),
            )
            for i, f in enumerate(df.schema.fields)
        ]
    )
    return wide.select(
        F.lit(table_name).alias("table_name"),
        F.inline(per_column),
        "rows",
        (F.col("rows") - F.col("_distinct_rows")).cast("bigint").alias("duplicate_rows"),
        (F.col("rows") - F.col("_distinct_keys")).cast("bigint").alias("duplicate_keys"),
    ).select("table_name", "column_name", "rows", "nulls", "empties", "unparseable", "duplicate_rows", "duplicate_keys")


def data_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """:func:`column_quality` of every landed table, with the parsers silver uses."""
    parts = [column_quality(df, name, PARSED_COLUMNS.get(name)) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def split_transactions_for_quarantine(raw_txns: DataFrame) -> DataFrame:
    """Cleaned transactions with their raw amount and date text and a ``reasons`` array.

    An empty array means the row is usable downstream.
    """
    kept = latest_per_key(raw_txns, "transaction_id", F.col("ingested_at"))
    parsed = kept.withColumns(
        {
            "raw_amount": F.col("amount"),
            "raw_txn_date": F.col("txn_date"),
            "amount": parse_amount(F.col("amount")),
            "txn_date": parse_date(F.col("txn_date")),
        }
    )
    parsed = parsed.withColumn("txn_type", normalize_text("txn_type"))
    checks = {
        "null_transaction_id": F.col("transaction_id").isNull(),
        "null_account_id": F.col("account_id").isNull() | _empty(F.col("account_id")),
        "bad_amount": F.col("amount").isNull(),
        "bad_date": F.col("txn_date").isNull(),
        "null_txn_ts": F.col("txn_ts").isNull(),
    }
    reasons = F.filter(F.array(*[F.when(checks[r], F.lit(r)) for r in QUARANTINE_REASONS]), lambda x: x.isNotNull())
    return parsed.withColumn("reasons", reasons)
