"""Silver cleaning: one typed row per business key for each landed source.

Each cleaner deduplicates first and then parses, so only the kept rows are
parsed.  Columns the cleaner does not know pass through unchanged, and
columns a source lacks (bronze files may omit some) are simply skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultline.functions.parsing import (
    CUSTOMER_DATE_FORMATS,
    parse_amount,
    parse_date,
    parse_date_fallback,
    parse_date_lenient,
)
from vaultline.functions.text import normalize_text
from vaultline.operators.dedup import any_per_key, latest_per_key, latest_per_rare_repeat


def _with_present(df: DataFrame, exprs: dict) -> DataFrame:
    return df.withColumns({name: fn(F.col(name)) for name, fn in exprs.items() if name in df.columns})


def clean_transactions(df: DataFrame, stored: bool = False) -> DataFrame:
    """One row per ``transaction_id``: the latest re-send by ``ingested_at``.

    ``txn_date`` is read only as ``yyyy-MM-dd``; ``amount`` loses its
    thousands commas and is read as a plain decimal; ``txn_type`` is trimmed
    and lower-cased.  Ids are kept exactly as delivered.  ``stored`` suits a large
    table on disk, of which only re-sent transactions are then shuffled.
    """
    order = F.col("ingested_at") if "ingested_at" in df.columns else None
    kept = (latest_per_rare_repeat if stored else latest_per_key)(df, "transaction_id", order)
    return _with_present(
        kept,
        {"txn_date": parse_date, "amount": parse_amount, "txn_type": normalize_text},
    )


def clean_stored_transactions(df: DataFrame) -> DataFrame:
    """:func:`clean_transactions` of a large table on disk."""
    return clean_transactions(df, stored=True)


def customer_update_date(col):
    return parse_date(col, "dd-MM-yyyy")


def clean_customers(df: DataFrame) -> DataFrame:
    """One row per ``customer_id``: the version with the latest ``updated_at``.

    Dates are read only as ``dd-MM-yyyy``; an unparseable update date counts
    as the oldest.  ``risk_category`` and ``email`` are trimmed and lower-cased.
    """
    order = customer_update_date(F.col("updated_at")) if "updated_at" in df.columns else None
    kept = latest_per_key(df, "customer_id", order)
    return _with_present(
        kept,
        {
            "dob": customer_update_date,
            "updated_at": customer_update_date,
            "risk_category": normalize_text,
            "email": normalize_text,
        },
    )


def clean_accounts(df: DataFrame) -> DataFrame:
    """One row per ``account_id``; ``opened_at`` as ``yyyy-MM-dd``; type and status normalised."""
    kept = any_per_key(df, "account_id")
    return _with_present(
        kept,
        {"opened_at": parse_date, "account_type": normalize_text, "status": normalize_text},
    )


def clean_clients(df: DataFrame) -> DataFrame:
    """One row per ``client_id``; ``joined_bank`` in any of three layouts; gender and country normalised."""
    kept = any_per_key(df, "client_id")
    return _with_present(
        kept,
        {"joined_bank": parse_date_lenient, "gender": normalize_text, "country": normalize_text},
    )


def customer_dates_fallback(df: DataFrame) -> DataFrame:
    """Every customer row with ``dob`` and ``updated_at`` read day-first, else ISO."""
    return df.select(
        "customer_id",
        "source_file",
        parse_date_fallback(F.col("dob"), CUSTOMER_DATE_FORMATS).alias("dob"),
        parse_date_fallback(F.col("updated_at"), CUSTOMER_DATE_FORMATS).alias("updated_at"),
    )


def customer_history(df: DataFrame) -> DataFrame:
    """Every distinct cleaned version of each customer, with its validity interval.

    Versions are ordered by parsed ``updated_at`` (unparseable oldest);
    ``valid_to`` is the next version's ``updated_at`` and the last version
    is current.  A window per customer is safe here: its size is the
    number of versions of one customer, not of transactions.
    """
    cleaned = df.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        "full_name",
        normalize_text(F.col("email")).alias("email"),
        customer_update_date(F.col("dob")).alias("dob"),
        normalize_text(F.col("risk_category")).alias("risk_category"),
        customer_update_date(F.col("updated_at")).alias("valid_from"),
    ).distinct()
    order = [F.col("valid_from").asc_nulls_first(), F.col("email").asc_nulls_first(),
             F.col("risk_category").asc_nulls_first(), F.col("full_name").asc_nulls_first(), F.col("dob").asc_nulls_first()]
    w = Window.partitionBy("customer_id").orderBy(*order)
    versioned = cleaned.withColumns(
        {"version": F.row_number().over(w), "valid_to": F.lead("valid_from").over(w), "_next": F.lead(F.lit(1)).over(w)}
    )
    return versioned.select(
        "customer_id", "version", "full_name", "email", "dob", "risk_category", "valid_from", "valid_to",
        F.col("_next").isNull().alias("is_current"),
    )
