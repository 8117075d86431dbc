"""Text normalisation and column-name cleaning."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters deleted from raw CSV header names during ingestion.
HEADER_DELETED_CHARS = "(){};,"


def normalize_text(col: Column | str) -> Column:
    """Remove leading and trailing space characters, then lower-case.

    Only the space character is trimmed: tabs and inner spaces stay, so a
    value with a trailing tab keeps it.
    """
    return F.lower(F.trim(F.col(col) if isinstance(col, str) else col))


def normalize_country(col: Column | str) -> Column:
    """Country code for comparisons: trimmed of spaces, upper-cased; empty becomes NULL."""
    c = F.upper(F.trim(F.col(col) if isinstance(col, str) else col))
    return F.when(c != "", c)


def sanitize_header_column(header: Column) -> Column:
    """Bronze header name: strip, lower-case, space and '=' to '_', delete ``(){};,``.

    Hyphens survive, so ``Txn-Date`` becomes ``txn-date``.
    """
    stripped = F.regexp_replace(header, r"^\s+|\s+$", "")
    spaced = F.regexp_replace(F.lower(stripped), "[ =]", "_")
    return F.regexp_replace(spaced, "[" + re.escape(HEADER_DELETED_CHARS) + "]", "")


def normalize_header_name(name: str) -> str:
    """Silver column name: strip, lower-case, space and '-' to '_'."""
    return name.strip().lower().replace(" ", "_").replace("-", "_")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`normalize_header_name`; collisions are an error."""
    seen: dict[str, str] = {}
    for old in df.columns:
        new = normalize_header_name(old)
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both become {new!r}")
        seen[new] = old
    return df.toDF(*seen)
