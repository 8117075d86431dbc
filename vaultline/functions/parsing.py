"""Strict, null-safe parsing of amounts and dates held as text.

Under ANSI mode ``to_date`` and ``cast`` raise on bad input, so every
parser here uses the ``try_`` forms behind a regular-expression guard that
also rejects the looser inputs Spark would otherwise accept (``5d`` or
``1e3`` as numbers, single-digit fields for ``MM``, year ``0000``).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally negative, after commas are deleted.
AMOUNT_PATTERN = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Date layouts tried by the lenient parser, in order: year-month-day,
# day-month-year, month-day-year, one- or two-digit day and month.
LENIENT_DATE_FORMATS = ("yyyy-M-d", "d-M-yyyy", "M-d-yyyy")

# Day-first layout, then ISO: the two layouts customer extracts mix.
CUSTOMER_DATE_FORMATS = ("dd-MM-yyyy", "yyyy-MM-dd")

_FIELD_PATTERNS = {"yyyy": r"[0-9]{4}", "MM": r"[0-9]{2}", "dd": r"[0-9]{2}", "M": r"[0-9]{1,2}", "d": r"[0-9]{1,2}"}


def _as_col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def format_regex(fmt: str) -> str:
    """Regular expression accepting exactly the texts ``fmt`` describes."""
    parts = re.split(r"(yyyy|MM|dd|M|d)", fmt)
    return "^" + "".join(_FIELD_PATTERNS.get(p, re.escape(p)) for p in parts) + "$"


def parse_amount(col: Column | str) -> Column:
    """Amount text to double: commas deleted, surrounding spaces ignored.

    ``'1,234.50'`` gives 1234.5 and ``'1.234,50'`` gives 1.2345 (decimal
    commas are not understood); ``'$5'``, ``'N/A'``, empty and NULL give NULL.
    """
    text = F.trim(F.regexp_replace(_as_col(col), ",", ""))
    return F.when(text.rlike(AMOUNT_PATTERN), text.try_cast("double"))


def parse_date(col: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """Date in exactly one layout, else NULL (also for impossible dates)."""
    c = _as_col(col)
    parsed = F.try_to_date(c, fmt)
    return F.when(c.rlike(format_regex(fmt)) & (F.year(parsed) >= 1), parsed)


def parse_date_fallback(col: Column | str, formats: tuple[str, ...] = CUSTOMER_DATE_FORMATS) -> Column:
    """First layout of ``formats`` that parses, else NULL."""
    return F.coalesce(*[parse_date(col, f) for f in formats])


def parse_date_lenient(col: Column | str) -> Column:
    """Join dates written year-first, day-first or month-first, with '-' separators."""
    return parse_date_fallback(col, LENIENT_DATE_FORMATS)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_as_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))
