"""Column-level functions: text normalisation, header names, value parsing."""

from vaultline.functions.parsing import (
    parse_amount,
    parse_date,
    parse_date_fallback,
    parse_date_lenient,
    utc_date,
)
from vaultline.functions.text import (
    normalize_country,
    normalize_header_name,
    normalize_text,
    sanitize_header_column,
)

__all__ = [
    "normalize_country",
    "normalize_header_name",
    "normalize_text",
    "parse_amount",
    "parse_date",
    "parse_date_fallback",
    "parse_date_lenient",
    "sanitize_header_column",
    "utc_date",
]
