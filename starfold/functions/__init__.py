"""Column expressions: text, numbers, dates and money."""

from starfold.functions.amounts import control_total, exact_sum, sales_amounts, to_cents
from starfold.functions.dates import format_date, matched_format, parse_mixed_dates
from starfold.functions.numbers import coerce_numeric, parse_grouped_number
from starfold.functions.text import (
    NA_TOKENS,
    canonicalize_values,
    default_blank,
    normalize_text,
    null_na_tokens,
    replace_sentinels,
    strip_edges,
)

__all__ = [
    "NA_TOKENS",
    "canonicalize_values",
    "coerce_numeric",
    "control_total",
    "default_blank",
    "exact_sum",
    "format_date",
    "matched_format",
    "normalize_text",
    "null_na_tokens",
    "parse_grouped_number",
    "parse_mixed_dates",
    "replace_sentinels",
    "sales_amounts",
    "strip_edges",
    "to_cents",
]
