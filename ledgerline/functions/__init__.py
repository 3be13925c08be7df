"""Scalar column expressions shared by the operators."""

from ledgerline.functions.csv_fields import split_csv_line, strip_line_end, unquote
from ledgerline.functions.parsing import (
    MISSING_TOKENS,
    amount_is_negative,
    clean_text,
    is_missing,
    iso_weekday,
    month_start,
    parse_amount,
    parse_day_first_date,
    parse_postal_code,
    utc_date,
)

__all__ = [
    "MISSING_TOKENS",
    "amount_is_negative",
    "clean_text",
    "is_missing",
    "iso_weekday",
    "month_start",
    "parse_amount",
    "parse_day_first_date",
    "parse_postal_code",
    "split_csv_line",
    "strip_line_end",
    "unquote",
    "utc_date",
]
