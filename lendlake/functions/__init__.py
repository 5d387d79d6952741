"""Column expressions shared by the lending plans."""

from lendlake.functions.columns import (
    as_date,
    delinquent_at,
    is_blank_spaces,
    is_blank_whitespace,
    month_label,
    month_start,
    open_at,
    parse_day_first_date,
    parse_iso_date,
    parse_mixed_date,
    rate,
    row_fingerprint,
    to_double,
    to_int,
)

__all__ = [
    "as_date",
    "delinquent_at",
    "is_blank_spaces",
    "is_blank_whitespace",
    "month_label",
    "month_start",
    "open_at",
    "parse_day_first_date",
    "parse_iso_date",
    "parse_mixed_date",
    "rate",
    "row_fingerprint",
    "to_double",
    "to_int",
]
