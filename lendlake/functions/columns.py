"""Column expressions for typing raw text and for the lending predicates.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and behave the same with ANSI mode on or off: every parse uses
a ``try_`` form that yields null instead of raising.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_FORMAT = "yyyy-MM-dd"
DAY_FIRST_FORMAT = "dd/MM/yyyy"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value: dt.date | str | Column) -> Column:
    """A date literal (or column) for cutoffs; strings must be ``yyyy-MM-dd``."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def parse_iso_date(c: Column | str) -> Column:
    """Date when the text is exactly ``yyyy-MM-dd`` and a real day, else null."""
    return F.try_to_date(_col(c), ISO_FORMAT)


def parse_day_first_date(c: Column | str) -> Column:
    """Date when the text is exactly ``dd/MM/yyyy`` and a real day, else null."""
    return F.try_to_date(_col(c), DAY_FIRST_FORMAT)


def parse_mixed_date(c: Column | str) -> Column:
    """ISO first, then day-first, else null (``n/a`` and impossible days are null)."""
    return F.coalesce(parse_iso_date(c), parse_day_first_date(c))


def to_double(c: Column | str) -> Column:
    """Double when the text is a number, else null (a decimal comma is not)."""
    return _col(c).try_cast("double")


def to_int(c: Column | str) -> Column:
    """Integer from numeric text with any fractional part truncated, else null."""
    return _col(c).try_cast("double").try_cast("int")


def is_blank_spaces(c: Column | str) -> Column:
    """Null, empty or made only of space characters; a tab is not blank."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def is_blank_whitespace(c: Column | str) -> Column:
    """Non-null and made only of spaces, tabs or line breaks, or empty."""
    c = _col(c)
    return c.isNotNull() & c.rlike(r"^[ \t\r\n]*$")


def month_start(c: Column | str) -> Column:
    """First day of the month as a date."""
    return F.trunc(_col(c), "month")


def month_label(c: Column | str) -> Column:
    """First day of the month as ``yyyy-MM-dd`` text (null for a null date)."""
    return F.date_format(month_start(c), ISO_FORMAT)


def open_at(paid_at: Column | str, cutoff: dt.date | str | Column) -> Column:
    """True when not paid by the cutoff: never paid, or paid strictly after it."""
    paid_at = _col(paid_at)
    return paid_at.isNull() | (paid_at > as_date(cutoff))


def delinquent_at(due_date: Column | str, paid_at: Column | str,
                  cutoff: dt.date | str | Column) -> Column:
    """Due on or before the cutoff and still open at it (null due date: false)."""
    due = _col(due_date)
    return F.coalesce(due <= as_date(cutoff), F.lit(False)) & open_at(paid_at, cutoff)


def rate(hits: Column | str, total: Column | str, scale: int = 4) -> Column:
    """``hits / total`` rounded half up to ``scale`` places; null when total is 0 or null."""
    return F.round(F.try_divide(_col(hits).cast("double"), _col(total).cast("double")), scale)


def row_fingerprint(columns: Sequence[str]) -> list[Column]:
    """128 bits that tell a row's values apart, nulls included, as two longs."""
    nulls = [F.col(c).isNull() for c in columns]
    return [F.xxhash64(*columns, *nulls).alias("fingerprint_1"), F.xxhash64(F.lit(1), *nulls, *reversed(columns)).alias("fingerprint_2")]
