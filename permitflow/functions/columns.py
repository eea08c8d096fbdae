"""Scalar Column expressions.  All are built-in Spark expressions, so they stay
inside whole-stage code generation."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gender codes used by every system.
GENDER_TITLES = {1: "Male", 2: "Female", 3: "Transgender"}

# A national id has this many digits once spaces and hyphens are removed.
NATIONAL_ID_DIGITS = 13


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_of_date(as_of: str | _dt.date | None) -> Column:
    """The report date of a run: the given day, or today's date."""
    if as_of is None:
        return F.current_date()
    return F.lit(_dt.date.fromisoformat(str(as_of)))


def age_years(dob: str | Column, as_of: str | _dt.date | Column) -> Column:
    """Completed years between a birth date and a report date.

    Computed on yyyymmdd numbers, so a 29 February birthday completes on
    1 March in other years and ages never depend on month lengths.
    """
    as_of_col = as_of if isinstance(as_of, Column) else as_of_date(as_of)
    stamp = lambda d: (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d))
    return F.floor((stamp(as_of_col) - stamp(col_(dob))) / 10000).cast("int")


def decode_gender(code: str | Column, otherwise: str | None = None) -> Column:
    """1, 2, 3 as Male, Female, Transgender; anything else as ``otherwise``."""
    c = col_(code)
    expr = F.when(c == 1, "Male").when(c == 2, "Female").when(c == 3, "Transgender")
    return expr.otherwise(F.lit(otherwise).cast("string"))


def to_day(ts: str | Column) -> Column:
    return F.to_date(col_(ts))


def days_between(end: str | Column, start: str | Column) -> Column:
    """Signed calendar days from ``start`` to ``end``."""
    return F.datediff(col_(end), col_(start))


def period_key(ts: str | Column) -> Column:
    """``yyyy-MM`` period of a date or timestamp."""
    return F.date_format(col_(ts), "yyyy-MM")


def year_of_period(ym: str | Column) -> Column:
    return F.substring_index(col_(ym), "-", 1)


def national_id(raw: str | Column) -> Column:
    """Normalised national id: spaces and hyphens removed, kept only when it is
    exactly 13 digits and not all zeros, else NULL."""
    cleaned = F.regexp_replace(col_(raw), "[ -]", "")
    ok = cleaned.rlike(f"^[0-9]{{{NATIONAL_ID_DIGITS}}}$") & (cleaned != F.lit("0" * NATIONAL_ID_DIGITS))
    return F.when(ok, cleaned)


def contact_number(raw: str | Column, digits: int = 11) -> Column:
    """Digits of a phone number, kept only when exactly ``digits`` long."""
    cleaned = F.regexp_replace(col_(raw), "[^0-9]", "")
    return F.when(F.length(cleaned) == digits, cleaned)


def is_paid(status: str | Column = "voucher_payment_status",
            payment_date: str | Column = "payment_date", lenient: bool = False) -> Column:
    """A voucher counts as paid when its status is exactly 'paid' and it has a
    payment date.  ``lenient`` compares the status trimmed and case-folded."""
    s = col_(status)
    if lenient:
        s = F.lower(F.trim(s))
    return (s == F.lit("paid")) & col_(payment_date).isNotNull()


def or_default(c: str | Column, value=0) -> Column:
    return F.coalesce(col_(c), F.lit(value))


def round_half_up(c: str | Column, places: int) -> Column:
    """Spark's ``round`` rounds half away from zero on the decimal text of a value."""
    return F.round(col_(c), places)


def ceil_div(numerator: str | Column, denominator: int) -> Column:
    """Integer ceiling of ``numerator / denominator`` (0 stays 0)."""
    n = col_(numerator).cast("long")
    return F.floor((n + F.lit(denominator - 1)) / F.lit(denominator)).cast("long")


def numeric_key(c: str | Column) -> Column:
    """An id stored as text cast to ``bigint``, so its maximum is numeric."""
    return col_(c).cast("long")


def report_date(as_of: str | _dt.date | None = None) -> Column:
    """The run's report date: the given day, or today's date."""
    return as_of_date(as_of)
