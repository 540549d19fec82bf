"""Column expressions shared by the analyses.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation; none needs Python at run time.

Money rules: amounts are stored as doubles holding cent values. Sums are taken over whole
cents as 64-bit integers, which makes them exact and independent of how rows are spread
over partitions (double sums change in the last bits with the partitioning, and that would
change rounding and ties from run to run) while staying on Spark's fast integer path
(decimal sums of this width would run on ``BigDecimal``). Results become reais, as doubles,
only at the end: a whole number of cents divided by 100 is the double nearest the exact
amount, so "rounded to cents" needs no further step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from carteira import schemas

def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: str | Column) -> Column:
    """A stored amount as a whole number of cents (64-bit), rounded half away from zero."""
    scaled = col(c) * F.lit(100.0)
    return F.when(scaled >= 0, F.floor(scaled + 0.5)).otherwise(F.ceil(scaled - 0.5)).cast("long")


def money_sum(c: str | Column) -> Column:
    """Exact sum of amounts in cents (NULLs ignored, NULL when all are NULL)."""
    return F.sum(money(c))


def zero_money() -> Column:
    return F.lit(0).cast("long")


def amount(cents: str | Column) -> Column:
    """A whole number of cents as an amount in reais (double)."""
    return col(cents).cast("double") / F.lit(100.0)


def to_double(c: str | Column) -> Column:
    return col(c).cast("double")


def round_half_up(c: str | Column, digits: int = 2) -> Column:
    """Round half away from zero to ``digits`` decimals, returning a double.

    The value is first taken to ten decimals, so binary noise of a double does not decide a
    tie: 51 / 80 × 100 is 63.749999999999993 as a double and rounds to 63.8, as the exact
    value 63.75 does.
    """
    return F.round(col(c).cast("double").cast("decimal(38,10)"), digits).cast("double")


def zero_if_null(c: str | Column) -> Column:
    return F.coalesce(col(c), F.lit(0))


def ratio_pct(numerator: str | Column, denominator: str | Column, digits: int = 2) -> Column:
    """100 × numerator / denominator, rounded; NULL when the denominator is 0 or NULL."""
    quotient = F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))
    return round_half_up(quotient * F.lit(100.0), digits)


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def is_label(c: str | Column, label: str) -> Column:
    """Exact label match: case, blanks and accent form all count.

    A plain equality, so that filters on it reach the Parquet scan; for a NULL label it is
    NULL, which filters and ``when`` treat as no match.
    """
    return col(c) == F.lit(label)


def is_any_label(c: str | Column, labels: Sequence[str]) -> Column:
    """Exact match of any of ``labels`` (NULL for a NULL label, i.e. no match)."""
    return col(c).isin(*labels)


def count_where(condition: Column) -> Column:
    """Number of rows where ``condition`` holds, as a 64-bit count (0 for none)."""
    return F.count(F.when(condition, F.lit(1)))


def month_start(c: str | Column) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(col(c), "month")


def days_between(start: str | Column, end: str | Column) -> Column:
    """Whole days from ``start`` to ``end`` (negative when ``end`` is earlier), 64-bit."""
    return F.datediff(col(end), col(start)).cast("long")


def as_of_date(as_of=None) -> Column:
    """The reference date of a run: the given date, or today's date by default."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of.cast("date")
    return F.lit(str(as_of)).cast("date")


def lapse_band(days: str | Column) -> Column:
    """Lapse-risk band of a number of days without a billed due date (over 60 days)."""
    d = col(days)
    return (
        F.when(d > 180, F.lit(schemas.LAPSE_CRITICAL))
        .when(d > 90, F.lit(schemas.LAPSE_HIGH))
        .otherwise(F.lit(schemas.LAPSE_MODERATE))
    )


def add_years(c: str | Column, years: int) -> Column:
    """Calendar offset in whole years; 29 February becomes 28 February."""
    return F.add_months(col(c), 12 * years)


def clip(c: str | Column, lo: float, hi: float) -> Column:
    """Clamp to [lo, hi], keeping NULL as NULL."""
    v = col(c)
    return F.when(v < lo, F.lit(lo)).when(v > hi, F.lit(hi)).otherwise(v)
