"""Numeric and calendar expressions shared by the reports.

Ratios are computed in decimal arithmetic and rounded half away from zero on the exact
quotient, then cast to double. Dividing in doubles would round ties such as
23 / 80 = 28.75 % either way depending on the order of operations.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType

# Counts enter divisions as decimal(20,0): wide enough for any row count, narrow enough
# that Spark keeps at least 14 fractional digits in the quotient.
COUNT_DECIMAL = DecimalType(20, 0)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_count(c: str | Column) -> Column:
    """An integral column (a count or a sum of counts) as an exact decimal for ``ratio``."""
    return _col(c).cast(COUNT_DECIMAL)


def ratio(
    numerator: Column,
    denominator: Column,
    scale: int | None = None,
    factor: int = 1,
    on_zero: str = "null",
) -> Column:
    """``factor * numerator / denominator`` as a double, optionally rounded to ``scale`` decimals.

    Both operands must be decimal columns (wrap counts in ``as_count``); the quotient is
    exact before the single rounding step, half away from zero. A zero or null denominator
    gives null, or 0 with ``on_zero="zero"``.
    """
    num = numerator
    if factor != 1:
        num = num * F.lit(factor).cast(DecimalType(len(str(abs(factor))), 0))
    q = F.try_divide(num, denominator)
    if scale is not None:
        q = F.round(q, scale)
    q = q.cast(DoubleType())
    if on_zero == "zero":
        q = F.when(denominator == 0, F.lit(0.0)).otherwise(q)
    elif on_zero != "null":
        raise ValueError("on_zero must be 'null' or 'zero'")
    return q


def rate_pct(part: str | Column, whole: str | Column, scale: int | None = 1) -> Column:
    """Percentage ``100 * part / whole`` of two counts, rounded to ``scale``; null on a zero whole."""
    return ratio(as_count(part), as_count(whole), scale=scale, factor=100)


def mean_of(total: str | Column, n: str | Column, scale: int | None = 1) -> Column:
    """Exact mean of integers from their sum and count, rounded to ``scale``; null when n is 0."""
    return ratio(as_count(total), as_count(n), scale=scale)


def rounded(c: str | Column, scale: int) -> Column:
    """Round a decimal column half away from zero and return a double."""
    return F.round(_col(c), scale).cast(DoubleType())


def days_between(end: str | Column, start: str | Column) -> Column:
    """Whole days from ``start`` to ``end`` (negative when ``end`` comes first)."""
    return F.datediff(_col(end), _col(start))


def month_start(c: str | Column) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(_col(c), "month")


def week_start(c: str | Column) -> Column:
    """The Monday on or before a date."""
    return F.trunc(_col(c), "week")


def filled_exact(status: str | Column = "status") -> Column:
    """True exactly when the stored status is ``'Filled'`` (case and spaces matter), never null."""
    return F.coalesce(_col(status) == F.lit("Filled"), F.lit(False))


def sorted_small(df, *order):
    """Sort a result whose row count is bounded by the calendar or a fixed set of categories.

    Such results (one row per month, week, status or source channel) are moved to one task
    after they were computed, and sorted there instead of range-partitioned, which saves the sampling pass of a global sort.
    Results that grow with the data use ``orderBy`` instead.
    """
    return df.repartition(1).sortWithinPartitions(*order)
