"""Numeric column expressions shared by every analysis."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def div(a: ColumnOrName, b: ColumnOrName) -> Column:
    """a / b, NULL when b is zero or either side is NULL (never infinity, never an error)."""
    return F.try_divide(col(a), col(b))


def finite_or_null(c: ColumnOrName) -> Column:
    """Turns NaN, +infinity and -infinity into NULL; other values pass unchanged."""
    c = col(c)
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None)).otherwise(c)


def is_non_finite(c: ColumnOrName) -> Column:
    c = col(c)
    return F.coalesce(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(False))


def round_half_even(c: ColumnOrName, digits: int) -> Column:
    """NumPy-style rounding: scale, round half to even, unscale; -0.0 becomes 0.0.

    Spark's ``round`` rounds half up and ``bround`` rounds the decimal value, so
    both differ from scaling first (0.545 -> 0.55 here, 0.54 with ``bround``).
    """
    scale = float(10**digits)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def row_mean(cols: Iterable[ColumnOrName]) -> Column:
    """Mean across columns skipping NULLs; NULL when every input is NULL."""
    cols = [col(c) for c in cols]
    total = cols[0]
    total = F.coalesce(total, F.lit(0.0))
    for c in cols[1:]:
        total = total + F.coalesce(c, F.lit(0.0))
    count = sum((c.isNotNull().cast("int") for c in cols[1:]), cols[0].isNotNull().cast("int"))
    return F.try_divide(total, count.cast("double"))


def constant_in_group(c: str, rows: Column) -> Column:
    """Aggregate test: every row of the group holds the same value of ``c``.

    NULLs compare equal to each other and differ from every value, so the
    column is constant when it is all NULL, or never NULL with min = max.
    Built only from min, max and count, it stays a hash aggregate with a
    map-side partial step.
    """
    present = F.count(F.col(c))
    return (present == 0) | ((present == rows) & (F.min(c) == F.max(c)))
