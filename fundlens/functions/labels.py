"""Display values of the report tables, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundlens.functions.numeric import ColumnOrName, col, round_half_even

# Shown in place of a missing value.
MISSING = "—"


def fixed_label(c: ColumnOrName, digits: int, suffix: str = "") -> Column:
    """Value rounded half to even, written with exactly ``digits`` decimals plus a suffix.

    A missing value gives the dash alone; a value that rounds to zero is
    written without a minus sign.
    """
    rounded = round_half_even(c, digits)
    text = F.concat(F.format_string(f"%.{digits}f", rounded), F.lit(suffix))
    return F.when(col(c).isNull(), F.lit(MISSING)).otherwise(text)


def compact_amount(c: ColumnOrName) -> Column:
    """From 1000 up: thousands with one decimal (half to even) plus K; below: nearest integer, halves up."""
    c = col(c)
    thousands = F.concat(F.format_string("%.1f", round_half_even(c / F.lit(1000.0), 1)), F.lit("K"))
    units = F.floor(c + F.lit(0.5)).cast("bigint").cast("string")
    return F.when(c.isNull(), F.lit(None)).when(c >= F.lit(1000.0), thousands).otherwise(units)


def direction(c: ColumnOrName) -> Column:
    """'up' for a value >= 0, 'down' for a negative one, NULL for NULL."""
    c = col(c)
    return F.when(c >= 0, F.lit("up")).when(c < 0, F.lit("down"))


def fiscal_label(year: ColumnOrName) -> Column:
    return F.concat(F.lit("FY"), col(year).cast("string"))


def company_label(name: ColumnOrName = "name", ticker: ColumnOrName = "ticker") -> Column:
    """'Name (TICKER)', NULL when the name is missing."""
    return F.concat(col(name), F.lit(" ("), col(ticker), F.lit(")"))


def implied_market_cap(net_income: ColumnOrName = "net_income", pe: ColumnOrName = "pe_ratio") -> Column:
    """Net income times P/E; NULL when either is NULL or zero."""
    a, b = col(net_income), col(pe)
    return F.when((a != 0) & (b != 0), a * b)


def bubble_size(pe: ColumnOrName = "pe_ratio", revenue: ColumnOrName = "revenue") -> Column:
    """max(10, sqrt(P/E x revenue) / 8); NULL or zero inputs count as 1, a negative product gives 10."""
    p = F.coalesce(F.nullif(col(pe), F.lit(0.0)), F.lit(1.0))
    r = F.coalesce(F.nullif(col(revenue), F.lit(0.0)), F.lit(1.0))
    product = p * r
    return F.when(product < 0, F.lit(10.0)).otherwise(
        F.greatest(F.lit(10.0), F.sqrt(product) / F.lit(8.0))
    )


def bar_share(score: ColumnOrName) -> Column:
    """Bar width out of 50 for a 0-100 score; NULL for a NULL score."""
    s = col(score)
    return F.when(s.isNotNull(), F.least(s, F.lit(100.0)) / F.lit(100.0) * F.lit(50.0))
