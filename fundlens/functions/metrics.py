"""Financial and valuation metrics as column expressions.

Every ratio divides with ``div``: a zero or NULL denominator gives NULL
rather than infinity. Percent metrics are scaled by 100. Values stay
unrounded. Negative multiples (losses, negative equity) are kept as they
are, so they rank as the cheapest values in peer percentiles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundlens.functions.numeric import div

HUNDRED = 100.0


def ebitda_margin() -> Column:
    return div("ebitda", "revenue") * HUNDRED


def net_margin() -> Column:
    return div("net_income", "revenue") * HUNDRED


def roe() -> Column:
    """Return on same-year (not average) equity."""
    return div("net_income", "total_equity") * HUNDRED


def roa() -> Column:
    return div("net_income", "total_assets") * HUNDRED


def debt_to_equity() -> Column:
    return div("total_debt", "total_equity")


def current_ratio() -> Column:
    return div("current_assets", "current_liabilities")


def fcf() -> Column:
    """Free cash flow; negative when capex exceeds operating cash flow."""
    return F.col("operating_cash_flow") - F.col("capex")


def growth(current: Column, previous: Column) -> Column:
    """(current / previous - 1) * 100, NULL when previous is zero or either is NULL."""
    return (div(current, previous) - 1.0) * HUNDRED


def eps() -> Column:
    return div("net_income", "shares_outstanding")


def pe_ratio() -> Column:
    """Price over earnings per share, not market cap over net income."""
    return div(F.col("price"), eps())


def enterprise_value() -> Column:
    return F.col("market_cap") + F.col("total_debt") - F.col("cash_and_equiv")


def ev_ebitda() -> Column:
    return div(enterprise_value(), F.col("ebitda"))


def pb_ratio() -> Column:
    return div("market_cap", "total_equity")


def fcf_yield() -> Column:
    return div(fcf(), F.col("market_cap")) * HUNDRED


YEARLY = {
    "ebitda_margin": ebitda_margin,
    "net_margin": net_margin,
    "roe": roe,
    "roa": roa,
    "debt_to_equity": debt_to_equity,
    "current_ratio": current_ratio,
    "fcf": fcf,
}

MULTIPLES = {
    "fcf_yield": fcf_yield,
    "pe_ratio": pe_ratio,
    "ev_ebitda": ev_ebitda,
    "pb_ratio": pb_ratio,
}
