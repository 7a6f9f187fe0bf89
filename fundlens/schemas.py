"""Declared schemas, keys and metric sets of the fundamentals tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Statement amounts, in declared column order.
AMOUNT_COLUMNS = (
    "revenue",
    "ebitda",
    "ebit",
    "net_income",
    "total_assets",
    "total_equity",
    "total_debt",
    "cash_and_equiv",
    "current_assets",
    "current_liabilities",
    "capex",
    "operating_cash_flow",
    "shares_outstanding",
)

COMPANY_COLUMNS = ("ticker", "name", "sector", "industry", "country", "currency")
STATEMENT_COLUMNS = ("ticker", "fiscal_year") + AMOUNT_COLUMNS
QUOTE_COLUMNS = ("ticker", "price", "market_cap", "as_of_date")

COMPANIES_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in COMPANY_COLUMNS])
FINANCIALS_SCHEMA = T.StructType(
    [T.StructField("ticker", T.StringType()), T.StructField("fiscal_year", T.IntegerType())]
    + [T.StructField(c, T.DoubleType()) for c in AMOUNT_COLUMNS]
)
MARKET_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("market_cap", T.DoubleType()),
        T.StructField("as_of_date", T.DateType()),
    ]
)

SCHEMAS = {
    "companies": COMPANIES_SCHEMA,
    "financials": FINANCIALS_SCHEMA,
    "market_data": MARKET_SCHEMA,
}

# Primary keys and NOT NULL columns of each input table.
KEYS = {
    "companies": ("ticker",),
    "financials": ("ticker", "fiscal_year"),
    "market_data": ("ticker",),
}
REQUIRED = {
    "companies": ("ticker", "name", "sector"),
    "financials": ("ticker", "fiscal_year"),
    "market_data": ("ticker",),
}
# Column defaults applied when the column is absent from an input file.
DEFAULTS = {"companies": {"currency": "INR"}}

# The metrics table: key, then the twelve published metrics in stored order.
METRIC_COLUMNS = (
    "revenue_growth",
    "ebitda_margin",
    "net_margin",
    "roe",
    "roa",
    "debt_to_equity",
    "current_ratio",
    "fcf",
    "fcf_yield",
    "pe_ratio",
    "ev_ebitda",
    "pb_ratio",
)
METRICS_TABLE_COLUMNS = ("ticker", "fiscal_year") + METRIC_COLUMNS

# Metrics defined for every year (the rest need a quote and the latest year).
YEARLY_METRICS = (
    "revenue_growth",
    "ebitda_margin",
    "net_margin",
    "roe",
    "roa",
    "debt_to_equity",
    "current_ratio",
)

# Metric sets of the peer analysis, in output order.
BENCH = (
    "revenue_growth",
    "ebitda_margin",
    "net_margin",
    "roe",
    "roa",
    "debt_to_equity",
    "current_ratio",
    "fcf_yield",
    "pe_ratio",
    "ev_ebitda",
    "pb_ratio",
)
CHEAP = ("pe_ratio", "ev_ebitda", "pb_ratio")
STRONG = ("roe", "roa", "ebitda_margin", "net_margin", "fcf_yield", "revenue_growth")
RANKED = CHEAP + STRONG
PEER = ("ebitda_margin", "net_margin", "roe", "roa", "revenue_growth", "fcf_yield")
GAP_METRICS = ("ebitda_margin", "net_margin", "roe", "roa", "revenue_growth")
# The financial profile by which companies count as alike.
PROFILE = ("roe", "roa", "ebitda_margin", "net_margin", "revenue_growth")

# Comparative valuation keeps fcf_yield after the three multiples.
VALUATION_METRIC_ORDER = (
    "revenue_growth",
    "ebitda_margin",
    "net_margin",
    "roe",
    "roa",
    "debt_to_equity",
    "current_ratio",
    "fcf",
    "pe_ratio",
    "ev_ebitda",
    "pb_ratio",
    "fcf_yield",
)
