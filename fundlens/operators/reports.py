"""Report tables for the dashboard, computed for every company at once.

A dashboard shows one company at a time; here each report is a table over
all companies that a lookup by ticker or sector narrows afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.functions import labels as L
from fundlens.operators.cleaning import unique_companies
from fundlens.operators.joins import join_groups
from fundlens.operators.panel import latest_per_company
from fundlens.schemas import PEER


def filter_sector(companies: DataFrame, sector: str | None = None) -> DataFrame:
    """Companies of one sector, exact text; ``None`` keeps every row."""
    if sector is None:
        return companies
    return companies.where(F.col("sector") == F.lit(sector))


def text_match(text: str) -> Column:
    """Ticker or name contains ``text`` as a literal substring, ignoring case; '' matches all."""
    needle = F.lower(F.lit(text))
    by_ticker = F.coalesce(F.lower(F.col("ticker")).contains(needle), F.lit(False))
    by_name = F.coalesce(F.lower(F.col("name")).contains(needle), F.lit(False))
    return by_ticker | by_name


def search_companies(companies: DataFrame, text: str = "") -> DataFrame:
    return companies.where(text_match(text))


def lookup(df: DataFrame, key: str, values: Sequence) -> DataFrame:
    """Rows whose ``key`` equals one of ``values`` exactly (a company, a valuation row, a sector)."""
    return df.where(F.col(key).isin(list(values)))


def company_lookup(companies: DataFrame, tickers: Sequence[str]) -> DataFrame:
    return lookup(companies, "ticker", tickers)


def company_history(panel_or_metrics: DataFrame, tickers: Sequence[str]) -> DataFrame:
    """Rows of the chosen tickers, oldest year first."""
    return panel_or_metrics.where(F.col("ticker").isin(list(tickers))).orderBy("ticker", "fiscal_year")


def sectors(companies: DataFrame) -> DataFrame:
    return companies.select("sector").where(F.col("sector").isNotNull()).distinct()


def company_list(companies: DataFrame, panel: DataFrame, sector: str | None = None, text: str = "") -> DataFrame:
    """Matching companies with their own latest revenue growth, its direction and magnitude."""
    chosen = filter_sector(unique_companies(companies), sector).where(text_match(text))
    latest = latest_per_company(panel).select("ticker", "revenue_growth")
    return chosen.join(latest, "ticker", "left").select(
        "ticker",
        "name",
        "revenue_growth",
        L.direction("revenue_growth").alias("direction"),
        F.abs("revenue_growth").alias("magnitude"),
    )


OVERVIEW_METRICS = (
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


def company_overview(companies: DataFrame, panel: DataFrame, scores: DataFrame, latest_year: Column) -> DataFrame:
    """One card per company with a latest row: labels, last metrics, composite, implied market cap."""
    latest = latest_per_company(panel)
    cards = unique_companies(companies).join(latest, "ticker").join(
        scores.select("ticker", "composite_score"), "ticker", "left"
    )
    implied = L.implied_market_cap("net_income", "pe_ratio")
    return cards.select(
        "ticker",
        L.company_label().alias("company_label"),
        "sector",
        "country",
        L.fiscal_label(latest_year).alias("fiscal_label"),
        *OVERVIEW_METRICS,
        "composite_score",
        implied.alias("implied_market_cap"),
        L.compact_amount(implied).alias("implied_market_cap_label"),
    )


# (position, card title, overview column, decimals, unit suffix)
KPI_CARDS = (
    (1, "Revenue Growth", "revenue_growth", 1, "%"),
    (2, "EBITDA Margin", "ebitda_margin", 1, "%"),
    (3, "Net Margin", "net_margin", 1, "%"),
    (4, "ROE", "roe", 1, "%"),
    (5, "ROA", "roa", 1, "%"),
    (6, "Debt / Equity", "debt_to_equity", 2, "x"),
    (7, "Current Ratio", "current_ratio", 2, "x"),
    (8, "FCF Yield", "fcf_yield", 1, "%"),
    (9, "P/E Ratio", "pe_ratio", 1, "x"),
    (10, "EV / EBITDA", "ev_ebitda", 1, "x"),
    (11, "P/B Ratio", "pb_ratio", 1, "x"),
    (12, "Composite Score", "composite_score", 1, ""),
)


def kpi_cards(overview: DataFrame) -> DataFrame:
    """Twelve labelled cards per overview row, generated in place (no join, no shuffle)."""
    cards = F.array(
        *[
            F.struct(
                F.lit(pos).alias("position"),
                F.lit(title).alias("kpi"),
                F.col(column).alias("value"),
                L.fixed_label(F.col(column), digits, suffix).alias("label"),
            )
            for pos, title, column, digits, suffix in KPI_CARDS
        ]
    )
    return overview.select("ticker", F.inline(cards))


# (panel, series, panel column) of the trend charts
TREND_SERIES = (
    ("overview", "Revenue", "revenue"),
    ("overview", "EBITDA", "ebitda"),
    ("revenue_net_income", "Revenue", "revenue"),
    ("revenue_net_income", "Net Income", "net_income"),
    ("margins", "EBITDA Margin %", "ebitda_margin"),
    ("margins", "Net Margin %", "net_margin"),
    ("returns", "ROE %", "roe"),
    ("returns", "ROA %", "roa"),
    ("leverage_liquidity", "Debt/Equity", "debt_to_equity"),
    ("leverage_liquidity", "Current Ratio", "current_ratio"),
)


def trend_series(panel: DataFrame) -> DataFrame:
    """Ten long-format points per company-year; NULL values keep their row."""
    points = F.array(
        *[
            F.struct(F.lit(p).alias("panel"), F.lit(s).alias("series"), F.col(c).alias("value"))
            for p, s, c in TREND_SERIES
        ]
    )
    return panel.select(
        "ticker", "fiscal_year", L.fiscal_label("fiscal_year").alias("fiscal_label"), F.inline(points)
    )


PEER_LABELS = (
    ("EBITDA Margin %", "ebitda_margin"),
    ("Net Margin %", "net_margin"),
    ("ROE %", "roe"),
    ("ROA %", "roa"),
    ("Revenue Growth %", "revenue_growth"),
    ("FCF Yield %", "fcf_yield"),
)


def peer_comparison(companies: DataFrame, panel: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """Six rows per company: its own last value beside the sector's rounded mean."""
    latest = latest_per_company(panel).select("ticker", *PEER)
    chosen = unique_companies(companies).where(F.col("sector").isNotNull()).select("ticker", "sector")
    means = benchmarks.select("sector", *[F.col(f"{c}_mean") for c in PEER])
    rows = join_groups(chosen.join(latest, "ticker"), means, ["sector"])
    pairs = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(label).alias("metric"),
                F.col(column).alias("company_value"),
                F.col(f"{column}_mean").alias("sector_mean"),
            )
            for i, (label, column) in enumerate(PEER_LABELS)
        ]
    )
    return rows.select("ticker", "sector", F.inline(pairs))


def valuation_map(valuation: DataFrame) -> DataFrame:
    """P/E against ROE by sector, with a bubble size from P/E and revenue."""
    return valuation.select(
        "sector", "ticker", "pe_ratio", "roe", L.bubble_size("pe_ratio", "revenue").alias("bubble_size")
    )
