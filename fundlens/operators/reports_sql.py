"""Equivalent SQL (DuckDB dialect) for the lookups and report tables."""

from __future__ import annotations

from fundlens.operators.panel_sql import CLEAN_STATEMENTS_CTE, QUOTES_CTE, panel_cte, with_ctes
from fundlens.operators.peers_sql import SCORED, SECTORS_CTE, round_even, universe_cte
from fundlens.operators.reports import KPI_CARDS, OVERVIEW_METRICS, PEER_LABELS, TREND_SERIES

SECTORS_SQL = "SELECT DISTINCT sector FROM companies WHERE sector IS NOT NULL"

FILTER_SECTOR_SQL = "SELECT * FROM companies WHERE sector = 'Software Services'"

SEARCH_COMPANIES_SQL = """
SELECT * FROM companies
WHERE contains(lower(ticker), lower('ara')) OR coalesce(contains(lower(name), lower('ara')), false)"""

COMPANY_LOOKUP_SQL = "SELECT * FROM companies WHERE ticker IN ('QVZR', 'NA', 'ZZZZZZ')"

_UNIQUE_COMPANIES = """
unique_companies AS (
  SELECT ticker, any_value(name) AS name, any_value(sector) AS sector, any_value(country) AS country
  FROM (SELECT DISTINCT * FROM companies WHERE ticker IS NOT NULL)
  GROUP BY ticker HAVING count(*) = 1
)"""

_LATEST_ROWS = """
latest_rows AS (
  SELECT * FROM panel QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fiscal_year DESC) = 1
)"""

_PANEL = with_ctes(CLEAN_STATEMENTS_CTE, QUOTES_CTE, panel_cte(), _UNIQUE_COMPANIES, _LATEST_ROWS)

COMPANY_LIST_SQL = _PANEL + """
SELECT c.ticker, c.name, l.revenue_growth,
  CASE WHEN l.revenue_growth >= 0 THEN 'up' WHEN l.revenue_growth < 0 THEN 'down' END AS direction,
  abs(l.revenue_growth) AS magnitude
FROM unique_companies c LEFT JOIN latest_rows l ON l.ticker = c.ticker
WHERE c.sector = 'Pharmaceuticals'
  AND (contains(lower(c.ticker), lower('ix')) OR coalesce(contains(lower(c.name), lower('ix')), false))"""


def _fixed(expr: str, digits: int, suffix: str) -> str:
    return (
        f"CASE WHEN {expr} IS NULL THEN '—' ELSE "
        f"CAST(CAST({round_even(expr, digits)} AS DECIMAL(38, {digits})) AS VARCHAR) || '{suffix}' END"
    )


_IMPLIED = "CASE WHEN l.net_income <> 0 AND l.pe_ratio <> 0 THEN l.net_income * l.pe_ratio END"

_OVERVIEW = SCORED + f""",
{_UNIQUE_COMPANIES.strip()},
{_LATEST_ROWS.strip()},
overview AS (
  SELECT c.ticker,
    c.name || ' (' || c.ticker || ')' AS company_label,
    c.sector, c.country,
    'FY' || CAST((SELECT y FROM latest) AS VARCHAR) AS fiscal_label,
    {", ".join(f"l.{m}" for m in OVERVIEW_METRICS)},
    s.composite_score,
    {_IMPLIED} AS implied_market_cap,
    CASE WHEN ({_IMPLIED}) IS NULL THEN NULL
      WHEN ({_IMPLIED}) >= 1000 THEN CAST(CAST({round_even(f"({_IMPLIED}) / 1000", 1)} AS DECIMAL(38, 1)) AS VARCHAR) || 'K'
      ELSE CAST(CAST(floor(({_IMPLIED}) + 0.5) AS BIGINT) AS VARCHAR) END AS implied_market_cap_label
  FROM unique_companies c
  JOIN latest_rows l ON l.ticker = c.ticker
  LEFT JOIN scored s ON s.ticker = c.ticker
)
"""

COMPANY_OVERVIEW_SQL = _OVERVIEW + "SELECT * FROM overview"

KPI_CARDS_SQL = _OVERVIEW + "\nUNION ALL\n".join(
    f"SELECT ticker, {pos} AS position, '{title}' AS kpi, {col} AS value, {_fixed(col, digits, suffix)} AS label FROM overview"
    for pos, title, col, digits, suffix in KPI_CARDS
)

TREND_SERIES_SQL = with_ctes(CLEAN_STATEMENTS_CTE, QUOTES_CTE, panel_cte()) + "\nUNION ALL\n".join(
    f"SELECT ticker, fiscal_year, 'FY' || CAST(fiscal_year AS VARCHAR) AS fiscal_label, '{p}' AS panel, "
    f"'{s}' AS series, {c} AS value FROM panel"
    for p, s, c in TREND_SERIES
)

PEER_COMPARISON_SQL = with_ctes(
    CLEAN_STATEMENTS_CTE, QUOTES_CTE, panel_cte(), SECTORS_CTE, universe_cte(), _UNIQUE_COMPANIES, _LATEST_ROWS
) + f"""
, bench AS (
  SELECT sector, {", ".join(f"{round_even(f'avg({c})', 2)} AS {c}_mean" for _, c in PEER_LABELS)}
  FROM universe GROUP BY sector
),
rows_ AS (
  SELECT c.ticker, c.sector, {", ".join(f"l.{col}" for _, col in PEER_LABELS)},
    {", ".join(f"b.{col}_mean" for _, col in PEER_LABELS)}
  FROM unique_companies c
  JOIN latest_rows l ON l.ticker = c.ticker
  LEFT JOIN bench b ON b.sector = c.sector
  WHERE c.sector IS NOT NULL
)
""" + "\nUNION ALL\n".join(
    f"SELECT ticker, sector, {i + 1} AS position, '{label}' AS metric, {col} AS company_value, "
    f"{col}_mean AS sector_mean FROM rows_"
    for i, (label, col) in enumerate(PEER_LABELS)
)


def _bar(score: str) -> str:
    return f"CASE WHEN {score} IS NOT NULL THEN least({score}, 100) / 100 * 50 END"


VALUATION_LEDGER_SQL = SCORED + f""",
{_UNIQUE_COMPANIES.strip()}
SELECT CAST(row_number() OVER (ORDER BY s.composite_score DESC NULLS LAST, s.ticker) AS INTEGER) AS position,
  s.ticker, c.name, s.sector, s.pe_ratio, s.ev_ebitda, s.roe, s.composite_score,
  CASE WHEN s.composite_score >= 0 THEN 'up' WHEN s.composite_score < 0 THEN 'down' END AS direction,
  s.quality_score, s.richness_score,
  {_bar("s.quality_score")} AS quality_bar, {_bar("s.richness_score")} AS richness_bar
FROM scored s LEFT JOIN unique_companies c ON c.ticker = s.ticker"""

VALUATION_MAP_SQL = SCORED + """
SELECT sector, ticker, pe_ratio, roe,
  CASE WHEN coalesce(nullif(pe_ratio, 0), 1) * coalesce(nullif(revenue, 0), 1) < 0 THEN 10.0
    ELSE greatest(10.0, sqrt(coalesce(nullif(pe_ratio, 0), 1) * coalesce(nullif(revenue, 0), 1)) / 8) END AS bubble_size
FROM scored"""

ALL_COMPANIES_SQL = "SELECT ticker, name, sector, industry, country, currency FROM companies"

COMPANIES_WITH_DEFAULT_CURRENCY_SQL = (
    "SELECT ticker, name, sector, industry, country, 'INR' AS currency FROM companies"
)
