"""Equivalent SQL (DuckDB dialect) for the panel jobs, over views named
``companies``, ``financials`` and ``market_data``.

The tests run these next to the Spark jobs and compare the results. Both
sides divide with a NULL for a zero denominator and evaluate every formula
in the same order, so results agree to the last bit.
"""

from __future__ import annotations

from fundlens.schemas import AMOUNT_COLUMNS, METRIC_COLUMNS, STATEMENT_COLUMNS

_FINITE = ",\n    ".join(f"CASE WHEN isfinite({c}) THEN {c} END AS {c}" for c in AMOUNT_COLUMNS)

# Clean statements: NaN and infinity to NULL, NULL keys dropped, exact
# repeats once, keys with differing rows dropped.
CLEAN_STATEMENTS_CTE = f"""
conformed AS (
  SELECT ticker, fiscal_year,
    {_FINITE}
  FROM financials
  WHERE ticker IS NOT NULL AND fiscal_year IS NOT NULL
),
versions AS (SELECT DISTINCT * FROM conformed),
clean AS (
  SELECT * FROM versions
  QUALIFY count(*) OVER (PARTITION BY ticker, fiscal_year) = 1
),
latest AS (SELECT max(fiscal_year) AS y FROM clean)"""

# The quote of each ticker whose market_data rows are all equal.
QUOTES_CTE = """
quotes AS (
  SELECT ticker, any_value(price) AS price, any_value(market_cap) AS market_cap
  FROM (SELECT DISTINCT ticker, price, market_cap, as_of_date FROM market_data WHERE ticker IS NOT NULL)
  GROUP BY ticker
  HAVING count(*) = 1
)"""


def panel_cte(target: str = "(SELECT y FROM latest)", fill_missing: bool = False) -> str:
    """Clean statements with the twelve metrics; multiples only on rows of ``target``."""
    on = f"c.fiscal_year = {target}"
    w = "PARTITION BY c.ticker ORDER BY c.fiscal_year"
    return f"""
panel AS (
  SELECT c.*,
    (c.revenue / nullif(lag(c.revenue) OVER ({w}), 0) - 1) * 100 AS revenue_growth,
    c.ebitda / nullif(c.revenue, 0) * 100 AS ebitda_margin,
    c.net_income / nullif(c.revenue, 0) * 100 AS net_margin,
    c.net_income / nullif(c.total_equity, 0) * 100 AS roe,
    c.net_income / nullif(c.total_assets, 0) * 100 AS roa,
    c.total_debt / nullif(c.total_equity, 0) AS debt_to_equity,
    c.current_assets / nullif(c.current_liabilities, 0) AS current_ratio,
    c.operating_cash_flow - c.capex AS fcf,
    CASE WHEN {on} THEN (c.operating_cash_flow - c.capex) / nullif(q.market_cap, 0) * 100 END AS fcf_yield,
    CASE WHEN {on} THEN q.price / nullif(c.net_income / nullif(c.shares_outstanding, 0), 0) END AS pe_ratio,
    CASE WHEN {on} THEN (q.market_cap + c.total_debt - c.cash_and_equiv) / nullif(c.ebitda, 0) END AS ev_ebitda,
    CASE WHEN {on} THEN q.market_cap / nullif(c.total_equity, 0) END AS pb_ratio
  FROM clean c LEFT JOIN quotes q ON q.ticker = c.ticker
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


PANEL_PREFIX = with_ctes(CLEAN_STATEMENTS_CTE, QUOTES_CTE, panel_cte())
_METRICS = ", ".join(("ticker", "fiscal_year") + METRIC_COLUMNS)
_STATEMENTS = ", ".join(STATEMENT_COLUMNS)

COMPUTE_METRICS_SQL = PANEL_PREFIX + f"SELECT {_METRICS} FROM panel"

STATEMENT_METRIC_PANEL_SQL = PANEL_PREFIX + f"SELECT {_STATEMENTS}, {', '.join(METRIC_COLUMNS)} FROM panel"

REVENUE_GROWTH_SQL = PANEL_PREFIX + "SELECT ticker, fiscal_year, revenue_growth FROM panel"

REVENUE_GROWTH_FILLED_SQL = with_ctes(CLEAN_STATEMENTS_CTE) + """
, filled AS (
  SELECT ticker, fiscal_year,
    last_value(revenue IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY fiscal_year
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f
  FROM clean
)
SELECT ticker, fiscal_year,
  (f / nullif(lag(f) OVER (PARTITION BY ticker ORDER BY fiscal_year), 0) - 1) * 100 AS revenue_growth
FROM filled"""

MARGINS_SQL = PANEL_PREFIX + "SELECT ticker, fiscal_year, ebitda_margin, net_margin FROM panel"
RETURNS_SQL = PANEL_PREFIX + "SELECT ticker, fiscal_year, roe, roa FROM panel"
LEVERAGE_LIQUIDITY_SQL = PANEL_PREFIX + "SELECT ticker, fiscal_year, debt_to_equity, current_ratio FROM panel"
FREE_CASH_FLOW_SQL = PANEL_PREFIX + "SELECT ticker, fiscal_year, fcf FROM panel"

VALUATION_MULTIPLES_SQL = with_ctes(CLEAN_STATEMENTS_CTE, QUOTES_CTE) + """
SELECT c.ticker, c.fiscal_year,
  c.net_income / nullif(c.shares_outstanding, 0) AS eps,
  q.price / nullif(c.net_income / nullif(c.shares_outstanding, 0), 0) AS pe_ratio,
  q.market_cap + c.total_debt - c.cash_and_equiv AS enterprise_value,
  (q.market_cap + c.total_debt - c.cash_and_equiv) / nullif(c.ebitda, 0) AS ev_ebitda,
  q.market_cap / nullif(c.total_equity, 0) AS pb_ratio,
  (c.operating_cash_flow - c.capex) / nullif(q.market_cap, 0) * 100 AS fcf_yield
FROM clean c LEFT JOIN quotes q ON q.ticker = c.ticker
WHERE c.fiscal_year = (SELECT y FROM latest)"""

LATEST_YEAR_SQL = with_ctes(CLEAN_STATEMENTS_CTE) + "SELECT CAST(y AS INTEGER) AS latest_year FROM latest"

LATEST_PERIOD_SQL = with_ctes(CLEAN_STATEMENTS_CTE) + f"""
SELECT {_STATEMENTS} FROM clean WHERE fiscal_year = (SELECT y FROM latest)"""

LATEST_PER_COMPANY_SQL = PANEL_PREFIX + f"""
SELECT {_METRICS} FROM panel
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fiscal_year DESC) = 1"""

STALE_COMPANIES_SQL = with_ctes(CLEAN_STATEMENTS_CTE) + """
SELECT ticker, CAST(max(fiscal_year) AS INTEGER) AS last_year,
  CAST((SELECT y FROM latest) - max(fiscal_year) AS INTEGER) AS years_behind
FROM clean GROUP BY ticker
HAVING max(fiscal_year) < (SELECT y FROM latest)"""

COMPANY_HISTORY_SQL = PANEL_PREFIX + f"""
SELECT {_METRICS} FROM panel WHERE ticker IN ('QVZR', 'NA') ORDER BY ticker, fiscal_year"""

CONFORM_TYPES_SQL = f"""
SELECT ticker, CAST(fiscal_year AS INTEGER) AS fiscal_year,
  {_FINITE}
FROM financials"""

CLEAN_STATEMENTS_SQL = with_ctes(CLEAN_STATEMENTS_CTE) + f"SELECT {_STATEMENTS} FROM clean"

ALL_STATEMENTS_SQL = f"""
SELECT ticker, CAST(fiscal_year AS INTEGER) AS fiscal_year, {", ".join(AMOUNT_COLUMNS)} FROM financials"""

# Stored: clean statements up to 2023; batch: every row from 2024 or with no year.
# The batch is appended only when it has no NULL key, no repeated key and no stored key.
STATEMENT_APPEND_SQL = with_ctes(CLEAN_STATEMENTS_CTE) + f"""
, stored AS (SELECT {_STATEMENTS} FROM clean WHERE fiscal_year <= 2023),
batch AS (SELECT {_STATEMENTS} FROM financials WHERE fiscal_year >= 2024 OR fiscal_year IS NULL),
problems AS (
  SELECT (SELECT count(*) FROM batch WHERE ticker IS NULL OR fiscal_year IS NULL)
    + (SELECT count(*) FROM (SELECT ticker, fiscal_year FROM batch
         WHERE ticker IS NOT NULL AND fiscal_year IS NOT NULL GROUP BY ALL HAVING count(*) > 1))
    + (SELECT count(*) FROM (SELECT DISTINCT b.ticker, b.fiscal_year FROM batch b
         JOIN stored s ON s.ticker = b.ticker AND s.fiscal_year = b.fiscal_year)) AS n
)
SELECT * FROM stored
UNION ALL
SELECT * FROM batch WHERE (SELECT n FROM problems) = 0"""


COMPANY_STATEMENTS_SQL = with_ctes(CLEAN_STATEMENTS_CTE) + f"""
SELECT {_STATEMENTS} FROM clean WHERE ticker IN ('QVZR', 'NA') ORDER BY ticker, fiscal_year"""


def _cagr(column: str) -> str:
    return f"""CASE WHEN max(fiscal_year) > min(fiscal_year)
      AND arg_min_null({column}, fiscal_year) > 0 AND arg_max_null({column}, fiscal_year) > 0
    THEN (pow(arg_max_null({column}, fiscal_year) / arg_min_null({column}, fiscal_year),
      1.0::DOUBLE / (max(fiscal_year) - min(fiscal_year))) - 1) * 100 END AS {column}_cagr"""


FIVE_YEAR_REVIEW_SQL = PANEL_PREFIX + f"""
SELECT ticker, min(fiscal_year)::INTEGER AS first_year, max(fiscal_year)::INTEGER AS last_year,
  count(*)::INTEGER AS years,
  {_cagr("revenue")},
  {_cagr("net_income")},
  avg(ebitda_margin) AS ebitda_margin_mean, avg(net_margin) AS net_margin_mean,
  avg(roe) AS roe_mean, avg(roa) AS roa_mean, sum(fcf) AS fcf_total,
  count(*) FILTER (net_income < 0)::INTEGER AS loss_years
FROM panel WHERE fiscal_year >= (SELECT y FROM latest) - 4
GROUP BY ticker"""

MARKET_ROLLUP_SQL = with_ctes(CLEAN_STATEMENTS_CTE) + """
, known AS (
  SELECT ticker, any_value(currency) AS currency, any_value(sector) AS sector, any_value(industry) AS industry
  FROM (SELECT DISTINCT * FROM companies WHERE ticker IS NOT NULL)
  GROUP BY ticker HAVING count(*) = 1
)
SELECT CASE grouping(sector, industry) WHEN 0 THEN 'industry' WHEN 1 THEN 'sector' ELSE 'total' END AS level,
  fiscal_year::INTEGER AS fiscal_year, currency, sector, industry, count(*) AS companies,
  sum(revenue) AS revenue, sum(ebitda) AS ebitda, sum(net_income) AS net_income,
  sum(ebitda) FILTER (revenue IS NOT NULL) / nullif(sum(revenue) FILTER (ebitda IS NOT NULL), 0) * 100 AS ebitda_margin,
  sum(net_income) FILTER (revenue IS NOT NULL) / nullif(sum(revenue) FILTER (net_income IS NOT NULL), 0) * 100 AS net_margin
FROM clean JOIN known USING (ticker)
GROUP BY GROUPING SETS ((fiscal_year, currency, sector, industry), (fiscal_year, currency, sector), (fiscal_year, currency))"""
