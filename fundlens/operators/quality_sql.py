"""Equivalent SQL (DuckDB dialect) for the quality checks and table statistics."""

from __future__ import annotations

from fundlens.operators.panel_sql import CLEAN_STATEMENTS_CTE, with_ctes
from fundlens.schemas import AMOUNT_COLUMNS

_FIN_COLS = "ticker, fiscal_year, " + ", ".join(AMOUNT_COLUMNS)

DUPLICATE_KEYS_SQL = f"""
WITH c AS (
  SELECT ticker, count(*) AS row_count, count(DISTINCT (ticker, name, sector, industry, country, currency)) AS distinct_rows
  FROM companies WHERE ticker IS NOT NULL GROUP BY ticker
),
f AS (
  SELECT ticker, fiscal_year, sum(n) AS row_count, count(*) AS distinct_rows
  FROM (SELECT {_FIN_COLS}, count(*) AS n FROM financials
        WHERE ticker IS NOT NULL AND fiscal_year IS NOT NULL GROUP BY ALL)
  GROUP BY ticker, fiscal_year
),
m AS (
  SELECT ticker, sum(n) AS row_count, count(*) AS distinct_rows
  FROM (SELECT ticker, price, market_cap, as_of_date, count(*) AS n FROM market_data
        WHERE ticker IS NOT NULL GROUP BY ALL)
  GROUP BY ticker
)
SELECT 'companies' AS table_name, ticker, CAST(NULL AS INTEGER) AS fiscal_year,
  CAST(row_count AS BIGINT) AS row_count, CAST(distinct_rows AS BIGINT) AS distinct_rows FROM c WHERE row_count > 1
UNION ALL
SELECT 'financials', ticker, fiscal_year, CAST(row_count AS BIGINT), CAST(distinct_rows AS BIGINT) FROM f WHERE row_count > 1
UNION ALL
SELECT 'market_data', ticker, NULL, CAST(row_count AS BIGINT), CAST(distinct_rows AS BIGINT) FROM m WHERE row_count > 1"""

NULL_VIOLATIONS_SQL = """
SELECT 'companies' AS table_name, 'ticker' AS column_name, CAST(count(*) FILTER (WHERE ticker IS NULL) AS BIGINT) AS null_count FROM companies
UNION ALL SELECT 'companies', 'name', count(*) FILTER (WHERE name IS NULL) FROM companies
UNION ALL SELECT 'companies', 'sector', count(*) FILTER (WHERE sector IS NULL) FROM companies
UNION ALL SELECT 'financials', 'ticker', count(*) FILTER (WHERE ticker IS NULL) FROM financials
UNION ALL SELECT 'financials', 'fiscal_year', count(*) FILTER (WHERE fiscal_year IS NULL) FROM financials
UNION ALL SELECT 'market_data', 'ticker', count(*) FILTER (WHERE ticker IS NULL) FROM market_data"""

ORPHAN_ROWS_SQL = """
SELECT 'financials' AS table_name, ticker, fiscal_year, CAST(count(*) AS BIGINT) AS row_count
FROM financials f
WHERE ticker IS NOT NULL AND NOT EXISTS (SELECT 1 FROM companies c WHERE c.ticker = f.ticker)
GROUP BY ticker, fiscal_year
UNION ALL
SELECT 'market_data', ticker, CAST(NULL AS INTEGER), CAST(count(*) AS BIGINT)
FROM market_data m
WHERE ticker IS NOT NULL AND NOT EXISTS (SELECT 1 FROM companies c WHERE c.ticker = m.ticker)
GROUP BY ticker"""


def _table_report(table: str, keys: str, cols: str, required: list[str], doubles: list[str]) -> str:
    key_filter = " AND ".join(f"{k.strip()} IS NOT NULL" for k in keys.split(","))
    missing = " OR ".join(f"{c} IS NULL" for c in required)
    non_finite = " + ".join(f"CAST(coalesce(NOT isfinite({c}), false) AS BIGINT)" for c in doubles) or "0"
    orphan = (
        "0"
        if table == "companies"
        else f"(SELECT count(*) FROM {table} t WHERE ticker IS NOT NULL AND NOT EXISTS "
        f"(SELECT 1 FROM companies c WHERE c.ticker = t.ticker))"
    )
    return f"""
{table}_groups AS (
  SELECT {keys}, sum(n) AS rows_, count(*) AS versions
  FROM (SELECT {cols}, count(*) AS n FROM {table} WHERE {key_filter} GROUP BY ALL)
  GROUP BY {keys}
),
{table}_report AS (
  SELECT '{table}' AS table_name, * FROM (
    SELECT
      (SELECT coalesce(sum(rows_ - versions), 0) FROM {table}_groups) AS repeated_row,
      (SELECT count(*) FROM {table}_groups WHERE rows_ > 1) AS duplicate_key,
      (SELECT count(*) FROM {table}_groups WHERE versions >= 2) AS conflicting_key,
      (SELECT count(*) FROM {table} WHERE {missing}) AS missing_required,
      {orphan} AS orphan,
      (SELECT coalesce(sum({non_finite}), 0) FROM {table}) AS non_finite
  ) UNPIVOT (violations FOR "check" IN (repeated_row, duplicate_key, conflicting_key, missing_required, orphan, non_finite))
)"""


DATA_QUALITY_REPORT_SQL = (
    "WITH"
    + _table_report("companies", "ticker", "ticker, name, sector, industry, country, currency", ["ticker", "name", "sector"], [])
    + ","
    + _table_report("financials", "ticker, fiscal_year", _FIN_COLS, ["ticker", "fiscal_year"], list(AMOUNT_COLUMNS))
    + ","
    + _table_report("market_data", "ticker", "ticker, price, market_cap, as_of_date", ["ticker"], ["price", "market_cap"])
    + """
SELECT table_name, "check", CAST(violations AS BIGINT) AS violations FROM companies_report
UNION ALL SELECT table_name, "check", CAST(violations AS BIGINT) FROM financials_report
UNION ALL SELECT table_name, "check", CAST(violations AS BIGINT) FROM market_data_report"""
)

_FINITE = ", ".join(f"CASE WHEN isfinite({c}) THEN {c} END AS {c}" for c in AMOUNT_COLUMNS)
_DIFF_ROWS = "\nUNION ALL\n".join(
    f"""SELECT ticker, fiscal_year, '{c}' AS column_name, count(*) AS versions, min({c}) AS min_value,
  max({c}) AS max_value, count({c}) < count(*) AS has_null,
  count(DISTINCT coalesce(CAST({c} AS VARCHAR), '<null>')) > 1 AS differs
FROM versions GROUP BY ticker, fiscal_year"""
    for c in AMOUNT_COLUMNS
)

RESTATEMENT_DIFFS_SQL = f"""
WITH versions AS (
  SELECT DISTINCT ticker, fiscal_year, {_FINITE}
  FROM financials WHERE ticker IS NOT NULL AND fiscal_year IS NOT NULL
),
per_column AS (
{_DIFF_ROWS}
)
SELECT ticker, fiscal_year, column_name, CAST(versions AS BIGINT) AS versions, min_value, max_value, has_null
FROM per_column WHERE versions >= 2 AND differs"""

UNQUOTED_COMPANIES_SQL = """
WITH quoted AS (
  SELECT ticker FROM (SELECT DISTINCT ticker, price, market_cap, as_of_date FROM market_data WHERE ticker IS NOT NULL)
  GROUP BY ticker HAVING count(*) = 1
)
SELECT DISTINCT ticker FROM companies
WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM quoted)"""

TABLE_COUNTS_SQL = """
SELECT 'companies' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM companies
UNION ALL SELECT 'financials', count(*) FROM financials
UNION ALL SELECT 'market_data', count(*) FROM market_data"""

DISTINCT_COUNTS_SQL = """
SELECT CAST((SELECT count(DISTINCT ticker) FROM financials) AS BIGINT) AS tickers,
  CAST((SELECT count(DISTINCT fiscal_year) FROM financials) AS BIGINT) AS fiscal_years,
  CAST((SELECT count(DISTINCT sector) FROM companies) AS BIGINT) AS sectors"""

COVERAGE_SUMMARY_SQL = with_ctes(CLEAN_STATEMENTS_CTE) + """
SELECT CAST((SELECT count(DISTINCT ticker) FROM companies) AS BIGINT) AS companies,
  CAST((SELECT count(DISTINCT sector) FROM companies) AS BIGINT) AS sectors,
  (SELECT CAST(min(fiscal_year) AS INTEGER) FROM clean) AS first_year,
  (SELECT CAST(max(fiscal_year) AS INTEGER) FROM clean) AS last_year,
  (SELECT max(as_of_date) FROM market_data) AS as_of_date"""

# Load checks on CSV copies written from typed tables: every field parses,
# so unreadable_value is zero and the other checks follow the tables.
LOAD_TABLES_SQL = """
WITH checks AS (
  SELECT 'companies' AS table_name, 'duplicate_key' AS "check",
    (SELECT count(*) FROM (SELECT ticker FROM companies WHERE ticker IS NOT NULL GROUP BY ticker HAVING count(*) > 1)) AS violations
  UNION ALL SELECT 'companies', 'missing_required',
    (SELECT count(*) FROM companies WHERE ticker IS NULL OR name IS NULL OR sector IS NULL)
  UNION ALL SELECT 'companies', 'unreadable_value', 0
  UNION ALL SELECT 'companies', 'orphan', 0
  UNION ALL SELECT 'financials', 'duplicate_key',
    (SELECT count(*) FROM (SELECT ticker, fiscal_year FROM financials
       WHERE ticker IS NOT NULL AND fiscal_year IS NOT NULL GROUP BY ALL HAVING count(*) > 1))
  UNION ALL SELECT 'financials', 'missing_required',
    (SELECT count(*) FROM financials WHERE ticker IS NULL OR fiscal_year IS NULL)
  UNION ALL SELECT 'financials', 'unreadable_value', 0
  UNION ALL SELECT 'financials', 'orphan',
    (SELECT count(*) FROM financials f WHERE ticker IS NOT NULL
       AND NOT EXISTS (SELECT 1 FROM companies c WHERE c.ticker = f.ticker))
  UNION ALL SELECT 'market_data', 'duplicate_key',
    (SELECT count(*) FROM (SELECT ticker FROM market_data WHERE ticker IS NOT NULL GROUP BY ticker HAVING count(*) > 1))
  UNION ALL SELECT 'market_data', 'missing_required', (SELECT count(*) FROM market_data WHERE ticker IS NULL)
  UNION ALL SELECT 'market_data', 'unreadable_value', 0
  UNION ALL SELECT 'market_data', 'orphan',
    (SELECT count(*) FROM market_data m WHERE ticker IS NOT NULL
       AND NOT EXISTS (SELECT 1 FROM companies c WHERE c.ticker = m.ticker))
)
SELECT table_name, "check", CAST(violations AS BIGINT) AS violations FROM checks"""

STALE_QUOTES_SQL = """
WITH quotes AS (
  SELECT ticker, any_value(as_of_date) AS as_of_date
  FROM (SELECT DISTINCT ticker, price, market_cap, as_of_date FROM market_data WHERE ticker IS NOT NULL)
  GROUP BY ticker HAVING count(*) = 1
)
SELECT ticker, as_of_date, CAST(date_diff('day', as_of_date, (SELECT max(as_of_date) FROM market_data)) AS INTEGER) AS days_behind
FROM quotes WHERE as_of_date < (SELECT max(as_of_date) FROM market_data)"""

_RATIOS = {
    "ebitda_margin": "ebitda / nullif(revenue, 0) * 100",
    "net_margin": "net_income / nullif(revenue, 0) * 100",
    "roe": "net_income / nullif(total_equity, 0) * 100",
    "roa": "net_income / nullif(total_assets, 0) * 100",
    "debt_to_equity": "total_debt / nullif(total_equity, 0)",
    "current_ratio": "current_assets / nullif(current_liabilities, 0)",
    "fcf": "operating_cash_flow - capex",
}
_IMPACT_ROWS = "\nUNION ALL\n".join(
    f"""SELECT ticker, fiscal_year, '{m}' AS metric, count(*) AS versions, min({m}) AS min_value,
  max({m}) AS max_value, count({m}) < count(*) AS has_null,
  count(DISTINCT coalesce(CAST({m} AS VARCHAR), '<null>')) > 1 AS moves
FROM ratios GROUP BY ticker, fiscal_year"""
    for m in _RATIOS
)

RESTATEMENT_IMPACT_SQL = f"""
WITH versions AS (
  SELECT DISTINCT ticker, fiscal_year, {_FINITE}
  FROM financials WHERE ticker IS NOT NULL AND fiscal_year IS NOT NULL
),
ratios AS (
  SELECT ticker, fiscal_year, {", ".join(f"{e} AS {m}" for m, e in _RATIOS.items())} FROM versions
),
per_metric AS (
{_IMPACT_ROWS}
)
SELECT ticker, fiscal_year, metric, CAST(versions AS BIGINT) AS versions, min_value, max_value, has_null
FROM per_metric WHERE versions >= 2 AND moves"""
