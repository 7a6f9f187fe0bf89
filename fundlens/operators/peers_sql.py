"""Equivalent SQL (DuckDB dialect) for the peer analytics, over the three input views."""

from __future__ import annotations

from fundlens.operators.panel_sql import CLEAN_STATEMENTS_CTE, QUOTES_CTE, panel_cte, with_ctes
from fundlens.schemas import (
    BENCH,
    CHEAP,
    GAP_METRICS,
    METRIC_COLUMNS,
    RANKED,
    STATEMENT_COLUMNS,
    STRONG,
    VALUATION_METRIC_ORDER,
    YEARLY_METRICS,
)

# Companies with exactly one distinct row and a known sector.
SECTORS_CTE = """
company_sector AS (
  SELECT ticker, any_value(sector) AS sector
  FROM (SELECT DISTINCT * FROM companies WHERE ticker IS NOT NULL)
  GROUP BY ticker
  HAVING count(*) = 1 AND any_value(sector) IS NOT NULL
)"""


def universe_cte(year: str | None = "(SELECT y FROM latest)") -> str:
    where = f"WHERE p.fiscal_year = {year}" if year else ""
    return f"""
universe AS (
  SELECT p.*, s.sector FROM panel p JOIN company_sector s ON s.ticker = p.ticker {where}
)"""


def pctile(m: str, part: str = "sector") -> str:
    w = f"PARTITION BY {part} ORDER BY {m} ASC NULLS LAST"
    return (
        f"CASE WHEN {m} IS NOT NULL THEN CAST(rank() OVER ({w}) + count({m}) OVER ({w} "
        f"RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) / 2 "
        f"/ count({m}) OVER (PARTITION BY {part}) * 100 END AS {m}_pctile"
    )


def row_mean(cols) -> str:
    total = " + ".join(f"coalesce({c}, 0)" for c in cols)
    count = " + ".join(f"CAST({c} IS NOT NULL AS INTEGER)" for c in cols)
    return f"(({total}) / nullif({count}, 0))"


def round_even(expr: str, digits: int) -> str:
    scale = 10**digits
    return f"(round_even(({expr}) * {scale}, 0) / {scale} + 0)"


def scored_ctes(year: str = "(SELECT y FROM latest)") -> str:
    pct = ",\n    ".join(pctile(m) for m in RANKED)
    quality = row_mean([f"{m}_pctile" for m in STRONG])
    richness = row_mean([f"{m}_pctile" for m in CHEAP])
    return with_ctes(CLEAN_STATEMENTS_CTE, QUOTES_CTE, panel_cte(year), SECTORS_CTE, universe_cte(year)) + f"""
, ranked AS (
  SELECT *,
    {pct}
  FROM universe
),
scored AS (
  SELECT *, {quality} AS quality_score, {richness} AS richness_score,
    {round_even(f"{quality} - {richness}", 1)} AS composite_score
  FROM ranked
)
"""


SCORED = scored_ctes()

PEER_UNIVERSE_SQL = with_ctes(CLEAN_STATEMENTS_CTE, QUOTES_CTE, panel_cte(), SECTORS_CTE, universe_cte()) + (
    f"SELECT ticker, fiscal_year, sector, {', '.join(METRIC_COLUMNS)} FROM universe"
)

PEER_PERCENTILES_SQL = SCORED + f"SELECT ticker, sector, {', '.join(m + '_pctile' for m in RANKED)} FROM scored"

COMPOSITE_SCORE_SQL = SCORED + "SELECT ticker, sector, quality_score, richness_score, composite_score FROM scored"

COMPARATIVE_VALUATION_SQL = SCORED + (
    f"SELECT {', '.join(STATEMENT_COLUMNS)}, {', '.join(VALUATION_METRIC_ORDER)}, sector, "
    f"{', '.join(m + '_pctile' for m in RANKED)}, composite_score FROM scored"
)

_BOARD_ORDER = "ORDER BY composite_score DESC NULLS LAST, ticker"

LEADERBOARD_SQL = SCORED + f"""
SELECT CAST(row_number() OVER ({_BOARD_ORDER}) AS INTEGER) AS position, ticker, sector, composite_score
FROM scored"""

LEADERBOARD_TOP_K_SQL = SCORED + f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER ({_BOARD_ORDER}) AS INTEGER) AS position, ticker, sector, composite_score
  FROM scored
) WHERE position <= 100"""

SECTOR_LEADERS_TOP_K_SQL = SCORED + """
SELECT * FROM (
  SELECT sector,
    CAST(row_number() OVER (PARTITION BY sector ORDER BY composite_score DESC, ticker) AS INTEGER) AS sector_position,
    ticker, composite_score
  FROM scored WHERE composite_score IS NOT NULL
) WHERE sector_position <= 5"""

VALUATION_AS_OF_YEAR_SQL = scored_ctes("2024") + (
    "SELECT ticker, sector, quality_score, richness_score, composite_score FROM scored"
)


def _stats(metrics, with_median: bool = True) -> str:
    parts = []
    for m in metrics:
        parts.append(f"{round_even(f'avg({m})', 2)} AS {m}_mean")
        if with_median:
            parts.append(f"{round_even(f'median({m})', 2)} AS {m}_median")
    return ",\n  ".join(parts)


SECTOR_BENCHMARKS_SQL = with_ctes(CLEAN_STATEMENTS_CTE, QUOTES_CTE, panel_cte(), SECTORS_CTE, universe_cte()) + f"""
SELECT sector,
  {_stats(BENCH)}
FROM universe GROUP BY sector"""

_ALL_YEARS = with_ctes(CLEAN_STATEMENTS_CTE, QUOTES_CTE, panel_cte(), SECTORS_CTE, universe_cte(None))

SECTOR_BENCHMARKS_BY_YEAR_SQL = _ALL_YEARS + f"""
SELECT sector, fiscal_year,
  {_stats(YEARLY_METRICS)}
FROM universe GROUP BY sector, fiscal_year"""

PEER_PERCENTILES_BY_YEAR_SQL = _ALL_YEARS + f"""
SELECT ticker, fiscal_year, sector,
  {", ".join(pctile(m, "sector, fiscal_year") for m in GAP_METRICS)}
FROM universe"""

PEER_GAP_HISTORY_SQL = _ALL_YEARS + f"""
, means AS (
  SELECT sector, fiscal_year, {_stats(GAP_METRICS, with_median=False)}
  FROM universe GROUP BY sector, fiscal_year
)
SELECT u.ticker, u.fiscal_year, u.sector,
  {", ".join(f"u.{m} - means.{m}_mean AS {m}_gap" for m in GAP_METRICS)}
FROM universe u JOIN means ON means.sector = u.sector AND means.fiscal_year = u.fiscal_year"""

COVERAGE_BY_SECTOR_YEAR_SQL = _ALL_YEARS + """
SELECT sector, fiscal_year, count(*) AS companies FROM universe GROUP BY sector, fiscal_year"""

# Records per exported dataset: the inputs as given, and the rows of the
# metrics, benchmark and valuation tables.
EXPORT_COUNTS_SQL = with_ctes(CLEAN_STATEMENTS_CTE, QUOTES_CTE, panel_cte(), SECTORS_CTE, universe_cte()) + """
SELECT 'companies' AS dataset, CAST((SELECT count(*) FROM companies) AS BIGINT) AS records
UNION ALL SELECT 'financials', (SELECT count(*) FROM financials)
UNION ALL SELECT 'metrics', (SELECT count(*) FROM panel)
UNION ALL SELECT 'sector_benchmarks', (SELECT count(DISTINCT sector) FROM universe)
UNION ALL SELECT 'comparative_valuation', (SELECT count(*) FROM universe)"""

_STANDING = row_mean([f"{m}_pctile" for m in GAP_METRICS])

SECTOR_TREND_LEADERS_SQL = _ALL_YEARS + f"""
, yearly AS (
  SELECT ticker, fiscal_year, sector,
    {", ".join(pctile(m, "sector, fiscal_year") for m in GAP_METRICS)}
  FROM universe
),
standing AS (
  SELECT ticker, fiscal_year, sector, {_STANDING} AS standing FROM yearly
),
changes AS (
  SELECT *, standing - lag(standing) OVER (PARTITION BY ticker ORDER BY fiscal_year) AS change FROM standing
)
SELECT sector, fiscal_year, CAST(position AS INTEGER) AS position, ticker, standing, change FROM (
  SELECT *, row_number() OVER (PARTITION BY sector, fiscal_year ORDER BY change DESC, ticker) AS position
  FROM changes WHERE change IS NOT NULL
) WHERE position <= 5"""


PEER_MOMENTUM_HISTORY_SQL = _ALL_YEARS + f"""
, yearly AS (
  SELECT ticker, fiscal_year, sector,
    {", ".join(pctile(m, "sector, fiscal_year") for m in GAP_METRICS)}
  FROM universe
),
standing AS (
  SELECT ticker, fiscal_year, sector, {_STANDING} AS standing FROM yearly WHERE {_STANDING} IS NOT NULL
),
rises AS (
  SELECT *, standing - lag(standing) OVER (PARTITION BY ticker ORDER BY fiscal_year) AS rise FROM standing
)
SELECT ticker, sector, count(*)::INTEGER AS years, avg(standing) AS mean_percentile,
  CASE WHEN count(*) > 1 THEN {round_even("regr_slope(standing, fiscal_year)", 9)} END AS slope,
  {round_even("max(rise)", 9)} AS largest_rise
FROM rises GROUP BY ticker, sector"""

_BENCHMARKS_CTE = f"""
, benchmarks AS (
  SELECT sector, {_stats(BENCH)}
  FROM universe GROUP BY sector
)
"""

SECTOR_PEER_SHEET_SQL = SCORED + _BENCHMARKS_CTE + f"""
SELECT {', '.join(STATEMENT_COLUMNS)}, {', '.join(VALUATION_METRIC_ORDER)}, sector,
  {', '.join(m + '_pctile' for m in RANKED)}, composite_score,
  {', '.join(f'{m}_mean, {m}_median' for m in BENCH)}
FROM scored JOIN benchmarks USING (sector)
WHERE sector = 'Consumer Staples'"""

PEER_IMPLIED_VALUE_SQL = SCORED + _BENCHMARKS_CTE + f"""
, per_share AS (
  SELECT u.ticker, u.sector, q.price,
    b.pe_ratio_median * u.net_income / nullif(u.shares_outstanding, 0) AS by_pe,
    (b.ev_ebitda_median * u.ebitda - u.total_debt + u.cash_and_equiv) / nullif(u.shares_outstanding, 0) AS by_ev,
    b.pb_ratio_median * u.total_equity / nullif(u.shares_outstanding, 0) AS by_pb
  FROM universe u JOIN benchmarks b ON b.sector = u.sector LEFT JOIN quotes q ON q.ticker = u.ticker
),
prices AS (
  SELECT ticker, sector, price,
    CASE WHEN by_pe > 0 THEN by_pe END AS price_by_pe,
    CASE WHEN by_ev > 0 THEN by_ev END AS price_by_ev_ebitda,
    CASE WHEN by_pb > 0 THEN by_pb END AS price_by_pb
  FROM per_share
),
implied AS (
  SELECT *, {row_mean(["price_by_pe", "price_by_ev_ebitda", "price_by_pb"])} AS implied_price FROM prices
)
SELECT *, (implied_price / nullif(price, 0) - 1) * 100 AS upside FROM implied"""

LASTING_RETURNS_SQL = SCORED + _BENCHMARKS_CTE + """
SELECT v.ticker, v.sector, v.pe_ratio, b.pe_ratio_median, count(*) AS years, min(m.roe) AS lowest_roe
FROM scored v JOIN benchmarks b ON b.sector = v.sector JOIN panel m ON m.ticker = v.ticker
WHERE v.pe_ratio > 0 AND v.pe_ratio < b.pe_ratio_median
GROUP BY ALL HAVING min(m.roe) >= 10"""

# Each company valued at its newest quote; differing quotes of one date leave it without one.
LIVE_VALUATION_SQL = SCORED.replace(QUOTES_CTE, """
dated AS (
  SELECT DISTINCT ticker, as_of_date, CASE WHEN isfinite(price) THEN price END AS price,
    CASE WHEN isfinite(market_cap) THEN market_cap END AS market_cap
  FROM market_data WHERE ticker IS NOT NULL
),
quotes AS (
  SELECT ticker, as_of_date, price, market_cap
  FROM (SELECT *, rank() OVER (PARTITION BY ticker ORDER BY as_of_date DESC NULLS LAST) AS age FROM dated)
  WHERE age = 1
  QUALIFY count(*) OVER (PARTITION BY ticker) = 1
)""") + """
SELECT s.ticker, s.sector, q.price, q.market_cap, q.as_of_date,
  s.pe_ratio, s.ev_ebitda, s.pb_ratio, s.fcf_yield, s.composite_score
FROM scored s LEFT JOIN quotes q ON q.ticker = s.ticker"""

# Every company is compared with every other one of its sector.
UNBEATEN_COMPANIES_SQL = with_ctes(CLEAN_STATEMENTS_CTE, QUOTES_CTE, panel_cte(), SECTORS_CTE, universe_cte()) + """
, compared AS (
  SELECT ticker, sector, pe_ratio, roe, revenue_growth, debt_to_equity FROM universe
  WHERE pe_ratio > 0 AND debt_to_equity >= 0 AND roe IS NOT NULL AND revenue_growth IS NOT NULL
)
SELECT * FROM compared a
WHERE NOT EXISTS (
  SELECT 1 FROM compared b
  WHERE b.sector = a.sector AND b.pe_ratio <= a.pe_ratio AND b.debt_to_equity <= a.debt_to_equity
    AND b.roe >= a.roe AND b.revenue_growth >= a.revenue_growth
    AND (b.pe_ratio < a.pe_ratio OR b.debt_to_equity < a.debt_to_equity OR b.roe > a.roe OR b.revenue_growth > a.revenue_growth))"""

# Every name is compared with every other one.
SAME_ISSUER_LISTINGS_SQL = r"""
WITH listed AS (
  SELECT DISTINCT ticker, trim(regexp_replace(lower(name), '\s+', ' ', 'g')) AS plain FROM companies WHERE ticker IS NOT NULL
), cut AS (
  SELECT ticker, plain, list_distinct(list_transform(range(1, greatest(length(plain) - 2, 1) + 1), lambda i: substring(plain, i, 3))) AS own
  FROM listed WHERE plain <> ''
), pairs AS (
  SELECT a.ticker, b.ticker AS other_ticker, len(list_intersect(a.own, b.own)) AS shared, len(a.own) + len(b.own) AS both_sizes
  FROM cut a JOIN cut b ON a.ticker < b.ticker
)
SELECT ticker, other_ticker, max(shared / (both_sizes - shared)) AS similarity
FROM pairs WHERE shared / (both_sizes - shared) >= 0.9 GROUP BY ALL"""
