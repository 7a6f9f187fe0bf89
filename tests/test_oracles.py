"""Every job against its equivalent SQL in DuckDB, on the small, medium and odd tables."""

from __future__ import annotations

import pytest

from fundlens import jobs
from fundlens.operators import panel_sql, peers_sql, quality_sql, reports_sql
from tests.compare import assert_same_rows, duckdb_result

# (job, equivalent SQL, key columns used to line rows up)
CASES = {
    "compute_metrics": (jobs.compute_metrics, panel_sql.COMPUTE_METRICS_SQL, ["ticker", "fiscal_year"]),
    "statement_metric_panel": (jobs.statement_metric_panel, panel_sql.STATEMENT_METRIC_PANEL_SQL, ["ticker", "fiscal_year"]),
    "revenue_growth": (jobs.revenue_growth, panel_sql.REVENUE_GROWTH_SQL, ["ticker", "fiscal_year"]),
    "revenue_growth_filled": (jobs.revenue_growth_filled, panel_sql.REVENUE_GROWTH_FILLED_SQL, ["ticker", "fiscal_year"]),
    "margins": (jobs.margins, panel_sql.MARGINS_SQL, ["ticker", "fiscal_year"]),
    "returns": (jobs.returns, panel_sql.RETURNS_SQL, ["ticker", "fiscal_year"]),
    "leverage_liquidity": (jobs.leverage_liquidity, panel_sql.LEVERAGE_LIQUIDITY_SQL, ["ticker", "fiscal_year"]),
    "free_cash_flow": (jobs.free_cash_flow, panel_sql.FREE_CASH_FLOW_SQL, ["ticker", "fiscal_year"]),
    "valuation_multiples": (jobs.valuation_multiples, panel_sql.VALUATION_MULTIPLES_SQL, ["ticker"]),
    "latest_year": (jobs.latest_year, panel_sql.LATEST_YEAR_SQL, []),
    "latest_period": (jobs.latest_period, panel_sql.LATEST_PERIOD_SQL, ["ticker"]),
    "latest_per_company": (jobs.latest_per_company, panel_sql.LATEST_PER_COMPANY_SQL, ["ticker"]),
    "stale_companies": (jobs.stale_companies, panel_sql.STALE_COMPANIES_SQL, ["ticker"]),
    "company_history": (jobs.company_history, panel_sql.COMPANY_HISTORY_SQL, ["ticker", "fiscal_year"]),
    "company_statements": (jobs.company_statements, panel_sql.COMPANY_STATEMENTS_SQL, ["ticker", "fiscal_year"]),
    "five_year_review": (jobs.five_year_review, panel_sql.FIVE_YEAR_REVIEW_SQL, ["ticker"]),
    "market_rollup": (jobs.market_rollup, panel_sql.MARKET_ROLLUP_SQL, ["level", "fiscal_year", "currency", "sector", "industry"]),
    "peer_momentum_history": (jobs.peer_momentum_history, peers_sql.PEER_MOMENTUM_HISTORY_SQL, ["ticker"]),
    "sector_peer_sheet": (jobs.sector_peer_sheet, peers_sql.SECTOR_PEER_SHEET_SQL, ["ticker"]),
    "unbeaten_companies": (jobs.unbeaten_companies, peers_sql.UNBEATEN_COMPANIES_SQL, ["ticker"]),
    "same_issuer_listings": (jobs.same_issuer_listings, peers_sql.SAME_ISSUER_LISTINGS_SQL, ["ticker", "other_ticker"]),
    "peer_implied_value": (jobs.peer_implied_value, peers_sql.PEER_IMPLIED_VALUE_SQL, ["ticker"]),
    "sql_access": (jobs.sql_access, peers_sql.LASTING_RETURNS_SQL, ["ticker"]),
    "conform_types": (jobs.conform_types, panel_sql.CONFORM_TYPES_SQL, None),
    "peer_universe": (jobs.peer_universe, peers_sql.PEER_UNIVERSE_SQL, ["ticker"]),
    "peer_percentiles": (jobs.peer_percentiles, peers_sql.PEER_PERCENTILES_SQL, ["ticker"]),
    "composite_score": (jobs.composite_score, peers_sql.COMPOSITE_SCORE_SQL, ["ticker"]),
    "comparative_valuation": (jobs.comparative_valuation, peers_sql.COMPARATIVE_VALUATION_SQL, ["ticker"]),
    "sector_benchmarks": (jobs.sector_benchmarks, peers_sql.SECTOR_BENCHMARKS_SQL, ["sector"]),
    "leaderboard": (jobs.leaderboard, peers_sql.LEADERBOARD_SQL, ["ticker"]),
    "leaderboard_top_k": (jobs.leaderboard_top_k, peers_sql.LEADERBOARD_TOP_K_SQL, ["ticker"]),
    "sector_leaders_top_k": (jobs.sector_leaders_top_k, peers_sql.SECTOR_LEADERS_TOP_K_SQL, ["ticker"]),
    "valuation_as_of_year": (jobs.valuation_as_of_year, peers_sql.VALUATION_AS_OF_YEAR_SQL, ["ticker"]),
    "sector_benchmarks_by_year": (jobs.sector_benchmarks_by_year, peers_sql.SECTOR_BENCHMARKS_BY_YEAR_SQL, ["sector", "fiscal_year"]),
    "peer_percentiles_by_year": (jobs.peer_percentiles_by_year, peers_sql.PEER_PERCENTILES_BY_YEAR_SQL, ["ticker", "fiscal_year"]),
    "peer_gap_history": (jobs.peer_gap_history, peers_sql.PEER_GAP_HISTORY_SQL, ["ticker", "fiscal_year"]),
    "sector_trend_leaders": (jobs.sector_trend_leaders, peers_sql.SECTOR_TREND_LEADERS_SQL, ["sector", "fiscal_year", "position"]),
    "coverage_by_sector_year": (jobs.coverage_by_sector_year, peers_sql.COVERAGE_BY_SECTOR_YEAR_SQL, ["sector", "fiscal_year"]),
    "duplicate_keys": (jobs.duplicate_keys, quality_sql.DUPLICATE_KEYS_SQL, ["table_name", "ticker", "fiscal_year"]),
    "null_violations": (jobs.null_violations, quality_sql.NULL_VIOLATIONS_SQL, ["table_name", "column_name"]),
    "orphan_rows": (jobs.orphan_rows, quality_sql.ORPHAN_ROWS_SQL, ["table_name", "ticker", "fiscal_year"]),
    "data_quality_report": (jobs.data_quality_report, quality_sql.DATA_QUALITY_REPORT_SQL, ["table_name", "check"]),
    "restatement_diffs": (jobs.restatement_diffs, quality_sql.RESTATEMENT_DIFFS_SQL, ["ticker", "fiscal_year", "column_name"]),
    "restatement_impact": (jobs.restatement_impact, quality_sql.RESTATEMENT_IMPACT_SQL, ["ticker", "fiscal_year", "metric"]),
    "unquoted_companies": (jobs.unquoted_companies, quality_sql.UNQUOTED_COMPANIES_SQL, ["ticker"]),
    "stale_quotes": (jobs.stale_quotes, quality_sql.STALE_QUOTES_SQL, ["ticker"]),
    "table_counts": (jobs.table_counts, quality_sql.TABLE_COUNTS_SQL, ["table_name"]),
    "distinct_counts": (jobs.distinct_counts, quality_sql.DISTINCT_COUNTS_SQL, []),
    "coverage_summary": (jobs.coverage_summary, quality_sql.COVERAGE_SUMMARY_SQL, []),
    "sectors": (jobs.sectors, reports_sql.SECTORS_SQL, ["sector"]),
    "filter_sector": (jobs.filter_sector, reports_sql.FILTER_SECTOR_SQL, None),
    "search_companies": (jobs.search_companies, reports_sql.SEARCH_COMPANIES_SQL, None),
    "company_lookup": (jobs.company_lookup, reports_sql.COMPANY_LOOKUP_SQL, None),
    "company_list": (jobs.company_list, reports_sql.COMPANY_LIST_SQL, ["ticker"]),
    "company_overview": (jobs.company_overview, reports_sql.COMPANY_OVERVIEW_SQL, ["ticker"]),
    "kpi_cards": (jobs.kpi_cards, reports_sql.KPI_CARDS_SQL, ["ticker", "position"]),
    "trend_series": (jobs.trend_series, reports_sql.TREND_SERIES_SQL, ["ticker", "fiscal_year", "panel", "series"]),
    "peer_comparison": (jobs.peer_comparison, reports_sql.PEER_COMPARISON_SQL, ["ticker", "position"]),
    "valuation_ledger": (jobs.valuation_ledger, reports_sql.VALUATION_LEDGER_SQL, ["ticker"]),
    "valuation_map": (jobs.valuation_map, reports_sql.VALUATION_MAP_SQL, ["ticker"]),
    "dashboard_export": (jobs.dashboard_export, peers_sql.EXPORT_COUNTS_SQL, ["dataset"]),
    "full_refresh_run": (jobs.full_refresh_run, peers_sql.EXPORT_COUNTS_SQL, ["dataset"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_matches_equivalent_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    job, sql, key = CASES[name]
    assert_same_rows(job(spark, data_dir), duckdb_result(data_dir, sql), key)


@pytest.mark.parametrize(
    "name", ["compute_metrics", "comparative_valuation", "sector_benchmarks", "leaderboard", "peer_percentiles_by_year", "restatement_diffs", "duplicate_keys", "unbeaten_companies", "same_issuer_listings"]
)
def test_matches_equivalent_sql_medium(spark, sf_medium, name):
    job, sql, key = CASES[name]
    assert_same_rows(job(spark, sf_medium), duckdb_result(sf_medium, sql), key)
