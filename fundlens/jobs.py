"""Ready-to-run jobs: each reads the three tables from a folder and returns one result.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds
``companies.parquet``, ``financials.parquet`` and ``market_data.parquet``.
Jobs that store results write under the session's shared work folder
(``spark.checkpoint.dir``) into a new run, and return what was stored.
Parameters have defaults and can be passed as keywords.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.operators import panel as P
from fundlens.operators import comparables, expectations, name_likeness, peers, quality, reports, reviews
from fundlens.operators.cleaning import clean_statements, conform_statements
from fundlens.operators.joins import join_groups
from fundlens.operators.unbeaten import unbeaten
from fundlens.plans import refresh, repair
from fundlens.schemas import (
    CHEAP,
    FINANCIALS_SCHEMA,
    GAP_METRICS,
    PEER,
    PROFILE,
    RANKED,
    STATEMENT_COLUMNS,
    YEARLY_METRICS,
)
from fundlens.sources.csv import read_csv, write_csv
from fundlens.sources.store import RunStore, fresh_folder, materialize, stages_released, work_dir
from fundlens.sources.tables import read_inputs


def _store(spark: SparkSession, name: str) -> str:
    return f"{work_dir(spark)}/fundlens/stores/{name}"


def _panel(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    t = read_inputs(spark, data_dir)
    return P.metrics_panel(t.financials, t.market_data, year=year)


def _scored(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    t = read_inputs(spark, data_dir)
    return peers.comparative_valuation(t.financials, t.market_data, t.companies, year=year)


def _all_years_universe(spark: SparkSession, data_dir: str, metrics: Sequence[str] = YEARLY_METRICS) -> DataFrame:
    """Yearly metrics of every row with its sector, stored once because ranks and stats read it repeatedly."""
    t = read_inputs(spark, data_dir)
    universe = peers.peer_universe(P.metrics_panel(t.financials, t.market_data), t.companies)
    return materialize(universe.select("ticker", "fiscal_year", "sector", *metrics), "all_years")


def _stored_panel(spark: SparkSession, data_dir: str):
    """The panel stored once, for reports that read it in several branches."""
    t = read_inputs(spark, data_dir)
    return t, materialize(P.metrics_panel(t.financials, t.market_data), "panel")


# Panel and metrics


def compute_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve metrics per clean company-year, stored as the current metrics table."""
    return refresh.metrics_run(spark, read_inputs(spark, data_dir), _store(spark, "metrics"))


def revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.growth_table(read_inputs(spark, data_dir).financials)


def revenue_growth_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.growth_table(read_inputs(spark, data_dir).financials, fill_missing=True)


def margins(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.yearly_ratio_table(read_inputs(spark, data_dir).financials, ("ebitda_margin", "net_margin"))


def returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.yearly_ratio_table(read_inputs(spark, data_dir).financials, ("roe", "roa"))


def leverage_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.yearly_ratio_table(read_inputs(spark, data_dir).financials, ("debt_to_equity", "current_ratio"))


def free_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.yearly_ratio_table(read_inputs(spark, data_dir).financials, ("fcf",))


def valuation_multiples(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_inputs(spark, data_dir)
    return P.valuation_multiples(t.financials, t.market_data)


def latest_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.latest_year(clean_statements(read_inputs(spark, data_dir).financials))


def latest_period(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    return P.latest_period(read_inputs(spark, data_dir).financials, year)


def latest_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.metrics_table(P.latest_per_company(_panel(spark, data_dir)))


def statement_metric_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return _panel(spark, data_dir)


def stale_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.stale_companies(read_inputs(spark, data_dir).financials)


def company_history(spark: SparkSession, data_dir: str, tickers: Sequence[str] = ("QVZR", "NA")) -> DataFrame:
    return reports.company_history(P.metrics_table(_panel(spark, data_dir)), tickers)


def company_statements(spark: SparkSession, data_dir: str, tickers: Sequence[str] = ("QVZR", "NA")) -> DataFrame:
    """The clean statements of chosen companies, oldest year first."""
    return reports.company_history(clean_statements(read_inputs(spark, data_dir).financials), tickers)


def five_year_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth, mean margins and returns, total free cash flow and loss years of the last five years."""
    return reviews.multi_year_review(read_inputs(spark, data_dir).financials, years=5)


def market_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_inputs(spark, data_dir)
    return reviews.market_rollup(t.financials, t.companies)


# Peers


def peer_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_inputs(spark, data_dir)
    universe = peers.latest_universe(t.financials, t.market_data, t.companies)
    return universe.select("ticker", "fiscal_year", "sector", *P.METRIC_COLUMNS)


def sector_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sector mean and exact median of eleven metrics, stored as the current benchmark table."""
    t = read_inputs(spark, data_dir)
    store = RunStore(spark, _store(spark, "sector_benchmarks"))
    run = store.begin()
    with stages_released(spark):
        universe = peers.stored_universe(t.financials, t.market_data, t.companies)
        run.write("sector_benchmarks", peers.sector_stats(universe))
    run.commit()
    return store.read("sector_benchmarks")


def comparative_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentiles and composite score of latest-year companies, stored as the current table."""
    store = RunStore(spark, _store(spark, "comparative_valuation"))
    run = store.begin()
    with stages_released(spark):
        run.write("comparative_valuation", peers.valuation_columns(_scored(spark, data_dir)))
    run.commit()
    return store.read("comparative_valuation")


def peer_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _scored(spark, data_dir)
    return scored.select("ticker", "sector", *[f"{m}_pctile" for m in RANKED])


def composite_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return peers.score_columns(_scored(spark, data_dir))


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return peers.leaderboard(peers.score_columns(_scored(spark, data_dir)))


def leaderboard_top_k(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return peers.leaderboard_top_k(peers.score_columns(_scored(spark, data_dir)), k)


def sector_leaders_top_k(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return peers.sector_leaders_top_k(peers.score_columns(_scored(spark, data_dir)), k)


def valuation_as_of_year(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    return peers.score_columns(_scored(spark, data_dir, year=year))


def sector_benchmarks_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    universe = _all_years_universe(spark, data_dir)
    return peers.sector_stats(universe, YEARLY_METRICS, groups=("sector", "fiscal_year"))


def peer_percentiles_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    universe = _all_years_universe(spark, data_dir, GAP_METRICS)
    wide = peers.percentiles(universe, GAP_METRICS, groups=("sector", "fiscal_year"), ids=("ticker", "fiscal_year"))
    return universe.select("ticker", "fiscal_year", "sector").join(wide, ["ticker", "fiscal_year"], "left").select(
        "ticker", "fiscal_year", "sector", *[f"{m}_pctile" for m in GAP_METRICS]
    )


def sector_trend_leaders(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per sector and year, the k companies whose mean within-year percentile rose most."""
    return peers.trend_leaders(peer_percentiles_by_year(spark, data_dir), GAP_METRICS, k)


def peer_momentum_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean peer standing per company over all years with its trend, to tell steady risers from one-year jumps."""
    return reviews.standing_history(peer_percentiles_by_year(spark, data_dir), GAP_METRICS)


def closest_peers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k sector peers whose margins, returns and growth rank most like a company's own."""
    t = read_inputs(spark, data_dir)
    ranks = peers.percentiles(peers.stored_universe(t.financials, t.market_data, t.companies), GAP_METRICS, ids=("ticker", "sector"))
    columns = [f"{m}_pctile" for m in PROFILE]
    return comparables.closest_peers(ranks.dropna(subset=columns), columns, k)


def peer_implied_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company priced at its sector's median multiples, beside its quote."""
    t = read_inputs(spark, data_dir)
    universe = peers.stored_universe(t.financials, t.market_data, t.companies)
    return peers.implied_value(universe, peers.sector_stats(universe, CHEAP), t.market_data)


def expected_multiples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The multiples that each company's growth and return on equity justify within its sector, beside its own."""
    t = read_inputs(spark, data_dir)
    return expectations.expected_multiples(peers.stored_universe(t.financials, t.market_data, t.companies))


def unbeaten_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies that no sector peer beats on price, return, growth and debt at once.

    Losses and negative equity make a company neither cheap nor free of debt, so such companies are not compared.
    """
    t = read_inputs(spark, data_dir)
    universe = peers.latest_universe(t.financials, t.market_data, t.companies)
    compared = universe.select("ticker", "sector", "pe_ratio", "roe", "revenue_growth", "debt_to_equity").where("pe_ratio > 0 and debt_to_equity >= 0").dropna()
    return unbeaten(compared, "sector", low=["pe_ratio", "debt_to_equity"], high=["roe", "revenue_growth"])


def same_issuer_listings(spark: SparkSession, data_dir: str, threshold: float = 0.9) -> DataFrame:
    """Companies probably listed under several tickers, by the likeness of their names."""
    return name_likeness.same_issuer_listings(read_inputs(spark, data_dir).companies, threshold)


def sector_peer_sheet(spark: SparkSession, data_dir: str, sector: str = "Consumer Staples") -> DataFrame:
    """All valuation rows of one sector beside its benchmarks.

    Ranks and benchmarks depend on the sector's own companies only, so just these are ranked.
    """
    t = read_inputs(spark, data_dir)
    latest = peers.latest_universe(t.financials, t.market_data, t.companies)
    universe = materialize(latest.where(F.col("sector") == F.lit(sector)), "sector_universe")
    ranks = peers.universe_ranks(universe)
    valuation = peers.valuation_columns(peers.with_scores(peers.with_percentiles(universe, ranks=ranks)))
    columns = valuation.columns
    stats = peers.sector_stats(universe, ranks=ranks)
    return join_groups(valuation, stats, ["sector"]).select(*columns, *[c for c in stats.columns if c != "sector"])


def peer_gap_history(spark: SparkSession, data_dir: str) -> DataFrame:
    universe = _all_years_universe(spark, data_dir, GAP_METRICS)
    return peers.peer_gaps(universe, GAP_METRICS)


def coverage_by_sector_year(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_inputs(spark, data_dir)
    reporting = peers.peer_universe(clean_statements(t.financials), t.companies)
    return reporting.groupBy("sector", "fiscal_year").agg(F.count(F.lit(1)).cast("bigint").alias("companies"))


def sector_benchmarks_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_inputs(spark, data_dir)
    return peers.sector_medians_approx(peers.stored_universe(t.financials, t.market_data, t.companies))


def peer_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_inputs(spark, data_dir)
    return peers.percentiles_approx(peers.stored_universe(t.financials, t.market_data, t.companies))


# Quality


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_keys(read_inputs(spark, data_dir))


def null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_violations(read_inputs(spark, data_dir))


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_rows(read_inputs(spark, data_dir))


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_statements(read_inputs(spark, data_dir).financials)


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.data_quality_report(read_inputs(spark, data_dir))


def restatement_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.restatement_diffs(read_inputs(spark, data_dir).financials)


def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.restatement_impact(read_inputs(spark, data_dir).financials)


def unquoted_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_inputs(spark, data_dir)
    return quality.unquoted_companies(t.companies, t.market_data)


def stale_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.stale_quotes(read_inputs(spark, data_dir).market_data)


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.table_counts(read_inputs(spark, data_dir))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.distinct_counts(read_inputs(spark, data_dir))


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.distinct_counts(read_inputs(spark, data_dir), approximate=True)


def coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.coverage_summary(read_inputs(spark, data_dir))


# Lookups and reports


def sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sectors(read_inputs(spark, data_dir).companies)


def filter_sector(spark: SparkSession, data_dir: str, sector: str | None = "Software Services") -> DataFrame:
    return reports.filter_sector(read_inputs(spark, data_dir).companies, sector)


def search_companies(spark: SparkSession, data_dir: str, text: str = "ara") -> DataFrame:
    return reports.search_companies(read_inputs(spark, data_dir).companies, text)


def company_lookup(
    spark: SparkSession, data_dir: str, tickers: Sequence[str] = ("QVZR", "NA", "ZZZZZZ")
) -> DataFrame:
    return reports.company_lookup(read_inputs(spark, data_dir).companies, tickers)


def company_list(
    spark: SparkSession, data_dir: str, sector: str | None = "Pharmaceuticals", text: str = "ix"
) -> DataFrame:
    t = read_inputs(spark, data_dir)
    return reports.company_list(t.companies, P.metrics_panel(t.financials, t.market_data), sector, text)


def company_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    t, panel = _stored_panel(spark, data_dir)
    # One row per clean statement, so the panel's latest year is the global one.
    latest = panel.agg(F.max("fiscal_year")).scalar()
    universe = materialize(peers.peer_universe(panel, t.companies, latest), "peer_universe")
    scores = peers.with_scores(peers.with_percentiles(universe))
    return reports.company_overview(t.companies, panel, scores, latest)


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.kpi_cards(company_overview(spark, data_dir))


def trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.trend_series(_panel(spark, data_dir))


def peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    t, panel = _stored_panel(spark, data_dir)
    universe = peers.peer_universe(panel, t.companies, panel.agg(F.max("fiscal_year")).scalar())
    return reports.peer_comparison(t.companies, panel, peers.group_means(universe, PEER))


def valuation_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_inputs(spark, data_dir)
    return peers.valuation_ledger(_scored(spark, data_dir), t.companies)


def valuation_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.valuation_map(_scored(spark, data_dir))


# Storage and export


def csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the company list as CSV into a new folder and reads it back under the declared schema."""
    folder = fresh_folder(spark, "csv_roundtrip")
    write_csv(read_inputs(spark, data_dir).companies, folder)
    return read_csv(spark, folder, "companies")


def year_partitioned_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the statements partitioned by fiscal year and reads them back in declared order."""
    folder = fresh_folder(spark, "statements_by_year")
    # Rows of a year meet in few tasks, large years in several, so a year gets few files.
    by_year = read_inputs(spark, data_dir).financials.hint("rebalance", "fiscal_year")
    by_year.write.partitionBy("fiscal_year").parquet(folder)
    return spark.read.schema(FINANCIALS_SCHEMA).parquet(folder).select(*STATEMENT_COLUMNS)


def dashboard_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh.dashboard_export(spark, read_inputs(spark, data_dir), _store(spark, "dashboard"), compression="gzip")


def full_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh.full_refresh_run(spark, read_inputs(spark, data_dir), _store(spark, "runs"), compression="gzip")


def ticker_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Puts misspelled tickers right in new copies of the tables; says what was matched and what was not."""
    return repair.repair_tickers(spark, read_inputs(spark, data_dir), _store(spark, "repaired_tables"))


# A screen for companies cheaper than their sector whose return on equity never fell below 10 %.
LASTING_RETURNS_SCREEN = """
SELECT v.ticker, v.sector, v.pe_ratio, b.pe_ratio_median, COUNT(*) AS years, MIN(m.roe) AS lowest_roe
FROM comparative_valuation v
JOIN sector_benchmarks b ON b.sector = v.sector
JOIN metrics m ON m.ticker = v.ticker
WHERE v.pe_ratio > 0 AND v.pe_ratio < b.pe_ratio_median
GROUP BY v.ticker, v.sector, v.pe_ratio, b.pe_ratio_median
HAVING MIN(m.roe) >= 10"""


def sql_access(spark: SparkSession, data_dir: str, statement: str = LASTING_RETURNS_SCREEN) -> DataFrame:
    """Runs a SELECT over the three inputs and the three analysis tables, each known by its name.

    The analysis tables are stored as a new run first, and the six names stay
    usable as temporary views of the session.
    """
    refresh.register_tables(spark, read_inputs(spark, data_dir), _store(spark, "sql_tables"))
    return spark.sql(statement)
