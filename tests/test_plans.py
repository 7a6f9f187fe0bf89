"""Physical-plan checks: no Python UDFs, pushed-down scans, pre-aggregation before the shuffle."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

from fundlens import jobs
from fundlens.schemas import YEARLY_METRICS
from fundlens.operators import panel as P
from fundlens.operators import peers
from fundlens.operators.cleaning import OFTEN
from fundlens.sources.tables import read_inputs
from tests.builders import inputs, quote, rows_by, statement


def _plan(df) -> str:
    buffer = io.StringIO()
    with redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_no_python_udfs_anywhere(spark, sf_small):
    for job in (jobs.comparative_valuation, jobs.sector_benchmarks_by_year, jobs.kpi_cards, jobs.data_quality_report):
        plan = _plan(job(spark, sf_small))
        for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
            assert marker not in plan, (job.__name__, marker)


def test_statement_cleaning_aggregates_before_the_shuffle(spark, sf_small):
    t = read_inputs(spark, sf_small)
    plan = _plan(P.metrics_panel(t.financials, t.market_data))
    assert "partial_min" in plan and "partial_count" in plan
    assert "PushedFilters: [IsNotNull(ticker), IsNotNull(fiscal_year)]" in plan


def test_projection_reaches_the_scan(spark, sf_small):
    # Statement cleaning compares whole rows, so projections are checked on key-only jobs.
    plan = _plan(jobs.null_violations(spark, sf_small))
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert "struct<ticker:string,fiscal_year:int>" in "".join(scans)
    assert all("revenue" not in s for s in scans)


def test_latest_year_is_a_subquery_not_a_global_window(spark, sf_small):
    t = read_inputs(spark, sf_small)
    plan = _plan(P.metrics_panel(t.financials, t.market_data))
    assert "Subquery" in plan
    for line in plan.splitlines():
        if line.startswith("Arguments:") and "windowspecdefinition" in line:
            assert "[ticker" in line


def test_statements_are_cleaned_once_for_rows_and_latest_year(spark, sf_small):
    panel = jobs.statement_metric_panel(spark, sf_small)
    panel.collect()
    plan = panel._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in plan


def test_yearly_ranking_stores_only_what_it_ranks(spark, sf_small):
    assert jobs._all_years_universe(spark, sf_small).columns == ["ticker", "fiscal_year", "sector", *YEARLY_METRICS]


def test_growth_needs_no_second_shuffle_of_clean_statements(spark, sf_small):
    t = read_inputs(spark, sf_small)
    plan = P.metrics_panel(t.financials, t.market_data)._jdf.queryExecution().executedPlan().toString()
    # Plans list consumers first: below the window come the cleaned rows, not an exchange of them.
    assert re.search(r"HashAggregate|Exchange", plan[plan.index("Window ["):]).group() == "HashAggregate"


def test_issuers_delivered_very_often_are_cleaned_like_others(spark):
    once = [statement("A", 2023), statement("A", 2024, revenue=1100.0), statement("A", 2025), statement("A", 2025, revenue=None), statement("B", 2024)]
    t = inputs(spark, statements=once, quotes=[quote("A")])
    often = t.financials.where("ticker = 'A'").crossJoin(spark.range(OFTEN // 2)).drop("id")
    for financials in (t.financials, t.financials.union(often)):
        rows = rows_by(P.metrics_panel(financials, t.market_data), "ticker", "fiscal_year")
        assert set(rows) == {("A", 2023), ("A", 2024), ("B", 2024)}
        assert abs(rows["A", 2024]["revenue_growth"] - 10.0) < 1e-9
