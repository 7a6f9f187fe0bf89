"""Hand-sized cases for the semantics that near-miss built-ins get wrong."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from fundlens.functions import labels as L
from fundlens.functions.numeric import round_half_even, row_mean
from fundlens.operators import panel as P
from fundlens.operators import peers, quality, reports
from fundlens.operators.ranking import middle_value_stats, to_long, value_ranks
from tests.builders import company, inputs, quote, rows_by, statement


def _values_universe(spark, values, sector="Tech", metric="roe"):
    rows = [(f"T{i}", sector, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"ticker string, sector string, {metric} double")


def test_percentile_ties_and_null(spark):
    df = _values_universe(spark, [10.0, 20.0, 20.0, 30.0, None])
    got = rows_by(peers.percentiles(df, ["roe"]), "ticker")
    assert [got[f"T{i}"]["roe_pctile"] for i in range(4)] == [25.0, 62.5, 62.5, 100.0]
    assert "T4" not in got or got["T4"]["roe_pctile"] is None


def test_percentile_losses_rank_cheapest(spark):
    df = _values_universe(spark, [-5.0, 10.0, 20.0, 40.0], metric="pe_ratio")
    got = rows_by(peers.percentiles(df, ["pe_ratio"]), "ticker")
    assert [got[f"T{i}"]["pe_ratio_pctile"] for i in range(4)] == [25.0, 50.0, 75.0, 100.0]


def test_all_null_sector_gives_nulls(spark):
    df = _values_universe(spark, [None, None])
    joined = peers.with_percentiles(df, ["roe"])
    assert [r["roe_pctile"] for r in joined.collect()] == [None, None]
    stats = peers.sector_stats(df, ["roe"]).collect()
    assert len(stats) == 1 and stats[0]["roe_mean"] is None and stats[0]["roe_median"] is None


def test_even_median_is_interpolated(spark):
    df = _values_universe(spark, [1.0, 2.0, 3.0, 4.0])
    ranked = value_ranks(to_long(df, ["sector"], ["roe"]), ["sector", "metric"])
    stats = middle_value_stats(ranked, ["sector", "metric"]).collect()
    assert stats[0]["median"] == 2.5 and stats[0]["mean"] == 2.5


def test_rounding_matches_scaled_half_even(spark):
    df = spark.createDataFrame([(0.125,), (0.545,), (1.015,), (-0.004,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert got == [0.12, 0.55, 1.01, 0.0]
    assert math.copysign(1.0, got[3]) == 1.0


def test_row_mean_skips_nulls(spark):
    df = spark.createDataFrame([(100.0, 50.0, None), (None, None, None)], "a double, b double, c double")
    assert [r[0] for r in df.select(row_mean(["a", "b", "c"])).collect()] == [75.0, None]


def test_zero_denominators_give_null(spark):
    t = inputs(
        spark,
        [company("Z")],
        [
            statement("Z", 2024),
            statement("Z", 2025, revenue=0.0, total_equity=0.0, net_income=0.0),
        ],
        [quote("Z")],
    )
    row = rows_by(P.metrics_panel(t.financials, t.market_data), "fiscal_year")[2025]
    for col in ("ebitda_margin", "net_margin", "roe", "debt_to_equity", "pb_ratio", "pe_ratio"):
        assert row[col] is None, col
    assert row["roa"] == 0.0
    assert row["revenue_growth"] == -100.0


def test_growth_bridges_gaps_and_fill(spark):
    t = inputs(
        spark,
        statements=[
            statement("G", 2021, revenue=100.0),
            statement("G", 2023, revenue=121.0),
            statement("N", 2021, revenue=100.0),
            statement("N", 2022, revenue=None),
            statement("N", 2023, revenue=121.0),
        ],
    )
    plain = rows_by(P.growth_table(t.financials), "ticker", "fiscal_year")
    assert plain[("G", 2021)]["revenue_growth"] is None
    assert plain[("G", 2023)]["revenue_growth"] == pytest.approx(21.0)
    assert [plain[("N", y)]["revenue_growth"] for y in (2021, 2022, 2023)] == [None, None, None]
    filled = rows_by(P.growth_table(t.financials, fill_missing=True), "ticker", "fiscal_year")
    assert filled[("N", 2021)]["revenue_growth"] is None
    assert filled[("N", 2022)]["revenue_growth"] == 0.0
    assert filled[("N", 2023)]["revenue_growth"] == pytest.approx(21.0)


def test_cleaning_keeps_repeats_once_and_drops_conflicts(spark):
    t = inputs(
        spark,
        statements=[
            statement("A", 2025),
            statement("A", 2025),
            statement("B", 2025),
            statement("B", 2025, revenue=999.0),
            statement(None, 2025),
            statement("C", None),
            statement("D", 2025, revenue=float("nan")),
            statement("D", 2025, revenue=None),
        ],
    )
    clean = rows_by(P.clean_statements(t.financials), "ticker", "fiscal_year")
    assert set(clean) == {("A", 2025), ("D", 2025)}
    assert clean[("D", 2025)]["revenue"] is None


def test_stale_company_and_missing_quote(spark):
    t = inputs(
        spark,
        [company("OLD"), company("NOQ"), company("OK")],
        [
            statement("OLD", 2024),
            statement("NOQ", 2025),
            statement("OK", 2025),
        ],
        [quote("OLD"), quote("OK")],
    )
    panel = rows_by(P.metrics_panel(t.financials, t.market_data), "ticker")
    assert panel["OLD"]["pe_ratio"] is None
    assert panel["NOQ"]["pe_ratio"] is None and panel["NOQ"]["roe"] is not None
    assert panel["OK"]["pe_ratio"] is not None
    scored = rows_by(peers.comparative_valuation(t.financials, t.market_data, t.companies), "ticker")
    assert set(scored) == {"NOQ", "OK"}
    assert scored["NOQ"]["composite_score"] is None
    assert scored["NOQ"]["roe_pctile"] is not None
    stale = rows_by(P.stale_companies(t.financials), "ticker")
    assert stale == {"OLD": {"ticker": "OLD", "last_year": 2024, "years_behind": 1}}


def test_one_member_sector_scores_zero(spark):
    t = inputs(spark, [company("S", sector="Solo")], [statement("S", 2024), statement("S", 2025)], [quote("S")])
    row = peers.comparative_valuation(t.financials, t.market_data, t.companies).collect()[0]
    for m in ("pe_ratio", "ev_ebitda", "pb_ratio", "roe", "roa", "ebitda_margin", "net_margin", "fcf_yield", "revenue_growth"):
        assert row[f"{m}_pctile"] == 100.0
    assert row["composite_score"] == 0.0


def test_partial_percentiles_composite(spark):
    cols = {
        "roe_pctile": 100.0,
        "roa_pctile": 50.0,
        "ebitda_margin_pctile": None,
        "net_margin_pctile": None,
        "fcf_yield_pctile": None,
        "revenue_growth_pctile": None,
        "pe_ratio_pctile": 25.0,
        "ev_ebitda_pctile": None,
        "pb_ratio_pctile": 75.0,
    }
    df = spark.createDataFrame([tuple(cols.values())], ", ".join(f"{c} double" for c in cols))
    assert peers.with_scores(df).collect()[0]["composite_score"] == 25.0


def test_leaderboard_order_ties_and_nulls(spark):
    scores = spark.createDataFrame(
        [("B", "X", 30.0), ("A", "X", 30.0), ("C", "X", None), ("D", "Y", -5.0)],
        "ticker string, sector string, composite_score double",
    )
    board = {r["ticker"]: r["position"] for r in peers.leaderboard(scores).collect()}
    assert board == {"A": 1, "B": 2, "D": 3, "C": 4}
    top = [r["ticker"] for r in peers.leaderboard_top_k(scores, 2).orderBy("position").collect()]
    assert top == ["A", "B"]
    leaders = rows_by(peers.sector_leaders_top_k(scores, 1), "sector")
    assert leaders["X"]["ticker"] == "A" and leaders["Y"]["ticker"] == "D"


@pytest.mark.parametrize("partitions", ["1", "3", "8"])
def test_leaderboard_positions_are_consecutive(spark, partitions):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        rows = [(f"T{i:04d}", "S", float(i % 37) if i % 11 else None) for i in range(500)]
        scores = spark.createDataFrame(rows, "ticker string, sector string, composite_score double")
        got = peers.leaderboard(scores).collect()
        assert [r["position"] for r in got] == list(range(1, 501))
        keys = [(-(r["composite_score"]) if r["composite_score"] is not None else math.inf, r["ticker"]) for r in got]
        assert keys == sorted(keys)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def test_orphans_reported_and_kept_out_of_peers(spark):
    t = inputs(spark, [company("K")], [statement("K", 2025), statement("ORPH", 2025)], [quote("K"), quote("Q?")])
    orphans = {(r["table_name"], r["ticker"]) for r in quality.orphan_rows(t).collect()}
    assert orphans == {("financials", "ORPH"), ("market_data", "Q?")}
    assert "ORPH" in rows_by(P.metrics_panel(t.financials, t.market_data), "ticker")
    universe = peers.latest_universe(t.financials, t.market_data, t.companies)
    assert [r["ticker"] for r in universe.collect()] == ["K"]


def test_compact_amount_and_labels(spark):
    df = spark.createDataFrame([(999.4,), (999.5,), (1000.0,), (62231.4,), (None,)], "x double")
    got = [r[0] for r in df.select(L.compact_amount("x")).collect()]
    assert got == ["999", "1000", "1.0K", "62.2K", None]
    labels = df.select(L.fixed_label(F.col("x") / 1000000, 2, "x")).collect()
    assert [r[0] for r in labels] == ["0.00x", "0.00x", "0.00x", "0.06x", "—"]
    neg = spark.createDataFrame([(-0.04,), (-1.25,), (0.1176,)], "x double")
    assert [r[0] for r in neg.select(L.fixed_label("x", 1, "%")).collect()] == ["0.0%", "-1.2%", "0.1%"]


def test_bubble_size(spark):
    df = spark.createDataFrame([(16.0, 1600.0), (None, 100.0), (-5.0, 100.0)], "pe_ratio double, revenue double")
    assert [r[0] for r in df.select(L.bubble_size()).collect()] == [20.0, 10.0, 10.0]


def test_search_is_literal_and_case_insensitive(spark):
    t = inputs(
        spark,
        [
            company("HDBK", name="HDFC Bank"),
            company("PCT", name="100% Pure"),
            company("UND", name="Under_score"),
            company("NUL", name=None),
        ],
    )
    assert reports.search_companies(t.companies, "").count() == 4
    assert {r["ticker"] for r in reports.search_companies(t.companies, "BANK").collect()} == {"HDBK"}
    assert {r["ticker"] for r in reports.search_companies(t.companies, "%").collect()} == {"PCT"}
    assert {r["ticker"] for r in reports.search_companies(t.companies, "_").collect()} == {"UND"}
    assert {r["ticker"] for r in reports.search_companies(t.companies, "nu").collect()} == {"NUL"}


def test_known_answer_single_company(spark):
    # Two statements and a quote of one company, with their published metric values.
    t = inputs(
        spark,
        [("INFT", "Infotrek Systems", "IT Services", "IT Services", "India", "INR")],
        [
            ("INFT", 2024, 24636.3, 5199.1, 4432.9, 2828.3, 38673.4, 31803.7, 3174.2, 1342.0, 13103.2, 6440.1, 1801.6, 3524.6, 238.1714335383799),
            ("INFT", 2025, 27877.6, 6784.4, 5276.4, 3925.2, 45083.6, 36598.7, 4303.3, 4636.8, 13090.8, 10245.0, 1238.5, 4403.0, 238.1714335383799),
        ],
        [quote("INFT", 261.29, 62231.4)],
    )
    row = rows_by(P.metrics_panel(t.financials, t.market_data), "fiscal_year")[2025]
    expected = {
        "revenue_growth": 13.1566022495,
        "ebitda_margin": 24.3363847677,
        "net_margin": 14.0801216747,
        "roe": 10.7249711055,
        "roa": 8.7064919394,
        "debt_to_equity": 0.1175806791,
        "current_ratio": 1.2777745242,
        "fcf": 3164.5,
        "fcf_yield": 5.085053526,
        "pe_ratio": 15.8544313332,
        "ev_ebitda": 9.1235628795,
        "pb_ratio": 1.7003718711,
    }
    for name, value in expected.items():
        assert row[name] == pytest.approx(value, abs=1e-9), name
