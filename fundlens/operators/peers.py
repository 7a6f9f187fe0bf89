"""Peer analytics: sector universe, benchmarks, percentiles, scores and rankings.

Percentiles are ascending within the sector for both metric sets; a cheap
company has low multiple percentiles, so the composite subtracts them.
Negative multiples (losses, negative equity) are not screened out and rank
as the cheapest values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.labels import bar_share, direction
from fundlens.functions.numeric import div, round_half_even, row_mean
from fundlens.operators.cleaning import clean_statements, company_sectors, unique_companies, unique_quotes
from fundlens.operators.joins import join_groups
from fundlens.operators.panel import metrics_panel, target_year
from fundlens.operators.ordering import with_global_position
from fundlens.operators.ranking import (
    average_rank_percentile,
    exact_ranks,
    middle_value_stats,
    ranked_rows,
    to_long,
    to_wide,
    value_ranks,
)
from fundlens.sources.store import materialize
from fundlens.schemas import (
    BENCH,
    CHEAP,
    RANKED,
    STATEMENT_COLUMNS,
    STRONG,
    VALUATION_METRIC_ORDER,
)


def peer_universe(panel: DataFrame, companies: DataFrame, target: Column | None = None) -> DataFrame:
    """Panel rows of the ``target`` year with their company's sector; every year when None.

    Pass the global latest year (``target_year``), taken over all companies
    before the company filter. Tickers missing from ``companies``, with
    differing company rows or a NULL sector drop out.
    """
    rows = panel if target is None else panel.where(F.col("fiscal_year") == target)
    return rows.join(company_sectors(companies), "ticker")


def latest_universe(
    financials: DataFrame, market_data: DataFrame, companies: DataFrame, year: int | None = None
) -> DataFrame:
    """The peer universe of the given year, or of the global latest clean year."""
    panel = metrics_panel(financials, market_data, year=year)
    return peer_universe(panel, companies, target_year(clean_statements(financials, by_ticker=True), year))


def stored_universe(
    financials: DataFrame, market_data: DataFrame, companies: DataFrame, year: int | None = None
) -> DataFrame:
    """``latest_universe`` written once to the shared work folder.

    Ranking reads the universe in several branches (counting values and
    joining the ranks back); reading one small stored table beats recomputing
    the panel for each of them. This runs a Spark job when called.
    """
    return materialize(latest_universe(financials, market_data, companies, year), "peer_universe")


def universe_ranks(universe: DataFrame, metrics: Sequence[str] = (*BENCH, *CHEAP, *STRONG), groups: Sequence[str] = ("sector",)) -> DataFrame:
    """Ranks of all values by group and metric, stored, as both percentiles and medians follow from them."""
    return materialize(value_ranks(to_long(universe, list(groups), list(dict.fromkeys(metrics))), [*groups, "metric"]), "value_ranks")


def percentiles(
    universe: DataFrame,
    metrics: Sequence[str] = RANKED,
    groups: Sequence[str] = ("sector",),
    ids: Sequence[str] = ("ticker",),
    ranks: DataFrame | None = None,
) -> DataFrame:
    """``<m>_pctile`` per id: average-rank percentile of m within its group, NULL for NULL m.

    ``ranks`` are those of :func:`universe_ranks`, if there are any yet.
    """
    groups, ids = list(groups), list(ids)
    long = to_long(universe, list(dict.fromkeys(ids + groups)), metrics)
    by_metric = groups + ["metric"]
    ranked = ranked_rows(long, by_metric) if ranks is None else exact_ranks(long, by_metric, ranks=ranks)
    scored = ranked.select(*ids, "metric", average_rank_percentile().alias("pctile"))
    return to_wide(scored, ids, metrics, "pctile", "_pctile")


def with_percentiles(universe: DataFrame, metrics: Sequence[str] = RANKED, groups=("sector",), ids=("ticker",), ranks: DataFrame | None = None) -> DataFrame:
    wide = percentiles(universe, metrics, groups, ids, ranks)
    return universe.join(wide, list(ids), "left")


def with_scores(df: DataFrame) -> DataFrame:
    """Adds quality, richness and the composite (quality - richness, rounded once to 1 dp)."""
    quality = row_mean([f"{m}_pctile" for m in STRONG])
    richness = row_mean([f"{m}_pctile" for m in CHEAP])
    return df.withColumn("quality_score", quality).withColumn("richness_score", richness).withColumn(
        "composite_score", round_half_even(F.col("quality_score") - F.col("richness_score"), 1)
    )


def sector_stats(
    universe: DataFrame,
    metrics: Sequence[str] = BENCH,
    groups: Sequence[str] = ("sector",),
    ranks: DataFrame | None = None,
) -> DataFrame:
    """One row per group: ``<m>_mean`` and exact ``<m>_median``, both rounded half-even to 2 dp.

    ``ranks`` are those of :func:`universe_ranks`, if there are any yet.
    """
    groups = list(groups)
    ranks = value_ranks(to_long(universe, groups, metrics), [*groups, "metric"]) if ranks is None else ranks
    stats = middle_value_stats(ranks, groups + ["metric"])
    wide = stats.groupBy(*groups).agg(
        *[
            expr
            for m in metrics
            for expr in (
                round_half_even(F.max(F.when(F.col("metric") == m, F.col("mean"))), 2).alias(f"{m}_mean"),
                round_half_even(F.max(F.when(F.col("metric") == m, F.col("median"))), 2).alias(f"{m}_median"),
            )
        ]
    )
    present = universe.select(*groups).distinct()
    return present.join(wide, groups, "left")


def group_means(universe: DataFrame, metrics: Sequence[str], groups: Sequence[str] = ("sector",)) -> DataFrame:
    """One row per group with ``<m>_mean``, rounded half-even to 2 dp; needs no ranking."""
    return universe.groupBy(*groups).agg(*[round_half_even(F.avg(m), 2).alias(f"{m}_mean") for m in metrics])


def peer_gaps(universe: DataFrame, metrics: Sequence[str], groups: Sequence[str] = ("sector", "fiscal_year")) -> DataFrame:
    """Each row's metric minus its group's mean rounded to 2 dp (``<m>_gap``), unrounded."""
    groups = list(groups)
    return join_groups(universe, group_means(universe, metrics, groups), groups).select(
        "ticker", "fiscal_year", "sector", *[(F.col(m) - F.col(f"{m}_mean")).alias(f"{m}_gap") for m in metrics]
    )


def implied_value(universe: DataFrame, medians: DataFrame, market_data: DataFrame) -> DataFrame:
    """Prices each company at its sector's median multiples and compares the mean with its quote.

    ``upside`` is positive for shares cheaper than their peers. A price of
    zero or below, as from a loss, is no price and counts as missing.
    """
    quotes = unique_quotes(market_data).select("ticker", "price")
    medians = medians.select("sector", *[f"{m}_median" for m in CHEAP])
    rows = join_groups(universe.join(quotes, "ticker", "left"), medians, ["sector"])
    equity_values = {
        "price_by_pe": F.col("pe_ratio_median") * F.col("net_income"),
        "price_by_ev_ebitda": F.col("ev_ebitda_median") * F.col("ebitda") - F.col("total_debt") + F.col("cash_and_equiv"),
        "price_by_pb": F.col("pb_ratio_median") * F.col("total_equity"),
    }
    for name, value in equity_values.items():
        per_share = div(value, "shares_outstanding")
        rows = rows.withColumn(name, F.when(per_share > 0, per_share))
    rows = rows.withColumn("implied_price", row_mean(equity_values))
    upside = (div("implied_price", "price") - 1.0) * 100.0
    return rows.select("ticker", "sector", "price", *equity_values, "implied_price", upside.alias("upside"))


def trend_leaders(yearly: DataFrame, metrics: Sequence[str], k: int) -> DataFrame:
    """The k companies per (sector, fiscal_year) whose standing rose most since their previous year.

    ``yearly`` holds one row per company-year with ``<m>_pctile`` columns
    ranked within (sector, fiscal_year). Standing is the mean of the
    non-NULL percentiles; the change compares it with the company's
    previous row (gaps bridged). Rows without a change are left out; ties
    fall by ticker. The lag runs per ticker and the top k per group is a
    group limit, so neither step gathers a sector in one task.
    """
    standing = row_mean([f"{m}_pctile" for m in metrics])
    by_ticker = Window.partitionBy("ticker").orderBy("fiscal_year")
    changes = yearly.select("ticker", "fiscal_year", "sector", standing.alias("standing")).withColumn(
        "change", F.col("standing") - F.lag("standing").over(by_ticker)
    )
    in_group = Window.partitionBy("sector", "fiscal_year").orderBy(F.col("change").desc(), F.col("ticker"))
    return (
        changes.where(F.col("change").isNotNull())
        .withColumn("position", F.row_number().over(in_group))
        .where(F.col("position") <= int(k))
        .select("sector", "fiscal_year", "position", "ticker", "standing", "change")
    )


def sector_medians_approx(universe: DataFrame, metrics: Sequence[str] = BENCH, accuracy: int = 10000) -> DataFrame:
    """Approximate medians from mergeable sketches; rank error at most n / accuracy.

    The result is always one of the group's values, never interpolated.
    """
    long = to_long(universe, ["sector"], metrics)
    sketch = long.groupBy("sector", "metric").agg(
        F.percentile_approx("value", 0.5, accuracy).alias("median")
    )
    wide = to_wide(sketch, ["sector"], metrics, "median", "_median")
    return universe.select("sector").distinct().join(wide, "sector", "left")


def percentiles_approx(universe: DataFrame, metrics: Sequence[str] = RANKED, grid: int = 250, accuracy: int = 10000) -> DataFrame:
    """Approximate ``<m>_pctile`` from a per-sector quantile sketch instead of a sort.

    Each value's share of smaller and of smaller-or-equal values is read
    off ``grid`` sketch quantiles, so the percentile is within about
    100 / grid + 100 / accuracy points of the exact one (0.41 with the
    defaults). Equal values get equal percentiles and larger values never
    get smaller ones. The sketch is a mergeable aggregate, and each value
    is compared with ``grid`` cut points, so the cost per row is fixed
    however large a sector grows.
    """
    long = to_long(universe, ["ticker", "sector"], metrics)
    levels = [i / grid for i in range(1, grid)]
    counts = long.groupBy("sector", "metric").agg(
        F.percentile_approx("value", levels, accuracy).alias("_q"), F.count(F.lit(1)).alias("n")
    )
    x = F.col("value")
    below = F.size(F.filter("_q", lambda q: q < x)).cast("double") / F.lit(float(grid))
    upto = F.size(F.filter("_q", lambda q: q <= x)).cast("double") / F.lit(float(grid))
    # Exact: ((lt + le) / 2) / n * 100 + 50 / n, with lt / n and le / n read off the sketch.
    share = (below + upto) / F.lit(2.0) * F.lit(100.0) + F.lit(50.0) / F.col("n").cast("double")
    scored = long.join(counts, ["sector", "metric"]).select(
        "ticker", "metric", F.least(F.lit(100.0), share).alias("pctile")
    )
    wide = to_wide(scored, ["ticker"], metrics, "pctile", "_pctile")
    return universe.select("ticker", "sector").join(wide, "ticker", "left").select(
        "ticker", "sector", *[f"{m}_pctile" for m in metrics]
    )


def comparative_valuation(
    financials: DataFrame,
    market_data: DataFrame,
    companies: DataFrame,
    year: int | None = None,
) -> DataFrame:
    """Latest-year statements, metrics, sector, nine percentiles and the composite score.

    The universe is stored once before ranking, so this runs a Spark job
    when called; the returned frame is lazy.
    """
    universe = stored_universe(financials, market_data, companies, year)
    return with_scores(with_percentiles(universe, RANKED))


def valuation_columns(scored: DataFrame) -> DataFrame:
    """The stored comparative valuation table: 38 columns in published order."""
    return scored.select(
        *STATEMENT_COLUMNS,
        *VALUATION_METRIC_ORDER,
        "sector",
        *[f"{m}_pctile" for m in RANKED],
        "composite_score",
    )


def score_columns(scored: DataFrame) -> DataFrame:
    return scored.select("ticker", "sector", "quality_score", "richness_score", "composite_score")


def leaderboard_order() -> tuple:
    """Composite descending with NULLs last, then ticker ascending (a total order)."""
    return (F.col("composite_score").desc_nulls_last(), F.col("ticker").asc())


def leaderboard(scores: DataFrame) -> DataFrame:
    """All companies ordered by composite, best first, NULLs last, ties by ticker; positions 1..n.

    The order is a range-partitioned sort, so no task holds more than its
    share of the rows.
    """
    board = scores.select("ticker", "sector", "composite_score")
    placed = with_global_position(board, leaderboard_order(), "position")
    return placed.select("position", "ticker", "sector", "composite_score").orderBy("position")


def leaderboard_top_k(scores: DataFrame, k: int) -> DataFrame:
    """The first k leaderboard rows; Spark keeps only the top k of each task before merging."""
    top = scores.select("ticker", "sector", "composite_score").orderBy(*leaderboard_order()).limit(int(k))
    w = Window.orderBy(*leaderboard_order())
    return top.select(F.row_number().over(w).alias("position"), "ticker", "sector", "composite_score")


def sector_leaders_top_k(scores: DataFrame, k: int) -> DataFrame:
    """The k best composite scores per sector, ties by ticker.

    Spark plans the ``row_number() <= k`` filter as a group limit applied
    before the shuffle as well, so a large sector ships only k rows per task.
    """
    w = Window.partitionBy("sector").orderBy(*leaderboard_order())
    return (
        scores.where(F.col("composite_score").isNotNull())
        .select("sector", F.row_number().over(w).alias("sector_position"), "ticker", "composite_score")
        .where(F.col("sector_position") <= int(k))
    )


def valuation_ledger(scored: DataFrame, companies: DataFrame) -> DataFrame:
    """Leaderboard rows with name, multiples, ROE, direction and quality and richness bar widths."""
    names = unique_companies(companies).select("ticker", "name")
    rows = scored.select(
        "ticker", "sector", "pe_ratio", "ev_ebitda", "roe", "quality_score", "richness_score", "composite_score"
    )
    return (
        with_global_position(rows, leaderboard_order(), "position")
        .join(names, "ticker", "left")
        .select(
            "position",
            "ticker",
            "name",
            "sector",
            "pe_ratio",
            "ev_ebitda",
            "roe",
            "composite_score",
            direction("composite_score").alias("direction"),
            "quality_score",
            "richness_score",
            bar_share("quality_score").alias("quality_bar"),
            bar_share("richness_score").alias("richness_bar"),
        )
        .orderBy("position")
    )
