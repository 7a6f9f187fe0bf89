"""Reviews over several years or whole industries: growth, standing, size and profitability."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.numeric import div, round_half_even, row_mean
from fundlens.operators.cleaning import clean_statements, unique_companies
from fundlens.operators.panel import target_year, with_yearly_ratios


def _compound_growth(column: str) -> Column:
    """Yearly growth in percent between a group's first and last year; NULL unless both values are positive."""
    first, last = F.min_by(column, "fiscal_year"), F.max_by(column, "fiscal_year")
    years = F.max("fiscal_year") - F.min("fiscal_year")
    usable = (years > 0) & (first > 0) & (last > 0)
    return F.when(usable, (F.pow(last / first, F.lit(1.0) / years) - 1.0) * 100.0)


def multi_year_review(financials: DataFrame, years: int = 5) -> DataFrame:
    """One row per company over the last ``years`` fiscal years, ending with the global latest year.

    Skipped years are neither filled nor counted; growth is per elapsed year.
    """
    clean = clean_statements(financials)
    window = with_yearly_ratios(clean.where(F.col("fiscal_year") > target_year(clean) - int(years)))
    return window.groupBy("ticker").agg(
        F.min("fiscal_year").alias("first_year"),
        F.max("fiscal_year").alias("last_year"),
        F.count(F.lit(1)).cast("int").alias("years"),
        _compound_growth("revenue").alias("revenue_cagr"),
        _compound_growth("net_income").alias("net_income_cagr"),
        *[F.avg(m).alias(f"{m}_mean") for m in ("ebitda_margin", "net_margin", "roe", "roa")],
        F.sum("fcf").alias("fcf_total"),
        F.count_if(F.col("net_income") < 0).cast("int").alias("loss_years"),
    )


def market_rollup(financials: DataFrame, companies: DataFrame) -> DataFrame:
    """Size and profitability per industry, sector and whole market, by fiscal year and currency.

    Margins weigh companies by revenue: sums over the statements that have
    both amounts. Statements are summed per industry first, so subtotals
    only add up those few rows. A NULL sector, industry or currency is a
    value of its own; ``level`` tells it from a subtotal.
    """
    keys = ["fiscal_year", "currency", "sector", "industry"]
    known = unique_companies(companies).select("ticker", "currency", "sector", "industry")
    both = {m: F.col("revenue").isNotNull() & F.col(m).isNotNull() for m in ("ebitda", "net_income")}
    by_industry = clean_statements(financials).join(known, "ticker").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("companies"),
        *[F.sum(c).alias(c) for c in ("revenue", "ebitda", "net_income")],
        *[F.sum(F.when(ok, F.col(m))).alias(f"_{m}") for m, ok in both.items()],
        *[F.sum(F.when(ok, F.col("revenue"))).alias(f"_{m}_revenue") for m, ok in both.items()],
    )
    sums = [c for c in by_industry.columns if c not in keys]
    levels = [[F.col(k) for k in keys[:n]] for n in (4, 3, 2)]
    totals = by_industry.groupingSets(levels, *keys).agg(
        (F.grouping("sector") + F.grouping("industry")).alias("_summed"), *[F.sum(c).alias(c) for c in sums]
    )
    level = F.when(F.col("_summed") == 0, "industry").when(F.col("_summed") == 1, "sector").otherwise("total")
    return totals.select(
        level.alias("level"),
        *keys,
        "companies",
        "revenue",
        "ebitda",
        "net_income",
        (div("_ebitda", "_ebitda_revenue") * 100.0).alias("ebitda_margin"),
        (div("_net_income", "_net_income_revenue") * 100.0).alias("net_margin"),
    )


def standing_history(yearly: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Per company: mean peer standing over all years, its trend and its largest rise.

    ``yearly`` holds ``<m>_pctile`` columns per company and fiscal year. A
    year's standing is the mean of its non-NULL percentiles. The slope is in
    points per calendar year, so a skipped year counts as distance. A company
    whose ``largest_rise`` is near its whole gain owes it to one year.
    """
    by_ticker = Window.partitionBy("ticker").orderBy("fiscal_year")
    scores = (
        yearly.select("ticker", "sector", "fiscal_year", row_mean([f"{m}_pctile" for m in metrics]).alias("standing"))
        .where(F.col("standing").isNotNull())
        .withColumn("rise", F.col("standing") - F.lag("standing").over(by_ticker))
    )
    return scores.groupBy("ticker", "sector").agg(
        F.count(F.lit(1)).cast("int").alias("years"),
        F.avg("standing").alias("mean_percentile"),
        round_half_even(F.regr_slope("standing", "fiscal_year"), 9).alias("slope"),
        round_half_even(F.max("rise"), 9).alias("largest_rise"),
    )
