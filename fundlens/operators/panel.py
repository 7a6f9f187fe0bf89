"""The company-year panel: growth, yearly ratios and latest-year valuation multiples.

Plan shape: one hash aggregate cleans the statements (shuffle on ticker and
year), one window by ticker computes growth (shuffle on ticker), and the
quote joins on ticker against an aggregate that is already partitioned by
ticker, so the join adds no exchange on the panel side. The global latest
year is a scalar subquery over the cleaned statements, never an
unpartitioned window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions import metrics as M
from fundlens.operators.cleaning import clean_statements, unique_quotes
from fundlens.schemas import METRIC_COLUMNS, METRICS_TABLE_COLUMNS, STATEMENT_COLUMNS


def _by_ticker() -> Window:
    return Window.partitionBy("ticker").orderBy("fiscal_year")


def latest_year(clean: DataFrame) -> DataFrame:
    """One row: the greatest fiscal year over all companies together (NULL when empty)."""
    return clean.agg(F.max("fiscal_year").cast("int").alias("latest_year"))


def target_year(clean: DataFrame, year: int | None = None) -> Column:
    """The given year, or the global latest year as a scalar subquery."""
    if year is not None:
        return F.lit(int(year))
    return latest_year(clean).scalar()


def with_growth(clean: DataFrame, column: str = "revenue", fill_missing: bool = False) -> DataFrame:
    """Adds ``revenue_growth``: change against the ticker's previous clean row, in percent.

    Adjacent rows are compared, so a missing year is bridged without
    annualising. With ``fill_missing`` a NULL value is first replaced by the
    ticker's last known value, so 100, NULL, 121 gives NULL, 0, 21 instead of
    NULL, NULL, NULL.
    """
    value = F.col(column)
    if fill_missing:
        filled = F.last(value, ignorenulls=True).over(
            _by_ticker().rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        out = clean.withColumn("_filled", filled)
        out = out.withColumn("revenue_growth", M.growth(F.col("_filled"), F.lag("_filled").over(_by_ticker())))
        return out.drop("_filled")
    return clean.withColumn("revenue_growth", M.growth(value, F.lag(value).over(_by_ticker())))


def with_yearly_ratios(df: DataFrame) -> DataFrame:
    return df.select("*", *[fn().alias(name) for name, fn in M.YEARLY.items()])


def metrics_panel(
    financials: DataFrame,
    market_data: DataFrame,
    year: int | None = None,
    fill_missing: bool = False,
) -> DataFrame:
    """Clean statements with all twelve metrics, one row per clean (ticker, fiscal_year).

    The four multiples use the market snapshot and are set only on rows of
    ``year`` (default: the global latest clean year); a ticker without a
    single unambiguous quote gets NULL multiples but keeps its row.
    """
    return panel_from_clean(clean_statements(financials, by_ticker=True), market_data, year, fill_missing)


def panel_from_clean(
    clean: DataFrame, market_data: DataFrame, year: int | None = None, fill_missing: bool = False
) -> DataFrame:
    """``metrics_panel`` for statements that are already clean (one row per key)."""
    target = target_year(clean, year)
    grown = with_yearly_ratios(with_growth(clean, fill_missing=fill_missing))
    quotes = unique_quotes(market_data).select("ticker", "price", "market_cap")
    joined = grown.join(quotes, "ticker", "left")
    on_target = F.col("fiscal_year") == target
    multiples = [F.when(on_target, fn()).alias(name) for name, fn in M.MULTIPLES.items()]
    return joined.select(*STATEMENT_COLUMNS, "revenue_growth", *M.YEARLY.keys(), *multiples).select(
        *STATEMENT_COLUMNS, *METRIC_COLUMNS
    )


def order_panel(df: DataFrame) -> DataFrame:
    """Ticker, then fiscal year: the order of exported statements and metrics.

    Rows are numbered to break ties, so an issuer delivered millions of times
    is sorted by several tasks, not by one.
    """
    numbered = df.withColumn("_row", F.monotonically_increasing_id())
    return numbered.orderBy("ticker", "fiscal_year", "_row").drop("_row")


def metrics_table(panel: DataFrame) -> DataFrame:
    """The fourteen published metrics columns."""
    return panel.select(*METRICS_TABLE_COLUMNS)


def growth_table(financials: DataFrame, fill_missing: bool = False) -> DataFrame:
    clean = clean_statements(financials)
    return with_growth(clean, fill_missing=fill_missing).select("ticker", "fiscal_year", "revenue_growth")


def yearly_ratio_table(financials: DataFrame, names: tuple[str, ...]) -> DataFrame:
    clean = clean_statements(financials)
    return clean.select("ticker", "fiscal_year", *[M.YEARLY[n]().alias(n) for n in names])


def valuation_multiples(financials: DataFrame, market_data: DataFrame, year: int | None = None) -> DataFrame:
    """EPS, P/E, enterprise value, EV/EBITDA, P/B and FCF yield of each latest-year statement."""
    clean = clean_statements(financials)
    rows = clean.where(F.col("fiscal_year") == target_year(clean, year))
    quotes = unique_quotes(market_data).select("ticker", "price", "market_cap")
    return rows.join(quotes, "ticker", "left").select(
        "ticker",
        "fiscal_year",
        M.eps().alias("eps"),
        M.pe_ratio().alias("pe_ratio"),
        M.enterprise_value().alias("enterprise_value"),
        M.ev_ebitda().alias("ev_ebitda"),
        M.pb_ratio().alias("pb_ratio"),
        M.fcf_yield().alias("fcf_yield"),
    )


def latest_period(financials: DataFrame, year: int | None = None) -> DataFrame:
    """Clean statements of one fiscal year, by default the global latest year."""
    clean = clean_statements(financials)
    return clean.where(F.col("fiscal_year") == target_year(clean, year))


def latest_per_company(panel: DataFrame) -> DataFrame:
    """Each ticker's own last row, whether or not it reached the global latest year.

    The panel is already partitioned by ticker, and Spark turns the
    ``row_number() = 1`` filter into a per-group limit.
    """
    w = Window.partitionBy("ticker").orderBy(F.col("fiscal_year").desc())
    return panel.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def stale_companies(financials: DataFrame) -> DataFrame:
    """Tickers whose last clean statement is before the global latest year."""
    clean = clean_statements(financials)
    latest = target_year(clean)
    last = clean.groupBy("ticker").agg(F.max("fiscal_year").alias("last_year"))
    return last.where(F.col("last_year") < latest).select(
        "ticker", "last_year", (latest - F.col("last_year")).cast("int").alias("years_behind")
    )
