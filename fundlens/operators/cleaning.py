"""Conforming and de-duplicating the delivered tables.

Vendors re-deliver statements and quotes: exact copies are harmless, while
differing rows for one key are unresolved restatements. Every analysis works
on the *clean* view built here:

* statements: NaN and infinite amounts become NULL, rows with a NULL key are
  dropped, exact repeats are kept once, and a key held by differing rows is
  dropped whole;
* companies and quotes: a ticker counts only when all of its rows are equal.

The de-duplication is one hash aggregate per table. Rows are identical
exactly when every column is constant within the key, which min, max and
count decide; those aggregates combine map-side, so an issuer re-delivered
millions of times is collapsed in each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions.numeric import constant_in_group, finite_or_null
from fundlens.schemas import AMOUNT_COLUMNS, COMPANY_COLUMNS, STATEMENT_COLUMNS


def conform_statements(financials: DataFrame) -> DataFrame:
    """Declared order and types; NaN, +infinity and -infinity amounts become NULL."""
    return financials.select(
        F.col("ticker").cast("string").alias("ticker"),
        F.col("fiscal_year").cast("int").alias("fiscal_year"),
        *[finite_or_null(F.col(c).cast("double")).alias(c) for c in AMOUNT_COLUMNS],
    )


def compared_rows(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """One row per key: whether its rows are all equal (``_same``; NULL equal to NULL), and its least values.

    Shuffled are the least values, then the greatest: mostly the same bytes
    again, which compress to next to nothing. Which values are NULL is one
    number per row. ``_same`` comes first, so that every use of the clean rows
    needs the same aggregates and Spark shuffles them once for all.
    """
    missing = F.lit(0)
    for i, c in enumerate(values):
        missing = missing + F.when(F.col(c).isNull(), F.lit(2**i)).otherwise(F.lit(0))
    least, greatest = (F.struct(*[f(c).alias(c) for c in values]) for f in (F.min, F.max))
    # A key mostly has one row, which needs no comparison.
    same = (F.count(F.lit(1)) == 1) | ((F.min("_missing") == F.max("_missing")) & least.eqNullSafe(greatest))
    return df.withColumn("_missing", missing).groupBy(*keys).agg(same.alias("_same"), *[F.min(c).alias(c) for c in values])


def _unique_rows(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Rows of keys whose rows are all equal, one per key."""
    return compared_rows(df, keys, values).where("_same").select(*keys, *values)


# An issuer with this many rows has mostly repeats; at most one in so many rows can name another such issuer.
OFTEN = 10_000


def clean_statements(financials: DataFrame, by_ticker: bool = False) -> DataFrame:
    """One row per (ticker, fiscal_year) whose delivered rows all agree, in declared order.

    With ``by_ticker`` the rows are dealt by ticker before they are compared,
    so a window or join by ticker needs no second shuffle of all statements.
    Issuers delivered very often are collapsed first, lest one task gets all
    of their rows.
    """
    conformed = conform_statements(financials).where(
        F.col("ticker").isNotNull() & F.col("fiscal_year").isNotNull()
    )
    keys, values = ["ticker", "fiscal_year"], list(AMOUNT_COLUMNS)
    if by_ticker:
        often = F.broadcast(conformed.groupBy("ticker").agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") >= OFTEN).select("ticker"))
        collapsed = _unique_rows(conformed.join(often, "ticker", "left_semi"), keys, values)
        conformed = conformed.join(often, "ticker", "left_anti").unionByName(collapsed).repartition("ticker")
    return _unique_rows(conformed, keys, values).select(*STATEMENT_COLUMNS)


def unique_quotes(market_data: DataFrame) -> DataFrame:
    """The quote of each ticker whose market_data rows are all equal; others have no quote."""
    quotes = market_data.where(F.col("ticker").isNotNull())
    return _unique_rows(quotes, ["ticker"], ["price", "market_cap", "as_of_date"])


def unique_companies(companies: DataFrame) -> DataFrame:
    """The record of each ticker with exactly one distinct companies row.

    String columns cannot sit in a hash-aggregate buffer, so this takes the
    distinct rows first (exact copies combine map-side) and keeps tickers
    left with a single row.
    """
    distinct = companies.where(F.col("ticker").isNotNull()).select(*COMPANY_COLUMNS).distinct()
    return (
        distinct.groupBy("ticker")
        .agg(F.count(F.lit(1)).alias("_rows"), *[F.first(c).alias(c) for c in COMPANY_COLUMNS[1:]])
        .where(F.col("_rows") == 1)
        .select(*COMPANY_COLUMNS)
    )


def company_sectors(companies: DataFrame) -> DataFrame:
    """(ticker, sector) of unambiguous companies with a known sector; sector text kept as given."""
    return unique_companies(companies).where(F.col("sector").isNotNull()).select("ticker", "sector")
