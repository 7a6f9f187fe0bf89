"""Data-quality checks of the delivered tables.

Parquet enforces no keys or NOT NULL columns, so the declared constraints
are jobs that return their violations. Every check is an aggregation whose
first step runs map-side: repeated copies of a row are counted in each task
before anything is shuffled, which keeps a heavily re-delivered issuer from
landing in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.functions.numeric import finite_or_null, is_non_finite
from fundlens.operators.cleaning import clean_statements, unique_quotes
from fundlens.schemas import AMOUNT_COLUMNS, KEYS, REQUIRED, SCHEMAS
from fundlens.sources.tables import Inputs

TABLES = ("companies", "financials", "market_data")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def one_row(frames: list[DataFrame]) -> DataFrame:
    """Combines one-row aggregates with disjoint columns into a single row, without a join."""
    names = [c for f in frames for c in f.columns]
    types = {c: t for f in frames for c, t in f.dtypes}
    padded = [f.select([(F.col(c) if c in f.columns else F.lit(None).cast(types[c])).alias(c) for c in names]) for f in frames]
    return _union(padded).agg(*[F.max(c).alias(c) for c in names])


def _keyed(df: DataFrame, table: str) -> DataFrame:
    return df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in KEYS[table]]))


def _row_groups(df: DataFrame, table: str) -> DataFrame:
    """Per key: ``row_count`` rows and ``distinct_rows`` different rows (NULLs equal, NaN equal to NaN)."""
    keys = list(KEYS[table])
    copies = _keyed(df, table).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return copies.groupBy(*keys).agg(
        F.sum("_copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")
    )


def duplicate_keys(inputs: Inputs) -> DataFrame:
    """Key values held by more than one row; ``distinct_rows`` = 1 means exact repeats only."""
    frames = []
    for table in TABLES:
        groups = _row_groups(getattr(inputs, table), table).where(F.col("row_count") > 1)
        year = F.col("fiscal_year") if table == "financials" else F.lit(None).cast("int")
        frames.append(
            groups.select(
                F.lit(table).alias("table_name"),
                "ticker",
                year.alias("fiscal_year"),
                F.col("row_count").cast("bigint").alias("row_count"),
                F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
            )
        )
    return _union(frames)


def null_violations(inputs: Inputs) -> DataFrame:
    """NULL count of every required column, zeros included."""
    frames = []
    for table in TABLES:
        cols = REQUIRED[table]
        counts = getattr(inputs, table).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        frames.append(
            counts.unpivot([], list(cols), "column_name", "null_count").select(
                F.lit(table).alias("table_name"), "column_name", F.col("null_count").cast("bigint")
            )
        )
    return _union(frames)


def _orphan_counts(child: DataFrame, companies: DataFrame, by: list[str]) -> DataFrame:
    """Row counts per ``by`` for rows whose ticker has no company; counted before the anti join."""
    known = companies.select("ticker").where(F.col("ticker").isNotNull()).distinct()
    counted = child.where(F.col("ticker").isNotNull()).groupBy(*by).agg(F.count(F.lit(1)).alias("row_count"))
    return counted.join(known, "ticker", "left_anti")


def orphan_rows(inputs: Inputs) -> DataFrame:
    """Statement and quote rows whose ticker equals no companies.ticker, counted per value."""
    statements = _orphan_counts(inputs.financials, inputs.companies, ["ticker", "fiscal_year"]).select(
        F.lit("financials").alias("table_name"), "ticker", "fiscal_year", "row_count"
    )
    quotes = _orphan_counts(inputs.market_data, inputs.companies, ["ticker"]).select(
        F.lit("market_data").alias("table_name"),
        "ticker",
        F.lit(None).cast("int").alias("fiscal_year"),
        "row_count",
    )
    return statements.unionByName(quotes).withColumn("row_count", F.col("row_count").cast("bigint"))


def _double_columns(table: str) -> list[str]:
    return [f.name for f in SCHEMAS[table].fields if f.dataType.typeName() == "double"]


def _any_null(cols) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def data_quality_report(inputs: Inputs) -> DataFrame:
    """One row per (table, check) with its violation count, zeros included."""
    frames = []
    for table in TABLES:
        df = getattr(inputs, table)
        groups = _row_groups(df, table)
        key_stats = groups.agg(
            F.sum(F.col("row_count") - F.col("distinct_rows")).alias("repeated_row"),
            F.count_if(F.col("row_count") > 1).alias("duplicate_key"),
            F.count_if(F.col("distinct_rows") >= 2).alias("conflicting_key"),
        )
        doubles = _double_columns(table)
        non_finite = (
            reduce(lambda a, b: a + b, [is_non_finite(c).cast("bigint") for c in doubles])
            if doubles
            else F.lit(0).cast("bigint")
        )
        row_stats = df.agg(
            F.count_if(_any_null(REQUIRED[table])).alias("missing_required"),
            F.sum(non_finite).alias("non_finite"),
        )
        if table == "companies":
            orphan = df.agg(F.lit(0).cast("bigint").alias("orphan"))
        else:
            orphan = _orphan_counts(df, inputs.companies, ["ticker"]).agg(F.sum("row_count").alias("orphan"))
        stats = one_row([key_stats, row_stats, orphan])
        checks = ["repeated_row", "duplicate_key", "conflicting_key", "missing_required", "orphan", "non_finite"]
        frames.append(
            stats.select([F.coalesce(F.col(c).cast("bigint"), F.lit(0).cast("bigint")).alias(c) for c in checks])
            .unpivot([], checks, "check", "violations")
            .select(F.lit(table).alias("table_name"), "check", "violations")
        )
    return _union(frames)


def restatement_diffs(financials: DataFrame) -> DataFrame:
    """For keys delivered in differing versions: each amount that differs, its range and NULL presence."""
    conformed = financials.select(
        "ticker", "fiscal_year", *[finite_or_null(F.col(c)).alias(c) for c in AMOUNT_COLUMNS]
    ).where(F.col("ticker").isNotNull() & F.col("fiscal_year").isNotNull())
    versions = conformed.distinct()
    per_key = versions.groupBy("ticker", "fiscal_year").agg(
        F.count(F.lit(1)).alias("versions"),
        *[
            F.struct(F.min(c).alias("lo"), F.max(c).alias("hi"), F.count(c).alias("present")).alias(c)
            for c in AMOUNT_COLUMNS
        ],
    ).where(F.col("versions") >= 2)
    long = per_key.unpivot(["ticker", "fiscal_year", "versions"], list(AMOUNT_COLUMNS), "column_name", "s")
    differs = (F.col("s.lo") != F.col("s.hi")) | ((F.col("s.present") > 0) & (F.col("s.present") < F.col("versions")))
    return long.where(differs).select(
        "ticker",
        "fiscal_year",
        "column_name",
        F.col("versions").cast("bigint").alias("versions"),
        F.col("s.lo").alias("min_value"),
        F.col("s.hi").alias("max_value"),
        (F.col("s.present") < F.col("versions")).alias("has_null"),
    )


def restatement_impact(financials: DataFrame) -> DataFrame:
    """For keys delivered in differing versions: how far each yearly ratio moves between them.

    One row per (ticker, fiscal_year, metric) whose value is not the same in
    every version (NULL counts as its own value): the number of versions, the
    least and greatest value, and whether some version gives NULL. Only
    same-year ratios are shown; growth and multiples also depend on other rows.
    """
    from fundlens.functions import metrics as M

    conformed = financials.select(
        "ticker", "fiscal_year", *[finite_or_null(F.col(c)).alias(c) for c in AMOUNT_COLUMNS]
    ).where(F.col("ticker").isNotNull() & F.col("fiscal_year").isNotNull())
    versions = conformed.distinct().select("ticker", "fiscal_year", *[fn().alias(n) for n, fn in M.YEARLY.items()])
    names = list(M.YEARLY)
    per_key = versions.groupBy("ticker", "fiscal_year").agg(
        F.count(F.lit(1)).alias("versions"),
        *[F.struct(F.min(c).alias("lo"), F.max(c).alias("hi"), F.count(c).alias("present")).alias(c) for c in names],
    ).where(F.col("versions") >= 2)
    long = per_key.unpivot(["ticker", "fiscal_year", "versions"], names, "metric", "s")
    moves = (F.col("s.lo") != F.col("s.hi")) | ((F.col("s.present") > 0) & (F.col("s.present") < F.col("versions")))
    return long.where(moves).select(
        "ticker",
        "fiscal_year",
        "metric",
        F.col("versions").cast("bigint").alias("versions"),
        F.col("s.lo").alias("min_value"),
        F.col("s.hi").alias("max_value"),
        (F.col("s.present") < F.col("versions")).alias("has_null"),
    )


def unquoted_companies(companies: DataFrame, market_data: DataFrame) -> DataFrame:
    """Distinct company tickers without exactly one distinct quote row."""
    tickers = companies.select("ticker").where(F.col("ticker").isNotNull()).distinct()
    return tickers.join(unique_quotes(market_data).select("ticker"), "ticker", "left_anti")


def stale_quotes(market_data: DataFrame) -> DataFrame:
    """Tickers whose single usable quote is older than the snapshot date, with its age in days.

    The snapshot date is the greatest as_of_date in the table; such quotes
    still price the multiples, so a steward may want to refresh them.
    """
    snapshot = market_data.agg(F.max("as_of_date")).scalar()
    quotes = unique_quotes(market_data)
    return quotes.where(F.col("as_of_date") < snapshot).select(
        "ticker", "as_of_date", F.datediff(snapshot, F.col("as_of_date")).alias("days_behind")
    )


def table_counts(inputs: Inputs) -> DataFrame:
    return _union(
        [
            getattr(inputs, t).agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
                F.lit(t).alias("table_name"), "row_count"
            )
            for t in TABLES
        ]
    )


def distinct_counts(inputs: Inputs, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct non-NULL tickers and years of the statements and sectors of the companies."""

    def distinct(c: str) -> Column:
        if approximate:
            return F.approx_count_distinct(c, rsd)
        return F.count_distinct(F.col(c))

    statements = inputs.financials.agg(
        distinct("ticker").cast("bigint").alias("tickers"),
        distinct("fiscal_year").cast("bigint").alias("fiscal_years"),
    )
    sectors = inputs.companies.agg(distinct("sector").cast("bigint").alias("sectors"))
    return one_row([statements, sectors])


def coverage_summary(inputs: Inputs) -> DataFrame:
    """Companies, sectors, first and last clean fiscal year and the snapshot date, in one row."""
    companies = inputs.companies.agg(
        F.count_distinct("ticker").cast("bigint").alias("companies"),
        F.count_distinct("sector").cast("bigint").alias("sectors"),
    )
    years = clean_statements(inputs.financials).agg(
        F.min("fiscal_year").alias("first_year"), F.max("fiscal_year").alias("last_year")
    )
    snapshot = inputs.market_data.agg(F.max("as_of_date").alias("as_of_date"))
    return one_row([companies, years, snapshot]).select(
        "companies", "sectors", "first_year", "last_year", "as_of_date"
    )
