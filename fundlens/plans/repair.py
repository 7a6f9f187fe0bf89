"""Recovers statements and quotes filed under a misspelled ticker."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.operators.joins import join_groups
from fundlens.sources.store import RunStore, stages_released
from fundlens.sources.tables import Inputs

REPAIRED_TABLES = ("financials", "market_data")


def ticker_spelling(ticker: str) -> Column:
    """The ticker without white space around it and in lower case; equal for tickers that look alike."""
    return F.lower(F.regexp_replace(ticker, r"(?U)\A\s+|\s+\z", ""))


def match_orphans(table: DataFrame, companies: DataFrame) -> DataFrame:
    """Each ticker without a company, its rows, and the one company whose ticker is spelled alike.

    ``outcome`` is 'repaired', 'ambiguous' (several companies are alike) or 'unknown'.
    """
    known = companies.select("ticker").where(F.col("ticker").isNotNull()).distinct()
    alike = known.groupBy(ticker_spelling("ticker").alias("_spelling")).agg(
        F.count(F.lit(1)).alias("_companies"), F.min("ticker").alias("_company")
    )
    counts = table.where(F.col("ticker").isNotNull()).groupBy("ticker").agg(F.count(F.lit(1)).alias("row_count"))
    orphans = counts.join(known, "ticker", "left_anti").withColumn("_spelling", ticker_spelling("ticker"))
    matches = F.coalesce(F.col("_companies"), F.lit(0))
    return orphans.join(alike, "_spelling", "left").select(
        "ticker",
        F.when(matches == 1, F.col("_company")).alias("matched_ticker"),
        F.when(matches == 1, "repaired").when(matches > 1, "ambiguous").otherwise("unknown").alias("outcome"),
        "row_count",
    )


def repair_tickers(spark: SparkSession, inputs: Inputs, store_root: str) -> DataFrame:
    """Stores repaired statements and quotes, and in quarantine the rows that fit no company.

    One new run holds ``financials`` and ``market_data`` with matched tickers
    put right, ``quarantine_financials`` and ``quarantine_market_data`` with
    the other orphans and rows without a ticker, unchanged, and ``repairs``,
    which is returned. The given tables are only read.
    """
    store = RunStore(spark, store_root)
    run = store.begin()
    repairs = None
    for name in REPAIRED_TABLES:
        table = getattr(inputs, name)
        path = run.write(f"matches_{name}", match_orphans(table, inputs.companies))
        matches = spark.read.parquet(path)
        found = matches.select("ticker", F.col("matched_ticker").alias("_matched"), F.col("outcome").alias("_outcome"))
        lost = F.col("ticker").isNull() | F.coalesce(F.col("_outcome") != "repaired", F.lit(False))
        with stages_released(spark):
            marked = join_groups(table, found, ["ticker"])
            run.write(f"quarantine_{name}", marked.where(lost).select(*table.columns))
            right = marked.where(~lost).withColumn("ticker", F.coalesce("_matched", "ticker"))
            run.write(name, right.select(*table.columns))
        report = matches.select(F.lit(name).alias("table_name"), "ticker", "matched_ticker", "outcome", "row_count")
        repairs = report if repairs is None else repairs.unionByName(report)
    run.write("repairs", repairs)
    run.commit()
    return store.read("repairs")
