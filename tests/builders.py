"""Small hand-built input tables for edge-case tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fundlens.schemas import AMOUNT_COLUMNS, COMPANIES_SCHEMA, FINANCIALS_SCHEMA, MARKET_SCHEMA
from fundlens.sources.tables import Inputs

# A plain, profitable statement; tests override the amounts they care about.
BASE_AMOUNTS = {
    "revenue": 1000.0,
    "ebitda": 200.0,
    "ebit": 150.0,
    "net_income": 100.0,
    "total_assets": 2000.0,
    "total_equity": 1000.0,
    "total_debt": 300.0,
    "cash_and_equiv": 50.0,
    "current_assets": 600.0,
    "current_liabilities": 400.0,
    "capex": 80.0,
    "operating_cash_flow": 180.0,
    "shares_outstanding": 10.0,
}


def statement(ticker, year, **amounts) -> tuple:
    values = {**BASE_AMOUNTS, **amounts}
    return (ticker, year, *[values[c] for c in AMOUNT_COLUMNS])


def company(ticker, sector="Tech", name=None, country="India", currency="INR") -> tuple:
    return (ticker, name or f"{ticker} Ltd", sector, sector, country, currency)


def quote(ticker, price=50.0, market_cap=500.0, as_of=dt.date(2026, 6, 30)) -> tuple:
    return (ticker, price, market_cap, as_of)


def inputs(spark: SparkSession, companies=(), statements=(), quotes=()) -> Inputs:
    return Inputs(
        companies=spark.createDataFrame(list(companies), COMPANIES_SCHEMA),
        financials=spark.createDataFrame(list(statements), FINANCIALS_SCHEMA),
        market_data=spark.createDataFrame(list(quotes), MARKET_SCHEMA),
    )


def rows_by(df: DataFrame, *key: str) -> dict:
    out = {}
    for r in df.collect():
        k = r[key[0]] if len(key) == 1 else tuple(r[k] for k in key)
        out[k] = r.asDict()
    return out
