"""CSV files are bound by their own headers, and only whole values are accepted."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from fundlens.schemas import FINANCIALS_SCHEMA
from fundlens.sources.csv import read_csv, unreadable_values, write_csv
from fundlens.sources.store import AppendTable, fresh_folder, if_stored
from tests.builders import company, inputs, quote, statement


def test_files_with_different_column_orders_share_a_folder(spark, tmp_path):
    (tmp_path / "a.csv").write_text("ticker,name,sector\nA,Alpha,Tech\n")
    (tmp_path / "b.csv").write_text("name,ticker,sector,currency\nBeta,B,Banks,USD\n")
    got = {r["ticker"]: (r["name"], r["sector"], r["currency"]) for r in read_csv(spark, str(tmp_path), "companies").collect()}
    assert got == {"A": ("Alpha", "Tech", "INR"), "B": ("Beta", "Banks", "USD")}


def test_signed_nan_and_trailing_line_breaks_are_no_numbers(spark):
    text = spark.createDataFrame([("-nan",), ("1.5\n",), ("nan",), ("1.5",), ("",), (None,)], "revenue string")
    bad = {r["column_name"]: r["bad_values"] for r in unreadable_values(text, "financials").collect()}
    assert bad["revenue"] == 2


def test_appends_list_each_batch_once_and_stop_at_other_errors(spark, monkeypatch):
    table = AppendTable(spark, fresh_folder(spark, "test_batches"), FINANCIALS_SCHEMA)
    for year in (2020, 2021, 2022):
        table.append(inputs(spark, [], [statement("A", year)]).financials)
    assert table.store.commits().count() == 3 and table.read().count() == 3

    def broken():
        raise AnalysisException(errorClass="SESSION_ALREADY_EXIST", messageParameters={})

    with pytest.raises(AnalysisException):
        if_stored(broken)


def test_line_breaks_in_text_survive_in_every_table(spark):
    odd = 'A\nB "x",\n\n y'
    given = inputs(spark, [company(odd, name="two\nlines"), company("C")], [statement(odd, 2025), statement("C", 2024, revenue=None)], [quote(odd), quote("C")])
    for table in ("companies", "financials", "market_data"):
        path, df = fresh_folder(spark, "test_breaks"), getattr(given, table)
        write_csv(df, path)
        assert sorted(map(str, read_csv(spark, path, table).collect())) == sorted(map(str, df.collect()))
