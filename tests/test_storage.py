"""Round trips through CSV, partitioned Parquet and JSON, and the run store's visibility rules."""

from __future__ import annotations

import json
import math
import os
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import functions as F

from fundlens import jobs
from fundlens.operators.panel import order_panel
from fundlens.plans.append import append_statements
from fundlens.schemas import COMPANIES_SCHEMA, FINANCIALS_SCHEMA
from fundlens.sources.csv import read_csv, type_violations, write_csv
from fundlens.sources.store import AppendTable, RunStore, fresh_folder, materialize, stages_released
from tests.builders import inputs, statement

# Made-up company rows with text that CSV quoting must preserve.
TRICKY_COMPANIES = [
    ("NA", "Comma, Quote \"Q\" Ltd", "Pharma ", "Drugs", "India", "INR"),
    ("LEAD", "  leading and trailing  ", "pharma", None, "", "INR"),
    ("UNI", "Ünïcødé Ltd", "Tech", "Soft", None, None),
    ("LONG", "x" * 200, None, "null", "None", "NA"),
    ("LONG", "x" * 200, None, "null", "None", "NA"),
    ("NL", "line\nbreak", "Tech", "Soft", "India", "INR"),
]


def test_csv_round_trip_keeps_text_nulls_and_repeats(spark):
    df = spark.createDataFrame(TRICKY_COMPANIES, COMPANIES_SCHEMA)
    path = fresh_folder(spark, "test_csv")
    write_csv(df, path)
    back = read_csv(spark, path, "companies")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(TRICKY_COMPANIES, key=str)


def test_csv_binds_by_header_and_defaults_currency(spark):
    df = spark.createDataFrame(TRICKY_COMPANIES, COMPANIES_SCHEMA)
    path = fresh_folder(spark, "test_csv_order")
    write_csv(df.select("country", "sector", "ticker", "industry", "name"), path)
    back = read_csv(spark, path, "companies")
    assert back.columns == list(COMPANIES_SCHEMA.fieldNames())
    assert {r["currency"] for r in back.collect()} == {"INR"}
    assert sorted(map(tuple, back.drop("currency").collect()), key=str) == sorted((r[:5] for r in TRICKY_COMPANIES), key=str)


def test_type_violations_counts_bad_text(spark, tmp_path):
    # Made-up CSV text with deliberately malformed numbers and dates.
    statements = tmp_path / "financials.csv"
    header = "ticker,fiscal_year," + ",".join(FINANCIALS_SCHEMA.fieldNames()[2:])
    good = ["1.5"] * 13
    lines = [
        header,
        "A,2024," + ",".join(good),
        "B, 2024," + ",".join(["abc"] + good[1:]),
        "C,2024.5," + ",".join(["NaN", "-Infinity", "1e5", "+3", ".5", "5.", " 1", ""] + good[8:]),
    ]
    statements.write_text("\n".join(lines) + "\n")
    quotes = tmp_path / "market.csv"
    quotes.write_text("ticker,price,market_cap,as_of_date\nA,1,2,2026-06-30\nB,x,,2026-13-01\nC,1,2,30/06/2026\n")
    got = {
        (r["table_name"], r["column_name"]): r["bad_values"]
        for r in type_violations(spark, {"financials": str(statements), "market_data": str(quotes)}).collect()
    }
    assert len(got) == 17
    assert got[("financials", "fiscal_year")] == 2
    assert got[("financials", "revenue")] == 1
    assert got[("financials", "total_debt")] == 1
    assert got[("financials", "ebit")] == 0
    assert got[("financials", "cash_and_equiv")] == 0
    assert got[("market_data", "price")] == 1
    assert got[("market_data", "market_cap")] == 0
    assert got[("market_data", "as_of_date")] == 2


def test_year_partitioned_store_round_trip(spark, sf_small):
    back = jobs.year_partitioned_store(spark, sf_small)
    given = spark.read.parquet(f"{sf_small}/financials.parquet")
    assert back.columns == list(FINANCIALS_SCHEMA.fieldNames())
    assert back.count() == given.count()
    assert back.exceptAll(given.select(*FINANCIALS_SCHEMA.fieldNames())).count() == 0
    assert back.where(F.col("fiscal_year").isNull()).count() == given.where(F.col("fiscal_year").isNull()).count()


def test_run_store_hides_uncommitted_runs(spark):
    store = RunStore(spark, fresh_folder(spark, "test_store"))
    first = store.begin()
    first.write("t", spark.range(3))
    first.commit()
    stopped = store.begin()
    stopped.write("t", spark.range(100))
    assert store.read("t").count() == 3
    second = store.begin()
    second.write("t", spark.range(5))
    assert store.read("t").count() == 3
    second.commit()
    assert store.read("t").count() == 5


def test_append_is_all_or_nothing(spark):
    table = AppendTable(spark, fresh_folder(spark, "test_append"), FINANCIALS_SCHEMA)
    t = inputs(spark, statements=[statement("A", 2023), statement("B", 2023)])
    table.append(t.financials)
    clash = inputs(spark, statements=[statement("C", 2024), statement("A", 2023)]).financials
    assert append_statements(table, clash).count() == 2
    repeated = inputs(spark, statements=[statement("C", 2024), statement("C", 2024)]).financials
    assert append_statements(table, repeated).count() == 2
    null_key = inputs(spark, statements=[statement("C", None)]).financials
    assert append_statements(table, null_key).count() == 2
    good = inputs(spark, statements=[statement("C", 2024), statement("A", 2024)]).financials
    after = append_statements(table, good.select(*reversed(good.columns)))
    assert {(r["ticker"], r["fiscal_year"]) for r in after.collect()} == {("A", 2023), ("B", 2023), ("C", 2024), ("A", 2024)}


def test_incomplete_runs_are_detected_and_discarded(spark):
    store = RunStore(spark, fresh_folder(spark, "test_discard"))
    done = store.begin()
    done.write("t", spark.range(2))
    done.commit()
    stopped = store.begin()
    stopped.write("t", spark.range(50))
    assert store.incomplete_runs() == [stopped.run_id]
    assert store.discard_incomplete() == [stopped.run_id]
    assert store.incomplete_runs() == []
    assert store.read("t").count() == 2


def test_intermediates_are_removed_after_the_block(spark, tmp_path):
    made = []
    with stages_released(spark):
        kept = materialize(spark.range(5), "test_stage")
        made += kept.inputFiles()
        kept.write.parquet(str(tmp_path / "result"))
    assert made and not any(os.path.exists(urlparse(f).path) for f in made)
    assert spark.read.parquet(str(tmp_path / "result")).count() == 5


def test_export_order_splits_an_issuer_that_holds_most_rows(spark):
    rows = [statement("HOT", 2025)] * 400 + [statement("A", 2024), statement("Z", 2023)]
    held = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ordered = order_panel(inputs(spark, statements=rows).financials).select("ticker", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", held)
    assert [r["ticker"] for r in ordered] == ["A"] + ["HOT"] * 400 + ["Z"]
    assert len({r["task"] for r in ordered if r["ticker"] == "HOT"}) > 2
