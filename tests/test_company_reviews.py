"""Reviews, comparables, ticker repair and live quotes against hand-worked or brute-force results."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from fundlens.operators import comparables, joins, peers, reviews
from fundlens.plans.boards import board_changes
from fundlens.plans.repair import repair_tickers
from fundlens.sources.store import RunStore, fresh_folder
from fundlens.streaming import quotes as Q
from tests.builders import company, inputs, quote, rows_by, statement


def test_multi_year_review_by_hand(spark):
    t = inputs(
        spark,
        statements=[
            statement("A", 2020, revenue=1.0),
            statement("A", 2021, revenue=100.0, net_income=-5.0),
            statement("A", 2023, revenue=121.0, net_income=10.0),
            statement("B", 2025),
            statement("C", 2020),
        ],
    )
    rows = rows_by(reviews.multi_year_review(t.financials), "ticker")
    assert set(rows) == {"A", "B"}
    a = rows["A"]
    assert (a["first_year"], a["last_year"], a["years"], a["loss_years"]) == (2021, 2023, 2, 1)
    assert a["revenue_cagr"] == pytest.approx(10.0) and a["net_income_cagr"] is None
    assert a["fcf_total"] == 200.0 and rows["B"]["revenue_cagr"] is None


def test_standing_history_counts_a_skipped_year_as_distance(spark):
    yearly = spark.createDataFrame(
        [("A", "S", 2020, 10.0), ("A", "S", 2022, 30.0), ("A", "S", 2023, None), ("B", "S", 2020, 50.0)],
        "ticker string, sector string, fiscal_year int, roe_pctile double",
    )
    rows = rows_by(reviews.standing_history(yearly, ["roe"]), "ticker")
    assert (rows["A"]["years"], rows["A"]["mean_percentile"], rows["A"]["slope"], rows["A"]["largest_rise"]) == (2, 20.0, 10.0, 20.0)
    assert rows["B"]["slope"] is None and rows["B"]["largest_rise"] is None


@pytest.mark.parametrize("block_rows", [8, 1024])
def test_closest_peers_equal_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(comparables, "BLOCK_ROWS", block_rows)
    rng = random.Random(5)
    points = [(f"T{i:03d}", "Big" if i < 120 else "Small", *(float(rng.randint(1, 100)) for _ in range(3))) for i in range(135)]
    # Companies with equal profiles, more of them than peers are asked for; and one without any peer.
    points += [(f"E{i:03d}", "Big", 50.0, 50.0, 50.0) for i in range(12)] + [("Z", "Alone", 1.0, 2.0, 3.0)]
    df = spark.createDataFrame(points, "ticker string, sector string, a double, b double, c double")
    got = {}
    for r in comparables.closest_peers(df, ["a", "b", "c"], 4).collect():
        got.setdefault(r["ticker"], []).append((r["position"], r["peer_ticker"], r["distance"]))
    expected = {}
    for p in points:
        near = sorted((sum((x - y) ** 2 for x, y in zip(p[2:], q[2:])) ** 0.5, q[0]) for q in points if q[1] == p[1] and q[0] != p[0])
        if near:
            expected[p[0]] = [(i + 1, t, d) for i, (d, t) in enumerate(near[:4])]
    assert {t: sorted(v) for t, v in got.items()} == expected


def test_blocks_are_found_through_few_wider_boxes(spark):
    blocks = [("Big" if i < 300 else "Small", i, float(i % 7), float(i % 7 + i % 3)) for i in range(400)]
    boxes, areas = comparables.block_areas(spark.createDataFrame(blocks, "sector string, _block bigint, _low_a double, _high_a double"), ["a"])
    wide = rows_by(areas, "sector", "_area")
    # 20 blocks each, so a profile is compared with 15 areas, not with 300 blocks.
    assert sorted(sector for sector, _ in wide) == ["Big"] * 15 + ["Small"] * 5
    for r in boxes.collect():
        area = wide[r["sector"], r["_area"]]
        assert area["_low_a"] <= r["_low_a"] and r["_high_a"] <= area["_high_a"]


def test_group_join_gives_the_same_rows_broadcast_or_salted(spark, monkeypatch):
    rows = spark.range(500).select("id", F.when(F.col("id") % 3 > 0, "hot").otherwise("cold").alias("sector"))
    groups = spark.createDataFrame([("hot", 1.0)], "sector string, mean double")
    small = sorted(map(str, joins.join_groups(rows, groups, ["sector"]).collect()))
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    assert sorted(map(str, joins.join_groups(rows, groups, ["sector"]).collect())) == small


def test_implied_value_ignores_prices_from_losses(spark):
    t = inputs(spark, [company("A"), company("B")], [statement("A", 2025), statement("B", 2025, net_income=-10.0)], [quote("A")])
    universe = peers.latest_universe(t.financials, t.market_data, t.companies)
    medians = spark.createDataFrame([("Tech", 5.0, 4.0, 0.5)], "sector string, pe_ratio_median double, ev_ebitda_median double, pb_ratio_median double")
    rows = rows_by(peers.implied_value(universe, medians, t.market_data), "ticker")
    # A: 5 * 100 / 10, (4 * 200 - 300 + 50) / 10 and 0.5 * 1000 / 10, quoted at 50.
    assert [rows["A"][c] for c in ("price_by_pe", "price_by_ev_ebitda", "price_by_pb")] == [50.0, 55.0, 50.0]
    assert rows["A"]["upside"] == pytest.approx(10 / 3)
    assert rows["B"]["price_by_pe"] is None and rows["B"]["implied_price"] == 52.5 and rows["B"]["upside"] is None


def test_board_changes(spark):
    schema = "position int, ticker string, composite_score double"
    old = spark.createDataFrame([(1, "A", 5.0), (2, "B", 1.0), (3, "C", None)], schema)
    new = spark.createDataFrame([(1, "B", 1.3), (2, "D", 1.0), (3, "C", 0.5)], schema)
    rows = {k: tuple(r.values())[1:] for k, r in rows_by(board_changes(old, new), "ticker").items()}
    assert rows == {
        "A": ("left", 1, None, None, 5.0, None, None),
        "B": ("stayed", 2, 1, 1, 1.0, 1.3, 0.3),
        "C": ("stayed", 3, 3, 0, None, 0.5, None),
        "D": ("entered", None, 2, None, None, 1.0, None),
    }


def test_ticker_repair_keeps_every_row(spark):
    t = inputs(
        spark,
        [company("AB"), company("Cd"), company("cD"), company("X Y")],
        [statement(k, 2025) for k in ("AB", " ab ", " ab ", "CD", "XY", "x y\n", None)],
        [quote("AB"), quote("ab")],
    )
    root = fresh_folder(spark, "test_repair")
    report = {(r["table_name"], r["ticker"]): (r["matched_ticker"], r["outcome"], r["row_count"]) for r in repair_tickers(spark, t, root).collect()}
    assert report == {
        ("financials", " ab "): ("AB", "repaired", 2),
        ("financials", "CD"): (None, "ambiguous", 1),
        ("financials", "XY"): (None, "unknown", 1),
        ("financials", "x y\n"): ("X Y", "repaired", 1),
        ("market_data", "ab"): ("AB", "repaired", 1),
    }
    store = RunStore(spark, root)
    assert sorted(r["ticker"] for r in store.read("financials").collect()) == ["AB", "AB", "AB", "X Y"]
    assert {r["ticker"] for r in store.read("quarantine_financials").collect()} == {"CD", "XY", None}


def test_live_valuation_uses_the_newest_quote_in_any_order(spark):
    day = dt.date(2026, 1, 1)
    arriving = [
        quote("A", 10.0, 100.0, day),
        quote("A", 20.0, 200.0, day + dt.timedelta(1)),
        quote("B", 5.0, 50.0, day),
        quote("B", 6.0, 60.0, day),
        quote("C", 7.0, 70.0, None),
        quote("C", float("nan"), 80.0, day),
    ]
    t = inputs(spark, [company(k) for k in "ABCD"], [statement(k, 2025) for k in "ABCD"])
    results = []
    for waves in ([arriving], [arriving[3:], arriving[:3]]):
        inbox, root, checkpoint = (fresh_folder(spark, f"test_quotes_{p}") for p in ("inbox", "table", "checkpoint"))
        for wave in waves:
            inputs(spark, quotes=wave).market_data.coalesce(1).write.mode("append").parquet(inbox)
            Q.start_valuation(spark, inbox, t, root, checkpoint).awaitTermination()
        results.append(rows_by(Q.read_valuation(spark, root), "ticker"))
    assert results[0] == results[1]
    assert {k: (r["price"], r["market_cap"]) for k, r in results[0].items()} == {
        "A": (20.0, 200.0), "B": (None, None), "C": (None, 80.0), "D": (None, None),
    }
    assert results[0]["A"]["pe_ratio"] == 2.0 and results[0]["D"]["composite_score"] is None
