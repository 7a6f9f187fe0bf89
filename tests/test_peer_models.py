"""Expected multiples, unbeaten companies and alike names against NumPy or brute force."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundlens import jobs
from fundlens.operators import expectations, joins, peers
from fundlens.operators.name_likeness import MARKS, _filed_by_parts, fragments, same_issuer_listings
from fundlens.operators.unbeaten import unbeaten, unbeaten_points
from fundlens.schemas import CHEAP
from fundlens.sources.tables import read_inputs
from tests.builders import company, inputs, rows_by


def _expected(rows, multiple):
    """Each ticker's expected multiple by NumPy's least squares; None where there is none."""
    found = {}
    for sector in {r["sector"] for r in rows}:
        own = [r for r in rows if r["sector"] == sector]
        whole = [r for r in own if r["revenue_growth"] is not None and r["roe"] is not None]
        used = [r for r in whole if r[multiple] is not None and r[multiple] > 0]
        sides = np.array([[1.0, r["revenue_growth"], r["roe"]] for r in used])
        if len(used) < 3 or np.linalg.matrix_rank(sides) < 3:
            continue
        weights = np.linalg.lstsq(sides, np.log([r[multiple] for r in used]), rcond=None)[0]
        with np.errstate(over="ignore"):
            fitted = {r["ticker"]: float(np.exp(weights @ [1.0, r["revenue_growth"], r["roe"]])) for r in whole}
        found |= {ticker: value for ticker, value in fitted.items() if np.isfinite(value)}
    return found


@pytest.mark.parametrize("broadcast_rows", [joins.BROADCAST_ROWS, 0])
def test_expected_multiples_equal_least_squares(spark, sf_small, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    t = read_inputs(spark, sf_small)
    universe = [r.asDict() for r in peers.latest_universe(t.financials, t.market_data, t.companies).collect()]
    found = rows_by(jobs.expected_multiples(spark, sf_small), "ticker")
    assert set(found) == {r["ticker"] for r in universe}
    for m in CHEAP:
        expected = _expected(universe, m)
        assert {k for k, r in found.items() if r[f"{m}_expected"] is not None} == set(expected)
        misses: dict[str, list[float]] = {}
        for r in universe:
            got = found[r["ticker"]]
            if r["ticker"] in expected:
                assert got[f"{m}_expected"] == pytest.approx(expected[r["ticker"]], rel=1e-6)
            priced = r["ticker"] in expected and r[m] is not None and r[m] > 0
            assert (got[f"{m}_to_expected"] is not None) == priced
            if priced:
                misses.setdefault(r["sector"], []).append(np.log(got[f"{m}_to_expected"]))
        # What some companies cost above expectation, others cost below.
        assert misses and all(abs(sum(x)) < 1e-6 for x in misses.values())


def test_expectations_need_a_unique_fit(spark):
    line = [(f"L{k}", "line", float(k), 2.0 * k + 1, 10.0 + k) for k in range(6)]
    flat = [(f"F{k}", "flat", 5.0, float(k), 10.0 + k) for k in range(6)]
    few = [("A", "few", 1.0, 2.0, 3.0), ("B", "few", 2.0, 1.0, 4.0), ("C", "few", 3.0, 3.0, -5.0), ("D", "few", None, 3.0, 5.0)]
    plane = [(f"P{x}{y}", "plane", float(x), float(y), float(np.exp(1 + 0.5 * x - 0.25 * y))) for x in range(3) for y in range(3)]
    plane += [("loss", "plane", 4.0, 4.0, -1.0), ("far", "plane", 1e6, 0.0, None)]
    df = spark.createDataFrame(line + flat + few + plane, "ticker string, sector string, revenue_growth double, roe double, pe_ratio double")
    found = rows_by(expectations.expected_multiples(df, ["pe_ratio"]), "ticker")
    assert all((r["pe_ratio_expected"] is None) == (r["sector"] != "plane" or r["ticker"] == "far") for r in found.values())
    assert found["loss"]["pe_ratio_expected"] == pytest.approx(np.exp(2)) and found["loss"]["pe_ratio_to_expected"] is None
    assert found["P12"]["pe_ratio_to_expected"] == pytest.approx(1)


@pytest.mark.parametrize(("values", "columns"), [(4, 3), (1000, 2), (1000, 4)])
def test_unbeaten_points_equal_brute_force(values, columns):
    points = np.random.default_rng(values).integers(0, values, (700, columns)).astype(float)
    expected = [not any((b <= a).all() and (b < a).any() for b in points) for a in points]
    assert unbeaten_points(points).tolist() == expected


def test_unbeaten_rows_meet_across_tasks(spark):
    rng = np.random.default_rng(2)
    rows = [(f"T{k}", "big" if k % 5 else "small", float(a), float(b)) for k, (a, b) in enumerate(rng.integers(0, 60, (900, 2)))] + [("X", "alone", 9.0, 0.0)]
    df = spark.createDataFrame(rows, "ticker string, sector string, price double, growth double").repartition(7)
    expected = {a[0] for a in rows if not any(b[1] == a[1] and b[2] <= a[2] and b[3] >= a[3] and b[2:] != a[2:] for b in rows)}
    assert {r["ticker"] for r in unbeaten(df, "sector", ["price"], ["growth"]).collect()} == expected
    assert unbeaten(df.where("price < 0"), "sector", ["price"], ["growth"]).collect() == []


def _pieces(name):
    name = " ".join(name.lower().split())
    return {name[k : k + 3] for k in range(max(1, len(name) - 2))} if name else set()


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_alike_names_equal_brute_force(spark, threshold):
    rng = np.random.default_rng(8)
    words = ["Tata", "Steel", "Works", "of", "India", "ÉLAN", "Straße", "Ltd", "Co"]
    names = [" ".join(rng.choice(words, rng.integers(1, 6))) for _ in range(120)]
    names += ["TATA  steel works of india", " tata Steel Works of India Ltd", "ab", "AB ", "a", "", "  ", None, "ab \tc", "ab c"]
    listed = [(f"T{k % 110:03d}", name) for k, name in enumerate(names)] + [("T001", names[1]), (None, names[2])]
    t = inputs(spark, companies=[(ticker, name, "S", "S", None, None) for ticker, name in listed] + [company("Z", name="Nothing like it")])
    expected: dict[tuple[str, str], float] = {}
    own = [(ticker, _pieces(name)) for ticker, name in listed if ticker and name and name.strip()]
    for (one, a), (other, b) in itertools.product(own, own):
        likeness = len(a & b) / len(a | b)
        if one < other and likeness >= threshold:
            expected[one, other] = max(likeness, expected.get((one, other), 0))
    found = {(r["ticker"], r["other_ticker"]): r["similarity"] for r in same_issuer_listings(t.companies, threshold).collect()}
    assert found == pytest.approx(expected) and len(found) > 20


def test_names_of_the_same_few_words_seldom_meet_unless_alike(spark):
    # Made-up names that share all their fragments with many others.
    heads = ["".join(p) for p in itertools.product(("kor", "vel", "tan", "mir"), ("ada", "ion", "ova", "eka"), ("ra", "so", "ni"))]
    names = [f"{a} {b} industries ltd" for a, b in itertools.product(heads, heads[::4])]
    cut = spark.createDataFrame([(n,) for n in names], "plain string").select("plain", fragments("plain").alias("own"))
    filed = _filed_by_parts(cut.withColumn("marks", F.expr(MARKS)), 0.9).groupBy("key").count()
    met = filed.selectExpr("sum(count * (count - 1) / 2)").first()[0]
    assert met < len(names) * (len(names) - 1) / 2 / 10
