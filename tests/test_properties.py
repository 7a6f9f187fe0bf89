"""Properties of the ranking and aggregation operators against brute force."""

from __future__ import annotations

import bisect
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fundlens.operators import peers, ranking
from fundlens.operators.ranking import exact_ranks, middle_value_stats, ranked_rows, to_long, value_ranks


def _random_universe(seed: int, n: int = 300):
    rng = random.Random(seed)
    # One heavy sector, a few small ones; coarse values so ties are common.
    sectors = ["Big"] * (n // 2) + [rng.choice(["A", "B", "C", "Solo"]) for _ in range(n - n // 2 - 1)] + ["Lone"]
    rows = []
    for i, s in enumerate(sectors):
        v = None if rng.random() < 0.1 else float(rng.randint(-20, 40)) / 4
        w = None if rng.random() < 0.3 else rng.uniform(-5, 5)
        rows.append((f"T{i:05d}", s, v, w))
    return pd.DataFrame(rows, columns=["ticker", "sector", "roe", "pe_ratio"])


def _brute_percentiles(pdf: pd.DataFrame, metric: str) -> dict:
    out = {}
    for _, g in pdf.groupby("sector"):
        values = g[metric].dropna().to_numpy()
        n = len(values)
        for t, x in zip(g["ticker"], g[metric]):
            if pd.isna(x):
                out[t] = None
            else:
                lt = int((values < x).sum())
                eq = int((values == x).sum())
                out[t] = (lt + (eq + 1) / 2) / n * 100
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_percentiles_equal_brute_force(spark, seed):
    pdf = _random_universe(seed)
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "ticker string, sector string, roe double, pe_ratio double")
    got = {r["ticker"]: r.asDict() for r in peers.percentiles(df, ["roe", "pe_ratio"]).collect()}
    for metric in ("roe", "pe_ratio"):
        expected = _brute_percentiles(pdf, metric)
        for t, e in expected.items():
            g = got.get(t, {}).get(f"{metric}_pctile")
            assert (g is None and e is None) or g == pytest.approx(e, abs=1e-12), (t, metric, g, e)


def test_percentile_sums_and_bounds(spark):
    pdf = _random_universe(11)
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "ticker string, sector string, roe double, pe_ratio double")
    wide = peers.with_percentiles(df, ["roe"]).toPandas()
    for _, g in wide.groupby("sector"):
        vals = g["roe_pctile"].dropna()
        n = g["roe"].notna().sum()
        assert ((vals > 0) & (vals <= 100)).all()
        assert vals.sum() == pytest.approx(50 * (n + 1))


def test_exact_median_and_mean(spark):
    pdf = _random_universe(5)
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "ticker string, sector string, roe double, pe_ratio double")
    ranked = value_ranks(to_long(df, ["sector"], ["roe", "pe_ratio"]), ["sector", "metric"])
    stats = {(r["sector"], r["metric"]): r for r in middle_value_stats(ranked, ["sector", "metric"]).collect()}
    for (sector, metric), r in stats.items():
        values = pdf.loc[pdf["sector"] == sector, metric].dropna().to_numpy()
        assert r["median"] == pytest.approx(float(np.median(values)), abs=1e-12)
        assert r["mean"] == pytest.approx(float(values.mean()), abs=1e-9)


def test_approximate_percentiles_within_one_point(spark):
    pdf = _random_universe(21, n=600)
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "ticker string, sector string, roe double, pe_ratio double")
    approx = {r["ticker"]: r for r in peers.percentiles_approx(df, ["roe", "pe_ratio"]).collect()}
    for metric in ("roe", "pe_ratio"):
        exact = _brute_percentiles(pdf, metric)
        for t, e in exact.items():
            a = approx[t][f"{metric}_pctile"]
            if e is None:
                assert a is None
            else:
                assert 0 < a <= 100 and abs(a - e) <= 1.0, (t, metric, a, e)


def test_approximate_medians_are_members_near_the_middle(spark):
    pdf = _random_universe(8, n=400)
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "ticker string, sector string, roe double, pe_ratio double")
    got = {r["sector"]: r for r in peers.sector_medians_approx(df, ["roe"]).collect()}
    for sector, g in pdf.groupby("sector"):
        values = np.sort(g["roe"].dropna().to_numpy())
        m = got[sector]["roe_median"]
        if len(values) == 0:
            assert m is None
            continue
        assert m in set(values)
        ranks = np.nonzero(values == m)[0] + 1
        middle = (len(values) + 1) / 2
        assert min(abs(ranks - middle)) <= max(0.01 * len(values), 0.5)


def test_repartitioning_changes_nothing(spark):
    pdf = _random_universe(3)
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "ticker string, sector string, roe double, pe_ratio double")
    a = sorted(map(tuple, peers.with_percentiles(df, ["roe", "pe_ratio"]).collect()))
    b = sorted(map(tuple, peers.with_percentiles(df.repartition(7, "ticker"), ["roe", "pe_ratio"]).collect()))
    assert a == b


def test_count_below_matches_a_full_scan(spark):
    from pyspark.sql import functions as F

    from fundlens.operators.ranking import count_below

    rng = random.Random(4)
    rows = []
    for _ in range(60):
        cuts = sorted(float(rng.randint(0, 40)) for _ in range(rng.randint(0, 150)))
        rows.append((cuts, float(rng.randint(-2, 42))))
    df = spark.createDataFrame(rows, "cuts array<double>, x double")
    got = df.select(count_below("cuts", F.col("x")).alias("n"), "cuts", "x").collect()
    for r in got:
        assert r["n"] == sum(c < r["x"] for c in r["cuts"])


def test_one_large_group_with_a_common_value_is_split(spark):
    rng = random.Random(12)
    values = [0.0 if rng.random() < 0.5 else float(rng.randint(-400, 400)) for _ in range(3000)]
    df = spark.createDataFrame([(f"T{i}", "Big", v) for i, v in enumerate(values)], "ticker string, sector string, roe double")
    held = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = exact_ranks(to_long(df, ["ticker", "sector"], ["roe"]), ["sector", "metric"]).collect()
    finally:
        for k, v in held.items():
            spark.conf.set(k, v)
    ordered = np.sort(values)
    assert len(ranked) == len(values)
    for r in ranked:
        lt = int(np.searchsorted(ordered, r["value"]))
        assert (r["n"], r["lt"], r["eq"]) == (len(values), lt, int(np.searchsorted(ordered, r["value"], side="right")) - lt)


def test_rows_with_a_common_value_stay_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(ranking, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(ranking, "COMMON", 10)
    rows = [(f"T{k}", "S", 0.0 if k % 2 else float(k)) for k in range(4000)]
    long = spark.createDataFrame(rows, "ticker string, sector string, value double").repartition(8, "ticker")
    found = exact_ranks(long, ["sector"]).withColumn("task", F.spark_partition_id()).collect()
    assert len(found) == 4000 and len({r["task"] for r in found if r["value"] == 0}) == 8
    by_value = sorted(r[2] for r in rows)
    for r in found[::97]:
        assert (r["n"], r["lt"], r["eq"]) == (4000, bisect.bisect_left(by_value, r["value"]), by_value.count(r["value"]))


def test_rows_ranked_in_ranges_count_a_value_that_spans_several(spark):
    rng = random.Random(31)
    rows = [(f"T{i}", rng.choice("AB"), 0.0 if rng.random() < 0.6 else float(rng.randint(-30, 30))) for i in range(3000)]
    held = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = ranked_rows(spark.createDataFrame(rows, "ticker string, sector string, value double"), ["sector"]).collect()
    finally:
        for k, v in held.items():
            spark.conf.set(k, v)
    assert sorted((r["ticker"], r["sector"], r["value"]) for r in found) == sorted(rows)
    ordered = {g: sorted(v for _, s, v in rows if s == g) for g in "AB"}
    for r in found:
        values = ordered[r["sector"]]
        lt = bisect.bisect_left(values, r["value"])
        assert (r["n"], r["lt"], r["eq"]) == (len(values), lt, bisect.bisect_right(values, r["value"]) - lt)
