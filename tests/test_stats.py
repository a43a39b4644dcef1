"""Distributed ranks and exact quantiles against NumPy brute force."""

import random

import numpy as np
import pytest

from risklens.operators import stats
from risklens.operators.stats import (
    average_rank_percentile,
    competition_rank_desc,
    group_quantiles,
    numeric_profile,
    peer_outliers,
)


def sample_values(seed=7, n=400):
    rng = random.Random(seed)
    vals = []
    for i in range(n):
        r = rng.random()
        if r < 0.1:
            vals.append(None)
        elif r < 0.3:
            vals.append(float(rng.choice([5, 10, 10, 20])))
        else:
            vals.append(round(rng.gauss(100, 40), 2))
    return vals


@pytest.mark.parametrize("parts", [1, 7, 64])
def test_average_rank_matches_brute_force(spark, parts):
    vals = sample_values()
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id long, x double").repartition(parts)
    got = {r["id"]: r["p"] for r in average_rank_percentile(df, "x", "p").collect()}
    present = np.array([v for v in vals if v is not None])
    n = len(present)
    for i, v in enumerate(vals):
        if v is None:
            assert got[i] == 0.0
        else:
            below = (present < v).sum()
            ties = (present == v).sum()
            assert got[i] == round((below + (ties + 1) / 2) / n * 100, 2)


@pytest.mark.parametrize("parts", [1, 7, 64])
def test_competition_rank_matches_brute_force(spark, parts):
    vals = sample_values(11)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id long, x double").repartition(parts)
    got = {r["id"]: r["r"] for r in competition_rank_desc(df, "x", "r").collect()}
    present = np.array([v for v in vals if v is not None])
    for i, v in enumerate(vals):
        assert got[i] == (None if v is None else 1 + int((present > v).sum()))


def test_single_row_and_all_equal(spark):
    df = spark.createDataFrame([(1, 5.0)], "id long, x double")
    assert average_rank_percentile(df, "x", "p").first()["p"] == 100.0
    df = spark.createDataFrame([(i, 3.0) for i in range(10)], "id long, x double")
    assert {r["p"] for r in average_rank_percentile(df, "x", "p").collect()} == {55.0}
    assert {r["r"] for r in competition_rank_desc(df, "x", "r").collect()} == {1}


@pytest.mark.parametrize("values_per_bucket", [10, 10_000])
def test_group_quantiles_match_numpy(spark, monkeypatch, values_per_bucket):
    monkeypatch.setattr(stats, "VALUES_PER_BUCKET", values_per_bucket)
    rng = random.Random(3)
    rows = [(g, None if rng.random() < 0.05 else float(rng.randint(0, 50))) for g in ("a", "b", None) for _ in range(97)]
    rows += [("tiny", 4.0)]
    df = spark.createDataFrame(rows, "g string, x double").repartition(5)
    probs = {"p10": 0.1, "q1": 0.25, "m": 0.5, "q3": 0.75, "p99": 0.99}
    got = {r["g"]: r for r in group_quantiles(df, "x", ["g"], probs, buckets=8).collect()}
    for g in ("a", "b", None, "tiny"):
        xs = np.array([x for gg, x in rows if gg == g and x is not None])
        for name, q in probs.items():
            assert got[g][name] == pytest.approx(float(np.quantile(xs, q)), abs=1e-9)
        assert got[g]["_n"] == len(xs)


def test_peer_outliers_small_groups_give_zero(spark):
    rows = [("seven", float(i)) for i in range(7)] + [("eight", float(i * i)) for i in range(8)] + \
           [("flat", 5.0)] * 9 + [(None, float(i)) for i in range(10)]
    df = spark.createDataFrame(rows, "g string, x double")
    out = peer_outliers(df, {"c": "x"}, "g").collect()
    for r in out:
        if r["g"] in ("seven", "flat"):
            assert r["c_robust_z"] == 0.0 and r["c_iqr_flag"] is False
    eight = sorted((r["x"], r["c_robust_z"]) for r in out if r["g"] == "eight")
    xs = np.array([float(i * i) for i in range(8)])
    m = np.median(xs)
    mad = np.median(np.abs(xs - m))
    assert eight[-1][1] == round(0.6745 * (49 - m) / mad, 4)
    assert {r["c_peer_group_n"] for r in out if r["g"] is None} == {10}


def test_numeric_profile_matches_numpy(spark):
    vals = [v for v in sample_values(5) if v is not None]
    df = spark.createDataFrame([(v, float("inf") if i == 0 else None) for i, v in enumerate(vals)], "a double, b double")
    prof = {r["measure"]: r for r in numeric_profile(df, ["a", "b"]).collect()}
    xs = np.array(vals)
    assert prof["a"]["count"] == len(xs)
    assert prof["a"]["median"] == round(float(np.quantile(xs, 0.5)), 4)
    assert prof["a"]["p90"] == round(float(np.quantile(xs, 0.9)), 4)
    assert prof["b"]["count"] == 0 and prof["b"]["median"] is None


def test_peer_figures_go_to_the_works(spark, capsys):
    """Few groups: the works themselves aren't shuffled to meet the figures of their group."""
    works = spark.range(20000).selectExpr("cast(id % 5 as string) as g", "cast(id % 97 as double) as x", "repeat('text', 9) as t")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    try:
        peer_outliers(works, {"c": "x"}, "g").explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
