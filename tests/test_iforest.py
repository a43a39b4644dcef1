"""Isolation forest properties: planted outliers rank first, scores are bounded and
partition-independent, the reference distribution is thinned as specified."""

import tracemalloc

import numpy as np
import pandas as pd
import pytest

from risklens.operators.anomaly import reference_scores
from risklens.operators.iforest import Forest, ForestParams, average_path_length, sample_for_trees, score_rows, train_forest


def planted(spark, parts, n=600, seed=1):
    rng = np.random.default_rng(seed)
    x = rng.normal(0, 1, size=(n, 3))
    x[:5] = [[9, 9, 9], [-8, 9, -9], [10, -10, 8], [9, 0, -9], [-9, -9, 9]]
    rows = [(f"w{i:04d}", *map(float, x[i])) for i in range(n)]
    return spark.createDataFrame(rows, "k string, a double, b double, c double").repartition(parts)


def fit_and_score(spark, df, params):
    n = df.count()
    psi = min(params.max_sample, n)
    sample = sample_for_trees(df, "k", ["a", "b", "c"], n, params)
    nodes = train_forest(sample, "k", ["a", "b", "c"], psi, params).toPandas()
    forest = Forest.from_nodes(nodes, psi)
    return nodes, {r["k"]: r["ml_raw_anomaly_score"] for r in score_rows(spark, df, "k", ["a", "b", "c"], forest).collect()}


def test_planted_outliers_rank_first_and_scores_bounded(spark):
    params = ForestParams(trees=100, max_sample=128, seed=42)
    nodes, scores = fit_and_score(spark, planted(spark, 4), params)
    assert nodes.groupby("tree")["size"].max().max() == 128
    top = sorted(scores, key=scores.get, reverse=True)[:5]
    assert set(top) == {f"w{i:04d}" for i in range(5)}
    assert all(0 < s < 1 for s in scores.values())


def test_scores_do_not_depend_on_partitioning(spark):
    params = ForestParams(trees=30, max_sample=64, seed=7)
    _, one = fit_and_score(spark, planted(spark, 1), params)
    _, many = fit_and_score(spark, planted(spark, 9), params)
    assert one == many


def test_other_seeds_agree_closely(spark):
    df = planted(spark, 3)
    _, a = fit_and_score(spark, df, ForestParams(trees=300, max_sample=256, seed=1))
    _, b = fit_and_score(spark, df, ForestParams(trees=300, max_sample=256, seed=2))
    diffs = np.array([abs(a[k] - b[k]) for k in a])
    assert np.quantile(diffs, 0.99) < 0.05


def test_average_path_length():
    assert average_path_length(1) == 0.0
    assert average_path_length(2) == pytest.approx(1.0)
    assert average_path_length(256) == pytest.approx(2 * sum(1 / i for i in range(1, 256)) - 2 * 255 / 256)


@pytest.mark.parametrize("n,cap", [(50, 100), (1000, 101), (997, 10)])
def test_reference_thinning(spark, n, cap):
    rng = np.random.default_rng(n)
    vals = np.round(rng.random(n), 3)
    df = spark.createDataFrame([(float(v),) for v in vals], "ml_raw_anomaly_score double")
    got = reference_scores(df, cap=cap).orderBy("position").collect()
    ordered = np.sort(vals)
    if n <= cap:
        expect = list(ordered)
    else:
        expect = [ordered[int(np.floor(i * (n - 1) / (cap - 1) + 0.5))] for i in range(cap)]
    assert [r["position"] for r in got] == list(range(len(expect)))
    assert [r["score"] for r in got] == pytest.approx(expect)


def test_package_round_trip(spark, sf0001, tmp_path):
    import json

    from risklens.operators.anomaly import load_package, save_package, score_with_package
    from risklens.plans.stages import anomaly_run, master_works

    run = anomaly_run(spark, sf0001)
    path = save_package(spark, run.package, run.nodes, run.reference, str(tmp_path / "models"))
    loaded = load_package(spark, path)
    assert loaded.features == run.package.features and loaded.version == run.package.version
    rescored = score_with_package(spark, master_works(spark, sf0001), loaded, key="link_key")
    again = {r["link_key"]: (r["ml_raw_anomaly_score"], r["ml_anomaly_percentile"]) for r in rescored.collect()}
    first = {r["link_key"]: (r["ml_raw_anomaly_score"], r["ml_anomaly_percentile"]) for r in run.scores.collect()}
    assert again.keys() == first.keys()
    assert all(again[k][0] == pytest.approx(first[k][0], abs=1e-12) and again[k][1] == pytest.approx(first[k][1])
               for k in first)
    # A package whose metadata lacks a required key is rejected.
    broken = tmp_path / "broken"
    meta = run.package.metadata()
    meta.pop("medians")
    spark.createDataFrame([(json.dumps(meta),)], "value string").write.text(str(broken / "metadata"))
    with pytest.raises(ValueError):
        load_package(spark, str(broken))


def test_training_summary_matches_scores(spark, sf0001):
    from risklens.plans import model

    summary = model.train_anomaly_model(spark, sf0001, None).first()
    scores = np.array([r[0] for r in model.anomaly_scores(spark, sf0001).select("ml_raw_anomaly_score").collect()])
    assert summary["rows"] == len(scores) and summary["trees"] == 300
    assert summary["sample_size"] == min(256, len(scores))
    assert summary["min_score"] == scores.min() and summary["max_score"] == scores.max()
    assert summary["median_score"] == pytest.approx(float(np.median(scores)))
    assert 0 < summary["min_score"] <= summary["median_score"] <= summary["max_score"] < 1


def test_scoring_holds_one_path_length_per_row_and_tree():
    """Each of 200 trees splits once at 0; other arrays as large as rows times trees would show."""
    trees, rows = 200, 5000
    nodes = pd.DataFrame([(t, *node) for t in range(trees) for node in (
        (0, 0, 0.0, 1, 2, 4, 0), (1, -1, None, -1, -1, 1, 1), (2, -1, None, -1, -1, 3, 1))],
        columns=["tree", "node", "feature", "threshold", "left", "right", "size", "depth"])
    forest = Forest.from_nodes(nodes, 4)
    x = np.where(np.arange(rows) % 2 == 0, -1.0, 0.0)[:, None]
    tracemalloc.start()
    try:
        scores = forest.scores(x)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 1.5 * rows * trees * 8
    lengths = np.where(x[:, 0] < 0, 1.0, 1.0 + average_path_length(3))
    assert np.allclose(scores, 2.0 ** (-lengths / average_path_length(4)))
