"""Isolation forest (Liu, Ting and Zhou, 2008) trained and applied with Spark.

Spark ML has no isolation forest, so the forest is built from DataFrame steps
plus two pandas functions:

* sampling: trees draw their rows by seeded hashes, independently of each other,
  so the sample never depends on partitioning or row order. One hash tells the
  first tree that a row serves, which for most rows of a large table is none;
  one scan ships about ``2 * trees * psi`` rows;
* training: ``groupBy("tree").applyInPandas`` grows each tree from its sample
  (at most ``psi`` rows per group); the whole forest is a node table of at most
  ``trees * (2 * psi - 1)`` rows;
* scoring: the node table, bounded by construction, is broadcast to
  ``mapInPandas``, which walks all trees for a batch of rows with vectorised
  NumPy steps.

``s = 2 ** (-E[h(x)] / c(psi))`` where ``h`` is the path length plus
``c(leaf size)`` and ``c(n) = 2 H(n-1) - 2 (n-1) / n``; larger ``s`` is more
anomalous, ``s > 0.5`` is labelled ANOMALY.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from risklens.session import ship_library

DEFAULT_TREES = 300
MAX_SAMPLE = 256
DEFAULT_SEED = 42

NODE_SCHEMA = T.StructType([
    T.StructField("tree", T.IntegerType(), False),
    T.StructField("node", T.IntegerType(), False),
    T.StructField("feature", T.IntegerType(), False),
    T.StructField("threshold", T.DoubleType(), True),
    T.StructField("left", T.IntegerType(), False),
    T.StructField("right", T.IntegerType(), False),
    T.StructField("size", T.LongType(), False),
    T.StructField("depth", T.IntegerType(), False),
])

_HASH_SCALE = float(2 ** 63)


def harmonic(n: int) -> float:
    """Exact harmonic number H(n) (n small: leaf sizes never exceed psi)."""
    return float(sum(1.0 / i for i in range(1, n + 1))) if n > 0 else 0.0


def average_path_length(n: int) -> float:
    """c(n) = 2 H(n-1) - 2 (n-1)/n, the mean unsuccessful-search path of a BST; c(1) = 0."""
    if n <= 1:
        return 0.0
    return 2.0 * harmonic(n - 1) - 2.0 * (n - 1) / n


def _unit_hash(*cols: Column) -> Column:
    """Uniform value in [0, 1) from a seeded 64-bit hash of the columns."""
    return (F.abs(F.xxhash64(*cols).cast("double")) / F.lit(_HASH_SCALE))


@dataclass(frozen=True)
class ForestParams:
    trees: int = DEFAULT_TREES
    max_sample: int = MAX_SAMPLE
    seed: int = DEFAULT_SEED


def sample_for_trees(matrix: DataFrame, key: str, features: Sequence[str], n_rows: int,
                     params: ForestParams = ForestParams()) -> DataFrame:
    """Rows drawn without replacement for every tree: (tree, key, features...).

    Each tree gets exactly ``min(psi, n)`` rows with overwhelming probability:
    candidates are offered at twice the needed rate and the ``psi`` smallest
    hashes are kept per tree (a window over at most about ``2 psi`` rows). Trees
    draw independently at every size, so a row may serve several of them.
    """
    psi = min(params.max_sample, n_rows)
    seed = F.lit(params.seed)
    cols = [key, *features]
    base = matrix.select(*cols)
    rate = min(1.0, 2.0 * psi / max(n_rows, 1) + 64.0 / max(n_rows, 1))
    trees = F.sequence(F.lit(0), F.lit(params.trees - 1))
    if rate < 1:
        # The number of trees before the first that takes a row has a geometric distribution.
        first = F.floor(F.log(1 - _unit_hash(F.col(key), seed, F.lit("first"))) / math.log1p(-rate)).cast("int")
        base = base.withColumn("_first", first).filter(F.col("_first") < params.trees)
        trees = F.filter(trees, lambda tree: (tree == F.col("_first")) | (
            (tree > F.col("_first")) & (_unit_hash(F.col(key), tree, seed) < rate)))
    cand = base.withColumn("tree", F.explode(trees)).drop("_first")
    order = F.xxhash64(F.col(key), F.col("tree"), seed, F.lit("order"))
    w = Window.partitionBy("tree").orderBy(order, F.col(key))
    return cand.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= psi).drop("_r")


def _grow(x: np.ndarray, rng: np.random.Generator, depth_limit: int) -> list[tuple]:
    """Grow one isolation tree; returns (node, feature, threshold, left, right, size, depth)."""
    nodes: list[list] = []

    def build(rows: np.ndarray, depth: int) -> int:
        me = len(nodes)
        nodes.append([me, -1, None, -1, -1, int(len(rows)), depth])
        if depth >= depth_limit or len(rows) <= 1:
            return me
        sub = x[rows]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if usable.size == 0:
            return me
        f = int(usable[rng.integers(usable.size)])
        thr = float(rng.uniform(lo[f], hi[f]))
        if thr <= lo[f]:
            thr = float(np.nextafter(lo[f], hi[f]))
        go_left = sub[:, f] < thr
        left = build(rows[go_left], depth + 1)
        right = build(rows[~go_left], depth + 1)
        nodes[me][1], nodes[me][2], nodes[me][3], nodes[me][4] = f, thr, left, right
        return me

    build(np.arange(len(x)), 0)
    return [tuple(n) for n in nodes]


def train_forest(sample: DataFrame, key: str, features: Sequence[str], psi: int,
                 params: ForestParams = ForestParams()) -> DataFrame:
    """Grow one tree per sample group with ``applyInPandas``; returns the node table."""
    depth_limit = int(math.ceil(math.log2(psi))) if psi > 1 else 0
    feats = list(features)
    seed = params.seed

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        pdf = pdf.sort_values(key, kind="mergesort")
        x = pdf[feats].to_numpy(dtype=np.float64)
        rng = np.random.default_rng([seed, tree])
        rows = _grow(x, rng, depth_limit)
        out = pd.DataFrame(rows, columns=["node", "feature", "threshold", "left", "right", "size", "depth"])
        out.insert(0, "tree", tree)
        return out.astype({"tree": "int32", "node": "int32", "feature": "int32", "left": "int32",
                           "right": "int32", "size": "int64", "depth": "int32"})

    ship_library(sample.sparkSession)
    return sample.groupBy("tree").applyInPandas(grow, NODE_SCHEMA)


@dataclass
class Forest:
    """Dense arrays of a trained forest, small enough to broadcast (trees x nodes)."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    leaf_path: np.ndarray
    max_depth: int
    psi: int

    @classmethod
    def from_nodes(cls, nodes: pd.DataFrame, psi: int) -> Forest:
        n_trees = int(nodes["tree"].max()) + 1
        width = int(nodes["node"].max()) + 1
        shape = (n_trees, width)
        feature = np.full(shape, -1, dtype=np.int32)
        threshold = np.zeros(shape)
        left = np.zeros(shape, dtype=np.int32)
        right = np.zeros(shape, dtype=np.int32)
        leaf_path = np.zeros(shape)
        t, n = nodes["tree"].to_numpy(), nodes["node"].to_numpy()
        feature[t, n] = nodes["feature"].to_numpy()
        threshold[t, n] = nodes["threshold"].fillna(0.0).to_numpy()
        left[t, n] = nodes["left"].to_numpy()
        right[t, n] = nodes["right"].to_numpy()
        sizes = nodes["size"].to_numpy()
        c_table = np.array([average_path_length(int(s)) for s in range(int(sizes.max()) + 1)])
        leaf_path[t, n] = nodes["depth"].to_numpy() + c_table[sizes]
        return cls(feature, threshold, left, right, leaf_path, int(nodes["depth"].max()), psi)

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Anomaly score s in (0, 1) for each row of ``x`` (rows x features).

        All rows walk one tree at a time, whose nodes and the rows' places in it fit
        the processor's cache. Leaves lead to themselves.
        """
        n, (n_trees, width) = x.shape[0], self.feature.shape
        leaf = self.feature < 0
        here = np.arange(width)
        # Where a value at or above the threshold leads, and then where one below it does.
        ways = np.stack([np.where(leaf, here, self.right), np.where(leaf, here, self.left)], axis=2).reshape(n_trees, 2 * width)
        values, rows = np.ascontiguousarray(x.T).ravel(), np.arange(n)
        starts = np.where(leaf, 0, self.feature).astype(np.intp) * n
        paths = np.empty((n, n_trees))
        for tree in range(n_trees):
            at = np.zeros(n, dtype=np.intp)
            for _ in range(self.max_depth):
                below = values[starts[tree][at] + rows] < self.threshold[tree][at]
                at = ways[tree][2 * at + below]
            paths[:, tree] = self.leaf_path[tree][at]
        return np.power(2.0, -paths.mean(axis=1) / average_path_length(self.psi))


def score_rows(spark: SparkSession, matrix: DataFrame, key: str, features: Sequence[str], forest: Forest,
               keep: Sequence[str] = ()) -> DataFrame:
    """Score every row with ``mapInPandas`` against a broadcast forest.

    Returns ``key, keep..., ml_raw_anomaly_score, ml_raw_decision_score, ml_label``.
    """
    feats = list(features)
    keep = [c for c in keep if c != key]
    shared = spark.sparkContext.broadcast(forest)
    schema = T.StructType(
        [matrix.schema[key]] + [matrix.schema[c] for c in keep]
        + [T.StructField("ml_raw_anomaly_score", T.DoubleType()), T.StructField("ml_raw_decision_score", T.DoubleType()),
           T.StructField("ml_label", T.StringType())])

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for pdf in batches:
            s = model.scores(pdf[feats].to_numpy(dtype=np.float64))
            out = pdf[[key, *keep]].copy()
            out["ml_raw_anomaly_score"] = s
            out["ml_raw_decision_score"] = 0.5 - s
            out["ml_label"] = np.where(s > 0.5, "ANOMALY", "NORMAL")
            yield out

    ship_library(spark)
    return matrix.select(key, *keep, *feats).mapInPandas(score, schema)
