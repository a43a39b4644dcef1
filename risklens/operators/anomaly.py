"""Anomaly-model inputs and outputs: feature matrix, model package, reference scores.

The feature matrix keeps usable candidate features, imputes each with its exact
median (distributed ranks, not Spark ML's approximate imputer), and records how
complete each row was. The model package (forest nodes, medians, features,
reference scores, version, training summary) is written with Spark writers to a
staging folder and renamed into place, so a reader never sees half a package.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from risklens.operators.iforest import Forest, ForestParams, sample_for_trees, score_rows, train_forest
from risklens.operators.stats import group_quantiles, positions, value_counts
from risklens.session import ship_library

# Candidate model inputs, in matrix order.
CANDIDATE_FEATURES = (
    "sanction_amount", "recommended_amount", "overrun_pct", "days_rec_to_sanction",
    "days_sanction_to_complete", "duplicate_group_count",
)
# Outputs of scoring must never feed the model.
FORBIDDEN_FEATURE_PREFIXES = ("final_risk", "priority", "ml_anomaly")
FORBIDDEN_FEATURES = ("risk_category",)
MIN_FINITE_VALUES = 10
MIN_FEATURES = 2
MIN_TRAINING_ROWS = 50
REFERENCE_CAP = 100_000
MODEL_VERSION_PREFIX = "iforest"
REQUIRED_PACKAGE_KEYS = ("version", "features", "medians", "psi", "trees", "seed", "rows", "training_summary")


def check_no_leakage(features: Sequence[str]) -> None:
    """Reject features that are outputs of scoring (final risk, priority, anomaly, band)."""
    bad = [f for f in features if f in FORBIDDEN_FEATURES or f.startswith(FORBIDDEN_FEATURE_PREFIXES)]
    if bad:
        raise ValueError(f"features leak scoring outputs: {bad}")


def _finite(c):
    x = F.col(c).cast("double")
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def clean_feature(c: str):
    """Feature as double with NaN and infinities turned into missing."""
    x = F.col(c).cast("double")
    return F.when(_finite(c), x)


def feature_completeness(df: DataFrame, candidates: Sequence[str] = CANDIDATE_FEATURES) -> dict:
    """Rows and finite values per candidate, from one aggregate (one small row to the driver)."""
    present = [c for c in candidates if c in df.columns]
    row = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(_finite(c)).alias(c) for c in present]).first()
    return {"rows": int(row["_rows"]), "finite": {c: int(row[c]) for c in present}}


def select_features(completeness: dict, candidates: Sequence[str] = CANDIDATE_FEATURES,
                    min_finite: int = MIN_FINITE_VALUES) -> list[str]:
    """Candidates with at least ``min_finite`` finite values; fails on too few rows or features."""
    check_no_leakage(candidates)
    rows = completeness["rows"]
    if rows < MIN_TRAINING_ROWS:
        raise ValueError(f"need at least {MIN_TRAINING_ROWS} rows to train, got {rows}")
    kept = [c for c in candidates if completeness["finite"].get(c, 0) >= min_finite]
    if len(kept) < MIN_FEATURES:
        raise ValueError(f"need at least {MIN_FEATURES} usable features, got {kept}")
    return kept


def feature_medians(df: DataFrame, features: Sequence[str]) -> dict[str, float]:
    """Exact median of each feature over finite values (one small row per feature)."""
    long = df.select(*[clean_feature(c).alias(c) for c in features]).unpivot([], list(features), "feature", "value")
    rows = group_quantiles(long, "value", ["feature"], {"median": 0.5}).collect()
    return {r["feature"]: float(r["median"]) for r in rows}


def feature_matrix(df: DataFrame, features: Sequence[str], medians: dict[str, float], key: str = "work_uid",
                   candidates: Sequence[str] = CANDIDATE_FEATURES, keep: Sequence[str] = ()) -> DataFrame:
    """Imputed model matrix: kept features with missing values set to their median,
    dropped candidates null, ``model_input_missing_pct`` and ``features_used``."""
    missing = sum((F.when(_finite(c), F.lit(0.0)).otherwise(F.lit(1.0)) for c in features), F.lit(0.0))
    cols = [F.col(key)] + [F.col(k) for k in keep if k != key]
    for c in candidates:
        if c in features:
            cols.append(F.coalesce(clean_feature(c), F.lit(float(medians[c]))).alias(c))
        else:
            cols.append(F.lit(None).cast("double").alias(c))
    cols.append(F.round(missing / F.lit(float(len(features))) * F.lit(100.0), 2).alias("model_input_missing_pct"))
    cols.append(F.array(*[F.lit(c) for c in features]).alias("features_used"))
    return df.select(*cols)


def reference_scores(scores: DataFrame, score_col: str = "ml_raw_anomaly_score", cap: int = REFERENCE_CAP) -> DataFrame:
    """Sorted scores thinned evenly to at most ``cap``: (position, score).

    With N scores, all are kept when N <= cap; otherwise position i holds the
    sorted value at index round(i (N-1) / (cap-1)). Computed from distributed
    ranks: each distinct score expands only to the positions it covers.
    """
    pos = positions(value_counts(scores, score_col, finite_only=False))
    n, below, c = F.col("_n"), F.col("_below"), F.col("_c")
    step = (n - 1).cast("double") / F.lit(float(cap - 1))
    i_lo = F.greatest(F.ceil((below - 0.5) / step) - 1, F.lit(0)).cast("long")
    i_hi = F.least(F.floor((below + c - 0.5) / step) + 1, F.lit(cap - 1)).cast("long")
    everything = n <= cap
    seq = F.when(everything, F.sequence(below, below + c - 1)).otherwise(F.sequence(i_lo, i_hi))
    expanded = pos.select("_v", "_c", "_below", "_n", F.explode(seq).alias("position"))
    target = F.round(F.col("position") * step).cast("long")
    keep = everything | ((target >= below) & (target < below + c))
    return expanded.filter(keep).select(F.col("position").cast("long"), F.col("_v").alias("score"))


def percentile_against(spark: SparkSession, df: DataFrame, score_col: str, reference: np.ndarray,
                       out: str = "ml_anomaly_percentile") -> DataFrame:
    """Share of the reference scores <= each score, times 100 (larger = more anomalous).

    The reference holds at most ``REFERENCE_CAP`` sorted values and is broadcast
    to a vectorised pandas function.
    """
    ship_library(spark)
    ref = np.sort(np.asarray(reference, dtype=np.float64))
    shared = spark.sparkContext.broadcast(ref)

    @F.pandas_udf("double")
    def pct(s: pd.Series) -> pd.Series:
        r = shared.value
        if len(r) == 0:
            return pd.Series(np.full(len(s), np.nan))
        return pd.Series(np.searchsorted(r, s.to_numpy(dtype=np.float64), side="right") / len(r) * 100.0)

    return df.withColumn(out, pct(F.col(score_col)))


@dataclass
class ModelPackage:
    """A trained forest with everything needed to score new rows the same way."""

    version: str
    features: list[str]
    medians: dict[str, float]
    psi: int
    trees: int
    seed: int
    rows: int
    training_summary: dict = field(default_factory=dict)
    forest: Forest | None = None
    reference: np.ndarray | None = None

    def metadata(self) -> dict:
        meta = asdict(self)
        meta.pop("forest")
        meta.pop("reference")
        return meta


def train_package(spark: SparkSession, matrix: DataFrame, features: Sequence[str], medians: dict[str, float],
                  completeness: dict, key: str = "work_uid", params: ForestParams = ForestParams()
                  ) -> tuple[ModelPackage, DataFrame]:
    """Train the forest on every matrix row; returns the package and the node table."""
    n_rows = completeness["rows"]
    psi = min(params.max_sample, n_rows)
    sample = sample_for_trees(matrix, key, features, n_rows, params)
    nodes = train_forest(sample, key, features, psi, params)
    node_pdf = nodes.toPandas()
    forest = Forest.from_nodes(node_pdf, psi)
    version = f"{MODEL_VERSION_PREFIX}-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:6]}"
    package = ModelPackage(version, list(features), dict(medians), psi, params.trees, params.seed, n_rows,
                           forest=forest)
    node_frame = spark.createDataFrame(node_pdf)
    return package, node_frame


def training_summary(package: ModelPackage, completeness: dict, scores: DataFrame) -> dict:
    """Rows, features, trees, sample size, missing % per feature and min/median/max of all ``scores``."""
    rows = completeness["rows"]
    missing = [(rows - completeness["finite"].get(f, 0)) / rows * 100.0 if rows else 0.0 for f in package.features]
    spread = group_quantiles(scores, "ml_raw_anomaly_score", [], {"min": 0.0, "median": 0.5, "max": 1.0}).first()
    low, median, high = (float(spread[c]) for c in ("min", "median", "max"))
    return {"rows": rows, "features": package.features, "trees": package.trees, "sample_size": package.psi,
            "missing_pct": missing, "min_score": low, "median_score": median, "max_score": high}


def save_package(spark: SparkSession, package: ModelPackage, nodes: DataFrame, reference: DataFrame, folder: str) -> str:
    """Write nodes, reference scores and metadata to a staging folder, then rename it
    to ``<folder>/<version>``. Returns the package path."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(folder)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    staging = jvm.org.apache.hadoop.fs.Path(base, f".staging-{package.version}")
    final = jvm.org.apache.hadoop.fs.Path(base, package.version)
    nodes.write.mode("errorifexists").parquet(jvm.org.apache.hadoop.fs.Path(staging, "nodes").toString())
    reference.write.mode("errorifexists").parquet(jvm.org.apache.hadoop.fs.Path(staging, "reference").toString())
    meta = json.dumps(package.metadata(), sort_keys=True)
    (spark.createDataFrame([(meta,)], "metadata string").coalesce(1)
     .write.mode("errorifexists").text(jvm.org.apache.hadoop.fs.Path(staging, "metadata").toString()))
    if not fs.rename(staging, final):
        raise OSError(f"could not publish model package {final.toString()}")
    return final.toString()


def load_package(spark: SparkSession, path: str) -> ModelPackage:
    """Read a package; reject it when a required key or part is missing."""
    lines = [r["value"] for r in spark.read.text(f"{path}/metadata").collect()]
    if not lines:
        raise ValueError(f"model package {path} has no metadata")
    meta = json.loads(lines[0])
    missing = [k for k in REQUIRED_PACKAGE_KEYS if k not in meta]
    if missing:
        raise ValueError(f"model package {path} lacks {missing}")
    nodes = spark.read.parquet(f"{path}/nodes").toPandas()
    reference = spark.read.parquet(f"{path}/reference").orderBy("position").toPandas()["score"].to_numpy()
    package = ModelPackage(**{k: meta[k] for k in REQUIRED_PACKAGE_KEYS})
    package.forest = Forest.from_nodes(nodes, int(meta["psi"]))
    package.reference = reference
    return package


def score_matrix(spark: SparkSession, matrix: DataFrame, package: ModelPackage, key: str = "work_uid",
                 keep: Sequence[str] = ()) -> DataFrame:
    """Raw score, decision value and label for every matrix row."""
    return score_rows(spark, matrix, key, package.features, package.forest, keep)


def score_with_package(spark: SparkSession, df: DataFrame, package: ModelPackage, key: str = "work_uid",
                       keep: Sequence[str] = ()) -> DataFrame:
    """Score new rows with a loaded package: impute each model feature with the
    package's training median (0 when the package has none), score, and place
    each score against the package's reference distribution."""
    cols = [F.col(key)] + [F.col(k) for k in keep if k != key]
    for c in package.features:
        fill = float(package.medians.get(c, 0.0))
        src = clean_feature(c) if c in df.columns else F.lit(None).cast("double")
        cols.append(F.coalesce(src, F.lit(fill)).alias(c))
    matrix = df.select(*cols)
    raw = score_rows(spark, matrix, key, package.features, package.forest, keep)
    return percentile_against(spark, raw, "ml_raw_anomaly_score", package.reference)
