"""Anomaly-model jobs: feature matrix, training with a saved package, scores, reference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from risklens.operators.anomaly import save_package
from risklens.plans.stages import anomaly_run
from risklens.session import shared_dir


def anomaly_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable model features imputed with exact medians, per work."""
    return anomaly_run(spark, data_dir).matrix.drop("link_key")


def train_anomaly_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train the isolation forest on every work, save the versioned package atomically under
    ``model_dir`` (default: the shared folder) and return the training summary row."""
    run = anomaly_run(spark, data_dir)
    folder = model_dir or f"{shared_dir(spark).rstrip('/')}/risklens-models"
    save_package(spark, run.package, run.nodes, run.reference, folder)
    s = run.package.training_summary
    return spark.createDataFrame(
        [(s["rows"], s["features"], s["trees"], s["sample_size"], s["missing_pct"], s["min_score"], s["median_score"],
          s["max_score"])],
        "rows long, features array<string>, trees long, sample_size long, missing_pct array<double>, "
        "min_score double, median_score double, max_score double")


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw anomaly score, decision value, percentile against the training scores and label."""
    return anomaly_run(spark, data_dir).scores.select(
        "work_uid", "ml_raw_anomaly_score", "ml_raw_decision_score", "ml_anomaly_percentile", "ml_label")


def anomaly_reference_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted training scores thinned to at most 100,000 positions."""
    return anomaly_run(spark, data_dir).reference.select(F.col("position").cast("long"), "score")
