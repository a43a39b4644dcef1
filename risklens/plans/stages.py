"""The stages of a monitoring run, each a function of a Spark session and the
folder holding the raw exports.

clean -> link -> master works (features) -> rule features -> anomaly model ->
scored works. The master, rule and scored tables are written once per
application to the shared folder (see :mod:`risklens.plans.store`); every
analytic reads the scored works table.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from risklens.operators import linkage as L
from risklens.operators.anomaly import (
    ModelPackage,
    feature_completeness,
    feature_matrix,
    feature_medians,
    percentile_against,
    reference_scores,
    score_matrix,
    select_features,
    train_package,
    training_summary,
)
from risklens.operators.cleaning import clean_export
from risklens.operators.features import work_features
from risklens.operators.iforest import ForestParams
from risklens.operators.scoring import final_scores
from risklens.operators.signals import RULE_INPUTS, rule_features
from risklens.plans.store import is_written, remembered, side_by_side, written
from risklens.sources.exports import read_export
from risklens.sources.sinks import stored

log = logging.getLogger(__name__)

# Snapshot date of the monitoring run: ages and future-date checks are measured
# against it, never against the day the job happens to run.
DEFAULT_AS_OF = dt.date(2026, 6, 30)


def cleaned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The cleaned form of one raw export (lazy)."""
    return clean_export(read_export(spark, data_dir, name), name)


def _log_footers(seen: dict[str, Observation]) -> None:
    for name, counts in seen.items():
        log.info("%s: dropped %d summary rows of %d", name, counts.get["summary_rows"], counts.get["rows_read"])


def cleaned_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The cleaned export written once per application, for jobs that read it whole or often; logs the footers dropped."""
    seen = {}

    def build() -> DataFrame:
        seen[name] = Observation()
        return clean_export(read_export(spark, data_dir, name), name, seen[name])

    table = written(spark, f"clean-{name}", (data_dir,), build)
    _log_footers(seen)
    return table


def payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments per linked work (written once: payment lines are the largest export)."""
    return written(spark, "expenditure-summary", (data_dir,),
                   lambda: L.expenditure_summary(cleaned(spark, data_dir, "work_expenditure")))


def linked(spark: SparkSession, data_dir: str, source=cleaned, payments: DataFrame | None = None) -> DataFrame:
    """One row per latest sanctioned work with its recommendation, completion,
    payment summary and MP allocation (lazy; carries the chosen row's
    financial_year, district and coordinates for later features).
    ``source(spark, data_dir, name)`` supplies the cleaned exports; ``payments`` a summary made before."""
    if payments is None:
        payments = L.expenditure_summary(source(spark, data_dir, "work_expenditure"))
    return L.link_works(
        L.latest_sanction(source(spark, data_dir, "sanctioned_works")),
        L.latest_recommendation(source(spark, data_dir, "recommended_works")),
        L.latest_completion(source(spark, data_dir, "completed_works")),
        payments,
        L.allocation_per_constituency(source(spark, data_dir, "mp_allocation")),
    )


def master_works(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The master works table: linked works plus every per-work feature (written once).

    Linking reads a few columns of each export once, so the exports are cleaned on
    the way. The linked works are written, since the duplicate groups read them twice.
    """
    def build() -> DataFrame:
        seen = {}

        def observed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
            seen[name] = Observation()
            return clean_export(read_export(spark, data_dir, name), name, seen[name])

        works = stored(linked(spark, data_dir, observed, payment_summary(spark, data_dir)), "linked-works")
        _log_footers(seen)
        return work_features(works, as_of)

    return written(spark, "master-works", (data_dir, str(as_of)), build)


def rule_scored_works(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Master works with all rule signals, scores and explanations (written once)."""
    return written(spark, "rule-works", (data_dir, str(as_of)),
                   lambda: rule_features(master_works(spark, data_dir, as_of)))


#: What the features that the rules look at are derived from, of a linked work.
RULE_SOURCES = (
    "link_key", "state", "constituency", "ida", "work", "work_description", "work_category", "recommended_date", "sanction_date",
    "sanction_amount", "completion_date", "completed_amount", "num_transactions", "total_expenditure", "last_expenditure_date",
)


def _rule_run(works: DataFrame, day: dt.date) -> DataFrame:
    """All rule signals, scores and explanations of linked works, with the inputs of the rules and no other column.

    The inputs and the figures of peer groups are written. What follows from them
    within one work is lazy, so that a reader pays for the columns it looks at.
    """
    sources = stored(works.select(*RULE_SOURCES), "linked-works")
    return rule_features(stored(work_features(sources, day).select(*RULE_INPUTS), "rule-inputs"))


def rule_signals(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rule signals, scores and explanations per ``link_key`` (their inputs are written once).

    Taken from the rule-scored works where this application has master works.
    Otherwise only what the rules look at is linked and written, which for large
    exports is a small part of the master works.
    """
    key = (data_dir, str(as_of))
    if is_written(spark, "master-works", key):
        return rule_scored_works(spark, data_dir, as_of)
    return remembered(spark, "rule-signals", key, lambda: _rule_run(linked(spark, data_dir), as_of))


def rule_scored_as_known(spark: SparkSession, data_dir: str, day: dt.date) -> DataFrame:
    """The rule run as it would have gone on ``day``: only rows extracted by then, ages measured at it.

    Has the columns of :func:`rule_signals`, whose inputs are written once per day and application.
    """
    def known(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
        table = cleaned_table(spark, data_dir, name)
        if "extracted_at" not in table.columns:
            return table
        return table.filter(F.col("extracted_at") < F.lit(day + dt.timedelta(days=1)).cast("timestamp_ntz"))

    return remembered(spark, "rule-signals-known", (data_dir, str(day)), lambda: _rule_run(linked(spark, data_dir, known), day))


@dataclass
class AnomalyRun:
    """A trained model with its inputs and outputs for one monitoring run."""

    package: ModelPackage
    completeness: dict
    matrix: DataFrame
    scores: DataFrame
    reference: DataFrame
    nodes: DataFrame


def anomaly_run(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                params: ForestParams = ForestParams()) -> AnomalyRun:
    """Build the feature matrix, train the forest on all works, score every work and
    keep the thinned reference distribution. Runs once per application."""
    key = (data_dir, str(as_of), params.trees, params.max_sample, params.seed)

    def build() -> AnomalyRun:
        master = master_works(spark, data_dir, as_of)
        completeness = feature_completeness(master)
        features = select_features(completeness)
        medians = feature_medians(master, features)
        matrix = written(spark, "feature-matrix", key,
                         lambda: feature_matrix(master, features, medians, key="link_key", keep=["work_uid"]))
        package, nodes = train_package(spark, matrix, features, medians, completeness, key="link_key", params=params)
        raw = written(spark, "raw-scores", key,
                      lambda: score_matrix(spark, matrix, package, key="link_key", keep=["work_uid"]))
        reference = written(spark, "reference-scores", key, lambda: reference_scores(raw))
        package.reference = np.asarray(
            reference.orderBy("position").select("score").toPandas()["score"].to_numpy(), dtype=np.float64)
        package.training_summary = training_summary(package, completeness, raw)
        scores = written(spark, "anomaly-scores", key,
                         lambda: percentile_against(spark, raw, "ml_raw_anomaly_score", package.reference))
        return AnomalyRun(package, completeness, matrix, scores, reference, nodes)

    return remembered(spark, "anomaly-run", key, build)


def _scored(spark: SparkSession, data_dir: str, as_of, params: ForestParams) -> DataFrame:
    """Rule features, anomaly scores and final scores of all works (lazy)."""
    master_works(spark, data_dir, as_of)
    rules, run = side_by_side(spark, lambda: rule_scored_works(spark, data_dir, as_of),
                              lambda: anomaly_run(spark, data_dir, as_of, params))
    ml = run.scores.select(
        "link_key", "ml_raw_anomaly_score", "ml_raw_decision_score", "ml_anomaly_percentile", "ml_label",
        F.col("ml_anomaly_percentile").alias("ml_anomaly_score"))
    missing = run.matrix.select("link_key", "model_input_missing_pct")
    anomalies = ml.join(missing, "link_key").withColumns({
        "ml_score_method": F.lit("isolation_forest_reference_percentile"),
        "model_version": F.lit(run.package.version),
    })
    return final_scores(rules, anomalies, run.package.features)


def scored_works(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                 params: ForestParams = ForestParams()) -> DataFrame:
    """The scored works table: rule features, anomaly scores and final scores (written once)."""
    return written(spark, "scored-works", (data_dir, str(as_of), params.trees, params.max_sample, params.seed),
                   lambda: _scored(spark, data_dir, as_of, params))


def scored_works_once(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                      params: ForestParams = ForestParams()) -> DataFrame:
    """The scored works for a view that reads a few of their columns, once.

    Unless this application has written them already, they aren't written for
    it: only the columns that the view reads meet their scores.
    """
    if is_written(spark, "scored-works", (data_dir, str(as_of), params.trees, params.max_sample, params.seed)):
        return scored_works(spark, data_dir, as_of, params)
    return _scored(spark, data_dir, as_of, params)
