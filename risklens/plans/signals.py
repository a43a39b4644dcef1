"""Rule-signal jobs: peer outliers, component signals, rule score and explanations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from risklens.functions.text import nullif_blank
from risklens.operators import rollups as R
from risklens.operators import signals as G
from risklens.operators.linkage import latest_sanction
from risklens.operators.scoring import exposure
from risklens.operators.similarity import near_duplicates, word_set
from risklens.plans.stages import cleaned, master_works, rule_scored_works, rule_signals
from risklens.plans.store import written


def cost_peer_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact robust z, peer-group size, outlier score and IQR flag of sanctioned cost within category."""
    return rule_signals(spark, data_dir).select(
        "link_key", "cost_robust_z", "cost_peer_group_n", "cost_outlier_score", "flag_cost_outlier")


def approx_cost_peer_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same with sketch medians and quartiles, for categories too large for exact ranks."""
    out = G.cost_outliers(master_works(spark, data_dir), approx=True)
    return out.select("link_key", "cost_robust_z", "cost_peer_group_n", "cost_outlier_score", "flag_cost_outlier")


def duration_peer_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust z and IQR flag of sanction-to-completion days within category."""
    return rule_signals(spark, data_dir).select(
        "link_key", "duration_robust_z", "duration_peer_group_n", "duration_outlier_score", "flag_duration_outlier")


def exposure_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average-rank percentile of each work's sanctioned amount among all works."""
    return exposure(master_works(spark, data_dir)).select("link_key", "financial_exposure_percentile")


def financial_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overspend severity, over-sanction flag and the financial risk score."""
    return rule_signals(spark, data_dir).select(
        "link_key", "financial_overspend_severity", "flag_disbursement_over_sanction", "financial_risk_score")


def execution_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overdue and stalled scores and flags, and the execution risk score."""
    return rule_signals(spark, data_dir).select(
        "link_key", "overdue_open_score", "stalled_expenditure_score", "flag_overdue_open_work",
        "flag_stalled_expenditure", "execution_risk_score")


def duplicate_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate flag and score."""
    return rule_signals(spark, data_dir).select("link_key", "flag_duplicate_candidate", "duplicate_risk_score")


def near_duplicate_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Works of one constituency whose title and description share at least nine tenths of their words."""
    def build() -> DataFrame:
        works = latest_sanction(cleaned(spark, data_dir, "sanctioned_works"), extra=())
        return near_duplicates(works, "link_key", F.lower(nullif_blank("constituency")), word_set("work", "work_description"))

    return written(spark, "near-duplicates", (data_dir,), build)


def text_duplicate_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate flag and score where similar wording counts too: works that aren't
    candidates by place and description score by their most similar other work."""
    similar = near_duplicate_works(spark, data_dir).select("link_key", "text_similarity")
    works = master_works(spark, data_dir).select("link_key", "is_duplicate_candidate").join(similar, "link_key", "left")
    return G.duplicate_signals(works, ["text_similarity"]).select(
        "link_key", "text_similarity", "flag_duplicate_candidate", "duplicate_risk_score")


def integrity_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-integrity score (kept out of the final risk) and bad-dates flag."""
    return rule_signals(spark, data_dir).select("link_key", "data_integrity_risk_score", "flag_bad_dates")


def rule_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted rule score, raised and independent signal counts, rule band."""
    return rule_signals(spark, data_dir).select(
        "link_key", "rule_risk_score", "signal_count", "independent_signal_count", "rule_risk_category")


def rule_risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stand-alone rule run: master works with every rule signal, score and explanation."""
    return rule_scored_works(spark, data_dir)


def primary_risk_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main risk driver among the financial, execution and duplicate components."""
    return rule_signals(spark, data_dir).select("link_key", "primary_risk_reason")


def risk_explanation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable explanation of the raised signals per work."""
    return rule_scored_works(spark, data_dir).select("link_key", "work_uid", "signal_count", "risk_explanation")


def high_risk_exposure_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state: money and share of works rated HIGH or CRITICAL by the rule score."""
    return R.high_risk_exposure_by_state(rule_scored_works(spark, data_dir))
