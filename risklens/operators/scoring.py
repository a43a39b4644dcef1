"""Final risk, confidence, exposure, priority, rank and evidence for each work.

Scores are review aids that rank works for human attention; they are never
findings of wrongdoing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from risklens.functions.scores import clip, risk_band, weighted_mean_available
from risklens.operators.features import INTEGRITY_FLAGS
from risklens.operators.stats import average_rank_percentile, competition_rank_desc
from risklens.sources.sinks import stored

# Blend of the final risk score: model percentile and the three rule components.
FINAL_WEIGHTS = {
    "ml_anomaly_percentile": 0.35,
    "financial_risk_score": 0.30,
    "execution_risk_score": 0.25,
    "duplicate_risk_score": 0.10,
}
# Fields whose presence makes a score trustworthy, and the confidence blend.
KEY_FIELDS = ("sanction_amount", "sanction_date", "work_category")
CONFIDENCE_WEIGHTS = {"key": 0.50, "model": 0.30, "peer": 0.20}
PEER_GROUP_FULL_CONFIDENCE = 50.0

SCORED_VERSION = "risklens-final-1"
RULE_VERSION = "risklens-rules-1"


def final_risk(df: DataFrame) -> DataFrame:
    """Weighted mean of the available components (0 when none), clipped, 2 dp, and its band."""
    score = F.round(weighted_mean_available(FINAL_WEIGHTS), 2)
    return df.withColumn("final_risk_score", score).withColumn("risk_category", risk_band("final_risk_score"))


def confidence(df: DataFrame, model_features: Sequence[str]) -> DataFrame:
    """How well the data supports a score: key fields, model inputs and peer-group size."""
    def share(cols: Sequence[str]):
        if not cols:
            return F.lit(0.0)
        present = sum((F.when(F.col(c).isNotNull(), F.lit(1.0)).otherwise(F.lit(0.0)) for c in cols), F.lit(0.0))
        return present / F.lit(float(len(cols)))

    model = share(list(model_features))
    peer = F.least(F.coalesce(F.col("cost_peer_group_n").cast("double"), F.lit(0.0)) / F.lit(PEER_GROUP_FULL_CONFIDENCE),
                   F.lit(1.0))
    w = CONFIDENCE_WEIGHTS
    raw = F.lit(100.0) * (F.lit(w["key"]) * share(KEY_FIELDS) + F.lit(w["model"]) * model + F.lit(w["peer"]) * peer)
    return df.withColumn("confidence_score", F.round(clip(raw), 2))


def exposure(df: DataFrame) -> DataFrame:
    """Financial exposure: average-rank percentile of the sanctioned amount (null gives 0)."""
    return average_rank_percentile(df, "sanction_amount", "financial_exposure_percentile")


def priority(df: DataFrame) -> DataFrame:
    """``risk * (0.5 + 0.5 exposure/100) * (0.7 + 0.3 confidence/100)``; nulls as 0; 2 dp."""
    risk = F.coalesce(F.col("final_risk_score"), F.lit(0.0))
    expo = F.coalesce(F.col("financial_exposure_percentile"), F.lit(0.0))
    conf = F.coalesce(F.col("confidence_score"), F.lit(0.0))
    raw = risk * (F.lit(0.5) + F.lit(0.5) * expo / F.lit(100.0)) * (F.lit(0.7) + F.lit(0.3) * conf / F.lit(100.0))
    return df.withColumn("priority_score", F.round(clip(raw), 2))


def priority_rank(df: DataFrame) -> DataFrame:
    """Competition rank by priority score, highest first (distributed, partition-independent)."""
    return competition_rank_desc(df, "priority_score", "priority_rank")


# The score of each evidence group and the terms its formula takes.
EVIDENCE = {
    "financial": ("financial_risk_score", ("financial_overspend_severity", "cost_outlier_score")),
    "execution": ("execution_risk_score", ("overdue_open_score", "stalled_expenditure_score", "duration_outlier_score")),
    "duplicate": ("duplicate_risk_score", ("is_duplicate_candidate",)),
    "integrity": ("data_integrity_risk_score", INTEGRITY_FLAGS),
    "model": ("ml_anomaly_percentile", ("ml_raw_anomaly_score",)),
}


def evidence(df: DataFrame) -> DataFrame:
    """``evidence_json``: how the final risk came about, so that a reader can recompute it.

    Each group holds its score, the weight of that score in the final risk (null
    where it has none) and the terms the score was computed from. Nulls stay, as JSON null.
    """
    groups = [F.struct(F.col(score).alias("score"), F.lit(FINAL_WEIGHTS.get(score)).cast("double").alias("weight"),
                       F.struct(*terms).alias("terms")).alias(name) for name, (score, terms) in EVIDENCE.items()]
    return df.withColumn("evidence_json", F.to_json(F.struct(*groups), {"ignoreNullFields": "false"}))


def final_scores(rules: DataFrame, anomalies: DataFrame, model_features: Sequence[str], key: str = "link_key") -> DataFrame:
    """Rule features with their anomaly figures (one row per ``key`` in both), final risk,
    confidence, exposure, priority, rank and evidence.

    Ranks and percentiles move works between tasks, so they are computed from the
    few columns that the scores need; the wide rows are joined to them once.
    """
    inputs = [c for c in dict.fromkeys([*FINAL_WEIGHTS, *KEY_FIELDS, *model_features, "cost_peer_group_n"]) if c in rules.columns]
    out = final_risk(rules.select(key, *inputs).join(anomalies, key, "left"))
    out = confidence(out, model_features)
    out = exposure(out)
    out = priority_rank(stored(priority(out), "priorities"))
    out = evidence(rules.join(out.drop(*inputs), key))
    return out.withColumns({"final_risk_version": F.lit(SCORED_VERSION), "risk_engine_version": F.lit(RULE_VERSION)})
