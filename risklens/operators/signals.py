"""Transparent rule signals: financial, execution, duplicate and integrity scores,
the weighted rule score, the primary reason and a readable explanation.

All signals are column expressions over one row of the master works table,
except the peer-group statistics (see :mod:`risklens.operators.stats`) and the
optional similarity rescaling, which needs one small column-maximum aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from risklens.functions.scores import clip, exp_severity, risk_band
from risklens.functions.text import utrim
from risklens.operators.stats import peer_outliers

# Severity scales (the x at which a severity reaches about 63 of 100).
OVERSPEND_SCALE = 10.0
OVERDUE_SCALE = 180.0
STALLED_SCALE = 180.0
STALLED_AFTER_DAYS = 180.0
ROBUST_Z_SCALE = 2.0
# Minimum peer-group size for robust z and IQR tests.
MIN_PEER_GROUP = 8
# A component score at or above this counts as an independent signal.
INDEPENDENT_SIGNAL_THRESHOLD = 60.0

# Rule flags and their weights in the rule score (they sum to 100).
RULE_WEIGHTS = {
    "flag_disbursement_over_sanction": 18,
    "flag_bad_dates": 15,
    "flag_overdue_open_work": 18,
    "flag_stalled_expenditure": 12,
    "flag_duplicate_candidate": 14,
    "flag_cost_outlier": 10,
    "flag_duration_outlier": 13,
}

# Review signals in report order: (flag column, summary label, family, short label).
SIGNALS = [
    ("flag_disbursement_over_sanction", "Expenditure exceeds sanction", "financial", "Over sanction"),
    ("flag_overdue_open_work", "Open beyond one-year benchmark", "timing", "Overdue"),
    ("flag_stalled_expenditure", "Long expenditure gap", "execution", "Stalled"),
    ("flag_duplicate_candidate", "Potential duplicate / similar work", "similarity", "Duplicate"),
    ("flag_cost_outlier", "Cost outlier within category", "financial", "Cost outlier"),
    ("flag_duration_outlier", "Duration outlier within category", "execution", "Duration outlier"),
    ("flag_bad_dates", "Date integrity issue", "data_quality", "Bad dates"),
]
SIGNAL_FLAGS = [s[0] for s in SIGNALS]

# Names of the main risk driver, in tie-break order.
PRIMARY_REASONS = [
    ("financial_risk_score", "Financial deviation / cost anomaly"),
    ("execution_risk_score", "Execution delay / stalled spending"),
    ("duplicate_risk_score", "Potential duplicate / similar work"),
]


# What the rules look at in a work of the master table.
RULE_INPUTS = (
    "link_key", "work_category", "sanction_amount", "is_completed", "is_open", "overspend_pct", "days_sanction_to_complete",
    "days_open_since_sanction", "days_over_general_one_year_benchmark", "days_since_last_expenditure", "is_duplicate_candidate",
    "duplicate_group_count", "data_quality_issue_count", "bad_recommendation_date", "bad_completion_date", "future_sanction_date",
    "future_completion_date", "negative_sanction_amount", "negative_expenditure",
)


def peer_group(column: str = "work_category") -> Column:
    """Peer group of a work: its trimmed category (case-sensitive; null is its own group)."""
    return utrim(F.col(column))


def peer_signals(df: DataFrame, approx: bool = False, measures: Sequence[str] = ("cost", "duration")) -> DataFrame:
    """Cost and duration outliers within the work category, computed in one pass.

    cost: the sanctioned amount; duration: sanction-to-completion days, whose
    outlier flag only counts for completed works.
    """
    columns = {"cost": "sanction_amount", "duration": "days_sanction_to_complete"}
    out = peer_outliers(df, {m: columns[m] for m in measures}, peer_group(), MIN_PEER_GROUP, ROBUST_Z_SCALE, approx)
    if "cost" in measures:
        out = out.withColumnRenamed("cost_iqr_flag", "flag_cost_outlier")
    if "duration" in measures:
        out = (out.withColumn("flag_duration_outlier",
                              F.col("duration_iqr_flag") & F.coalesce(F.col("is_completed"), F.lit(False)))
                  .drop("duration_iqr_flag"))
    return out


def cost_outliers(df: DataFrame, approx: bool = False) -> DataFrame:
    """Robust z and IQR outlier flag of the sanctioned amount within its category."""
    return peer_signals(df, approx, ("cost",))


def duration_outliers(df: DataFrame, approx: bool = False) -> DataFrame:
    """Robust z and IQR flag of sanction-to-completion days within category (completed works)."""
    return peer_signals(df, approx, ("duration",))


def financial_signals(df: DataFrame) -> DataFrame:
    """Overspend severity, over-sanction flag and the financial risk score (needs cost outliers)."""
    overspend = F.when(F.col("sanction_amount") > 0, F.col("overspend_pct"))
    return (df.withColumns({
                "financial_overspend_severity": exp_severity(overspend, OVERSPEND_SCALE),
                "flag_disbursement_over_sanction": F.coalesce(overspend > 0, F.lit(False)),
            })
            .withColumn("financial_risk_score", F.round(
                F.lit(0.60) * F.col("financial_overspend_severity") + F.lit(0.40) * F.col("cost_outlier_score"), 2)))


def execution_signals(df: DataFrame) -> DataFrame:
    """Overdue and stalled scores and flags, combined with the duration outlier score."""
    open_work = ~F.coalesce(F.col("is_completed"), F.lit(False))
    overdue = F.col("days_over_general_one_year_benchmark")
    gap = F.col("days_since_last_expenditure")
    return (df.withColumns({
                "overdue_open_score": exp_severity(overdue, OVERDUE_SCALE),
                "stalled_expenditure_score": exp_severity(gap - F.lit(STALLED_AFTER_DAYS), STALLED_SCALE),
                "flag_overdue_open_work": open_work & F.col("days_open_since_sanction").isNotNull()
                & F.coalesce(overdue > 0, F.lit(False)),
                "flag_stalled_expenditure": open_work & F.coalesce(gap > STALLED_AFTER_DAYS, F.lit(False)),
            })
            .withColumn("execution_risk_score", F.round(
                F.lit(0.50) * F.col("overdue_open_score") + F.lit(0.25) * F.col("stalled_expenditure_score")
                + F.lit(0.25) * F.col("duration_outlier_score"), 2)))


def duplicate_signals(df: DataFrame, similarity_columns: Sequence[str] = ()) -> DataFrame:
    """Duplicate score: 100 for a candidate, else the mean of available similarity scores.

    Each similarity column is multiplied by 100 when its column maximum is at
    most 1 (one small aggregate returning one number per column).
    """
    present = [c for c in similarity_columns if c in df.columns]
    other = F.lit(0.0)
    if present:
        maxima = df.agg(*[F.max(F.col(c).cast("double")).alias(c) for c in present]).first()
        scaled = [F.col(c).cast("double") * F.lit(100.0 if (maxima[c] is not None and maxima[c] <= 1) else 1.0)
                  for c in present]
        num = sum((F.coalesce(s, F.lit(0.0)) for s in scaled), F.lit(0.0))
        den = sum((F.when(s.isNotNull(), F.lit(1.0)).otherwise(F.lit(0.0)) for s in scaled), F.lit(0.0))
        other = F.coalesce(F.try_divide(num, F.nullif(den, F.lit(0.0))), F.lit(0.0))
    candidate = F.coalesce(F.col("is_duplicate_candidate"), F.lit(False))
    return df.withColumns({
        "flag_duplicate_candidate": candidate,
        "duplicate_risk_score": clip(F.when(candidate, F.lit(100.0)).otherwise(other)),
    })


def integrity_signals(df: DataFrame) -> DataFrame:
    """Integrity score (0, 70 or 100) from date and numeric issues; bad-dates flag."""
    date_issue = (F.col("bad_recommendation_date") | F.col("bad_completion_date")
                  | F.col("future_sanction_date") | F.col("future_completion_date"))
    numeric_issue = F.col("negative_sanction_amount") | F.col("negative_expenditure")
    score = F.least(F.lit(70.0) * date_issue.cast("double") + F.lit(70.0) * numeric_issue.cast("double"), F.lit(100.0))
    return df.withColumns({"data_integrity_risk_score": score, "flag_bad_dates": date_issue})


def rule_score(df: DataFrame) -> DataFrame:
    """Weighted rule score over the seven flags, signal counts and the rule band."""
    flags = {f: F.coalesce(F.col(f), F.lit(False)) for f in RULE_WEIGHTS}
    total = float(sum(RULE_WEIGHTS.values()))
    raised = sum((F.when(flags[f], F.lit(float(w))).otherwise(F.lit(0.0)) for f, w in RULE_WEIGHTS.items()), F.lit(0.0))
    signal_count = sum((flags[f].cast("long") for f in RULE_WEIGHTS), F.lit(0).cast("long"))
    independent = sum((F.coalesce(F.col(c) >= INDEPENDENT_SIGNAL_THRESHOLD, F.lit(False)).cast("long")
                       for c, _ in PRIMARY_REASONS), F.lit(0).cast("long"))
    out = df.withColumns({
        "rule_risk_score": F.round(raised / F.lit(total) * F.lit(100.0), 2),
        "signal_count": signal_count,
        "independent_signal_count": independent,
    })
    return out.withColumn("rule_risk_category", risk_band("rule_risk_score"))


def primary_reason(df: DataFrame) -> DataFrame:
    """Main driver among financial, execution and duplicate scores; ties go to the earlier."""
    f, e, d = (F.coalesce(F.col(c), F.lit(0.0)) for c, _ in PRIMARY_REASONS)
    reason = (F.when((f >= e) & (f >= d), PRIMARY_REASONS[0][1])
              .when(e >= d, PRIMARY_REASONS[1][1])
              .otherwise(PRIMARY_REASONS[2][1]))
    return df.withColumn("primary_risk_reason", reason)


# What a reviewer should check per flag: a sentence around the figure to look up in the
# work's file, that figure's column and its decimals.
TO_CHECK = {
    "flag_disbursement_over_sanction": ("paid {}% more than was sanctioned", "overspend_pct", 1),
    "flag_overdue_open_work": ("not finished {} days after sanction", "days_open_since_sanction", 0),
    "flag_stalled_expenditure": ("last payment {} days ago", "days_since_last_expenditure", 0),
    "flag_duplicate_candidate": ("{} works here share this description", "duplicate_group_count", 0),
    "flag_cost_outlier": ("cost unlike the {} works of its category", "cost_peer_group_n", 0),
    "flag_duration_outlier": ("took {} days, unlike its category", "days_sanction_to_complete", 0),
    "flag_bad_dates": ("{} data faults, dates among them", "data_quality_issue_count", 0),
}


def explanation(df: DataFrame) -> DataFrame:
    """``risk_explanation``: what to check about a work, one part per raised flag; a '?' stands for an unknown figure."""
    parts = []
    for flag, (sentence, column, decimals) in TO_CHECK.items():
        before, after = sentence.split("{}")
        figure = F.coalesce(F.format_number(F.col(column), decimals), F.lit("?"))
        parts.append(F.when(F.col(flag), F.concat(F.lit(before), figure, F.lit(after))))
    text = F.concat_ws("; ", *parts)
    return df.withColumn("risk_explanation", F.when(text == "", "nothing to check by the rules").otherwise(text))


def rule_features(master: DataFrame, approx: bool = False) -> DataFrame:
    """All rule signals, scores, reasons and explanations on top of master works."""
    out = peer_signals(master, approx)
    out = financial_signals(out)
    out = execution_signals(out)
    out = duplicate_signals(out)
    out = integrity_signals(out)
    out = rule_score(out)
    out = primary_reason(out)
    return explanation(out)
