"""Schema guards for tables that come from outside a run: add missing optional
columns, cast declared column lists, and fail early when required ones are absent.

All of them are single projections (no shuffle); invalid values become null
rather than failing the job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from risklens.functions.parse import parse_bool, parse_date, parse_number
from risklens.functions.text import NULL_TOKENS, clean_text

# Columns the scored works table publishes, by type (used to normalise re-read exports).
SCORE_COLUMNS = (
    "ml_raw_decision_score", "ml_raw_anomaly_score", "ml_anomaly_percentile", "ml_anomaly_score",
    "financial_overspend_severity", "cost_robust_z", "cost_outlier_score", "financial_risk_score",
    "overdue_open_score", "stalled_expenditure_score", "duration_robust_z", "duration_outlier_score",
    "execution_risk_score", "duplicate_risk_score", "data_integrity_risk_score", "rule_risk_score",
    "final_risk_score", "model_input_missing_pct", "confidence_score", "financial_exposure_percentile",
    "priority_score", "sanction_amount", "recommended_amount", "completed_amount", "allocated_amount",
    "total_expenditure", "expenditure_variance_amount", "expenditure_variance_pct", "utilization_pct",
    "overspend_pct", "overrun_pct", "disbursement_to_sanction_ratio", "days_rec_to_sanction",
    "days_sanction_to_complete", "days_open_since_sanction", "days_since_last_expenditure",
    "days_over_general_one_year_benchmark",
)
INTEGER_COLUMNS = (
    "cost_peer_group_n", "duration_peer_group_n", "signal_count", "independent_signal_count", "priority_rank",
    "num_transactions", "num_vendors", "duplicate_group_count", "data_quality_issue_count",
)
DATE_COLUMNS = ("recommended_date", "sanction_date", "completion_date", "first_expenditure_date",
                "last_expenditure_date", "monitoring_as_of_date")
BOOLEAN_COLUMNS = (
    "is_completed", "is_open", "is_duplicate_candidate", "bad_recommendation_date", "bad_completion_date",
    "future_sanction_date", "future_completion_date", "negative_sanction_amount", "negative_expenditure",
    "missing_sanction_amount", "missing_sanction_date", "flag_disbursement_over_sanction", "flag_cost_outlier",
    "flag_overdue_open_work", "flag_stalled_expenditure", "flag_duration_outlier", "flag_duplicate_candidate",
    "flag_bad_dates",
)
TEXT_COLUMNS = ("work_uid", "link_key", "state", "ida", "mp", "constituency", "work", "work_description",
                "work_category", "work_status", "financial_year", "risk_category", "rule_risk_category",
                "primary_risk_reason", "risk_explanation", "data_quality_status", "expenditure_source")


def ensure_columns(df: DataFrame, columns: Mapping[str, T.DataType | str], fill: Mapping[str, object] | None = None
                   ) -> DataFrame:
    """Add each absent column as a typed null (or the ``fill`` value); never overwrite."""
    fill = fill or {}
    extra = []
    for name, dtype in columns.items():
        if name in df.columns:
            continue
        value = F.lit(fill.get(name))
        extra.append(value.cast(dtype).alias(name))
    return df.select("*", *extra) if extra else df


def require_columns(df: DataFrame, required: Sequence[str], what: str = "table") -> None:
    """Raise naming every required column the frame lacks."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns {missing}")


def _finite_double(c: Column) -> Column:
    x = c.cast("double") if not isinstance(c, str) else F.col(c)
    return F.when(x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def normalize_types(df: DataFrame, doubles: Sequence[str] = SCORE_COLUMNS, longs: Sequence[str] = INTEGER_COLUMNS,
                    dates: Sequence[str] = DATE_COLUMNS, booleans: Sequence[str] = BOOLEAN_COLUMNS,
                    texts: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """Cast the listed columns that are present; text input is parsed, invalid values become null.

    Numbers: NaN and infinities become null; longs are rounded half-even.
    Dates: multi-format text or timestamps become dates. Booleans: true / 1 / yes
    / y / t (any case) are true, everything else false. Text: trimmed, blanks
    collapsed, null tokens null.
    """
    types = dict(df.dtypes)
    out = []
    for c in df.columns:
        col = F.col(c)
        text = types[c] == "string"
        if c in doubles:
            out.append(_finite_double(parse_number(F.when(~col.isin(NULL_TOKENS), col)) if text else col).alias(c))
        elif c in longs:
            x = _finite_double(parse_number(F.when(~col.isin(NULL_TOKENS), col)) if text else col)
            out.append(F.bround(x).cast("long").alias(c))
        elif c in dates:
            out.append((parse_date(F.when(~col.isin(NULL_TOKENS), col)) if text else col.cast("date")).alias(c))
        elif c in booleans:
            out.append((parse_bool(col) if text else F.coalesce(col.cast("boolean"), F.lit(False))).alias(c))
        elif c in texts:
            out.append(clean_text(F.when(~col.cast("string").isin(NULL_TOKENS), col.cast("string"))).alias(c))
        else:
            out.append(col)
    return df.select(*out)


def normalize_analytics_frame(df: DataFrame) -> DataFrame:
    """Prepare a scored table from any source for analytics: trimmed header names,
    typed columns, and the optional analytic columns present (null when absent)."""
    renamed = df.toDF(*[c.strip() for c in df.columns])
    typed = normalize_types(renamed)
    wanted = {**{c: "double" for c in SCORE_COLUMNS}, **{c: "long" for c in INTEGER_COLUMNS},
              **{c: "date" for c in DATE_COLUMNS}, **{c: "boolean" for c in BOOLEAN_COLUMNS},
              **{c: "string" for c in TEXT_COLUMNS}}
    return ensure_columns(typed, wanted, {c: False for c in BOOLEAN_COLUMNS})
