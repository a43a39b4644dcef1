"""Per-work features derived from the linked works table.

Everything except the duplicate groups is a row-local projection. Duplicate
groups use an aggregate joined back on the group key (not a window), so a very
large group is combined map-side and never sorted inside one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from risklens.functions.scores import financial_year_label, floor_zero, hashed_uid, stable_uid
from risklens.functions.text import clean_text

# Minimum length of the normalised description for two works to count as duplicates.
MIN_DUPLICATE_TEXT_LENGTH = 8
# The general benchmark for an open work, in days.
ONE_YEAR_BENCHMARK_DAYS = 365

INTEGRITY_FLAGS = (
    "bad_recommendation_date", "bad_completion_date", "future_sanction_date", "future_completion_date",
    "negative_sanction_amount", "negative_expenditure", "missing_sanction_amount", "missing_sanction_date",
)
DUPLICATE_KEYS = ("state", "constituency", "ida", "work_text")


def as_of_literal(as_of: str | dt.date) -> Column:
    """The snapshot date as a literal; validated as YYYY-MM-DD. Never the run date."""
    day = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    return F.lit(day).cast("date")


def _days(later: Column, earlier: Column) -> Column:
    return F.date_diff(later, earlier).cast("double")


def financial_metrics(linked: DataFrame) -> DataFrame:
    """Choose the spending figure and derive variance, utilisation, overspend,
    ratio, completion state and stage durations.

    Spending is the payment sum when the work has payment rows, else the
    completed amount, else null; ratios need a positive sanctioned amount.
    """
    has_payments = F.col("num_transactions").isNotNull()
    source = (F.when(has_payments, "transaction_sum")
              .when(F.col("completed_amount").isNotNull(), "completed_amount_fallback")
              .otherwise("missing"))
    total = F.when(has_payments, F.col("total_expenditure")).otherwise(F.col("completed_amount"))
    out = linked.withColumns({"expenditure_source": source, "total_expenditure": total})
    sanction = F.when(F.col("sanction_amount") > 0, F.col("sanction_amount"))
    spent = F.col("total_expenditure")
    variance_pct = (spent - sanction) / sanction * F.lit(100.0)
    completed = F.col("completion_date").isNotNull()
    return out.withColumns({
        "expenditure_variance_amount": spent - sanction,
        "expenditure_variance_pct": variance_pct,
        "utilization_pct": spent / sanction * F.lit(100.0),
        "overspend_pct": floor_zero(variance_pct),
        "overrun_pct": floor_zero(variance_pct),
        "disbursement_to_sanction_ratio": spent / sanction,
        "is_completed": completed,
        "is_open": ~completed,
        "days_rec_to_sanction": _days(F.col("sanction_date"), F.col("recommended_date")),
        "days_sanction_to_complete": _days(F.col("completion_date"), F.col("sanction_date")),
    })


def open_ages(df: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Days open since sanction and since the last payment at ``as_of`` (open works only)."""
    snap = as_of_literal(as_of)
    is_open = F.coalesce(F.col("is_open"), F.col("completion_date").isNull())
    since_sanction = F.when(is_open & F.col("sanction_date").isNotNull(),
                            floor_zero(_days(snap, F.col("sanction_date"))))
    since_payment = F.when(is_open & F.col("last_expenditure_date").isNotNull(),
                           floor_zero(_days(snap, F.col("last_expenditure_date"))))
    return (df.withColumns({"days_open_since_sanction": since_sanction,
                            "days_since_last_expenditure": since_payment})
              .withColumn("days_over_general_one_year_benchmark",
                          floor_zero(F.col("days_open_since_sanction") - F.lit(float(ONE_YEAR_BENCHMARK_DAYS))))
              .withColumn("monitoring_as_of_date", snap))


def integrity_flags(df: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Eight never-null data-integrity flags (a comparison with null is false)."""
    snap = as_of_literal(as_of)

    def flag(c: Column) -> Column:
        return F.coalesce(c, F.lit(False))

    return df.withColumns({
        "bad_recommendation_date": flag(F.col("sanction_date") < F.col("recommended_date")),
        "bad_completion_date": flag(F.col("completion_date") < F.col("sanction_date")),
        "future_sanction_date": flag(F.col("sanction_date") > snap),
        "future_completion_date": flag(F.col("completion_date") > snap),
        "negative_sanction_amount": flag(F.col("sanction_amount") < 0),
        "negative_expenditure": flag(F.col("total_expenditure") < 0),
        "missing_sanction_amount": F.col("sanction_amount").isNull(),
        "missing_sanction_date": F.col("sanction_date").isNull(),
    })


def data_quality(df: DataFrame) -> DataFrame:
    """Count raised integrity flags and grade GOOD / WATCH / POOR / CRITICAL (0/1/2/3+)."""
    count = sum((F.col(f).cast("long") for f in INTEGRITY_FLAGS), F.lit(0).cast("long"))
    out = df.withColumn("data_quality_issue_count", count)
    n = F.col("data_quality_issue_count")
    return out.withColumn("data_quality_status",
                          F.when(n == 0, "GOOD").when(n == 1, "WATCH").when(n == 2, "POOR").otherwise("CRITICAL"))


def work_text(df: DataFrame) -> Column:
    """Normalised description: coalesce(description, title, ''), lower-cased, blanks collapsed."""
    text = F.coalesce(F.col("work_description"), F.col("work"), F.lit(""))
    return clean_text(F.lower(text))


def duplicate_groups(df: DataFrame) -> DataFrame:
    """Works sharing (state, constituency, ida, normalised text); nulls match nulls.

    ``duplicate_group_count`` is the group size when the text has at least
    eight characters (else 1) and the same for every member, so the relation
    is symmetric. Sizes come from an aggregate joined back null-safely.
    """
    base = df.withColumn("work_text", work_text(df))
    keys = list(DUPLICATE_KEYS)
    sizes = base.groupBy(*keys).agg(F.count(F.lit(1)).alias("_group_n"))
    cond = [base[k].eqNullSafe(sizes[k]) for k in keys]
    joined = base.join(sizes, cond, "left").select(base["*"], sizes["_group_n"])
    long_enough = F.length("work_text") >= MIN_DUPLICATE_TEXT_LENGTH
    return (joined
            .withColumn("duplicate_group_count", F.when(long_enough, F.col("_group_n")).otherwise(F.lit(1)).cast("long"))
            .withColumn("is_duplicate_candidate", long_enough & (F.col("_group_n") > 1))
            .drop("_group_n"))


# Attributes hashed into a uid when a work has no id, code or link key.
UID_HASH_COLUMNS = ("state", "ida", "mp", "constituency", "work", "work_description", "sanction_date",
                    "sanction_amount")


def with_work_uid(df: DataFrame) -> DataFrame:
    """``work_uid``: first non-blank of work_id, id, work_code, link_key (trimmed, lower-cased);
    a hash of the work's attributes when all are blank (never the case once keyed)."""
    candidates = [c for c in ("work_id", "id", "work_code", "link_key") if c in df.columns]
    hashed = hashed_uid(dict(df.dtypes), [c for c in UID_HASH_COLUMNS if c in df.columns])
    return df.withColumn("work_uid", stable_uid(*candidates, fallback=hashed))


def with_financial_year(df: DataFrame, supplied: str = "financial_year") -> DataFrame:
    """April-to-March label; a supplied non-blank label of the chosen row wins."""
    src = F.col(supplied) if supplied in df.columns else F.lit(None).cast("string")
    return df.withColumn("financial_year", financial_year_label(src, F.col("sanction_date")))


def work_features(linked: DataFrame, as_of: str | dt.date) -> DataFrame:
    """All per-work features on top of the linked works table (the master works table)."""
    out = financial_metrics(linked)
    out = open_ages(out, as_of)
    out = integrity_flags(out, as_of)
    out = data_quality(out)
    out = duplicate_groups(out)
    out = with_work_uid(out)
    return with_financial_year(out)
