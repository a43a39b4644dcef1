"""Feature jobs: the master works build and per-work feature views of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from risklens.operators.checks import key_repeats, require_unique, require_unique_uids, shared_uids
from risklens.operators.features import INTEGRITY_FLAGS
from risklens.plans.linking import expenditure_summary
from risklens.plans.stages import DEFAULT_AS_OF, master_works
from risklens.sources.sinks import write_parquet


def build_master_works(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       as_of=DEFAULT_AS_OF) -> DataFrame:
    """The feature build: clean, link, derive features and uids.

    Fails when the written master repeats a link key (a de-duplicated side
    would have repeated its join key and the left joins added rows) or when a
    uid is shared by several works. Master works and payment summary are
    written to the shared folder; with ``out_dir``, the master_works and
    expenditure_summary tables there are replaced as well.
    """
    master = master_works(spark, data_dir, as_of)
    require_unique(key_repeats(master, F.col("link_key"), "master_works"), "linked work key")
    require_unique_uids(shared_uids(master), "error")
    payments = expenditure_summary(spark, data_dir)
    if out_dir is not None:
        write_parquet(master, f"{out_dir.rstrip('/')}/master_works")
        write_parquet(payments, f"{out_dir.rstrip('/')}/expenditure_summary")
    return master


def work_financial_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending source and figure, variance, utilisation, overspend, ratio, completion, durations."""
    return master_works(spark, data_dir).select(
        "link_key", "expenditure_source", "total_expenditure", "expenditure_variance_amount",
        "expenditure_variance_pct", "utilization_pct", "overspend_pct", "disbursement_to_sanction_ratio",
        "is_completed", "is_open", "days_rec_to_sanction", "days_sanction_to_complete")


def work_open_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days open since sanction and since the last payment (open works), days over one year."""
    return master_works(spark, data_dir).select(
        "link_key", "days_open_since_sanction", "days_since_last_expenditure", "days_over_general_one_year_benchmark")


def work_integrity_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight data-integrity flags per work."""
    return master_works(spark, data_dir).select("link_key", *INTEGRITY_FLAGS)


def work_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of integrity flags raised and the GOOD / WATCH / POOR / CRITICAL grade."""
    return master_works(spark, data_dir).select("link_key", "data_quality_issue_count", "data_quality_status")


def duplicate_work_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Works sharing place, agency and normalised description; duplicate candidates."""
    return master_works(spark, data_dir).select("link_key", "work_text", "duplicate_group_count",
                                                "is_duplicate_candidate")


def stable_work_uid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stable identifier per work from its official id, code or link key."""
    return master_works(spark, data_dir).select("link_key", "work_uid")


def validate_unique_work_uid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uids held by more than one work, with example link keys (empty when all are unique)."""
    return shared_uids(master_works(spark, data_dir))


def financial_year_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """April-to-March financial year per work; a supplied label wins."""
    return master_works(spark, data_dir).select("link_key", "financial_year")
