"""Linkage jobs: per-work reductions of each source and the linked works table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from risklens.functions.text import link_key
from risklens.operators import linkage as L
from risklens.operators.checks import join_key_audit as audit_keys
from risklens.operators.checks import require_unique
from risklens.plans.stages import cleaned, linked, payment_summary


def expenditure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments per linked work: total, transactions, distinct vendors, first and last date.

    Written as its own table in the shared folder, which is returned.
    """
    return payment_summary(spark, data_dir)


def latest_sanction_per_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sanctioned record with the latest sanction date (then largest amount) per work."""
    return L.latest_sanction(cleaned(spark, data_dir, "sanctioned_works"), extra=())


def latest_recommendation_per_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest recommendation per work, supplying the recommended amount."""
    return L.latest_recommendation(cleaned(spark, data_dir, "recommended_works"))


def latest_completion_per_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest completion report per work, supplying completion date and amount."""
    return L.latest_completion(cleaned(spark, data_dir, "completed_works"))


def allocation_per_constituency(spark: SparkSession, data_dir: str) -> DataFrame:
    """One allocated amount (the largest across years) per state, MP and constituency."""
    return L.allocation_per_constituency(cleaned(spark, data_dir, "mp_allocation"))


def join_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each linkage source repeats its join key before de-duplication."""
    alloc = cleaned(spark, data_dir, "mp_allocation")
    alloc_key = F.when(F.col("state").isNotNull() & F.col("mp").isNotNull() & F.col("constituency").isNotNull(),
                       F.concat_ws("|", "state", "mp", "constituency"))
    return audit_keys({
        "sanctioned": (cleaned(spark, data_dir, "sanctioned_works"), link_key("work", "ida")),
        "recommended": (cleaned(spark, data_dir, "recommended_works"), link_key("work", "ida")),
        "completed": (cleaned(spark, data_dir, "completed_works"), link_key("work", "ida")),
        "allocation": (alloc, alloc_key),
    })


def deduplicated_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same audit over the de-duplicated sides; every row must pass."""
    alloc = L.allocation_per_constituency(cleaned(spark, data_dir, "mp_allocation"))
    return audit_keys({
        "sanctioned": (latest_sanction_per_work(spark, data_dir), F.col("link_key")),
        "recommended": (latest_recommendation_per_work(spark, data_dir), F.col("link_key")),
        "completed": (latest_completion_per_work(spark, data_dir), F.col("link_key")),
        "payments": (expenditure_summary(spark, data_dir), F.col("link_key")),
        "allocation": (alloc, F.concat_ws("|", "state", "mp", "constituency")),
    })


def check_linkage(spark: SparkSession, data_dir: str) -> None:
    """Fail when a de-duplicated side repeats a key (the joins would add rows)."""
    require_unique(deduplicated_key_audit(spark, data_dir), "de-duplicated join key")


def linked_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per sanctioned work with its recommendation, completion, payments and allocation."""
    return linked(spark, data_dir).select(*L.LINKED_COLUMNS)
