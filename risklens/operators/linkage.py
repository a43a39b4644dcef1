"""Linking the five sources into one row per sanctioned work.

All reductions here are plain aggregations keyed by ``link_key`` so Spark
combines rows map-side before the shuffle: a key that holds a third of all rows
(such as a district-wide umbrella work) still ships one partial row per
partition. The left joins then meet on the same hash partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from risklens.functions.text import link_key, nullif_blank

SANCTION_COLUMNS = (
    "state", "ida", "mp", "constituency", "work", "work_description", "work_category", "work_status",
    "work_id", "work_code",
)
# Extra fields of the chosen sanctioned row that later features read.
SANCTION_EXTRA_COLUMNS = ("financial_year", "district", "latitude", "longitude")

EXPENDITURE_SUMMARY_COLUMNS = (
    "total_expenditure", "num_transactions", "num_vendors", "first_expenditure_date", "last_expenditure_date",
)
ALLOCATION_KEYS = ("state", "mp", "constituency")


def with_link_key(df: DataFrame, work: str = "work", ida: str = "ida", drop_null: bool = True) -> DataFrame:
    """Add ``link_key`` (lower(work)|lower(ida)); rows whose key is null are dropped by default."""
    out = df.withColumn("link_key", link_key(work, ida))
    return out.filter(F.col("link_key").isNotNull()) if drop_null else out


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[Column | str],
                   payload: Sequence[str]) -> DataFrame:
    """One row per key: the row greatest by ``order`` (nulls lose), ties by payload.

    Implemented as ``max(struct(order..., payload...))`` per key: a partial
    aggregate, so no key's rows are ever gathered into one task and no sort is
    needed. Struct ordering puts nulls first, which is "nulls lose".
    """
    keys = [key] if isinstance(key, str) else list(key)
    order_cols = [(F.col(c) if isinstance(c, str) else c).alias(f"_o{i}") for i, c in enumerate(order)]
    best = F.max(F.struct(*order_cols, *[F.col(c) for c in payload])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload])


def _dates(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({c: F.col(c).cast("date") for c in columns})


def latest_sanction(sanctioned: DataFrame, extra: Sequence[str] = SANCTION_EXTRA_COLUMNS) -> DataFrame:
    """Latest sanctioned record per link_key: greatest sanction date with its time, then amount.

    Times are cut from the result's dates. ``extra`` carries more fields of the chosen row.
    """
    payload = [*SANCTION_COLUMNS, "recommended_date", "sanction_date", "sanction_amount", *extra]
    latest = latest_per_key(with_link_key(sanctioned), "link_key", ["sanction_date", "sanction_amount"], payload)
    return _dates(latest, "recommended_date", "sanction_date")


def latest_recommendation(recommended: DataFrame) -> DataFrame:
    """Latest recommendation per link_key: greatest recommended date with its time, then amount."""
    columns = ["recommended_date", "recommended_amount"]
    return _dates(latest_per_key(with_link_key(recommended), "link_key", columns, columns), "recommended_date")


def latest_completion(completed: DataFrame) -> DataFrame:
    """Latest completion report per link_key, with its disbursed amount as completed_amount."""
    columns = ["completion_date", "completed_amount"]
    reports = with_link_key(completed).withColumnRenamed("amount_disbursed", "completed_amount")
    return _dates(latest_per_key(reports, "link_key", columns, columns), "completion_date")


def expenditure_summary(expenditure: DataFrame) -> DataFrame:
    """Payments per link_key: total (0 when all null), lines with a work_id,
    distinct non-blank vendors (case-sensitive), first and last payment date.

    Repeated payment lines are counted each time. The vendor count is a
    distinct aggregate, which Spark plans as a (key, vendor) pre-aggregation,
    so a hot work with many vendors stays spread over tasks.
    """
    e = with_link_key(expenditure)
    d = F.col("expenditure_date").cast("date")
    return e.groupBy("link_key").agg(
        F.coalesce(F.sum("fund_disbursed_amount"), F.lit(0.0)).alias("total_expenditure"),
        F.count("work_id").alias("num_transactions"),
        F.count_distinct(nullif_blank("vendor_name")).alias("num_vendors"),
        F.min(d).alias("first_expenditure_date"),
        F.max(d).alias("last_expenditure_date"),
    )


def allocation_per_constituency(allocation: DataFrame) -> DataFrame:
    """Largest allocated amount per exact (state, mp, constituency), across years."""
    keys = list(ALLOCATION_KEYS)
    a = allocation.filter(F.col("state").isNotNull() & F.col("mp").isNotNull() & F.col("constituency").isNotNull())
    return a.groupBy(*keys).agg(F.max("allocated_amount").alias("allocated_amount"))


def link_works(sanction: DataFrame, recommendation: DataFrame, completion: DataFrame,
               payments: DataFrame, allocation: DataFrame) -> DataFrame:
    """Left-join the de-duplicated sides onto the latest sanctioned records.

    Every side is unique on its join key by construction (aggregations), so the
    result has exactly one row per sanctioned link_key. The allocation side is
    small; adaptive execution broadcasts it once its measured size is known.
    """
    rec = recommendation.select("link_key", "recommended_amount")
    comp = completion.select("link_key", "completion_date", "completed_amount")
    pay = payments.select("link_key", *EXPENDITURE_SUMMARY_COLUMNS)
    out = (sanction
           .join(rec, "link_key", "left")
           .join(comp, "link_key", "left")
           .join(pay, "link_key", "left"))
    return out.join(allocation.select(*ALLOCATION_KEYS, "allocated_amount"), list(ALLOCATION_KEYS), "left")


LINKED_COLUMNS = (
    "link_key", *SANCTION_COLUMNS[:8], "work_id", "work_code", "recommended_date", "sanction_date",
    "sanction_amount", "recommended_amount", "completion_date", "completed_amount",
    *EXPENDITURE_SUMMARY_COLUMNS, "allocated_amount",
)
