"""Payment summary kept current from a stream of payment exports.

Each batch appends its own partial totals, one row per work and vendor, so the
amount written grows with the batch and not with the summary. Reading adds the
parts up. A repeated batch appends rows that carry the same batch number, work
and vendor as before, of which one counts. Nothing is dropped by event time.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from risklens.functions.text import nullif_blank
from risklens.operators.linkage import with_link_key
from risklens.session import scratch_path
from risklens.streaming.exports import appended, export_stream, follow

PARTS_SCHEMA = ("batch long, link_key string, vendor string, amount double, num_transactions long, "
                "first_expenditure_date date, last_expenditure_date date")
_PART = ["batch", "link_key", "vendor"]


def append_totals(batch: DataFrame, batch_id: int, folder: str) -> None:
    """Append the totals of a batch of cleaned payment lines."""
    paid = F.col("expenditure_date").cast("date")
    (with_link_key(batch).groupBy(F.lit(batch_id).cast("long").alias("batch"), "link_key", nullif_blank("vendor_name").alias("vendor"))
     .agg(F.sum("fund_disbursed_amount").alias("amount"), F.count("work_id").alias("num_transactions"),
          F.min(paid).alias("first_expenditure_date"), F.max(paid).alias("last_expenditure_date"))
     .write.mode("append").parquet(f"{folder}/payments"))


def payment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The summary of all batches so far, with the columns of the batch job's expenditure summary."""
    parts = appended(spark, f"{folder}/payments", PARTS_SCHEMA).dropDuplicates(_PART)
    return parts.groupBy("link_key").agg(
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_expenditure"), F.sum("num_transactions").alias("num_transactions"),
        F.count_distinct("vendor").alias("num_vendors"), F.min("first_expenditure_date").alias("first_expenditure_date"),
        F.max("last_expenditure_date").alias("last_expenditure_date"))


def follow_payments(spark: SparkSession, source: str, folder: str, interval: str | None = None,
                    files_per_batch: int | None = None) -> StreamingQuery:
    """Add the payment files of ``source`` to the summary in ``folder``: once, or every ``interval`` until stopped."""
    stream = export_stream(spark, "work_expenditure", source, files_per_batch)
    return follow(stream, folder, partial(append_totals, folder=folder), interval)


def stream_expenditure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the payment export of ``data_dir`` into a fresh folder and return the summary."""
    folder = scratch_path(spark, "payment-stream")
    follow_payments(spark, f"{data_dir.rstrip('/')}/work_expenditure.parquet", folder)
    return payment_summary(spark, folder)
