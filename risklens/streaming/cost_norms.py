"""Usual sanctioned cost per sector, month by month, without reading earlier exports again.

A sector's month is stored as its number of amounts, the smallest and greatest,
and ``POINTS`` amounts at even steps of its sorted amounts (all of them if there
are fewer). Months add up: a quantile over several months is read off their
points together, and its position is off by at most 1 in 2 * ``POINTS`` of all
amounts. The points follow from the month's amounts alone, so a month that is
stored twice counts once, and later months change nothing before them.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from risklens.operators.stats import positions, value_counts
from risklens.session import scratch_path
from risklens.streaming.exports import appended, export_stream, follow

POINTS = 100
QUANTILES = {"p25": 0.25, "median": 0.5, "p75": 0.75}
POINTS_SCHEMA = ("batch long, work_category string, export_month date, amount double, weight double, "
                 "amounts long, edge double")
_MONTH = ["work_category", "export_month"]


def month_points(works: DataFrame) -> DataFrame:
    """The points of each sector and month of cleaned sanctioned rows, with the month's figures beside each."""
    month = F.trunc(F.col("extracted_at").cast("date"), "month").alias("export_month")
    placed = positions(value_counts(works.select("work_category", month, "sanction_amount"), "sanction_amount", _MONTH), _MONTH)
    step = F.greatest(F.col("_n") / POINTS, F.lit(1.0))
    points = F.floor((F.col("_below") + F.col("_c")) / step + 0.5) - F.floor(F.col("_below") / step + 0.5)
    # The smallest and greatest amount are kept as figures of the month, in a row without weight if no point falls on them.
    edge = (F.col("_below") == 0) | (F.col("_below") + F.col("_c") == F.col("_n"))
    return placed.select(*_MONTH, F.col("_v").alias("amount"), (points * step).alias("weight"), F.col("_n").alias("amounts"),
                         F.when(edge, F.col("_v")).alias("edge")).filter("weight > 0 or edge is not null")


def append_months(batch: DataFrame, batch_id: int, folder: str) -> None:
    """Append the points of a batch of cleaned sanctioned rows."""
    month_points(batch).select(F.lit(batch_id).cast("long").alias("batch"), "*").write.mode("append").parquet(f"{folder}/points")


def cost_norms(spark: SparkSession, folder: str) -> DataFrame:
    """One row per sector and month: its amounts, and extremes and quartiles of all amounts up to then."""
    points = appended(spark, f"{folder}/points", POINTS_SCHEMA).dropDuplicates(["batch", *_MONTH, "amount"])
    parts = points.groupBy("batch", *_MONTH).agg(F.first("amounts").alias("amounts"), F.min("edge").alias("low"), F.max("edge").alias("high"))
    months = parts.groupBy(*_MONTH).agg(F.sum("amounts").alias("amounts"), F.min("low").alias("low"), F.max("high").alias("high"))
    so_far = Window.partitionBy("work_category").orderBy("export_month")
    months = months.select(*_MONTH, "amounts", F.sum("amounts").over(so_far).alias("amounts_to_date"),
                           F.min("low").over(so_far).alias("min_to_date"), F.max("high").over(so_far).alias("max_to_date"))
    weights = points.groupBy(*_MONTH, "amount").agg(F.sum("weight").alias("weight")).filter("weight > 0").alias("p")
    earlier = F.col("m.work_category").eqNullSafe(F.col("p.work_category")) & (F.col("p.export_month") <= F.col("m.export_month"))
    up_to = Window.partitionBy("m.work_category", "m.export_month").orderBy("p.amount")
    reached = months.alias("m").join(weights, earlier).select(
        "m.*", "p.amount", F.sum("p.weight").over(up_to).alias("reached"))
    # Rounding in the sums of weights must not push a quantile past its point.
    quantiles = [F.min(F.when(F.col("reached") >= F.col("amounts_to_date") * q - 1e-6, F.col("amount"))).alias(name)
                 for name, q in QUANTILES.items()]
    figures = ["amounts", "amounts_to_date", "min_to_date", "max_to_date"]
    return reached.groupBy(*_MONTH, *figures).agg(*quantiles).select(
        *_MONTH, "amounts", "amounts_to_date", "min_to_date", *QUANTILES, "max_to_date")


def follow_costs(spark: SparkSession, source: str, folder: str, interval: str | None = None,
                 files_per_batch: int | None = None) -> StreamingQuery:
    """Add the sanctioned exports in ``source`` to the norms in ``folder``: once, or every ``interval`` until stopped."""
    stream = export_stream(spark, "sanctioned_works", source, files_per_batch)
    return follow(stream, folder, partial(append_months, folder=folder), interval)


def sector_cost_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The norms from the sanctioned export of ``data_dir``, built in a fresh folder."""
    folder = scratch_path(spark, "cost-norms")
    follow_costs(spark, f"{data_dir.rstrip('/')}/sanctioned_works.parquet", folder)
    return cost_norms(spark, folder)
