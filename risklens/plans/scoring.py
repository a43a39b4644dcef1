"""Scoring jobs: final score, confidence, priority, rank, evidence, validation,
publishing with read-back verification, the ordered export and the run report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from risklens.operators.checks import (
    require_ranges,
    require_unique_uids,
    score_ranges,
    shared_uids,
    verify_written,
)
from risklens.operators.stats import numeric_profile
from risklens.plans.stages import scored_works
from risklens.session import scratch_path, shared_dir
from risklens.sources.sinks import publish_table, replace_table, write_csv

#: Catalog table that shows the scored works of the latest run.
PUBLISHED_TABLE = "published_works"
# Scores described by the run report, in report order, and its upper percentiles.
REPORT_SCORES = ("final_risk_score", "rule_risk_score", "ml_anomaly_percentile", "priority_score",
                 "confidence_score", "data_integrity_risk_score")
REPORT_QUANTILES = {"p50": 0.50, "p75": 0.75, "p90": 0.90, "p95": 0.95, "p99": 0.99}


def final_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend of anomaly percentile and rule components, and its band."""
    return scored_works(spark, data_dir).select("work_uid", "final_risk_score", "risk_category")


def confidence_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each work's data supports its score."""
    return scored_works(spark, data_dir).select("work_uid", "confidence_score")


def priority_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review priority from final risk, exposure and confidence."""
    return scored_works(spark, data_dir).select("work_uid", "priority_score")


def priority_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Competition rank of every work by priority, highest first."""
    return scored_works(spark, data_dir).select("work_uid", "priority_rank")


def evidence_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON evidence document per work."""
    return scored_works(spark, data_dir).select("work_uid", "evidence_json")


def calculate_final_risk(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The scoring job: the scored works table (written to ``out_dir`` when given)."""
    scored = scored_works(spark, data_dir)
    if out_dir is not None:
        replace_table(scored, f"{out_dir.rstrip('/')}/final_risk_data")
    return scored


def validate_score_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-range counts of the four published scores."""
    return score_ranges(scored_works(spark, data_dir))


def publish_scored(spark: SparkSession, scored: DataFrame, table: str, folder: str) -> DataFrame:
    """Check ranges, write the scored works below ``folder``, verify what was written, then let ``table`` show it.

    Raises when ranges or the verification fail, and ``table`` stays as it was;
    shared uids only warn. Returns the verification row of the published table.
    """
    def verify(written: DataFrame) -> None:
        row = verify_written(scored, written).first()
        if not row["passed"]:
            raise ValueError(f"scored works failed verification: {row.asDict()}")
        if row["duplicate_uids"]:
            require_unique_uids(shared_uids(written), "warn")

    require_ranges(score_ranges(scored))
    return verify_written(scored, publish_table(scored, table, folder, verify))


def publish_works_table(spark: SparkSession, data_dir: str, table: str = PUBLISHED_TABLE, folder: str | None = None) -> DataFrame:
    """Publish the scored works as a catalog table and return the verification row.

    The files lie in ``folder`` (default: in the shared folder).
    """
    return publish_scored(spark, scored_works(spark, data_dir), table, folder or f"{shared_dir(spark).rstrip('/')}/risklens-published")


def ordered_export(scored: DataFrame) -> DataFrame:
    """Works in review order with a 1-based position.

    The order is total (uid breaks ties). Rows are range-partitioned on the
    sort keys and sorted inside each partition; each row's id then carries its
    partition and its place in it. With the ids written to the shared folder,
    the position is the row's place plus the sizes of all earlier partitions,
    a prefix sum over one small row per partition. No step moves all rows to
    one task.
    """
    spark = scored.sparkSession
    cols = ["work_uid", "priority_score", "final_risk_score", "sanction_amount", "risk_category"]
    keys = [F.col("priority_score").desc_nulls_last(), F.col("final_risk_score").desc_nulls_last(),
            F.col("sanction_amount").desc_nulls_last(), F.col("work_uid").asc()]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    stamped = (scored.select(*cols).repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
               .withColumn("_id", F.monotonically_increasing_id()))
    path = scratch_path(spark, "ordered-export")
    stamped.write.mode("errorifexists").parquet(path)
    rows = spark.read.parquet(path).withColumns({
        "_part": F.shiftright(F.col("_id"), 33), "_local": F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))})
    sizes = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: a single-task window here is bounded by the partition count.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    out = rows.join(F.broadcast(offsets), "_part")
    return out.select((F.col("_offset") + F.col("_local") + 1).cast("long").alias("export_position"), *cols)


def ordered_risk_export(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The ordered export, also written as a CSV file set (default location: the shared folder)."""
    out = ordered_export(scored_works(spark, data_dir))
    write_csv(out.orderBy("export_position"), out_path or f"{shared_dir(spark).rstrip('/')}/risklens-published/ordered-works")
    return out


def run_report(scored: DataFrame) -> DataFrame:
    """Distribution of each score (count, mean, min, max, upper percentiles) and band counts."""
    prof = numeric_profile(scored, REPORT_SCORES, REPORT_QUANTILES)
    scores = prof.select(F.col("measure").alias("score"), F.lit(None).cast("string").alias("category"), "count",
                         "mean", "min", *REPORT_QUANTILES, "max")
    bands = scored.groupBy("risk_category").agg(F.count(F.lit(1)).alias("count")).select(
        F.lit("risk_category").alias("score"), F.col("risk_category").alias("category"), "count",
        *[F.lit(None).cast("double").alias(c) for c in ("mean", "min", *REPORT_QUANTILES, "max")])
    return scores.unionByName(bands)


def score_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run report printed after scoring."""
    return run_report(scored_works(spark, data_dir))
