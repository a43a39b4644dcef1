"""Rule scores replayed at past dates: how works moved between bands, and how well the bands foretold trouble."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from risklens.functions.scores import RISK_BANDS
from risklens.operators.signals import RULE_WEIGHTS
from risklens.plans.stages import rule_scored_as_known
from risklens.plans.store import side_by_side

#: Monitoring dates to compare, and past ones to test the bands at.
PREVIOUS, CURRENT = dt.date(2025, 12, 31), dt.date(2026, 6, 30)
BACKTEST_DAYS = tuple(dt.date(year, 6, 30) for year in range(2021, 2026))


def replayed(spark: SparkSession, data_dir: str, days: Sequence[dt.date]) -> list[DataFrame]:
    """The rule run of each day, several at the same time."""
    return side_by_side(spark, *(partial(rule_scored_as_known, spark, data_dir, day) for day in days))


def compare_runs(before: DataFrame, now: DataFrame) -> DataFrame:
    """One row per work of ``now`` with both scores and bands, the movement and the newly raised flags.

    Both are rule-scored works. A work missing from ``before`` is 'new'; others
    went 'up' or 'down' by band, or stayed the 'same'.
    """
    flags = list(RULE_WEIGHTS)
    scored = ["link_key", "rule_risk_score", "rule_risk_category"]
    old = before.select(*scored, *flags).select(*(F.col(c).alias(f"previous_{c}") for c in [*scored, *flags]))
    both = now.select(*scored, *flags).join(old, F.col("link_key") == F.col("previous_link_key"), "left")
    level, was = (F.array_position(F.array(*map(F.lit, RISK_BANDS)), F.col(c)) for c in ("rule_risk_category", "previous_rule_risk_category"))
    raised = [F.when(F.col(f) & ~F.coalesce(f"previous_{f}", F.lit(False)), F.lit(f)) for f in flags]
    return both.select(
        "link_key", F.col("previous_rule_risk_score").alias("previous_score"), F.col("rule_risk_score").alias("current_score"),
        F.col("previous_rule_risk_category").alias("previous_category"), F.col("rule_risk_category").alias("current_category"),
        F.when(F.col("previous_link_key").isNull(), "new").when(level > was, "up").when(level < was, "down").otherwise("same").alias("movement"),
        F.array_compact(F.array(*raised)).alias("new_signals"))


def risk_movement(spark: SparkSession, data_dir: str, previous: dt.date = PREVIOUS, current: dt.date = CURRENT) -> DataFrame:
    """Which works moved to another rule-risk band between two dates, and which signals are new.

    Each date is scored from what the exports had brought by then.
    """
    return compare_runs(*replayed(spark, data_dir, (previous, current)))


def band_outcomes(then: DataFrame, later: DataFrame) -> DataFrame:
    """What became of the works that were open in ``then``, per rule-risk band and for all ('ALL').

    Both are rule-scored works, ``later`` from a later date. Bands without
    works are there with zeros; a rate without works to divide by is null.
    """
    over = F.coalesce("flag_disbursement_over_sanction", F.lit(False))
    outcome = later.select("link_key", F.col("is_completed").alias("done"), over.alias("over_later"))
    counted = then.filter("is_open").select("link_key", F.col("rule_risk_category").alias("band"), (~over).alias("within")).join(
        outcome, "link_key", "left")
    counts = counted.withColumn("risk_category", F.explode(F.array("band", F.lit("ALL")))).groupBy("risk_category").agg(
        F.count("*").alias("works"), F.count_if("done").alias("completed_later"), F.count_if("within").alias("not_overspent"),
        F.count_if(F.col("within") & F.col("over_later")).alias("overspent_later"))
    bands = then.sparkSession.createDataFrame([(b,) for b in [*RISK_BANDS, "ALL"]], "risk_category string")
    names = ["works", "completed_later", "not_overspent", "overspent_later"]
    filled = bands.join(counts, "risk_category", "left").fillna(0, names)
    return filled.select("risk_category", *names,
                         F.try_divide(F.col("completed_later") * 100.0, "works").alias("completion_rate_pct"),
                         F.try_divide(F.col("overspent_later") * 100.0, "not_overspent").alias("overspend_rate_pct"))


def risk_backtest(spark: SparkSession, data_dir: str, days: Sequence[dt.date] = BACKTEST_DAYS) -> DataFrame:
    """Per past date and rule-risk band: how many open works were completed or overspent a year later."""
    later = {day: day.replace(year=day.year + 1) for day in days}
    dates = sorted({*later, *later.values()})
    runs = dict(zip(dates, replayed(spark, data_dir, dates)))
    parts = [band_outcomes(runs[day], runs[later[day]]).select(F.lit(day).alias("as_of"), "*") for day in days]
    return reduce(DataFrame.union, parts)
