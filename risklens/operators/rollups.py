"""Portfolio rollups over a scored works table: summaries, distributions, group
statistics, bands and matrices.

Every rollup counts and sums works by some dimensions: state, sector, year, risk
band and so on. ``grouped`` computes these cells in one scan for all dimensions
asked for, with exact medians from distributed ranks where needed. A request
for many rollups of one scope builds ``Cells`` once and passes it in place of
the works, so the scope isn't read again for each of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from risklens.functions.scores import HIGH_BANDS, RISK_BANDS, ratio_pct, risk_band, safe_rate
from risklens.operators.signals import SIGNAL_FLAGS, SIGNALS
from risklens.operators.stats import group_medians, join_on_groups
from risklens.sources.sinks import stored

# Bands of sanctioned amount in rupees: label, inclusive lower, exclusive upper (None = unbounded).
AMOUNT_BANDS = [
    ("< ₹1 L", 0.0, 1e5),
    ("₹1–5 L", 1e5, 5e5),
    ("₹5–10 L", 5e5, 1e6),
    ("₹10–25 L", 1e6, 2.5e6),
    ("₹25–50 L", 2.5e6, 5e6),
    ("₹50 L–1 Cr", 5e6, 1e7),
    ("₹1–2 Cr", 1e7, 2e7),
    ("₹2–5 Cr", 2e7, 5e7),
    ("₹5 Cr+", 5e7, None),
]


_HIGH = "risk_category IN ('HIGH', 'CRITICAL')"
#: What a cell can hold, by name, as an aggregate over its works.
MEASURES = {
    "works": "count(1)",
    "completed_works": "count_if(is_completed)",
    "sanctioned_amount": "coalesce(sum(sanction_amount), 0D)",
    "total_expenditure": "coalesce(sum(total_expenditure), 0D)",
    "high_or_critical": f"count_if({_HIGH})",
    "critical": "count_if(risk_category = 'CRITICAL')",
    "overdue_open_works": "count_if(flag_overdue_open_work)",
    "duplicate_candidates": "count_if(is_duplicate_candidate)",
    "multi_signal_cases": "count_if(independent_signal_count >= 2)",
    "mean_risk": "avg(final_risk_score)",
    "mean_priority": "avg(priority_score)",
    "priority_total": "coalesce(sum(priority_score), 0D)",
    "high_critical_sanction": f"coalesce(sum(sanction_amount) FILTER (WHERE {_HIGH}), 0D)",
    "high_critical_expenditure": f"coalesce(sum(total_expenditure) FILTER (WHERE {_HIGH}), 0D)",
    "high_critical_mean_risk": f"avg(final_risk_score) FILTER (WHERE {_HIGH})",
    **{flag: f"count_if({flag})" for flag in SIGNAL_FLAGS},
}
#: Medians of a cell, by name, with the column they are taken of.
MEDIANS = {"median_risk": "final_risk_score", "median_priority": "priority_score", "median_sanction": "sanction_amount"}
BASIC = ("works", "completed_works", "sanctioned_amount", "total_expenditure", "high_or_critical", "critical",
         "overdue_open_works", "duplicate_candidates")
#: Years of a work by the date they are taken from, and the scores that can be banded.
YEARS = {"sanction": "sanction_date", "recommended": "recommended_date", "completion": "completion_date"}
BASES = {"final": "final_risk_score", "rule": "rule_risk_score", "ml": "ml_anomaly_percentile"}
#: Dimensions with exact medians in ``Cells``.
RANKED = ("all", "state", "ida", "work_category", "financial_year", *(f"{d} year" for d in YEARS))
_CELL = ["dimension", "value", "second"]


def amount_band(amount: str = "sanction_amount", bands=AMOUNT_BANDS) -> Column:
    """Label of the band that an amount lies in; null below the first."""
    x = F.col(amount)
    return F.coalesce(*(F.when((x >= low) & (F.lit(True) if high is None else x < high), F.lit(name)) for name, low, high in bands))


def _values(dimension: str) -> tuple[Column, Column]:
    """Value of a work in a dimension, and a second one where the dimension is a pair of columns ('a, b')."""
    nothing = F.lit(None).cast("string")
    if dimension == "all":
        return nothing, nothing
    if dimension == "amount band":
        return amount_band(), nothing
    if dimension.endswith(" year"):
        return F.year(YEARS[dimension.removesuffix(" year")]).cast("string"), nothing
    if dimension.endswith(" band"):
        return risk_band(dimension.removesuffix(" band")), nothing
    first, _, second = dimension.partition(", ")
    return F.col(first).cast("string"), F.col(second).cast("string") if second else nothing


def _cells(works: DataFrame, dimensions: Sequence[str], measures: Sequence[str], medians: Sequence[str],
           ranked: Sequence[str]) -> DataFrame:
    places = [F.struct(F.lit(d).alias("dimension"), *(v.alias(n) for v, n in zip(_values(d), _CELL[1:]))) for d in dimensions]
    own = [c for c in works.columns if c not in _CELL]
    long = works.select(*own, F.explode(F.array(*places)).alias("_cell")).select("_cell.*", *own)
    cells = long.groupBy(*_CELL).agg(*(F.expr(MEASURES[m]).alias(m) for m in measures))
    if not medians:
        return cells
    exact = group_medians(long.filter(F.col("dimension").isin(*ranked)), _CELL, {m: MEDIANS[m] for m in medians})
    return join_on_groups(cells, exact, _CELL, "left")


class Cells:
    """Every measure of a scope of works by every dimension, computed once and written; rollups take it like works."""

    DIMENSIONS = ("all", "state", "ida", "work_category", "financial_year", "risk_category", "amount band", "work_status",
                  "data_quality_status", *(f"{d} year" for d in YEARS), *(f"{c} band" for c in BASES.values()),
                  "work_category, risk_category", "work_status, risk_category")

    def __init__(self, works: DataFrame):
        self.table = stored(_cells(works, self.DIMENSIONS, list(MEASURES), list(MEDIANS), RANKED), "cells")


def grouped(works: DataFrame | Cells, dimensions: Sequence[str], measures: Sequence[str], medians: Sequence[str] = ()) -> DataFrame:
    """(dimension, value, second, measures..., medians...) per value of each dimension; null is a value of its own."""
    if isinstance(works, Cells):
        return works.table.filter(F.col("dimension").isin(*dimensions)).select(*_CELL, *measures, *medians)
    return _cells(works, dimensions, measures, medians, dimensions)


def _rates(cells: DataFrame) -> DataFrame:
    """Cells with utilisation and the unrounded shares of completed, high-risk and critical works."""
    works = F.col("works")
    return cells.withColumns({
        "utilization_pct": ratio_pct(F.col("total_expenditure"), F.col("sanctioned_amount")),
        "completion_rate_pct": safe_rate(F.col("completed_works"), works, None),
        "high_or_critical_rate_pct": safe_rate(F.col("high_or_critical"), works, None),
        "critical_rate_pct": safe_rate(F.col("critical"), works, None),
    })


def _one_row(works: DataFrame | Cells, measures: Sequence[str], medians: Sequence[str] = ()) -> DataFrame:
    """The cell of all works; there is one even without works."""
    cell = grouped(works, ["all"], measures, medians).drop(*_CELL)
    spark = (works.table if isinstance(works, Cells) else works).sparkSession
    zeros = {m: 0 for m in measures if not m.startswith("mean")}
    return spark.range(1).join(cell, F.lit(True), "left").drop("id").fillna(zeros)


def summary(works: DataFrame | Cells) -> DataFrame:
    """Headline figures of a scope of works (one row)."""
    total = F.col("total_works")
    out = _one_row(works, [*BASIC, "multi_signal_cases", "mean_risk"], ["median_risk"]).withColumnRenamed("works", "total_works")
    return out.select(
        "total_works", "completed_works", (total - F.col("completed_works")).alias("open_works"),
        safe_rate(F.col("completed_works"), total).alias("completion_rate_pct"),
        "sanctioned_amount", "total_expenditure",
        F.round(ratio_pct(F.col("total_expenditure"), F.col("sanctioned_amount")), 2).alias("portfolio_utilization_pct"),
        "mean_risk", "median_risk", "high_or_critical", "critical",
        safe_rate(F.col("high_or_critical"), total).alias("high_or_critical_rate_pct"),
        "duplicate_candidates", "overdue_open_works", "multi_signal_cases")


def _with_total(cells: DataFrame) -> DataFrame:
    """Cells of one dimension with ``total``, the works of all of them (a few rows, so one task may hold them)."""
    return cells.withColumn("total", F.sum("works").over(Window.partitionBy()))


def _named(spark, names: Sequence[str], name: str, order: str) -> DataFrame:
    return spark.createDataFrame([(n, i) for i, n in enumerate(names, 1)], f"{name} string, {order} long")


def band_distribution(works: DataFrame | Cells, score: str) -> DataFrame:
    """Works per risk band of a score, all four bands, share of all rows (nulls in the denominator only)."""
    cells = grouped(works, [f"{score} band"], ["works"])
    out = _named(cells.sparkSession, RISK_BANDS, "risk_category", "band_order").join(
        cells.withColumnRenamed("value", "risk_category"), "risk_category", "left")
    total = cells.agg(F.sum("works").alias("total"))
    works = F.coalesce("works", F.lit(0))
    return out.join(total, F.lit(True), "left").select(
        "risk_category", "band_order", works.alias("works"), safe_rate(works, F.col("total"), None).alias("pct"))


def bands_by_basis(works: DataFrame | Cells) -> DataFrame:
    """Works per band of the final score, the rule score and the model percentile."""
    cells = grouped(works, [f"{c} band" for c in BASES.values()], ["works"])
    names = cells.sparkSession.createDataFrame(
        [(basis, f"{column} band", band) for basis, column in BASES.items() for band in RISK_BANDS],
        "basis string, dimension string, risk_category string")
    totals = cells.groupBy("dimension").agg(F.sum("works").alias("total"))
    found = cells.select("dimension", F.col("value").alias("risk_category"), "works")
    works = F.coalesce("works", F.lit(0))
    return names.join(found, ["dimension", "risk_category"], "left").join(totals, "dimension", "left").select(
        "basis", "risk_category", works.alias("works"), safe_rate(works, F.col("total"), None).alias("pct"))


def stored_category_distribution(works: DataFrame | Cells, column: str = "risk_category", digits: int = 2) -> DataFrame:
    """Works and share per stored category value present (nulls left out of the rows,
    kept in the denominator)."""
    cells = _with_total(grouped(works, [column], ["works"]))
    return cells.filter("value is not null").select(
        F.col("value").alias(column), F.col("works").alias("count"), safe_rate(F.col("works"), F.col("total"), digits).alias("pct"))


def _per_signal(cells: DataFrame, *columns: str, digits: int) -> DataFrame:
    """One row per cell and review signal, with count and rate."""
    signals = F.array(*(F.struct(F.lit(f).alias("signal"), F.lit(label).alias("label"), F.lit(family).alias("family"),
                                 F.lit(short).alias("short"), F.col(f).alias("count")) for f, label, family, short in SIGNALS))
    return cells.select(*columns, "works", F.inline(signals)).withColumn(
        "rate_pct", safe_rate(F.col("count"), F.col("works"), digits))


def flag_summary(works: DataFrame | Cells, digits: int = 3) -> DataFrame:
    """Count and rate of each review signal, with label and family."""
    return _per_signal(_one_row(works, ["works", *SIGNAL_FLAGS]), digits=digits).select("signal", "label", "family", "count", "rate_pct")


def group_risk_stats(works: DataFrame | Cells, dimensions: Sequence[str] = ("state", "ida")) -> DataFrame:
    """Risk and delivery statistics per value of each dimension, tagged by dimension."""
    return _rates(grouped(works, dimensions, BASIC, ["median_risk"])).select(
        "dimension", "value", "works", "completed_works", "sanctioned_amount", "total_expenditure",
        "median_risk", "high_or_critical", "critical", "utilization_pct", "completion_rate_pct",
        "high_or_critical_rate_pct", "critical_rate_pct", "overdue_open_works", "duplicate_candidates")


def group_deep_stats(works: DataFrame | Cells, dimensions: Sequence[str] = ("state", "ida", "work_category")) -> DataFrame:
    """Risk, delivery and money per value of each dimension, with works and rate per review signal.

    A signal's columns bear its flag's name.
    """
    cells = _rates(grouped(works, dimensions, [*BASIC, *SIGNAL_FLAGS], list(MEDIANS)))
    signals = {flag.removeprefix("flag_"): F.col(flag) for flag in SIGNAL_FLAGS}
    # The signals count overdue works and duplicate candidates already.
    kept = [c for c in cells.columns if c not in {"second", "overdue_open_works", "duplicate_candidates", *SIGNAL_FLAGS}]
    return cells.select(*kept, *(count.alias(name) for name, count in signals.items()),
                        *(safe_rate(count, F.col("works"), None).alias(f"{name}_rate_pct") for name, count in signals.items()))


def sector_stats(works: DataFrame | Cells) -> DataFrame:
    """Risk, cost and delivery statistics per work category, with the median cost."""
    return _rates(grouped(works, ["work_category"], BASIC, ["median_risk", "median_sanction"])).select(
        F.col("value").alias("work_category"), "works", "completed_works", "sanctioned_amount", "total_expenditure",
        "median_risk", "high_or_critical", "utilization_pct", "completion_rate_pct", "high_or_critical_rate_pct",
        F.col("median_sanction").alias("median_cost"))


_YEAR_COLUMNS = ("works", "completed_works", "sanctioned_amount", "total_expenditure", "median_risk", "high_or_critical",
                 "critical", "utilization_pct", "completion_rate_pct", "high_or_critical_rate_pct", "critical_rate_pct")


def time_by_financial_year(works: DataFrame | Cells) -> DataFrame:
    """Works, spending and risk per financial-year label (null labels left out)."""
    cells = _rates(grouped(works, ["financial_year"], BASIC, ["median_risk"]))
    return cells.filter("value is not null").select(F.col("value").alias("financial_year"), *_YEAR_COLUMNS)


def time_by_calendar_year(works: DataFrame | Cells) -> DataFrame:
    """Works, spending, risk and priority per calendar year of sanction, recommendation and completion."""
    cells = _rates(grouped(works, [f"{d} year" for d in YEARS], [*BASIC, "mean_risk", "mean_priority"], ["median_risk"]))
    return cells.filter("value is not null").select(
        F.replace("dimension", F.lit(" year"), F.lit("")).alias("date_basis"), F.col("value").cast("long").alias("calendar_year"),
        *_YEAR_COLUMNS, "mean_risk", "mean_priority", "overdue_open_works", "duplicate_candidates")


def pair_counts(works: DataFrame | Cells, a: str, b: str) -> DataFrame:
    """Works per occurring (a, b) pair, values as stored (null its own value)."""
    cells = grouped(works, [f"{a}, {b}"], ["works"])
    return cells.select(F.col("value").alias(a), F.col("second").alias(b), F.col("works").alias("count"))


def category_risk_matrix(works: DataFrame | Cells, k: int = 20) -> DataFrame:
    """Works per (category, risk band) for the ``k`` largest categories; ties go by name, null last."""
    pairs = pair_counts(works, "work_category", "risk_category")
    largest = pairs.groupBy("work_category").agg(F.sum("count").alias("works")).orderBy(
        F.desc("works"), F.col("work_category").asc_nulls_last()).limit(k).select("work_category")
    return join_on_groups(pairs, largest, ["work_category"], "left_semi")


def value_shares(works: DataFrame | Cells, column: str, digits: int = 3) -> DataFrame:
    """Works and share per value; null and empty pooled as 'Unknown'."""
    cells = _with_total(_pooled(grouped(works, [column], ["works"]), ["works"]))
    return cells.select(F.col("value").alias(column), "works", safe_rate(F.col("works"), F.col("total"), digits).alias("share_pct"))


def _pooled(cells: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Cells of one dimension whose null and empty values are one, 'Unknown'."""
    value = F.coalesce(F.nullif("value", F.lit("")), F.lit("Unknown")).alias("value")
    return cells.groupBy(value).agg(*(F.sum(m).alias(m) for m in measures))


def financial_bands(works: DataFrame | Cells, digits: int = 3) -> DataFrame:
    """Works, money and rates per sanctioned-amount band, all bands, zero-filled."""
    measures = ["works", "sanctioned_amount", "total_expenditure", "completed_works", "high_or_critical"]
    cells = grouped(works, ["amount band"], measures)
    total = cells.agg(F.sum("works").alias("total"))
    out = _named(cells.sparkSession, [b[0] for b in AMOUNT_BANDS], "band", "band_order").join(
        cells.withColumnRenamed("value", "band"), "band", "left").fillna(0, measures).join(total, F.lit(True), "left")
    count, sanctioned, spent, done, high = (F.col(m) for m in ("works", "sanctioned_amount", "total_expenditure", "completed_works",
                                                               "high_or_critical"))
    return out.select("band", "band_order", "works", safe_rate(count, F.col("total"), digits).alias("share_pct"),
                      "sanctioned_amount", "total_expenditure", safe_rate(done, count, digits).alias("completion_rate_pct"),
                      safe_rate(high, count, digits).alias("high_or_critical_rate_pct"),
                      safe_rate(spent, sanctioned, digits).alias("utilization_pct"))


def risk_financial(works: DataFrame | Cells, digits: int = 3) -> DataFrame:
    """Money, priority and completion per risk band present, with each band's share of sanctioned money."""
    cells = _rates(grouped(works, ["risk_category"], [*BASIC, "priority_total", "mean_risk"])).filter("value is not null")
    # At most four band rows.
    all_money = F.sum("sanctioned_amount").over(Window.partitionBy())
    share = F.when(all_money > 0, F.round(F.col("sanctioned_amount") / all_money * 100, digits)).otherwise(F.lit(0.0))
    return cells.select(F.col("value").alias("risk_category"), "works", "sanctioned_amount", "total_expenditure", "priority_total",
                        "mean_risk", "completed_works", "utilization_pct", "completion_rate_pct", share.alias("sanction_share_pct"))


def signal_cooccurrence(df: DataFrame, digits: int = 3) -> DataFrame:
    """Works with both signals true for all 28 ordered pairs (diagonal included), one aggregate."""
    names = [(f, short) for f, _, _, short in SIGNALS]
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    counts = df.agg(F.count(F.lit(1)).alias("works"), F.array(*(
        F.struct(F.lit(a[1]).alias("signal_a"), F.lit(b[1]).alias("signal_b"), F.count_if(F.col(a[0]) & F.col(b[0])).alias("count"))
        for a, b in pairs)).alias("pairs"))
    return counts.select("works", F.inline("pairs")).select(
        "signal_a", "signal_b", "count", safe_rate(F.col("count"), F.col("works"), digits).alias("rate_pct"))


def state_signal_matrix(works: DataFrame | Cells, digits: int = 3) -> DataFrame:
    """Works raising each signal per state (null or empty state pooled as 'Unknown')."""
    measures = ["works", *SIGNAL_FLAGS]
    cells = _pooled(grouped(works, ["state"], measures), measures)
    return _per_signal(cells, "value", digits=digits).select(
        F.col("value").alias("state"), F.col("short").alias("signal"), "works", "count", "rate_pct")


def exposure_by_group(works: DataFrame | Cells, dimensions: Sequence[str] = ("state", "ida"), k: int = 15) -> DataFrame:
    """Per dimension, the ``k`` groups with most sanctioned money in HIGH/CRITICAL works."""
    money = ["high_critical_sanction", "high_critical_expenditure"]
    cells = grouped(works, dimensions, ["high_or_critical", *money, "high_critical_mean_risk"]).filter("high_or_critical > 0")
    order = Window.partitionBy("dimension").orderBy(F.desc("high_critical_sanction"), F.col("value").asc_nulls_last())
    return cells.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= k).select(
        "dimension", "value", F.col("high_or_critical").alias("high_critical_works"), *money,
        F.col("high_critical_mean_risk").alias("mean_risk"))


def high_risk_exposure_by_state(df: DataFrame) -> DataFrame:
    """Per state: works, works rated HIGH/CRITICAL by the rule score, their money and shares."""
    high = F.col("rule_risk_category").isin(HIGH_BANDS)
    agg = df.groupBy("state").agg(
        F.count(F.lit(1)).alias("works"),
        F.count_if(high).alias("high_rule_works"),
        F.coalesce(F.sum(F.when(high, F.col("sanction_amount"))), F.lit(0.0)).alias("high_rule_sanction"),
        F.coalesce(F.sum(F.when(high, F.col("total_expenditure"))), F.lit(0.0)).alias("high_rule_expenditure"))
    # Totals over the grouped rows (one per state), not over the works.
    all_money = F.sum("high_rule_sanction").over(Window.partitionBy())
    share = F.when(all_money > 0, F.round(F.col("high_rule_sanction") / all_money * 100, 2)).otherwise(F.lit(0.0))
    return agg.select("state", "works", "high_rule_works", "high_rule_sanction", "high_rule_expenditure",
                      safe_rate(F.col("high_rule_works"), F.col("works"), 2).alias("high_rule_rate_pct"),
                      share.alias("exposure_share_pct"))
