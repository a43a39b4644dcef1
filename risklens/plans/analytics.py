"""Analytics jobs over the scored works table: summaries, distributions, groups,
matrices, profiles, the review queue and the composite request bundles."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from risklens.operators import rollups as R
from risklens.operators import scope as Sc
from risklens.operators.stats import bucket_distribution as histograms, numeric_profile
from risklens.plans.stages import DEFAULT_AS_OF, scored_works, scored_works_once
from risklens.plans.store import written
from risklens.sources.sinks import stored

# The standing review of open road works: category ' ROADS ' (trimmed, any case),
# open works only, "road" in the text, at least one lakh sanctioned, risk 10 to 100.
OPEN_ROAD_WORKS = Sc.Scope(work_category=" ROADS ", completion="open", search="road",
                                   min_sanction=100000.0, min_risk=10.0, max_risk=100.0)
# Default look-up: the district-wide umbrella work and a uid that does not exist.
DETAIL_UIDS = ("mw000000000001", "no-such-work")
# Measures profiled by numeric_profile, in report order.
PROFILE_MEASURES = (
    "final_risk_score", "utilization_pct", "days_open_since_sanction", "days_since_last_expenditure",
    "days_sanction_to_complete", "days_rec_to_sanction", "confidence_score", "ml_anomaly_percentile",
    "priority_score", "sanction_amount", "total_expenditure",
)

# What a chart of exposure against risk needs of each sampled work.
SAMPLE_COLUMNS = ("work_uid", "sanction_amount", "total_expenditure", "final_risk_score", "priority_score",
                  "risk_category", "work_category", "state")


def _day_buckets(bounds, suffix="d"):
    """Day buckets [b_i, b_{i+1}) labelled 'a–cd' (c one below the next bound), last 'bd+'."""
    out = [(f"{lo}–{hi - 1}{suffix}", float(lo), float(hi)) for lo, hi in zip(bounds, bounds[1:])]
    return out + [(f"{bounds[-1]}{suffix}+", float(bounds[-1]), None)]


def _pct_buckets(bounds):
    out = [("<0%", None, 0.0)] + [(f"{lo}–{hi}%", float(lo), float(hi)) for lo, hi in zip(bounds, bounds[1:])]
    return out + [(f"{bounds[-1]}%+", float(bounds[-1]), None)]


def _count_buckets(last):
    return [(str(i), float(i), float(i + 1)) for i in range(last)] + [(f"{last}+", float(last), None)]


# Histogram bucket sets: measure -> (column, [(label, lower, upper)]).
BUCKET_SETS = {
    "risk_score": ("final_risk_score",
                   [(f"{i}–{i + 10}", float(i), None if i == 90 else float(i + 10)) for i in range(0, 100, 10)]),
    "utilization": ("utilization_pct", _pct_buckets([0, 25, 50, 75, 100, 125, 150, 200, 300])),
    "open_age": ("days_open_since_sanction", _day_buckets([0, 91, 181, 366, 731, 1096, 1826])),
    "expenditure_gap": ("days_since_last_expenditure", _day_buckets([0, 31, 91, 181, 366, 731])),
    "signal_count": ("signal_count", _count_buckets(7)),
}


def _histograms(scored: DataFrame) -> DataFrame:
    return histograms(scored, {m: c for m, (c, _) in BUCKET_SETS.items()}, {m: b for m, (_, b) in BUCKET_SETS.items()})


# Analytics that count works by groups: they share one table of cells in a request.
GROUP_VIEWS: dict[str, Callable[[DataFrame | R.Cells], DataFrame]] = {
    "portfolio_summary": R.summary,
    "risk_category_distribution": lambda works: R.band_distribution(works, "final_risk_score"),
    "risk_distribution_by_basis": R.bands_by_basis,
    "flag_summary": R.flag_summary,
    "group_risk_stats": R.group_risk_stats,
    "sector_stats": R.sector_stats,
    "time_by_financial_year": R.time_by_financial_year,
    "risk_financial": R.risk_financial,
    "financial_bands": R.financial_bands,
    "status_distribution": lambda works: R.value_shares(works, "work_status"),
    "quality_distribution": lambda works: R.value_shares(works, "data_quality_status"),
    "group_deep_stats": R.group_deep_stats,
    "time_by_calendar_year": R.time_by_calendar_year,
    "category_risk_matrix": R.category_risk_matrix,
    "status_risk_matrix": lambda works: R.pair_counts(works, "work_status", "risk_category"),
    "state_signal_matrix": R.state_signal_matrix,
    "exposure_by_group": R.exposure_by_group,
}
# All measures of a sampled work that the charts of a deep request compare.
DEEP_SAMPLE_COLUMNS = (
    "work_uid", "state", "work_category", "risk_category", "sanction_amount", "total_expenditure", "utilization_pct",
    "final_risk_score", "priority_score", "confidence_score", "ml_anomaly_percentile", "financial_risk_score",
    "execution_risk_score", "duplicate_risk_score", "data_integrity_risk_score", "days_open_since_sanction",
    "days_since_last_expenditure", "financial_exposure_percentile", "cost_robust_z", "duration_robust_z",
)
# The scores behind a work's risk.
COMPONENT_SCORES = ("final_risk_score", "rule_risk_score", "ml_anomaly_percentile", "financial_risk_score", "execution_risk_score",
                    "duplicate_risk_score", "data_integrity_risk_score", "priority_score", "confidence_score")
# What an overview page shows first; the deep request adds the others.
OVERVIEW = ("portfolio_summary", "risk_distribution_by_basis", "flag_summary", "group_risk_stats", "sector_stats",
            "time_by_financial_year", "risk_financial", "financial_bands", "status_distribution")


def portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures for the whole portfolio."""
    return R.summary(scored_works(spark, data_dir))


def filtered_summary(spark: SparkSession, data_dir: str, scope: Sc.Scope = OPEN_ROAD_WORKS) -> DataFrame:
    """Headline figures over a filtered scope (default: the open road works review)."""
    return R.summary(Sc.filter_scope(scored_works(spark, data_dir), scope))


def risk_category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Works per final risk band, all four bands, with the share of all works."""
    return R.band_distribution(scored_works(spark, data_dir), "final_risk_score")


def risk_distribution_by_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Works per band of the final score, the rule score and the model percentile."""
    return R.bands_by_basis(scored_works(spark, data_dir))


def flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rate of each review signal."""
    return R.flag_summary(scored_works(spark, data_dir))


def group_risk_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk and delivery statistics per state and per agency."""
    return R.group_risk_stats(scored_works(spark, data_dir))


def group_deep_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide statistics per state, agency and sector in one tagged pass."""
    return R.group_deep_stats(scored_works(spark, data_dir))


def sector_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics per work category including the median sanctioned cost."""
    return R.sector_stats(scored_works(spark, data_dir))


def time_by_financial_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Works, spending and risk per financial year."""
    return R.time_by_financial_year(scored_works(spark, data_dir))


def time_by_calendar_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Works, spending, risk and priority per calendar year of sanction, recommendation, completion."""
    return R.time_by_calendar_year(scored_works(spark, data_dir))


def category_risk_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Works per (category, band) for the twenty largest categories."""
    return R.category_risk_matrix(scored_works(spark, data_dir))


def status_risk_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Works per (recorded status, band)."""
    return R.pair_counts(scored_works(spark, data_dir), "work_status", "risk_category")


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of works per recorded status, unknown pooled."""
    return R.value_shares(scored_works(spark, data_dir), "work_status")


def quality_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of works per data-quality grade."""
    return R.value_shares(scored_works(spark, data_dir), "data_quality_status")


def financial_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Works, money and rates per sanctioned-amount band."""
    return R.financial_bands(scored_works(spark, data_dir))


def risk_financial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money, priority and completion per risk band."""
    return R.risk_financial(scored_works(spark, data_dir))


def signal_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Works raising both signals of every pair."""
    return R.signal_cooccurrence(scored_works(spark, data_dir))


def state_signal_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and signal: works raising it and the rate."""
    return R.state_signal_matrix(scored_works(spark, data_dir))


def exposure_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen states and agencies with most money in HIGH and CRITICAL works."""
    return R.exposure_by_group(scored_works(spark, data_dir))


def bucket_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled histograms of risk, utilisation, ages, payment gaps and signal counts."""
    return _histograms(scored_works(spark, data_dir))


def numeric_profile_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distribution profile of eleven work measures."""
    return numeric_profile(scored_works(spark, data_dir), PROFILE_MEASURES)


def numeric_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based profile of the same measures, for very large scopes."""
    return numeric_profile(scored_works(spark, data_dir), PROFILE_MEASURES, approx=True, digits=None)


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filterable values of seven dimensions."""
    return Sc.filter_options(scored_works_once(spark, data_dir))


def scope_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the scored works table can serve all analytics."""
    return Sc.scope_status(scored_works(spark, data_dir), DEFAULT_AS_OF)


def work_queue(spark: SparkSession, data_dir: str, sort: str = "sanction_amount", descending: bool = True,
               page: int = 3, page_size: int = 50) -> DataFrame:
    """A page of the review queue (default: third page of 50 by sanctioned amount, largest first)."""
    return Sc.work_queue(scored_works(spark, data_dir), sort, descending, page, page_size)


def filtered_work_queue(spark: SparkSession, data_dir: str,
                        scope: Sc.Scope = Sc.Scope(work_category=" ROADS ", completion="open", search="road", min_sanction=100000.0),
                        sort: str = "sanction_amount", descending: bool = True, page: int = 2, page_size: int = 20) -> DataFrame:
    """A page of the review queue for the works of one scope, with their explanations (default: open road works)."""
    return Sc.work_queue(Sc.filter_scope(scored_works(spark, data_dir), scope), sort, descending, page, page_size,
                         (*Sc.QUEUE_COLUMNS, "risk_explanation"))


def deep_sample(spark: SparkSession, data_dir: str, scope: Sc.Scope = Sc.Scope(completion="open"), n: int = 3500,
                seed: int = 42) -> DataFrame:
    """A repeatable sample of the works of one scope with every measure the charts compare (default: open works)."""
    return Sc.scatter_sample(Sc.filter_scope(scored_works_once(spark, data_dir), scope), n, seed, DEEP_SAMPLE_COLUMNS)


def scatter_sample(spark: SparkSession, data_dir: str, n: int = 3500, seed: int = 42) -> DataFrame:
    """A repeatable sample of works for exposure-against-risk charts."""
    return Sc.scatter_sample(scored_works_once(spark, data_dir), n, seed, SAMPLE_COLUMNS)


def geo_points(spark: SparkSession, data_dir: str, min_risk: float = 25.0) -> DataFrame:
    """Map points of works with valid coordinates and risk of at least ``min_risk``."""
    return Sc.geo_points(scored_works(spark, data_dir), min_risk)


def similar_works(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For every work, the ``n`` highest-priority similar works."""
    return Sc.similar_works(scored_works(spark, data_dir), n)


def work_detail(spark: SparkSession, data_dir: str, uids=DETAIL_UIDS) -> DataFrame:
    """Look up works by uid with their score components."""
    return Sc.work_detail(scored_works(spark, data_dir), uids)


def component_profiles(spark: SparkSession, data_dir: str, scope: Sc.Scope = Sc.Scope(completion="open")) -> DataFrame:
    """Distribution profile of the nine scores behind a work's risk, over one scope (default: open works)."""
    return numeric_profile(Sc.filter_scope(scored_works(spark, data_dir), scope), COMPONENT_SCORES)


def _row_views(works: DataFrame) -> dict[str, DataFrame]:
    """Analytics that look at single works."""
    profiles = stored(numeric_profile(works, list(dict.fromkeys([*PROFILE_MEASURES, *COMPONENT_SCORES]))), "profiles")
    return {
        "numeric_profile": profiles.filter(F.col("measure").isin(*PROFILE_MEASURES)),
        "component_profiles": profiles.filter(F.col("measure").isin(*COMPONENT_SCORES)),
        "bucket_distribution": _histograms(works),
        "signal_cooccurrence": R.signal_cooccurrence(works),
        "filter_options": Sc.filter_options(works),
        "deep_sample": Sc.scatter_sample(works, columns=DEEP_SAMPLE_COLUMNS),
    }


def _stacked(views: dict[str, DataFrame]) -> DataFrame:
    """All views as (result_set, row) with each row as JSON; nothing is collected."""
    parts = [df.select(F.lit(name).alias("result_set"), F.to_json(F.struct(*df.columns)).alias("row")) for name, df in views.items()]
    return reduce(DataFrame.union, parts)


def _scope(spark: SparkSession, data_dir: str, scope: Sc.Scope) -> DataFrame:
    """The works of ``scope``, filtered and written once for all views of a request."""
    return written(spark, "scope", (data_dir, scope), lambda: Sc.filter_scope(scored_works(spark, data_dir), scope))


def scope_analytics(spark: SparkSession, data_dir: str, scope: Sc.Scope = Sc.Scope()) -> DataFrame:
    """The overview of one scope: nine analytics, stacked as JSON rows."""
    cells = R.Cells(_scope(spark, data_dir, scope))
    return _stacked({name: GROUP_VIEWS[name](cells) for name in OVERVIEW})


def deep_analytics(spark: SparkSession, data_dir: str, scope: Sc.Scope = Sc.Scope()) -> DataFrame:
    """Every analytic that describes a scope, over the same works, stacked as JSON rows."""
    works = _scope(spark, data_dir, scope)
    cells = R.Cells(works)
    return _stacked({name: view(cells) for name, view in GROUP_VIEWS.items()} | _row_views(works))
