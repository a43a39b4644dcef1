"""Every job with a reference SQL statement returns the same rows as DuckDB."""

import os

import pytest

from compare import compare, duck_rows
from risklens.plans import cleaning, features, linking, signals
from risklens.plans.reference_sql import REFERENCE_SQL

JOBS = {
    **{n: getattr(cleaning, n) for n in ("clean_sanctioned_works", "clean_recommended_works", "clean_completed_works",
                                         "clean_work_expenditure", "clean_mp_allocation", "clean_calamity_consent",
                                         "parse_money_values", "parse_date_values")},
    **{n: getattr(linking, n) for n in ("expenditure_summary", "latest_sanction_per_work",
                                        "latest_recommendation_per_work", "latest_completion_per_work",
                                        "allocation_per_constituency", "join_key_audit", "linked_works")},
    **{n: getattr(features, n) for n in ("work_financial_metrics", "work_open_ages", "work_integrity_flags",
                                         "work_data_quality", "duplicate_work_groups", "stable_work_uid",
                                         "validate_unique_work_uid", "financial_year_label")},
    **{n: getattr(signals, n) for n in ("cost_peer_outliers", "duration_peer_outliers", "exposure_percentile",
                                        "financial_signals", "execution_signals", "duplicate_signals",
                                        "integrity_signals", "rule_score", "primary_risk_reason",
                                        "high_risk_exposure_by_state")},
}


def test_every_reference_statement_has_a_job():
    assert set(REFERENCE_SQL) == set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    cols, rows = duck_rows(data_dir, REFERENCE_SQL[name])
    got = JOBS[name](spark, data_dir)
    assert got.columns == cols
    assert compare(got.collect(), rows, cols) == []


def test_parsing_does_not_depend_on_the_session_time_zone(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    cols, rows = duck_rows(data_dir, REFERENCE_SQL["parse_date_values"])
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = JOBS["parse_date_values"](spark, data_dir).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert compare(got, rows, cols) == []
