"""Rule signals on rows built here, including nulls and ties."""

from risklens.operators.signals import explanation, primary_reason, rule_score

FLAGS = ("flag_disbursement_over_sanction boolean, flag_bad_dates boolean, flag_overdue_open_work boolean, "
         "flag_stalled_expenditure boolean, flag_duplicate_candidate boolean, flag_cost_outlier boolean, "
         "flag_duration_outlier boolean")


def test_rule_score_weights_counts_and_bands(spark):
    rows = [(True, True, True, True, True, True, True, 80.0, 10.0, 100.0),
            (True, False, True, False, False, False, False, 59.99, 60.0, 0.0),
            (None, None, None, None, None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, FLAGS + ", financial_risk_score double, execution_risk_score double, "
                                            "duplicate_risk_score double")
    got = rule_score(df).select("rule_risk_score", "signal_count", "independent_signal_count",
                                "rule_risk_category").collect()
    assert [tuple(r) for r in got] == [(100.0, 7, 2, "CRITICAL"), (36.0, 2, 1, "MEDIUM"), (0.0, 0, 0, "LOW")]


def test_primary_reason_ties_go_to_the_earlier_component(spark):
    rows = [(0.0, 0.0, 0.0), (10.0, 10.0, 5.0), (1.0, 2.0, 2.0), (None, None, 3.0)]
    df = spark.createDataFrame(rows, "financial_risk_score double, execution_risk_score double, "
                                     "duplicate_risk_score double")
    got = [r[0] for r in primary_reason(df).select("primary_risk_reason").collect()]
    assert got == ["Financial deviation / cost anomaly", "Financial deviation / cost anomaly",
                   "Execution delay / stalled spending", "Potential duplicate / similar work"]


def test_explanation_says_what_to_check(spark):
    cols = (FLAGS + ", overspend_pct double, days_open_since_sanction double, days_since_last_expenditure double, "
            "duplicate_group_count long, cost_peer_group_n long, days_sanction_to_complete double, "
            "data_quality_issue_count long")
    rows = [(True, True, True, True, True, False, False, 20.349, 12345.0, None, 3, 40, None, 2),
            (False, False, False, False, False, False, False, None, None, None, 1, 40, None, 0),
            (None, None, None, None, None, True, True, None, None, None, 1, 40, 900.0, 0)]
    got = [r[0] for r in explanation(spark.createDataFrame(rows, cols)).select("risk_explanation").collect()]
    assert got == ["paid 20.3% more than was sanctioned; not finished 12,345 days after sanction; last payment ? days ago; "
                   "3 works here share this description; 2 data faults, dates among them",
                   "nothing to check by the rules",
                   "cost unlike the 40 works of its category; took 900 days, unlike its category"]
