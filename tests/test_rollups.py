"""Rollups on a small scored table built here, with odd rows: null and empty
groups, null bands, null completion, negative and missing amounts, repeats."""

import pytest

from risklens.operators import rollups as R

COLUMNS = ("work_uid string, state string, ida string, constituency string, work_category string, "
           "work_status string, risk_category string, final_risk_score double, priority_score double, "
           "sanction_amount double, total_expenditure double, is_completed boolean, "
           "flag_disbursement_over_sanction boolean, flag_overdue_open_work boolean, flag_stalled_expenditure boolean, "
           "flag_duplicate_candidate boolean, flag_cost_outlier boolean, flag_duration_outlier boolean, "
           "flag_bad_dates boolean, is_duplicate_candidate boolean, independent_signal_count long")


def row(uid, state, ida, cat, status, band, risk, prio, amount, spent, done, flags=(False,) * 7, cons="C1"):
    return (uid, state, ida, cons, cat, status, band, risk, prio, amount, spent, done, *flags, flags[3], 1)


@pytest.fixture(scope="module")
def works(spark):
    t = True
    rows = [
        row("a", "S1", "D1", "Roads", "Open", "HIGH", 60.0, 50.0, 150000.0, 90000.0, False, (t, t, False, False, False, False, t)),
        row("b", "S1", "D1", "Roads", "Open", "CRITICAL", 80.0, 70.0, 99999.99, 120000.0, True, (t, False, t, t, False, False, False)),
        row("c", "S2", "D2", "Water", "", "LOW", 10.0, 5.0, 1e7, 0.0, None),
        row("d", None, "D2", "Water", None, None, None, None, None, None, False),
        row("e", "", "D3", None, "Closed", "MEDIUM", 40.0, 30.0, -5.0, 10.0, True, (False,) * 6 + (t,)),
        row("e2", "", "D3", None, "Closed", "MEDIUM", 40.0, 30.0, -5.0, 10.0, True, (False,) * 6 + (t,)),
        row("f", "S2", "D2", "Parks", "Open", "HIGH", 70.0, 70.0, 5e7, 1e6, False),
    ]
    return spark.createDataFrame(rows, COLUMNS)


def test_band_distribution_zero_fills_and_counts_nulls_in_denominator(works):
    got = {r["risk_category"]: (r["works"], r["pct"]) for r in R.band_distribution(works, "final_risk_score").collect()}
    assert got == {"LOW": (1, 100 / 7), "MEDIUM": (2, 200 / 7), "HIGH": (2, 200 / 7), "CRITICAL": (1, 100 / 7)}


def test_value_shares_pool_unknown(works):
    got = {r["work_status"]: (r["works"], r["share_pct"]) for r in R.value_shares(works, "work_status").collect()}
    assert got == {"Open": (3, 42.857), "Unknown": (2, 28.571), "Closed": (2, 28.571)}


def test_state_signal_matrix_pools_blank_states(works):
    got = {(r["state"], r["signal"]): (r["works"], r["count"]) for r in R.state_signal_matrix(works).collect()}
    assert len(got) == 3 * 7
    assert got[("Unknown", "Bad dates")] == (3, 2)
    assert got[("S1", "Over sanction")] == (2, 2)


def test_financial_bands_edges(works):
    got = {r["band"]: r for r in R.financial_bands(works).collect()}
    assert len(got) == 9
    assert got["< ₹1 L"]["works"] == 1 and got["₹1–5 L"]["works"] == 1
    assert got["₹1–2 Cr"]["works"] == 1 and got["₹5 Cr+"]["works"] == 1
    assert sum(r["works"] for r in got.values()) == 4
    assert got["₹2–5 Cr"]["works"] == 0 and got["₹2–5 Cr"]["utilization_pct"] == 0.0
    assert got["₹1–5 L"]["utilization_pct"] == 60.0 and got["₹1–5 L"]["share_pct"] == 14.286


def test_exposure_ties_and_null_last(works):
    out = R.exposure_by_group(works, ("state",), k=2).collect()
    assert [r["value"] for r in out if r["dimension"] == "state"] == ["S2", "S1"]


def test_category_matrix_top_k_tie_break(works):
    out = R.category_risk_matrix(works, k=2).collect()
    assert {r["work_category"] for r in out} == {"Roads", "Water"}


def test_null_profile_and_stored_categories(spark, works):
    from risklens.operators.stats import null_profile

    prof = {r["measure"]: r for r in null_profile(works, ["final_risk_score", "sanction_amount"]).collect()}
    assert prof["final_risk_score"]["count"] == 7 and prof["final_risk_score"]["nulls"] == 1
    assert prof["final_risk_score"]["median"] == 50.0 and prof["final_risk_score"]["max"] == 80.0
    cats = {r["risk_category"]: (r["count"], r["pct"]) for r in R.stored_category_distribution(works).collect()}
    assert cats == {"HIGH": (2, 28.57), "CRITICAL": (1, 14.29), "LOW": (1, 14.29), "MEDIUM": (2, 28.57)}


def test_deep_stats_count_every_signal(works):
    got = {(r["dimension"], r["value"]): r for r in R.group_deep_stats(works).collect()}
    roads = got["work_category", "Roads"]
    assert (roads["works"], roads["disbursement_over_sanction"], roads["stalled_expenditure"], roads["bad_dates"]) == (2, 2, 1, 1)
    assert (roads["bad_dates_rate_pct"], roads["median_risk"], roads["median_priority"]) == (50.0, 70.0, 60.0)
    assert got["state", None]["works"] == 1 and got["ida", "D2"]["works"] == 3


def test_score_ranges_count_only_non_null_out_of_range(spark):
    from risklens.operators.checks import require_ranges, score_ranges

    df = spark.createDataFrame([(101.0, 50.0, -0.5, None), (None, 0.0, 100.0, 100.0)],
                               "ml_anomaly_percentile double, final_risk_score double, priority_score double, "
                               "confidence_score double")
    got = {r["column_name"]: (r["invalid"], r["passed"]) for r in score_ranges(df).collect()}
    assert got == {"ml_anomaly_percentile": (1, False), "final_risk_score": (0, True),
                   "priority_score": (1, False), "confidence_score": (0, True)}
    with pytest.raises(ValueError):
        require_ranges(score_ranges(df))
