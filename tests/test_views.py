"""Scoring laws and review views on the smallest tables, checked against brute force."""

import json
import shutil

import pandas as pd
import pytest
from risklens.operators.iforest import ForestParams
from risklens.operators.scoring import final_scores
from risklens.plans import analytics, scoring
from risklens.plans.stages import DEFAULT_AS_OF, rule_scored_works, scored_works
from risklens.plans.store import is_written


@pytest.fixture(scope="module")
def scored(spark, sf0001):
    return scored_works(spark, sf0001)


@pytest.fixture(scope="module")
def pdf(scored):
    return scored.toPandas()


def test_scores_in_range_and_priority_laws(pdf):
    for c in ("final_risk_score", "priority_score", "confidence_score", "ml_anomaly_percentile", "rule_risk_score"):
        assert pdf[c].between(0, 100).all(), c
    assert (pdf["priority_score"] <= pdf["final_risk_score"] + 1e-9).all()
    assert (pdf.loc[pdf["final_risk_score"] == 0, "priority_score"] == 0).all()
    assert pdf["work_uid"].is_unique


def test_priority_rank_is_competition_rank(pdf):
    expect = pdf["priority_score"].rank(method="min", ascending=False).astype(int)
    assert (pdf["priority_rank"] == expect).all()


def test_work_queue_page(spark, sf0001, pdf):
    page = analytics.work_queue(spark, sf0001, "sanction_amount", True, 2, 7).toPandas()
    ordered = pdf.sort_values(["sanction_amount", "work_uid"], ascending=[False, True], na_position="last")
    assert list(page["work_uid"]) == list(ordered["work_uid"].iloc[7:14])
    assert (page["total"] == len(pdf)).all() and (page["total_pages"] == -(-len(pdf) // 7)).all()
    with pytest.raises(ValueError):
        analytics.work_queue(spark, sf0001, "work", True, 1, 10)


def test_scatter_sample_is_repeatable_and_exact(spark, sf0001, pdf):
    a = analytics.scatter_sample(spark, sf0001, n=50).toPandas()
    b = analytics.scatter_sample(spark, sf0001, n=50).toPandas()
    assert len(a) == 50 and a["work_uid"].is_unique and list(a["work_uid"]) == list(b["work_uid"])
    assert len(analytics.scatter_sample(spark, sf0001, n=10**6).toPandas()) == len(pdf)


def test_similar_works_brute_force(spark, sf0001, pdf):
    got = analytics.similar_works(spark, sf0001, n=3).toPandas()
    keys = ["state", "ida", "constituency", "work_category"]
    expect = []
    for _, p in pdf.iterrows():
        used = [k for k in keys if isinstance(p[k], str) and p[k] != ""]
        if not used:
            continue
        cand = pdf[(pdf["work_uid"] != p["work_uid"])]
        for k in used:
            cand = cand[cand[k] == p[k]]
        cand = cand.sort_values(["priority_score", "work_uid"], ascending=[False, True], na_position="last").head(3)
        expect += [(p["work_uid"], i + 1, u) for i, u in enumerate(cand["work_uid"])]
    assert sorted(zip(got["work_uid"], got["rank"], got["similar_uid"])) == sorted(expect)


def test_cooccurrence_diagonal_equals_flag_counts(spark, sf0001):
    co = analytics.signal_cooccurrence(spark, sf0001).toPandas()
    flags = analytics.flag_summary(spark, sf0001).toPandas()
    diag = co[co["signal_a"] == co["signal_b"]]["count"].tolist()
    assert diag == flags["count"].tolist()
    assert len(co) == 28


def test_histograms_cover_finite_values(spark, sf0001, pdf):
    h = analytics.bucket_distribution(spark, sf0001).toPandas()
    risk = h[h["measure"] == "risk_score"]
    assert len(risk) == 10 and risk["count"].sum() == pdf["final_risk_score"].notna().sum()
    assert h.groupby("measure").size().to_dict() == {"risk_score": 10, "utilization": 10, "open_age": 7,
                                                     "expenditure_gap": 6, "signal_count": 8}


def test_score_report_and_ranges(spark, sf0001):
    assert all(r["passed"] for r in scoring.validate_score_ranges(spark, sf0001).collect())
    report = scoring.score_run_report(spark, sf0001).toPandas()
    assert set(report["score"]) >= {"final_risk_score", "risk_category"}


def test_publish_and_ordered_export(spark, sf0001, pdf, tmp_path):
    report = scoring.publish_works_table(spark, sf0001, folder=str(tmp_path)).first()
    assert report["passed"] and report["written_rows"] == len(pdf) and report["missing_required"] == []
    export = scoring.ordered_risk_export(spark, sf0001).toPandas().sort_values("export_position")
    assert list(export["export_position"]) == list(range(1, len(pdf) + 1))
    expect = pdf.sort_values(["priority_score", "final_risk_score", "sanction_amount", "work_uid"],
                             ascending=[False, False, False, True], na_position="last")
    assert list(export["work_uid"]) == list(expect["work_uid"])


def test_approximate_profile_laws(spark, sf0001, pdf):
    approx = {r["measure"]: r for r in analytics.numeric_profile_approx(spark, sf0001).collect()}
    for measure in ("final_risk_score", "sanction_amount", "utilization_pct"):
        xs = pdf[measure].dropna()
        xs = xs[abs(xs) != float("inf")].sort_values().to_numpy()
        row = approx[measure]
        assert row["count"] == len(xs)
        assert row["mean"] == pytest.approx(xs.mean(), rel=1e-9)
        for name, q in (("p10", 0.1), ("median", 0.5), ("p90", 0.9)):
            v = row[name]
            assert v in set(xs)
            lo, hi = (xs < v).sum(), (xs <= v).sum()
            assert lo - 0.01 * len(xs) <= q * len(xs) <= hi + 0.01 * len(xs)


def test_approximate_cost_outliers_use_member_statistics(spark, sf0001):
    from risklens.plans import signals

    exact = {r["link_key"]: r for r in signals.cost_peer_outliers(spark, sf0001).collect()}
    approx = {r["link_key"]: r for r in signals.approx_cost_peer_outliers(spark, sf0001).collect()}
    assert exact.keys() == approx.keys()
    assert all(exact[k]["cost_peer_group_n"] == approx[k]["cost_peer_group_n"] for k in exact)
    zero_exact = {k for k, r in exact.items() if r["cost_robust_z"] == 0.0 and r["cost_peer_group_n"] < 8}
    assert all(approx[k]["cost_robust_z"] == 0.0 for k in zero_exact)


def test_final_scores_follow_their_formulas(pdf):
    parts = {"ml_anomaly_percentile": 0.35, "financial_risk_score": 0.30, "execution_risk_score": 0.25,
             "duplicate_risk_score": 0.10}
    known = pdf[list(parts)].notna() * pd.Series(parts)
    risk = (pdf[list(parts)].fillna(0) * pd.Series(parts)).sum(axis=1) / known.sum(axis=1)
    assert (risk - pdf["final_risk_score"]).abs().max() < 0.0051
    priority = (pdf["final_risk_score"] * (0.5 + pdf["financial_exposure_percentile"].fillna(0) / 200)
                * (0.7 + 0.003 * pdf["confidence_score"]))
    assert (priority - pdf["priority_score"]).abs().max() < 0.0051
    # A larger raw anomaly never has a smaller percentile.
    assert pdf.sort_values("ml_raw_anomaly_score")["ml_anomaly_percentile"].is_monotonic_increasing


def test_ranking_moves_no_texts(spark, sf0001, scored):
    """The wide rows meet the finished scores in one join; ranks and percentiles are looked up without them."""
    rules = rule_scored_works(spark, sf0001)
    anomalies = scored.select("link_key", "ml_anomaly_percentile", "ml_raw_anomaly_score")
    out = final_scores(rules, anomalies, ["sanction_amount", "overrun_pct"])
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    spread = [line for line in plan.splitlines() if "xxhash64(" in line]
    assert spread and not any("work_description" in line for line in spread)
    assert out.count() == rules.count() and set(rules.columns) < set(out.columns)


def test_evidence_holds_the_terms_of_each_score(pdf):
    for work, text in zip(pdf.to_dict("records"), pdf["evidence_json"]):
        found = json.loads(text)
        assert list(found) == ["financial", "execution", "duplicate", "integrity", "model"]
        terms = found["financial"]["terms"]
        score = 0.6 * terms["financial_overspend_severity"] + 0.4 * terms["cost_outlier_score"]
        assert found["financial"]["score"] == work["financial_risk_score"] == pytest.approx(score, abs=0.0051)
        assert found["integrity"]["weight"] is None and found["model"]["weight"] == 0.35


def test_deep_analytics_agrees_with_the_single_jobs(spark, sf0001):
    """Each result set equals its stand-alone job, which reads the works themselves."""
    found = analytics.deep_analytics(spark, sf0001).toPandas().groupby("result_set")["row"].apply(list)
    everything = analytics.Sc.Scope()
    alone = {name: view(scored_works(spark, sf0001)) for name, view in analytics.GROUP_VIEWS.items()} | {
        "numeric_profile": analytics.numeric_profile_exact(spark, sf0001), "signal_cooccurrence": analytics.signal_cooccurrence(spark, sf0001),
        "component_profiles": analytics.component_profiles(spark, sf0001, everything), "filter_options": analytics.filter_options(spark, sf0001),
        "bucket_distribution": analytics.bucket_distribution(spark, sf0001), "deep_sample": analytics.deep_sample(spark, sf0001, everything)}

    def plain(rows):
        rounded = lambda v: round(v, 6) if isinstance(v, float) else v
        return sorted(str(sorted((k, rounded(v)) for k, v in json.loads(r).items())) for r in rows)

    assert set(found.index) == set(alone)
    for name, df in alone.items():
        assert plain(found[name]) == plain(df.toJSON().collect()), name
    overview = analytics.scope_analytics(spark, sf0001).groupBy("result_set").count().collect()
    assert {r.result_set: r["count"] for r in overview} == {name: len(found[name]) for name in analytics.OVERVIEW}


def test_group_stats_match_pandas(spark, sf0001, pdf):
    got = analytics.group_risk_stats(spark, sf0001).toPandas()
    for dim in ("state", "ida"):
        part = got[got["dimension"] == dim].set_index("value")
        for value, grp in pdf.groupby(pdf[dim].fillna("<null>"), dropna=False):
            row = part.loc[None if value == "<null>" else value]
            assert row["works"] == len(grp)
            assert row["median_risk"] == pytest.approx(grp["final_risk_score"].median())
            assert row["sanctioned_amount"] == pytest.approx(grp["sanction_amount"].fillna(0).sum())
            high = grp["risk_category"].isin(["HIGH", "CRITICAL"]).sum()
            assert row["high_or_critical_rate_pct"] == pytest.approx(high / len(grp) * 100)
    sectors = analytics.sector_stats(spark, sf0001).toPandas()
    for _, row in sectors.iterrows():
        grp = pdf[pdf["work_category"].isna()] if row["work_category"] is None else \
            pdf[pdf["work_category"] == row["work_category"]]
        expect = grp["sanction_amount"].median()
        assert (pd.isna(row["median_cost"]) and pd.isna(expect)) or row["median_cost"] == pytest.approx(expect)


def test_a_sample_alone_writes_no_scored_works(spark, sf0001, tmp_path):
    """A view that reads the works once gets the same rows whether or not they are written."""
    folder = str(shutil.copytree(sf0001, tmp_path / "exports"))
    alone = sorted(map(tuple, analytics.deep_sample(spark, folder).collect()))
    params = ForestParams()
    assert not is_written(spark, "scored-works", (folder, str(DEFAULT_AS_OF), params.trees, params.max_sample, params.seed))
    scored_works(spark, folder)
    assert alone and alone == sorted(map(tuple, analytics.deep_sample(spark, folder).collect()))
