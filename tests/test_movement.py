"""Rule scores replayed at past dates."""

import datetime as dt
import os
import shutil

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from compare import compare
from risklens.operators.signals import RULE_WEIGHTS
from risklens.plans.movement import band_outcomes, compare_runs, risk_backtest, risk_movement
from risklens.plans.signals import financial_signals
from risklens.plans.stages import DEFAULT_AS_OF, rule_scored_as_known, rule_scored_works, rule_signals
from risklens.plans.store import is_written

DAY = dt.date(2024, 6, 30)


def run(spark, rows):
    """A rule run from (link_key, score, band, raised flags, is_open)."""
    flags = list(RULE_WEIGHTS)
    schema = ("link_key string, rule_risk_score double, rule_risk_category string, is_open boolean, is_completed boolean, "
              + ", ".join(f"{f} boolean" for f in flags))
    return spark.createDataFrame([(k, s, b, o, not o, *(f in raised for f in flags)) for k, s, b, raised, o in rows], schema)


@pytest.fixture(scope="module")
def runs(spark):
    over, late = "flag_disbursement_over_sanction", "flag_overdue_open_work"
    then = run(spark, [("a", 18.0, "LOW", [over], True), ("b", 30.0, "MEDIUM", [late], True), ("c", 60.0, "HIGH", [], True),
                       ("d", 5.0, "LOW", [], False), ("e", 1.0, "LOW", [], True)])
    later = run(spark, [("a", 36.0, "MEDIUM", [over, late], True), ("b", 2.0, "LOW", [], False), ("c", 61.0, "HIGH", [over], True),
                        ("d", 5.0, "LOW", [], False), ("e", 90.0, "CRITICAL", [late], True), ("f", 18.0, "LOW", [late, over], True)])
    return then, later


def test_movement_between_bands(runs):
    found = {r.link_key: (r.previous_category, r.current_category, r.movement, r.new_signals) for r in compare_runs(*runs).collect()}
    over, late = "flag_disbursement_over_sanction", "flag_overdue_open_work"
    assert found == {"a": ("LOW", "MEDIUM", "up", [late]), "b": ("MEDIUM", "LOW", "down", []), "c": ("HIGH", "HIGH", "same", [over]),
                     "d": ("LOW", "LOW", "same", []), "e": ("LOW", "CRITICAL", "up", [late]), "f": (None, "LOW", "new", [over, late])}


def test_outcomes_per_band(runs):
    found = {r.risk_category: tuple(r)[1:] for r in band_outcomes(*runs).collect()}
    assert found == {"LOW": (2, 0, 1, 0, 0.0, 0.0), "MEDIUM": (1, 1, 1, 0, 100.0, 0.0), "HIGH": (1, 0, 1, 1, 0.0, 100.0),
                     "CRITICAL": (0, 0, 0, 0, None, None), "ALL": (4, 1, 3, 1, 25.0, 100 / 3)}


def test_a_date_compared_with_itself_has_no_movement(spark, sf0001):
    same = risk_movement(spark, sf0001, DAY, DAY)
    assert same.count() > 0 and same.filter("movement <> 'same' or size(new_signals) > 0").count() == 0


def test_replay_equals_a_run_on_the_exports_of_that_day(spark, sf0001, tmp_path):
    """Later rows cut from the files give the scores that the replay gives."""
    for name in os.listdir(sf0001):
        table = pq.read_table(os.path.join(sf0001, name))
        if "extracted_at" in table.column_names:
            table = table.filter(pc.less(table["extracted_at"], pa.scalar(dt.datetime(2024, 7, 1), table["extracted_at"].type)))
        pq.write_table(table, tmp_path / name)
    columns = ["link_key", "rule_risk_score", "risk_explanation", "days_open_since_sanction"]
    want = [tuple(r) for r in rule_scored_works(spark, str(tmp_path), DAY).select(*columns).collect()]
    assert want and compare(rule_scored_as_known(spark, sf0001, DAY).select(*columns).collect(), want, columns) == []


def test_backtest_bands_add_up(spark, sf0001):
    rows = risk_backtest(spark, sf0001, [DAY]).collect()
    assert [r.as_of for r in rows] == [DAY] * 5
    for column in ("works", "completed_later", "not_overspent", "overspent_later"):
        figures = {r.risk_category: r[column] for r in rows}
        assert figures.pop("ALL") == sum(figures.values())


def test_signals_alone_need_no_master_works(spark, sf0001, tmp_path):
    """One signal links only what the rules look at, and gets the figures of the full run."""
    folder = str(shutil.copytree(sf0001, tmp_path / "exports"))
    financial_signals(spark, folder)
    assert not is_written(spark, "master-works", (folder, str(DEFAULT_AS_OF)))
    alone = rule_signals(spark, folder)
    assert not {"work_description", "work_text", "num_vendors"} & set(alone.columns)
    rows = alone.collect()
    full = [tuple(r) for r in rule_scored_works(spark, folder).select(*alone.columns).collect()]
    assert full and compare(rows, full, alone.columns) == []


def test_replayed_works_carry_no_descriptions(spark, sf0001):
    assert "work_description" not in rule_scored_as_known(spark, sf0001, DAY).columns
