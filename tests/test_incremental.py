"""Jobs fed by a stream of export files: any order, split or restart gives the batch result."""

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import compare
from risklens.plans.linking import expenditure_summary, latest_sanction_per_work
from risklens.plans.stages import cleaned
from risklens.streaming import cost_norms, expenditure_stream, sanctioned_snapshots


def rows(df):
    return [tuple(r) for r in df.collect()]


def hand_over(table, folder, name):
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


@pytest.fixture(scope="module")
def payments(sf0001):
    return pq.read_table(os.path.join(sf0001, "work_expenditure.parquet"))


@pytest.fixture(scope="module")
def sanctions(sf0001):
    return pq.read_table(os.path.join(sf0001, "sanctioned_works.parquet"))


def test_payment_stream_restarts_to_the_batch_result(spark, sf0001, payments, tmp_path):
    source, folder, half = str(tmp_path / "in"), str(tmp_path / "state"), payments.num_rows // 2
    assert expenditure_stream.payment_summary(spark, folder).count() == 0
    for name, part in (("b", payments.slice(half)), ("a", payments.slice(0, half)), ("c", payments.slice(0, 0))):
        hand_over(part, source, name)
        expenditure_stream.follow_payments(spark, source, folder)
    expenditure_stream.follow_payments(spark, source, folder)
    batch = expenditure_summary(spark, sf0001)
    found = expenditure_stream.payment_summary(spark, folder)
    assert compare(found.collect(), rows(batch.select(*found.columns)), found.columns) == []


def test_a_batch_that_runs_again_counts_once(spark, sf0001, tmp_path):
    batch, folder = cleaned(spark, sf0001, "work_expenditure"), str(tmp_path)
    expenditure_stream.append_totals(batch.filter("fund_disbursed_amount > 50000"), 0, folder)  # stopped half way
    expenditure_stream.append_totals(batch.filter("fund_disbursed_amount is null"), 1, folder)
    once = rows(expenditure_stream.payment_summary(spark, folder))
    expenditure_stream.append_totals(batch.filter("fund_disbursed_amount > 50000"), 0, folder)
    again = expenditure_stream.payment_summary(spark, folder)
    assert compare(again.collect(), once, again.columns) == []


def test_a_small_batch_writes_little(spark, sf0001, tmp_path):
    batch, folder = cleaned(spark, sf0001, "work_expenditure"), str(tmp_path)
    expenditure_stream.append_totals(batch, 0, folder)
    before = spark.read.parquet(f"{folder}/payments").count()
    expenditure_stream.append_totals(batch.limit(3), 1, folder)
    assert spark.read.parquet(f"{folder}/payments").count() - before <= 3


def test_running_stream_keeps_the_summary_current(spark, sf0001, payments, tmp_path):
    hand_over(payments, tmp_path / "in", "all")
    query = expenditure_stream.follow_payments(spark, str(tmp_path / "in"), str(tmp_path / "state"), interval="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert expenditure_stream.payment_summary(spark, str(tmp_path / "state")).count() == expenditure_summary(spark, sf0001).count()


def test_exports_in_any_order_give_the_same_current_works(spark, sf0001, sanctions, tmp_path):
    order = list(range(sanctions.num_rows))
    random.Random(1).shuffle(order)
    mixed = sanctions.take(pa.array(order))
    for name, steps in (("one", 1), ("many", 4)):
        size = -(-mixed.num_rows // steps)
        for i in range(steps):
            hand_over(mixed.slice(i * size, size), tmp_path / name, str(i))
            sanctioned_snapshots.follow_sanctions(spark, str(tmp_path / name), str(tmp_path / f"{name}-state"))
    one, many = (sanctioned_snapshots.current_works(spark, str(tmp_path / f"{n}-state")) for n in ("one", "many"))
    assert compare(many.collect(), rows(one), one.columns) == []
    assert one.count() == latest_sanction_per_work(spark, sf0001).count()


def test_an_early_row_that_arrives_late_is_merged(spark, tmp_path):
    schema = "work string, ida string, sanction_date timestamp_ntz, sanction_amount double, extracted_at timestamp_ntz"
    others = {c: F.lit(None).cast("string") for c in sanctioned_snapshots.CURRENT_COLUMNS[1:11]}
    day = lambda d, h=0: dt.datetime(2024, 5, d, h)
    exports = [[("a", "x", day(1), 5.0, day(20)), ("a", "x", day(1, 9), 1.0, day(20))], [("b", "x", day(1), 3.0, day(1)), ("a", "x", day(9), 9.0, day(2))]]
    for i, export in enumerate(exports):
        frame = spark.createDataFrame(export, schema)
        missing = {c: v for c, v in others.items() if c not in frame.columns}
        sanctioned_snapshots.append_newest(frame.withColumns({**missing, "recommended_date": F.lit(None).cast("timestamp_ntz")}), i, str(tmp_path))
    found = {r.link_key: (r.sanction_date, r.sanction_amount) for r in sanctioned_snapshots.current_works(spark, str(tmp_path)).collect()}
    # Of two rows of one moment, the one with the later time of day is the work's newest.
    assert found == {"a|x": (dt.date(2024, 5, 1), 1.0), "b|x": (dt.date(2024, 5, 1), 3.0)}


def check_norms(found, works):
    """``found`` against (category, month, amount) rows: exact figures, and quantiles within 1 % of the amounts."""
    months = {(c, m) for c, m, _ in works}
    assert {(r.work_category, r.export_month) for r in found} == months and len(found) == len(months)
    for r in found:
        so_far = sorted(a for c, m, a in works if c == r.work_category and m <= r.export_month)
        assert r.amounts == sum(c == r.work_category and m == r.export_month for c, m, _ in works)
        assert (r.amounts_to_date, r.min_to_date, r.max_to_date) == (len(so_far), so_far[0], so_far[-1])
        assert r.p25 <= r.median <= r.p75
        for value, q in ((r.p25, 0.25), (r.median, 0.5), (r.p75, 0.75)):
            places = [i for i, a in enumerate(so_far, 1) if a == value]
            assert min(abs(p - q * len(so_far)) for p in places) <= max(1, len(so_far) / 100)


def test_cost_norms_stay_within_their_error(spark, tmp_path):
    rng, works = random.Random(5), []
    for month in range(1, 7):
        for category, size in (("Roads", 2500), ("Water", 130), (None, 3)):
            works += [(category, dt.date(2024, month, 1), round(rng.lognormvariate(12, 1.5), rng.choice([-4, 0]))) for _ in range(size)]
    frame = spark.createDataFrame([(c, dt.datetime(m.year, m.month, rng.randint(1, 28)), a) for c, m, a in works],
                                  "work_category string, extracted_at timestamp_ntz, sanction_amount double")
    early = frame.filter("extracted_at < timestamp_ntz'2024-04-01'")
    cost_norms.append_months(early, 0, str(tmp_path))
    before = rows(cost_norms.cost_norms(spark, str(tmp_path)))
    late = frame.filter("extracted_at >= timestamp_ntz'2024-04-01'")
    for batch, part in ((0, early), (1, frame.limit(0)), (2, late)):  # the first batch runs again
        cost_norms.append_months(part, batch, str(tmp_path))
    found = cost_norms.cost_norms(spark, str(tmp_path)).collect()
    check_norms(found, works)
    assert set(before) <= {tuple(r) for r in found}


def test_cost_norms_of_the_stored_exports(spark, sf001):
    amounts = cleaned(spark, sf001, "sanctioned_works").filter("sanction_amount is not null")
    works = rows(amounts.select("work_category", F.trunc(F.col("extracted_at").cast("date"), "month"), "sanction_amount"))
    check_norms(cost_norms.sector_cost_norms(spark, sf001).collect(), works)
