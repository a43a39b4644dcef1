"""Literal edge cases of the column parsers."""

import datetime as dt

from pyspark.sql import functions as F

from risklens.functions import (
    clean_text,
    financial_year_from_date,
    is_summary_serial,
    link_key,
    null_tokens,
    parse_bool,
    parse_money,
    parse_timestamp,
    risk_band,
    exp_severity,
)
from risklens.functions.parse import bare_date, date_tokens, plain_date, timestamp_from_tokens
from risklens.operators.cleaning import clean_export


def one_col(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_money_shapes(spark):
    values = ["₹ 1,25,000", "1,25,000", "Rs. 1,25,000", "Rs 125000", "Rs.125000", " 125000.50 ", "-1,000",
              "5d", "NaN", "--", "nil", "12O00", "", None, "1e5", "rs. 7"]
    got = one_col(spark, values, lambda c: parse_money(null_tokens(c)))
    assert got == [125000.0, 125000.0, 125000.0, 125000.0, 125000.0, 125000.5, -1000.0,
                   None, None, None, None, None, None, None, 100000.0, 7.0]


def test_date_shapes(spark):
    values = ["7/3/2025", "12/25/2025", "31/02/2025", "00-00-0000", "07-Dec-2025", "07-DEC-2025",
              "07-December-2025", "2025-12-07 00:00:00.000000", "07.12.2025", "2025-12-07 10:11:12.5",
              " 07-12-2025 ", "07-Sept-2025", "29/2/2024", "29/2/2023", "NA", None]
    got = one_col(spark, values, lambda c: parse_timestamp(null_tokens(c)))
    d = dt.datetime
    assert got == [d(2025, 3, 7), d(2025, 12, 25), None, None, d(2025, 12, 7), d(2025, 12, 7), d(2025, 12, 7),
                   d(2025, 12, 7), d(2025, 12, 7), d(2025, 12, 7, 10, 11, 12, 500000), d(2025, 12, 7), None,
                   d(2024, 2, 29), None, None, None]


def test_text_and_tokens(spark):
    values = ["  Road\t works  ", "a   b", "NA", "N/A", "null", "", " NA "]
    got = one_col(spark, values, lambda c: clean_text(null_tokens(c)))
    assert got == ["Road works", "a b", None, None, None, None, "NA"]


def test_booleans(spark):
    got = one_col(spark, ["False", "1", "Y", " true ", "x", None], parse_bool)
    assert got == [False, True, True, True, False, False]


def test_summary_serials(spark):
    got = one_col(spark, ["Grand Total", " sub total ", "SUBTOTAL", None, "17", "Total"], is_summary_serial)
    assert got == [True, True, True, False, False, True]


def test_financial_year(spark):
    got = one_col(spark, [dt.date(2025, 3, 31), dt.date(2025, 4, 1), dt.date(1999, 12, 1), None],
                  financial_year_from_date, "date")
    assert got == ["2024-25", "2025-26", "1999-00", None]


def test_link_key(spark):
    df = spark.createDataFrame([("Road A", "DC X"), (None, None), (None, "DC X"), ("Road A", None)], "w string, i string")
    got = [r[0] for r in df.select(link_key("w", "i")).collect()]
    assert got == ["road a|dc x", None, "|dc x", "road a|"]


def test_bands_and_severity(spark):
    got = one_col(spark, [0.0, 25.0, 25.01, 50.0, 75.0, 75.01, 100.0, None], risk_band, "double")
    assert got == ["LOW", "LOW", "MEDIUM", "MEDIUM", "HIGH", "CRITICAL", "CRITICAL", None]
    sev = one_col(spark, [None, -5.0, 0.0, 10.0, 1e9], lambda c: exp_severity(c, 10.0), "double")
    assert sev[0] == 0.0 and sev[1] == 0.0 and sev[2] == 0.0
    assert abs(sev[3] - 63.2120558828) < 1e-6 and sev[4] == 100.0


def test_clean_export_keeps_null_serial_and_drops_footers(spark):
    # Made-up export rows for the test: a footer, a null serial and a normal row.
    rows = [("Grand Total", None, None, None, None, "4,05,67,400"),
            (None, "Flood", "Flood 2023 in X", "Shri A", "07-Dec-2025", "1,000"),
            ("3.0", "Drought", " Drought  2024 ", "B", "2025-01-02", "Rs. 50")]
    df = spark.createDataFrame(rows, "sr_no string, calamity_type string, calamity_name string, mp string, "
                                     "date_of_consent string, consent_amount string")
    out = clean_export(df, "calamity_consent").collect()
    assert len(out) == 2
    assert out[0]["sr_no"] is None and out[0]["consent_amount"] == 1000.0
    assert out[1]["sr_no"] == 3.0 and out[1]["calamity_name"] == "Drought 2024"
    assert out[1]["date_of_consent"] == dt.datetime(2025, 1, 2)


def test_bare_dates_take_the_short_way_and_agree_with_the_long_one(spark):
    dates = ["7/3/2025", "07-03-2025", "7.3.2025", "2025-3-7", "2024-02-29"]
    others = ["12/25/2025", "2023-02-29", "31/02/2024", "00-00-0000", "7/3-2025", "2025", "2025-03", "7/3/2025 10:11:12", "7-Mar-2025", "", None]
    df = spark.createDataFrame([(t,) for t in dates + others], "t string")
    t = F.col("t")
    got = df.select("t", bare_date(t).alias("short"), timestamp_from_tokens(t, date_tokens(t)).alias("long")).collect()
    assert [r.t for r in got if r.short is not None] == dates
    assert all(r.short == r.long for r in got if r.short is not None)


def test_dates_with_times_and_named_months_take_the_short_way_too(spark):
    dates = ["7/3/2025", "7/3/2025 10:11:12", "07.03.2025 1:2:3.5", "2025-3-7 10:11:12.123456789", "7-Mar-2025", "07-MARCH-2025 1:2:3"]
    others = ["12/25/2025 1:2:3", "7-Mar-2025 10:11:12.5", "7-Foo-2025", "31-Feb-2025", "7/3/2025 10:11:60", "7/3/20255", "7 Mar 2025", None]
    t = F.col("t")
    got = spark.createDataFrame([(x,) for x in dates + others], "t string").select(
        "t", plain_date(t).alias("short"), timestamp_from_tokens(t, date_tokens(t)).alias("long")).collect()
    assert [r.t for r in got if r.short is not None] == dates
    assert all(r.short == r.long for r in got if r.short is not None)
