"""Round trips: amounts and dates written in every accepted export style parse back."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from risklens.functions import null_tokens, parse_money, parse_timestamp

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
FULL_MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August", "September", "October",
               "November", "December"]


def indian_grouping(n: int) -> str:
    """12345678 -> '1,23,45,678' (last three digits, then pairs)."""
    s = str(n)
    if len(s) <= 3:
        return s
    head, tail = s[:-3], s[-3:]
    pairs = []
    while len(head) > 2:
        pairs.insert(0, head[-2:])
        head = head[:-2]
    return ",".join([head, *pairs, tail])


def money_styles(paise: int) -> list[str]:
    sign = "-" if paise < 0 else ""
    rupees, rest = divmod(abs(paise), 100)
    plain = f"{rupees}.{rest:02d}" if rest else str(rupees)
    grouped = indian_grouping(rupees) + (f".{rest:02d}" if rest else "")
    return [f"{sign}{plain}", f"{sign}{grouped}", f"₹ {sign}{grouped}", f"Rs. {sign}{grouped}",
            f"Rs {sign}{plain}", f"Rs.{sign}{plain}", f"  {sign}{grouped} ", f"rs.{sign}{grouped}"]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=-10**12, max_value=10**12), min_size=1, max_size=40))
def test_money_round_trip(spark, amounts):
    rows = [(text, a / 100) for a in amounts for text in money_styles(a)]
    df = spark.createDataFrame(rows, "text string, expect double")
    got = df.select("expect", parse_money(null_tokens("text")).alias("got")).collect()
    assert all(r["got"] == r["expect"] for r in got), [r for r in got if r["got"] != r["expect"]][:3]


def date_styles(d: dt.datetime) -> list[str]:
    day, mon, year = d.day, d.month, d.year
    hms = f"{d.hour:02d}:{d.minute:02d}:{d.second:02d}"
    micro = f".{d.microsecond:06d}"
    out = [f"{day:02d}/{mon:02d}/{year}", f"{day}-{mon}-{year}", f"{day:02d}.{mon:02d}.{year}",
           f"{year}-{mon:02d}-{day:02d}", f"{day:02d}-{MONTHS[mon - 1]}-{year}",
           f"{day}-{MONTHS[mon - 1].upper()}-{year}", f"{day:02d}-{FULL_MONTHS[mon - 1]}-{year}"]
    timed = [f"{day:02d}/{mon:02d}/{year} {hms}", f"{year}-{mon:02d}-{day:02d} {hms}",
             f"{day:02d}-{MONTHS[mon - 1]}-{year} {hms}"]
    fractional = [f"{year}-{mon:02d}-{day:02d} {hms}{micro}", f"{day:02d}-{mon:02d}-{year} {hms}{micro}"]
    midnight = d.replace(hour=0, minute=0, second=0, microsecond=0)
    return ([(s, midnight) for s in out] + [(s, d.replace(microsecond=0)) for s in timed]
            + [(s, d) for s in fractional])


@settings(max_examples=5, deadline=None)
@given(st.lists(st.datetimes(min_value=dt.datetime(1000, 1, 1), max_value=dt.datetime(9999, 12, 31)),
                min_size=1, max_size=30))
def test_date_round_trip(spark, stamps):
    rows = [(text, expect) for d in stamps for text, expect in date_styles(d)]
    df = spark.createDataFrame(rows, "text string, expect timestamp_ntz")
    got = df.select("text", "expect", parse_timestamp(F.col("text")).alias("got")).collect()
    bad = [r for r in got if r["got"] != r["expect"]]
    assert not bad, bad[:3]


def test_month_first_only_when_day_first_is_impossible(spark):
    df = spark.createDataFrame([("03/04/2025",), ("04/13/2025",), ("13/04/2025",)], "text string")
    got = [r[0] for r in df.select(parse_timestamp("text")).collect()]
    assert got == [dt.datetime(2025, 4, 3), dt.datetime(2025, 4, 13), dt.datetime(2025, 4, 13)]
