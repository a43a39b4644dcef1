"""Parsers for the text that raw exports carry: money, numbers, dates, booleans.

Each parser is a guarded column expression: text that does not fit gives null,
never an error, so one bad field cannot fail a job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from risklens.functions.text import _col, utrim

# A signed decimal number with an optional exponent (no NaN, no infinity, no suffix).
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Words read as true by boolean flags; anything else, null included, is false.
TRUE_WORDS = ["true", "1", "yes", "y", "t"]

# Month names accepted in d-Mon-yyyy and d-Month-yyyy dates, January first.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
MONTH_NAMES = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]

_TIME = r"(?: [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}(?:\.[0-9]{1,9})?)?"
_TIME_NO_FRACTION = r"(?: [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})?"

# Whole-text shapes, tried in this order. Day-first numeric dates (one separator
# used twice) come before year-first and before the month-first fallback, so
# 7/3/2025 is 7 March and 12/25/2025 falls back to 25 December.
DAY_FIRST = r"^[0-9]{1,2}([/.-])[0-9]{1,2}\1[0-9]{4}" + _TIME + "$"
YEAR_FIRST = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}" + _TIME + "$"
MONTH_FIRST = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}" + _TIME + "$"
NAMED_MONTH = r"^[0-9]{1,2}-[A-Za-z]+-[0-9]{4}" + _TIME_NO_FRACTION + "$"
_TOKEN_SPLIT = r"[^0-9A-Za-z]+"

# Dates without a time of day, the usual case, and those day-first ones that have ten characters.
_BARE_DAY_FIRST = r"^([0-9]{1,2})([/.-])([0-9]{1,2})\2([0-9]{4})$"
_BARE_YEAR_FIRST = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
_TEN_DAY_FIRST = r"^[0-9]{2}([/.-])[0-9]{2}\1[0-9]{4}$"
# Starts of other day-first dates, which are turned round to year first.
_DAY_FIRST_START = r"^([0-9]{1,2})([/.-])([0-9]{1,2})\2([0-9]{4})(?![0-9])"
_NAMED_START = r"^([0-9]{1,2})-[A-Za-z]+-([0-9]{4})"
_MONTH_NUMBERS = {name: i for names in (MONTH_ABBREVIATIONS, MONTH_NAMES) for i, name in enumerate(names, 1)}


def number_from_trimmed(t: Column) -> Column:
    """Trimmed decimal text as double, else null."""
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_number(c: Column | str) -> Column:
    """Trimmed decimal text as double, else null (``'5d'`` and ``'NaN'`` included)."""
    return number_from_trimmed(utrim(c))


def money_text(c: Column | str) -> Column:
    """Money text reduced to a bare number text: no '₹', leading 'Rs'/'Rs.' or commas, trimmed."""
    t = utrim(F.replace(_col(c), F.lit("₹"), F.lit("")))
    t = F.when(t.startswith("R") | t.startswith("r"), F.regexp_replace(t, r"(?i)^rs\.?", "")).otherwise(t)
    return utrim(F.replace(t, F.lit(","), F.lit("")))


def parse_money(c: Column | str) -> Column:
    """Money text as double: drops every '₹', a leading 'Rs'/'Rs.' (any case) and commas."""
    return number_from_trimmed(money_text(c))


def parse_bool(c: Column | str) -> Column:
    """True for the words in :data:`TRUE_WORDS` (trimmed, any case); else false."""
    return F.coalesce(F.lower(utrim(_col(c).cast("string"))).isin(TRUE_WORDS), F.lit(False))


def to_int_nullable(c: Column | str) -> Column:
    """Round half-even to a long; null for null, NaN or infinity."""
    c = _col(c).cast("double")
    finite = c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    return F.when(finite, F.bround(c).cast("long"))


def _stamp(tokens: Column, year: int, month: Column | int, day: int) -> Column:
    """Timestamp from split tokens (1-based positions); time tokens follow the date."""
    def tok(i: int) -> Column:
        return F.try_element_at(tokens, F.lit(i))

    def num(i: int) -> Column:
        return F.coalesce(tok(i).cast("int"), F.lit(0))

    month_col = tok(month).cast("int") if isinstance(month, int) else month
    fraction = F.rpad(F.substring(F.coalesce(tok(7), F.lit("")), 1, 6), 6, "0")
    secs = F.concat(num(6).cast("string"), F.lit("."), fraction).cast("decimal(16,6)")
    return F.try_make_timestamp_ntz(tok(year).cast("int"), month_col, tok(day).cast("int"), num(4), num(5), secs)


def _month_number(name: Column) -> Column:
    lowered = F.lower(name)
    abbreviations = F.array(*[F.lit(x) for x in MONTH_ABBREVIATIONS])
    names = F.array(*[F.lit(x) for x in MONTH_NAMES])
    return F.coalesce(F.nullif(F.array_position(abbreviations, lowered), F.lit(0)),
                      F.nullif(F.array_position(names, lowered), F.lit(0))).cast("int")


def bare_date(text: Column) -> Column:
    """Trimmed d/m/y, d-m-y, d.m.y or y-m-d text without a time as ``timestamp_ntz``; null for all else."""
    turned = F.concat(F.substring(text, 7, 4), F.lit("-"), F.substring(text, 4, 2), F.lit("-"), F.substring(text, 1, 2))
    return (F.when(text.rlike(_BARE_YEAR_FIRST), text.try_cast("timestamp_ntz"))
            .when(text.rlike(_TEN_DAY_FIRST), turned.try_cast("timestamp_ntz"))
            .when(text.rlike(_BARE_DAY_FIRST), F.regexp_replace(text, _BARE_DAY_FIRST, "$4-$3-$1").try_cast("timestamp_ntz")))


def plain_date(text: Column) -> Column:
    """Trimmed date text as ``timestamp_ntz`` where its first fitting shape holds a real date; null for all else.

    A date that isn't year first is turned round, which a cast then reads. A null leaves the
    text to :func:`timestamp_from_tokens`, which also tries the other shapes but
    takes several times as long.
    """
    months = F.create_map(*[F.lit(x) for pair in _MONTH_NUMBERS.items() for x in pair])
    name = F.lower(F.substring_index(F.substring_index(text, "-", 2), "-", -1))
    year_month = F.concat(F.lit("$2-"), F.try_element_at(months, name).cast("string"), F.lit("-$1"))
    iso = F.when(text.rlike(NAMED_MONTH), F.regexp_replace(text, F.lit(_NAMED_START), year_month)).otherwise(
        F.regexp_replace(text, _DAY_FIRST_START, "$4-$3-$1"))
    longer = F.when(iso.rlike(YEAR_FIRST), iso.try_cast("timestamp_ntz"))
    return (F.when(text.rlike(YEAR_FIRST), text.try_cast("timestamp_ntz"))
            .when(text.rlike("[ A-Za-z]"), longer).otherwise(bare_date(text)))


def date_tokens(text: Column) -> Column:
    """Digit and letter runs of a trimmed date text, for :func:`timestamp_from_tokens`."""
    return F.split(text, _TOKEN_SPLIT)


def timestamp_from_tokens(text: Column, tokens: Column) -> Column:
    """Parse trimmed date text whose tokens are already split (see :func:`parse_timestamp`).

    Taking both as inputs lets a projection compute them once per row; the shape
    tests and token look-ups below then read plain columns.
    """
    return F.coalesce(
        F.when(text.rlike(DAY_FIRST), _stamp(tokens, 3, 2, 1)),
        F.when(text.rlike(YEAR_FIRST), _stamp(tokens, 1, 2, 3)),
        F.when(text.rlike(MONTH_FIRST), _stamp(tokens, 3, 1, 2)),
        F.when(text.rlike(NAMED_MONTH), _stamp(tokens, 3, _month_number(F.try_element_at(tokens, F.lit(2))), 1)),
    )


def parse_timestamp(c: Column | str) -> Column:
    """Multi-format date text as ``timestamp_ntz``; the first shape that fits wins.

    Shapes, tried in order: d/m/y, d-m-y, d.m.y, y-m-d, m/d/y (each bare, with
    H:M:S, or with H:M:S.fraction), then d-Mon-y and d-Month-y in any case (bare
    or with H:M:S). Years have four digits; impossible dates give null. For
    wide tables prefer :func:`risklens.operators.cleaning.clean_export`, which
    trims and splits each column once before parsing.
    """
    text = utrim(c)
    return F.coalesce(plain_date(text), timestamp_from_tokens(text, date_tokens(text)))


def parse_date(c: Column | str) -> Column:
    """Multi-format date text as a ``date`` (time of day dropped)."""
    return parse_timestamp(c).cast("date")
