"""Text column expressions: null tokens, Unicode-aware trimming and matching keys.

All functions take and return ``Column`` objects so they stay inside Spark's
generated code; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that exports use to mean "no value" (exact match, before trimming).
NULL_TOKENS = ["", "NA", "N/A", "NULL", "null"]

# Serial-number texts that mark export footer rows (compared trimmed, lower-cased).
SUMMARY_SERIALS = ["grand total", "total", "sub total", "subtotal"]

# The Unicode White_Space characters: tab to carriage return, space, U+0085, U+00A0,
# U+1680, U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
WHITESPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
              + "\u2028\u2029\u202f\u205f\u3000")
# What tidying turns into one plain space: two or more blanks in a row, or one other than a space.
_OTHER_BLANKS = "\t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_UNTIDY = f"[ {_OTHER_BLANKS}]{{2,}}|[{_OTHER_BLANKS}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens(c: Column | str) -> Column:
    """Null when the raw field is one of :data:`NULL_TOKENS`, else unchanged."""
    c = _col(c)
    return F.when(c.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def utrim(c: Column | str) -> Column:
    """Trim Unicode white space at both ends (Spark's ``trim`` strips only spaces)."""
    c = _col(c)
    last = F.substring(c, -1, 1)
    # Most texts start and end with a visible ASCII character; comparing those two takes less time than looking for blanks.
    tidy = (c >= "!") & (c < "\x7f") & (last >= "!") & (last < "\x7f")
    return F.when(tidy, c).otherwise(F.btrim(c, F.lit(WHITESPACE)))


def blanks_to_spaces(c: Column | str) -> Column:
    """Every Unicode white-space character replaced by a plain space."""
    return F.regexp_replace(_col(c), f"[{_OTHER_BLANKS}]", " ")


def clean_text(c: Column | str) -> Column:
    """Trim Unicode blanks and turn each inner run into one space; keeps case and null."""
    c = _col(c)
    # Most texts are plain ASCII with single spaces; finding that out takes far less time than a search by pattern.
    untidy = F.octet_length(c) != F.length(c)
    for blank in ("  ", "\t", "\n", "\x0b", "\x0c", "\r"):
        untidy = untidy | F.contains(c, F.lit(blank))
    return F.trim(F.when(untidy, F.regexp_replace(c, _UNTIDY, " ")).otherwise(c))


def match_text(c: Column | str) -> Column:
    """Matching form of a text: cleaned, lower-cased, null as the empty string."""
    return F.coalesce(F.lower(clean_text(c)), F.lit(""))


def is_blank(c: Column | str) -> Column:
    """True for null or for text that is empty after trimming."""
    c = _col(c)
    return c.isNull() | (utrim(c) == "")


def nullif_blank(c: Column | str) -> Column:
    """Trimmed text, or null when it is blank."""
    t = utrim(c)
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def is_summary_serial(c: Column | str) -> Column:
    """True when a serial-number field marks a footer row; never null."""
    return F.coalesce(F.lower(utrim(c)).isin(SUMMARY_SERIALS), F.lit(False))


def link_key(work: Column | str, ida: Column | str) -> Column:
    """``lower(work)|lower(ida)`` with null parts as ''; null only when both are null."""
    w, a = _col(work), _col(ida)
    key = F.concat(F.coalesce(F.lower(w), F.lit("")), F.lit("|"), F.coalesce(F.lower(a), F.lit("")))
    return F.when(w.isNull() & a.isNull(), F.lit(None).cast("string")).otherwise(key)
