"""Cleaning of raw exports: null tokens, footer rows, typed parsing, tidy text.

One narrow projection per export: no shuffle, no join, so cleaning scales with
the scan and keeps every non-footer row (repeats included).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from risklens.functions.parse import date_tokens, money_text, number_from_trimmed, plain_date, timestamp_from_tokens
from risklens.functions.text import SUMMARY_SERIALS, clean_text, is_summary_serial, null_tokens, utrim
from risklens.sources.exports import EXPORTS, ExportSpec

# Columns looked at for footer words when an export has no serial-number column.
FALLBACK_SUMMARY_COLUMNS = ("mp", "state", "constituency", "work", "work_description")


def _spec(spec: ExportSpec | str) -> ExportSpec:
    return EXPORTS[spec] if isinstance(spec, str) else spec


def with_null_tokens(df: DataFrame, columns) -> DataFrame:
    """Replace null tokens ('', 'NA', 'N/A', 'NULL', 'null') by null in the given text columns."""
    cols = set(columns)
    return df.select(*[null_tokens(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def summary_row_mask(df: DataFrame, spec: ExportSpec | str) -> F.Column:
    """True for export footer rows ('Grand Total', 'Sub Total', ...); never null.

    Uses the serial-number column; an export without one is checked on its
    descriptive text columns instead.
    """
    spec = _spec(spec)
    if spec.serial in df.columns:
        return is_summary_serial(null_tokens(spec.serial))
    present = [c for c in FALLBACK_SUMMARY_COLUMNS if c in df.columns]
    if not present:
        return F.lit(False)
    hits = [F.coalesce(F.lower(utrim(null_tokens(c))).isin(SUMMARY_SERIALS), F.lit(False)) for c in present]
    mask = hits[0]
    for h in hits[1:]:
        mask = mask | h
    return mask


def clean_export(df: DataFrame, spec: ExportSpec | str, seen: Observation | None = None) -> DataFrame:
    """Clean one raw export.

    Drops footer rows (a null serial is kept), maps null tokens to null, parses
    the serial as a number, dates as ``timestamp_ntz`` and money as double, and
    tidies all other text (Unicode trim, inner blank runs to one space, case
    kept) but for columns that stay verbatim. Typed columns such as ``extracted_at`` pass through unchanged.
    ``seen`` receives rows_read and summary_rows when the result is written.
    """
    spec = _spec(spec)
    footer = summary_row_mask(df, spec)
    if seen is not None:
        df = df.observe(seen, F.count(F.lit(1)).alias("rows_read"), F.count_if(footer).alias("summary_rows"))
    kept = df.filter(~footer)
    cols = [c for c in spec.columns if c in df.columns]
    # Stage 1: null tokens, trimming and date tokens, once per field.
    stage = []
    for c in cols:
        if c in spec.typed:
            stage.append(F.col(c))
        elif c in spec.dates:
            t = utrim(null_tokens(c))
            stage += [t.alias(f"_t_{c}")]
        elif c in spec.money:
            stage.append(money_text(null_tokens(c)).alias(f"_t_{c}"))
        elif c == spec.serial:
            stage.append(utrim(null_tokens(c)).alias(f"_t_{c}"))
        elif c in spec.verbatim:
            stage.append(null_tokens(c).alias(c))
        else:
            stage.append(clean_text(null_tokens(c)).alias(c))
    staged = kept.select(*stage)
    dates = [c for c in cols if c in spec.dates]
    staged = staged.select("*", *[plain_date(F.col(f"_t_{c}")).alias(f"_d_{c}") for c in dates])
    staged = staged.select("*", *[F.when(F.col(f"_d_{c}").isNull(), date_tokens(F.col(f"_t_{c}"))).alias(f"_k_{c}") for c in dates])
    # Stage 2: typed values from the prepared columns.
    out = []
    for c in cols:
        if c in spec.dates:
            out.append(F.coalesce(F.col(f"_d_{c}"), timestamp_from_tokens(F.col(f"_t_{c}"), F.col(f"_k_{c}"))).alias(c))
        elif c in spec.money or c == spec.serial:
            out.append(number_from_trimmed(F.col(f"_t_{c}")).alias(c))
        else:
            out.append(F.col(c))
    return staged.select(*out)
