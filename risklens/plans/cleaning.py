"""Cleaning jobs: one per raw export, plus audits of the money and date parsers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from risklens.functions.parse import parse_money, parse_timestamp
from risklens.functions.text import null_tokens
from risklens.operators.cleaning import clean_export
from risklens.plans.stages import cleaned_table
from risklens.session import scratch_path
from risklens.sources.exports import EXPORTS, read_export
from risklens.sources.sinks import write_parquet


def clean_table(spark: SparkSession, data_dir: str, name: str, out_dir: str | None = None) -> DataFrame:
    """Clean one export and return the written table.

    The table lies in the shared folder, where later stages read it too; with
    ``out_dir``, ``<out_dir>/<name>_clean`` is replaced by a copy, which is then returned.
    """
    table = cleaned_table(spark, data_dir, name)
    if out_dir is None:
        return table
    write_parquet(table, f"{out_dir.rstrip('/')}/{name}_clean")
    return spark.read.parquet(f"{out_dir.rstrip('/')}/{name}_clean")


def clean_sanctioned_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned sanctioned works: footers dropped, serials, dates and money parsed, text tidied."""
    return clean_table(spark, data_dir, "sanctioned_works")


def clean_recommended_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned MP recommendations."""
    return clean_table(spark, data_dir, "recommended_works")


def clean_completed_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned completion reports."""
    return clean_table(spark, data_dir, "completed_works")


def clean_work_expenditure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned payment lines (the largest export); blank work ids are kept."""
    return clean_table(spark, data_dir, "work_expenditure")


def clean_mp_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned yearly MP allocations."""
    return clean_table(spark, data_dir, "mp_allocation")


def clean_calamity_consent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned calamity-relief consents (never linked to works)."""
    return clean_table(spark, data_dir, "calamity_consent")


def _raw_fields(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Every raw field of the given kind ('money' or 'dates') across the exports, one row each."""
    parts = []
    for name, spec in EXPORTS.items():
        cols = spec.money if kind == "money" else spec.dates
        if not cols:
            continue
        raw = read_export(spark, data_dir, name)
        parts.append(raw.select(F.explode(F.array(*[F.col(c) for c in cols])).alias("raw_text")))
    return reduce(lambda a, b: a.unionByName(b), parts).filter(F.col("raw_text").isNotNull())


def parse_money_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw money text (footers included) with its parsed amount and frequency.

    Texts are counted first (a partial aggregate), so the parser runs once per
    distinct text.
    """
    counts = _raw_fields(spark, data_dir, "money").groupBy("raw_text").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("raw_text", parse_money(null_tokens("raw_text")).alias("amount"), "rows")


def parse_date_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw date text with its parsed timestamp and frequency."""
    counts = _raw_fields(spark, data_dir, "dates").groupBy("raw_text").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("raw_text", parse_timestamp(null_tokens("raw_text")).alias("parsed"), "rows")


def import_csv_exports(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Import the six exports as delivered, ``<folder>/<name>.csv`` each, into cleaned tables ``<out_dir>/<name>_clean``.

    Headers may have any known spelling; two headers of one meaning, or an
    unknown one where a column is missing, fail. Each file is read once: the
    report's figures are gathered while its table is written. One row per
    export: records read, footers dropped, records loaded, loaded records with
    a member, and the sum of their amounts. Default ``out_dir``: a new folder in the shared folder.
    """
    out, report = (out_dir or scratch_path(spark, "imported")).rstrip("/"), []
    for name, spec in EXPORTS.items():
        seen, loaded = Observation(), Observation()
        table = clean_export(read_export(spark, folder, name, "csv"), spec, seen)
        with_mp = F.count("mp") if "mp" in spec.columns else F.max(F.lit(None).cast("long"))
        table = table.observe(loaded, F.count(F.lit(1)).alias("rows"), with_mp.alias("mp"), F.sum(spec.money[0]).alias("amount"))
        write_parquet(table, f"{out}/{name}_clean")
        raw, kept = seen.get, loaded.get
        report.append((name, raw["rows_read"], raw["summary_rows"], kept["rows"], kept["mp"], float(kept["amount"] or 0)))
    return spark.createDataFrame(report, "dataset string, rows_read long, summary_rows long, rows_loaded long, mp_filled long, amount double")
