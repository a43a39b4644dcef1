"""Raw export tables: what each one holds and how to read it as text.

Every source field of an export is text exactly as exported; only
``extracted_at`` (when a monthly export carried the row) is typed. Readers
never infer types: a CSV export is read with an all-string schema so that
'1,25,000' or '07-Dec-2025' reach the parsers untouched.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class ExportSpec:
    """Column roles of one raw export."""

    name: str
    columns: tuple[str, ...]
    dates: tuple[str, ...] = ()
    money: tuple[str, ...] = ()
    typed: tuple[str, ...] = field(default=())
    verbatim: tuple[str, ...] = ()  # text that cleaning leaves exactly as exported
    serial: str = "sr_no"

    @property
    def text(self) -> tuple[str, ...]:
        skip = {self.serial, *self.dates, *self.money, *self.typed}
        return tuple(c for c in self.columns if c not in skip)

    def raw_schema(self) -> T.StructType:
        return T.StructType([
            T.StructField(c, T.TimestampNTZType() if c in self.typed else T.StringType(), True)
            for c in self.columns
        ])


EXPORTS: dict[str, ExportSpec] = {
    "sanctioned_works": ExportSpec(
        "sanctioned_works",
        ("sr_no", "state", "ida", "mp", "constituency", "work", "work_description", "work_category",
         "work_status", "recommended_date", "sanction_date", "sanction_amount", "work_id", "work_code",
         "district", "financial_year", "latitude", "longitude", "extracted_at"),
        dates=("recommended_date", "sanction_date"), money=("sanction_amount",), typed=("extracted_at",)),
    "recommended_works": ExportSpec(
        "recommended_works",
        ("sr_no", "mp", "work", "ida", "recommended_date", "sanction_date", "recommended_amount", "extracted_at"),
        dates=("recommended_date", "sanction_date"), money=("recommended_amount",), typed=("extracted_at",)),
    "completed_works": ExportSpec(
        "completed_works",
        ("sr_no", "work", "ida", "completion_date", "amount_disbursed", "extracted_at"),
        dates=("completion_date",), money=("amount_disbursed",), typed=("extracted_at",)),
    "work_expenditure": ExportSpec(
        "work_expenditure",
        ("sr_no", "work_id", "work", "ida", "vendor_name", "payment_status", "expenditure_date",
         "fund_disbursed_amount", "extracted_at"),
        dates=("expenditure_date",), money=("fund_disbursed_amount",), typed=("extracted_at",),
        verbatim=("work_id",)),
    "mp_allocation": ExportSpec(
        "mp_allocation",
        ("sr_no", "state", "mp", "constituency", "allocated_amount", "financial_year"),
        money=("allocated_amount",)),
    "calamity_consent": ExportSpec(
        "calamity_consent",
        ("sr_no", "calamity_type", "calamity_name", "mp", "date_of_consent", "consent_amount"),
        dates=("date_of_consent",), money=("consent_amount",)),
}

# Sources the feature build links together (calamity consents are cleaned but never linked).
LINKED_SOURCES = ("sanctioned_works", "recommended_works", "completed_works", "work_expenditure", "mp_allocation")

# Known header spellings mapped to canonical column names (after snake-casing).
HEADER_VARIANTS = {
    "honble_members_of_parliament": "mp",
    "honble_members_of_parliaments": "mp",
    "hon_ble_members_of_parliament": "mp",
    "hon_ble_members_of_parliaments": "mp",
    "hon_ble_member_of_parliament": "mp",
    "member_of_parliament": "mp",
    "mp_name": "mp",
    "s_no": "sr_no",
    "serial_no": "sr_no",
    "serial_number": "sr_no",
    "final_risk_category": "risk_category",
}


def snake_case(name: str) -> str:
    """Lower-case, every run of other characters than letters and digits to '_', no leading/trailing '_'."""
    return re.sub(r"[\W_]+", "_", name.lower()).strip("_")


def normalize_columns(df: DataFrame, variants: dict[str, str] | None = None) -> DataFrame:
    """Snake-case every header, map known variants, and fail on a name collision."""
    variants = HEADER_VARIANTS if variants is None else variants
    names = []
    for original in df.columns:
        name = snake_case(original)
        names.append(variants.get(name, name))
    seen: dict[str, str] = {}
    for original, name in zip(df.columns, names):
        if name in seen:
            raise ValueError(f"columns {seen[name]!r} and {original!r} both normalise to {name!r}")
        seen[name] = original
    return df.toDF(*names)


def read_csv_text(spark: SparkSession, path: str, spec: ExportSpec | None = None) -> DataFrame:
    """Read a CSV export with every field as text (no inference), headers normalised.

    Quoted fields may hold commas, line breaks and doubled quotes. Only a
    reader that starts at the top of a file can tell such line breaks from the
    ends of records, so each file is one task: large exports should arrive as
    many files, as monthly exports do.
    """
    reader = spark.read.options(header=True, encoding="UTF-8", multiLine=True, escape='"')
    if spec is not None:
        schema = T.StructType([T.StructField(c, T.StringType(), True) for c in spec.columns])
        return normalize_columns(reader.schema(schema).csv(path))
    return normalize_columns(reader.option("inferSchema", False).csv(path))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def read_export(spark: SparkSession, folder: str, name: str, fmt: str | None = None) -> DataFrame:
    """Read one raw export named ``name`` from ``folder`` (``<folder>/<name>.<fmt>``).

    Without ``fmt``, Parquet is used when ``<name>.parquet`` exists and CSV
    (every field as text) otherwise.
    """
    if fmt is None:
        fmt = "parquet" if _exists(spark, f"{folder.rstrip('/')}/{name}.parquet") else "csv"
    path = f"{folder.rstrip('/')}/{name}.{fmt}"
    spec = EXPORTS.get(name)
    if fmt == "csv":
        df = read_csv_text(spark, path)
        if spec is not None:
            unknown = [c for c in df.columns if c not in spec.columns]
            missing = [c for c in spec.columns if c not in df.columns]
            if unknown and missing:
                raise ValueError(f"{name}: columns {missing} are missing and headers {unknown} are not recognised")
            if "extracted_at" in spec.typed and "extracted_at" in df.columns:
                df = df.withColumn("extracted_at", F.col("extracted_at").try_cast("timestamp_ntz"))
            for c in spec.columns:
                if c not in df.columns:
                    df = df.withColumn(c, F.lit(None).cast("timestamp_ntz" if c in spec.typed else "string"))
            return df.select(*spec.columns)
        return df
    df = spark.read.parquet(path)
    if spec is None:
        return df
    missing = [c for c in spec.columns if c not in df.columns]
    if missing:
        raise ValueError(f"{name}: missing columns {missing}")
    return df.select(*spec.columns)


def read_exports(spark: SparkSession, folder: str, names: Iterable[str] = LINKED_SOURCES,
                 fmt: str | None = None) -> dict[str, DataFrame]:
    """Lazy frames for a set of exports; a missing path fails here, not later."""
    return {name: read_export(spark, folder, name, fmt) for name in names}


def read_first_available(readers: Sequence[tuple[str, Callable[[], DataFrame]]],
                         required: Sequence[str]) -> DataFrame:
    """Try readers in order and return the first frame that has all required columns.

    Raises with every reader's error when none qualifies.
    """
    errors = []
    for label, reader in readers:
        try:
            df = reader()
        except Exception as exc:
            errors.append(f"{label}: {exc}")
            continue
        missing = [c for c in required if c not in df.columns]
        if not missing:
            return df
        errors.append(f"{label}: missing {missing}")
    raise ValueError("no source qualified: " + "; ".join(errors))


_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


def require_identifier(name: str) -> str:
    """``name`` if it is a plain table name, with or without a database."""
    if not _IDENTIFIER.match(name):
        raise ValueError(f"invalid table name {name!r}")
    return name


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table after checking that its name is a plain identifier."""
    return spark.table(require_identifier(name))


def read_scored_csv(spark: SparkSession, path: str) -> DataFrame:
    """Re-read a scored works CSV export with its declared types (no inference):
    every field as text, then the analytic column lists cast, invalid values
    (``NaN`` included) null, absent optional columns added."""
    from risklens.operators.schema import normalize_analytics_frame

    return normalize_analytics_frame(read_csv_text(spark, path))
