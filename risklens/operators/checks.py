"""Data checks run before a table is trusted or published.

Each check is a small aggregate returning a report DataFrame; the ``require_*``
helpers turn a failed report into an exception (or a warning where a failure
should not stop a run). Example lists are bounded ordered limits, so no check
gathers a whole key set anywhere.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from risklens.operators.scope import ANALYTIC_COLUMNS

MAX_EXAMPLES = 10
SCORE_COLUMNS = ("ml_anomaly_percentile", "final_risk_score", "priority_score", "confidence_score")
REQUIRED_PUBLISHED = ("work_uid", "ml_anomaly_score", "ml_anomaly_percentile", "final_risk_score", "risk_category",
                      "priority_score", "priority_rank", "confidence_score")


def key_repeats(df: DataFrame, key: Column, source: str, examples: int = MAX_EXAMPLES) -> DataFrame:
    """One report row: rows with a key, distinct keys, repeated keys, smallest examples, passed."""
    keyed = df.select(key.alias("_k")).filter(F.col("_k").isNotNull())
    counts = keyed.groupBy("_k").agg(F.count(F.lit(1)).alias("_n"))
    stats = counts.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
                       F.count(F.lit(1)).alias("keys"),
                       F.count_if(F.col("_n") > 1).alias("repeated_keys"))
    sample = (counts.filter(F.col("_n") > 1).orderBy("_k").limit(examples)
              .agg(F.sort_array(F.collect_list("_k")).alias("examples")))
    out = stats.withColumn("_one", F.lit(1)).join(sample.withColumn("_one", F.lit(1)), "_one", "left")
    return out.select(F.lit(source).alias("source"), "rows", "keys", "repeated_keys",
                      F.coalesce(F.col("examples"), F.array().cast("array<string>")).alias("examples"),
                      (F.col("repeated_keys") == 0).alias("passed"))


def require_unique_key(df: DataFrame, key: str, on_duplicate: str = "error") -> None:
    """A null key always fails; repeated keys fail (``'error'``) or only warn (``'warn'``)."""
    report = key_repeats(df, F.col(key), key).first()
    nulls = df.filter(F.col(key).isNull()).limit(1).count()
    if nulls:
        raise ValueError(f"{key} has null values")
    if report["repeated_keys"]:
        message = f"{key} repeats {report['repeated_keys']} values, e.g. {list(report['examples'])}"
        if on_duplicate == "error":
            raise ValueError(message)
        warnings.warn(message, stacklevel=2)


def join_key_audit(sources: Mapping[str, tuple[DataFrame, Column]]) -> DataFrame:
    """Key-repeat reports for several sources, one row each."""
    reports = [key_repeats(df, key, name) for name, (df, key) in sources.items()]
    return reduce(lambda a, b: a.unionByName(b), reports)


def require_unique(report: DataFrame, what: str = "join key") -> None:
    """Raise when any report row failed (a de-duplicated side must never repeat a key)."""
    failed = report.filter(~F.col("passed")).collect()
    if failed:
        detail = "; ".join(f"{r['source']}: {r['repeated_keys']} repeated, e.g. {list(r['examples'])}" for r in failed)
        raise ValueError(f"{what} not unique: {detail}")


def shared_uids(df: DataFrame, uid: str = "work_uid", key: str = "link_key", examples: int = MAX_EXAMPLES) -> DataFrame:
    """Each uid held by more than one link key, with up to ``examples`` of those keys.

    The examples come from a per-uid top-k (two-level ordered limit on the
    repeated uids only), not from collecting every key of a uid.
    """
    pairs = df.select(uid, key).distinct()
    counts = pairs.groupBy(uid).agg(F.count(F.lit(1)).alias("works")).filter(F.col("works") > 1)
    repeated = pairs.join(counts.select(uid), uid, "left_semi")
    w = Window.partitionBy(uid).orderBy(key)
    top = repeated.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= examples)
    ex = top.groupBy(uid).agg(F.sort_array(F.collect_list(key)).alias("examples"))
    return counts.join(ex, uid, "left").select(uid, F.col("works").cast("long"), "examples")


def require_unique_uids(report: DataFrame, on_duplicate: str = "error") -> None:
    """Fail (feature build) or warn (publishing) when uids are shared."""
    rows = report.limit(MAX_EXAMPLES).collect()
    if not rows:
        return
    message = f"work_uid shared by several works, e.g. {[(r[0], r['works']) for r in rows]}"
    if on_duplicate == "error":
        raise ValueError(message)
    warnings.warn(message, stacklevel=2)


def score_ranges(df: DataFrame, columns: Sequence[str] = SCORE_COLUMNS, low: float = 0.0, high: float = 100.0) -> DataFrame:
    """Per score column: non-null values outside [low, high], and whether none are (one aggregate)."""
    present = [c for c in columns if c in df.columns]
    agg = df.agg(*[F.count_if((F.col(c) < low) | (F.col(c) > high)).alias(c) for c in present])
    stack = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("invalid")) for c in present])
    return (agg.select(F.explode(stack).alias("s"))
            .select("s.column_name", "s.invalid", (F.col("s.invalid") == 0).alias("passed")))


def require_ranges(report: DataFrame) -> None:
    failed = report.filter(~F.col("passed")).collect()
    if failed:
        raise ValueError("scores outside 0-100: " + ", ".join(f"{r['column_name']}={r['invalid']}" for r in failed))


def verify_written(expected: DataFrame, written: DataFrame, required: Sequence[str] = REQUIRED_PUBLISHED,
                   uid: str = "work_uid") -> DataFrame:
    """Compare a written table with its input: rows, columns, required columns, null and duplicate uids."""
    missing = [c for c in required if c not in written.columns]
    expected_rows = expected.count()
    has_uid = uid in written.columns
    per_uid = written.groupBy(uid).agg(F.count(F.lit(1)).alias("_n")) if has_uid else None
    stats = written.agg(F.count(F.lit(1)).alias("written_rows"),
                        (F.count_if(F.col(uid).isNull()) if has_uid else F.lit(0)).cast("long").alias("null_uids"))
    dup = (per_uid.filter(F.col(uid).isNotNull() & (F.col("_n") > 1)).agg(F.count(F.lit(1)).alias("duplicate_uids"))
           if has_uid else stats.select(F.lit(0).cast("long").alias("duplicate_uids")))
    out = stats.withColumn("_one", F.lit(1)).join(dup.withColumn("_one", F.lit(1)), "_one").drop("_one")
    return out.select(
        F.lit(expected_rows).cast("long").alias("expected_rows"), "written_rows",
        F.lit(len(expected.columns)).cast("long").alias("expected_columns"),
        F.lit(len(written.columns)).cast("long").alias("written_columns"),
        F.array(*[F.lit(c) for c in missing]).cast("array<string>").alias("missing_required"),
        "null_uids", F.col("duplicate_uids").cast("long"),
        ((F.col("written_rows") == expected_rows) & F.lit(len(expected.columns) == len(written.columns))
         & F.lit(not missing) & (F.col("null_uids") == 0)).alias("passed"))


def required_columns(df: DataFrame, required: Sequence[str] = ANALYTIC_COLUMNS) -> list[str]:
    """Names of required columns that ``df`` lacks."""
    return [c for c in required if c not in df.columns]
