"""Current-works table kept up to date from sanctioned exports, in whatever order they are handed over.

Only ``extracted_at`` tells which row of a work is newer. Each export appends
its newest row per work; the current row is the newest of these. That choice is
a maximum, so exports may come late, split, or twice.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from risklens.operators.linkage import SANCTION_COLUMNS, latest_per_key, with_link_key
from risklens.session import scratch_path
from risklens.streaming.exports import appended, export_stream, follow

CURRENT_COLUMNS = ("link_key", *SANCTION_COLUMNS[:8], "work_id", "work_code", "recommended_date", "sanction_date",
                   "sanction_amount", "extracted_at")
_TIMES = {"recommended_date", "sanction_date", "extracted_at"}
ROWS_SCHEMA = ", ".join(f"{c} {'timestamp_ntz' if c in _TIMES else 'double' if c == 'sanction_amount' else 'string'}"
                        for c in CURRENT_COLUMNS)


def _newest(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, "link_key", ["extracted_at", "sanction_date", "sanction_amount"], CURRENT_COLUMNS[1:])


def append_newest(export: DataFrame, batch_id: int, folder: str) -> None:
    """Append the newest row per work of a batch of cleaned sanctioned rows."""
    _newest(with_link_key(export)).write.mode("append").parquet(f"{folder}/works")


def current_works(spark: SparkSession, folder: str) -> DataFrame:
    """One row per work from all exports applied so far."""
    return _newest(appended(spark, f"{folder}/works", ROWS_SCHEMA)).withColumns(
        {c: F.col(c).cast("date") for c in ("recommended_date", "sanction_date")})


def follow_sanctions(spark: SparkSession, source: str, folder: str, interval: str | None = None,
                     files_per_batch: int | None = None) -> StreamingQuery:
    """Merge the sanctioned exports in ``source`` into the table in ``folder``: once, or every ``interval`` until stopped."""
    stream = export_stream(spark, "sanctioned_works", source, files_per_batch)
    return follow(stream, folder, partial(append_newest, folder=folder), interval)


def merge_sanctioned_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current-works table from the sanctioned export of ``data_dir`` in a fresh folder."""
    folder = scratch_path(spark, "current-works")
    follow_sanctions(spark, f"{data_dir.rstrip('/')}/sanctioned_works.parquet", folder)
    return current_works(spark, folder)
