"""Written intermediate tables and row numbers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from risklens.session import scratch_path

#: Column that tells rows apart, also those that repeat every value.
ROW = "_risklens_row"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Cuts the lineage: later steps, and tasks rerun after a lost executor, read
    Parquet instead of computing the table again.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df`` with a unique number per row in ``ROW``, written so that the numbers stay fixed."""
    return written(df.withColumn(ROW, F.monotonically_increasing_id()), name)


def without_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Rows of the numbered ``docs`` whose number is not in ``dropped``, without the number."""
    return docs.join(dropped.select(ROW), ROW, "left_anti").drop(ROW)


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of a task's batches, one batch in memory at a time."""
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def batches_of(rows: Iterable[tuple], schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    """``rows`` in batches of at most ``size``; no batch if there are none."""
    rows = iter(rows)
    while part := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)
