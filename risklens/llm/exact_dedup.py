"""Exact copies of documents, found through cuckoo indexes of text digests.

Texts are equal when they are identical after lower-casing A-Z. Each document
is reduced to the SHA-256 of its normalised text. Every scan task indexes its
own digests first, so a text that fills a third of the table sends one row per
task over the network; the digests are then dealt out by value and each task
indexes its share. The memory of a task is bounded by the distinct digests in
one partition (about 150 bytes each).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from risklens.llm.cuckoo import CuckooIndex
from risklens.llm.tables import ROW, numbered, without_rows, written
from risklens.session import ship_library

_GROUPS = "digest binary, keep_id long, keep_row long, group_size long"


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(2).to_pylist()
        digests = [hashlib.sha256((t or "").encode().lower()).digest() for t in texts]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(digests, pa.binary())], names=[ROW, "doc_id", "digest"])


def merge_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per digest of this task: the member that stays and the number of members so far."""
    index = CuckooIndex()
    for batch in batches:
        for digest, keep_id, keep_row, size in zip(*(c.to_pylist() for c in batch.columns)):
            order = (keep_id is not None, keep_id or 0, keep_row)
            known = index.get(digest)
            if known is not None:
                order, size = max(order, known[0]), size + known[1]
            index.put(digest, (order, size))
    live = list(index.items())
    for at in range(0, len(live), 10_000):
        part = live[at:at + 10_000]
        yield pa.RecordBatch.from_arrays([
            pa.array([k for k, _ in part], pa.binary()),
            pa.array([o[1] if o[0] else None for _, (o, _) in part], pa.int64()),
            pa.array([o[2] for _, (o, _) in part], pa.int64()),
            pa.array([n for _, (_, n) in part], pa.int64()),
        ], names=["digest", "keep_id", "keep_row", "group_size"])


def live_digests(members: DataFrame) -> DataFrame:
    """The index table (digest, keep_id, keep_row, group_size) of rows (ROW, doc_id, digest).

    To add documents later, union the stored index with ``members`` in the
    same columns and merge again; ``retire`` takes texts out.
    """
    rows = members.select("digest", F.col("doc_id").alias("keep_id"), F.col(ROW).alias("keep_row"),
                          F.lit(1).cast("long").alias("group_size"))
    return merged(rows)


def merged(groups: DataFrame) -> DataFrame:
    """Merge partial groups: within each task, then by digest."""
    ship_library(groups.sparkSession)
    return groups.mapInArrow(merge_groups, _GROUPS).repartition("digest").mapInArrow(merge_groups, _GROUPS)


def _retire_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    index, gone = CuckooIndex(), []
    for batch in batches:
        for digest, keep_id, keep_row, size in zip(*(c.to_pylist() for c in batch.columns)):
            if size:
                index.put(digest, (keep_id, keep_row, size))
            else:
                gone.append(digest)
    for digest in gone:
        index.remove(digest)
    live = list(index.items())
    yield pa.RecordBatch.from_arrays(
        [pa.array([k for k, _ in live], pa.binary()), *(pa.array([v[i] for _, v in live], pa.int64()) for i in range(3))],
        names=["digest", "keep_id", "keep_row", "group_size"])


def retire(index: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """The index table without the digests of ``withdrawn`` (column ``digest``); unknown ones are ignored."""
    ship_library(index.sparkSession)
    none = F.lit(None).cast("long")
    marks = withdrawn.select("digest").distinct().select(
        "digest", none.alias("keep_id"), none.alias("keep_row"), F.lit(0).cast("long").alias("group_size"))
    return index.unionByName(marks).repartition("digest").mapInArrow(_retire_batches, _GROUPS)


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(ROW, doc_id, digest) per document; a null text counts as empty. ``docs`` may carry ROW already."""
    ship_library(docs.sparkSession)
    row = F.col(ROW) if ROW in docs.columns else F.monotonically_increasing_id()
    narrow = docs.select(row.alias(ROW), F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return written(narrow.mapInArrow(_digest_batches, f"{ROW} long, doc_id long, digest binary"), "text-digests")


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its group of equal texts.

    Columns: ROW, doc_id, keep_id, group_size, kept, digest. Of equal texts the
    row with the largest id stays; a null id counts as smallest, and of rows
    that also share the id exactly one stays. An empty table gives no rows.
    """
    members = text_digests(docs, id_col, text_col)
    groups = live_digests(members)
    return members.join(groups, "digest").select(
        ROW, "doc_id", "keep_id", "group_size", (F.col(ROW) == F.col("keep_row")).alias("kept"), "digest")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged."""
    rows = numbered(docs, "exact-dedup")
    return without_rows(rows, mark_copies(rows, id_col, text_col).filter(~F.col("kept")))
