"""Lines that many documents share, as one bitmap of kept lines per document.

A line's key is the line without the white space around it, A-Z in lower case.
Keys of at least ``MIN_CHARS`` characters found in at least ``MIN_DOCS``
documents stay only in the document with the largest id.

Documents are reduced to line digests. These are range-partitioned by digest,
document and line, and sorted in that order, largest document first. A task
streams over them: the first document of a digest keeps its lines, and once
enough documents have been seen the lines of all others go. Ranges may cut
through a digest, so one that a third of all documents share is read by many
tasks; only the first few documents of a range's first and last digest are
undecided then, and a small join over these settles them.

The result is a table of compressed bitmaps, not texts: ``apply_bitmaps`` reads
the texts once more and cuts them.

Rows are told apart by id and text: rows that repeat both count as one
document. Null texts count as empty (one empty line); null ids rank lowest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from risklens.llm.tables import batches_of, rows_of, written
from risklens.session import ship_library

MIN_CHARS = 20
MIN_DOCS = 3
_SPACE = " \t\n\v\f\r"
_DIGEST = ["high", "low"]
_DOC = ["doc_id", "text_key"]
_LINES = pa.schema([(c, pa.int64()) for c in (*_DIGEST, *_DOC, "line")])
_LINES_DDL = "high long, low long, doc_id long, text_key long, line long"


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))


def _digests(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests, docs, keys, lines = [], [], [], []
        for doc_id, text_key, text in rows_of([batch]):
            for number, line in enumerate(text.split("\n")):
                if len(line) >= min_chars and len(line := line.strip(_SPACE)) >= min_chars:
                    digests.append(xxhash.xxh3_128_digest(line.encode().lower()))
                    docs.append(doc_id)
                    keys.append(text_key)
                    lines.append(number)
        high, low = np.frombuffer(b"".join(digests), ">i8").astype(np.int64).reshape(-1, 2).T
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (high, low, docs, keys, lines)], schema=_LINES)


_DROPPED = pa.schema([*_LINES, ("open", pa.bool_()), ("more", pa.bool_())])


def _first_documents(batches: Iterator[pa.RecordBatch], min_docs: int) -> Iterator[pa.RecordBatch]:
    """Lines that go, from rows in order of digest and document.

    ``open`` rows aren't decided: they belong to the first documents of a digest
    that may go on in another task. ``more`` tells that further ones followed here.
    """
    def rows():
        held, more, first = [], False, True
        for _, lines in groupby(rows_of(batches), itemgetter(0, 1)):
            if held:  # the digest before is complete, unless it was the task's first
                yield from _decided(held, more, first)
                first = False
            held, more = [], False
            for _, same in groupby(lines, itemgetter(2, 3)):
                if len(held) < min_docs - 1:
                    held.append(list(same))
                else:
                    more = True
                    yield from ((*row, False, True) for row in same)
        yield from _decided(held, more, True)

    return batches_of(rows(), _DROPPED)


def _decided(held: list[list[tuple]], more: bool, is_open: bool) -> Iterator[tuple]:
    """What to pass on of a digest's first documents."""
    if is_open or more:
        for lines in held if is_open else held[1:]:
            yield from ((*row, is_open, more) for row in lines)


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        maps = []
        for dropped in batch.column(2).to_pylist():
            keep = np.ones(max(dropped) // 8 * 8 + 8, bool)  # whole bytes
            keep[dropped] = False
            maps.append(zlib.compress(np.packbits(keep).tobytes()))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(maps, pa.binary())],
                                         names=[*_DOC, "keep"])


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text_key, keep) for each document that loses lines; all others keep everything.

    ``keep`` is a zlib-compressed bitmap with one bit per line, first line
    first; lines beyond its end stay. ``min_docs`` is at least 2.
    """
    ship_library(docs.sparkSession)
    min_docs = max(2, min_docs)
    lines = written(_keyed(docs, id_col, text_col).mapInArrow(partial(_digests, min_chars=min_chars), _LINES_DDL),
                    "line-digests")
    order = [*_DIGEST, *map(F.desc, _DOC), "line"]
    found = written(lines.repartitionByRange(*order).sortWithinPartitions(*order)
                    .mapInArrow(partial(_first_documents, min_docs=min_docs), _LINES_DDL + ", open boolean, more boolean"),
                    "shared-lines")
    document = F.struct(*_DOC)
    undecided = found.filter("open")
    shared = undecided.groupBy(*_DIGEST).agg(
        F.max(document).alias("stays"), F.max("more").alias("more"), F.count_distinct(document).alias("docs"))
    settled = undecided.drop("more").join(shared.filter(F.col("more") | (F.col("docs") >= min_docs)), _DIGEST).filter(
        ~document.eqNullSafe(F.col("stays")))
    dropped = found.filter("not open").select(*_DOC, "line").union(settled.select(*_DOC, "line"))
    return written(dropped.groupBy(*_DOC).agg(F.collect_set("line").alias("dropped"))
                   .mapInArrow(_bitmaps, "doc_id long, text_key long, keep binary"), "kept-lines")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, n_lines, n_dropped = [], [], []
        for text, keep in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            lines = text.split("\n")
            n_lines.append(len(lines))
            if keep is not None:
                bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[:len(lines)].tolist()
                lines = [line for line, bit in zip(lines, bits) if bit] + lines[len(bits):]
                text = "\n".join(lines)
            kept.append(text)
            n_dropped.append(n_lines[-1] - len(lines))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.string()), pa.array(n_lines, pa.int64()),
                                          pa.array(n_dropped, pa.int64())], names=["doc_id", "text", "n_lines", "n_dropped"])


def _same(left: str, right: str) -> Column:
    return F.col(left).eqNullSafe(F.col(right))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, the text of its kept lines, n_lines (before) and n_dropped.

    Spark broadcasts the bitmaps where their table is small enough, so texts
    are shuffled only for large ones.
    """
    rows = _keyed(docs, id_col, text_col).alias("d")
    same = _same("d.doc_id", "b.doc_id") & (F.col("d.text_key") == F.col("b.text_key"))
    return (rows.join(bitmaps.alias("b"), same, "left").select("d.doc_id", "d.text", "b.keep")
            .mapInArrow(_cut, "doc_id long, text string, n_lines long, n_dropped long"))
