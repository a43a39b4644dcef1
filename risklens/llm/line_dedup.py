"""Repeated passages removed across documents, by hashing sentences.

A unit is a sentence, or what a line holds of one. Its digest covers the words
alone, lower-cased, so spacing and case don't matter. The first occurrence, by
document id and then by place, stays. Later ones go where they stand together:
neighbouring repeated units are removed if they have ``MIN_RUN_WORDS`` words or
more in all, so a passage goes although it begins and ends inside a line, and a
short sentence that recurs by chance stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from risklens.llm.tables import ROW, numbered, written
from risklens.session import ship_library

MIN_RUN_WORDS = 20
#: A sentence with the white space after it; line breaks end one too.
_UNIT = re.compile(r"\S[^.!?\r\n]*[.!?]*\s*")
_UNITS = f"{ROW} long, doc_id long, unit int, high long, low long"
_RESULT = "doc_id long, text string, removed array<struct<start: bigint, end: bigint>>"


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests, counts = [], []
        for text in batch.column(2).to_pylist():
            units = _UNIT.findall(text or "")
            digests += [xxhash.xxh3_128_digest(" ".join(u.lower().split()).encode()) for u in units]
            counts.append(len(units))
        rows = pa.array(np.repeat(np.arange(len(counts)), counts))
        number = np.concatenate([np.arange(n, dtype=np.int32) for n in counts] or [np.zeros(0, np.int32)])
        high, low = np.frombuffer(b"".join(digests), ">i8").astype(np.int64).reshape(-1, 2).T
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(rows), batch.column(1).take(rows), *map(pa.array, (number, high, low))],
            names=[ROW, "doc_id", "unit", "high", "low"])


def repeated_runs(text: str, repeated: list[int], min_words: int) -> Iterator[tuple[int, int]]:
    """(start, end) of the runs of neighbouring ``repeated`` units (sorted numbers) with enough words."""
    units = list(_UNIT.finditer(text))
    first = 0
    for at, unit in enumerate(repeated, 1):
        if at == len(repeated) or repeated[at] != unit + 1:
            start, end = units[repeated[first]].start(), units[unit].end()
            if len(text[start:end].split()) >= min_words:
                yield start, end
            first = at


def _cut(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed = [], []
        for text, repeated in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            runs = list(repeated_runs(text, repeated, min_words)) if repeated else []
            if runs:
                edges = [0, *(edge for run in runs for edge in run), len(text)]
                text = "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
            kept.append(text)
            removed.append([{"start": a, "end": b} for a, b in runs])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.string()), pa.array(removed, kind)],
                                         names=["doc_id", "text", "removed"])


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_run_words: int = MIN_RUN_WORDS) -> DataFrame:
    """One row per document: doc_id, the text that stays, and the removed ranges.

    ``removed`` lists (start, end) in characters of the original text, in
    order; what lies outside them is the text that stays. It is empty where
    nothing goes. Null texts stay null. A null id ranks first; rows that share
    an id rank by their place in the table. An empty table gives no rows.
    """
    ship_library(docs.sparkSession)
    rows = numbered(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")), "lines-of")
    units = written(rows.select(ROW, "doc_id", "text").mapInArrow(_units, _UNITS), "lines")
    place = F.struct("doc_id", ROW, "unit")
    firsts = written(units.groupBy("high", "low").agg(F.min(place).alias("first"), F.count("*").alias("n"))
                     .filter("n > 1").drop("n"), "first-lines")
    repeated = (units.join(firsts, ["high", "low"]).filter(~place.eqNullSafe(F.col("first")))
                .groupBy(ROW).agg(F.sort_array(F.collect_list("unit")).alias("repeated")))
    return (rows.join(repeated, ROW, "left").select("doc_id", "text", "repeated")
            .mapInArrow(partial(_cut, min_words=min_run_words), _RESULT))
