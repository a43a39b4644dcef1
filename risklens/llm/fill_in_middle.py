"""Documents rearranged so that a model learns to fill in the middle of a text.

A document is cut into lines, and two seeded draws split the lines into prefix,
middle and suffix. The parts are put in another order with a marker before
each: ``psm`` is prefix, suffix, middle; ``spm`` is suffix, prefix, middle.
Documents that are empty or hold a marker themselves stay ``plain``.

No task builds a whole text. Documents are emitted as pieces, runs of lines of
at most ``Mix.piece_chars`` characters, keyed by document and place in the output.
One shuffle deals them out by document and sorts them by place, so each task
reads a text from start to end and can write or digest it piece by piece. To
restore the texts, the same task sorts its pieces back by their original place,
which it reads off the markers it meets.

Rows are told apart by id and text; rows that repeat both give equal results,
one for each. Null texts count as empty, null ids as an empty id.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from risklens.llm.tables import batches_of, rows_of
from risklens.session import ship_library

#: Markers before prefix, middle and suffix, in the order of the original text.
MARKERS = {"prefix": "<P>", "middle": "<M>", "suffix": "<S>"}
ORDERS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}
_BATCH = 500  # pieces in a batch
_LINE = re.compile(r"[^\n]*\n|[^\n]+")

_KEY = ["doc_id", "text_key"]
_PIECES = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("place", pa.int64()), ("piece", pa.binary()),
                     ("form", pa.string()), ("n", pa.int64()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())])
_PIECES_DDL = ("doc_id long, text_key long, place long, piece binary, "
               "form string, n long, prefix_chars long, middle_chars long")


@dataclass(frozen=True)
class Mix:
    """How documents are rearranged: the seed of the draws, the share of documents that are
    rearranged at all, the share of these that put the suffix first (both in percent), and the
    greatest number of characters in a piece."""

    seed: int = 7
    rearranged: int = 100
    suffix_first: int = 50
    piece_chars: int = 1 << 15


def split(doc_id: int | None, text: str, mix: Mix) -> tuple[str, int, dict[str, str]]:
    """Form, number of lines, and the parts by name; a plain text is all prefix."""
    ends = [0, *(line.end() for line in _LINE.finditer(text))]
    key = f"{mix.seed}:{'' if doc_id is None else doc_id}"
    first, second, change, order = struct.unpack(">4I", hashlib.sha256(key.encode()).digest()[:16])
    if not text or change % 100 >= mix.rearranged or any(m in text for m in MARKERS.values()):
        return "plain", len(ends) - 1, {"prefix": text}
    start, end = sorted(ends[draw % len(ends)] for draw in (first, second))
    parts = {"prefix": text[:start], "middle": text[start:end], "suffix": text[end:]}
    return "spm" if order % 100 < mix.suffix_first else "psm", len(ends) - 1, parts


def cut(part: str, size: int) -> Iterator[str]:
    """``part`` in pieces that end with a line where one fits; one empty piece if it is empty."""
    at = 0
    while len(part) - at > size:
        end = part.rfind("\n", at, at + size) + 1 or at + size
        yield part[at:end]
        at = end
    yield part[at:]


def _emit(batches: Iterator[pa.RecordBatch], mix: Mix) -> Iterator[pa.RecordBatch]:
    def rows():
        for doc_id, text_key, text in rows_of(batches):
            form, n, parts = split(doc_id, text, mix)
            about = (form, n, *(None if form == "plain" else len(parts[p]) for p in ("prefix", "middle")))
            place = 0
            for name in ORDERS.get(form, ("prefix",)):
                marker = "" if form == "plain" else MARKERS[name]
                for piece in cut(parts[name], mix.piece_chars):
                    yield doc_id, text_key, place, (marker + piece).encode(), *about
                    marker, place = "", place + 1

    return batches_of(rows(), _PIECES, _BATCH)


def pieces(docs: DataFrame, mix: Mix = Mix(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rearranged texts as UTF-8 pieces, each document whole in one partition and in output order.

    Written as they are, the ``piece`` columns of a partition are its training texts.
    """
    ship_library(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    return rows.mapInArrow(partial(_emit, mix=mix), _PIECES_DDL).repartition(*_KEY).sortWithinPartitions(*_KEY, "place")


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[tuple[int, tuple]]]]:
    """For each document, its rows in order, each with the number of times it occurs."""
    for _, rows in groupby(rows_of(batches), itemgetter(0, 1)):
        yield ((next(same), 1 + sum(1 for _ in same)) for _, same in groupby(rows, itemgetter(2)))


def _join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows():
        for document in _documents(batches):
            found = list(document)
            (first, copies), text = found[0], b"".join(row[3] for row, _ in found).decode()
            yield from [(first[0], first[4], text)] * copies

    return batches_of(rows(), pa.schema([("doc_id", pa.int64()), ("form", pa.string()), ("text", pa.string())]), _BATCH)


def rearrange(docs: DataFrame, mix: Mix = Mix(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, form and the rearranged text."""
    return pieces(docs, mix, id_col, text_col).mapInArrow(_join, "doc_id long, form string, text string")


_OUTPUT = pa.schema([*_PIECES, ("output_sha256", pa.string()), ("copies", pa.int64())])


def _digest_output(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces without markers, placed as in the original; a last row per document holds the digest of the output."""
    markers = [m.encode() for m in MARKERS.values()]

    def rows():
        for document in _documents(batches):
            digest, part = hashlib.sha256(), 0
            for row, copies in document:
                doc_id, text_key, place, piece, form, *_ = row
                digest.update(piece)
                if form != "plain" and piece[:3] in markers:
                    part, piece = markers.index(piece[:3]), piece[3:]
                yield doc_id, text_key, (part << 40) + place, piece, None, None, None, None, None, None
            yield doc_id, text_key, len(markers) << 40, b"", *row[4:], digest.hexdigest(), copies

    return batches_of(rows(), _OUTPUT, _BATCH)


_RESULT = pa.schema([_OUTPUT.field(c) for c in ("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256")]
                    + [("restored_sha256", pa.string())])


def _digest_restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows():
        for _, document in groupby(rows_of(batches), itemgetter(0, 1)):
            digest = hashlib.sha256()
            for row in document:
                digest.update(row[3])
            doc_id, _, _, _, form, n, prefix, middle, output, copies = row
            yield from [(doc_id, n, form, prefix, middle, output, digest.hexdigest())] * copies

    return batches_of(rows(), _RESULT)


def round_trips(docs: DataFrame, mix: Mix = Mix(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the digests of the rearranged text and of the text restored from it.

    Columns: doc_id, n (lines), form, prefix_chars and middle_chars (null if
    plain), output_sha256, restored_sha256. The last one is the digest of the
    original text if nothing was lost.
    """
    output = pieces(docs, mix, id_col, text_col).mapInArrow(
        _digest_output, _PIECES_DDL + ", output_sha256 string, copies long")
    return output.sortWithinPartitions(*_KEY, "place").mapInArrow(
        _digest_restored, "doc_id long, n long, form string, prefix_chars long, middle_chars long, "
                          "output_sha256 string, restored_sha256 string")
