"""Packing tokenised documents into fixed-length training sequences.

Every scan task packs its own documents: it keeps at most ``open_bins`` partly
filled sequences, marked in a bitset by their free space, and puts each piece
into the fullest one that can take it. When no bin fits and all are in use, the
fullest is closed. Pieces of one batch arrive longest first, which leaves small
pieces for the gaps. No text crosses the network, and a rerun task packs the
same rows the same way.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from risklens.session import ship_library

SEQUENCE_TOKENS = 2048
OPEN_BINS = 1024
BATCH_DOCS = 5_000
#: How byte-level vocabularies with this split cut a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BLANKS = re.compile(r"\s*")
_PIECES = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"


def _byte_of_char() -> dict[str, int]:
    """Byte-level vocabularies write visible bytes as themselves and the others from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


@functools.lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> Callable[[str], list[int]]:
    """Turns texts into the ids of a byte-level BPE tokenizer file's content; ids are also the merge ranks.

    Where an added token of the file, such as ``<|endoftext|>``, stands in a text, it gets its own id.
    """
    spec, byte = json.loads(tokenizer_json), _byte_of_char()
    added = {t["content"]: t for t in spec["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in added}
    ordinary = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    marks = re.compile("|".join(rf"(?<!\w){re.escape(c)}(?!\w)" if added[c]["single_word"] else re.escape(c)
                                for c in sorted(added, key=len, reverse=True)) or "(?!)")

    def encode(text: str) -> list[int]:
        ids, at = [], 0
        for mark in marks.finditer(text):
            token, before = added[mark[0]], text[at:mark.start()]
            ids += [*ordinary(before.rstrip() if token["lstrip"] else before), token["id"]]
            at = mark.end()
            if token["rstrip"]:
                at = _BLANKS.match(text, at).end()
        return ids + ordinary(text[at:]) if at else ordinary(text)
    return encode


class OpenBins:
    """Best fit over a fixed number of open sequences."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.open = self.made = 0
        self.spaces = 0  # bit f is set while a bin with f free places is open
        self.by_space: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _take(self, space: int) -> int:
        bins = self.by_space[space]
        taken = bins.pop()
        if not bins:
            self.spaces ^= 1 << space
        self.open -= 1
        return taken

    def place(self, length: int) -> tuple[int, int]:
        """The bin for a piece and the piece's place in it."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            chosen = self._take(space)
        else:
            if self.open == self.limit:
                self._take((self.spaces & -self.spaces).bit_length() - 1)  # the fullest closes
            space, chosen = self.capacity, self.made
            self.made += 1
        if left := space - length:
            self.by_space[left].append(chosen)
            self.spaces |= 1 << left
            self.open += 1
        return chosen, self.capacity - space


def cuts(total: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document; only the first may be shorter than ``capacity``."""
    first = total % capacity or capacity
    return [(0, first), *((at, capacity) for at in range(first, total, capacity))]


def _packer(shared, capacity: int, limit: int, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value)
        bins, base = OpenBins(capacity, limit), TaskContext.get().partitionId() << 36
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH_DOCS):
                batch = whole.slice(at, BATCH_DOCS)
                pieces = []
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    ids = np.array(encode(text or ""), "<u4").tobytes() + end
                    pieces += [(doc_id, k, start, n, ids[4 * start:4 * (start + n)])
                               for k, (start, n) in enumerate(cuts(len(ids) // 4, capacity))]
                places = [(0, 0)] * len(pieces)
                for i in sorted(range(len(pieces)), key=lambda i: -pieces[i][3]):
                    places[i] = bins.place(pieces[i][3])
                columns = [*zip(*pieces), [base + b for b, _ in places], [offset for _, offset in places]]
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, kinds)],
                    names=["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"])
    return pack


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = SEQUENCE_TOKENS,
                   open_bins: int = OPEN_BINS, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document with its token ids and its place in a sequence.

    Every document is its token ids followed by ``end_id``; a null or empty
    text is ``end_id`` alone. ``ids`` holds little-endian unsigned 32-bit
    numbers. Rows that repeat are packed as separate documents.
    ``tokenizer_file`` is a byte-level BPE tokenizer in JSON; by default
    ``byte_bpe_50k.json`` in the folder named by TOKENIZER_DIR. Only the driver reads it.
    """
    spark = docs.sparkSession
    ship_library(spark)
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())
    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return narrow.mapInArrow(_packer(shared, capacity, open_bins, end_id), _PIECES)
