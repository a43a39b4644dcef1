"""Passages that repeat across documents, removed byte by byte with suffix arrays.

Every string of ``SPAN`` bytes belongs to the 16-byte string inside it with the
smallest hash, its anchor, so equal strings meet at equal anchors. Documents are
cut into pieces, runs of strings with the same anchor (about 70 bytes each). Anchors
seen in one document only are dropped early. The pieces of the others are dealt
out by anchor, in order of document id, and each task builds suffix arrays over
shards of about a megabyte of distinct pieces: neighbours that agree on ``SPAN`` bytes
are the same string, which stays in its first document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from risklens.llm.suffix_array import repeats_predecessor, suffix_array
from risklens.llm.tables import written
from risklens.session import ship_library

SPAN = 50
ANCHOR_BYTES = 16
SHARD_BYTES = 1 << 20
_CHUNK = 1 << 20
_NO_ID = -(1 << 63)
_PRIME, _MIX = np.uint64(0x100000001B3), np.uint64(0x9E3779B97F4A7C15)


def _hashes(data: np.ndarray) -> np.ndarray:
    """A 48-bit hash of the ``ANCHOR_BYTES`` bytes from each position, doubled up from single bytes.

    Two zero bytes in each anchor save shuffle space; strings that share a hash by chance only meet in vain.
    """
    total, power, size = data.astype(np.uint64) + np.uint64(1), _PRIME, 1
    while size < ANCHOR_BYTES:
        total = total[:-size] * power + total[size:]
        power, size = power * power, 2 * size
    total ^= total >> np.uint64(32)
    total *= _MIX
    return (total ^ total >> np.uint64(29)) >> np.uint64(16)


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def pieces(text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(anchor, start, end) of the pieces of ``text``; each holds ``SPAN`` bytes or more, and they overlap."""
    with np.errstate(over="ignore"):
        for at in range(0, len(text) - SPAN + 1, _CHUNK):
            data = np.frombuffer(text, np.uint8, min(_CHUNK + SPAN - 1, len(text) - at), at)
            anchor = _window_minima(_hashes(data), SPAN - ANCHOR_BYTES + 1).view(np.int64)
            cuts = np.flatnonzero(np.diff(anchor)) + 1
            starts = np.r_[0, cuts]
            yield anchor[starts], starts + at, np.r_[cuts, len(anchor)] + at + SPAN - 1


def _anchor_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        anchors, ids = [], []
        for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
            found = [a for a, _, _ in pieces(text.encode())]
            if found:
                anchors.append(np.unique(np.concatenate(found)))
                ids.append(np.full(len(anchors[-1]), doc_id))
        if anchors:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(anchors)), pa.array(np.concatenate(ids))],
                                             names=["anchor", "doc_id"])


def _piece_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["anchor", "doc_id", "doc", "start", "piece"]
    for batch in batches:
        out, size = [], 0
        for doc_id, doc, text, shared in zip(*(c.to_pylist() for c in batch.columns)):
            text, shared = text.encode(), np.array(shared, np.int64)
            for anchor, start, end in pieces(text):
                kept = np.isin(anchor, shared)
                rows = zip(anchor[kept].tolist(), start[kept].tolist(), end[kept].tolist())
                new = [(a, doc_id, doc, s, text[s:e]) for a, s, e in rows]
                out += new
                size += len(new)
            if size > 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=names)
                out, size = [], 0
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=names)


class Shard:
    """Distinct pieces with the first document that has them."""

    def __init__(self):
        self.first: dict[bytes, tuple[int, int, int, int]] = {}  # piece -> anchor, doc_id, doc, start
        self.again: dict[bytes, list[tuple[int, int, int]]] = {}  # further places (doc_id, doc, start) under the same id
        self.size = 0  # bytes of new pieces, without those kept from an earlier shard

    def add(self, piece: bytes, place: tuple[int, int, int, int]) -> None:
        self.first[piece] = place
        self.size += len(piece) + 1

    def removed(self) -> tuple[list[tuple[int, int, int, int]], set[bytes]]:
        """(doc_id, doc, start, end) of the strings that an earlier document has, and the pieces made up of these alone."""
        names, places = list(self.first), np.array(list(self.first.values()), np.int64).reshape(-1, 4)
        if not names:
            return [], set()
        text = np.frombuffer(b"\0".join(names) + b"\0", np.uint8)
        lengths = np.fromiter(map(len, names), np.int64, len(names))
        begins = np.r_[0, np.cumsum(lengths + 1)[:-1]]
        codes = text.astype(np.int16) + 1
        codes[begins + lengths] = 0
        owner = np.repeat(np.arange(len(names)), lengths + 1)
        whole = np.arange(len(text)) - begins[owner] <= (lengths - SPAN)[owner]  # strings that end inside their piece
        order = suffix_array(codes, SPAN)
        order = order[whole[order]]
        heads = np.flatnonzero(~repeats_predecessor(text, order, SPAN))
        docs = places[owner, 1]
        first = np.repeat(np.minimum.reduceat(docs[order], heads), np.diff(np.r_[heads, len(order)]))
        late = np.zeros(len(text) + 1, bool)
        late[order] = first < docs[order]
        edges = np.flatnonzero(np.diff(late, prepend=False))
        starts, ends = edges[::2], edges[1::2]
        of = owner[starts]
        starts, ends = starts - begins[of], ends - begins[of] + SPAN - 1
        spans = [(doc_id, doc, at + start, at + end) for i, start, end in zip(of.tolist(), starts.tolist(), ends.tolist())
                 for doc_id, doc, at in [places[i, 1:].tolist(), *self.again.get(names[i], ())]]
        full = of[ends - starts == lengths[of]]
        return spans, {names[i] for i in full.tolist()}


def _repeat_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Removed ranges from pieces in order of anchor and document id.

    A piece that an earlier document has as a whole goes at once and is not
    stored. When an anchor goes on beyond a full shard, only its pieces that hold new strings are kept.
    """
    shard, out = Shard(), []

    def flush() -> pa.RecordBatch:
        columns = zip(*out) if out else [[]] * 4
        batch = pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "doc", "start", "end"])
        out.clear()
        return batch

    for batch in batches:
        for anchor, doc_id, doc, start, piece in zip(*(c.to_pylist() for c in batch.columns)):
            if shard.size > SHARD_BYTES:
                spans, full = shard.removed()
                out += spans
                old, shard = shard, Shard()
                for known, place in old.first.items():
                    if place[0] == anchor and known not in full:
                        shard.first[known] = place
                yield flush()
            known = shard.first.get(piece)
            if known is None:
                shard.add(piece, (anchor, doc_id, doc, start))
            elif known[1] < doc_id:
                out.append((doc_id, doc, start, start + len(piece)))
            else:
                shard.again.setdefault(piece, []).append((doc_id, doc, start))
        if len(out) > 100_000:
            yield flush()
    out += shard.removed()[0]
    yield flush()


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        kept, removed = [], []
        for text, ranges in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            text, runs = text.encode(), []
            for r in ranges or []:
                if runs and r["start"] <= runs[-1]["end"]:
                    runs[-1]["end"] = max(runs[-1]["end"], r["end"])
                else:
                    runs.append(r)
            ends, starts = [0, *(r["end"] for r in runs)], [*(r["start"] for r in runs), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(ends, starts)))
            removed.append(runs)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()), pa.array(removed, kind)],
                                         names=["doc_id", "kept", "removed"])


def _doc() -> Column:
    """Tells documents apart that share an id, in 48 bits."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 16)


def _copies(named: DataFrame) -> DataFrame:
    """(doc_id, doc, size, copy) of each document; ``copy``: a document with a smaller id has the same text.

    Of such a document every string of ``SPAN`` bytes repeats, so it needs no pieces.
    """
    texts = written(named.select("doc_id", _doc().alias("doc"), F.octet_length("text").cast("long").alias("size"),
                                 F.unhex(F.sha2("text", 256)).alias("digest")), "passage-copies")
    firsts = texts.groupBy("digest").agg(F.min("doc_id").alias("first"))
    return written(texts.join(firsts, "digest").select("doc_id", "doc", "size", (F.col("first") < F.col("doc_id")).alias("copy")),
                   "passage-copies")


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, ``kept`` (the bytes that stay) and ``removed`` (start, end in UTF-8 bytes).

    A byte goes when some string of ``SPAN`` bytes over it also starts in a
    document with a smaller id. Null texts are empty, a null id counts as
    smallest, and documents that share an id never remove each other's text.
    """
    ship_library(docs.sparkSession)
    text, known_id = F.coalesce(F.col(text_col), F.lit("")), F.col(id_col).cast("long")
    # All joins with texts below use these columns and this key, so Spark moves the texts once.
    named = docs.select(F.coalesce(known_id, F.lit(_NO_ID)).alias("doc_id"), text.alias("text"))
    copies = _copies(named)
    copied = copies.groupBy("doc_id").agg(F.min("copy").alias("copy")).filter("copy").select("doc_id")
    # One short row per id is looked up; the texts are neither sorted nor moved again.
    fresh = named.join(copied.hint("shuffle_hash"), "doc_id", "left_anti")
    same = Window.partitionBy("anchor")
    shared = (fresh.select("doc_id", "text").mapInArrow(_anchor_batches, "anchor long, doc_id long")
              .withColumns({"low": F.min("doc_id").over(same), "high": F.max("doc_id").over(same)})
              .filter("low < high").groupBy("doc_id").agg(F.collect_list("anchor").alias("shared")))
    found = (named.join(shared, "doc_id").select("doc_id", _doc().alias("doc"), "text", "shared")
             .mapInArrow(_piece_batches, "anchor long, doc_id long, doc long, start long, piece binary")
             .repartition("anchor").sortWithinPartitions("anchor", "doc_id")
             .mapInArrow(_repeat_batches, "doc_id long, doc long, start long, end long"))
    whole = copies.filter(F.col("copy") & (F.col("size") >= SPAN)).select(
        "doc_id", "doc", F.lit(0).cast("long").alias("start"), F.col("size").alias("end"))
    ranges = found.union(whole).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end", "doc"))).alias("ranges"))
    own = F.filter("ranges", lambda r: r["doc"] == F.col("doc"))
    return (named.join(ranges, "doc_id", "left").withColumn("doc", _doc())
            .select(F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "text", own.alias("ranges"))
            .mapInArrow(_cut, "doc_id long, kept binary, removed array<struct<start: bigint, end: bigint>>"))
