"""Near copies of documents by SimHash fingerprints within a few bits of each other.

Fingerprints are compared through anchors, the words of a covering code, instead
of pair by pair. The 64 bits fall into six blocks, and six sets of three blocks are chosen so
that, wherever ``MAX_BITS`` bits differ, at most one of them lies inside some
set. Each set holds 31 to 33 bits; its anchors are the words of the Hamming code of
length 31, next to the remaining bits as they are. Every word is within one
bit of an anchor (the covering radius), so a fingerprint sent to all anchors that
are nearest to it or to a word one bit away meets every partner at one of them.
About 100 short rows per distinct fingerprint cross the network, and an
anchor is shared by chance only once the table has some hundred million of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from risklens.llm.components import component_labels
from risklens.llm.tables import ROW, numbered, without_rows, written
from risklens.session import ship_library

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
_BLOCKS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))  # first bit and length
#: Any two blocks lie together in one set, so four differing bits leave a set with one of them at most.
_SETS = ((0, 1, 2), (0, 1, 3), (0, 4, 5), (1, 4, 5), (2, 3, 4), (2, 3, 5))
_CODE_BITS = 31
_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """Majority of the bits of all shingle hashes; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, ends, at = b" ".join(words), [], -1
    for word in words:
        at += len(word) + 1
        ends.append(at)
    size = min(shingle, len(words))
    starts = [0, *(e + 1 for e in ends[:len(words) - size])]
    counts = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for k in range(0, len(starts), _CHUNK):
        hashes = [digest(joined[a:b], SEED) for a, b in zip(starts[k:k + _CHUNK], ends[size - 1 + k:])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<u8")[0])


def _code_moves() -> np.ndarray:
    """By syndrome: what to flip in a 31-bit word to reach each code word near it or near a word one bit away."""
    moves = np.full((32, 16), -1, np.int64)
    moves[0, 0] = 0
    for s in range(1, 32):
        pairs = {frozenset((i, i ^ s)) for i in range(1, 32) if i != s}
        moves[s] = [1 << s - 1, *sorted(sum(1 << i - 1 for i in pair) for pair in pairs)]
    return moves


_MOVES = _code_moves()
_PARITY = [np.uint64(sum(1 << i - 1 for i in range(1, 32) if i >> k & 1)) for k in range(5)]


def anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(anchor, index of the fingerprint) for an array of unsigned 64-bit fingerprints."""
    found, rows = [], []
    index = np.arange(len(prints))
    for number, blocks in enumerate(_SETS):
        word, width = np.zeros(len(prints), np.uint64), 0
        for block in blocks:
            first, length = _BLOCKS[block]
            word |= (prints >> np.uint64(first) & np.uint64((1 << length) - 1)) << np.uint64(width)
            width += length
        syndrome = sum((np.bitwise_count(word & mask) & 1).astype(np.int64) << k for k, mask in enumerate(_PARITY))
        word = word.astype(np.int64) | number << 40
        moves = _MOVES[syndrome]
        real = moves >= 0
        found.append((word[:, None] ^ moves)[real])
        rows.append(np.broadcast_to(index[:, None], moves.shape)[real])
        for extra in range(_CODE_BITS, width):
            found.append(word ^ moves[:, 0] ^ (1 << extra))
            rows.append(index)
    return np.concatenate(found), np.concatenate(rows)


def _anchor_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False)
        for at in range(0, len(prints), 4096):
            part = prints[at:at + 4096]
            keys, rows = anchors(part.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(part[rows])], names=["anchor", "print"])


def _stars(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links from each fingerprint of one anchor to the first one of its group; loners have none.

    A fingerprint leaves the search as soon as it is reached, so a large group of
    close fingerprints takes few comparisons and never yields all its pairs.
    """
    left, links = np.unique(prints), []
    while len(left) > 1:
        head, reached, left = left[0], [left[0]], left[1:]
        while reached and len(left):
            near = np.bitwise_count((left ^ reached.pop()).view(np.uint64)) <= max_bits
            if near.any():
                reached.extend(left[near])
                links += [(int(x), int(head)) for x in left[near]]
                left = left[~near]
    return links


def links_by_anchor(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links within each run of equal ``keys``."""
    bounds = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1, append=keys[-1] + 1))
    group = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    worth = np.diff(bounds) > 16
    for step in range(1, 16):  # small groups are worth a search only if some pair of them is close
        same = keys[step:] == keys[:-step]
        if not same.any():
            break
        near = np.bitwise_count((prints[step:] ^ prints[:-step]).view(np.uint64)) <= max_bits
        worth[group[step:][same & near]] = True
    return [link for g in np.flatnonzero(worth) for link in _stars(prints[bounds[g]:bounds[g + 1]], max_bits)]


def _linker(max_bits: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(keys: list[np.ndarray], prints: list[np.ndarray]) -> pa.RecordBatch:
            found = links_by_anchor(np.concatenate(keys), np.concatenate(prints), max_bits)
            u, v = zip(*set(found)) if found else ([], [])
            return pa.RecordBatch.from_arrays([pa.array(u, pa.int64()), pa.array(v, pa.int64())], names=["u", "v"])

        keys: list[np.ndarray] = []
        prints: list[np.ndarray] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            key, value = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            last = int(np.searchsorted(key, key[-1]))  # the last anchor may go on in the next batch
            if last or keys and keys[-1][-1] != key[0]:
                keys.append(key[:last])
                prints.append(value[:last])
                yield out(keys, prints)
                keys, prints = [], []
            keys.append(key[last:])
            prints.append(value[last:])
        if keys:
            yield out(keys, prints)
    return link


def _print_batches(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t, shingle) for t in batch.column(2).to_pylist()], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(values)], names=[ROW, "doc_id", "print"])
    return run


def near_copies(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """One row per document: ROW, doc_id, print (the fingerprint as a signed long), component_id, first.

    Fingerprints link when at most ``max_bits`` (4 or fewer) bits differ;
    ``component_id`` is the smallest id among all documents linked directly or
    through others. ``first`` marks one row of each group, that with the
    smallest id; null ids rank last. Texts without words have fingerprint 0 and link like any other.
    """
    if max_bits > MAX_BITS:
        raise ValueError(f"the anchors cover up to {MAX_BITS} differing bits")
    spark = docs.sparkSession
    ship_library(spark)
    row = F.col(ROW) if ROW in docs.columns else F.monotonically_increasing_id()
    narrow = docs.select(row.alias(ROW), F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    members = written(narrow.mapInArrow(_print_batches(shingle), f"{ROW} long, doc_id long, print long"), "simhash")
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)
    nodes = written(members.groupBy("print").agg(F.min(rank).alias("head")), "simhash-prints")
    links = (nodes.select("print").mapInArrow(_anchor_batches, "anchor long, print long")
             .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_linker(max_bits), "u long, v long"))
    labels = component_labels(links).withColumnRenamed("node", "print")
    named = nodes.join(labels, "print", "left").withColumn("label", F.coalesce("label", "print"))
    heads = named.groupBy("label").agg(F.min("head").alias("head"))
    groups = written(named.select("print", "label").join(heads, "label").select("print", "head"), "simhash-groups")
    return members.join(groups, "print").select(
        ROW, "doc_id", "print", F.col("head.doc_id").alias("component_id"), (F.col(ROW) == F.col(f"head.{ROW}")).alias("first"))


def drop_near_copies(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near copies, all columns unchanged."""
    rows = numbered(docs, "near-dedup")
    return without_rows(rows, near_copies(rows, shingle, max_bits, id_col, text_col).filter(~F.col("first")))
