"""Benchmark passages in training documents, found by word n-grams.

Texts are lower-cased (A-Z) and cut into words; every benchmark item gives its
windows of ``n`` consecutive words (an item of fewer words is one window). The
hashes of all windows form a sorted set that is broadcast, the windows of every
document are looked up in it, and each hit is verified word by word. The set is
built from blocks of the benchmark of at most ``block_bytes`` of text; a
larger benchmark is scanned in several passes, one broadcast block each, over
the same rows without a shuffle.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from risklens.session import ship_library

WINDOW_WORDS = 10
#: Text of the benchmark that is broadcast at once.
BLOCK_BYTES = 16 * 1024 * 1024
_FOUND = "n_words long, runs array<long>, items array<string>"

# Bytes outside words become blanks; A-Z become a-z; bytes of non-ASCII characters are word bytes.
_WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))
_STEP = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


def _hashes(numbers: np.ndarray, n: int) -> np.ndarray:
    """A hash of each window of ``n`` consecutive word numbers, built from hashes of shorter windows."""
    mixed = (numbers + np.uint64(1)) * _STEP
    mixed ^= mixed >> np.uint64(29)
    total = np.zeros(max(0, len(mixed) - n + 1), np.uint64)
    for k in range(n):
        total = total * _STEP + mixed[k:k + len(total)]
        total ^= total >> np.uint64(31)
    return total


class WindowSet:
    """The windows of some benchmark items: sorted hashes with the place of each in one array of word numbers.

    Takes about 24 bytes a word of the benchmark, and its vocabulary.
    """

    def __init__(self, items: list[tuple[str | None, str | None]], n: int):
        self.names, self.numbers, words, counts = [item_id for item_id, _ in items], {}, array("I"), []
        for _, text in items:
            counts.append(-len(words))
            words.extend(self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text))
            counts[-1] += len(words)
        self.words, counts = np.frombuffer(words, np.uint32) if words else np.zeros(0, np.uint32), np.array(counts, np.int64)
        self.ends = np.cumsum(counts)
        self.by_length: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        left = np.repeat(self.ends, counts) - np.arange(len(self.words))  # words from each place to the end of its item
        whole = np.repeat(counts, counts)
        for size in np.unique(np.minimum(counts[counts > 0], n)).tolist():
            places = np.flatnonzero((left >= size) & ((whole == size) | (whole > size) & (size == n)))
            hashes = _hashes(self.words.astype(np.uint64), size)[places]
            order = np.argsort(hashes, kind="stable")
            self.by_length[size] = hashes[order], places[order].astype(np.uint32)

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word ranges (start, end) of verified windows, and the items they come from."""
        number = self.numbers.get
        ids = np.fromiter((number(w, 0) for w in words), np.uint64, len(words))
        runs, items = [], set()
        known = np.concatenate([[0], np.cumsum(ids > 0)])
        for size, (hashes, places) in self.by_length.items():
            if len(ids) < size:
                continue
            starts = np.flatnonzero(known[size:] - known[:-size] == size)
            wanted = _hashes(ids, size)[starts]
            first = np.searchsorted(hashes, wanted)
            met = np.flatnonzero(hashes[np.minimum(first, len(hashes) - 1)] == wanted)
            last = np.searchsorted(hashes, wanted[met], "right")
            for at, begin, end in zip(starts[met].tolist(), first[met].tolist(), last.tolist()):
                same = places[begin:end, None].astype(np.int64) + np.arange(size)
                same = places[begin:end][(self.words[same] == ids[at:at + size]).all(axis=1)]
                if len(same):
                    runs.append((at, at + size))
                    items.update(self.names[i] for i in np.unique(np.searchsorted(self.ends, same, "right")).tolist())
        return runs, items - {None}


def _joined(runs: list[tuple[int, int]]) -> list[int]:
    """Overlapping and touching ranges joined, as a flat list start, end, start, end, ..."""
    flat: list[int] = []
    for start, end in sorted(runs):
        if flat and start <= flat[-1]:
            flat[-1] = max(flat[-1], end)
        else:
            flat += [start, end]
    return flat


def _scanner(shared, text_at: int, found_at: int | None):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows: WindowSet = shared.value
        for batch in batches:
            counts, runs, items = [], [], []
            before = zip(batch.column(found_at + 1).to_pylist(), batch.column(found_at + 2).to_pylist()) if found_at else None
            for text in batch.column(text_at).to_pylist():
                words = words_of(text)
                hits, of = windows.find(words)
                if before:
                    old_runs, old_items = next(before)
                    hits += zip(old_runs[::2], old_runs[1::2])
                    of |= set(old_items)
                counts.append(len(words))
                runs.append(_joined(hits))
                items.append(sorted(of))
            own = batch.columns[:found_at] if found_at else batch.columns
            names = batch.schema.names[:len(own)]
            yield pa.RecordBatch.from_arrays(
                [*own, pa.array(counts, pa.int64()), pa.array(runs, pa.list_(pa.int64())), pa.array(items, pa.list_(pa.string()))],
                names=[*names, "n_words", "runs", "items"])
    return scan


def find_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text", n: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with ``n_words``, ``runs`` and ``items``.

    ``runs`` lists the hit word ranges (start, end, start, end, ...; ends
    exclusive), ``items`` the ids, as sorted strings, of the benchmark items with
    windows in the text. Null texts have no words. Items that share an id count
    once; an item without an id marks words but adds no id. Columns of ``docs``
    with these three names are replaced.
    """
    spark = docs.sparkSession
    ship_library(spark)
    docs = docs.drop("n_words", "runs", "items")
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("words"))
    size = items.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    blocks = size // block_bytes + 1
    found, width = docs, len(docs.columns)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), _FOUND])
    for block in range(blocks):
        part = items if blocks == 1 else items.filter(F.pmod(F.xxhash64("item", "words"), F.lit(blocks)) == block)
        shared = spark.sparkContext.broadcast(WindowSet([tuple(r) for r in part.collect()], n))
        found = found.mapInArrow(_scanner(shared, docs.columns.index(text_col), width if block else None), schema)
    return found


def hit_words(runs: str = "runs"):
    """Number of words inside the ranges of a ``runs`` column."""
    return F.coalesce(F.aggregate(F.transform(F.col(runs), lambda x, i: F.when(i % 2 == 1, x).otherwise(-x)),
                                  F.lit(0).cast("long"), lambda a, x: a + x), F.lit(0).cast("long"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", n: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the documents that hold a window of a benchmark item; columns unchanged."""
    plain = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))
    found = find_passages(plain, benchmark, f"c{docs.columns.index(text_col)}", n=n)
    return found.filter(F.size("runs") == 0).select(*(F.col(f"c{i}").alias(c) for i, c in enumerate(docs.columns)))
