"""The prefix trie of a table of conversations: which openings they share, and how often.

A node is a distinct sequence of first turns. Its members are the conversations
that start with it; the root, of depth 0, has all of them.

Conversations are reduced to one list of turn hashes each and range-partitioned
in the order of these lists, so the members of a node lie side by side and an
opening that a third of all conversations share is spread over many tasks. A
task puts its lists into a padded matrix, sorts the rows, and reads the nodes of
every depth off the places where a column, or one before it, changes. Very long
conversations go through the matrix in panels of ``PANEL`` turns, so padding
never grows with the longest one.

Only the nodes on a task's first and last path may have members in other tasks.
These boundary nodes, two a depth at most, carry what lies below them in this
task, and are put together by a small aggregation.

Turns of a conversation are ordered by turn number, null first, then by role and
hash of the text. Null roles and texts count as empty; turns without a
conversation id are left out. A conversation's list must fit in a task (20 bytes a turn).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from risklens.llm.tables import batches_of, rows_of, written
from risklens.session import ship_library

#: Turns (and conversations) that one task sorts at once.
SHARD_TURNS = 400_000
PANEL = 32
_IDS = 50_000  # conversation ids in one piece of a digest's input
_NOBODY = hashlib.sha256(b"").hexdigest()

_NODES = pa.schema([
    ("path", pa.int64()), ("node", pa.string()), ("parent", pa.string()), ("conv_id", pa.int64()), ("depth", pa.int64()),
    ("parent_conv_id", pa.int64()), ("chars", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
    ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()), ("ids", pa.string())])
_NODES_DDL = ("path long, node string, parent string, conv_id long, depth long, parent_conv_id long, chars long, "
              "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, ids string")


def turn_lists(turns: DataFrame) -> DataFrame:
    """(conv_id, turns) per conversation: the hashes (high, low) and characters of its turns, in order.

    ``turns`` has the columns conv_id, turn, role and text, one row per turn.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn = F.struct(F.col("turn"), role.alias("role"), F.xxhash64(role, text).alias("high"),
                    F.xxhash64(F.lit(1), text, role).alias("low"), F.length(text).alias("chars"))
    listed = turns.filter("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.sort_array(F.collect_list(turn)).alias("turns"))
    return listed.select("conv_id", F.transform("turns", lambda t: F.struct(t["high"], t["low"], t["chars"])).alias("turns"))


def _small_ids(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """A small number for each distinct turn, in the order of the hashes."""
    order = np.lexsort((low, high))
    new = (high[order][1:] != high[order][:-1]) | (low[order][1:] != low[order][:-1])
    ids = np.zeros(len(high), np.int64)
    ids[order[1:]] = np.cumsum(new)
    return ids


class Shard:
    """The trie of the conversations in one task, as one array per measure with an entry per node."""

    def __init__(self, conv: np.ndarray, lengths: np.ndarray, high: np.ndarray, low: np.ndarray, chars: np.ndarray):
        self.conv, self.lengths, self.high, self.low, self.turn_chars = conv, lengths, high, low, chars
        self.begins = np.cumsum(lengths) - lengths
        self.levels: list[int] = [0]  # number of the first node of each depth
        self.parent, self.smallest, self.size, self.chars, self.ends = [], [], [], [], []
        self.paths: tuple[list, list] = ([], [])  # boundary nodes as (node, a member), from the root down
        self.node = np.zeros(len(conv), np.int64)  # deepest node of each conversation so far
        everyone = np.argsort(conv, kind="stable")
        self._level(0, everyone, np.zeros(1, np.int64), np.full(1, -1))
        ids, live, at = _small_ids(high, low), everyone[lengths[everyone] > 0], 0
        while len(live):
            self._panel(ids, live, at)
            at += PANEL
            live = live[lengths[live] > at]
        self.levels.append(self.levels[-1] + len(self.size[-1]))

    def _panel(self, ids: np.ndarray, rows: np.ndarray, at: int) -> None:
        """The nodes of depths ``at`` + 1 to ``at`` + PANEL."""
        column = np.arange(at, min(at + PANEL, self.lengths[rows].max()))
        inside = column < self.lengths[rows, None]
        matrix = np.full(inside.shape, -1)
        matrix[inside] = ids[(self.begins[rows, None] + column)[inside]]
        order = np.lexsort((self.conv[rows], *matrix.T[::-1], self.node[rows]))
        rows, matrix = rows[order], matrix[order]
        group = self.node[rows]
        changed = np.r_[True, group[1:] != group[:-1]]
        for depth, turn in enumerate(matrix.T, at + 1):
            changed[1:] |= turn[1:] != turn[:-1]
            live = turn >= 0
            members, starts = rows[live], np.flatnonzero(changed[live])
            self.levels.append(self.levels[-1] + len(self.size[-1]))
            self._level(depth, members, starts, self.node[members[starts]])

    def _level(self, depth: int, members: np.ndarray, starts: np.ndarray, parent: np.ndarray) -> None:
        """Add the nodes of one depth; ``members`` are sorted by node, those that end here also by id."""
        size = np.diff(np.r_[starts, len(members)])
        self.parent.append(parent)
        self.size.append(size)
        self.smallest.append(np.minimum.reduceat(self.conv[members], starts))
        self.chars.append(self.turn_chars[self.begins[members[starts]] + depth - 1] if depth else np.zeros(1, np.int64))
        ending = self.lengths[members] == depth
        ids, cuts = self.conv[members[ending]], np.cumsum(np.add.reduceat(ending.astype(np.int64), starts))
        self.ends.append((ids, cuts))
        self.node[members] = np.repeat(self.levels[depth] + np.arange(len(starts)), size)
        for path, place in zip(self.paths, (0, -1)):
            if len(path) == depth and (not depth or parent[place] == path[-1][0]):
                path.append((int(self.node[members[place]]), int(members[place])))

    def _summed(self, own: np.ndarray, parent: np.ndarray) -> np.ndarray:
        """``own`` summed over the subtree of each node."""
        total = own.copy()
        for start, end in zip(self.levels[-2:0:-1], self.levels[:1:-1]):
            np.add.at(total, parent[start:end], total[start:end])
        return total

    def _prefix_names(self, path: list[tuple[int, int]]) -> list[str]:
        """A name for each node of a boundary path that other tasks give it too: a digest of its turns."""
        digest, names = hashlib.blake2b(digest_size=16), []
        for depth, (_, member) in enumerate(path):
            if depth:
                turn = self.begins[member] + depth - 1
                digest.update(self.high[turn].tobytes() + self.low[turn].tobytes())
            names.append(digest.hexdigest())
        return names

    def rows(self, shard: int) -> Iterator[tuple]:
        parent, smallest, size, chars = (np.concatenate(a) for a in (self.parent, self.smallest, self.size, self.chars))
        depth = np.repeat(np.arange(len(self.size)), [len(s) for s in self.size])
        children = np.bincount(parent[1:], minlength=len(parent))
        leaf, saved = (children == 0).astype(np.int64), (size - 1) * chars
        shared = {}
        for path in self.paths:
            for (node, _), name in zip(path, self._prefix_names(path)):
                shared[node] = name
        edge = np.fromiter(shared, np.int64, len(shared))
        # What other tasks may add to is left to the aggregation over all tasks.
        leaf[edge] = saved[edge] = 0
        children -= np.bincount(parent[edge[edge > 0]], minlength=len(parent))
        leaves, saved = self._summed(leaf, parent), self._summed(saved, parent)
        ends, (first, last) = self._end_digests(shared), map(dict, self.paths)
        figures = zip(smallest.tolist(), depth.tolist(), parent.tolist(), chars.tolist(), size.tolist(), children.tolist(),
                      leaves.tolist(), saved.tolist())
        for node, (conv_id, level, above, length, *counts) in enumerate(figures):
            if node not in shared:
                name = shared.get(above)
                yield (None, None, name, conv_id, level, None if name else int(smallest[above]), length, *counts,
                       next(ends), None)
            else:
                yield from next(ends)
                yield (2 * shard + (node not in first), shared[node], shared.get(above),
                       conv_id, level, None, length, *counts, None, None)
        for node in first.keys() & last.keys():  # on both paths, counted on the first
            yield (2 * shard + 1, shared[node], shared.get(int(parent[node])), int(smallest[node]), int(depth[node]), None,
                   int(chars[node]), 0, 0, 0, 0, None, None)

    def _end_digests(self, shared: dict[int, str]) -> Iterator:
        """Per node the digest of the ids that end there; for a boundary node, rows that hold these ids."""
        node = 0
        for ids, cuts in self.ends:
            ids, start = ids.tolist(), 0
            for end in cuts.tolist():
                if node in shared:
                    name, own = shared[node], ids[start:end]
                    yield [(None, name, None, part[0], *[None] * 8, ",".join(map(str, part)))
                           for part in (own[i:i + _IDS] for i in range(0, len(own), _IDS))]
                elif start == end:
                    yield _NOBODY
                else:
                    yield hashlib.sha256(",".join(map(str, ids[start:end])).encode()).hexdigest()
                node, start = node + 1, end


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(batches) if (batches := [b for b in batches if b.num_rows]) else None
    if table is None:
        return
    lists = table.column("turns").combine_chunks()
    turns = lists.flatten()
    high, low, chars = (turns.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3))
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    shard = Shard(table.column("conv_id").to_numpy(), lengths, high, low, chars)
    yield from batches_of(shard.rows(table.column("shard")[0].as_py()), _NODES)


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node from pieces of its id list, in order."""
    def rows():
        name, digest = None, None
        for node, _, ids in rows_of(batches):
            if node != name:
                if name is not None:
                    yield name, digest.hexdigest()
                name, digest = node, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        if name is not None:
            yield name, digest.hexdigest()

    return batches_of(rows(), pa.schema([("node", pa.string()), ("ends_sha256", pa.string())]))


def _boundary_nodes(found: DataFrame) -> DataFrame:
    """The nodes that tasks may share, put together."""
    parts = found.filter("path is not null")
    whole = parts.groupBy("node").agg(
        F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.max("chars").alias("chars"),
        F.min("conv_id").alias("conv_id"), F.min("path").alias("owner"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")))
    below = whole.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("shared_children"))
    whole = written(whole.join(below, "node", "left").withColumn(
        "n_children", F.col("n_children") + F.coalesce("shared_children", F.lit(0))), "boundary-nodes")
    # A boundary node's own figures count once, on the first path that holds it, for every node above it.
    own = parts.select("path", "node").join(whole.select("node", "owner", "depth", "n_children", "n_convs", "chars"), "node")
    counted, upwards = F.col("path") == F.col("owner"), Window.partitionBy("path").orderBy(F.desc("depth"))
    sums = own.select(
        "node", F.sum((counted & (F.col("n_children") == 0)).cast("long")).over(upwards).alias("leaves"),
        F.sum(F.when(counted, (F.col("n_convs") - 1) * F.col("chars")).otherwise(0)).over(upwards).alias("saved"),
    ).groupBy("node").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    ends = (found.filter("ids is not null").select("node", "conv_id", "ids").repartition("node")
            .sortWithinPartitions("node", "conv_id").mapInArrow(_digest_ids, "node string, ends_sha256 string"))
    return whole.join(sums, "node").join(ends, "node", "left").select(
        "node", "parent", "conv_id", "depth", "n_convs", "n_children", (F.col("n_leaves") + F.col("leaves")).alias("n_leaves"),
        (F.col("saved_tokens") + F.col("saved")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(_NOBODY)).alias("ends_sha256"))


def prefix_trie(lists: DataFrame) -> DataFrame:
    """One row per node of the trie of ``lists`` (conv_id, turns), as made by ``turn_lists``; each conv_id once.

    conv_id is the smallest member, parent_conv_id that of the parent (null for
    the root), depth the number of turns. n_convs counts members, n_children
    and n_leaves the nodes right below and the childless ones in the subtree,
    the node included. saved_tokens is what storing each shared turn once
    saves in the subtree, in characters. ends_sha256 digests the ids of the
    conversations that end here. No conversations, no rows.
    """
    ship_library(lists.sparkSession)
    lists = written(lists.select("conv_id", "turns"), "turn-lists")
    size = lists.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    found = written(lists.repartitionByRange(1 + size // SHARD_TURNS, "turns", "conv_id")
                    .select(F.spark_partition_id().alias("shard"), "conv_id", "turns")
                    .mapInArrow(_shard_nodes, _NODES_DDL), "trie-nodes")
    boundary = written(_boundary_nodes(found), "boundary-trie")
    columns = ["depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    inner = found.filter("node is null")
    above = boundary.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    at_edge = inner.filter("parent is not null").select("conv_id", "parent", *columns).union(
        boundary.select("conv_id", "parent", *columns)).join(above, "parent", "left")
    order = ["conv_id", "depth", "parent_conv_id", *columns[1:]]
    return inner.filter("parent is null").select(*order).union(at_edge.select(*order))
