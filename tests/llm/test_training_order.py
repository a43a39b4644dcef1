"""Fill-in-middle texts, shared lines and prefix tries against plain versions of the same rules."""

import hashlib
import random
import re
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from risklens.llm import common_lines, fill_in_middle, prefix_trie

SCHEMA = "doc_id long, text string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    lines = [f"line {i} " + "abc def " * rng.randint(0, 6) for i in range(30)] + ["", "  ", "short", "é" * 25, "Ünïcode line of some length"]
    rows = [(i, "\n".join(rng.choice(lines) for _ in range(rng.randint(0, 12)))) for i in range(60)]
    rows += [(70, None), (71, ""), (72, "\n"), (73, "\n\n\n"), (74, "no break at the end"), (75, "has <S> in it\nnext"),
             (76, "one very long line " * 20_000 + "\nand an end"), (77, "\r\nwindows\r\n" * 3), (None, "text without an id\nsecond")]
    return spark.createDataFrame(rows + rows[3:5], SCHEMA)


def plain_fill_in_middle(doc_id, text):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, _, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    a, b = sorted((h1 % (len(lines) + 1), h2 % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if h4 % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("piece_chars", [7, 1 << 15])
def test_fill_in_middle_round_trip(spark, docs, piece_chars):
    want = sorted(((r.doc_id, *plain_fill_in_middle(r.doc_id, r.text)[:4], sha(plain_fill_in_middle(r.doc_id, r.text)[4]),
                    sha(r.text or "")) for r in docs.collect()), key=str)
    pieces = fill_in_middle.pieces(docs, fill_in_middle.Mix(piece_chars=piece_chars))
    assert max(len(p.piece) for p in pieces.select("piece").collect()) <= 2 * piece_chars + 3
    found = fill_in_middle.round_trips(docs, fill_in_middle.Mix(piece_chars=piece_chars)).collect()
    assert sorted(map(tuple, found), key=str) == want


def test_fill_in_middle_texts_and_shares(spark, docs):
    texts = {(r.doc_id, r.text) for r in fill_in_middle.rearrange(docs).collect()}
    assert texts == {(r.doc_id, plain_fill_in_middle(r.doc_id, r.text)[4]) for r in docs.collect()}
    mix = fill_in_middle.Mix(rearranged=0)
    assert {r.form for r in fill_in_middle.rearrange(docs, mix).collect()} == {"plain"}
    many = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("a\nb\nc").alias("text"))
    forms = dict(fill_in_middle.round_trips(many, fill_in_middle.Mix(rearranged=50, suffix_first=20)).groupBy("form").count().collect())
    assert abs(forms["plain"] - 1000) < 120 and abs(forms["spm"] - 200) < 70
    assert fill_in_middle.round_trips(docs.limit(0)).count() == 0


def plain_shared_lines(rows, min_chars=20, min_docs=3):
    """(doc_id, kept text, lines, dropped) by the definition; rows that repeat id and text are one document."""
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))
    order = lambda doc: (doc[0] is not None, doc[0] or 0)
    holders = defaultdict(set)
    for doc in rows:
        for line in (doc[1] or "").split("\n"):
            if len(key(line)) >= min_chars:
                holders[key(line)].add((doc[0], doc[1]))
    for doc in rows:
        lines = (doc[1] or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < min_docs or (doc[0], doc[1]) == max(holders[key(x)], key=order)]
        yield doc[0], "\n".join(kept), len(lines), len(lines) - len(kept)


@pytest.mark.parametrize("partitions", ["1", "40"])
def test_shared_lines_match_their_definition(spark, docs, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    settings = {"spark.sql.shuffle.partitions": partitions, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:  # with many partitions most digests are cut by a range
        common = docs.union(spark.range(200, 500).select("id", F.concat(F.lit("A line that all of these documents hold \nx\n"), F.col("id") % 7)))
        found = common_lines.apply_bitmaps(common, common_lines.keep_bitmaps(common)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = list(plain_shared_lines([tuple(r) for r in common.collect()]))
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)
    assert sum(r.n_dropped for r in found) > 299


def test_bitmaps_are_small_and_only_for_documents_that_lose_lines(spark):
    rows = [(i, "the same line in each document\n" * 5000 + str(i)) for i in range(4)] + [(9, "nothing shared at all here")]
    maps = {r.doc_id: r.keep for r in common_lines.keep_bitmaps(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(maps) == {0, 1, 2} and all(len(m) < 50 for m in maps.values())
    assert zlib.decompress(maps[0]) == bytes(625)
    none = spark.createDataFrame([], SCHEMA)
    assert common_lines.apply_bitmaps(none, common_lines.keep_bitmaps(none)).count() == 0


def plain_trie(conversations):
    """Node rows by the definition from {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
    for node, convs in members.items():
        ends = sorted(c for c in convs if len(conversations[c]) == len(node))
        yield (min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]), leaves[node],
               saved[node], sha(",".join(map(str, ends))))


@pytest.fixture(scope="module")
def turns(spark):
    # Made-up chat turns: few distinct ones, so that conversations share openings.
    rng, rows = random.Random(8), []
    for conv in range(300):
        for turn in range(rng.choice([1, 2, 2, 3, 5, 8])):
            rows.append((conv, turn, rng.choice(["user", None]), rng.choice(["hi", "ok then", "", None])))
    rows += [(conv, 1, "user", "the same in a third of all") for conv in range(400, 560)]
    rows += [(900 + i, turn, "user", f"step {turn}") for i in range(3) for turn in range(150 - i)]  # longer than a panel
    rows += [(950, None, "user", "no number"), (950, 3, "user", "hi"), (None, 1, "user", "no conversation")]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")


@pytest.mark.parametrize("shard_turns", [1 << 20, 40])
def test_trie_matches_its_definition(spark, turns, monkeypatch, shard_turns):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard_turns)
    conversations = defaultdict(list)
    rows = [r for r in turns.collect() if r.conv_id is not None]
    for r in sorted(rows, key=lambda r: (r.conv_id, -1 if r.turn is None else r.turn)):
        conversations[r.conv_id].append((r.role or "", r.text or ""))
    conversations[999] = []
    lists = prefix_trie.turn_lists(turns)
    lists = lists.union(spark.createDataFrame([(999, [])], lists.schema))
    found = [tuple(r) for r in prefix_trie.prefix_trie(lists).collect()]
    assert sorted(found, key=str) == sorted(plain_trie(conversations), key=str)


def test_trie_of_nothing(spark, turns):
    assert prefix_trie.prefix_trie(prefix_trie.turn_lists(turns.limit(0))).count() == 0
