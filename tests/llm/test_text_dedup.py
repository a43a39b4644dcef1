"""Copies, near copies, repeated lines and repeated passages, against brute force over texts built here."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from risklens.llm import exact_dedup, line_dedup, simhash, substring_dedup
from risklens.llm.components import component_labels
from risklens.llm.cuckoo import CuckooIndex
from risklens.llm.suffix_array import suffix_array

SCHEMA = "doc_id long, text string"


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, shared passages, an empty and a missing text, and a row that repeats another."""
    base, shared = prose(1, 300), prose(2, 60)
    rows = [(1, base), (2, base.upper()), (3, base.replace(" a", " b", 2)), (4, prose(3, 80) + "\n" + shared + "\n" + prose(4, 50)),
            (5, shared + "\n" + shared), (6, prose(5, 20) + " é " + shared), (7, ""), (8, None), (9, prose(6, 900)), (9, prose(6, 900)),
            (10, "one two"), (None, prose(7, 40) + "\n" + shared)]
    return spark.createDataFrame(rows, SCHEMA)


def test_cuckoo_index_inserts_deletes_and_grows():
    index, live = CuckooIndex(buckets=2), {}
    rng = random.Random(0)
    for step in range(6000):
        key = hashlib.sha256(str(rng.randrange(2500)).encode()).digest()
        if rng.random() < 0.3:
            assert index.remove(key) == (live.pop(key, None) is not None)
        else:
            index.put(key, step)
            live[key] = step
    assert dict(index.items()) == live and len(index) == len(live)
    assert all(index.get(k) == v for k, v in live.items())
    assert index.get(b"x" * 32) is None


def test_equal_texts_keep_the_largest_id(docs):
    rows = exact_dedup.mark_copies(docs).collect()
    assert len(rows) == docs.count()
    by_id = {r.doc_id: r for r in rows}
    assert (by_id[1].keep_id, by_id[1].group_size, by_id[1].kept) == (2, 2, False)
    assert by_id[2].kept and by_id[8].kept and not by_id[7].kept
    assert sum(r.kept for r in rows if r.doc_id == 9) == 1
    assert bytes(by_id[8].digest) == hashlib.sha256(b"").digest()
    assert exact_dedup.drop_copies(docs).count() == sum(r.kept for r in rows)


def test_digest_index_can_be_extended_and_reduced(spark, docs):
    members = exact_dedup.text_digests(docs)
    index = exact_dedup.live_digests(members)
    doubled = {bytes(r.digest): r.group_size for r in exact_dedup.merged(index.union(index)).collect()}
    assert doubled == {bytes(r.digest): 2 * r.group_size for r in index.collect()}
    gone = members.filter("doc_id = 1")
    left = {bytes(r.digest) for r in exact_dedup.retire(index, gone).collect()}
    assert left == set(doubled) - {bytes(r.digest) for r in gone.collect()}


def test_filters_keep_extra_columns(docs):
    wide = docs.withColumns({"digest": F.lit(1), "print": F.lit("x"), "items": F.lit(None).cast("int")})
    for kept in (exact_dedup.drop_copies(wide), simhash.drop_near_copies(wide)):
        assert kept.dtypes == wide.dtypes and kept.count() > 0


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.mark_copies(none).count() == 0
    assert simhash.near_copies(none).count() == 0
    assert line_dedup.drop_repeated_lines(none).count() == 0
    assert substring_dedup.drop_repeated_passages(none).count() == 0


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_their_definition(docs):
    for row in docs.collect():
        assert simhash.fingerprint(row.text) == plain_fingerprint(row.text)


def test_close_fingerprints_share_an_anchor():
    rng = np.random.default_rng(5)
    first = rng.integers(0, 1 << 63, 3000).astype(np.uint64)
    second = first.copy()
    for i in range(len(second)):
        for bit in rng.choice(64, 4, replace=False):
            second[i] ^= np.uint64(1) << np.uint64(bit)
    pairs = [set(zip(*(a.tolist() for a in simhash.anchors(p)))) for p in (first, second)]
    assert {row for _, row in pairs[0] & pairs[1]} == set(range(len(first)))


def test_near_copies_match_all_pairs(spark):
    texts = [prose(s, 200) for s in range(25)]
    rng, rows = random.Random(2), []
    for i in range(250):
        words = texts[i % 25].split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = "changed"
        rows.append((i, " ".join(words)))
    found = simhash.near_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    prints = {i: simhash.fingerprint(t) for i, t in rows}
    group = {i: i for i in prints}
    for _ in prints:  # smallest ids spread along links until nothing changes
        new = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
        if new == group:
            break
        group = new
    assert {r.doc_id: r.component_id for r in found} == group
    assert sum(r.first for r in found) == len(set(group.values()))


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)]
    labels = dict(component_labels(spark.createDataFrame(edges, "u long, v long")).collect())
    assert labels == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_repeated_lines_go_except_the_first(docs):
    source = {r.doc_id: r.text for r in docs.collect()}
    rows = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    shared = prose(2, 60)
    assert shared in rows[None].text and shared not in rows[4].text and rows[5].text == ""
    assert rows[6].text == source[6] and rows[8].text is None and rows[10].text == "one two"
    assert [source[4][r.start:r.end] for r in rows[4].removed] == [shared + "\n"]


def plain_runs(rows, min_words):
    """Removed ranges per document by the definition, unit by unit."""
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        runs, words, start, end = [], 0, None, None
        for unit in [*re.finditer(r"\S[^.!?\r\n]*[.!?]*\s*", text or ""), None]:
            key = unit and tuple(unit[0].lower().split())
            if unit and key in seen:
                start, end, words = unit.start() if start is None else start, unit.end(), words + len(key)
                continue
            if words >= min_words:
                runs.append((start, end))
            words, start = 0, None
            seen.add(key)
        result[doc_id] = runs
    return result


def test_repeated_passages_inside_lines_go(spark):
    rng = random.Random(6)
    sentences = [" ".join(prose(i, rng.randint(2, 14)).split()).capitalize() + rng.choice(".!?") for i in range(150)]
    passage = " ".join(sentences[:6])
    rows = [(i, " ".join(rng.choice(sentences) + rng.choice(["", "", "\n", "\r\n\n"]) for _ in range(30))) for i in range(15)]
    rows += [(20 + i, f"own start {i} of a line. {passage} and an own end {i}\nHome\nShare this") for i in range(4)]
    rows += [(30, None), (31, ""), (32, " \n"), (33, "..."), (34, passage.upper() + "\n" + prose(999, 400_000))]
    found = {r.doc_id: r for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = plain_runs(rows, line_dedup.MIN_RUN_WORDS)
    assert {i: [tuple(x) for x in r.removed] for i, r in found.items()} == want
    assert len(want[21]) == 1 and found[21].text.startswith("own start 1 of a line. and an own end 1") and want[34]
    for doc_id, text in rows:
        edges = [0, *(e for run in want[doc_id] for e in run), len(text or "")]
        assert found[doc_id].text == (text and "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))


def test_suffix_array_matches_sorting():
    rng = np.random.default_rng(1)
    for n, kinds in ((1, 3), (2, 1), (9, 2), (150, 2), (800, 5)):
        codes = rng.integers(0, kinds, n).astype(np.int16)
        assert suffix_array(codes, n + 1).tolist() == sorted(range(n), key=lambda i: codes.tolist()[i:])


@pytest.mark.parametrize("shard_bytes", [500, 1 << 20])
def test_repeated_passages_match_brute_force(docs, monkeypatch, shard_bytes):
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", shard_bytes)
    order = lambda i: -1 if i is None else i
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    first = {}
    for doc_id, text in sorted(rows, key=lambda r: order(r[0])):
        for p in range(len(text) - 49):
            first.setdefault(text[p:p + 50], order(doc_id))
    want = []
    for doc_id, text in rows:
        hit = bytearray(len(text))
        for p in range(len(text) - 49):
            if first[text[p:p + 50]] < order(doc_id):
                hit[p:p + 50] = b"\1" * 50
        want.append((order(doc_id), bytes(b for b, h in zip(text, hit) if not h)))
    found = substring_dedup.drop_repeated_passages(docs).collect()
    assert sorted((order(r.doc_id), bytes(r.kept)) for r in found) == sorted(want)


def test_a_piece_twice_in_one_document_goes_twice():
    shard = substring_dedup.Shard()
    old, new = b"x" * 10 + prose(1, 20).encode()[:60], prose(1, 20).encode()[:60] + b"y" * 10
    shard.add(old, (1, 1, 11, 0))
    shard.add(new, (1, 2, 22, 100))
    shard.again[new] = [(2, 22, 500)]
    assert sorted(shard.removed()[0]) == [(2, 22, 100, 160), (2, 22, 500, 560)]
