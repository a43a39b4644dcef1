"""Filters, scans, packing and the pipeline on small texts. All addresses, numbers and keys are made up for these tests."""

import os
import random
import re
import string

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from pyspark.sql import functions as F

from risklens.llm import decontaminate, packing, pii, secret_scan, toxicity, url_filter

SCHEMA = "doc_id long, text string"
WORDS = "the river runs past old mills and quiet fields where people walk their dogs every sunny morning until noon".split()


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def test_url_rules_and_models(spark):
    rules = {"shop/": "block", "news.org/en/": "allow", "news.org/": "block"}
    urls = [f"https://cheap{i}.shop/buy-now/{i}" for i in range(40)] + [f"https://news.org/en/story-{i}" for i in range(40)]
    odd = [None, "", "no scheme", "http://News.ORG", "http://a.news.org/en/x?y=//z", "https://x.com/buy-now/7", "https://x.com/en/story-7", "a://shop/"]
    rows = list(enumerate(urls + odd))
    found = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    got = [(found[i].host, found[i].path, found[i].rule, found[i].verdict) for i in range(80, 88)]
    assert got == [("", "", None, "allow")] * 3 + [
        ("news.org", "", None, got[3][3]), ("a.news.org", "/en/x", "news.org/en/", "allow"), ("x.com", "/buy-now/7", None, "block"),
        ("x.com", "/en/story-7", None, "allow"), ("shop", "/", "shop/", "block")]


def test_url_models_see_the_query(spark):
    urls = [f"https://a{i}.shop/index.php?page=casino-{i}" for i in range(40)] + [f"https://a{i}.org/index.php?page=story-{i}" for i in range(40)]
    urls += ["https://x.com/index.php?page=casino-7", "https://x.com/index.php?page=story-7"]
    found = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), {"shop/": "block", "org/": "allow"})
    rows = found.filter("page_id >= 80").orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == [("x.com", "/index.php", None, v) for v in ("block", "allow")]


def test_url_models_judge_unseen_hosts_by_their_wording(spark):
    """Addresses made up for this test: both kinds occur under one ending that no rule knows."""
    rng = random.Random(2)
    good, bad = ["history", "science", "garden", "library", "recipes"], ["casino", "jackpot", "pills", "betting", "loans"]
    page = lambda words, i, ending: f"https://{rng.choice(words)}{i}.site.{ending}/{rng.choice(words)}/{rng.choice(words)}-{i}.html"
    urls = [page(good, i, "org") for i in range(300)] + [page(bad, i, "biz") for i in range(300)]
    urls += [page(good, i, "info") for i in range(600, 800)] + [page(bad, i, "info") for i in range(800, 1000)]
    found = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), {"org/": "allow", "biz/": "block"})
    blocked = dict(found.filter("page_id >= 600").groupBy((F.col("page_id") >= 800).alias("bad")).agg(F.count_if(F.col("verdict") == "block")).collect())
    assert blocked[True] >= 190 and blocked[False] <= 20


def test_personal_data_by_form_and_by_context(spark):
    text = "a@b.c%x@d.ee \u0001 1.2.3.4.5.6.7.8 card 4111 1111 1111 1111, +1 (555) 123-4567 \U0001F600 z@z.zz 999.1.1.1"
    rows = [(0, text), (1, None), (2, "")] + [(10 + i, f"{'so ' * i}passport {v} here") for i, v in enumerate(["a@b.cc", "c@d.ee", "e@f.gg", "who(at)x@y"])]
    found = {r.doc_id: r for r in pii.find_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()}
    spans = {k: [text[s.start:s.end] for s in found[0][k]] for k in pii.KINDS}
    assert spans == {"email": ["a@b.c", "%x@d.ee", "z@z.zz"], "ip": ["1.2.3.4", "5.6.7.8"], "card": ["4111 1111 1111 1111"], "phone": ["+1 (555) 123-4567"]}
    assert [(d.kind, rows[-1][1][d.start:d.end]) for d in found[13].discovered] == [("email", "who(at)x@y")]
    assert not any(found[1][k] for k in (*pii.KINDS, "discovered"))


def test_identifiers_of_several_groups(spark):
    """All numbers are made up for this test."""
    seeds = [f"phone +1 555 010 {1000 + i} or card 4111 1111 1111 1111" for i in range(12)]
    seeds += [f"card {c}" for c in ("5500 0000 0000 0004", "6011 0000 0000 0004")]
    hidden = {"phone: (555) 123-4567": "phone", "phone: 555 123 4567": "phone", "phone 5551234567": "phone",
              "card 3782 822463 10005": "card", f"phone {'x' * 50}555.123.4567": None}
    texts = [f"{t} was given" for t in (*seeds, *hidden)] + ["my phone 555 765 4321 10.0.0.1 is here"]
    found = {r.doc_id: r.discovered for r in pii.find_personal_data(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()}
    for i, (text, kind) in enumerate(hidden.items(), len(seeds)):
        assert [(d.kind, text[d.start:d.end]) for d in found[i]] == ([(kind, text.split(" ", 1)[1])] if kind else [])
    assert [texts[-1][d.start:d.end] for d in found[len(texts) - 1]] == ["555 765 4321"]


def test_long_strings_before_an_at_sign(spark):
    """All addresses are made up for this test."""
    odd = f"{'long.' * 12}name(at)x@y"
    rows = [(i, f"mail {v} here") for i, v in enumerate(["a@b.cc", "c@d.ee", "e@f.gg", odd])]
    found = {r.doc_id: r.discovered for r in pii.find_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [(d.kind, rows[3][1][d.start:d.end]) for d in found[3]] == [("email", odd)]


def test_many_matches_in_one_text(spark):
    text = " ".join(f"10.0.{i % 256}.7" for i in range(1000))
    row = pii.find_personal_data(spark.createDataFrame([(1, text)], SCHEMA)).first()
    assert [(s.start, s.end) for s in row.ip] == [m.span() for m in re.finditer(r"[\d.]+", text)]


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented insults with changing endings mark the toxic texts."""
    rng, docs, labels = random.Random(4), [], []
    for i in range(600):
        words, toxic = prose(i, 60).split(), i % 5 == 0
        for _ in range(3 * toxic):
            words.insert(rng.randrange(60), rng.choice(["grobnik", "snarfel"]) + rng.choice(["a", "o", "ish", "er"]))
        docs.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    return spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_toxicity_of_unseen_texts(spark, labelled):
    docs, labels = labelled
    model = toxicity.fit(docs, labels.filter("doc_id % 4 != 2"))
    scores = {r.doc_id: r.score for r in toxicity.score_texts(docs, model).collect()}
    right = sum((scores[i] >= toxicity.THRESHOLD) == (i % 5 == 0) for i in range(2, 600, 4))
    assert right >= 0.97 * 150
    odd = spark.createDataFrame([(1, None, 5.0), (2, "", 5.0), (3, "you GROBNIKEN!", 5.0)], SCHEMA + ", score double")
    none, empty, insult = (r.score for r in toxicity.score_texts(odd, model).orderBy("doc_id").collect())
    assert none == empty < toxicity.THRESHOLD <= insult
    assert toxicity.drop_toxic(odd, model).dtypes == odd.dtypes


def test_grammar_tells_scopes_apart():
    grammar = toxicity.Grammar({"grobnik": 3.0})
    for text, scope in (("a grobnik", 0), ("you grobnik", 1), ("not a grobnik", 2), ("he said grobnik", 3)):
        sums = grammar.sums(text)[:4]
        assert [i for i, s in enumerate(sums) if s] == [scope]


def test_without_labels_all_texts_score_alike(spark, labelled):
    docs, labels = labelled
    model = toxicity.fit(docs, labels.limit(0))
    assert toxicity.score_texts(docs, model).select("score").distinct().count() == 1


def test_planted_identifiers_are_found_by_their_context(spark):
    """Known forms of made-up numbers teach the words; other spellings behind the same words are to be found."""
    rng = random.Random(7)
    number = lambda: f"{rng.randint(200, 999)}{rng.choice(' .-')}{rng.randint(200, 999)}{rng.choice('-. ')}{rng.randint(1000, 9999)}"
    rows = [(i, f"{prose(i, 30)} {rng.choice(['phone', 'mobile:'])} +1 {number()} {prose(i + 1, 30)}") for i in range(300)]
    rows += [(1000 + i, f"{prose(i, 40)} {rng.choice(['phone', 'mobile:'])}{' ' * rng.choice([1, 1, 90])}{number()} {prose(i, 9)}") for i in range(100)]
    rows += [(2000 + i, f"{prose(i, 40)} {rng.choice(['part', 'order', 'dogs'])} {number()} {prose(i, 9)}") for i in range(200)]
    found = pii.find_personal_data(spark.createDataFrame(rows, SCHEMA)).filter("size(discovered) > 0")
    hits = dict(found.groupBy(F.expr("doc_id div 1000")).count().collect())
    assert hits[1] >= 90 and hits.get(2, 0) <= 4


def plain_leaks(text, items, n=10):
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, of = cut(text), set(), set()
    for item, passage in items:
        passage = cut(passage)
        size = min(n, len(passage))
        for k in range(len(passage) - size + 1 if passage else 0):
            for p in range(len(words) - size + 1):
                if words[p:p + size] == passage[k:k + size]:
                    hit |= set(range(p, p + size))
                    of.add(str(item))
    return len(words), len(hit), sorted(of)


@pytest.mark.parametrize("block_bytes", [200, 1 << 20])
def test_benchmark_windows_match_brute_force(spark, block_bytes):
    items = [(1, prose(1, 30)), (2, prose(2, 12)), (3, "Über Dogs"), (4, ""), (5, None), (2, prose(3, 15))]
    rows = [(1, prose(9, 20) + " " + prose(1, 30)[20:120].upper() + "! " + prose(2, 12)), (2, "quiet über, dogs"), (3, None), (4, prose(3, 15)), (5, prose(8, 50))]
    bench = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame(rows, SCHEMA)
    found = decontaminate.find_passages(docs, bench, block_bytes=block_bytes).select("*", decontaminate.hit_words().alias("hit"))
    assert {r.doc_id: (r.n_words, r.hit, r["items"]) for r in found.collect()} == {i: plain_leaks(t, items) for i, t in rows}
    clean = decontaminate.drop_contaminated(docs.withColumnRenamed("doc_id", "runs"), bench)
    assert {r.runs for r in clean.collect()} == {i for i, t in rows if not plain_leaks(t, items)[1]}


@pytest.mark.parametrize("letters", [string.ascii_lowercase, string.ascii_uppercase, string.ascii_letters, string.ascii_lowercase + string.digits])
def test_keys_of_any_alphabet_are_found_and_identifiers_are_not(spark, letters):
    """Keys and identifiers made up for this test; they stand alone, without a name that gives them away."""
    rng = random.Random(3)
    style = [lambda w: "_".join(w), lambda w: "-".join(w).upper(), lambda w: "".join(x.title() for x in w), "".join]
    rows = [(i, f"{prose(i, 60)} token = {''.join(rng.choices(string.ascii_letters + string.digits, k=24))}") for i in range(150)]
    rows += [(1000 + i, f"see {''.join(rng.choices(letters, k=24))} in the field") for i in range(100)]
    rows += [(2000 + i, f"see {style[i % 4](rng.sample(WORDS, 5))} in the field") for i in range(200)]
    found = secret_scan.find_secrets(spark.createDataFrame(rows, SCHEMA)).filter("doc_id >= 1000 and size(secrets) > 0")
    hits = dict(found.groupBy(F.expr("doc_id div 1000")).count().collect())
    assert hits[1] >= 95 and hits.get(2, 0) <= 4


def test_secrets_by_form_and_by_character_model(spark):
    rng = random.Random(1)
    key = lambda n: "".join(rng.choices(string.ascii_letters + string.digits, k=n))
    rows = [(i, f'{prose(i, 40)} api_key = "{key(24)}" {prose(i + 1, 40)} sales_{2000 + i} report_{i}') for i in range(200)]
    unseen = key(32)
    text = f"é see {unseen} and monthly_sales_report_2024 Token: abc PASSWORD='hunter2hunter2' AKIA{'A1' * 8} {'0a' * 16}"
    rows += [(900, text), (901, None)]
    found = {r.doc_id: r.secrets for r in secret_scan.find_secrets(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [(s.kind, text[s.start:s.end]) for s in found[900]] == [
        ("assign", "PASSWORD='hunter2hunter2"), ("access", "AKIA" + "A1" * 8), ("hex", "0a" * 16), ("random", unseen)]
    assert found[901] == [] and all([s.kind for s in found[i]] == ["assign"] for i in range(200))


def test_random_strings_without_digits(spark):
    """All keys are made up for this test."""
    rng = random.Random(2)
    key = lambda n, of: "".join(rng.choices(of, k=n))
    rows = [(i, f'{prose(i, 40)} api_key = "{key(24, string.ascii_letters + string.digits)}" {prose(i + 1, 40)}') for i in range(200)]
    letters = key(32, string.ascii_letters)
    text = f"see {letters} and people_walk_their_dogs or {'-' * 40} or {'=' * 40}"
    found = secret_scan.find_secrets(spark.createDataFrame([*rows, (900, text)], SCHEMA)).filter("doc_id = 900").first().secrets
    assert [(s.kind, text[s.start:s.end]) for s in found] == [("random", letters)]


def test_packing_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = [prose(i, 1 + 37 * i % 500) for i in range(60)] + [None, "", " a  b\n\n  c\t'll <é> \U0001F600 ", prose(5, 3000), "<|endoftext|>one <|endoftext|> two<|endoftext|><|endoftext|>"]
    pieces = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), SCHEMA), path, capacity=256, open_bins=4).collect()
    ids = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.piece)):
        assert p.start * 4 == len(ids.setdefault(p.doc_id, b"")) and len(p.ids) == 4 * p.length and (p.piece == 0 or p.length == 256)
        ids[p.doc_id] += bytes(p.ids)
    for i, text in enumerate(texts):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert ids[i] == b"".join(n.to_bytes(4, "little") for n in want)
    filled = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert max(filled.values()) <= 256 and len(filled) <= 1.15 * sum(filled.values()) / 256


def test_fullest_bin_closes_first():
    bins = packing.OpenBins(capacity=10, limit=2)
    assert [bins.place(n) for n in (6, 7, 8, 4)] == [(0, 0), (1, 0), (2, 0), (0, 6)]
    assert bins.place(3) == (3, 0)


def test_pipeline_drops_what_its_stages_find(spark, labelled, tmp_path):
    docs, labels = labelled
    leak = "entirely new benchmark question about seventeen purple elephants dancing on frozen lakes tonight"
    more = spark.createDataFrame([(1000, prose(1, 60)), (1001, prose(1, 60).upper()), (1002, prose(2, 40) + " " + leak), (1003, None)], SCHEMA)
    docs.union(more).write.parquet(str(tmp_path / "documents.parquet"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    left = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert 1002 not in left and 1003 in left and len(left & {1, 1000, 1001}) == 1
    assert len([i for i in left if i < 600 and i % 5 == 0]) <= 3 and len(left) > 400
