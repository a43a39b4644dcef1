"""Near-duplicate works against a comparison of all pairs."""

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from risklens.operators.components import component_labels
from risklens.operators.similarity import meeting_sets, near_duplicates, word_set
from risklens.plans.linking import latest_sanction_per_work
from risklens.plans.signals import near_duplicate_works, text_duplicate_signals


def all_pairs(rows, percent=90):
    """{key: (similarity, matches, group key, group size)} from (key, group, words)."""
    rows = [(k, g, set(w)) for k, g, w in rows if g is not None and w]
    links = {k: {} for k, _, _ in rows}
    for i, (a, g, x) in enumerate(rows):
        for b, h, y in rows[i + 1:]:
            if g == h and 100 * len(x & y) >= percent * len(x | y):
                links[a][b] = links[b][a] = Fraction(len(x & y), len(x | y))
    result = {}
    for key in links:
        group, todo = {key}, [key]
        while todo:
            new = set(links[todo.pop()]) - group
            group |= new
            todo += new
        if links[key]:
            result[key] = (round(float(max(links[key].values())), 9), len(links[key]), min(group), len(group))
    return result


def found(df):
    return {r[0]: (round(r.text_similarity, 9), r.matches, r.group_key, r.group_works) for r in df.collect()}


@pytest.mark.parametrize("percent", [60, 90, 100])
def test_matches_equal_all_pairs(spark, percent):
    rng, rows = random.Random(3), []
    for i in range(240):  # texts made up of few words, many of them equal or nearly so
        rng.seed(i % 30)
        words = rng.choices([f"w{n}" for n in range(40)], k=rng.choice([1, 3, 10, 20, 21]))
        rng.seed(i)
        for _ in range(rng.randint(0, 2)):
            words[rng.randrange(len(words))] = f"w{rng.randrange(60)}"
        rng.shuffle(words)
        rows.append((f"k{i:03}", rng.choice(["a", "b", None]), " ".join(words) + rng.choice(["", "  ", " W1 w1"])))
    rows += [("x1", "a", None), ("x2", "a", " "), ("x3", "a", "")]
    df = spark.createDataFrame(rows, "id string, place string, text string")
    got = found(near_duplicates(df, "id", F.col("place"), word_set("text"), percent))
    assert got == all_pairs([(k, g, (t or "").lower().split()) for k, g, t in rows], percent) and len(got) > 20


def test_few_texts_of_a_large_group_meet(spark):
    # Every text has a place of its own and shares its number, kind of work and closing words with many others.
    common = [f"c{n}" for n in range(18)]
    rows = [(i, "a", sorted([f"place{i}", f"no{i % 20}", f"kind{i // 20 % 10}", f"by{i // 200 % 10}", *common])) for i in range(2000)]
    sets = spark.createDataFrame(rows, "set long, group string, words array<string>")
    assert meeting_sets(sets, 90).count() < 2000


def test_no_rows_no_matches(spark):
    none = spark.createDataFrame([], "id string, place string, text string")
    assert near_duplicates(none, "id", F.col("place"), word_set("text")).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(f"{i:03}", f"{i + 1:03}") for i in range(50)] + [("500", str(i)) for i in range(501, 560)]
    labels = dict(component_labels(spark.createDataFrame(edges, "u string, v string")).collect())
    assert labels == {f"{i:03}": "000" for i in range(51)} | {str(i): "500" for i in range(500, 560)}


def test_near_duplicate_works_equal_all_pairs(spark, sf001):
    works = latest_sanction_per_work(spark, sf001).select("link_key", "constituency", "work", "work_description").collect()
    rows = [(r[0], (r[1] or "").strip().lower() or None, f"{r[2] or ''} {r[3] or ''}".lower().split()) for r in works]
    assert found(near_duplicate_works(spark, sf001)) == all_pairs(rows)


def test_wording_raises_the_duplicate_score(spark, sf001):
    scores = text_duplicate_signals(spark, sf001)
    wrong = scores.filter("""duplicate_risk_score <> case when flag_duplicate_candidate then 100
                             else coalesce(text_similarity * 100, 0) end""")
    assert wrong.count() == 0 and scores.filter("not flag_duplicate_candidate and duplicate_risk_score >= 90").count() > 0
