"""Rows of a group whose texts share almost all their words: an exact set-similarity join.

The similarity of two sets of words is the number of words in both over the
number in either. All matches are found without comparing all pairs:

* rows with the same words are one set, compared once;
* words are put in one order, rare ones first. Two sets that are similar enough
  lack only a few of each other's words, so both hold their first shared words
  near the start. Each set is filed under every choice of a few words (four for
  texts of usual length) from there, and only sets filed under the same words
  meet. One rare word would not do: in a large group thousands of texts share
  each house number or kind of work, but few share four such words;
* what meets is compared in full.

Every step is an aggregation or an equi-join, which adaptive execution splits
where a key is frequent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from risklens.functions.text import blanks_to_spaces
from risklens.operators.components import component_labels
from risklens.sources.sinks import stored


def word_set(*texts: str) -> Column:
    """The distinct lower-cased words of some text columns together, sorted; null texts have none."""
    words = F.split(F.lower(blanks_to_spaces(F.concat_ws(" ", *texts))), " ")
    return F.array_sort(F.array_remove(F.array_distinct(words), ""))


#: So many of the most frequent words come last in the order of words. It steers the work and never the result.
ORDERED_WORDS = 300


def _rare_first(sets: DataFrame) -> Column:
    """The words of a set with the most frequent words of all sets last, these by rising frequency."""
    counts = sets.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("held"))
    frequent = [r["word"] for r in counts.orderBy(F.desc("held"), "word").limit(ORDERED_WORDS).collect()]
    last = F.array(*[F.lit(w) for w in reversed(frequent)]).cast("array<string>")
    return F.concat(F.array_except("words", last), F.array_intersect(last, F.col("words")))


def _filed_words(size: Column, percent: int) -> Column:
    """Under how many words a set of ``size`` is filed to meet shorter ones: fewer where more words may differ."""
    shared = F.ceil(size * percent / 100)
    return F.when((size - shared <= 2) & (shared >= 4), 4).when((size - shared <= 12) & (shared >= 2), 2).otherwise(1)


def _choices(start: Column, words: Column, n: int) -> Column:
    """Hashes of ``start`` with every choice of ``n`` of the ``words``, in their order."""
    found = F.array(F.struct(start.alias("key"), words.alias("rest")))
    for _ in range(n):
        found = F.flatten(F.transform(found, lambda c: F.transform(c["rest"], lambda w, i: F.struct(
            F.xxhash64(c["key"], w).alias("key"), F.slice(c["rest"], i + 2, F.size(c["rest"])).alias("rest")))))
    return F.transform(found, lambda c: c["key"])


def meeting_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (u, v) of sets (set, group, words) that may match: all that do, and few others."""
    size = F.size("words")
    ordered = sets.select("set", "group", size.alias("size"), _rare_first(sets).alias("words"))
    size = F.col("size")
    # A match of n shared words needs n (100 + percent) >= percent (sum of both sizes), so a set
    # lacks at most so many of its words in a longer one, and in a shorter one.
    lacks_in_longer = size - F.ceil(2 * size * percent / (100 + percent))
    lacks_in_shorter = size - F.ceil(size * percent / 100)
    longer = F.sequence(size, F.floor(size * 100 / percent).cast("int"))

    def filed(lacks: Column, under) -> DataFrame:
        keys = [F.when(under(n), _choices(F.xxhash64("group", F.lit(n)), F.slice("words", F.lit(1), (lacks + n).cast("int")), n))
                .otherwise(F.array().cast("array<bigint>")) for n in (1, 2, 4)]
        return ordered.select("set", "size", F.explode(F.concat(*keys)).alias("key"))

    a = filed(lacks_in_longer, lambda n: F.exists(longer, lambda b: _filed_words(b, percent) == n)).alias("a")
    b = filed(lacks_in_shorter, lambda n: _filed_words(size, percent) == n).alias("b")
    shorter = (F.col("a.size") < F.col("b.size")) | ((F.col("a.size") == F.col("b.size")) & (F.col("a.set") < F.col("b.set")))
    long_enough = F.col("a.size") * 100 >= F.col("b.size") * percent
    return a.join(b, (F.col("a.key") == F.col("b.key")) & shorter & long_enough).select(
        F.col("a.set").alias("u"), F.col("b.set").alias("v")).distinct()


def similar_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Links (u, v, similarity) between different sets (set, group, words) of a group, each pair once."""
    u, v = (sets.select(F.col("set").alias(s), F.col("group").alias(f"{s}_group"), F.col("words").alias(f"{s}_words")) for s in "uv")
    compared = meeting_sets(sets, percent).join(u, "u").join(v, "v").filter("u_group = v_group").select(
        "u", "v", F.size(F.array_intersect("u_words", "v_words")).alias("shared"), (F.size("u_words") + F.size("v_words")).alias("sizes"))
    return (compared.filter(F.col("shared") * (100 + percent) >= F.col("sizes") * percent)
            .select("u", "v", (F.col("shared") / (F.col("sizes") - F.col("shared"))).alias("similarity")))


def near_duplicates(df: DataFrame, key: str, group: Column, words: Column, percent: int = 90) -> DataFrame:
    """One row per row of ``df`` that matches another one of its group.

    Rows match when the similarity of their ``words`` is at least ``percent``
    hundredths. Rows without words or group match nothing. Columns: ``key``,
    text_similarity (the greatest), matches (how many), group_key and
    group_works (smallest key and size of the set of rows linked by matches).
    """
    rows = stored(df.select(F.col(key).alias("key"), group.alias("group"), words.alias("words")).filter(
        F.col("group").isNotNull() & (F.size("words") > 0)).withColumn(
        "text", F.unhex(F.sha2(F.concat_ws(" ", F.col("group"), F.lit(" "), F.col("words")), 256))), "row-words")
    sets = stored(rows.groupBy("text").agg(F.first("group").alias("group"), F.first("words").alias("words"),
                                           F.min("key").alias("key"), F.count("*").alias("works"))
                  .withColumn("set", F.monotonically_increasing_id()), "word-sets")
    links = stored(similar_sets(sets, percent), "similar-sets")
    works = sets.select(F.col("set").alias("v"), "works")
    linked = (links.union(links.select("v", "u", "similarity")).join(works, "v").groupBy(F.col("u").alias("set"))
              .agg(F.sum("works").alias("others"), F.max("similarity").alias("similarity")))
    labels = component_labels(links).withColumnRenamed("node", "set")
    matched = (sets.drop("words", "group").join(linked, "set", "left").join(labels, "set", "left")
               .filter("works > 1 or others > 0").withColumn("label", F.coalesce("label", "set")))
    groups = matched.groupBy("label").agg(F.min("key").alias("group_key"), F.sum("works").alias("group_works"))
    found = matched.join(groups, "label").select(
        "text", F.when(F.col("works") > 1, 1.0).otherwise(F.col("similarity")).alias("text_similarity"),
        (F.col("works") - 1 + F.coalesce("others", F.lit(0))).alias("matches"), "group_key", "group_works")
    return rows.select(F.col("key").alias(key), "text").join(found, "text").drop("text")
