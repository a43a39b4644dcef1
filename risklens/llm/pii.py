"""Personal data in text: known forms, and identifiers found through the words around them.

Email addresses, IP addresses, payment card and phone numbers are found by
their form. They then serve as seeds: words that stand right before them become
patterns, scored by how often a known identifier follows, over the whole
corpus. Trusted patterns vouch for other identifier-like strings, these for
further patterns, for a few rounds. Everything runs as DataFrame expressions, without Python workers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from risklens.llm.tables import ROW, written

KINDS = ("email", "ip", "card", "phone")
# A match starts where a run of its first characters starts, or where the match before it ended (\G);
# from inside such a run nothing else could match. Possessive repeats keep long runs linear.
_FORMS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Strings that may be identifiers of no known form: they hold a digit or an at sign. Groups of digits
#: that follow each other, as in "(555) 123-4567", are one string; no kind has more than 19 of them.
_OTHER = (r"(?<!\S)(?:\+?+[().\[\]-]*+[0-9][0-9().\[\]-]*+\h++(?:[.-]\h++)?+(?=[().\[\]-]*+[0-9])){0,18}+"
          r"[^\s0-9@]*+[0-9@]\S*+")
#: What a string, or its first groups, must look like to be taken for a kind by its context.
_LIKE = {"email": r"^[^@\s]+@[^@\s]+$", "ip": r"^[0-9]+[.:][0-9.:]+(?=\s|$)",
         "card": r"^(?:(?:[\h().\[\]-]{2,5}+|[^0-9]?+)[0-9]){12,19}[^0-9\s]?(?=\s|$)",
         "phone": r"^(?:(?:[\h().\[\]-]{3,5}+|[^0-9]{0,2}+)[0-9]){6,15}[^0-9\s]?(?=\s|$)"}
_MARK, _INSTEAD = "\u0001", "\u0002"
_BLOCK = 128
#: The word right before a string, however long it or the gap is. The search starts at the end of the text before.
_WORD_BEFORE = r"(?s)^(?:.*\s)?(\p{L}+)[:=]?\s*$"
#: A pattern needs so many different identifiers behind it, and this share of all places where its words stand.
MIN_SUPPORT = 3
MIN_TRUST = 0.6
ROUNDS = 3


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit is right: from the end, every second digit counts double, less 9 if over 9."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: (
        F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0))))
    return F.aggregate(each, F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0))) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = _digits(value)
    if kind == "ip":
        parts = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+", ""))
        return F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))
    if kind == "card":
        return F.length(digits).between(16, 19) & _luhn(digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def _validator(kind: str):
    return lambda match: _valid(kind, match["value"])


def _running(lengths: Column) -> Column:
    """Where each item starts when items of these ``lengths`` follow each other.

    Sums run within blocks and then over blocks, so thousands of items stay cheap.
    """
    def sums(values: Column) -> Column:
        return F.aggregate(values, F.array(F.lit(0).cast("long")), lambda a, x: F.concat(a, F.array(F.element_at(a, -1) + x)))

    blocks = F.transform(F.sequence(F.lit(1), F.size(lengths), F.lit(_BLOCK)), lambda i: sums(F.slice(lengths, i, _BLOCK)))
    offsets = sums(F.transform(blocks, lambda b: F.element_at(b, -1)))
    # Offsets enter as an argument: inside the function they would be summed again for every item.
    return F.flatten(F.zip_with(blocks, F.slice(offsets, F.lit(1), F.size(offsets) - 1), lambda b, before: (
        F.transform(F.slice(b, F.lit(1), F.size(b) - 1), lambda x: x + before))))


def _with_matches(docs: DataFrame, name: str, pattern: str) -> DataFrame:
    """``docs`` with column ``name``: matches of ``pattern`` in ``text`` as (start, end, value, word before).

    The text is cut at marks put around every match; lengths of the parts give the places.
    """
    parts, starts = f"{name}_parts", f"{name}_starts"
    cut = F.split(F.regexp_replace(F.translate("text", _MARK, _INSTEAD), pattern, f"{_MARK}$0{_MARK}"), _MARK)
    docs = docs.withColumn(parts, F.when(F.col("text").rlike("[0-9@]"), cut))
    docs = docs.withColumn(starts, F.when(F.size(parts) > 1, _running(F.transform(parts, lambda p: F.char_length(p).cast("long")))))
    matches = F.transform(F.sequence(F.lit(1), F.size(parts) - 2, F.lit(2)), lambda i: F.struct(
        F.get(starts, i).alias("start"), F.get(starts, i + 1).alias("end"), F.get(parts, i).alias("value"),
        F.lower(F.regexp_extract(F.get(parts, i - 1), _WORD_BEFORE, 1)).alias("before")))
    none = F.array().cast("array<struct<start: bigint, end: bigint, value: string, before: string>>")
    return docs.withColumn(name, F.when(F.size(parts) > 1, matches).otherwise(none)).drop(parts, starts)


def _outside(others: Column, known: Column) -> Column:
    """``others`` up to the first of the ``known`` spans in them, without those whose first word a span touches."""
    def cut(o: Column) -> Column:
        inside = F.filter(known, lambda k: (k["start"] < o["end"]) & (o["start"] < k["end"]))
        free = F.array_min(F.transform(inside, lambda k: F.greatest(k["start"] - o["start"], F.lit(0)))).cast("int")
        words = F.regexp_extract(F.left(o["value"], free), r"^(.*\S)\s+[(\[]*$", 1)
        return F.struct(o["start"].alias("start"), F.coalesce(words, o["value"]).alias("value"), o["before"].alias("before"))

    def ended(o: Column) -> Column:
        return F.struct(o["start"].alias("start"), (o["start"] + F.char_length(o["value"])).alias("end"),
                        o["value"].alias("value"), o["before"].alias("before"))

    return F.filter(F.transform(F.transform(others, cut), ended), lambda o: o["value"] != "")


def _forms(docs: DataFrame) -> DataFrame:
    """Per document the valid spans of every kind, and other strings that look like identifiers."""
    for kind in KINDS:
        docs = _with_matches(docs, kind, _FORMS[kind])
        docs = docs.withColumn(kind, F.filter(kind, _validator(kind)))
    docs = _with_matches(docs, "other", _OTHER).drop("text")
    return docs.withColumn("other", _outside(F.col("other"), F.concat(*KINDS)))


def _mentions(spans: DataFrame) -> DataFrame:
    """One row per span: ROW, kind (null for other strings), start, end, value, pattern (the word before it)."""
    def tagged(name: str) -> Column:
        kind = F.lit(None if name == "other" else name).cast("string")
        return F.transform(name, lambda m: F.struct(kind.alias("kind"), m["start"].alias("start"), m["end"].alias("end"),
                                                    m["value"].alias("value"), m["before"].alias("before")))
    rows = spans.select(ROW, F.explode(F.concat(*(tagged(n) for n in (*KINDS, "other")))).alias("m")).select(ROW, "m.*")
    return rows.withColumnRenamed("before", "pattern")


def _places(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """(pattern, places): how often each pattern's word stands anywhere in the corpus."""
    words = docs.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("pattern"))
    return words.join(patterns, "pattern", "left_semi").groupBy("pattern").agg(F.count("*").alias("places"))


def discovered(docs: DataFrame, mentions: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """(ROW, kind, start, end) of strings that trusted patterns name as identifiers.

    Each round scores patterns by the known identifiers behind them, as a share
    of all places of the pattern, and takes in strings whose patterns are trusted on average.
    """
    usable = mentions.filter("pattern != ''")
    counted = usable.groupBy("pattern").agg(F.count("*").alias("uses")).filter(F.col("uses") >= MIN_SUPPORT).select("pattern")
    places = written(_places(docs, written(counted, "pii-patterns")), "pii-places")
    links = written(usable.join(places, "pattern").groupBy("pattern", "places", "value").agg(
        F.count("*").alias("uses"), F.min("kind").alias("seed")), "pii-links")
    known = links.filter("seed IS NOT NULL").select("value", F.col("seed").alias("kind")).distinct()
    named = reduce(lambda c, k: F.when(F.col("kind") == k, F.regexp_extract("value", _LIKE[k], 0)).otherwise(c), KINDS, F.lit(""))
    for _ in range(rounds):
        trusted = links.join(known, "value").groupBy("pattern", "kind").agg(
            F.count("*").alias("support"), (F.sum("uses") / F.first("places")).alias("trust")
        ).filter((F.col("support") >= MIN_SUPPORT) & (F.col("trust") >= MIN_TRUST))
        found = (links.filter("seed IS NULL").join(trusted, "pattern").groupBy("value", "kind").agg(F.avg("trust").alias("trust"))
                 .filter(named != "").groupBy("value").agg(F.max_by("kind", F.struct("trust", "kind")).alias("kind")))
        known = written(links.filter("seed IS NOT NULL").select("value", F.col("seed").alias("kind")).distinct()
                        .union(found), "pii-known")
    new = usable.filter("kind IS NULL").drop("kind").join(known, "value").withColumn("end", F.col("start") + F.char_length(named))
    trusted = trusted.select("pattern", "kind")
    return new.join(trusted, ["pattern", "kind"], "left_semi").select(ROW, "kind", "start", "end")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, one array of (start, end) per kind, and ``discovered`` as (kind, start, end).

    Places count characters, ends are exclusive. The arrays of the four kinds hold
    what has a known form; ``discovered`` holds what only its context gives away.
    Null texts have neither.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    spans = written(_forms(texts.withColumn(ROW, F.monotonically_increasing_id())), "pii-spans")
    mentions = written(_mentions(spans), "pii-mentions")
    more = discovered(texts, mentions).groupBy(ROW).agg(F.sort_array(F.collect_list(F.struct("kind", "start", "end"))).alias("discovered"))
    none = F.array().cast("array<struct<kind: string, start: bigint, end: bigint>>")
    places = [F.transform(k, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"))).alias(k) for k in KINDS]
    return spans.join(more, ROW, "left").select("doc_id", *places, F.coalesce("discovered", none).alias("discovered"))
