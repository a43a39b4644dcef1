"""Accepting or rejecting web addresses: rules first, then a comparison of two character models.

URLs that a rule decides are the training sample. The models see only what no
rule looks at: the host without its last labels and the path without its first
segments, as many as the rules have, and the query. So they learn how accepted
and rejected addresses are worded, and not the rules. For both kinds, Spark counts every character after its four predecessors and derives a
Markov model whose order varies with the evidence: each longer context is
trusted as far as it was seen. A URL is scored by the mean of ln P(accepted) -
ln P(rejected) over its characters, so length doesn't matter. It is rejected if
it scores lower than nearly all accepted URLs of hosts that the models never
saw, a fifth of all; ``WRONGLY_BLOCKED`` is the share of these that may.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from risklens.llm.tables import written

ORDER = 4
#: Distinct following characters assumed when nothing is known, and the weight of the shorter context.
ALPHABET = 64
TRUST = 2.0
#: Share of accepted URLs of unseen hosts that the models may reject.
WRONGLY_BLOCKED = 0.05
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)(.*)"


def host_of(url: Column) -> Column:
    """The host, A-Z lower-cased; empty for null and for text without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def query_of(url: Column) -> Column:
    """What follows the path, from the first ``?`` or ``#`` on."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 3), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (host and path, like ``example.org/en/``) that fits host or parent domain and path start."""
    choice = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        choice = F.when(fits, rule).otherwise(choice)
    return choice


def _steps(urls: DataFrame) -> DataFrame:
    """One row per character of each address with its ``ORDER`` predecessors."""
    padded = F.concat(F.lit(" " * ORDER), "address")
    return urls.withColumn("at", F.explode(F.sequence(F.lit(1), F.char_length("address")))).withColumn(
        "step", F.substring(padded, F.col("at"), F.lit(ORDER + 1))).drop("at")


def step_ratios(steps: DataFrame) -> DataFrame:
    """(step, ratio) from ``steps`` (step, accepted, rejected): counts per distinct step.

    Shorter contexts are sums over the distinct steps, joined back one level at a
    time; steps of neither class get the ratio their shorter contexts give. Every
    level sums ``steps`` itself, so the plan grows with the order and not with its power.
    """
    kinds = ("accepted", "rejected")
    chances = [F.lit(1 / ALPHABET)] * 2
    table = steps.select("step", *kinds)
    for order in range(ORDER + 1):
        end, context = F.substring("step", ORDER + 1 - order, order + 1), F.substring("step", ORDER + 1 - order, order)
        seen = steps.groupBy(end.alias("end")).agg(*(F.sum(k).alias(f"{k}_seen") for k in kinds))
        around = seen.groupBy(F.substring("end", 1, order).alias("context")).agg(
            *(F.sum(f"{k}_seen").alias(f"{k}_around") for k in kinds))
        table = table.withColumns({"end": end, "context": context}).join(seen, "end").join(around, "context")
        chances = [(F.col(f"{k}_seen") + TRUST * p) / (F.col(f"{k}_around") + TRUST) for k, p in zip(kinds, chances)]
        table = table.select("step", *kinds, *(p.alias(f"{k}_chance") for k, p in zip(kinds, chances)))
        chances = [F.col(f"{k}_chance") for k in kinds]
    return table.select("step", (F.log(chances[0]) - F.log(chances[1])).alias("ratio"))


def unruled_part(host: Column, path: Column, query: Column, rules: dict[str, str]) -> Column:
    """What the rules can't tell apart: the same labels and segments are left out of every address."""
    labels = max((len(r.partition("/")[0].split(".")) for r in rules), default=0)
    segments = max((r.partition("/")[2].count("/") for r in rules), default=0)
    names, steps = F.split(host, r"\."), F.split(path, "/")
    return F.concat(F.array_join(F.slice(names, F.lit(1), F.greatest(F.size(names) - labels, F.lit(0))), "."), F.lit("/"),
                    F.array_join(F.slice(steps, F.lit(2 + segments), F.size(steps)), "/"), query)


def judge_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: page_id, host, path, rule, score, verdict.

    ``rules`` maps a host and path start to ``allow`` or ``block``; the longest
    fitting rule decides. Other URLs, with their query, are allowed when their score, the calibrated
    log-likelihood difference per character, is 0 or more. Null, empty and other
    texts without ``://`` have empty host and path and no evidence, so the score is null and they are allowed.
    """
    url = F.col(url_col)
    parts = pages.select(F.col(id_col).alias("page_id"), host_of(url).alias("host"), path_of(url).alias("path"),
                         query_of(url).alias("query"))
    parts = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdict = reduce(lambda c, r: F.when(F.col("rule") == r[0], r[1]).otherwise(c), rules.items(), F.lit(None).cast("string"))
    address = unruled_part(F.col("host"), F.col("path"), F.col("query"), rules)
    parts = written(parts.withColumns({"ruled": verdict, "address": F.when(F.col("host") != "", address)}).drop("query"), "url-parts")

    held, accepted = F.pmod(F.xxhash64("host"), F.lit(5)) == 0, F.col("ruled") == "allow"
    urls = parts.filter("address is not null").groupBy("address").agg(
        F.count_if(accepted & ~held).alias("accepted"), F.count_if(~accepted & ~held).alias("rejected"),
        F.max(F.coalesce(accepted & held, F.lit(False))).alias("held"))
    steps = written(_steps(urls).groupBy("step").agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected")), "url-steps")
    ratios = written(step_ratios(steps), "url-ratios")
    scores = written(_steps(urls).join(ratios, "step").groupBy("address").agg(
        F.avg("ratio").alias("score"), F.first("held").alias("held")), "url-scores")
    cut = scores.filter("held").agg(F.percentile_approx("score", WRONGLY_BLOCKED)).first()[0] or 0.0
    judged = parts.join(scores.select("address", (F.col("score") - cut).alias("score")), "address", "left")
    return judged.select("page_id", "host", "path", "rule", "score", F.coalesce(
        "ruled", F.when(F.col("score") < 0, "block").otherwise("allow")).alias("verdict"))
