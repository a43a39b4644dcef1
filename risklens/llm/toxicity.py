"""Toxicity of documents, scored by a weighted finite-state grammar over clauses.

Three machines run one after the other over each clause:

* the lexicon turns words into classes: insult, threat, target, negation, report;
* the scope machine follows the classes and knows, at each insult or threat,
  whether it is plain, aimed at somebody, negated or reported speech;
* the sum machine adds up weights per scope, and the strongest clause.

Insults are learned: word beginnings (stems) that occur in far more toxic than
other documents, weighted by their log-odds, so that unseen endings match too. A
logistic model over the sums gives the score. Both are fitted on a bounded
sample of labelled documents and applied to every text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from risklens.session import ship_library

#: At most this many labelled documents are used for fitting.
SAMPLE_DOCS = 20_000
#: Least evidence (natural log of 1 / p) that a stem prefers toxic documents.
MIN_EVIDENCE = 14.0
THRESHOLD = 0.3

#: Closed word classes of the grammar in English, German, French and Spanish.
CLASSES = {
    "threat": "kill killing murder hurt destroy töten töte umbringen vernichten tuer tuerai détruire matar mataré destruir",
    "target": "you your he she they him her them du dich dir ihr euch sie er tu toi te vous il elle ils tú ti usted vosotros ella ellos",
    "negation": "not no never isn't aren't don't nicht kein keine nie ne pas jamais non nunca jamás",
    "report": "said says wrote called quoted claimed sagte sagt schrieb nannte dit disait écrit dijo dice escribió llamó",
}
THREAT_WEIGHT = 2.0
SCOPES = ("plain", "aimed", "negated", "reported")
#: What a class does to the scope; insults and threats leave it as it is.
_MOVES = {
    ("plain", "target"): "aimed", ("plain", "negation"): "negated", ("plain", "report"): "reported",
    ("aimed", "negation"): "negated", ("aimed", "report"): "reported", ("negated", "report"): "reported",
}
#: Words after which a target or a negation no longer counts.
REACH = 5
_CLASS_OF = {word: kind for kind, words in CLASSES.items() for word in words.split()}
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_CLAUSE = re.compile(r"[^.!?;:\n]+")
_STEM_CHARS = range(3, 11)


class Grammar:
    """The composed machines for one set of learned stems (stem -> weight)."""

    def __init__(self, stems: dict[str, float]):
        self.stems = stems
        self.finder = ahocorasick.Automaton()
        for stem in {*stems, *CLASSES["threat"].split()}:
            self.finder.add_word(stem, len(stem))
        if len(self.finder):
            self.finder.make_automaton()

    def _weight(self, word: str) -> float:
        known = [self.stems[word[:n]] for n in range(_STEM_CHARS[0], len(word) + 1) if word[:n] in self.stems]
        return known[-1] if known else 0.0  # the longest known stem decides

    def _clause(self, clause: str) -> dict[str, float]:
        sums, scope, left = dict.fromkeys(SCOPES, 0.0), "plain", 0
        for word in _WORD.findall(clause):
            kind = _CLASS_OF.get(word)
            weight = THREAT_WEIGHT if kind == "threat" else self._weight(word)
            if weight:
                sums[scope] += weight
            elif (scope, kind) in _MOVES:
                scope, left = _MOVES[scope, kind], REACH
            elif scope in ("aimed", "negated"):
                left -= 1
                scope = scope if left else "plain"
        return sums

    def sums(self, text: str | None) -> list[float]:
        """Compressed sums per scope, the strongest clause, and the total against the length of the text."""
        text = (text or "").lower()
        total, strongest = dict.fromkeys(SCOPES, 0.0), 0.0
        starts = [at - size + 1 for at, size in self.finder.iter(text)] if len(self.finder) else []
        starts = [at for at in starts if not at or not text[at - 1].isalpha()]
        if starts:
            starts, k = sorted(starts), 0
            for clause in _CLAUSE.finditer(text):
                if k < len(starts) and starts[k] < clause.end():
                    found = self._clause(clause[0])
                    strongest = max(strongest, sum(found.values()))
                    for scope, weight in found.items():
                        total[scope] += weight
                    while k < len(starts) and starts[k] < clause.end():
                        k += 1
        whole = sum(total.values())
        return [*(math.log1p(total[s]) for s in SCOPES), math.log1p(strongest), math.log1p(1000 * whole / (len(text) + 200))]


def _stem_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents per word beginning and label, counted within this task."""
    counts: tuple[Counter, Counter] = Counter(), Counter()
    for batch in batches:
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words = set(_WORD.findall((text or "").lower()))
            counts[toxic].update({w[:n] for w in words for n in _STEM_CHARS if n <= len(w)})
    stems = list(counts[0] | counts[1])
    for at in range(0, len(stems), 50_000):
        part = stems[at:at + 50_000]
        yield pa.RecordBatch.from_arrays([pa.array(part), *(pa.array([c[s] for s in part], pa.int64()) for c in counts)],
                                         names=["stem", "clean", "toxic"])


def learn_stems(sample: DataFrame) -> dict[str, float]:
    """Stems that prefer toxic documents, from ``sample`` (text, toxic), with their log-odds."""
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return {}
    share = toxic / (toxic + clean)
    t, c = F.col("toxic"), F.col("clean")
    n = t + c
    evidence = t * F.log(t / (n * share)) + F.when(c > 0, c * F.log(c / (n * (1 - share)))).otherwise(0.0)
    weight = F.log((t + 0.5) / (toxic + 1)) - F.log((c + 0.5) / (clean + 1))
    rows = (sample.select("text", "toxic").mapInArrow(_stem_batches, "stem string, clean long, toxic long")
            .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
            .filter((t > n * share) & (evidence >= MIN_EVIDENCE) & (weight > 1)).select("stem", weight.alias("weight")))
    return {r["stem"]: r["weight"] for r in rows.collect()}


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, rounds: int = 30) -> np.ndarray:
    """Weights of a logistic model, the constant last, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    penalty = np.diag([ridge] * (x.shape[1] - 1) + [1e-6])
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + penalty, x.T @ (p - y) + penalty @ w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _apply(stems: dict[str, float], weights: np.ndarray | None):
    """Sums of each text, or its score once there are weights; the other columns stay."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = Grammar(stems)
        for batch in batches:
            sums = np.array([grammar.sums(t) for t in batch.column(batch.num_columns - 1).to_pylist()]).reshape(-1, 6)
            if weights is None:
                new = pa.array(list(sums), pa.list_(pa.float64()))
            else:
                new = pa.array(1 / (1 + np.exp(-np.clip(sums @ weights[:-1] + weights[-1], -30, 30))))
            names = [*batch.schema.names[:-1], "sums" if weights is None else "score"]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], new], names=names)
    return run


def fit(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS, id_col: str = "doc_id",
        text_col: str = "text") -> tuple[dict[str, float], np.ndarray]:
    """The stems and the logistic weights from at most ``sample_docs`` rows of ``labels`` (id, toxic 0 or 1).

    The sample is the same on every run. Two thirds of it teach the stems, the
    rest the weights. Without labels of both kinds every text scores alike, by the share of toxic labels (0 without any).
    """
    ship_library(docs.sparkSession)
    mark = F.xxhash64(id_col)
    chosen = labels.filter(F.col("toxic").isin(0, 1) & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("doc_id"), F.col("toxic").cast("int").alias("toxic"), mark.alias("mark"))
    chosen = chosen.orderBy("mark", "doc_id").limit(sample_docs)
    sample = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "doc_id")
    teach = F.pmod("mark", F.lit(3)) != 0
    stems = learn_stems(sample.filter(teach))
    rows = (sample.filter(~teach).select("toxic", "text").mapInArrow(_apply(stems, None), "toxic int, sums array<double>")
            .toPandas())
    y = rows["toxic"].to_numpy(float)
    if len(set(y)) < 2:
        share = float(np.clip(y.mean() if len(y) else 0.0, 1e-6, 1 - 1e-6))
        return stems, np.array([0.0] * 6 + [math.log(share / (1 - share))])
    return stems, fit_logistic(np.array(rows["sums"].tolist()), y)


def score_texts(docs: DataFrame, model: tuple[dict[str, float], np.ndarray], text_col: str = "text",
                score_col: str = "score") -> DataFrame:
    """``docs`` with ``score_col``, from 0 to 1: how likely a text is toxic. Null and empty texts match nothing.

    A column of that name is replaced.
    """
    ship_library(docs.sparkSession)
    docs = docs.drop(score_col)
    plain = docs.select(*(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns)), F.col(text_col).alias("scored"))
    schema = ", ".join([*(f"c{i} {f.dataType.simpleString()}" for i, f in enumerate(docs.schema)), "score double"])
    return plain.mapInArrow(_apply(*model), schema).toDF(*docs.columns, score_col)


def drop_toxic(docs: DataFrame, model: tuple[dict[str, float], np.ndarray], threshold: float = THRESHOLD,
               text_col: str = "text") -> DataFrame:
    """``docs`` without the texts that score ``threshold`` or more; columns unchanged."""
    score = "_risklens_score"
    return score_texts(docs, model, text_col, score).filter(F.col(score) < threshold).drop(score)
