"""Secrets in text: known forms, and strings whose characters look drawn at random.

Known forms (assignments to names such as ``token``, access key ids, long
hexadecimal strings) come from patterns. They also serve as labelled samples:
character Markov models are counted over all of them and over all ordinary
words and identifiers of the corpus. Any other long string that is far likelier
under the first model than under the second is reported as ``random``. Known
forms mix all characters, so a string drawn evenly from its own kinds of
characters, such as capitals alone, counts as random too; and words keep the
likelihood of their small letters when they are written in capitals.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from risklens.session import ship_library

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
_NAMES = ("passw", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
#: Strings the models are asked about.
MIN_CHARS = 16
_STRING = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % MIN_CHARS)
#: Least mean log-likelihood ratio per character (natural log).
MIN_RATIO = 0.5

_CLASSES = np.zeros(256, np.int32)  # 0: start of a string, and any other byte
_CLASSES[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-")] = range(1, 68)
_N = 68
_CHUNK_BYTES = 1 << 20
#: Marks hexadecimal characters, to see quickly whether a text has a long run of them.
_HEX_MARKS = bytes(49 if chr(b) in "0123456789abcdef" else 48 for b in range(256))


class Span(NamedTuple):
    start: int
    end: int
    kind: str


def known_secrets(text: str) -> tuple[list[Span], list[str]]:
    """Spans of the known forms by start, then in the order of ``KINDS``; and their secret parts."""
    spans, values = [], []
    lowered = text.lower()
    if any(name in lowered for name in _NAMES):
        for m in _ASSIGN.finditer(text):
            if len(m[1]) >= 8:
                spans.append(Span(*m.span(), "assign"))
                values.append(m[1])
    if "AKIA" in text:
        for m in _ACCESS.finditer(text):
            if len(m[0]) >= 16:
                spans.append(Span(*m.span(), "access"))
                values.append(m[0])
    if b"1" * 32 in text.encode().translate(_HEX_MARKS):
        for m in _HEX.finditer(text):
            spans.append(Span(*m.span(), "hex"))
            values.append(m[0])
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind))), values


def _outside(pattern: re.Pattern, text: str, spans: list[Span]) -> Iterator[re.Match]:
    """Matches that touch none of ``spans`` (sorted by start)."""
    k = reach = 0
    for m in pattern.finditer(text):
        while k < len(spans) and spans[k].start < m.end():
            reach = max(reach, spans[k].end)
            k += 1
        if reach <= m.start():
            yield m


def _candidates(text: str, spans: list[Span]) -> list[Span]:
    """Long strings outside ``spans``."""
    return [Span(*m.span(), "random") for m in _outside(_STRING, text, spans)]


def _is_ordinary(string: str) -> bool:
    """Numbers, and rulers or padding ("-----"), which repeat a few characters as random strings hardly ever do."""
    return string.isdigit() or len(set(string)) < 5


def _steps(text: bytes) -> np.ndarray:
    """The steps (two characters, next character) inside all strings of ``text``, as numbers below 68 ** 3."""
    codes = _CLASSES[np.frombuffer(b"  " + text, np.uint8)]
    before, last, after = codes[:-2], codes[1:-1], codes[2:]
    return ((np.where(last > 0, before, 0) * _N + last) * _N + after)[after > 0]


def _without(text: str, spans: list[Span]) -> str:
    parts, at = [], 0
    for span in spans:
        parts.append(text[at:span.start])
        at = max(at, span.end)
    return " ".join([*parts, text[at:]])


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Steps seen by this task: one row per distinct step and label."""
    counts = np.zeros((2, _N ** 3), np.int64)

    def add(label: int, strings: list[str]) -> None:
        whole = " ".join(strings).encode()
        for at in range(0, len(whole), _CHUNK_BYTES):
            counts[label] += np.bincount(_steps(whole[at:at + _CHUNK_BYTES]), minlength=_N ** 3)

    for batch in batches:
        plain, secrets, size = [], [], 0
        for text in batch.column(0).to_pylist():
            if text:
                spans, values = known_secrets(text)
                # Strings yet to be judged teach neither model.
                spans = sorted(spans + [s for s in _candidates(text, spans) if not _is_ordinary(text[s.start:s.end])])
                plain.append(_without(text, spans) if spans else text)
                secrets += values
                size += len(text)
            if size > _CHUNK_BYTES:
                add(0, plain)
                plain, size = [], 0
        add(0, plain)
        add(1, secrets)
    label, step = np.nonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(label), pa.array(step), pa.array(counts[label, step])],
                                     names=["label", "step", "n"])


def log_chances(counts: np.ndarray) -> np.ndarray:
    """ln P of each step among ordinary and among random strings, from counts of the same shape (2, 68 ** 3).

    Each model leans on its shorter contexts: a context seen ``n`` times is
    trusted by n / (n + 20), the rest comes from one character less, at last from equal chances.
    """
    logs = []
    for seen in counts.reshape(2, _N, _N, _N).astype(float):
        chance = np.full(_N, 1 / (_N - 1))
        for level in (seen.sum(axis=(0, 1)), seen.sum(axis=0), seen):
            chance = (level + 20 * chance) / (level.sum(axis=-1, keepdims=True) + 20)
        logs.append(np.log(chance).reshape(-1))
    return np.array(logs)


def train(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Both models from all texts; at most 2 * 68 ** 3 counts reach the driver."""
    ship_library(docs.sparkSession)
    rows = (docs.select(F.col(text_col)).mapInArrow(_count_batches, "label long, step long, n long")
            .groupBy("label", "step").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros((2, _N ** 3), np.int64)
    counts[rows["label"].to_numpy(int), rows["step"].to_numpy(int)] = rows["n"]
    return log_chances(counts)


_KINDS_OF_CHARACTERS = (re.compile("[a-z]"), 26), (re.compile("[A-Z]"), 26), (re.compile("[0-9]"), 10), (re.compile("[+/_=-]"), 5)


def looks_random(string: str, chances: np.ndarray) -> bool:
    """Whether the mean log-likelihood per character is greater by ``MIN_RATIO`` or more for random strings."""
    if _is_ordinary(string):
        return False
    steps, small = _steps(string.encode()), _steps(string.lower().encode())
    evenly = -np.log(sum(n for kind, n in _KINDS_OF_CHARACTERS if kind.search(string)))
    ordinary, random = chances
    return max(random[steps].mean(), evenly) - max(ordinary[steps].mean(), ordinary[small].mean()) >= MIN_RATIO


def _scanner(shared):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chances = shared.value
        for batch in batches:
            found = []
            for text in batch.column(1).to_pylist():
                text = text or ""
                spans, _ = known_secrets(text)
                more = [s for s in _candidates(text, spans) if looks_random(text[s.start:s.end], chances)]
                found.append([s._asdict() for s in spans + more])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], names=["doc_id", "secrets"])
    return scan


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id and ``secrets``, an array of (start, end, kind).

    Places count characters, ends are exclusive. The known forms come first, by
    start and then in the order of ``KINDS``, then strings of kind ``random``. A null text has none.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(train(docs, text_col))
    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return narrow.mapInArrow(_scanner(shared), "doc_id long, secrets array<struct<start: bigint, end: bigint, kind: string>>")
