"""Suffix arrays of one shard of text by induced sorting, on numpy arrays."""

from __future__ import annotations

import numpy as np


def _is_small(codes: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; the last is larger than the empty suffix."""
    n = len(codes)
    differs = np.flatnonzero(codes[:-1] != codes[1:])
    small = np.zeros(n, bool)
    if len(differs):
        at = np.searchsorted(differs, np.arange(differs[-1] + 1))  # a run of equal codes goes by what follows it
        small[:differs[-1] + 1] = (codes[:-1] < codes[1:])[differs[at]]
    return small


def _deal(places: np.ndarray, codes: np.ndarray, buckets: list[list[np.ndarray]]) -> None:
    """Append ``places`` to the bucket of their code, in order."""
    if not len(places):
        return
    of = codes[places]
    order = np.argsort(of, kind="stable")
    of, places = of[order], places[order]
    bounds = np.flatnonzero(np.diff(of)) + 1
    for code, part in zip(of[np.r_[0, bounds]].tolist(), np.split(places, bounds)):
        buckets[code].append(part)


def _induce(codes: np.ndarray, small: np.ndarray, seeds: np.ndarray, top: int) -> np.ndarray:
    """All suffixes in order, from the order of the leftmost small ones (``seeds``).

    Buckets are scanned upwards to place the larger suffixes, then downwards for
    the smaller ones. Each suffix places its left neighbour; neighbours with the
    same first code join the bucket that is being scanned, in waves.
    """
    def left(places: np.ndarray, kind: bool) -> np.ndarray:
        before = places[places > 0] - 1
        return before[small[before] == kind]

    seeded: list[list[np.ndarray]] = [[] for _ in range(top + 1)]
    large: list[list[np.ndarray]] = [[] for _ in range(top + 1)]
    _deal(seeds, codes, seeded)
    _deal(np.array([len(codes) - 1]), codes, large)  # the left neighbour of the empty suffix
    for code in range(top + 1):
        done = 0
        while done < len(large[code]):
            wave = large[code][done:]
            done = len(large[code])
            _deal(left(np.concatenate(wave), False), codes, large)
        for part in seeded[code]:
            _deal(left(part, False), codes, large)
    lower: list[list[np.ndarray]] = [[] for _ in range(top + 1)]  # from the end of each bucket backwards
    for code in range(top, -1, -1):
        done = 0
        while done < len(lower[code]):
            wave = lower[code][done:]
            done = len(lower[code])
            _deal(left(np.concatenate(wave), True), codes, lower)
        if large[code]:
            _deal(left(np.concatenate(large[code])[::-1], True), codes, lower)
    return np.concatenate([p for code in range(top + 1) for p in (*large[code], *(q[::-1] for q in reversed(lower[code])))])


def _names(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Numbers for the substrings starts..ends (inclusive), which come in order: equal ones share a number."""
    length = ends - starts
    same = length[1:] == length[:-1]
    active, at = np.flatnonzero(same), 0
    while len(active):
        equal = codes[starts[active] + at] == codes[starts[active + 1] + at]
        same[active[~equal]] = False
        active = active[equal]
        active = active[length[active] > at]
        at += 1
    return np.r_[0, np.cumsum(~same)]


def _ranks(names: np.ndarray, depth: int, step: int = 1) -> np.ndarray:
    """Ranks of the suffixes of ``names`` by their first ``depth`` numbers: pairs get names again, which cover twice as much."""
    if step >= depth or names.max(initial=0) == len(names) - 1:
        return names
    after = np.zeros(len(names), np.int64)
    after[:-step] = names[step:] + 1
    paired = np.unique(names * (names.max() + 2) + after, return_inverse=True)[1]
    return _ranks(paired, depth, 2 * step)


def suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``codes`` (small non-negative integers), ordered by at least their first ``depth`` codes.

    Suffixes are classified as small or large against their right neighbour. The substrings between
    leftmost small ones are sorted by one induction and named; the names are sorted
    recursively, and a second induction spreads their order to all suffixes.
    """
    if not len(codes):
        return np.zeros(0, np.int64)
    top = int(codes.max())
    small = _is_small(codes)
    seeds = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if len(seeds) > 1:
        is_seed = np.zeros(len(codes), bool)
        is_seed[seeds] = True
        ordered = _induce(codes, small, seeds, top)
        ordered = ordered[is_seed[ordered]]
        number = np.searchsorted(seeds, ordered)
        ends = np.r_[seeds[1:], len(codes) - 1][number]
        names = np.empty(len(seeds), np.int64)
        names[number] = _names(codes, ordered, ends)
        seeds = seeds[np.argsort(_ranks(names, depth // 2 + 1), kind="stable")]
    return _induce(codes, small, seeds, top)


def repeats_predecessor(text: np.ndarray, starts: np.ndarray, span: int) -> np.ndarray:
    """For each of ``starts``, in suffix order: whether ``span`` or more bytes agree with the one before it."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    words = np.ndarray(len(text) + 1, "<u8", padded, strides=(1,))
    same = np.zeros(len(starts), bool)
    active = np.arange(1, len(starts))
    for at in [*range(0, span - 7, 8), span - 8]:
        active = active[words[starts[active] + at] == words[starts[active - 1] + at]]
    same[active] = True
    return same
