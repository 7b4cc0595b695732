"""Find passages that repeat themselves at once, such as a line said ten times over, and keep one round of each.

A run is a stretch of words in which words ``period`` apart are equal, at least twice
as long as its period and as long as it can be.  Runs are found with a dictionary of
basic factors: the words of every power-of-two length at every place get a name, and
equal factors have equal names.

A run whose period lies between a factor's length and twice that length shows as a
factor that occurs again that far on.  Where a factor occurs often, its occurrences are
evenly spaced, and either one of the next three or the first that leaves the even
spacing lies one period on.  So each place proposes at most four periods per length.
Proposals are extended both ways by comparing names, longest factors first, and those
that meet in one stretch count once, with the least period.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from storepulse.llm.repeats import covered, edges
from storepulse.llm.texts import map_texts, utf8

LEAST_WORDS = 12
NEXT_OCCURRENCES = 3
RUNS = "array<struct<start:long,length:long,period:long>>"


def _proposed(places: np.ndarray, names: np.ndarray, length: int) -> np.ndarray:
    """Pairs (period, place) such that the factor at a place occurs again a period of ``length`` to under ``2 * length`` words on.

    ``places`` are those of all factors that occur again, sorted by name and then place.
    """
    after, same = np.diff(places), np.diff(names) == 0
    last, found = len(places) - 1, []
    at = np.flatnonzero(same & (after < 2 * length))
    # The first occurrence behind those that follow each other at the same distance.
    ends = np.append(np.flatnonzero(np.diff(np.where(same, after, 0))), last - 1)
    leaving = ends[np.searchsorted(ends, at)] + 2
    for other in [at + step for step in range(1, NEXT_OCCURRENCES + 1)] + [leaving]:
        other = np.minimum(other, last)
        period = places[other] - places[at]
        fits = (names[other] == names[at]) & (period >= length) & (period < 2 * length)
        found.append(np.stack([period[fits], places[at[fits]]], axis=1))
    return np.concatenate(found)


def _agree(factors: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool) -> np.ndarray:
    """For how many words the places ``a`` and the later ``b`` agree, onwards or backwards from them."""
    shared = np.zeros(len(a), np.int64)
    for level in reversed(range(len(factors))):
        length, names = 1 << level, factors[level]
        x, y = (a - shared - length, b - shared - length) if back else (a + shared, b + shared)
        inside = np.flatnonzero((x >= 0) & (y < len(names)))
        name = names[x[inside]]
        shared[inside] += length * ((name > 0) & (name == names[y[inside]]))
    return shared


def periodic_runs(words: Sequence, least: int = LEAST_WORDS) -> np.ndarray:
    """The (start, length, period) of each run of at least ``least`` words, by start and then period."""
    known, factors, proposed, length = {}, [], [], 1
    keys = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    places = np.arange(len(keys))
    while len(places):
        order = np.argsort(keys, kind="stable")
        same = np.diff(keys[order], prepend=-1) == 0
        again = same | np.append(same[1:], False)
        order, numbers = places[order[again]], np.cumsum(~same)[again]
        # Only factors that occur again have a name; the others have 0.
        names = np.zeros(len(words) - length + 1, np.int64)
        names[order] = numbers
        factors.append(names)
        if len(order):
            proposed.append(_proposed(order, numbers, length))
        places = np.flatnonzero(names[:-length])
        places = places[names[places + length] > 0]
        keys, length = names[places] * (len(names) + 1) + names[places + length], 2 * length
    if not proposed or not len(pairs := np.concatenate(proposed)):
        return np.empty((0, 3), np.int64)
    pairs = pairs[np.lexsort([pairs[:, 1], pairs[:, 0]])]
    # Equal or neighbouring places with the same period lie in one stretch.
    follows = (np.diff(pairs[:, 0]) == 0) & (np.diff(pairs[:, 1]) <= 1)
    period, place = pairs[np.append(True, ~follows)].T
    start = place - _agree(factors, place, place + period, True)
    end = place + period + _agree(factors, place, place + period, False)
    long_enough = end - start >= np.maximum(least, 2 * period)
    found = np.stack([start, end, period], axis=1)[long_enough]
    found = found[np.lexsort(found.T[::-1])]
    least_period = np.append(True, np.diff(found[:, :2], axis=0).any(axis=1))[: len(found)]
    start, end, period = found[least_period].T
    found = np.stack([start, end - start, period], axis=1)
    return found[np.lexsort([period, start])]


def collapse_runs(docs: DataFrame, least: int = LEAST_WORDS, keep: list[str] | None = None) -> DataFrame:
    """Each document as ``row`` with its ``runs`` and the words ``kept``: all but each run's later rounds.

    ``runs`` lists start, length and period in words.  A word goes if any run holds it
    after the run's first ``period`` words; the others are joined by one blank.  Null
    and blank texts have no runs and keep no words.  Rows do not affect
    each other, so repeated ones have the same result.
    """

    def find(texts):
        runs, kept, words, starts = [], [], [], [0]
        for number, text in enumerate(texts):  # a number, which no text holds, parts each text from the next
            words += [*(text or b"").split(), number]
            starts.append(len(words))
        all_runs = periodic_runs(words, least)
        of_text = np.searchsorted(all_runs[:, 0], starts)
        for number in range(len(texts)):
            own, found = words[starts[number] : starts[number + 1] - 1], all_runs[of_text[number] : of_text[number + 1]] - [starts[number], 0, 0]
            start, length, period = found.T
            first, last = edges(~covered(start + period, start + length, len(own)))
            kept.append(b" ".join([w for a, b in zip(first.tolist(), last.tolist(), strict=True) for w in own[a:b]]))
            runs.append([{"start": s, "length": n, "period": p} for s, n, p in found.tolist()])
        return runs, kept

    return map_texts(docs, utf8("text"), find, f"runs {RUNS}, kept binary", keep)
