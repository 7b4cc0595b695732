"""Remove text that occurs twice anywhere in a corpus: the strings that a suffix array of all documents would show.

No suffixes are sorted.  Each string of ``length`` bytes has an anchor: of all runs of a
quarter of ``length`` bytes in it, the one with the least hash.  Anchors are grouped by
that hash and by a hash of the strings around them; strings that this leaves open are
compared by their own hashes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from storepulse.llm.repeats import Units, runs, without_repeats

LENGTH = 200
# Places are told apart by their last 24 bits, so anchors are looked for in parts of half as many.
PART, PLACE = 1 << 23, np.uint64((1 << 24) - 1)


def _codes(text: bytes) -> np.ndarray:
    return np.frombuffer(text, np.uint8).astype(np.uint64)


def least_runs(codes: np.ndarray, length: int, bucket: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The place of the least run of ``bucket`` units in each window, the first of equal ones, and the windows it serves."""
    identifiers, reach, found = runs(codes, bucket), length - bucket + 1, []
    for start in range(0, len(codes) - length + 1, PART):
        part = identifiers[start : start + PART + reach - 1]
        least = part & ~PLACE | np.arange(len(part), dtype=np.uint64)
        size = 1
        while size < reach:
            step = min(size, reach - size)
            least, size = np.minimum(least[:-step], least[step:]), size + step
        found.append((least & PLACE).astype(np.int64) + start)
    places = np.concatenate(found)
    first = np.flatnonzero(np.diff(places, prepend=-1))
    return places[first], first, np.append(first[1:], len(places)) - 1


def byte_units(length: int) -> Units:
    bucket = max(1, length // 4)
    return Units(_codes, lambda codes: least_runs(codes, length, bucket), length, bucket)


def remove_repeated_bytes(docs: DataFrame, length: int = LENGTH, keep: list[str] | None = None) -> DataFrame:
    """Each document (doc_id, text) as ``row`` with the bytes ``kept`` and the ``spans`` removed.

    A byte goes if it lies in a string of ``length`` bytes that also starts at
    any other place of the corpus.  Matches lie within one document's UTF-8 bytes.
    Null texts are taken for empty; a row without a doc_id is kept whole and
    matches nothing; a repeated row counts as another place.
    """
    units = byte_units(length)
    return without_repeats(docs, units, False, lambda text: text, b"".join, keep)
