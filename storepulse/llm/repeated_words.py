"""Remove passages of words that an earlier document already has.

Runs of words are hashed only at places that a difference cover holds: of 31
consecutive places, six.  Any two places become cover places at once if both are
moved on by the same one of 0 to 30 words.  Two equal passages of ``length``
words therefore share a hashed run, aligned alike, from which the match is extended
both ways over the words around it.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame

from storepulse.llm.repeats import Units, without_repeats

LENGTH = 50
# The differences of these places are all numbers modulo the period.
PERIOD, COVER = 31, (0, 1, 3, 8, 12, 18)
IN_COVER = np.isin(np.arange(PERIOD), COVER)


def _codes(text: bytes) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(w) for w in text.split()], np.uint64)


def cover_places(codes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The cover places, and the first and last passage that each lies in the first ``PERIOD`` words of."""
    most = len(codes) - length
    places = np.flatnonzero(np.resize(IN_COVER, most + PERIOD))
    return places, np.maximum(places - PERIOD + 1, 0), np.minimum(places, most)


def word_units(length: int) -> Units:
    if length < PERIOD:
        raise ValueError(f"passages need at least {PERIOD} words")
    return Units(_codes, lambda codes: cover_places(codes, length), length, length - PERIOD + 1)


def _joined(pieces: list[list[bytes]]) -> bytes:
    return b" ".join([word for piece in pieces for word in piece])


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH, keep: list[str] | None = None) -> DataFrame:
    """Each document (doc_id, text) as ``row`` with the words ``kept``, joined by blanks, and the ``spans`` removed.

    A word goes if it lies in a passage of ``length`` words that also starts in a
    document with a smaller doc_id.  Null texts have no words; a row without a
    doc_id is kept whole and matches nothing; rows that repeat a doc_id do not
    count against each other.
    """
    units = word_units(length)
    return without_repeats(docs, units, True, bytes.split, _joined, keep)
