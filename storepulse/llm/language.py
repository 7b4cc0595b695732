"""Tell a text's language by rank-order profiles of character n-grams.

A profile lists a language's most frequent n-grams in order.  A document's own
most frequent n-grams are compared with each profile by out-of-place distance:
how far each stands from its rank there, or the greatest distance if it is
missing.  The nearest profile names the language.

N-grams are one to three characters within a word, its ends marked by blanks;
letters count in lower case and anything else separates words.
"""

from __future__ import annotations

import functools

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.llm.sieve import sifted
from storepulse.llm.texts import map_texts, stored, utf8

UNKNOWN = "und"
RANKS = 400
BLANK = 32
CODE_BITS = 21


@functools.cache
def _letters() -> np.ndarray:
    """The lower-case code point of each letter, a blank for every other code point."""
    codes = np.full(0x110000, BLANK, np.int32)
    for code in range(0x110000):
        character = chr(code)
        if character.isalpha():
            lower = character.lower()
            codes[code] = ord(lower) if len(lower) == 1 else code
    return codes


def ranked_ngrams(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """The text's n-grams as numbers and their counts, most frequent first, ties by number."""
    codes = np.frombuffer((text or b"").decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    codes = np.concatenate([[BLANK], _letters()[codes], [BLANK]]).astype(np.int64)
    blank = codes == BLANK
    codes = codes[~(blank & np.concatenate([[False], blank[:-1]]))]
    if len(codes) < 3:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    inner = codes[1:-1]
    pairs = codes[:-1] << CODE_BITS | codes[1:]
    triples = pairs[:-1] << CODE_BITS | codes[2:]
    found, counts = np.unique(np.concatenate([inner[inner != BLANK], pairs, triples[inner != BLANK]]), return_counts=True)
    order = np.argsort(-counts, kind="stable")
    return found[order], counts[order]


def learn_profiles(labelled: DataFrame, per_language: int = 400, ranks: int = RANKS) -> dict[str, np.ndarray]:
    """Each language's ``ranks`` most frequent n-grams, learned from rows of (doc_id, text, lang).

    Every label is learned, from the whole texts of ``per_language`` of its rows, picked
    by a hash of doc_id.  Rows without a label or a text teach nothing; no rows give no
    profiles.
    """
    named = labelled.where("lang is not null").select("doc_id", "lang", "text")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = named.select("lang", "doc_id").withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language)
    picked = stored(picked.select("doc_id", "lang"))
    texts = sifted(named, "doc_id", picked)[0].join(picked, ["doc_id", "lang"], "left_semi")

    def count(values):
        ranked = [ranked_ngrams(v) for v in values]
        return [[dict(zip(f.tolist(), c.tolist(), strict=True)) for f, c in ranked]]

    counted = map_texts(texts, utf8("text"), count, "ngrams map<long,long>", ["lang"])
    totals = counted.select("row.lang", F.explode("ngrams").alias("ngram", "n")).groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "ngram")
    best = totals.withColumn("place", F.row_number().over(order)).where(F.col("place") <= ranks)
    profiles = {}
    for lang, ngram, _ in sorted(best.select("lang", "ngram", "place").collect(), key=lambda r: (r[0], r[2])):
        profiles.setdefault(lang, []).append(ngram)
    return {lang: np.array(ngrams) for lang, ngrams in profiles.items()}


class ProfileTable:
    """The profiles as one list of (n-gram, language, rank), sorted by n-gram."""

    def __init__(self, profiles: dict[str, np.ndarray], ranks: int = RANKS):
        self.languages, self.ranks = sorted(profiles), ranks
        own = [profiles[lang] for lang in self.languages]
        ngrams = np.concatenate([np.empty(0, np.int64), *own])
        order = np.argsort(ngrams, kind="stable")
        self.ngrams = ngrams[order]
        self.language = np.repeat(np.arange(len(own)), [len(p) for p in own])[order]
        self.rank = np.concatenate([np.empty(0, np.int64), *[np.arange(len(p)) for p in own]])[order]

    def nearest(self, text: bytes | None) -> tuple[str, float, bool]:
        """The language with the least out-of-place distance, one less that distance's share of the greatest, and if there are letters."""
        own = ranked_ngrams(text)[0][: self.ranks]
        if not len(own) or not self.languages:
            return UNKNOWN, 0.0, len(own) > 0
        first, after = (np.searchsorted(self.ngrams, own, side) for side in ("left", "right"))
        found = after - first
        place = np.repeat(np.arange(len(own)), found)
        at = np.arange(len(place)) + np.repeat(first - np.cumsum(found) + found, found)
        nearer = self.ranks - np.abs(self.rank[at] - place)
        distance = self.ranks * len(own) - np.bincount(self.language[at], nearer, len(self.languages))
        best = int(distance.argmin())
        return self.languages[best], 1 - float(distance[best]) / (self.ranks * len(own)), True


def predict_language(docs: DataFrame, profiles: dict[str, np.ndarray], keep: list[str] | None = None) -> DataFrame:
    """Each document as ``row`` with ``lang_pred``, ``score`` (0 to 1, by its whole ``text`` alone) and whether it ``has_letters``.

    A text that is null, empty or without a letter gets ``und`` and a score of 0;
    so does every text if there are no profiles.  Equal distances go to the first
    language by name.
    """
    table = ProfileTable(profiles)

    def predict(texts):
        return tuple(zip(*[table.nearest(t) for t in texts], strict=True)) or ([], [], [])

    return map_texts(docs, utf8("text"), predict, "lang_pred string, score double, has_letters boolean", keep)


def fold(column: str, folds: int = 4) -> Column:
    """A row's fold by the CRC-32 of its id as text."""
    return (F.crc32(F.col(column).cast("string").cast("binary")) % folds).cast("int")


