"""Fingerprints of documents as multisets of paragraphs, by column expressions alone.

Each paragraph is hashed to a wide vector, and a document's fingerprint is the sum of
its paragraphs' vectors modulo powers of two.  So the order of paragraphs does not
matter, and adding or removing one is adding or subtracting its vector.

The vector has two parts.  Four numbers modulo 2**62 tell different multisets apart.
63 counters modulo 2**20 count, bit by bit, the hashes of the paragraph's runs of three
words; documents that share such runs have similar counts, which gives their likeness.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBERS, NUMBER_BITS = 4, (1 << 62) - 1
# Three counters of 20 bits share a long, each with a spare bit that takes the carry.
SHIFTS = 21
ONES = 1 | 1 << 21 | 1 << 42
COUNTER = (1 << 20) - 1
COUNTER_BITS = COUNTER * ONES
SPARE_BITS = (1 << 20) * ONES
MASKS = [NUMBER_BITS] * NUMBERS + [COUNTER_BITS] * (SHIFTS + 1)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def _total(hashes: Column, value: Callable[[Column], Column], mask: int) -> Column:
    return F.aggregate(hashes, F.lit(0).cast("long"), lambda total, h: (total + value(h)).bitwiseAND(F.lit(mask)))


def _number(paragraphs: Column, salt: int) -> Column:
    return _total(paragraphs, lambda p: F.xxhash64(F.lit(salt), p).bitwiseAND(F.lit(NUMBER_BITS)), NUMBER_BITS)


def _counters(word_runs: Column, shift: int) -> Column:
    return _total(word_runs, lambda h: F.shiftrightunsigned(h, shift).bitwiseAND(F.lit(ONES)), COUNTER_BITS)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text as an array of longs; that of a null or empty text is all zero.

    Paragraphs are the text's lines that are not empty.  Near a paragraph's end, runs are shorter.
    """
    text = F.coalesce(text, F.lit(""))
    paragraphs = F.filter(F.split(text, "\n"), lambda p: p != "")
    hashed = lambda words: F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    word_runs = F.flatten(F.transform(paragraphs, lambda p: _let(F.split(p, r"\s+"), hashed)))
    numbers = _let(paragraphs, lambda p: F.array(*[_number(p, k) for k in range(NUMBERS)]))
    counters = _let(
        word_runs, lambda c: F.array(*[_counters(c, k) for k in range(SHIFTS)], F.size(c).cast("long").bitwiseAND(F.lit(COUNTER)))
    )
    return F.concat(numbers, counters)


def added(document: Column, part: Column) -> Column:
    """The fingerprint of a document with the paragraphs of ``part`` put in."""
    return F.array(*[(document[i] + part[i]).bitwiseAND(F.lit(m)) for i, m in enumerate(MASKS)])


def removed(document: Column, part: Column) -> Column:
    """The fingerprint of a document with the paragraphs of ``part`` taken out."""
    spare = [NUMBER_BITS + 1] * NUMBERS + [SPARE_BITS] * (SHIFTS + 1)
    return F.array(*[(document[i] - part[i] + F.lit(s)).bitwiseAND(F.lit(m)) for i, (s, m) in enumerate(zip(spare, MASKS, strict=True))])


def centred_counts(document: Column) -> Column:
    """The counters as numbers around 0: how many hashes of word runs have a bit, less how many lack it."""
    longs = F.slice(document, NUMBERS + 1, SHIFTS)
    n_runs = document[NUMBERS + SHIFTS]
    count = lambda x, lane: F.shiftrightunsigned(x, 21 * lane).bitwiseAND(F.lit(COUNTER))
    return F.flatten(F.transform(longs, lambda x: F.array(*[(2 * count(x, lane) - n_runs).cast("double") for lane in range(3)])))


def likeness(a: Column, b: Column, a_counts: Column, b_counts: Column) -> Column:
    """How much two fingerprints with these centred counts share: 1 for equal ones, about 0 for unrelated ones."""
    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, p: s + p)
    size = F.sqrt(dot(a_counts, a_counts) * dot(b_counts, b_counts))
    return F.when(a == b, 1.0).when(size == 0, 0.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), dot(a_counts, b_counts) / size)))


def as_text(document: Column) -> Column:
    return F.array_join(F.transform(document, lambda x: F.lower(F.lpad(F.hex(x), 16, "0"))), "")
