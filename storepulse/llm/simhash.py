"""Group near-duplicate documents by SimHash fingerprints that differ in few bits.

A document's 64-bit fingerprint has each bit that more than half of its word
shingles' hashes have.  To link fingerprints without comparing all of them, each
is mapped to the number of ones in each of its 32 two-bit segments.  The Manhattan
distance of two such points is never more than the number of differing bits, and
it splits over groups of segments: with at most ``bits`` of eight groups changed,
the others are equal.  Points are therefore joined on the grid cell of every
choice of ``8 - bits`` groups, kept if their Manhattan distance is small
enough, and then compared exactly.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.components import connected_components
from storepulse.llm.texts import map_texts, utf8
from storepulse.session import shared_dir

SHINGLE_WORDS = 4
SEED = 42
# The lower bit of every two-bit segment.
LOW_BITS = 0x5555555555555555
GROUPS = 8


def fingerprint(text: bytes | None, shingle: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles (A-Z in lower case), as a signed 64-bit number; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    n = max(1, len(words) - shingle + 1)
    starts = [0, *(ends[: n - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts, ends[-n:].tolist(), strict=True)], "<u8")
    ones = np.zeros(64, np.int64)
    for part in range(0, n, 100_000):
        bits = np.unpackbits(hashes[part : part + 100_000].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS, keep: list[str] | None = None) -> DataFrame:
    return map_texts(docs, utf8("text"), lambda texts: [[fingerprint(t, shingle) for t in texts]], "fingerprint long", keep)


def segment_counts(fingerprint: Column) -> Column:
    """The ones in each two-bit segment, written as 00, 01 or 11, so that differing bits add up to the Manhattan distance."""
    upper = F.shiftrightunsigned(fingerprint, 1)
    either = fingerprint.bitwiseOR(upper).bitwiseAND(F.lit(LOW_BITS))
    both = fingerprint.bitwiseAND(upper).bitwiseAND(F.lit(LOW_BITS))
    return either.bitwiseOR(F.shiftleft(both, 1))


def _choices(bits: int) -> list[tuple[int, list[int]]]:
    """Every choice of groups that can be equal: their mask, and the masks of the groups passed over before the last one."""
    mask = [0xFF << 8 * g if g < GROUPS - 1 else -(1 << 56) for g in range(GROUPS)]
    chosen = combinations(range(GROUPS), GROUPS - bits)
    return [(sum(mask[g] for g in c), [mask[g] for g in range(c[-1]) if g not in c]) for c in chosen]


def near_links(points: DataFrame, bits: int = 4) -> DataFrame:
    """Pairs (a, b) of the distinct ``fingerprint`` values that differ in 1 to ``bits`` (at most 7) bits, each pair once."""
    choices = _choices(bits)
    cells = points.select("fingerprint", segment_counts(F.col("fingerprint")).alias("counts")).select(
        "fingerprint", "counts", F.posexplode(F.array(*[F.lit(m) for m, _ in choices])).alias("choice", "mask")
    )
    cells = cells.select("fingerprint", "counts", "choice", F.col("counts").bitwiseAND(F.col("mask")).alias("cell"))
    a, b = cells.alias("a"), cells.alias("b")
    apart = F.col("a.counts").bitwiseXOR(F.col("b.counts"))
    skipped = F.array(*[F.array(*[F.lit(m) for m in masks]).cast("array<bigint>") for _, masks in choices])
    # Spark takes the cells to be as few as the points, and would broadcast all of them.
    return a.join(
        b.hint("merge"),
        (F.col("a.choice") == F.col("b.choice"))
        & (F.col("a.cell") == F.col("b.cell"))
        & (F.col("a.fingerprint") < F.col("b.fingerprint"))
        & (F.bit_count(apart) <= bits)
        & (F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= bits)
        # A pair that shares several cells counts in the first: no group passed over there is equal.
        & F.forall(skipped[F.col("a.choice")], lambda m: apart.bitwiseAND(m) != 0),
    ).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE_WORDS, bits: int = 4) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) with its ``fingerprint`` and ``component_id``.

    Fingerprints link if they differ in at most ``bits`` bits; ``component_id`` is
    the smallest doc_id that a document reaches over links, itself included.
    Null, empty and blank texts have fingerprint 0 and link like any other.
    Equal fingerprints are folded before the search, so that copies cost nothing.
    """
    shared_dir(docs.sparkSession)
    found = fingerprints(docs, shingle, ["doc_id"]).select("row.doc_id", "fingerprint").checkpoint()
    points = found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_links(points, bits)).withColumnRenamed("node", "fingerprint")
    rooted = points.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(least, "root").select("fingerprint", "component_id").checkpoint()
    return found.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
