"""Find every window of a sequence that also occurs elsewhere in a corpus.

Documents are sequences of 64-bit codes, one per unit (a byte or a word).  The
identifier of a run of units is made from the identifiers of its halves, so that
all runs of a length cost a few array operations.

Comparing every window of every document would shuffle many times the corpus.
Instead each window belongs to an anchor inside it, picked so that equal windows
have an anchor at the same place, and only anchors travel:

1. Anchors are bucketed by the run that starts at them.  Most buckets have one
   anchor, and its windows occur nowhere else.
2. The other buckets are refined by the identifiers of the units around the anchor,
   which hold all windows of the anchor.  Anchors that agree there agree in
   all their windows, which settles nearly all repeated text.
3. What is left are anchors that agree with others in a part: the ends of repeated
   passages.  Of each refined bucket, the first anchor's windows are compared one
   by one.

Every step is a sum or join by identifier whose groups may be of any size.

Rows with the same doc_id and text have the same result, which is worked out once.
If a doc_id comes with several texts, their ``version`` tells them apart.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.sieve import marked, sifted
from storepulse.llm.texts import map_texts, stored, utf8
from storepulse.session import shared_dir

KEY = ["doc_id", "version"]
M1, M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
S1, S2 = np.uint64(32), np.uint64(29)


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The identifiers of runs from those of their parts, in order."""
    mixed = left * M1 + right
    mixed ^= mixed >> S1
    mixed *= M2
    mixed ^= mixed >> S2
    return mixed


def runs(codes: np.ndarray, length: int) -> np.ndarray:
    """The identifier of the run of ``length`` units at each place that has one."""
    if len(codes) < length:
        return codes[:0]
    size = 1
    while size < length:
        step = min(size, length - size)  # the parts may overlap
        codes, size = joined(codes[:-step], codes[step:]), size + step
    return codes


@dataclass(frozen=True)
class Units:
    """How to read a text as codes and where its anchors are.

    ``anchors(codes)`` returns each anchor's place and the first and last start of
    the windows that belong to it, all of which hold the ``bucket`` units from there on.
    """

    codes: Callable[[bytes], np.ndarray]
    anchors: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]
    window: int
    bucket: int


def _with_versions(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``version``: a hash of the text where a doc_id has several texts, and 0, which takes no space, nearly everywhere else."""
    shared_dir(docs.sparkSession)
    version = F.xxhash64("text")
    texts = docs.where("doc_id is not null and text is not null").groupBy("doc_id").agg(F.min(version).alias("a"), F.max(version).alias("b"))
    several = texts.where("a <> b").select("doc_id").checkpoint()
    found = marked(docs, "doc_id", several, "_several")
    return found.select(*docs.columns, F.when(F.col("_several"), version).otherwise(0).alias("version"))


def _anchors(docs: DataFrame, units: Units) -> DataFrame:
    """(doc_id, version, bucket, around, place) of each anchor."""

    def find(texts):
        found = []
        for text in texts:
            codes = units.codes(text or b"")
            if len(codes) < units.window:
                found.append(None)
                continue
            windows, (places, first, last) = runs(codes, units.window), units.anchors(codes)
            around = joined(joined(windows[first], windows[last]), ((places - first) << 32 | (last - first)).astype(np.uint64))
            bucket = runs(codes, units.bucket)[places]
            found.append((bucket.view(np.int64), around.view(np.int64), places))
        return [[f and f[k] for f in found] for k in range(3)]

    lists = map_texts(docs, utf8("text"), find, "bucket array<long>, around array<long>, place array<int>", KEY)
    return lists.select("row.*", F.inline(F.arrays_zip("bucket", "around", "place")))


def _repeated_starts(docs: DataFrame, units: Units, earlier_only: bool) -> DataFrame:
    """Where repeated windows start, one row per doc_id and version that has any: ``ranges`` of starts and single ``starts``.

    A window is repeated if it also starts at any other place, or with
    ``earlier_only`` if it also starts in a document with a smaller doc_id.
    """
    docs = docs.select(*KEY, "text").where("doc_id is not null and text is not null")
    anchors = _anchors(docs, units)
    buckets = anchors.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket").checkpoint()
    anchors = stored(sifted(anchors, "bucket", buckets)[0].join(buckets, "bucket"))

    origin = F.min(F.struct("doc_id", "place")).alias("origin")
    classes = anchors.groupBy("bucket", "around").agg(origin, F.count("*").alias("n")).checkpoint()
    split = classes.groupBy("bucket").agg((F.count("*") > 1).alias("split")).where("split").checkpoint()
    classes = classes.join(split, "bucket", "left").checkpoint()
    members = anchors.join(classes, ["bucket", "around"])
    own_first = F.col("origin.doc_id") == F.col("doc_id")
    settled = ~own_first if earlier_only else F.col("n") > 1
    compare = F.col("split") & (own_first if earlier_only else own_first & (F.col("origin.place") == F.col("place")))
    found = members.select(*KEY, "place", settled.alias("settled"), F.coalesce(compare, F.lit(False)).alias("compare"))
    places = (
        found.where("settled or compare")
        .groupBy(*KEY)
        .agg(
            F.collect_set(F.when(F.col("settled"), F.col("place"))).alias("settled"),
            F.collect_set(F.when(F.col("compare"), F.col("place"))).alias("compare"),
        )
        .checkpoint()
    )
    once = sifted(docs, "doc_id", places)[0].dropDuplicates(KEY)
    looked_at = stored(_compared(once.join(places, KEY), units, earlier_only))

    windows = looked_at.select(*KEY, F.inline(F.arrays_zip("window", "start")))
    if earlier_only:
        again = windows.groupBy("window").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        again = windows.join(stored(again.where("first_id < last_id")), "window").where("doc_id > first_id")
    else:
        again = windows.groupBy("window").agg(F.count("*").alias("n"))
        again = windows.join(stored(again.where("n > 1").select("window")), "window")
    starts = again.groupBy(*KEY).agg(F.collect_list("start").alias("starts"))
    ranges = looked_at.where(F.size("ranges") > 0).select(*KEY, "ranges")
    return ranges.join(starts, KEY, "full").checkpoint()


def _compared(docs: DataFrame, units: Units, earlier_only: bool) -> DataFrame:
    """Settled anchors as ``ranges`` of starts, and the windows of anchors to compare with their starts.

    With ``earlier_only`` settled windows need no comparison: the first document that
    has them offers them to the others.
    """

    def find(values):
        ranges, ids, starts = [], [], []
        for value in values:
            codes = units.codes(value["text"])
            windows, (places, first, last) = runs(codes, units.window), units.anchors(codes)
            settled, compare = (np.searchsorted(places, np.sort(np.array(value[k], np.int64))) for k in ("settled", "compare"))
            done = covered(first[settled], last[settled] + 1, len(windows))
            ranges.append(np.stack(edges(done), axis=1).ravel())
            wanted = covered(first[compare], last[compare] + 1, len(windows))
            open_starts = np.flatnonzero(wanted & ~done if earlier_only else wanted)
            ids.append(windows[open_starts].view(np.int64))
            starts.append(open_starts)
        return ranges, ids, starts

    found = map_texts(docs, F.struct(utf8("text").alias("text"), "settled", "compare"), find,
                      "ranges array<int>, window array<long>, start array<int>", KEY)
    return found.select("row.*", "ranges", "window", "start")


def covered(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Which of ``length`` places lie in any of the ranges from a start up to before its end."""
    change = np.bincount(starts, minlength=length + 1) - np.bincount(ends, minlength=length + 1)
    return np.cumsum(change[:length]) > 0


def edges(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of true places start, and where they end."""
    change = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
    return change[::2], change[1::2]


def without_repeats(docs: DataFrame, units: Units, earlier_only: bool, split, join, keep: list[str] | None = None) -> DataFrame:
    """Each document as ``row`` with the text that is ``kept`` and the removed ``spans`` of units.

    Every unit inside a window that also starts at any other place goes; with
    ``earlier_only``, if it also starts in a document with a smaller doc_id.  ``split(text)`` gives the units that
    ``join`` puts together again.  Null is taken for an empty text.
    """

    def cut(values):
        kept, spans = [], []
        for value in values:
            parts = split(value["text"] or b"")
            ranges = np.array(value["ranges"] or [], np.int64).reshape(-1, 2)
            single = np.array(value["starts"] or [], np.int64)
            ends = np.concatenate([ranges[:, 1] - 1, single]) + units.window
            first, last = edges(covered(np.concatenate([ranges[:, 0], single]), ends, len(parts)))
            pieces = [parts[a:b] for a, b in zip([0, *last], [*first, len(parts)], strict=True)]
            kept.append(join(pieces))
            spans.append([{"start": a, "end": b} for a, b in zip(first.tolist(), last.tolist(), strict=True)])
        return kept, spans

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep or docs.columns]).alias("row"), "doc_id", utf8("text").alias("text"))
    rows = _with_versions(rows)
    starts = _repeated_starts(rows, units, earlier_only)
    touched, whole = sifted(rows, "doc_id", starts)
    none = F.lit(None).cast("array<int>")
    found = touched.join(starts, KEY, "left").unionByName(whole.withColumns({"ranges": none, "starts": none}))
    outputs = "kept binary, spans array<struct<start:long,end:long>>"
    return map_texts(found, F.struct("text", "ranges", "starts"), cut, outputs, ["row"]).select("row.row", "kept", "spans")
