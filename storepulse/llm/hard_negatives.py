"""Mine hard negatives: for an anchor and each vector like it, those of other labels that come close, but not too close.

Vectors are whole numbers, and a score is the exact inner product.  For every eight
dimensions of an anchor, a table holds the sums of all 256 subsets of its components.  A
candidate's components are cut into bit planes, and the bits of eight dimensions in a plane
are packed into a byte.  That byte looks up what the plane adds to the score; from the
highest plane down, the score is doubled and the next plane's lookups are added.

Anchors go to the tasks in blocks of bounded size, and each task scores its own candidates,
keeps the best for each anchor and passes on just these.  Each block takes two rounds: the
first finds the positives, whose scores bound the negatives that the second looks for.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from storepulse.llm.texts import stored
from storepulse.session import shared_dir

GROUP = 8
# Anchors broadcast at once; those whose tables are held together, and candidates scored with them at once.
ANCHORS_AT_ONCE, TABLES_AT_ONCE, CANDIDATES_AT_ONCE = 10_000, 128, 1024
FOUND = "anchor int, place int, anchor_id long, score long, vec_id long"
SCHEMA = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
RESULT = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
SUBSETS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows of ``width``: zeros fill short ones up, and what lies beyond is cut off."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(len(lengths)), lengths)
    columns = np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    found = np.zeros((len(lengths), width), np.int64)
    inside = columns < width
    found[rows[inside], columns[inside]] = vectors.flatten().to_numpy()[inside]
    return found


def _bit_planes(candidates: np.ndarray) -> np.ndarray:
    """Bytes of eight dimensions' bits by plane, candidate and group; the last plane is that of the sign."""
    planes = int(max(candidates.max(initial=0), ~candidates.min(initial=0))).bit_length() + 1
    groups = candidates.reshape(len(candidates), -1, GROUP)
    return np.stack([np.packbits((groups >> p & 1).astype(bool), axis=2, bitorder="little")[:, :, 0] for p in range(planes)])


def scores(anchors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """The inner product of each anchor with each candidate, from the candidates' ``_bit_planes``."""
    greatest = int(np.abs(anchors).sum(axis=1).max(initial=0)) << len(planes)
    kind = np.int32 if greatest < 1 << 31 else np.int64
    tables = [np.ascontiguousarray(SUBSETS @ anchors[:, g : g + GROUP].T, kind) for g in range(0, anchors.shape[1], GROUP)]
    found = np.empty((len(anchors), planes.shape[1]), np.int64)
    for start in range(0, planes.shape[1], CANDIDATES_AT_ONCE):
        part = planes[:, start : start + CANDIDATES_AT_ONCE]
        total = np.zeros((part.shape[1], len(anchors)), kind)
        looked_up = np.empty_like(total)
        for plane in reversed(range(len(part))):
            total <<= 1
            for group, table in enumerate(tables):
                np.take(table, part[plane, :, group], axis=0, out=looked_up, mode="clip")
                total += looked_up
            if plane == len(part) - 1:
                np.negative(total, out=total)
        found[:, start : start + CANDIDATES_AT_ONCE] = total.T
    return found


def _first(groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``most`` highest scores of each group, ties by id."""
    order = np.lexsort([ids, -scores, groups])
    groups = groups[order]
    kept = np.arange(len(groups)) - np.searchsorted(groups, groups) < most
    return groups[kept], scores[order][kept], ids[order][kept]


def _best_of(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``_first`` for a row of scores per group, of those that are ``allowed``."""
    if np.count_nonzero(allowed) > 20 * most * len(scores) and scores.shape[1] > most:  # too many to sort them all
        open_scores = np.where(allowed, scores, np.iinfo(np.int64).min)
        allowed = allowed & (scores >= np.partition(open_scores, -most, axis=1)[:, -most, None])
    groups, at = np.nonzero(allowed)
    return _first(groups, scores[groups, at], ids[at], most)


Wanted = Callable[[np.ndarray, np.ndarray, slice], Iterator[tuple[int, np.ndarray]]]


def _search(vectors: DataFrame, anchors: tuple[np.ndarray, ...], wanted: Wanted, most: int) -> DataFrame:
    """The ``most`` best rows for each anchor and place, where ``wanted`` says which rows may take a place.

    ``wanted(scores, same_label, which_anchors)`` yields each place with the candidates allowed there.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(anchors)

    def search(batches):
        anchor_ids, labels, matrix = shared.value
        best = [np.empty(0, np.int64)] * 3
        for batch in batches:
            ids, own_labels = (batch.column(k).to_numpy() for k in (0, 1))
            planes, new = _bit_planes(_matrix(batch.column(2), matrix.shape[1])), []
            for start in range(0, len(matrix), TABLES_AT_ONCE):
                part = slice(start, start + TABLES_AT_ONCE)
                found, same = scores(matrix[part], planes), labels[part, None] == own_labels
                other = anchor_ids[part, None] != ids
                for place, allowed in wanted(found, same, part):
                    groups, *rest = _best_of(found, allowed & other, ids, most)
                    new.append((groups + start + place * len(matrix), *rest))
            best = _first(*(np.concatenate(c) for c in zip(best, *new, strict=True)), most)
        place, anchor = np.divmod(best[0], max(1, len(matrix)))
        columns = [anchor.astype(np.int32), place.astype(np.int32), anchor_ids[anchor], *best[1:]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor", "place", "anchor_id", "score", "vec_id"])

    order = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "vec_id")
    return vectors.mapInArrow(search, FOUND).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _mined(vectors: DataFrame, rows: tuple[Row, ...], positives: int, negatives: int, least: int, most: int) -> DataFrame:
    """The hard negatives of one block of anchors."""
    width = max(len(r["vector"]) for r in rows)
    matrix = np.zeros((len(rows), width + -width % GROUP), np.int64)
    for own, r in zip(matrix, rows, strict=True):
        own[: len(r["vector"])] = r["vector"]
    anchors = np.array([r["vec_id"] for r in rows]), np.array([r["label"] for r in rows]), matrix

    same = _search(vectors, anchors, lambda scores, same, part: [(0, same)], positives)
    like = stored(same.select("anchor", (F.col("rank") - 1).alias("place"), "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    known = np.zeros((positives, len(rows)), bool)
    bounds = np.zeros((positives, len(rows)), np.int64)
    found = like.select("place", "anchor", "positive_score").toArrow()
    at = tuple(found[c].to_numpy() for c in ("place", "anchor"))
    known[at], bounds[at] = True, found["positive_score"].to_numpy()

    def close(scores, same, part):
        for place in range(positives):
            bound = bounds[place, part, None]
            yield place, ~same & known[place, part, None] & (least * bound <= 100 * scores) & (100 * scores <= most * bound)

    others = _search(vectors, anchors, close, negatives).select("anchor", "place", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return others.join(F.broadcast(like), ["anchor", "place"]).select(*RESULT)


def mine_hard_negatives(
    vectors: DataFrame,
    anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    least: int = 50,
    most: int = 95,
    scale: int = 256,
    anchors_at_once: int = ANCHORS_AT_ONCE,
) -> DataFrame:
    """The hard negatives of the rows of ``vectors`` (vec_id, embedding, label) that are an ``anchor``.

    A component x counts as floor(scale * x).  An anchor's positives are the
    ``positives`` rows of its label with the highest scores.  For each, the result
    has the first ``negatives`` rows of other labels that score from ``least`` to
    ``most`` percent of the positive.  Equal scores go by vec_id.

    A row with a null id, label, vector or component, or one that is not finite,
    takes no part.  Short vectors count as if zeros followed.  Rows with the
    anchor's own vec_id are not compared with it; other repeated rows each take a place.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    usable = stored(usable.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("vector"), anchor.alias("anchor")))
    candidates, folder = usable.select("vec_id", "label", "vector"), shared_dir(vectors.sparkSession, f"negatives-{uuid.uuid4().hex}")
    nothing = vectors.sparkSession.createDataFrame([], SCHEMA)
    nothing.write.parquet(folder)
    for rows in batched(usable.where("anchor").toLocalIterator(), anchors_at_once):
        _mined(candidates, rows, positives, negatives, least, most).write.mode("append").parquet(folder)
    return vectors.sparkSession.read.schema(SCHEMA).parquet(folder)
