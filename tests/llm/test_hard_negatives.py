"""Hard negatives against ranking every row for every anchor, over made-up vectors with ties, repeats and odd rows."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from storepulse.llm import hard_negatives
from storepulse.llm.hard_negatives import mine_hard_negatives


def _usable(i, vector, label):
    return None not in (i, vector, label) and all(x is not None and math.isfinite(x) for x in vector)


def _plain(rows):
    """Every result row, by sorting all candidates of each anchor."""
    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows if _usable(i, v, label)]
    found = []
    for i, own, label in rows:
        if i % 5:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(own, v, strict=False)), j, m) for j, v, m in rows if j != i)
        for score, positive, _ in [r for r in ranked if r[2] == label][:5]:
            close = [(-s, j) for s, j, m in ranked if m != label and 50 * -score <= 100 * -s <= 95 * -score]
            found += [(i, positive, rank, j, -score, s) for rank, (s, j) in enumerate(close[:3], 1)]
    return found


@pytest.mark.parametrize("anchors_at_once", [1000, 7])
def test_negatives_match_ranking_every_row(spark, anchors_at_once):
    rng = random.Random(17)
    centre = [rng.gauss(0, 1) for _ in range(20)]
    near = lambda: [c + rng.gauss(0, 0.4) for c in centre]
    rows = [(i, near(), rng.randrange(3)) for i in range(120)]
    rows += [(200 + i, centre, i % 3) for i in range(40)]  # equal scores
    rows += [rows[11], rows[10], (300, [1000.0 * c for c in centre], 1), (301, centre[:9], 2), (302, [], 1), (305, [0.0] * 30, 1)]
    rows += [(None, centre, 1), (310, None, 1), (315, centre, None), (320, [None, 1.0], 1), (325, [math.nan], 1), (330, [math.inf], 1)]
    vectors = spark.createDataFrame([(*r, "own") for r in rows], "vec_id long, embedding array<double>, label int, anchor string").repartition(4)
    found = mine_hard_negatives(vectors, F.col("vec_id") % 5 == 0, anchors_at_once=anchors_at_once)
    assert sorted(tuple(r) for r in found.collect()) == sorted(_plain(rows))


def test_lookups_give_exact_scores():
    rng = np.random.default_rng(3)
    for most in (3, 200, 1 << 20):
        anchors, candidates = rng.integers(-most, most, (5, 16)), rng.integers(-most, most, (3000, 16))
        assert (hard_negatives.scores(anchors, hard_negatives._bit_planes(candidates)) == anchors @ candidates.T).all()


def test_no_vectors(spark):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert mine_hard_negatives(vectors, F.lit(True)).collect() == []
