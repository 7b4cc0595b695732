"""Repeat removal against a brute-force search over small made-up corpora with copies, cut copies and odd rows."""

import random
from collections import defaultdict

import pytest

from storepulse.llm.repeated_bytes import remove_repeated_bytes
from storepulse.llm.repeated_words import remove_repeated_passages


def _corpus(seed: int, alphabet: list[str], joiner: str, longest: int) -> list[tuple[int | None, str | None]]:
    """Made-up texts that share passages of many lengths, aligned in many ways."""
    rng = random.Random(seed)
    some = lambda n: [rng.choice(alphabet) for _ in range(n)]
    pool = [some(longest) for _ in range(4)]
    rows = []
    for i in range(40):
        parts = some(rng.randrange(longest))
        for _ in range(rng.randrange(4)):
            source, start = rng.choice(pool), rng.randrange(longest)
            parts += source[start : start + rng.randrange(longest)] + some(rng.randrange(5))
        rows.append((100 - i, joiner.join(parts)))
    period = joiner.join(some(3) * longest)
    return [*rows, (200, rows[3][1]), (201, rows[3][1]), (202, period), (203, period), (300, ""), (301, None), (302, "é"), (None, rows[3][1])]


def _expected(rows, window, split, earlier_only):
    """For each doc_id, which units lie in a repeated window."""
    places = defaultdict(set)
    units = {i: split(t) for i, t in rows if i is not None and t is not None}
    for i, u in units.items():
        for s in range(len(u) - window + 1):
            places[tuple(u[s : s + window])].add((i, s))
    hit = {i: [False] * len(u) for i, u in units.items()}
    for found in places.values():
        for i, s in found:
            if (min(found)[0] < i) if earlier_only else len(found) > 1:
                hit[i][s : s + window] = [True] * window
    return units, hit


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_bytes_match_brute_force(spark, seed):
    rows = _corpus(seed, list("ab é"), "", 90)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: bytes(r["kept"]) for r in remove_repeated_bytes(docs, 40).select("row.doc_id", "kept").collect()}
    units, hit = _expected(rows, 40, lambda t: list(t.encode()), False)
    assert len(found) == len(rows)
    assert found[None] == rows[3][1].encode() and found[301] == b""
    for i, u in units.items():
        assert found[i] == bytes(b for b, h in zip(u, hit[i], strict=True) if not h), i


@pytest.mark.parametrize("seed", [3, 4])
def test_repeated_passages_match_brute_force(spark, seed):
    rows = _corpus(seed, ["a", "b", "é", "Dd", "x.", "y\n"], " ", 120)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: bytes(r["kept"]) for r in remove_repeated_passages(docs, 50).select("row.doc_id", "kept").collect()}
    units, hit = _expected(rows, 50, lambda t: t.encode().split(), True)
    assert len(found) == len(rows)
    for i, u in units.items():
        assert found[i] == b" ".join(w for w, h in zip(u, hit[i], strict=True) if not h), i


@pytest.mark.parametrize("remove, window", [(remove_repeated_bytes, 40), (remove_repeated_passages, 50)])
def test_repeated_rows_and_versions_stay_single(spark, remove, window):
    """Made-up texts: document 2 comes three times and once more with another text; it shares a passage with document 1."""
    some = lambda n, name: " ".join(f"{name}{i}" for i in range(n))
    shared, own, other = some(70, "s"), some(90, "own") + " B", some(120, "x") + " C"
    first = some(30, "a") + " A"
    rows = [(1, f"{first} {shared}"), *[(2, f"{own} {shared} end")] * 3, (2, f"{other} {shared}"), (3, some(60, "c"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = sorted((r["doc_id"], r["text"], bytes(r["kept"]).decode().strip()) for r in remove(docs, window).select("row.*", "kept").collect())
    if remove is remove_repeated_passages:
        kept = [f"{first} {shared}", *[f"{own} end"] * 3, other, some(60, "c")]
    else:  # each repeated row is another place, so nothing of it is left
        kept = [first, "", "", "", other, some(60, "c")]
    assert found == sorted((i, t, k) for (i, t), k in zip(rows, kept, strict=True))


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, kept string, spans string")
    assert remove_repeated_bytes(docs).collect() == []
    assert remove_repeated_passages(docs).collect() == []
