"""Periodic runs against trying every period at every place, over made-up word sequences full of repeats."""

import random

from storepulse.llm.periodic import collapse_runs, periodic_runs


def _plain(words, least):
    """Every maximal stretch for each period; of those with the same ends, the least period counts."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i < len(words) - period and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                end = i + period
                if end - start >= max(least, 2 * period):
                    found.setdefault((start, end), period)
                start = None
    return sorted((a, b - a, p) for (a, b), p in found.items())


def _made_up(rng):
    words = [rng.choice("abcde"[: rng.randrange(1, 6)]) for _ in range(rng.randrange(70))]
    for _ in range(rng.randrange(4)):
        a = rng.randrange(len(words) + 1)
        words[a:a] = words[a : a + rng.randrange(1, 12)] * rng.randrange(6)
    return words[:250]


def test_runs_match_trying_every_period():
    rng = random.Random(11)
    for least in (2, 12):
        for words in [[], ["a"], ["a"] * 40, ["a", "b"] * 20 + ["a"], *[_made_up(rng) for _ in range(1500)]]:
            assert [tuple(r) for r in periodic_runs(words, least).tolist()] == _plain(words, least), words


def test_documents_keep_one_round(spark):
    rng = random.Random(12)
    texts = [None, "", " \n", "é " * 5, "é\t" * 30_000, *[" ".join(_made_up(rng)) for _ in range(60)]]
    rows = [(i % 50, t, "own") for i, t in enumerate(texts)] + [(5, texts[5], "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    found = [(r["row"]["text"], [tuple(x) for x in r["runs"]], bytes(r["kept"]).decode()) for r in collapse_runs(docs).collect()]
    assert len(found) == len(rows)
    for text, runs, kept in found:
        words = (text or "").split()
        expected = [(0, len(words), 1)] if len(words) > 1000 else _plain(words, 12)
        later = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert runs == expected
        assert kept == " ".join(w for i, w in enumerate(words) if i not in later)
    assert collapse_runs(docs.where("false")).collect() == []
