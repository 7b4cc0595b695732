"""Near-duplicate groups against comparing all fingerprints, over made-up rows."""

import random

import xxhash
from pyspark.sql import functions as F

from storepulse.llm.simhash import fingerprint, near_duplicate_groups, near_links


def _plain(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_groups_match_all_pairs(spark):
    rng = random.Random(3)
    base = [rng.choice("abcdefgh") * rng.randrange(1, 4) for _ in range(400)]
    texts = [None, "", " \n", "One", "one", "a b c d", "A  b\nc d"]
    for _ in range(40):  # near copies: a few words differ
        copy = list(base)
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(400)] = "x"
        texts.append(" ".join(copy))
    docs = spark.createDataFrame([(100 - i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    own = {100 - i: _plain(t) for i, t in enumerate(texts)}
    assert all(fingerprint(t and t.encode()) % (1 << 64) == _plain(t) for t in texts)
    groups = {i: i for i in own}
    for _ in own:
        groups = {i: min(groups[j] for j in own if (own[i] ^ own[j]).bit_count() <= 4) for i in own}
    assert {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(docs).collect()} == groups


def test_links_match_all_pairs(spark):
    rng = random.Random(4)
    points = {rng.getrandbits(64) for _ in range(30)}
    for p in list(points):
        for _ in range(6):
            points.add(p ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 7))))
    signed = sorted(p - (p >> 63 << 64) for p in points)
    found = near_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()
    near = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 4}
    assert len(found) == len(near) and {tuple(r) for r in found} == near


def test_no_documents(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_search_broadcasts_no_points(spark):
    # Each point is written 70 times for the search, which Spark's size estimate leaves out.
    links = near_links(spark.range(1000).select(F.xxhash64("id").alias("fingerprint")).distinct())
    links.collect()
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()
