"""Allow or block web pages by their address: hand-written rules first, then a block list of any length.

The list is held as a cascade of Bloom filters.  The first one holds the listed hosts;
a few others pass it by mistake.  As all hosts of the corpus are known, the mistakes
are too: the second filter holds them, the third holds the listed hosts that pass the
second by mistake, and so on until a filter makes none.  How many filters in a row a
host passes tells exactly whether it is listed, and pages are judged where they lie:
they are neither joined nor shuffled.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm.repeats import joined
from storepulse.llm.texts import stored

BITS_PER_KEY, PROBES = 10, 5
# Hosts held by one cascade, which then takes some 25 MB; a longer list is gone through in parts.
KEYS_AT_ONCE = 10_000_000
# Of so many hosts that are not listed, about one passes a filter by mistake.
MISTAKES = 100
# Words in the names of hosts that carry adverts, betting, pills, pornography or spam.
UNWANTED = ["ads", "adult", "bet", "bets", "betting", "casino", "gambling", "pharmacy", "pills", "poker", "porn", "sex", "spam", "xxx"]


class Rule(NamedTuple):
    """A verdict on all pages of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = [
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
]


def _places(a: np.ndarray, b: np.ndarray, level: int, bits: int) -> np.ndarray:
    """The bits that each key marks in the filter at ``level``; a key comes as two 64-bit hashes."""
    first = joined(a, np.full(len(a), level, np.uint64))
    step = joined(b, first)
    return (first[:, None] + np.arange(PROBES, dtype=np.uint64) * step[:, None]) % np.uint64(bits)


def _bloom_filter(keys: DataFrame, n: int, level: int) -> np.ndarray:
    """The ``n`` keys (a, b) as a filter of 64-bit words: tasks mark bits, and Spark merges them."""
    size = BITS_PER_KEY * n // 64 + 1

    def mark(batches):
        for batch in batches:
            a, b = (c.to_numpy().view(np.uint64) for c in batch.columns)
            bits = np.unique(_places(a, b, level, 64 * size))
            words, first = np.unique(bits >> np.uint64(6), return_index=True)
            marks = np.bitwise_or.reduceat(np.uint64(1) << (bits & np.uint64(63)), first) if len(bits) else bits
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(marks.view(np.int64))], names=["word", "marks"])

    marked = keys.select("a", "b").mapInArrow(mark, "word long, marks long").groupBy("word").agg(F.bit_or("marks").alias("marks")).toArrow()
    words = np.zeros(size, np.uint64)
    words[marked["word"].to_numpy()] = marked["marks"].to_numpy().view(np.uint64)
    return words


def _passed(spark: SparkSession, filters: dict[int, np.ndarray], hashes: Sequence[Column]) -> Column:
    """How many of the filters, by level, a key's two hashes pass before the first that they do not."""
    shared = spark.sparkContext.broadcast(filters)

    @F.pandas_udf("int")
    def passed(a: pd.Series, b: pd.Series) -> pd.Series:
        a, b = (h.to_numpy().view(np.uint64) for h in (a, b))
        still, count = np.ones(len(a), bool), np.zeros(len(a), np.int32)
        for level, words in shared.value.items():
            places = _places(a, b, level, 64 * len(words))
            still &= (words[places >> np.uint64(6)] >> (places & np.uint64(63)) & np.uint64(1)).all(axis=1)
            count += still
        return pd.Series(count)

    return passed(*hashes)


def cascade(listed: DataFrame, others: DataFrame) -> dict[int, np.ndarray]:
    """Filters that tell the ``listed`` keys from the ``others``; keys are distinct pairs of hashes (a, b)."""
    filters, held, asked = {}, listed, others
    while n := held.count():
        level = len(filters)
        filters[level] = _bloom_filter(held, n, level)
        mistaken = _passed(asked.sparkSession, {level: filters[level]}, [F.col("a"), F.col("b")]) == 1
        held, asked = stored(asked.where(mistaken)), held
    return filters


def _hashes(key: Column) -> list[Column]:
    return [F.xxhash64(F.lit(k), key).alias(name) for k, name in enumerate("ab")]


def mark_listed(df: DataFrame, key: str, listed: DataFrame, name: str = "listed") -> DataFrame:
    """``df`` with a column ``name`` that says whether ``key`` is a value of the one column of ``listed``; null never is.

    Only distinct keys are shuffled, to build the cascade.  If it would grow past its
    bound, keys are dealt into parts by hash, and the rows go through one part after the other.
    """
    own = df.where(F.col(key).isNotNull()).select(*_hashes(F.col(key))).distinct()
    wanted = listed.dropna().select(*_hashes(F.col(listed.columns[0]))).distinct()
    wanted = stored(wanted.join(own, ["a", "b"], "left_semi"))
    others = stored(own.join(wanted, ["a", "b"], "left_anti"))
    parts = 1 + max(wanted.count(), others.count() // MISTAKES) // KEYS_AT_ONCE
    marked, hashes = df.withColumn(name, F.lit(False)), _hashes(F.col(key))
    for part in range(parts):
        in_part = lambda a: F.pmod(a, F.lit(parts)) == part
        filters = cascade(wanted.where(in_part(F.col("a"))), others.where(in_part(F.col("a"))))
        if filters:
            found = F.col(key).isNotNull() & in_part(hashes[0]) & (_passed(df.sparkSession, filters, hashes) % 2 == 1)
            marked = marked.withColumn(name, F.col(name) | found)
            marked = stored(marked) if parts > 1 else marked
    return marked


def judge_urls(pages: DataFrame, listed: DataFrame | None = None, rules: Sequence[Rule] = RULES, keep: Sequence[str] | None = None) -> DataFrame:
    """Each page as ``row`` with the ``host`` and ``path`` of its ``url``, the ``rule`` that fits and the ``verdict``, allow or block.

    A rule fits its host and all subdomains if the path starts with the rule's; of
    several, the longest counts, and of equally long ones that with the longer host.
    Where none fits, ``rule`` is null and a page is blocked if its host is one of
    ``listed``, a table of one column (without it, ``hosts_with_words``).  A null
    url, or one without ``://``, has an empty host and path.
    """
    url = lambda part: F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", part), F.lit(""))
    host = F.translate(url(1), string.ascii_uppercase, string.ascii_lowercase)
    split = pages.select(F.struct(*[F.col(f"`{c}`") for c in keep or pages.columns]).alias("row"), host.alias("host"), url(2).alias("path"))
    found = mark_listed(split, "host", listed if listed is not None else hosts_with_words(split))
    inside = lambda rule: (F.col("host") == rule.host) | F.endswith("host", F.lit(f".{rule.host}"))
    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path), -len(r.host)))
    fitting = [F.when(inside(r) & F.startswith("path", F.lit(r.path)), F.struct(F.lit(r.host + r.path), F.lit(r.verdict))) for r in ordered]
    rule = F.coalesce(*fitting, F.lit(None).cast("struct<col1:string,col2:string>"))
    judged = found.withColumn("fitting", rule)
    by_list = F.when(F.col("listed"), "block").otherwise("allow")
    return judged.select("row", "host", "path", F.col("fitting.col1").alias("rule"), F.coalesce("fitting.col2", by_list).alias("verdict"))


def hosts_with_words(pages: DataFrame, words: Sequence[str] = UNWANTED) -> DataFrame:
    """The distinct ``host`` values that have any of the words in their name."""
    return pages.select("host").distinct().where(F.arrays_overlap(F.split("host", "[^a-z]+"), F.array(*[F.lit(w) for w in words])))
