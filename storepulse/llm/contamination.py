"""Find passages of test questions and answers in training documents.

Items and documents are normalised alike: A-Z become lower case and every
other ASCII character that is neither a letter nor a digit separates words.
Hits are mapped back to character offsets of the original text.

One Aho-Corasick automaton reads each document once, however many items there are.  It
need not hold every window of consecutive item words: of each item it holds a few words
at regular distances, so that every window has some of them.  Where they occur, the
document's windows around them are looked up among those of the items.  So an automaton
takes some 20 bytes for each byte of items instead of 600.

Each worker builds it once, from the items that are broadcast.  Should they be more than
a bound, documents are read once for each part of them.  Nothing is shuffled.
"""

from __future__ import annotations

import functools
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import ahocorasick
import numpy as np
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.repeats import runs
from storepulse.llm.texts import map_texts, stored, utf8

WINDOW_WORDS = 13
# Item text that one automaton is built from.
SHARED_BYTES = 16_000_000
# Words that the automaton holds of each stretch of an item.
ANCHOR_WORDS = 4
SPACE = 32
# Lower-cases A-Z, keeps digits, letters and all bytes of non-ASCII characters, blanks the rest.
FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else SPACE for b in range(256)
)
HITS = "array<struct<item:string,first:int,last:int>>"


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(FOLD).split()


class Items:
    """The items' windows as sorted identifiers with the items that hold them, and the automaton that finds where to look."""

    def __init__(self, items: Sequence[tuple[str | None, bytes]], window: int):
        self.window, self.names = window, [item for item, _ in items]
        self.reach = window - min(ANCHOR_WORDS, window) + 1
        anchors, whole, found = set(), defaultdict(dict), []
        for number, (item, text) in enumerate(items):
            words = words_of(text)
            if 0 < len(words) < window:
                whole[b" %s " % b" ".join(words)][item] = len(words)
            elif words:
                found.append((runs(_codes(words), window), number))
                anchors |= {b" %s " % b" ".join(words[i : i + ANCHOR_WORDS]) for i in range(0, len(words) - ANCHOR_WORDS + 1, self.reach)}
        windows = np.concatenate([np.empty(0, np.uint64), *[w for w, _ in found]])
        holders = np.repeat([number for _, number in found], [len(w) for w, _ in found]).astype(np.int32)
        order = np.argsort(windows, kind="stable")
        self.windows, self.holders = windows[order], holders[order]
        self.automaton = ahocorasick.Automaton()
        for key in anchors | whole.keys():
            self.automaton.add_word(key.decode("latin-1"), (key.count(b" ") - 1, key in anchors, tuple(whole.get(key, ()))))
        if anchors or whole:
            self.automaton.make_automaton()

    def occurrences(self, words: list[bytes]) -> list[dict]:
        """Each occurrence of a window: the item and its first and last word in the document."""
        line = b" %s " % b" ".join(words)
        found = list(self.automaton.iter(line.decode("latin-1"))) if words and len(self.automaton) else []
        if not found:
            return []
        blanks = np.flatnonzero(np.frombuffer(line, np.uint8) == SPACE)
        last = np.searchsorted(blanks, [end for end, _ in found]) - 1
        hits, near = [], []
        for at, (_, (length, anchor, items)) in zip(last.tolist(), found, strict=True):
            hits += [(item, at - length + 1, at) for item in items]
            if anchor:
                near.append(at - length + 1)
        starts = np.unique(np.subtract.outer(np.array(near, np.int64), np.arange(self.reach)))
        starts = starts[(starts >= 0) & (starts <= len(words) - self.window)]
        if len(starts):
            own = runs(_codes(words), self.window)[starts]
            first, after = (np.searchsorted(self.windows, own, side) for side in ("left", "right"))
            for at, a, b in zip(*(x[after > first].tolist() for x in (starts, first, after)), strict=True):
                hits += [(self.names[k], at, at + self.window - 1) for k in np.unique(self.holders[a:b]).tolist()]
        return _spans_by_item(hits)


def _codes(words: list[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64)


def _spans_by_item(hits: list[tuple[str | None, int, int]]) -> list[dict]:
    """Windows of an item that follow or overlap each other become one span."""
    spans = defaultdict(list)
    for item, first, last in sorted(hits, key=lambda h: h[1]):
        runs_of_item = spans[item]
        if runs_of_item and first <= runs_of_item[-1][1] + 1:
            runs_of_item[-1][1] = max(runs_of_item[-1][1], last)
        else:
            runs_of_item.append([first, last])
    return [{"item": i, "first": a, "last": b} for i, found in spans.items() for a, b in found]


@functools.lru_cache(maxsize=1)
def _built(shared: Broadcast, window: int) -> Items:
    """The worker's own automaton, kept for all tasks that it runs with these items."""
    return Items(shared.value, window)


def _marked(n_words: int, hits: list[dict]) -> np.ndarray:
    hit = np.zeros(n_words, bool)
    for h in hits:
        hit[h["first"] : h["last"] + 1] = True
    return hit


def _original_spans(text: bytes, hit: np.ndarray) -> list[dict]:
    """Character offsets in the original text of each run of hit words."""
    word = np.frombuffer(b" %s " % text.translate(FOLD), np.uint8) != SPACE
    starts, ends = np.flatnonzero(word[1:] & ~word[:-1]), np.flatnonzero(word[:-1] & ~word[1:])
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
    characters = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)])
    return [
        {"start": int(characters[starts[a]]), "end": int(characters[ends[b - 1]])}
        for a, b in edges.reshape(-1, 2).tolist()
    ]


def _blocks(items: Iterable[tuple[str | None, bytes]], most: int) -> Iterator[tuple[tuple[str | None, bytes], ...]]:
    """``items`` in tuples whose texts stay within ``most`` bytes (or hold one item); one empty tuple if there are none."""
    block, size = [], 0
    for item in items:
        if block and size + len(item[1]) > most:
            yield tuple(block)
            block, size = [], 0
        block.append(item)
        size += len(item[1])
    yield tuple(block)


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    keep: list[str] | None = None,
    shared_bytes: int = SHARED_BYTES,
) -> DataFrame:
    """Each document as ``row``, with what it shares with the items of ``benchmark`` (item_id, text).

    A window is ``window`` consecutive words of an item, or a whole item of fewer
    words.  ``n_words`` counts the document's words, ``n_hit`` those inside any
    occurrence of a window, ``hits`` has a span of words for each item found
    and ``spans`` the hit passages as character offsets of the original text.

    Null and empty texts have no words and no hits, on either side.  An item
    without an id marks words under a null id; repeated items count once.
    """
    none = F.array().cast(HITS)
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep or docs.columns]).alias("row"), utf8("text").alias("text"), none.alias("hits"))
    rows = benchmark.where("text is not null").select(F.col("item_id").cast("string"), utf8("text")).toLocalIterator()
    for number, items in enumerate(_blocks(((item, bytes(text)) for item, text in rows), shared_bytes)):
        found = stored(found) if number else found  # so that a task holds one automaton at a time
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def scan(values, shared=shared):
            known = _built(shared, window)
            words = [words_of(v["text"]) for v in values]
            hits = [[*v["hits"], *known.occurrences(own)] for v, own in zip(values, words, strict=True)]
            marks = [_marked(len(own), found) for own, found in zip(words, hits, strict=True)]
            spans = [_original_spans(v["text"], m) if m.any() else [] for v, m in zip(values, marks, strict=True)]
            return [len(w) for w in words], [int(m.sum()) for m in marks], hits, spans

        outputs = f"n_words long, n_hit long, hits {HITS}, spans array<struct<start:long,end:long>>"
        found = map_texts(found, F.struct("text", "hits"), scan, outputs, ["row", "text"]).select(
            "row.row", "row.text", "n_words", "n_hit", "hits", "spans"
        )
    return found.drop("text")


def contaminated(share: int = 20) -> Column:
    """Whether at least one in ``share`` of a document's words lies in a passage of an item."""
    return (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))
