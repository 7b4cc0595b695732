"""SentencePiece encoding by a unigram model, and decoding.

Each piece has a log score, and a text's best split is the path of the greatest
total score (Viterbi).  Pieces are found by a double-array trie over their bytes.
A character that no piece covers becomes one byte piece per UTF-8 byte.

The vocabulary writes blanks as the marker U+2581.  The trie holds them as blanks,
so texts need no rewriting, and a marker character that a text itself holds is
encoded as bytes: decoding returns every text exactly.

No piece goes on behind a blank that follows another character, and none holds a
line break, so a text's best path is made of the best paths of its words.
Each distinct word is solved once, all new ones of a batch in step.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.texts import map_texts, utf8

MARKER = "▁"
WORDS = re.compile(rb" *[^ \n]+|\n+| +")
ACROSS_WORDS = re.compile(rb"[^ ] |\n")
UNKNOWN_PENALTY = 10.0
# Words solved in step fill a table of this many cells; longer words are solved one by one.
CELLS, LONG_WORD = 1_000_000, 500
# Bytes of remembered words and their ids, with some 200 for each word's objects.
KNOWN_BYTES, WORD_BYTES = 100_000_000, 200
GROUP_BYTES = 1_000_000


class Trie:
    """A double array: byte b leads from state s to base[s] + b + 1 if check there is s; piece is what ends there, or -1."""

    def __init__(self, pieces: dict[bytes, int]):
        below, ends = [{}], [-1]
        for text, number in pieces.items():
            node = 0
            for byte in text:
                if byte not in below[node]:
                    below[node][byte] = len(below)
                    below.append({})
                    ends.append(-1)
                node = below[node][byte]
            ends[node] = number
        size = 4 * len(below) + 1024
        self.base = np.zeros(size, np.int32)
        self.check, self.piece = np.full(size, -1, np.int32), np.full(size, -1, np.int32)
        # A node with one child takes the first free place; one with more looks on from where the last such node went.
        taken, free, wide, queue = bytearray(size), 1, 0, [(0, 0)]
        taken[0] = 1
        for node, state in queue:
            self.piece[state] = ends[node]
            steps = [byte + 1 for byte in sorted(below[node])]
            if not steps:
                continue
            if len(steps) == 1:
                free = taken.index(0, max(free, steps[0]))
                start = free - steps[0]
            else:
                start = wide
                while any(taken[start + step] for step in steps):
                    start += 1
                wide = start
            self.base[state] = start
            for step in steps:
                taken[start + step] = 1
                self.check[start + step] = state
                queue.append((below[node][step - 1], start + step))


@dataclass(frozen=True)
class Vocabulary:
    """The bytes of each piece (blank for the marker), its log score, which pieces texts are split into, and byte pieces."""

    pieces: list[bytes]
    scores: np.ndarray
    normal: np.ndarray
    bytes_at: np.ndarray

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a SentencePiece model file.

        A unigram model has its own log scores.  Models built by merging hold the rank of
        each merge instead, a whole number; ranks become the log probabilities that
        Zipf's law gives them.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        numbers = range(model.get_piece_size())
        special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in numbers]
        as_byte = {int(model.id_to_piece(i)[3:5], 16): i for i in numbers if model.is_byte(i)}
        pieces = [b"" if special[i] else model.id_to_piece(i).replace(MARKER, " ").encode() for i in numbers]
        for byte, i in as_byte.items():
            pieces[i] = bytes([byte])
        normal = np.array([not special[i] and not model.is_byte(i) for i in numbers])
        scores = np.array([model.get_score(i) for i in numbers], np.float32)
        if (scores[normal] == np.round(scores[normal])).all():
            order = np.argsort(-scores[normal], kind="stable")
            ranks = np.empty(len(order), np.float32)
            ranks[order] = np.arange(len(order))
            scores[normal] = -np.log(ranks + 2.7) - np.log(np.log(len(order)))
        return cls(pieces, scores, normal, np.array([as_byte.get(b, model.unk_id()) for b in range(256)], np.int32))


class Encoder:
    """Splits texts into pieces of a vocabulary, remembering the words that it has solved."""

    def __init__(self, vocabulary: Vocabulary, trie: Trie):
        self.vocabulary, self.trie, self.known, self.held = vocabulary, trie, {}, 0
        self.scores = vocabulary.scores
        self.unknown = self.scores[vocabulary.normal].min(initial=0) - np.float32(UNKNOWN_PENALTY)
        own = [p for p, normal in zip(vocabulary.pieces, vocabulary.normal, strict=True) if normal]
        self.whole = any(ACROSS_WORDS.search(p) for p in own)

    def encode(self, texts: list[bytes | None]) -> list[np.ndarray | None]:
        """The piece ids of each text: none for an empty one, null for null."""
        found, group, size = [], [], 0
        for text in texts:
            group.append(text)
            size += len(text or b"")
            if size >= GROUP_BYTES:
                found += self._group(group)
                group, size = [], 0
        return found + self._group(group)

    def _group(self, texts: list[bytes | None]) -> list[np.ndarray | None]:
        split = [[] if not t else [b" " + t] if self.whole else WORDS.findall(b" " + t) for t in texts]
        if self.held > KNOWN_BYTES:
            self.known, self.held = {}, 0
        new = set().union(*split).difference(self.known)
        for words in self._in_step(sorted(new, key=len)):
            solved = self.solve(words)
            self.known.update(zip(words, solved, strict=True))
            self.held += sum(map(len, words)) + sum(map(len, solved)) + WORD_BYTES * len(words)
        ids = self.known.__getitem__
        return [None if t is None else np.frombuffer(b"".join(map(ids, s)), np.int32) for t, s in zip(texts, split, strict=True)]

    @staticmethod
    def _in_step(words: list[bytes]):
        start = 0
        for end in range(1, len(words) + 1):
            if end == len(words) or (end + 1 - start) * len(words[end]) > CELLS:
                yield words[start:end]
                start = end

    def solve(self, words: list[bytes]) -> list[bytes]:
        """The best path of each word, as the bytes of its 32-bit piece ids; of equal scores the earliest start wins."""
        if len(words[-1]) > LONG_WORD:
            return [self._solve_long(w) for w in words]
        lengths, most = np.array([len(w) for w in words]), max(map(len, words))
        table = np.frombuffer(b"".join(w.ljust(most, b"\0") for w in words), np.uint8).reshape(len(words), most)
        score = np.full((most + 1, len(words)), -np.inf, np.float32)
        piece, origin = np.zeros((most + 1, len(words)), np.int32), np.zeros((most + 1, len(words)), np.int32)
        score[0] = 0
        base, check, ends = self.trie.base, self.trie.check, self.trie.piece
        for at in range(most):
            lead = table[:, at]
            starts = np.flatnonzero((lengths > at) & (lead & 0xC0 != 0x80))
            width = 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
            covered = np.zeros(len(words), bool)
            rows, state, end = starts, np.zeros(len(starts), np.int32), at
            while len(rows):
                follow = base[state] + table[rows, end] + 1
                ok = check[follow] == state
                rows, state, end = rows[ok], follow[ok], end + 1
                number = ends[state]
                hit = rows[number >= 0]
                number = number[number >= 0]
                covered[hit[width[hit] == end - at]] = True
                total = score[at, hit] + self.scores[number]
                better = total > score[end, hit]
                hit = hit[better]
                score[end, hit], piece[end, hit], origin[end, hit] = total[better], number[better], at
                more = lengths[rows] > end
                rows, state = rows[more], state[more]
            bare = starts[~covered[starts]]
            for n in range(1, 1 + width[bare].max(initial=0)):  # a path through single bytes, scored at the character's end
                rows = bare[width[bare] >= n]
                last = width[rows] == n
                total = score[at, rows] + self.unknown
                rows = rows[~last | (total > score[at + n, rows])]
                piece[at + n, rows], origin[at + n, rows] = self.vocabulary.bytes_at[table[rows, at + n - 1]], at + n - 1
                rows = rows[width[rows] == n]
                score[at + n, rows] = score[at, rows] + self.unknown
        return self._paths(lengths, piece, origin)

    @staticmethod
    def _paths(lengths: np.ndarray, piece: np.ndarray, origin: np.ndarray) -> list[bytes]:
        at, rows, steps, owners = lengths.copy(), np.arange(len(lengths)), [], []
        while len(rows):
            steps.append(piece[at[rows], rows])
            owners.append(rows)
            at[rows] = origin[at[rows], rows]
            rows = rows[at[rows] > 0]
        owner = np.concatenate(owners[::-1])
        flat = np.concatenate(steps[::-1])[np.argsort(owner, kind="stable")].astype(np.int32).tobytes()
        ends = (4 * np.cumsum(np.bincount(owner, minlength=len(lengths)))).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def _solve_long(self, word: bytes) -> bytes:
        base, check, ends = self.trie.base.item, self.trie.check.item, self.trie.piece.item
        score, piece, origin = [-np.inf] * (len(word) + 1), [0] * (len(word) + 1), [0] * (len(word) + 1)
        score[0] = np.float32(0)
        for at, lead in enumerate(word):
            if lead & 0xC0 == 0x80:
                continue
            width, covered, state = 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0), False, 0
            for end in range(at, len(word)):
                follow = base(state) + word[end] + 1
                if check(follow) != state:
                    break
                state = follow
                if (number := ends(state)) >= 0:
                    covered |= end + 1 - at == width
                    if (total := score[at] + self.scores[number]) > score[end + 1]:
                        score[end + 1], piece[end + 1], origin[end + 1] = total, number, at
            if not covered and score[at] + self.unknown > score[at + width]:
                score[at + width] = score[at] + self.unknown
                for end in range(at + 1, at + width + 1):
                    piece[end], origin[end] = self.vocabulary.bytes_at[word[end - 1]], end - 1
        path, at = [], len(word)
        while at:
            path.append(piece[at])
            at = origin[at]
        return np.array(path[::-1], np.int32).tobytes()


def encode(docs: DataFrame, vocabulary: Vocabulary, keep: list[str] | None = None, read_back: bool = False) -> DataFrame:
    """Each document as ``row`` with the ``token_ids`` of its whole text: none for an empty text, null for null.

    With ``read_back`` they are also decoded, at once so that no other worker needs memory for it,
    and ``exact`` says whether that gives the text back.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, Trie(dict(_split_into(vocabulary)))))
    encoders = []

    def run(texts):
        if not encoders:
            encoders.append(Encoder(*shared.value))
        found = encoders[0].encode(texts)
        if not read_back:
            return [found]
        pieces = encoders[0].vocabulary.pieces
        return [found, [t is None if i is None else _decoded(i, pieces) == t for i, t in zip(found, texts, strict=True)]]

    return map_texts(docs, utf8("text"), run, "token_ids array<int>" + ", exact boolean" * read_back, keep)


def _decoded(ids: np.ndarray, pieces: list[bytes]) -> bytes:
    return b"".join(map(pieces.__getitem__, ids.tolist()))[1:]


def _split_into(vocabulary: Vocabulary):
    for number, (text, normal) in enumerate(zip(vocabulary.pieces, vocabulary.normal, strict=True)):
        if normal and text:
            yield text, number


def decode(tokens: DataFrame, vocabulary: Vocabulary, keep: list[str] | None = None) -> DataFrame:
    """Each row as ``row`` with the ``text`` that its ``token_ids`` stand for: empty for none, null for null.

    Ids of control pieces stand for nothing; bytes that are no UTF-8 become U+FFFD.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(vocabulary.pieces)

    def run(ids):
        return [[None if i is None else _decoded(i, shared.value).decode("utf-8", "replace") for i in ids]]

    return map_texts(tokens, F.col("token_ids"), run, "text string", keep)
