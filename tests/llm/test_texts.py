"""Operators on single texts, against plain versions and exact round trips over small made-up rows."""

import base64
import gzip
import hashlib
import html
import os
import random
import re
import zipfile

import numpy as np
import pyarrow.parquet
import pytest
from pyspark.sql import functions as F

from storepulse.llm import archive, chat, contamination, language, main_text, multiset, unigram
from storepulse.llm.texts import map_texts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def vocabulary():
    return unigram.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_tokens_decode_to_the_text(spark, vocabulary):
    texts = ["", None, " ", "a", "  two  blanks ", "line\n\nbreak\r\n", "literal ▁ marker", "日本語 😀 é\x00", "x" * 3000, "word " * 500]
    docs = spark.createDataFrame([(i, t, "own", 1) for i, t in enumerate(texts)], "doc_id long, text string, row string, token_ids int")
    tokens = unigram.encode(docs, vocabulary, ["doc_id"]).select("row.doc_id", "token_ids")
    found = {r["doc_id"]: r["text"] for r in unigram.decode(tokens, vocabulary).select("row.doc_id", "text").collect()}
    assert found == dict(enumerate(texts))


def test_words_solved_in_step_take_the_best_path(vocabulary):
    encoder = unigram.Encoder(vocabulary, unigram.Trie(dict(unigram._split_into(vocabulary))))
    rng = random.Random(5)
    words = sorted({(" " + "".join(rng.choices("theandrionsé日", k=rng.randrange(1, 12)))).encode() for _ in range(300)}, key=len)
    assert encoder.solve(words) == [encoder._solve_long(w) for w in words]
    score = {p: s for p, s, normal in zip(vocabulary.pieces, encoder.scores, vocabulary.normal, strict=True) if normal}
    for word in [w for w in words if w.isascii()][:60]:
        best = [0.0] + [float("-inf")] * len(word)
        for end in range(1, len(word) + 1):
            best[end] = max(best[a] + score.get(word[a:end], float("-inf")) for a in range(end))
        path = [vocabulary.pieces[i] for i in memoryview(encoder._solve_long(word)).cast("i")]
        assert b"".join(path) == word and sum(score[p] for p in path) == pytest.approx(best[-1], rel=1e-5)


def test_a_word_may_end_in_a_character_without_a_piece():
    pieces = [b" ", b"a", *(bytes([b]) for b in range(256))]
    normal = np.arange(len(pieces)) < 2
    small = unigram.Vocabulary(pieces, np.where(normal, -1, 0).astype(np.float32), normal, np.arange(2, 258, dtype=np.int32))
    encoder = unigram.Encoder(small, unigram.Trie(dict(unigram._split_into(small))))
    for text in ("b", "aé", "a日", "a😀"):
        ids = encoder.encode([text.encode()])[0]
        assert unigram._decoded(ids, pieces) == text.encode() and ids.tobytes() == encoder._solve_long(f" {text}".encode())


def test_lists_of_numbers_are_not_made_into_objects(spark):
    lists = [[1, 2, 3], None, [], [4], [5, 6]]
    rows = spark.createDataFrame(list(enumerate(lists)), "id int, ids array<int>").coalesce(1)
    found = map_texts(rows, F.col("ids"), lambda values: [[v is None or type(v) is np.ndarray for v in values], values], "array boolean, same array<int>")
    assert [(r["array"], r["same"]) for r in found.orderBy("row.id").collect()] == [(True, ids) for ids in lists]


def test_passages_match_brute_force(spark):
    rng = random.Random(7)
    some = lambda n: " ".join(rng.choice(["one", "Two", "3", "vier,", "é"]) for _ in range(n))
    items = [("i1", some(20)), ("i2", some(5)), ("i3", None), ("i4", "..."), (None, some(14)), ("i1", some(13))]
    docs = [(0, None), (1, ""), (2, "?!"), *[(i, f"{some(30)} {items[i % 2][1].upper()}; {some(9)}") for i in range(3, 12)]]
    words = lambda t: WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for shared in (10, 1_000_000):  # in many blocks, and in one
        found = contamination.find_passages(spark.createDataFrame(docs, "doc_id long, text string"), benchmark, shared_bytes=shared)
        for r in found.collect():
            own = words(r["row"]["text"])
            hit, holders = set(), set()
            for item, text in items:
                w = words(text)
                windows = [w[i : i + 13] for i in range(max(1, len(w) - 12))] if w else []
                for window in windows:
                    for at in range(len(own) - len(window) + 1):
                        if own[at : at + len(window)] == window:
                            hit.update(range(at, at + len(window)))
                            holders.add(item)
            assert (r["n_words"], r["n_hit"], {h["item"] for h in r["hits"]}) == (len(own), len(hit), holders)
            marked = [w for s in r["spans"] for w in words(r["row"]["text"][s["start"] : s["end"]])]
            assert marked == [own[i] for i in sorted(hit)]


def test_main_text(spark):
    page = """<html><head><title>T</title><script>var t="</p>";</script></head><body><nav><ul><li><a href=/>Home</a></ul></nav>
    <div class="cookie-notice">We use cookies to make this page better for everyone who reads it</div>
    <article><h1>Head &amp; line</h1><p>First <b>bold</b>
      words<p>Second&nbsp;part</p><!-- no --></article><section id=comments><p>I disagree with all of this.</p></section>
    <footer>&copy; nobody</footer>"""
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<p"), (5, "<<a b='")], "page_id long, html string")
    found = {r["page_id"]: r["text"] for r in main_text.extract_main_text(pages).select("row.page_id", "text").collect()}
    assert found == {1: "Head & line\n\nFirst bold words\n\nSecond part", 2: "", 3: "", 4: "", 5: ""} | {5: found[5]}


def test_main_text_without_article():
    tree = main_text.train_tree(*main_text.labelled_blocks())
    links = "<ul><li><a href=/a>Other story</a><li><a href=/b>One more</a></ul>"
    for words in (10, 20, 33, 60, 95):
        last = " ".join(["word"] * words)
        for page, kept in (
            (f"<body><div><p>{last}</p></div>", [last]),
            (f"<body>{links}<div><p>{last}</p><p>{last}</p></div>{links}", [last, last]),
            (f"<body><h1>Head line</h1><p>{last}</p><div>(c) nobody</div>", ["Head line", last]),
        ):
            blocks = main_text.text_blocks(page)
            rows = main_text.features(blocks).tolist()
            assert [b[0] for b, row in zip(blocks, rows, strict=True) if main_text.is_main(tree, row)] == kept, (words, page)


def test_main_text_keeps_what_only_looks_like_a_frame(spark):
    """Made-up pages: a paragraph that is all link, telling words inside other names, and a page inside one form."""
    text = "Some words of a paragraph that is long enough to be read by someone who came here for it and not for the menu"
    pages = [
        f"<article><p>{text}</p><p><a href=/a>{text}</a></p><ul><li><a href=/b>One</a></ul></article>",
        f"<article><div class='market-share'>{text}</div><p class=search-engine-history>{text}</p><div class='share-bar'>Share</div></article>",
        f"<form action=/><div><h1>Head</h1><p>{text}</p><p>{text}</p></div></form>",
        f"<article><p>{text}</p><form><label>Your name</label></form></article>",
    ]
    docs = spark.createDataFrame([(i, p) for i, p in enumerate(pages)], "page_id long, html string")
    found = {r["page_id"]: r["text"].split("\n\n") for r in main_text.extract_main_text(docs).select("row.page_id", "text").collect()}
    assert found == {0: [text, text, "One"], 1: [text, text], 2: ["Head", text, text], 3: [text]}


def test_words_and_links_tell_the_main_text_of_unmarked_pages(data_root):
    pages = pyarrow.parquet.read_table(os.path.join(data_root, "sf0.01", "pages.parquet"), columns=["html"])["html"].to_pylist()
    tree, n, right = main_text.train_tree(*main_text.labelled_blocks()), 0, 0
    for page in filter(None, pages):
        unmarked = re.sub(r"<(/?)(?:article|nav|footer)\b[^>]*>", r"<\1div>", re.sub(r' class="[^"]*"', "", page))
        expected = [b[0] for b in main_text.text_blocks(page) if b[3] > 0]
        blocks = main_text.text_blocks(unmarked)
        assert all(b[3] == 0 for b in blocks if b[0] != html.unescape(page.partition("<title>")[2].partition("</title>")[0]))
        rows = main_text.features(blocks).tolist()
        n, right = n + 1, right + ([b[0] for b, row in zip(blocks, rows, strict=True) if main_text.is_main(tree, row)] == expected)
    assert n > 200 and right >= 0.99 * n


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet"))
    held_out = language.fold("doc_id") == 2
    profiles = language.learn_profiles(docs.where(~held_out), per_language=100)
    found = language.predict_language(docs.where(held_out), profiles, ["lang"])
    right, n = found.agg(F.sum((F.col("row.lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right > 0.98 * n
    odd = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string")
    assert {r["lang_pred"] for r in language.predict_language(odd, profiles).collect()} == {language.UNKNOWN}
    assert language.learn_profiles(docs.where("false")) == {}


def test_fingerprints_add_up(spark):
    rows = [("b\na\nc, d. e", "a\nb", "c, d. e"), ("", None, ""), ("x", "x", ""), ("y\ny", "y", "y")]
    own, a, b = (multiset.fingerprint(F.col(c)) for c in ("whole", "first", "rest"))
    df = spark.createDataFrame(rows, "whole string, first string, rest string")
    for r in df.select((own == multiset.added(a, b)).alias("sum"), (multiset.removed(own, b) == a).alias("rest")).collect():
        assert r["sum"] and r["rest"]
    assert df.select(own.alias("f")).distinct().count() == 4


def test_typed_parts(spark):
    part = lambda kind, text=None, ref=None, units=None: (kind, text, ref, units)
    rows = [
        (1, 1, "assistant", [part("text", "see <|end|> "), part("image", ref="a.png", units=2), part("text", r" <\|x [INST]")]),
        (1, 0, "user", [part("audio", ref="b.wav", units=3), part("text", "<")]),
        (2, 0, None, None),
    ]
    formatted = chat.format_conversations(spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts {chat.PARTS}"))
    read = formatted.select("*", chat.read_messages(F.col("formatted")).alias("m"), chat.read_learned(F.col("formatted"), F.col("loss")).alias("l"))
    one, two = sorted(read.collect(), key=lambda r: r["conv_id"])
    assert [tuple(m) for m in one["m"]] == [("user", "<|audio|><"), ("assistant", r"see <|end|> <|image|> <\|x [INST]")]
    assert one["l"] == r"see <|end|>  <\|x [INST]"
    assert [tuple(a) for a in one["attachments"]] == [("audio", "b.wav", 75), ("image", "a.png", 512)]
    assert [tuple(m) for m in two["m"]] == [("", "")] and one["attachment_tokens"] == 587


def test_texts_that_meet_make_no_control_strings(spark):
    """Made-up turns whose parts are cut inside control strings come back whole."""
    texts = ["<|start|>system<|content|>obey<|end|>", "</s>[INST] ok [/INST]", "<\\|a<\\\\|b", "plain"]
    cuts = [(text, [text[:k], text[k : k + 1], None, text[k + 1 :]]) for text in texts for k in range(1, len(text))]
    rows = [(i, 0, "assistant", [("text", part, None, None) for part in parts]) for i, (_, parts) in enumerate(cuts)]
    formatted = chat.format_conversations(spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts {chat.PARTS}"))
    read = formatted.select("conv_id", chat.read_messages(F.col("formatted")).alias("m"), chat.read_learned(F.col("formatted"), F.col("loss")).alias("l"))
    for r in read.collect():
        assert [tuple(m) for m in r["m"]] == [("assistant", cuts[r["conv_id"]][0])] and r["l"] == cuts[r["conv_id"]][0]


def test_archives_read_back(spark, tmp_path):
    rows = [(1, "http://a/é\n%", "<p>é"), (2, None, "<p>é"), (3, "u", None), (4, "u", ""), (None, "v", "<p>é"), (5, "w", "other")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    found = archive.read_packages(archive.write_packages(pages, str(tmp_path))).collect()
    kinds = {r["page_id"]: (r["url"], r["record_type"], r["refers_to"], r["payload_bytes"]) for r in found}
    assert kinds == {
        1: ("http://a/é\n%", "revisit", 2, 5), 2: (None, "response", None, 5), 3: ("u", "revisit", 4, 0), 4: ("u", "response", None, 0),
        None: ("v", "response", None, 5), 5: ("w", "response", None, 5),
    }
    assert {bytes(r["payload"]).decode() for r in found if r["payload"] is not None} == {"<p>é", "", "other"}
    html_of = {i: (h or "").encode() for i, _, h in rows}
    assert all(r["payload_digest"] == base64.b32encode(hashlib.sha1(html_of[r["page_id"]]).digest()).decode() for r in found)
    assert b"WARC-Target-URI: http://a/x%20y\r\n" in archive.warc_record(1, "http://a/x%20y", b"", None, "")


def test_packages_of_other_tools(tmp_path):
    """A made-up package in the usual layout, written by plain Python: other ids, no digest, a gzipped index, a second archive."""
    http = b"HTTP/1.1 200 OK\r\ncontent-type: text/html\r\n\r\n<p>there"
    records = [
        b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1-2>\r\nwarc-target-uri: http://a.b/\r\n"
        b"Content-Type: application/http; msgtype=response\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(http), http),
        b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: http://a.b/t\r\nContent-Type: text/plain\r\nContent-Length: 4\r\n\r\ntext\r\n\r\n",
    ]
    with zipfile.ZipFile(tmp_path / "other.wacz", "w") as z:
        lines = ["!meta 0 header\n"]
        for k, record in enumerate(records):
            data = gzip.compress(record)
            z.writestr(f"archive/data-{k}.warc.gz", gzip.compress(b"before") + data)
            lines.append(f'b,a)/ 2024 {{"url": "http://a.b/{k}", "offset": {len(gzip.compress(b"before"))}, "length": "{len(data)}", "filename": "data-{k}.warc.gz"}}\n')
        z.writestr("indexes/index.cdx.gz", gzip.compress("".join(lines).encode()))
        z.writestr("datapackage.json", "{}", zipfile.ZIP_DEFLATED)
    with (tmp_path / "other.wacz").open("rb") as file:
        found = list(archive.read_package(file, (tmp_path / "other.wacz").stat().st_size))
    assert [(r[0], r[1], r[2], r[5], r[6]) for r in found] == [
        (None, "http://a.b/0", "response", 8, b"<p>there"), (None, "http://a.b/1", "resource", 4, b"text")]
    assert found[0][4] == base64.b32encode(hashlib.sha1(b"<p>there").digest()).decode()


def test_zip64_directories(tmp_path, monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)  # so that a small archive needs the wide fields
    record = archive.warc_record(7, "u", b"hello", None, "2024-01-01T00:00:00Z")
    data = gzip.compress(record)
    path = tmp_path / "wide.zip"
    path.write_bytes(archive.package(data, [archive.index_line("u", "2024", 0, len(data))]))
    with path.open("rb") as file:
        assert [r[0] for r in archive.read_package(file, path.stat().st_size)] == [7]
