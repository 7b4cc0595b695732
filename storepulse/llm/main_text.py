"""Extract the main text of web pages.

A page becomes a flat list of text blocks.  Each is described by its number of
words, the share of them inside links and the same of its neighbours.  A decision tree
trained on a small table of labelled blocks says which blocks are main text.

Many pages also say what a block is: part of an article, or of something that frames or
interrupts one (menus, forms, adverts, comments, ...).  The tree takes this as one more
feature, ``place``.  It is 0 where a page says nothing, and words and links alone decide;
a last block of few words then passes for a footer.
"""

from __future__ import annotations

import csv
import html
import re
from importlib import resources

import numpy as np
from pyspark.sql import DataFrame

from storepulse.llm.texts import map_texts, utf8

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|select|svg|iframe|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<more>(?:\"[^\"]*\"|'[^']*'|[^\"'>])*+)>"
    r"|</?[a-z!?][^>]*(?:>|\Z)",
    re.S | re.I,
)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
ARTICLE, FRAME = {"article", "main"}, {"head", "nav", "header", "footer", "aside", "dialog", "menu", "button"}
# Class, id and role words of what is not main text, and words that may stand beside them in a name.
FRAME_WORDS = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary",
    "contentinfo", "cookie", "cookies", "consent", "disqus", "footer", "header", "login", "menu", "modal", "nav", "navbar",
    "navigation", "newsletter", "notice", "popup", "promo", "related", "reply", "replies", "search", "share", "sharing",
    "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
BESIDE = {"", "area", "bar", "block", "bottom", "box", "container", "inner", "item", "items", "left", "list", "main", "page", "right", "section", "site", "top", "wrapper"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
# Elements whose end is often left out: they never hold a place of their own.
LOOSE = {"p", "li", "dt", "dd", "td", "th", "tr", "hr", "input", "option", "meta", "link", "source", "col"}
FEATURES = ["place", "links", "words", "before_links", "before_words", "after_links", "after_words"]


def _place_of(name: str, more: str, outer: int) -> int:
    if outer < 0 or name in FRAME:
        return -1
    for m in NAMED.finditer(more or ""):
        for given in (m[1] or m[2] or m[3] or "").lower().split():
            words = set(re.split(r"[^a-z]+", given))
            if words & FRAME_WORDS and words <= FRAME_WORDS | BESIDE:
                return -1
    return 1 if name in ARTICLE else outer


def text_blocks(page: str) -> list[tuple[str, int, float, int]]:
    """The page's blocks of text in order: (text, words, share of words in links, place).

    Forms frame the main text, unless they hold most of the page's words.
    """
    blocks, in_forms, parts, linked, link, open_elements = [], [], [], [], False, [("", 0)]

    def close():
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            words = text.count(" ") + 1
            in_links = len(html.unescape("".join(linked)).split())
            blocks.append((text, words, min(1.0, in_links / words), open_elements[-1][1]))
            in_forms.append(any(opened == "form" for opened, _ in open_elements))
        parts.clear()
        linked.clear()

    def add(text):
        parts.append(text)
        if link:
            linked.append(text)

    at = 0
    for m in MARKUP.finditer(page):
        add(page[at : m.start()])
        at = m.end()
        name, more = (m["name"] or "").lower(), m["more"]
        if not name:
            continue
        if name == "a":
            link = not m["end"]
            linked.append(" ")
        if name == "br":
            add(" ")
        if name in INLINE and not (more and _place_of(name, more, 0) < 0):
            continue
        close()
        link = False
        if name in LOOSE or name in INLINE:
            continue
        if name == "body":
            open_elements = [("", 0)]
        elif not m["end"]:
            if not more.endswith("/"):
                open_elements.append((name, _place_of(name, more, open_elements[-1][1])))
        elif any(name == opened for opened, _ in open_elements):
            while open_elements.pop()[0] != name:
                pass
    add(page[at:])
    close()
    if 2 * sum(b[1] for b, inside in zip(blocks, in_forms, strict=True) if inside) > sum(b[1] for b in blocks):
        return blocks
    return [(*b[:3], -1) if inside else b for b, inside in zip(blocks, in_forms, strict=True)]


def features(blocks: list[tuple[str, int, float, int]]) -> np.ndarray:
    own = np.array([(b[2], b[1]) for b in blocks], float).reshape(-1, 2)
    none = np.zeros((1, 2))
    before, after = np.concatenate([none, own])[: len(own)], np.concatenate([own, none])[1:]
    return np.hstack([np.array([b[3] for b in blocks], float).reshape(-1, 1), own, before, after])


def train_tree(rows: np.ndarray, main: np.ndarray, depth: int = 8) -> tuple | float:
    """A tree of (feature, threshold, tree up to it, tree above it); leaves are the share of main text.

    Each node takes the split of least Gini impurity, ties by feature and threshold.
    """
    share = float(main.mean()) if len(main) else 0.0
    best = None
    for feature in range(rows.shape[1]) if depth and 0 < share < 1 else ():
        values = np.unique(rows[:, feature])
        for threshold in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= threshold
            impurity = sum(len(s) * s.mean() * (1 - s.mean()) for s in (main[low], main[~low]))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, feature, float(threshold), low
    if best is None:
        return share
    _, feature, threshold, low = best
    return feature, threshold, train_tree(rows[low], main[low], depth - 1), train_tree(rows[~low], main[~low], depth - 1)


def is_main(tree: tuple | float, row: list[float]) -> bool:
    while isinstance(tree, tuple):
        tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
    return tree > 0.5


def labelled_blocks() -> tuple[np.ndarray, np.ndarray]:
    """The package's own table of labelled blocks: features, and whether each is main text."""
    with resources.files(__package__).joinpath("labelled_blocks.csv").open() as lines:
        rows = list(csv.DictReader(lines))
    return np.array([[float(r[f]) for f in FEATURES] for r in rows]), np.array([float(r["main"]) for r in rows])


def extract_main_text(pages: DataFrame, keep: list[str] | None = None, tree: tuple | float | None = None) -> DataFrame:
    """Each page as ``row`` with the ``text`` of its main blocks, in page order and parted by an empty line.

    White space inside a block is one blank and character references are decoded.
    A null or empty ``html``, or one without main text, gives an empty text.
    """
    tree = tree if tree is not None else train_tree(*labelled_blocks())

    def extract(values):
        texts = []
        for value in values:
            blocks = text_blocks((value or b"").decode("utf-8", "replace"))
            rows = features(blocks).tolist()
            texts.append("\n\n".join(b[0] for b, row in zip(blocks, rows, strict=True) if is_main(tree, row)))
        return [texts]

    return map_texts(pages, utf8("html"), extract, "text string", keep)
