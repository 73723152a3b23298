"""The main text of web pages, chosen by boosted trees over the nodes of the page.

A page is read into a tree of block elements whose leaves are text blocks.  Each
node is described by its subtree (text, link and tag density), its depth, its place
among its siblings and the words in its and its ancestors' tag, class, id and role.
The trees estimate whether a node's subtree holds main text.  Decoding then picks the
most likely choice for the whole page in which a node holds main text only if its
parent does, so no text survives inside a menu and no article inside a footer.

The model is trained on a bounded sample of the pages that mark their article
themselves.  These marks are the labels; in half of the training pages the articles'
own words are hidden from the features, so that pages without marks can be read too.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.boosting import BoostedTrees
from candela.llm.common import map_texts, read_table

# Pages the model is trained on, in expectation.
SAMPLE_PAGES = 1000

# Elements whose content is never text of the page.
SILENT = {"script", "style", "noscript", "template", "title", "svg", "iframe", "object", "button", "select", "textarea"}
# Elements that can stand in a head; any other one ends it, as text does, because </head> may be left out.
IN_HEAD = {"base", "basefont", "bgsound", "link", "meta", "noscript", "script", "style", "template", "title"}
# Elements that cannot stand in an svg and end one that was left open.
NOT_IN_SVG = {"b", "big", "blockquote", "body", "br", "center", "code", "dd", "div", "dl", "dt", "em", "embed", "h1", "h2", "h3", "h4",
              "h5", "h6", "hr", "i", "img", "li", "listing", "menu", "meta", "nobr", "ol", "p", "pre", "ruby", "s", "small", "span",
              "strike", "strong", "sub", "sup", "table", "tt", "u", "ul", "var"}
# Elements without content.
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that do not start a new block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# What a new element of the kind ends, if it is open and nothing else is inside it.
ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"td", "th", "tr", "p"}, "td": {"td", "th", "p"},
        "th": {"td", "th", "p"}}
# Words in tags, classes, ids and roles that speak for an article, and for what surrounds one.
ARTICLE = {"article", "main", "content", "post", "entry", "story", "body", "text"}
AROUND = {"nav", "navigation", "menu", "breadcrumb", "breadcrumbs", "header", "masthead", "footer", "sidebar", "aside", "complementary",
          "contentinfo", "banner", "notice", "cookie", "cookies", "consent", "alert", "popup", "modal", "ad", "ads", "advert", "adverts",
          "advertisement", "sponsor", "sponsored", "promo", "form", "search", "newsletter", "subscribe", "signup", "login", "share",
          "social", "related", "recommended", "comment", "comments", "reply", "replies", "disqus", "widget", "tags", "pagination"}


class Page(HTMLParser):
    """A page's nodes in document order; a node is a block element or, without children, a text block."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.words, self.tags, self.text, self.linked = [-1], [frozenset()], ["#page"], [""], [0]
        self.open, self.pieces, self.silent, self.link, self.link_chars, self.inner = [0], [], None, 0, 0, [0]
        self.head, self.within = False, Counter()
        self.feed(html)
        self.close()
        self._end_block()

    def _add(self, tag: str, words: frozenset, text: str = "", linked: int = 0) -> int:
        for values, value in ((self.parent, self.open[-1]), (self.words, words), (self.tags, tag), (self.text, text),
                              (self.linked, linked), (self.inner, 0)):
            values.append(value)
        return len(self.parent) - 1

    def _end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self._add("#text", frozenset(), text, min(self.link_chars, len(text)))
        self.pieces, self.link_chars = [], 0

    def handle_starttag(self, tag, attrs):
        if self.silent == "svg" and self._leaves_svg(tag):
            self.silent = None
        if self.silent:
            self.within[tag] += 1
            return
        if tag == "head":
            self.head = True
            return
        self.head = self.head and tag in IN_HEAD
        if tag in SILENT:
            self.silent, self.within = tag, Counter()
        elif self.head:
            return
        elif tag in INLINE:
            self.inner[self.open[-1]] += 1
            self.link += tag == "a"
            if tag == "br":
                self.pieces.append(" ")
        else:
            self._end_block()
            while len(self.open) > 1 and self.tags[self.open[-1]] in ENDS.get(tag, {"p"}):
                self.open.pop()
            named = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
            node = self._add(tag, frozenset(re.findall("[a-z]+", f"{tag} {named}".lower())))
            if tag not in EMPTY:
                self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        # Only an svg and what stands in it can end themselves; elsewhere the slash means nothing.
        if self.silent == "svg" and not self._leaves_svg(tag) or tag == "svg":
            return
        self.handle_starttag(tag, attrs)

    def _leaves_svg(self, tag: str) -> bool:
        return tag in NOT_IN_SVG and not self.within["foreignobject"]

    def _ends_silence(self, tag: str) -> bool:
        """Whether an end tag closes an element around a button or svg that was left open."""
        if self.silent not in ("button", "svg"):
            return False
        if self.within[tag]:
            self.within[tag] -= 1
            return False
        return bool(self.link) if tag == "a" else any(self.tags[node] == tag for node in self.open)

    def handle_endtag(self, tag):
        if self.silent:
            if tag == self.silent:
                self.silent = None
                return
            if not self._ends_silence(tag):
                return
            self.silent = None
        if tag == "head":
            self.head = False
        elif tag == "a":
            self.link = max(0, self.link - 1)
        elif tag not in INLINE:
            self._end_block()
            for depth in range(len(self.open) - 1, 0, -1):
                if self.tags[self.open[depth]] == tag:
                    del self.open[depth:]
                    break

    def handle_data(self, data):
        if self.head and not self.silent and data.strip():
            self.head = False
        if not self.silent and not self.head:
            self.pieces.append(data)
            if self.link:
                self.link_chars += len(data)

    def features(self, hide_article: bool = False) -> np.ndarray:
        """One row per node."""
        n = len(self.parent)
        parent = np.array(self.parent)
        chars, links = np.array([len(t) for t in self.text], float), np.array(self.linked, float)
        tags, blocks = np.array(self.inner, float) + 1, np.array([t == "#text" for t in self.tags], float)
        sentences = np.array([t.count(". ") + t.count(", ") + t.endswith(".") for t in self.text], float)
        own = blocks.copy()
        for i in range(n - 1, 0, -1):
            for total in (chars, links, tags, blocks, sentences):
                total[parent[i]] += total[i]
        away = np.array([len(w & AROUND) for w in self.words], float)
        near = np.array([0 if hide_article else len(w & ARTICLE) for w in self.words], float)
        away_above, near_above, depth, place, siblings = away.copy(), near.copy(), np.zeros(n), np.zeros(n), np.zeros(n)
        for i in range(1, n):
            up = parent[i]
            away_above[i] += away_above[up]
            near_above[i] += near_above[up] if self.tags[up] != "body" else 0
            depth[i] = depth[up] + 1
            place[i] = siblings[up]
            siblings[up] += 1
        size = np.maximum(chars, 1)
        return np.stack([
            away, away_above, near, near_above, depth, np.log1p(chars), links / size, 100 * tags / size, chars / size[0],
            chars / np.maximum(blocks, 1), 100 * sentences / size, place, siblings[np.maximum(parent, 0)], own], 1)

    def marked(self) -> np.ndarray | None:
        """Whether each node's subtree holds text of the page's one marked article; None without one."""
        articles = [i for i, tag in enumerate(self.tags) if tag == "article"]
        if len(articles) != 1:
            return None
        inside, holds = np.zeros(len(self.parent), bool), np.zeros(len(self.parent), bool)
        for i in range(1, len(self.parent)):
            inside[i] = (i == articles[0] or inside[self.parent[i]]) and not self.words[i] & AROUND
            holds[i] = inside[i] and self.tags[i] == "#text"
        for i in range(len(self.parent) - 1, 0, -1):
            holds[self.parent[i]] |= holds[i]
        return holds

    def main_text(self, log_odds: np.ndarray) -> str:
        """The text blocks of the most likely choice of nodes that is closed towards the root."""
        value = log_odds.copy()
        value[0] = 0
        for i in range(len(value) - 1, 0, -1):
            value[self.parent[i]] += max(0.0, value[i])
        chosen = np.ones(len(value), bool)
        for i in range(1, len(value)):
            chosen[i] = chosen[self.parent[i]] and value[i] > 0
        return "\n".join(text for text, keep in zip(self.text, chosen, strict=True) if keep and text)


class Surroundings:
    """Stands in for the model where no page marks its article: all text counts but what is named as surroundings."""

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return np.where(features[:, 1] > 0, -1.0, 1.0)


def learn(pages: DataFrame, sample: int = SAMPLE_PAGES) -> BoostedTrees | Surroundings:
    """The model, from about ``sample`` pages chosen by hash among those that mark one article.

    Copies of a page count as one, so a page that fills much of the table is read once.
    """
    usable = pages.filter(F.col("html").contains("<article")).select(F.xxhash64("html").alias("page"), "html")
    rate = sample / max(1, usable.select("page").distinct().count())
    chosen = usable.filter(F.pmod("page", F.lit(1_000_000)) < int(min(1, rate) * 1_000_000)).dropDuplicates(["page"])

    def describe(htmls):
        rows = []
        for html in htmls:
            page = Page(html)
            labels = page.marked()
            known = labels is not None
            hide = zlib.crc32(html.encode("utf-8", "replace")) % 2 == 1
            rows.append((page.features(hide).ravel().tolist() if known else None, labels.tolist() if known else None))
        return tuple(zip(*rows, strict=True))

    columns = "features array<double>, labels array<boolean>"
    found = map_texts(chosen, "page", "html", columns, lambda: describe).filter("labels IS NOT NULL").collect()
    found.sort(key=lambda r: r.page)
    if not found:
        return Surroundings()
    labels = np.concatenate([r.labels for r in found]).astype(float)
    return BoostedTrees(np.concatenate([r.features for r in found]).reshape(len(labels), -1), labels)


def extract(pages: DataFrame, model: BoostedTrees | Surroundings, key: str = "page_id", html: str = "html") -> DataFrame:
    """``key`` and the main ``text`` of every row; NULL and empty pages, and pages without any, have "".

    White space inside a block becomes one space, and blocks are joined by line breaks.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def start():
        def texts(htmls):
            read = [Page(h) for h in htmls]
            sizes = np.cumsum([len(p.parent) for p in read])[:-1]
            odds = np.split(shared.value.log_odds(np.concatenate([p.features() for p in read])), sizes)
            return ([p.main_text(o) for p, o in zip(read, odds, strict=True)],)

        return texts

    return map_texts(pages, key, html, "text string", start, rows=64)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Address and main text of every page."""
    pages = read_table(spark, root, "pages")
    rows = pages.select(F.struct("page_id", "url").alias("page"), "html")
    found = extract(rows, learn(pages), "page")
    return found.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))
