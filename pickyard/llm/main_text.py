"""Main text of web pages by boosted trees over DOM nodes.

Each block of a page gets a probability to hold main text, from measures of its
subtree (text density, links, punctuation), its tag and attribute words, its
depth, siblings and ancestors. The choice is made for the whole tree: a block
may only be kept if its parent is, and among all such choices the likeliest one
is taken. So a menu inside an article goes, and no part of a sidebar stays.

The trees learn from generated pages whose layout is known. The text in them is
random: only its shape counts.
"""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pickyard.llm.common import prepare
from pickyard.llm.outline import Outline

#: Generated pages for the fit, and the trees with their depth and step size.
PAGES, TREES, DEPTH, RATE = 700, 60, 4, 0.25
BINS = 32


def prose(rng: random.Random, words: int) -> str:
    out = []
    for k in range(words):
        word = "".join(rng.choices("etaoinshrdlucmfw", k=rng.randint(1, 9)))
        out.append(word + (rng.choice(".,.;!?") if rng.random() < 0.12 or k == words - 1 else ""))
    return " ".join(out).capitalize()


def training_page(rng: random.Random) -> str:
    """A page of random layout. ``data-main`` marks the article, and the parts
    inside it that don't belong to its text."""
    def pick(*choices: str) -> str:
        return rng.choice(choices)

    def text(low: int, high: int) -> str:
        return prose(rng, rng.randint(low, high))

    def element(tag: str, names: str, body: str, main: str = "") -> str:
        bare = tag in ("nav", "header", "footer", "aside", "form") and rng.random() < 0.5
        name = "" if bare or not names else (
            f' {pick("class", "class", "id")}="{pick(*names.split())}"')
        return f"<{tag}{name}{main and f' data-main={main}'}>{body}</{tag}>"

    def links(low: int, high: int) -> str:
        return "<ul>" + "".join(f'<li><a href="/{k}">{text(1, 4)}</a></li>'
                                for k in range(rng.randint(low, high))) + "</ul>"

    def part(kind: str) -> str:
        if kind == "nav":
            return element(pick("nav", "div"), "menu nav main-menu breadcrumbs", links(2, 9), "no")
        if kind == "ad":
            return element("div", "ad ads advert sponsored promo banner",
                           pick(text(3, 40), f"<p>{text(3, 40)}</p>"), "no")
        if kind == "notice":
            body = f"<p>{text(6, 40)}</p><button>{text(1, 2)}</button>"
            return element("div", "cookie-notice consent newsletter alert popup notice", body, "no")
        if kind == "side":
            body = f"<h3>{text(1, 4)}</h3>" + pick(links(2, 8), f"<p>{text(5, 50)}</p>")
            return element(pick("aside", "div"), "sidebar widget related share", body, "no")
        if kind == "form":
            body = f"<label>{text(1, 3)}</label><input><button>{text(1, 2)}</button>"
            return element("form", "search login signup form", body + pick("", f"<p>{text(3, 20)}</p>"),
                           "no")
        body = "".join(element(pick("div", "li", "article"), "comment reply",
                               f"<h4>{text(1, 3)}</h4><p>{text(3, 90)}</p>")
                       for _ in range(rng.randint(1, 6)))
        return element(pick("section", "div", "ol"), "comments replies discussion",
                       f"<h3>{text(1, 3)}</h3>" + body, "no")

    def story() -> str:
        blocks = [f"<h1>{text(2, 14)}</h1>"] if rng.random() < 0.9 else []
        longest = rng.choice([5, 60, 160])
        for _ in range(rng.choice([1, 1, 2, 3, 5, 8, 14])):
            kind, body = rng.random(), text(1, longest)
            if kind < 0.72:
                blocks.append(f"<p>{body}" + pick("</p>", "</p>", ""))
            elif kind < 0.8:
                blocks.append(f"<h2>{text(1, 8)}</h2><p>{body}</p>")
            elif kind < 0.86:
                blocks.append("<ul>" + "".join(f"<li>{text(2, 25)}</li>" for _ in range(4)) + "</ul>")
            elif kind < 0.9:
                blocks.append(f"<blockquote><p>{body}</p></blockquote>")
            elif kind < 0.93:
                blocks.append("<table>" + f"<tr><td>{text(1, 4)}</td><td>{text(1, 9)}</td></tr>" * 3
                              + "</table>")
            elif kind < 0.96:
                blocks.append(f'<p><a href="/x">{text(3, 12)}</a> {text(1, 30)}</p>')
            else:
                blocks.append(f"<div>{body}</div>")
        for _ in range(rng.choice([0, 0, 0, 1, 2])):
            blocks.insert(rng.randint(0, len(blocks)),
                          part(pick("ad", "ad", "side", "nav", "form", "notice")))
        if rng.random() < 0.15:
            blocks.append(part("comments"))
        return "".join(blocks)

    if rng.random() < 0.08:  # nothing but a text
        return f"<body data-main=yes>{story()}</body>"
    tag = pick("article", "article", "main", "div", "section")
    names = "" if tag in ("article", "main") and rng.random() < 0.6 else (
        "content article-body post entry-content story main text")
    inner = [element(tag, names, story(), "yes")]
    inner += [part(kind) for kind in ("side", "comments", "ad", "form") if rng.random() < 0.35]
    if rng.random() < 0.3:
        inner.insert(0, part("side"))
    middle = "".join(inner)
    if rng.random() < 0.4:
        middle = element("div", pick("", "container wrapper page", "content main"), middle)
    before = [part(kind) for kind in ("notice", "nav", "ad") if rng.random() < 0.55]
    if rng.random() < 0.5:
        before.append(element(pick("header", "div"), "header top masthead",
                              pick(f"<h1>{text(1, 4)}</h1>", f"<p>{text(1, 9)}</p>", "") + links(0, 5),
                              "no"))
    foot = element(pick("footer", "footer", "div"), "footer bottom copyright legal",
                   pick(text(3, 40), f"<p>{text(3, 40)}</p>", links(2, 8)), "no")
    return f"<html><body>{''.join(before)}{middle}{foot if rng.random() < 0.9 else ''}</body></html>"


class BoostedTrees:
    """Binary classification by depth-limited regression trees on binned
    numbers. All trees are complete: a node that doesn't split sends all rows
    to the left."""

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        self.edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1]))
                      for column in x.T]
        binned = self.bins(x)
        self.features = np.zeros((TREES, 2**DEPTH - 1), int)
        self.cuts = np.full((TREES, 2**DEPTH - 1), BINS)
        self.values = np.zeros((TREES, 2**DEPTH))
        self.start = float(np.log(y.mean() / (1 - y.mean())))
        score = np.full(len(y), self.start)
        for tree in range(TREES):
            p = 1 / (1 + np.exp(-score))
            slope, curve = y - p, p * (1 - p)
            at = np.zeros(len(y), int)
            for level in range(DEPTH):
                first, width = 2**level - 1, 2**level
                best = np.full(width, 1e-3)
                for k in range(binned.shape[1]):
                    cell = (at - first) * BINS + binned[:, k]
                    g = np.bincount(cell, slope, width * BINS).reshape(width, BINS).cumsum(axis=1)
                    h = np.bincount(cell, curve, width * BINS).reshape(width, BINS).cumsum(axis=1)
                    all_g, all_h = g[:, -1:], h[:, -1:]
                    gain = (g**2 / (h + 1) + (all_g - g)**2 / (all_h - h + 1)
                            - all_g**2 / (all_h + 1))
                    cut = gain.argmax(axis=1)
                    better = gain[np.arange(width), cut] > best
                    best[better] = gain[better, cut[better]]
                    self.features[tree, first:first + width][better] = k
                    self.cuts[tree, first:first + width][better] = cut[better]
                at = self.below(tree, at, binned)
            leaf = at - (2**DEPTH - 1)
            self.values[tree] = RATE * np.bincount(leaf, slope, 2**DEPTH) / (
                np.bincount(leaf, curve, 2**DEPTH) + 1)
            score += self.values[tree][leaf]
        return self

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, c, "left") for e, c in zip(self.edges, x.T)])

    def below(self, tree: int, at: np.ndarray, binned: np.ndarray) -> np.ndarray:
        right = binned[np.arange(len(at)), self.features[tree, at]] > self.cuts[tree, at]
        return 2 * at + 1 + right

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log odds of each row."""
        binned, total = self.bins(x), np.full(len(x), self.start)
        for tree in range(TREES):
            at = np.zeros(len(x), int)
            for _ in range(DEPTH):
                at = self.below(tree, at, binned)
            total += self.values[tree][at - (2**DEPTH - 1)]
        return total


def fit_blocks(seed: int = 3) -> BoostedTrees:
    rng = random.Random(seed)
    x, y = [], []
    for _ in range(PAGES):
        page = Outline(training_page(rng))
        holds = np.array(page.marks)
        for node in range(len(holds) - 1, 0, -1):  # what holds main text is kept as well
            holds[page.parents[node]] |= holds[node]
        x.append(page.measures())
        y.append(holds)
    return BoostedTrees().fit(np.concatenate(x), np.concatenate(y).astype(float))


def kept_blocks(parents: list[int], odds: np.ndarray) -> list[bool]:
    """The likeliest choice in which every kept node has a kept parent. The
    odds of a choice are the sum over its kept nodes."""
    gain = odds.tolist()
    for node in range(len(gain) - 1, 0, -1):
        if gain[node] > 0:
            gain[parents[node]] += gain[node]
    kept = [gain[0] > 0]
    for node in range(1, len(gain)):
        kept.append(kept[parents[node]] and gain[node] > 0)
    return kept


def joined_text(page: Outline, kept: list[bool]) -> str:
    """Kept blocks in page order, one per line, with single spaces."""
    blocks: dict[int, list[str]] = {}
    for node, block, data in page.runs:
        if kept[node]:
            blocks.setdefault(block, []).append(data)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def main_text(html: Column, trees: BoostedTrees) -> Column:
    """The main text of each page; empty for null and empty pages and for
    pages without main text."""
    def kernel(pages: pa.Array) -> pa.Array:
        texts = []
        for start in range(0, len(pages), 256):
            outlines = [Outline(html or "") for html in pages[start:start + 256].to_pylist()]
            odds = trees.score(np.concatenate([page.measures() for page in outlines]))
            ends = np.cumsum([len(page.tags) for page in outlines])[:-1]
            texts += [joined_text(page, kept_blocks(page.parents, own))
                      for page, own in zip(outlines, np.split(odds, ends))]
        return pa.array(texts, pa.string())
    return F.arrow_udf(kernel, "string").asNondeterministic()(html)


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Add the main text of each page; a column named ``text_col`` is replaced."""
    prepare(pages.sparkSession)
    return pages.withColumn(text_col, main_text(F.col(html_col), fit_blocks()))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    return (extract_text(pages).select("page_id", "url", "text")
            .withColumn("n_chars", F.char_length("text").cast("long")))
