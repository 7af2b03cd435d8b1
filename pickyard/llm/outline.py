"""The blocks of an HTML page as a flat tree with measures for each node."""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np

#: Elements without text that a reader sees.
HIDDEN = {"script", "style", "title", "noscript", "template", "svg", "iframe", "object", "annotation"}
#: Those whose content is never markup, even without an end tag.
RAW = {"script", "style", "title"}
#: Elements that stay inside a line of text.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark "
             "nobr q ruby rb rp rt s samp small span strike strong sub sup time tt u var "
             "wbr math merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mroot mrow ms "
             "mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover "
             "semantics".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose start ends an open element of these kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
        "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements that hold a text directly; in any other one a loose text is a node of its own.
TEXTUAL = set("p h1 h2 h3 h4 h5 h6 li dt dd td th pre blockquote figcaption caption address "
              "button option summary legend".split())

TAGS = [{"article", "main"}, {"nav", "menu"}, {"header"}, {"footer"}, {"aside"},
        {"form", "button", "select", "option", "textarea", "fieldset", "dialog"}, {"p"},
        {"h1", "h2", "h3", "h4", "h5", "h6"}, {"ul", "ol", "li", "dl", "dt", "dd"},
        {"div", "section"}, {"table", "tbody", "thead", "tr", "td", "th"}, {"#text"}]
#: Words in class, id and role attributes, by what they tell of an element.
NAMES = ["article content post entry story main body text page blog",
         "ad ads advert advertisement sponsor sponsored promo promotion banner",
         "nav navigation menu breadcrumb breadcrumbs pagination pager tabs toolbar links",
         "comment comments reply replies discussion respond disqus",
         "sidebar aside widget related recommended more share social tags author",
         "cookie cookies consent notice alert newsletter subscribe signup modal popup overlay gdpr",
         "footer header masthead copyright legal bottom top logo search login form"]
HINTS = {word: 1 << i for i, words in enumerate(NAMES) for word in words.split()}

_NAME = re.compile(r"[A-Z]?[a-z]+")


class Outline(HTMLParser):
    """Collects nodes in page order, and runs of text with their node and
    block. Character references are decoded. An attribute ``data-main`` says
    for an element and what it holds whether it is main text ("no": it isn't);
    it labels the pages that a model learns from and is no measure."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.hints, self.links = ["html"], [-1], [0], [0]
        self.marks = [False]
        self.runs: list[tuple[int, int, str]] = []
        self.open, self.block, self.hidden, self.link = [0], 0, "", 0
        low = html.lower()
        #: End tags still to come; an element without one hides nothing.
        self.ends = {tag: low.count(f"</{tag}") for tag in HIDDEN} | dict.fromkeys(RAW, len(html) + 1)
        self.feed(html)
        self.close()

    def add(self, tag: str, hints: int = 0, mark: bool | None = None) -> int:
        parent = self.open[-1]
        self.tags.append(tag)
        self.parents.append(parent)
        self.hints.append(hints)
        self.links.append(0)
        self.marks.append(self.marks[parent] if mark is None else mark)
        return len(self.tags) - 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden:
            return
        if tag in HIDDEN:
            self.hidden = tag if self.ends[tag] > 0 else ""
        elif tag == "br":
            self.handle_data(" ")
        elif tag == "a":
            self.link = 1
        elif tag == "hr":
            self.block += 1
        elif tag not in VOID and tag not in INLINE and tag not in ("html", "head"):
            self.block += 1
            self.link = 0
            ended = ENDS.get(tag, ())
            while len(self.open) > 1 and (self.tags[self.open[-1]] == "p"
                                          or self.tags[self.open[-1]] in ended):
                self.open.pop()
            hints, mark = 0, None
            for name, value in attrs:
                if name in ("class", "id", "role") and value:
                    for word in _NAME.findall(value):
                        hints |= HINTS.get(word.lower(), 0)
                elif name == "data-main":
                    mark = value != "no"
            self.open.append(self.add(tag, hints, mark))

    def handle_endtag(self, tag: str) -> None:
        if tag in HIDDEN:
            self.ends[tag] -= 1
            if tag == self.hidden:
                self.hidden = ""
        elif self.hidden:
            return
        elif tag == "a":
            self.link = 0
        elif tag not in INLINE and tag not in VOID and tag not in ("html", "body", "head"):
            self.block += 1
            for depth in range(len(self.open) - 1, 0, -1):
                if self.tags[self.open[depth]] == tag:
                    del self.open[depth:]
                    break

    def handle_data(self, data: str) -> None:
        if self.hidden:
            return
        node = self.open[-1]
        if self.runs and self.runs[-1][1] == self.block:
            node = self.runs[-1][0]
        elif not data.strip():
            return
        elif self.tags[node] not in TEXTUAL:
            node = self.add("#text")
        self.links[node] += self.link * len(data)
        self.runs.append((node, self.block, data))

    def measures(self) -> np.ndarray:
        """One row of numbers per node."""
        count = len(self.tags)
        parents = np.array(self.parents)
        own, marks = np.zeros((count, 5)), ".,;:!?"
        for node, _, data in self.runs:
            own[node] += (len(data), data.count(" ") + 1, sum(map(data.count, marks)), 0, 0)
        own[:, 3] = self.links
        own[:, 4] = 1
        total = own.copy()
        for node in range(count - 1, 0, -1):  # parents come before their children
            total[parents[node]] += total[node]
        chars, words, stops, links, nodes = total.T
        depth, hints = np.zeros(count), np.array(self.hints)
        kinds = np.array([next((1 << i for i, group in enumerate(TAGS) if tag in group), 0)
                          for tag in self.tags])
        above_hints, above_kinds = np.zeros(count, int), np.zeros(count, int)
        place, family = np.zeros(count), np.zeros(count + 1)
        for node in range(1, count):
            parent = parents[node]
            depth[node] = depth[parent] + 1
            above_hints[node] = above_hints[parent] | hints[parent]
            above_kinds[node] = above_kinds[parent] | kinds[parent]
            place[node] = family[parent]
            family[parent] += 1
        siblings = family[parents]

        def flags(values: np.ndarray, width: int) -> np.ndarray:
            return values[:, None] >> np.arange(width) & 1
        numbers = np.column_stack([
            depth, np.log1p(chars), np.log1p(nodes), links / np.maximum(chars, 1), chars / nodes,
            stops / np.maximum(words, 1), chars / max(chars[0], 1), np.log1p(siblings),
            place / np.maximum(siblings, 1), chars / np.maximum(chars[parents], 1),
            (chars[parents] - chars) / np.maximum(siblings - 1, 1)])
        return np.hstack([numbers, flags(kinds, len(TAGS)), flags(hints, len(NAMES)),
                          flags(above_kinds, 6), flags(above_hints, len(NAMES))])
