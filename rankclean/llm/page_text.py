"""Main text of web pages, chosen by gradient-boosted trees over the nodes of the page.

Every block element gets a chance of belonging to the article from its text
density, links, attribute names, depth and siblings. Decoding then goes down
the tree: a node is kept only with its parent, so no choice contradicts one above it.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from rankclean.llm.boosted_trees import BoostedTrees
from rankclean.llm.sample_pages import sample_page

TRAINING_PAGES = 500
#: Elements without readable text; they go with all that they hold, which is nothing if they end in their own tag.
UNREAD = "script|style|noscript|template|svg|textarea|select|button|iframe|object|title"
VALUE = r"=\s*\"[^\"]*\"|=\s*'[^']*'|=[^\s>]*"
#: Each form either ends within the page or takes what is left of it, so no part of a page is searched again and again.
MARKUP = re.compile(
    rf"<!--(?:.*?-->|(?P<open_comment>.*))"
    rf"|<(?P<unread>{UNREAD})\b(?:{VALUE}|(?P<ended>/(?=>))|[^>])*+>(?(ended)|(?:.*?</(?P=unread)\s*+>|(?P<open_element>.*)))"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9]*+)(?P<rest>(?:(?:\"[^\"]*+\"|'[^']*+'|[^>\"'])*+(?=>))|[^>]*+)>|<[!?/][^>]*+>", re.S | re.I)
#: Elements that run inside a line of text and make no block of their own.
INLINE = set("a abbr b bdi bdo big br cite code del dfn em font i img input ins kbd label mark q s samp small span strong "
             "strike sub sup time tt u var wbr meta link".split())
#: Elements that an opening one of the listed kinds ends, if left open.
ENDED_BY = {"p": None, "li": {"li"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}, "dt": {"dt", "dd"},
            "dd": {"dt", "dd"}, "option": {"option"}, "head": {"body"}}
FRAME = ("page", "html", "body", "head")
#: A run of text that stands in no block but the frame is a node of its own.
BARE = "bare text"
UNNAMED = -4.0
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
ANSWER = re.compile(r'data-main="([01])"')


@dataclass
class Node:
    """A block element: its place in the tree and what was counted in it."""

    tag: str
    parent: int
    depth: int
    names: list[str]
    answer: str | None = None
    sibling: int = 0
    children: int = 0
    letters: int = 0
    linked: int = 0
    commas: int = 0
    blocks: int = 1
    texts: list[tuple[int, list[str]]] = field(default_factory=list)


def parse_page(page: str) -> list[Node]:
    """The block elements of a page in document order; the first is the page itself. Unclosed elements are closed as browsers do."""
    nodes, stack, order, run, in_link = [Node("page", -1, 0, [])], [0], 0, None, False
    node, opened = nodes[0], Counter()

    def close_to(depth: int) -> None:
        while len(stack) > depth:
            opened[nodes[stack.pop()].tag] -= 1

    def open_node(tag: str, names: list[str], answer: str | None) -> Node:
        parent = stack[-1]
        nodes.append(Node(tag, parent, len(stack), names, answer, nodes[parent].children))
        nodes[parent].children += 1
        return nodes[-1]

    def add(text: str) -> None:
        nonlocal run, order, node
        if not text:
            return
        if run is None:
            node = nodes[stack[-1]]
            if node.tag in FRAME:
                if text.isspace():
                    return
                if node.tag == "head":
                    close_to(len(stack) - 1)
                node = open_node(BARE, [], None)
            run, order = [], order + 1
            node.texts.append((order, run))
        text = html.unescape(text) if "&" in text else text
        run.append(text)
        size = len(text) - text.count(" ")
        node.letters += size
        node.linked += size * in_link
        node.commas += text.count(",")

    at, last = 0, page.rfind(">") + 1       # nothing behind the last ">" is markup
    for mark in MARKUP.finditer(page, 0, last):
        add(page[at:mark.start()])
        at = mark.end()
        if mark["open_comment"] is not None or mark["open_element"] is not None:
            at = len(page)
        tag = (mark["tag"] or "").lower()
        if tag in INLINE:
            in_link = not mark["close"] if tag == "a" else in_link
            if tag == "br":
                add(" ")
        elif tag and mark["close"]:
            if opened[tag]:
                close_to(next(k for k in range(len(stack) - 1, 0, -1) if nodes[stack[k]].tag == tag))
            run, in_link = None, False
        elif tag:
            while (open_tag := nodes[stack[-1]].tag) in ENDED_BY and (ENDED_BY[open_tag] is None or tag in ENDED_BY[open_tag]):
                close_to(len(stack) - 1)
            names = [name for found in NAMES.findall(mark["rest"]) for name in re.split(r"[^a-z]+", "".join(found).lower()) if name]
            answer = ANSWER.search(mark["rest"])
            open_node(tag, names, answer and answer[1])
            run, in_link = None, False
            if not mark["rest"].endswith("/") and tag not in ("hr", "source", "col"):
                stack.append(len(nodes) - 1)
                opened[tag] += 1
    add(page[at:])
    for node in reversed(nodes[1:]):
        above = nodes[node.parent]
        for count in ("letters", "linked", "commas", "blocks"):
            setattr(above, count, getattr(above, count) + getattr(node, count))
    return nodes


class PageModel:
    """Tells main text from the rest of a page, trained on made-up pages."""

    def __init__(self, pages: int = TRAINING_PAGES, seed: int = 3):
        rng = np.random.default_rng(seed)
        trees = [parse_page(sample_page(rng)) for _ in range(pages)]
        answers = [self._answers(nodes) for nodes in trees]
        seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for nodes, kept in zip(trees, answers):
            for node, answer in zip(nodes, kept):
                seen[answer].update({f"<{node.tag}>", *node.names})
        totals = [sum(seen[k].values()) for k in (0, 1)]
        self.odds = {name: float(np.log((seen[1][name] + 1) / totals[1] / ((seen[0][name] + 1) / totals[0])))
                     for name in {*seen[0], *seen[1]}}
        self.trees = BoostedTrees(np.concatenate([self.features(nodes) for nodes in trees]), np.concatenate(answers))

    @staticmethod
    def _answers(nodes: list[Node]) -> np.ndarray:
        """1 for what the article holds and for all that holds it."""
        answers = np.zeros(len(nodes), int)
        for k, node in enumerate(nodes):
            answers[k] = int(node.answer) if node.answer else answers[node.parent] if k else 0
            if node.answer == "1":
                while k >= 0:
                    answers[k], k = 1, nodes[k].parent
        # What follows inside a wrapper is not the article's.
        for k, node in enumerate(nodes):
            if k and node.answer is None and answers[k] and not any(n.answer == "1" for n in _path(nodes, k)):
                answers[k] = int(any(n.answer == "1" for n in nodes[k:k + node.blocks]))
        return answers

    def features(self, nodes: list[Node]) -> np.ndarray:
        """Density, links, names, tags, depth and siblings of each node."""
        rows, whole, nearest = [], max(1, nodes[0].letters), [0.0] * len(nodes)
        for k, node in enumerate(nodes):
            odds = [self.odds.get(name, 0.0) for name in node.names]
            own = min(odds, default=0.0) + max(odds, default=0.0)
            nearest[k] = own or (nearest[node.parent] if k else 0.0)
            above = nodes[max(0, node.parent)]
            rows.append((np.log1p(node.letters), node.letters / node.blocks, node.linked / max(1, node.letters),
                         node.letters / whole, node.letters / max(1, above.letters), node.commas / max(1, node.letters),
                         own, nearest[k], self.odds.get(f"<{node.tag}>", 0.0), self.odds.get(f"<{above.tag}>", 0.0),
                         node.depth, node.sibling, above.children, np.log1p(node.blocks), np.log1p(node.children)))
        return np.array(rows, float)

    def extract(self, pages: list[str]) -> list[str]:
        """The main text of each page, one line for each block."""
        trees = [parse_page(page) for page in pages]
        odds = self.trees.log_odds(np.concatenate([self.features(nodes) for nodes in trees])) if trees else []
        out, at = [], 0
        for nodes in trees:
            worth, plain = odds[at:at + len(nodes)].copy(), all(node.tag == BARE for node in nodes[1:])
            at += len(nodes)
            for k in range(len(nodes) - 1, 0, -1):
                worth[nodes[k].parent] += max(0.0, worth[k])
            kept, texts = np.ones(len(nodes), bool), []
            for k, node in enumerate(nodes):
                # Inside kept text, an element without a name of its own stays unless much speaks against it.
                least = UNNAMED if not node.names and nodes[node.parent].tag not in FRAME else 0.0
                kept[k] = k == 0 or plain or kept[node.parent] and (worth[k] > least or node.tag in ("html", "body"))
                if kept[k]:
                    texts += node.texts
            lines = (" ".join("".join(run).split()) for _, run in sorted(texts, key=lambda text: text[0]))
            out.append("\n".join(line for line in lines if line))
        return out


def _path(nodes: list[Node], k: int) -> Iterator[Node]:
    """A node and all that hold it."""
    while k >= 0:
        yield nodes[k]
        k = nodes[k].parent


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page of ``pages`` (page_id, url, html).

    Blocks come in page order, one a line, with white space as single blanks.
    A null or empty page, and one without an article, has an empty text.
    Repeated pages give repeated results; other columns are ignored.

    Returns page_id, url, text and n_chars, its code points.
    """
    model = PageModel()

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start:start + 500]
                texts = model.extract([page or "" for page in part["html"]])
                yield pd.DataFrame({"page_id": part["page_id"], "url": part["url"], "text": texts, "n_chars": [*map(len, texts)]})

    return pages.select("page_id", "url", "html").mapInPandas(extract, "page_id long, url string, text string, n_chars long")
