"""HTML pages as trees of nodes, and a number vector for each node.

Pages are read as browsers read them: void tags have no content, and a new paragraph,
list item or table cell ends the open one.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from html.parser import HTMLParser
from zlib import crc32

import numpy as np

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Never part of what a page says.
SILENT = frozenset("head script style noscript template svg iframe object canvas title".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: What a start tag ends, up to the nearest of the tags that hold it.
ENDS = {
    "p": ({"p"}, {"body", "div", "article", "section", "td", "li", "blockquote", "main", "aside", "form"}),
    "li": ({"li"}, {"ul", "ol", "menu"}), "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
}
for _tag in "div ul ol table blockquote section article aside nav header footer form h1 h2 h3 h4 h5 h6 pre hr dl figure main".split():
    ENDS[_tag] = ENDS["p"]

TAGS = "body article main section div p h1 h2 h3 h4 ul ol li table tr td blockquote pre aside nav header footer form figure dl".split()
#: Features into which attribute tokens are hashed.
TOKENS = 96
NUMBERS = 14


class Node:
    """An element: its tag, attribute tokens, and content in order (texts and child nodes)."""

    __slots__ = ("tag", "tokens", "parts", "parent", "depth", "children", "length", "linked", "nodes", "index")

    def __init__(self, tag: str, tokens: list[str], parent: Node | None):
        self.tag, self.tokens, self.parent = tag, tokens, parent
        self.parts: list[str | Node] = []
        self.children: list[Node] = []
        self.depth = parent.depth + 1 if parent else 0


def attribute_tokens(attributes: Iterable[tuple[str, str | None]]) -> list[str]:
    """Lower-case words of class, id and role."""
    text = " ".join(v for k, v in attributes if v and k in ("class", "id", "role"))
    return "".join(c.lower() if c.isalpha() else " " for c in text).split() if text else []


class _Reader(HTMLParser):
    def __init__(self, marks: dict[int, int] | None):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", [], None)
        self.marks = marks
        self.open = Counter()

    def _leave_to(self, above: Node) -> None:
        while self.at is not above:
            self.open[self.at.tag] -= 1
            self.at = self.at.parent

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "body") and self.at.tag == tag:
            return
        if tag in ENDS:
            ended, limits = ENDS[tag]
            node = self.at
            while any(self.open[x] for x in ended) and node.parent and node.tag not in limits:
                if node.tag in ended:
                    self._leave_to(node.parent)
                    if tag not in ("tr", "td", "th"):
                        break
                node = node.parent
        node = Node(tag, attribute_tokens(attrs), self.at)
        self.at.parts.append(node)
        if self.marks is not None and attrs and attrs[-1][0] == "data-part":
            self.marks[id(node)] = int(attrs[-1][1])
        if tag not in VOID:
            self.at = node
            self.open[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if self.open[tag]:  # else nothing ends, however deep the page is here
            while self.at.tag != tag:
                self._leave_to(self.at.parent)
            self._leave_to(self.at.parent)

    def handle_data(self, data):
        self.at.parts.append(data)


def read_page(html: str, marks: dict[int, int] | None = None) -> Node:
    """The tree of a page; broken markup gives the tree of what can be read.

    ``marks`` takes the values of ``data-part`` attributes, by the identity of their node.
    """
    reader = _Reader(marks)
    reader.feed(html)
    reader.close()
    return reader.root


def walk(root: Node) -> list[Node]:
    """All block nodes that can hold text, parents first, with the totals of their subtrees filled in."""
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        node.index = len(order)
        order.append(node)
        node.length, node.linked = _own(node)
        node.nodes = 1
        node.children = _blocks(node)
        stack += reversed(node.children)
    for node in reversed(order):
        if node.parent is not None and node is not root:
            above = node.parent
            while above.tag in INLINE:
                above = above.parent
            node.parent = above
            above.length += node.length
            above.linked += node.linked
            above.nodes += node.nodes
    return order


def _blocks(node: Node) -> list[Node]:
    """Block nodes directly below, also those inside inline ones."""
    found, stack = [], list(reversed(node.parts))
    while stack:
        part = stack.pop()
        if isinstance(part, Node) and part.tag not in SILENT:
            if part.tag in INLINE:
                stack += reversed(part.parts)
            else:
                found.append(part)
    return found


def _own(node: Node) -> tuple[int, int]:
    """Characters of text directly in a block node, and those of them in links."""
    length = linked = 0
    stack = [(p, False) for p in node.parts]
    while stack:
        part, inside = stack.pop()
        if isinstance(part, str):
            size = len(part) if not part.isspace() else 0
            length += size
            linked += size * inside
        elif part.tag in INLINE:
            stack += [(p, inside or part.tag == "a") for p in part.parts]
    return length, linked


def node_features(order: list[Node]) -> np.ndarray:
    """A row for each node: subtree density, depth, siblings, tags, and its own and its ancestors' attribute tokens."""
    rows = np.zeros((len(order), NUMBERS + 2 * len(TAGS) + 2 * TOKENS), np.float32)
    total = max(1, order[0].length)
    places = {id(child): (k, len(n.children)) for n in order for k, child in enumerate(n.children)}
    same = {id(n): sum(c.tag == "p" for c in n.children) for n in order}
    tags = {t: i for i, t in enumerate(TAGS)}
    for row, node in zip(rows, order, strict=True):
        place, siblings = places.get(id(node), (0, 1))
        above = node.parent or node
        row[:NUMBERS] = (
            node.length / total, math.log1p(node.length), node.linked / max(1, node.length), node.length / node.nodes, node.nodes,
            node.depth, place, siblings - place, siblings, len(node.children), same[id(node)], above.length / total,
            above.linked / max(1, above.length), same.get(id(above), 0))
        if node.tag in tags:
            row[NUMBERS + tags[node.tag]] = 1
        for token in node.tokens:
            row[NUMBERS + 2 * len(TAGS) + crc32(token.encode()) % TOKENS] = 1
        if node is not order[0]:
            inherited = rows[above.index]
            row[NUMBERS + len(TAGS) : NUMBERS + 2 * len(TAGS)] = np.maximum(
                inherited[NUMBERS : NUMBERS + len(TAGS)], inherited[NUMBERS + len(TAGS) : NUMBERS + 2 * len(TAGS)])
            row[-TOKENS:] = np.maximum(inherited[-TOKENS:], inherited[-2 * TOKENS : -TOKENS])
    return rows


def block_texts(node: Node) -> list[tuple[Node, str]]:
    """A block node's own texts, and its child blocks (with an empty text), in page order; white space is one space."""
    found: list[tuple[Node, str]] = []
    run: list[str] = []

    def end() -> None:
        text = " ".join("".join(run).split())
        if text:
            found.append((node, text))
        run.clear()

    stack = list(reversed(node.parts))
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            run.append(part)
        elif part.tag == "br":
            run.append(" ")
        elif part.tag in INLINE:
            stack += reversed(part.parts)
        elif part.tag not in SILENT:
            end()
            found.append((part, ""))
    end()
    return found
