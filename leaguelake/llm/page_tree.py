"""HTML pages as trees of nodes with features for classification."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from math import log1p

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("head script style noscript template svg iframe object textarea select option title".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Blocks that end an open paragraph, and elements that end an open sibling of their kind.
CLOSES_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
CLOSES_SIBLING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
SCOPES = frozenset("ul ol dl table article section div body".split())

#: Tags and words of class, id and role attributes, by what they usually hold.
TOKENS = {
    "navigation": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toc skip tabs",
    "header": "header masthead topbar branding logo hero",
    "footer": "footer foot copyright legal colophon",
    "sidebar": "aside sidebar side rail widget related recommended trending popular more",
    "notice": "notice cookie cookies consent gdpr banner alert popup modal overlay newsletter subscribe paywall signup",
    "advert": "ad ads advert advertisement adverts sponsor sponsored promo promotion dfp adsense",
    "form": "form search login button input fieldset",
    "comments": "comment comments respond replies reply discussion disqus reactions",
    "share": "share sharing social follow tags meta byline",
    "content": "article main content post entry story body text prose page copy",
}
KINDS = {word: kind for kind, words in TOKENS.items() for word in words.split()}
split_tokens = re.compile(r"[^a-z]+|(?<=[a-z])(?=[A-Z])").split


class Node:
    __slots__ = ("tag", "parent", "kinds", "parts", "children", "tags", "chars", "linked", "stops", "words")

    def __init__(self, tag: str, parent: Node | None, kinds: frozenset[str]):
        self.tag, self.parent, self.kinds = tag, parent, kinds
        self.parts: list[str | Node] = []
        self.children: list[Node] = []


class PageTree(HTMLParser):
    """Block elements become nodes; inline elements and text belong to the node around them."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", None, frozenset())
        self.nodes = [self.root]
        self.hidden: list[str] = []
        self.links = 0
        self.linked: dict[int, int] = {}
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in HIDDEN:
            self.hidden.append(tag)
        elif tag == "body":
            self.hidden.clear()
        if self.hidden or tag in ("html", "body"):
            return
        if tag in ("br", "hr"):
            self.at.parts.append(" ")
        if tag in INLINE or tag in VOID:
            self.links += tag == "a"
            return
        if tag in CLOSES_PARAGRAPH:
            self._leave({"p"})
        if tag in CLOSES_SIBLING:
            self._leave(CLOSES_SIBLING[tag])
        named = " ".join(value for name, value in attrs if value and name in ("class", "id", "role"))
        kinds = frozenset(KINDS[t] for t in [tag, *split_tokens(named.lower())] if t in KINDS)
        node = Node(tag, self.at, kinds)
        self.at.parts.append(node)
        self.at.children.append(node)
        self.nodes.append(node)
        self.at, self.links = node, 0

    def _leave(self, tags: set[str]) -> None:
        """Closes the nearest open element of `tags`, unless a wider element began after it."""
        node = self.at
        while node.parent and node.tag not in tags and node.tag not in SCOPES:
            node = node.parent
        if node.tag in tags:
            self.at = node.parent or node

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            if tag in self.hidden:
                del self.hidden[self.hidden.index(tag) :]
            return
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag in INLINE or tag in VOID or tag in ("html", "body"):
            return
        node = self.at
        while node.parent and node.tag != tag:
            node = node.parent
        if node.parent:
            self.at, self.links = node.parent, 0

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.at.parts.append(data)
            if self.links:
                self.linked[id(self.at)] = self.linked.get(id(self.at), 0) + len(data.strip())

    def measure(self) -> None:
        """Sums over each subtree, children before parents."""
        for node in reversed(self.nodes):
            text = "".join(p for p in node.parts if isinstance(p, str))
            node.tags = 1 + sum(c.tags for c in node.children)
            node.words = text.count(" ") + sum(c.words for c in node.children)
            node.chars = len(text.strip()) + sum(c.chars for c in node.children)
            node.linked = self.linked.get(id(node), 0) + sum(c.linked for c in node.children)
            node.stops = sum(map(text.count, ".,;!?")) + sum(c.stops for c in node.children)

    def features(self) -> list[list[float]]:
        """For each node: subtree density, attribute tokens of its own and of the elements around
        it, depth, and how it compares with its siblings."""
        self.measure()
        total = max(1, self.root.chars)
        depth: dict[int, int] = {}
        around: dict[int, frozenset[str]] = {}
        alike = {id(node): Counter(child.tag for child in node.children) for node in self.nodes}
        rows = []
        for node in self.nodes:
            up = node.parent
            depth[id(node)] = depth[id(up)] + 1 if up else 0
            above = around[id(up)] if up else frozenset()
            around[id(node)] = above | node.kinds
            siblings = up.children if up else [node]
            rows.append([
                log1p(node.chars), node.chars / node.tags, node.linked / max(1, node.chars), node.stops / max(1, node.words + 1),
                node.chars / total, depth[id(node)], len(siblings), node.chars / max(1, up.chars if up else node.chars),
                alike[id(up)][node.tag] if up else 1,
                node.tag == "p", node.tag in ("h1", "h2", "h3", "h4"), node.tag in ("ul", "ol", "li"),
                *(kind in node.kinds for kind in TOKENS), *(kind in above for kind in TOKENS),
            ])
        return rows


def text_of(root: Node, kept: set[int]) -> str:
    """Text of the kept nodes (by id) in page order, white space as single blanks."""
    pieces: list[str] = []
    stack: list[str | tuple[Node, int]] = [(root, 0)]
    while stack:
        node, at = stack.pop()
        if at < len(node.parts):
            stack.append((node, at + 1))
            part = node.parts[at]
            if isinstance(part, Node):
                pieces.append(" ")
                stack.append((part, 0))
            elif id(node) in kept:
                pieces.append(part)
        else:
            pieces.append(" ")
    return " ".join("".join(pieces).split())
