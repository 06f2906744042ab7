"""Main-text extraction from web pages by tree scoring.

Each paragraph earns points for its length and commas and passes them to its ancestors, less with
every level. A container's points are discounted by the share of its text that sits in links. The
best container is the article; neighbours that carry article text are kept with it. Parts that a
page names as something else (navigation, adverts, notices, forms, reader comments) don't count. Names
also describe layouts and topics, so a part that has an article or most of the page's points is only
scored lower for its name.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Elements whose content is never article text.
SKIPPED_TAGS = frozenset("aside dialog footer form head menu nav title".split())
#: The same for elements that may stand inside a sentence, which goes on after them.
SKIPPED_PHRASES = frozenset(
    "button canvas datalist iframe noscript object option script select style svg template textarea".split()
)
#: Elements that flow inside a block and don't break its text.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
#: Elements without content.
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that may stand in a page's head; any other one ends it.
HEAD_TAGS = frozenset("base basefont bgsound head link meta noframes noscript script style template title".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that hold running text.
TEXT_TAGS = HEADINGS | frozenset("p pre blockquote li dd dt td th figcaption caption ul ol dl table figure".split())
#: Open elements that a start tag closes, up to the nearest listed boundary.
CLOSED_BY = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
#: Words in class names and ids, and values of role, that mark parts around an article.
OTHER_PARTS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent "
    "contentinfo complementary cookie cookies copyright dialog discussion disqus footer form gdpr header login "
    "masthead menu modal nav navbar navigation newsletter notice notification pager pagination popup promo promoted "
    "promotion recommended related replies respond search share sharing shoutbox sidebar signup social sponsor "
    "sponsored subscribe subscription toolbar widget widgets".split()
)
#: Factor on a paragraph's points for each part with such a name around it that isn't removed.
NAMED_SCORE = 0.2
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


class _Node:
    __slots__ = ("blocks", "children", "linked", "length", "named", "names", "order", "parent", "points", "skipped", "tag")

    def __init__(self, tag: str, parent: _Node | None, order: int, skipped: bool):
        self.tag, self.parent, self.order, self.skipped = tag, parent, order, skipped
        self.named = False  # by its own attributes, as another part than the article
        self.names = 0  # such elements from here upwards
        self.points = 0.0
        self.length = self.linked = 0
        self.children: list[_Node] = []
        self.blocks: list[tuple[int, str]] = []


def _is_hidden(attrs: list[tuple[str, str | None]]) -> bool:
    return any(key == "hidden" or key == "style" and value and _HIDDEN.search(value) for key, value in attrs)


def _names_other_part(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    """True if an element's names say that it isn't part of the article."""
    for key, value in attrs:
        if value and key in ("class", "id", "role") and tag not in ("html", "body", "main"):
            for name in value.split():
                words = [w.lower() for w in _NAME_WORD.findall(name)]
                if words and words[0] not in ("has", "no", "with", "without") and not OTHER_PARTS.isdisjoint(words):
                    return True
    return False


class _PageTree(HTMLParser):
    """Builds the tree of block elements, with the text blocks of each."""

    def __init__(self, by_name: bool):
        super().__init__(convert_charrefs=True)
        self.by_name = by_name
        self.root = self.at = _Node("", None, 0, False)
        self.nodes = [self.root]
        self.count = 0
        self.text: list[str] = []
        self.text_linked = 0
        self.link: _Node | None = None
        self.muted: list[str] = []

    def end_block(self) -> None:
        """Close the running text block and add it to the element it stands in."""
        if self.text:
            text = " ".join("".join(self.text).split())
            if text and not self.at.skipped:
                self.count += 1
                self.at.blocks.append((self.count, text))
                self.at.length += len(text)
                self.at.linked += min(self.text_linked, len(text))
            self.text, self.text_linked = [], 0

    def close_to(self, node: _Node) -> None:
        self.end_block()
        while self.at is not node:
            if self.link is self.at:
                self.link = None
            self.at = self.at.parent
        if self.link is node:
            self.link = None
        self.at = node.parent or node

    def close_open(self, tags: set[str], stop: set[str]) -> None:
        node = self.at
        while node.parent and node.tag not in stop:
            if node.tag in tags:
                self.close_to(node)
                return
            node = node.parent

    def leave_head(self) -> None:
        """Close a head that is still open: its end tag may be left out."""
        for node in (self.at, self.at.parent):
            if node and node.tag == "head":
                self.close_to(node)
                return

    def handle_starttag(self, tag, attrs):
        if tag not in HEAD_TAGS and not self.muted:
            self.leave_head()
        if tag == "br":
            self.text.append(" ")
        if tag in VOID_TAGS and tag != "hr":
            return
        if self.muted or tag in SKIPPED_PHRASES or tag in INLINE_TAGS and self.unwanted(tag, attrs):
            self.muted.append(tag)
            return
        if tag == "a":
            self.link = self.at
        if tag in INLINE_TAGS:
            return
        self.end_block()
        self.close_open({"p", *HEADINGS} if tag in HEADINGS else {"p"}, {"table"})
        if tag in CLOSED_BY:
            self.close_open(*CLOSED_BY[tag])
        if tag != "hr":
            self.count += 1
            self.at = _Node(tag, self.at, self.count, self.at.skipped or self.unwanted(tag, attrs))
            self.at.named = self.named(tag, attrs)
            self.at.parent.children.append(self.at)
            self.nodes.append(self.at)

    def unwanted(self, tag: str, attrs) -> bool:
        if tag in SKIPPED_TAGS or tag == "header" and not self.inside("article", "main"):
            return True
        return self.by_name and _is_hidden(attrs)

    def named(self, tag: str, attrs) -> bool:
        return self.by_name and _names_other_part(tag, attrs)

    def inside(self, *tags: str) -> bool:
        node = self.at
        while node and node.tag not in tags:
            node = node.parent
        return node is not None

    def handle_endtag(self, tag):
        if self.muted:
            while tag in self.muted:
                if self.muted.pop() == tag:
                    return
            if tag in INLINE_TAGS:
                return
            self.muted = []  # it was never closed and ends with the element around it
        if tag == "a":
            self.link = None
        if tag in INLINE_TAGS:
            return
        node = self.at
        while node.parent and node.tag != tag:
            node = node.parent
        if node.parent:
            self.close_to(node)
        elif tag == "p":
            self.end_block()

    def handle_data(self, data):
        if self.at.tag == "head" and not self.muted and data.strip():
            self.leave_head()
        if not self.at.skipped and not self.muted:
            self.text.append(data)
            if self.link is not None:
                self.text_linked += len(data)


def _block_points(node: _Node) -> float:
    return sum(1 + text.count(",") + min(len(text) / 100, 3) for _, text in node.blocks) if node.tag not in HEADINGS else 0.0


def _keep_titles(tree: _PageTree) -> None:
    """Forget the names of main headings in an article, and of boxes that hold nothing else, such as a banner."""
    for node in tree.nodes:
        up = node
        while up is not None and up.tag not in ("article", "main"):
            up = up.parent
        if node.tag == "h1" and up is not None:
            node.named = False
            while node.parent is not up and len(node.parent.children) == 1 and not node.parent.blocks:
                node = node.parent
                node.named = False


def _remove_named(tree: _PageTree) -> None:
    """Take out the parts that are named as something else, unless they have an article or most of the page's points.

    Points alone don't save a part of a page that marks its article elsewhere.
    """
    if not any(node.named for node in tree.nodes):
        return
    points = {node: _block_points(node) for node in tree.nodes}
    inside: dict[_Node | None, tuple[bool, bool]] = {None: (False, False)}
    marked = False
    for node in tree.nodes:
        article, named = inside[node.parent]
        inside[node] = article, named = article or node.tag in ("article", "main"), named or node.named
        marked |= article and not named and points[node] > 0
    articles = {node for node in tree.nodes if node.tag in ("article", "main") and not node.skipped}
    for node in reversed(tree.nodes):
        if node.parent is not None:
            points[node.parent] += points[node]
            if node in articles:
                articles.add(node.parent)
    for node in tree.nodes:
        if node.parent is not None:
            node.names = node.parent.names + node.named
            most = not marked and 2 * points[node] > points[tree.root]
            if node.parent.skipped or node.named and node not in articles and not most:
                node.skipped, node.blocks, node.length, node.linked = True, [], 0, 0


def _pass_points(tree: _PageTree) -> None:
    """Give each paragraph's points to its ancestors and sum text and link lengths upwards."""
    for node in tree.nodes:
        if node.blocks and node.tag not in HEADINGS:
            up = node.parent if node.tag in TEXT_TAGS and node.parent else node
            points = _block_points(node) * NAMED_SCORE**node.names
            share = 1.0
            while up is not None and share > 0.1:
                up.points += points * share
                up, share = up.parent, share / 2
    for node in reversed(tree.nodes):
        if node.parent is not None:
            node.parent.length += node.length
            node.parent.linked += node.linked


def _link_density(node: _Node) -> float:
    return node.linked / node.length if node.length else 0.0


def _score(node: _Node) -> float:
    return node.points * (1 - _link_density(node))


def _blocks(node: _Node, path: set[_Node]) -> Iterator[tuple[int, str]]:
    """Blocks of an element without the named parts in it that aren't on the path to the best container."""
    stack = [node]
    while stack:
        node = stack.pop()
        yield from node.blocks
        stack.extend(child for child in node.children if not child.named or child in path)


def _article(tree: _PageTree) -> list[tuple[int, str]]:
    _keep_titles(tree)
    _remove_named(tree)
    _pass_points(tree)
    scored = [(_score(node), -node.order, node) for node in tree.nodes if not node.skipped]
    best = max(scored, key=lambda x: x[:2])
    top, best = best[0], best[2]
    names, path = best.names, set()
    node = best
    while node is not None:
        path.add(node)
        node = node.parent
    node = best
    while node is not None:  # a page that marks its article says where it begins and ends
        if node.tag in ("article", "main"):
            best = node
            break
        node = node.parent
    kept = [best]
    for other in best.parent.children if best.parent else ():
        if other is not best and other.length and other.names <= names and _link_density(other) < 0.33:
            if other.tag in TEXT_TAGS or _score(other) / NAMED_SCORE**other.names >= 0.2 * top / NAMED_SCORE**names:
                kept.append(other)
    found = [block for node in kept for block in _blocks(node, path)]
    if best.parent and best.parent.tag not in ("", "html", "body"):
        found += best.parent.blocks
    return sorted(found)


def extract_main_text(html: str | None) -> str:
    """The article of one page: its blocks in page order, joined by an empty line.

    White space inside a block becomes one space. Missing or empty pages, and pages without text
    outside navigation and the like, give ''. If names alone would leave a page empty, they are
    ignored and only the elements' kinds count.
    """
    for by_name in (True, False):
        if not html:
            return ""
        tree = _PageTree(by_name)
        tree.feed(html)
        tree.close()
        tree.end_block()
        if blocks := _article(tree):
            return "\n\n".join(text for _, text in blocks)
    return ""


@F.pandas_udf(StringType())
def _main_texts(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for html in pages:
        yield html.map(extract_main_text, na_action=None)


def main_text(html: str | Column) -> Column:
    """Column of article texts for a column of HTML; null and empty pages give ''."""
    return _main_texts(F.col(html) if isinstance(html, str) else html)


def extract_pages(pages: DataFrame) -> DataFrame:
    """Article text and its length in code points for each page; every row of ``pages`` gives one row.

    Reads page_id, url and html and ignores other columns. Repeated rows stay repeated.
    """
    return pages.select("page_id", "url", main_text("html").alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))
