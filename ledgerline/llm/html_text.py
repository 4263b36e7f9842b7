"""The main text of web pages by composite text density.

Every element of a page gets a density: its characters per tag, lowered where
many of them belong to links. The element whose children have the largest sum
of densities holds the main text. Beside the way from the body down to it, what
is at least as dense as the sparsest element of that way is kept as well.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that run on with the text around them; all others are blocks.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that never hold main text.
SKIPPED = frozenset("head script style noscript template nav footer aside button select textarea iframe object svg canvas dialog menu".split())
#: Words in class names, ids and roles that mark such parts of a page, unless these wrap its main text. So do forms.
SKIPPED_WORDS = frozenset(
    "banner breadcrumb breadcrumbs copyright footer masthead menu nav navbar navigation newsletter notice popup promo promoted "
    "related share sharing sidebar social sponsored subscribe widget".split()
)
#: Words that mark what is never main text, however long it is.
NEVER_WORDS = frozenset("ad ads advert advertisement adverts comment comments cookie cookies disqus replies reply".split())
#: Names with these words tell about a page or post: ``no-sidebar``, ``category-social``, ``comments-open``.
TELLING_WORDS = frozenset("category closed has is no not open tag with without".split())
#: Elements that are nested deeper belong to the last one above.
DEPTH = 512
#: An opening tag ends an open element of these names, up to the nearest container.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = frozenset("html body div section article main ul ol dl table blockquote td th".split())


@dataclass(eq=False)
class Node:
    name: str
    parent: Node | None
    depth: int = 0
    skipped: bool = False
    marked: bool = False
    parts: list[Node | str] = field(default_factory=list)
    own: int = 0
    held: int = 0
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0


class _Tree(HTMLParser):
    """Elements and texts in page order; missing end tags are made up for."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", None)
        self.nodes = [self.root]
        self.open: Counter[str] = Counter()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Sections like ``<![if x]>`` are comments to a browser."""
        return self.parse_bogus_comment(i, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            self._leave({"head"}, CONTAINERS)
            return
        ends = CLOSES.get(tag, frozenset()) if tag in INLINE or tag in CLOSES else {"p"}
        if ends and tag not in VOID:
            self._leave(ends, CONTAINERS - ends)
        named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
        parts = [set(re.split("[^a-z0-9]+", name)) for name in named.split()]
        marks = set().union(*(p for p in parts if TELLING_WORDS.isdisjoint(p)))
        page_header = tag == "header" and not self.open["article"] and not self.open["main"]
        skipped = self.at.skipped or tag in SKIPPED or page_header or not NEVER_WORDS.isdisjoint(marks)
        node = Node(tag, self.at, self.at.depth + 1, skipped, tag == "form" or not SKIPPED_WORDS.isdisjoint(marks))
        self.at.parts.append(node)
        self.nodes.append(node)
        if tag not in VOID and node.depth < DEPTH:
            self.at = node
            self.open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in ("html", "body"):
            self._leave({tag}, CONTAINERS - {tag} if tag in INLINE or tag == "p" else frozenset())

    def handle_data(self, data: str) -> None:
        self.at.parts.append(data)

    def _leave(self, wanted: frozenset[str] | set[str], stops: frozenset[str] | set[str]) -> None:
        """Close the nearest open element that is wanted, with all inside it."""
        if not any(self.open[name] for name in wanted):
            return
        node = self.at
        while node.parent is not None and node.name not in wanted and node.name not in stops:
            node = node.parent
        if node.parent is not None and node.name in wanted:
            while self.at is not node.parent:
                self.open[self.at.name] -= 1
                self.at = self.at.parent


def _skip_marked(nodes: list[Node]) -> None:
    """Skip the marked elements, except those around the page's first article
    or main element or, on a page without one, around most of its text."""
    for node in reversed(nodes):
        if not node.skipped:
            node.own = sum(len("".join(p.split())) for p in node.parts if isinstance(p, str))
            node.held += node.own
            if node.parent is not None:
                node.parent.held += node.held
    at = next((n for n in nodes if n.name in ("article", "main") and not n.skipped), None)
    around = set()
    while at is not None:
        around.add(at)
        at = at.parent
    for node in nodes:
        wraps = node in around if around else 2 * node.held > nodes[0].held
        node.skipped |= (node.parent is not None and node.parent.skipped) or (node.marked and not wraps)


def _measure(nodes: list[Node]) -> None:
    """Fill in the counts and densities; ``nodes`` has parents before children."""
    for node in reversed(nodes):
        if node.skipped:
            continue
        node.chars += node.own
        if node.name == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        if node.parent is not None:
            node.parent.chars += node.chars
            node.parent.tags += node.tags + 1
            node.parent.link_chars += node.link_chars
            node.parent.link_tags += node.link_tags
    whole = nodes[0]
    page_share = whole.link_chars / max(whole.chars, 1)
    for node in nodes:
        if node.skipped or not node.chars:
            continue
        per_tag = node.chars / max(node.tags, 1)
        plain = node.chars - node.link_chars
        base = math.log(node.chars / max(plain, 1) * node.link_chars + page_share * node.chars + math.e)
        spread = node.chars / max(node.link_chars, 1) * max(node.tags, 1) / max(node.link_tags, 1)
        node.density = per_tag * max(math.log(spread + 1), 0.0) / math.log(base + 1)
        if node.parent is not None and node.name not in INLINE:
            node.parent.density_sum += node.density


def _blocks(root: Node, way: set[Node], top: Node, least: float) -> list[str]:
    """The texts of the blocks that are kept: all inside of ``top``, and next
    to the way from the root to it, what is at least as dense as ``least``. A
    block begins and ends with every element that is not inline."""
    out: list[list[str]] = [[]]
    stack: list[tuple[Node | str | None, bool]] = [(root, False)]
    while stack:
        x, inside = stack.pop()
        if x is None:
            out.append([])
        elif isinstance(x, str):
            out[-1].append(x)
        elif x.name == "br":
            out[-1].append(" ")
        elif not x.skipped and (inside or x in way or x.name in INLINE or x.density >= least):
            inner = [(part, inside or x not in way or x is top) for part in reversed(x.parts)]
            stack += inner if x.name in INLINE else [(None, False), *inner, (None, False)]
    return [t for b in out if (t := " ".join("".join(b).split()))]


def main_text(html: str | None) -> str:
    """The article of a page; empty for null, empty or textless pages.

    Where the densest element lies in an article or main element, that whole
    element counts as found. White space inside a block becomes one space, and
    blocks are joined in page order by one space.
    """
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    _skip_marked(tree.nodes)
    _measure(tree.nodes)
    best = top = max(tree.nodes, key=lambda n: n.density_sum)  # the outermost of equals
    way = [best]
    while way[-1].parent is not None:
        way.append(way[-1].parent)
        if way[-1].name in ("article", "main"):
            top = way[-1]
    return " ".join(_blocks(tree.root, set(way), top, min(n.density for n in way)))


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """One row per page: id, url, text and n_chars (its code points)."""

    @F.pandas_udf("string")
    def extracted(html: pd.Series) -> pd.Series:
        return html.map(main_text)

    texts = pages.select(pages[id_column], pages[url_column], extracted(pages[html_column]).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
