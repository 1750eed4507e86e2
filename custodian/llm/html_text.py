"""Main text of web pages by composite text density.

A page becomes a tree.  Each node's density is its characters per tag, lowered
where links hold much of the text.  The subtree whose children have the largest
sum of densities is the article; the lowest density on its path to the body is the
threshold for further parts of it (Sun, Song and Liao, SIGIR 2011).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodian.llm.tables import corpus_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark
    q rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split())
#: Elements that never hold article text.
NOISE = frozenset("""head title script style noscript template nav footer aside button select textarea input
    iframe object svg canvas audio video menu dialog""".split())
#: Words in class, id or role that name page furniture.
FURNITURE = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    contentinfo cookie cookies discussion disqus footer form gdpr masthead menu modal nav navbar navigation newsletter
    notice popup promo promoted related replies respond search share sharing sidebar social sponsor sponsored
    subscribe toolbar widget""".split())
#: Of these, words that also name an article's subject, and the words that show they don't.
AMBIGUOUS = frozenset("notice promoted related search share social".split())
PARTS = FURNITURE | frozenset("""area article articles bar block box btn button buttons container content field group
    icon icons input inner items item left links list media module more panel posts right section site stories this top
    bottom tools wrap wrapper""".split())
COMMENTS = frozenset("comment comments discussion disqus replies respond".split())
ARTICLE = frozenset(("article", "main"))
#: Elements that end when one of the same group begins beside them.
SIBLINGS = {t: g for g in (("li",), ("dt", "dd"), ("tr",), ("td", "th"), ("option",)) for t in g}
CONTAINERS = frozenset("ul ol dl table body".split())


class Node:
    __slots__ = ("tag", "parent", "parts", "noise", "names", "lost", "plain", "outside", "titles",
                 "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, tag: str, parent: Node | None, noise: bool, names: frozenset[str] = frozenset()):
        self.tag, self.parent, self.noise, self.names = tag, parent, noise or bool(names), names
        self.lost = noise or parent is not None and parent.lost
        self.plain = self.outside = self.titles = 0
        self.parts: list[Node | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0

    def children(self) -> Iterator[Node]:
        return (p for p in self.parts if isinstance(p, Node) and not p.noise)


class PageTree(HTMLParser):
    """Builds the tree; unclosed and stray tags are repaired as browsers do."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("body", None, False)
        self.nodes = [self.root]
        self.feed(html)
        self.close()

    def _close_to(self, tags: tuple[str, ...], until: frozenset[str]) -> None:
        node = self.at
        while node.parent and node.tag not in until:
            if node.tag in tags:
                self.at = node.parent
                return
            node = node.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if tag not in INLINE:
            self._close_to(("p",), CONTAINERS)
        if tag in SIBLINGS:
            self._close_to(SIBLINGS[tag], CONTAINERS)
        self.at.parts.append(node := Node(tag, self.at, *self._noise(tag, attrs)))
        self.nodes.append(node)
        if tag not in VOID:
            self.at = node

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def _noise(self, tag: str, attrs: list[tuple[str, str | None]]) -> tuple[bool, frozenset[str]]:
        """Whether an element never holds article text, and the names that make it likely furniture."""
        named = set()
        for name in (n for k, v in attrs if v and k in ("class", "id", "role") for n in v.split()):
            words = set(re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", name).lower())) - {""}
            named |= words if words <= PARTS else words - AMBIGUOUS  # share-buttons, but not share-price
        if tag in NOISE or tag == "article" and not named.isdisjoint(("comment", "comments")):
            return True, frozenset()
        if tag == "header" or "header" in named:
            outside = not self._within_article()
            return tag == "header" and outside, frozenset(("header",) if outside else ())
        return False, frozenset() if tag in ARTICLE else FURNITURE & (named | {tag})

    def _within_article(self) -> bool:
        node = self.at
        while node and node.tag not in ARTICLE:
            node = node.parent
        return node is not None

    def handle_endtag(self, tag: str) -> None:
        self._close_to((tag,), frozenset(("table",)) if tag in INLINE else frozenset())

    def handle_data(self, data: str) -> None:
        self.at.parts.append(data)


def _keep_wrappers(tree: PageTree) -> None:
    """Furniture stays in the page where it encloses the longest article or most of the unlinked text."""
    root = tree.root
    for node in reversed(tree.nodes):
        if not node.lost:
            own = sum(len(p) - p.count(" ") for p in node.parts if isinstance(p, str) and not p.isspace())
            node.plain, node.outside = node.plain + own, node.outside + own
        node.titles += node.tag == "h1"
        if up := node.parent:
            up.titles += node.titles
            if node.tag != "a":
                up.plain += node.plain
                up.outside += 0 if node.noise else node.outside
    articles = [n for n in tree.nodes if n.tag in ARTICLE and not n.lost]
    node = max(articles, key=lambda n: n.plain, default=None)
    if node and node.plain > root.outside:
        while node:
            node.noise, node = False, node.parent
    titled = any(n.titles for n in articles)
    for node in tree.nodes:
        # Long reader comments below a title are no article, nor is anything beside an article with a title.
        if node.names and not node.lost and 2 * node.plain > root.plain and \
                (node.titles == root.titles or not titled and node.names.isdisjoint(COMMENTS)):
            node.noise = False


def _weigh(tree: PageTree) -> None:
    """Set every node's counts, density and sum of its children's densities."""
    for node in reversed(tree.nodes):
        if node.noise:
            continue
        node.chars += sum(len(p) - p.count(" ") for p in node.parts if isinstance(p, str))
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
        if up := node.parent:
            up.chars += node.chars
            up.tags += node.tags + 1
            up.link_chars += node.link_chars
            up.link_tags += node.link_tags
    page = tree.root.link_chars / max(tree.root.chars, 1)
    for node in reversed(tree.nodes):
        if node.noise or not node.chars:
            continue
        plain, tags = max(node.chars - node.link_chars, 1), max(node.tags, 1)
        links = node.chars / plain * node.link_chars + page * node.chars
        freedom = node.chars / max(node.link_chars, 1) * tags / max(node.link_tags, 1)
        node.density = node.chars / tags * log(1 + freedom) / log(1 + log(links + e))
        if node.parent and node.tag not in INLINE:  # bold words don't make a paragraph an article
            node.parent.total += node.density


def _largest(node: Node) -> Node:
    """The subtree below `node`, itself included, with the largest sum; the outermost of equals."""
    best, stack = node, [node]
    while stack:
        at = stack.pop()
        if at.total > best.total:
            best = at
        stack.extend(at.children())
    return best


def _plain(part: Node | str) -> int:
    """Characters outside links; none in parts that are mostly links.

    A single block, such as a line with the author's linked name, may hold more of them.
    """
    if isinstance(part, str):
        return 0 if part.isspace() else len(part) - part.count(" ")
    if part.noise:
        return 0
    block = all(c.tag in INLINE for c in part.children())
    return part.chars - part.link_chars if part.link_chars <= part.chars * (0.8 if block else 0.5) else 0


def _outermost(node: Node) -> Node:
    """Climbs from the densest subtree as long as what stands beside it holds more text than links.

    Density grows with size, so short sections, leads and last lines beside a long one
    would not reach a threshold that comes from it.
    """
    while up := node.parent:
        beside = [p for p in up.parts if p is not node]
        links = sum(p.link_chars for p in beside if isinstance(p, Node) and not p.noise)
        if links > sum(map(_plain, beside)):
            break
        node = up
    return node


def _article(tree: PageTree) -> list[Node | str]:
    """The nodes that together hold the main text, in page order."""
    best = node = _largest(tree.root)
    threshold = best.density
    path = set()
    while node:
        threshold = min(threshold, node.density)
        path.add(node)
        node = node.parent
    top = _outermost(best)
    found: list[Node | str] = []
    stack: list[tuple[Node | str, bool]] = [(tree.root, False)]
    while stack:
        node, within = stack.pop()
        if isinstance(node, str):
            if not node.isspace() and (within or _plain(node) >= threshold):
                found.append(node)
        elif node.noise:
            continue
        elif node is best or node.tag == "h1" or within and node not in path and _plain(node):
            found.append(node)
        elif node in path:
            stack.extend((p, within or node is top) for p in reversed(node.parts))
        elif node.density >= threshold:
            if all(c.tag in INLINE for c in node.children()):
                found.append(node)
            else:
                stack.extend((p, False) for p in reversed(node.parts))
    return found


def _blocks(node: Node | str) -> Iterator[str]:
    """Text of each block, with white space as single spaces."""
    text: list[str] = []
    stack: list[Node | str | None] = [node]
    while stack:
        at = stack.pop()
        if isinstance(at, str):
            text.append(at)
        elif at is None:
            yield " ".join("".join(text).split())
            text = []
        elif at.tag == "br":
            text.append(" ")
        elif not at.noise:
            inner = reversed(at.parts)
            stack.extend(inner if at.tag in INLINE else (None, *inner, None))
    yield " ".join("".join(text).split())


def main_text(html: str | None) -> str:
    """The article of a page, its blocks joined by line breaks; empty if there is none."""
    tree = PageTree(html or "")
    _keep_wrappers(tree)
    _weigh(tree)
    return "\n".join(b for node in _article(tree) for b in _blocks(node) if b)


def extract_pages(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text, n_chars (code points).

    The text leaves out menus, headers, footers, sidebars, notices, adverts, forms,
    scripts, styles and reader comments, but not an article that a form or an element
    named like one of these encloses.  NULL, empty or textless pages give an
    empty text; repeated rows keep their number and other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h.as_py()) for h in batch["html"]], pa.string())
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], texts], ["page_id", "url", "text"])

    rows = pages.select("page_id", "url", "html")
    schema = rows.schema[:2].add("text", "string")
    return rows.mapInArrow(run, schema).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every row of `pages`."""
    return extract_pages(corpus_table(spark, root, "pages"))
