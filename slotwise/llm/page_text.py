"""Main text of web pages by composite text density.

A page is parsed into a tree without the parts that never belong to an article
(scripts, menus, form controls, adverts). An element that is only marked as one,
by its class or as a form, stays if it holds most of the page's text: then it is
a wrapper around the article. Every node gets its characters per tag, lowered
for text in links. The node whose children have the highest sum of
densities is the heart of the article; what else is kept must be as dense as
the least dense node between it and the page's body, or be a heading or lie in
the same article element.
"""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

#: Elements that hold no text of an article.
NOISE_TAGS = frozenset("""script style noscript template head title nav footer aside button select option
    textarea input label iframe object svg canvas dialog menu audio video""".split())
#: Words in class, id or role that mark the same, whatever share of the page it is.
NOISE_WORDS = frozenset("""ad ads advert adverts advertisement advertising adbox sponsor sponsored promo promotion
    cookie cookies consent gdpr popup modal overlay newsletter subscribe subscription
    share sharing related recommended comment comments reply replies disqus""".split())
#: Words that mark a part of the layout, or describe the layout of a wrapper.
LAYOUT_WORDS = frozenset("""banner nav navbar navigation navigational menu breadcrumb breadcrumbs sidebar aside footer header
    masthead notice alert signup login social pagination pager search widget toolbar contentinfo complementary form""".split())
#: A class that begins so tells what the page has elsewhere, as in ``no-sidebar``.
ELSEWHERE = frozenset("no not has have with without hide show".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCK_TAGS = frozenset("""address article blockquote body center dd details div dl dt fieldset figcaption figure
    h1 h2 h3 h4 h5 h6 header hgroup hr html li main ol p pre section summary table tbody td tfoot th thead tr ul""".split())
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: Elements that a new one of the same group ends, and what keeps an outer one open.
ENDED_BY_NEXT = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
                 "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}


class Node:
    """An element, with the characters, tags, link characters and link tags below it."""

    __slots__ = ("tag", "parent", "parts", "noise", "layout", "depth", "article", "chars", "tags", "link_chars", "link_tags", "density")

    def __init__(self, tag: str, parent: Node | None, noise: bool = False, layout: bool = False):
        self.tag, self.parent, self.parts, self.noise, self.layout = tag, parent, [], noise, layout
        self.depth = parent.depth + 1 if parent is not None else 0
        self.article = tag in ("article", "main") or parent is not None and parent.article
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = 0.0

    def children(self) -> list[Node]:
        return [p for p in self.parts if isinstance(p, Node)]


def _marks(tag: str, attributes: list, within_article: bool) -> tuple[bool, bool]:
    """Whether an element is no part of an article, and whether it is marked as a part of the layout."""
    if tag in NOISE_TAGS:
        return True, False
    layout = tag == "form" or tag == "header" and not within_article
    if tag in ("html", "body", "article", "main"):
        return False, False
    for name, value in attributes:
        if name in ("class", "id", "role") and value:
            marks = set()
            for word in value.split():
                own = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", word).lower())
                if own and own[0] not in ELSEWHERE:
                    marks.update(own)
            if not NOISE_WORDS.isdisjoint(marks):
                return True, False
            layout = layout or bool(marks & LAYOUT_WORDS - ({"header"} if within_article else set()))
        elif name == "hidden" or name == "aria-hidden" and value == "true":
            return True, False
    return False, layout


class _Tree(HTMLParser):
    """Builds the tree in document order; all nodes are kept in ``nodes``, parents before children."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("#root", None)
        self.nodes, self.open = [self.root], {"#root": [self.root]}

    def _deepest(self, tags: set[str]) -> Node | None:
        """The innermost open element with one of the tags."""
        return max((self.open[t][-1] for t in tags if self.open.get(t)), key=lambda n: n.depth, default=None)

    def _close(self, tags: set[str], until: set[str]) -> None:
        """End the innermost open element with one of ``tags``, unless one of ``until`` lies within it."""
        node, limit = self._deepest(tags - until - {"#root"}), self._deepest(until)
        if node is None or limit is not None and limit.depth > node.depth:
            return
        while self.at is not node.parent:
            self.open[self.at.tag].pop()
            self.at = self.at.parent

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS:
            self._close({"p"}, {"article", "section", "div", "td", "th", "li", "body", "blockquote", "#root"})
        if tag in ENDED_BY_NEXT:
            ended, kept = ENDED_BY_NEXT[tag]
            for _ in ended:
                self._close(ended, kept)
        if tag in VOID_TAGS:
            self.at.parts.append(" " if tag == "br" else "")
            return
        new = Node(tag, self.at, *_marks(tag, attrs, self.at.article))
        self.at.parts.append(new)
        self.nodes.append(new)
        self.open.setdefault(tag, []).append(new)
        self.at = new

    def handle_endtag(self, tag):
        self._close({tag}, set() if tag in ("html", "body", "article", "main", "table") else {"article", "table"} - {tag})

    def handle_data(self, data):
        self.at.parts.append(data)


def _settle_noise(nodes: list[Node]) -> None:
    """Drop marked parts of the layout that hold no more than half of the page's text outside links, and all below what is dropped."""
    plain = dict.fromkeys(map(id, nodes), 0)
    for node in nodes:
        node.noise = node.noise or node.parent is not None and node.parent.noise
    for node in reversed(nodes):
        if not node.noise and node.tag != "a":
            plain[id(node)] += sum(len("".join(p.split())) for p in node.parts if isinstance(p, str))
            if node.parent:
                plain[id(node.parent)] += plain[id(node)]
    for node in nodes:
        node.noise = (node.noise or node.layout and 2 * plain[id(node)] <= plain[id(nodes[0])]
                      or node.parent is not None and node.parent.noise)


def _measure(nodes: list[Node]) -> None:
    """Fill in counts and densities, children before parents."""
    for node in reversed(nodes):
        if node.noise:
            continue
        node.chars += sum(len("".join(p.split())) for p in node.parts if isinstance(p, str))
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        if node.parent:
            node.parent.chars += node.chars
            node.parent.tags += node.tags + 1
            node.parent.link_chars += node.link_chars
            node.parent.link_tags += node.link_tags
    page = nodes[0]
    share = page.link_chars / max(page.chars, 1)
    for node in nodes:
        if node.chars and not node.noise:
            plain = max(node.chars - node.link_chars, 1)
            base = math.log(node.chars / plain * node.link_chars + share * node.chars + math.e)
            ratio = node.chars / max(node.link_chars, 1) * max(node.tags, 1) / max(node.link_tags, 1)
            node.density = node.chars / max(node.tags, 1) * math.log(max(ratio, 1)) / max(math.log(base), 0.05)


def _choose(nodes: list[Node]) -> list[Node]:
    """Subtrees that make up the article, in page order."""
    usable = [n for n in nodes if n.chars and not n.noise]
    if not usable:
        return []
    best = max(usable, key=lambda n: sum(c.density for c in n.children()) or n.density / 2)
    path, node = [], best
    while node:
        path.append(node)
        node = node.parent
    articles = [n for n in path if n.tag in ("article", "main")]
    if articles:
        return [articles[-1] if articles[-1].tag == "article" else articles[0]]
    threshold = min(n.density for n in path if n.tag not in ("html", "#root") or n is best)
    inner, chosen, waiting = set(map(id, path[1:])), [], [nodes[0]]
    while waiting:
        node = waiting.pop()
        if id(node) in inner:
            waiting.extend(reversed(node.children()))
        elif node is best or not node.noise and (node.density >= threshold or node.tag in HEADINGS):
            chosen.append(node)
    return chosen


def _blocks(node: Node, blocks: list[list[str]]) -> None:
    """Append the text below ``node``; a block element starts a new block and ends it."""
    stack = [(node, iter(node.parts))]
    blocks.append([])
    while stack:
        owner, parts = stack[-1]
        for part in parts:
            if isinstance(part, str):
                blocks[-1].append(part)
            elif not part.noise:
                if part.tag in BLOCK_TAGS:
                    blocks.append([])
                stack.append((part, iter(part.parts)))
                break
        else:
            stack.pop()
            if owner.tag in BLOCK_TAGS:
                blocks.append([])


def main_text(html: str | None) -> str:
    """The article's text: one line for each block, white space collapsed; empty if there is none."""
    if not html:
        return ""
    tree = _Tree()
    tree.feed(re.sub(r"<[A-Za-z/!][^<>]*\Z", "", html))
    tree.close()
    _settle_noise(tree.nodes)
    _measure(tree.nodes)
    blocks: list[list[str]] = []
    for node in _choose(tree.nodes):
        _blocks(node, blocks)
    lines = (" ".join("".join(b).split()) for b in blocks)
    return "\n".join(line for line in lines if line)


def extract(pages: DataFrame) -> DataFrame:
    """The main text of each row of ``pages``: page_id, url, text, n_chars. Null and empty pages give an empty text."""

    def compute(batches):
        for batch in batches:
            texts = [main_text(h) for h in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(texts, pa.string()),
                "n_chars": pa.array([len(t) for t in texts], pa.int64())})

    return pages.select("page_id", "url", "html").mapInArrow(compute, "page_id long, url string, text string, n_chars long")
