"""Extract the main text of web pages by composite text density."""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|iframe|svg|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*(?:\"[^\"]*\"|'[^']*')?)*+)>"  # quotes count only after an equals sign
    r"|<[/!?][^>]*>?"
    r"|(<?[^<]*)", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold the article's text.
BOILERPLATE = frozenset("aside button dialog footer head menu nav select".split())
#: Elements that rarely hold it. Like marked ones, they are left out unless most of the page's text stands in them.
DOUBTFUL = frozenset(("fieldset", "form"))
#: Words in a class, id or role that mark menus, adverts, notices and comments.
MARKS = re.compile(
    r"(?:^|(?<=[\s_-]))(?:ads?|advert\w*|banner|breadcrumbs?|comments?|commentlist|consent|cookies?|copyright|disqus|footer|masthead|menu|modal|nav\w*"
    r"|newsletter|notices?|pager|pagination|popup|promo\w*|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?=$|[\s_-])", re.I)
#: Those of them that mark what readers wrote, which is never the article.
COMMENTS = frozenset("comment comments commentlist disqus replies respond".split())
#: A start tag in the first column ends an open element of the second.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


class _Node:
    __slots__ = ("tag", "parent", "children", "skip", "chars", "tags", "link_chars", "link_tags", "pieces", "density", "marks")

    def __init__(self, tag: str, parent: _Node | None, skip: bool, marks: frozenset[str] = frozenset()):
        self.tag, self.parent, self.skip, self.marks = tag, parent, skip, marks
        self.children: list[_Node] = []
        self.pieces: list[int] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = 0.0


def _parse(page: str) -> tuple[list[_Node], list[tuple[int, str]]]:
    """The page's elements in page order (the first is the body), and its text pieces with the number of their block."""
    body = node = _Node("body", None, False)
    nodes, pieces, block = [body], [], 0
    for m in _TOKEN.finditer(page):
        tag, text = m[3], m[5]
        if text:
            if node.tag == "head" and text.strip():
                node = node.parent
            if not node.skip:
                node.pieces.append(len(pieces))
                pieces.append((block, html.unescape(text)))
            continue
        if not tag:
            continue
        tag = tag.lower()
        block += tag in BLOCKS
        if m[2]:
            at = node
            while at is not body and at.tag != tag:
                at = at.parent
            node = at.parent if at is not body else node
            continue
        if node.tag == "head" and tag not in ("base", "link", "meta"):  # its end tag may be left out
            node = node.parent
        if tag in ("html", "body"):
            continue
        if tag in VOID:
            if tag == "br" and not node.skip:
                pieces.append((block, " "))
                node.pieces.append(len(pieces) - 1)
            continue
        ends = {"p"} if tag in BLOCKS else set()
        if ends or tag in _ENDS:
            at, ends = node, ends | _ENDS.get(tag, set())
            while at is not body and at.tag not in ends and (at.tag not in BLOCKS):
                at = at.parent
            while at is not body and at.tag in ends:
                node = at = at.parent
        marks = "" if tag in ("article", "main") else " ".join(next(filter(None, x), "") for x in _NAMES.findall(m[4])) if "=" in m[4] else ""
        at = node
        while tag == "header" and at is not body and at.tag not in ("article", "main"):
            at = at.parent
        skip = node.skip or tag in BOILERPLATE or tag == "header" and at is body
        found = {m.lower() for m in MARKS.findall(marks)} if marks else set()
        child = _Node(tag, node, skip, frozenset(found | {tag} & DOUBTFUL))
        node.children.append(child)
        nodes.append(child)
        if not m[4].endswith("/") or tag in BLOCKS:
            node = child
    return nodes, pieces


def _leave_out(nodes: list[_Node]) -> None:
    """Take the text out of marked and doubtful elements, but not where a mark covers most of the page's unlinked text.

    Page builders mark every block of an article alike, so the elements with one mark
    count together. Those inside others with the same mark count apart from them.
    Readers' comments are left out however long they are, unless the page has nothing else.
    """
    if not any(n.marks for n in nodes):
        return
    inside: dict[_Node, bool] = {}
    for n in nodes:
        inside[n] = bool(n.marks & COMMENTS) or bool(n.parent and inside[n.parent])
    if any(n.chars and not inside[n] and n.tag != "a" for n in nodes):
        for n in nodes:
            if inside[n]:
                n.skip, n.pieces, n.chars = True, [], 0
    plain = {}
    for n in reversed(nodes):  # children before parents
        plain[n] = 0 if n.tag == "a" else n.chars + sum(plain[c] for c in n.children)
    depths: dict[_Node, dict[str, int]] = {}
    covered: Counter = Counter()
    for n in nodes:
        around = depths[n.parent] if n.parent else {}
        depths[n] = around | {m: around.get(m, 0) + 1 for m in n.marks} if n.marks else around
        for m in n.marks:
            covered[m, depths[n][m]] += plain[n]
    for n in nodes:
        n.skip = n.skip or bool(n.parent and n.parent.skip) or any(2 * covered[m, depths[n][m]] <= plain[nodes[0]] for m in n.marks)
        if n.skip:
            n.pieces, n.chars = [], 0


def _measure(nodes: list[_Node], pieces: list[tuple[int, str]]) -> None:
    """Characters per tag of every element, adjusted for how much of it is links."""
    for node in nodes:
        node.chars = sum(len(pieces[i][1].strip()) for i in node.pieces)
    _leave_out(nodes)
    for node in reversed(nodes):  # children before parents
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
        if node.parent:
            p = node.parent
            p.chars += node.chars
            p.tags += node.tags + 1
            p.link_chars += node.link_chars
            p.link_tags += node.link_tags
    body = nodes[0]
    linked = body.link_chars / max(body.chars, 1)
    for n in nodes:
        if n.chars:
            plain, links = max(n.chars - n.link_chars, 1), max(n.link_chars, 1)
            tags, link_tags = max(n.tags, 1), max(n.link_tags, 1)
            base = math.log(n.chars / plain * links + linked * n.chars + math.e)
            n.density = n.chars / tags * max(math.log(n.chars / links * tags / link_tags), 0.0) / math.log(base)


def main_text(page: str | None) -> str:
    """The article of a page, one line per block.

    The element whose children's densities have the largest sum holds the article.
    Its surroundings belong to it where they are at least as dense as the thinnest
    element on the way from it to the body. Where the page itself marks the
    surrounding article, all of that is taken.
    """
    nodes, pieces = _parse(page or "")
    _measure(nodes, pieces)
    best = max(nodes, key=lambda n: sum(c.density for c in n.children))
    if not any(c.density for c in best.children):
        best = nodes[0]
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    marked = [n for n in path if n.tag in ("article", "main")]
    if marked:
        chosen = [marked[-1]]
    else:
        least = min((n.density for n in path), default=0.0)
        chosen = [best, *(c for n, inner in zip(path[1:], path) for c in n.children if c is not inner and c.chars and c.density >= least)]
        chosen += [n for n in path[1:] if n.pieces]
    taken: list[int] = []
    for n in chosen:
        stack = [n]
        while stack:
            at = stack.pop()
            taken += at.pieces
            if at is n and n in path[1:] and n not in marked:
                continue  # of an element around the best one, only its own text
            stack += at.children
    blocks: dict[int, list[str]] = {}
    for i in sorted(set(taken)):
        blocks.setdefault(pieces[i][0], []).append(pieces[i][1])
    lines = (" ".join("".join(b).split()) for b in blocks.values())
    return "\n".join(x for x in lines if x)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, the main ``text`` and its length ``n_chars`` of every page.

    Null and empty pages give an empty text. Repeated rows are extracted alike;
    other columns are ignored, and an empty table gives an empty result.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            text = [main_text(x) for x in b["html"]]
            yield pd.DataFrame({"page_id": b["page_id"], "url": b["url"], "text": text, "n_chars": [len(t) for t in text]})

    return pages.select("page_id", "url", "html").mapInPandas(
        scan, f"page_id {dict(pages.dtypes)['page_id']}, url string, text string, n_chars long")
