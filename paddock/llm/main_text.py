"""The main text of web pages, by a probabilistic model over the tree of their elements.

Every block element and every run of text is a node that is either main text or
not. A node's own look (tag, names in class and id, length, links, share of the
page's text) gives it a potential, and each parent and child share one, since main text mostly holds
main text. Messages passed up and then down the tree add up all labellings
exactly and give each node its marginal probability. Both kinds of potential are
trained on labelled pages.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.labelled_pages import labelled_pages
from paddock.llm.tables import map_texts

#: Elements whose content is never text to read. Without an end tag only the start tag is skipped.
SILENT = "title|noscript|noframes|template|iframe|object|svg|math|canvas|select|textarea|button|video|audio"
#: Tags that make no node by themselves. What a head may hold is silent or empty, so a head needs no end.
BARE = frozenset(["head", *SILENT.split("|")])
#: Elements that run on within a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base basefont bgsound br col embed hr img input link meta param source track wbr".split())
#: An element that opens ends open elements of these names, up to the nearest enclosing list, table or section.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
SCOPE = frozenset("html body ul ol dl table div section article main aside nav header footer form".split())

#: Characters from which on a text, or what an element directly holds, looks longer.
LENGTHS = (20, 40, 80, 160, 320)
#: Parts of the page's unlinked text from which on an element looks like its holder.
SHARES = (0.1, 0.2, 0.4, 0.6, 0.8)
#: Elements that nearly always are what their parent is: running text and the parts of lists, tables and figures.
PARTS = frozenset(
    "<p> <h1> <h2> <h3> <h4> <h5> <h6> <blockquote> <pre> <li> <dt> <dd> <tr> <td> <th> <thead> <tbody> <tfoot> <caption> <figcaption>".split()
)

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<code>script|style)(?=[\s/>]).*?(?:</(?P=code)\s*>|\Z)"
    r"""|<(?:svg|math)(?=[\s/>])(?:[^>"']|"[^"]*"|'[^']*')*+(?<=/)>"""
    rf"|<(?P<silent>{SILENT})(?=[\s/>])[^<]*+(?:<(?!/?(?P=silent)[\s/>])[^<]*+)*+</(?P=silent)\s*>"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<more>(?:[^>"']|"[^"]*"|'[^']*')*+)>|<[a-z/!?][^>]*(?:>|\Z)""",
    re.S | re.I,
)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_MAIN = re.compile(r'data-main="([01])"')
_WORD = re.compile(r"[a-z]+")


class Node(NamedTuple):
    parent: int
    looks: tuple[str, ...]
    text: str | None
    main: int


def _text_looks(text: str, linked: int) -> tuple[str, ...]:
    long = (f"text of {n}" for n in LENGTHS if len(text) >= n)
    return ("#text", *long, *(["#linked"] if 2 * linked > len(text) else []), *(["#rights"] if "©" in text else []))


def _is_part(node: Node) -> bool:
    return node.text is not None or node.looks[0] in PARTS


def _with_holdings(nodes: list[Node]) -> list[Node]:
    """Add to each element how much unlinked text it holds, directly or in ``PARTS``, in characters and as a share of the page's."""
    held: Counter[int] = Counter()
    holder: list[int] = []
    for i, n in enumerate(nodes):
        holder.append(holder[n.parent] if i and _is_part(n) else i)
        if n.text and "#linked" not in n.looks:
            held[holder[i]] += len(n.text)
    total = held.total()
    for i, size in held.items():
        looks = [f"holds {n}" for n in LENGTHS if size >= n] + [f"share {x}" for x in SHARES if size >= x * total]
        nodes[i] = nodes[i]._replace(looks=(*nodes[i].looks, *looks))
    return nodes


def parse(page: str) -> list[Node]:
    """The block elements and text runs of a page, parents first, in page order. Unclosed and stray tags are allowed."""
    nodes, stack = [Node(-1, ("root",), None, 0)], [("", 0)]
    run: list[str] = []
    at = linked = in_link = 0

    def close_run() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(run)).split())
        if text:
            up = stack[-1][1]
            nodes.append(Node(up, _text_looks(text, linked), text, nodes[up].main))
        run.clear()
        linked = 0

    for token in _TOKEN.finditer(page):
        if token.start() > at:
            piece = page[at : token.start()]
            run.append(piece)
            linked += len(piece) * in_link
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag in INLINE:
            if tag == "br":
                run.append(" ")
            elif tag == "a":
                in_link = int(not token["end"])
            continue
        if not tag or tag in BARE:
            continue
        close_run()
        if token["end"]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                del stack[depth:]
                in_link = 0
            continue
        if stack[-1][0] == "p":
            stack.pop()
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] in ENDS.get(tag, ()):
                del stack[i:]
            elif stack[i][0] in SCOPE:
                break
        if tag in VOID:
            continue
        more, up = token["more"] or "", stack[-1][1]
        names = {word for found in _NAMES.findall(more) for word in _WORD.findall(found.lower())} if "=" in more else ()
        label = _MAIN.search(more) if "data-main" in more else None
        nodes.append(Node(up, (f"<{tag}>", f"<{tag}> in {nodes[up].looks[0]}", *sorted(names)), None, int(label[1]) if label else nodes[up].main))
        stack.append((tag, len(nodes) - 1))
    run.append(page[at:])
    close_run()
    return _with_holdings(nodes)


Pair = tuple[tuple[float, float], tuple[float, float]]


class TreeModel(NamedTuple):
    """``weight`` of each look in the log-odds of main text, and ``pair[parent][child]``, the shared potential: of texts and ``PARTS``, and of other elements."""

    weight: dict[str, float]
    part: Pair
    other: Pair

    def marginals(self, nodes: list[Node]) -> list[float]:
        """The probability of each node to be main text, given the whole tree."""
        pairs, own = [self.part if _is_part(n) else self.other for n in nodes], []
        for n in nodes:
            odds = math.exp(max(-30.0, min(30.0, sum(self.weight.get(x, 0.0) for x in n.looks))))
            own.append([1 / (1 + odds), odds / (1 + odds)])
        up = [(1.0, 1.0)] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):
            (aa, ab), (ba, bb) = pairs[i]
            a, b = own[i]
            x, y = aa * a + ab * b, ba * a + bb * b
            up[i] = (x / (x + y), y / (x + y))
            parent = own[nodes[i].parent]
            a, b = parent[0] * up[i][0], parent[1] * up[i][1]
            parent[0], parent[1] = a / (a + b), b / (a + b)
        belief = [own[0][1] / (own[0][0] + own[0][1])]
        for i in range(1, len(nodes)):
            (aa, ab), (ba, bb) = pairs[i]
            above = belief[nodes[i].parent]
            a, b = (1 - above) / up[i][0], above / up[i][1]
            x, y = own[i][0] * (a * aa + b * ba), own[i][1] * (a * ab + b * bb)
            belief.append(y / (x + y))
        return belief


def train(pages: Iterable[str], passes: int = 40, rate: float = 0.7) -> TreeModel:
    """Fit the model to labelled pages.

    The parent-child potentials are the shares of each pair of labels, counted apart for
    texts and ``PARTS``, which go with their parent, and for other elements, where
    main text begins and ends. The weights of the looks climb the likelihood of whole trees: each step compares the labels
    with the marginals that the model gives at the time.
    """
    trees = [parse(page) for page in pages]
    pairs = np.ones((2, 2, 2))
    for tree in trees:
        np.add.at(pairs, ([int(_is_part(n)) for n in tree[1:]], [tree[n.parent].main for n in tree[1:]], [n.main for n in tree[1:]]), 1)
    other, part = (pairs / pairs.sum(axis=2, keepdims=True)).tolist()
    looks = {x: i for i, x in enumerate(sorted({x for tree in trees for n in tree for x in n.looks}))}
    nodes = [n for tree in trees for n in tree]
    node = np.repeat(np.arange(len(nodes)), [len(n.looks) for n in nodes])
    look = np.array([looks[x] for n in nodes for x in n.looks])
    label, weight, seen = np.array([n.main for n in nodes]), np.zeros(len(looks)), np.full(len(looks), 1e-9)
    model = TreeModel({}, part, other)
    for _ in range(passes):
        wrong = label - np.array([p for tree in trees for p in model.marginals(tree)])
        slope = np.bincount(look, weights=wrong[node], minlength=len(looks)) - 0.1 * weight
        seen += slope**2
        weight += rate * slope / np.sqrt(seen)
        model = model._replace(weight=dict(zip(looks, weight.tolist(), strict=True)))
    return model


def main_text(page: str | None, model: TreeModel) -> str:
    """The main text of one page, a line for each block; empty if there is none."""
    nodes = parse(page or "")
    return "\n".join(n.text for n, p in zip(nodes, model.marginals(nodes), strict=True) if n.text and p >= 0.5)


def extract_main_text(pages: DataFrame, html_col: str = "html", keep: list[str] | None = None, model: TreeModel | None = None) -> DataFrame:
    """The struct ``row`` of each page, its main ``text`` and ``n_chars``, the code points in it.

    White space inside a block becomes one blank and character references are
    decoded. A null or empty page, or one without main text, gives an empty text.
    """
    fitted = model or train(labelled_pages())

    def work(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([main_text(t, fitted) for t in texts.to_pylist()], pa.string())]

    return map_texts(pages, work, "text string", html_col, keep).withColumn("n_chars", F.length("text").cast("long"))
