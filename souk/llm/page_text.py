"""Main text of web pages by a probabilistic model over the DOM tree.

Each block element is a node that is either content or not. Its tag, the words
of its class and id, those of the elements around it, its share of link text and
the length of its text speak for one of the two; potentials between parent and child let neighbours agree.
Sum-product messages, once up and once down the tree, give the exact content
probability of every node. The weights are learned from labelled pages.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.labelled_pages import LABELLED_PAGES
from souk.llm.shingles import slices
from souk.sources.tables import read_table

BLOCKS = set(
    "html body div p article section main aside nav header footer h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table tr td th "
    "blockquote pre form fieldset figure figcaption address details summary dialog menu hr center".split()
)
HIDDEN = set("head title script style noscript template textarea select datalist option button svg iframe object canvas audio video".split())
# Hidden elements that end with the element around them; in the others, end tags of outer elements do not count.
LOOSE = set("head select datalist option button svg canvas audio video".split())
# Hidden elements that end where another one of their kind begins.
ALONE = set("select datalist option button".split())
# What may stand in a head; anything else begins the body.
IN_HEAD = set("html head title script style noscript template meta link base".split())
EMPTY = set("br hr img input meta link base col embed source track wbr area param".split())
# An opening tag ends an open element of these kinds, up to the nearest container.
ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
# Elements that tell about all text inside them.
SECTIONS = set("article main nav aside header footer form dialog menu".split())
WORD = re.compile(r"[a-z]+")
SPACE = re.compile(r"\s+")


class Node:
    __slots__ = ("tag", "parent", "cues", "around", "chars", "linked", "label")

    def __init__(self, tag: str, parent: int, cues: tuple[str, ...], around: frozenset[str], label: bool | None):
        self.tag, self.parent, self.cues, self.around, self.label = tag, parent, cues, around, label
        self.chars = self.linked = 0


class Hidden(NamedTuple):
    """An open element whose text does not count."""

    tag: str
    number: int  # among all hidden elements of the page
    depth: int  # open blocks around it
    nodes: int  # nodes before it


class Page(HTMLParser):
    """Nodes of a page, parents first, and its text blocks in page order.

    A hidden element without an end tag of its own hides no more than the text
    up to the next block. Which ones these are shows only later in the page, so
    a page that has some is read twice.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.unclosed: set[int] = set()
        self.read(html)
        if self.unclosed:
            self.read(html)

    def read(self, html: str) -> None:
        self.reset()
        self.nodes = [Node("page", -1, (), frozenset(), False)]
        self.open = [0]
        self.blocks: list[tuple[int, str]] = []
        self.text: list[str] = []
        self.hidden: list[Hidden] = []
        self.n_hidden = 0
        self.in_link = False
        self.feed(html)
        self.close()
        self.unclosed.update(h.number for h in self.hidden if h.tag not in LOOSE)
        self.leave_hidden(0)
        self.end_block()

    def leave_hidden(self, start: int) -> None:
        """End the hidden elements from ``start`` on, which had no end tag."""
        self.unclosed.update(h.number for h in self.hidden[start:] if len(self.nodes) > h.nodes)
        del self.hidden[start:]

    def holds(self, hidden: Hidden) -> bool:
        """Whether end tags inside the element leave the elements around it open."""
        return hidden.tag not in LOOSE and hidden.number not in self.unclosed

    def innermost(self, tag: str) -> int | None:
        """Place of the hidden element that an end tag here would end."""
        for k in range(len(self.hidden) - 1, -1, -1):
            if self.hidden[k].tag == tag:
                return k
            if self.holds(self.hidden[k]):
                break
        return None

    def end_block(self) -> None:
        if self.text:
            text = SPACE.sub(" ", "".join(self.text)).strip()
            self.text = []
            if text:
                self.blocks.append((self.open[-1], text))

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.hidden and self.hidden[-1].tag == "head" and tag not in IN_HEAD:
            self.hidden.pop()
        if tag in HIDDEN:
            if tag in ALONE and (k := self.innermost(tag)) is not None:
                self.leave_hidden(k)
            self.hidden.append(Hidden(tag, self.n_hidden, len(self.open), len(self.nodes)))
            self.n_hidden += 1
        elif tag == "a":
            self.in_link = True
        elif tag == "br":
            self.text.append(" ")
        elif tag in BLOCKS:
            if tag == "body":
                self.hidden = []
            self.end_block()
            while self.hidden and self.hidden[-1].number in self.unclosed:
                self.hidden.pop()
            ends, around = ENDS.get(tag, {"p"}), self.hidden[-1].depth if self.hidden else 1
            while len(self.open) > around and self.nodes[self.open[-1]].tag in ends:
                self.open.pop()
            if tag in EMPTY:
                return
            label = self.nodes[self.open[-1]].label
            cues = []
            for name, value in attrs:
                if name == "data-main":
                    label = value != "no"
                elif name in ("class", "id", "role", "itemprop") and value:
                    cues += WORD.findall(value.lower())
            outer = self.nodes[self.open[-1]]
            self.nodes.append(Node(tag, self.open[-1], tuple(cues), _around(outer.around, outer.tag, outer.cues), label))
            self.open.append(len(self.nodes) - 1)

    def handle_endtag(self, tag: str) -> None:
        if tag in HIDDEN:
            if (k := self.innermost(tag)) is not None:
                del self.open[self.hidden[k].depth :]
                del self.hidden[k:]
        elif tag == "a":
            self.in_link = False
        elif tag in BLOCKS:
            self.end_block()
            around = max((h.depth for h in self.hidden if self.holds(h)), default=1)
            for k in range(len(self.open) - 1, around - 1, -1):
                if self.nodes[self.open[k]].tag == tag:
                    del self.open[k:]
                    self.leave_hidden(sum(h.depth <= k for h in self.hidden))
                    break

    def handle_data(self, data: str) -> None:
        if self.hidden and self.hidden[-1].tag == "head" and not data.isspace():
            self.hidden.pop()
        if not self.hidden:
            self.text.append(data)
            node = self.nodes[self.open[-1]]
            node.chars += len(data)
            node.linked += len(data) if self.in_link else 0


def node_features(node: Node) -> tuple[str, ...]:
    """What speaks for or against a node's text, as names."""
    size = "none" if not node.chars else "short" if node.chars < 40 else "middle" if node.chars < 160 else "long"
    links = "links" if node.chars and 2 * node.linked > node.chars else "text"
    return _features(node.tag, node.cues, node.around, size, links)


@lru_cache(100_000)
def _features(tag: str, cues: tuple[str, ...], around: frozenset[str], size: str, links: str) -> tuple[str, ...]:
    return ("every", f"tag {tag}", f"{size} {links}", *(f"cue {cue}" for cue in sorted(set(cues))), *sorted(around))


@lru_cache(100_000)
def _around(outer: frozenset[str], tag: str, cues: tuple[str, ...]) -> frozenset[str]:
    """What a node inherits from the elements around it."""
    return outer.union([f"in {tag}"] if tag in SECTIONS else [], [f"in cue {cue}" for cue in cues])


class PageModel:
    """Weights of the features for content, and of a child's state given its parent's."""

    def __init__(self) -> None:
        self.weights: dict[str, float] = {}
        self.agree = [[0.5, 0.0], [0.0, 0.5]]

    def marginals(self, nodes: list[Node]) -> tuple[list[float], list[list[float]]]:
        """Content probability of each node, and expected parent-child states."""
        weights = self.weights
        (a, b), (c, d) = [[math.exp(x) for x in row] for row in self.agree]
        own = [math.exp(max(-30.0, min(30.0, sum([weights.get(f, 0.0) for f in node_features(node)])))) for node in nodes]
        # Upward: what the subtree of each node says about it, as odds scaled to sum 1.
        low, high = [1.0] * len(nodes), own[:]
        up = [(1.0, 1.0)] * len(nodes)
        for k in range(len(nodes) - 1, 0, -1):
            x, y = low[k], high[k]
            total = x + y
            x, y = x / total, y / total
            low[k], high[k] = x, y
            up[k] = m, n = a * x + b * y, c * x + d * y
            parent = nodes[k].parent
            low[parent] *= m
            high[parent] *= n
            if low[parent] + high[parent] < 1e-100:
                low[parent], high[parent] = low[parent] * 1e100, high[parent] * 1e100
        # Downward: what the rest of the tree says about it.
        content, pairs = [high[0] / (low[0] + high[0])], [[0.0, 0.0], [0.0, 0.0]]
        for k in range(1, len(nodes)):
            p = content[nodes[k].parent]
            m, n = up[k]
            rest = (1 - p) / m, p / n
            joint = [[rest[0] * a * low[k], rest[0] * b * high[k]], [rest[1] * c * low[k], rest[1] * d * high[k]]]
            content.append(joint[0][1] + joint[1][1])
            for i in (0, 1):
                for j in (0, 1):
                    pairs[i][j] += joint[i][j]
        return content, pairs

    def fit(self, pages: list[str], rounds: int = 400, rate: float = 0.3) -> PageModel:
        """Learn from pages in which ``data-main`` marks content, and ``data-main="no"`` what is not."""
        trees = [Page(html).nodes for html in pages]
        for turn in range(rounds):
            step = rate / (1 + turn / 50)
            for nodes in trees:
                content, pairs = self.marginals(nodes)
                for node, p in zip(nodes, content, strict=True):
                    for feature in node_features(node):
                        self.weights[feature] = self.weights.get(feature, 0.0) * (1 - 0.002 * step) + step * (bool(node.label) - p)
                seen = [[0, 0], [0, 0]]
                for node in nodes[1:]:
                    seen[bool(nodes[node.parent].label)][bool(node.label)] += 1
                for i in (0, 1):
                    for j in (0, 1):
                        self.agree[i][j] = max(-4.0, min(4.0, self.agree[i][j] + 0.3 * step * (seen[i][j] - pairs[i][j])))
        return self

    def main_text(self, html: str | None) -> str:
        page = Page(html or "")
        if not page.blocks:
            return ""
        content, _ = self.marginals(page.nodes)
        return "\n".join([text for node, text in page.blocks if content[node] > 0.5])


def extract_main_text(pages: DataFrame, labelled: list[str] = LABELLED_PAGES) -> DataFrame:
    """``page_id``, ``url`` and ``text`` (the main text) of every row of ``pages``.

    References are decoded, white space inside a block becomes one space, and
    blocks are joined by line ends in page order. A null or empty page, or one
    without main text, has the empty text. Repeated rows repeat their result;
    other columns are ignored. ``labelled`` is a handful of pages to learn from.
    """
    model = pages.sparkSession.sparkContext.broadcast(PageModel().fit(labelled))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                texts = pa.array(map(model.value.main_text, part.column("html").to_pylist()), pa.string())
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), texts], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string")


def page_texts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Main text and its length for every stored page."""
    return extract_main_text(read_table(spark, table_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
