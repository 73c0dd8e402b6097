"""Main text of web pages from a graphical model over the page's tree.

Every block element is a node that is either article text or page furniture.
Potentials on nodes weigh its tag, its class names and the shape of its text;
potentials on edges say how readily a child shares its parent's state.  One
sum-product pass up the tree and one down give each node's exact marginal.  The
weights maximise the likelihood of labelled pages.
"""

from __future__ import annotations

import functools
import math
import re

from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from trafficscope.llm.labelled_pages import PAGES
from trafficscope.sources.tables import read_table

BLOCKS = set("""html body main article section div nav header footer aside menu form fieldset h1 h2 h3 h4 h5 h6 p
blockquote pre ul ol li dl dt dd table caption thead tbody tfoot tr td th figure figcaption address details summary
hr center dialog hgroup search button""".split())
UNSEEN = set("head title script style noscript template textarea select option svg iframe object canvas".split())
#: Any other element, and any text, ends a head whose end tag is left out.
IN_HEAD = set("title base link meta style script noscript template".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: A start tag closes the nearest open element of the second set, unless one of the third lies between.
_CELLS = {"td", "th"}
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr"}, {"table"}), "td": (_CELLS, {"tr", "table"}), "th": (_CELLS, {"tr", "table"})}

TAGS = [{"article", "main"}, {"nav", "menu"}, {"header"}, {"footer"}, {"aside", "dialog", "search"},
        {"form", "fieldset", "button"}, {"h1", "h2", "h3", "h4", "h5", "h6"}, {"p", "blockquote", "pre"},
        {"html", "body"}, {"ul", "ol", "li", "dl", "dt", "dd"}, {"div", "section"}]
NAMES = [re.compile(r"\b(" + names + r")", re.I) for names in (
    r"article|post|entry|story|content|main|body|text",
    r"nav|menu|breadcrumb|crumb|toolbar|pagination|pager|tabs|toc|skip",
    r"side|aside|widget|related|recommend|popular|trending|more-|archive|tags?\b",
    r"foot|header|masthead|copyright|legal|site-|top\b|brand|logo",
    r"ad\b|ads\b|advert|banner|promo|sponsor|newsletter|subscribe|signup|donat|shop",
    r"cookie|notice|consent|gdpr|popup|modal|overlay|alert|login|paywall|warning",
    r"comment|repl(y|ies)|disqus|discussion|respond|feedback|share|social|follow")]
FEATURES = 1 + len(TAGS) + len(NAMES) + 3


class _Node:
    __slots__ = ("tag", "names", "parent", "label", "linked", "length")

    def __init__(self, tag, names, parent, label):
        self.tag, self.names, self.parent, self.label = tag, names, parent, label
        self.linked = self.length = 0


class _Page(HTMLParser):
    """Builds the block tree of one page and the list of its text blocks."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.nodes = [_Node("html", "", -1, 0)]
        self.open: list[tuple[str, int]] = []  # open elements with the block node they lie in
        self.places: dict[str, list[int]] = {}  # where in ``open`` the elements of each tag are
        self.unseen = self.links = 0
        self.blocks: list[tuple[int, str]] = []
        self.text: list[str] = []

    def _end_block(self) -> None:
        if self.text:
            text = " ".join("".join(self.text).split())
            if text:
                self.blocks.append((self.open[-1][1] if self.open else 0, text))
            self.text = []

    def _close(self, to: int) -> None:
        """Close the open elements from position ``to`` on."""
        if any(tag in BLOCKS for tag, _ in self.open[to:]):
            self._end_block()
        for tag, _ in self.open[to:]:
            self.unseen -= tag in UNSEEN
            self.links -= tag == "a"
            self.places[tag].pop()
        del self.open[to:]

    def _nearest(self, tags: set, within: set = frozenset()) -> int | None:
        """Position of the last open element of ``tags``, unless one of ``within`` was opened after it."""
        found, bound = (max((self.places[t][-1] for t in names if self.places.get(t)), default=-1) for names in (tags, within))
        return found if found > bound else None

    def _leave_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self._close(len(self.open) - 1)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        marked = tag.startswith("~")
        if tag == "body" and (head := self._nearest({"head"}, {"template"})) is not None:
            self._close(head)
        elif tag not in IN_HEAD:
            self._leave_head()
        if tag in BLOCKS:
            if (p := self._nearest({"p"}, {"td", "th", "button"})) is not None:
                self._close(p)
            if tag in CLOSES and (at := self._nearest(*CLOSES[tag])) is not None:
                self._close(at)
            self._end_block()
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        node = self.open[-1][1] if self.open else 0
        if tag in BLOCKS and not self.unseen:
            names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).replace("_", "-")
            # a block without names of its own goes by those of the block around it
            self.nodes.append(_Node(tag, names or self.nodes[node].names, node, int(("data-article", "") in attrs)))
            node = len(self.nodes) - 1
        self.unseen += tag in UNSEEN
        self.links += tag == "a"
        self.places.setdefault(tag, []).append(len(self.open))
        self.open.append((tag, node))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if (at := self._nearest({tag})) is not None:
            self._close(at)

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._leave_head()
        if not self.unseen:
            self.text.append(data)
            node = self.nodes[self.open[-1][1] if self.open else 0]
            size = len(data)
            node.length += size
            if self.links:
                node.linked += size

    @classmethod
    def read(cls, html: str) -> _Page:
        page = cls()
        page.feed(html)
        page.close()
        page._close(0)
        page._end_block()
        return page


@functools.lru_cache(maxsize=100_000)
def _named(tag: str, names: str) -> tuple:
    return (1.0, *(float(tag in t) for t in TAGS), *(float(bool(n.search(names))) for n in NAMES))


def _features(page: _Page) -> list[tuple]:
    return [_named(n.tag, n.names) + (n.linked / n.length if n.length else 0.0, min(math.log1p(n.length), 6.0) / 6,
                                      float(n.length == 0)) for n in page.nodes]


def marginals(parents: list[int], unary: list[float], edge: list[float]) -> tuple[list[float], list[tuple]]:
    """Probability of state 1 for every node, and of each edge's joint states.

    ``parents`` precede their children.  ``unary`` are log odds; ``edge`` the
    log potentials of (parent, child) states 00, 01, 10 and 11.
    """
    n = len(parents)
    e00, e01, e10, e11 = map(math.exp, edge)
    up0, up1 = [1.0] * n, [0.0] * n
    message = [(1.0, 1.0)] * n
    for i, u in enumerate(unary):
        up1[i] = math.exp(max(min(u, 30.0), -30.0))
    for i in range(n - 1, 0, -1):
        a, b = up0[i], up1[i]
        total = a + b
        a, b = a / total, b / total
        up0[i], up1[i] = a, b
        m0, m1 = e00 * a + e01 * b, e10 * a + e11 * b
        total = m0 + m1
        message[i] = m0 / total, m1 / total
        p = parents[i]
        up0[p] *= message[i][0]
        up1[p] *= message[i][1]
        if up0[p] + up1[p] < 1e-200:
            up0[p], up1[p] = up0[p] * 1e200, up1[p] * 1e200
    result, joint = [0.0] * n, [(0.0, 0.0, 0.0, 0.0)] * n
    result[0] = up1[0] / (up0[0] + up1[0])
    for i in range(1, n):
        q = result[parents[i]]
        m0, m1 = message[i]
        d0, d1 = (1 - q) / max(m0, 1e-300), q / max(m1, 1e-300)
        a, b = up0[i], up1[i]
        p00, p01, p10, p11 = d0 * e00 * a, d0 * e01 * b, d1 * e10 * a, d1 * e11 * b
        total = p00 + p01 + p10 + p11
        joint[i] = p00 / total, p01 / total, p10 / total, p11 / total
        result[i] = (p01 + p11) / total
    return result, joint


@functools.lru_cache(maxsize=1)
def trained_weights(pages: tuple[str, ...] = tuple(PAGES), steps: int = 2000, decay: float = 0.0003) -> tuple:
    """Weights of the node features and the four edge potentials, by gradient ascent on the log-likelihood."""
    data = []
    for html in pages:
        page = _Page.read(re.sub(r"<~(\w+)", r'<\1 data-article=""', html))
        data.append((np.array(_features(page)), [n.parent for n in page.nodes], np.array([n.label for n in page.nodes])))
    weight, edge = np.zeros(FEATURES), np.array([1.0, -1.0, -1.0, 1.0])
    size = sum(len(label) for _, _, label in data)
    speed, edge_speed = np.zeros(FEATURES), np.zeros(4)
    for _ in range(steps):
        slope, edge_slope = -decay * weight * size, -decay * edge * size
        for x, parents, label in data:
            p, joint = marginals(parents, (x @ weight).tolist(), edge.tolist())
            slope += (label - p) @ x
            seen = np.bincount(2 * label[parents[1:]] + label[1:], minlength=4)
            edge_slope += seen - np.sum(joint[1:], axis=0)
        speed, edge_speed = 0.9 * speed + slope / size, 0.9 * edge_speed + edge_slope / size
        weight, edge = weight + 0.5 * speed, edge + 0.5 * edge_speed
    return weight.tolist(), edge.tolist()


def page_text(html: str | None, model: tuple | None = None) -> str:
    """The article's blocks in page order, one to a line; empty if there are none."""
    page = _Page.read(html or "")
    weight, edge = model or trained_weights()
    if not page.blocks:
        return ""
    unary = (np.array(_features(page)) @ weight).tolist()
    article, _ = marginals([n.parent for n in page.nodes], unary, edge)
    return "\n".join(text for node, text in page.blocks if article[node] >= 0.5)


def extract_pages(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """``pages`` with its markup replaced by a column ``text`` that holds the main text.

    A null, empty or textless page gives an empty text.  Other columns, also
    repeated rows, stay as they are; a column already named ``text`` is replaced.
    """
    model = trained_weights()

    @F.arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        return pa.array([page_text(h, model) for h in html.to_pylist()], pa.string())

    return pages.withColumn("text", extract(F.col(html_column))).drop(*{html_column} - {"text"})


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every stored web page, with its length in characters."""
    pages = extract_pages(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
