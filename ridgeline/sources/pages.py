"""Quote extraction from saved quote web pages.

Pages are ordinary HTML, not XML (unclosed ``<br>``, ``&nbsp;``), so Spark's
XPath functions cannot read them.  A tolerant parser from the standard
library runs inside Arrow batches on the executors and returns only the two
texts of interest; parsing the numbers out of those texts happens in Spark.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.functions.columns import parse_price, range_high

# Tasks receive this module's parser by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Where the two values sit on a quote page: (id of an element, positional path below it).
PRICE_LOCATION = ("quote-header-info", "div[3]/div[1]/div/span[1]")
RANGE_LOCATION = ("quote-summary", "div[1]/table/tbody/tr[6]/td[2]")

# HTML elements that never have content or a closing tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# End tags may be left out: the start of an element ends these open ones, up to the enclosing element named last.
_CELLS, _ROWS = {"td", "th"}, {"td", "th", "tr"}
OMITTED_ENDS = {
    "td": (_CELLS, {"table"}),
    "th": (_CELLS, {"table"}),
    "tr": (_ROWS, {"table"}),
    "tbody": (_ROWS | {"thead", "tbody"}, {"table"}),
    "tfoot": (_ROWS | {"thead", "tbody"}, {"table"}),
    "li": ({"li"}, {"ul", "ol"}),
    "option": ({"option"}, {"select"}),
} | dict.fromkeys(("p", "div", "table", "ul", "ol", "h1", "h2", "h3"), ({"p"}, {"td", "th", "table", "button"}))


class _Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.parent = parent


class _TreeBuilder(HTMLParser):
    """Builds a light element tree; text is kept as plain strings among the children."""

    def __init__(self, wanted_ids):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#root", {}, None)
        self.current = self.root
        self.by_id = {}
        self.wanted = set(wanted_ids)
        self.open_wanted = 0

    def _end_omitted(self, tag):
        ended, within = OMITTED_ENDS[tag]
        node = self.current
        while node is not None and node.tag not in within:
            if node.tag in ended:
                self.current = node.parent
            node = node.parent

    def handle_starttag(self, tag, attrs):
        if tag in OMITTED_ENDS:
            self._end_omitted(tag)
        node = _Node(tag, dict(attrs), self.current)
        self.current.children.append(node)
        ident = node.attrs.get("id")
        if ident is not None and ident not in self.by_id:
            self.by_id[ident] = node
        if tag not in VOID_ELEMENTS:
            self.current = node

    def handle_startendtag(self, tag, attrs):
        node = _Node(tag, dict(attrs), self.current)
        self.current.children.append(node)
        ident = node.attrs.get("id")
        if ident is not None and ident not in self.by_id:
            self.by_id[ident] = node

    def handle_endtag(self, tag):
        node = self.current
        while node is not None and node.tag != tag:
            node = node.parent
        if node is not None and node.parent is not None:
            self.current = node.parent

    def handle_data(self, data):
        self.current.children.append(data)


def _steps(path: str):
    out = []
    for step in path.split("/"):
        if "[" in step:
            tag, index = step[:-1].split("[")
            out.append((tag, int(index)))
        else:
            out.append((step, None))
    return out


def _select(node, steps):
    """First node, in document order, reached from ``node`` by the positional path."""
    frontier = [node]
    for tag, index in steps:
        nxt = []
        for n in frontier:
            same = [c for c in n.children if isinstance(c, _Node) and c.tag == tag]
            if index is None:
                nxt.extend(same)
            elif len(same) >= index:
                nxt.append(same[index - 1])
        frontier = nxt
        if not frontier:
            return None
    return frontier[0]


def _text(node) -> str:
    parts = []
    stack = [node]
    while stack:
        n = stack.pop()
        if isinstance(n, str):
            parts.append(n)
        else:
            stack.extend(reversed(n.children))
    return "".join(parts)


def _locate(html: str, locations) -> list:
    ids = [loc[0] for loc in locations]
    builder = _TreeBuilder(ids)
    builder.feed(html)
    builder.close()
    found = []
    for ident, path in locations:
        anchor = builder.by_id.get(ident)
        node = _select(anchor, _steps(path)) if anchor is not None else None
        found.append(None if node is None else _text(node))
    return found


def page_texts(html: str, locations=(PRICE_LOCATION, RANGE_LOCATION)) -> list:
    """The text under each located node of one page, or None where a node is missing."""
    if html is None:
        return [None] * len(locations)
    try:
        return _locate(html, locations)
    except Exception:
        return [None] * len(locations)


def _extract_batches(batches, locations):
    for batch in batches:
        # One page at a time becomes a Python text; the batch itself stays as it came.
        texts = [page_texts(html.as_py(), locations) for html in batch["html"]]
        found = [pa.array([t[i] for t in texts], pa.string()) for i in range(2)]
        keys = [batch[c] for c in ("page_id", "symbol", "fetched_at")]
        yield pa.RecordBatch.from_arrays([*keys, *found], ["page_id", "symbol", "fetched_at", "price_text", "range_text"])


def locate_quote_texts(pages: DataFrame, locations=(PRICE_LOCATION, RANGE_LOCATION)) -> DataFrame:
    """Per page, the raw price text and range text (NULL where the node is missing).

    Runs as a narrow map over Arrow batches: no shuffle, the page keys pass through.
    """
    return pages.select("page_id", "symbol", "fetched_at", "html").mapInArrow(
        lambda it: _extract_batches(it, locations),
        schema="page_id bigint, symbol string, fetched_at timestamp, price_text string, range_text string",
    )


def extract_quotes(pages: DataFrame, locations=(PRICE_LOCATION, RANGE_LOCATION)) -> DataFrame:
    """Last price and 52-week high of every saved page, with an error flag instead of failures.

    error is true, with both prices NULL, when a node is missing, the range has no
    dash, or either number does not parse.
    """
    texts = locate_quote_texts(pages, locations)
    parsed = texts.select(
        "page_id",
        "symbol",
        "fetched_at",
        parse_price("price_text").alias("p_ltp"),
        range_high("range_text").alias("p_high"),
    )
    ok = F.col("p_ltp").isNotNull() & F.col("p_high").isNotNull()
    return parsed.select(
        "page_id",
        "symbol",
        "fetched_at",
        F.when(ok, F.col("p_ltp")).alias("ltp"),
        F.when(ok, F.col("p_high")).alias("yearlyhigh"),
        (~ok).alias("error"),
    )
