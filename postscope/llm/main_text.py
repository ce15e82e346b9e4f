"""Extract the main text of web pages with boosted trees over their elements.

Every element is described by its tag, the words in its class and id, its depth, the text, links and tags
below it and its place among its siblings. Boosted trees rate how likely it belongs to the main text. The
elements to keep are then chosen together: an element can only be kept if its parent is, and the choice has
the highest total rating.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postscope.llm.arrowtext import slices
from postscope.llm.boosting import Trees, fit_trees
from postscope.llm.page_layouts import MAIN, training_page

#: Comments, elements without readable text, declarations, then tags.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|select|svg|iframe|title)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    # A quoted value may hold a ">"; a quote that is never closed may not.
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>""",
    re.S | re.I,
)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_PART = re.compile(r"[a-z]+")
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
#: Elements that an opening tag of the same group closes.
_CLOSED_BY = {tag: group for group in ({"li"}, {"dt", "dd"}, {"td", "th"}, {"tr"}, {"option"}) for tag in group}
_ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
_SCOPE = frozenset("article aside blockquote body div footer header html main nav ol section table td th ul".split())

TAG_KINDS = [
    frozenset(x.split())
    for x in ("article main", "section", "div", "p blockquote pre", "h1", "h2 h3 h4 h5 h6", "ul ol dl", "li dt dd", "table tr td th tbody", "nav", "header", "footer", "aside", "form button fieldset", "body html")
]
NAME_KINDS = [
    frozenset(x.split())
    for x in (
        "article content post entry story text body main blog",
        "nav menu navbar navigation breadcrumb breadcrumbs tabs pagination pager",
        "ad ads advert advertisement promo sponsor sponsored banner slot",
        "cookie consent notice alert gdpr popup modal privacy overlay",
        "sidebar widget related recommended trending teaser share social newsletter",
        "comment comments responses discussion replies disqus reply",
        "header masthead topbar branding logo top",
        "footer copyright info legal colophon bottom",
        "search login subscribe signup contact form",
    )
]


class Page:
    """The elements of a page: parents before children, each with the text that stands directly in it."""

    def __init__(self, html: str) -> None:
        self.tags, self.names, self.parents, self.depths = ["html"], [""], [-1], [0]
        self.texts: list[tuple[int, str]] = []  # (element, text), in page order
        self.own, self.linked, self.marked = [0], [0], [True]
        stack, pieces, links, at = [(0, "html")], [], 0, 0

        def flush() -> None:
            block = " ".join(unescape("".join(pieces)).split())
            pieces.clear()
            if block:
                element = stack[-1][0]
                self.texts.append((element, block))
                self.own[element] += len(block)

        for tag in _MARKUP.finditer(html):
            if tag.start() > at:
                pieces.append(html[at : tag.start()])
                if links:
                    self.linked[stack[-1][0]] += tag.start() - at
            at = tag.end()
            if not tag[3]:
                continue
            name = tag[3].lower()
            if name in _INLINE:
                if name == "a":
                    links = 0 if tag[2] else 1
                continue
            if name == "br":
                pieces.append(" ")
                continue
            flush()
            if tag[2]:
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i][1] == name:
                        del stack[i:]
                        break
                continue
            if name in _VOID or name in ("html", "head"):
                continue
            closes = {"p"} if name in _ENDS_PARAGRAPH else _CLOSED_BY.get(name, ())
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][1] in closes:
                    del stack[i:]
                    break
                if stack[i][1] in _SCOPE:
                    break
            self.tags.append(name)
            self.names.append(" ".join(next(filter(None, m), "") for m in _NAMES.findall(tag[4])).lower() if tag[4] else "")
            self.marked.append(MAIN in tag[4])
            self.parents.append(stack[-1][0])
            self.depths.append(len(stack))
            self.own.append(0)
            self.linked.append(0)
            links = 0
            stack.append((len(self.tags) - 1, name))
        pieces.append(html[at:])
        flush()

    def features(self) -> np.ndarray:
        """One row per element."""
        n = len(self.tags)
        below, linked, tags, order, children = list(self.own), list(self.linked), [1] * n, [0] * n, [0] * n
        for i in range(1, n):
            order[i] = children[self.parents[i]]
            children[self.parents[i]] += 1
        for i in range(n - 1, 0, -1):
            up = self.parents[i]
            below[up] += below[i]
            linked[up] += linked[i]
            tags[up] += tags[i]
        kinds = np.zeros((n, len(TAG_KINDS) + len(NAME_KINDS)), np.float32)
        for i, (tag, name) in enumerate(zip(self.tags, self.names)):
            kinds[i, : len(TAG_KINDS)] = _KIND_OF.get(tag, _NO_KIND)
            if name:
                parts = set(_PART.findall(name))
                kinds[i, len(TAG_KINDS) :] = [not parts.isdisjoint(k) for k in NAME_KINDS]
        up = np.maximum(0, self.parents)
        above = kinds.copy()  # what any ancestor or the element itself is
        for i in range(1, n):
            above[i] = np.maximum(above[i], above[up[i]])
        below, own = np.array(below, np.float32), np.array(self.own, np.float32)
        share = below / np.maximum(1, below[0])
        numbers = [
            np.log1p(below), np.log1p(own), share, np.array(linked) / np.maximum(1, below), np.array(tags) / np.maximum(10, below),
            np.array(self.depths), np.array(order), np.array(children)[up], share[up], np.array(children),
        ]
        return np.hstack([kinds, above[up], np.stack(numbers, 1)]).astype(np.float32)

    def kept(self, margins: np.ndarray) -> str:
        """The text of the elements with the highest total rating, none kept without its parent.

        Where that leaves nothing, the best-rated parts of what the page itself calls its article are kept, or
        else text that stands in no element.
        """
        inside = np.array([tag in ("article", "main") for tag in self.tags])
        for i in range(1, len(inside)):
            inside[i] |= inside[self.parents[i]]
        # By definition a menu, and the page's own footer rather than an article's.
        never = [tag == "nav" or (tag == "footer" and not within) for tag, within in zip(self.tags, inside)]
        margins = np.where(never, -6.0, margins)
        found = self._best(margins)
        if not found:
            rated = inside & (np.array(self.own) > 0)
            if rated.any():
                above = set()
                for i in np.flatnonzero(rated & (margins >= margins[rated].max() - 1)).tolist():
                    while i > 0:
                        above.add(i)
                        i = self.parents[i]
                found = self._best(np.where([i in above for i in range(len(inside))], 1.0, -6.0))
        return found or " ".join(text for element, text in self.texts if not element)

    def _best(self, margins: np.ndarray) -> str:
        n = len(self.tags)
        gain = (np.clip(margins, -6, 6) * (1 + np.sqrt(self.own))).tolist()
        gain[0] = 0.0
        for i in range(n - 1, 0, -1):
            if gain[i] > 0:
                gain[self.parents[i]] += gain[i]
        keep = [True] * n
        for i in range(1, n):
            keep[i] = gain[i] > 0 and keep[self.parents[i]]
        return " ".join(text for element, text in self.texts if element and keep[element])


_NO_KIND = np.zeros(len(TAG_KINDS), np.float32)
_KIND_OF = {tag: np.array([tag in k for k in TAG_KINDS], np.float32) for kind in TAG_KINDS for tag in kind}


def fit(pages: DataFrame, sample_pages: int = 200, training_pages: int = 300, id_col: str = "page_id") -> Trees:
    """Fit on ``training_pages`` made-up layouts filled with the words of at most ``sample_pages`` pages."""
    ids = pages.select(id_col).orderBy(F.xxhash64(F.col(id_col).cast("string")), id_col).limit(sample_pages)
    sample = pages.select(id_col, "html").join(F.broadcast(ids), id_col, "left_semi")
    plain = F.regexp_replace(F.coalesce("html", F.lit("")), r"(?s)<[^>]*>", " ")
    words = sample.select(F.explode(F.slice(F.split(plain, r"\s+"), 1, 500)).alias("w")).where("w <> ''").distinct()
    words = sorted(r.w for r in words.collect()) or ["text"]
    made = [Page(training_page(words, seed)) for seed in range(training_pages)]
    x = np.vstack([p.features()[1:] for p in made])
    return fit_trees(x, np.concatenate([p.marked[1:] for p in made]).astype(float))


def extract(pages: DataFrame, trees: Trees, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Per row: the id and the main ``text``; empty if there is none or the page is null or empty. An empty table
    gives no rows, and repeated rows each keep theirs.

    Character references are decoded, white space inside a block becomes one space, and blocks follow each
    other in page order with one space between them. Nothing else of the main text is changed or cut.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html", 4 << 20):
            parsed = [Page(html or "") for html in batch.column("html").to_pylist()]
            rows = [p.features() for p in parsed]
            margins = trees.margins(np.vstack(rows))
            ends = np.cumsum([len(r) for r in rows])
            texts = [p.kept(margins[e - len(r) : e]) for p, r, e in zip(parsed, rows, ends)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.string())], ["id", "text"])

    rows = pages.select(F.col(id_col).alias("id"), F.col(html_col).alias("html"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(read, f"id {kind}, text string").withColumnRenamed("id", id_col)
