"""Main text of web pages.

A page is cut into flat text blocks at the borders of block elements. Each
block is described by its words and its link density, by those of the blocks
before and after it, and by whether it stands in an element for content or for
page furniture. A decision tree, trained on the small table of labelled blocks
below, keeps the blocks of the article.

Forms and containers with names like ``sidebar`` are mostly furniture, but some
wrap the whole article. The tree judges their blocks by words and links alone;
they count where they enclose the page's heading with its text, or nearly all
long blocks of a page without one. Comments, notices and adverts never do,
however long they are.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is no text of the page, and comments.
UNSEEN = re.compile(r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<option(?=[\s/>])[^>]*>[^<]*|<svg(?=[\s/])(?:"[^"]*"|'[^']*'|[^'">])*+(?<=/)>|"""
                    r"<(script|style|title|template|textarea|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)", re.S | re.I)
#: Elements that hide their content only where they are closed: the element, and its end.
CLOSED = [(re.compile(rf"<{tag}(?=[\s/>]).*?</{tag}\s*>", re.S | re.I), re.compile(rf"</{tag}\s*>", re.I)) for tag in ("svg", "select", "object")]
TAG = re.compile(r"""<(?:(/?)([a-zA-Z][\w:-]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>|[!?/][^>]*>)""")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
CONTENT_TAGS = {"article", "main"}
FURNITURE_TAGS = set("nav header footer aside menu button dialog noscript".split())
FORM_TAGS = {"form", "fieldset"}
CONTENT_WORDS = set("article content post entry story main maintext articlebody".split())
#: Names of what is never the article, and of page furniture that may wrap it.
ASIDE_WORDS = set("ad ads advert advertisement adsense alert banner breadcrumb breadcrumbs comment comments consent cookie cookies "
                  "dialog disqus gdpr login modal newsletter notice popup promo promoted related reply respond share sharing signup "
                  "social sponsor sponsored subscribe subscription".split())
FURNITURE_WORDS = set("contentinfo footer form header masthead menu nav navbar navigation search sidebar toolbar widget complementary".split())
#: Names that tell what is around or missing, not what the element is, by their first word or by any: ``has-sidebar``, ``ad-free``.
ABOUT_OTHERS = {"has", "with", "no", "without"}
ABOUT_STATE = set("less free open closed enabled disabled layout".split())
#: Words from which a block is long, and the link density up to which it has few links.
LONG_WORDS, FEW_LINKS = 25, 0.3
#: Share of a page's long text from which a furniture-like container without a heading is the article.
NEARLY_ALL = 0.8

#: Labelled blocks: place (1 in content, -1 in page furniture, 0 neither), then words and link density of the block,
#: of the one before and of the one after, then 1 for text of the article.
BLOCKS = (
    (1, 80, 0.0, 12, 0.0, 95, 0.0, 1), (1, 9, 0.0, 0, 0.0, 60, 0.0, 1), (1, 2, 0.0, 70, 0.0, 45, 0.0, 1),
    (1, 3, 0.0, 2, 0.0, 1, 0.0, 1), (1, 40, 0.2, 60, 0.0, 30, 0.0, 1), (1, 1, 0.0, 1, 1.0, 5, 1.0, 1),
    (1, 120, 0.05, 3, 1.0, 0, 0.0, 1), (1, 6, 1.0, 50, 0.0, 40, 0.0, 1), (1, 25, 0.0, 10, 0.0, 8, 0.0, 1),
    (1, 5, 0.0, 0, 0.0, 0, 0.0, 1), (1, 15, 0.4, 30, 0.1, 2, 0.0, 1), (1, 200, 0.0, 150, 0.0, 170, 0.0, 1),
    (-1, 1, 1.0, 0, 0.0, 1, 1.0, 0), (-1, 2, 1.0, 1, 1.0, 1, 1.0, 0), (-1, 12, 0.0, 1, 1.0, 15, 0.0, 0),
    (-1, 45, 0.0, 20, 0.0, 3, 0.0, 0), (-1, 8, 0.1, 110, 0.0, 0, 0.0, 0), (-1, 90, 0.0, 80, 0.0, 0, 0.0, 0),
    (-1, 3, 0.0, 60, 0.0, 2, 0.0, 0), (-1, 20, 0.5, 5, 1.0, 6, 1.0, 0), (-1, 150, 0.0, 4, 0.0, 60, 0.0, 0),
    (0, 70, 0.0, 8, 0.0, 55, 0.0, 1), (0, 35, 0.05, 60, 0.0, 80, 0.1, 1), (0, 120, 0.1, 2, 1.0, 4, 1.0, 1),
    (0, 22, 0.0, 3, 0.0, 40, 0.0, 1), (0, 7, 0.0, 2, 1.0, 65, 0.0, 1), (0, 4, 0.0, 75, 0.0, 90, 0.0, 1),
    (0, 10, 0.0, 45, 0.0, 50, 0.1, 1), (0, 18, 0.1, 60, 0.0, 3, 0.0, 1), (0, 50, 0.2, 0, 0.0, 0, 0.0, 1),
    (0, 25, 0.0, 0, 0.0, 1, 1.0, 1), (0, 16, 0.0, 5, 0.0, 6, 0.0, 1), (0, 28, 0.0, 12, 0.0, 10, 0.0, 1),
    (0, 2, 1.0, 2, 1.0, 3, 1.0, 0), (0, 30, 0.9, 4, 1.0, 3, 1.0, 0), (0, 5, 0.0, 1, 1.0, 2, 1.0, 0),
    (0, 3, 0.0, 6, 0.5, 4, 0.0, 0), (0, 8, 0.8, 70, 0.0, 60, 0.0, 0), (0, 6, 0.0, 4, 0.0, 0, 0.0, 0),
    (0, 40, 0.7, 50, 0.0, 2, 1.0, 0), (0, 1, 0.0, 0, 0.0, 1, 1.0, 0), (0, 12, 0.6, 3, 0.0, 5, 0.9, 0),
    (0, 2, 0.0, 0, 0.0, 40, 0.0, 1), (0, 3, 0.0, 1, 1.0, 50, 0.0, 1), (0, 1, 0.0, 40, 0.0, 60, 0.0, 1),
    (0, 2, 1.0, 0, 0.0, 40, 0.0, 0), (0, 3, 1.0, 60, 0.0, 50, 0.0, 0), (0, 45, 1.0, 40, 0.0, 0, 0.0, 0),
)


def _named(attributes: str) -> tuple[str, bool, bool]:
    """The furniture words among an element's names, whether one is never the article, and whether a name stands for content.

    A name of one word says more than a word within a longer name: ``post sidebar-right`` is a post. In a longer
    name, what is never the article outweighs content: ``comment-content`` is a comment.
    """
    names = [set(w) for m in NAMES.findall(attributes) for n in "".join(m).lower().split()
             if (w := re.findall("[a-z]+", n)) and w[0] not in ABOUT_OTHERS and not ABOUT_STATE & set(w)]
    content = [n for n in names if n & CONTENT_WORDS and not n & ASIDE_WORDS]
    telling = [n for n in names if len(n) == 1] if any(len(n) == 1 for n in content) else names
    words = {w for n in telling for w in n}
    return " ".join(sorted(words & (ASIDE_WORDS | FURNITURE_WORDS))), bool(words & ASIDE_WORDS), bool(content)


def _place(tag: str, attributes: str, around: tuple[int, str]) -> tuple[int, str]:
    """1 inside content, -1 inside page furniture, 0 inside neither; then the furniture-like name of the container
    around, if any. A header in an article is the article's own."""
    place, container = around
    if place < 0 or tag in ("body", "html"):
        return around
    if tag == "main":
        return 1, ""
    if tag == "header" and place > 0:
        return around
    if tag in FURNITURE_TAGS:
        return -1, container
    name, never, content = _named(attributes)
    if never and not content:
        return -1, container
    if name or tag in FORM_TAGS:
        return int(tag in CONTENT_TAGS), name or "form"
    return (1 if content or tag in CONTENT_TAGS else place), container


def text_blocks(page: str) -> list[tuple[str, int, float, int, str, bool]]:
    """Blocks of a page in order: text, words, share of words in links, place, name of a furniture-like container,
    and whether the block is a main heading."""
    blocks: list[tuple[str, int, float, int, str, bool]] = []
    parts: list[str] = []
    linked: list[str] = []
    around: list[tuple[str, tuple[int, str]]] = [("", (0, ""))]
    link = False

    def end() -> None:
        words = html.unescape("".join(parts)).split()
        if words:
            in_links = len(html.unescape(" ".join(linked)).split())
            blocks.append((" ".join(words), len(words), min(1.0, in_links / len(words)), *around[-1][1], around[-1][0] == "h1"))
        parts.clear()
        linked.clear()

    def add(text: str) -> None:
        parts.append(text)
        if link:
            linked.append(text)

    at = 0
    page = UNSEEN.sub(" ", page)
    for element, close in CLOSED:
        last = max((m.end() for m in close.finditer(page)), default=0)
        page = element.sub(" ", page[:last]) + page[last:]
    for m in TAG.finditer(page):
        add(page[at:m.start()])
        at = m.end()
        tag = (m[2] or "").lower()
        if tag == "a":
            link = not m[1]
        elif tag == "br":
            add(" ")
        if not tag or tag in INLINE:
            continue
        end()
        if m[1]:
            open_at = next((i for i in reversed(range(1, len(around))) if around[i][0] == tag), 0)
            if open_at:
                del around[open_at:]
        elif tag not in VOID and not m[3].endswith("/") and tag not in ("p", "li", "dt", "dd", "tr", "td", "th", "option"):
            around.append((tag, _place(tag, m[3], around[-1][1])))
    add(page[at:])
    end()
    return blocks


class Tree:
    """A binary decision tree that splits where impurity falls most, until a node holds one label."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        self.label = int(y.mean() >= 0.5)
        self.split: tuple[int, float] | None = None
        best = 0.0
        for f in range(x.shape[1]) if 0 < y.mean() < 1 else ():
            values = np.unique(x[:, f])
            for cut in (values[1:] + values[:-1]) / 2:
                left, right = y[x[:, f] <= cut], y[x[:, f] > cut]
                gain = len(y) * y.var() - len(left) * left.var() - len(right) * right.var()
                if gain > best + 1e-9:
                    best, self.split = gain, (f, float(cut))
        if self.split:
            low = x[:, self.split[0]] <= self.split[1]
            self.low, self.high = Tree(x[low], y[low]), Tree(x[~low], y[~low])

    def keeps(self, row: tuple) -> bool:
        node = self
        while node.split:
            node = node.low if row[node.split[0]] <= node.split[1] else node.high
        return bool(node.label)


@cache
def block_tree() -> Tree:
    table = np.array(BLOCKS)
    return Tree(table[:, :-1], table[:, -1])


def _article_container(blocks: list[tuple[str, int, float, int, str, bool]]) -> str:
    """Name of the furniture-like containers that hold the article; empty if it stands outside all of them."""
    held: Counter[str] = Counter()
    for _, words, links, place, container, _ in blocks:
        if words >= LONG_WORDS and links <= FEW_LINKS:
            if place > 0 and not container:
                return ""
            held[container] += words
    headed = next((b[4] for b in blocks if b[5] and held[b[4]]), None)
    if headed is not None:
        return headed if held[headed] > held[""] else ""
    most = max(held, key=held.get, default="")
    return most if held[most] >= NEARLY_ALL * held.total() else ""


def main_text(page: str | None) -> str:
    """Article text of a page: kept blocks in page order, one to a line; empty if there is none.

    Blocks in forms and furniture-like containers are left out, unless the article stands in one.
    """
    blocks = text_blocks(page or "")
    sizes = [(0, 0.0), *(b[1:3] for b in blocks), (0, 0.0)]
    tree = block_tree()
    kept = [b for i, b in enumerate(blocks) if tree.keeps((b[3], *sizes[i + 1], *sizes[i], *sizes[i + 2]))]
    article_in = {"", _article_container(kept)}
    return "\n".join(b[0] for b in kept if b[4] in article_in)


def extracted(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with ``text``, the page's main text; other columns stay.

    A null or empty page gives an empty text. Repeated pages give the same text.
    """
    pages = pages.drop("text")

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("html")
            yield batch.set_column(at, "text", pa.array(map(main_text, batch.column(at).to_pylist()), pa.string()))

    kept = [F.lit("").alias("text") if c == "html" else F.col(c) for c in pages.columns]
    return pages.mapInArrow(extract, pages.select(*kept).schema)


def page_text_report(pages: DataFrame) -> DataFrame:
    """Main text of every page and its length in code points."""
    return extracted(pages.select("page_id", "url", "html")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
