"""Main text of web pages from flat text blocks.

A page is cut into blocks at its block-level tags.  A decision tree looks at each
block's number of words and share of linked words, at those of its neighbours,
and at where the markup puts the block.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from popstrat.tables import table_path

#: Elements whose content is no text of the page.
HIDDEN = "script|style|noscript|template|svg|math|iframe|object|title|textarea|select"
TOKENS = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?:svg|math)\b(?:[^>"']++|"[^"]*+"|'[^']*+')*+(?<=/)>"""  # complete without an end tag
    rf"|<({HIDDEN})\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)/?>|<(/?)([a-z][^\s/>]*)([^>]*)>""",
    re.DOTALL | re.IGNORECASE,
)
#: How each hidden element ends.
ENDED = {tag: re.compile(rf"</{tag}\s*>\Z", re.IGNORECASE) for tag in HIDDEN.split("|")}
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end by themselves where the next one begins, so they never hold blocks.
SELF_ENDING = frozenset("p li dt dd tr td th option thead tbody tfoot".split()) | VOID
AROUND = frozenset("nav footer aside form button dialog menu".split())
SIDE_WORD = (
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|contentinfo|cookies?|disqus|dialog|footer|"
    r"menu|modal|nav\w*|newsletter|notices?|pagination|popup|promo\w*|related|replies|reply|search|share|sharing|"
    r"sidebar|signup|social|sponsor\w*|subscribe|toolbar|widgets?)"
)
PART_WORD = (
    r"(?:area|articles?|bar|block|blog|body|bottom|box|buttons?|container|content|count|entry|form|global|group|header|"
    r"holder|icons?|inner|items?|links?|lists?|main|media|meta|mobile|module|page|panel|posts?|primary|respond|secondary|"
    r"section|single|site|slot|story|stories|text|thread|title|top|unit|wp|wrap|wrapper|\d+)"
)
#: Class, id and role names that tell what surrounds an article.  A name like has-sidebar or comments-open, with words
#: that name no part of a page, describes something else.
NAMED_AROUND = re.compile(
    rf"(?:^|(?<=\s))(?:{PART_WORD}[_-]+)*{SIDE_WORD}(?:[_-]+(?:{SIDE_WORD}|{PART_WORD}))*(?=$|\s)", re.IGNORECASE
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
SPACE = re.compile(r"\s+")


def _unfinished(m: re.Match) -> bool:
    """Whether a comment or hidden element goes on to the end of the page."""
    if m[0].startswith("<!--"):
        return len(m[0]) < 7 or not m[0].endswith("-->")
    return m[1] is not None and not ENDED[m[1].lower()].search(m[0], m[0].index(">") + 1)


@dataclass
class Block:
    text: str
    words: int
    linked: float  # share of the words that are in links
    around: bool  # inside an element for menus, adverts, comments and the like
    article: bool  # inside an article or main element


@dataclass
class Element:
    tag: str
    parent: Element | None
    around: bool  # by its tag
    named_around: bool
    article: bool  # is or is in an article or main element


def text_blocks(html: str) -> list[Block]:
    """The page's blocks of text in order; ends that are missing are taken from the elements around.

    Names do not count for what holds the page's article: its first main element and
    the first article in that, or the first article of a page without a main element.
    """
    blocks: list[Block] = []
    homes: list[Element] = []
    parts: list[tuple[str, bool]] = []
    root = Element("", None, False, False, False)
    elements, open_elements = [root], [root]
    holders: dict[str, list[Element]] = {}
    n_open: Counter[str] = Counter()
    in_link = False
    m = None

    def close_block() -> None:
        text = SPACE.sub(" ", unescape("".join(p for p, _ in parts))).strip()
        if text:
            words = text.count(" ") + 1
            linked = sum(len(unescape(p).split()) for p, link in parts if link)
            blocks.append(Block(text, words, min(1.0, linked / words), False, open_elements[-1].article))
            homes.append(open_elements[-1])
        parts.clear()

    at = 0
    # Behind the last > no tag is complete, so none is sought there again and again.
    last = html.rfind(">") + 1
    comment = html.find("<!--", last)
    for m in TOKENS.finditer(html, 0, last):
        if m.start() > at:
            parts.append((html[at : m.start()], in_link))
        at = m.end()
        tag = (m[3] or m[6] or "").lower()
        ends = (m[2] or m[5]) == "/"
        if tag == "a":
            in_link = not ends
        if not tag or tag in INLINE:
            if tag in ("br", "img"):
                parts.append((" ", in_link))
            continue
        close_block()
        if ends:
            if n_open[tag]:
                while (closed := open_elements.pop().tag) != tag:
                    n_open[closed] -= 1
                n_open[tag] -= 1
                in_link = False
        elif tag not in SELF_ENDING:
            parent = open_elements[-1]
            names = " ".join(filter(None, (x for n in NAMES.findall(m[4] or m[7] or "") for x in n)))
            around = tag in AROUND or tag == "header" and not parent.article
            named = tag != "body" and bool(NAMED_AROUND.search(names))
            element = Element(tag, parent, around, named, parent.article or tag in ("article", "main"))
            elements.append(element)
            open_elements.append(element)
            holder = None
            if tag == "main":
                holder = "main"
            elif tag == "article" and not named and not n_open["article"]:
                holder = "article in main" if n_open["main"] else "article"
            if holder is not None and holder not in holders:
                holders[holder] = open_elements[:]
            n_open[tag] += 1
    if m is None or at < last or not _unfinished(m):
        parts.append((html[at : comment if comment >= 0 else None], in_link))
    close_block()

    if "main" in holders:
        holders.pop("article", None)
    for element in (e for held in holders.values() for e in held):
        element.named_around = False
    for element in elements[1:]:  # parents come first
        element.around |= element.named_around or element.parent.around
    for block, home in zip(blocks, homes, strict=True):
        block.around = home.around
    return blocks


#: Blocks labelled by hand: words and linked share of the block, of the one before and of the one after; inside
#: menus, adverts and the like; place (1 in the article, 0 on a page that marks none, -1 outside it); part of the text.
LABELLED = """
words linked before linked_before after linked_after around place text
 40 0.00  35 0.00  50 0.00 0  1 1
  2 0.00  60 0.00  45 0.00 0  1 1
  1 0.00   1 0.00   1 0.00 0  1 1
  6 0.00   0 0.00  80 0.00 0  1 1
 90 0.10   8 0.00   0 0.00 0  1 1
  3 1.00  30 0.00  30 0.00 0  1 1
 12 0.50   5 0.00  70 0.00 0  1 1
  4 1.00   4 1.00   4 1.00 1  1 0
 30 0.05  40 0.00   6 0.50 1  1 0
  9 0.00  70 0.00   3 1.00 1  1 0
 15 0.00  80 0.00  20 0.00 1  1 0
  1 1.00   0 0.00   1 1.00 1 -1 0
  2 1.00   2 1.00   9 0.00 1 -1 0
 10 0.00   1 1.00   8 0.00 1 -1 0
 45 0.00   3 1.00   7 0.00 1 -1 0
 25 0.10  90 0.00   0 0.00 1 -1 0
 14 0.00  60 0.00   0 0.00 0 -1 0
 50 0.00   5 1.00  10 0.00 0 -1 0
  3 1.00   3 1.00   3 1.00 0 -1 0
 70 0.02  60 0.00  80 0.00 0  0 1
 35 0.00   7 0.00  40 0.00 0  0 1
 22 0.00  45 0.00  30 0.10 0  0 1
  5 0.00  50 0.00  60 0.00 0  0 1
  2 0.00  30 0.00  28 0.00 0  0 1
  8 0.00   2 1.00  55 0.00 0  0 1
 28 0.15  33 0.00   2 1.00 0  0 1
 60 0.00   0 0.00   0 0.00 0  0 1
  2 1.00   2 1.00   2 1.00 0  0 0
  1 1.00   0 0.00   3 1.00 0  0 0
  6 0.90  40 0.00   4 1.00 0  0 0
 20 0.80  15 0.90  18 0.70 0  0 0
  5 0.00   2 1.00   3 1.00 0  0 0
  4 0.00   4 1.00   0 0.00 0  0 0
  7 0.00   3 0.00   2 0.00 0  0 0
 40 0.00   2 1.00  50 0.00 1  0 0
  3 0.00  44 0.00  60 0.00 1  0 0
 12 0.20   8 0.00   5 1.00 1  0 0
 70 0.00  66 0.00   0 0.00 0  1 1
  3 0.00  66 0.00   0 0.00 0  1 1
 33 0.00   2 0.00   4 0.00 0  1 1
  8 0.00  12 0.00   9 0.00 0  1 1
 55 0.00  48 0.00  12 0.00 0  1 1
  4 0.00   3 0.00   5 0.00 0  1 1
 20 0.00  10 0.00   2 1.00 0  1 1
  7 0.00  90 0.00   1 1.00 0  1 1
  2 1.00   9 0.00   6 0.00 0  1 1
 80 0.00   9 1.00  70 0.00 1  1 0
 26 0.00  30 0.00  90 0.00 1  1 0
 60 0.00  75 0.00  55 0.00 1  0 0
 18 0.00  20 0.00  35 0.00 1  0 0
 44 0.00   1 1.00  38 0.00 1 -1 0
  6 1.00   6 1.00  41 0.00 1 -1 0
  9 0.00   1 1.00  60 0.00 1 -1 0
 30 0.00  25 0.00  64 0.00 0 -1 0
 11 0.00   3 0.00  90 0.00 0 -1 0
 25 0.90  40 0.00  60 0.00 0  0 0
 30 1.00   3 1.00  30 0.00 0  0 0
  8 0.90  35 0.00  50 0.00 0  0 0
 12 0.00  60 0.00   0 0.00 0  0 1
  9 0.00  45 0.00   2 1.00 0  0 1
 16 0.00  38 0.00   5 0.00 0  0 1
"""


def grow_tree(rows: np.ndarray, labels: np.ndarray):
    """A decision tree by least Gini impurity: (column, limit, tree up to it, tree above it), or a label."""
    if labels.min() == labels.max():
        return bool(labels[0])
    impurity = lambda part: len(part) * part.mean() * (1 - part.mean())
    splits = []
    for column in range(rows.shape[1]):
        values = np.unique(rows[:, column])
        for limit in (values[:-1] + values[1:]) / 2:
            low = rows[:, column] <= limit
            splits.append((impurity(labels[low]) + impurity(labels[~low]), -column, limit))
    if not splits:
        return bool(labels.mean() >= 0.5)
    _, column, limit = min(splits)
    low = rows[:, -column] <= limit
    return -column, limit, grow_tree(rows[low], labels[low]), grow_tree(rows[~low], labels[~low])


@cache
def block_tree():
    """The tree grown from the labelled blocks."""
    table = np.array([line.split() for line in LABELLED.strip().splitlines()[1:]], float)
    return grow_tree(table[:, :-1], table[:, -1])


def is_text(features: tuple[float, ...]) -> bool:
    node = block_tree()
    while not isinstance(node, bool):
        column, limit, low, high = node
        node = low if features[column] <= limit else high
    return node


def main_text(html: str) -> str:
    """The blocks of the page that the tree takes for its text, one a line."""
    blocks = text_blocks(html)
    marked = any(b.article for b in blocks)
    sizes = [(0, 0.0), *((b.words, b.linked) for b in blocks), (0, 0.0)]
    found = []
    for i, b in enumerate(blocks):
        place = (1 if b.article else -1) if marked else 0
        if is_text((*sizes[i + 1], *sizes[i], *sizes[i + 2], b.around, place)):
            found.append(b.text)
    return "\n".join(found)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py() or "") for html in batch.column(2)]
        sizes = pa.array([len(t) for t in texts], pa.int64())
        yield pa.record_batch(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string()), sizes], ["page_id", "url", "text", "n_chars"]
        )


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of each page.  Columns read: page_id, url, html; null html gives an empty text."""
    return pages.select("page_id", "url", "html").mapInArrow(
        _extract, "page_id long, url string, text string, n_chars long"
    )


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_text(spark.read.parquet(table_path(data_dir, "pages")))
