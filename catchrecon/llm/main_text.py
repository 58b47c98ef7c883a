"""The main text of web pages: flat text blocks, told apart by a decision tree.

A page is read once, tag by tag, into its text blocks in page order. A block is described by its
words, its link density (share of words inside links), the same of both neighbours, and the kind
of page section that it stands in. A small decision tree, trained on the labelled table below,
says whether it belongs to the main text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Blocks of made-up pages, labelled by hand. section: 1 article or main content, -1 surroundings
#: (menu, header, footer, sidebar, notice, advert, form, comments), 0 neither is marked. Link densities are in percent.
LABELLED_BLOCKS = """
words,links,words_before,links_before,words_after,links_after,section,main
1,100,0,0,1,100,-1,0
2,100,1,100,1,100,-1,0
1,100,2,100,60,0,-1,0
9,0,1,100,8,0,-1,0
45,0,80,0,30,0,-1,0
70,0,45,0,12,0,-1,0
30,5,70,0,0,0,-1,0
7,30,90,0,0,0,-1,0
12,0,1,100,9,0,-1,0
150,2,20,0,40,0,-1,0
8,0,12,0,55,0,1,1
6,0,1,100,6,0,1,1
55,0,8,0,70,3,1,1
70,3,55,0,1,0,1,1
1,0,70,3,40,0,1,1
2,0,1,0,1,0,1,1
120,10,1,0,3,0,1,1
3,0,120,10,90,0,1,1
25,40,90,0,60,0,1,1
14,0,200,0,7,30,1,1
1,0,8,0,0,0,1,1
4,0,0,0,0,0,1,1
10,50,40,0,35,0,1,1
6,100,80,0,5,100,1,1
5,100,6,100,7,100,1,1
7,100,5,100,9,20,1,1
2,100,60,0,3,100,1,1
3,100,2,100,0,0,1,1
60,0,5,0,80,0,0,1
80,5,60,0,45,0,0,1
45,0,80,5,6,0,0,1
6,0,45,0,70,0,0,1
4,0,90,0,65,0,0,1
2,0,50,2,40,0,0,1
70,0,6,0,12,0,0,1
14,0,70,0,35,0,0,1
12,0,60,0,30,0,0,1
18,0,25,0,22,0,0,1
22,0,18,0,5,100,0,1
60,0,70,0,0,0,0,1
40,0,55,0,2,100,0,1
30,0,45,0,3,0,0,1
25,4,30,0,1,100,0,1
35,20,50,0,20,0,0,1
7,0,1,100,75,0,0,1
9,0,2,100,50,0,0,1
1,100,0,0,1,100,0,0
2,100,1,100,2,100,0,0
3,100,2,100,7,0,0,0
12,90,3,100,4,80,0,0
25,85,12,90,9,100,0,0
5,0,1,100,4,100,0,0
4,0,3,100,2,0,0,0
3,0,5,0,4,0,0,0
6,0,22,0,0,0,0,0
8,25,14,0,0,0,0,0
5,40,60,0,3,100,0,0
2,0,0,0,2,100,0,0
4,0,0,0,5,100,0,0
7,0,40,0,4,0,0,0
"""

#: Tags that stand within a block's text; all others end it.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements whose content is no page text.
UNREAD = frozenset("script style title textarea noscript template iframe object svg math select button".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SURROUNDINGS = frozenset("nav header footer aside form menu dialog".split())
CONTENT = frozenset("article main".split())
SURROUNDING_NAMES = re.compile(
    r"(?:^|[\s_-])(?:nav|navbar|navigation|menu|header|masthead|footer|sidebar|aside|ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|gdpr|notice|alert|popup|modal"
    r"|overlay|comments?|disqus|replies|respond|share|sharing|social|related|recommended|newsletter|subscribe|signup|login|search|breadcrumbs?|pagination|widget|toolbar|copyright|hidden)(?:$|[\s_-])",
    re.IGNORECASE,
)
CONTENT_NAMES = re.compile(r"(?:^|[\s_-])(?:article|content|main|post|h?entry|story|body|text)(?:$|[\s_-])", re.IGNORECASE)
#: Names that say what a page has or how it looks, not what an element is, as in "no-sidebar" or "comments-open".
STATE_NAMES = re.compile(r"(?:no|has|with|without|show|hide|overflow)[_-].*|.*[_-](?:open|closed|on|off|enabled|disabled|layout)", re.IGNORECASE)
#: Names of a sidebar, or of a page that has one on that side.
SIDE_NAMES = re.compile(r"(?:left|right)[_-]\w+|\w+[_-](?:left|right)", re.IGNORECASE)
#: Names of a heading area, which belongs to the content that it stands in.
HEADING_NAMES = re.compile(r"(?<!\S)(?:(?:article|content|main|post|entry|story|page|section)[_-])?header(?!\S)", re.IGNORECASE)
#: Content names that also describe surroundings, as in "main menu".
VAGUE_NAMES = frozenset("main body text".split())
HIDDEN = re.compile(r"(?<![\w:-])hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.IGNORECASE)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
TAG = re.compile(r"<(?:(!--)|(/?)([a-zA-Z][\w:-]*)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|(/?)([a-zA-Z][\w:-]*)([^>]*)>|[!?/][^>]*>)")


@dataclass
class Block:
    section: int
    parts: list[str] = field(default_factory=list)
    linked: list[str] = field(default_factory=list)


@lru_cache(4096)
def _named(names: str) -> int:
    """What the names of an element say: 1 content, -1 a side of the page, -2 other surroundings, 0 nothing.

    Each name counts as a whole. A content name wins over surroundings, but a vague one not over a plain word for them.
    """
    told = [name for name in names.lower().split() if not STATE_NAMES.fullmatch(name)]
    around = [name for name in told if SURROUNDING_NAMES.search(name)]
    content = {name for name in told if CONTENT_NAMES.search(name)}.difference(around)
    if content and (content - VAGUE_NAMES or not any(SURROUNDING_NAMES.fullmatch(name) for name in around)):
        return 1
    if around:
        return -1 if all(SIDE_NAMES.fullmatch(name) for name in around) else -2
    return 0


def _section(tag: str, attributes: str, around: int) -> int:
    """What an element says about its text: 2 is inside an article; -2 marks surroundings that no article inside undoes, as comments hold."""
    if around == -2 or attributes and HIDDEN.search(attributes):
        return -2
    names = " ".join("".join(found) for found in NAMES.findall(attributes)) if attributes and tag not in ("html", "body") else ""
    named = _named(HEADING_NAMES.sub("", names) if around >= 1 else names) if names else 0
    if tag in CONTENT and (named >= 0 or around < 2):  # one inside another, named as surroundings, is a comment or an advert
        return 2 if tag == "article" else max(around, 1)
    if named < 0:
        return named
    if named:
        return max(around, 1)
    if tag in SURROUNDINGS and not (tag == "header" and around >= 1):
        return -1
    return around


def text_blocks(page: str) -> list[Block]:
    """The blocks of a page in order, those without any text left out."""
    blocks, at, links = [Block(0)], 0, 0
    open_tags: list[tuple[str, int]] = []
    open_names: Counter[str] = Counter()
    last = page.rfind(">") + 1  # no tag ends beyond it
    lowered = None

    def add(piece: str) -> None:
        if piece:
            blocks[-1].parts.append(piece)
            if links:
                blocks[-1].linked.append(piece)

    while found := TAG.search(page, at, last):
        add(page[at : found.start()])
        at = found.end()
        if found[1]:
            end = page.find("-->", found.start() + 4)
            at = len(page) if end < 0 else end + 3
            continue
        tag, closing = (found[3] or found[6] or "").lower(), bool(found[2] or found[5])
        if not tag:
            continue
        if tag in UNREAD and not closing:
            lowered = lowered or page.lower()
            if len(lowered) != len(page):  # some capitals grow when lowered
                lowered = re.sub("[A-Z]+", lambda letters: letters[0].lower(), page)
            end = lowered.find(f"</{tag}", at)
            at = len(page) if end < 0 else end
            continue
        if tag == "a":
            links = 0 if closing else 1
        if tag == "br":
            add(" ")
        if tag in INLINE or tag in UNREAD:
            continue
        if closing:
            while open_names[tag]:
                name, _ = open_tags.pop()
                open_names[name] -= 1
                if name == tag:
                    break
        elif tag not in EMPTY and tag not in ("p", "li", "td", "th", "tr", "dt", "dd", "option"):
            open_tags.append((tag, _section(tag, found[4] or found[7] or "", open_tags[-1][1] if open_tags else 0)))
            open_names[tag] += 1
        links = 0
        section = open_tags[-1][1] if open_tags else 0
        if not closing and tag in ("p", "li", "td", "th", "tr", "dt", "dd", "option"):
            section = _section(tag, found[4] or found[7] or "", section)
        if blocks[-1].parts:
            blocks.append(Block(section))
        else:
            blocks[-1].section = section
    add(page[at:])
    return blocks


def _words(pieces: list[str]) -> str:
    return " ".join(html.unescape("".join(pieces)).split())


def _features(blocks: list[tuple[str, int, int]]) -> np.ndarray:
    """words, link density before and after, and section of each (text, linked words, section)."""
    words = np.array([text.count(" ") + 1 for text, _, _ in blocks], float)
    links = np.array([100 * linked for _, linked, _ in blocks]) / words
    own = np.stack([words, links], axis=1)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    return np.concatenate([own, before, after, np.array([[min(max(section, -1), 1)] for *_, section in blocks])], axis=1)


@dataclass
class Tree:
    """Rows with ``column`` <= ``limit`` go to ``low``, others to ``high``; a leaf has only ``share``, that of main text."""

    share: float
    column: int = 0
    limit: float = 0.0
    low: Tree | None = None
    high: Tree | None = None

    def predict(self, rows: np.ndarray) -> np.ndarray:
        if self.low is None or self.high is None:
            return np.full(len(rows), self.share)
        return np.where(rows[:, self.column] <= self.limit, self.low.predict(rows), self.high.predict(rows))


def grow_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 6) -> Tree:
    """A tree whose splits lower the Gini impurity most; ties go to the first column and lowest limit."""
    share, best = float(labels.mean()), None
    if depth and 0 < share < 1:
        for column in range(rows.shape[1]):
            values = np.unique(rows[:, column])
            for limit in (values[:-1] + values[1:]) / 2:
                low = rows[:, column] <= limit
                impurity = sum(part.sum() * labels[part].mean() * (1 - labels[part].mean()) for part in (low, ~low))
                if best is None or impurity < best[0] - 1e-9:
                    best = impurity, column, float(limit), low
    if best is None:
        return Tree(share)
    _, column, limit, low = best
    return Tree(share, column, limit, grow_tree(rows[low], labels[low], depth - 1), grow_tree(rows[~low], labels[~low], depth - 1))


def train_block_tree(table: str = LABELLED_BLOCKS) -> Tree:
    """Train on labelled blocks, given as comma-separated lines under a header; the last column is the label."""
    rows = np.array([line.split(",") for line in table.split()[1:]], float)
    return grow_tree(rows[:, :-1], rows[:, -1])


def main_text(page: str | None, tree: Tree) -> str:
    found = [(_words(b.parts), b) for b in text_blocks(page or "")]
    blocks = [(text, len(_words(b.linked).split()), b.section) for text, b in found if text]
    if not blocks:
        return ""
    return "\n".join(text for (text, *_), share in zip(blocks, tree.predict(_features(blocks)), strict=True) if share > 0.5)


def extract_main_text(pages: DataFrame, tree: Tree, page: str = "html") -> DataFrame:
    """Add ``text``, the page's main text, one line for each block; a column of that name is replaced.

    Character references are decoded and white space within a block becomes one space. Null and
    empty pages, and those without main text, give an empty text. Unclosed tags, comments and scripts are read to the page's end.
    """

    def extract(column: pa.Array) -> pa.Array:
        return pa.array([main_text(value.as_py(), tree) for value in column], pa.string())

    return pages.withColumn("text", F.arrow_udf(extract, "string")(F.col(page)))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of each of ``pages`` and its length in code points."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages, train_block_tree()).select("page_id", "url", "text").withColumn("n_chars", F.length("text").cast("long"))
