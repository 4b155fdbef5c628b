"""The main text of web pages, cut free of their boilerplate by a minimum cut.

A page's text falls into blocks, the runs of text between block-level tags.  A linear
classifier looks at each block (length, punctuation, share of links, what the elements
around it are called) and says how costly it would be to label it content, and how costly
boilerplate.  These costs are the capacities to the two terminals of a graph.  Edges of a
small capacity join each block with the next one and with the next one below the same
parent, as neighbours mostly share a label.  The minimum cut separates content from
boilerplate at the lowest total cost, and its value is found as a maximum flow.

The nearest element with a telling tag or name counts in full, those around it by a third
each time.  Elements around the page's main part are its frame: that one is a form, or is
called after the sidebar beside it, says nothing about the text within.

Defined results: a null or empty page, or one without content, gives an empty text.
Character references are decoded, white space within a block becomes one space, and
blocks are joined by an empty line.  Each page is handled by itself: repeated rows
give repeated results and null ids are carried along.  Other columns are ignored.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements whose text is never shown as text.
UNSEEN = "script|style|noscript|template|title|textarea|select|iframe|object|svg|math|canvas|audio|video"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({UNSEEN})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)>|<[!?/][^>]*>""", re.S | re.I)
#: A tag that the end of the page cuts off.
CUT_OFF = re.compile(r"<[a-zA-Z/!?]")
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?<![\w-])hidden(?![\w-])|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

BLOCKS = frozenset(
    "address article aside blockquote body button center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split())
#: An opening tag of the first ends an open element of the second kind.
ENDS = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th"},
        "td": {"td", "th"}, "th": {"td", "th"}} | {tag: {"p"} for tag in (
            "article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol pre "
            "section table ul".split())}
BOILERPLATE_TAGS = frozenset("aside button dialog footer head menu nav".split())
CONTENT_TAGS = frozenset("article main".split())
#: Their names tell how they look, not what they are.
UNNAMED_TAGS = CONTENT_TAGS | frozenset("html body h1 h2 h3 h4 h5 h6".split())
COMMENT_NAMES = frozenset("comment comments discussion disqus replies reply respond responses".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner banners breadcrumb breadcrumbs consent contentinfo cookie "
    "cookies copyright footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices notification "
    "pager pagination popup promo promotion recommended related search share sharing sidebar signup social sponsor "
    "sponsored subscribe subscription toolbar widget widgets".split())
CONTENT_NAMES = frozenset("article content entry main post story".split())

CONTENT, BOILERPLATE, COMMENTS = 5.0, -10.0, -14.0
NEXT_BLOCK, SAME_PARENT = 0.4, 0.6


@dataclass(slots=True)
class Element:
    """``sure`` is what its tag says, ``named`` what its name says or that it is a form."""

    tag: str
    number: int
    around: int = -1
    content: bool = False
    sure: float = 0.0
    named: float = 0.0


def named_cost(tag: str, attributes: str, within: bool) -> float:
    """What the words in class, id and role say: comments before all, else the last telling word of each name.

    A header is boilerplate unless it stands ``within`` content.
    """
    kinds = set()
    for found in NAMED.findall(attributes):
        for name in "".join(found).split():
            words = [w.lower() for w in WORD.findall(name)]
            if not COMMENT_NAMES.isdisjoint(words):
                kinds.add(COMMENTS)
            elif telling := [w for w in words if w in BOILERPLATE_NAMES or w in CONTENT_NAMES or w == "header" and not within]:
                kinds.add(CONTENT if telling[-1] in CONTENT_NAMES else BOILERPLATE)
    if COMMENTS in kinds and tag in UNNAMED_TAGS:
        # An article may be a comment itself, unless it is also called a post or the like.
        return COMMENTS if tag == "article" and CONTENT not in kinds else 0.0
    if COMMENTS in kinds:
        return COMMENTS
    return 0.0 if tag in UNNAMED_TAGS or {CONTENT, BOILERPLATE} <= kinds else sum(kinds)


@dataclass(slots=True)
class Block:
    text: str
    linked: int
    element: Element


@dataclass(slots=True)
class Page:
    """Reads a page's tags in order and gathers its blocks."""

    elements: list[Element] = field(default_factory=lambda: [Element("", 0)])
    open: list[Element] = field(init=False)
    blocks: list[Block] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    links: int = 0

    def __post_init__(self) -> None:
        self.open = self.elements[:]

    def flush(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                self.blocks.append(Block(text, self.linked, self.open[-1]))
            self.parts, self.linked = [], 0

    def text(self, raw: str) -> None:
        if raw:
            shown = unescape(raw) if "&" in raw else raw
            self.parts.append(shown)
            if self.links:
                self.linked += len(shown)

    def start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self.links = 1
        elif tag in ("br", "img", "input", "wbr"):
            self.parts.append("" if tag == "wbr" else " ")
        if tag not in BLOCKS and not (attributes and HIDDEN.search(attributes)):
            return
        if tag in BLOCKS:
            self.flush()
            ended = ENDS.get(tag, ())
            while self.open[-1].tag in ended:
                self.open.pop()
        if tag == "hr" or tag not in BLOCKS:
            return
        around = self.open[-1]
        made = Element(tag, len(self.elements), around.number)
        if attributes:
            made.named = named_cost(tag, attributes, around.content)
        # The heading part of an article belongs to it, that of the page does not.
        header = tag == "header" and not around.content
        if tag in BOILERPLATE_TAGS or header or attributes and HIDDEN.search(attributes):
            made.sure = BOILERPLATE
        elif tag in CONTENT_TAGS:
            made.sure = CONTENT
        elif tag == "form":
            made.named = min(made.named, BOILERPLATE)
        made.content = around.content or made.sure + made.named > 0
        self.elements.append(made)
        self.open.append(made)

    def end(self, tag: str) -> None:
        if tag == "a":
            self.links = 0
        if tag in BLOCKS:
            self.flush()
            for at in range(len(self.open) - 1, 0, -1):
                if self.open[at].tag == tag:
                    del self.open[at:]
                    break


def read_page(html: str) -> Page:
    """The page's elements, and its blocks of text in order."""
    page, at = Page(), 0
    for token in TOKEN.finditer(html, 0, html.rfind(">") + 1):
        page.text(html[at : token.start()])
        at = token.end()
        if tag := token[3]:
            if token[2]:
                page.end(tag.lower())
            else:
                page.start(tag.lower(), token[4])
    page.text(CUT_OFF.split(html[at:], maxsplit=1)[0])
    page.flush()
    return page


def looks(block: Block) -> float:
    """How much a block's own text looks like content, from -4 to 4."""
    text = block.text
    score = log2(text.count(" ") + 1) - 2.5 - 5 * block.linked / len(text)
    score += 1.5 * (text[-1] in ".!?:;\"”»…") + 2.0 * (block.element.tag in ("h1", "h2", "h3", "p", "pre", "blockquote"))
    return max(-4.0, min(4.0, score))


def frame(page: Page, own: list[float]) -> set[int]:
    """Numbers of the elements around the page's main part, itself included.

    The main part is the innermost element marked as content that holds most of such text.
    Without marks it is the innermost one with over half of the page's text and its main
    heading or, on a page without one, three blocks of prose.
    """
    elements = page.elements
    text, prose, heads = ([0] * len(elements) for _ in range(3))
    for block, score in zip(page.blocks, own, strict=True):
        at = block.element.number
        text[at] += len(block.text) - min(block.linked, len(block.text))
        prose[at] += score >= 3
        heads[at] += block.element.tag == "h1"
    for e in reversed(elements[1:]):
        for sums in (text, prose, heads):
            sums[e.around] += sums[e.number]
    apart, comments = [False] * len(elements), [False] * len(elements)
    for e in elements[1:]:
        apart[e.number] = apart[e.around] or e.sure < 0
        comments[e.number] = comments[e.around] or e.named == COMMENTS
    found = [e.number for e in elements if e.sure + e.named > 0 and not apart[e.number] and not comments[e.number]]
    most = max((text[n] for n in found), default=0)
    if not most:
        found = [e.number for e in elements if not apart[e.number]
                 and (heads[e.number] if heads[0] else prose[e.number] >= 3 and not comments[e.number])]
        most = text[0]
    main = max((n for n in found if 2 * text[n] > most), default=0)
    # Within it, what holds most of its text and several blocks of prose is frame as well.
    inside = [False] * len(elements)
    at = main
    for e in elements[main:]:
        inside[e.number] = e.number == main or inside[e.around]
        if main and inside[e.number] and 2 * text[e.number] > text[main] and prose[e.number] >= 3 and not (
                apart[e.number] or comments[e.number]):
            at = e.number
    around = set()
    while at > 0:
        around.add(at)
        at = elements[at].around
    return around


def preferences(page: Page) -> list[float]:
    """The classifier: above 0 a block looks like content, below like boilerplate."""
    own = [looks(block) for block in page.blocks]
    framing = frame(page, own)
    marks = [0.0] * len(page.elements)
    for e in page.elements[1:]:
        mark = e.sure + (max(e.named, 0.0) if e.number in framing else e.named)
        marks[e.number] = mark + marks[e.around] / 3 if mark else marks[e.around]
    return [score + marks[block.element.number] for score, block in zip(own, page.blocks, strict=True)]


def minimum_cut(terminal: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Which nodes lie on the source's side of the minimum cut.

    ``terminal`` holds each node's capacity from the source (above 0) or to the sink
    (below); ``edges`` join two nodes with a capacity that holds both ways.
    """
    n = len(terminal)
    room: list[dict[int, float]] = [{} for _ in range(n)]
    for (a, b), capacity in edges.items():
        room[a][b] = room[a].get(b, 0.0) + capacity
        room[b][a] = room[b].get(a, 0.0) + capacity
    # A node whose own capacity outweighs its edges is never cut from its terminal.
    left = list(terminal)
    if all(abs(t) > sum(near.values()) for t, near in zip(left, room, strict=True)):
        return [t > 0 for t in left]
    # Sources send their flow one after the other to the nearest sink with room.  What a source
    # reaches when no sink is left stays cut off from all sinks, so no later search enters it.
    cut_off = [False] * n
    for source in range(n):
        while left[source] > 1e-9 and not cut_off[source]:
            came, queue, end = {source: -1}, deque([source]), -1
            while queue and end < 0:
                a = queue.popleft()
                for b, capacity in room[a].items():
                    if capacity > 1e-9 and b not in came and not cut_off[b]:
                        came[b] = a
                        if left[b] < -1e-9:
                            end = b
                            break
                        queue.append(b)
            if end < 0:
                for a in came:
                    cut_off[a] = True
                break
            path = [end]
            while came[path[-1]] >= 0:
                path.append(came[path[-1]])
            steps = list(zip(path, path[1:], strict=False))
            flow = min(left[source], -left[end], *(room[a][b] for b, a in steps))
            left[source] -= flow
            left[end] += flow
            for b, a in steps:
                room[a][b] -= flow
                room[b][a] += flow
    return cut_off


def main_text(html: str) -> str:
    """The page's content blocks, joined by empty lines."""
    page = read_page(html)
    found = page.blocks
    edges: dict[tuple[int, int], float] = {}
    below: dict[int, int] = {}
    for i, block in enumerate(found):
        if i:
            edges[i - 1, i] = NEXT_BLOCK
        before = below.get(block.element.around)
        if before is not None:
            edges[before, i] = edges.get((before, i), 0.0) + SAME_PARENT
        below[block.element.around] = i
    content = minimum_cut(preferences(page), edges)
    return "\n\n".join(block.text for block, kept in zip(found, content, strict=True) if kept)


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url and main text of every row of ``pages``."""

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array((main_text(html.as_py() or "") for html in batch["html"]), pa.string())
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], found], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(texts, "page_id long, url string, text string")


def run_page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page, with its length."""
    return extract(spark.read.parquet(f"{sf_dir}/pages.parquet")).withColumn(
        "n_chars", F.char_length("text").cast("long"))
