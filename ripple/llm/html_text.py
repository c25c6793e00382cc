"""The main text of web pages, separated from boilerplate by a minimum cut.

A page is cut into blocks of text.  A linear classifier turns each block's tag,
its surroundings, the names of its elements, its length and its share of link
text into two costs: of calling it content and of calling it boilerplate.
These are the capacities from a source and to a sink.  Blocks next to each
other, and consecutive blocks of the same element, are joined by smoothness
edges, so that a short paragraph in an article stays with its neighbours.  The
minimum cut is the labelling with the least total cost.

Boilerplate marks hold for everything inside an element, except where that
element wraps the page: many sites put a whole page in one form, or name its
outermost element after a sidebar in it.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([A-Za-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))*+)(?:>|\Z)",
    re.DOTALL,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.IGNORECASE)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements whose text is never part of a page's text.
SKIPPED = frozenset(
    "button canvas datalist iframe math noframes noscript object script select style svg template textarea title".split()
)
#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    """address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that an opening block element ends.
CLOSED_BY_BLOCK = HEADINGS | {"p"}
#: Elements without content.
EMPTY = frozenset(["hr"])

BOILERPLATE_TAGS = frozenset("aside dialog fieldset footer form menu nav".split())
#: Parts of class, id and role names that mark boilerplate.
BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice
    pager pagination popup promo promoted promotion related reply replies recommended respond search share sharing
    sidebar signup skip social sponsor sponsored subscribe toolbar widget""".split()
)
CONTENT_TAGS = frozenset(["article", "main"])


@dataclass(frozen=True)
class Weights:
    """The classifier's weights and the smoothness capacities; costs are their sums."""

    marked: float = 12.0  # boilerplate by tag or name, the element's own or one around it that does not wrap the page
    page_header: float = 6.0  # in a header outside an article
    linked: float = 4.0  # times the share of link text
    in_content: float = 4.0  # in an article or main element
    paragraph: float = 1.0
    heading: float = 1.0
    length: float = 2.0  # for 200 characters or more, less in proportion
    content: float = 0.5  # for any text
    next: float = 0.5  # edge between neighbouring blocks
    same_parent: float = 1.0  # edge between consecutive blocks of one element
    evidence: float = 1.5  # cost of dropping less that of keeping from which a block shows where the content is
    wrapped: int = 400  # characters that a wrapper without a main heading has at least


@dataclass
class Block:
    parent: int
    cost_of_dropping: float
    cost_of_keeping: float
    text: str


@dataclass
class _Mark:
    """An element marked as boilerplate; ``around`` is the place of the next one around it, -1 if there is none."""

    around: int
    hidden: bool
    has_main: bool = False
    has_title: bool = False
    plain: int = 0  # characters outside links


@dataclass
class _Element:
    tag: str
    number: int
    mark: int
    header: bool
    content: bool


@dataclass
class _Page:
    weights: Weights
    blocks: list[Block] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    marks: list[_Mark] = field(default_factory=list)
    block_marks: list[int] = field(default_factory=list)
    plain: int = 0

    def end_block(self, element: _Element, parent: int) -> None:
        text = " ".join("".join(self.parts).split())
        linked, self.parts, self.linked = self.linked, [], 0
        if not text:
            return
        w = self.weights
        drop = w.content + w.length * min(1.0, len(text) / 200) + w.in_content * element.content
        drop += w.paragraph * (element.tag == "p") + w.heading * (element.tag in HEADINGS)
        keep = w.linked * min(1.0, linked / len(text)) + w.page_header * element.header
        self.blocks.append(Block(parent, drop, keep, text))
        self.block_marks.append(element.mark)
        plain = max(0, len(text) - linked)
        self.plain += plain
        if element.mark >= 0:
            self.marks[element.mark].plain += plain
            self.marks[element.mark].has_title |= element.tag == "h1"

    def inside(self, parent: _Element, tag: str, attributes: str, number: int) -> _Element:
        """The element that ``tag`` opens in ``parent``."""
        marked, hidden = tag in BOILERPLATE_TAGS, False
        if attributes and tag not in ("html", "body"):
            hidden = bool(HIDDEN.search(attributes))
            if not marked and tag != "main":
                names = " ".join("".join(groups) for groups in NAMES.findall(attributes))
                marked = any(part.lower() in BOILERPLATE_NAMES for part in NAME_PART.findall(names))
        mark = parent.mark
        if mark >= 0 and tag == "main" and not hidden:
            self.marks[mark].has_main = True
        if marked or hidden:
            self.marks.append(_Mark(mark, hidden))
            mark = len(self.marks) - 1
        content = parent.content or tag in CONTENT_TAGS
        header = parent.header or (tag == "header" and not content)
        return _Element(tag, number, mark, header, content)

    def add_marks(self) -> None:
        """Add the cost of boilerplate marks to the blocks inside them, but not those of the page's wrappers.

        A marked element wraps the page if it has a main element inside.  It
        also does if it holds most of the text, and either the main heading or
        all that looks like content.
        """
        w = self.weights
        for mark in reversed(self.marks):
            if mark.around >= 0:
                outer = self.marks[mark.around]
                outer.plain += mark.plain
                outer.has_main |= mark.has_main and not mark.hidden
                outer.has_title |= mark.has_title and not mark.hidden
        elsewhere = [False] * (len(self.marks) + 1)  # by mark, the last for none: has content directly inside
        for block, mark in zip(self.blocks, self.block_marks):
            elsewhere[mark] |= block.cost_of_dropping - block.cost_of_keeping >= w.evidence
        holds: list[bool] = []  # whether a mark still counts, its own or one around it
        for place, mark in enumerate(self.marks):
            most = 2 * mark.plain > self.plain
            alone = mark.plain >= w.wrapped and not elsewhere[mark.around]
            wraps = mark.has_main or (most and (mark.has_title or alone))
            holds.append(mark.hidden or not wraps or (mark.around >= 0 and holds[mark.around]))
            elsewhere[place] |= elsewhere[mark.around]
        for block, mark in zip(self.blocks, self.block_marks):
            block.cost_of_keeping += w.marked * (mark >= 0 and holds[mark])


def blocks(page: str, weights: Weights = Weights()) -> list[Block]:
    """The page's blocks of text in order, with their costs."""
    found = _Page(weights)
    stack = [_Element("", 0, -1, False, False)]
    at, made, in_link = 0, 0, False

    def add(text: str) -> None:
        if text:
            text = html.unescape(text) if "&" in text else text
            found.parts.append(text)
            found.linked += len(text) * in_link

    def end_block() -> None:
        top = stack[-1]
        paragraph = top.tag in CLOSED_BY_BLOCK or top.tag == "li"
        found.end_block(top, stack[-2].number if paragraph and len(stack) > 1 else top.number)

    while m := MARKUP.search(page, at):
        add(page[at : m.start()])
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            continue
        if tag in SKIPPED:
            if not m[1] and not m[3].endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*>?", re.IGNORECASE).search(page, at)
                at = end.end() if end else len(page)
        elif tag == "a":
            in_link = not m[1]
        elif tag == "br":
            found.parts.append(" ")
        elif tag in BLOCKS:
            end_block()
            in_link = False
            if m[1]:
                place = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
                if place:
                    del stack[place:]
                continue
            if stack[-1].tag in CLOSED_BY_BLOCK or tag == "li" == stack[-1].tag:
                stack.pop()
            if tag not in EMPTY:
                made += 1
                stack.append(found.inside(stack[-1], tag, m[3], made))
    add(page[at:])
    end_block()
    found.add_marks()
    return found.blocks


def minimum_cut(spare: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Whether each node is on the source's side of the minimum cut.

    ``spare`` is a node's capacity from the source less its capacity to the
    sink: what is left once the flow through that node alone is sent.  Edges
    carry flow both ways.  A search that finds no way to the sink has found
    nodes that never will have one, so each is given up once.
    """
    spare = list(spare)
    around: list[list[int]] = [[] for _ in spare]
    to, room = [], []
    for a, b, capacity in edges:
        around[a].append(len(to))
        around[b].append(len(to) + 1)
        to += [b, a]
        room += [capacity, capacity]
    source_side = [False] * len(spare)
    for start in range(len(spare)):
        while spare[start] > 1e-9 and not source_side[start]:
            came_by, queue, end = {start: -1}, deque([start]), -1
            while queue and end < 0:
                node = queue.popleft()
                for edge in around[node]:
                    other = to[edge]
                    if room[edge] > 1e-9 and other not in came_by and not source_side[other]:
                        came_by[other] = edge
                        if spare[other] < -1e-9:
                            end = other
                            break
                        queue.append(other)
            if end < 0:
                for node in came_by:
                    source_side[node] = True
                break
            path, node = [], end
            while node != start:
                path.append(came_by[node])
                node = to[came_by[node] ^ 1]
            flow = min(spare[start], -spare[end], *(room[edge] for edge in path))
            for edge in path:
                room[edge] -= flow
                room[edge ^ 1] += flow
            spare[start] -= flow
            spare[end] += flow
    return source_side


def main_text(page: str, weights: Weights = Weights()) -> str:
    """The content blocks of a page, joined by empty lines; empty if there are none."""
    found = blocks(page, weights)
    edges = [(i, i + 1, weights.next) for i in range(len(found) - 1)]
    last: dict[int, int] = {}
    for i, block in enumerate(found):
        if block.parent in last:
            edges.append((last[block.parent], i, weights.same_parent))
        last[block.parent] = i
    kept = minimum_cut([block.cost_of_dropping - block.cost_of_keeping for block in found], edges)
    return "\n\n".join(block.text for block, keep in zip(found, kept) if keep)


def extract(pages: DataFrame, weights: Weights = Weights()) -> DataFrame:
    """``page_id, url, text, n_chars`` of every row; a null or empty page has an empty text."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "", weights) for page in batch.column(2)]
            columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        read, "page_id long, url string, text string, n_chars long"
    )
