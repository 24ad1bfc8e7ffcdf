"""The main text of web pages, by labelling their blocks with a minimum cut.

A page is read into blocks of text. Every block may be content or boilerplate, and
either label has a cost: from the elements and names around the block, and from a
small classifier of its wording. Blocks that follow each other, or share a parent,
cost extra when their labels differ, the more the closer they are in the document
tree. The labelling with the smallest total cost is a minimum cut between content
and boilerplate, found by maximum flow. So a short line amid an article stays, and
a wordy notice amid menus goes.

Names often describe a layout ("has-sidebar") or a state ("comments-open") rather than
what an element is. So names that the page's longest article bears, or anything around
it, don't count against elements that are or hold articles. Comments and teasers that
are articles themselves still go by the names of their own. Headings have no say, ids
only if they are made of such words alone, and a form that holds most of a page is none.
Adverts within a line are dropped by the name of their inline element.

The classifier is trained on pages that say what is what: text inside ``article`` or
``main`` against text inside ``nav``, ``footer`` and the like. Without such pages
only structure counts.

Null and empty pages, and pages without content, give an empty text. Broken markup
is read as browsers do, as far as text is concerned; a tag cut off by the end of the
page is dropped.
"""

from __future__ import annotations

import math
import re
from collections import Counter, deque
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inflight.llm.texts import PAGES, per_text, read_texts

SAMPLE_PAGES = 300  # pages that the classifier is trained on, at most
SAMPLE_PAGE_BYTES = 200_000  # larger pages are not trained on
SMOOTHNESS = 3.0

# Elements whose content is never text of the page, and elements that don't start a new block.
HIDDEN = {"script", "style", "head", "title", "template", "noscript", "svg", "iframe", "object", "select", "textarea", "button"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that can stand in a head; any other ends it.
IN_HEAD = {"base", "basefont", "bgsound", "link", "meta", "noframes", "noscript", "script", "style", "template", "title", "head", "html"}
# Elements that end an open element of the same group.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

# Evidence in favour of content (positive) or boilerplate, as log odds.
ELEMENTS = {"article": 6.0, "main": 4.0, "nav": -12.0, "footer": -9.0, "header": -9.0, "aside": -12.0, "form": -12.0, "menu": -12.0, "dialog": -12.0}
BOILERPLATE_WORDS = (
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|side-?bar|comments?|replies|respond|cookies?|consent|notice|gdpr|"
    r"newsletter|subscribe|signup|login|share|social|related|recommend\w*|breadcrumbs?|menu|nav\w*|footer|popup|modal|pagination|widget"
)
BOILERPLATE_NAME = re.compile(rf"(?:^|[\s_-])(?:{BOILERPLATE_WORDS})(?=$|[\s_-])")
CONTENT_NAME = re.compile(r"(?:^|[\s_-])(?:article|story|post|entry|content|body-?text)(?=$|[\s_-])")
# Ids are often made from the words of a heading, so only those made of nothing but such words count.
LAYOUT_WORDS = r"list|box|area|section|wrapper|container|block|bar|links?|posts?|articles?|top|bottom|left|right|main|inner|outer|form|site|page|primary|secondary|slot|unit|zone|\d+"
BOILERPLATE_ID = re.compile(rf"(?:(?:{BOILERPLATE_WORDS}|{LAYOUT_WORDS})(?:[\s_-]+|\Z))+\Z")
ADVERT_NAME = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*)(?=$|[\s_-])")
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
BOILERPLATE_TAGS = {"nav", "footer", "aside", "form", "menu"}


class Element:
    """One element that can hold blocks: its tag's evidence, its names and the element around it."""

    __slots__ = ("tag", "evidence", "names", "parent", "depth", "size", "total", "inside")

    def __init__(self, tag: str, evidence: float, names: list[str], parent: Element | None):
        self.tag, self.evidence, self.names, self.parent = tag, evidence, names, parent
        self.depth: int = parent.depth + 1 if parent else 0
        self.size = 0  # characters of text in it
        self.total = 0.0  # evidence of it and all elements around it
        self.inside: dict[str, Element] = {}  # the outermost element around it (or itself) of some kinds

    def weight(self, ignored: set[str]) -> float:
        """Evidence of the tag and the names, without boilerplate names that are ``ignored``."""
        against = {name for name in self.names if BOILERPLATE_NAME.search(name)}
        content = any(CONTENT_NAME.search(name) for name in self.names if name not in against)
        if against - ignored and not (content and self.tag == "article"):
            return self.evidence - 12.0
        return self.evidence + (3.0 if content else 0.0)

    def around(self) -> Iterator[Element]:
        """This element and those around it, from the inside out."""
        element = self
        while element:
            yield element
            element = element.parent


class Block:
    """One block: its text, the element it stands in and how much of it is link text."""

    __slots__ = ("text", "element", "linked", "known")

    def __init__(self, text: str, element: Element, linked: float):
        self.text, self.element, self.linked = text, element, linked
        self.known: int | None = None

    def features(self) -> list[float]:
        words = self.text.split()
        return [1.0, math.log1p(len(words)) / 3, self.linked, float(self.text[-1] in ".!?\"'…"), float(self.text[0].isupper()), min(1.0, len(self.text) / len(words) / 12)]


def names_of(tag: str, attrs: list[tuple[str, str | None]]) -> list[str]:
    """What an element is called, as far as that tells its kind."""
    if tag in HEADINGS or tag in ("html", "body"):
        return []
    names = []
    for key, value in attrs:
        value = (value or "").lower()
        if key in ("class", "role"):
            names += value.split()
        elif key == "id" and (BOILERPLATE_ID.match(value) or not BOILERPLATE_NAME.search(value)):
            names.append(value)
    return names


class PageReader(HTMLParser):
    """Cuts a page into blocks."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._elements = [Element("", 0.0, [], None)]
        self._open = [("", self._elements[0], False)]  # tag, the element that holds blocks, whether text is hidden
        self._inside = Counter()  # open elements by tag, and those that hide their text
        self._parts: list[str] = []
        self._link = 0

    def read(self, page: str) -> list[Block]:
        self.feed(re.sub(r"<[a-zA-Z/!?][^<>]*\Z", "", page))
        self.close()
        self._end_block()
        self._weigh()
        return self.blocks

    def handle_starttag(self, tag, attrs):
        if tag == "body" or self._open[-1][0] == "head" and tag not in IN_HEAD:
            self._close({"head"})
        if tag not in INLINE:
            self._end_block()
            self._close({"p"})
            if tag in SIBLINGS:
                self._close(SIBLINGS[tag], until={"ul", "ol", "dl", "table", "select"})
        elif tag == "br":
            self._parts.append(" ")
        if tag in VOID:
            return
        element, names = self._open[-1][1], names_of(tag, attrs)
        if tag not in INLINE:
            evidence = ELEMENTS.get(tag, 0.0)
            if tag == "header" and (self._inside["article"] or self._inside["main"]):
                evidence = 0.0
            if tag == "article" and self._inside["article"]:
                evidence = 0.0  # a comment, say: no more of an article than what it belongs to
            element = Element(tag, evidence, names, element)
            self._elements.append(element)
        hides = tag in HIDDEN or tag in INLINE and any(ADVERT_NAME.search(name) for name in names)
        self._open.append((tag, element, hides))
        self._inside[tag] += 1
        self._inside[True] += hides

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self._end_block()
        self._close({tag})

    def _close(self, tags, until=frozenset()):
        if not any(self._inside[tag] for tag in tags):
            return
        for at in range(len(self._open) - 1, 0, -1):
            if self._open[at][0] in tags:
                for tag, _, hides in self._open[at:]:
                    self._inside[tag] -= 1
                    self._inside[True] -= hides
                del self._open[at:]
                return
            if self._open[at][0] in until:
                return

    def handle_data(self, data):
        if self._open[-1][0] == "head" and data.strip():
            self._close({"head"})
        if not self._inside[True]:
            self._parts.append(data)
            if self._inside["a"]:
                self._link += len(data.strip())

    def _end_block(self):
        text = " ".join("".join(self._parts).split())
        if text:
            self.blocks.append(Block(text, self._open[-1][1], min(1.0, self._link / len(text))))
        self._parts, self._link = [], 0

    def _measure(self) -> None:
        """Set how much text each element holds, and what it lies in."""
        for block in self.blocks:
            block.element.size += len(block.text)
        for element in reversed(self._elements[1:]):
            element.parent.size += element.size
        for element in self._elements[1:]:
            if element.tag == "form" and 2 * element.size > self._elements[0].size:
                element.tag, element.evidence = "div", 0.0  # some servers put the whole page into a form
            kinds = {element.tag}
            if element.evidence < 0:
                kinds.add("boilerplate")
            if "main" in element.parent.inside and element.weight(set()) < 0:
                kinds.add("aside in main")
            element.inside = dict.fromkeys(kinds, element) | element.parent.inside if kinds - element.parent.inside.keys() else element.parent.inside

    def _subject(self) -> Element:
        """The article with the most text, or ``main`` if it has more outside articles (or the whole page)."""
        sizes = Counter()
        for block in self.blocks:
            inside = block.element.inside
            if "boilerplate" in inside:
                continue
            if "article" in inside:
                sizes[inside["article"]] += len(block.text)
            elif "main" in inside and "aside in main" not in inside:
                sizes[inside["main"]] += len(block.text)
        return max(sizes, key=sizes.get, default=self._elements[0])

    def _weigh(self) -> None:
        """Set the evidence of all elements, and what is known of the blocks."""
        self._measure()
        subject = list(self._subject().around())
        ignored = {name for element in subject for name in element.names}
        holders = set(subject)
        for element in self._elements:
            if element.tag == "article":
                for outer in element.around():
                    if outer in holders:
                        break
                    holders.add(outer)
        for element in self._elements:
            element.total = element.weight(ignored if element in holders else set()) + (element.parent.total if element.parent else 0.0)
        for block in self.blocks:
            inside = block.element.inside.keys()
            if inside & BOILERPLATE_TAGS:
                block.known = 0
            elif inside & {"article", "main"} and block.element.total > 0:
                block.known = 1


def distance(one: Element, other: Element) -> int:
    """Steps between two elements of the tree."""
    steps = 0
    while one is not other:
        if one.depth < other.depth:
            one, other = other, one
        one, steps = one.parent, steps + 1
    return steps


def neighbours(blocks: list[Block]) -> list[tuple[int, int, float]]:
    """Pairs of blocks that should agree, and how much: by adjacency and by distance in the tree."""
    found, last = [], {}
    for i, block in enumerate(blocks):
        before = {i - 1} if i else set()
        if (sibling := last.get(block.element.parent)) is not None:
            before.add(sibling)
        found += [(j, i, SMOOTHNESS / (1 + distance(block.element, blocks[j].element))) for j in before]
        last[block.element] = i
        if block.element.parent:
            last[block.element.parent] = i
    return found


def minimum_cut(gains: list[float], links: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes lie on the source's side of a minimum cut.

    ``gains`` is a node's preference for that side (negative: for the other),
    ``links`` what it costs to part two nodes. Nodes whose preference outweighs
    all their links are settled first, which is exact and often settles all; the
    rest is cut by augmenting shortest paths.
    """
    gains = list(gains)
    around: list[dict[int, float]] = [{} for _ in gains]
    for a, b, cost in links:
        around[a][b] = around[a].get(b, 0.0) + cost
        around[b][a] = around[b].get(a, 0.0) + cost
    side: list[bool | None] = [None] * len(gains)
    waiting = deque(range(len(gains)))
    while waiting:
        i = waiting.popleft()
        if side[i] is None and abs(gains[i]) >= sum(around[i].values()):
            side[i] = gains[i] > 0
            for j, cost in around[i].items():
                gains[j] += cost if side[i] else -cost
                del around[j][i]
                waiting.append(j)
            around[i] = {}
    left = [i for i, s in enumerate(side) if s is None]
    source, sink = -1, -2
    room: dict[int, dict[int, float]] = {i: dict(around[i]) for i in left} | {source: {}, sink: {}}
    for i in left:
        from_source, to_sink = max(gains[i], 0.0), max(-gains[i], 0.0)
        room[source][i], room[i][source] = from_source, 0.0
        room[i][sink], room[sink][i] = to_sink, 0.0
    while True:
        came = {source: source}
        queue = deque([source])
        while queue and sink not in came:
            i = queue.popleft()
            for j, free in room[i].items():
                if free > 1e-9 and j not in came:
                    came[j] = i
                    queue.append(j)
        if sink not in came:
            break
        path, i = [], sink
        while i != source:
            path.append((came[i], i))
            i = came[i]
        flow = min(room[a][b] for a, b in path)
        for a, b in path:
            room[a][b] -= flow
            room[b][a] += flow
    for i in left:
        side[i] = i in came
    return [bool(s) for s in side]


def extract(page: str | None, weights: np.ndarray) -> str:
    """Main text of one page: its content blocks, one per line."""
    blocks = PageReader().read(page or "")
    if not blocks:
        return ""
    wording = np.clip(np.array([b.features() for b in blocks]) @ weights, -3, 3)
    content = minimum_cut([b.element.total + w for b, w in zip(blocks, wording.tolist())], neighbours(blocks))
    return "\n".join(b.text for b, keep in zip(blocks, content) if keep)


def train_wording(pages: list[str]) -> np.ndarray:
    """Weights of a logistic classifier, by gradient descent on blocks whose elements name their kind."""
    known = [b for page in pages for b in PageReader().read(page) if b.known is not None]
    x = np.array([b.features() for b in known]).reshape(len(known), 6)
    y = np.array([b.known for b in known], dtype=float)
    weights = np.zeros(6)
    if 0 < y.sum() < len(y):
        balance = np.where(y == 1, 0.5 / y.sum(), 0.5 / (len(y) - y.sum()))
        for _ in range(500):
            error = balance * (1 / (1 + np.exp(-x @ weights)) - y)
            weights -= 2.0 * (x.T @ error + 0.001 * weights)
    return weights


def main_text(weights: np.ndarray, page: str | Column = "html") -> Column:
    """Main text of each page."""
    return per_text(lambda: lambda pages: pa.array([extract(p, weights) for p in pages.to_pylist()], pa.string()), "string", page)


def fit_wording(pages: DataFrame, sample: int = SAMPLE_PAGES) -> np.ndarray:
    """Train on the pages (``page_id``, ``html``) with the smallest hashes of their ids."""
    pages = pages.where(F.octet_length("html") <= SAMPLE_PAGE_BYTES)
    picked = pages.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(sample)
    rows = pages.select("page_id", "html").join(F.broadcast(picked.distinct()), "page_id", "left_semi").orderBy("page_id", "html").limit(sample).collect()
    return train_wording([r["html"] or "" for r in rows])


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page, and its length in characters."""
    pages = read_texts(spark, base_dir, "pages", PAGES)
    found = pages.select("page_id", "url", main_text(fit_wording(pages)).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
