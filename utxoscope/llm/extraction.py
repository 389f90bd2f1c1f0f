"""Main text of web pages by minimum-cut labelling.

A page is read into text blocks. A classifier weighs the evidence about each block (its length and links,
and what the elements around it are called) and its verdict becomes two costs: one for calling the
block boilerplate, one for calling it content. Neighbouring blocks, and blocks under the same parent element, pay a further cost when
their labels differ. The labelling of least total cost is a minimum cut between a source tied to
every block by the first cost and a sink tied by the second, found with maximum flow. A short
paragraph so stays with the long ones around it, while an advert among them goes.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that start and end a block of text.
BLOCK = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main menu nav ol option p pre section select summary table tbody tfoot thead tr ul".split()
)
#: Elements whose content is never text for a reader.
UNSEEN = frozenset("applet audio button canvas datalist head iframe input map noscript object option script select style svg template textarea title video".split())
#: An element of the first kind is closed by the start of one of the second.
CLOSED_BY = {
    "p": BLOCK - {"body", "html", "option"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"},
    "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "head": {"body"},
}
#: Elements that keep what is open around them open.
SCOPES = frozenset("article aside div dl footer header main nav ol section table ul".split())
MAIN_TAGS = frozenset(("article", "main"))

#: Blocks of made-up pages, from which the classifier learns: content (+) or not (-), the number of characters, how many
#: of these are in links, and the elements around the text, with classes. A line without text starts a new page.
EXAMPLES = """
page
- 12 12 nav ul li
- 8 8 nav.menu ul li
- 60 0 div.ad p
+ 30 0 article h1
+ 420 0 article p
+ 35 0 article p
+ 200 30 article ul li
- 90 60 footer p
page
- 30 30 header.masthead div
- 25 25 div.breadcrumbs span
+ 45 0 div.content h1
+ 350 20 div.content p
+ 60 0 div.content p
- 40 40 div.related ul li
- 180 0 div.comments div p
- 30 0 div.comments h3
- 120 20 div.footer p
page
- 110 20 div.cookie-notice p
- 14 14 div.navigation ul li
+ 50 0 main h1
+ 250 10 main p
- 70 30 main aside p
- 60 0 main div.advert p
- 260 0 main section.comments p
+ 90 0 main blockquote
- 50 0 form p
page
- 200 40 div.sidebar p
- 16 16 div.sidebar ul li
+ 40 0 div.post h2
+ 300 0 div.post div.text p
+ 25 0 div.post div.text p
- 45 45 div.share ul li
- 60 10 div.newsletter form p
- 150 0 div.copyright p
page
- 90 0 div.banner p
- 130 15 div.consent div.popup p
+ 40 0 div.story h1
+ 500 0 div.story p
+ 40 10 div.story p
- 80 0 div.sponsored p
- 220 0 div.replies div.comment p
- 70 0 dialog p
page
- 20 20 div.header ul li
- 55 0 div.notice p
+ 35 0 h1
+ 240 0 p
+ 300 20 div p
+ 150 0 pre
+ 40 0 div p
- 15 15 div ul li
- 35 35 p
- 45 0 div.promotion p
- 60 0 fieldset p
- 12 12 menu li
- 25 20 div.pagination span
- 100 5 div.disclaimer p
- 40 0 div.widget p
page
- 80 0 nav p
- 150 0 footer p
- 90 0 header p
- 110 0 div.masthead p
- 80 0 div.header p
- 120 0 div.navigation p
- 100 0 div.menu p
- 70 0 div.breadcrumbs p
+ 45 0 div.entry h1
+ 200 0 div.entry p
+ 120 0 div.entry div.body p
- 260 0 div.comments div.comment p
- 100 0 div.related p
- 60 0 div.share p
- 140 0 div.cookies p
- 90 0 div.newsletter p
- 130 0 menu li
- 240 0 section.replies p
- 160 0 div.footer p
- 110 0 div.pagination p
- 200 0 div.ads p
- 60 0 form.login p
- 170 0 aside p
page
+ 20 0 div h1
+ 80 0 div p
+ 30 0 div p
+ 10 0 div p
+ 60 0 p
+ 15 0 h2
+ 120 0 div.wrap p
+ 40 0 div.wrap p
+ 180 10 p
+ 50 0 ul li
+ 25 0 blockquote
+ 70 0 section p
"""

_NEIGHBOURS, _SIBLINGS = 0.3, 0.2


class _Element:
    """An open element: what it and the elements around it say about text inside."""

    __slots__ = ("block", "characters", "closable", "evidence", "holds_main", "holds_title", "in_main", "linked", "named", "parent", "tag", "unseen")

    def __init__(self, tag: str, attributes: dict[str, str | None], parent: _Element | None) -> None:
        self.tag, self.parent, self.characters, self.evidence = tag, parent, 0, 0.0
        self.holds_main = self.holds_title = False
        self.named = " ".join(attributes.get(k) or "" for k in ("class", "id", "role"))
        self.unseen = tag in UNSEEN or "hidden" in attributes or bool(parent and parent.unseen)
        self.linked = tag == "a" or bool(parent and parent.linked)
        self.in_main = tag in MAIN_TAGS or bool(parent and parent.in_main)
        #: The nearest element from here up that starts a block, and that a following start tag may close.
        self.block = self if tag in BLOCK or not parent else parent.block
        self.closable = self if tag in CLOSED_BY else None if tag in SCOPES or not parent else parent.closable

    def says(self) -> set[str]:
        """The words of its class, id and role, and its name where that tells what it is for."""
        words = set(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", self.named).lower())) if self.named.strip() else set()
        words = {w.removesuffix("s") for w in words}
        return words | ({f"<{self.tag}>"} if self.tag in _TELLING else set())


#: Elements whose names tell what is in them; a page header inside an article holds its title.
_TELLING = frozenset("aside dialog fieldset footer form header menu nav".split())


class _Block:
    __slots__ = ("characters", "element", "linked", "parts")

    def __init__(self, element: _Element) -> None:
        self.element, self.parts, self.characters, self.linked = element, [], 0, 0


_COMMENT_END = re.compile("--!?>")


class _Page(HTMLParser):
    """Reads a page, well formed or not, into blocks of text in page order, in time that grows with its length."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.top = self.top_of_all = _Element("html", {}, None)
        self.elements = [self.top]
        self.open: Counter[str] = Counter()
        self.blocks: list[_Block] = []
        self.block: _Block | None = None
        self.found_main = False

    def parse_comment(self, i: int, report: bool = True) -> int:
        """Where the comment ends that starts at ``i``, or -1; ``<!-->`` is a whole one, as in browsers."""
        end = _COMMENT_END.search(self.rawdata, i + 2)
        return end.end() if end else -1

    def parse_html_declaration(self, i: int) -> int:
        """Skip any declaration, malformed ones included, as browsers do."""
        return self.parse_comment(i) if self.rawdata.startswith("<!--", i) else self.rawdata.find(">", i) + 1 or -1

    def read(self, html: str) -> _Page:
        self.feed(html)
        if self.rawdata.startswith(("<!", "<?")):
            self.rawdata = ""  # a comment that is never closed goes on to the end
        self.close()
        return self

    def _leave(self, until: _Element) -> None:
        """Close all open elements inside ``until``."""
        while self.top is not until:
            self.open[self.top.tag] -= 1
            self.top = self.top.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK:
            self.block = None
        elif tag in ("br", "td", "th"):
            self.handle_data(" ")
        if tag in VOID or tag in ("html", "body") and self.top.parent is None and tag == self.top.tag:
            return
        node = self.top.closable
        while node:
            if tag in CLOSED_BY[node.tag]:
                self._leave(node.parent)
            node = node.parent.closable
        self.top = _Element(tag, dict(attrs), self.top)
        self.elements.append(self.top)
        self.open[tag] += 1
        if tag == "h1" or tag in MAIN_TAGS and not self.found_main:
            self.found_main = self.found_main or tag != "h1"
            node = self.top.parent
            while node and not (node.holds_title and (node.holds_main or tag == "h1")):
                node.holds_main, node.holds_title = node.holds_main or tag != "h1", True
                node = node.parent

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in ("svg", "path", "circle", "use"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK:
            self.block = None
        if self.open[tag]:
            node = self.top
            while node.tag != tag:
                node = node.parent
            self._leave(node.parent)

    def handle_data(self, data: str) -> None:
        if self.top.unseen:
            return
        if self.block is None:
            if not data.strip():
                return
            self.block = _Block(self.top)
            self.blocks.append(self.block)
        size = len(data.strip())
        self.block.parts.append(data)
        self.block.characters += size
        self.block.linked += size * self.top.linked


def _own_evidence(block: _Block, has_main: bool) -> dict[str, float]:
    """What the block itself says: its length, its links, its kind, and whether it is in the page's article, if there is one."""
    found = {"": 1.0, "length": min(block.characters, 400) / 100, "linked": block.linked / max(1, block.characters)}
    if re.fullmatch("h[1-6]|p|blockquote|pre", block.element.tag):
        found["text element"] = 1.0
    if has_main:
        found["in article" if block.element.in_main else "beside article"] = 1.0
    return found


@cache
def block_weights(examples: str = EXAMPLES) -> dict[str, float]:
    """Weights of all evidence: a logistic regression on labelled blocks, in the form of ``EXAMPLES``."""
    rows, labels = [], []
    for page in re.split(r"(?m)^page$", examples):
        lines = [line.split() for line in page.splitlines() if line.strip()]
        has_main = any(re.match("article|main", tag) for line in lines for tag in line[3:])
        for label, characters, linked, *path in lines:
            element = _Element("html", {}, None)
            said: Counter[str] = Counter()
            for name in path:
                tag, *classes = name.split(".")
                element = _Element(tag, {"class": " ".join(classes)}, element)
                said.update(element.says())
            block = _Block(element)
            block.characters, block.linked = int(characters), int(linked)
            rows.append(_own_evidence(block, has_main) | said)
            labels.append(label == "+")
    names = sorted({name for row in rows for name in row})
    x = np.array([[row.get(name, 0) for name in names] for row in rows], float)
    y, w = np.array(labels, float), np.zeros(len(names))
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        curve = (x.T * (p * (1 - p))) @ x + 0.02 * np.eye(len(names))
        w -= np.linalg.solve(curve, x.T @ (p - y) + 0.02 * w)
    return dict(zip(names, w.tolist(), strict=True))


def _costs(page: _Page) -> list[tuple[float, float]]:
    """For each block what it costs to call it boilerplate, and to call it content: how unlikely the classifier thinks that is.

    An element around the page's article, or around its title and most of its text, says nothing
    about the text by its name: ``with-sidebar`` is not a sidebar.
    """
    weights, has_main = block_weights(), any(b.element.in_main for b in page.blocks)
    for block in page.blocks:
        block.element.characters += block.characters
    for node in reversed(page.elements[1:]):
        node.parent.characters += node.characters
    for node in page.elements[1:]:
        wrapper = node.holds_main or node.holds_title and 2 * node.characters > page.top_of_all.characters
        node.evidence = node.parent.evidence
        if not wrapper and node.tag != "body" and not (node.tag == "header" and node.in_main):
            node.evidence += sum(weights.get(word, 0.0) for word in node.says())
    scores = [b.element.evidence + sum(weights[name] * value for name, value in _own_evidence(b, has_main).items()) for b in page.blocks]
    return [(float(np.logaddexp(0, x)), float(np.logaddexp(0, -x))) for x in scores]


def minimum_cut(source: list[float], sink: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source in a minimum cut; ``edges`` join two nodes in both directions.

    What flows straight through a node is cancelled first. The rest is pushed along shortest paths,
    level by level, until the sink can't be reached.
    """
    spare = [a - b for a, b in zip(source, sink, strict=True)]
    links: list[list[int]] = [[] for _ in source]
    ends, room = [], []
    for a, b, weight in edges:
        links[a].append(len(ends))
        links[b].append(len(ends) + 1)
        ends += (b, a)
        room += (weight, weight)
    while True:
        level = [0 if x > 1e-9 else -1 for x in spare]
        queue, reached = deque(i for i, x in enumerate(level) if x == 0), False
        while queue:
            at = queue.popleft()
            reached = reached or spare[at] < -1e-9
            for e in links[at]:
                if room[e] > 1e-9 and level[ends[e]] < 0:
                    level[ends[e]] = level[at] + 1
                    queue.append(ends[e])
        if not reached:
            return [x >= 0 for x in level]
        following = [0] * len(spare)
        for start in [i for i, x in enumerate(spare) if x > 1e-9]:
            path: list[int] = []
            at = start
            while spare[start] > 1e-9:
                if spare[at] < -1e-9:
                    amount = min(spare[start], -spare[at], *(room[e] for e in path))
                    for e in path:
                        room[e] -= amount
                        room[e ^ 1] += amount
                    spare[start] -= amount
                    spare[at] += amount
                    path, at = [], start
                elif following[at] < len(links[at]):
                    e = links[at][following[at]]
                    if room[e] > 1e-9 and level[ends[e]] == level[at] + 1:
                        path.append(e)
                        at = ends[e]
                    else:
                        following[at] += 1
                elif path:
                    at = ends[path.pop() ^ 1]
                    following[at] += 1
                else:
                    break


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, one on each line, white space inside a block as one space."""
    page = _Page().read(html or "")
    blocks, costs = page.blocks, _costs(page)
    edges, last_under = [], {}
    for i, block in enumerate(blocks):
        above = block.element.block
        parent = id(above.parent or above)
        if i:
            edges.append((i - 1, i, _NEIGHBOURS))
        if parent in last_under:
            edges.append((last_under[parent], i, _SIBLINGS))
        last_under[parent] = i
    content = minimum_cut([a for a, _ in costs], [b for _, b in costs], edges)
    lines = (" ".join("".join(b.parts).split()) for b, kept in zip(blocks, content, strict=True) if kept)
    return "\n".join(line for line in lines if line)


def main_text_column(html: Column) -> Column:
    """:func:`main_text` of a column."""
    return F.arrow_udf(lambda pages: pa.array([main_text(x.as_py()) for x in pages], pa.string()), "string")(html)


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of every page: one row per row of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id, url, text, n_chars``, the last in code points. Text is that of the article:
    menus, page headers and footers, sidebars, notices, adverts, forms, scripts, styles and reader
    comments go, character references are decoded. Malformed markup is read as browsers do. A null or
    empty page, or one without an article, has an empty text. Repeated rows are returned as often as given; other columns are ignored.
    """
    return pages.select("page_id", "url", main_text_column(F.col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("bigint"))
