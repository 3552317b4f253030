"""Main text of web pages by minimum-cut labelling of their blocks.

A page is a row of text blocks.  Each gets a cost for being called content and
one for being called boilerplate; neighbours, and blocks under the same
element, pay for different labels.  The cheapest labelling of all blocks is a
minimum cut between source and sink, found by maximum flow.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from reviewlens.llm.batches import add_columns

#: Elements whose content is never text of the page, up to their end tag or the page's end.
SILENT = ("script", "style", "title", "noscript", "template", "svg", "iframe", "textarea")
#: Elements inside a line of text; all others start a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label "
                   "mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end when another of the same group starts.
CLOSES = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"),
          "th": ("td", "th"), "option": ("option",)}
#: Elements that hold boilerplate, and those that hold the main text.
FRAMES, BODIES = frozenset(("nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select")), frozenset(("article", "main"))
#: Elements whose class names tell what the page has, not what they are.
WHOLES = BODIES | {"html", "body"}
#: Words in class, id or role attributes of boilerplate.
FRAME_NAMES = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|header|footer|side-?bar|"
                         r"comments?|disqus\w*|repl(?:y|ies)|cookies?|consent|notice|popup|modal|newsletter|subscribe|"
                         r"share|social|related|breadcrumbs?|widget|login|search|pagination|contentinfo|complementary)"
                         r"(?=$|[\s_-]|\d)", re.I)

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
                 r"|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*)(?:>|\Z)", re.S)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
SILENT_END = {name: re.compile(rf"</{name}\s*>", re.I) for name in SILENT}


@dataclass
class Element:
    tag: str
    frame: bool          # this element or one around it holds boilerplate
    body: bool           # one of them holds the main text
    parent: Element | None = None


@dataclass
class Block:
    element: Element
    text: list[str] = field(default_factory=list)
    linked: int = 0      # characters inside links


def parse_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, with the element that each lies in."""
    here = Element("", False, False)
    blocks, current, links, end = [], Block(here), 0, 0
    open_ = Counter()
    at = 0

    def add(text: str) -> None:
        if text:
            current.text.append(text)
            current.linked += len(text) * (links > 0)

    while tag := TAG.search(page, at):
        add(page[end:tag.start()])
        at = end = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name in INLINE:
            if name == "a":
                links = 0 if tag[1] else 1
            elif name == "br":
                current.text.append("\n")
            continue
        if "".join(current.text).strip():
            blocks.append(current)
        if tag[1]:
            while open_[name]:  # an end tag without a start tag changes nothing
                open_[here.tag] -= 1
                ended, here = here.tag, here.parent
                if ended == name:
                    break
        elif name in SILENT:
            close = SILENT_END[name].search(page, at)
            at = end = close.end() if close else len(page)
        elif name not in EMPTY:
            if here.tag in CLOSES.get(name, ()):
                open_[here.tag] -= 1
                here = here.parent
            names = " ".join(a or b or c for a, b, c in NAMES.findall(tag[3]))
            frame = name in FRAMES or name not in WHOLES and bool(FRAME_NAMES.search(names))
            open_[name] += 1
            here = Element(name, here.frame or frame, here.body or name in BODIES, here)
        current = Block(here)
    add(page[end:])
    if "".join(current.text).strip():
        blocks.append(current)
    return blocks


def preference(block: Block, characters: int) -> float:
    """Log-odds that a block is content, from where it lies and how it reads."""
    if block.element.frame:
        return -8.0
    if block.element.body:
        return 6.0
    prose = min(characters / 50, 4.0) - 0.3
    return prose + 1.0 * (block.element.tag in ("p", "h1", "blockquote", "pre")) - 5.0 * block.linked / characters


def cheapest_labels(gains: list[float], ties: dict[tuple[int, int], float]) -> list[bool]:
    """The minimum cut: which blocks are content.

    ``gains`` is what calling a block content saves over calling it
    boilerplate, ``ties`` what two blocks pay for different labels.
    """
    gains, near = list(gains), [{} for _ in gains]
    for (a, b), cost in ties.items():
        near[a][b] = near[b][a] = near[a].get(b, 0.0) + cost
    labels: list[bool | None] = [None] * len(gains)
    queue = list(range(len(gains)))
    while queue:  # a block that all its ties together can't turn is settled
        i = queue.pop()
        if labels[i] is None and abs(gains[i]) >= sum(near[i].values()):
            labels[i] = gains[i] > 0
            for j, cost in near[i].items():
                gains[j] += cost if labels[i] else -cost
                del near[j][i]
                queue.append(j)
    rest = [i for i, label in enumerate(labels) if label is None]
    if rest:
        reached = source_side(rest, gains, near)
        for i in rest:
            labels[i] = i in reached
    return labels


def source_side(nodes: list[int], gains: list[float], near: list[dict[int, float]]) -> set[int]:
    """The nodes that the source still reaches once the flow to the sink is at its maximum."""
    source, sink = -1, -2
    free = {i: dict(near[i]) for i in nodes} | {source: {}, sink: {}}
    for i in nodes:
        free[source][i], free[i][source] = max(gains[i], 0.0), 0.0
        free[i][sink], free[sink][i] = max(-gains[i], 0.0), 0.0
    while True:
        before, queue = {source: source}, [source]
        for a in queue:  # breadth first, so that the number of paths stays small
            for b, room in free[a].items():
                if room > 1e-9 and b not in before:
                    before[b] = a
                    queue.append(b)
        if sink not in before:
            return set(before)
        path, b = [], sink
        while b != source:
            path.append((before[b], b))
            b = before[b]
        flow = min(free[a][b] for a, b in path)
        for a, b in path:
            free[a][b] -= flow
            free[b][a] += flow


def main_text(page: str | None) -> str:
    """The blocks of the main text, a line each; character references are decoded
    and white space inside a block is one blank."""
    blocks = parse_blocks(page or "")
    texts = [" ".join(html.unescape("".join(b.text)).split()) for b in blocks]
    blocks, texts = [b for b, t in zip(blocks, texts) if t], [t for t in texts if t]
    ties: dict[tuple[int, int], float] = {}
    last: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if i:
            ties[i - 1, i] = 0.5
        parent = id(block.element.parent)
        if parent in last:  # the block before it under the same element
            ties[last[parent], i] = ties.get((last[parent], i), 0.0) + 0.5
        last[parent] = i
    content = cheapest_labels([preference(b, len(t)) for b, t in zip(blocks, texts)], ties)
    return "\n".join(t for t, keep in zip(texts, content) if keep)


def extract_main_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """Add ``text``, the main text of each whole page, and ``n_chars``, its code points.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and reader comments are left out.  Null, empty and textless pages give an
    empty text.  Broken markup is read as far as it goes.
    """
    def start():
        def extract(rows: pa.RecordBatch) -> list:
            texts = [main_text(page) for page in rows.column(column).to_pylist()]
            return [texts, [len(t) for t in texts]]

        return extract

    return add_columns(pages, "text string, n_chars bigint", column, start)
