"""Extract the main text of web pages by a minimum cut between content and boilerplate.

A page becomes a row of text blocks. A linear classifier gives each block a cost for being
called boilerplate or content; neighbours on the page, and neighbours under one parent, pay for
getting different labels. The labelling of least total cost is a minimum cut, found by maximum
flow: so a short heading follows the paragraphs it stands by, and an advert between two of them
does not.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm.word_hashing import text_slices

# Elements whose text is never shown as running text. What follows the first kind is plain text up to its end tag, or to the
# page's end; the second kind holds elements, and counts for nothing where its end tag is missing.
RAW = "script|style|title|iframe|textarea"
UNSHOWN = "noscript|template|svg|math|canvas|object|select|button"
# Elements that begin and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
EMPTY = frozenset("hr".split())
# Elements that an opening tag of the same kind closes.
CLOSED_BY_SAME = frozenset("p li dt dd tr td th".split())
CONTENT = frozenset("article main".split())
BOILERPLATE = frozenset("nav footer aside form menu dialog header".split())
# Elements whose id, inside an article, names their subject.
TITLED = frozenset("section h1 h2 h3 h4 h5 h6".split())
# Words in class, id or role that mark what is not the article.
MARKED = re.compile(r"""(?ix)(?<![a-z])(ads?|advert\w*|sponsor\w*|promo\w*|banners?|cookies?|consent|notices?|alerts?|popups?|modal|newsletter|subscri\w+
    |nav\w*|menus?|breadcrumbs?|sidebars?|footers?|masthead|related(?!-work)|recommended|share|sharing|social
    |widgets?|search|login|pagination|pager|toolbar|complementary|contentinfo)(?![a-z])""")
HEADER = re.compile(r"(?i)(?<![a-z])header(?![a-z])")
READERS = re.compile(r"(?i)(?<![a-z])(comments?|replies|respond|disqus)(?![a-z])")
HIDDEN = re.compile(r"(?i)(?<![\w-])hidden(?![\w-])|display\s*:\s*none")
NAMES = re.compile(r"""(?i)(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""")
UNSHOWN_TAG = re.compile(rf"""(?i)<(/?)({UNSHOWN})(?=[\s/>])((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
TOKEN = re.compile(rf"""(?isx)<!--.*?(?:-->|\Z) | <({RAW})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)> | </?[a-z!?][^>]*>""")

# Costs: positive for content. The place decides unless it says nothing; then wording does.
IN_ARTICLE, IN_BOILERPLATE = 8.0, -12.0
PER_WORD, MOST_FOR_WORDS, PLAIN, SENTENCE, LINKED, LEGAL = 0.08, 3.0, -1.0, 0.8, -5.0, -3.0
# Price of different labels for neighbours on the page, less where one is marked and the other not, and for
# neighbours under one parent.
ADJACENT, ACROSS, SIBLING = 0.6, 0.1, 0.8


class Block(NamedTuple):
    """A block of text, the parent of its element, what its place says of it, the share of it in links, and its form or 0."""

    text: str
    parent: int
    place: float
    linked: float
    form: int


class Element(NamedTuple):
    """An open element: what its place says of text in it, whether an article inside may still count, and its form or 0."""

    name: str
    number: int
    place: float
    may_count: bool
    form: int


def unshown_parts(html: str) -> dict[int, int]:
    """Where each unshown element that has an end tag begins and ends."""
    ends: dict[int, int] = {}
    begun: dict[str, list[int]] = {}
    for tag in UNSHOWN_TAG.finditer(html):
        starts = begun.setdefault(tag[2].lower(), [])
        if tag[1]:
            if starts:
                ends[starts.pop()] = tag.end()
        elif not tag[3].endswith("/"):
            starts.append(tag.start())
    return ends


def page_blocks(html: str) -> list[Block]:
    """The text blocks of a page in order; character references decoded, white space made single."""
    blocks: list[Block] = []
    stack = [Element("", 0, 0.0, True, 0)]
    text: list[str] = []
    links: list[str] = []
    elements = depth = at = 0
    unshown = unshown_parts(html)

    def flush() -> None:
        words = " ".join(unescape("".join(text)).split())
        if words:
            linked = len(" ".join(unescape("".join(links)).split())) / len(words) if links else 0.0
            blocks.append(Block(words, stack[max(0, len(stack) - 2)].number, stack[-1].place, min(1.0, linked), stack[-1].form))
        text.clear()
        links.clear()

    while token := TOKEN.search(html, at):
        if token.start() > at:
            text.append(html[at:token.start()])
            if depth:
                links.append(text[-1])
        at = unshown.get(token.start(), token.end())
        name = token[3]
        if not name:
            continue
        name = name.lower()
        if name == "a":
            depth = 0 if token[2] else 1
        elif name == "br":
            text.append(" ")
        elif name in BLOCKS:
            flush()
            if token[2] or name in CLOSED_BY_SAME and stack[-1].name == name:
                for k in range(len(stack) - 1, 0, -1):
                    if stack[k].name == name:
                        del stack[k:]
                        break
            if not token[2] and name not in EMPTY:
                elements += 1
                stack.append(_opened(name, token[4], elements, stack[-1]))
    text.append(html[at:])
    flush()
    return _without_forms(blocks)


def _opened(name: str, attributes: str, number: int, around: Element) -> Element:
    """The element that a tag opens inside ``around``."""
    place, may_count = _place(name, attributes, around.place, around.may_count)
    form = number if name == "form" and place == 0 else around.form
    return Element(name, number, place, may_count, 0 if place > 0 else form)


def _place(name: str, attributes: str, place: float, may_count: bool) -> tuple[float, bool]:
    """What an element's name and attributes say of the text in it, given what holds around it."""
    if not may_count:
        return place, False
    names = NAMES.findall(attributes) if attributes else []
    if attributes and HIDDEN.search(attributes) or any(READERS.search(v) for _, v in names) and name != "body":
        return IN_BOILERPLATE, False
    if place > 0:
        # An article's own header holds its title.
        marked = any(MARKED.search(v) for kind, v in names if name not in TITLED or kind.lower() != "id")
        return (IN_BOILERPLATE, False) if marked or name in BOILERPLATE and name != "header" else (place, True)
    marked = any(MARKED.search(v) or HEADER.search(v) for _, v in names)
    if name == "form" and not marked:
        return place, True
    if name in BOILERPLATE:
        return IN_BOILERPLATE, False
    if name in CONTENT:
        return (IN_BOILERPLATE, False) if marked else (IN_ARTICLE, True)
    # A marked wrapper outside any article may still hold one.
    return (IN_BOILERPLATE, True) if marked and name != "body" else (place, True)


def _without_forms(blocks: list[Block]) -> list[Block]:
    """Mark the text of forms as boilerplate, but for a form around most of the page, which some servers write."""
    sizes: dict[int, int] = {}
    for block in blocks:
        sizes[block.form] = sizes.get(block.form, 0) + len(block.text)
    if len(sizes) == 1 and 0 in sizes:
        return blocks
    whole = sum(sizes.values())
    return [b._replace(place=IN_BOILERPLATE) if b.form and 2 * sizes[b.form] <= whole else b for b in blocks]


def content_score(block: Block) -> float:
    """The classifier: how much more it costs to call ``block`` boilerplate than content."""
    if block.place:
        return block.place
    score = PLAIN + min(MOST_FOR_WORDS, PER_WORD * (block.text.count(" ") + 1)) + LINKED * block.linked
    if block.text[-1] in ".!?…\"”»:":
        score += SENTENCE
    if "©" in block.text or "all rights reserved" in block.text.lower():
        score += LEGAL
    return score


def minimum_cut(scores: list[float], edges: dict[int, dict[int, float]]) -> list[bool]:
    """For each node, whether it stays on the source's side of a minimum cut.

    A positive score is the node's capacity from the source, a negative one that to the sink;
    ``edges`` holds capacities both ways and is used up. Each node sends its flow to the nearest
    room. Nodes from which none can be reached stay so, and are not searched again: they are the result.
    """
    excess = [max(s, 0.0) for s in scores]
    room = [max(-s, 0.0) for s in scores]
    full = [False] * len(scores)
    for source in range(len(scores)):
        while excess[source] > 0 and not full[source]:
            came, queue, end = {source: -1}, deque([source]), -1
            while queue:
                node = queue.popleft()
                if room[node] > 0:
                    end = node
                    break
                for other, capacity in edges.get(node, {}).items():
                    if capacity > 1e-9 and other not in came and not full[other]:
                        came[other] = node
                        queue.append(other)
            if end < 0:
                for node in came:
                    full[node] = True
                break
            path = [end]
            while came[path[-1]] >= 0:
                path.append(came[path[-1]])
            path.reverse()
            flow = min(excess[source], room[end], *(edges[a][b] for a, b in zip(path, path[1:])))
            excess[source] -= flow
            room[end] -= flow
            for a, b in zip(path, path[1:]):
                edges[a][b] -= flow
                edges[b][a] += flow
    return full


def main_text(html: str) -> str:
    """The content blocks of ``html``, joined by blank lines."""
    blocks = page_blocks(html)
    scores = [content_score(block) for block in blocks]
    if any(s > 0 for s in scores) and any(s < 0 for s in scores):
        edges: dict[int, dict[int, float]] = {n: {} for n in range(len(blocks))}
        latest: dict[tuple[int, float], int] = {}
        for n, block in enumerate(blocks):
            near = ADJACENT if n and blocks[n - 1].place == block.place else ACROSS
            for other, price in ((n - 1, near), (latest.get((block.parent, block.place), -1), SIBLING)):
                if other >= 0:
                    edges[n][other] = edges[other][n] = edges[n].get(other, 0.0) + price
            latest[block.parent, block.place] = n
        keep = minimum_cut(scores, edges)
    else:
        keep = [s > 0 for s in scores]
    return "\n\n".join(block.text for block, kept in zip(blocks, keep) if kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` per row of ``pages(page_id, url, html)``.

    ``n_chars`` counts code points. Null and empty pages, and pages without an article, have an
    empty text. Other columns are ignored.
    """
    pages = pages.select("page_id", "url", "html")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in text_slices(batch.column(2)):
                texts = [main_text(html or "") for html in part.to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(part)), batch.column(1).slice(first, len(part)), pa.array(texts, pa.string()),
                     pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.mapInArrow(run, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars bigint")
