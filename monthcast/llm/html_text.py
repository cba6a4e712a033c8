"""Main text of web pages by minimum-cut labelling.

A page is cut into blocks of text. A linear classifier turns each block's place in the page, class
names, links and length into a cost for calling it content and a cost for calling it boilerplate;
neighbours in the page and siblings in the document tree pay a cost for different labels. The
cheapest labelling of the whole page is a minimum cut between content and boilerplate, found by
maximum flow. A short paragraph inside an article thus stays, and a long advert beside it goes.

A page without html, or without content, gives an empty text. Unclosed tags, truncated pages and
stray ``<`` are read the way browsers do. Rows that repeat a page give the same text; an empty table
gives an empty result.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from monthcast.llm.scratch import text_blocks

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<attrs>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.S,
)
MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
HIDDEN = re.compile(r"\bhidden\b(?!-)|display\s*:\s*none|aria-hidden\s*=\s*.?true", re.I)

# Elements whose content is never text of the page.
RAW = frozenset("script style noscript template title textarea iframe svg math object video audio canvas".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCK = frozenset(
    "address article aside blockquote body button center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary table tbody td tfoot th thead tr ul".split()
)
# Elements that end when a sibling of the same kind starts.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

BOILERPLATE_TAGS = frozenset("nav footer aside form button select menu dialog fieldset".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer "
    "disqus footer form gdpr header login masthead menu modal nav navbar navigation newsletter notice notices notification pager "
    "pagination popup promo promoted recommended related replies search share sharing sidebar signup skip social sponsor sponsored "
    "subscribe subscription tags toolbar topbar widget".split()
)
CONTENT_TAGS = frozenset(("article", "main"))
CONTENT_WORDS = frozenset("article content entry main post story text".split())

NOTHING = 1e-9  # capacity that only rounding leaves


@dataclass
class Block:
    parent: int
    evidence: float
    text: list[str] = field(default_factory=list)
    linked: int = 0


def _element_score(name: str, attrs: str, in_article: bool) -> float:
    """How far an element's tag and names speak for content in it."""
    if HIDDEN.search(attrs):
        return -9.0
    score = -6.0 if name in BOILERPLATE_TAGS or name == "header" and not in_article else 3.0 if name in CONTENT_TAGS else 0.0
    if attrs and name not in ("html", "body", "main"):
        words = {w for m in MARKS.finditer(attrs) for w in re.split(r"[^a-z]+", (m[1] or m[2] or m[3] or "").lower())}
        if words & BOILERPLATE_WORDS and not (in_article and name == "header"):
            score -= 6.0 + (3.0 if name == "article" else 0.0)
        elif words & CONTENT_WORDS:
            score += 1.5
    return score


def page_blocks(html: str) -> list[Block]:
    """The blocks of text of a page in order, each with its parent element and the evidence of all
    elements around it."""
    stack = [("", 0, 0.0, False)]  # name, number, evidence, inside an article
    blocks: list[Block] = []
    block, links, number, at = None, 0, 0, 0

    def add(text: str) -> None:
        nonlocal block
        if text and (block is not None or not text.isspace()):
            if block is None:
                # an inline element belongs to the block element around it
                holder = next(x for x in reversed(stack) if x[0] in BLOCK or not x[0])
                block = Block(holder[1], stack[-1][2])
                blocks.append(block)
            block.text.append(text)
            block.linked += len(text) * (links > 0)

    while m := TAG.search(html, at):
        add(html[at : m.start()])
        at, name = m.end(), (m["name"] or "").lower()
        if not name:
            continue
        if name == "br":
            add(" ")
        if name in BLOCK:
            block = None
        if m["close"]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
            if depth:
                links -= sum(x[0] == "a" for x in stack[depth:])
                del stack[depth:]
            continue
        if name in RAW:
            if not m["attrs"].endswith("/") or name not in ("svg", "math"):
                end = re.compile(rf"</{name}\b[^>]*>?", re.I).search(html, at)
                at = end.end() if end else len(html)
            continue
        if name in VOID:
            continue
        if name in BLOCK:
            ends = SIBLINGS.get(name, ()) if name in SIBLINGS else {"p"}
            for i in range(len(stack) - 1, max(0, len(stack) - 6), -1):
                if stack[i][0] in ends:
                    links -= sum(x[0] == "a" for x in stack[i:])
                    del stack[i:]
                    break
                if stack[i][0] in BLOCK:
                    break
        number += 1
        _, _, evidence, in_article = stack[-1]
        evidence += _element_score(name, m["attrs"] or "", in_article) if name in BLOCK or m["attrs"] else 0.0
        stack.append((name, number, evidence, in_article or name in CONTENT_TAGS))
        links += name == "a"
    add(html[at:])
    return blocks


def content_cost(block: Block, text: str) -> float:
    """Positive if the block looks like content: the difference of its two label costs."""
    words = text.count(" ") + 1
    linked = block.linked / max(1, sum(map(len, block.text)))
    return max(-8.0, min(8.0, block.evidence + 0.1 + min(words, 40) / 20 - 4 * linked))


def content_side(scores: list[float], edges: dict[tuple[int, int], float]) -> set[int]:
    """Nodes on the source side of the minimum cut. A node's positive score is its capacity from the
    source, a negative one its capacity to the sink; ``edges`` hold the costs of parting two nodes.

    Each round measures distances from all sources at once and fills every path that leads away from them, so the
    number of rounds follows how far flow travels in the page and not how many blocks it has."""
    room: list[dict[int, float]] = [{} for _ in scores]
    for (i, j), cost in edges.items():
        room[i][j] = room[i].get(j, 0.0) + cost
        room[j][i] = room[j].get(i, 0.0) + cost
    left = list(scores)
    while True:
        sources = [i for i, x in enumerate(left) if x > NOTHING]
        distance, queue, reached = dict.fromkeys(sources, 0), deque(sources), False
        while queue:
            i = queue.popleft()
            for j, cap in room[i].items():
                if cap > NOTHING and j not in distance:
                    distance[j] = distance[i] + 1
                    reached = reached or left[j] < -NOTHING
                    queue.append(j)
        if not reached:
            return set(distance)
        untried = {i: list(room[i]) for i in distance}
        for source in sources:
            path = [source]
            while path and left[source] > NOTHING:
                i = path[-1]
                if left[i] < -NOTHING:
                    steps = list(zip(path, path[1:]))
                    flow = min(left[source], -left[i], *(room[a][b] for a, b in steps))
                    for a, b in steps:
                        room[a][b] -= flow
                        room[b][a] += flow
                    left[source] -= flow
                    left[i] += flow
                    path = [source]
                elif not untried[i]:
                    path.pop()
                    if path:
                        untried[path[-1]].pop()
                elif room[i][untried[i][-1]] > NOTHING and distance[untried[i][-1]] == distance[i] + 1:
                    path.append(untried[i][-1])
                else:
                    untried[i].pop()


def main_text(html: str | None, neighbours: float = 0.6, siblings: float = 0.6) -> str:
    """The page's content blocks, white space collapsed, joined by an empty line."""
    found = [(b, " ".join(unescape("".join(b.text)).split())) for b in page_blocks(html or "")]
    found = [(b, text) for b, text in found if text]
    scores = [content_cost(b, text) for b, text in found]
    if not any(x < 0 for x in scores):
        return "\n\n".join(text for _, text in found)
    edges: dict[tuple[int, int], float] = {}
    last: dict[int, int] = {}
    for i, (b, _) in enumerate(found):
        if i:
            edges[i - 1, i] = neighbours
        if b.parent in last:
            edges[last[b.parent], i] = edges.get((last[b.parent], i), 0.0) + siblings
        last[b.parent] = i
    content = content_side(scores, edges)
    return "\n\n".join(text for i, (_, text) in enumerate(found) if i in content)


def _extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch, "html"):
            texts = [main_text(h) for h in block.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [block.column("page_id"), block.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page (``page_id``, ``url``, ``html``)."""
    kept = pages.select("page_id", "url", "html")
    types = {f.name: f.dataType.simpleString() for f in kept.schema}
    return kept.mapInArrow(_extract_batches, f"page_id {types['page_id']}, url {types['url']}, text string, n_chars long")


def page_texts(spark, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
