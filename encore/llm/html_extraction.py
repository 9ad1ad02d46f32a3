"""The main text of web pages, separated from the rest by a minimum cut.

A page is read as a sequence of text blocks. Each block has a cost of being called content and
one of being called boilerplate: a classifier's log-odds from the shape of its text, and what the
names of the elements around it say. Blocks that follow each other, or that stand in the same
element, are joined by edges that cost something where the two get different labels, the more so
the closer they stand in the document tree. The labelling of least total cost is a minimum cut
between the two labels, found by maximum flow.

The classifier is fitted on the pages themselves. On many pages, elements such as <article> or
<nav> label the blocks inside; the text shapes of these blocks teach what content looks like
where no such element helps.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: At most about this many pages are read to fit the classifier.
MAX_TRAINING_PAGES = 4_000
#: Bound on what the shape of a text may say, in log-odds.
MAX_SHAPE = 2.5
#: Cost of different labels for neighbouring blocks of one element; halved per two steps between them.
SMOOTHNESS = 2.0
#: What the shape of a heading below the title may say: it belongs to the text that follows it.
HEADING_SHAPE = 0.5
#: Log-odds of a class or element that is named for content or boilerplate, and of a class that has
#: a doubtful name as one word among others. The latter may be outweighed by shape and neighbours.
CONTENT, BOILERPLATE, PARTLY = 4.0, -8.0, -4.0

#: Elements whose whole content is never text of the page.
DROPPED = frozenset(
    "script style noscript template title textarea select button svg iframe object canvas audio video".split()
)
#: Those whose content is code, so that without an end tag the rest of the page is code too.
CODE = frozenset(("script", "style"))
#: Elements that end the block before them; others are part of the text around them.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search section summary "
    "table tbody td tfoot th thead tr ul caption".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that a following one of the same name ends.
SELF_ENDING = frozenset("p li dt dd tr td th".split())
#: What element names, roles, and the words of class and id attributes say about their content.
CONTENT_NAMES = frozenset("article main content post entry story body text blog".split())
BOILERPLATE_NAMES = frozenset(
    "nav navigation navbar menu menus header masthead footer contentinfo aside complementary sidebar banner ad ads "
    "advert adverts advertisement sponsor sponsored promo promotion cookie cookies consent notice notices alert popup "
    "modal newsletter subscribe subscription share sharing social related recommended recommendations breadcrumb "
    "breadcrumbs pagination pager comment comments reply replies disqus respond login signup search form widget "
    "copyright legal disclaimer toolbar skip hidden".split()
)
#: Those that stand on boilerplate made of whole sentences too, which a text's shape cannot tell.
FIRM_NAMES = frozenset(
    "nav aside complementary footer contentinfo cookie cookies consent notice notices newsletter copyright legal "
    "disclaimer comment comments reply replies disqus respond".split()
)
#: Names that also occur in classes of ordinary parts of an article, such as "text-alert" or "form-group".
DOUBTFUL_NAMES = frozenset("alert form search related recommended widget header popup legal disclaimer notice response".split())
#: What readers write; it may be longer than the page's own text.
READERS_NAMES = frozenset("comment comments reply replies disqus respond".split())
#: First words of classes that name a subject or a way to lay out, not the part of the page.
OTHER_SUBJECTS = frozenset("category tag topic overflow".split())
#: Text of at least this many characters outside links counts as prose.
PROSE_CHARS = 30

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"""|<(/?)([a-z][^\s/>]*)((?>(?:[^>"']+|"[^"]*"|'[^']*')*))>|<(/?)([a-z][^\s/>]*)([^>]*)>""",
    re.S | re.I,
)
END_TAGS = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*>", re.I) for name in DROPPED}
ATTRIBUTE = re.compile(r"""([^\s"'=/>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+)))?""")
CONCEALED = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Element:
    name: str
    parent: Element | None
    depth: int
    names: frozenset[str] = frozenset()
    #: Names that are a whole class or id, or the element's own.
    whole: frozenset[str] = frozenset()
    evidence: float = 0.0
    #: Characters of prose inside, and those of them in article or main elements.
    prose: int = 0
    story: int = 0


@dataclass
class Block:
    text: str
    linked: int
    element: Element


def _names(name: str, attributes: str) -> tuple[frozenset[str], frozenset[str]]:
    """The element's name and the words of its role, class and id that say what it holds; and those that stand alone."""
    words, alone = {name}, {name}
    for m in ATTRIBUTE.finditer(attributes) if name not in ("html", "body") else ():
        key, value = m[1].lower(), m[2] or m[3] or m[4] or ""
        if key in ("class", "id", "role"):
            for part in value.split():
                found = [w.lower() for w in NAME_WORD.findall(part)]
                if len(found) == 1:
                    alone.update(found)
                if found and found[0] not in OTHER_SUBJECTS:
                    pairs = zip(["", *found], found)
                    words.update(w for before, w in pairs if before not in ("with", "has", "no", "without") and w != "hidden")
                if part.lower() == "hidden":
                    words.add("hidden")
        elif key == "hidden" and value.lower() != "false" or key == "aria-hidden" and value.lower() == "true":
            words.add("hidden")
        elif key == "style" and CONCEALED.search(value):
            words.add("hidden")
    return frozenset(words), frozenset(alone | words & {"hidden"})


def _weigh(elements: list[Element], blocks: list[Block]) -> None:
    """Set every element's log-odds of content by its names and those around it.

    A boilerplate name counts for nothing on an element that holds most of the page's own text:
    it is a wrapper, named for its layout or for something else inside. Where article and main
    elements hold a good part of the prose, theirs is the page's own text; otherwise all prose
    is, but then names of boilerplate that is prose itself stay in force.
    """
    readers, story = {id(elements[0]): False}, {id(elements[0]): False}
    for e in elements[1:]:  # outer elements come first
        readers[id(e)] = readers[id(e.parent)] or bool(e.names & READERS_NAMES)
        story[id(e)] = story[id(e.parent)] or e.name in ("article", "main")
    for b in blocks:
        size = len(b.text) - b.linked
        if size >= PROSE_CHARS and not readers[id(b.element)]:
            b.element.prose += size
            b.element.story += size * story[id(b.element)]
    for e in reversed(elements[1:]):
        e.parent.prose += e.prose
        e.parent.story += e.story
    page = elements[0]
    told = 3 * page.story >= page.prose > 0
    for e in elements[1:]:
        outer = e.parent.evidence
        listed = e.names & BOILERPLATE_NAMES
        if outer > 0 and e.name == "header":  # an article's own header holds its title
            listed -= {"header"}
        if told:
            wrapper = 3 * e.story > 2 * page.story
        else:
            wrapper = 3 * e.prose > 2 * page.prose and not listed & FIRM_NAMES
        if e.name == "body":
            e.evidence = outer
        elif listed and not wrapper:
            sure = len(listed) > 1 or listed & e.whole or not listed <= DOUBTFUL_NAMES
            e.evidence = max(-12.0, min(outer, 0.0) + BOILERPLATE if sure else outer + PARTLY)
        else:
            e.evidence = CONTENT if e.names & CONTENT_NAMES and outer >= 0 else outer


def read_blocks(html: str) -> list[Block]:
    """The text blocks of a page in order, with decoded references and single spaces."""
    at = Element("", None, 0)
    elements = [at]
    blocks: list[Block] = []
    parts: list[str] = []
    linked = start = 0
    in_link = False
    unended: set[str] = set()

    def end_block() -> None:
        nonlocal parts, linked
        if parts and (text := " ".join(unescape("".join(parts)).split())):
            blocks.append(Block(text, linked, at))
        parts, linked = [], 0

    while m := MARKUP.search(html, start):
        if m.start() > start:
            parts.append(html[start : m.start()])
            linked += in_link * (m.start() - start)
        start = m.end()
        closing, name, attributes = m.group(1, 2, 3) if m[2] else m.group(4, 5, 6)
        name = (name or "").lower()
        if name in DROPPED:
            if closing or name in unended or name == "svg" and attributes.endswith("/"):
                continue
            if end := END_TAGS[name].search(html, start):
                start = end.end()
            elif name in CODE:
                start = len(html)
            else:  # only the tag itself goes, and no later one is looked up again
                unended.add(name)
        elif name == "a":
            in_link = not closing
        elif name == "br":
            parts.append(" ")
        elif name in BLOCKS:
            end_block()
            if not closing:
                if at.name == name and name in SELF_ENDING or at.name == "p":
                    at = at.parent
                if name != "hr":
                    at = Element(name, at, at.depth + 1, *_names(name, attributes))
                    elements.append(at)
            else:
                outer = at
                while outer.parent and outer.name != name:
                    outer = outer.parent
                if outer.parent:  # an end tag without its start tag closes nothing
                    at = outer.parent
    parts.append(html[start:])
    end_block()
    _weigh(elements, blocks)
    return blocks


def text_shape(block: Block) -> list[float]:
    """What the classifier sees of a block: nothing of the elements around it but a heading's."""
    text, words = block.text, block.text.count(" ") + 1
    return [
        1.0,
        min(np.log(words), 5.0),
        min(block.linked / len(text), 1.0),
        float(text[-1] in ".!?:\"'”»…"),
        min((text.count(",") + text.count(".")) / words, 1.0),
        float(block.element.name in HEADINGS),
        float("©" in text or "|" in text),
    ]


def fit_shapes(shapes: np.ndarray, content: np.ndarray, rounds: int = 12) -> np.ndarray:
    """Weights of a logistic regression, with a small ridge, by Newton's method; zero without both labels."""
    weights = np.zeros(shapes.shape[1])
    if len(set(content.tolist())) < 2:
        return weights
    # Both labels weigh the same, however many blocks each has.
    share = content.mean()
    importance = np.where(content > 0, 0.5 / share, 0.5 / (1 - share))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(shapes @ weights, -30, 30)))
        slope = shapes.T @ (importance * (content - p)) - weights
        bend = (shapes * (importance * p * (1 - p))[:, None]).T @ shapes + np.eye(len(weights))
        weights = weights + np.linalg.solve(bend, slope)
    return weights


def _steps_between(a: Element, b: Element, most: int = 6) -> int:
    steps = 0
    while a is not b and steps < most:
        if a.depth >= b.depth:
            a = a.parent
        else:
            b = b.parent
        steps += 1
    return steps


def smoothness_edges(blocks: list[Block]) -> list[tuple[int, int, float]]:
    """(i, j, cost) between neighbours, and between a block and the last one in its outer element."""
    edges, last = [], {}
    for i, block in enumerate(blocks):
        if i:
            cost = SMOOTHNESS / 2 ** (_steps_between(blocks[i - 1].element, block.element) / 2)
            # A heading belongs to what follows it, not to what stands before it.
            cost *= 2 if blocks[i - 1].element.name in HEADINGS else 0.25 if block.element.name in HEADINGS else 1
            # An element that is surely named for something else is a boundary.
            apart = abs(blocks[i - 1].element.evidence - block.element.evidence) > CONTENT
            edges.append((i - 1, i, cost / 4 if apart else cost))
        group = id(block.element.parent or block.element)
        if group in last and last[group] < i - 1:
            edges.append((last[group], i, SMOOTHNESS / 4))
        last[group] = i
    return edges


def least_cut(odds: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """The labelling that minimizes the costs of labels against ``odds`` and of the edges cut.

    Positive odds are the capacity from the content terminal to a node, negative ones from the
    node to the other terminal. A node whose odds outweigh all its edges takes its own label in
    every least cut; it is settled first and its edges join its neighbours' odds. The others are
    decided by maximum flow, which sends what nodes have too much along shortest open paths.
    """
    odds, around = list(odds), [{} for _ in odds]
    for i, j, cost in edges:
        around[i][j] = around[i].get(j, 0.0) + cost
        around[j][i] = around[j].get(i, 0.0) + cost
    label: list[bool | None] = [None] * len(odds)
    queue = deque(range(len(odds)))
    while queue:
        i = queue.popleft()
        if label[i] is None and abs(odds[i]) >= sum(around[i].values()):
            label[i] = odds[i] > 0
            for j, cost in around[i].items():
                odds[j] += cost if label[i] else -cost
                del around[j][i]
                queue.append(j)
            around[i] = {}
    closed = [x is not None for x in label]
    for source in range(len(odds)):
        while odds[source] > 1e-12 and not closed[source]:
            came, path = {source: source}, deque([source])
            end = None
            while path and end is None:
                i = path.popleft()
                for j, room in around[i].items():
                    if room > 1e-12 and j not in came and not closed[j]:
                        came[j] = i
                        path.append(j)
                        if odds[j] < -1e-12:
                            end = j
                            break
            if end is None:  # nothing reached from here can pass anything on
                for i in came:
                    closed[i], label[i] = True, True
                break
            way, i = [], end
            while i != source:
                way.append((came[i], i))
                i = came[i]
            sent = min(odds[source], -odds[end], *(around[a][b] for a, b in way))
            for a, b in way:
                around[a][b] -= sent
                around[b][a] += sent
            odds[source] -= sent
            odds[end] += sent
    return [bool(x) for x in label]


def main_text(html: str | None, weights: np.ndarray) -> str:
    """The content blocks of a page, one to a line; empty if it has none."""
    blocks = read_blocks(html or "")
    if not blocks:
        return ""
    shape = np.array([text_shape(b) for b in blocks]) @ weights
    bound = [HEADING_SHAPE if b.element.name in HEADINGS - {"h1"} else MAX_SHAPE for b in blocks]
    odds = [max(-most, min(s, most)) + b.element.evidence for s, b, most in zip(shape.tolist(), blocks, bound)]
    return "\n".join(b.text for b, keep in zip(blocks, least_cut(odds, smoothness_edges(blocks))) if keep)


def fit_classifier(pages: DataFrame, html_col: str = "html", max_pages: int = MAX_TRAINING_PAGES) -> np.ndarray:
    """Weights for :func:`text_shape`, from pages whose elements tell content from the rest.

    A hash of the page picks about ``max_pages`` pages where there are more.
    """
    count = pages.count()
    turn = F.pmod(F.xxhash64(html_col), F.lit(1 << 30))
    some = pages.where(turn < int((1 << 30) * min(1.0, max_pages / max(count, 1)))) if count > max_pages else pages

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Per page, two sums stand for its blocks: this bounds what the driver gets by the pages.
        for batch in batches:
            out = []
            for html in batch.column(0):
                blocks = [b for b in read_blocks(html.as_py() or "") if b.element.evidence]
                for content in (True, False):
                    shapes = [text_shape(b) for b in blocks if (b.element.evidence > 0) == content]
                    out += [(s, content) for s in shapes[:: max(1, len(shapes) // 8)]]
            yield pa.record_batch(
                [pa.array([s for s, _ in out], pa.list_(pa.float64())), pa.array([c for _, c in out], pa.bool_())], ["shape", "content"]
            )

    found = some.select(html_col).mapInArrow(rows, "shape array<double>, content boolean").toArrow()
    shapes = found["shape"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    size = len(text_shape(Block("x", 0, Element("", None, 0))))
    return fit_shapes(shapes.reshape(-1, size), np.array(found["content"].to_pylist(), float))


def extract(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with the new last column ``text``: the main text of the whole ``html_col``.

    A null or empty page, or one without content, has an empty text. Rows keep their number and
    their other columns; a column ``text`` is replaced.
    """
    weights = fit_classifier(pages, html_col)

    @F.pandas_udf("string")
    def text_of(html):
        return html.map(lambda x: main_text(x, weights))

    return pages.drop("text").withColumn("text", text_of(F.coalesce(F.col(html_col), F.lit(""))))
