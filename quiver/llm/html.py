"""Main text of web pages by minimum-cut labelling of their text blocks."""

from __future__ import annotations

import re
from collections import Counter, deque
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?:svg|math)\b[^>]*+(?<=/)>|<(?P<raw>script|style|noscript|template|iframe|object|svg|math|textarea|select|title)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attrs>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[/!?a-z][^>]*+>|(?P<text>[^<]++|<)""", re.S | re.I)
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements that run inside a line and so don't end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
                   "sub sup time tt u var wbr img".split())
#: Elements that end at the next one of their kind, and those that may hold another one inside.
CLOSES_ITSELF = frozenset("p li td tr dt dd option".split())
HOLDERS = frozenset("ul ol table dl div section article".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that mark boilerplate, and words that do in class, id or role.
BOILERPLATE_TAGS = frozenset("nav footer aside form menu button dialog head".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads adv advert advertisement advertising breadcrumb breadcrumbs comment comments consent cookie cookies copyright disqus footer gdpr "
    "login modal nav navbar navigation newsletter popup promo promoted promotion replies respond sidebar signup sponsor sponsored subscribe toolbar".split())
#: Words that often mark boilerplate, but also stand in the names of content.
DOUBTFUL_WORDS = frozenset(
    "alert banner disclaimer header menu notice notification rail related reply search share sharing social widget".split())
#: A name that begins so tells what an element has or does, not what it is.
_MODIFIER = re.compile(r"(?:has|no|with|without|is|hide|show)[-_]")
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTENT_TAGS = frozenset("article main".split())
CONTENT_WORDS = frozenset("article content entry main post story body".split())
_WORD = re.compile(r"[a-z]+")
#: Smoothness between blocks next to each other, and more between those with the same parent element; less at marked boilerplate.
NEAR, SIBLING, MARKED = 4, 6, 1


@dataclass(frozen=True)
class Element:
    """An open element and what it and those around it say about text inside."""

    tag: str = ""
    number: int = 0
    parent: int = 0
    boilerplate: bool = False
    doubtful: bool = False
    content: bool = False
    heading: bool = False
    link: bool = False

    def inner(self, tag: str, attributes: str, number: int) -> Element:
        """The element ``tag`` opened inside this one; inline elements belong to the block around them."""
        names = [n for key, *value in _ATTRIBUTE.findall(attributes) for n in "".join(value).lower().split()
                 if not _MODIFIER.match(n) and not (tag in _HEADINGS and key.lower() == "id")]
        words = set() if tag in ("html", "body") else set(_WORD.findall(" ".join(names)))
        named = tag in CONTENT_TAGS and bool(words & CONTENT_WORDS)
        bad = tag in BOILERPLATE_TAGS or tag == "header" and not self.content or bool(words & BOILERPLATE_WORDS) and not named
        block = (self.number, self.parent) if tag in INLINE else (number, self.number)
        return Element(tag, *block, self.boilerplate or bad, self.doubtful or bool(words & DOUBTFUL_WORDS) and not named,
                       self.content or tag in CONTENT_TAGS or bool(words & CONTENT_WORDS), self.heading or tag in ("h1", "h2", "h3"), self.link or tag == "a")


@dataclass
class Block:
    """A run of text without a block element inside."""

    text: str
    element: Element
    linked: float

    @property
    def marked(self) -> bool:
        return self.element.boilerplate or self.element.doubtful

    def cost(self) -> int:
        """How much dearer the label boilerplate is than content; negative for likely boilerplate."""
        if self.element.boilerplate:
            return -100
        score = (20 if self.element.content else -2) - 25 * self.element.doubtful
        score += min(12, len(self.text) // 16) + 3 * min(3, sum(map(self.text.count, ".!?")))
        score += 4 * self.element.heading - int(30 * self.linked)
        return score


def blocks(html: str) -> list[Block]:
    """The text blocks of a page in order, with what their elements say about them."""
    out: list[Block] = []
    stack, open_tags = [Element()], Counter()
    parts: list[tuple[str, bool]] = []

    def flush():
        text = " ".join(unescape("".join(p for p, _ in parts)).split())
        if text:
            linked = sum(len(p) for p, a in parts if a) / max(1, sum(len(p) for p, _ in parts))
            out.append(Block(text, stack[-1], linked))
        parts.clear()

    def close(tag: str, within: frozenset[str] = frozenset()):
        """Close the innermost ``tag`` and all inside it, unless an element of ``within`` stands between."""
        if open_tags[tag]:
            at = len(stack) - 1
            while stack[at].tag != tag:
                if stack[at].tag in within:
                    return
                at -= 1
            open_tags.subtract(e.tag for e in stack[at:])
            del stack[at:]

    for number, m in enumerate(_TOKEN.finditer(html), 1):
        if m["text"] is not None:
            parts.append((m["text"], stack[-1].link))
        elif m["tag"]:
            tag = m["tag"].lower()
            if tag not in INLINE:
                flush()
            if m["close"]:
                close(tag)
            elif tag not in VOID and not m["attrs"].endswith("/"):
                if tag in CLOSES_ITSELF:
                    close(tag, HOLDERS)
                stack.append(stack[-1].inner(tag, m["attrs"], number))
                open_tags[tag] += 1
    flush()
    return out


def minimum_cut(costs: list[int], edges: dict[tuple[int, int], int]) -> list[bool]:
    """Which nodes stand on the source's side of a minimum cut.

    A positive cost is a capacity from the source, a negative one a capacity
    to the sink; ``edges`` are the capacities between two nodes, both ways.
    Each search from the source is used for all its shortest paths at once.
    """
    n = len(costs)
    source, sink = n, n + 1
    head: list[int] = []
    room: list[int] = []
    arcs: list[list[int]] = [[] for _ in range(n + 2)]

    def join(a: int, b: int, there: int, back: int):  # an arc and its opposite have numbers 2k and 2k + 1
        arcs[a].append(len(head))
        arcs[b].append(len(head) + 1)
        head.extend((b, a))
        room.extend((there, back))

    for i, c in enumerate(costs):
        join(*((source, i) if c > 0 else (i, sink)), abs(c), 0)
    for (i, j), c in edges.items():
        join(i, j, c, c)
    while True:
        depth, queue = {source: 0}, deque([source])
        while queue:
            i = queue.popleft()
            for k in arcs[i]:
                if room[k] and head[k] not in depth:
                    depth[head[k]] = depth[i] + 1
                    queue.append(head[k])
        if sink not in depth:
            return [i in depth for i in range(n)]
        tried, path, i = [0] * (n + 2), [], source
        while True:
            if i == sink:
                flow = min(room[k] for k in path)
                for k in path:
                    room[k] -= flow
                    room[k ^ 1] += flow
                full = next(at for at, k in enumerate(path) if not room[k])
                i = head[path[full] ^ 1]
                del path[full:]
            own = arcs[i]
            while tried[i] < len(own) and not (room[own[tried[i]]] and depth.get(head[own[tried[i]]]) == depth[i] + 1):
                tried[i] += 1
            if tried[i] < len(own):
                path.append(own[tried[i]])
                i = head[path[-1]]
            elif path:
                i = head[path.pop() ^ 1]
                tried[i] += 1
            else:
                break


def main_text(html: str | None) -> str:
    """The main text of a page: its content blocks in order, joined by a space; empty if it has none.

    Each block's classifier cost ties it to content or boilerplate, and
    neighbours, above all siblings, to each other; the minimum cut labels
    all blocks at once.
    """
    found = blocks(html or "")
    edges = {(i, i + 1): MARKED if a.marked != b.marked else NEAR + SIBLING * (a.element.parent == b.element.parent)
             for i, (a, b) in enumerate(zip(found, found[1:]))}
    last: dict[int, int] = {}
    for i, b in enumerate(found):
        j = last.get(b.element.parent)
        if j is not None and j < i - 1:
            edges[j, i] = MARKED if b.marked != found[j].marked else SIBLING
        last[b.element.parent] = i
    keep = minimum_cut([b.cost() for b in found], edges)
    return " ".join(b.text for b, k in zip(found, keep) if k)


def extract(pages: DataFrame) -> DataFrame:
    """``pages`` with ``html`` replaced by ``text``, its main text; a column named ``text`` is replaced too.

    NULL and empty pages have an empty text.
    """
    keep = [c for c in pages.columns if c not in ("html", "text")]

    def run(batches):
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column(c) for c in keep] + [pa.array([main_text(h.as_py()) for h in b.column("html")], pa.string())], [*keep, "text"])

    schema = T.StructType([pages.schema[c] for c in keep] + [T.StructField("text", T.StringType())])
    return pages.select(*keep, "html").mapInArrow(run, schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract(pages).withColumn("n_chars", F.length("text").cast("long"))
