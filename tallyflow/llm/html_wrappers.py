"""Main text of web pages through wrappers inferred from the pages of each host.

A wrapper is a union-free regular expression over the tags and texts of a host's pages:
a sequence of elements, each plain, optional (``?``) or repeated (``+``), with slots
where text stands. It is found by alignment. In one page, elements or groups of elements
that follow each other alike are folded into a repeated one. Two pages are then aligned
level by level: what both have is matched and compared further inside, what only one has
becomes optional, and texts become slots. A wrapper aligns with a further page in the
same way, so pages are folded in one after another. Tasks do so for their own pages
first; what meets per host is one wrapper a task, in two steps, so no task gathers the
pages of a large host. Elements are told apart by their tags and by those class names, ids
and roles that most pages of the host use, so names that differ from page to page, such as
tags of a story, don't make the wrapper grow.

The host's wrapper, with the amounts of text and of link text in all its slots, tells
which slots hold the article: those inside ``article`` or ``main`` elements, or else all
of the page but lists of links; never those of menus, headers, footers, sidebars, notices,
adverts, forms or comments. A header inside the article that holds a heading is its title.
Each page is matched as a whole with its wrapper and gives the texts of these slots.

Names and wrappers are stored once they are found. While they are small all tasks get them
and no page is moved; beyond that pages meet them in a join whose large hosts Spark splits.

Null and empty pages give an empty text, a page without an article too. Pages whose URL
has no host share one wrapper. Repeated rows are extracted each. Character references
are decoded, white space within a block becomes one space, blocks are joined by newlines.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from html import unescape

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow import session

#: Comments, declarations, elements without readable text, and tags. A head is known by what
#: stands in it, as its own tags may be left out.
_MARKUP = re.compile(
    r"<!--(?:.*?-->|.*\Z)|<(script|style|noscript|template|svg|iframe|object|title)(?![^\s/>])(?:.*?</\1\s*>|.*\Z)"
    r"|<[!?][^>]*>|<(/?)([a-z][^\s/>]*)((?:[^>\"']+|\"[^\"]*\"|'[^']*')*+|[^>]*)>", re.I | re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NUMBER = re.compile(r"\d+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that only mark up text within a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr br img".split())
#: Elements that end an open one of these names, as HTML lets authors leave out end tags.
_ENDED_BY_SAME = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                  "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_SCOPES = frozenset("ul ol dl table article section div main body".split())

NOT_ARTICLE = frozenset("nav header footer aside form button select textarea menu dialog fieldset".split())
#: Words that mark what is not the article, as what a class name, id or role names: ``site-sidebar``
#: and ``share-buttons`` do, ``share-price`` and ``search-tips`` don't.
NOT_ARTICLE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer form gdpr header masthead menu modal nav navbar navigation "
    "newsletter notice notices pagination popup promo promoted related replies reply respond search share sharing "
    "sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split())
#: Words for the build or place of an element. What it is stands before them.
LAYOUT_WORDS = frozenset(
    "area bar block bottom box button buttons center col column container content desktop fixed group icon icons inner "
    "item items label left link links list main media mobile outer panel post posts right row section slot sticky text "
    "top unit wrap wrapper zone".split())
HEADERS = frozenset(("header", "masthead"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
MAIN = ("article", "main")
#: Elements that hold the article whatever their names say, as in ``<body class="no-sidebar">``.
PAGE_WIDE = frozenset(("html", "body", *MAIN))
#: Names of blocks that may consist of ``article`` elements beside the page's own.
BESIDE = frozenset("comment comments comments-area comment-list related related-posts replies".split())


class Node:
    """An element, or several that were folded or aligned into one."""

    __slots__ = ("key", "children", "blocks", "chars", "linked", "optional", "repeated")

    def __init__(self, key: str):
        self.key, self.children, self.blocks = key, [], []
        self.chars = self.linked = 0
        self.optional = self.repeated = False

    def take(self, other: Node) -> None:
        """Align with another node of the same key and hold both."""
        self.blocks += other.blocks
        self.chars += other.chars
        self.linked += other.linked
        self.optional |= other.optional
        self.repeated |= other.repeated
        self.children = align(self.children, other.children)

    def expression(self) -> str:
        """The wrapper as text; ``#`` is a slot."""
        inner = ("#" if self.chars else "") + "".join(c.expression() for c in self.children)
        mark = "+" * self.repeated + "?" * self.optional
        if self.key.startswith("("):
            return f"({inner}){mark}"
        name = self.key.split(".")[0]
        whole = f"<{self.key}>{inner}</{name}>"
        return f"({whole}){mark}" if mark else whole

    def to_list(self) -> list:
        return [self.key, self.chars, self.linked, 2 * self.repeated + self.optional,
                [c.to_list() for c in self.children]]

    @classmethod
    def from_list(cls, data: list) -> Node:
        node = cls(data[0])
        node.chars, node.linked, marks, children = data[1:]
        node.repeated, node.optional = marks > 1, bool(marks % 2)
        node.children = [cls.from_list(c) for c in children]
        return node


def matches(a: list[Node], b: list[Node]) -> Iterator[tuple[int, int, int]]:
    """``(from in a, from in b, number)`` of elements that correspond, in order."""
    left, right = [n.key for n in a], [n.key for n in b]
    if left == right:
        yield 0, 0, len(left)
    else:
        yield from SequenceMatcher(None, left, right, autojunk=False).get_matching_blocks()


def align(a: list[Node], b: list[Node]) -> list[Node]:
    """One sequence that covers both: elements that only one has become optional."""
    found, i, j = [], 0, 0
    for at, to, size in matches(a, b):
        for node in (*a[i:at], *b[j:to]):
            node.optional = True
            found.append(node)
        for x, y in zip(a[at:at + size], b[to:to + size]):
            x.take(y)
            found.append(x)
        i, j = at + size, to + size
    for node in (*a[i:], *b[j:]):
        node.optional = True
        found.append(node)
    return found


def fold(nodes: list[Node], longest: int = 4) -> list[Node]:
    """Fold elements, then groups of up to ``longest``, that follow each other alike."""
    for size in range(1, longest + 1):
        if len(nodes) < 2 * size:
            break
        found, i = [], 0
        while i < len(nodes):
            keys = [n.key for n in nodes[i:i + size]]
            j = i + size
            while len(keys) == size and [n.key for n in nodes[j:j + size]] == keys:
                j += size
            if j == i + size or len(keys) < size:
                found.append(nodes[i])
                i += 1
                continue
            for k in range(i + size, j):
                nodes[i + (k - i) % size].take(nodes[k])
            if size == 1:
                group = nodes[i]
            else:
                group = Node("(" + " ".join(keys) + ")")
                group.children = nodes[i:i + size]
            group.repeated = True
            found.append(group)
            i = j
        nodes = found
    return nodes


def _names(markup: str) -> list[str]:
    """Class names, ids and roles, with any number as zero."""
    return _NUMBER.sub("0", " ".join(filter(None, (g for m in _NAMES.findall(markup) for g in m))).lower()).split()


@lru_cache(maxsize=1 << 14)
def _mark(name: str) -> str:
    """The word by which a name marks what is not the article, after a hyphen if the name says more; or nothing."""
    words = [w for w in re.split(r"[^a-z]+", name) if w]
    while words and words[-1] in LAYOUT_WORDS:
        words.pop()
    return "-" * (len(words) > 1) + words[-1] if words and words[-1] in NOT_ARTICLE_WORDS else ""


def _key(name: str, attributes: str, shared: frozenset[str] | None = None) -> str:
    """What tells elements apart: the tag, names that are ``shared`` (by default all), and marks of others."""
    names = _names(attributes) if "=" in attributes else []
    if shared is not None:
        names = [n if n in shared else _mark(n) for n in names]
    names = " ".join(dict.fromkeys(filter(None, names)))
    return f"{name}.{names}" if names else name


def _is_article(key: str) -> bool:
    """Whether an element may be article by its names; of a folded group, each part is asked."""
    if key.startswith("("):
        return True
    name, _, names = key.partition(".")
    return name in PAGE_WIDE or name not in NOT_ARTICLE and not any(map(_mark, names.split()))


def page_tree(html: str | None, shared: frozenset[str] | None = None) -> Node:
    """A page's elements with their blocks of text, repeated ones folded. They are told apart by ``shared`` names."""
    root = Node("page")
    stack: list[tuple[str, Node]] = [("page", root)]
    text: list[str] = []
    links = linked = blocks = 0

    def end_block() -> None:
        nonlocal linked, blocks
        if text:
            words = " ".join(unescape("".join(text)).split())
            text.clear()
            if words:
                node = stack[-1][1]
                node.blocks.append((blocks, words))
                node.chars += len(words)
                node.linked += min(linked, len(words))
                blocks += 1
        linked = 0

    def close(depth: int) -> None:
        end_block()
        while len(stack) > depth:
            node = stack.pop()[1]
            node.children = fold(node.children)

    at, html = 0, html or ""
    for found in _MARKUP.finditer(html):
        if found.start() > at:
            text.append(html[at:found.start()])
            if links:
                linked += found.start() - at
        at = found.end()
        name = found[3]
        if name is None:
            continue
        name, ending = name.lower(), bool(found[2])
        if name == "head":
            continue
        if name in INLINE:
            if name == "a":
                links = 0 if ending else 1
            elif name == "br":
                text.append(" ")
            key = name if ending or not found[4] else _key(name, found[4], shared)
            if name in VOID or (_is_article(key) and not any(n == name for n, _ in stack)):
                continue
        if ending:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == name:
                    close(depth)
                    break
            continue
        if name in VOID:
            end_block()
            continue
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth][0] == "p" and name not in INLINE or stack[depth][0] in _ENDED_BY_SAME.get(name, ()):
                close(depth)
                break
            if stack[depth][0] in _SCOPES:
                break
        end_block()
        node = Node(_key(name, found[4], shared))
        stack[-1][1].children.append(node)
        stack.append((name, node))
    text.append(html[at:])
    close(1)
    root.children = fold(root.children)
    return root


def _chars(node: Node) -> int:
    return node.chars + sum(map(_chars, node.children))


def surroundings(wrapper: Node) -> set[int]:
    """``id`` of the elements that are not article with all in them.

    Names like ``has-sidebar`` also stand on containers of the whole page. These are known
    by an ``article`` or ``main`` inside, or else by most of the text and a menu or the like.
    """
    found: set[int] = set()
    most = 0.7 * _chars(wrapper)

    def visit(node: Node, inside: bool) -> tuple[int, bool, bool, bool]:
        """Characters, and whether the article's element, surroundings or a heading are inside."""
        name, _, words = node.key.partition(".")
        chars, holds, around, titled = node.chars, False, False, name in HEADINGS
        for child in node.children:
            c, h, a, t = visit(child, inside or name in MAIN)
            chars, holds, around, titled = chars + c, holds or h, around or a, titled or t
        if not _is_article(node.key) and not (inside and titled and _is_header(name, words)) and (
                name in NOT_ARTICLE or not BESIDE.isdisjoint(words.split())
                or not holds and not (around and chars > most)):
            found.add(id(node))
            return chars, False, True, False
        return chars, holds or name in PAGE_WIDE, around, titled

    visit(wrapper, False)
    return found


def _is_header(name: str, names: str) -> bool:
    """Whether an element is a header, and nothing else that is not article."""
    marks = {m.lstrip("-") for m in map(_mark, names.split()) if m}
    return (name == "header" or name not in NOT_ARTICLE and bool(marks)) and marks <= HEADERS


def _amount(node: Node, outside: set[int]) -> tuple[int, int]:
    """Characters, and those in links, of an element and all in it that may be article."""
    chars, linked = node.chars, node.linked
    for child in node.children:
        if id(child) not in outside:
            c, n = _amount(child, outside)
            chars, linked = chars + c, linked + n
    return chars, linked


def _named(node: Node, name: str, outside: set[int]) -> list[Node]:
    if id(node) in outside:
        return []
    if node.key.partition(".")[0] == name:
        return [node]
    return [found for child in node.children for found in _named(child, name, outside)]


def article_slots(wrapper: Node) -> set[int]:
    """``id`` of the wrapper's elements whose own text is part of the article."""
    outside = surroundings(wrapper)
    regions = next(filter(None, (_named(wrapper, name, outside) for name in MAIN)), None)
    marked = regions is not None
    whole = {id(wrapper)}  # may have any number of links
    if not marked:
        regions, region = [wrapper], wrapper
        while True:  # go on inside while one element holds most of the text
            inner = [c for c in region.children if id(c) not in outside and c.children]
            best = max(inner, key=lambda c: _amount(c, outside)[0], default=None)
            if best is None or _amount(best, outside)[0] < 0.7 * _amount(region, outside)[0]:
                break
            region = best
            whole.add(id(region))
    slots: set[int] = set()

    def keep(node: Node) -> None:
        chars, linked = _amount(node, outside)
        name = node.key.partition(".")[0]
        if id(node) in outside or (not marked and id(node) not in whole and name in ("ul", "ol", "div", "table")
                                   and 2 * linked > chars):
            return
        slots.add(id(node))
        for child in node.children:
            keep(child)

    for region in regions:
        keep(region)
    return slots


def matched_texts(page: Node, wrapper: Node, slots: set[int]) -> list[tuple[int, str]] | None:
    """Match all of a page's element with the wrapper's and return the blocks of these slots.

    As in any regular expression, only optional elements of the wrapper may be passed over.
    A wrapper matches every page that it was inferred from; ``None`` if it does not match.
    """
    inner, slotted = page.children, wrapper.children
    needed = max((j for j, y in enumerate(slotted, start=1) if not y.optional), default=0)
    chosen: list[tuple[int, list]] = []
    tried: set[tuple[int, int]] = set()
    i = j = 0
    while i < len(inner) or j < needed:
        texts = None
        if i < len(inner):
            if j == len(slotted) or (i, j) in tried:
                j = len(slotted)  # no place is left for this element
            else:
                tried.add((i, j))
                if inner[i].key == slotted[j].key:
                    texts = matched_texts(inner[i], slotted[j], slots)
        if texts is not None:
            chosen.append((j, texts))
            i, j = i + 1, j + 1
            continue
        while j == len(slotted) or not slotted[j].optional:  # take back the last choice
            if not chosen:
                return None
            i, j = i - 1, chosen.pop()[0]
        j += 1
    found = list(page.blocks) if id(wrapper) in slots else []
    for _, texts in chosen:
        found += texts
    return found


def slot_texts(page: list[Node], wrapper: list[Node], slots: set[int]) -> list[tuple[int, str]]:
    """Align a page that its wrapper does not match, and return the blocks of these slots."""
    found = []
    for at, to, size in matches(page, wrapper):
        for x, y in zip(page[at:at + size], wrapper[to:to + size]):
            if id(y) in slots:
                found += x.blocks
            found += slot_texts(x.children, y.children, slots)
    return found


@lru_cache(maxsize=256)
def _wrapper(source: str) -> tuple[Node, set[int]]:
    wrapper = Node.from_list(json.loads(source))
    return wrapper, article_slots(wrapper)


def extract(html: str | None, wrapper: str, shared: frozenset[str] | None = None) -> str:
    """The article of a page by the wrapper of its host and the names that the wrapper was made with."""
    tree, slots = _wrapper(wrapper)
    page = page_tree(html, shared)
    texts = matched_texts(page, tree, slots)
    if texts is None:  # a page that the wrapper was not inferred from
        texts = slot_texts([page], [tree], slots)
    return "\n".join(text for _, text in sorted(texts))


def _merged(sources: Iterator[Node]) -> str:
    whole = next(sources)
    for other in sources:
        whole.take(other)
        whole.blocks.clear()
    return json.dumps(whole.to_list(), separators=(",", ":"), ensure_ascii=False)


def _bare(node: Node) -> Node:
    node.blocks.clear()
    for child in node.children:
        _bare(child)
    return node


def shared_names(pages: DataFrame, folder: str) -> DataFrame:
    """``(_host, _names)``: names of elements that more than half of a host's pages use, and an empty one.

    ``pages`` has rows of ``(_host, html)``. Counts are stored in the folder.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[tuple[str, str]] = Counter()
            for host, html in zip(batch.column("_host").to_pylist(), batch.column("html")):
                found.update((host, name) for name in {"", *_names(html.as_py() or "")})
            yield pa.RecordBatch.from_arrays(
                [pa.array([h for h, _ in found], pa.string()), pa.array([n for _, n in found], pa.string()),
                 pa.array(found.values(), pa.int64())], ["_host", "_name", "_pages"])

    counts = _stored(pages.select("_host", "html").mapInArrow(counted, "_host string, _name string, _pages long")
                     .groupBy("_host", "_name").agg(F.sum("_pages").alias("_pages")), f"{folder}/counts")
    every = counts.where("_name = ''").select("_host", F.col("_pages").alias("_all"))
    return counts.join(every, "_host").where("2 * _pages > _all").groupBy("_host").agg(
        F.sort_array(F.collect_list("_name")).alias("_names"))


def infer_wrappers(pages: DataFrame, spread: int = 32) -> DataFrame:
    """``(_host, _wrapper)`` from rows of ``(_host, html, _names)``."""

    def by_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, Node] = {}
            shared = _names_by_host(batch)
            for host, html in zip(batch.column("_host").to_pylist(), batch.column("html")):
                page = _bare(page_tree(html.as_py(), shared[host]))
                if host in found:
                    found[host].take(page)
                else:
                    found[host] = page
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.string()), pa.array([_merged(iter([n])) for n in found.values()], pa.string())],
                ["_host", "_wrapper"])

    def joined(rows: pd.DataFrame) -> pd.DataFrame:
        nodes = (Node.from_list(json.loads(w)) for w in sorted(rows["_wrapper"]))
        return pd.DataFrame({"_host": rows["_host"].iloc[:1], "_wrapper": [_merged(nodes)]})

    kind = "_host string, _wrapper string"
    part = F.pmod(F.xxhash64("_wrapper"), F.lit(spread))
    return (pages.select("_host", "html", "_names").mapInArrow(by_task, kind)
            .groupBy("_host", part).applyInPandas(joined, kind).groupBy("_host").applyInPandas(joined, kind))


def _names_by_host(batch: pa.RecordBatch) -> dict[str, frozenset[str]]:
    found: dict[str, frozenset[str]] = {}
    for host, names in zip(batch.column("_host").to_pylist(), batch.column("_names")):
        if host not in found:
            found[host] = frozenset(names.as_py())
    return found


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _with_host(pages: DataFrame, hosts: DataFrame, small: int) -> DataFrame:
    """Pages with their host's row of a stored table, which all tasks get if it has up to ``small`` bytes."""
    size = hosts.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return pages.join(F.broadcast(hosts) if size <= small else hosts, "_host")


def extract_text(pages: DataFrame, small: int = 64 << 20) -> DataFrame:
    """The pages without their ``html``, with ``text``: the article.

    Wrappers of up to ``small`` bytes in all are handed to all tasks.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    kept = [f for f in pages.schema.fields if f.name not in ("html", "text", "_host", "_names", "_wrapper")]
    names = [f.name for f in kept]
    hosted = pages.select(*names, "html", host.alias("_host"))
    folder = session.fresh_location(pages.sparkSession, "wrappers")
    shared = _stored(shared_names(hosted, folder), f"{folder}/names")
    wrappers = _stored(infer_wrappers(_with_host(hosted, shared, small)).join(shared, "_host"), f"{folder}/wrappers")

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared = _names_by_host(batch)
            texts = [extract(html.as_py(), wrapper.as_py(), shared[host]) for html, wrapper, host in
                     zip(batch.column("html"), batch.column("_wrapper"), batch.column("_host").to_pylist())]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(texts, pa.string())],
                                             [*names, "text"])

    return (_with_host(hosted, wrappers, small).select(*names, "html", "_host", "_names", "_wrapper")
            .mapInArrow(extracted, T.StructType([*kept, T.StructField("text", T.StringType())])))
