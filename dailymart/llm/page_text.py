"""Main text of web pages by wrappers inferred from pages of the same host.

A wrapper is a regular expression without unions over a host's pages: nested elements of which
some are optional and some repeat, with texts that are fixed or slots. It starts as the first page and is
aligned with one page after another. An element that only one side has becomes optional, neighbours
of one kind become a repeated group, and texts that differ become a slot. Slots of a host's
wrapper that take most text show where its articles stand; texts that never change there belong
to the template.

Wrappers of parts of a host's pages are aligned with one another in the same way, so a host may have
any number of pages.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a new one of the same group ends, where an end tag was left out.
ENDED_BY = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
NOISE_TAGS = frozenset("nav aside footer form menu dialog fieldset button".split())
NOISE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert form menu".split())
#: Beginnings of class names and ids of page furniture.
NOISE_NAMES = re.compile(
    r"(ads?|nav|respond|reply|replies|toolbar|login|signup)$|(advert|adsense|banner|breadcrumb|comment|consent|cookie|copyright|disqus|"
    r"footer|masthead|menu|modal|navbar|navig|newsletter|notice|paginat|popup|promo|recommend|related|share|sharing|sidebar|"
    r"social|sponsor|subscri|widget)")
#: Names that an article's own division may have as well; one that holds most of a page's text is no furniture.
MAYBE_NOISE = re.compile(r"(banner|copyright|masthead|menu|notice|popup|promo|recommend|related|share|sharing|social|widget)")
HIDDEN = re.compile(r"(?<![^\s\"'])hidden(?=[\s=/]|$)", re.I)
VALUES = re.compile(r"=\s*(?:\"[^\"]*\"|'[^']*'|[^\s>]+)")
DEEPEST = 60
PAGES_FOR_TEMPLATE = 5

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(?:svg|math|iframe|template|object|canvas|video|audio)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*/>"
    r"|<(script|style|title|noscript|template|iframe|svg|math|textarea|select|object|canvas|video|audio)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)>", re.S | re.I)
NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


@lru_cache(maxsize=10_000)
def label(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """An element's kind for alignment, whether it is page furniture, and whether only a name says so that articles may have."""
    names = ["hidden"] if HIDDEN.search(VALUES.sub("= ", attributes)) else []
    noise, maybe = tag in NOISE_TAGS or bool(names), False
    for kind, *values in NAMES.findall(attributes):
        for name in "".join(values).lower().split():
            if kind.lower() == "role":
                noise |= name in NOISE_ROLES
                continue
            words = [w for w in re.split(r"[^a-z]+", name) if w]
            if words and words[0] not in ("has", "with", "no", "is"):
                told = [w for w in (words[0], words[-1]) if NOISE_NAMES.match(w)]
                maybe |= bool(told)
                noise |= not all(MAYBE_NOISE.match(w) for w in told)
            if not re.search(r"\d", name):
                names.append(name)
    never = tag in ("html", "body", "main", "article")
    return " ".join([tag, *sorted(names)]), (noise or maybe) and not never, maybe and not noise and not never


class Element:
    """An element of a page, or of a wrapper; `parts` are elements and texts in order."""

    __slots__ = ("kind", "noise", "parts")

    def __init__(self, kind: str, noise: bool = False):
        self.kind, self.noise, self.parts = kind, noise, []


def parse(html: str) -> Element:
    """The block elements of a page. Inline markup, comments, scripts and the like leave no trace."""
    root = Element("page")
    stack, text, at = [("page", root)], [], 0
    doubtful: list[Element] = []

    def end_text() -> None:
        words = " ".join(unescape("".join(text)).split())
        if words:
            stack[-1][1].parts.append(words)
        text.clear()

    for found in TOKEN.finditer(html):
        text.append(html[at:found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag or tag in INLINE:
            continue
        if tag in VOID:
            text.append(" " if tag in ("br", "hr") else "")
            continue
        end_text()
        if found[2]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), None)
            if depth:
                del stack[depth:]
            continue
        while stack[-1][0] == "p" or stack[-1][0] in ENDED_BY.get(tag, "").split():
            stack.pop()
        kind, noise, maybe = label(tag, found[4] or "")
        if tag == "header" and not any(t in ("article", "main") for t, _ in stack):
            noise = True
        element = Element(kind, noise)
        if maybe:
            doubtful.append(element)
        stack[-1][1].parts.append(element)
        # Deeper elements are attached to one at the greatest depth.
        stack.append((tag, element if len(stack) < DEEPEST else stack[-1][1]))
        if stack[-1][1] is not element:
            stack[-1][1].parts.pop()
    text.append(html[at:])
    end_text()
    if doubtful:
        most = _text_size(root) / 2
        for element in doubtful:
            element.noise = _text_size(element) <= most
    return root


def _text_size(element: Element) -> int:
    return sum(len(p) if isinstance(p, str) else _text_size(p) for p in element.parts)


# A wrapper's parts are lists: [kind, optional, repeated, parts] for an element, and
# ["", optional, fixed text or None, mean length] for a text. The fixed texts of a repeated group stand in lines.


def _key(part: list) -> str:
    return part[0]


def _unite(a: list, b: list, repeated: bool = False) -> list:
    """One part that matches what either does."""
    optional = a[1] or b[1]
    if not a[0]:
        if repeated:
            return ["", optional, None if None in (a[2], b[2]) else f"{a[2]}\n{b[2]}", a[3] + b[3]]
        return ["", optional, a[2] if a[2] == b[2] else None, max(a[3], b[3])]
    return [a[0], optional, repeated or a[2] or b[2], _align(a[3], b[3], repeated)]


def _align(a: list[list], b: list[list], repeated: bool = False) -> list[list]:
    if a == b and not repeated:
        return a
    out = []
    for kind, i, j, k, m in SequenceMatcher(None, list(map(_key, a)), list(map(_key, b)), autojunk=False).get_opcodes():
        if kind == "equal":
            out.extend(_unite(x, y, repeated) for x, y in zip(a[i:j], b[k:m], strict=True))
        else:
            out.extend([x[0], True, *x[2:]] for x in (*a[i:j], *b[k:m]))
    return _fold(out)


def _fold(parts: list[list]) -> list[list]:
    """Neighbouring groups of up to three parts of the same kinds become one repeated group."""
    for size in (1, 2, 3):
        out: list[list] = []
        for part in parts:
            out.append(part)
            if len(out) >= 2 * size and all(x[0] == y[0] for x, y in zip(out[-size:], out[-2 * size:-size], strict=True)):
                again = out[-size:]
                del out[-size:]
                out[-size:] = [_unite(x, y, repeated=True) for x, y in zip(out[-size:], again, strict=True)]
        parts = out
    return parts


def generalised(element: Element) -> list[list]:
    """The parts of an element as a wrapper; page furniture is left out."""
    return _fold([["", False, x, len(x)] if isinstance(x, str) else [x.kind, False, False, generalised(x)]
                  for x in element.parts if isinstance(x, str) or not x.noise])


def _slots(parts: list[list]) -> int:
    """Characters in the slots of a wrapper."""
    return sum((x[3] if x[2] is None else 0) if not x[0] else _slots(x[3]) for x in parts)


def _marked(part: list, tag: str) -> int:
    """Characters in the slots of the outermost elements of a tag."""
    if not part[0]:
        return 0
    return _slots(part[3]) if part[0].split()[0] == tag else sum(_marked(x, tag) for x in part[3])


def _fixed(parts: list[list]) -> list[str]:
    """The texts that stand on all pages."""
    return [y for x in parts if not x[1] for y in (_fixed(x[3]) if x[0] else [] if x[2] is None else x[2].split("\n"))]


def article_place(wrapper: list[list], pages: int) -> tuple[list[str], list[str]]:
    """The kinds of the elements that lead to the article, and the template's own texts in it.

    The way leads to an article or main element that has most of the changing text. Else it ends where text changes
    beside the longest part, since headings, leads and short sections belong to the article.
    """
    path: list[str] = []
    if pages < 2:  # nothing to tell slots from the template
        return path, []
    total = _slots(wrapper)
    goal = next((tag for tag in ("article", "main") if total and 10 * sum(_marked(x, tag) for x in wrapper) >= 8 * total), None)
    while True:
        inside = [x for x in wrapper if x[0] and x[3]]
        best = max(inside, key=lambda x: _slots(x[3]), default=None)
        if best is None or (path and path[-1].split()[0] == "article") or not any(x[0] for x in best[3]):
            break
        if not (goal and _marked(best, goal)) and _slots(best[3]) < _slots(wrapper):
            break
        path.append(best[0])
        wrapper = best[3]
        if best[0].split()[0] == goal:
            goal = None
    fixed = _fixed(wrapper)
    return path, fixed if pages >= PAGES_FOR_TEMPLATE and _slots(wrapper) > sum(map(len, fixed)) else []


def _outermost(element: Element, tag: str) -> list[Element]:
    """The outermost elements of a tag outside page furniture."""
    inside = [x for x in element.parts if isinstance(x, Element) and not x.noise]
    return [y for x in inside for y in ([x] if x.kind.split()[0] == tag else _outermost(x, tag))]


def article_text(root: Element, path: list[str], fixed: list[str]) -> str:
    """The text of the elements at the path, without page furniture.

    A page without a path, or unlike its host's others, is searched for an article or main element.
    """
    places = [root] if path else []
    for kind in path:
        places = [x for p in places for x in p.parts if isinstance(x, Element) and x.kind == kind]
    if not places:
        places, fixed = _outermost(root, "article") or _outermost(root, "main") or [root], []
    out: list[str] = []

    def gather(element: Element) -> None:
        for x in element.parts:
            if isinstance(x, str):
                if x not in fixed:
                    out.append(x)
            elif not x.noise:
                gather(x)

    for place in places:
        gather(place)
    return " ".join(out)


def _infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Wrappers of the pages of each host that this task meets."""
    found: dict[str, tuple[list, int]] = {}

    def done() -> pa.RecordBatch:
        rows = [(host, json.dumps(wrapper), pages) for host, (wrapper, pages) in found.items()]
        found.clear()
        return pa.record_batch([pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.string(), pa.string(), pa.int64()))],
                               names=["host", "wrapper", "pages"])

    for batch in batches:
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
            _add(found, host, generalised(parse(html)), 1)
            if len(found) >= 5000:
                yield done()
    yield done()


def _add(found: dict[str, tuple[list, int]], host: str, wrapper: list, pages: int) -> None:
    known = found.get(host)
    if known is None:
        found[host] = wrapper, pages
    elif known[0] != wrapper:  # copies of a page tell nothing about the template
        found[host] = _align(known[0], wrapper), known[1] + pages


def _merge(table: pa.Table) -> pa.Table:
    """Align all wrappers of one host."""
    found: dict[str, tuple[list, int]] = {}
    for row in sorted(table.to_pylist(), key=lambda r: r["wrapper"]):
        _add(found, row["host"], json.loads(row["wrapper"]), row["pages"])
    return pa.table({"host": list(found), "wrapper": [json.dumps(w) for w, _ in found.values()],
                     "pages": pa.array([n for _, n in found.values()], pa.int64())})


def host_of(url: Column) -> Column:
    """The host of an address in lower case; empty where there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def wrappers(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(host, wrapper, pages): each host's wrapper as JSON, and the number of differing pages it was aligned with.

    Tasks first infer wrappers of the pages they hold. Those of a host are then merged in groups, and the
    groups' wrappers at last, so that no task gets more than the square root of what tasks have found.
    """
    kinds = "host string, wrapper string, pages bigint"
    parts = (pages.select(host_of(F.col(url)).alias("host"), F.coalesce(html, F.lit("")).alias("html"))
             .mapInArrow(_infer, kinds))
    groups = parts.withColumn("_group", F.pmod(F.hash("wrapper"), F.lit(256))).groupBy("host", "_group").applyInArrow(
        lambda table: _merge(table.drop_columns(["_group"])), kinds)
    return groups.groupBy("host").applyInArrow(_merge, kinds)


def _extract(htmls: pa.Array, found: pa.Array, pages: pa.Array) -> pa.Array:
    place = lru_cache(maxsize=1000)(lambda wrapper, n: article_place(json.loads(wrapper), n))
    return pa.array([article_text(parse(html or ""), *(place(w, n) if w else ([], [])))
                     for html, w, n in zip(htmls.to_pylist(), found.to_pylist(), pages.to_pylist(), strict=True)], pa.string())


def main_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Add `main_text` to each page: its article, blocks joined by one space, character references decoded.

    White space within a block becomes one space. Menus, headers, footers, sidebars, notices, adverts, forms and
    reader comments are left out. A page without text has an empty one, as has a NULL page. Pages without a host
    share a wrapper. An existing column `main_text` is replaced.
    """
    own = [c for c in pages.columns if c != "main_text"]
    known = wrappers(pages, url, html).select(F.col("host").alias("_host"), F.col("wrapper").alias("_wrapper"), F.col("pages").alias("_pages"))
    return (pages.select(*own, host_of(F.col(url)).alias("_host")).join(known, "_host", "left")
            .select(*own, F.arrow_udf(_extract, "string")(F.col(html), "_wrapper", "_pages").alias("main_text")))
