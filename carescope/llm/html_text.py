"""Main text of web pages, from container paths that the pages of a host agree on.

Every page scores its containers by the plain text that stands in their paragraphs.  The scores are summed in
Spark over all pages of a host for each container path, with class names and with digits generalised.  The
winning path is then used to extract every page of the host again, so a short article on a page full of teasers is
found where its neighbours have theirs.  A page without that container, or without a host, uses its own best one.
The container is widened to those around it that hold more of the same text, such as a heading and an introduction.

Menus, forms, adverts and comments are left out by their element or names, unless they turn out to wrap the page.
"""

from __future__ import annotations

import html as references
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import small_side, work_table

#: Comments, declarations, elements whose content is not markup, and tags.  What is cut off at the end counts too.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|iframe|svg|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)(?:>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)",
    re.I | re.S,
)
#: An attribute's name and value.  A quote only counts at the start of a value, as in browsers.
ATTRIBUTES = re.compile(r"([^\s/=>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]*)))?")
NAMING = ("class", "id", "role")

#: Elements that hold blocks of text.
CONTAINERS = frozenset("body main article section div table tbody tr td th ul ol dl form nav aside header footer head menu dialog fieldset figure blockquote details".split())
#: Elements that start a new block of text.
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre hr address figcaption summary caption option".split())
TITLES = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that are never part of the main text.
LEFT_OUT = frozenset("head nav aside header footer form menu dialog button select".split())
#: Words in a class, id or role that mark menus, adverts, notices and reader comments.
LEFT_OUT_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|sponsor\w*|promo\w*|nav|navbar|navigation|menu|breadcrumbs?|sidebar|header|footer|masthead|"
    r"comments?|respond|replies|disqus|cookies?|consent|notice|gdpr|popup|modal|newsletter|subscribe|signup|login|"
    r"share|sharing|social|related|recommended|complementary|contentinfo|search|pagination|pager)(?:$|[\s_-]|\d)",
    re.I,
)
#: Classes that tell what else a page has, not what their element is: has-sidebar, comments-open.
STATES = re.compile(r"(?<!\S)(?:(?:has|no|with|without)-\S+|\S+-(?:open|closed|enabled|disabled|visible|hidden))(?!\S)", re.I)
#: Classes of an article's own titles and section headings.
HEADINGS = re.compile(r"(?<!\S)(?:entry|post|article|section|content|story|chapter)[-_]+(?:header|banner)(?!\S)", re.I)
#: Names that parts of an article have too, such as social-history or related-work.
DOUBTFUL = re.compile(r"(?:^|[\s_-])(?:header|banner|notice|share|sharing|social|related|recommended|search)(?=$|[\s_-]|\d)", re.I)
#: Characters of a paragraph that is no label or button.
PROSE = 80
#: Elements that may wrap a page as well as a part of it.
WRAPPERS = frozenset("form header".split())
#: Names of parts that can be longer than the main text beside them.
LONG_PARTS = re.compile(r"comment|respond|replies|disqus|cookie|consent|gdpr|related|recommended", re.I)
#: The largest share of link text in what a container is widened by.
LINKED = 0.2
#: How much more text counts in elements made for the main text.
MAIN = {"article": 4.0, "main": 2.0}


@dataclass
class Part:
    """An element that is left out, or one made for the main text, and the plain text in it."""

    left_out: bool
    may_wrap: bool = False
    long: bool = False
    doubtful: bool = False
    size: int = 0
    length: int = 0
    linked: int = 0
    prose: bool = False  # holds a heading or a paragraph


def blocks(html: str) -> list[tuple[tuple[str, ...], str, int]]:
    """(container path, text, characters of it in links) of every block outside the elements left out."""
    path, parts, text, linked, in_link, at, heading = [], [], [], 0, False, 0, False
    found: list[tuple[tuple[str, ...], str, int, tuple[Part, ...]]] = []

    def flush():
        nonlocal text, linked
        joined = " ".join("".join(text).split())
        if joined:
            found.append((tuple(path), joined, linked, tuple(p for p in parts if p)))
            for part in filter(None, parts):
                part.length += len(joined)
                part.linked += linked
                part.prose |= heading or len(joined) >= PROSE
        text, linked = [], 0

    for tag in MARKUP.finditer(html):
        if tag.start() > at:
            piece = references.unescape(html[at : tag.start()])
            text.append(piece)
            linked += len(piece) * in_link
        at = tag.end()
        name = (tag[3] or "").lower()
        if name == "a":
            in_link = not tag[2]
        elif name == "br":
            text.append(" ")
        elif name in BLOCKS:
            flush()
            in_link, heading = False, name in TITLES and not tag[2]
            if name == "body" and path[:1] == ["head"]:
                path, parts = [], []
            if name in CONTAINERS and not tag[2]:
                given = [(k.lower(), a or b or c) for k, a, b, c in ATTRIBUTES.findall(tag[4] or "")]
                named = {k: v for k, v in reversed(given) if k in NAMING}  # the first of equal names counts
                path.append(".".join([name, *sorted(re.sub(r"\d+", "#", named.get("class", "").replace("/", "|")).lower().split())]))
                names = [HEADINGS.sub("", STATES.sub("", v)) for v in named.values()] if name != "body" else []
                if name in LEFT_OUT or any(LEFT_OUT_NAMES.search(v) for v in names):
                    wraps = name not in LEFT_OUT or name in WRAPPERS
                    sure = name in LEFT_OUT and name != "header" or any(LEFT_OUT_NAMES.search(DOUBTFUL.sub("", v)) for v in names)
                    parts.append(Part(True, wraps, any(LONG_PARTS.search(v) for v in names), not sure))
                else:
                    parts.append(Part(False) if name in MAIN else None)
            elif name in CONTAINERS:
                open_ = next((i for i in range(len(path) - 1, -1, -1) if path[i].split(".")[0] == name), None)
                if open_ is not None:
                    del path[open_:], parts[open_:]
    text.append(references.unescape(html[at:]))
    flush()
    _keep_wrappers(found)
    return [(path, text, linked) for path, text, linked, inside in found if not any(p.left_out for p in inside)]


def _keep_wrappers(found: list[tuple[tuple[str, ...], str, int, tuple[Part, ...]]]) -> None:
    """Keep what was to be left out but belongs to the page's main text.

    In an article, a part with a doubtful name stays if it holds a heading or a paragraph and few links.  So does a part around an article that is longer than all text outside the parts left out, or one with most of the
    page's plain text.  Comments and cookie notices can be longer than an article, so those only count if no text is left
    without them."""
    plain = [max(0, len(text) - 2 * linked) for _, text, linked, _ in found]
    around: dict[int, tuple[Part, tuple[Part, ...]]] = {}
    for size, (_, _, _, inside) in zip(plain, found):
        for i, part in enumerate(inside):
            part.size += size
            around.setdefault(id(part), (part, inside[:i]))
    articles = [(part, outer) for part, outer in around.values() if not part.left_out and not part.doubtful]
    for part, outer in around.values():
        inside = any(not p.left_out and not p.doubtful for p in outer)
        if part.doubtful and inside and part.prose and part.linked <= LINKED * part.length:
            part.left_out = False
    article, holders = max(articles, key=lambda a: a[0].size, default=(Part(False), ()))
    outside = lambda: sum(size for size, (_, _, _, inside) in zip(plain, found) if not any(p.left_out for p in inside))
    for part, _ in list(around.values()):  # outer ones come first
        if not part.left_out:
            continue
        if any(part is h for h in holders) and article.size > outside():
            part.left_out = False
        elif part.may_wrap and part.size * 2 > sum(plain) and not (part.long and outside()):
            part.left_out = False


def container_scores(html: str) -> dict[str, float]:
    """Score of each container path: all of the plain text of its own blocks, half of its children's."""
    scores: dict[str, float] = defaultdict(float)
    for path, text, linked in blocks(html):
        for up, share in ((0, 1.0), (1, 0.5)):
            if len(path) >= up:
                own = path[: len(path) - up]
                scores["/".join(own)] += max(0, len(text) - 2 * linked) * share * MAIN.get(own[-1].split(".")[0] if own else "", 1.0)
    return scores


def widened(found: list[tuple[tuple[str, ...], str, int]], inner: str) -> str:
    """The outermost container around ``inner`` that adds text of the same kind: mostly plain, not in links.

    An article or main element is not left, and the whole page is only taken if it adds less than is there."""
    path = tuple(inner.split("/")) if inner else ()
    best = path
    while path and path[-1].split(".")[0] not in (*MAIN, "body"):
        held = sum(len(text) for own, text, _ in found if own[: len(best)] == best)
        path = path[:-1]
        inside = [(len(text), linked) for own, text, linked in found if own[: len(path)] == path]
        added = sum(size for size, _ in inside) - held
        links = sum(linked for own, _, linked in found if own[: len(path)] == path and own[: len(best)] != best)
        if links > LINKED * added or (not path or path[-1].split(".")[0] == "body") and added >= held:
            break
        best = path
    return "/".join(best)


def main_text(html: str, winner: str | None) -> str:
    """The blocks in the container ``winner``, or in the page's own best one, joined by line feeds."""
    found = blocks(html)
    inside = lambda top: [text for path, text, _ in found if not top or ("/".join(path) + "/").startswith(top + "/")]
    if found and (winner is None or not inside(winner)):
        scores = container_scores(html)
        winner = max(scores, key=lambda p: (scores[p], p))
    return "\n".join(inside(widened(found, winner))) if found else ""


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row of ``pages`` (page_id, url, html); a null html has no text.

    Character references are decoded and white space inside a block becomes one blank.
    """
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    known = pages.select("page_id", "url", "html", F.when(host != "", host).alias("host"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total: dict[tuple[str, str], float] = defaultdict(float)
            for name, html in zip(batch.column(0), batch.column(1)):
                for path, score in container_scores(html.as_py()).items():
                    total[name.as_py(), path] += score
            rows = [(*key, score) for key, score in total.items()]
            columns = zip(*rows) if rows else ((), (), ())
            arrays = [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.float64()))]
            yield pa.RecordBatch.from_arrays(arrays, ["voter", "path", "score"])

    votes = known.where("host is not null and html is not null").select("host", "html").mapInArrow(vote, "voter string, path string, score double")
    winners = votes.groupBy("voter", "path").agg(F.round(F.sum("score"), 3).alias("score"))
    winners = winners.groupBy("voter").agg(F.max_by("path", F.struct("score", "path")).alias("winner"))
    winners = small_side(work_table(winners, "host-paths"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py() or "", w.as_py()) for h, w in zip(batch.column(2), batch.column(3))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    joined = known.join(winners, F.col("host") == F.col("voter"), "left").select("page_id", "url", "html", "winner")
    return joined.mapInArrow(extract, f"page_id {kind}, url string, text string")
