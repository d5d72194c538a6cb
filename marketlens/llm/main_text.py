"""The main text of web pages, by what neighbouring pages share and by their markup.

Pages of one site repeat their frame: menus, notices, footers. Each page is paired with the page
whose address comes nearest among the different pages of the same host, the lines of both are
aligned by their longest common subsequence, and lines that both have are deleted. Markup then checks
the outcome. What is left of frame elements goes, too. An article element that has lines of its own
is content as a whole, also where another page quotes it; one that both pages carry beside articles
of their own, such as a teaser, is part of the frame.

Only hashes of lines are moved to compare pages. Texts stay where they are, unless lines are deleted.
"""

from __future__ import annotations

import hashlib
import html as entities
import re
from collections.abc import Collection, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.rows import split_by_partner, with_results
from marketlens.session import ensure_checkpoint_dir

#: Elements without readable content, and elements that frame the content.
SILENT = {"script", "style", "noscript", "template", "head", "svg", "iframe", "object", "canvas", "select",
          "textarea", "button", "title", "math", "audio", "video"}
FRAME = {"nav", "footer", "aside", "form", "menu", "dialog", "header"}
CONTENT = {"article", "main"}
#: Frame elements that may enclose a whole page, its article included.
LAYOUT = {"form", "header"}
#: Elements whose id says what they hold; elsewhere an id is mostly the target of a link.
NAMED_BY_ID = {"div", "section", "ul", "ol", "table"}
#: A class, id or role marks an element as frame if it is one of these words ...
FRAME_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment",
               "comments", "consent", "cookie", "cookies", "disqus", "footer", "masthead", "menu", "nav", "navbar",
               "navigation", "newsletter", "notice", "popup", "promo", "related", "share", "sharing", "sidebar",
               "social", "sponsored", "subscribe", "widget", "replies", "respond", "complementary", "contentinfo"}
#: ... or is made up of them and of these, as in ``main-nav`` and ``share-buttons``.
NEUTRAL_WORDS = {"area", "articles", "bar", "block", "body", "bottom", "box", "buttons", "container", "form", "global",
                 "icons", "inner", "left", "links", "list", "main", "outer", "page", "posts", "primary", "right",
                 "secondary", "section", "site", "slot", "top", "wrap", "wrapper"}
#: Elements inside a line of text; every other tag ends the line.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
          "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that end an open paragraph, whose closing tag may be left out.
ENDS_P = {"address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset", "figcaption", "figure",
          "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "menu", "nav", "ol", "p", "pre",
          "section", "table", "ul"}
#: Elements whose closing tag ends a paragraph in them.
HOLDS_P = ENDS_P - {"p"} | {"li", "dd", "td", "th", "body"}
#: Elements whose text has no tags.
RAW = {"script", "style", "textarea", "title"}
_TAG = re.compile(r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*>|(/?)([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>)", re.S)
_MARKS = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HEADING = re.compile("h[1-6]")


def marks_frame(mark: str) -> bool:
    """Whether a class, id or role as a whole names a part of the frame."""
    words = set(re.findall(r"[a-z]+", mark.lower()))
    return not FRAME_WORDS.isdisjoint(words) and words <= FRAME_WORDS | NEUTRAL_WORDS


def is_frame(name: str, attributes: str) -> bool:
    """Whether an element is frame by its class, id or role. Headings never are, an article only
    if all its classes say so."""
    if name in ("html", "body", "main") or _HEADING.fullmatch(name):
        return False
    marks = [(kind.lower(), mark) for kind, a, b, c in _MARKS.findall(attributes) for mark in (a or b or c).split()]
    if name == "article":
        classes = [marks_frame(mark) for kind, mark in marks if kind == "class"]
        return bool(classes) and all(classes)
    return any(marks_frame(mark) for kind, mark in marks if kind != "id" or name in NAMED_BY_ID)


#: Where a line stands: in a frame element, or outside of both these and articles. Articles count from 1.
FRAMED, OUTSIDE = -1, 0


def split_page(page: str) -> tuple[list[str], list[int]]:
    """All lines of a page in their order, and where each stands: FRAMED, OUTSIDE, or the number of
    the outermost article or main element around it.

    Such an element also counts where a form or header encloses it. White space within a line is
    one space.
    """
    lines: list[str] = []
    places: list[int] = []
    parts: list[str] = []
    framed: list[str] = []
    content = articles = 0
    skipped = ""  # the frame element being skipped, and how many of its kind are open in it
    depth = at = 0
    lists = 0  # lists open within a skipped list item

    def end_line(parts: list[str], place: int) -> None:
        line = " ".join(entities.unescape("".join(parts)).split())
        if line:
            lines.append(line)
            places.append(place)
        parts.clear()

    def end_text() -> None:
        end_line(parts, articles if content else OUTSIDE)

    while m := _TAG.search(page, at):
        if skipped not in SILENT:
            (framed if skipped else parts).append(page[at:m.start()])
        at = m.end()
        name = (m[2] or "").lower()
        if not name:
            continue
        closing = bool(m[1])
        if skipped:
            if name not in INLINE:
                end_line(framed, FRAMED)
            if name in RAW and not closing:
                close = re.compile(f"</{name}", re.I).search(page, at)
                at = close.start() if close else len(page)
            if skipped == "li" and name in ("ul", "ol", "menu"):
                lists += -1 if closing else 1
            # An article in a layout element is content; p and li may end without a closing tag.
            if (name in CONTENT and not closing and not content and skipped in LAYOUT
                    or skipped == "p" and (name in ENDS_P and not closing or closing and name in HOLDS_P)
                    or skipped == "li" and (lists < 0 or name == "li" and not closing and not lists)):
                skipped = ""
            else:
                if name == skipped:
                    depth += -1 if closing else 1
                    if not depth:
                        end_line(framed, FRAMED)
                        skipped = ""
                continue
        if name in INLINE and not (m[3] and "=" in m[3]):
            if name == "br":
                parts.append(" ")
            continue
        if not closing and name not in VOID and (
                name in SILENT or name in FRAME and not (name == "header" and content)
                or m[3] and is_frame(name, m[3])):
            if name not in INLINE:
                end_text()
            if name in RAW:
                close = re.compile(f"</{name}", re.I).search(page, at)
                at = close.start() if close else len(page)
            skipped, depth, lists = name, 1, 0
            continue
        if name in INLINE:
            continue
        end_text()
        if name in CONTENT:
            articles += not closing and not content
            content = max(0, content + (-1 if closing else 1))
    if skipped not in SILENT:
        (framed if skipped else parts).append(page[at:])
    end_line(framed, FRAMED)
    end_text()
    return lines, places


def page_lines(page: str, repeated: Collection[int] = ()) -> tuple[list[str], bool]:
    """The page's lines outside frame elements, and whether an article or main element has them.

    With such an element only its lines are returned. Lines whose places are ``repeated`` are left out;
    places count the lines outside frame elements.
    """
    lines, places = split_page(page)
    article = max(places, default=0) > OUTSIDE
    open_ = [(line, place) for line, place in zip(lines, places) if place != FRAMED]
    return [line for i, (line, place) in enumerate(open_) if i not in repeated and (place > OUTSIDE or not article)], article


def _prefix_overlaps(x: Sequence, y: Sequence) -> np.ndarray:
    """Length of the longest common subsequence of ``x`` and each beginning of ``y``, bit by bit."""
    places: dict = {}
    for j, line in enumerate(y):
        places[line] = places.get(line, 0) | 1 << j
    full = (1 << len(y)) - 1
    free = full  # a cleared bit: the overlap grows with this line of y
    for line in x:
        hit = free & places.get(line, 0)
        free = (free + hit | free - hit) & full
    bits = np.unpackbits(np.frombuffer(free.to_bytes(len(y) // 8 + 1, "little"), np.uint8), bitorder="little")
    return np.r_[0, np.cumsum(1 - bits[:len(y)].astype(np.int64))]


def shared_lines(a: Sequence, b: Sequence) -> set[int]:
    """Positions in ``a`` of a longest common subsequence of both.

    ``a`` is halved where the overlaps of both halves with ``b`` add up to most, so memory grows
    with the number of lines only.
    """
    both = set(a) & set(b)
    places = [i for i, line in enumerate(a) if line in both]
    shared: set[int] = set()
    open_ = [(places, [line for line in b if line in both])]
    while open_:
        x, y = open_.pop()
        start = 0
        while start < min(len(x), len(y)) and a[x[start]] == y[start]:
            start += 1
        shared.update(x[:start])
        x, y = x[start:], y[start:]
        if not x or not y:
            continue
        if len(x) == 1:
            shared.update(x if a[x[0]] in y else ())
            continue
        half = len(x) // 2
        ahead = _prefix_overlaps([a[i] for i in x[:half]], y)
        back = _prefix_overlaps([a[i] for i in x[:half - 1:-1]], y[::-1])
        cut = int(np.argmax(ahead + back[::-1]))
        open_ += [(x[:half], y[:cut]), (x[half:], y[cut:])]
    return shared


def nearest_pages(pages: DataFrame) -> DataFrame:
    """(row, other) for every one of ``pages`` (row, host, path) that has a neighbour on its host:
    of the pages before and after it by path, the one that shares more leading parts of the path."""
    ordered = pages.orderBy("host", "path", "row").withColumn("at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("at", 33)
    starts, total = [], 0
    for number, n in ordered.groupBy(part.alias("p")).count().orderBy("p").collect():  # one row per partition
        starts.append((number, total))
        total += n
    starts = F.broadcast(pages.sparkSession.createDataFrame(starts, "p long, start long"))
    numbered = ordered.join(starts, part == F.col("p")).select(
        "row", "host", F.split("path", "/").alias("parts"),
        (F.col("start") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1))).alias("at"))
    x, y = numbered.alias("x"), numbered.withColumn("at", F.col("at") - 1).alias("y")
    equal = F.zip_with("x.parts", "y.parts", lambda p, q: F.coalesce(p == q, F.lit(False)))
    differ = F.array_position(equal, False)
    near = F.when(differ == 0, F.size(equal) + 1).otherwise(differ)
    pairs = x.join(y, (F.col("x.at") == F.col("y.at")) & (F.col("x.host") == F.col("y.host"))).select(
        F.col("x.row").alias("a"), F.col("y.row").alias("b"), near.alias("near"))
    both = pairs.select(F.explode(F.array(
        F.struct(F.col("a").alias("row"), "near", F.lit(0).alias("before"), F.col("b").alias("other")),
        F.struct(F.col("b").alias("row"), "near", F.lit(1).alias("before"), F.col("a").alias("other")))).alias("p"))
    return both.groupBy("p.row").agg(F.max(F.struct("p.near", "p.before", "p.other")).alias("best")).select(
        "row", F.col("best.other").alias("other"))


def repeated_lines(lines: list[int], places: list[int], others: list[int], other_places: list[int]) -> list[int]:
    """Which lines of a page are part of the frame that it shares with the page ``others``.

    Lines may be given by hashes. The result counts the lines outside frame elements.
    """
    shared = shared_lines(lines, others)
    gone = shared
    if max(places, default=0) > OUTSIDE:
        own = {place for i, place in enumerate(places) if place > OUTSIDE and i not in shared}
        known = set(lines)
        both = own and any(place > OUTSIDE and line not in known for line, place in zip(others, other_places))
        gone = {i for i, place in enumerate(places) if place > OUTSIDE and place not in own} if both else set()
    open_ = [i for i, place in enumerate(places) if place != FRAMED]
    return [at for at, i in enumerate(open_) if i in gone]


def compare_pages(pages: DataFrame) -> DataFrame:
    """(id, repeated) for those of ``pages`` (id, host, path, html) that share lines of their frame with
    the nearest different page of their host. Equal pages of a host have one id."""
    def start():
        def compute(texts: list[str]) -> list:
            hashes, kinds, digests = [], [], []
            for text in texts:
                lines, places = split_page(text)
                coded = [hashlib.blake2b(line.encode("utf-8", "replace"), digest_size=8).digest() for line in lines]
                hashes.append(np.frombuffer(b"".join(coded), np.int64))
                kinds.append(places)
                open_ = [b"%d " % place + code for code, place in zip(coded, places) if place != FRAMED]
                digests.append(hashlib.blake2b(b"".join(open_), digest_size=16).digest())
            return [hashes, kinds, digests]
        return compute

    parsed = with_results(pages, "html", "lines array<long>, places array<int>, digest binary", start).drop("html").checkpoint()
    page = F.struct("path", "id")
    different = parsed.groupBy("host", "digest").agg(
        F.min(page).alias("first"), F.min_by(F.struct("lines", "places"), page).alias("page"))
    different = different.select(F.col("first.id").alias("row"), "host", F.col("first.path").alias("path"), "digest", "page")
    other = different.select(F.col("row").alias("other"), F.col("page").alias("other_page"))
    pairs = different.select("row", "host", "digest", "page").join(
        nearest_pages(different.select("row", "host", "path")), "row").join(other, "other").select(
        "host", "digest", "page.*", F.col("other_page.lines").alias("others"), F.col("other_page.places").alias("other_places"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            repeated = [repeated_lines(*row) for row in zip(*(c.to_pylist() for c in batch.columns[2:]))]
            found = pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(repeated, pa.list_(pa.int32()))], ["host", "digest", "repeated"])
            yield found.filter(pa.array([bool(r) for r in repeated], pa.bool_()))

    found = pairs.mapInArrow(run, "host string, digest binary, repeated array<int>")
    return parsed.select("id", "host", "digest").distinct().join(found, ["host", "digest"]).select("id", "repeated")


def extract(pages: DataFrame, url: str = "url", html: str = "html", key: str = "page_id") -> DataFrame:
    """(``key``, ``url``, text, n_chars) for every page: its lines joined by blank lines.

    NULL pages have the empty text. Every page is compared with the nearest different page of its host;
    pages with the same lines count as one. Without an article or main element it loses the lines
    that both have, all of them if it has no others. With such elements their lines are its text, except
    for elements that both pages carry beside articles of their own. A page is not compared where
    its host has no other, and where its address names no host.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^?#]*)", 1)
    host = F.lower(F.substring_index(rest, "/", 1))
    source = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(html).alias("html"),
                          host.alias("host"), rest.alias("path"),
                          F.unhex(F.md5(F.concat_ws("\n", host, html))).alias("id"))
    repeated = compare_pages(source.where("host != ''").select("id", "host", "path", "html")).checkpoint()
    source = source.drop("host", "path")

    def start():
        def compute(texts: list[str], repeated: list) -> list:
            return [["\n\n".join(page_lines(text, set(places or ()))[0]) for text, places in zip(texts, repeated)]]
        return compute

    some, others = split_by_partner(source, repeated)
    compared = some.join(repeated, "id", "left").unionByName(others.withColumn("repeated", F.lit(None).cast("array<int>")))
    texts = with_results(compared.drop("id"), "html", "text string", start, using="repeated")
    return texts.select(F.col("key").alias(key), F.col("url").alias(url), "text", F.length("text").cast("long").alias("n_chars"))
