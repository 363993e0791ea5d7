"""Main text of web pages, by comparing each page with the one whose URL is nearest.

Markup that plainly names its purpose (menus, footers, forms, adverts and the like) is dropped at once. Of
the remaining lines, those that a page shares with its neighbour on the same host belong to the site, not to
the page, and go as well. Lines of the article itself stay, unless they stand in an element whose name only
hints at another purpose: there the comparison decides too.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html import unescape
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is no text of the page, wherever they stand.
RAW = "script|style|noscript|template|textarea|title|svg|annotation|iframe|object|select"
#: Elements that never hold the main text.
SIDE_ELEMENTS = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "head"}
SIDE_ROLES = {"navigation", "contentinfo", "complementary", "search", "dialog", "alert", "alertdialog", "banner", "menu"}
#: Words in a class or id that tell the same, alone or beside ``COMPANIONS``.
SIDE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "promo", "promotion",
    "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "sidebar", "footer", "comment", "comments",
    "disqus", "replies", "cookie", "cookies", "consent", "gdpr", "banner", "notice", "notices", "announcement", "popup", "modal",
    "newsletter", "subscribe", "share", "social", "related", "masthead", "topbar"}
#: Words that leave the purpose clear, as in related-posts. With any other word, as in related-work, it is unclear.
COMPANIONS = {
    "site", "page", "reader", "readers", "user", "post", "posts", "article", "articles", "entry", "story", "stories", "content", "text",
    "main", "primary", "secondary", "top", "bottom", "left", "right", "header", "body", "list", "item", "items", "link", "links",
    "box", "bar", "area", "section", "block", "panel", "slot", "unit", "container", "wrap", "wrapper", "inner", "outer", "form",
    "button", "buttons", "icons", "media", "thread", "message", "overlay", "signup", "widget", "js", "wp"}
#: Words that only hint at a side element.
UNCLEAR_WORDS = SIDE_WORDS | {"widget", "widgets"}
#: Names such as no-sidebar or has-comments tell the layout of what holds the text.
LAYOUT_WORDS = {"no", "has", "with", "without"}
#: Words that tell that a header is the article's own, not the site's.
OWN_HEADER_WORDS = {"article", "post", "entry", "page", "content", "story"}
ARTICLE_ELEMENTS = {"article", "main"}
#: Elements that begin and end a line.
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hr", "html",
    "legend", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th",
    "thead", "tr", "ul"}
#: Blocks that are not judged by their names, which tell what they are about.
NAMED_BY_CONTENT = {"h1", "h2", "h3", "h4", "h5", "h6", "pre"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}

#: Lines of at least so many characters are taken for paragraphs, which tell copies from pages of one template.
PARAGRAPH_CHARS = 80

MARKUP = re.compile(
    r"""<svg\b(?:"[^"]*"|'[^']*'|[^>"'/]|/(?!>))*+/>"""
    rf"|<!--.*?(?:-->|\Z)|<(?P<raw>{RAW})\b(?:.*?</(?P=raw)\s*>|.*\Z)|<[!?][^>]*>"
    r"""|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:"[^"]*"|'[^']*'|[^>"'])*+|[^>]*)>""", re.I | re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


PLAIN, UNCLEAR, SIDE = "plain", "unclear", "side"


def purpose(name: str, attributes: str, in_article: bool) -> str:
    """What an element's markup tells: ``SIDE``, ``UNCLEAR`` or ``PLAIN``.

    Inline elements and headings are never judged by class or id: highlighted code has comments, and headings
    are named after their words. So are sections with an id, which leaves these unclear.
    """
    if name in SIDE_ELEMENTS or name == "header" and not in_article:
        return SIDE
    found = PLAIN
    for key, *values in ATTRIBUTE.findall(attributes) if attributes and name not in ("html", "body") else ():
        value = "".join(values).lower()
        if key.lower() == "role":
            if not SIDE_ROLES.isdisjoint(value.split()):
                return SIDE
            continue
        if name not in BLOCKS or name in NAMED_BY_CONTENT:
            continue
        for token in value.split():
            words = {w for w in re.split(r"[^a-z]+", token) if len(w) > 1}
            if words & LAYOUT_WORDS or words & OWN_HEADER_WORDS and token.endswith(("wrap", "wrapper", "container")):
                continue
            if "header" in words and not in_article and not words & OWN_HEADER_WORDS:
                return SIDE
            if words & SIDE_WORDS and words <= SIDE_WORDS | COMPANIONS and not (name == "section" and key.lower() == "id"):
                return SIDE
            if words & UNCLEAR_WORDS:
                found = UNCLEAR
    return found


def page_lines(html: str, around_article: frozenset[int] = frozenset()) -> list[tuple[str, bool]]:
    """The lines of a page outside side elements, and whether each surely belongs to an article.

    Where the only article is or stands in an element that looks like a side element, that is none. Such
    elements are found in a first reading; ``around_article`` has their places for the second.
    """
    holders: set[int] = set()
    lines: list[tuple[str, bool]] = []
    text: list[str] = []
    open_: list[tuple[str, bool, bool, bool]] = []  # name, in a side element, in an article, in an unclear part of it
    places: list[int] = []  # where each open element begins that is a side element itself, else -1
    side = article = unclear = False

    def end_line() -> None:
        if text:
            line = " ".join("".join(text).split())
            if line:
                lines.append((line, article and not unclear))
            text.clear()

    at = 0
    for tag in MARKUP.finditer(html):
        if not side and tag.start() > at:
            text.append(unescape(html[at:tag.start()]))
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if name in BLOCKS:
            end_line()
        elif name == "br":
            text.append(" ")
        if tag["end"]:
            for depth in range(len(open_) - 1, -1, -1):
                if open_[depth][0] == name:
                    del open_[depth:], places[depth:]
                    break
        elif name not in VOID:
            if name in BLOCKS:
                # A block ends an open paragraph, with the inline elements left open in it.
                depth = next((d for d in range(len(open_) - 1, -1, -1) if open_[d][0] in BLOCKS), -1)
                if depth >= 0 and open_[depth][0] == "p":
                    del open_[depth:], places[depth:]
            _, side, article, unclear = open_[-1] if open_ else ("", False, False, False)
            told = PLAIN if tag.start() in around_article else purpose(name, tag["attributes"], article)
            own_side = told == SIDE
            places.append(tag.start() if own_side else -1)
            open_.append((name, side or own_side, article or name in ARTICLE_ELEMENTS, unclear or article and told == UNCLEAR))
            if name in ARTICLE_ELEMENTS and not article and (side or own_side):
                holders.update(p for p in places if p >= 0)
        _, side, article, unclear = open_[-1] if open_ else ("", False, False, False)
    if not side:
        text.append(unescape(html[at:]))
    end_line()
    if holders and not around_article and not any(in_article for _, in_article in lines):
        return page_lines(html, frozenset(holders))
    return lines


def shared_lines(own: list[str], other: list[str]) -> set[int]:
    """Which lines of ``own`` a longest common subsequence with ``other`` takes.

    Each row of the alignment is one integer with a bit for each own line, so a row costs one addition.
    """
    places: dict[str, int] = {}
    for i, line in enumerate(own):
        places[line] = places.get(line, 0) | 1 << i
    full = (1 << len(own)) - 1
    row, rows = full, []
    for line in other:
        match = row & places.get(line, 0)
        row = (row + match | row - match) & full
        rows.append(row)
    shared, i, j = set(), len(own), len(other)
    while i and j:
        if rows[j - 1] >> (i - 1) & 1:
            i -= 1
            continue
        j -= 1
        if not j or rows[j - 1] >> (i - 1) & 1:
            i -= 1
            shared.add(i)
    return shared


def are_copies(lines: list[tuple[str, bool]], other: list[tuple[str, bool]]) -> bool:
    """Whether two pages have the same lines, or most of the text of both is paragraphs that they share."""
    if all(a for _, a in lines) and all(a for _, a in other):
        return False  # they are not compared
    own, others = ([t for t, _ in page] for page in (lines, other))
    if own == others:
        return True
    shared = sum(len(t) for t in set(own) & set(others) if len(t) >= PARAGRAPH_CHARS)
    return 2 * shared > max(sum(map(len, own)), sum(map(len, others)))


def own_text(lines: list[tuple[str, bool]], neighbour: list[tuple[str, bool]] | None) -> str:
    """The lines that a page does not share with its neighbour, or that surely belong to its article.

    A copy of its neighbour shares everything, which tells nothing, so it keeps all.
    """
    shared = shared_lines([t for t, _ in lines], [t for t, _ in neighbour]) if neighbour and not all(a for _, a in lines) else set()
    if len(shared) == len(lines):
        shared = set()
    return "\n".join(t for i, (t, in_article) in enumerate(lines) if in_article or i not in shared)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page, one line for each block.

    ``pages`` needs page_id, url and html; other columns are left aside. Returns one row for each row:
    page_id, url and text, which is empty where there is none, as for null html. A page's neighbour is the
    one before or after it in the order of host and path, whichever has more of the path in common; copies
    of the page, such as print versions, are passed over. They wait for the next different page of their range,
    and hold each line that they share once. Pages are sorted in ranges, so a host with very many pages is spread over tasks; the first and last page of a
    range have one neighbour to choose from. Pages without a URL, or alone on their host, have none, and
    keep all lines outside side elements.
    """

    def finish(page: tuple, *near: tuple | None) -> tuple:
        page_id, url, host, path, lines = page
        near = [n for n in near if n and host and n[2] == host]
        nearest = max(near, key=lambda n: len(commonprefix([path, n[3]])), default=None)
        return page_id, url, own_text(lines, nearest and nearest[4])

    def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        before, copies, held = None, [], {}
        for batch in batches:
            for page_id, url, html, host, path in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "host", "path"))):
                page = (page_id, url, host, path, page_lines(html or ""))
                if copies and (host != copies[0][2] or not are_copies(page[4], copies[0][4])):
                    yield from (finish(copy, before, page) for copy in copies)
                    before, copies, held = copies[-1], [], {}
                copies.append((*page[:4], [held.setdefault(line, line) for line in page[4]]))
        yield from (finish(copy, before) for copy in copies)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, size = [], 0
        for row in compared(batches):
            done.append(row)
            size += 100 + len(row[2])
            if size > 1 << 20:
                yield results(done)
                done, size = [], 0
        yield results(done)

    def results(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.string(), pa.string()))],
                                          ["page_id", "url", "text"])

    placed = pages.select(
        "page_id", "url", "html", F.lower(F.regexp_extract("url", r"^[^:/?#]+://([^/?#]*)", 1)).alias("host"),
        F.regexp_extract("url", r"^[^:/?#]+://[^/?#]*([^?#]*)", 1).alias("path"))
    order = ("host", "path", "page_id")
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(compare, "page_id bigint, url string, text string")
