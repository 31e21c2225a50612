"""The main text of web pages, found by scoring the element tree."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.arrow_text import byte_slices

#: Attributes end at the next tag, so that a tag which is never closed costs no more than its own length.
ATTRIBUTES = r"(?:[^<>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+"
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>script|style|textarea|title|noscript|template|svg|iframe)\b{ATTRIBUTES}>.*?(?:</(?P=raw)\s*+>|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/<>]*+)(?P<attributes>{ATTRIBUTES})>"
    r"|<[!?/][^<>]*+>", re.I | re.S)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

BLOCKS = frozenset("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html li main menu nav ol p pre search section summary
    table tbody td tfoot th thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end at the next one of their kind, and where that search stops. Any block ends a paragraph.
ENDS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"),
        "td": ("td th", "tr table"), "th": ("td th", "tr table"), "option": ("option", "select"),
        "p": ("p", "td th table button")}
ENDS = {tag: (frozenset(a.split()), frozenset(b.split())) for tag, (a, b) in ENDS.items()}
#: For each element, the openings that end it (True) or look no further than it (False).
ENDED_BY = {tag: {k: tag in ends for k, (ends, stops) in ENDS.items() if tag in ends | stops}
            for tag in frozenset().union(*(a | b for a, b in ENDS.values()))}

ASIDE = frozenset("nav footer aside button select dialog menu head".split())
#: Words in a class, id or role that mark what surrounds an article, unless they come with one of ARTICLE.
AROUND = frozenset("""ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent
    contentinfo cookie cookies disqus footer form header masthead menu modal nav navbar navigation newsletter notice
    notices notification pagination pager popup promo promoted related replies reply respond search share sharing
    sidebar social sponsor sponsored subscribe toolbar widget""".split())
ARTICLE = frozenset("article body content entry main post story text".split())
READERS = frozenset("comment comments disqus replies reply respond".split())
#: Words that make a name tell of a page's state or layout ("with-sidebar", "comments-open"), not of its contents.
STATES = frozenset("closed disabled enabled has layout no open with without".split())
#: What points count for inside a form or an element that is named as surroundings, and how many it takes there.
SURROUNDINGS, ENOUGH = 0.1, 5
SHARE_OF_BEST = 0.2
#: Outermost containers; the root, without a tag, serves pages that have neither of the others.
TOP = frozenset(("body", "html", ""))
#: Plain elements that belong to the container they stand beside.
BESIDE = frozenset("p h1 h2 h3 h4 h5 h6 pre blockquote".split())


class Element:
    """An element of the page.

    ``zone`` is the nearest form or element named as surroundings around it, or the root. ``points`` come from
    paragraphs below it in the same zone; ``own`` and ``passed`` are what it hands on from itself and from below.
    """

    __slots__ = ("tag", "parent", "outside", "in_article", "zone", "weight", "ended_by", "points", "own", "passed", "length",
                 "linked", "kept")

    def __init__(self, tag: str, parent: Element | None = None, attributes: str = ""):
        self.tag, self.parent = tag, parent
        self.points = self.own = self.passed = 0.0
        self.length = self.linked = 0
        self.kept = False
        if parent is None:
            self.outside = self.in_article = False
            self.zone, self.weight, self.ended_by = self, 1.0, {}
            return
        self.in_article = parent.in_article or tag in ("article", "main")
        words = surrounding_words(tag, attributes)
        # an article's own header holds its title
        self.outside = parent.outside or tag in ASIDE or (tag == "header" and not self.in_article) or bool(words & READERS)
        named = tag == "form" or bool(words)
        self.zone, self.weight = (self, parent.weight * SURROUNDINGS) if named else (parent.zone, parent.weight)
        self.ended_by = parent.ended_by
        if tag in ENDED_BY:
            self.ended_by = self.ended_by | {k: self if ends else None for k, ends in ENDED_BY[tag].items()}

    @property
    def is_top(self) -> bool:
        return self.tag in TOP or self.zone is self


def surrounding_words(tag: str, attributes: str) -> set[str]:
    """The words in an element's names that mark it as surroundings of an article."""
    if tag in ("html", "body", "article", "main") or "=" not in attributes:
        return set()
    names = (name for m in NAMES.finditer(attributes) for name in "".join(filter(None, m.groups())).lower().split())
    parts = [set(re.split(r"[^a-z]+", name)) for name in names]
    words = set().union(*(part for part in parts if not part & STATES))
    return words & READERS or (set() if words & ARTICLE else words & AROUND)


def parsed(page: str) -> tuple[list[Element], list[tuple[Element, str]]]:
    """The page's elements, parents first, and its blocks of text in order, each with the element that holds it."""
    here = Element("")
    elements, found = [here], []
    open_tags: Counter[str] = Counter()
    buffer: list[str] = []
    in_link = linked = 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(buffer)).split())
        buffer.clear()
        if text and not here.outside:
            found.append((here, text))
            here.length, here.linked = here.length + len(text), here.linked + min(linked, len(text))
        linked = 0

    def close(last: Element | None) -> None:
        nonlocal here
        if last:
            close_block()
            while here is not last.parent:
                open_tags[here.tag] -= 1
                here = here.parent

    at = 0
    for m in MARKUP.finditer(page):
        if m.start() > at:
            buffer.append(page[at:m.start()])
            linked += (m.start() - at) * (in_link > 0)
        at = m.end()
        tag = (m["tag"] or "").lower()
        if tag == "a":
            in_link = 0 if m["end"] else 1
        elif tag == "br":
            buffer.append(" ")
        elif tag not in BLOCKS and tag not in ASIDE:
            continue
        elif m["end"]:
            if open_tags[tag]:
                node = here
                while node.tag != tag:
                    node = node.parent
                close(node)
        else:
            if tag in BLOCKS:
                close(here.ended_by.get("p"))
            if tag in ENDS:
                close(here.ended_by.get(tag))
            close_block()
            if tag not in VOID:
                here = Element(tag, here, m["attributes"])
                open_tags[tag] += 1
                elements.append(here)
    if at < len(page):
        buffer.append(page[at:])
    close_block()
    return elements, found


def main_text(page: str) -> str:
    """The text blocks of the best container and of its siblings that score near it, joined by newlines.

    A form, or an element named as surroundings, is dropped with all it holds, unless the best container of the page
    lies in it even though points count for less there.
    """
    elements, found = parsed(page)
    for holder, text in found:
        points = 1 + text.count(",") + len(text) / 100
        if holder.is_top:
            holder.points += points
        else:
            holder.own += points
    # the parent gets all points, its parent half, and those above ever less, up to the body or what stands for it
    for node in reversed(elements):
        if not node.is_top:
            above = node.parent
            above.points += node.own + node.passed
            above.passed += node.own / 2 + node.passed / 3
            above.length, above.linked = above.length + node.length, above.linked + node.linked
    worth = {node: node.points * node.weight * (1 - node.linked / max(node.length, 1)) for node in elements
             if node.points and (node.weight == 1 or node.points >= ENOUGH)}
    if not worth:
        return ""
    best = inner = max(worth, key=worth.get)
    zones, zone = {best.zone}, best.zone
    while zone.parent:
        zone = zone.parent.zone
        zones.add(zone)
    while inner := inner.parent:  # sections of one article belong together
        if inner.tag in ("article", "main"):
            best = inner
            break
    for node in elements:
        node.kept = (node is best or bool(node.parent) and node.parent.kept
                     or node.parent is best.parent and worth.get(node, -1) >= SHARE_OF_BEST * worth.get(best, 0))
    # a plain paragraph beside the container counts as its sibling
    return "\n".join(text for holder, text in found if holder.zone in zones and (
        holder.kept or holder.parent is best.parent and holder.tag in BESIDE and holder.linked * 4 < holder.length))


def extracted(page: Column) -> Column:
    """Main text of each whole page; null, empty and textless pages give an empty text.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are left
    out, but not a form or a named element that wraps the article itself.  Character references are decoded and white space within a block becomes one space.
    """

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(page) for _, pages in byte_slices(batch) for page in pages.to_pylist()], pa.string())

    return extract(page)


def page_texts(pages: DataFrame) -> DataFrame:
    """One row per page with its main text and that text's length in code points."""
    texts = pages.select("page_id", "url", extracted(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("bigint"))
