"""Main text of web pages by scoring the element tree.

Each paragraph earns points for its length and commas, less its share of link
text, and passes them to its ancestors, half as many at each step up. The
container with the most points holds the article. If it is in an <article> or
<main>, that is kept, together with those of its siblings that look like parts of
the same text. Otherwise an article can be spread over many containers, so all
text is kept but for that of containers which are mostly links.

Menus, adverts, forms, comments and the like are cut from the tree beforehand. A
name alone doesn't prove such a part: one that holds most of the page's text stays.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?>[^>"']+|"[^"]*"|'[^']*')*+)>"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?/][^>]*>""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")

# Elements whose text is no reading matter, and those without an end tag.
_RAW = {"script", "style", "textarea", "title", "xmp", "noembed", "noframes"}
_LEFT_OUT = _RAW | {
    "aside", "audio", "button", "canvas", "datalist", "dialog", "embed", "footer", "form", "head",
    "header", "iframe", "input", "menu", "nav", "noscript", "object", "select", "svg", "template", "video"}
_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
          "source", "track", "wbr"}
_INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em",
    "font", "i", "img", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small",
    "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Of these, the ones that some pages wrap round all their text.
_WRAPPERS = {"aside", "form", "header"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Parts of a container: whether they are a menu's shows in all of it.
_PARTS = _HEADINGS | {"p", "li", "pre", "blockquote", "dt", "dd", "td", "th", "tr", "tbody", "thead", "tfoot"}
# Words that tell of such parts in a class, id or role, and words for places and frames that may stand beside them,
# as in site-footer, comment-list or ad-slot-2. Any other word means something else, as in has-sidebar or related-work.
_LEFT_OUT_NAMES = {
    "ad", "ads", "adsense", "advert", "adverts", "advertisement", "advertising", "alert", "banner", "breadcrumb",
    "breadcrumbs", "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies",
    "disclaimer", "disqus", "footer", "gdpr", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation",
    "newsletter", "notice", "notices", "pager", "pagination", "paywall", "popup", "privacy", "promo", "promotion",
    "recommended", "related", "replies", "responses", "search", "share", "sharing", "sidebar", "signup", "social",
    "sponsor", "sponsored", "subscribe", "subscription", "toolbar", "widget", "widgets"}
_FRAMES = {
    "area", "articles", "bar", "block", "bottom", "box", "button", "buttons", "column", "container", "external",
    "fixed", "floating", "form", "global", "group", "holder", "icons", "inline", "inner", "internal", "item", "items",
    "left", "links", "list", "main", "mobile", "outer", "overlay", "page", "panel", "placeholder", "posts", "primary",
    "reader", "readers", "region", "right", "secondary", "section", "side", "site", "slot", "sticky", "stories",
    "text", "thread", "top", "unit", "user", "users", "wrap", "wrapper", "zone"}
# What readers wrote.
_ANSWERS = {"comment", "comments", "disqus", "replies", "responses"}
# An end tag closes no element outside these, and a start tag here ends an open paragraph.
_WALLS = {"article", "body", "div", "main", "section", "table", "td", "th", "ul", "ol", "blockquote"}
_SELF_CLOSING = {"li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"},
                 "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}


@dataclass(slots=True)
class Element:
    """left_out: no reading matter, nor what is inside; doubtful: by its name or a wrapping tag only.

    block: the element itself, or the nearest around it that isn't inline.
    """

    tag: str
    parent: int
    block: int
    left_out: bool
    doubtful: bool = False
    answers: bool = False
    points: float = 0.0


@dataclass(slots=True)
class Block:
    """Text between two block boundaries, in page order, and the element it stands in."""

    element: int
    parts: list[str] = field(default_factory=list)
    linked: int = 0


def _names_left_out(name: str) -> bool:
    words = {w.lower() for w in _NAME_PART.findall(name)}
    return not words.isdisjoint(_LEFT_OUT_NAMES) and all(
        w in _LEFT_OUT_NAMES or w in _FRAMES or w.isdigit() or w == "x" for w in words)


def _doubts(tag: str, attributes: str) -> tuple[bool, bool]:
    """Whether an element's attributes mark it as no reading matter, and as readers' comments."""
    if not attributes or tag in ("body", "html", "article", "main"):
        return False, False
    values: dict[str, str] = {}
    for name, *value in _ATTRIBUTE.findall(attributes):
        values.setdefault(name.lower(), "".join(value))
    if "hidden" in values or values.get("aria-hidden", "").lower() == "true":
        return True, False
    # A heading's id repeats its words.
    names = [*values.get("class", "").split(), values.get("role", ""), "" if tag in _HEADINGS else values.get("id", "")]
    marks = [n for n in names if _names_left_out(n)]
    return bool(marks), any(w.lower() in _ANSWERS for n in marks for w in _NAME_PART.findall(n))


def parse(page: str) -> tuple[list[Element], list[Block]]:
    """Elements and text blocks of a page; wrong nesting is mended as browsers do."""
    elements = [Element("html", -1, 0, False)]
    blocks: list[Block] = []
    stack = [0]
    opened = Counter(["html"])  # tags on the stack
    fresh = True
    at, end = 0, len(page)
    last_tag = page.rfind(">")

    def add(text: str) -> None:
        nonlocal fresh
        top = stack[-1]
        if not text or elements[top].left_out:
            return
        if fresh:
            blocks.append(Block(elements[top].block))
            fresh = False
        text = html.unescape(text) if "&" in text else text
        blocks[-1].parts.append(text)
        if opened["a"]:
            blocks[-1].linked += len(text)

    def close(index: int) -> None:
        """Close the elements from stack position ``index`` on."""
        nonlocal fresh
        for e in stack[index:]:
            opened[elements[e].tag] -= 1
            fresh |= elements[e].tag not in _INLINE
        del stack[index:]

    while at < end:
        found = _MARKUP.search(page, at) if at <= last_tag or page.find("<!--", at) >= 0 else None
        add(page[at:found.start() if found else end])
        if not found:
            break
        at = found.end()
        tag = (found[2] or found[5] or "").lower()
        if not tag:
            continue
        if found[1] or found[4]:
            for i in range(len(stack) - 1, 0, -1) if opened[tag] else ():
                if elements[stack[i]].tag == tag:
                    close(i)
                    break
                if elements[stack[i]].tag in _WALLS and tag in (_INLINE | {"p", "li"}):
                    break
            continue
        if tag == "br":
            add(" ")
            continue
        if tag not in _INLINE:
            fresh = True
            ended = _SELF_CLOSING.get(tag, set()) | {"p"}
            for i in range(len(stack) - 1, 0, -1) if any(opened[t] for t in ended) else ():
                if elements[stack[i]].tag in ended:
                    close(i)
                    break
                if elements[stack[i]].tag in _WALLS:
                    break
        if tag in _EMPTY:
            continue
        attributes = found[3] or found[6] or ""
        if tag in _RAW:
            closing = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
            at = closing.end() if closing else end
            continue
        if attributes.endswith("/") and tag in ("svg", "path"):
            continue
        doubtful, answers = _doubts(tag, attributes)
        if tag in _WRAPPERS:  # an article's own header has its title
            doubtful |= tag != "header" or not (opened["article"] or opened["main"])
        left_out = elements[stack[-1]].left_out or tag in _LEFT_OUT - _WRAPPERS
        block = elements[stack[-1]].block if tag in _INLINE else len(elements)
        elements.append(Element(tag, stack[-1], block, left_out, doubtful, answers))
        stack.append(len(elements) - 1)
        opened[tag] += 1
    return elements, blocks


def _points(text: str, linked: int) -> float:
    return (1 + text.count(",") + len(text) / 100) * max(0.0, 1 - linked / len(text))


def _settle_doubts(elements: list[Element], texts: list[tuple[int, str, int]]) -> None:
    """Leave out doubtful elements, but for those with most of the page's text.

    Beside an article marked as such, none is in doubt. Readers' comments are
    often longer than what they are about, and stay only if there is nothing else.
    """
    last = list(range(len(elements)))
    for i in range(len(elements) - 1, 0, -1):  # parents come before their children
        last[elements[i].parent] = max(last[elements[i].parent], last[i])
    articles = [i for i, e in enumerate(elements) if e.tag in ("article", "main") and not e.left_out]
    first_end, last_begin = min((last[a] for a in articles), default=len(elements)), max(articles, default=-1)
    for answers in (True, False):
        held = [0.0] * len(elements)
        for element, text, linked in texts:
            if not elements[element].left_out:
                held[element] += _points(text, linked)
        for i in range(len(elements) - 1, 0, -1):
            held[elements[i].parent] += held[i]
        for i, e in enumerate(elements[1:], 1):
            if e.doubtful and e.answers == answers:
                rest = held[0] - held[i]
                beside = first_end < i or last_begin > last[i]
                e.left_out |= beside or (rest > 1e-9 if answers else held[i] <= rest + 1e-9)
            e.left_out |= elements[e.parent].left_out


def _spread_text(elements: list[Element], texts: list[tuple[int, str, int]], best: int) -> list[str]:
    """All blocks in the container ``best``, and those outside whose own container isn't mostly links."""
    sizes, links, inside = [0] * len(elements), [0] * len(elements), [False] * len(elements)
    for element, text, linked in texts:
        sizes[element] += len(text)
        links[element] += min(linked, len(text))
    for i in range(len(elements) - 1, 0, -1):
        sizes[elements[i].parent] += sizes[i]
        links[elements[i].parent] += links[i]
    home = list(range(len(elements)))  # the container that each element is a part of
    for i, e in enumerate(elements):
        inside[i] = i == best or i > 0 and inside[e.parent]
        home[i] = home[e.parent] if e.tag in _PARTS else i
    kept = []
    for element, text, _ in texts:
        holder = home[element]
        if inside[element] or elements[element].tag == "h1" or 2 * links[holder] <= sizes[holder]:
            kept.append(text)
    return kept


def main_text(page: str | None) -> str:
    """The article's blocks, one a line; '' if the page has none."""
    if not page:
        return ""
    elements, blocks = parse(page)
    texts = [(b.element, text, b.linked) for b in blocks if (text := " ".join("".join(b.parts).split()))]
    _settle_doubts(elements, texts)
    texts = [t for t in texts if not elements[t[0]].left_out]
    paragraphs = [0.0] * len(elements)
    for holder, text, linked in texts:
        points = _points(text, linked)
        if elements[holder].tag in _HEADINGS | {"p", "li", "pre", "blockquote"}:
            paragraphs[holder] += points
            holder = elements[holder].parent
        elements[holder].points += points
    for i in range(len(elements) - 1, 0, -1):  # parents come before their children
        elements[elements[i].parent].points += elements[i].points / 2
        elements[i].points += paragraphs[i]
    if not texts:
        return ""
    containers = [i for i, e in enumerate(elements) if e.tag not in ("p", "li", "h1", "h2", "h3", "h4", "h5", "h6")]
    best = max(containers, key=lambda i: (elements[i].points, i))
    above = best
    while above >= 0:
        if elements[above].tag in ("article", "main"):
            best = above
        above = elements[above].parent
    if elements[best].tag not in ("article", "main"):
        return "\n".join(_spread_text(elements, texts, best))
    enough = 0.2 * elements[best].points
    kept = {i for i, e in enumerate(elements)
            if i == best or e.parent == elements[best].parent and e.points >= enough}
    for i, e in enumerate(elements):  # parents come before their children
        if e.parent in kept:
            kept.add(i)
    return "\n".join(text for element, text, _ in texts if element in kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) with the main text of every page.

    pages: columns page_id, url and html; others are ignored, repeated rows stay.
    Character references are decoded, white space in a block becomes one space,
    and blocks are joined by line feeds. A page that is NULL, empty or without
    an article has an empty text. n_chars counts code points.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(page) for page in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts,
                                "n_chars": [len(t) for t in texts]})

    return pages.select("page_id", "url", "html").mapInPandas(
        run, "page_id long, url string, text string, n_chars long")
