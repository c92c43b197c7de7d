"""The main text of web pages, found by scoring the page's tree.

Blocks of text pass points for their length and commas to the elements around
them: all to the parent, half to the next, a third to the one after. An
element's points are discounted by the share of its text that is links. The
element with most points is the article, or the whole <article> or <main> around
it; siblings with enough points of their
own, prose paragraphs beside it and a heading before it belong to it too. Elements that announce
themselves as menus, adverts, forms, notices or comments take no part, unless they
turn out to be wrapped around the article: then they hold most of the page's prose.

Defined cases: null html counts as empty; a page without text of its own gives
an empty string; unclosed and misnested tags close as browsers close them;
equal scores go to the element that begins first; nothing is cut by length. The
time taken grows in proportion to the page, however deep its elements lie.
"""

from __future__ import annotations

import html as markup
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Quotes count only around a value; an unquoted value may hold some.
TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+)*+)>""")
PLAIN_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>")
LABEL = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
QUOTED = re.compile(r""""[^"]*+"|'[^']*+'""")
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)", re.IGNORECASE)
HIDDEN_VALUE = re.compile(r"""aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none""", re.IGNORECASE)

#: Elements whose content is no markup, and elements that have no content.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "svg", "math", "object"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
          "var", "wbr"}
#: Elements that are never part of an article, and words in class, id or role that say the same.
OUTSIDE = {"nav", "footer", "aside", "button", "select", "dialog", "menu", "head"}
OUTSIDE_WORDS = {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "form", "gdpr", "masthead", "menu", "modal", "nav",
    "navbar", "navigation", "newsletter", "notice", "notices", "notification", "popup", "promo", "promoted", "related",
    "replies", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
    "complementary"}
COMMENT_WORDS = {"comment", "comments", "disqus", "replies"}
#: Words that make a name speak of the page's layout, as in has-sidebar or ad-free.
LAYOUT_WORDS = {"has", "no", "with", "without", "free", "enabled", "disabled", "hide", "show"}
#: An open element of the first kind ends where one of the second kind begins.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
SCOPES = {"ul", "ol", "dl", "table"}


class Element:
    __slots__ = ("tag", "parent", "outside", "words", "in_article", "points", "chars", "linked", "links", "paragraphs",
                 "signs", "order", "kept", "listed")

    def __init__(self, tag: str, parent: Element | None, order: int):
        self.tag, self.parent, self.order = tag, parent, order
        self.outside, self.words = bool(parent and parent.outside), frozenset()
        self.in_article = tag in ("article", "main") or bool(parent and parent.in_article)
        self.points, self.chars, self.linked, self.links, self.paragraphs = 0.0, 0, 0, 0, 0
        self.signs = int(tag in ("article", "main", "h1"))  # that the article begins here or further in
        self.kept: Element | None = None
        self.listed = False

    def read(self, attributes: str) -> None:
        """Note whether the element is outside for certain, or by which words it seems to be."""
        if self.tag in OUTSIDE or self.tag == "header" and not self.in_article:
            self.outside = True
        elif attributes:
            self.outside |= bool(HIDDEN.search(QUOTED.sub("", attributes)) or HIDDEN_VALUE.search(attributes))
        if self.tag == "form":
            self.words = frozenset({"form"})
        elif attributes and self.tag not in ("html", "body", "article", "main"):
            names = [re.findall("[a-z]+", name) for found in LABEL.findall(attributes) for name in "".join(found).lower().split()]
            self.words = frozenset(w for name in names if LAYOUT_WORDS.isdisjoint(name) for w in name) & OUTSIDE_WORDS

    def wraps_article(self, prose: int) -> bool:
        """Whether an element that seems to be outside holds the article: most of the page's ``prose``, and a sign of it."""
        own = self.chars - self.linked
        if self.signs:
            return 2 * own > prose
        paragraphs = 1 if self.tag == "form" else 3  # some sites wrap whole pages in a form
        return 10 * own >= 9 * prose and self.paragraphs >= paragraphs and not self.words & COMMENT_WORDS


def blocks_of(page: str) -> tuple[list[Element], list[tuple[Element, str, int, int]]]:
    """The page's elements in order, and its blocks in order: element, text, characters in links, number of links."""
    root = Element("", None, 0)
    here, depth_of_links, found, elements = root, 0, [], [root]
    pieces: list[str] = []
    open_tags: dict[str, int] = {}
    linked = links = at = 0
    last, tags = page.rfind(">"), TAG

    def end_block() -> None:
        nonlocal pieces, linked, links
        if pieces:
            text = " ".join("".join(pieces).split())
            if text and not here.outside:
                found.append((here, text, min(linked, len(text)), links))
        pieces, linked, links = [], 0, 0

    def add(text: str) -> None:
        nonlocal linked
        if text and not here.outside:
            text = markup.unescape(text)
            pieces.append(text)
            linked += len(text.strip()) if depth_of_links else 0

    def leave(element: Element) -> None:
        """Close all open elements up to and with ``element``."""
        nonlocal here
        while here is not element.parent:
            open_tags[here.tag] -= 1
            here = here.parent

    while at < len(page):
        begin = page.find("<", at)
        if begin < 0 or begin > last:
            add(page[at:])
            break
        add(page[at:begin])
        if page.startswith("<!--", begin):
            end = page.find("-->", begin + 4)
            at = len(page) if end < 0 else end + 3
            continue
        if page[begin + 1:begin + 2] in ("!", "?"):
            at = page.find(">", begin) + 1
            continue
        tag_found = tags.match(page, begin)
        if not tag_found and tags is TAG and PLAIN_TAG.match(page, begin):
            tags = PLAIN_TAG  # an open quote swallows the rest of the page: quotes mean nothing from here on
            tag_found = tags.match(page, begin)
        if not tag_found:
            add("<")
            at = begin + 1
            continue
        closing, tag, attributes = tag_found[1], tag_found[2].lower(), tag_found[3]
        at = tag_found.end()
        if tag in INLINE:
            if tag == "a":
                depth_of_links = 0 if closing else 1
                links += not closing
        elif tag == "br":
            pieces.append(" ")
        elif tag in RAW and not closing:
            if not attributes.endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>?", re.IGNORECASE).search(page, at)
                at = end.end() if end else len(page)
        elif tag not in VOID and closing:
            end_block()
            if open_tags.get(tag):
                above = here
                while above.tag != tag:
                    above = above.parent
                leave(above)
        else:
            end_block()
            depth_of_links = 0
            if tag in VOID:
                continue
            if here.tag in ("p", "h1", "h2", "h3", "h4", "h5", "h6"):
                leave(here)
            if tag in CLOSES and any(map(open_tags.get, CLOSES)):
                above = here
                while above.parent and above.tag not in SCOPES and tag not in CLOSES.get(above.tag, ()):
                    above = above.parent
                if above.parent and above.tag not in SCOPES:
                    leave(above)
            here = Element(tag, here, len(elements))
            here.read(attributes)
            elements.append(here)
            open_tags[tag] = open_tags.get(tag, 0) + 1
    end_block()
    return elements, found


def article_blocks(page: str) -> tuple[list[Element], list[tuple[Element, str, int, int]]]:
    """The elements with what they hold added up, and the blocks that are not in menus, forms and the like."""
    elements, blocks = blocks_of(page)

    def add_up() -> None:
        for element in elements:
            element.chars = element.linked = element.links = element.paragraphs = 0
        for element, text, linked, links in blocks:
            element.chars, element.linked, element.links = element.chars + len(text), element.linked + linked, element.links + links
            element.paragraphs += len(text) > 80 and 4 * linked < len(text)
        for element in reversed(elements[1:]):
            above = element.parent
            above.chars, above.linked, above.links = above.chars + element.chars, above.linked + element.linked, above.links + element.links
            above.paragraphs += element.paragraphs

    add_up()
    for element in reversed(elements[1:]):
        element.parent.signs += element.signs if not element.outside else 0
    prose = elements[0].chars - elements[0].linked
    for element in elements[1:]:
        element.outside |= element.parent.outside or bool(element.words) and not element.wraps_article(prose)
    blocks = [block for block in blocks if not block[0].outside]
    add_up()
    return elements, blocks


def density(element: Element) -> float:
    return element.linked / element.chars if element.chars else 0.0


def main_text(page: str) -> str:
    """The article's blocks in page order, joined by spaces."""
    elements, blocks = article_blocks(page)
    for element, text, *_ in blocks:
        own = 1 + text.count(",") + min(len(text) / 100, 3)
        # text that stands in a container itself counts for it
        paragraph = element.tag in ("p", "pre", "blockquote", "td", "li", "dd") or element.tag.startswith("h")
        above = element.parent if paragraph else element
        for weight in (1.0, 1 / 2, 1 / 3):
            if above is None:
                break
            above.points += own * weight
            above = above.parent
    scored = [(e.points * (1 - density(e)), -e.order, e) for e in elements if e.points]
    if not scored:
        return ""
    most, _, best = max(scored, key=lambda s: s[:2])
    if most <= 0:
        return ""
    best = marked_article(best) or best
    kept = {best.order}
    for element in elements:
        if element.parent is best.parent and element is not best and element.chars:
            prose = element.tag == "p" and density(element) < 0.25 and element.chars > 80
            heads = element.tag in ("h1", "h2") and element.order < best.order and best.parent.tag not in ("body", "html", "")
            if prose or heads or element.points * (1 - density(element)) >= max(3.0, 0.2 * most):
                kept.add(element.order)
    for element in elements:  # parents come first
        above = element.parent
        if element.order in kept:
            element.kept = element
        elif above is not None and above.kept:
            links_only = element.tag in ("ul", "ol", "div", "section", "table") and element.links >= 3 and density(element) > 0.7
            element.kept, element.listed = above.kept, above.listed or links_only
    # a list of links is no part of an article unless the page marks the article itself
    return " ".join(text for element, text, *_ in blocks
                    if element.kept and (not element.listed or element.kept.tag in ("article", "main")))


def marked_article(element: Element) -> Element | None:
    """The outermost <article> that is or holds ``element``, or else the outermost <main>."""
    found: dict[str, Element] = {}
    above: Element | None = element
    while above is not None:
        found[above.tag] = above
        above = above.parent
    return found.get("article") or found.get("main")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every row of ``pages`` (page_id, url, html)."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch["html"]]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url",
                        F.coalesce("html", F.lit("")).alias("html"))
    return rows.mapInArrow(extract, "page_id bigint, url string, text string")
