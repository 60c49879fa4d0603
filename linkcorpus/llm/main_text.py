"""Main text of web pages by scoring the containers of their paragraphs.

Every paragraph earns points for its length and commas and passes them to the
elements around it, less to those further out. The points of paragraphs and of
containers are discounted by the share of their text that is links. The best container is the
article; neighbours that score nearly as well belong to it.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements without a closing tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold article text.
SKIPPED = frozenset(
    "head script style noscript template nav footer aside form button select textarea iframe object svg canvas dialog menu".split()
)
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split()
)
PARAGRAPHS = frozenset("p pre td blockquote li dd h1 h2 h3 h4 h5 h6".split())
# Elements that an opening tag of the same group ends, though their closing tag is missing.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Words in class, id or role that mark page furniture: parts of a layout, and extras around an article.
LAYOUT = (
    r"banner|sidebar|side|widget|menu|nav\w*|breadcrumbs?|pagination|pager|header|masthead|footer|contentinfo|complementary|search|login|signup"
    r"|share|sharing|social|toolbar|skip"
)
EXTRA = (
    r"ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|gdpr|notice|alert|popup|modal|overlay|comments?|disqus|replies|subscribe|newsletter"
    r"|related|recommended"
)
FURNITURE, EXTRAS = (re.compile(rf"(?:^|[\s_-])(?:{words})(?:$|[\s_-])", re.IGNORECASE) for words in (f"{LAYOUT}|{EXTRA}", EXTRA))
ARTICLE = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# An element's points reach so far outwards that half of the rest, again and again, is next to nothing.
LEAST_SHARE = 1e-6


class Element:
    __slots__ = ("tag", "parent", "parts", "points", "furniture", "wraps", "extra", "length", "linked", "chars", "commas")

    def __init__(self, tag: str, parent: Element | None, furniture: bool = False):
        self.tag, self.parent, self.furniture = tag, parent, furniture
        self.parts: list[Element | str] = []
        self.points = 0.0
        self.wraps = self.extra = False
        self.length = self.linked = self.chars = self.commas = 0


class PageTree(HTMLParser):
    """Builds the element tree of a page, closing what the page leaves open."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("html", None)

    def _close(self, tags, stop=()) -> None:
        """Leave the innermost open element with one of the tags, unless an element of ``stop`` lies between."""
        element = self.at
        while element is not self.root and element.tag not in stop:
            if element.tag in tags:
                self.at = element.parent
                return
            element = element.parent

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.at.parts.append("\n")
        if tag in VOID or tag in ("html", "body"):
            return
        if tag not in INLINE:
            self._close({"p"}, stop=ARTICLE | {"div", "section", "td", "li", "table", "ul", "ol", "blockquote"})
        if tag in SIBLINGS:
            self._close(SIBLINGS[tag], stop={"ul", "ol", "dl", "table"})
        marks = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        hidden = any(name == "hidden" or (name == "aria-hidden" and value == "true") for name, value in attrs)
        inside = tag == "header" and not self._within(ARTICLE)
        never = (tag in SKIPPED and tag != "form") or inside or hidden
        named = tag not in ARTICLE and bool(marks) and self._is_furniture(tag, marks)
        element = Element(tag, self.at, never or named or tag == "form")
        element.wraps = element.furniture and not never
        element.extra = element.wraps and named and bool(EXTRAS.search(marks))
        self.at.parts.append(element)
        self.at = element

    def _is_furniture(self, tag: str, marks: str) -> bool:
        """Whether names tell a part of the layout or an extra; a heading's or a marked word's layout names don't."""
        if tag in INLINE and self._within(PARAGRAPHS):
            return False
        return bool((EXTRAS if tag in HEADINGS else FURNITURE).search(marks))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def _within(self, tags) -> bool:
        element = self.at
        while element is not None and element.tag not in tags:
            element = element.parent
        return element is not None

    def handle_endtag(self, tag):
        self._close({tag}, stop=ARTICLE - {tag} if tag in INLINE or tag == "p" else ())

    def handle_data(self, data):
        self.at.parts.append(data)


def _text(element: Element, out: list[str]) -> list[str]:
    """Text of an element without furniture, with a line break around every block."""
    stack: list = [element]
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            out.append(part)
        elif not part.furniture:
            edge = () if part.tag in INLINE else ("\n",)
            stack += [*edge, *reversed(part.parts), *edge]
    return out


def _elements(root: Element) -> list[Element]:
    found, stack = [], [root]
    while stack:
        element = stack.pop()
        found.append(element)
        stack += [p for p in reversed(element.parts) if isinstance(p, Element) and not p.furniture]
    return found


def _uncover_wrappers(root: Element) -> None:
    """Keep forms and elements named like furniture if the page's article is inside them.

    They hold ``<main>``, most of the text outside links, or the only ``<article>``
    with a fair part of that text. Comments and other extras can outweigh an
    article, so these must also hold the page's heading. Controls of a kept form go.
    """
    elements, stack = [], [root]
    while stack:
        element = stack.pop()
        elements.append(element)
        stack += [p for p in element.parts if isinstance(p, Element) and (p.wraps or not p.furniture)]
    if not any(e.wraps for e in elements):
        return
    shown = any(e.tag in ARTICLE for e in _elements(root))
    prose: dict[int, int] = {}
    tags: dict[int, set[str]] = {}
    for element in reversed(elements):
        inner = [p for p in element.parts if id(p) in prose]
        own = sum(len("".join(p.split())) for p in element.parts if isinstance(p, str))
        prose[id(element)] = 0 if element.tag == "a" else own + sum(prose[id(p)] for p in inner)
        tags[id(element)] = {element.tag} & {"main", "article", "h1"} | {tag for p in inner for tag in tags[id(p)]}
    total = prose[id(root)]
    for element in elements:
        if not element.wraps:
            continue
        share, holds = prose[id(element)] / max(1, total), tags[id(element)]
        around = share > 0.5 or ("article" in holds and not shown and share > 0.2)
        if "main" in holds or (around and ("h1" in holds or not element.extra)):
            element.furniture = False
            if element.tag == "form":
                for control in _elements(element):
                    control.furniture = control.furniture or control.tag in ("label", "legend")


def _measure(elements: list[Element]) -> None:
    """Count each element's characters, and those within links, without white space; ``elements`` has parents first.

    ``chars`` counts all characters of its text, and ``commas`` those among them.
    """
    for element in reversed(elements):
        element.chars = 0 if element.tag in INLINE else 2
        for part in element.parts:
            if isinstance(part, str):
                element.length += len("".join(part.split()))
                element.chars += len(part)
                element.commas += part.count(",")
            elif not part.furniture:
                element.length += part.length
                element.linked += part.linked
                element.chars += part.chars
                element.commas += part.commas
        if element.tag == "a":
            element.linked = element.length


def _density(element: Element) -> float:
    return element.linked / max(1, element.length)


def article_text(html: str | None) -> str:
    """The article of a page, its white space squeezed; empty if the page has none."""
    if not html:
        return ""
    tree = PageTree()
    tree.feed(html)
    tree.close()
    _uncover_wrappers(tree.root)
    elements = _elements(tree.root)
    _measure(elements)
    for element in elements:
        if element.tag not in PARAGRAPHS or element.parent is None:
            continue
        points = (min(3.0, element.chars / 100) + element.commas + (1 if element.chars >= 25 else 0)) * (1 - _density(element))
        around, share = element.parent, 1.0
        while around is not None and share > LEAST_SHARE:
            around.points += points * share
            around, share = around.parent, share / 2
    for element in elements:
        if element.tag in ARTICLE:
            element.points = element.points * 2 + 25
    scored = [e for e in elements if e.points > 0 and e.tag not in INLINE]
    if not scored:
        return " ".join("".join(_text(tree.root, [])).split())
    points = {id(e): e.points * (1 - _density(e)) for e in scored}
    best = max(scored, key=lambda e: points[id(e)])
    parts: list[str] = []
    for near in best.parent.parts if best.parent is not None else [best]:
        if near is best or (
            isinstance(near, Element)
            and not near.furniture
            and best.tag not in ARTICLE
            and (near.points >= max(10.0, 0.2 * points[id(best)]) or near.tag in PARAGRAPHS or near.tag == best.tag == "section")
            and _density(near) < 0.3
        ):
            parts += ["\n", *_text(near, []), "\n"]
    return " ".join("".join(parts).split())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The article text of every page: ``page_id, url, text, n_chars``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and reader comments are left out, unless the article is inside them; nothing else is. Character references are
    decoded, blocks are joined by one space. A null or empty page, or one without
    text, gives an empty text. Repeated rows stay; further columns are not read.
    """
    extract = F.pandas_udf(_article_texts, "string")
    return pages.select("page_id", "url", extract("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def _article_texts(pages: pd.Series) -> pd.Series:
    return pages.map(article_text)
