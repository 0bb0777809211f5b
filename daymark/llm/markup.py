"""Strip HTML markup from a web page, turning text blocks into lines and layout boundaries into blank lines.

Only content that is not visible text is removed. Each remaining line carries metadata derived from its markup.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# Matches comments, declarations, non-text elements and tags. Unterminated markup extends to the end of the input.
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?:[!?]|/(?![a-z]))[^>]*+>?
      | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_REFERENCE_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*+")
_NAME_WORD_PATTERN = re.compile("[a-z]+")

# HTML tag groups: headings, void elements, blocks that end a line of text, layout containers, non-text elements,
# main content containers, and elements that mark their content as boilerplate.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_TEXT_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address blockquote br caption dd details dl dt figcaption figure hr li ol p pre summary td th tr ul".split()
)
_LAYOUT_TAGS = frozenset(
    "article aside body center dialog div footer form header main menu nav section table".split()
)
_NON_TEXT_TAGS = frozenset("button select svg template".split())
_CONTENT_TAGS = frozenset("article main".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())

# Keywords in class, id and role attributes that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies share sidebar social sponsor sponsored subscribe".split()
)
# Prefixes of classes that describe the surrounding page or the topic rather than the element itself.
_DESCRIPTIVE_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with its range of ``lines`` and a hash of the tags and classes on its ``path`` from the root.

    ``box``, ``article`` and ``furniture`` refer to the nearest layout container, main content container and
    boilerplate element respectively. Each may be the element itself.
    """

    tag: str
    outer: "Element | None" = None
    lines: range = range(0)
    path: int = 0
    box: "Element | None" = None
    article: "Element | None" = None
    furniture: "Element | None" = None
    in_link: bool = False
    is_hidden: bool = False


class Line(NamedTuple):
    """A block's ``text``, preceding blank line count (``gap``), link statistics and enclosing ``element``."""

    text: str
    gap: int
    n_links: int
    link_share: float
    element: Element


def _is_boilerplate(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    """Return whether a block's tag, class, id or role suggests that it is boilerplate.

    Attributes of articles and headings, and ids of sections, often describe the topic. These values only match if
    every word in them is a boilerplate keyword.
    """
    if tag in BOILERPLATE_TAGS or tag == "form" or (tag == "header" and not in_article):
        return True
    for attribute in ("class", "id", "role"):
        is_topical = (
            tag in _CONTENT_TAGS
            or tag in HEADING_TAGS
            or (tag, attribute) == ("section", "id")
        )
        for name in attributes.get(attribute, "").split():
            words = (
                ()
                if name.startswith(_DESCRIPTIVE_PREFIXES) or tag == "body"
                else _NAME_WORD_PATTERN.findall(name)
            )
            matches = [
                word in _BOILERPLATE_KEYWORDS or (word == "header" and not in_article)
                for word in words
            ]
            if any(matches) and (all(matches) or not is_topical):
                return True
    return False


class _ParserState:
    """Tracks the parsed lines, the number of blank lines before each, and the stack of open elements."""

    def __init__(self, max_gap: int):
        self.lines: list[Line] = []
        self.gaps = [0]
        self._wide_gap = max_gap
        self._open = [Element("")]
        self._open[0].box = self._open[0]
        self._blocks = self._open[:]
        self._n_open: Counter[str] = Counter()
        self._texts: list[str] = []
        self._linked: list[str] = []
        self._n_links = 0

    def add_text(self, raw_text: str) -> None:
        parent = self._open[-1]
        if raw_text and not parent.is_hidden:
            self._texts.append(
                html.unescape(_OVERLONG_REFERENCE_PATTERN.sub(r"&#\1", raw_text))
            )
            if parent.in_link:
                self._linked += self._texts[-1].split()

    def end_line(self) -> None:
        if words := "".join(self._texts).split():
            text = " ".join(words)
            link_density = sum(map(len, self._linked)) / (len(text) - len(words) + 1)
            self.lines.append(
                Line(text, 0, self._n_links, link_density, self._blocks[-1])
            )
            self.gaps.append(0)
        self._texts, self._linked, self._n_links = [], [], 0

    def open(self, tag: str, attribute_text: str) -> None:
        is_block = tag in _TEXT_BLOCK_TAGS or tag in _LAYOUT_TAGS
        if is_block:
            self.end_line()
        if tag in _VOID_TAGS or (
            attribute_text.endswith("/") and not is_block and tag != "a"
        ):
            return
        current_tag = self._blocks[-1].tag
        if (current_tag == "p" and is_block) or (
            current_tag == tag and tag in ("li", "td", "th", "dd", "dt")
        ):
            self.close(current_tag)
        attributes = {
            name: value.strip("\"'")
            for name, value in _ATTRIBUTE_PATTERN.findall(attribute_text.lower())
        }
        parent = self._open[-1]
        element = Element(
            tag,
            parent,
            range(len(self.lines), 0),
            parent.path,
            parent.box,
            parent.article,
            parent.furniture,
        )
        element.in_link = (
            "href" in attributes
            if tag == "a"
            else parent.in_link and tag not in _LAYOUT_TAGS
        )
        is_invisible = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        element.is_hidden = parent.is_hidden or is_invisible or tag in _NON_TEXT_TAGS
        if is_block:
            self._place_block(element, attributes)
        self._open.append(element)
        self._n_open[tag] += 1
        self._n_links += tag == "a"

    def _place_block(self, element: Element, attributes: dict[str, str]) -> None:
        tag = element.tag
        in_article = element.article is not None
        element.path = hash((element.path, tag, attributes.get("class")))
        # Sections, and tables inside an article, belong to the enclosing container rather than starting a new one.
        inherits_container = tag in ("section", "body") or (
            in_article and tag in ("table", "td")
        )
        if (tag in _LAYOUT_TAGS or tag == "td") and not inherits_container:
            element.box = element
        if tag in _CONTENT_TAGS:
            element.article = element
        if tag == "main":
            element.furniture = None
        elif _is_boilerplate(tag, attributes, in_article) and not (
            element.furniture and element.furniture.tag in BOILERPLATE_TAGS
        ):
            element.furniture = element
        self._blocks.append(element)

    def close(self, tag: str) -> None:
        if tag in _TEXT_BLOCK_TAGS or tag in _LAYOUT_TAGS:
            self.end_line()
        remaining = self._n_open[tag] - 1
        while 0 <= remaining < self._n_open[tag]:
            element = self._open.pop()
            self._n_open[element.tag] -= 1
            if element is self._blocks[-1]:
                self._blocks.pop()
                element.lines = range(element.lines.start, len(self.lines))
                margin = self._margin(element)
                self.gaps[element.lines.start] += margin
                self.gaps[-1] += margin

    def close_all(self) -> None:
        self.end_line()
        while len(self._open) > 1:
            self.close(self._open[-1].tag)
        self._open[0].lines = range(len(self.lines))

    def _margin(self, element: Element) -> int:
        """Return the number of blank lines on each side of a block. Multiline containers get a larger margin."""
        if element.box is not element:
            return 0
        is_multiline = len(element.lines) > 1
        if element.tag == "td":
            return self._wide_gap * is_multiline
        return self._wide_gap if element.tag in _CONTENT_TAGS else 1 + is_multiline


def strip_markup(page_source: str, max_gap: int) -> list[Line]:
    """Return the page's visible lines in order, with character references decoded and whitespace collapsed.

    Layout boundaries produce at most ``max_gap`` consecutive blank lines. Malformed markup is parsed best-effort.
    """
    parser, cursor = _ParserState(max_gap), 0
    for match in _MARKUP_PATTERN.finditer(page_source):
        parser.add_text(page_source[cursor : match.start()])
        cursor = match.end()
        if match["closing"]:
            parser.close(match["tag"].lower())
        elif match["tag"]:
            parser.open(match["tag"].lower(), match["attributes"])
    parser.add_text(page_source[cursor:])
    parser.close_all()
    return [
        line._replace(gap=min(gap, max_gap))
        for gap, line in zip(parser.gaps, parser.lines)
    ]
