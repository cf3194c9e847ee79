"""Strips HTML markup from a web page, returning its text blocks and their layout containers."""

import html
import re
from collections import Counter
from dataclasses import dataclass

# Matches comments, elements with non-text content, tags, and declarations. An unclosed construct
# extends to the end of the page, as in a browser, which also keeps the scan linear.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])
        (?:[^<>]*/>|.*?(?:</(?P=raw)\s*>|\Z))
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)
    | <[!?][^>]*+(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([\w-]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Modifiers such as "has-sidebar" and "tag-social" describe what an element has, not what it is.
_MODIFIER = re.compile(r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# HTML element categories.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_LAYOUT_TAGS = frozenset("article body center div main section td".split())
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer menu nav select svg template".split()
)
_BLOCK_TAGS = _LAYOUT_TAGS | frozenset(
    """address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hr li menu nav ol p pre summary table th tr ul""".split()
)
_CLOSED_BY_SIBLING = frozenset("a dd dt li td th tr".split())

# Keywords in a class, id or role that indicate the page header or other boilerplate.
_HEADER_WORDS = frozenset("banner header logo masthead topbar".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog discussion footer
    gdpr menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended
    related replies reply respond responses share sharing side sidebar signup social sponsor
    sponsored subscribe toolbar widget""".split()
)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element, numbered in document order."""

    tag: str
    number: int
    parent: "Element | None" = None
    classes: str = ""
    last_inner: float = float("inf")
    is_furniture: bool = False
    is_suspect: bool = False
    container: "Element | None" = None
    article: "Element | None" = None

    def holds(self, other: "Element") -> bool:
        """Return whether ``other`` is this element or one of its descendants."""
        return self.number <= other.number <= self.last_inner


@dataclass(frozen=True, slots=True)
class Line:
    """A text block, with its length excluding link text and its enclosing layout element."""

    text: str
    length: int
    container: Element
    is_headline: bool


def strip_markup(page: str) -> list[Line]:
    """Return the page's text blocks in order, excluding code and elements marked as boilerplate."""
    reader, position = _LineReader(), 0
    for match in _MARKUP.finditer(page):
        reader.add_text(page[position : match.start()])
        position = match.end()
        if match["closing"]:
            reader.close(match["tag"].lower())
        elif match["tag"]:
            reader.open(match["tag"].lower(), match["attributes"])
    reader.add_text(page[position:])
    reader.end_line()
    return reader.lines


class _LineReader:
    """Builds lines while tracking open elements, tolerating missing and unmatched end tags."""

    def __init__(self):
        self.lines: list[Line] = []
        self._current = Element("", 0)
        self._current.container = self._current
        self._open_tags = Counter()
        self._n_elements = 0
        self._parts: list[str] = []
        self._length = 0

    def add_text(self, text: str) -> None:
        if text and not (self._current.is_furniture or self._current.is_suspect):
            self._parts.append(html.unescape(text))
            if not self._open_tags["a"]:
                self._length += len(" ".join(self._parts[-1].split()).strip("|·•»›/ "))

    def end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            is_headline = self._open_tags["h1"] > 0
            length = len(text) if is_headline else self._length
            self.lines.append(Line(text, length, self._current.container, is_headline))
        self._parts, self._length = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
            if tag != "br":
                self.close("p")
        if tag in _CLOSED_BY_SIBLING and self._current.tag == tag:
            self.close(tag)
        if (
            tag in _VOID_TAGS
            or attributes == "/"
            or attributes.endswith((" /", '"/', "'/"))
        ):
            return
        self._n_elements += 1
        self._current = _classify_element(
            tag, attributes, self._n_elements, self._current
        )
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > max(remaining, 0):
            self._open_tags[self._current.tag] -= 1
            self._current.last_inner = self._n_elements
            self._current = self._current.parent


def _classify_element(
    tag: str, attributes: str, index: int, parent: Element
) -> Element:
    """Create and classify an element.

    ``is_furniture`` marks definite boilerplate. ``is_suspect`` marks likely boilerplate, based
    only on a class, id or role keyword, or on being part of a form.
    """
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    identifiers = _MODIFIER.sub(
        "", " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    )
    is_content_root = tag in ("html", "body", "main") or attrs.get("role") == "main"
    keywords = (
        set()
        if is_content_root
        else {word.lower() for word in _NAME_WORD.findall(identifiers)}
    )
    is_header = tag == "header" or (tag != "h1" and bool(keywords & _HEADER_WORDS))
    is_hidden = "hidden" in attrs or bool(_HIDING_STYLE.search(attrs.get("style", "")))
    is_in_main_content = parent.article is not None or parent.container.tag == "main"

    element = Element(tag, index, parent, attrs.get("class", ""))
    element.container = element if tag in _LAYOUT_TAGS else parent.container
    element.article = element if tag == "article" else parent.article
    element.is_suspect = (
        parent.is_suspect or tag == "form" or bool(keywords & _BOILERPLATE_WORDS)
    )
    element.is_furniture = (
        parent.is_furniture
        or tag in _BOILERPLATE_TAGS
        or is_hidden
        or (
            is_header
            and not is_in_main_content
            and not keywords & {"article", "entry", "post"}
        )
    )
    if (is_content_root or tag == "h1") and not element.is_furniture:
        # An ancestor of the headline is a page wrapper, even if it is a form or named "sidebar-layout".
        wrapper = element
        while wrapper.is_suspect:
            wrapper.is_suspect, wrapper = False, wrapper.parent
    return element
