"""Parse HTML, including malformed markup, into text blocks that reference their enclosing elements."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# HTML element categories.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style template textarea title".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym audio b bdi bdo big button cite code data del dfn em font i img input ins kbd label link mark "
    "meta nobr picture q rp rt ruby s samp select small source span strike strong sub sup svg time tt u var wbr".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS |= {"tr": ("td", "th", "tr"), "option": ("option",)}

_TOKEN_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{20,};?")


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    attributes: dict[str, str]
    parent: "Element | None"


class TextBlock(NamedTuple):
    """The text between two block boundaries. ``linked`` is the number of its characters inside links."""

    text: str
    linked: int
    element: Element


def is_hidden(attributes: dict[str, str]) -> bool:
    style = attributes.get("style", "").replace(" ", "").lower()
    has_hidden_attribute = (
        "hidden" in attributes or attributes.get("aria-hidden") == "true"
    )
    return (
        has_hidden_attribute or "display:none" in style or "visibility:hidden" in style
    )


class Page:
    """A parsed HTML page with its block-level ``elements`` (parents first) and text ``blocks`` in document order.

    Text in comments, scripts, styles, inline controls and hidden inline elements is skipped. Character references are
    decoded, and whitespace within a block is collapsed to a single space. A ``<br>`` ends the current block.
    """

    def __init__(self, html: str):
        self.elements = [Element("", {}, None)]
        self.blocks: list[TextBlock] = []
        self._current = self.elements[0]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        self._in_link = False
        self._muted: list[str] = []
        self._read(html)

    def _read(self, html: str) -> None:
        pos = 0
        while token := _TOKEN_PATTERN.search(html, pos):
            self._add_text(html[pos : token.start()])
            pos = token.end()
            closing_slash, tag, raw_attributes = token.groups()
            if tag is None:
                continue
            tag = tag.lower()
            if closing_slash:
                self._end(tag)
            elif tag not in _NON_TEXT_TAGS:
                self._start(tag, raw_attributes)
            elif not raw_attributes.endswith("/"):
                end_tag_match = re.compile(
                    rf"</{tag}(?=[\s/>])[^>]*>?", re.IGNORECASE
                ).search(html, pos)
                pos = end_tag_match.end() if end_tag_match else len(html)
        self._add_text(html[pos:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if text and not self._muted:
            if "&" in text:
                text = unescape(
                    _OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
                )
            self._pieces.append(text)
            if self._in_link:
                self._linked += len(text.strip())

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    TextBlock(text, min(self._linked, len(text)), self._current)
                )
            self._pieces, self._linked = [], 0

    def _start(self, tag: str, raw_attributes: str) -> None:
        attributes = (
            {
                name.lower(): double_quoted or single_quoted or unquoted
                for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE_PATTERN.findall(
                    raw_attributes
                )
            }
            if raw_attributes
            else {}
        )
        if tag in _INLINE_TAGS:
            self._in_link |= tag == "a" and "href" in attributes
            suppresses_text = (
                tag in ("button", "select", "svg", *self._muted[-1:])
                or attributes
                and is_hidden(attributes)
            )
            if (
                suppresses_text
                and tag not in _VOID_TAGS
                and not raw_attributes.endswith("/")
            ):
                self._muted.append(tag)
        elif not self._muted:
            self._end_block()
            if tag not in _VOID_TAGS and tag != "head":
                while (
                    self._current.tag == "p"
                    or self._current.tag in _IMPLIED_END_TAGS.get(tag, ())
                ):
                    self._leave()
                self._current = Element(tag, attributes, self._current)
                self.elements.append(self._current)
                self._open[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in _INLINE_TAGS:
            self._in_link &= tag != "a"
            if self._muted[-1:] == [tag]:
                self._muted.pop()
        elif self._open[tag]:
            self._end_block()
            while self._leave() != tag:
                pass

    def _leave(self) -> str:
        """Close the current element and any unclosed inline elements inside it, and return its tag."""
        closed_element, self._current = self._current, self._current.parent
        self._open[closed_element.tag] -= 1
        self._in_link, self._muted = False, []
        return closed_element.tag
