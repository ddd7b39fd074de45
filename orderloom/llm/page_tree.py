"""Parse an HTML page into a tree of block-level elements and a list of text blocks."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags grouped by layout and purpose.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address caption dd dt figcaption li p pre summary th".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    "article aside blockquote center details dialog div dl fieldset figure footer form header "
    "hgroup hr main menu nav ol section table tbody td tfoot thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)

# Maps a start tag to (open tags it implicitly closes, scope boundary tags that stop the search).
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"menu", "ol", "ul"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, BLOCK_TAGS),
}

_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_PARTS = re.compile("[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Element:
    """A block-level HTML element.

    ``parent`` is an index into the element list. ``names`` holds the words from the class, id, role
    and itemprop attributes.
    """

    tag: str
    parent: int
    names: frozenset[str]


@dataclass
class Block:
    """A run of text directly inside one element, with its count of link text characters."""

    element: int
    text: str
    link_chars: int


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Return the elements in pre-order, starting with the body, and the visible text blocks."""
    parser = _PageParser()
    # HTMLParser rejects unknown marked sections, which browsers treat as comments.
    parser.feed(html.replace("<![", "<!x["))
    parser.close()
    return parser.elements, parser.blocks


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.elements = [Element("body", -1, frozenset())]
        self.blocks: list[Block] = []
        # Stack of open tags: (tag, index of the block element that owns its text, is_hidden).
        self._open = [("", 0, False)]
        self._open_counts = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if tag in ("html", "head", "body"):
            return
        self._end_implied(tag)
        _, element_index, is_hidden = self._open[-1]
        if tag in BLOCK_TAGS and not is_hidden:
            self._end_block()
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID_TAGS:
            return
        attribute_map = {name: value or "" for name, value in attributes}
        is_hidden = is_hidden or tag in NON_TEXT_TAGS or _is_hidden(attribute_map)
        if tag in BLOCK_TAGS and not is_hidden:
            self.elements.append(
                Element(tag, element_index, _extract_attribute_words(attribute_map))
            )
            element_index = len(self.elements) - 1
        self._open.append((tag, element_index, is_hidden))
        self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in ("br", "p") and not self._open_counts[tag]:
            self.handle_starttag(tag, [])
        while self._open_counts[tag]:
            closed_tag, element_index, _ = self._open[-1]
            if element_index != self._open[-2][1]:
                self._end_block()
            self._open.pop()
            self._open_counts[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, text: str) -> None:
        if not self._open[-1][2]:
            self._pieces.append(text)
            if self._open_counts["a"]:
                self._link_chars += len(" ".join(text.split()))

    def close(self) -> None:
        # If the page is truncated inside a tag or comment, don't flush the remainder as text.
        if not re.match("<[a-zA-Z/!?]", self.rawdata):
            super().close()
        self._end_block()

    def _end_implied(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_nearest(
                {"p"} | HEADING_TAGS if tag in PARAGRAPH_TAGS else {"p"}, NON_TEXT_TAGS
            )
        if tag in IMPLIED_END_TAGS:
            self._end_nearest(*IMPLIED_END_TAGS[tag])

    def _end_nearest(self, tags: set[str], boundary_tags: set[str]) -> None:
        if any(map(self._open_counts.get, tags)):
            for tag, _, _ in reversed(self._open):
                if tag in tags:
                    self.handle_endtag(tag)
                if tag in tags or tag in boundary_tags:
                    return

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(Block(self._open[-1][1], text, self._link_chars))
        self._pieces, self._link_chars = [], 0


def _is_hidden(attributes: dict[str, str]) -> bool:
    has_hidden_attribute = (
        "hidden" in attributes or attributes.get("aria-hidden") == "true"
    )
    return (
        has_hidden_attribute
        or _HIDDEN_STYLE.search(attributes.get("style", "")) is not None
    )


def _extract_attribute_words(attributes: dict[str, str]) -> frozenset[str]:
    attribute_text = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    return frozenset(map(str.lower, _NAME_PARTS.findall(attribute_text)))
