"""Parse HTML into a flat list of text blocks, each with its word count and link density."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple


def _parse_name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


HEADING_TAGS = _parse_name_set("h1 h2 h3 h4 h5 h6")
# Block-level tags are either text structure tags or page layout tags. As in browsers, all others are inline.
TEXT_TAGS = HEADING_TAGS | _parse_name_set(
    "blockquote caption dd dl dt figcaption figure hgroup li ol p pre summary table tbody td tfoot th thead tr ul"
)
_BLOCK_LEVEL_TAGS = TEXT_TAGS | _parse_name_set(
    "address article aside center details dialog div fieldset footer form header hr legend main menu nav section"
)
_VOID_TAGS = _parse_name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_NON_CONTENT_TAGS = _parse_name_set(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template "
    "textarea title video"
)
_TAGS_CLOSED_BY_ANY_BLOCK = HEADING_TAGS | {"p"}
_SIBLING_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass
class Element:
    """A block-level element spanning block indices ``[first, end)``. ``names`` holds its classes, id and role."""

    tag: str
    classes: str
    names: str
    parent: int
    first: int
    end: int = 0

    def holds(self, block_idx: int) -> bool:
        return self.first <= block_idx < self.end


class Block(NamedTuple):
    """Decoded, whitespace-normalised text between two block-level tags, with the index of its enclosing element."""

    text: str
    n_words: int
    link_density: float
    element: int


class Page(NamedTuple):
    """Elements and blocks in document order. They reference each other by index, and element 0 is the root."""

    title: str
    elements: list[Element]
    blocks: list[Block]


def split_page(html: str) -> Page:
    """Split a page into visible text blocks. Tolerates unclosed, unmatched and truncated tags.

    Inline tags never end a block.
    """
    parser = _BlockParser()
    parser.feed(html.removeprefix("\ufeff"))
    parser.close()
    return Page(" ".join(parser.title.split()), parser.elements, parser.blocks)


class _OpenElement(NamedTuple):
    tag: str
    element: int
    unseen: bool
    linked: bool


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.title = ""
        self.elements = [Element("", "", "", 0, 0)]
        self.blocks = []
        self._open = [_OpenElement("", 0, False, False)]
        self._n_open = Counter()
        self._pieces, self._linked_words = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_LEVEL_TAGS:
            self._end_block()
            for auto_closed_tags in (
                _TAGS_CLOSED_BY_ANY_BLOCK,
                _SIBLING_TAGS.get(tag, ()),
            ):
                if (
                    open_tag := self.elements[self._open[-1].element].tag
                ) in auto_closed_tags:
                    self.handle_endtag(open_tag)
        elif tag == "a":
            self.handle_endtag("a")
        elif tag == "br":
            self._pieces.append(" ")
        if tag not in _VOID_TAGS and tag not in ("html", "head", "body"):
            self._enter(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_LEVEL_TAGS:
            self._end_block()
        closes_blocks = (
            tag in _BLOCK_LEVEL_TAGS or tag in _NON_CONTENT_TAGS or tag == "a"
        )
        while self._n_open[tag] and (
            closes_blocks or self._open[-1].tag not in _BLOCK_LEVEL_TAGS
        ):
            if self._leave() == tag:
                break

    def handle_data(self, data: str) -> None:
        current = self._open[-1]
        if not current.unseen:
            self._pieces.append(data)
            self._linked_words += len(data.split()) if current.linked else 0
        elif current.tag == "title" and not self._n_open["svg"]:
            self.title += data

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Treat ``<![`` as a comment that ends at the next ``>``, as browsers do."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        if re.match("<([a-zA-Z/!?]|$)", self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_block()
        for unclosed in self._open:
            self.elements[unclosed.element].end = len(self.blocks)

    def _enter(self, tag: str, attrs: dict[str, str | None]) -> None:
        _, element_idx, parent_hidden, in_link = self._open[-1]
        if tag in _BLOCK_LEVEL_TAGS:
            names = " ".join(filter(None, map(attrs.get, ("class", "id", "role"))))
            self.elements.append(
                Element(
                    tag, attrs.get("class") or "", names, element_idx, len(self.blocks)
                )
            )
            element_idx = len(self.elements) - 1
        hidden = (
            tag in _NON_CONTENT_TAGS
            or "hidden" in attrs
            or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style") or ""))
        )
        self._open.append(
            _OpenElement(
                tag,
                element_idx,
                parent_hidden or hidden,
                in_link or (tag == "a" and "href" in attrs),
            )
        )
        self._n_open[tag] += 1

    def _leave(self) -> str:
        tag, element_idx, _, _ = self._open[-1]
        if tag in _BLOCK_LEVEL_TAGS:
            self._end_block()
            self.elements[element_idx].end = len(self.blocks)
        self._n_open[self._open.pop().tag] -= 1
        return tag

    def _end_block(self) -> None:
        if words := "".join(self._pieces).split():
            link_density = min(self._linked_words / len(words), 1.0)
            self.blocks.append(
                Block(" ".join(words), len(words), link_density, self._open[-1].element)
            )
        self._pieces, self._linked_words = [], 0
