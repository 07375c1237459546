"""Parse a web page into blocks of visible text, tolerating malformed HTML."""

import html
import re
from collections import defaultdict
from collections.abc import Container
from typing import NamedTuple

from changelake.llm.html_marks import (
    ADVERT_KEYWORDS,
    Region,
    classify_region,
    tokenize_names,
)

# Matches a comment, raw text element, tag or declaration. End of input terminates any of them.
_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:-->|\Z))
           | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
           | (?P<closes>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+)>?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# HTML element categories.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table"
    " tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_TEXTLESS_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}


class Element(NamedTuple):
    """A block-level element. ``role`` defaults to the tag; ``mark`` is its own region, ignoring ancestors."""

    tag: str
    parent: int
    role: str
    classes: str
    mark: Region


class Block(NamedTuple):
    text: str
    tag: str
    link_share: float
    # Indices of the block's element, its parent and its grandparent.
    lineage: tuple[int, ...]

    @property
    def element(self) -> int:
        return self.lineage[0]


class Page(NamedTuple):
    """Blocks and elements in document order. Element 0 is the root and is its own parent."""

    blocks: list[Block]
    elements: list[Element]


class _OpenTag(NamedTuple):
    tag: str
    is_hidden: bool
    is_link: bool
    # The remaining fields describe the nearest block-level element, which may be this one.
    block_depth: int
    lineage: tuple[int, ...]


def parse_page(page_html: str) -> Page:
    """Parse HTML into text blocks, decoding entities, collapsing whitespace and dropping inline ads."""
    parser, position = _BlockParser(), 0
    for match in _MARKUP.finditer(page_html):
        if match.start() > position:
            parser.add_text(page_html[position : match.start()])
        position = match.end()
        _, closing_slash, tag, raw_attributes = match.groups()
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), raw_attributes)
    parser.add_text(page_html[position:])
    parser.end_block()
    return Page(parser.blocks, parser.elements)


class _BlockParser:
    """Track the stack of open elements and collect the text between block-level tags."""

    def __init__(self):
        self.blocks: list[Block] = []
        self.elements = [Element("", 0, "", "", Region.UNMARKED)]
        self._stack = [_OpenTag("", False, False, 0, (0,))]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_length = 0

    def add_text(self, raw_text: str) -> None:
        element = self._stack[-1]
        if not element.is_hidden:
            self._pieces.append(text := html.unescape(raw_text))
            if element.is_link:
                self._link_length += len(" ".join(text.split()))

    def end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            element = self._stack[self._stack[-1].block_depth]
            self.blocks.append(
                Block(text, element.tag, self._link_length / len(text), element.lineage)
            )
        self._pieces, self._link_length = [], 0

    def open(self, tag: str, raw_attributes: str) -> None:
        if is_block := _is_block(tag):
            self.end_block()
            self._close_implied(_IMPLIED_END_TAGS.get(tag, ()))
        if tag == "br":
            self.add_text(" ")
        elif tag not in _VOID_TAGS and (
            is_block or tag == "a" or not raw_attributes.endswith("/")
        ):
            self._depths[tag].append(len(self._stack))
            self._stack.append(self._child(tag, raw_attributes))

    def close(self, tag: str) -> None:
        """Handle an end tag. Unmatched tags are ignored, and inline end tags never close a visible block."""
        if is_block := _is_block(tag):
            self.end_block()
        if depths := self._depths[tag]:
            if (
                is_block
                or depths[-1] > self._stack[-1].block_depth
                or self._stack[depths[-1]].is_hidden
            ):
                self._unwind(depths[-1])

    def _close_implied(self, tags_to_close: Container[str]) -> None:
        """Close blocks with optional end tags, unless currently inside a control or hidden inline element."""
        while (
            current_block := self._stack[self._stack[-1].block_depth]
        ).tag == "p" or current_block.tag in tags_to_close:
            if self._stack[-1].is_hidden and not current_block.is_hidden:
                break
            self._unwind(current_block.block_depth)

    def _unwind(self, depth: int) -> None:
        while len(self._stack) > depth:
            self._depths[self._stack.pop().tag].pop()

    def _child(self, tag: str, raw_attributes: str) -> _OpenTag:
        parent = self._stack[-1]
        attributes = (
            {
                name.lower(): "".join(value)
                for name, *value in _ATTRIBUTE.findall(raw_attributes)
            }
            if raw_attributes
            else {}
        )
        classes = attributes.get("class", "")
        element_id = attributes.get("id", "")
        tokens = (
            tokenize_names(f"{classes} {element_id}")
            if classes or element_id
            else set()
        )
        is_hidden = parent.is_hidden or tag in _TEXTLESS_TAGS or _is_hidden(attributes)
        is_link = parent.is_link or (
            tag == "a" and not attributes.get("href", "#none").startswith("#")
        )
        if not _is_block(tag):
            return _OpenTag(
                tag,
                is_hidden or not ADVERT_KEYWORDS.isdisjoint(tokens),
                is_link,
                *parent[3:],
            )
        role = attributes.get("role", tag).lower()
        region = (
            Region.UNMARKED
            if tag in ("html", "body")
            else classify_region({role, *tag.split("-"), *tokens})
        )
        lineage = len(self.elements), *parent.lineage[:2]
        self.elements.append(Element(tag, parent.lineage[0], role, classes, region))
        return _OpenTag(tag, is_hidden, is_link, len(self._stack), lineage)


def _is_block(tag: str) -> bool:
    """Check if a tag is block-level. Custom elements are inline unless they name a region, like ``<site-footer>``."""
    return tag in _BLOCK_TAGS or (
        "-" in tag and classify_region(set(tag.split("-"))) != Region.UNMARKED
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    if "hidden" in attributes or attributes.get("aria-hidden", "").lower() == "true":
        return True
    return "style" in attributes and bool(_INVISIBLE_STYLE.search(attributes["style"]))
