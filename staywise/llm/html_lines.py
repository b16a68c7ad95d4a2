"""Extract the visible text of an HTML page as one line per block, each with a role inferred from the markup."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Line roles: no markup hint; boilerplate; article text outside prose tags; an article paragraph or heading.
UNMARKED, FURNITURE, ARTICLE, PROSE = range(4)

# HTML tags, grouped by how they affect text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside button dialog footer form header menu nav".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
_BLOCK_TAGS = _PROSE_TAGS | frozenset(
    "address article aside body center details dialog div dl fieldset figure footer form header hr main menu nav ol"
    " section summary table tr ul".split()
)
_SIBLING_CLOSED_TAGS = frozenset("dd dt li td th".split())
# ARIA roles and class or id keywords that conventionally mark boilerplate.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer"
    " masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply share"
    " sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Class names such as "has-sidebar" describe a layout or a topic, not the element.
_LAYOUT_KEYWORDS = frozenset("category has no tag with without".split())
# Truncate numeric entities: eight digits already exceed the Unicode range, and int() rejects thousands of digits.
_NUMERIC_ENTITY = re.compile("&#0*([0-9]{1,8})[0-9]*")


class Line(NamedTuple):
    """The text and role of a block, with entities decoded and whitespace collapsed."""

    text: str
    role: int


def extract_text_lines(html: str) -> list[Line]:
    """Return the non-empty lines of a page in document order. Unclosed and unmatched tags are tolerated."""
    parser = _LineParser()
    parser.feed(_NUMERIC_ENTITY.sub(r"&#\1", html.removeprefix("\N{BYTE ORDER MARK}")))
    parser.close()
    parser.end_line()
    return parser.lines


class _Element(NamedTuple):
    tag: str = ""
    block: str = ""
    role: int = UNMARKED
    in_article: bool = False
    hidden: bool = False


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.lines: list[Line] = []
        self._stack, self._open = [_Element()], Counter()
        self._pieces, self._only_links = [], True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
            block = self._stack[-1].block
            if block == "p" or (
                block in _SIBLING_CLOSED_TAGS and tag in _SIBLING_CLOSED_TAGS
            ):
                self._close(block)
        if tag == "br":
            self._pieces.append(" ")
        elif tag not in _VOID_TAGS:
            self._stack.append(_make_child_element(self._stack[-1], tag, dict(attrs)))
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        if self._open[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].hidden:
            self._pieces.append(data)
            if self._only_links and not self._open["a"] and any(map(str.isalnum, data)):
                self._only_links = False

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, report)

    def end_line(self) -> None:
        """Flush the text buffered since the last block boundary as a line."""
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            element = self._stack[-1]
            role = element.role
            if role == ARTICLE and element.block in _PROSE_TAGS:
                role = PROSE
            elif (
                role == UNMARKED
                and self._only_links
                and element.block not in _HEADING_TAGS | {"p"}
            ):
                role = FURNITURE if any(map(str.isalnum, text)) else role
            self.lines.append(Line(text, role))
        self._pieces, self._only_links = [], True

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._stack[-1].tag
            if closed_tag in _BLOCK_TAGS:
                self.end_line()
            self._stack.pop()
            self._open[closed_tag] -= 1


def _make_child_element(
    parent: _Element, tag: str, attributes: dict[str, str | None]
) -> _Element:
    """Derive an element's parser state from its parent, tag and attributes."""
    role = parent.role
    hidden = parent.hidden or tag in _INVISIBLE_TAGS or "hidden" in attributes
    if style := attributes.get("style"):
        hidden = hidden or "display:none" in style.replace(" ", "").lower()
    if tag == "main" or attributes.get("role") == "main":
        role = ARTICLE
    elif tag in _BOILERPLATE_TAGS or (
        attributes and tag not in ("html", "body") and _has_boilerplate_name(attributes)
    ):
        role = FURNITURE
        hidden = hidden or tag not in _BLOCK_TAGS
    elif (tag == "article" and role != FURNITURE) or (
        tag == "h1" and parent.block == "header" and parent.in_article
    ):
        role = ARTICLE
    return _Element(
        tag,
        tag if tag in _BLOCK_TAGS else parent.block,
        role,
        parent.in_article or role == ARTICLE,
        hidden,
    )


def _has_boilerplate_name(attributes: dict[str, str | None]) -> bool:
    if attributes.get("role") in _BOILERPLATE_ROLES:
        return True
    for (
        name
    ) in (
        f"{attributes.get('class') or ''} {attributes.get('id') or ''}".lower().split()
    ):
        words = set(re.findall("[a-z]+", name))
        if words & _BOILERPLATE_KEYWORDS and not words & _LAYOUT_KEYWORDS:
            return True
    return False
