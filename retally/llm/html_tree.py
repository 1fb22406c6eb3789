"""Parse possibly malformed HTML into a tree, inferring the tags implied by the HTML standard.

Only the rules that affect text layout are implemented. Parsing takes linear time on any input.
"""

from __future__ import annotations

import html
import re
from collections.abc import Collection
from dataclasses import dataclass, field

# The element categories below follow the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset(("td", "th"))
ROW_GROUP_TAGS = frozenset(("tbody", "tfoot", "thead"))
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | frozenset(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure "
        "footer form header hgroup hr legend li listing main nav p pre search section summary table xmp".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
# These exist on every page even if omitted, and head content is invisible wherever it appears.
_DOCUMENT_TAGS = frozenset(("body", "head", "html"))

_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "colgroup", "tr"}
_TABLE_SCOPE_TAGS = frozenset(("table", "template"))
_SCOPE_TAGS = _TABLE_SCOPE_TAGS | CELL_TAGS | {"button", "caption", "object"}
# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search.
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _SCOPE_TAGS | BLOCK_TAGS),
    "li": ({"li"}, _SCOPE_TAGS | LIST_TAGS),
    "option": ({"option"}, _SCOPE_TAGS | {"select"}),
    "optgroup": ({"optgroup", "option"}, _SCOPE_TAGS | {"select"}),
    "tr": (_TABLE_PART_TAGS - ROW_GROUP_TAGS, _TABLE_SCOPE_TAGS),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, _SCOPE_TAGS | {"ruby"})),
    **dict.fromkeys(
        HEADING_TAGS, (HEADING_TAGS, _SCOPE_TAGS | BLOCK_TAGS - HEADING_TAGS)
    ),
    **dict.fromkeys(
        CELL_TAGS, (CELL_TAGS | {"caption", "colgroup"}, _TABLE_SCOPE_TAGS)
    ),
    **dict.fromkeys(
        ROW_GROUP_TAGS | {"caption", "colgroup"}, (_TABLE_PART_TAGS, _TABLE_SCOPE_TAGS)
    ),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        (?P<slash>/?)(?P<name>[a-z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
      | !--(?:-?>|.*?(?:--!?>|\Z))
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?""", re.ASCII
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.ASCII | re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(slots=True)
class Element:
    """An HTML element whose ``children`` are elements and text nodes."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)


def parse_html(page: str) -> tuple[Element, list[str]]:
    """Return the root ``html`` element, whose only child is the body, and the page's embedded stylesheets."""
    page = (
        page.replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
        .removeprefix("\ufeff")
    )
    builder, stylesheets, pos = _TreeBuilder(), [], 0
    while markup := _MARKUP_PATTERN.search(page, pos):
        builder.add_text(_unescape(page[pos : markup.start()]))
        pos = markup.end()
        slash, name, rest = markup.groups()
        if name is None:
            continue
        if (tag := name.lower()) in _DOCUMENT_TAGS:
            builder.describe_frame(tag, _parse_attributes(rest))
            continue
        if slash:
            builder.end(tag)
            continue
        builder.start(tag, _parse_attributes(rest), self_closing=rest.endswith("/"))
        if tag in _RAW_TEXT_TAGS and builder.current.tag == tag:
            raw_text = page[pos : _RAW_TEXT_END_PATTERNS[tag].search(page, pos).start()]
            pos += len(raw_text)
            builder.add_text(_unescape(raw_text) if tag == "textarea" else raw_text)
            if tag == "style" and builder.current.attributes.get("media", "all") in (
                "all",
                "screen",
            ):
                stylesheets.append(raw_text)
    builder.add_text(_unescape(page[pos:]))
    return builder.root, stylesheets


def _unescape(text: str) -> str:
    return (
        html.unescape(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", text))
        if "&" in text
        else text
    )


def _parse_attributes(source: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first occurrence of a duplicate name."""
    return {
        name.lower(): "".join(values)
        for name, *values in reversed(_ATTRIBUTE_PATTERN.findall(source))
    }


class _TreeBuilder:
    """Builds the element tree. Open elements get sequential ids and are indexed by tag to avoid stack scans."""

    def __init__(self) -> None:
        self._body = self.current = Element("body")
        self.root = Element("html", children=[self._body])
        self._started = 0
        self._blocks, self._others = [(0, self._body)], [(0, self._body)]
        self._by_tag: dict[str, list[int]] = {}

    def describe_frame(self, tag: str, attributes: dict[str, str]) -> None:
        for element in (self.root, self._body):
            if element.tag == tag:
                element.attributes = element.attributes or attributes

    def add_text(self, text: str) -> None:
        if text:
            self.current.children.append(text)

    def start(
        self, tag: str, attributes: dict[str, str], self_closing: bool = False
    ) -> None:
        if tag in _TABLE_PART_TAGS and not self._find({"table"}):
            return
        if tag in BLOCK_TAGS:
            self._close({"p"}, _SCOPE_TAGS)
        while tag in _IMPLIED_END_TAGS and self._close(*_IMPLIED_END_TAGS[tag]):
            pass
        if tag in _TABLE_PART_TAGS:
            self._close_from(
                self._find(ROW_GROUP_TAGS | _TABLE_SCOPE_TAGS | {"tr"}) + 1,
                self._blocks,
                self._others,
            )
        if tag in CELL_TAGS and self.current.tag != "tr":
            self.start("tr", {})

        element = Element(tag, attributes)
        self.current.children.append(element)
        self.current = element
        self._started += 1
        (self._blocks if tag in BLOCK_TAGS else self._others).append(
            (self._started, element)
        )
        self._by_tag.setdefault(tag, []).append(self._started)
        # Self-closing syntax only has an effect in SVG and MathML.
        if tag in _VOID_TAGS or self_closing and self._find({"math", "svg"}):
            self._close_from(self._started, self._blocks, self._others)

    def end(self, tag: str) -> None:
        if tag == "br":
            self.start("br", {})
        elif tag == "table" or tag in _TABLE_PART_TAGS:
            self._close({tag}, _TABLE_SCOPE_TAGS)
        elif tag == "template":
            self._close({tag}, ())
        elif tag == "p" and not self._find({"p"}, _SCOPE_TAGS):
            self.current.children.append(Element("p"))
        elif tag in BLOCK_TAGS or tag in _SCOPE_TAGS:
            self._close(
                HEADING_TAGS if tag in HEADING_TAGS else {tag},
                _SCOPE_TAGS | LIST_TAGS if tag == "li" else _SCOPE_TAGS,
            )
        elif element_id := self._find({tag}, _SCOPE_TAGS):
            # Closing an inline element does not close block elements opened inside it.
            self._close_from(element_id, self._others)

    def _find(self, tags: Collection[str], scope: Collection[str] = ()) -> int:
        """Return the id of the innermost open element in ``tags``, or 0 if there is none within ``scope``."""
        if self.current.tag in tags:
            return self._by_tag[self.current.tag][-1]
        element_id = self._innermost(tags)
        return element_id if element_id and element_id >= self._innermost(scope) else 0

    def _innermost(self, tags: Collection[str]) -> int:
        return max(
            [self._by_tag[tag][-1] for tag in tags if tag in self._by_tag], default=0
        )

    def _close(self, tags: Collection[str], scope: Collection[str]) -> bool:
        element_id = self._find(tags, scope)
        if element_id:
            self._close_from(element_id, self._blocks, self._others)
        return element_id > 0

    def _close_from(self, element_id: int, *stacks: list[tuple[int, Element]]) -> None:
        for stack in stacks:
            while stack[-1][0] >= element_id:
                tag = stack.pop()[1].tag
                self._by_tag[tag].pop()
                if not self._by_tag[tag]:
                    del self._by_tag[tag]
        last_block = self._blocks[-1]
        last_non_block = self._others[-1]
        self.current = (
            last_block[1] if last_block[0] > last_non_block[0] else last_non_block[1]
        )
