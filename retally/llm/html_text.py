"""Extract the visible text of web pages and lay it out as plain text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate, count, repeat
from typing import NamedTuple

from pyspark.sql import DataFrame

from retally.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Element,
    parse_html,
)
from retally.llm.html_visibility import AncestorMatches, StyleResolver
from retally.llm.tasks import map_texts

# Block elements with a default browser margin, and elements that preserve whitespace.
_PARAGRAPH_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | {"blockquote", "dl", "figure", "hr", "listing", "p", "pre", "table", "xmp"}
)
_PREFORMATTED_TAGS = frozenset(("listing", "pre", "textarea", "xmp"))
_LINE_BREAKING_TAGS = BLOCK_TAGS | CELL_TAGS | {"caption", "option", "tr"}
# Recognized CSS display and visibility values. Any other value falls back to the default.
_IS_BLOCK_BY_DISPLAY = {
    **dict.fromkeys(
        "block flex flow-root grid list-item table table-cell table-row".split(), True
    ),
    **dict.fromkeys(
        "contents inline inline-block inline-flex inline-grid".split(), False
    ),
}
_IS_VISIBLE_BY_VISIBILITY = {"visible": True, "hidden": False, "collapse": False}
_WHITESPACE_PATTERN = re.compile(r"[ \t\n\f\r]+")

_BULLET = "- "
_INDENT = "  "
_COLUMN_GAP = "  "
# To bound padding, cells beyond these limits are written in full but are not aligned.
_MAX_ALIGNED_WIDTH = 60
_MAX_ALIGNED_COLUMNS = 40
# Indentation is capped for the same reason. Deeper lines still keep their markers and text.
_MAX_INDENT = 160

# A render generator yields nested generators, each of which must be exhausted before it resumes.
_RenderSteps = Iterator["_Drawing"]


def extract_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with the visible text of each row's ``html``. Does not shuffle.

    Blocks start a new line, and paragraphs, headings, lists and tables are separated by blank lines.
    List items get a bullet or number and are indented; table cells are aligned in columns.

    Null or empty HTML produces an empty string. Malformed, truncated or deeply nested markup of any
    length is parsed on a best-effort basis. Rows are rendered independently, so duplicate rows get
    identical results.
    """
    return pages.withColumn(
        "text",
        map_texts(
            lambda raw: render_text(raw.decode(errors="replace")), "string", "html"
        ),
    )


def render_text(page: str) -> str:
    """Return the visible text of an HTML page."""
    root, stylesheets = parse_html(page)
    (body,) = root.children
    styles = StyleResolver(stylesheets)
    ancestry = AncestorMatches()
    for element in (root, body):
        _, ancestry = styles.of(element, ancestry)
    flow = _TextFlow(styles)
    stack = [flow.draw_children(body, _InheritedStyle(ancestry))]
    while stack:
        if nested_steps := next(stack[-1], None):
            stack.append(nested_steps)
        else:
            stack.pop()
    return "\n".join(flow.finish().lines())


class _InheritedStyle(NamedTuple):
    ancestry: AncestorMatches
    visible: bool = True
    verbatim: bool = False
    in_list: bool = False


class _TextSegment(NamedTuple):
    indent: int
    markers: str
    content: str | _TextBlock


_BLANK_LINE = _TextSegment(0, "", "")


class _TextBlock(NamedTuple):
    """A sequence of lines and nested blocks. Nesting lets inner tables pass text up without copying it."""

    parts: list[_TextSegment]
    width: int
    height: int

    def lines(self) -> Iterator[str]:
        stack, prefixes = [(iter(self.parts), 0)], []
        while stack:
            parts, margin = stack[-1]
            for indent, markers, content in parts:
                prefixes.append(
                    markers
                    if prefixes
                    else " " * min(margin + indent, _MAX_INDENT) + markers
                )
                if isinstance(content, _TextBlock):
                    stack.append((iter(content.parts), margin + indent + len(markers)))
                    break
                yield content and "".join(prefixes) + content
                prefixes.clear()
            else:
                stack.pop()


class _TableCell(NamedTuple):
    column: int
    span: int
    text: _TextBlock


class _TextFlow:
    """Accumulates the rendered lines of a page or a single table cell."""

    def __init__(self, styles: StyleResolver):
        self._styles = styles
        self._lines: list[_TextSegment] = []
        self._pieces: list[str] = []
        self._wants_blank = False
        # Prefix for the next line: the indent, plus the markers of items that have not emitted a line yet.
        self._indent = 0
        self._markers: list[str] = []
        self._numbers: Iterator[int | None] = repeat(None)

    def finish(self) -> _TextBlock:
        """Return the rendered text without trailing blank lines."""
        self._end_line()
        while self._lines and self._lines[-1] is _BLANK_LINE:
            self._lines.pop()
        width = height = 0
        for indent, markers, content in self._lines:
            is_line = isinstance(content, str)
            width = max(
                width,
                indent + len(markers) + (len(content) if is_line else content.width),
            )
            height += 1 if is_line else content.height
        return _TextBlock(self._lines, width, height)

    def _write(self, text: str, verbatim: bool) -> None:
        if verbatim:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._pieces.append(line)
                self._end_line(even_if_empty=True)
        else:
            text = _WHITESPACE_PATTERN.sub(" ", text)
            if not self._pieces or self._pieces[-1].endswith(" "):
                text = text.lstrip(" ")
        if text:
            self._pieces.append(text)

    def _end_line(self, even_if_empty: bool = False) -> None:
        line = "".join(self._pieces).replace("\xa0", " ").rstrip(" ")
        self._pieces.clear()
        if line:
            self._add(line)
        elif even_if_empty and self._lines:
            self._lines.append(_BLANK_LINE)

    def _add(self, content: str | _TextBlock) -> None:
        if self._wants_blank and self._lines and self._lines[-1] is not _BLANK_LINE:
            self._lines.append(_BLANK_LINE)
        markers = "".join(self._markers)
        self._lines.append(_TextSegment(self._indent, markers, content))
        self._indent += len(markers)
        self._markers, self._wants_blank = [], False

    def _shown(
        self, parent: Element, state: _InheritedStyle
    ) -> Iterator[tuple[Element | str, str, _InheritedStyle]]:
        """Yield each child that takes part in layout, with its declared display and inheritable style."""
        is_collapsed = parent.tag == "details" and "open" not in parent.attributes
        for child in parent.children:
            if isinstance(child, str):
                if state.visible and not is_collapsed:
                    yield child, "", state
                continue
            style, ancestry = self._styles.of(child, state.ancestry)
            if (
                style.get("display") == "none"
                or is_collapsed
                and child.tag != "summary"
            ):
                continue
            visible = _IS_VISIBLE_BY_VISIBILITY.get(
                style.get("visibility"), state.visible
            )
            white_space = style.get(
                "white-space",
                (
                    "pre"
                    if state.verbatim or child.tag in _PREFORMATTED_TAGS
                    else "normal"
                ),
            )
            child_state = _InheritedStyle(
                ancestry, visible, white_space.startswith("pre"), state.in_list
            )
            yield child, style.get("display", ""), child_state

    def draw_children(self, parent: Element, state: _InheritedStyle) -> _RenderSteps:
        for styled_child in self._shown(parent, state):
            yield from self._draw(*styled_child)

    def _draw(
        self, node: Element | str, display: str, state: _InheritedStyle
    ) -> _RenderSteps:
        if isinstance(node, str):
            self._write(node, state.verbatim)
        elif node.tag == "br":
            self._end_line(even_if_empty=True)
        elif node.tag == "table" or _IS_BLOCK_BY_DISPLAY.get(
            display, node.tag in _LINE_BREAKING_TAGS
        ):
            has_margin = node.tag in _PARAGRAPH_TAGS and not (
                node.tag in LIST_TAGS and state.in_list
            )
            self._end_line()
            self._wants_blank |= has_margin
            yield self._draw_block(node, state)
            self._wants_blank |= has_margin
        else:
            yield self.draw_children(node, state)

    def _draw_block(self, block: Element, state: _InheritedStyle) -> _RenderSteps:
        marker, outer_numbers = "", self._numbers
        if block.tag in LIST_TAGS:
            state = state._replace(in_list=True)
            self._numbers = (
                count(_get_int_attribute(block, "start", 1))
                if block.tag == "ol"
                else repeat(None)
            )
        elif block.tag == "li":
            marker = self._marker(block)
        elif block.tag in ("blockquote", "dd"):
            marker = _INDENT
        self._markers.append(marker)

        yield (
            self._draw_table(block, state)
            if block.tag == "table"
            else self.draw_children(block, state)
        )
        self._end_line()
        if self._markers:
            self._markers.pop()
        else:
            self._indent -= len(marker)
        if block.tag in LIST_TAGS:
            self._numbers = outer_numbers

    def _marker(self, item: Element) -> str:
        number = next(self._numbers)
        if number is None:
            return _BULLET
        number = _get_int_attribute(item, "value", number)
        self._numbers = count(number + 1)
        return f"{number}. "

    def _ungrouped(
        self, parent: Element, state: _InheritedStyle
    ) -> Iterator[tuple[Element | str, str, _InheritedStyle]]:
        """Yield the displayed children of ``parent``, flattening row groups."""
        stack = [self._shown(parent, state)]
        while stack:
            for child, display, child_state in stack[-1]:
                if isinstance(child, Element) and child.tag in ROW_GROUP_TAGS:
                    stack.append(self._shown(child, child_state))
                    break
                yield child, display, child_state
            else:
                stack.pop()

    def _draw_table(self, table: Element, state: _InheritedStyle) -> _RenderSteps:
        """Render a table. Content other than rows and cells, such as a caption, is placed above it."""
        rows = []
        next_free_row = [0] * _MAX_ALIGNED_COLUMNS
        for row, row_display, row_state in self._ungrouped(table, state):
            if isinstance(row, str) or row.tag != "tr":
                yield self._draw(row, row_display, row_state)
                continue
            row_index, column = len(rows), 0
            rows.append([])
            for cell, cell_display, cell_state in self._ungrouped(row, row_state):
                if isinstance(cell, str) or cell.tag not in CELL_TAGS:
                    yield self._draw(cell, cell_display, cell_state)
                    continue
                while (
                    column < _MAX_ALIGNED_COLUMNS and next_free_row[column] > row_index
                ):
                    column += 1
                span = max(_get_int_attribute(cell, "colspan", 1), 1)
                flow = _TextFlow(self._styles)
                yield flow.draw_children(cell, cell_state)
                rows[-1].append(_TableCell(column, span, flow.finish()))
                end = min(column + span, _MAX_ALIGNED_COLUMNS)
                next_free_row[column:end] = [
                    row_index + _get_int_attribute(cell, "rowspan", 1)
                ] * (end - column)
                column = end
        self._end_line()
        for content in _align_table_rows(rows):
            if isinstance(content, str):
                self._write(f"{content}\n", verbatim=True)
            else:
                self._add(content)


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    digits = re.match(r"-?[0-9]{1,9}", element.attributes.get(attribute, "").strip())
    return int(digits[0]) if digits else default


def _is_layout_row(row: list[_TableCell]) -> bool:
    """Return whether a row has wide multi-line text, which side-by-side cells would interleave."""
    return any(
        cell.text.height > 1 and cell.text.width > _MAX_ALIGNED_WIDTH for cell in row
    )


def _align_table_rows(rows: list[list[_TableCell]]) -> Iterator[str | _TextBlock]:
    widths = [0] * (_MAX_ALIGNED_COLUMNS + 1)
    cells = (
        cell
        for row in rows
        if not _is_layout_row(row)
        for cell in row
        if 0 < cell.text.width <= _MAX_ALIGNED_WIDTH
    )
    for cell in sorted(cells, key=lambda cell: cell.span):
        spanned_widths = widths[cell.column : cell.column + cell.span]
        widths[cell.column + len(spanned_widths) - 1] += max(
            cell.text.width + len(_COLUMN_GAP) - sum(spanned_widths), 0
        )
    offsets = list(accumulate(widths, initial=0))

    for row in rows:
        non_empty_cells = [cell for cell in row if cell.text.height]
        if (
            _is_layout_row(row)
            or len(non_empty_cells) == 1
            and not offsets[non_empty_cells[0].column]
        ):
            yield from (cell.text for cell in non_empty_cells)
            continue
        lines: dict[int, list[str]] = {}
        lengths: dict[int, int] = {}
        for cell in row:
            for line_index, text in enumerate(cell.text.lines()):
                padded = (
                    " " * (offsets[cell.column] - lengths.get(line_index, 0))
                    + text
                    + _COLUMN_GAP
                )
                lines.setdefault(line_index, []).append(padded)
                lengths[line_index] = lengths.get(line_index, 0) + len(padded)
        yield from map("".join, lines.values())
