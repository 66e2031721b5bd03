"""Extract all visible text from HTML pages, preserving the layout.

Blocks start on a new line and paragraphs after a blank line. List items get markers and are
indented by depth, preformatted text keeps its whitespace, and table cells are aligned in columns.
There is no boilerplate removal: everything a browser displays is kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple
from unicodedata import combining, east_asian_width

import pyarrow as pa
from pyspark.sql import DataFrame

from worksledger.llm.documents import sanitise_text
from worksledger.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    TABLE_PART_TAGS,
    Element,
    Page,
)
from worksledger.llm.workers import map_texts

NEW_LINE, BLANK_LINE = 1, 2
SPACING_BY_TAG = {
    **dict.fromkeys(BLOCK_TAGS | TABLE_PART_TAGS | {"option", "textarea"}, NEW_LINE),
    **dict.fromkeys(
        HEADING_TAGS
        | LIST_TAGS
        | {"blockquote", "dl", "figure", "hr", "p", "pre", "table", "xmp"},
        BLANK_LINE,
    ),
}
BLOCK_DISPLAYS = ("block", "flex", "grid", "list-item", "table", "table-row")
PREFORMATTED_TAGS = ("pre", "textarea", "xmp")
INDENTED_TAGS = ("blockquote", "dd")
INDENT = "  "
CELL_SEPARATOR = " | "
# Longer cells overflow their column to avoid padding every other row.
MAX_COLUMN_WIDTH = 60
# Wider tables are rendered cell by cell, like layout tables.
MAX_COLUMNS = 64
COLLAPSIBLE_WHITESPACE_PATTERN = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")

RENDERED_PAGE_TYPE = pa.struct([("title", pa.string()), ("text", pa.string())])


class _RenderContext(NamedTuple):
    is_visible: bool = True
    keeps_spacing: bool = False
    in_list: bool = False


class _Cell(NamedTuple):
    column: int
    span: int
    text: str


class _LineBuffer:
    """A text buffer that collapses adjacent whitespace and adjacent block margins."""

    def __init__(self) -> None:
        self._lines: list[list[str]] = []
        self._breaks, self._space = 0, False

    def separate(self, line_breaks: int) -> None:
        self._breaks = max(self._breaks, line_breaks)

    def break_line(self) -> None:
        self._breaks += 1

    def write(self, text: str) -> None:
        text = COLLAPSIBLE_WHITESPACE_PATTERN.sub(" ", text)
        self._space |= text.startswith(" ")
        self._put(text.strip(" "))
        self._space |= text.endswith(" ")

    def write_verbatim(self, text: str) -> None:
        for index, line in enumerate(text.split("\n")):
            self._breaks += index > 0
            self._put(line)

    def _put(self, text: str) -> None:
        if not text:
            return
        if self._breaks or not self._lines:
            self._lines.extend([] for _ in range(self._breaks if self._lines else 1))
        elif self._space:
            self._lines[-1].append(" ")
        self._lines[-1].append(text)
        self._breaks, self._space = 0, False

    def text(self) -> str:
        return "\n".join(map("".join, self._lines))


class _PageRenderer:
    """Renders the visible elements of a page as plain text."""

    def __init__(self, page: Page):
        self._page = page

    def text_of(self, element: Element, context: _RenderContext) -> str:
        buffer = _LineBuffer()
        self._flow(element, context, buffer)
        return buffer.text()

    def _shown(
        self, parent: Element, context: _RenderContext
    ) -> Iterator[tuple[Element | str, _RenderContext, int]]:
        """Yield each child that affects the layout, with its render context and surrounding spacing."""
        is_collapsed = parent.tag == "details" and "open" not in parent.attributes
        for child in parent.children:
            if isinstance(child, str):
                if context.is_visible and not is_collapsed:
                    yield child, context, 0
                continue
            style = self._page.style(child)
            display = style.get("display", "")
            if (
                display == "none"
                or style.get("opacity") in ("0", "0.0")
                or (is_collapsed and child.tag != "summary")
            ):
                continue
            spacing = (
                0
                if display.startswith("inline")
                else SPACING_BY_TAG.get(child.tag, int(display in BLOCK_DISPLAYS))
            )
            child_context = context
            if child.tag in LIST_TAGS:
                child_context, spacing = child_context._replace(in_list=True), (
                    min(spacing, NEW_LINE) if child_context.in_list else spacing
                )
            if style.get("visibility") in ("visible", "hidden", "collapse"):
                child_context = child_context._replace(
                    is_visible=style["visibility"] == "visible"
                )
            if child.tag in PREFORMATTED_TAGS or "white-space" in style:
                child_context = child_context._replace(
                    keeps_spacing=style.get("white-space", "pre").startswith("pre")
                )
            yield child, child_context, spacing

    def _flow(
        self, parent: Element, context: _RenderContext, buffer: _LineBuffer
    ) -> None:
        item_number = _parse_int_attribute(parent, "start", 1)
        for child, child_context, spacing in self._shown(parent, context):
            buffer.separate(spacing)
            if isinstance(child, str) and child_context.keeps_spacing:
                is_block_start = (
                    parent.tag in PREFORMATTED_TAGS and child is parent.children[0]
                )
                buffer.write_verbatim(
                    child.removeprefix("\n") if is_block_start else child
                )
            elif isinstance(child, str):
                buffer.write(child)
            elif child.tag == "br":
                buffer.break_line()
            elif child.tag == "li" and spacing:
                item_number = _parse_int_attribute(child, "value", item_number)
                buffer.write_verbatim(
                    _apply_hanging_indent(
                        self.text_of(child, child_context),
                        f"{item_number}. " if parent.tag == "ol" else "- ",
                    )
                )
                item_number += 1
            elif child.tag in INDENTED_TAGS and spacing:
                buffer.write_verbatim(
                    _apply_hanging_indent(self.text_of(child, child_context), INDENT)
                )
            elif child.tag == "table" and not _is_layout_table(child):
                self._table(child, child_context, buffer)
            else:
                self._flow(child, child_context, buffer)
            buffer.separate(spacing)

    def _table(
        self, table: Element, context: _RenderContext, buffer: _LineBuffer
    ) -> None:
        """Render the caption and any content outside the cells, followed by the aligned rows."""
        non_cell_content = Element("div")
        grid = []
        rowspan_ends = {}
        for row_number, (row, row_context) in enumerate(
            self._parts(table, context, {"tr"}, non_cell_content)
        ):
            grid.append([])
            column = 0
            for cell, cell_context in self._parts(
                row, row_context, CELL_TAGS, non_cell_content
            ):
                while rowspan_ends.get(column, 0) > row_number:
                    column += 1
                span = max(_parse_int_attribute(cell, "colspan", 1), 1)
                if column + span > MAX_COLUMNS:
                    self._flow(table, context, buffer)
                    return
                text = " ".join(
                    filter(None, self.text_of(cell, cell_context).split("\n"))
                )
                grid[-1].append(_Cell(column, span, text))
                rowspan_ends |= dict.fromkeys(
                    range(column, column + span),
                    row_number + _parse_int_attribute(cell, "rowspan", 1),
                )
                column += span
        self._flow(non_cell_content, context, buffer)
        buffer.separate(NEW_LINE)
        buffer.write_verbatim(
            _format_grid([row for row in grid if any(cell.text for cell in row)])
        )

    def _parts(
        self,
        parent: Element,
        context: _RenderContext,
        tags: set[str],
        non_cell_content: Element,
    ) -> Iterator[tuple[Element, _RenderContext]]:
        for child, child_context, _ in self._shown(parent, context):
            if isinstance(child, Element) and child.tag in tags:
                yield child, child_context
            elif isinstance(child, Element) and (
                child.tag in ROW_GROUP_TAGS or child.tag == "form"
            ):
                yield from self._parts(child, child_context, tags, non_cell_content)
            else:
                non_cell_content.children.append(child)


def render(html: str) -> tuple[str | None, str]:
    """Return a page's title, if any, and its visible text. Malformed markup is repaired, never rejected."""
    page = Page(
        html.replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
        .removeprefix("\N{BYTE ORDER MARK}")
    )
    return page.title, _PageRenderer(page).text_of(page.root, _RenderContext())


def extract_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``title`` and ``text`` for each row. Null HTML gives a null title and empty text.

    Rendering is a narrow transformation, so nothing is shuffled.
    """
    rendered = map_texts(sanitise_text("html"), render, RENDERED_PAGE_TYPE)
    return pages.select("page_id", rendered.alias("page")).select("page_id", "page.*")


def _is_layout_table(element: Element) -> bool:
    """Return whether a table is used for layout: it contains tables, headings, lists or sibling paragraphs."""
    child_elements = [child for child in element.children if isinstance(child, Element)]
    if sum(child.tag == "p" for child in child_elements) > 1:
        return True
    return any(
        (SPACING_BY_TAG.get(child.tag) == BLANK_LINE and child.tag != "p")
        or _is_layout_table(child)
        for child in child_elements
    )


def _format_grid(grid: list[list[_Cell]]) -> str:
    cells = sorted((cell for row in grid for cell in row), key=lambda cell: cell.span)
    widths = [len(CELL_SEPARATOR)] * max(
        (cell.column + cell.span for cell in cells), default=0
    )
    for column, span, text in cells:
        extra_width = (
            min(_display_width(text), MAX_COLUMN_WIDTH)
            + len(CELL_SEPARATOR)
            - sum(widths[column : column + span])
        )
        widths[column + span - 1] += max(extra_width, 0)
    separator_offsets = list(accumulate(widths, initial=-len(CELL_SEPARATOR)))
    lines = []
    for row in grid:
        line = ""
        for column, _, text in row:
            line += (
                " " * (separator_offsets[column] - _display_width(line))
                + (CELL_SEPARATOR if column else "")
                + text
            )
        lines.append(line.rstrip(" "))
    return "\n".join(lines)


def _display_width(text: str) -> int:
    """Return the width of ``text`` in monospace columns."""
    if text.isascii():
        return len(text)
    return sum(
        0 if combining(character) else 1 + (east_asian_width(character) in "WF")
        for character in text
    )


def _apply_hanging_indent(text: str, marker: str) -> str:
    """Prefix the first line with ``marker`` and indent the remaining lines to match."""
    return marker + re.sub(r"\n(?!\n)", "\n" + " " * len(marker), text) if text else ""


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = attribute in element.attributes and re.match(
        r"\s*(-?[0-9]{1,9})", element.attributes[attribute]
    )
    return int(match[1]) if match else default
