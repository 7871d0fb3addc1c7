"""Render all visible text of HTML pages as plain text.

Paragraphs, headings, lists and tables are separated by a blank line, and other blocks by a line break.
List items get a bullet or number with a hanging indent, and table cells are padded into columns.
Deep or wide trees cannot overflow the call stack: layout steps are generators that yield their
substeps, and ``_run_trampoline`` runs them on an explicit stack.
"""

from __future__ import annotations

import itertools
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cardmart.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Element,
    parse,
    tag_set,
)
from cardmart.llm.html_visibility import prune_hidden_nodes
from cardmart.llm.tasks import map_text_column
from cardmart.llm.text_boxes import Box

type _Step = Iterator[_Step]

# Table cells are separated by a vertical bar with a space on either side.
_BAR, _CELL_GAP = "|", 3

_MARGIN_TAGS = HEADING_TAGS | LIST_TAGS | tag_set("blockquote dl figure hr p pre table")
_PREFORMATTED_TAGS = tag_set("listing pre textarea xmp")
_INDENTED_TAGS = tag_set("blockquote dd")
_INLINE_BLOCK_TAGS = tag_set("button img input option select textarea")
_COLLAPSIBLE_WHITESPACE = re.compile(r"[ \t\n\r\f]{2,}|[\t\n\r\f]")
_LINE_BREAK = re.compile(r"\r\n?|\n")
_INTEGER = re.compile(r"\s*(-?[0-9]{1,9})")


def _run_trampoline(step: _Step) -> None:
    stack = [step]
    while stack:
        if substep := next(stack[-1], None):
            stack.append(substep)
        else:
            stack.pop()


class _FlowLayout:
    """Lays out inline text and blocks into ``box``, without leading or trailing blank lines.

    Adjacent block margins collapse to the largest one.
    """

    def __init__(self, in_list: bool = False) -> None:
        self.box = Box()
        self._pieces: list[str] = []
        self._blank_lines = 0
        self._blank_line_owed = False
        self._in_list = in_list

    def _emit(self, child_box: Box | None) -> None:
        """Append a box, or a blank line if ``child_box`` is None."""
        self._blank_lines, self._blank_line_owed = (
            max(self._blank_lines, self._blank_line_owed),
            False,
        )
        if child_box is None:
            self._blank_lines += 1
        else:
            self.box.place(
                0, self.box.height and self.box.height + self._blank_lines, child_box
            )
            self._blank_lines = 0

    def _break_line(self) -> None:
        line = "".join(self._pieces).replace("\xa0", " ").rstrip()
        self._emit(Box.of(line) if line else None)
        self._pieces = []

    def _margin(self, blank_line: bool) -> None:
        if self._pieces:
            self._break_line()
        self._blank_line_owed |= blank_line

    def _write(self, text: str, preformatted: bool) -> None:
        if preformatted:
            *complete_lines, text = _LINE_BREAK.split(text)
            for line in complete_lines:
                self._pieces.append(line)
                self._break_line()
        else:
            text = (
                text
                if text.isprintable() and "  " not in text
                else _COLLAPSIBLE_WHITESPACE.sub(" ", text)
            )
            if not self._pieces or self._pieces[-1].endswith(" "):
                text = text.removeprefix(" ")
        if text:
            self._pieces.append(text)

    def _add(self, nodes: Iterable[Element | str], preformatted: bool) -> _Step:
        for node in nodes:
            if isinstance(node, str):
                self._write(node, preformatted)
            elif node.tag == "br":
                self._break_line()
            elif node.tag in BLOCK_TAGS:
                yield self._add_block(node, preformatted)
            elif node.tag in _INLINE_BLOCK_TAGS:
                self._write(" ", False)
                yield self._add(
                    node.children, preformatted or node.tag in _PREFORMATTED_TAGS
                )
                self._write(" ", False)
            else:
                yield self._add(node.children, preformatted)

    def _add_block(self, block: Element, preformatted: bool) -> _Step:
        tag = block.tag
        children = block.children
        inner_box = Box()
        has_margin = tag in _MARGIN_TAGS and not (self._in_list and tag in LIST_TAGS)
        self._margin(has_margin)
        if tag in LIST_TAGS or tag == "li":
            yield _lay_out_list(
                block if tag in LIST_TAGS else Element("ul", children=[block]),
                inner_box,
            )
        elif tag == "table":
            yield _lay_out_table(block, inner_box)
        elif tag in _INDENTED_TAGS:
            yield _FlowLayout().hang("  ", children, inner_box, preformatted)
        elif tag in _PREFORMATTED_TAGS and children and isinstance(children[0], str):
            yield self._add([children[0].lstrip("\r\n"), *children[1:]], True)
        else:
            yield self._add(children, preformatted or tag in _PREFORMATTED_TAGS)
        if inner_box.height:
            self._emit(inner_box)
        self._margin(has_margin)

    def fill(self, nodes: Iterable[Element | str], preformatted: bool = False) -> _Step:
        """Lay out all text and elements of this flow."""
        yield self._add(nodes, preformatted)
        self._margin(False)

    def hang(
        self,
        marker: str,
        nodes: Iterable[Element | str],
        parent_box: Box,
        preformatted: bool = False,
    ) -> _Step:
        """Lay out ``nodes`` and append them to ``parent_box``, prefixed by ``marker`` with a hanging indent."""
        yield self.fill(nodes, preformatted)
        top = parent_box.height
        if self.box.height and marker.strip():
            parent_box.place(0, top, Box.of(marker.rstrip()))
        parent_box.place(len(marker), top, self.box)


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _has_tag(node: Element | str, tags: Iterable[str]) -> bool:
    return isinstance(node, Element) and node.tag in tags


def _lay_out_list(list_element: Element, box: Box) -> _Step:
    step = -1 if "reversed" in list_element.attributes else 1
    number = _get_int_attribute(
        list_element,
        "start",
        (
            1
            if step > 0
            else sum(_has_tag(node, ("li",)) for node in list_element.children)
        ),
    )
    for is_item_group, nodes in itertools.groupby(
        list_element.children, lambda node: _has_tag(node, ("li",))
    ):
        if not is_item_group:
            yield _FlowLayout(in_list=True).hang("  ", nodes, box)
            continue
        for item in nodes:
            number = _get_int_attribute(item, "value", number)
            yield _FlowLayout(in_list=True).hang(
                f"{number}. " if list_element.tag == "ol" else "- ", item.children, box
            )
            number += step


@dataclass(slots=True)
class _Cell:
    """A table cell spanning columns ``first`` (inclusive) to ``end`` (exclusive)."""

    first: int
    end: int
    content: list[Element | str]
    flow: _FlowLayout


def _iter_table_rows(
    table: Element, non_cell_nodes: list[Element | str]
) -> Iterator[list[_Cell]]:
    """Yield each row's positioned cells, header to footer. Content outside cells is appended to ``non_cell_nodes``."""
    non_cell_nodes += [
        node for node in table.children if not _has_tag(node, ROW_GROUP_TAGS)
    ]
    groups = [node for node in table.children if _has_tag(node, ROW_GROUP_TAGS)]
    for group in sorted(
        groups, key=lambda group: ("thead", "tbody", "tfoot").index(group.tag)
    ):
        non_cell_nodes += [
            node for node in group.children if not _has_tag(node, ("tr",))
        ]
        # (start column, end column, end row) of each cell; both ends are exclusive.
        spans: list[tuple[int, int, int]] = []
        for row_index, row in enumerate(
            node for node in group.children if _has_tag(node, ("tr",))
        ):
            non_cell_nodes += [
                node for node in row.children if not _has_tag(node, CELL_TAGS)
            ]
            spans = [span for span in spans if span[2] > row_index]
            cells = []
            column = 0
            active_rowspans = sorted(spans, reverse=True)
            for cell in (node for node in row.children if _has_tag(node, CELL_TAGS)):
                while active_rowspans and active_rowspans[-1][0] <= column:
                    column = max(column, active_rowspans.pop()[1])
                end = column + max(_get_int_attribute(cell, "colspan", 1), 1)
                spans.append(
                    (
                        column,
                        end,
                        row_index
                        + (
                            _get_int_attribute(cell, "rowspan", 1)
                            or len(group.children)
                        ),
                    )
                )
                cells.append(_Cell(column, end, cell.children, _FlowLayout()))
                column = end
            yield cells


def _compute_column_offsets(cells: list[_Cell]) -> dict[int, int]:
    """Map each column boundary to its character offset in a line. A spanning cell widens its last column."""
    cells_by_end = defaultdict(list)
    offsets = {}
    offset = 0
    for cell in cells:
        cells_by_end[cell.end].append(cell)
    for column in sorted({*cells_by_end, *(cell.first for cell in cells)}):
        min_offsets = (
            offsets[cell.first] + cell.flow.box.width + _CELL_GAP
            for cell in cells_by_end[column]
        )
        offsets[column] = offset = max([offset, *min_offsets])
    return offsets


def _lay_out_table(table: Element, box: Box) -> _Step:
    """Lay out the caption and any other non-cell content, then the rows. A row is as tall as its tallest cell."""
    non_cell_nodes: list[Element | str] = []
    rows = list(_iter_table_rows(table, non_cell_nodes))
    caption_flow = _FlowLayout()
    yield caption_flow.fill(non_cell_nodes)
    box.place(0, 0, caption_flow.box)
    yield from (cell.flow.fill(cell.content) for cells in rows for cell in cells)
    offsets = _compute_column_offsets([cell for cells in rows for cell in cells])
    for cells in (
        cells for cells in rows if any(cell.flow.box.height for cell in cells)
    ):
        top = box.height
        for cell in cells:
            if cell.first:
                box.place(
                    offsets[cell.first] - _CELL_GAP + 1,
                    top,
                    Box.of(_BAR, max(cell.flow.box.height, 1)),
                )
            box.place(offsets[cell.first], top, cell.flow.box)


def render(html: str) -> str:
    """Return the visible text of one HTML page."""
    layout = _FlowLayout()
    _run_trampoline(
        layout.fill(
            prune_hidden_nodes(*parse(html.removeprefix("\ufeff").replace("\0", "")))
        )
    )
    return layout.box.paint()


def extract_text(pages_df: DataFrame) -> DataFrame:
    """Add a ``text`` column with all visible text of ``html``, including navigation and footers but not the title.

    Malformed markup is repaired rather than rejected; a null or empty page yields an empty string. Rows are
    rendered independently, so duplicates are allowed and there is no shuffle. An existing ``text`` column is
    replaced, and empty input yields empty output.
    """
    rendered = map_text_column(
        "html", lambda chunk: [list(map(render, chunk))], "text string"
    )
    return pages_df.withColumn("text", rendered["text"])
