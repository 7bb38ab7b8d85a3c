"""Render an HTML tree as plain text, following default browser layout without style sheets."""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from shelfcast.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Element,
    tag_set,
)

# Tags grouped by their default rendering in the HTML standard.
_HIDDEN_TAGS = tag_set(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style "
    "template title video"
)
_BLOCK_LAYOUT_TAGS = BLOCK_TAGS | tag_set("caption legend optgroup option")
_PREFORMATTED_TAGS = tag_set("listing plaintext pre textarea xmp")
_MARGIN_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | tag_set("blockquote dl figure hr listing p plaintext pre table xmp")
)
_INDENTED_TAGS = tag_set("blockquote dd")
_BLOCK_DISPLAYS = tag_set(
    "block flex flow-root grid list-item table table-cell table-row"
)
_PRESERVE_NEWLINE_MODES = tag_set("break-spaces pre pre-line pre-wrap")
_ROW_GROUP_ORDER = {"thead": 0, "tbody": 1, "tfoot": 2}

_INDENT = "  "
_CELL_GAP = 2
# Wider cells shift their neighbours right instead of widening the column. Text is never truncated.
_MAX_ALIGNED_CELL = 120
_MAX_ALIGNED_TABLE = 1000

_WHITE_SPACE = " \t\n\f\r"
_COLLAPSIBLE_SPACE_PATTERN = re.compile(r"[ \t\n\f\r]+")
_CSS_DECLARATION_PATTERN = re.compile(
    r"(?:\A|;)\s*([a-z-]+)\s*:\s*([a-z0-9.-]+)[^;!]*(!\s*important)?"
)
_INTEGER_PATTERN = re.compile(r"\s*([+-]?[0-9]{1,9})")


def render(root: Element) -> str:
    """Return the visible text of an element and its descendants."""
    flow = _TextFlow()
    _render_element(root, flow, _RenderContext())
    return "\n".join(flow.finish())


@dataclass
class _ListCounter:
    """Tracks the next list item number, which is None for unordered lists."""

    number: int | None
    step: int = 1

    def marker(self, item: Element) -> str:
        if self.number is None:
            return "- "
        number = _get_int_attribute(item, "value", self.number)
        self.number = number + self.step
        return f"{number}. "


class _RenderContext(NamedTuple):
    """Rendering state inherited from the parent element."""

    visible: bool = True
    transparent: bool = False
    white_space: str = "normal"
    numbering: _ListCounter | None = None


class _Cell(NamedTuple):
    rows: range
    columns: range
    lines: list[str]


class _TextFlow:
    """Line buffer that collapses whitespace and margins between blocks."""

    def __init__(self) -> None:
        self._lines: list[str] = []
        self._line: list[str] = []
        self._space_due = False
        self._blank_line_due = False

    def write(self, text: str) -> None:
        stripped = text.strip(_WHITE_SPACE)
        self._space_due |= text[0] in _WHITE_SPACE
        if stripped:
            is_collapsed = stripped.isprintable() and "  " not in stripped
            self._add(
                stripped
                if is_collapsed
                else _COLLAPSIBLE_SPACE_PATTERN.sub(" ", stripped)
            )
            self._space_due = text[-1] in _WHITE_SPACE

    def write_lines(self, text: str, keep_spaces: bool) -> None:
        write = self._add if keep_spaces else self.write
        for line_index, line in enumerate(text.split("\n")):
            if line_index:
                self.break_line()
            if line:
                write(line)

    def break_line(self) -> None:
        self._emit("".join(self._line))
        self._line = []

    def block_edge(self, has_margin: bool = False) -> None:
        if self._line:
            self.break_line()
        self._blank_line_due |= has_margin

    def place(self, lines: list[str], marker: str = "") -> None:
        """Append rendered lines, prefixing the first with ``marker`` and indenting the rest to match."""
        self.block_edge()
        for line in lines:
            self._emit(line and marker + line)
            marker = " " * len(marker)

    def finish(self) -> list[str]:
        self.block_edge()
        while self._lines and not self._lines[-1]:
            self._lines.pop()
        return self._lines

    def _add(self, text: str) -> None:
        self._line.append(f" {text}" if self._space_due and self._line else text)
        self._space_due = False

    def _emit(self, line: str) -> None:
        if self._blank_line_due and line and self._lines and self._lines[-1]:
            self._lines.append("")
        if line or self._lines:
            self._lines.append(line)
        self._blank_line_due = False


def _render_element(
    element: Element, flow: _TextFlow, parent_context: _RenderContext
) -> None:
    display, context = _resolve_style(element, parent_context)
    tag = element.tag
    if display == "none":
        return
    if tag == "br":
        flow.break_line()
        return
    if display == "inline" and tag != "table":
        _render_children(element, flow, context)
        return

    has_margin = tag in _MARGIN_TAGS and not (
        tag in LIST_TAGS and parent_context.numbering
    )
    flow.block_edge(has_margin)
    if tag == "table":
        for caption in element.elements(("caption",)):
            _render_element(caption, flow, context)
        flow.place(_format_aligned_table(list(_layout_cells(element, context))))
    elif tag in LIST_TAGS:
        _render_children(
            element, flow, context._replace(numbering=_create_list_counter(element))
        )
    elif tag == "li":
        marker = (context.numbering or _ListCounter(None)).marker(element)
        flow.place(_lines(element, context), marker)
    elif tag in _INDENTED_TAGS:
        flow.place(_lines(element, context), _INDENT)
    else:
        _render_children(element, flow, context)
    flow.block_edge(has_margin)


def _render_children(
    element: Element, flow: _TextFlow, context: _RenderContext
) -> None:
    children = element.children
    if element.tag == "details" and "open" not in element.attributes:
        children = list(element.elements(("summary",)))[:1]
    for index, child in enumerate(children):
        if isinstance(child, Element):
            _render_element(child, flow, context)
        elif context.transparent or not context.visible:
            flow.write(" ")
        elif context.white_space not in _PRESERVE_NEWLINE_MODES:
            flow.write(child)
        else:
            starts_preformatted = index == 0 and element.tag in _PREFORMATTED_TAGS
            text = child.removeprefix("\n") if starts_preformatted else child
            flow.write_lines(text, keep_spaces=context.white_space != "pre-line")


def _lines(element: Element, context: _RenderContext) -> list[str]:
    flow = _TextFlow()
    _render_children(element, flow, context)
    return flow.finish()


def _resolve_style(
    element: Element, context: _RenderContext
) -> tuple[str, _RenderContext]:
    """Return the display type (``block``, ``inline`` or ``none``) and the context for child nodes."""
    tag, attributes = element.tag, element.attributes
    is_closed_dialog = tag == "dialog" and "open" not in attributes
    if tag in _HIDDEN_TAGS or "hidden" in attributes or is_closed_dialog:
        return "none", context
    display = "block" if tag in _BLOCK_LAYOUT_TAGS else "inline"
    if tag in _PREFORMATTED_TAGS:
        context = context._replace(white_space="pre")
    if "style" not in attributes:
        return display, context

    for name, value in _parse_inline_style(attributes["style"]).items():
        if name == "display" and value in _BLOCK_DISPLAYS:
            display = "block"
        elif name == "display" and value.startswith(("inline", "none")):
            display = value.split("-")[0]
        elif name == "visibility" and value in ("collapse", "hidden", "visible"):
            context = context._replace(visible=value == "visible")
        elif name == "opacity" and not value.strip("0."):
            context = context._replace(transparent=True)
        elif name == "white-space" and value != "inherit":
            context = context._replace(white_space=value)
    return display, context


def _parse_inline_style(style: str) -> dict[str, str]:
    """Map each CSS property to its last value, giving ``!important`` declarations precedence."""
    declarations = sorted(
        _CSS_DECLARATION_PATTERN.findall(style.lower()),
        key=lambda parts: bool(parts[2]),
    )
    return {name: value for name, value, _ in declarations}


def _get_visible_children(
    parent: Element, tags: frozenset[str], parent_context: _RenderContext
) -> list[tuple[Element, _RenderContext]]:
    styled_children = (
        (child, *_resolve_style(child, parent_context))
        for child in parent.elements(tags)
    )
    return [
        (child, context)
        for child, display, context in styled_children
        if display != "none"
    ]


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER_PATTERN.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _create_list_counter(element: Element) -> _ListCounter:
    if element.tag != "ol":
        return _ListCounter(None)
    if "reversed" in element.attributes:
        return _ListCounter(
            _get_int_attribute(element, "start", len(list(element.elements(("li",))))),
            -1,
        )
    return _ListCounter(_get_int_attribute(element, "start", 1))


def _layout_cells(table: Element, context: _RenderContext) -> Iterator[_Cell]:
    """Assign grid positions to cells, skipping columns occupied by rowspans from earlier rows."""
    group_start = 0
    groups = _get_visible_children(table, ROW_GROUP_TAGS, context)
    for group, group_context in sorted(
        groups, key=lambda pair: _ROW_GROUP_ORDER[pair[0].tag]
    ):
        rows = _get_visible_children(group, tag_set("tr"), group_context)
        group_end, active_cells = group_start + len(rows), []
        for row_index, (row, row_context) in enumerate(rows, group_start):
            active_cells = [cell for cell in active_cells if row_index in cell.rows]
            occupied_spans = sorted(
                (cell.columns for cell in active_cells), key=lambda span: -span.start
            )
            column = 0
            for element, cell_context in _get_visible_children(
                row, CELL_TAGS, row_context
            ):
                while occupied_spans and occupied_spans[-1].start <= column:
                    column = max(column, occupied_spans.pop().stop)
                rowspan = max(1, _get_int_attribute(element, "rowspan", 1) or len(rows))
                column_range = range(
                    column, column + max(1, _get_int_attribute(element, "colspan", 1))
                )
                row_range = range(row_index, min(row_index + rowspan, group_end))
                active_cells.append(
                    _Cell(row_range, column_range, _lines(element, cell_context))
                )
                yield active_cells[-1]
                column = column_range.stop
        group_start = group_end


def _format_aligned_table(cells: list[_Cell]) -> list[str]:
    """Format a table as aligned lines, sizing each column and row to fit its cells."""
    nonempty_cells = sorted(
        (cell for cell in cells if cell.lines), key=lambda cell: cell.columns.start
    )
    widths = [
        min(max(map(_display_width, cell.lines)), _MAX_ALIGNED_CELL) + _CELL_GAP
        for cell in nonempty_cells
    ]
    column_offsets = _compute_grid_offsets(
        [(cell.columns, width) for cell, width in zip(nonempty_cells, widths)]
    )
    row_offsets = _compute_grid_offsets(
        [(cell.rows, len(cell.lines)) for cell in nonempty_cells]
    )

    lines: list[list[str]] = [[] for _ in range(max(row_offsets.values(), default=0))]
    line_widths = [0] * len(lines)
    for cell in nonempty_cells:
        left = min(column_offsets[cell.columns.start], _MAX_ALIGNED_TABLE)
        for line_index, text in enumerate(cell.lines, row_offsets[cell.rows.start]):
            if text:
                padding = max(
                    left - line_widths[line_index],
                    _CELL_GAP if lines[line_index] else 0,
                )
                lines[line_index].append(" " * padding + text)
                line_widths[line_index] += padding + _display_width(text)
    return ["".join(line) for line in lines]


def _compute_grid_offsets(span_sizes: list[tuple[range, int]]) -> dict[int, int]:
    """Return the minimum offset of each grid line that gives every span its required size."""
    spans_by_end = defaultdict(list)
    for span, size in span_sizes:
        spans_by_end[span.stop].append((span.start, size))
    offsets, offset = {}, 0
    for grid_line in sorted({span.start for span, _ in span_sizes} | set(spans_by_end)):
        offset = max(
            [
                offset,
                *(offsets[start] + size for start, size in spans_by_end[grid_line]),
            ]
        )
        offsets[grid_line] = offset
    return offsets


def _display_width(text: str) -> int:
    """Return the terminal width, counting wide characters as two and combining characters as zero."""
    if text.isascii():
        return len(text)
    base_chars = (char for char in text if not unicodedata.combining(char))
    return sum(
        1 + (unicodedata.east_asian_width(char) in ("F", "W")) for char in base_chars
    )
