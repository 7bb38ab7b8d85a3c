"""Read cell values from an XLSX workbook, since Spark has no data source for the format.

This runs inside Spark tasks and depends only on the standard library. Header handling, type
casting and all other interpretation are left to Spark expressions.
"""

import io
import lzma
import posixpath
import zipfile
import zlib
from decimal import Decimal
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# Maximum worksheet dimensions allowed by the XLSX format.
_LAST_ROW = 1_048_576
_LAST_COLUMN = 16_384

# Exceptions raised by the ZIP and XML readers on corrupt, encrypted or non-XLSX files.
_SIGNS_OF_DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

Sheet = dict[int, dict[int, str]]


def read_first_sheet(content: bytes) -> Sheet | None:
    """Return the first sheet's cell text by 1-based row and column, or None if unreadable.

    Cells without a value, including error cells and empty strings, are omitted.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as package:
            workbook_path = _read_relationships(package, "")["officeDocument"]
            part_paths = _read_relationships(package, workbook_path)
            first_sheet = ElementTree.fromstring(package.read(workbook_path)).findall(
                "{*}sheets/{*}sheet"
            )[0]
            rel_id = [
                value for name, value in first_sheet.items() if name.endswith("}id")
            ][0]
            shared_strings = _read_shared_strings(
                package, part_paths.get("sharedStrings")
            )
            return _read_sheet_cells(package, part_paths[rel_id], shared_strings)
    except _SIGNS_OF_DAMAGE:
        return None


def _read_relationships(package: zipfile.ZipFile, part_path: str) -> dict[str, str]:
    """Return the target paths of a part's relationships, keyed by both ID and type."""
    folder, name = posixpath.split(part_path)
    rels = ElementTree.fromstring(
        package.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    paths = {}
    for rel in rels:
        path = posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
            "/"
        )
        paths[rel.attrib["Id"]] = paths[posixpath.basename(rel.attrib["Type"])] = path
    return paths


def _read_shared_strings(package: zipfile.ZipFile, part_path: str | None) -> list[str]:
    if part_path is None:
        return []
    return [
        _join_text_runs(item)
        for item in ElementTree.fromstring(package.read(part_path))
    ]


def _read_sheet_cells(
    package: zipfile.ZipFile, part_path: str, shared_strings: list[str]
) -> Sheet:
    sheet: Sheet = {}
    row_number = 0
    with package.open(part_path) as xml:
        for _, row in ElementTree.iterparse(xml):
            if not row.tag.endswith("}row"):
                continue
            # The "r" attribute is optional; rows and cells default to the previous position + 1.
            row_number, column = int(row.get("r", row_number + 1)), 0
            for cell in row:
                column = (
                    _parse_column_index(cell.get("r", "").rstrip("0123456789"))
                    or column + 1
                )
                if not (0 < row_number <= _LAST_ROW and 0 < column <= _LAST_COLUMN):
                    raise ValueError("a cell lies outside the grid")
                if text := _parse_cell_text(cell, shared_strings):
                    sheet.setdefault(row_number, {})[column] = text
            row.clear()
    return sheet


def _parse_cell_text(cell: Element, shared_strings: list[str]) -> str | None:
    namespace = cell.tag.removesuffix("c")
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        return "".join(map(_join_text_runs, cell.findall(f"{namespace}is")))
    raw_value = cell.findtext(f"{namespace}v")
    if not raw_value or cell_type == "e":
        return None
    if cell_type == "s":
        return shared_strings[int(raw_value)]
    if cell_type == "b":
        return "TRUE" if raw_value.strip() in ("1", "true") else "FALSE"
    return _format_number(raw_value) if cell_type == "n" else raw_value


def _join_text_runs(item: Element) -> str:
    """Return the text of a plain or rich-text string item, excluding phonetic guides."""
    nodes = (
        node
        for child in item
        for node in (child if child.tag.endswith("}r") else [child])
    )
    return "".join(node.text or "" for node in nodes if node.tag.endswith("}t"))


def _format_number(raw_value: str) -> str:
    """Format a numeric cell value as its shortest decimal, with no exponent or trailing ".0"."""
    if raw_value.isdecimal():
        return str(int(raw_value))
    return format(Decimal(repr(float(raw_value) + 0.0)), "f").removesuffix(".0")


def _parse_column_index(letters: str) -> int:
    index = 0
    for letter in letters.upper():
        index = index * 26 + ord(letter) - ord("A") + 1
    return index
