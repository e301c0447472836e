"""Parses the non-empty cells in the first sheet of an Office Open XML workbook."""

from __future__ import annotations

import io
import posixpath
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree

# (raw text, is_number), where is_number is True for numbers, False for strings and None for other types.
Cell = tuple[str | None, bool | None]

_EMPTY_CELL: Cell = (None, None)
_IS_NUMBER = {"n": True, "s": False, "str": False, "inlineStr": False}


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the relationship targets of ``part``, keyed by both relationship ID and the type URI's last segment."""
    part_dir, name = posixpath.split(part)
    targets = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(part_dir, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(posixpath.join(part_dir, rel.get("Target"))).lstrip(
            "/"
        )
        targets[rel.get("Id")] = targets[rel.get("Type").rpartition("/")[2]] = target
    return targets


def _iter_elements(
    archive: zipfile.ZipFile, part: str, name: str
) -> Iterator[tuple[ElementTree.Element, str]]:
    """Stream the elements with local name ``name``, yielding each with its namespace prefix."""
    with archive.open(part) as xml:
        for _, element in ElementTree.iterparse(xml):
            if element.tag.rpartition("}")[2] == name:
                yield element, element.tag[: -len(name)]
                element.clear()


def _extract_text(item: ElementTree.Element, prefix: str) -> str:
    """Return a string item's plain text or its concatenated rich text runs."""
    return "".join(
        element.findtext(f"{prefix}t", "")
        for element in (item, *item.findall(f"{prefix}r"))
    )


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789").upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _parse_row_cells(
    row: ElementTree.Element, prefix: str, shared_strings: list[str]
) -> dict[int, Cell]:
    cells, col_no = {}, 0
    for cell in row.findall(f"{prefix}c"):
        col_no = _column_number(cell.get("r", "")) or col_no + 1
        cell_type = cell.get("t", "n")
        text = cell.findtext(f"{prefix}v")
        if cell_type == "inlineStr":
            text = "".join(
                _extract_text(item, prefix) for item in cell.findall(f"{prefix}is")
            )
        elif cell_type == "s" and text:
            text = shared_strings[int(text)]
        if text and cell_type != "e":
            cells[col_no] = (text, _IS_NUMBER.get(cell_type))
    return cells


def read_first_sheet(workbook: bytes, headers: Sequence[str]) -> dict[int, list[Cell]]:
    """Map row numbers to cells in ``headers`` order, for row 1 and each non-empty row. Raises on a corrupt file."""
    with zipfile.ZipFile(io.BytesIO(workbook)) as archive:
        workbook_part = _read_relationships(archive, "")["officeDocument"]
        parts = _read_relationships(archive, workbook_part)
        first_sheet = ElementTree.fromstring(archive.read(workbook_part)).find(
            "{*}sheets/{*}sheet"
        )
        [sheet_part] = [
            parts[value] for name, value in first_sheet.items() if name.endswith("}id")
        ]
        string_items = (
            _iter_elements(archive, parts["sharedStrings"], "si")
            if "sharedStrings" in parts
            else ()
        )
        shared_strings = [_extract_text(item, prefix) for item, prefix in string_items]

        rows, header_to_col, row_no = {1: [_EMPTY_CELL] * len(headers)}, {}, 0
        for row, prefix in _iter_elements(archive, sheet_part, "row"):
            row_no = int(row.get("r", row_no + 1))
            cells = _parse_row_cells(row, prefix, shared_strings)
            if row_no == 1:
                header_to_col = {
                    cells[col_no][0]: col_no for col_no in sorted(cells, reverse=True)
                }
            if cells:
                rows[row_no] = [
                    cells.get(header_to_col.get(header), _EMPTY_CELL)
                    for header in headers
                ]
        return rows
