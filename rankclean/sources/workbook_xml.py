"""Read the cell grid of an Office Open XML workbook (``.xlsx``) from its bytes.

A small per-file helper used inside Spark tasks: it walks the zip members with
the standard library and gives the rows of every non-empty sheet, one at a time
or as a dense list (index = 0-based sheet row, ``None`` for rows left out).
Absent cells are ``None``. Cell text follows spreadsheet display rules for the
value types exports use: shared and inline strings keep their text, numbers
print without a decimal point when integral and in shortest form otherwise,
booleans print as ``TRUE``/``FALSE``; formula cells use their cached value.
"""

from __future__ import annotations

import io
import json
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from typing import IO
from xml.etree import ElementTree

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


class UnreadableWorkbook(Exception):
    """The bytes are not a readable workbook."""


def _column_index(letters: str) -> int:
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - 64)
    return index - 1


def format_number(text: str) -> str:
    """Display text of a numeric cell: ``5000`` not ``5000.0``; shortest repr otherwise."""
    if re.fullmatch(r"[+-]?\d+", text.strip()):
        return str(int(text))                      # whole numbers of any length keep all their digits
    value = float(text)
    if value.is_integer():
        return str(int(value))
    return repr(value)


def _text_of(node) -> str:
    """Concatenated text of ``<t>`` runs under a string item (rich text included)."""
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _shared_strings(archive: zipfile.ZipFile) -> list[str]:
    try:
        data = archive.read("xl/sharedStrings.xml")
    except KeyError:
        return []
    root = ElementTree.fromstring(data)
    return [_text_of(si) for si in root.iter(f"{_MAIN}si")]


def _sheet_targets(archive: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, zip member) pairs in workbook order."""
    workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    rels = {}
    try:
        rel_root = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
        for rel in rel_root.iter(f"{_PKG}Relationship"):
            target = rel.get("Target", "")
            if target.startswith("/"):
                target = target.lstrip("/")
            elif not target.startswith("xl/"):
                target = "xl/" + target
            rels[rel.get("Id")] = target
    except KeyError:
        pass
    sheets = []
    for position, sheet in enumerate(workbook.iter(f"{_MAIN}sheet")):
        rid = sheet.get(f"{_REL}id")
        member = rels.get(rid, f"xl/worksheets/sheet{position + 1}.xml")
        sheets.append((sheet.get("name", f"Sheet{position + 1}"), member))
    return sheets


def _cell_text(cell, shared: list[str]):
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        node = cell.find(f"{_MAIN}is")
        return _text_of(node) if node is not None else None
    value = cell.find(f"{_MAIN}v")
    if value is None or value.text is None:
        return None
    raw = value.text
    if kind == "s":
        return shared[int(raw)]
    if kind == "b":
        return "TRUE" if raw.strip() == "1" else "FALSE"
    if kind in ("str", "e"):
        return raw
    try:
        return format_number(raw)
    except ValueError:
        return raw


def _sheet_rows(sheet: IO[bytes], shared: list[str]) -> Iterator[tuple[int, dict[int, str]]]:
    """The rows of a sheet one at a time: 0-based row index, and text by 0-based column.

    The sheet is read piece by piece and each row's nodes are let go once it is
    out, so memory does not grow with the number of rows.
    """
    open_nodes = []
    next_row = 0
    for event, node in ElementTree.iterparse(sheet, ("start", "end")):
        if event == "start":
            open_nodes.append(node)
            continue
        open_nodes.pop()
        if node.tag != f"{_MAIN}row":
            continue
        row_ref = node.get("r")
        row_index = int(row_ref) - 1 if row_ref else next_row
        next_row = row_index + 1
        cells = {}
        next_col = 0
        for cell in node.iter(f"{_MAIN}c"):
            ref = cell.get("r")
            match = _CELL_REF.match(ref) if ref else None
            col_index = _column_index(match.group(1)) if match else next_col
            next_col = col_index + 1
            text = _cell_text(cell, shared)
            if text is not None:
                cells[col_index] = text
        if open_nodes:
            open_nodes[-1].remove(node)
        yield row_index, cells


def _used_width(rows: Iterable[tuple[int, dict[int, str]]]) -> int:
    """The last used column of a sheet, counted from 1; 0 if all cells are blank."""
    width, filled = 0, False
    for _, cells in rows:
        width = max([width, *(column + 1 for column in cells)])
        filled = filled or any(text.strip() for text in cells.values())
    return width if filled else 0


#: What reading a damaged, truncated or encrypted archive or sheet may raise.
DAMAGED = (zipfile.BadZipFile, zlib.error, EOFError, RuntimeError, KeyError, IndexError, ElementTree.ParseError,
           ValueError, OSError)


def stream_sheets(content: bytes) -> Iterator[tuple[int, str, int, Iterator[tuple[int, list[str | None]]]]]:
    """Every non-empty sheet of a workbook as number, name, width and an iterator of its rows.

    A row is its 0-based index and its cells, as many as the sheet is wide; rows
    that the sheet leaves out do not appear. Each sheet is read twice, first for
    its width, so that only the shared texts of the workbook are held. A damaged
    sheet is left out. Raises :class:`UnreadableWorkbook` when the bytes cannot be opened.
    """
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        shared = _shared_strings(archive)
        targets = _sheet_targets(archive)
    except DAMAGED as exc:
        raise UnreadableWorkbook(str(exc)) from exc

    def padded(member: str, width: int) -> Iterator[tuple[int, list[str | None]]]:
        with archive.open(member) as sheet:
            for row_index, cells in _sheet_rows(sheet, shared):
                yield row_index, [cells.get(j) for j in range(width)]

    for sheet_no, (name, member) in enumerate(targets):
        try:
            with archive.open(member) as sheet:
                width = _used_width(_sheet_rows(sheet, shared))
        except DAMAGED:
            continue
        if width:
            yield sheet_no, name, width, padded(member, width)


def read_workbook(content: bytes) -> list[dict]:
    """Every non-empty sheet of a workbook as ``{sheet_no, sheet, width, rows}``, with ``None`` for rows left out."""
    sheets = []
    for sheet_no, name, width, rows in stream_sheets(content):
        present = dict(rows)
        dense = [present.get(r) for r in range(max(present) + 1)]
        sheets.append({"sheet_no": sheet_no, "sheet": name, "width": width, "rows": dense})
    return sheets


def workbook_json(content: bytes | None) -> str | None:
    """JSON of :func:`read_workbook`, or ``None`` when the workbook is unreadable."""
    if content is None:
        return None
    try:
        return json.dumps(read_workbook(content), ensure_ascii=False)
    except UnreadableWorkbook:
        return None
