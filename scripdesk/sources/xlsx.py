"""Parsing of cell values from binary XLSX content."""

from __future__ import annotations

import io
import itertools
import math
import posixpath
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from lzma import LZMAError
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from zipfile import BadZipFile, ZipFile

from pyspark.sql import DataFrame

from scripdesk.functions.cells import EXCEL_EPOCH
from scripdesk.sources.decoding import decode_files

CELL_SCHEMA = "STRUCT<text: STRING, number: DOUBLE, bool: BOOLEAN, is_date: BOOLEAN>"
CHUNK_SCHEMA = (
    f"fault STRING, sheet_name STRING, piece_no INT, data_rows BIGINT, headers MAP<INT, {CELL_SCHEMA}>, "
    f"rows ARRAY<STRUCT<row_no: INT, cells: MAP<INT, {CELL_SCHEMA}>>>"
)
ROWS_PER_CHUNK = 1000

# A sheet is fully scanned before any chunk is emitted. Sheets over this limit are parsed again instead of buffered.
MAX_BUFFERED_ROWS = 50_000

# IDs of the built-in date and time number formats.
DATE_FORMAT_IDS = range(14, 23)

# Parts of a custom number format to ignore when detecting dates: quoted, escaped and padding text, and colours,
# conditions and locales in brackets.
FORMAT_LITERALS = r'"[^"]*"|[\\_*].|\[(?![hms]+\])[^\]]*\]'

# Offset for workbooks that use the 1904 date system.
EPOCH_1904_OFFSET_DAYS = 1462

# Exceptions that the ZIP and XML readers raise for corrupt, encrypted or non-XLSX files.
CORRUPT_FILE_ERRORS = (
    BadZipFile,
    zlib.error,
    LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    SyntaxError,
    LookupError,
    ValueError,
)


def decode_sheets(
    workbooks: DataFrame,
    sheet: str | None = None,
    *,
    or_first: bool = False,
    custom_dates: bool = False,
) -> DataFrame:
    """Decode one sheet of each workbook into chunks of rows: the named sheet, or by default the first in tab order.

    If the named sheet is missing, ``fault`` is ``missing_sheet``, unless ``or_first`` enables a fallback to the first
    sheet. If the workbook cannot be opened, ``fault`` is ``unreadable``. Every workbook yields at least chunk 0.

    Cells are keyed by zero-based column index. Error cells, empty strings and empty rows are skipped. ``headers``
    contains sheet row 1, with a null for each column that has values but no header. ``is_date`` is set for numbers
    with a built-in date format or, if ``custom_dates`` is set, a custom one such as ``dd/mm/yyyy``.
    """
    options = {
        "sheet": sheet,
        "or_first": or_first or sheet is None,
        "custom_dates": custom_dates,
    }
    return decode_files(workbooks, _pieces, CHUNK_SCHEMA, **options)


def _pieces(
    content: bytes | None, sheet: str | None, or_first: bool, custom_dates: bool
) -> Iterator[tuple]:
    header_row, columns, buffered_rows, row_count = {}, set(), [], 0
    try:
        workbook = _Workbook(content or b"", custom_dates)
        if sheet not in workbook.sheets and not or_first:
            yield "missing_sheet", None, 0, None, None, None
            return
        sheet_name = sheet if sheet in workbook.sheets else list(workbook.sheets)[0]
        for row_no, cells in workbook.rows(sheet_name):
            columns.update(cells)
            if row_no == 1:
                header_row = cells
            elif (row_count := row_count + 1) <= MAX_BUFFERED_ROWS:
                buffered_rows.append((row_no, cells))
    except CORRUPT_FILE_ERRORS:
        yield "unreadable", None, 0, None, None, None
        return

    headers = [(column, header_row.get(column)) for column in sorted(columns)]
    rows = (
        buffered_rows if row_count <= MAX_BUFFERED_ROWS else workbook.rows(sheet_name)
    )
    records = ((row_no, list(cells.items())) for row_no, cells in rows if row_no != 1)
    for chunk_no, chunk in enumerate(
        itertools.batched(records, ROWS_PER_CHUNK) if row_count else [()]
    ):
        yield None, sheet_name, chunk_no, row_count, headers, chunk


class _Workbook:
    """A minimal XLSX reader that parses only the package parts needed for cell values."""

    def __init__(self, content: bytes, custom_dates: bool) -> None:
        self.package = ZipFile(io.BytesIO(content))
        part_paths = {}
        for rel in self._parse("xl/_rels/workbook.xml.rels"):
            path = posixpath.normpath(
                posixpath.join("/xl", rel.attrib["Target"])
            ).lstrip("/")
            part_paths[rel.attrib["Id"]] = part_paths[
                posixpath.basename(rel.attrib["Type"])
            ] = path
        workbook = self._parse("xl/workbook.xml")
        self.sheets = {
            sheet.attrib["name"]: part_paths[rel_id]
            for sheet in workbook.iterfind("{*}sheets/{*}sheet")
            for attribute, rel_id in sheet.items()
            if attribute.endswith("}id")
        }
        self.strings = [
            _extract_text(item) for item in self._parse(part_paths.get("sharedStrings"))
        ]
        styles, date_format_ids = self._parse(part_paths.get("styles")), set(
            DATE_FORMAT_IDS
        )
        if custom_dates:
            date_format_ids |= {
                int(fmt.attrib["numFmtId"])
                for fmt in styles.iterfind("{*}numFmts/{*}numFmt")
                if _is_date_format(fmt)
            }
        format_ids = [
            int(style.get("numFmtId", 0))
            for style in styles.iterfind("{*}cellXfs/{*}xf")
        ]
        self.date_styles = {
            str(index)
            for index, format_id in enumerate(format_ids)
            if format_id in date_format_ids
        }
        uses_1904_epoch = any(
            props.get("date1904") in ("1", "true")
            for props in workbook.iterfind("{*}workbookPr")
        )
        self.date_shift = EPOCH_1904_OFFSET_DAYS if uses_1904_epoch else 0

    def rows(self, sheet: str) -> Iterator[tuple[int, dict[int, tuple]]]:
        """Yield the non-empty rows of a sheet. A row or cell without an explicit reference follows the previous one."""
        row_no = 0
        for _, row in ElementTree.iterparse(self.package.open(self.sheets[sheet])):
            if not row.tag.endswith("}row"):
                continue
            row_no, column, cells = int(row.get("r", row_no + 1)), -1, {}
            value_tag = row.tag.removesuffix("row") + "v"
            for cell in row:
                column = (
                    _parse_column_index(cell.get("r")) if cell.get("r") else column + 1
                )
                if value := self._value(cell, cell.findtext(value_tag)):
                    cells[column] = value
            row.clear()
            if not all(0 <= index < 2**31 - 1 for index in (row_no - 1, *cells)):
                raise ValueError("A cell lies outside the sheet.")
            if cells:
                yield row_no, cells

    def _value(self, cell: Element, raw_value: str | None) -> tuple | None:
        cell_type = cell.get("t", "n")
        if cell_type in ("s", "str", "inlineStr"):
            text = (
                _extract_text(cell.find("{*}is"))
                if cell_type == "inlineStr"
                else raw_value
            )
            text = self.strings[int(text)] if cell_type == "s" and text else text
            return (text, None, None, False) if text else None
        if cell_type == "e" or not raw_value:
            return None
        if cell_type == "b":
            return None, None, raw_value in ("1", "true"), False
        if cell_type == "d":
            timestamp = datetime.fromisoformat(raw_value).replace(tzinfo=None)
            return None, (timestamp - EXCEL_EPOCH) / timedelta(days=1), None, True
        is_date = cell.get("s", "0") in self.date_styles
        number = float(raw_value) + self.date_shift * is_date
        return (None, number, None, is_date) if math.isfinite(number) else None

    def _parse(self, part_path: str | None) -> Element:
        return (
            ElementTree.fromstring(self.package.read(part_path))
            if part_path
            else Element("absent")
        )


def _is_date_format(number_format: Element) -> bool:
    code = re.sub(FORMAT_LITERALS, "", number_format.get("formatCode", "").lower())
    return any(letter in code for letter in "ymdhs")


def _extract_text(item: Element | None) -> str:
    """Return a string item's plain text or concatenated rich text runs, excluding phonetic hints."""
    text_nodes = (
        [] if item is None else item.findall("{*}t") or item.findall("{*}r/{*}t")
    )
    return "".join(node.text or "" for node in text_nodes)


def _parse_column_index(cell_ref: str) -> int:
    column_no = 0
    for letter in cell_ref.rstrip("0123456789"):
        column_no = column_no * 26 + ord(letter) - ord("A") + 1
    return column_no - 1
