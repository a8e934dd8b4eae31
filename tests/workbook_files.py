"""A writer for small XLSX test files and a minimal reference reader used to verify the library."""

from __future__ import annotations

import html
import io
import re
import zipfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from string import ascii_uppercase

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


class DateCell(float):
    """A numeric cell with a date format."""


class RawCell(str):
    """Raw XML for a cell's type attribute and content, written verbatim."""


ERROR = RawCell(' t="e"><v>#N/A</v>')

# Maps each custom number format to whether it is a date format. Their cell style indexes start at 2.
IS_DATE_BY_FORMAT = {
    "dd/mm/yyyy": True,
    r"[$-409]d\-mmm\-yy;@": True,
    '0" days"': False,
    r"0\d": False,
    "[Red]0.00": False,
}

Grid = dict[int, dict[int, object]]


def make_workbook(
    sheets: Mapping[str, Sequence[Sequence]],
    *,
    shared: bool = True,
    properties: str = "",
) -> bytes:
    """Build an XLSX file from sheets in tab order, numbering the sheet files in reverse. None cells are omitted."""
    strings: list[str] = []

    def render_cell(value: object) -> str:
        if isinstance(value, RawCell):
            return value
        if isinstance(value, str):
            strings.append(f'<t xml:space="preserve">{html.escape(value)}</t>')
            return (
                f' t="s"><v>{len(strings) - 1}</v>'
                if shared
                else f' t="inlineStr"><is>{strings[-1]}</is>'
            )
        if isinstance(value, bool):
            return f' t="b"><v>{int(value)}</v>'
        return (
            f' s="1"><v>{float(value)}</v>'
            if isinstance(value, DateCell)
            else f"><v>{value}</v>"
        )

    def render_row(row_no: int, values: Sequence) -> str:
        letters = (
            first + second
            for first in ("", *ascii_uppercase)
            for second in ascii_uppercase
        )
        cells = (
            f'<c r="{letter}{row_no}"{render_cell(value)}</c>'
            for letter, value in zip(letters, values)
            if value is not None
        )
        return f'<row r="{row_no}">{"".join(cells)}</row>'

    parts, sheet_elements = {}, []
    relationships = [
        ("strings", "sharedStrings", "sharedStrings.xml"),
        ("looks", "styles", "/xl/styles.xml"),
    ]
    for index, (name, rows) in enumerate(sheets.items()):
        target = f"worksheets/sheet{len(sheets) - index}.xml"
        rows_xml = "".join(
            render_row(row_no, values) for row_no, values in enumerate(rows, 1)
        )
        parts[f"xl/{target}"] = (
            f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
        relationships.append((f"rId{index}", "worksheet", target))
        sheet_elements.append(
            f'<sheet name="{name}" sheetId="{index + 1}" r:id="rId{index}"/>'
        )
    relationships_xml = "".join(
        f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, rel_type, target in relationships
    )
    parts["xl/_rels/workbook.xml.rels"] = (
        f"<Relationships>{relationships_xml}</Relationships>"
    )
    parts["xl/workbook.xml"] = (
        f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">{properties}<sheets>{"".join(sheet_elements)}</sheets></workbook>'
    )
    parts["xl/sharedStrings.xml"] = (
        f'<sst xmlns="{SPREADSHEET_NS}">{"".join(f"<si>{text}</si>" for text in strings)}</sst>'
    )
    formats = (
        f'<numFmt numFmtId="{format_id}" formatCode="{html.escape(code)}"/>'
        for format_id, code in enumerate(IS_DATE_BY_FORMAT, 164)
    )
    styles = (
        f'<xf numFmtId="{format_id}"/>'
        for format_id in (0, 14, *range(164, 164 + len(IS_DATE_BY_FORMAT)))
    )
    styles_xml = (
        f"<numFmts>{''.join(formats)}</numFmts><cellXfs>{''.join(styles)}</cellXfs>"
    )
    parts["xl/styles.xml"] = (
        f'<styleSheet xmlns="{SPREADSHEET_NS}">{styles_xml}</styleSheet>'
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        for name, text in parts.items():
            package.writestr(zipfile.ZipInfo(name), text)
    return buffer.getvalue()


def read_sheet(
    content: bytes | None, preferred_sheet: str | None = None
) -> tuple[str, Grid] | None:
    """Return the preferred sheet's name and non-empty cells by row and column, falling back to the first sheet."""
    if not content or not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    package = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: package.read(name).decode() for name in package.namelist()}
    sheet_rel_ids = dict(
        re.findall(r'<sheet name="(.*?)".*?r:id="(.*?)"', parts["xl/workbook.xml"])
    )
    targets = dict(
        re.findall(r'Id="(.*?)".*?Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"])
    )
    name = (
        preferred_sheet
        if preferred_sheet in sheet_rel_ids
        else next(iter(sheet_rel_ids))
    )

    def extract_text(markup: str) -> str:
        return html.unescape(re.sub("<.*?>", "", markup))

    shared_strings = [
        extract_text(item)
        for item in re.findall(
            "<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.DOTALL
        )
    ]
    parsers = {
        't="s"': lambda text: shared_strings[int(text)],
        't="inlineStr"': str,
        't="b"': "1".__eq__,
        's="1"': DateCell,
        "": float,
    }
    grid: Grid = {}
    for letter, row_no, attributes, markup in re.findall(
        r'<c r="([A-Z])(\d+)" ?(.*?)>(.*?)</c>',
        parts["xl/" + targets[sheet_rel_ids[name]]],
        re.DOTALL,
    ):
        if (
            attributes in parsers
            and extract_text(markup)
            and (value := parsers[attributes](extract_text(markup))) != ""
        ):
            grid.setdefault(int(row_no), {})[ord(letter) - 65] = value
    return name, grid


def get_column_names(grid: Grid) -> dict[int, str | None]:
    """Return the normalised name of each non-empty column, or None if its header is not a string."""
    headers = {
        column: grid.get(1, {}).get(column, f"Unnamed: {column}")
        for cells in grid.values()
        for column in cells
    }
    return {
        column: (
            header.strip().replace(" ", "").lower() if isinstance(header, str) else None
        )
        for column, header in headers.items()
    }


def has_invalid_header(column_names: Mapping[int, str | None]) -> bool:
    return None in column_names.values() or len(set(column_names.values())) < len(
        column_names
    )


def data_rows(grid: Grid, column_names: Mapping[int, object]) -> dict[int, dict]:
    """Return the rows below the header, with cells keyed by column name."""
    return {
        row_no: {column_names.get(column): value for column, value in cells.items()}
        for row_no, cells in grid.items()
        if row_no > 1
    }


def parse_integer(value: object) -> int | None:
    if isinstance(value, float):
        return int(value) if 0 <= value < 1e18 and value.is_integer() else None
    match = (
        re.fullmatch(r" *([0-9]{1,18})(\.0+)? *", value)
        if isinstance(value, str)
        else None
    )
    return int(match[1]) if match else None


def pay_date(value: object) -> date | None:
    if isinstance(value, float):
        return (
            date(1899, 12, 30) + timedelta(int(value))
            if 61 <= value <= 2958465
            else None
        )
    try:
        return (
            date.fromisoformat(value)
            if isinstance(value, str) and re.fullmatch(r"\d{4}-\d\d-\d\d", value)
            else None
        )
    except ValueError:
        return None


def staged_payments(workbooks: Iterable[Mapping]) -> Iterator[tuple]:
    """Yield the payment staging rows for the given workbooks."""
    for workbook in workbooks:
        _, grid = read_sheet(workbook["content"], "Payments") or (None, {})
        column_names = get_column_names(grid)
        if has_invalid_header(column_names) or not {"sno", "divno", "date"} <= set(
            column_names.values()
        ):
            continue
        for row_no, cells in data_rows(grid, column_names).items():
            amount = cells.get("amount")
            is_valid_amount = isinstance(amount, float) and abs(amount) < 1e12 - 0.005
            rounded_amount = (
                Decimal(str(float(amount))).quantize(Decimal("0.01"), ROUND_HALF_UP)
                if is_valid_amount
                else None
            )
            shareholder_no, dividend_no, matched_flag = (
                parse_integer(cells.get(name)) for name in ("sno", "divno", "matched")
            )
            yield workbook["workbook_id"], row_no, workbook[
                "register_id"
            ], shareholder_no, dividend_no, pay_date(
                cells.get("date")
            ), matched_flag, rounded_amount
