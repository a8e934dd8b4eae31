"""Type conversions for spreadsheet cells. A cell is a struct of ``text``, ``number``, ``bool`` and ``is_date``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_add,
    floor,
    lit,
    rint,
    timestamp_add,
    when,
)

from scripdesk.functions.numbers import nearest_integer, parse_whole_number
from scripdesk.functions.times import parse_date, parse_timestamp, timestamp_literal

# Excel stores dates as serial numbers: days since this epoch.
EXCEL_EPOCH = datetime(1899, 12, 30)

# Serial numbers for 1900-03-01 and 9999-12-31. Earlier dates are affected by Excel's 1900 leap year bug.
FIRST_DAY, LAST_DAY = 61, 2958465


def parse_integer_cell(cell: Column) -> Column:
    """Return a numeric cell's value if it is an integer that fits in 64 bits."""
    return when(cell.number == rint(cell.number), nearest_integer(cell.number))


def parse_identifier_cell(cell: Column) -> Column:
    """Parse an unsigned integer of up to 18 digits from a numeric or text cell."""
    number = parse_integer_cell(cell)
    return when(number.between(0, 10**18 - 1), number).otherwise(
        parse_whole_number(cell.text)
    )


def parse_date_cell(cell: Column) -> Column:
    """Parse a date from an Excel serial number, dropping the time fraction, or from ``yyyy-MM-dd`` text."""
    date_from_serial = date_add(lit(EXCEL_EPOCH.date()), cell.number.try_cast("int"))
    return when(cell.number.between(FIRST_DAY, LAST_DAY), date_from_serial).otherwise(
        parse_date(cell.text)
    )


def parse_timestamp_cell(cell: Column) -> Column:
    """Convert an Excel serial number to a timestamp, rounded to the second. Time-only values use the epoch date."""
    seconds = when(
        floor(cell.number).between(0, LAST_DAY), nearest_integer(cell.number * 86400)
    )
    return timestamp_add("SECOND", seconds, timestamp_literal(EXCEL_EPOCH))


def format_cell_as_text(cell: Column) -> Column:
    """Format any cell as a string, rendering dates and integers as they appear on the sheet."""
    fallbacks = (
        cell.bool,
        when(cell.is_date, parse_timestamp_cell(cell)),
        parse_integer_cell(cell),
        cell.number,
    )
    return coalesce(cell.text, *(value.cast("string") for value in fallbacks))


def cell_as(cell: Column, column_type: str) -> Column:
    """Cast a cell to ``column_type``, even if it was entered as text. Return null if the cast fails."""
    match column_type.partition("(")[0]:
        case "string":
            return format_cell_as_text(cell)
        case "boolean":
            return coalesce(cell.bool, cell.text.try_cast("boolean"))
        case "date":
            return parse_date_cell(cell)
        case "timestamp" | "timestamp_ntz":
            return coalesce(
                parse_timestamp_cell(cell),
                parse_timestamp(cell.text),
                parse_date(cell.text),
            )
        case "bigint":
            return coalesce(parse_integer_cell(cell), parse_whole_number(cell.text))
        case "double" | "decimal":
            return coalesce(
                cell.number.try_cast(column_type), cell.text.try_cast(column_type)
            )
    raise ValueError(f"A sheet's column cannot have the type {column_type}.")
