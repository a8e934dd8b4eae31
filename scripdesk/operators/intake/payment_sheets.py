"""Parse decoded sheets into typed payment records for the current and legacy workbook layouts."""

from __future__ import annotations

from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    expr,
    lit,
    map_values,
    sort_array,
)

from scripdesk.functions.cells import parse_date_cell, parse_identifier_cell
from scripdesk.functions.columns import first_matching_label, alias_columns
from scripdesk.operators.intake.sheets import validate_sheets, extract_sheet_rows
from scripdesk.sources.schemas import MONEY

REQUIRED_COLUMNS = ("date", "divno", "sno")


@dataclass(frozen=True)
class LegacyHeaders:
    """Header names for the legacy payment layout. Matching ignores case but not whitespace."""

    shareholder: str = "shareholder"
    dividend: str = "div_no"
    date: str = "pay date"


def validate_payment_sheets(chunks: DataFrame) -> DataFrame:
    """Run ``validate_sheets`` and also require data rows and the payment columns. Add ``missing_columns``."""
    missing_cols = array_join(
        array_except(lit(list(REQUIRED_COLUMNS)), map_values("names")), ","
    )
    failure_conditions = {
        "missing_columns": expr("missing_columns <> ''"),
        "no_rows": expr("data_rows = 0"),
    }
    status = coalesce(
        expr("nullif(verdict, 'ok')"), first_matching_label(failure_conditions, "ok")
    )
    return (
        validate_sheets(chunks)
        .withColumn("missing_columns", missing_cols)
        .withColumn("verdict", status)
    )


def stage_payments(validated_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse valid payment sheets into typed rows. Type mismatches and missing columns produce nulls."""
    names = ["sno", "divno", "date", "matched", "amount"]
    rows, (sno, divno, date, matched, amount) = extract_sheet_rows(
        validated_df.filter("verdict = 'ok'"), names
    )
    parsed_cols = alias_columns(
        sno=parse_identifier_cell(sno),
        dividend_no=parse_identifier_cell(divno),
        pay_date=parse_date_cell(date),
        matched_flag=parse_identifier_cell(matched),
        amount=amount.number.try_cast(MONEY),
    )
    return rows.select(
        "workbook_id", "row_no", "register_id", *parsed_cols, *extra_cols
    )


def stage_legacy_payments(
    chunks: DataFrame, headers: LegacyHeaders = LegacyHeaders()
) -> DataFrame:
    """Parse sheets that contain each legacy header exactly once into typed rows, ignoring other headers."""
    names = [header.lower() for header in astuple(headers)]
    sheets = chunks.withColumn(
        "names",
        expr("transform_values(headers, (place, header) -> lower(header.text))"),
    )
    matched_headers = F.filter(map_values("names"), lambda name: name.isin(names))
    rows, (sno, divno, date) = extract_sheet_rows(
        sheets.filter(sort_array(matched_headers) == lit(sorted(names))), names
    )
    parsed_cols = alias_columns(
        sno=parse_identifier_cell(sno),
        dividend_no=parse_identifier_cell(divno),
        pay_date=parse_date_cell(date),
    )
    return rows.select(
        "workbook_id", "row_no", "register_id", "received_at", *parsed_cols
    )
