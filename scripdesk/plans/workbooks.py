"""Jobs that load spreadsheets and reconcile the payments listed in them.

Workbooks that fail to load are reported with a reason in ``rejected_workbooks`` and do not block the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scripdesk.defaults import METHOD_CODE, PAYMENT_SHEET
from scripdesk.operators.dividends import updates
from scripdesk.operators.dividends.batches import match_last_workbook
from scripdesk.operators.dividends.matching import PaymentColumns, with_match_key
from scripdesk.operators.dividends.updates import (
    DATE_AND_METHOD,
    LEDGER_COLUMNS,
    UpdatePolicy,
)
from scripdesk.operators.intake import payment_sheets, sheets
from scripdesk.operators.intake.payment_sheets import (
    LegacyHeaders,
    validate_payment_sheets,
)
from scripdesk.plans import outputs
from scripdesk.sources.store import Release, Store
from scripdesk.sources.tables import Source, read_table, read_tables
from scripdesk.sources.xlsx import decode_sheets

RAW_COLUMN = ("workbook_id", "column_no", "column_name")
STAGED_COLUMNS = PaymentColumns(dividend="dividend_no")
PAYMENT_TYPES = (
    "sno bigint, divno bigint, date date, amount decimal(14, 2), matched bigint"
)


def workbook_import(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    sheet: str | None = None,
) -> DataFrame:
    """Load the first or a named sheet of every workbook into ``workbook_cells``, with normalised column names."""
    chunks = decode_sheets(read_table(spark, source, "workbooks"), sheet)
    store = Store(spark, output)
    with store.release() as release:
        validated_df = release.cache(sheets.validate_sheets(chunks))
        release.replace("workbook_cells", sheets.extract_named_cells(validated_df))
        release.report_errors(
            "rejected_workbooks", sheets.rejected_workbooks(validated_df)
        )
    return store.read("workbook_cells").drop("is_date")


def workbook_table_load(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    sheet: str | None = None,
    table: str = "workbook_rows",
    types: str = "",
) -> DataFrame:
    """Load the workbooks into a single table with normalised, typed columns, ready for export to a database.

    Each header becomes a column. ``types`` is a partial DDL schema, e.g. ``sno bigint, date date``; other columns use
    their most common cell type. Cells that cannot be cast become null and are reported in ``misfit_cells``.
    """
    return _load_table(
        Store(spark, output),
        read_table(spark, source, "workbooks"),
        sheet,
        table,
        types,
    )


def bank_workbook_load(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    types: str = PAYMENT_TYPES,
) -> DataFrame:
    """Load the workbooks returned by paying banks into ``bank_rows``, including any bank-specific columns."""
    return _load_table(
        Store(spark, output),
        read_table(spark, source, "bank_workbooks"),
        None,
        "bank_rows",
        types,
    )


def workbook_import_raw_headers(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    sheet: str | None = None,
) -> DataFrame:
    """Load workbooks into ``workbook_values`` with their raw headers, and return each column's inferred type."""
    store = Store(spark, output)
    with store.release() as release:
        chunks = release.cache(
            decode_sheets(read_table(spark, source, "workbooks"), sheet)
        )
        cells = sheets.extract_raw_cells(chunks)
        release.replace(
            "workbook_columns", sheets.infer_column_types(cells, RAW_COLUMN)
        )
        release.replace("workbook_values", cells.filter("row_no > 1"))
        release.report_errors(
            "rejected_workbooks", sheets.find_unreadable_workbooks(chunks)
        )
    return store.read("workbook_columns")


def workbook_validation(
    spark: SparkSession, source: Source, *, sheet: str = PAYMENT_SHEET
) -> DataFrame:
    """Validate each payment workbook before loading and report whether it can be staged."""
    chunks = decode_sheets(read_table(spark, source, "workbooks"), sheet, or_first=True)
    validation_results = sheets.verdicts(validate_payment_sheets(chunks))
    return validation_results.select(
        "workbook_id", "verdict", "sheet_name", "data_rows", "missing_columns"
    )


def payment_workbook_staging(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    sheet: str = PAYMENT_SHEET,
) -> DataFrame:
    """Load each payment workbook's named sheet, or its first as a fallback, into a typed ``staged_payments`` table."""
    with Store(spark, output).release() as release:
        return _stage_payment_workbooks(
            release, read_table(spark, source, "workbooks"), sheet
        )


def workbook_to_reconciliation(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    sheet: str = PAYMENT_SHEET,
    policy: UpdatePolicy = UpdatePolicy(),
) -> DataFrame:
    """Run the end-to-end dividend pipeline: stage workbooks, preview, reconcile and export unreconciled payments.

    All outputs are published atomically. Returns the matched ledger rows.
    """
    files, registers = read_tables(spark, source, "workbooks", "registers")
    ledger = read_table(spark, source, "dividend_ledger", keep_unknown=True)
    with Store(spark, output).release() as release:
        payments = _stage_payment_workbooks(release, files, sheet)
        keyed_payments = with_match_key(payments, STAGED_COLUMNS)
        outputs.write_preview(release, payments, keyed_payments, ledger)
        ledger_numbers = outputs.write_outcomes(
            release, payments, ledger, STAGED_COLUMNS
        )
        updated_df = outputs.write_ledger_update(
            release, keyed_payments, ledger, ledger_numbers, registers, policy
        )
        unreconciled_payments = outputs.write_flagged_payments(
            release, payments, keyed_payments, updated_df
        )
        release.export("leftover_reports", unreconciled_payments, ["register_id"])
    return updated_df


def workbook_import_and_apply(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    ledger_no: int = 81,
    headers: LegacyHeaders = LegacyHeaders(),
    method_code: int = METHOD_CODE,
) -> DataFrame:
    """Load legacy-format workbooks, apply their payments to a single ledger and return that ledger.

    Each matched row is updated with the method code and the date from its most recently received workbook. Paid flags
    and all other ledgers are left unchanged.
    """
    files = read_table(spark, source, "workbooks")
    ledger = read_table(spark, source, "dividend_ledger", keep_unknown=True)
    policy = UpdatePolicy(method_code, DATE_AND_METHOD, spare_registers=False)
    with Store(spark, output).release() as release:
        chunks = release.cache(decode_sheets(files))
        release.replace(
            "staged_payments", payment_sheets.stage_legacy_payments(chunks, headers)
        )
        release.report_errors(
            "rejected_workbooks", sheets.find_unreadable_workbooks(chunks)
        )

        keyed_payments = with_match_key(release.read("staged_payments"), STAGED_COLUMNS)
        matched_df = match_last_workbook(
            outputs.read_ledgers_for_update(ledger, [ledger_no]), keyed_payments
        )
        updated_df = release.share(updates.apply_payments(matched_df, None, policy))
        outputs.write_ledgers(release, ledger, [ledger_no], updated_df)
        release.replace("update_counts", updates.count_updates(updated_df))
        release.replace(
            "applied_ledger", updated_df.select(*LEDGER_COLUMNS, "workbook_id")
        )
        return release.read("applied_ledger")


def _load_table(
    store: Store, files: DataFrame, sheet: str | None, table: str, declared_types: str
) -> DataFrame:
    with store.release() as release:
        validated_df = release.cache(
            sheets.validate_sheets(decode_sheets(files, sheet, custom_dates=True))
        )
        column_types = sheets.resolve_column_types(validated_df, declared_types)
        release.replace(table, sheets.sheets_to_table(validated_df, column_types))
        release.report_errors(
            "misfit_cells", sheets.misfit_cells(validated_df, column_types)
        )
        release.report_errors(
            "rejected_workbooks", sheets.rejected_workbooks(validated_df)
        )
    return store.read(table)


def _stage_payment_workbooks(
    release: Release, files: DataFrame, sheet: str
) -> DataFrame:
    validated_df = release.cache(
        validate_payment_sheets(decode_sheets(files, sheet, or_first=True))
    )
    release.replace("staged_payments", payment_sheets.stage_payments(validated_df))
    release.report_errors("rejected_workbooks", sheets.rejected_workbooks(validated_df))
    return release.read("staged_payments")
