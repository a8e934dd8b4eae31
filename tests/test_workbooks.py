"""Test the workbook jobs against a plain Python reference implementation that reads the same files."""

from __future__ import annotations

import io
import random
import zipfile
from collections import defaultdict
from datetime import date, datetime

import pytest

from scripdesk.plans import workbooks
from scripdesk.sources.file_drops import read_workbook_files
from scripdesk.sources.store import Store
from scripdesk.sources.tables import Inputs
from scripdesk.sources.xlsx import MAX_BUFFERED_ROWS
from tests import workbook_files as plain
from tests.samples import january, make_workbook_row
from tests.support import (
    get_data_folder,
    sort_rows,
    make_inputs,
    read_report_rows,
    read_table_rows,
    collect_sorted_tuples,
)
from tests.workbook_files import DateCell, RawCell, make_workbook


@pytest.fixture(params=["ordinary", "awkward", "empty"])
def folder(request, folders) -> str:
    return (
        get_data_folder("sf0.01")
        if request.param == "ordinary"
        else folders[request.param]
    )


def sheets(folder: str, preferred_sheet: str | None = None):
    for file in read_table_rows(folder, "workbooks"):
        yield file, *(plain.read_sheet(file["content"], preferred_sheet) or (None, {}))


def get_latest_date(dates: list[date | None]) -> date | None:
    return max(filter(None, dates), default=None)


def test_import(spark, folder, output):
    expected_cells, expected_rejections = [], []
    for file, sheet_name, grid in sheets(folder):
        column_names = plain.get_column_names(grid)
        if sheet_name is None or plain.has_invalid_header(column_names):
            expected_rejections.append(
                (file["workbook_id"], "bad_header" if sheet_name else "unreadable")
            )
            continue
        for row_no, values in plain.data_rows(grid, column_names).items():
            for column, value in values.items():
                expected_cells.append(
                    (
                        file["workbook_id"],
                        row_no,
                        column,
                        *(
                            value if isinstance(value, value_type) else None
                            for value_type in (str, float, bool)
                        ),
                    )
                )
    assert collect_sorted_tuples(
        workbooks.workbook_import(spark, folder, output)
    ) == sort_rows(expected_cells)
    assert collect_sorted_tuples(
        Store(spark, output).read("rejected_workbooks"), "workbook_id", "reason"
    ) == sort_rows(expected_rejections)


def test_import_with_raw_headers(spark, folder, output):
    type_checks = {
        "empty": lambda value: False,
        "boolean": lambda value: isinstance(value, bool),
        "timestamp": lambda value: isinstance(value, DateCell),
        "bigint": lambda value: isinstance(value, float)
        and value.is_integer()
        and -(2**63) <= value < 2**63,
        "double": lambda value: isinstance(value, float),
        "string": lambda value: True,
    }
    expected_columns = []
    for file, _, grid in sheets(folder):
        for column in plain.get_column_names(grid):
            header = grid.get(1, {}).get(column)
            values = [
                cells[column]
                for row_no, cells in grid.items()
                if row_no > 1 and column in cells
            ]
            inferred_type = next(
                dtype for dtype, check in type_checks.items() if all(map(check, values))
            )
            expected_columns.append(
                (
                    file["workbook_id"],
                    column,
                    header if isinstance(header, str) else f"Unnamed: {column}",
                    len(values),
                    inferred_type,
                )
            )
    assert collect_sorted_tuples(
        workbooks.workbook_import_raw_headers(spark, folder, output)
    ) == sort_rows(expected_columns)
    assert Store(spark, output).read("workbook_values").count() == sum(
        column[3] for column in expected_columns
    )


def test_validation(spark, folder):
    expected = []
    for file, sheet_name, grid in sheets(folder, "Payments"):
        column_names, row_count = plain.get_column_names(grid), len(grid.keys() - {1})
        missing_columns = ",".join(
            column
            for column in ("date", "divno", "sno")
            if column not in column_names.values()
        )
        status = (
            "bad_header"
            if plain.has_invalid_header(column_names)
            else (
                "missing_columns"
                if missing_columns
                else "ok" if row_count else "no_rows"
            )
        )
        expected.append(
            (
                file["workbook_id"],
                *(
                    (status, sheet_name, row_count, missing_columns)
                    if sheet_name
                    else ("unreadable", None, None, None)
                ),
            )
        )
    assert collect_sorted_tuples(
        workbooks.workbook_validation(spark, folder)
    ) == sort_rows(expected)


def test_staging(spark, folder):
    expected = plain.staged_payments(read_table_rows(folder, "workbooks"))
    assert collect_sorted_tuples(
        workbooks.payment_workbook_staging(spark, folder)
    ) == sort_rows(expected)


def test_reconciliation(spark, folder, output):
    dates_by_key = defaultdict(list)
    for _, _, register_id, sno, dividend_no, pay_date, _, _ in plain.staged_payments(
        read_table_rows(folder, "workbooks")
    ):
        dates_by_key[register_id, sno, dividend_no].append(pay_date)
    requested_ledgers = {
        (register_id, dividend_no) for register_id, _, dividend_no in dates_by_key
    }
    keep_method_register_ids = {
        register["register_id"]
        for register in read_table_rows(folder, "registers")
        if register["keeps_method"]
    }
    expected = []
    for row in read_table_rows(folder, "dividend_ledger"):
        key = (row["register_id"], row["shareholder_no"], row["dividend_no"])
        if (
            key in dates_by_key
            and None not in key
            and (row["register_id"], row["ledger_no"]) in requested_ledgers
        ):
            method_code = (
                row["method_code"]
                if row["register_id"] in keep_method_register_ids
                else 35
            )
            expected.append(
                (
                    *{
                        **row,
                        "payment_date": get_latest_date(dates_by_key[key]),
                        "method_code": method_code,
                        "paid": 1,
                    }.values(),
                    len(dates_by_key[key]),
                )
            )
    assert collect_sorted_tuples(
        workbooks.workbook_to_reconciliation(spark, folder, output)
    ) == sort_rows(expected)

    store = Store(spark, output)
    assert {
        "staged_payments",
        "rejected_workbooks",
        "preview_report",
        "dividend_ledger",
    } <= set(store.names())
    assert store.read("payments").count() == sum(map(len, dates_by_key.values()))
    assert (
        len(read_report_rows(store.path("leftover_reports")))
        == store.read("payments").filter("matched_flag IS NULL").count()
    )


def test_import_and_apply(spark, folder, output):
    latest_updates = {}
    for file, _, grid in sorted(
        sheets(folder),
        key=lambda sheet: (sheet[0]["received_at"], sheet[0]["workbook_id"]),
    ):
        column_names = {
            column: str(header).lower() for column, header in grid.get(1, {}).items()
        }
        if all(
            list(column_names.values()).count(header) == 1
            for header in ("shareholder", "div_no", "pay date")
        ):
            dates_by_key = defaultdict(list)
            for cells in plain.data_rows(grid, column_names).values():
                key = (
                    file["register_id"],
                    plain.parse_integer(cells.get("shareholder")),
                    plain.parse_integer(cells.get("div_no")),
                )
                dates_by_key[key].append(plain.pay_date(cells.get("pay date")))
            changes = {"method_code": 35, "workbook_id": file["workbook_id"]}
            latest_updates.update(
                {
                    key: {**changes, "payment_date": get_latest_date(dates)}
                    for key, dates in dates_by_key.items()
                    if None not in key
                }
            )
    ledger = read_table_rows(folder, "dividend_ledger")
    expected = [
        tuple(
            {
                **row,
                "workbook_id": None,
                **latest_updates.get(
                    (row["register_id"], row["shareholder_no"], row["dividend_no"]), {}
                ),
            }.values()
        )
        for row in ledger
        if row["ledger_no"] == 81
    ]
    assert collect_sorted_tuples(
        workbooks.workbook_import_and_apply(spark, folder, output)
    ) == sort_rows(expected)

    store = Store(spark, output)
    updated_count = sum(row[-1] is not None for row in expected)
    assert updated_count > 0 or not ledger
    assert store.read("dividend_ledger").count() == len(ledger)
    assert collect_sorted_tuples(
        store.read("update_counts").filter("row_level = 'total'"), "rows_updated"
    ) == [(updated_count,)]


def filled_cells(wide_df, store: Store) -> list[tuple]:
    """Return sorted (workbook, row, column) coordinates of non-null values and cells listed in ``misfit_cells``."""
    coordinates = [
        (row["workbook_id"], row["row_no"], column_name.removesuffix("_"))
        for row in wide_df.toArrow().to_pylist()
        for column_name, value in list(row.items())[2:]
        if value is not None
    ]
    return sorted(
        coordinates
        + collect_sorted_tuples(
            store.read("misfit_cells"), "workbook_id", "row_no", "column_name"
        )
    )


def test_table_load_preserves_all_cells(spark, folder, output):
    wide_df = workbooks.workbook_table_load(
        spark, folder, output, types="sno bigint, date date, amount decimal(14,2)"
    )
    assert {("sno", "bigint"), ("date", "date"), ("amount", "decimal(14,2)")} <= set(
        wide_df.dtypes
    )
    expected_cells = collect_sorted_tuples(
        workbooks.workbook_import(spark, folder), "workbook_id", "row_no", "column_name"
    )
    assert filled_cells(wide_df, Store(spark, output)) == expected_cells


def test_bank_workbook_load_types_columns_and_preserves_all_cells(spark, output):
    folder = get_data_folder("sf0.01")
    wide_df = workbooks.bank_workbook_load(spark, folder, output)
    assert {
        ("valuedate", "timestamp_ntz"),
        ("daysheld", "bigint"),
        ("matched", "bigint"),
    } <= set(wide_df.dtypes)
    files_df = spark.read.parquet(f"{folder}/bank_workbooks.parquet").selectExpr(
        "*", "1 AS register_id"
    )
    cells_df = workbooks.workbook_import(spark, Inputs(tables={"workbooks": files_df}))
    assert filled_cells(wide_df, Store(spark, output)) == collect_sorted_tuples(
        cells_df, "workbook_id", "row_no", "column_name"
    )


def test_table_load_creates_column_per_header_and_detects_custom_date_formats(spark):
    styled_cells = [
        RawCell(f' s="{style}"><v>45664</v>')
        for style, _ in enumerate(plain.IS_DATE_BY_FORMAT, 2)
    ]
    rows = [
        [*(f"c{index:03}" for index in range(300)), "Matched"],
        [*styled_cells, *range(300 - len(styled_cells))],
    ]
    wide_df = workbooks.workbook_table_load(
        spark,
        make_inputs(
            spark, workbooks=[make_workbook_row(1, make_workbook({"a": rows}))]
        ),
    )
    styled_types = [
        "timestamp_ntz" if is_date else "bigint"
        for is_date in plain.IS_DATE_BY_FORMAT.values()
    ]
    assert [dtype for _, dtype in wide_df.dtypes[2:-1]] == [
        *styled_types,
        *["bigint"] * (300 - len(styled_cells)),
    ]
    assert collect_sorted_tuples(wide_df, "c000", "c002", "c299", "matched") == [
        (datetime(2025, 1, 7), 45664, 294, None)
    ]


def test_table_load_merges_schemas_and_infers_types(spark):
    first_sheet = [
        [" S No", "Date", "Amount", "Ref.", "Row_No"],
        [5, DateCell(45664.5), 1, 12345678, "mine"],
    ]
    second_sheet = [
        ["paid", "sno", "amount", "ref."],
        [True, 6, 2.5, DateCell(45664)],
        [None, None, None, "x"],
    ]
    files = [
        make_workbook_row(workbook_id, make_workbook({"Sheet1": rows}))
        for workbook_id, rows in enumerate([first_sheet, second_sheet])
    ]
    wide_df = workbooks.workbook_table_load(spark, make_inputs(spark, workbooks=files))
    expected_types = [
        "double",
        "timestamp_ntz",
        "boolean",
        "string",
        "string",
        "bigint",
    ]
    assert wide_df.dtypes[2:] == list(
        zip(["amount", "date", "paid", "ref.", "row_no_", "sno"], expected_types)
    )
    assert collect_sorted_tuples(wide_df) == [
        (0, 2, 1, datetime(2025, 1, 7, 12), None, "12345678", "mine", 5),
        (1, 2, 2.5, None, True, "2025-01-07 00:00:00", None, 6),
        (1, 3, None, None, None, "x", None, None),
    ]


def test_import_rejects_workbook_missing_requested_sheet(spark, output):
    files = [
        make_workbook_row(1, make_workbook({"A": [["x"], [1]], "B": [["y"], [2]]})),
        make_workbook_row(2, make_workbook({"A": [["x"], [3]]})),
    ]
    assert collect_sorted_tuples(
        workbooks.workbook_import(
            spark, make_inputs(spark, workbooks=files), output, sheet="B"
        )
    ) == [(1, 2, "y", None, 2, None)]
    assert collect_sorted_tuples(
        Store(spark, output).read("rejected_workbooks"), "workbook_id", "reason"
    ) == [(2, "missing_sheet")]


def test_import_parses_rich_text_formulas_dates_and_sparse_cells(spark):
    rich_text = RawCell(
        ' t="inlineStr"><is><r><t>bold</t></r><r><t> plain</t></r><rPh><t>hint</t></rPh></is>'
    )
    formula = RawCell(' t="str"><f>A1</f><v>result</v>')
    rows = [
        ["a", "b", "c", "d"],
        [
            rich_text,
            formula,
            RawCell(' t="d"><v>2025-01-07T12:00:00Z</v>'),
            DateCell(0),
            *[None] * 23,
            "far",
        ],
    ]
    content = make_workbook({"Sheet1": rows}, properties='<workbookPr date1904="1"/>')
    cells_df = workbooks.workbook_import(
        spark, make_inputs(spark, workbooks=[make_workbook_row(1, content)])
    )
    assert collect_sorted_tuples(
        cells_df, "column_name", "text_value", "number_value"
    ) == [
        ("a", "bold plain", None),
        ("b", "result", None),
        ("c", None, 45664.5),
        ("d", None, 1462),
        ("unnamed:27", "far", None),
    ]


def test_sheet_exceeding_row_buffer_loads_fully_from_directory(spark, tmp_path):
    row_count = MAX_BUFFERED_ROWS + 1
    (tmp_path / "register_id=7").mkdir()
    content = make_workbook(
        {
            "Payments": [
                ["sno", "divno", "date"],
                *([sno, 81, DateCell(45664)] for sno in range(row_count)),
            ]
        }
    )
    (tmp_path / "register_id=7" / "paid in January.XLSX").write_bytes(content)
    source = Inputs(tables={"workbooks": read_workbook_files(spark, str(tmp_path))})
    staged_df = workbooks.payment_workbook_staging(spark, source)
    assert collect_sorted_tuples(
        staged_df, "row_no", "register_id", "sno", "pay_date"
    ) == [(sno + 2, 7, sno, january(7)) for sno in range(row_count)]
    assert collect_sorted_tuples(
        workbooks.workbook_validation(spark, source), "verdict", "data_rows"
    ) == [("ok", row_count)]


def test_corrupt_files_do_not_fail_job(spark):
    # The corruption is synthetic: mutate a few random bytes in the ZIP package or in one of its parts.
    rng = random.Random(5)
    valid_content = make_workbook(
        {
            "Payments": [
                ["sno", "divno", "date"],
                [5, "81", DateCell(45664)],
                [True, None, 2.5],
            ]
        }
    )

    def corrupt_bytes(content: bytes, replacement_bytes: bytes) -> bytes:
        corrupted = bytearray(content)
        for _ in range(rng.randint(1, 3)):
            corrupted[rng.randrange(len(corrupted))] = rng.choice(replacement_bytes)
        return bytes(corrupted)

    def corrupt_random_part() -> bytes:
        original = zipfile.ZipFile(io.BytesIO(valid_content))
        buffer = io.BytesIO()
        target_name = rng.choice(original.namelist())
        with zipfile.ZipFile(buffer, "w") as package:
            for name in original.namelist():
                part = original.read(name)
                package.writestr(
                    name,
                    (
                        corrupt_bytes(part, b"09AZaebds-.")
                        if name == target_name
                        else part
                    ),
                )
        return buffer.getvalue()

    contents = [
        corrupt_bytes(valid_content, bytes(range(256))) for _ in range(2000)
    ] + [corrupt_random_part() for _ in range(3000)]
    source = make_inputs(
        spark,
        workbooks=[
            make_workbook_row(workbook_id, content)
            for workbook_id, content in enumerate(contents)
        ],
    )
    assert workbooks.workbook_validation(spark, source).filter(
        "verdict IS NOT NULL"
    ).count() == len(contents)
    assert not workbooks.payment_workbook_staging(spark, source).isEmpty()
