"""Test that ledger updates read and write only the requested ledgers and preserve all input columns."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from scripdesk.plans import outputs, reconciliation, workbooks
from scripdesk.plans.registers import update_registers
from scripdesk.sources.store import Store
from scripdesk.sources.tables import Inputs
from tests.samples import (
    make_payment_batch,
    january,
    make_ledger_row,
    payment,
    make_workbook_row,
)
from tests.support import (
    get_executed_plan,
    make_df,
    make_inputs,
    read_report_rows,
    collect_sorted_tuples,
)
from tests.workbook_files import make_workbook

# Columns outside the declared schema: one needs quoting, and two collide with intermediate column names.
EXTRA_COLUMN_EXPRS = ["7 AS `Tax (5.0%)`", "'mine' AS pay_date", "'too' AS requested"]
SHEETS = [
    [["sno", "divno", "date"], [1, 81, "2025-01-05"]],
    [["shareholder", "div_no", "pay date"], [1, 81, "2025-01-05"]],
]
UPDATE_JOBS = [
    reconciliation.dividend_reconciliation,
    reconciliation.date_and_method_update,
    reconciliation.batch_by_batch_reconciliation,
    workbooks.workbook_to_reconciliation,
    workbooks.workbook_import_and_apply,
]


@pytest.fixture
def tables(spark):
    input_tables = make_inputs(
        spark,
        dividend_ledger=[
            make_ledger_row(sno, ledger_no)
            for sno in (1, 2)
            for ledger_no in (8, 81, 181)
        ],
        payments=[payment(1, "81", 5), payment(9, "81", 5)],
        payment_batches=[make_payment_batch(1, 1, 35)],
        workbooks=[
            make_workbook_row(index, make_workbook({"Payments": rows}))
            for index, rows in enumerate(SHEETS)
        ],
    ).tables
    payments_df = input_tables["payments"].withColumn("Payee.", lit("Ada"))
    return {
        **input_tables,
        "dividend_ledger": input_tables["dividend_ledger"].selectExpr(
            "*", *EXTRA_COLUMN_EXPRS
        ),
        "payments": payments_df,
    }


def get_published_partitions(store: Store) -> dict[str, Path]:
    return {
        Path(file).parent.name: Path(file).parent
        for file in store.read("dividend_ledger").inputFiles()
    }


@pytest.mark.parametrize("job", UPDATE_JOBS, ids=lambda job: job.__name__)
def test_updating_published_ledger_rewrites_only_requested_partition(
    spark, tables, output, without_broadcasts, job
):
    store = Store(spark, output)
    ledger_df = tables["dividend_ledger"]
    with store.release() as release:
        outputs.write_ledgers(
            release, ledger_df, [], outputs.read_ledgers_for_update(ledger_df, [])
        )
    original_partitions = get_published_partitions(store)

    job(
        spark,
        Inputs(tables={**tables, "dividend_ledger": store.read("dividend_ledger")}),
        output,
    )
    assert [
        name
        for name, path in get_published_partitions(store).items()
        if path != original_partitions[name]
    ] == ["ledger_no=81"]
    assert store.superseded() == []
    published_df = store.read("dividend_ledger")
    assert published_df.dtypes == ledger_df.dtypes
    extra_columns = ("`Tax (5.0%)`", "pay_date", "requested")
    assert collect_sorted_tuples(
        published_df, "shareholder_no", "ledger_no", "payment_date", *extra_columns
    ) == [
        (
            sno,
            ledger_no,
            january(5) if (sno, ledger_no) == (1, 81) else None,
            7,
            "mine",
            "too",
        )
        for sno in (1, 2)
        for ledger_no in (8, 81, 181)
    ]
    assert "PartitionFilters: [isnotnull(ledger_no" in get_executed_plan(
        outputs.read_ledgers_for_update(published_df, [81])
    )


def test_partitions_are_reused_only_when_input_is_unmodified_published_table(
    spark, tables, output
):
    store = Store(spark, output)

    def publish_as_paid(df, ledger_no):
        with store.release() as release:
            paid_df = outputs.read_ledgers_for_update(df, [ledger_no]).withColumn(
                "paid", lit(1)
            )
            outputs.write_ledgers(release, df, [ledger_no], paid_df)
        return store.read("dividend_ledger")

    ledger_df = publish_as_paid(
        publish_as_paid(publish_as_paid(tables["dividend_ledger"], 5), 8), 81
    )
    assert len({path.parent for path in get_published_partitions(store).values()}) == 3
    assert collect_sorted_tuples(ledger_df.groupBy("ledger_no").sum("paid")) == [
        (8, 2),
        (81, 2),
        (181, 0),
    ]
    source = Inputs(tables={**tables, "dividend_ledger": ledger_df})
    assert "dynamicpruningexpression(ledger_no" in get_executed_plan(
        reconciliation.ledger_change_log(spark, source)
    )
    assert publish_as_paid(ledger_df.filter("shareholder_no = 1"), 8).count() == 3


def test_reports_preserve_extra_payment_columns(spark, tables, output):
    reconciliation.reconciliation_preview(spark, Inputs(tables=tables), output)
    reconciliation.dividend_reconciliation(spark, Inputs(tables=tables), output)
    store = Store(spark, output)
    assert collect_sorted_tuples(
        store.read("payments"), "matched_flag", "`Payee.`"
    ) == [(None, "Ada"), (1, "Ada")]
    assert [
        row["Payee."] for row in read_report_rows(store.path("preview_report"))
    ] == ["Ada"] * 2
    assert [
        (row["sno"], row["Payee."])
        for row in read_report_rows(store.path("leftover_reports"))
    ] == [("9", "Ada")]


@pytest.fixture
def registers(spark, tmp_path):
    """Write two registers in the source system's layout and return their root directory."""
    ledger_schema = """ShareholderNo int, dividendno int, amount decimal(14, 2), DividendPaymentDate date,
        DividendPaymentMethodCode smallint, DividendPaid int"""
    payments_schema = "sno int, divno string, pay_date date, Payee string"
    layout = {
        "Register1/Dividend": (ledger_schema, [(1, 1), (1, 1), (2, 1)]),
        "Register1/DIVIDEND2": (f"Remark string, {ledger_schema}", [("kept", 1, 2)]),
        "Register1/Dividend3": (ledger_schema, [(1, 3)]),
        "Register1/payments": (
            payments_schema,
            [(1, divno, january(5), "Ada") for divno in ("1", "2.0", "7", "x")],
        ),
        "register2/Dividend": (ledger_schema, [(1, 1, None, None, 9)]),
        "register2/Payments": (payments_schema, [(1, "1", None, "Bo")]),
    }
    for name, (schema, rows) in layout.items():
        make_df(spark, schema, rows).write.parquet(
            str(tmp_path / "all registers" / name)
        )
    return tmp_path / "all registers"


def test_update_registers_preserves_source_layout_and_schema(spark, registers, output):
    source = make_inputs(spark, registers=[{"register_id": 2, "keeps_method": True}])
    state_columns = (
        "register_id",
        "ledger_no",
        "shareholder_no",
        "payment_date",
        "method_code",
        "paid",
        "Remark",
    )
    for _ in range(2):
        assert collect_sorted_tuples(
            update_registers(spark, str(registers), source, output), *state_columns
        ) == [
            *[(1, 1, 1, january(5), 35, 1, None)] * 2,
            (1, 1, 2, None, None, None, None),
            (1, 2, 1, january(5), 35, 1, "kept"),
            (2, 1, 1, None, 9, 1, None),
        ]
    store = Store(spark, output)
    assert "Register1/Dividend3" not in store.names()
    for name in ("Register1/Dividend", "Register1/DIVIDEND2"):
        assert (
            store.read(name).dtypes == spark.read.parquet(str(registers / name)).dtypes
        )
    assert collect_sorted_tuples(store.read("register2/Payments")) == [
        (1, "1", None, "Bo", 1)
    ]
    assert collect_sorted_tuples(
        store.read("Register1/payments-leftovers"), "divno", "Payee"
    ) == [("7", "Ada"), ("x", "Ada")]
    preview_df = store.read("Register1/payments-preview")
    assert collect_sorted_tuples(
        preview_df.groupBy("match_status", "Payee").count()
    ) == [("Matched", "Ada", 3), ("Unmatched", "Ada", 2)]
    assert collect_sorted_tuples(store.read("failed_dividends"), "outcome") == [
        ("invalid_number",),
        ("missing_ledger",),
    ]
