from __future__ import annotations

from pathlib import Path

import pytest

from scripdesk.operators.dividends.matching import (
    PaymentColumns,
    aggregate_claimed_rows,
    with_match_key,
)
from scripdesk.operators.dividends.updates import UpdatePolicy
from scripdesk.operators.joins import BROADCAST_SETTING
from scripdesk.plans import reconciliation
from scripdesk.session import temporary_settings
from scripdesk.sources.store import Store
from scripdesk.sources.tables import Inputs, read_tables
from tests.samples import make_payment_batch, january, make_ledger_row, payment
from tests.support import (
    get_executed_plan,
    make_inputs,
    read_report_rows,
    collect_sorted_tuples,
)

LEDGER = [
    make_ledger_row(1, 1),
    make_ledger_row(2, 1),
    make_ledger_row(2, 1),
    make_ledger_row(3, 2, paid=1, payment_date=january(1)),
    make_ledger_row(4, 2),
]
PAYMENTS = [
    payment(1, "1", 5),
    payment(1, "1.0", 9),
    payment(2, "1", 6),
    payment(3, "2", None),
    payment(9, "2", 7),
    payment(8, "2", 7, matched_flag=0),
    payment(1, "7", 7),
    payment(1, "two", 7),
]
PAYMENT_STATE_COLUMNS = ("shareholder_no", "payment_date", "method_code", "paid")


@pytest.fixture
def source(spark):
    return make_inputs(
        spark,
        dividend_ledger=LEDGER,
        payments=PAYMENTS,
        payment_methods=[{"code": 35, "description": "Bank / wire"}],
    )


def test_preview_exports_report_sections_without_modifying_tables(
    spark, source, output
):
    preview_df = reconciliation.reconciliation_preview(spark, source, output)
    assert collect_sorted_tuples(preview_df.groupBy("match_status").count()) == [
        ("Matched", 5),
        ("Unmatched", 4),
    ]
    store = Store(spark, output)
    report_dir = Path(store.path("preview_report"), "register_id=1")
    section_counts = {
        section.name: len(read_report_rows(section))
        for section in report_dir.glob("section=*")
    }
    assert section_counts == {"section=Matched": 5, "section=Unmatched": 4}
    assert len(read_report_rows(report_dir)) == 9
    assert collect_sorted_tuples(store.read("missing_ledgers"), "ledger_name") == [
        ("Dividend7",)
    ]
    assert not {"dividend_ledger", "payments"} & set(store.names())


def test_reconciliation_matches_manually_computed_results(spark, source, output):
    ledger_df = reconciliation.dividend_reconciliation(spark, source, output)
    assert collect_sorted_tuples(ledger_df, *PAYMENT_STATE_COLUMNS) == [
        (1, january(9), 35, 1),
        *[(2, january(6), 35, 1)] * 2,
        (3, None, 35, 1),
        (4, None, None, 0),
    ]
    store = Store(spark, output)
    assert collect_sorted_tuples(
        store.read("payments").groupBy("matched_flag").count()
    ) == [(None, 3), (0, 1), (1, 4)]
    assert collect_sorted_tuples(store.read("update_counts")) == [
        ("ledger", 1, 1, 3),
        ("ledger", 1, 2, 1),
        ("register", 1, None, 4),
        ("total", None, None, 4),
    ]
    assert collect_sorted_tuples(
        store.read("failed_dividends"), "requested", "outcome"
    ) == [
        ("7", "missing_ledger"),
        ("two", "invalid_number"),
    ]
    (report_dir,) = Path(store.path("leftover_reports")).glob(
        "register_id=1/method=Bank_wire-*"
    )
    assert sorted(
        (row["divno"], row["method_label"]) for row in read_report_rows(report_dir)
    ) == [(divno, "Bank / wire") for divno in ("2", "7", "two")]


def test_reconciliation_is_idempotent(spark, folders, output):
    first_run_rows = collect_sorted_tuples(
        reconciliation.dividend_reconciliation(spark, folders["awkward"], output)
    )
    store = Store(spark, output)
    published_tables = {
        name: store.read(name) for name in ("dividend_ledger", "payments")
    }
    assert (
        collect_sorted_tuples(
            reconciliation.dividend_reconciliation(
                spark, Inputs(folders["awkward"], published_tables), output
            )
        )
        == first_run_rows
    )
    assert collect_sorted_tuples(store.read("payments")) == collect_sorted_tuples(
        published_tables["payments"]
    )


def test_ledger_and_payments_are_published_atomically(
    spark, source, output, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    monkeypatch.setattr(reconciliation, "write_flagged_payments", raise_interrupted)
    with pytest.raises(InterruptedError):
        reconciliation.dividend_reconciliation(spark, source, output)
    assert Store(spark, output).names() == []


def test_misfiled_row_matches_only_if_its_ledger_is_requested(spark):
    ledger_rows = [
        make_ledger_row(1, 5, ledger_no=4),
        make_ledger_row(2, 5, ledger_no=3),
    ]
    source = make_inputs(
        spark,
        dividend_ledger=ledger_rows,
        payments=[payment(1, "5", 1), payment(2, "5", 1), payment(None, "4", 1)],
    )
    reasons_df = reconciliation.unmatched_payment_reasons(spark, source)
    assert collect_sorted_tuples(reasons_df, "sno", "reason") == [
        (None, "no_shareholder_no"),
        (2, "in_unrequested_ledger"),
    ]


def test_join_keys_and_update_columns_are_configurable(spark, source, output):
    payments_df = source.tables["payments"].selectExpr(
        "*", "4L AS holder", "2.0D AS `Div No`", "DATE '2025-01-20' AS posted"
    )
    policy = UpdatePolicy(set_columns=["payment_date"], spare_registers=False)
    custom_source = Inputs(tables={**source.tables, "payments": payments_df})
    updated_df = reconciliation.date_and_method_update(
        spark,
        custom_source,
        output,
        policy=policy,
        columns=PaymentColumns("holder", "Div No", "posted"),
    )
    assert collect_sorted_tuples(updated_df, *PAYMENT_STATE_COLUMNS) == [
        (4, january(20), None, 0)
    ]
    assert Store(spark, output).read("dividend_ledger").count() == len(LEDGER)


def test_update_policy_rejects_unsupported_columns():
    with pytest.raises(ValueError, match="amount"):
        UpdatePolicy(set_columns=["amount"])


def test_last_batch_takes_precedence_despite_earlier_payment_date(spark, output):
    payments = [
        payment(1, "1", 9, batch_id=2),
        payment(1, "1", 3),
        payment(1, "1", 4),
        payment(4, "2", 8, batch_id=99),
    ]
    source = make_inputs(
        spark,
        dividend_ledger=[LEDGER[0], LEDGER[4]],
        payments=payments,
        payment_batches=[make_payment_batch(1, 20, 7), make_payment_batch(2, 10, 8)],
    )
    ledger_df = reconciliation.batch_by_batch_reconciliation(spark, source, output)
    assert collect_sorted_tuples(
        ledger_df, *PAYMENT_STATE_COLUMNS, "last_batch_id", "times_updated"
    ) == [
        (1, january(4), 7, 1, 1, 2),
        (4, None, None, 0, None, 0),
    ]
    assert collect_sorted_tuples(
        Store(spark, output).read("payments"), "batch_id", "matched_flag"
    ) == [
        (1, 1),
        (1, 1),
        (2, 1),
        (99, None),
    ]


def test_leftover_export_writes_all_rows_and_overwrites_previous_reports(
    spark, folders, output
):
    reconciliation.leftover_payments_export(spark, folders["ordinary"], output)
    unmatched_df = reconciliation.leftover_payments_export(
        spark, folders["awkward"], output
    )
    rows_by_report = {
        report_dir: read_report_rows(report_dir)
        for report_dir in Path(Store(spark, output).path("leftover_reports")).glob(
            "*/method=*"
        )
    }
    assert (
        len(rows_by_report)
        == unmatched_df.select("register_id", "method_label").distinct().count()
    )
    assert sorted(
        (row["method_label"],) for rows in rows_by_report.values() for row in rows
    ) == collect_sorted_tuples(unmatched_df, "method_label")


def test_large_ledger_is_aggregated_before_join(spark, folders):
    payments_df, ledger_df = read_tables(
        spark, folders["ordinary"], "payments", "dividend_ledger"
    )
    with temporary_settings(spark, {BROADCAST_SETTING: "0"}):
        plan = get_executed_plan(
            aggregate_claimed_rows(
                ledger_df, with_match_key(payments_df), ledger_rows="count(*)"
            )
        )
    assert plan.rindex("Join") < plan.index("partial_count")


def test_unrequested_ledger_partitions_are_pruned(spark, folders, tmp_path, source):
    source.tables["dividend_ledger"].write.partitionBy("ledger_no").parquet(
        str(tmp_path / "dividend_ledger.parquet")
    )
    source.tables["payments"].write.parquet(str(tmp_path / "payments.parquet"))
    assert "dynamicpruningexpression(ledger_no" in get_executed_plan(
        reconciliation.preview_match_counts(spark, str(tmp_path))
    )


def test_match_suggestions_do_not_broadcast_digit_patterns(spark):
    source = make_inputs(
        spark,
        dividend_ledger=[make_ledger_row(124, 1, amount=10)],
        payments=[payment(123, "1", 1, amount=10)],
    )
    suggestions_df = reconciliation.leftover_match_suggestions(spark, source)
    assert collect_sorted_tuples(suggestions_df) == [(1, 123, 1, 10, 124, 1)]
    pattern_joins = [
        line
        for line in get_executed_plan(suggestions_df).splitlines()
        if "Join" in line and "pattern#" in line
    ]
    assert pattern_joins and not any("Broadcast" in line for line in pattern_joins)
