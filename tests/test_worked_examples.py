"""Small test cases with expected results calculated by hand from each job's requirements, including boundary cases."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

from scripdesk.plans import calls, ledgers, reconciliation, visits
from scripdesk.sources.store import Store
from tests.samples import (
    make_payment_batch,
    make_call_row,
    january,
    make_ledger_row,
    payment,
)
from tests.support import make_inputs, count_shuffled_rows, collect_sorted_tuples

BASE_TIME = datetime(2025, 2, 3, 9)
SAMPLE_AMOUNT = Decimal(10)


def timestamp_after(seconds: int) -> str:
    return str(BASE_TIME + timedelta(seconds=seconds))


def make_visit_inputs(spark, *rows: dict):
    visit_rows = [
        {"queue_no": queue_no, "username": "a", **row}
        for queue_no, row in enumerate(rows)
    ]
    return make_inputs(
        spark, visits=visit_rows, agent_roster=[{"username": name} for name in "abb"]
    )


def test_agent_utilisation_counts_overlapping_time_once(spark):
    def make_visit(start: str, end: str | None) -> dict:
        return {
            "daily_date": datetime(2025, 2, 3),
            "callout_time": start,
            "resolved_time": end,
        }

    intervals = [
        ("09:00:00", "09:10:00"),
        ("09:05:00", "09:20:00"),
        ("09:50:00", "10:00:00"),
        ("11:00:00", None),
    ]
    result_df = visits.agent_utilisation(
        spark,
        make_visit_inputs(spark, *(make_visit(*interval) for interval in intervals)),
    )
    assert collect_sorted_tuples(result_df) == [
        (date(2025, 2, 3), "a", 3, 3600, 1800, 0.5)
    ]


def test_repeat_visit_window_is_one_week_inclusive(spark):
    gaps = {
        "on the dot": 604_800,
        "too late": 604_801,
        "same second": 0,
        "no name given": 60,
    }
    first_visits = [
        {"visitor_name": name, "visit_ts": timestamp_after(0)} for name in gaps
    ]
    second_visits = [
        {
            "visitor_name": name.upper(),
            "visit_ts": timestamp_after(gap),
            "username": None,
        }
        for name, gap in gaps.items()
    ]
    assert collect_sorted_tuples(
        visits.repeat_visit_rate(
            spark, make_visit_inputs(spark, *first_visits, *second_visits)
        )
    ) == [("a", 3, 1, 1 / 3)]


def test_names_cluster_transitively_within_edit_distance_one(spark):
    names = [
        "Ann Lee",
        "ann  lee",
        "an lee",
        "an lea",
        "nan lea",
        "bo",
        "ob",
        "cyd",
        "cy",
        "NO NAME GIVEN",
    ]
    result_df = visits.visitor_name_clusters(
        spark, make_visit_inputs(spark, *({"visitor_name": name} for name in names))
    )
    assert collect_sorted_tuples(result_df) == [
        ("an lea", 1, "ann lee", 5),
        ("an lee", 1, "ann lee", 5),
        ("ann lee", 2, "ann lee", 5),
        ("bo", 1, "bo", 1),
        ("cy", 1, "cy", 2),
        ("cyd", 1, "cy", 2),
        ("nan lea", 1, "ann lee", 5),
        ("ob", 1, "ob", 1),
    ]


def test_visit_history_merge_prefers_live_rows_and_recovers_timestamps(spark, output):
    live_rows = [{"queue_no": 1, "visit_ts": "2025/03/09 02:30:00"}] * 2
    enter_time_row = {
        "queue_no": 3,
        "visit_ts": " 2025-01-02 03:04:05",
        "daily_date": BASE_TIME,
        "enter_time": "23:59:59",
    }
    extracts = [
        {
            "extract_id": 9,
            "visit_rows": [
                {"queue_no": 2},
                {"queue_no": 2, "visit_ts": "01/02/2025 03:04:05"},
                None,
            ],
        },
        {
            "extract_id": 5,
            "visit_rows": [
                {"queue_no": 1},
                {"queue_no": 2},
                enter_time_row,
                {"visit_ts": timestamp_after(0)},
            ],
        },
        {
            "extract_id": 6,
            "visit_rows": [
                {
                    "queue_no": 4,
                    "visit_ts": "02/30/2025 00:00:00",
                    "enter_time": "09:00:00",
                }
            ],
        },
        {"extract_id": 7, "visit_rows": []},
    ]
    merged_df = visits.visit_history_merge(
        spark, make_inputs(spark, visits=live_rows, visit_extracts=extracts), output
    )
    assert collect_sorted_tuples(merged_df, *merged_df.columns[:5]) == [
        (1, None, 3, datetime(2025, 3, 9, 2, 30), "visit_ts"),
        (2, 9, 3, datetime(2025, 1, 2, 3, 4, 5), "visit_ts"),
        (3, 5, 1, datetime(2025, 2, 3, 23, 59, 59), "enter_time"),
        (4, 6, 1, None, "none"),
    ]
    assert collect_sorted_tuples(Store(spark, output).read("unnumbered_elements")) == [
        (5, 4),
        (9, 3),
    ]
    assert collect_sorted_tuples(
        Store(spark, output).read("untimed_visits"), "queue_no"
    ) == [(4,)]


def test_call_history_gaps_extend_to_month_end_or_due_date(spark):
    report_dates = [date(2024, 11, 30), january(10), january(29), date(2025, 2, 25)]
    call_rows = [
        *(make_call_row(row_id, day) for row_id, day in enumerate(report_dates)),
        make_call_row(9, site_id=2),
    ]
    assert collect_sorted_tuples(
        calls.call_history_gaps(spark, make_inputs(spark, call_log=call_rows))
    ) == [
        (1, date(2024, 12, 1), None, 31),
        (1, january(1), january(29), 2),
        (1, date(2025, 2, 1), date(2025, 2, 25), 1),
    ]


def test_call_report_catalog_orders_by_date_not_filename(spark):
    invalid_date_row = make_call_row(4, report_file="call_report_20250230.csv")
    call_rows = [
        make_call_row(1),
        make_call_row(2),
        make_call_row(3, january(31)),
        invalid_date_row,
    ]
    assert collect_sorted_tuples(
        calls.call_report_catalog(spark, make_inputs(spark, call_log=call_rows))
    ) == [
        (1, "call_report_20250230.csv", None, 1, False, False, False),
        (1, "call_report_20252602.csv", date(2025, 2, 26), 2, True, True, False),
        (1, "call_report_20253101.csv", january(31), 1, False, False, True),
    ]


def test_updated_call_row_counts_as_removed_and_added(spark):
    base_row = {"call_time": "2025-01-10 23:59:59"}
    before = [
        {**base_row, "call_id": "a"},
        {**base_row, "call_id": "a"},
        {**base_row, "call_id": "b"},
    ]
    after = [
        {**base_row, "call_id": "a"},
        {**base_row, "call_id": "b", "status": None},
        {"call_time": "2025-01-11 00:00:00"},
    ]
    reports = [(january(10), before), (january(12), after), (date(2025, 2, 1), after)]
    call_rows = [
        make_call_row(10 * day.toordinal() + index, day, **row)
        for day, rows in reports
        for index, row in enumerate(rows)
    ]
    assert collect_sorted_tuples(
        calls.call_report_changes(spark, make_inputs(spark, call_log=call_rows))
    ) == [(1, january(12), january(10), 1, 2, 2, 1)]


def test_callback_window_is_one_day_inclusive(spark):
    delays_by_caller = {
        "5550001": [86_400],
        "5550002": [86_401],
        "5550003": [0, -5],
        "5550004": [90, 30, 30],
    }
    call_rows = [
        make_call_row(row_id, caller=caller, status="Unanswered")
        for row_id, caller in enumerate(delays_by_caller)
    ]
    callbacks = [
        (caller, delay)
        for caller, delays in delays_by_caller.items()
        for delay in delays
    ]
    for row_id, (caller, delay) in enumerate(callbacks, start=10):
        call_rows.append(
            make_call_row(
                row_id,
                direction="Outbound",
                callee=caller,
                call_time=timestamp_after(delay),
            )
        )
    result_df = calls.missed_call_callbacks(
        spark, make_inputs(spark, call_log=call_rows)
    )
    expected = [(0, 10, 86_400), (1, None, None), (2, None, None), (3, 15, 30)]
    assert (
        collect_sorted_tuples(result_df, "row_id", "callback_row_id", "delay_sec")
        == expected
    )


def test_payment_batches_are_summarised_independently(spark):
    payments = [
        payment(1, "1", 5),
        payment(2, "1", 5, amount=SAMPLE_AMOUNT),
        payment(3, "1", 5, amount=SAMPLE_AMOUNT, matched_flag=0),
        payment(None, "2", 5, batch_id=2),
    ]
    ledger = [make_ledger_row(1, 1), make_ledger_row(2, 1, ledger_no=2)]
    batches = [make_payment_batch(batch_id, 1, 7) for batch_id in (1, 2, 3)]
    source = make_inputs(
        spark, payments=payments, dividend_ledger=ledger, payment_batches=batches
    )
    summary_columns = (
        "batch_id",
        "payment_rows",
        "matched_payments",
        "leftover_rows",
        "leftover_amount",
    )
    expected = [(1, 3, 1, 1, 10), (2, 1, 0, 1, 0), (3, 0, 0, 0, 0)]
    assert (
        collect_sorted_tuples(
            reconciliation.payment_batch_summary(spark, source), *summary_columns
        )
        == expected
    )


def test_shareholder_is_dormant_after_three_unclaimed_dividends_since_last_claim(spark):
    ledger = [
        *(
            make_ledger_row(1, dividend_no, amount=SAMPLE_AMOUNT)
            for dividend_no in (1, 2, 4, 7, 9, 9)
        ),
        *(
            make_ledger_row(2, dividend_no, paid=int(dividend_no == 1))
            for dividend_no in (1, 2, 3)
        ),
        *(make_ledger_row(3, dividend_no, paid=None) for dividend_no in (1, 2, 3)),
    ]
    result_df = ledgers.dormant_shareholders(
        spark, make_inputs(spark, dividend_ledger=ledger, payments=[payment(1, "2", 1)])
    )
    assert collect_sorted_tuples(result_df) == [
        (1, 1, 2, 4, 3, 40),
        (1, 3, None, 1, 3, 0),
    ]


def test_dormant_shareholders_avoids_shuffling_individual_paid_dividends(spark):
    ledger = [
        make_ledger_row(shareholder_no, dividend_no, paid=int(dividend_no < 500))
        for shareholder_no in (1, 2)
        for dividend_no in range(503)
    ]
    result_df = ledgers.dormant_shareholders(
        spark,
        make_inputs(spark, dividend_ledger=ledger, payments=[payment(2, "500", 1)]),
    )
    assert count_shuffled_rows(result_df) < 50
    assert collect_sorted_tuples(result_df) == [(1, 1, 499, 500, 3, 0)]


def test_dividend_is_claimed_by_any_paid_row_but_not_by_unmatched_payments(spark):
    ledger = [
        *(
            make_ledger_row(1, dividend_no, amount=SAMPLE_AMOUNT)
            for dividend_no in (1, 2, 3, 4)
        ),
        make_ledger_row(1, 1, amount=SAMPLE_AMOUNT, paid=1),
        *(
            make_ledger_row(2, dividend_no, amount=SAMPLE_AMOUNT, ledger_no=7)
            for dividend_no in (1, 2, 3)
        ),
    ]
    payments = [
        payment(1, "9", 1),
        payment(2, "3", 1),
        *(payment(3, dividend_no, 1) for dividend_no in "123"),
    ]
    result_df = ledgers.dormant_shareholders(
        spark, make_inputs(spark, dividend_ledger=ledger, payments=payments)
    )
    assert collect_sorted_tuples(result_df) == [
        (1, 1, 1, 2, 3, 30),
        (1, 2, None, 1, 3, 30),
    ]


def test_match_suggestions_require_unpaid_row_same_amount_and_one_digit_difference(
    spark,
):
    ledger = [
        *(
            make_ledger_row(shareholder_no, 1, amount=SAMPLE_AMOUNT)
            for shareholder_no in (124, 124, 923, 132, 1234, 12)
        ),
        make_ledger_row(125, 1, amount=SAMPLE_AMOUNT, paid=1),
        make_ledger_row(126, 1, amount=Decimal("10.01")),
        make_ledger_row(127, 2, amount=SAMPLE_AMOUNT),
    ]
    source = make_inputs(
        spark,
        dividend_ledger=ledger,
        payments=[payment(123, "1", 1, amount=SAMPLE_AMOUNT)] * 2,
    )
    expected = [(1, 123, 1, 10, 124, 2), (1, 123, 1, 10, 923, 2)]
    assert (
        collect_sorted_tuples(reconciliation.leftover_match_suggestions(spark, source))
        == expected
    )


def test_ledger_change_log_excludes_unchanged_rows(spark):
    paid_fields = {"paid": 1, "method_code": 35, "payment_date": january(5)}
    ledger = [
        make_ledger_row(1, 1, paid=None),
        *(
            make_ledger_row(shareholder_no, 1, **paid_fields)
            for shareholder_no in (2, 3, 4)
        ),
        make_ledger_row(5, 1),
    ]
    payments = [
        payment(1, "1", 5),
        payment(2, "1", 5),
        payment(3, "1", None),
        payment(4, "1", 6),
    ]
    change_log_df = reconciliation.ledger_change_log(
        spark, make_inputs(spark, dividend_ledger=ledger, payments=payments)
    )
    assert collect_sorted_tuples(change_log_df) == [
        (1, 1, 1, 1, None, january(5), None, 35, None, 1, "newly_paid"),
        (1, 1, 3, 1, january(5), None, 35, 35, 1, 1, "date_cleared"),
        (1, 1, 4, 1, january(5), january(6), 35, 35, 1, 1, "overwritten"),
    ]


def test_ledger_history_adds_version_only_when_batch_changes_row(spark):
    ledger = [
        make_ledger_row(1, 1),
        make_ledger_row(2, 1, paid=1, method_code=7, payment_date=january(5)),
        make_ledger_row(None, 1),
    ]
    payments = [
        payment(2, "1", 5),
        *(
            payment(1, "1", day, batch_id=batch_id)
            for batch_id, day in enumerate([5, 5, None, 5], 1)
        ),
    ]
    batches = [
        make_payment_batch(1, 1, 7),
        make_payment_batch(2, 2, 7),
        make_payment_batch(3, 3, 7),
        make_payment_batch(4, 3, 8),
    ]
    source = make_inputs(
        spark, dividend_ledger=ledger, payments=payments, payment_batches=batches
    )
    history_df = reconciliation.ledger_version_history(spark, source)
    first_batch_ts = datetime(2025, 2, 1)
    third_batch_ts = datetime(2025, 2, 3)
    assert collect_sorted_tuples(
        history_df, "shareholder_no", *history_df.columns[5:]
    ) == [
        (None, 0, None, None, 0, None, None, None),
        (1, 0, None, None, 0, None, None, first_batch_ts),
        (1, 1, january(5), 7, 1, 1, first_batch_ts, third_batch_ts),
        (1, 2, None, 7, 1, 3, third_batch_ts, third_batch_ts),
        (1, 3, january(5), 8, 1, 4, third_batch_ts, None),
        (2, 0, january(5), 7, 1, None, None, None),
    ]


def test_amount_variance_counts_each_ledger_and_payment_row_once(spark):
    ledger = [
        make_ledger_row(shareholder_no, 1, amount=SAMPLE_AMOUNT)
        for shareholder_no in (1, 1, 1, 2, 3)
    ]
    amounts = [
        (1, Decimal("14.99")),
        (1, Decimal(15)),
        (2, SAMPLE_AMOUNT),
        (3, None),
        (4, SAMPLE_AMOUNT),
    ]
    payments = [
        payment(shareholder_no, "1", 1, amount=amount)
        for shareholder_no, amount in amounts
    ]
    source = make_inputs(spark, dividend_ledger=ledger, payments=payments)
    assert collect_sorted_tuples(ledgers.payment_amount_variance(spark, source)) == [
        (1, 1, 1, 3, 30, 2, Decimal("29.99"), Decimal("-0.01")),
        (1, 3, 1, 1, 10, 1, 0, -10),
    ]


def test_only_unpaid_rows_count_as_cleared_or_outstanding(spark):
    paid_flags = [(1, 1), (2, None), (3, 0), (3, 0), (None, 0)]
    ledger = [
        *(
            make_ledger_row(shareholder_no, 1, paid=paid, amount=SAMPLE_AMOUNT)
            for shareholder_no, paid in paid_flags
        ),
        make_ledger_row(4, None, ledger_no=1),
    ]
    source = make_inputs(
        spark,
        dividend_ledger=ledger,
        payments=[payment(shareholder_no, "1", 1) for shareholder_no in (1, 2, 2)],
    )
    expected = [(1, None, 1, 0, 0, 1, 0, 1), (1, 1, 5, 1, 10, 3, 30, 1)]
    assert (
        collect_sorted_tuples(ledgers.outstanding_dividends(spark, source)) == expected
    )


def test_shared_bank_accounts_link_shareholders_across_registers(spark):
    shareholder_accounts = [(2, 1, "x"), (1, 9, "x"), (1, 9, "y"), (1, 10, "y")]
    shareholder_accounts += [(1, 3, ""), (1, 4, ""), (1, 5, "X"), (1, None, "x")]
    payments = [
        payment(shareholder_no, None, 1, register_id=register_id, bank_account=account)
        for register_id, shareholder_no, account in shareholder_accounts
    ]
    assert collect_sorted_tuples(
        ledgers.linked_shareholder_accounts(
            spark, make_inputs(spark, payments=payments)
        )
    ) == [
        *((1, shareholder_no, 1, shareholder_no, 1) for shareholder_no in (3, 4, 5)),
        (1, 9, 1, 9, 3),
        (1, 10, 1, 9, 3),
        (2, 1, 1, 9, 3),
    ]
