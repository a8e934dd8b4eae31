from __future__ import annotations

import logging
from datetime import date

import pytest

from scripdesk.operators.intake.exports import TICKET_EXPORT
from scripdesk.plans import mail
from scripdesk.plans.schedule import scheduled_refresh
from scripdesk.sources.csv_files import RECORDS_PER_CHUNK
from scripdesk.sources.store import Store
from scripdesk.sources.tables import Inputs
from tests.awkward import make_csv_file
from tests.samples import REPORT_ATTACHMENT_NAME, make_call_report, make_message
from tests.support import get_executed_plan, make_inputs, collect_sorted_tuples


def test_archive_keeps_latest_file_and_records_failures(spark, output):
    messages = [
        make_message(1, ("a.txt", b"old")),
        make_message(2, ("b.txt", b"\x00new")),
        make_message(3, ("c.txt", None), body="last"),
    ]
    mail.report_mail_archive(spark, make_inputs(spark, mail_messages=messages), output)
    store = Store(spark, output)
    assert collect_sorted_tuples(
        store.read("mail_archive"), "file_name", "content"
    ) == [
        ("EMAIL_BODY.txt", b"last"),
        ("attachment_1.txt", b"\x00new"),
    ]
    assert collect_sorted_tuples(
        store.read("failed_attachments"), "message_seq", "attachment_no"
    ) == [(3, 1)]


def test_subject_filter_matches_literally(spark):
    source = make_inputs(
        spark,
        mail_messages=[
            make_message(1, subject="a.b?"),
            make_message(2, subject="axb"),
            make_message(3),
        ],
    )
    assert collect_sorted_tuples(
        mail.report_mail_archive(spark, source, subject="a.b"), "folder"
    ) == [("a.b_",)]
    with pytest.raises(ValueError, match="empty"):
        mail.report_mail_archive(spark, source, subject="")


def test_archive_handles_edge_case_folder_names(spark):
    subjects = ["_hidden", "..", "  ", None]
    source = make_inputs(
        spark,
        mail_messages=[
            make_message(10 * index, subject=subject)
            for index, subject in enumerate(subjects)
        ],
    )
    assert collect_sorted_tuples(
        mail.full_mailbox_archive(spark, source), "folder"
    ) == [("",), ("..",), ("Message_3",), ("_hidden",)]


def test_attachment_naming_prunes_content_column(spark, folders):
    assert "content" not in get_executed_plan(
        mail.attachment_naming(spark, folders["ordinary"])
    )


def test_invalid_files_are_rejected_entirely_with_reason(spark, output):
    # These corrupt files are synthetic test cases.
    valid_report = make_call_report("5550001")
    invalid_files = {
        "no_content": None,
        "malformed": valid_report + b'"never closed',
        "record_too_long": valid_report + b"," * 12,
        "missing_header": valid_report.replace(b"From", b"from"),
        "repeated_header": b"To," + valid_report,
    }
    source = make_inputs(
        spark,
        mail_messages=[
            make_message(
                1,
                *(
                    (REPORT_ATTACHMENT_NAME, content)
                    for content in [*invalid_files.values(), valid_report]
                ),
            )
        ],
    )
    assert collect_sorted_tuples(
        mail.call_report_csv_load(spark, source, output), "attachment_no"
    ) == [(6,)]
    assert collect_sorted_tuples(
        Store(spark, output).read("rejected_files"), "attachment_no", "reason"
    ) == list(enumerate(invalid_files, 1))


def test_large_files_and_long_fields_load_without_truncation(spark):
    callers = [*map(str, range(2 * RECORDS_PER_CHUNK)), "x" * 300_000]
    loaded_df = mail.call_report_csv_load(
        spark,
        make_inputs(
            spark,
            mail_messages=[
                make_message(1, (REPORT_ATTACHMENT_NAME, make_call_report(*callers)))
            ],
        ),
    )
    assert collect_sorted_tuples(loaded_df, "source_row", "caller") == list(
        enumerate(callers)
    )


def test_call_tables_load_only_archived_report(spark, output):
    messages = [
        make_message(1, (REPORT_ATTACHMENT_NAME, make_call_report("first"))),
        make_message(2, (REPORT_ATTACHMENT_NAME, make_call_report("AGM", "re-sent"))),
        make_message(3, (REPORT_ATTACHMENT_NAME, None)),
        make_message(
            4,
            (REPORT_ATTACHMENT_NAME, make_call_report("reply")),
            subject="Re: Call reports are ready",
        ),
        make_message(
            5, (REPORT_ATTACHMENT_NAME, make_call_report("replaced")), mailbox_id=2
        ),
        make_message(6, (REPORT_ATTACHMENT_NAME, b""), mailbox_id=2),
        make_message(
            7, ("thismonth_2502_a.csv", make_call_report("old")), mailbox_id=3
        ),
    ]
    calls_df = mail.mail_to_call_tables(
        spark, make_inputs(spark, mail_messages=messages), output
    )
    assert collect_sorted_tuples(calls_df, "mailbox_id", "source_row", "caller") == [
        (1, 1, "re-sent")
    ]
    store = Store(spark, output)
    assert collect_sorted_tuples(
        store.read("report_errors"), "mailbox_id", "reason"
    ) == [(2, "missing_header"), (3, "missing")]
    assert (
        store.read("calls_incoming").count(),
        store.read("calls_outgoing").count(),
    ) == (1, 0)


def test_ticket_merge_upserts_only_new_tickets_and_later_versions(spark, output):
    def merge_tickets(message_seq: int, *tickets: tuple[int, str, int]) -> list[tuple]:
        records = [
            [ticket_id, "Subject", status, None, f"2025-01-0{day} 10:00:00"]
            for ticket_id, status, day in tickets
        ]
        message = make_message(
            message_seq,
            ("tickets_1.csv", make_csv_file([list(TICKET_EXPORT.required), *records])),
        )
        return collect_sorted_tuples(
            mail.ticket_export_merge(
                spark, make_inputs(spark, mail_messages=[message]), output
            ),
            "ticket_id",
            "status",
        )

    assert merge_tickets(1, (1, "Open", 2), (2, "Open", 2)) == [
        (1, "Open"),
        (2, "Open"),
    ]
    for _ in range(2):
        assert merge_tickets(2, (1, "Stale", 1), (2, "Closed", 3), (3, "New", 1)) == [
            (1, "Open"),
            (2, "Closed"),
            (3, "New"),
        ]


def test_scheduled_refresh_recovers_from_partial_failure_on_next_run(
    spark, folders, output, caplog
):
    caplog.set_level(logging.INFO, "scripdesk")
    with pytest.raises(ExceptionGroup, match="incomplete"):
        scheduled_refresh(
            spark, Inputs(folders["awkward"], {"visits": spark.range(1)}), output
        )
    assert "calls_all" in Store(spark, output).names()
    assert "scorecard_YTD" not in Store(spark, output).names()
    assert "The scorecards were not refreshed" in caplog.text

    totals = collect_sorted_tuples(scheduled_refresh(spark, folders["awkward"], output))
    assert totals == collect_sorted_tuples(scheduled_refresh(spark, folders["awkward"]))
    assert all(f"Wrote {table}" in caplog.text for table, _, _ in totals)


def append_csv_columns(report: bytes, headers: str, values: str) -> bytes:
    header, *lines = report.decode().splitlines()
    return "\n".join(
        [f"{header},{headers}", *(f"{line},{values}" for line in lines)]
    ).encode()


def test_extra_report_columns_propagate_to_call_tables(spark, output):
    report = append_csv_columns(
        make_call_report("5550001"), "Queue No.,Call Date,queue no", "7,soon,8"
    )
    mail.mail_to_call_tables(
        spark,
        make_inputs(
            spark, mail_messages=[make_message(1, (REPORT_ATTACHMENT_NAME, report))]
        ),
        output,
    )
    published_rows = collect_sorted_tuples(
        Store(spark, output).read("calls_all"),
        "queue_no",
        "queue_no_",
        "call_date_",
        "call_date",
    )
    assert published_rows == [("7", "8", "soon", date(2025, 2, 3))]


def test_mailed_call_history_overwrites_each_month_with_latest_valid_report(
    spark, output
):
    def load_history(*attachments):
        history_df = mail.mailed_call_history(
            spark,
            make_inputs(spark, mail_messages=[make_message(1, *attachments)]),
            output,
        )
        return collect_sorted_tuples(
            history_df, "report_date", "caller", "added_columns"
        )

    files = [
        ("thismonth_3101_a.csv", make_call_report("5550001")),
        ("thismonth_0502_a.csv", make_call_report("5550002")),
        (
            "thismonth_0602_a.csv",
            append_csv_columns(
                make_call_report("5550003"), "Trunk,Note,Charge", " T1,,0.5"
            ),
        ),
        ("thismonth_0702_a.csv", b"junk"),
    ]
    expected = [
        (date(2025, 1, 31), "5550001", ""),
        (date(2025, 2, 6), "5550003", "Trunk= T1;Charge=0.5"),
    ]
    assert load_history(files[0]) == expected[:1]
    assert load_history(*files) == expected
    assert collect_sorted_tuples(
        Store(spark, output).read("mailed_calls"), "trunk"
    ) == [(None,), (" T1",)]
    assert collect_sorted_tuples(
        Store(spark, output).read("rejected_reports"), "reason"
    ) == [("missing_header",)]
    assert (
        load_history(("thismonth_0802_a.csv", make_call_report("AGM line")))
        == expected[:1]
    )


def test_tickets_count_as_open_until_resolution_month(spark):
    resolutions = [("Closed", "01:00:00"), ("Closed", ""), ("Open", "00:00:01")]
    tickets = [
        [ticket_id, "", status, "2024-12-31 23:00:00", "", duration]
        for ticket_id, (status, duration) in enumerate(resolutions)
    ]
    export_csv = make_csv_file([list(TICKET_EXPORT.required), *tickets])
    messages = [
        make_message(
            1,
            ("tickets_a.csv", export_csv),
            (REPORT_ATTACHMENT_NAME, make_call_report("5550001", "5550001")),
        )
    ]
    assert collect_sorted_tuples(
        mail.monthly_service_report(spark, make_inputs(spark, mail_messages=messages))
    ) == [
        (1, date(2024, 12, 1), 0, 0, 0, 3, 0, 3, None),
        (1, date(2025, 1, 1), 0, 0, 0, 0, 1, 2, 3600),
        (1, date(2025, 2, 1), 2, 2, 0, 0, 0, 2, None),
    ]
