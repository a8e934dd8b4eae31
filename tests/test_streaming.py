"""Test streaming jobs with late, duplicate and replayed deliveries, restarting the job between deliveries."""

from __future__ import annotations

import os
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from scripdesk.defaults import AS_OF
from scripdesk.operators.walkins.scorecard import SCHEDULED_PERIODS
from scripdesk.plans.outputs import read_table_group
from scripdesk.plans.scorecards import period_scorecards
from scripdesk.sources.store import Store
from scripdesk.streaming.calls import stream_call_tables, stream_current_calls
from scripdesk.streaming.intake import stream_mail_archive, stream_workbook_inbox
from scripdesk.streaming.payments import stream_payment_batches
from scripdesk.streaming.visits import stream_hourly_visits, stream_scorecards
from tests.samples import (
    make_payment_batch,
    make_call_row,
    january,
    make_ledger_row,
    make_message,
    payment,
    make_workbook_row,
)
from tests.support import (
    make_arrow_table,
    make_inputs,
    read_table_rows,
    collect_sorted_tuples,
)
from tests.workbook_files import make_workbook


class StreamHarness:
    """Run a streaming job against a temporary landing directory."""

    def __init__(self, spark, base_dir: Path, table_name: str, job: Callable) -> None:
        self.landing = base_dir / "landing zone"
        self.table = table_name
        self.landing.mkdir()
        self.store = Store(spark, str(base_dir / "output"))
        self.start = partial(
            job, spark, landing=str(self.landing), output=str(base_dir / "output")
        )

    def deliver(self, *deliveries: list[dict]) -> None:
        """Write deliveries as a mix of files and directories, then run the job until all are processed.

        Each file's modification time is set a year before the previous file's to simulate late arrival.
        """
        for rows in deliveries:
            index = len(list(self.landing.iterdir()))
            path = self.landing / (
                f"{index}.parquet" if index % 3 else f"{index}/part.parquet"
            )
            path.parent.mkdir(exist_ok=True)
            pq.write_table(make_arrow_table(self.table, rows), path)
            os.utime(path, (time.time() - index * 365 * 86400,) * 2)
        self.start().awaitTermination()

    def deliver_and_replay(self, *deliveries: list[dict]) -> None:
        """Like ``deliver``, but fail between publishing and checkpointing, then restart to replay the micro-batch."""
        original_release = Store.release

        @contextmanager
        def publish_then_fail(store: Store) -> Iterator:
            with original_release(store) as release:
                yield release
            raise SystemError("power cut")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(Store, "release", publish_then_fail)
            self.deliver(*deliveries)
        self.deliver()

    def rows(self, table_name: str, *columns: str) -> list[tuple]:
        return collect_sorted_tuples(self.store.read(table_name), *columns)


def test_call_tables_use_latest_report_per_site(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "call_log", stream_call_tables)
    initial_rows = [
        make_call_row(1, january(31)),
        make_call_row(2, january(31), direction="Outbound"),
        make_call_row(3, january(5), site_id=2),
    ]
    harness.deliver(initial_rows, initial_rows, initial_rows)
    assert harness.rows("calls_all", "row_id") == [(1,), (2,), (3,)]

    harness.deliver_and_replay(
        [
            make_call_row(4, date(2025, 2, 1)),
            make_call_row(5, january(4), site_id=2),
            make_call_row(6, report_file="x.csv"),
        ]
    )
    assert (
        harness.rows("calls_all", "row_id")
        == harness.rows("calls_incoming", "row_id")
        == [(3,), (4,)]
    )
    assert harness.rows("calls_outgoing") == []

    harness.deliver(
        [make_call_row(7, january(9), site_id=2, status="Waiting")], initial_rows
    )
    assert harness.rows("calls_all", "row_id") == [(4,)]
    assert harness.rows("published_reports", "site_id", "report_date") == [
        (1, date(2025, 2, 1)),
        (2, january(9)),
    ]


def test_current_calls_do_not_depend_on_arrival_order(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "call_log", stream_current_calls)
    harness.deliver(
        [
            make_call_row(1, january(20), call_id="a"),
            make_call_row(2, january(20), call_id="a", status=None),
            make_call_row(3, january(20), call_id="b"),
        ]
    )
    harness.deliver_and_replay(
        [
            make_call_row(9, january(10), call_id="a"),
            make_call_row(10, call_id="c", direction="Transfer"),
            make_call_row(11),
        ]
    )
    assert harness.rows(
        "current_calls",
        "call_id",
        "row_id",
        "status",
        "first_reported",
        "last_reported",
    ) == [
        ("a", 2, None, january(10), january(20)),
        ("b", 3, "Answered", january(20), january(20)),
    ]


def test_late_mail_does_not_overwrite_files_and_failures_are_deduplicated(
    spark, tmp_path
):
    harness = StreamHarness(spark, tmp_path, "mail_messages", stream_mail_archive)
    failing_message = make_message(5, ("a.txt", b"five"), ("b.txt", None))
    harness.deliver([failing_message], [failing_message])
    harness.deliver_and_replay(
        [
            make_message(2, ("a.txt", b"two"), ("b.txt", b"late")),
            make_message(7, body="seven"),
            failing_message,
        ]
    )
    assert harness.rows("mail_archive", "file_name", "content") == [
        ("EMAIL_BODY.txt", b"seven"),
        ("attachment_1.txt", b"five"),
        ("attachment_2.txt", b"late"),
    ]
    assert harness.rows("failed_attachments", "message_seq", "attachment_no") == [
        (5, 2)
    ]


def test_running_stream_ingests_only_complete_deliveries(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "mail_messages", stream_mail_archive)
    harness.deliver([make_message(1, body="first")])
    (harness.landing / "_draft").mkdir()
    pq.write_table(
        make_arrow_table("mail_messages", [make_message(2, body="second")]),
        harness.landing / "_draft" / "part.parquet",
    )
    query = harness.start(every="200 milliseconds")
    try:
        query.processAllAvailable()
        assert harness.rows("mail_archive", "content") == [(b"first",)]
        (harness.landing / "_draft").rename(harness.landing / "complete")
        query.processAllAvailable()
        assert harness.rows("mail_archive", "content") == [(b"second",)]
    finally:
        query.stop()


def test_workbook_deduplication_keeps_lowest_id_regardless_of_arrival_order(
    spark, tmp_path
):
    harness = StreamHarness(spark, tmp_path, "workbooks", stream_workbook_inbox)
    content = make_workbook({"Payments": [["sno", "divno", "date"], [5, 81], [5, 81]]})
    harness.deliver(
        [
            make_workbook_row(7, content),
            make_workbook_row(8, content, register_id=2),
            make_workbook_row(20, None),
            make_workbook_row(21, None),
        ]
    )
    harness.deliver_and_replay(
        [
            make_workbook_row(3, content),
            make_workbook_row(9, content, register_id=2),
            make_workbook_row(20, None),
        ]
    )
    assert harness.rows("staged_payments", "workbook_id", "row_no") == [
        (3, 2),
        (3, 3),
        (8, 2),
        (8, 3),
    ]
    assert harness.rows("quarantined_workbooks", "workbook_id", "reason") == [
        (20, "unreadable"),
        (21, "unreadable"),
    ]


def test_latest_received_batch_takes_precedence_regardless_of_delivery_order(
    spark, tmp_path
):
    ledger = [
        make_ledger_row(1, 1),
        make_ledger_row(2, 1),
        make_ledger_row(2, 1),
        make_ledger_row(3, 1),
    ]
    source = make_inputs(
        spark,
        dividend_ledger=ledger,
        payment_batches=[
            make_payment_batch(1, 10, 7),
            make_payment_batch(2, 20, 8),
            make_payment_batch(3, 20, 9),
        ],
    )
    harness = StreamHarness(
        spark, tmp_path, "payments", partial(stream_payment_batches, source=source)
    )
    second_batch = [payment(1, "1", 2, batch_id=2)] * 2
    harness.deliver(second_batch, second_batch)
    harness.deliver_and_replay(
        [
            payment(1, "1", 9),
            payment(2, "1", 9),
            payment(9, "1", 9),
            payment(3, "1", 9, batch_id=99),
        ],
        second_batch,
    )
    state_columns = ("shareholder_no", "payment_date", "method_code", "last_batch_id")
    assert harness.rows("dividend_ledger", *state_columns) == [
        (1, january(2), 8, 2),
        *[(2, january(9), 7, 1)] * 2,
        (3, None, None, None),
    ]

    harness.deliver([payment(2, "1", None, batch_id=3)])
    assert harness.rows("dividend_ledger", *state_columns) == [
        (1, january(2), 8, 2),
        *[(2, None, 9, 3)] * 2,
        (3, None, None, None),
    ]
    assert harness.rows("payments", "batch_id", "matched_flag") == [
        (1, None),
        (1, 1),
        (1, 1),
        (2, 1),
        (2, 1),
        (3, 1),
        (99, None),
    ]


def test_payment_stream_preserves_all_columns_and_writes_incrementally(
    spark, tmp_path, without_broadcasts
):
    source = make_inputs(
        spark,
        dividend_ledger=[make_ledger_row(1, 1), make_ledger_row(1, 2)],
        payment_batches=[make_payment_batch(2, 10, 7)],
    )
    source.tables["dividend_ledger"] = source.tables["dividend_ledger"].selectExpr(
        "*", "'mine' AS pay_date"
    )
    harness = StreamHarness(
        spark, tmp_path, "payments", partial(stream_payment_batches, source=source)
    )
    first_delivery = make_arrow_table("payments", [payment(1, "1", 2)]).append_column(
        "payee", [["Ada"]]
    )
    pq.write_table(first_delivery, harness.landing / "first.parquet")
    harness.deliver()
    base_path = harness.store.path("dividend_ledger")
    harness.deliver([payment(1, "2", 3, batch_id=2)])
    assert (
        harness.store.path("dividend_ledger") == base_path
        and Path(base_path, "ledger_no=1").is_dir()
    )
    assert harness.rows("dividend_ledger", "payment_date", "pay_date") == [
        (None, "mine"),
        (january(3), "mine"),
    ]
    assert harness.rows("payments", "batch_id", "payee") == [(1, "Ada"), (2, None)]


def test_streaming_scorecards_match_batch_scorecards(spark, tmp_path, folders):
    harness = StreamHarness(
        spark,
        tmp_path,
        "visits",
        partial(stream_scorecards, source=folders["awkward"], as_of=AS_OF),
    )
    visits = read_table_rows(folders["awkward"], "visits")
    harness.deliver(visits[1::2])
    harness.deliver_and_replay(visits[::2])
    actual_df = read_table_group(
        harness.store, "scorecard", SCHEDULED_PERIODS, "period_label"
    )
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(
        period_scorecards(spark, folders["awkward"])
    )


def test_hourly_visits_deduplicate_tickets_and_include_late_data(spark, tmp_path):
    def make_ticket(queue_no: int, visit_ts: str, wait_min: float | None) -> dict:
        return {"queue_no": queue_no, "visit_ts": visit_ts, "wait_min": wait_min}

    harness = StreamHarness(spark, tmp_path, "visits", stream_hourly_visits)
    first_ticket = make_ticket(1, "2025-01-06 09:10:00", 2)
    harness.deliver(
        [first_ticket, first_ticket, make_ticket(2, "2030-01-01 00:00:00", -1)]
    )
    harness.deliver_and_replay(
        [
            first_ticket,
            make_ticket(3, "2025-01-06T09:59:59", 5),
            make_ticket(4, "2025-01-06 09:00:00", None),
            make_ticket(5, "n/a", 1),
        ]
    )
    harness.deliver([first_ticket])
    assert harness.rows(
        "hourly_visits",
        "hour_start",
        "counter_no",
        "visit_count",
        "avg_wait_min",
        "max_wait_min",
    ) == [
        (datetime(2025, 1, 6, 9), None, 3, 3.5, 5),
        (datetime(2030, 1, 1), None, 1, None, None),
    ]
