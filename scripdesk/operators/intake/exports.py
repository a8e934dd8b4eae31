"""Process CSV exports emailed by other systems: call reports, queue summaries and help desk tickets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import endswith, expr, lit, startswith

from scripdesk.functions.columns import alias_columns
from scripdesk.functions.numbers import parse_count
from scripdesk.functions.times import duration_seconds, parse_timestamp
from scripdesk.operators.intake.mail import ATTACHMENT_KEY
from scripdesk.operators.ordering import get_latest_per_key
from scripdesk.operators.telephony.cleaning import CALL_COLUMNS
from scripdesk.sources.csv_files import CsvLayout

# Header-to-column mappings for each export.
CALL_REPORT = CsvLayout(
    required={
        "Call Time": "call_time",
        "Call ID": "call_id",
        "From": "caller",
        "To": "callee",
        "Direction": "direction",
        "Status": "status",
        "Ringing": "ringing",
        "Talking": "talking",
        "Call Activity Details": "details",
        "Sentiment": "sentiment",
        "Summary": "summary",
        "Transcription": "transcription",
    },
    optional={"Charge": "charge"},
    keeps_others=True,
    reserved=(*CALL_COLUMNS, "target_table"),
)
QUEUE_SUMMARY = CsvLayout(
    required={
        "Queue": "queue_name",
        "Extension": "extension",
        "Queue Received Calls": "received_calls",
        "Queue Unanswered Calls": "unanswered_calls",
        "Extension Serviced Calls": "extension_calls",
        "Talk Time": "talk_time",
    }
)
TICKET_EXPORT = CsvLayout(
    required={
        "Ticket ID": "ticket_id",
        "Subject": "subject",
        "Status": "status",
        "Created": "created",
        "Updated": "updated",
        "Resolution Span": "resolution_span",
    }
)

TICKET_KEY = ("mailbox_id", "ticket_id")
TICKET_VERSION_ORDER = ("updated_at", *ATTACHMENT_KEY, "source_row")


def is_csv_with_prefix(prefix: str) -> Column:
    """Check whether ``file_name`` starts with ``prefix`` and ends with ``.csv`` (case-sensitive)."""
    return startswith("file_name", lit(prefix)) & endswith("file_name", lit(".csv"))


def parse_queue_summaries(records: DataFrame) -> DataFrame:
    """Parse the counts and talk time in queue summary records, and drop the totals footer rows."""
    counts = {
        name: parse_count(name)
        for name in ("received_calls", "unanswered_calls", "extension_calls")
    }
    detail_df = records.filter("NOT queue_name <=> 'Totals'")
    return detail_df.withColumns(
        {**counts, "talk_sec": duration_seconds("talk_time")}
    ).drop("talk_time")


def get_latest_tickets(records: DataFrame) -> DataFrame:
    """Return the most recently updated record for each ticket, breaking ties by the last record sent."""
    parsed_df = records.select(
        "mailbox_id",
        *alias_columns(ticket_id=parse_count("ticket_id")),
        "subject",
        "status",
        *alias_columns(
            created_at=parse_timestamp("created"),
            updated_at=parse_timestamp("updated"),
            resolution_sec=duration_seconds("resolution_span"),
        ),
        *ATTACHMENT_KEY,
        "source_row",
    )
    return get_latest_per_key(
        parsed_df.filter("ticket_id IS NOT NULL"), TICKET_KEY, TICKET_VERSION_ORDER
    )


def monthly_service(calls: DataFrame, tickets: DataFrame) -> DataFrame:
    """Aggregate incoming calls and tickets by mailbox and calendar month, omitting months with no activity.

    A closed or resolved ticket is counted as resolved at ``created_at`` plus ``resolution_sec``. If
    ``resolution_sec`` is null, the ticket is counted as open.
    """
    is_resolved = "status IN ('Closed', 'Resolved') AND resolution_sec IS NOT NULL"
    resolved_at = "created_at + resolution_sec * INTERVAL 1 SECOND"
    events = calls.filter("direction = 'Incoming'").selectExpr(
        "mailbox_id", "call_time AS at", "1 AS called", "status"
    )
    for ticket_events in (
        tickets.selectExpr("mailbox_id", "created_at AS at", "1 AS opened"),
        tickets.filter(is_resolved).selectExpr(
            "mailbox_id", f"{resolved_at} AS at", "resolution_sec"
        ),
    ):
        events = events.unionByName(ticket_events, allowMissingColumns=True)
    monthly_df = (
        events.filter("at IS NOT NULL")
        .groupBy("mailbox_id", *alias_columns(month_start="trunc(DATE(at), 'month')"))
        .agg(
            *alias_columns(
                incoming_calls="count(called)",
                answered_calls="count_if(status = 'Answered')",
                missed_calls="count_if(status = 'Unanswered')",
                tickets_opened="count(opened)",
                tickets_resolved="count(resolution_sec)",
                avg_resolution_sec="avg(resolution_sec)",
            )
        )
    )
    running_window = Window.partitionBy("mailbox_id").orderBy("month_start")
    backlog = expr("sum(tickets_opened - tickets_resolved)").over(running_window)
    return monthly_df.select(
        *monthly_df.columns[:-1], backlog.alias("open_tickets"), "avg_resolution_sec"
    )
