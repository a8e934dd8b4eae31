"""Input row factories with defaults, so tests override only the relevant fields. All values are synthetic."""

from __future__ import annotations

from datetime import date, datetime

from scripdesk.defaults import REPORT_SUBJECT
from scripdesk.functions.names import report_file_name
from scripdesk.operators.intake.exports import CALL_REPORT
from tests.awkward import make_csv_file

REPORT_ATTACHMENT_NAME = "thismonth_2602_a.csv"


def make_call_row(row_id: int, day: date = date(2025, 2, 26), **changes) -> dict:
    """Build a row for an answered inbound call in site 1's report for the given day."""
    defaults = {
        "call_time": "2025-02-03 09:00:00",
        "caller": "5550001",
        "direction": "Inbound",
        "status": "Answered",
    }
    return {
        "row_id": row_id,
        "site_id": 1,
        "report_file": report_file_name(day),
        **defaults,
        "ringing": "00:00:07",
        "talking": "00:01:40",
        **changes,
    }


def make_call_report(*callers: str) -> bytes:
    """Build a CSV call report with one default call per caller."""
    rows = [make_call_row(0, caller=caller) for caller in callers]
    return make_csv_file(
        [
            list(CALL_REPORT.required),
            *(
                [row.get(name) for name in CALL_REPORT.required.values()]
                for row in rows
            ),
        ]
    )


def make_message(sequence_no: int, *files: tuple[str, bytes | None], **changes) -> dict:
    """Build a report email in mailbox 1, with attachments given as (name, content) pairs."""
    attachments = [{"file_name": name, "content": content} for name, content in files]
    defaults = {
        "mailbox_id": 1,
        "received_at": datetime(2025, 2, 27, 6),
        "subject": REPORT_SUBJECT,
        "attachments": attachments,
    }
    return {"message_seq": sequence_no, **defaults, **changes}


def make_ledger_row(shareholder_no: int, dividend_no: int, **changes) -> dict:
    """Build an unpaid ledger row for register 1, with the ledger number defaulting to the dividend number."""
    return {
        "register_id": 1,
        "ledger_no": dividend_no,
        "shareholder_no": shareholder_no,
        "dividend_no": dividend_no,
        "paid": 0,
        **changes,
    }


def payment(sno: int, divno: str | None, day: int | None, **changes) -> dict:
    """Build a payment row for batch 1 and register 1, paid on the given day of January 2025."""
    return {
        "batch_id": 1,
        "register_id": 1,
        "sno": sno,
        "divno": divno,
        "pay_date": day and january(day),
        **changes,
    }


def make_payment_batch(batch_id: int, day: int, method_code: int) -> dict:
    """Build a row for a payment batch received on the given day of February 2025."""
    return {
        "batch_id": batch_id,
        "received_at": datetime(2025, 2, day),
        "method_code": method_code,
    }


def make_workbook_row(workbook_id: int, content: bytes | None, **changes) -> dict:
    """Build a workbook row for register 1."""
    return {
        "workbook_id": workbook_id,
        "register_id": 1,
        "received_at": datetime(2025, 2, 1),
        "file_name": "paid.xlsx",
        "content": content,
        **changes,
    }


def january(day: int) -> date:
    return date(2025, 1, day)
