"""Small input tables randomly generated from edge-case values.

All names, accounts and malformed strings are synthetic test data.
"""

from __future__ import annotations

import csv
import io
import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from scripdesk.operators.intake.exports import CALL_REPORT, QUEUE_SUMMARY, TICKET_EXPORT
from scripdesk.sources.schemas import ISSUER_COLUMNS
from tests.workbook_files import ERROR, DateCell, make_workbook

MAX_BIGINT = 2**63 - 1

INVALID_TIMESTAMPS = [
    None,
    "",
    "Totals",
    "1234",
    "08:00:01",
    "2025-02-26",
    "2025-2-26 09:00:00",
    "2025-02-26t09:00:00",
    "2025-02-30 10:00:00",
    "2025-02-26 24:00:00",
    "2025-02-26 23:59:60",
    "0000-01-01 00:00:00",
    " 2025-02-26 09:00:00",
    "2025-02-26 09:00:00\n",
    "2025-02-26 09:00:00.5",
    "２０２５-02-26 09:00:00",
]
BOUNDARY_TIMESTAMPS = [
    "2024-12-31 23:59:59",
    "2025-01-01T00:00:00",
    "2025-02-20 11:59:59",
    "2025-02-20 12:00:00",
    "2025-02-26 00:00:00",
    "2025-02-27 00:00:00",
    "2025-02-27 00:00:01",
    "2025-02-13 12:00:00",
    "2025-03-09 02:30:00",
    "2025-03-08 02:30:00",
    "2024-11-03 01:30:00",
    "1500-03-01 10:00:00",
    "9998-12-31 23:59:59",
]
TIMES_OF_DAY = [
    None,
    "",
    "00:00:00",
    "23:59:59",
    "24:00:00",
    "9:00:00",
    "09:00:00\n",
    *(f"{h:02}:{m}0:00" for h in (9, 10, 14) for m in range(3)),
]
MINUTES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -0.0,
    0.0,
    -0.5,
    -0.51,
    0.1,
    0.5,
    1.5,
    2.5,
    6.025,
    7.3,
    12.0,
    45.75,
]
DURATIONS = [
    None,
    "",
    "bad",
    "0:00:09",
    "00:01:40",
    "00:00:03",
    "137:59:59",
    "9999:00:00",
    "10000:00:00",
    "00:60:00",
    " 00:00:01",
]
AGENTS = ["ana", "Ana", "ana ", "bo", "cy", "dée", "", None]
NAMES = [
    None,
    "",
    " ",
    "NO  NAME GIVEN ",
    "Mira Holt",
    "mira  holt",
    "Mira Hol",
    "Mira Ho",
    "Nira Holt",
    "Mira Hlot",
    "Míra Holt",
    "a",
    "b",
    "ab",
    "📞",
    "a📞",
    "\tMira Holt",
    "x" * 200,
    "x" * 201,
    "x" * 100 + "y" + "x" * 99,
    "ｚ",
]
ENQUIRIES = [
    None,
    "",
    "  ",
    "CHEQUE lost",
    "cheque  lost ",
    "Bank\nmandate",
    "bank\rMANDATE",
    "Chèque",
    "Tax slip",
    "📞",
    "ｚ",
    "É" * 300,
]
CALLERS = [
    None,
    "",
    "Withheld",
    "Withheld",
    "+999001",
    "+999002",
    "+((",
    "AGM line",
    "agm line",
    " AGM",
    "2001",
    "2001\n",
    "２００３",
    "20031",
    "Desk (2001)",
    "Desk (2002)",
    "Desk\t(2001)\n",
    "(2001)",
    "a\nb (2001)",
]
ROUTES = [
    None,
    "",
    "2001",
    "2001\n",
    "2001\r",
    "Ended by caller",
    "Ended by Desk (2001)",
    "x\nEnded by (２００３)",
    "Ended by \n(2001)",
    "Dialed: Desk (2002) → out",
    " Dialed: Desk (2002) → out",
    "Dialed: (2002)?",
    "In Inbound: D\r(2002) ?",
    "A (2001) → Via trunk: T → Ended by B (2002)",
    "(2001) → Via trunk: T → Ended by B (2002)",
    "A (2001)\n→\tVia trunk: T\n→ Ended by B (2002)",
]
REPORT_FILES = [
    *(
        f"call_report_{key}.csv"
        for key in (
            "20252602",
            "20252602",
            "20252502",
            "20250103",
            "20253101",
            "20250201",
            "20243112",
            "20241510",
        )
    ),
    "call_report_20253002.csv",
    "call_report_00000101.csv",
    "Call_report_20252602.csv",
    "call_report_20252602.csv\n",
    "",
]
DIVIDEND_TEXTS = [
    "1",
    "1",
    "2",
    "2",
    "81",
    "81.0",
    " 081.00 ",
    "0",
    "7",
    "9" * 18,
    "9" * 19,
    "81.",
    "2.5",
    "-3",
    "-0",
    "8e1",
    "\t2",
    "2\n",
    "２",
    "two",
    "",
    " ",
    None,
]
SHAREHOLDER_NUMBERS = [
    None,
    0,
    -15,
    5,
    15,
    25,
    115,
    105,
    16,
    MAX_BIGINT,
    MAX_BIGINT - 1,
]
AMOUNTS = [
    None,
    Decimal("10.00"),
    Decimal("10.00"),
    Decimal("-0.01"),
    Decimal("999999999999.99"),
]
DATES = [None, date(2025, 1, 5), date(2025, 1, 9), date(1500, 3, 1)]
SUBJECTS = [
    *["Call reports are ready"] * 5,
    None,
    "",
    " \t",
    "Message_1",
    "Re: Call reports are ready?",
    " Call reports are ready ",
    "call reports are ready",
    '_a/b\\c|d*"<e>',
    "📞" * 79 + " Call reports are ready",
    "..",
    "Call reports are ready" + "=" * 100,
]
FILE_NAMES = [
    None,
    "",
    "notes",
    "notes.tar.gz",
    ".profile",
    "draft.",
    "..a",
    "a.b\nc",
    "a./x",
    "a." + "x" * 140,
    "a." + "x" * 230,
    "thismonth_3112_.csv",
    "thismonth_9999_",
    "thismonth_260_a.csv",
    "Thismonth_2602_a.csv",
    "thismonth_２６０２_a.csv",
]
CORRUPT_FILES = [None, b"", b"\xef\xbb\xbf", b"\xff\xfe\x00", b"Export failed\r\n"]
CELLS = [
    None,
    "",
    " ",
    ERROR,
    True,
    False,
    0,
    1,
    2,
    5,
    15,
    81,
    2.5,
    -3,
    1e18,
    1e19,
    12.345,
    999999999999.999,
    DateCell(45664),
    DateCell(45665.75),
    DateCell(60),
    61,
    2958465,
    2958466,
    "15",
    " 81.0 ",
    "8e1",
    "2025-01-09",
    "2025-02-30",
    "2025-1-9",
    "Tea & <Spice>",
]
HEADER_ROWS = [
    *[
        [" S No", "Div No ", "\tDATE", "Amount", "Matched"],
        ["date", None, "sno", "divno"],
    ]
    * 2,
    *[["Shareholder", "DIV_NO", "Pay Date", 7]] * 2,
    ["shareholder", "div_no", "pay date", "Pay date"],
    ["shareholder ", "div_no", "pay date"],
    ["sno", "S NO", "divno", "date"],
    ["sno", "divno", "date", True],
    ["sno", ERROR, "", "Unnamed: 1"],
    [],
    [" ", "date"],
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table.

    Only IDs are guaranteed non-null. Visits that share a ticket number are exact duplicates.
    """
    rng = random.Random(seed)
    visits = [_random_visit(rng, queue_no) for queue_no in range(700)]
    extracts = [None, [], [None], visits[:3], [visits[3], None, visits[3]]]
    descriptions = {
        1: "Cheque",
        7: "Cheque",
        12: "cheque",
        14: "Wire / foreign",
        20: None,
        21: None,
        35: "Bank ",
        44: "",
    }
    return {
        "registers": [
            {
                "register_id": register_id,
                "register_name": f"Mill {register_id}",
                "keeps_method": register_id == 2,
            }
            for register_id in (1, 2, 9)
        ],
        "payment_methods": [
            {"code": code, "description": text} for code, text in descriptions.items()
        ],
        "dividend_ledger": _add_duplicates(
            rng, [_random_ledger_row(rng) for _ in range(300)]
        ),
        "payments": _add_duplicates(rng, [_random_payment(rng) for _ in range(500)]),
        "payment_batches": [
            {
                "batch_id": batch_id,
                "received_at": datetime(2025, 1, rng.randint(1, 4)),
                "method_code": rng.choice([*descriptions, 99]),
            }
            for batch_id in range(1, 11)
        ],
        "workbooks": _random_workbooks(rng),
        "agent_roster": [
            {"username": name} for name in ("ana", "bo", "bo", "cy", "dée", "", "idle")
        ],
        "visits": _add_duplicates(rng, visits),
        "visit_extracts": [
            {"extract_id": extract_id, "visit_rows": rows}
            for extract_id, rows in enumerate(extracts)
        ],
        "call_log": _random_call_log(rng),
        "mail_messages": [
            _random_message(rng, message_seq)
            for message_seq in rng.sample(range(-5, 100_000), 150)
        ],
        "bank_workbooks": _random_workbooks(rng),
    }


def make_csv_file(
    records: list[list], *, line_end: str = "\n", mark: bool = False
) -> bytes:
    """Serialize records to UTF-8 CSV bytes, with a byte-order mark (BOM) if ``mark`` is set."""
    buffer = io.StringIO(newline="")
    csv.writer(buffer, lineterminator=line_end).writerows(records)
    return buffer.getvalue().encode("utf-8-sig" if mark else "utf-8")


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 5)


def _random_timestamp(rng: random.Random) -> str | None:
    valid_ts = str(
        datetime(2025, 2, 27, 9)
        - timedelta(hours=rng.choice([3, 24, 24 * 7]) * rng.randrange(12))
    )
    return rng.choice(
        [
            valid_ts,
            valid_ts,
            valid_ts,
            rng.choice(BOUNDARY_TIMESTAMPS),
            rng.choice(INVALID_TIMESTAMPS),
        ]
    )


def _random_visit(rng: random.Random, queue_no: int) -> dict:
    choice, agent = rng.choice, rng.choice(AGENTS)
    extreme_minutes = [2.0**63, 1e30, -(2.0**63)] if agent == "Ana" else []
    return {
        "queue_no": queue_no,
        "daily_date": choice(
            [
                None,
                datetime(2025, 2, 26),
                datetime(2025, 2, 26, 23),
                datetime(2025, 3, 9),
            ]
        ),
        **{
            name: choice(TIMES_OF_DAY)
            for name in ("enter_time", "callout_time", "resolved_time")
        },
        **{
            name: choice(MINUTES + extreme_minutes)
            for name in ("wait_min", "serve_min")
        },
        **{name: choice([None, 0, 0, 0, 1, 2, -1]) for name in ISSUER_COLUMNS[::8]},
        "username": agent,
        "user_id": choice([None, 1, 2]),
        "visit_ts": _random_timestamp(rng),
        "details": choice(ENQUIRIES),
        "counter_no": choice([None, *range(-1, 13)]),
        "visitor_name": choice(NAMES),
    }


def _random_call(rng: random.Random) -> dict:
    choice = rng.choice
    return {
        "call_time": _random_timestamp(rng),
        "call_id": choice([None, "", *"abcdefgh"]),
        "caller": choice(CALLERS),
        "callee": choice(CALLERS[:6]),
        "direction": choice(
            [
                *["Inbound", "Inbound", "Outbound"] * 3,
                None,
                "Incoming",
                "Outgoing",
                "inbound",
                "Internal",
                "Inbound Queue",
            ]
        ),
        "status": choice(
            [*["Answered", "Unanswered"] * 3, None, "Waiting", "unanswered"]
        ),
        "ringing": choice(DURATIONS),
        "talking": choice(DURATIONS),
        "charge": choice([None, "1.05"]),
        "details": choice(ROUTES),
        "transcription": choice([None, "NA", ' said "no",\r\nthen left ']),
    }


def _random_call_log(rng: random.Random) -> list[dict]:
    calls = [_random_call(rng) for _ in range(500)]
    return [
        {
            "row_id": row_id,
            "site_id": rng.choice([1, 1, 2, -3]),
            "report_file": rng.choice(REPORT_FILES),
            **rng.choice(calls),
        }
        for row_id in [
            MAX_BIGINT,
            -MAX_BIGINT,
            *rng.sample(range(-50_000, 50_000), 3000),
        ]
    ]


def _random_ledger_row(rng: random.Random) -> dict:
    choice = rng.choice
    ledger_no = rng.choice([0, 1, 2, 3, 81, -4])
    return {
        "register_id": choice([1, 2, 3]),
        "ledger_no": ledger_no,
        "shareholder_no": choice(SHAREHOLDER_NUMBERS),
        "dividend_no": choice([ledger_no, ledger_no, ledger_no, None, 2, 7, 82, 83]),
        "amount": choice(AMOUNTS),
        "payment_date": choice(DATES),
        "method_code": choice([None, 1, 7, 20, 21, 35, 44, 99]),
        "paid": choice([None, 0, 0, 1, 2]),
    }


def _random_payment(rng: random.Random) -> dict:
    choice = rng.choice
    return {
        "batch_id": rng.randint(1, 12),
        "register_id": choice([1, 2, 3, 4]),
        "sno": choice(SHAREHOLDER_NUMBERS),
        "divno": choice(DIVIDEND_TEXTS),
        "pay_date": choice(DATES),
        "matched_flag": choice([None, None, 0, 1]),
        "amount": choice(AMOUNTS),
        "bank_account": choice(
            [*[None, ""] * 25, " ", "zz1", "ZZ1", "ZZ1 ", "Zé2", 'Z,"3"']
        ),
    }


def _random_csv_export(
    rng: random.Random, header_mapping: dict[str, str], rows: list[dict]
) -> bytes | None:
    header = rng.sample([*header_mapping, "Extra"], len(header_mapping) + 1)
    header = rng.choice([header] * 8 + [header[2:], header + header[:2]])
    records = [
        header,
        *([row.get(header_mapping.get(name)) for name in header] for row in rows),
        [],
        ["Totals"],
        [""],
    ]
    valid_csv = make_csv_file(
        records, line_end=rng.choice(["\n", "\r\n"]), mark=rng.random() < 0.3
    )
    malformed = [
        valid_csv + b'"open',
        valid_csv + b'"a"b\n',
        valid_csv + b"," * 30,
        valid_csv + b"\xff",
        *CORRUPT_FILES,
    ]
    return rng.choice([valid_csv, valid_csv, valid_csv.rstrip(), rng.choice(malformed)])


def _random_attachment(rng: random.Random) -> dict | None:
    choice = rng.choice
    counts = [None, "0", "007", "12", " 12", "-1", "1.0", "9" * 18, "9" * 19]
    queues = [
        {
            "queue_name": choice([None, "Front", "Totals", "Totals "]),
            "extension": choice([None, " 2001"]),
            "talk_time": choice(DURATIONS),
        }
        | {
            name: choice(counts)
            for name in ("received_calls", "unanswered_calls", "extension_calls")
        }
        for _ in range(4)
    ]
    tickets = [
        {
            "ticket_id": choice(counts),
            "subject": choice(ENQUIRIES),
            "status": choice([None, "Open"]),
            "created": _random_timestamp(rng),
        }
        | {
            "updated": choice(
                [None, "soon", "2025-01-01 10:00:00", "2025-01-02T10:00:00"]
            ),
            "resolution_span": choice(DURATIONS),
        }
        for _ in range(4)
    ]
    report = _random_csv_export(
        rng, {**CALL_REPORT.required}, [_random_call(rng) for _ in range(12)]
    )
    files = [
        *[("thismonth_2602_a.csv", report)] * 2,
        (
            choice(
                ["queue_summary_.csv", "queue_summary_1.csv", "queue_summary_1.CSV"]
            ),
            _random_csv_export(rng, QUEUE_SUMMARY.required, queues),
        ),
        (
            choice(["tickets_1.csv", "tickets_2.csv", "Tickets_1.csv"]),
            _random_csv_export(rng, TICKET_EXPORT.required, tickets),
        ),
        *[(choice(FILE_NAMES), choice(CORRUPT_FILES))] * 3,
    ]
    return choice(
        [None, *({"file_name": name, "content": content} for name, content in files)]
    )


def _random_message(rng: random.Random, message_seq: int) -> dict:
    choice = rng.choice
    return {
        "message_seq": message_seq,
        "mailbox_id": rng.randrange(6),
        "received_at": choice(
            [
                datetime(2025, 2, 27, 6),
                datetime(2025, 2, 26),
                datetime(2025, 2, 25, 23, 59),
                datetime(2026, 1, 1),
            ]
        ),
        "subject": choice(SUBJECTS),
        "body": choice([None, "", "Grüße 📞\r\n"]),
        "attachments": choice(
            [
                None,
                *([_random_attachment(rng) for _ in range(size)] for size in range(4)),
            ]
        ),
    }


def _random_workbooks(rng: random.Random) -> list[dict]:
    def random_sheet() -> list[list]:
        typical_values = [
            [5, 15, "15"],
            [1, 2, 81, " 81.0 "],
            [DateCell(45664), DateCell(45665.75), "2025-01-09", None],
            CELLS,
            [True, False],
        ]
        column_values = rng.choice([typical_values, typical_values, [CELLS] * 5])
        return [
            rng.choice(HEADER_ROWS),
            *(
                [rng.choice(cells) for cells in column_values]
                for _ in range(rng.choice([0, 2, 12]))
            ),
            [],
        ]

    sheet_layouts = [
        ["Sheet1"],
        ["Payments"],
        ["Cover", "Payments"],
        ["Cover", "payments"],
    ]
    contents = [
        make_workbook(
            {name: random_sheet() for name in rng.choice(sheet_layouts)},
            shared=rng.random() < 0.5,
        )
        for _ in range(70)
    ]
    contents += [*contents[:10], contents[0][:200], None, None, b""]
    return [
        {
            "workbook_id": workbook_id,
            "register_id": rng.choice([1, 2, 3]),
            "file_name": "paid.xlsx",
            "content": content,
        }
        | {"received_at": datetime(2025, 1, rng.randint(1, 3))}
        for workbook_id, content in zip(
            rng.sample(range(1000), len(contents)), contents
        )
    ]
