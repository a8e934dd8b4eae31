from __future__ import annotations

import math
import random
import re
from datetime import date, datetime

import pytest

from scripdesk.functions import names, numbers, text, times
from tests.support import make_df, collect_sorted_tuples

SAMPLE_TIMESTAMP = datetime(2025, 3, 9, 2, 30)

CASES = [
    (
        times.parse_timestamp,
        "STRING",
        {
            "2025-03-09 02:30:00": SAMPLE_TIMESTAMP,
            "2025-03-09T02:30:00": SAMPLE_TIMESTAMP,
        },
    ),
    (
        times.parse_timestamp,
        "STRING",
        dict.fromkeys(
            ["1234", "08:00:01", "2025-02-30 10:00:00", "2025-03-09 02:30:00\n", None]
        ),
    ),
    (
        times.parse_date,
        "STRING",
        {"2024-02-29": date(2024, 2, 29), "2025-02-29": None, "2025-1-9": None},
    ),
    (
        times.duration_seconds,
        "STRING",
        {
            "00:01:40": 100,
            "137:00:01": 493201,
            "0:00:09": 9,
            "00:60:00": None,
            "bad": None,
        },
    ),
    (
        times.time_of_day,
        "STRING",
        {"00:00:00": 0, "23:59:59": 86399, "24:00:00": None, "9:00:00": None},
    ),
    (times.hour_start, "TIMESTAMP_NTZ", {SAMPLE_TIMESTAMP: datetime(2025, 3, 9, 2)}),
    (
        times.epoch_seconds,
        "TIMESTAMP_NTZ",
        {datetime(1969, 12, 31, 23, 59): -60, SAMPLE_TIMESTAMP: 1741487400},
    ),
    (
        numbers.parse_whole_number,
        "STRING",
        {
            "81": 81,
            " 081.00 ": 81,
            "0": 0,
            "81.": None,
            "8e1": None,
            "\t8": None,
            "９": None,
        },
    ),
    (
        numbers.parse_count,
        "STRING",
        {"007": 7, "9" * 18: 10**18 - 1, "9" * 19: None, " 7": None},
    ),
    (
        numbers.whole_number_verdict,
        "STRING",
        {
            None: "missing",
            " ": "missing",
            "-3": "negative",
            "2.5": "fractional",
            "x": "malformed",
        },
    ),
    (
        numbers.nearest_integer,
        "DOUBLE",
        {0.5: 0, 1.5: 2, 2.5: 2, -0.5: 0, -2.7: -3, math.nan: None, 2.0**63: None},
    ),
    (numbers.two_decimals, "DOUBLE", {1.015: 1.01, 0.125: 0.12, 0.375: 0.38}),
    (
        numbers.valid_duration,
        "DOUBLE",
        {0.0: 0.0, -1.0: None, math.inf: None, math.nan: None},
    ),
    (text.tidy_text, "STRING", {"  Tax   SLIP ": "tax slip", "\tÉ": "\té"}),
    (
        text.normalize_header,
        "STRING",
        {" Div No": "divno", "\tDATE ": "date", "a\tb": "a\tb"},
    ),
    (
        names.safe_name,
        "STRING",
        {
            "Re: a/b?": "Re_ a_b_",
            "x" * 79 + " more": "x" * 79,
            "📞" * 81: "📞" * 80,
            " \t": "",
        },
    ),
    (
        names.report_date,
        "STRING",
        {
            "call_report_20250907.csv": date(2025, 7, 9),
            "call_report_20253002.csv": None,
            "x.csv": None,
        },
    ),
    (
        names.ledger_name,
        "BIGINT",
        {1: "Dividend", 0: "Dividend0", 81: "Dividend81", None: None},
    ),
]


@pytest.mark.parametrize(
    ("function", "data_type", "expected"),
    CASES,
    ids=[case[0].__name__ for case in CASES],
)
def test_function_returns_expected_values(spark, function, data_type, expected):
    input_df = make_df(spark, f"place INT, value {data_type}", enumerate(expected))
    assert collect_sorted_tuples(input_df.select("place", function("value"))) == list(
        enumerate(expected.values())
    )


def test_parse_timestamp_accepts_additional_formats(spark):
    input_df = make_df(
        spark, "value STRING", [("26/02/2025 09:05",), ("2025-02-26 09:05:00",)]
    )
    assert (
        collect_sorted_tuples(
            input_df.select(times.parse_timestamp("value", ["dd/MM/yyyy HH:mm"]))
        )
        == [(datetime(2025, 2, 26, 9, 5),)] * 2
    )


@pytest.mark.parametrize(
    ("sent_as", "received", "archived_as"),
    [
        ("thismonth_0907_x.csv", datetime(2025, 7, 10), "call_report_20250907.csv"),
        ("thismonth_3112_x.csv", datetime(2026, 1, 1), "call_report_20253112.csv"),
        ("notes.tar.gz", SAMPLE_TIMESTAMP, "attachment_2.gz"),
        ("notes", SAMPLE_TIMESTAMP, "attachment_2"),
        (".profile", SAMPLE_TIMESTAMP, "attachment_2"),
        ("", SAMPLE_TIMESTAMP, "attachment_2.dat"),
        ("a." + "x" * 217, SAMPLE_TIMESTAMP, "attachment_2." + "x" * 217),
        ("a." + "x" * 218, SAMPLE_TIMESTAMP, "attachment_2.dat"),
    ],
    ids=range(8),
)
def test_archive_file_name(spark, sent_as, received, archived_as):
    attachment_df = make_df(
        spark,
        "name STRING, position INT, received TIMESTAMP_NTZ, folder STRING",
        [(sent_as, 2, received, "f")],
    )
    assert collect_sorted_tuples(
        attachment_df.select(
            names.archive_file_name("name", "position", "received", "folder")
        )
    ) == [(archived_as,)]


def test_report_file_name_uses_previous_day_in_year_day_month_format():
    assert (
        names.report_file_name(names.get_due_report_date(datetime(2026, 1, 1, 6)))
        == "call_report_20253112.csv"
    )


def test_label_folder_names_are_unique_ignoring_case(spark):
    labels_df = make_df(
        spark,
        "label STRING",
        [("Cheque",), ("cheque",), ("a/b",), ("a b",), ("",), ("..",)],
    )
    folder_names = [
        folder
        for (folder,) in collect_sorted_tuples(
            labels_df.select(names.label_to_folder_name("label"))
        )
    ]
    assert len({folder.lower() for folder in folder_names}) == 6
    assert not any("/" in folder or "." in folder for folder in folder_names)


def test_linearized_pattern_matches_same_strings_as_original():
    rng = random.Random(1)
    tokens = [
        *"ab.|^$",
        r"\s",
        r"\n",
        "[ab]",
        "a{2}",
        r"\.",
        ".*",
        ".+",
        ".+?",
        ".*+",
        "(a|bb)",
        "b+",
    ]
    for _ in range(3000):
        pattern = "".join(rng.choices(tokens, k=rng.randint(1, 7)))
        original = re.compile(pattern)
        linearized = re.compile(text.linearize_pattern(pattern))
        for sample in (
            "".join(rng.choices("aab \n.", k=rng.randint(0, 12))) for _ in range(30)
        ):
            assert bool(original.search(sample)) == bool(linearized.search(sample)), (
                pattern,
                sample,
            )
