from __future__ import annotations

import random
import re
from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from scripdesk.operators.telephony.cleaning import STAFF_ROUTE_PATTERNS, CallRules
from scripdesk.plans import calls
from scripdesk.sources.store import Store
from tests.samples import make_call_row, make_call_report
from tests.support import get_executed_plan, make_inputs, collect_sorted_tuples

DIALLED = "Dialed: Desk (1002) → out"

OUTCOME_CASES = [
    ({}, "kept"),
    ({"status": None, "direction": None, "caller": None}, "kept"),
    ({"status": "Waiting", "direction": "Internal"}, "waiting"),
    ({"direction": "Internal"}, "internal"),
    ({"direction": "Inbound Queue"}, "inbound_queue"),
    ({"call_time": "Totals"}, "bad_time"),
    ({"caller": "1001", "details": "Ended by Desk (1001)"}, "staff_call"),
    ({"caller": "1001", "details": "Ended by Desk (1002)"}, "kept"),
    ({"caller": "Desk (1001)", "details": "Ended by Desk (1001)"}, "kept"),
    ({"caller": "Desk (1001)", "details": DIALLED}, "staff_call"),
    (
        {"caller": "1001", "details": "hop → " * 50_000 + "Ended by Desk (1001)"},
        "staff_call",
    ),
    (
        {
            "caller": "1001",
            "details": "A (1002) → Via trunk: T " * 5000 + "x → Ended by y " * 5000,
        },
        "kept",
    ),
    (
        {
            "caller": "1001",
            "details": "A (1002) → Via trunk: T " * 5000
            + "x → Ended by y " * 5000
            + "\n(1002)",
        },
        "kept",
    ),
    ({"caller": "1001", "details": "Inbound: x " * 50_000 + "\n(1002) →"}, "kept"),
    ({"caller": "1001", "details": "Inbound: x " * 50_000}, "kept"),
    ({"caller": "+((", "details": DIALLED}, "kept"),
    ({"caller": "AGM line"}, "agm_line"),
    ({"caller": "agm line"}, "kept"),
]


def test_rejection_rules_assign_expected_outcomes(spark):
    source = make_inputs(
        spark,
        call_log=[
            make_call_row(index, site_id=index, **overrides)
            for index, (overrides, _) in enumerate(OUTCOME_CASES)
        ],
    )
    assert collect_sorted_tuples(
        calls.call_rejection_audit(spark, source), "site_id", "outcome"
    ) == list(enumerate(outcome for _, outcome in OUTCOME_CASES))


def test_staff_call_flags_match_reference_regexes_on_random_text(spark):
    # Generate synthetic call routes from realistic fragments.
    fragments = [
        "x",
        "\n",
        " ",
        "→",
        " → ",
        "(1001)",
        "(1001) → Via trunk: ",
        "→ Ended by ",
        "Inbound: ",
        "?",
    ]
    rng = random.Random(6)
    routes = [
        "".join(rng.choices(fragments, k=rng.randint(1, 16))) for _ in range(20_000)
    ]
    hops = ["x", "\n", "(1001)", "(1001)_→_Via trunk: ", "_→_Ended by "]
    for _ in range(20_000):
        route = "".join(rng.choices(hops, [4, 1, 2, 2, 3], k=rng.randint(6, 14)))
        routes.append(re.sub("_", lambda _: rng.choice("  \n"), route))
    expected = [
        (
            row_id,
            any(re.search(pattern, route) for pattern in STAFF_ROUTE_PATTERNS),
            bool(re.search(r"Ended by .*\(1001\)", route)),
        )
        for row_id, route in enumerate(routes)
    ]
    rows = [
        make_call_row(row_id, caller="1001", details=route)
        for row_id, route in enumerate(routes)
    ]
    flags_df = calls.staff_call_flags(spark, make_inputs(spark, call_log=rows))
    assert (
        collect_sorted_tuples(flags_df, "row_id", "staff_route", "self_ended")
        == expected
    )


def test_durations_and_directions_are_converted(spark):
    rows = [
        make_call_row(1),
        make_call_row(2, status="Unanswered", talking="bad", direction="Outbound"),
        make_call_row(3, talking="bad", direction=None),
    ]
    cleaned_df = calls.call_log_cleaning(spark, make_inputs(spark, call_log=rows))
    assert collect_sorted_tuples(
        cleaned_df, "row_id", "ringing_sec", "talking_min", "direction", "is_incoming"
    ) == [
        (1, 7, 1.67, "Incoming", 1),
        (2, 7, 0, "Outgoing", 0),
        (3, 7, None, None, 0),
    ]


def test_cleaning_rules_are_configurable(spark):
    rows = [
        make_call_row(1, caller="AGM", call_time="26.02.2025"),
        make_call_row(2, caller="EGM"),
        make_call_row(3, caller="1001", details="Paged the desk"),
    ]
    rules = CallRules(
        meeting_prefix="EGM", extra_staff_routes=["^Paged"], time_formats=["dd.MM.yyyy"]
    )
    cleaned_df = calls.call_log_cleaning(
        spark, make_inputs(spark, call_log=rows), rules=rules
    )
    assert collect_sorted_tuples(cleaned_df, "row_id", "call_date") == [
        (1, date(2025, 2, 26))
    ]


def test_unknown_columns_pass_through(spark, tmp_path):
    call_log_df = make_inputs(spark, call_log=[make_call_row(1)]).tables["call_log"]
    call_log_df.withColumn("Trunk No.", lit(4)).write.parquet(
        str(tmp_path / "call_log.parquet")
    )
    (call,) = calls.call_log_cleaning(spark, str(tmp_path)).collect()
    assert call["Trunk No."] == 4
    assert (
        not {"call_id", "sentiment", "summary", "transcription"} & call.asDict().keys()
    )


@pytest.mark.parametrize("absent", ["Exchange", "Python", "transcription"])
def test_cleaning_plan_has_no_shuffle_python_udf_or_unused_column(
    spark, folders, absent
):
    assert absent not in get_executed_plan(
        calls.call_log_cleaning(spark, folders["ordinary"])
    )


def test_daily_tables_are_overwritten_and_missing_reports_are_logged(
    spark, output, caplog
):
    rows = [
        make_call_row(1, status="Waiting"),
        make_call_row(2),
        make_call_row(3, day=date(2025, 2, 25), site_id=2, direction="Outbound"),
    ]
    source = make_inputs(spark, call_log=rows)
    calls.daily_call_tables(spark, source, output, as_of=datetime(2025, 2, 26))
    written_df = calls.daily_call_tables(spark, source, output)
    assert collect_sorted_tuples(
        written_df, "target_table", "row_id", "source_row"
    ) == [("all", 2, None), ("incoming", 2, 1)]
    assert collect_sorted_tuples(Store(spark, output).read("missing_reports")) == [
        (2, "call_report_20252602.csv")
    ]
    assert "call_report_20252602.csv" in caplog.text


def test_history_merge_overwrites_month_only_with_newer_report(spark, output):
    def merge(*rows: dict) -> list[int]:
        return [
            row_id
            for (row_id,) in collect_sorted_tuples(
                calls.call_history_merge(
                    spark, make_inputs(spark, call_log=rows), output
                ),
                "row_id",
            )
        ]

    january_call = make_call_row(1, day=date(2025, 1, 31))
    february_call = make_call_row(2, day=date(2025, 2, 10))
    assert merge(january_call, february_call, make_call_row(3, site_id=2)) == [1, 2, 3]
    assert merge(january_call, make_call_row(4, day=date(2025, 2, 9))) == [1, 2, 3]
    assert merge(make_call_row(5, day=date(2025, 2, 11))) == [1, 3, 5]
    assert merge(
        make_call_row(6, day=date(2025, 2, 12), status="Waiting"),
        make_call_row(7, report_file="notes.csv"),
    ) == [1, 3]
    assert collect_sorted_tuples(Store(spark, output).read("undated_reports")) == [
        (1, "notes.csv", 1)
    ]


def test_reports_are_read_from_site_folders(spark, tmp_path, output):
    files = {
        "site_id=1/call_report_20252602.csv": make_call_report("due", "AGM"),
        "site_id=1/call_report_20252502.csv": make_call_report("old"),
        "site_id=2/call_report_20252502.csv": make_call_report("old"),
        "site_id=3/call_report_20252602.csv": b"Export failed",
    }
    for name, content in files.items():
        path = tmp_path / "reports" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    assert collect_sorted_tuples(
        calls.report_folder_call_tables(spark, str(tmp_path / "reports"), output),
        "site_id",
        "caller",
    ) == [(1, "due")]
    assert collect_sorted_tuples(
        Store(spark, output).read("report_errors"), "site_id", "reason"
    ) == [
        (2, "missing"),
        (3, "missing_header"),
    ]
