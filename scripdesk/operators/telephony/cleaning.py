"""Clean raw call report records to produce customer calls.

All transformations are row-level, with no shuffles or Python UDFs, so they support both batch and streaming input.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, expr, isnull, lit, startswith, to_date, when

from scripdesk.functions.columns import (
    first_matching_label,
    alias_columns,
    quoted,
    recode,
)
from scripdesk.functions.numbers import two_decimals
from scripdesk.functions.text import contains_pattern
from scripdesk.functions.times import duration_seconds, parse_timestamp
from scripdesk.operators.shaping import route_rows

# Matches a caller that is an extension: four digits, alone or in parentheses after a name.
EXTENSION_CALLER_PATTERN = r"^(.+\s\(\d{4}\)|\d{4})$"

# Routes that the telephone system records for calls between staff. Patterns are searched for anywhere in the text,
# so the first only needs to match one character of the name before the extension.
STAFF_ROUTE_PATTERNS = (
    r".\(\d{4}\)\s→\sVia trunk: .+\s→\sEnded by .+\(\d{4}\)",
    r"^Dialed: .+?\(\d{4}\)(\s?\?| →)",
    r"^\d{4}$",
    r"Inbound: .+?\(\d{4}\)(\s?\?| →)",
)

DIRECTION_NAMES = {"Inbound": "Incoming", "Outbound": "Outgoing"}

# Report columns excluded from all call tables.
DROPPED_COLUMNS = ("call_id", "sentiment", "summary", "transcription")

CALL_COLUMNS = (
    "call_time",
    "call_date",
    "caller",
    "callee",
    "direction",
    "status",
    "ringing_sec",
    "talking_min",
    "details",
    "is_incoming",
)

# Target tables for cleaned calls, mapped to their filter conditions.
DAILY_TABLE_FILTERS = {
    "incoming": "direction = 'Incoming'",
    "outgoing": "direction = 'Outgoing'",
    "all": "true",
}
HISTORY_TABLE_FILTERS = {
    "answered": "status = 'Answered'",
    "unanswered": "status = 'Unanswered'",
    "inbound": "direction = 'Incoming'",
    "outbound": "direction = 'Outgoing'",
    "all": "true",
}

OUTCOME_KEPT = "kept"


@dataclass(frozen=True)
class CallRules:
    """Cleaning settings specific to a telephone system.

    ``meeting_prefix`` is the caller name prefix of shareholder meeting lines. ``extra_staff_routes`` are additional
    regular expressions for routes between staff. ``time_formats`` are Spark datetime patterns accepted in addition
    to ``yyyy-MM-dd HH:mm:ss``.
    """

    meeting_prefix: str = "AGM"
    extra_staff_routes: Sequence[str] = ()
    time_formats: Sequence[str] = ()


def build_staff_call_flags(rules: CallRules = CallRules()) -> dict[str, Column]:
    """Build the flags that identify staff calls, including the combined ``is_staff_call``. Flags are never null."""
    is_extension = contains_pattern("caller", EXTENSION_CALLER_PATTERN)
    route_patterns = (*STAFF_ROUTE_PATTERNS, *rules.extra_staff_routes)
    staff_route = reduce(
        or_, (contains_pattern("details", pattern) for pattern in route_patterns)
    )
    # Prepend the caller on its own line so a static regex can match the caller's extension with a backreference.
    caller_and_route = concat("caller", lit("\n"), "details")
    ended_by_caller = contains_pattern(
        caller_and_route, r"\A(\d{4})(?s:.*?)\n(?>.*?Ended by ).*?\(\1\)"
    )
    self_ended = contains_pattern("caller", r"\A\d{4}\z") & ended_by_caller
    return {
        "is_extension": is_extension,
        "staff_route": staff_route,
        "self_ended": self_ended,
        "is_staff_call": is_extension & (staff_route | self_ended),
    }


def classify_line(rules: CallRules = CallRules()) -> Column:
    """Label each record with the first rule that drops it, or ``kept``. Nulls cause a drop only in ``call_time``."""
    drop_conditions = {
        "waiting": expr("status = 'Waiting'"),
        "internal": expr("direction = 'Internal'"),
        "inbound_queue": expr("direction = 'Inbound Queue'"),
        "bad_time": isnull(parse_timestamp("call_time", rules.time_formats)),
        "staff_call": build_staff_call_flags(rules)["is_staff_call"],
        "agm_line": startswith("caller", lit(rules.meeting_prefix)),
    }
    return first_matching_label(drop_conditions, OUTCOME_KEPT)


def clean_calls(records: DataFrame, rules: CallRules = CallRules()) -> DataFrame:
    """Filter to customer calls and parse them, with ring time in seconds and talk time in minutes (0 if unanswered).

    Unrecognised columns pass through. Those that precede ``call_time`` in the input stay at the front.
    """
    talking_min = two_decimals(duration_seconds("talking") / 60)
    parsed_df = records.filter(classify_line(rules) == OUTCOME_KEPT).withColumns(
        {
            "call_time": parse_timestamp("call_time", rules.time_formats),
            "direction": recode("direction", DIRECTION_NAMES),
            "ringing_sec": duration_seconds("ringing"),
            "talking_min": when(expr("status = 'Unanswered'"), 0.0).otherwise(
                talking_min
            ),
        }
    )
    is_incoming = expr("INT(direction <=> 'Incoming')")
    calls = parsed_df.withColumns(
        {"call_date": to_date("call_time"), "is_incoming": is_incoming}
    )

    def get_extra_cols(names: Sequence[str]) -> list[str]:
        known_cols = {*CALL_COLUMNS, *DROPPED_COLUMNS, "ringing", "talking"}
        return quoted(name for name in names if name not in known_cols)

    time_index = records.columns.index("call_time")
    return calls.select(
        *get_extra_cols(records.columns[:time_index]),
        *CALL_COLUMNS,
        *get_extra_cols(records.columns[time_index:]),
    )


def count_outcomes(records: DataFrame, rules: CallRules = CallRules()) -> DataFrame:
    """Count the records kept and the records dropped by each rule, per report."""
    grouped = records.groupBy(
        "site_id", "report_file", *alias_columns(outcome=classify_line(rules))
    )
    return grouped.agg(*alias_columns(row_count="count(*)"))


def route_calls(calls: DataFrame, table_filters: dict[str, str]) -> DataFrame:
    """Emit each cleaned call once per matching table filter, with the table name in ``target_table``."""
    return route_rows(
        calls,
        {table: expr(condition) for table, condition in table_filters.items()},
        "target_table",
    )
