"""Filter, cast, deduplicate and audit queue tickets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, timestamp_add, to_date

from scripdesk.functions.columns import (
    ColumnOrName,
    first_matching_label,
    alias_columns,
    evaluate_once,
)
from scripdesk.functions.numbers import nearest_integer, valid_duration
from scripdesk.functions.text import tidy_text
from scripdesk.functions.times import parse_timestamp, time_of_day
from scripdesk.operators.joins import lookup_join
from scripdesk.operators.ordering import get_latest_per_key

CLOCK_COLUMNS = ("enter_time", "callout_time", "resolved_time")
DURATION_COLUMNS = ("wait_min", "serve_min")

# Normalised values that the ticket machine records when a visitor gives no name.
MISSING_NAME_VALUES = ("", "no name given")


def filter_by_roster(visits: DataFrame, roster: DataFrame) -> DataFrame:
    """Keep the rows whose ``username`` exactly matches a roster entry."""
    return lookup_join(visits, roster.select("username"), ["username"], "left_semi")


def with_visitor(visits: DataFrame) -> DataFrame:
    """Add the normalised name as the ``visitor`` identifier and drop visits without a name."""
    return visits.withColumn(
        "visitor", evaluate_once(tidy_text("visitor_name"))
    ).filter(~col("visitor").isin(*MISSING_NAME_VALUES))


def with_enquiry(visits: DataFrame) -> DataFrame:
    """Add the normalised ``details`` text as ``enquiry`` and drop visits without details."""
    return visits.withColumn("enquiry", evaluate_once(tidy_text("details"))).filter(
        "enquiry <> ''"
    )


def get_timestamped_visits(visits: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select ``queue_no``, ``arrived_at`` and the given columns for visits with a parseable arrival time."""
    timestamped_visits = visits.select(
        "queue_no",
        evaluate_once(parse_timestamp("visit_ts")).alias("arrived_at"),
        *columns,
    )
    return timestamped_visits.filter("arrived_at IS NOT NULL")


def get_distinct_tickets(visits: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Deduplicate the output of ``get_timestamped_visits``. Rows that share a ``queue_no`` are exact duplicates."""
    return get_timestamped_visits(visits, *columns).distinct()


def cast_visit_columns(visits: DataFrame) -> DataFrame:
    """Cast for the dashboard: clock times to seconds, durations to whole minutes and ``visit_ts`` to a timestamp."""
    return visits.withColumns(
        {
            **{name: time_of_day(name) for name in CLOCK_COLUMNS},
            **{name: nearest_integer(name) for name in DURATION_COLUMNS},
            "visit_ts": parse_timestamp("visit_ts"),
        }
    )


def merge_history(
    visits: DataFrame, extract_records: DataFrame, time_formats: Sequence[str]
) -> DataFrame:
    """Merge live visits and extract records into one row per ticket, with its ``copies`` count and arrival time.

    A live visit takes precedence, then the last record of the highest ``extract_id``. ``time_source`` indicates whether
    ``arrived_at`` was parsed from ``visit_ts``, derived from ``daily_date`` and ``enter_time``, or is missing.
    """
    all_visits = visits.unionByName(extract_records, allowMissingColumns=True).filter(
        "queue_no IS NOT NULL"
    )
    order_cols = [isnull("extract_id"), "extract_id", "element_no"]
    deduplicated = get_latest_per_key(
        all_visits, ["queue_no"], order_cols, *alias_columns(copies="count(*)")
    )
    midnight = to_date("daily_date").cast("timestamp_ntz")
    arrival_candidates = {
        "visit_ts": parse_timestamp("visit_ts", time_formats),
        "enter_time": timestamp_add("SECOND", time_of_day("enter_time"), midnight),
    }
    time_source = first_matching_label(
        {name: timestamp.isNotNull() for name, timestamp in arrival_candidates.items()},
        "none",
    )
    return deduplicated.drop("element_no").withColumns(
        {
            "arrived_at": coalesce(*arrival_candidates.values()),
            "time_source": time_source,
        }
    )


def audit_visits(visits: DataFrame, roster: DataFrame) -> DataFrame:
    """Count, per raw username, the data quality issues that exclude visits from a scorecard or distort it."""
    parsed_visits = visits.select(
        "username",
        "queue_no",
        "user_id",
        *alias_columns(
            wait=valid_duration("wait_min"),
            serve=valid_duration("serve_min"),
            arrival=parse_timestamp("visit_ts"),
        ),
    )
    counts = parsed_visits.groupBy("username").agg(
        *alias_columns(
            visit_count="count(*)",
            repeated_rows="count(*) - count(DISTINCT queue_no)",
            bad_wait="count(*) - count(wait)",
            bad_serve="count(*) - count(serve)",
            usable_rows="count(wait, serve)",
            bad_time="count(*) - count(arrival)",
            no_user_id="count(*) - count(user_id)",
        )
    )
    roster_usernames = roster.selectExpr("username", "true AS listed").distinct()
    audit = counts.join(roster_usernames, "username", "left")
    return audit.select(
        "username", *alias_columns(on_roster="listed IS NOT NULL"), *counts.columns[1:]
    )
