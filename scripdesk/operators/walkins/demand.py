"""Walk-in demand metrics: volumes by issuer and hour, queue length, agent utilisation and repeat visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lead, lit

from scripdesk.functions.columns import alias_columns, evaluate_once
from scripdesk.functions.numbers import valid_duration
from scripdesk.functions.times import epoch_seconds, hour_start, time_of_day
from scripdesk.operators.joins import measured
from scripdesk.operators.next_event import find_next_events
from scripdesk.operators.walkins.visits import (
    filter_by_roster,
    get_distinct_tickets,
    get_timestamped_visits,
    with_visitor,
)
from scripdesk.sources.schemas import ISSUER_COLUMNS

SECONDS_PER_WEEK = 7 * 24 * 3600


def compute_issuer_volumes(visits: DataFrame) -> DataFrame:
    """Compute monthly visits per issuer and their share of all visits, unpivoting issuer columns after aggregation."""
    visits_by_month = get_timestamped_visits(visits, *ISSUER_COLUMNS).groupBy(
        *alias_columns(month_start="trunc(arrived_at, 'month')")
    )
    counts = visits_by_month.agg(
        *alias_columns(
            all_visits="count(*)",
            **{name: f"count_if({name} > 0)" for name in ISSUER_COLUMNS},
        )
    )
    volumes = counts.unpivot(
        ["month_start", "all_visits"], ISSUER_COLUMNS, "issuer", "visit_count"
    )
    return volumes.filter("visit_count > 0").selectExpr(
        "month_start",
        "issuer",
        "visit_count",
        "visit_count / all_visits AS visit_share",
    )


def count_concurrent_tickets(
    visits: DataFrame, start_col: str, end_col: str, *group_cols: str
) -> DataFrame:
    """Count tickets active between ``start_col`` and ``end_col`` as ``present``, at each start or end ``second``.

    Starts and ends are pre-aggregated per second, so a day's running sum covers at most 86,400 rows.
    """
    partition_cols = ("visit_date", *group_cols)
    time_cols = alias_columns(
        visit_date="to_date(daily_date)",
        began=evaluate_once(time_of_day(start_col)),
        ended=evaluate_once(time_of_day(end_col)),
    )
    intervals = (
        visits.select("queue_no", *group_cols, *time_cols)
        .filter("visit_date IS NOT NULL AND ended > began")
        .distinct()
    )
    events = intervals.selectExpr(
        *partition_cols, "stack(2, began, 1, ended, -1) AS (second, step)"
    )
    net_changes = events.groupBy(*partition_cols, "second").agg(
        *alias_columns(change="sum(step)", starts="count_if(step > 0)")
    )
    return net_changes.withColumn(
        "present",
        F.sum("change").over(Window.partitionBy(*partition_cols).orderBy("second")),
    )


def find_peak_queue(visits: DataFrame) -> DataFrame:
    """Return each day's peak queue length and the second at which it was first reached."""
    counts_by_day = count_concurrent_tickets(
        visits, "enter_time", "callout_time"
    ).groupBy("visit_date")
    return counts_by_day.agg(
        *alias_columns(
            visit_count="sum(starts)",
            peak_waiting="max(present)",
            peak_start_sec="max_by(second, struct(present, -second))",
        )
    )


def compute_agent_busy_time(visits: DataFrame) -> DataFrame:
    """Compute on-duty time (first call-out to last resolution), serving time and utilisation per day and agent.

    When visits overlap, for example because a ticket was left open, the overlapping time is counted once.
    """
    shift_key = ("visit_date", "username")
    next_event_sec = lead("second").over(
        Window.partitionBy(*shift_key).orderBy("second")
    )
    intervals = count_concurrent_tickets(
        visits, "callout_time", "resolved_time", "username"
    ).withColumn("until", next_event_sec)
    shifts = intervals.groupBy(*shift_key).agg(
        *alias_columns(
            visit_count="sum(starts)",
            on_duty_sec="sum(until - second)",
            serving_sec="sum(until - second) FILTER (WHERE present > 0)",
        )
    )
    return shifts.withColumn("utilisation", expr("serving_sec / on_duty_sec"))


def compute_repeat_rates(
    visits: DataFrame, roster: DataFrame, within_sec: int = SECONDS_PER_WEEK
) -> DataFrame:
    """Compute the share of each roster agent's visits whose visitor returned to any agent within ``within_sec``."""
    tickets = get_distinct_tickets(with_visitor(visits), "visitor", "username")
    arrivals = measured(
        tickets.groupBy(
            "visitor", *alias_columns(second=epoch_seconds("arrived_at")), "username"
        ).count()
    )
    next_visits = find_next_events(
        arrivals.withColumn("event_id", lit(0)), ["visitor"], within_sec
    )
    roster_visits = filter_by_roster(arrivals, roster).join(
        next_visits, ["visitor", "second"], "left"
    )
    aggregates = alias_columns(
        visit_count="sum(count)", followed_up="sum(if(delay_sec IS NULL, 0, count))"
    )
    agent_counts = roster_visits.groupBy("username").agg(*aggregates)
    return agent_counts.withColumn("repeat_rate", expr("followed_up / visit_count"))


def compute_hourly_contact_load(visits: DataFrame, calls: DataFrame) -> DataFrame:
    """Aggregate walk-in tickets and cleaned incoming calls by hour, omitting hours that have neither."""
    walk_ins = get_distinct_tickets(
        visits, *alias_columns(wait=valid_duration("wait_min"))
    )
    incoming_calls = calls.filter("is_incoming = 1").selectExpr(
        "call_time AS arrived_at", "is_incoming", "status"
    )
    contacts = walk_ins.unionByName(incoming_calls, allowMissingColumns=True)
    return contacts.groupBy(*alias_columns(hour_start=hour_start("arrived_at"))).agg(
        *alias_columns(
            visit_count="count(queue_no)",
            incoming_calls="count(is_incoming)",
            missed_calls="count_if(status = 'Unanswered')",
            avg_wait_min="avg(wait)",
        )
    )
