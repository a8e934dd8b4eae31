"""Agent scorecards: waiting time, serving time and cases, scaled across agents and weighted into one score.

Scoring has two steps. ``compute_agent_totals`` reduces visits to additive totals that can be merged across days or
streaming micro-batches. ``score_agents`` then works on one row per roster agent and period.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    desc,
    explode,
    lit,
    rank,
    sequence,
    to_date,
    when,
)

from scripdesk.functions.columns import alias_columns, evaluate_once
from scripdesk.functions.numbers import is_valid_duration, two_decimals
from scripdesk.functions.times import parse_timestamp, timestamp_literal
from scripdesk.operators.shaping import route_rows
from scripdesk.operators.walkins.visits import filter_by_roster

ALL_TIME = "all_"
SCHEDULED_PERIODS = ("1_weeks", "4_weeks", ALL_TIME, "yesterday", "YTD")

# Minutes are split into a multiple of this step, which sums exactly, and a small remainder. The last digit of a plain
# floating-point sum would depend on row order, and that digit determines how a mean such as 6.025 is rounded.
SUM_QUANTIZATION_STEP = 2.0**-16
AGENT_AGGREGATES = {
    "visit_count": "count(*)",
    "resolved_cases": "count(user_id)",
    "wait_steps": f"sum(wait_min - wait_min % {SUM_QUANTIZATION_STEP}D)",
    "wait_rest": f"sum(wait_min % {SUM_QUANTIZATION_STEP}D)",
    "serve_steps": f"sum(serve_min - serve_min % {SUM_QUANTIZATION_STEP}D)",
    "serve_rest": f"sum(serve_min % {SUM_QUANTIZATION_STEP}D)",
}

# Means within this relative tolerance differ only by floating-point error from the division.
RELATIVE_TOLERANCE = 1e-14


@dataclass(frozen=True)
class Weights:
    """The weight of each metric in the score."""

    wait: float = 0.2
    serve: float = 0.3
    cases: float = 0.5


def in_period(timestamp: Column, label: str, as_of: datetime) -> Column:
    """Check whether a timestamp is in period ``all_``, ``yesterday``, ``YTD`` or ``<n>_weeks``, relative to ``as_of``.

    Only ``yesterday`` has an upper bound, and only ``all_`` matches a null timestamp.
    """
    if label == ALL_TIME:
        return lit(True)
    if label == "yesterday":
        return to_date(timestamp) == as_of.date() - timedelta(days=1)
    if label == "YTD":
        return timestamp >= timestamp_literal(datetime(as_of.year, 1, 1))
    if weeks_match := re.fullmatch(r"([0-9]+)_weeks", label):
        return timestamp >= timestamp_literal(
            as_of - timedelta(weeks=int(weeks_match[1]))
        )
    raise ValueError(
        f"Unknown period {label!r}; use all_, yesterday, YTD or <n>_weeks."
    )


def filter_eligible_visits(visits: DataFrame, roster: DataFrame) -> DataFrame:
    """Keep the visits eligible for scoring: those served by roster agents, with valid waiting and serving times."""
    valid_visits = visits.filter(
        is_valid_duration("wait_min") & is_valid_duration("serve_min")
    )
    return filter_by_roster(
        valid_visits.select("username", "user_id", "visit_ts", "wait_min", "serve_min"),
        roster,
    )


def compute_agent_totals(eligible_visits: DataFrame, group_col: str) -> DataFrame:
    """Aggregate eligible visits by ``group_col`` and agent. A case is a visit with a non-null ``user_id``."""
    return eligible_visits.groupBy(group_col, "username").agg(
        *alias_columns(**AGENT_AGGREGATES)
    )


def compute_period_totals(
    visits: DataFrame,
    roster: DataFrame,
    periods: Sequence[str],
    as_of: datetime,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Compute agent totals for several overlapping periods in one scan of a table or stream."""
    timestamped_visits = filter_eligible_visits(visits, roster).withColumn(
        "arrived_at", parse_timestamp("visit_ts", time_formats)
    )
    period_filters = {
        label: in_period(col("arrived_at"), label, as_of) for label in periods
    }
    return compute_agent_totals(
        route_rows(timestamped_visits, period_filters, "period_label"), "period_label"
    )


def min_max_scale(metric: str, window: WindowSpec, *, invert: bool = False) -> Column:
    """Scale a metric to 0..1 over a window. If all values are equal, return 1 regardless of ``invert``."""
    min_value = F.min(metric).over(window)
    max_value = F.max(metric).over(window)
    value_range = max_value - min_value
    scaled = (col(metric) - min_value) / value_range
    return when(
        value_range > max_value * RELATIVE_TOLERANCE, 1 - scaled if invert else scaled
    ).otherwise(1.0)


def score_agents(
    totals: DataFrame, group_col: str, weights: Weights = Weights()
) -> DataFrame:
    """Score agents relative to others with the same ``group_col`` value. The score uses unrounded means."""
    means = totals.selectExpr(
        group_col,
        "username",
        "resolved_cases",
        "(wait_steps + wait_rest) / visit_count AS wait",
        "(serve_steps + serve_rest) / visit_count AS serve",
    )
    group_window = Window.partitionBy(group_col)
    score = (
        weights.wait * min_max_scale("wait", group_window, invert=True)
        + weights.serve * min_max_scale("serve", group_window, invert=True)
        + weights.cases * min_max_scale("resolved_cases", group_window)
    )
    return means.select(
        group_col,
        "username",
        *alias_columns(
            avg_waiting_time=two_decimals("wait"),
            avg_serving_time=two_decimals("serve"),
        ),
        "resolved_cases",
        *alias_columns(score_pct=two_decimals(score * 100)),
    )


def order_by_score(scorecards: DataFrame, group_col: str) -> DataFrame:
    """Repartition by ``group_col`` and sort by descending score, so each scorecard can be written as one report."""
    return scorecards.repartition(group_col).sortWithinPartitions(
        group_col, desc("score_pct"), "username"
    )


def build_rolling_scorecards(
    visits: DataFrame,
    roster: DataFrame,
    start_date: date,
    end_date: date,
    lookback_days: int,
    weights: Weights = Weights(),
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Build a ranked scorecard for each ``as_of_date`` in a range, over the preceding ``lookback_days`` calendar days.

    Visits are pre-aggregated per day, so only the daily totals are exploded across the dates they contribute to.
    """
    dated_visits = filter_eligible_visits(visits, roster).withColumn(
        "day", evaluate_once(to_date(parse_timestamp("visit_ts", time_formats)))
    )
    daily_totals = compute_agent_totals(
        dated_visits.filter(
            col("day").between(start_date - timedelta(days=lookback_days), end_date)
        ),
        "day",
    )
    exploded_totals = daily_totals.withColumn(
        "as_of_date",
        explode(sequence(date_add("day", 1), date_add("day", lookback_days))),
    )
    rolling_totals = (
        exploded_totals.filter(col("as_of_date").between(start_date, end_date))
        .groupBy("as_of_date", "username")
        .agg(*alias_columns(**{name: f"sum({name})" for name in AGENT_AGGREGATES}))
    )
    rank_window = Window.partitionBy("as_of_date").orderBy(desc("score_pct"))
    return score_agents(rolling_totals, "as_of_date", weights).withColumn(
        "rank_no", rank().over(rank_window)
    )
