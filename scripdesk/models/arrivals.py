"""Forecast visitor arrivals for each opening hour."""

from __future__ import annotations

import json
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    expr,
    from_json,
    get,
    lit,
)

from scripdesk.functions.columns import alias_columns
from scripdesk.operators.walkins.visits import get_distinct_tickets
from scripdesk.scratch import materialize

OPENING_HOURS = range(8, 17)

# Weekly exponential decay factors. Volume drifts quickly, while weekly seasonality changes slowly.
VOLUME_DECAY = 0.7
PATTERN_DECAY = 0.95

# Prior strength, in visits, for smoothing each weekday's hourly distribution towards the distribution over all days.
SHARED_PATTERN_PRIOR_VISITS = 500


def forecast_arrivals(
    visits: DataFrame, start_date: date, horizon_days: int
) -> DataFrame:
    """Return forecast and actual arrivals per opening hour, training only on tickets before ``start_date``."""
    group_cols = alias_columns(
        visit_date="to_date(arrived_at)", hour_of_day="hour(arrived_at)"
    )
    hourly_counts = materialize(
        get_distinct_tickets(visits).groupBy(*group_cols).count(), "hourly-arrivals"
    )
    weekly_forecast = estimate_weekly_arrivals(
        hourly_counts.filter(col("visit_date") < start_date), start_date
    )
    calendar = visits.sparkSession.range(0, horizon_days, numPartitions=1).select(
        *alias_columns(visit_date=date_add(lit(start_date), expr("INT(id)"))),
        explode(lit(list(OPENING_HOURS))).alias("hour_of_day"),
    )
    by_hour_of_week = from_json(
        lit(json.dumps(weekly_forecast.ravel().tolist())), "ARRAY<DOUBLE>"
    )
    forecast = get(by_hour_of_week, expr("weekday(visit_date) * 24 + hour_of_day"))
    joined = calendar.join(hourly_counts, ["visit_date", "hour_of_day"], "left")
    metric_cols = alias_columns(
        actual_visits="coalesce(count, 0)", forecast_visits=forecast
    )
    return joined.select("visit_date", "hour_of_day", *metric_cols)


def estimate_weekly_arrivals(history: DataFrame, start_date: date) -> np.ndarray:
    """Estimate arrivals by weekday and hour by scaling the long-term seasonal pattern to the recent weekly volume.

    History is aggregated in Spark to at most 168 rows, one per hour of the week, before being collected to the driver.
    """
    history_with_age = history.withColumn(
        "days_ago", datediff(lit(start_date), "visit_date")
    )
    hourly_stats = history_with_age.groupBy(
        *alias_columns(weekday="weekday(visit_date)"), "hour_of_day"
    ).agg(
        *alias_columns(
            volume=f"sum(count * power({VOLUME_DECAY}, (days_ago - 1) DIV 7))",
            pattern=f"sum(count * power({PATTERN_DECAY}, (days_ago - 1) DIV 7))",
            days="max(days_ago)",
        )
    )
    pattern = np.zeros((7, 24))
    volume = 0.0
    history_days = 7
    for row in hourly_stats.collect():
        pattern[row.weekday, row.hour_of_day] = row.pattern
        volume = volume + row.volume
        history_days = max(history_days, row.days)
    if not pattern.any():
        return pattern
    weekly_volume = (
        volume * (1 - VOLUME_DECAY) / (1 - VOLUME_DECAY ** (history_days / 7))
    )
    weekday_totals = pattern.sum(axis=1, keepdims=True)
    hourly_shares = (
        pattern + SHARED_PATTERN_PRIOR_VISITS * pattern.sum(axis=0) / pattern.sum()
    ) / (weekday_totals + SHARED_PATTERN_PRIOR_VISITS)
    return weekly_volume * weekday_totals / pattern.sum() * hourly_shares
