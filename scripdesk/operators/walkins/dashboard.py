"""Walk-in dashboard metrics, computed from roster agents' visits or the output of ``aggregate_by_agent``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, row_number, when

from scripdesk.functions.columns import alias_columns, evaluate_once
from scripdesk.functions.numbers import is_valid_duration, nearest_integer
from scripdesk.functions.text import tidy_text
from scripdesk.functions.times import time_of_day
from scripdesk.operators.ordering import get_most_frequent
from scripdesk.operators.shaping import union_labelled, rollup_with_total
from scripdesk.operators.walkins.scorecard import (
    ALL_TIME,
    AGENT_AGGREGATES,
    score_agents,
)
from scripdesk.operators.walkins.visits import (
    MISSING_NAME_VALUES,
    with_enquiry,
    with_visitor,
)

DEFAULT_TOP_N = 10

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def get_top_counters(visits: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the counters with the most visits."""
    return get_most_frequent(visits, "counter_no", top_n, "visit_count")


def get_top_visitors(visits: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the named visitors with the most visits."""
    return get_most_frequent(with_visitor(visits), "visitor", top_n, "visit_count")


def get_top_enquiries(visits: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the most frequent enquiries, ignoring case and spacing."""
    return get_most_frequent(with_enquiry(visits), "enquiry", top_n, "visit_count")


def get_top_hours(visits: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the hours of the day with the most arrivals."""
    return get_most_frequent(
        visits.withColumn("hour_of_day", evaluate_once(_entry_hour())),
        "hour_of_day",
        top_n,
        "visit_count",
    )


def aggregate_by_agent(visits: DataFrame) -> DataFrame:
    """Aggregate visits into one row per agent with the totals needed for the scorecard and mean duration tiles.

    The tiles treat durations as the feed does: round to whole minutes, then exclude negative values.
    """
    aggregates = {
        name: expr(f"{agg_expr} FILTER (WHERE counted)")
        for name, agg_expr in AGENT_AGGREGATES.items()
    }
    for duration_col in ("wait_min", "serve_min"):
        rounded_minutes = when(
            nearest_integer(duration_col) >= 0,
            nearest_integer(duration_col).cast("double"),
        )
        aggregates |= {
            f"{duration_col}_visits": count(rounded_minutes),
            f"{duration_col}_total": F.sum(rounded_minutes),
        }
    is_eligible = is_valid_duration("wait_min") & is_valid_duration("serve_min")
    return (
        visits.withColumn("counted", is_eligible)
        .groupBy("username")
        .agg(*alias_columns(**aggregates))
    )


def compute_mean_minutes(agent_totals: DataFrame, duration_col: str) -> DataFrame:
    """Compute the mean of a whole-minute duration, per agent and overall, as ``avg_<duration_col>``."""
    aggregates = {
        "visit_count": "coalesce(sum(visits), 0)",
        f"avg_{duration_col}": "sum(minutes) / sum(visits)",
    }
    return rollup_with_total(
        _get_agent_duration_totals(agent_totals, duration_col),
        ["username"],
        ["agent", "overall"],
        *alias_columns(**aggregates),
    )


def compute_serving_time_means(agent_totals: DataFrame) -> DataFrame:
    """Return one row with two serving time averages: the unweighted mean of agent means and the pooled mean."""
    return _get_agent_duration_totals(agent_totals, "serve_min").agg(
        *alias_columns(
            agent_count="count(*)",
            visit_count="coalesce(sum(visits), 0)",
            mean_of_agent_means="avg(minutes / visits)",
            pooled_mean="sum(minutes) / sum(visits)",
        )
    )


def estimate_duration_percentiles(visits: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of waiting and serving time, per agent and overall, using mergeable sketches."""
    durations = visits.selectExpr(
        "username",
        "stack(2, 'wait', wait_min, 'serve', serve_min) AS (metric, minutes)",
    )
    summaries = (
        durations.filter(is_valid_duration("minutes"))
        .groupingSets([("metric", "username"), ("metric",)], "metric", "username")
        .agg(
            *alias_columns(
                row_level="if(grouping(username) = 0, 'agent', 'overall')",
                value_count="count(*)",
                quantiles=f"percentile_approx(minutes, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})",
            )
        )
    )
    quantiles = alias_columns(
        p50="quantiles[0]", p90="quantiles[1]", p99="quantiles[2]"
    )
    return summaries.select(
        "metric", "row_level", "username", "value_count", *quantiles
    )


def dashboard_tiles(
    visits: DataFrame, agent_totals: DataFrame, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return all dashboard metrics in long format, with columns ``tile``, ``label`` and ``figure``."""

    def select_tile_columns(df: DataFrame, label_col: str, value_col: str) -> DataFrame:
        return df.selectExpr(
            f"CAST({label_col} AS STRING) AS label",
            f"CAST({value_col} AS DOUBLE) AS figure",
        )

    mean_cols = ["mean_of_agent_means", "pooled_mean"]
    scorecard_totals = agent_totals.filter("visit_count > 0").withColumn(
        "period_label", lit(ALL_TIME)
    )
    tiles = {
        "agent_scorecard": select_tile_columns(
            score_agents(scorecard_totals, "period_label"), "username", "score_pct"
        ),
        "average_wait": select_tile_columns(
            compute_mean_minutes(agent_totals, "wait_min"), "username", "avg_wait_min"
        ),
        "average_serve": select_tile_columns(
            compute_mean_minutes(agent_totals, "serve_min"), "username", "avg_serve_min"
        ),
        "serving_time_measure": compute_serving_time_means(agent_totals).unpivot(
            [], mean_cols, "label", "figure"
        ),
    }
    return union_labelled(tiles, "tile").unionByName(
        _build_ranking_tiles(visits, top_n)
    )


def _build_ranking_tiles(visits: DataFrame, top_n: int) -> DataFrame:
    """Build the four ranking tiles from one aggregation. Each task emits only its local top N rows per tile."""
    dimensions = alias_columns(
        hour=_entry_hour().cast("bigint"),
        visitor=tidy_text("visitor_name"),
        enquiry=tidy_text("details"),
    )
    stacked = visits.select("counter_no", *dimensions).selectExpr(
        """stack(4, 'busiest_counters', counter_no, NULL, 'busiest_hours', hour, NULL,
                    'frequent_visitors', NULL, visitor, 'common_issues', NULL, enquiry) AS (tile, number, text)"""
    )
    is_missing_name = (col("tile") == "frequent_visitors") & col("text").isin(
        *MISSING_NAME_VALUES
    )
    counts = (
        stacked.filter(expr("number IS NOT NULL OR text <> ''") & ~is_missing_name)
        .groupBy(*stacked.columns)
        .count()
    )
    rank = row_number().over(
        Window.partitionBy("tile").orderBy(desc("count"), "number", "text")
    )
    top_rows = counts.withColumn("place", rank).filter(col("place") <= top_n)
    return top_rows.selectExpr(
        "tile", "coalesce(text, STRING(number)) AS label", "DOUBLE(count) AS figure"
    )


def _entry_hour() -> Column:
    return (time_of_day("enter_time") / 3600).cast("int")


def _get_agent_duration_totals(agent_totals: DataFrame, duration_col: str) -> DataFrame:
    duration_totals = agent_totals.selectExpr(
        "username",
        f"{duration_col}_visits AS visits",
        f"{duration_col}_total AS minutes",
    )
    return duration_totals.filter("visits > 0")
