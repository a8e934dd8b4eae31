"""DuckDB reference queries for the dashboard jobs."""

from scripdesk.plans.common_sql import (
    ROSTER_VISITS,
    parse_clock_time,
    normalise_text,
    timestamp,
    to_whole_minutes,
)
from scripdesk.plans.scorecards_sql import AGENT_SCORECARD
from scripdesk.sources.schemas import ISSUER_COLUMNS

DASHBOARD_FEED = f"""
    SELECT * REPLACE (
        {parse_clock_time("enter_time")} AS enter_time,
        {parse_clock_time("callout_time")} AS callout_time,
        {parse_clock_time("resolved_time")} AS resolved_time,
        {to_whole_minutes("wait_min")} AS wait_min,
        {to_whole_minutes("serve_min")} AS serve_min,
        {timestamp("visit_ts")} AS visit_ts
    ) FROM {ROSTER_VISITS}
"""


def _top_ten_sql(expr: str, alias: str, condition: str = "true") -> str:
    return f"""
        SELECT {alias}, count(*) AS visit_count,
               CAST(row_number() OVER (ORDER BY count(*) DESC, {alias}) AS INTEGER) AS rank_no
        FROM (SELECT {expr} AS {alias} FROM ({DASHBOARD_FEED})) WHERE {alias} IS NOT NULL AND {condition}
        GROUP BY {alias} QUALIFY rank_no <= 10
    """


def _average_duration_sql(column: str) -> str:
    aggregate_sql = f"count(*) AS visit_count, avg({column}) AS avg_{column} FROM ({DASHBOARD_FEED}) WHERE {column} >= 0"
    return f"""
        SELECT 'agent' AS row_level, username, {aggregate_sql} GROUP BY username
        UNION ALL SELECT 'overall', NULL, {aggregate_sql}
    """


BUSIEST_COUNTERS = _top_ten_sql("counter_no", "counter_no")
FREQUENT_VISITORS = _top_ten_sql(
    normalise_text("visitor_name"), "visitor", "visitor NOT IN ('', 'no name given')"
)
COMMON_ISSUES = _top_ten_sql(normalise_text("details"), "enquiry", "enquiry <> ''")
BUSIEST_HOURS = _top_ten_sql("enter_time // 3600", "hour_of_day")
AVERAGE_WAIT = _average_duration_sql("wait_min")
AVERAGE_SERVE = _average_duration_sql("serve_min")

SERVING_TIME_MEASURE = f"""
    SELECT count(username) AS agent_count,
           max(visit_count) FILTER (row_level = 'overall') AS visit_count,
           avg(avg_serve_min) FILTER (row_level = 'agent') AS mean_of_agent_means,
           max(avg_serve_min) FILTER (row_level = 'overall') AS pooled_mean
    FROM ({AVERAGE_SERVE})
"""

_TILES = [
    ("agent_scorecard", "username", "score_pct", AGENT_SCORECARD),
    ("busiest_counters", "counter_no", "visit_count", BUSIEST_COUNTERS),
    ("frequent_visitors", "visitor", "visit_count", FREQUENT_VISITORS),
    ("common_issues", "enquiry", "visit_count", COMMON_ISSUES),
    ("busiest_hours", "hour_of_day", "visit_count", BUSIEST_HOURS),
    ("average_wait", "username", "avg_wait_min", AVERAGE_WAIT),
    ("average_serve", "username", "avg_serve_min", AVERAGE_SERVE),
    (
        "serving_time_measure",
        "'mean_of_agent_means'",
        "mean_of_agent_means",
        SERVING_TIME_MEASURE,
    ),
    ("serving_time_measure", "'pooled_mean'", "pooled_mean", SERVING_TIME_MEASURE),
]
DASHBOARD_REFRESH = " UNION ALL ".join(
    f"SELECT '{tile}' AS tile, CAST({label} AS VARCHAR) AS label, CAST({metric} AS DOUBLE) AS figure FROM ({query})"
    for tile, label, metric, query in _TILES
)

_ISSUER_VOLUMES = " UNION ALL ".join(
    f"""SELECT month_start, '{issuer}' AS issuer, count(*) FILTER ({issuer} > 0) AS visit_count,
    visit_count / count(*) AS visit_share
        FROM monthly GROUP BY month_start HAVING visit_count > 0"""
    for issuer in ISSUER_COLUMNS
)
ISSUER_ENQUIRY_VOLUMES = f"""
    WITH monthly AS (
        SELECT CAST(date_trunc('month', visit_ts) AS DATE) AS month_start, * FROM ({DASHBOARD_FEED})
        WHERE visit_ts IS NOT NULL
    )
    {_ISSUER_VOLUMES}
"""
