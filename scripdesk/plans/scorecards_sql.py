"""DuckDB SQL equivalents of the scorecard jobs."""

from scripdesk.plans.common_sql import (
    ROSTER_VISITS,
    timestamp,
    round_two_decimals,
    valid,
)

_ELIGIBLE_VISITS = f"""
    SELECT *, {timestamp("visit_ts")} AS arrived_at FROM {ROSTER_VISITS}
    WHERE {valid("wait_min")} AND {valid("serve_min")}
"""


def _deterministic_mean(column: str) -> str:
    """Return SQL for a mean whose last digit is independent of row order, so that ties always round the same way."""
    quantized = f"floor({column} * 65536) / 65536"
    return f"(sum({quantized}) + sum({column} - {quantized})) / count(*)"


def _min_max_scale(metric: str, invert: bool) -> str:
    low = f"min({metric}) OVER peers"
    high = f"max({metric}) OVER peers"
    scaled = f"({metric} - {low}) / ({high} - {low})"
    return f"CASE WHEN {high} - {low} <= {high} * 1e-14 THEN 1 ELSE {'1 - ' if invert else ''}{scaled} END"


def _scorecards_sql(visits_sql: str, group_column: str) -> str:
    return f"""
        WITH metrics AS (
            SELECT {group_column}, username, {_deterministic_mean("wait_min")} AS wait, {_deterministic_mean("serve_min")} AS serve,
                   count(user_id) AS cases
            FROM ({visits_sql}) GROUP BY {group_column}, username
        ), scores AS (
            SELECT *, 100 * (
                0.2 * {_min_max_scale("wait", True)} + 0.3 * {_min_max_scale("serve", True)} + 0.5 * {_min_max_scale("cases", False)}
            ) AS score
            FROM metrics WINDOW peers AS (PARTITION BY {group_column})
        )
        SELECT {group_column}, username, {round_two_decimals("wait")} AS avg_waiting_time,
               {round_two_decimals("serve")} AS avg_serving_time,
               cases AS resolved_cases, {round_two_decimals("score")} AS score_pct
        FROM scores
    """


_PERIOD_FILTERS = {
    "all_": "true",
    "yesterday": "CAST(arrived_at AS DATE) = DATE '2025-02-26'",
    "YTD": "arrived_at >= TIMESTAMP '2025-01-01 00:00:00'",
    "1_weeks": "arrived_at >= TIMESTAMP '2025-02-20 12:00:00'",
    "4_weeks": "arrived_at >= TIMESTAMP '2025-01-30 12:00:00'",
}
_PERIOD_VISITS = " UNION ALL ".join(
    f"SELECT '{label}' AS period_label, * FROM ({_ELIGIBLE_VISITS}) WHERE {condition}"
    for label, condition in _PERIOD_FILTERS.items()
)
_ROLLING_VISITS = f"""
    SELECT * FROM (
        SELECT CAST(arrived_at AS DATE) + CAST(unnest(range(1, 29)) AS INTEGER) AS as_of_date, username, user_id,
               wait_min, serve_min
        FROM ({_ELIGIBLE_VISITS})
    ) WHERE as_of_date BETWEEN DATE '2024-11-01' AND DATE '2025-02-27'
"""

PERIOD_SCORECARDS = _scorecards_sql(_PERIOD_VISITS, "period_label")

AGENT_SCORECARD = f"SELECT * EXCLUDE (period_label) FROM ({PERIOD_SCORECARDS}) WHERE period_label = 'all_'"

SCORECARD_BACKFILL = f"""
    SELECT *, CAST(rank() OVER (PARTITION BY as_of_date ORDER BY score_pct DESC) AS INTEGER) AS rank_no
    FROM ({_scorecards_sql(_ROLLING_VISITS, "as_of_date")})
"""

VISIT_QUALITY_AUDIT = f"""
    SELECT username,
           coalesce(username IN (SELECT username FROM agent_roster), false) AS on_roster,
           count(*) AS visit_count,
           count(*) - count(DISTINCT queue_no) AS repeated_rows,
           count(*) FILTER (NOT {valid("wait_min")}) AS bad_wait,
           count(*) FILTER (NOT {valid("serve_min")}) AS bad_serve,
           count(*) FILTER ({valid("wait_min")} AND {valid("serve_min")}) AS usable_rows,
           count(*) FILTER ({timestamp("visit_ts")} IS NULL) AS bad_time,
           count(*) FILTER (user_id IS NULL) AS no_user_id
    FROM visits GROUP BY username
"""
