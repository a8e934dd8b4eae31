"""DuckDB reference queries for the telephony jobs."""

from scripdesk.plans.common_sql import (
    WHITESPACE_PATTERN,
    parse_duration,
    timestamp,
    round_two_decimals,
)

_FOUR_DIGITS_PATTERN = r"\p{Nd}{4}"
_EXTENSION_PATTERN = rf"\({_FOUR_DIGITS_PATTERN}\)"

_IS_EXTENSION = rf"coalesce(regexp_matches(caller, '^(.+{WHITESPACE_PATTERN}{_EXTENSION_PATTERN}|{_FOUR_DIGITS_PATTERN})\n?$'), false)"
_STAFF_ROUTE = rf"""coalesce(
    regexp_matches(details, '.+{_EXTENSION_PATTERN}{WHITESPACE_PATTERN}→{WHITESPACE_PATTERN}Via trunk: .+{WHITESPACE_PATTERN}→{WHITESPACE_PATTERN}Ended by .+{_EXTENSION_PATTERN}')
    OR regexp_matches(details, '(^Dialed|Inbound): .+?{_EXTENSION_PATTERN}({WHITESPACE_PATTERN}?\?| →)')
    OR regexp_matches(details, '^{_FOUR_DIGITS_PATTERN}\n?$'), false)"""
_SELF_ENDED = rf"""coalesce(CASE WHEN regexp_full_match(caller, '{_FOUR_DIGITS_PATTERN}')
    THEN regexp_matches(details, 'Ended by .*?\(' || caller || '\)') END, false)"""
_IS_STAFF_CALL = f"({_IS_EXTENSION} AND ({_STAFF_ROUTE} OR {_SELF_ENDED}))"

REPORT_DATE = r"""(CASE WHEN regexp_full_match(report_file, 'call_report_[0-9]{8}\.csv')
    AND report_file[13:16] <> '0000'
    THEN TRY_CAST(concat_ws('-', report_file[13:16], report_file[19:20], report_file[17:18]) AS DATE) END)"""

DATED_LINES = f"SELECT *, {REPORT_DATE} AS report_date FROM call_log WHERE report_date IS NOT NULL"


def clean_calls_sql(
    source_sql: str, leading_columns: str, trailing_columns: str = ""
) -> str:
    """Build a query that cleans raw call records, also selecting the given leading and trailing columns."""
    return f"""
        SELECT {leading_columns},
               {timestamp("line.call_time")} AS call_time,
               CAST({timestamp("line.call_time")} AS DATE) AS call_date,
               caller,
               callee,
               CASE line.direction WHEN 'Inbound' THEN 'Incoming' WHEN 'Outbound' THEN 'Outgoing'
                   ELSE line.direction END AS direction,
               status,
               {parse_duration("ringing")} AS ringing_sec,
               CASE WHEN status = 'Unanswered' THEN 0 ELSE {round_two_decimals(parse_duration("talking") + " / 60")} END
                   AS talking_min,
               details,
               CASE WHEN line.direction IN ('Inbound', 'Incoming') THEN 1 ELSE 0 END AS is_incoming,
               {trailing_columns}
        FROM ({source_sql}) line
        WHERE status IS DISTINCT FROM 'Waiting'
          AND coalesce(line.direction, '') NOT IN ('Internal', 'Inbound Queue')
          AND {timestamp("line.call_time")} IS NOT NULL
          AND NOT starts_with(coalesce(caller, ''), 'AGM')
          AND NOT {_IS_STAFF_CALL}
    """


CALL_LOG_CLEANING = clean_calls_sql(
    "FROM call_log", "row_id, site_id, report_file", "charge"
)

STAFF_CALL_FLAGS = f"""
    SELECT row_id, {_IS_EXTENSION} AS is_extension, {_STAFF_ROUTE} AS staff_route, {_SELF_ENDED} AS self_ended,
           {_IS_STAFF_CALL} AS is_staff_call
    FROM call_log
"""

CALL_REJECTION_AUDIT = f"""
    SELECT site_id, report_file,
           CASE WHEN status = 'Waiting' THEN 'waiting'
                WHEN direction = 'Internal' THEN 'internal'
                WHEN direction = 'Inbound Queue' THEN 'inbound_queue'
                WHEN {timestamp("call_time")} IS NULL THEN 'bad_time'
                WHEN {_IS_STAFF_CALL} THEN 'staff_call'
                WHEN starts_with(caller, 'AGM') THEN 'agm_line'
                ELSE 'kept' END AS outcome,
           count(*) AS row_count
    FROM call_log GROUP BY ALL
"""

_DUE_LINES = """
    SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY row_id) - 1 AS source_row
    FROM call_log WHERE report_file = 'call_report_20252602.csv'
"""
DAILY_CALL_TABLES = f"""
    WITH calls AS ({clean_calls_sql(_DUE_LINES, "row_id, site_id, source_row")})
    SELECT lower(direction) AS target_table, * FROM calls WHERE direction IN ('Incoming', 'Outgoing')
    UNION ALL SELECT 'all', * REPLACE (NULL AS source_row) FROM calls
"""

CALL_HISTORY_MERGE = clean_calls_sql(
    f"""FROM ({DATED_LINES})
        QUALIFY report_date = max(report_date) OVER (PARTITION BY site_id, date_trunc('month', report_date))""",
    "row_id, site_id, report_date",
)

FIVE_WAY_CALL_TABLES = f"""
    WITH calls AS (SELECT row_id, site_id, call_time, direction, status, ringing_sec, talking_min
    FROM ({CALL_HISTORY_MERGE}))
    SELECT 'all' AS target_table, * FROM calls
    UNION ALL SELECT lower(status), * FROM calls WHERE status IN ('Answered', 'Unanswered')
    UNION ALL SELECT 'inbound', * FROM calls WHERE direction = 'Incoming'
    UNION ALL SELECT 'outbound', * FROM calls WHERE direction = 'Outgoing'
"""

CALL_REPORT_CATALOG = f"""
    WITH reports AS (
        SELECT site_id, report_file, {REPORT_DATE} AS report_date, count(*) AS row_count, min(row_id) AS first_row
        FROM call_log GROUP BY site_id, report_file
    )
    SELECT own.site_id, own.report_file, own.report_date, own.row_count,
           own.report_date IS NOT DISTINCT FROM DATE '2025-02-26' AS is_due,
           own.report_date IS NOT NULL AND count(later.site_id) = 0 AS is_newest,
           coalesce(bool_or(later.first_row < own.first_row), false) AS arrived_late
    FROM reports own LEFT JOIN reports later ON later.site_id = own.site_id AND later.report_date > own.report_date
    GROUP BY own.site_id, own.report_file, own.report_date, own.row_count
"""

CALL_HISTORY_GAPS = f"""
    WITH reports AS (
        SELECT site_id, CAST(date_trunc('month', report_date) AS DATE) AS report_month,
               max(report_date) AS covered_through
        FROM ({DATED_LINES}) GROUP BY ALL
    ), days AS (
        SELECT site_id, unnest(generate_series(min(report_month), DATE '2025-02-26', INTERVAL 1 DAY)) AS day
        FROM reports GROUP BY site_id
    )
    SELECT site_id, report_month, covered_through, CAST(count(*) AS INTEGER) AS missing_days
    FROM (SELECT *, CAST(date_trunc('month', day) AS DATE) AS report_month FROM days)
    LEFT JOIN reports USING (site_id, report_month)
    WHERE covered_through IS NULL OR day > covered_through GROUP BY ALL
"""

CALL_REPORT_CHANGES = f"""
    WITH lines AS (
        SELECT site_id, report_date, call_id, call_time, caller, direction, status, ringing, talking
        FROM ({DATED_LINES})
    ), pairs AS (
        SELECT *, lag(report_date) OVER (PARTITION BY site_id, date_trunc('month', report_date) ORDER BY report_date)
            AS previous_date
        FROM (SELECT DISTINCT site_id, report_date FROM lines) QUALIFY previous_date IS NOT NULL
    ), newer AS (
        SELECT pairs.*, lines.* EXCLUDE (site_id, report_date)
        FROM pairs JOIN lines ON lines.site_id = pairs.site_id AND lines.report_date = pairs.report_date
    ), older AS (
        SELECT pairs.*, lines.* EXCLUDE (site_id, report_date)
        FROM pairs JOIN lines ON lines.site_id = pairs.site_id AND lines.report_date = pairs.previous_date
    ), changes AS (
        SELECT 'kept' AS change, * FROM (FROM newer INTERSECT ALL FROM older)
        UNION ALL SELECT 'added', * FROM (FROM newer EXCEPT ALL FROM older)
        UNION ALL SELECT 'removed', * FROM (FROM older EXCEPT ALL FROM newer)
    )
    SELECT site_id, report_date, previous_date,
           count(*) FILTER (change = 'kept') AS kept_rows,
           count(*) FILTER (change = 'added') AS added_rows,
           count(*) FILTER (change = 'removed') AS removed_rows,
           count(*) FILTER (change = 'added' AND CAST({timestamp("call_time")} AS DATE) <= previous_date) AS late_rows
    FROM changes GROUP BY ALL
"""

DAILY_CALL_SUMMARY = f"""
    SELECT site_id, call_date,
           count(*) AS call_count,
           count(*) FILTER (direction = 'Incoming') AS incoming_calls,
           count(*) FILTER (direction = 'Outgoing') AS outgoing_calls,
           count(*) FILTER (direction = 'Incoming' AND status = 'Answered') AS answered_calls,
           count(*) FILTER (direction = 'Incoming' AND status = 'Unanswered') AS missed_calls,
           answered_calls / nullif(incoming_calls, 0) AS answer_rate,
           avg(ringing_sec) FILTER (direction = 'Incoming') AS avg_ringing_sec,
           CAST(coalesce(sum(CAST(talking_min AS DECIMAL(18, 2))), 0) AS DOUBLE) AS talk_min
    FROM ({CALL_HISTORY_MERGE}) GROUP BY site_id, call_date
"""

MISSED_CALL_CALLBACKS = f"""
    WITH calls AS ({CALL_HISTORY_MERGE})
    SELECT missed.row_id, missed.site_id, missed.caller, missed.call_time, back.row_id AS callback_row_id,
           date_diff('second', missed.call_time, back.call_time) AS delay_sec
    FROM (FROM calls WHERE direction = 'Incoming' AND status = 'Unanswered' AND caller IS NOT NULL) missed
    LEFT JOIN (FROM calls WHERE direction = 'Outgoing') back
      ON back.site_id = missed.site_id AND back.callee = missed.caller
     AND back.call_time > missed.call_time AND back.call_time <= missed.call_time + INTERVAL 1 DAY
    QUALIFY row_number() OVER (PARTITION BY missed.row_id ORDER BY back.call_time, back.row_id) = 1
"""

HEAVY_CALLERS_ESTIMATE = f"""
    SELECT caller, count(*) AS call_estimate, CAST(sum(count(*)) OVER () AS BIGINT) AS total_calls
    FROM ({CALL_HISTORY_MERGE}) WHERE direction = 'Incoming' AND caller IS NOT NULL
    GROUP BY caller QUALIFY call_estimate >= total_calls * 15e-4
"""
