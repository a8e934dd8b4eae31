"""DuckDB SQL reference queries for the visit analysis jobs."""

from scripdesk.plans.calls_sql import CALL_HISTORY_MERGE
from scripdesk.plans.common_sql import (
    parse_clock_time,
    normalise_text,
    timestamp,
    valid,
)

TICKETS = f"""
    SELECT DISTINCT ON (queue_no) *, {timestamp("visit_ts")} AS arrived_at, {normalise_text("visitor_name")} AS visitor
    FROM visits
"""
_NAMED_TICKETS = f"FROM ({TICKETS}) WHERE visitor NOT IN ('', 'no name given')"

VISIT_EXTRACT_EXPANSION = """
    WITH places AS (
        SELECT *, unnest(CASE WHEN len(visit_rows) > 0 THEN generate_series(1, len(visit_rows)) ELSE [NULL] END)
            AS place
        FROM visit_extracts
    )
    SELECT extract_id, CAST(place AS INTEGER) AS element_no, unnest(visit_rows[place]) FROM places
"""

VISIT_SEARCH = """
    SELECT queue_no, visit_ts, username, visitor_name, details FROM visits
    WHERE regexp_matches(lower(details), 'cheque|bank.*mandate')
"""

LONGEST_WAITS_PAGE = """
    SELECT row_number() OVER (ORDER BY wait_min DESC, queue_no) - 1 AS list_no, queue_no, wait_min, username, visit_ts
    FROM visits WHERE isfinite(wait_min) QUALIFY list_no BETWEEN 30 AND 39
"""

PEAK_QUEUE_LENGTH = f"""
    WITH waits AS (
        SELECT queue_no, CAST(daily_date AS DATE) AS visit_date, {parse_clock_time("enter_time")} AS entered,
               {parse_clock_time("callout_time")} AS called
        FROM ({TICKETS}) WHERE called > entered
    ), lengths AS (
        SELECT own.visit_date, own.queue_no, own.entered, count(*) AS waiting
        FROM waits own JOIN waits other
          ON other.visit_date = own.visit_date AND other.entered <= own.entered AND own.entered < other.called
        GROUP BY ALL
    )
    SELECT visit_date, count(*) AS visit_count, max(waiting) AS peak_waiting,
           first(entered ORDER BY waiting DESC, entered) AS peak_start_sec
    FROM lengths GROUP BY visit_date
"""

AGENT_UTILISATION = f"""
    WITH served AS (
        SELECT CAST(daily_date AS DATE) AS visit_date, username,
               {parse_clock_time("callout_time")} AS began, {parse_clock_time("resolved_time")} AS ended
        FROM ({TICKETS})
        WHERE visit_date IS NOT NULL AND ended > began AND username IN (SELECT username FROM agent_roster)
    ), ordered AS (
        SELECT *, max(ended) OVER (
            PARTITION BY visit_date, username ORDER BY began ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS busy_until FROM served
    )
    SELECT visit_date, username, count(*) AS visit_count, CAST(max(ended) - min(began) AS BIGINT) AS on_duty_sec,
           CAST(sum(greatest(ended - greatest(began, busy_until), 0)) AS BIGINT) AS serving_sec,
           serving_sec / on_duty_sec AS utilisation
    FROM ordered GROUP BY visit_date, username
"""

REPEAT_VISIT_RATE = f"""
    WITH used AS ({_NAMED_TICKETS} AND arrived_at IS NOT NULL), marked AS (
        SELECT username, EXISTS (
            FROM used later WHERE later.visitor = own.visitor
             AND later.arrived_at > own.arrived_at AND later.arrived_at <= own.arrived_at + INTERVAL 7 DAY
        ) AS came_back
        FROM used own WHERE username IN (SELECT username FROM agent_roster)
    )
    SELECT username, count(*) AS visit_count, count(*) FILTER (came_back) AS followed_up,
           followed_up / visit_count AS repeat_rate
    FROM marked GROUP BY username
"""

CONTACT_LOAD_BY_HOUR = f"""
    WITH walk_ins AS (
        SELECT date_trunc('hour', arrived_at) AS hour_start, count(*) AS arrivals,
               avg(wait_min) FILTER ({valid("wait_min")}) AS avg_wait_min
        FROM ({TICKETS}) WHERE arrived_at IS NOT NULL GROUP BY ALL
    ), calls AS (
        SELECT date_trunc('hour', call_time) AS hour_start, count(*) AS incoming,
               count(*) FILTER (status = 'Unanswered') AS missed
        FROM ({CALL_HISTORY_MERGE}) WHERE direction = 'Incoming' GROUP BY ALL
    )
    SELECT hour_start, coalesce(arrivals, 0) AS visit_count, coalesce(incoming, 0) AS incoming_calls,
           coalesce(missed, 0) AS missed_calls, avg_wait_min
    FROM walk_ins FULL JOIN calls USING (hour_start)
"""

VISITOR_NAME_CLUSTERS = f"""
    WITH RECURSIVE names AS (
        SELECT visitor, count(*) AS visit_count FROM ({_NAMED_TICKETS}) GROUP BY visitor
    ), cuts AS (
        SELECT visitor, left(visitor, place - 1) AS head, substring(visitor, place + 1) AS tail
        FROM (SELECT visitor, unnest(generate_series(1, length(visitor))) AS place FROM names)
    ), shortened AS (
        SELECT cuts.visitor AS one, names.visitor AS other FROM cuts JOIN names ON names.visitor = head || tail
    ), links AS (
        SELECT one, other FROM shortened
        UNION SELECT other, one FROM shortened
        UNION SELECT a.visitor, b.visitor FROM cuts a JOIN cuts b USING (head, tail)
    ), reach(origin, visitor) AS (
        SELECT visitor, visitor FROM names UNION SELECT origin, other FROM reach JOIN links ON one = visitor
    ), clusters AS (
        SELECT origin, first(visitor ORDER BY visit_count DESC, visitor) AS cluster_name,
               CAST(sum(visit_count) AS BIGINT) AS cluster_visits
        FROM reach JOIN names USING (visitor) GROUP BY origin
    )
    SELECT visitor, visit_count, cluster_name, cluster_visits FROM names JOIN clusters ON origin = visitor
"""

# The arrival timestamp with its date normalised from yyyy/MM/dd or MM/dd/yyyy to yyyy-MM-dd.
_NORMALISED_TIMESTAMP = r"""
    regexp_replace(regexp_replace(visit_ts, '^(\d{4})/(\d\d)/(\d\d) ', '\1-\2-\3 '),
                   '^(\d\d)/(\d\d)/(\d{4}) ', '\3-\1-\2 ')
"""

VISIT_HISTORY_MERGE = f"""
    WITH elements AS (
        SELECT extract_id, generate_subscripts(visit_rows, 1) AS place, unnest(visit_rows, recursive := true)
        FROM visit_extracts
    ), winners AS (
        SELECT *, count(*) OVER (PARTITION BY queue_no) AS copies, {_NORMALISED_TIMESTAMP} AS standard
        FROM (FROM visits UNION ALL BY NAME FROM elements) WHERE queue_no IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY queue_no ORDER BY extract_id DESC NULLS FIRST, place DESC) = 1
    ), timed AS (
        SELECT *, {timestamp("standard")} AS written,
               CAST(daily_date AS DATE) + to_seconds({parse_clock_time("enter_time")}) AS entered
        FROM winners
    )
    SELECT queue_no, extract_id, copies, coalesce(written, entered) AS arrived_at,
           CASE WHEN written IS NOT NULL THEN 'visit_ts' WHEN entered IS NOT NULL THEN 'enter_time' ELSE 'none' END
               AS time_source,
           username, user_id, counter_no, wait_min, serve_min, visitor_name, details
    FROM timed
"""
