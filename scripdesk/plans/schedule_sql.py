"""DuckDB SQL equivalent of the scheduled refresh job."""

from scripdesk.plans.mail_sql import MAIL_TO_CALL_TABLES
from scripdesk.plans.scorecards_sql import PERIOD_SCORECARDS

SCHEDULED_REFRESH = f"""
    WITH calls AS ({MAIL_TO_CALL_TABLES}), published AS (
        SELECT 'scorecard_' || period_label AS name, resolved_cases AS control FROM ({PERIOD_SCORECARDS})
        UNION ALL SELECT 'calls_' || lower(direction), ringing_sec FROM calls
        WHERE direction IN ('Incoming', 'Outgoing')
        UNION ALL SELECT 'calls_all', ringing_sec FROM calls
    ), expected AS (
        SELECT unnest(['scorecard_1_weeks', 'scorecard_4_weeks', 'scorecard_all_', 'scorecard_yesterday',
               'scorecard_YTD',
                       'calls_incoming', 'calls_outgoing', 'calls_all']) AS table_name
    )
    SELECT table_name, count(name) AS row_count, CAST(coalesce(sum(control), 0) AS BIGINT) AS control_total
    FROM expected LEFT JOIN published ON name = table_name GROUP BY table_name
"""
