"""DuckDB reference queries for the mail jobs."""

from scripdesk.plans.calls_sql import clean_calls_sql
from scripdesk.plans.common_sql import WHITESPACE_PATTERN, parse_duration, timestamp

_MESSAGES_WITH_FOLDER = rf"""
    SELECT *, CASE WHEN coalesce(subject, '') = ''
        THEN 'Message_' || (row_number() OVER (PARTITION BY mailbox_id ORDER BY message_seq) - 1)
        ELSE regexp_replace(left(regexp_replace(subject, '[<>:"/\\|?*]', '_', 'g'), 80), '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')
    END AS folder
    FROM mail_messages
"""

_ATTACHMENTS = rf"""
    WITH listed AS (
        SELECT * EXCLUDE (attachments, body), unnest(attachments) AS file,
               CAST(generate_subscripts(attachments, 1) AS INTEGER) AS attachment_no
        FROM ({_MESSAGES_WITH_FOLDER})
    ), sent AS (
        SELECT * EXCLUDE (file), file.file_name AS sent_name, file.content AS content FROM listed
    ), named AS (
        SELECT *, CASE
            WHEN regexp_matches(sent_name, '^thismonth_[0-9]{{4}}_') THEN 'call_report_'
                || (year(received_at) - CAST(sent_name[13:14] || sent_name[11:12] > strftime(received_at,
                '%m%d') AS INTEGER))
                || sent_name[11:14] || '.csv'
            WHEN coalesce(sent_name, '') = '' THEN 'attachment_' || attachment_no || '.dat'
            ELSE 'attachment_' || attachment_no || regexp_extract(sent_name, '(?s)^.+(\.[^.]+)$', 1)
        END AS name FROM sent
    )
    SELECT *, CASE WHEN length('Emails/' || folder || '/' || name) >= 240
                   THEN 'attachment_' || attachment_no || '.dat' ELSE name END AS file_name
    FROM named
"""

_ARCHIVE_COLUMNS = """
    mailbox_id, folder, file_name, message_seq, attachment_no, octet_length(content) AS size_bytes,
    sha256(content) AS sha256
"""


def _archive_sql(condition: str) -> str:
    return f"""
        SELECT *, count(*) OVER (PARTITION BY mailbox_id, folder, file_name) - 1 AS overwritten FROM (
            SELECT subject, mailbox_id, folder, file_name, message_seq, attachment_no, content FROM ({_ATTACHMENTS})
            UNION ALL
            SELECT subject, mailbox_id, folder, 'EMAIL_BODY.txt', message_seq, 0, encode(coalesce(body, ''))
            FROM ({_MESSAGES_WITH_FOLDER})
        ) WHERE content IS NOT NULL AND {condition}
        QUALIFY row_number() OVER (PARTITION BY mailbox_id, folder, file_name
            ORDER BY message_seq DESC, attachment_no DESC) = 1
    """


_CSV_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^",\r\n][^,\r\n]*|)'


def _valid_csv_files_sql(attachments_sql: str, column_mapping: dict[str, str]) -> str:
    """Build a query for the valid CSV attachments and their ``records``. Each mapped header must appear exactly once."""
    header_check = " AND ".join(
        f"len([name FOR name IN records[1] IF name = '{header}']) = 1"
        for header in column_mapping
    )
    return rf"""
        WITH texts AS (
            SELECT mailbox_id, message_seq, attachment_no, file_name,
                   regexp_replace(TRY(decode(content)), '^\x{{FEFF}}', '') AS text FROM ({attachments_sql})
        ), parsed AS (
            SELECT * EXCLUDE (text), [
                [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
                 FOR field IN regexp_extract_all(line || ',', '({_CSV_FIELD_PATTERN}),', 1)]
                FOR line IN regexp_extract_all(text || chr(10), '({_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*)[\r\n]', 1) IF line <> ''
            ] AS records
            FROM texts WHERE regexp_full_match(text, '{_CSV_FIELD_PATTERN}(?:[,\r\n]{_CSV_FIELD_PATTERN})*')
        )
        FROM parsed WHERE {header_check} AND list_max([len(record) FOR record IN records]) = len(records[1])
    """


def _unnest_records_sql(
    valid_files_sql: str, column_mapping: dict[str, str], leading_columns: str
) -> str:
    field_exprs = ", ".join(
        f"nullif(fields[list_position(header, '{header}')], '') AS {column}"
        for header, column in column_mapping.items()
    )
    return f"""
        SELECT {leading_columns}, source_row, {field_exprs} FROM (
            SELECT * EXCLUDE (records), records[1] AS header, unnest(records[2:]) AS fields,
                   generate_subscripts(records[2:], 1) - 1 AS source_row
            FROM ({valid_files_sql})
        )
    """


def _csv_records_sql(attachments_sql: str, column_mapping: dict[str, str]) -> str:
    """Build a query for the records of valid CSV attachments, mapping each required header to its column name."""
    return _unnest_records_sql(
        _valid_csv_files_sql(attachments_sql, column_mapping),
        column_mapping,
        "mailbox_id, message_seq, attachment_no",
    )


def _parse_bigint(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{1,18}}') THEN TRY_CAST({expr} AS BIGINT) END)"


def _csv_attachments_sql(prefix: str) -> str:
    return f"FROM ({_ATTACHMENTS}) WHERE starts_with(sent_name, '{prefix}') AND ends_with(sent_name, '.csv')"


_CALL_HEADERS = {
    "Call Time": "call_time",
    "Call ID": "call_id",
    "From": "caller",
    "To": "callee",
    "Direction": "direction",
    "Status": "status",
    "Ringing": "ringing",
    "Talking": "talking",
    "Call Activity Details": "details",
    "Sentiment": "sentiment",
    "Summary": "summary",
    "Transcription": "transcription",
}
_QUEUE_HEADERS = {
    "Queue": "queue_name",
    "Extension": "extension",
    "Queue Received Calls": "received",
    "Queue Unanswered Calls": "unanswered",
    "Extension Serviced Calls": "serviced",
    "Talk Time": "talk_time",
}
_TICKET_HEADERS = {
    "Ticket ID": "ticket",
    "Subject": "subject",
    "Status": "status",
    "Created": "created",
    "Updated": "updated",
    "Resolution Span": "span",
}
_REPORT_ARCHIVE = _archive_sql("contains(subject, 'Call reports are ready')")
_DUE_REPORTS = f"""
    FROM ({_REPORT_ARCHIVE}) WHERE folder = 'Call reports are ready' AND file_name = 'call_report_20252602.csv'
"""
_MAILED_REPORTS = (
    f"FROM ({_ATTACHMENTS}) WHERE regexp_matches(sent_name, '^thismonth_[0-9]{{4}}_')"
)

ATTACHMENT_NAMING = f"SELECT message_seq, attachment_no, mailbox_id, folder, file_name FROM ({_ATTACHMENTS})"

REPORT_MAIL_ARCHIVE = f"SELECT {_ARCHIVE_COLUMNS} FROM ({_REPORT_ARCHIVE})"

FULL_MAILBOX_ARCHIVE = (
    f"SELECT {_ARCHIVE_COLUMNS}, overwritten FROM ({_archive_sql('true')})"
)

MAIL_TO_CALL_TABLES = clean_calls_sql(
    _csv_records_sql(_DUE_REPORTS, _CALL_HEADERS), "mailbox_id, source_row"
)

CALL_REPORT_CSV_LOAD = f"SELECT * EXCLUDE (mailbox_id) FROM ({_csv_records_sql(_MAILED_REPORTS, _CALL_HEADERS)})"

QUEUE_SUMMARY_LOAD = f"""
    SELECT message_seq, attachment_no, source_row, queue_name, extension, {_parse_bigint("received")} AS received_calls,
           {_parse_bigint("unanswered")} AS unanswered_calls, {_parse_bigint("serviced")} AS extension_calls,
           {parse_duration("talk_time")} AS talk_sec
    FROM ({_csv_records_sql(_csv_attachments_sql("queue_summary_"), _QUEUE_HEADERS)}) WHERE queue_name IS DISTINCT FROM 'Totals'
"""

TICKET_EXPORT_MERGE = f"""
    SELECT mailbox_id, {_parse_bigint("ticket")} AS ticket_id, subject, status, {timestamp("created")} AS created_at,
           {timestamp("updated")} AS updated_at, {parse_duration("span")} AS resolution_sec
    FROM ({_csv_records_sql(_csv_attachments_sql("tickets_"), _TICKET_HEADERS)}) WHERE ticket_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY mailbox_id, ticket_id
        ORDER BY updated_at DESC NULLS LAST, message_seq DESC, attachment_no DESC, source_row DESC
    ) = 1
"""

_STORED_REPORTS = rf"""
    FROM ({_REPORT_ARCHIVE})
    WHERE folder = 'Call reports are ready' AND regexp_full_match(file_name, 'call_report_[0-9]{{8}}\.csv')
"""
_LATEST_MONTHLY_REPORTS = f"""
    SELECT *, TRY_CAST(concat_ws('-', file_name[13:16], file_name[19:20], file_name[17:18]) AS DATE) AS report_date
    FROM ({_valid_csv_files_sql(_STORED_REPORTS, _CALL_HEADERS)}) WHERE report_date IS NOT NULL
    QUALIFY report_date = max(report_date) OVER (PARTITION BY mailbox_id, date_trunc('month', report_date))
"""
_REPORT_AND_ADDED_COLUMNS = f"""
    mailbox_id, report_date, coalesce(array_to_string([
        header[place] || '=' || fields[place] FOR place IN range(1, len(fields) + 1)
        IF fields[place] <> '' AND header[place] NOT IN {tuple(_CALL_HEADERS)}
    ], ';'), '') AS added_columns
"""
_MONTHLY_REPORT_RECORDS = _unnest_records_sql(
    _LATEST_MONTHLY_REPORTS, _CALL_HEADERS, _REPORT_AND_ADDED_COLUMNS
)

MAILED_CALL_HISTORY = f"""
    SELECT * EXCLUDE (added_columns), added_columns
    FROM ({clean_calls_sql(_MONTHLY_REPORT_RECORDS, "mailbox_id, report_date, source_row, added_columns")})
"""

MONTHLY_SERVICE_REPORT = f"""
    WITH calls AS MATERIALIZED (
        SELECT mailbox_id, CAST(date_trunc('month', call_time) AS DATE) AS called, status
        FROM ({MAILED_CALL_HISTORY}) WHERE direction = 'Incoming'
    ), tickets AS MATERIALIZED (
        SELECT mailbox_id, CAST(date_trunc('month', created_at) AS DATE) AS opened, resolution_sec,
               CASE WHEN status IN ('Closed', 'Resolved')
                    THEN CAST(date_trunc('month', created_at + to_seconds(resolution_sec)) AS DATE) END AS resolved
        FROM ({TICKET_EXPORT_MERGE}) WHERE created_at IS NOT NULL
    ), months(office, month_start) AS (
        SELECT mailbox_id, called FROM calls UNION SELECT mailbox_id, unnest([opened, resolved]) FROM tickets
    )
    SELECT office AS mailbox_id, * EXCLUDE (office) FROM months, LATERAL (
        SELECT count(*) AS incoming_calls, count(*) FILTER (status = 'Answered') AS answered_calls,
               count(*) FILTER (status = 'Unanswered') AS missed_calls
        FROM calls WHERE mailbox_id = office AND called = month_start
    ), LATERAL (
        SELECT count(*) FILTER (is_new) AS tickets_opened, count(*) FILTER (is_ended) AS tickets_resolved,
               count(*) FILTER (is_open) AS open_tickets, avg(resolution_sec) FILTER (is_ended) AS avg_resolution_sec
        FROM (
            SELECT opened = month_start AS is_new, resolved = month_start AS is_ended, resolution_sec,
                   opened <= month_start AND (resolved <= month_start) IS NOT TRUE AS is_open
            FROM tickets WHERE mailbox_id = office
        )
    )
    WHERE month_start IS NOT NULL
"""
