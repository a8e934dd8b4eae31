"""Jobs that archive each office's email and load the attached exports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trunc

from scripdesk.defaults import AS_OF, REPORT_SUBJECT
from scripdesk.functions.names import (
    get_due_report_date,
    is_mailed_report,
    report_date,
    safe_name,
)
from scripdesk.operators.intake import exports, mail
from scripdesk.operators.intake.exports import (
    CALL_REPORT,
    QUEUE_SUMMARY,
    TICKET_KEY,
    TICKET_EXPORT,
    TICKET_VERSION_ORDER,
)
from scripdesk.operators.intake.mail import ATTACHMENT_KEY
from scripdesk.operators.joins import lookup_join
from scripdesk.operators.ordering import filter_new_or_updated
from scripdesk.operators.telephony.cleaning import CALL_COLUMNS, CallRules, clean_calls
from scripdesk.plans.outputs import write_archive, write_mailed_calls
from scripdesk.sources.csv_files import (
    ADDED_COLUMNS_FIELD,
    CsvLayout,
    extract_csv_records,
    decode_csv,
    find_rejected_csv_files,
)
from scripdesk.sources.store import Release, Store
from scripdesk.sources.tables import Source, read_table

MAILBOX_MONTH = ("mailbox_id", "report_month")


def attachment_naming(spark: SparkSession, source: Source) -> DataFrame:
    """Assign an archive folder and a sanitised file name to each email attachment."""
    return mail.name_attachments(
        mail.with_folders(read_table(spark, source, "mail_messages"))
    )


def report_mail_archive(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    subject: str = REPORT_SUBJECT,
) -> DataFrame:
    """Archive messages whose subject contains ``subject``. Later files overwrite earlier ones with the same name."""
    store = Store(spark, output)
    with store.release() as release:
        write_archive(
            release,
            mail.filter_by_subject(read_table(spark, source, "mail_messages"), subject),
        )
    return mail.describe_archive(store.read("mail_archive"))


def full_mailbox_archive(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Archive every message by subject and report how many earlier files each stored file overwrote."""
    store = Store(spark, output)
    with store.release() as release:
        write_archive(
            release, mail.with_folders(read_table(spark, source, "mail_messages"))
        )
    return mail.describe_archive(store.read("mail_archive"), "overwritten")


def mail_to_call_tables(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    as_of: datetime = AS_OF,
    subject: str = REPORT_SUBJECT,
    rules: CallRules = CallRules(),
) -> DataFrame:
    """Run the daily call job: archive the report emails, clean yesterday's report and overwrite the call tables.

    Only the archived file is read, so a re-sent report replaces the original and one attached to a reply is ignored.
    """
    store = Store(spark, output)
    with store.release() as release:
        write_mailed_calls(
            release,
            read_table(spark, source, "mail_messages"),
            subject,
            get_due_report_date(as_of),
            rules,
        )
    return store.read("calls_all").select("mailbox_id", "source_row", *CALL_COLUMNS)


def mailed_call_history(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    subject: str = REPORT_SUBJECT,
    rules: CallRules = CallRules(),
) -> DataFrame:
    """Rebuild each office's call history from its mailbox, with schema evolution for new report columns.

    The latest valid report for a month overwrites that month in ``mailed_calls``, even if it has no calls. Other
    months are unchanged. New report columns are added to the table and are null for reports that lack them.
    """
    store = Store(spark, output)
    with store.release() as release:
        latest_reports, calls = _monthly_calls(
            release, read_table(spark, source, "mail_messages"), subject, rules
        )
        release.upsert("mailed_calls", calls, MAILBOX_MONTH, cleared=latest_reports)
    return store.read("mailed_calls").select(
        "mailbox_id", "report_date", "source_row", *CALL_COLUMNS, ADDED_COLUMNS_FIELD
    )


def monthly_service_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    subject: str = REPORT_SUBJECT,
    rules: CallRules = CallRules(),
) -> DataFrame:
    """Report monthly metrics per office: calls answered and missed, and tickets opened, resolved and still open."""
    messages = read_table(spark, source, "mail_messages")
    store = Store(spark, output)
    with store.release() as release:
        _, calls = _monthly_calls(release, messages, subject, rules)
        records = _load_exports(
            release, messages, exports.is_csv_with_prefix("tickets_"), TICKET_EXPORT
        )
        release.replace(
            "monthly_service",
            exports.monthly_service(calls, exports.get_latest_tickets(records)),
        )
    return store.read("monthly_service")


def call_report_csv_load(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load every emailed call report into ``raw_calls`` as strings, keeping each record's source row number."""
    store = Store(spark, output)
    with store.release() as release:
        messages = read_table(spark, source, "mail_messages")
        records = _load_exports(
            release, messages, is_mailed_report("file_name"), CALL_REPORT
        )
        release.replace("raw_calls", records.drop(ADDED_COLUMNS_FIELD))
    return store.read("raw_calls").select(
        *ATTACHMENT_KEY, "source_row", *CALL_REPORT.required.values()
    )


def queue_summary_load(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load the emailed call queue summaries into ``queue_summaries``, casting columns and dropping footer rows."""
    store = Store(spark, output)
    with store.release() as release:
        messages = read_table(spark, source, "mail_messages")
        records = _load_exports(
            release,
            messages,
            exports.is_csv_with_prefix("queue_summary_"),
            QUEUE_SUMMARY,
        )
        release.replace("queue_summaries", exports.parse_queue_summaries(records))
    return store.read("queue_summaries").drop("mailbox_id")


def ticket_export_merge(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Deduplicate the overlapping help desk exports and upsert the latest row per ticket into ``tickets``.

    New tickets are inserted. Existing tickets are updated only if the incoming version is newer.
    """
    store = Store(spark, output)
    with store.release() as release:
        messages = read_table(spark, source, "mail_messages")
        records = _load_exports(
            release, messages, exports.is_csv_with_prefix("tickets_"), TICKET_EXPORT
        )
        tickets = exports.get_latest_tickets(records)
        release.upsert(
            "tickets",
            filter_new_or_updated(
                store.find("tickets"), tickets, TICKET_KEY, TICKET_VERSION_ORDER
            ),
            TICKET_KEY,
        )
    return store.read("tickets").drop(*ATTACHMENT_KEY, "source_row")


def _load_exports(
    release: Release, messages: DataFrame, attachment_filter: Column, layout: CsvLayout
) -> DataFrame:
    """Return the CSV records of attachments matching the filter. Invalid files are reported in ``rejected_files``."""
    lineage_columns = ["mailbox_id", *ATTACHMENT_KEY]
    csv_chunks = release.cache(
        decode_csv(mail.attachments(messages).filter(attachment_filter), layout)
    )
    release.report_errors(
        "rejected_files",
        find_rejected_csv_files(csv_chunks, [*lineage_columns, "file_name"]),
    )
    return extract_csv_records(csv_chunks, layout, lineage_columns)


def _monthly_calls(
    release: Release, messages: DataFrame, subject: str, rules: CallRules
) -> tuple[DataFrame, DataFrame]:
    """Return the latest valid report per mailbox and month, and the cleaned calls from those reports.

    Invalid reports are listed in ``rejected_reports``.
    """
    message_files = mail.extract_message_files(
        mail.filter_by_subject(messages, subject)
    )
    is_report = (col("folder") == safe_name(lit(subject))) & report_date(
        "file_name"
    ).isNotNull()
    report_files = mail.get_latest_files(message_files.filter(is_report)).withColumn(
        "report_date", report_date("file_name")
    )
    csv_chunks = release.cache(
        decode_csv(
            report_files.withColumn("report_month", trunc("report_date", "month")),
            CALL_REPORT,
        )
    )
    release.report_errors(
        "rejected_reports",
        find_rejected_csv_files(
            csv_chunks, ["mailbox_id", *ATTACHMENT_KEY, "file_name"]
        ),
    )

    latest_reports = (
        csv_chunks.filter("reason IS NULL")
        .groupBy(*MAILBOX_MONTH)
        .agg(F.max("report_date").alias("report_date"))
    )
    latest_chunks = lookup_join(
        csv_chunks, latest_reports, latest_reports.columns, "left_semi"
    )
    return latest_reports, clean_calls(
        extract_csv_records(latest_chunks, CALL_REPORT, latest_reports.columns), rules
    )
