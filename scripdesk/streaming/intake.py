"""Streaming ingestion of emails and spreadsheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bitwise_not, expr
from pyspark.sql.streaming import StreamingQuery

from scripdesk.defaults import PAYMENT_SHEET, REPORT_SUBJECT
from scripdesk.operators.intake import mail, sheets
from scripdesk.operators.intake.mail import ARCHIVE_PATH_KEY, ATTACHMENT_KEY
from scripdesk.operators.intake.payment_sheets import (
    validate_payment_sheets,
    stage_payments,
)
from scripdesk.operators.ordering import get_latest_per_key, filter_new_or_updated
from scripdesk.sources.store import Release, Store
from scripdesk.sources.xlsx import decode_sheets
from scripdesk.streaming.deliveries import publish_stream, read_deliveries

SAME_FILE = ("register_id", "fingerprint")


def stream_mail_archive(
    spark: SparkSession,
    landing: str,
    output: str,
    *,
    subject: str = REPORT_SUBJECT,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally load report emails into ``mail_archive``, without rereading the inbox or the archived content.

    A file replaces the archived version only if it is later in mailbox order, regardless of delivery order.
    """
    store = Store(spark, output)

    def write_batch(release: Release, batch_df: DataFrame) -> None:
        latest_files = mail.get_latest_files(batch_df).drop("overwritten")
        upserts = filter_new_or_updated(
            store.find("mail_archive"), latest_files, ARCHIVE_PATH_KEY, ATTACHMENT_KEY
        )
        release.upsert("mail_archive", upserts, ARCHIVE_PATH_KEY)
        release.upsert(
            "failed_attachments",
            mail.failed_attachments(batch_df).distinct(),
            ATTACHMENT_KEY,
        )

    files = mail.extract_message_files(
        mail.filter_by_subject(
            read_deliveries(spark, landing, "mail_messages"), subject
        )
    )
    return publish_stream(files, store, write_batch, name="mail_archive", every=every)


def stream_workbook_inbox(
    spark: SparkSession,
    landing: str,
    output: str,
    *,
    sheet: str = PAYMENT_SHEET,
    every: str | None = None,
) -> StreamingQuery:
    """Load incoming payment workbooks into ``staged_payments``, deduplicating by register and content hash.

    Duplicates are dropped before decoding, keeping the lowest ``workbook_id``.
    Files that cannot be staged are listed with a reason in ``quarantined_workbooks``.
    """
    store = Store(spark, output)
    workbook_id_desc = [bitwise_not("workbook_id")]

    def write_batch(release: Release, batch_df: DataFrame) -> None:
        deduplicated = get_latest_per_key(batch_df, SAME_FILE, workbook_id_desc)
        new_workbooks = filter_new_or_updated(
            store.find("received_workbooks"), deduplicated, SAME_FILE, workbook_id_desc
        )
        validated = release.cache(
            validate_payment_sheets(decode_sheets(new_workbooks, sheet, or_first=True))
        )
        received = sheets.verdicts(validated).select(
            *SAME_FILE, "workbook_id", "verdict"
        )
        release.upsert("received_workbooks", received, SAME_FILE)
        release.upsert(
            "staged_payments", stage_payments(validated, "fingerprint"), SAME_FILE
        )
        release.upsert(
            "quarantined_workbooks",
            sheets.rejected_workbooks(validated, *SAME_FILE),
            SAME_FILE,
        )

    # Fall back to workbook_id for null content, so these files are each quarantined instead of deduplicated.
    fingerprint = expr("coalesce(sha2(content, 256), STRING(workbook_id))")
    workbooks = read_deliveries(spark, landing, "workbooks").withColumn(
        "fingerprint", fingerprint
    )
    return publish_stream(
        workbooks, store, write_batch, name="workbook_inbox", every=every
    )
