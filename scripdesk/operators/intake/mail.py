"""Archive email bodies and attachments in one folder per subject, using sanitised names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import contains, expr, lit, when

from scripdesk.functions.columns import alias_columns
from scripdesk.functions.names import archive_file_name, safe_name
from scripdesk.operators.ordering import get_latest_per_key, with_row_index

BODY_FILE = "EMAIL_BODY.txt"
MISSING_SUBJECT_CONDITION = "subject IS NULL OR subject = ''"

# file_name comes first so that the archive is written in that order and scans filtering on it can skip other data.
ARCHIVE_PATH_KEY = ("file_name", "folder", "mailbox_id")
ATTACHMENT_KEY = ("message_seq", "attachment_no")


def filter_by_subject(messages: DataFrame, text: str) -> DataFrame:
    """Return messages whose subject contains ``text`` (case-sensitive), with a ``folder`` column added."""
    if not text:
        raise ValueError("The subject text must not be empty.")
    return messages.filter(contains("subject", lit(text))).withColumn(
        "folder", safe_name("subject")
    )


def with_folders(messages: DataFrame) -> DataFrame:
    """Add a ``folder`` derived from the subject, or from the message's index in its mailbox if it has no subject.

    Only IDs are shuffled to compute the index. Full rows of messages with a subject are never shuffled.
    """
    message_ids = messages.selectExpr(
        "mailbox_id", "message_seq", f"{MISSING_SUBJECT_CONDITION} AS untitled"
    )
    indexed_df = with_row_index(
        message_ids, ["mailbox_id"], "message_seq", "place"
    ).filter("untitled")
    folders = indexed_df.selectExpr(
        "message_seq", "concat('Message_', place) AS folder"
    )
    no_subject_df = messages.filter(MISSING_SUBJECT_CONDITION).join(
        folders, "message_seq"
    )
    return (
        messages.filter(f"NOT ({MISSING_SUBJECT_CONDITION})")
        .withColumn("folder", safe_name("subject"))
        .unionByName(no_subject_df)
    )


def attachments(messages: DataFrame) -> DataFrame:
    """Return one row per attachment, numbered from 1, with its original file name and content."""
    exploded_df = messages.selectExpr(
        "mailbox_id", "message_seq", "posexplode(attachments) AS (place, file)"
    )
    return exploded_df.selectExpr(
        "mailbox_id",
        "message_seq",
        "place + 1 AS attachment_no",
        "file.file_name",
        "file.content",
    )


def extract_message_files(messages: DataFrame) -> DataFrame:
    """Explode messages with a ``folder`` into one row per file, with its archive name. The body is attachment 0."""
    body_expr = (
        "named_struct('file_name', '', 'content', CAST(coalesce(body, '') AS BINARY))"
    )
    files = messages.selectExpr(
        "mailbox_id",
        "folder",
        "message_seq",
        "received_at",
        f"posexplode(concat(array({body_expr}), coalesce(attachments, array()))) AS (attachment_no, file)",
    )
    attachment_name = archive_file_name(
        "file.file_name", "attachment_no", "received_at", "folder"
    )
    file_name = when(expr("attachment_no = 0"), BODY_FILE).otherwise(attachment_name)
    return files.select(
        "mailbox_id",
        "folder",
        *alias_columns(file_name=file_name),
        *ATTACHMENT_KEY,
        "file.content",
    )


def name_attachments(messages: DataFrame) -> DataFrame:
    """Return the archive folder and file name of each attachment without reading its content."""
    names_df = messages.selectExpr(
        "message_seq",
        "mailbox_id",
        "folder",
        "received_at",
        "posexplode(attachments.file_name) AS (place, sent_name)",
    ).withColumn("attachment_no", expr("place + 1"))
    file_name = archive_file_name("sent_name", "attachment_no", "received_at", "folder")
    return names_df.select(
        *ATTACHMENT_KEY, "mailbox_id", "folder", *alias_columns(file_name=file_name)
    )


def get_latest_files(files: DataFrame) -> DataFrame:
    """Return the latest file per archive path in mailbox order, with a count of ``overwritten`` files."""
    valid_files = files.filter("content IS NOT NULL")
    return get_latest_per_key(
        valid_files,
        ARCHIVE_PATH_KEY,
        ATTACHMENT_KEY,
        *alias_columns(overwritten="count(*) - 1"),
    )


def failed_attachments(files: DataFrame) -> DataFrame:
    """Return attachments that could not be stored because their content is null."""
    return files.filter("content IS NULL").drop("content")


def describe_archive(archive: DataFrame, *extra_cols: str) -> DataFrame:
    """List archived files with their size and checksum instead of their content."""
    metadata_cols = alias_columns(
        size_bytes="CAST(octet_length(content) AS BIGINT)", sha256="sha2(content, 256)"
    )
    return archive.select(
        "mailbox_id",
        "folder",
        "file_name",
        *ATTACHMENT_KEY,
        *metadata_cols,
        *extra_cols,
    )
