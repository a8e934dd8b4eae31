"""Naming conventions for call reports, archived email attachments, ledger tables and export folders."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_format,
    format_string,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    rlike,
    sha2,
    substring,
    to_date,
    when,
)

from scripdesk.functions.columns import ColumnOrName, as_column
from scripdesk.functions.text import is_full_match, strip_whitespace

# Characters not allowed in Windows file or folder names.
INVALID_PATH_CHARS_PATTERN = r'[<>:"/\\|?*]'
MAX_FOLDER_LENGTH = 80

# Archived files must be extractable under this folder with a full path shorter than the limit.
ARCHIVE_ROOT = "Emails"
PATH_LENGTH_LIMIT = 240

# The phone system names attachments by day and month (ddMM). Stored reports use year, day, month (yyyyddMM).
MAILED_REPORT_PATTERN = r"\Athismonth_([0-9]{2})([0-9]{2})_"
REPORT_PREFIX = "call_report_"
STORED_REPORT_PATTERN = REPORT_PREFIX + r"(?!0000)([0-9]{4})([0-9]{2})([0-9]{2})\.csv"

LEDGER_PREFIX = "Dividend"


def get_due_report_date(as_of: datetime) -> date:
    """Return the date of the call report due at ``as_of``, which is the previous day."""
    return as_of.date() - timedelta(days=1)


def report_file_name(day: date) -> str:
    """Return the stored file name for a given day's call report."""
    return f"{REPORT_PREFIX}{day:%Y%d%m}.csv"


def report_date(file_name: ColumnOrName) -> Column:
    """Parse the date from a stored report's file name. Return null for other names and invalid dates."""
    iso_date = regexp_replace(file_name, STORED_REPORT_PATTERN, "$1-$3-$2")
    return when(
        is_full_match(file_name, STORED_REPORT_PATTERN), iso_date.try_cast("date")
    )


def is_mailed_report(file_name: ColumnOrName) -> Column:
    """Check whether an attachment name matches the month-to-date call report pattern."""
    return rlike(file_name, lit(MAILED_REPORT_PATTERN))


def stored_report_name(file_name: ColumnOrName, received_at: ColumnOrName) -> Column:
    """Build an emailed report's stored name, using the latest year that dates it on or before ``received_at``."""
    day, month = (
        regexp_extract(file_name, MAILED_REPORT_PATTERN, group) for group in (1, 2)
    )
    is_previous_year = concat(month, day) > date_format(to_date(received_at), "MMdd")
    year = F.year(received_at) - is_previous_year.cast("int")
    return format_string(REPORT_PREFIX + "%s%s%s.csv", year, day, month)


def safe_name(text: ColumnOrName, max_length: int = MAX_FOLDER_LENGTH) -> Column:
    """Sanitize a folder name: truncate it, replace invalid path characters with ``_``, then strip whitespace."""
    return strip_whitespace(
        regexp_replace(substring(text, 1, max_length), INVALID_PATH_CHARS_PATTERN, "_")
    )


def archive_file_name(
    file_name: ColumnOrName,
    position: ColumnOrName,
    received_at: ColumnOrName,
    folder: ColumnOrName,
) -> Column:
    """Build the archive file name for an attachment.

    Call reports are named by date. Other files are named by their position in the email and keep only their
    extension. Unnamed files, and names that would make the path too long, get the ``.dat`` extension.
    """
    extension = regexp_extract(file_name, r"(?s)(?<=.)\.[^.]++\z", 0)
    name = when(
        is_mailed_report(file_name), stored_report_name(file_name, received_at)
    ).when(
        as_column(file_name) != "",
        format_string("attachment_%s%s", position, extension),
    )
    path = concat(lit(f"{ARCHIVE_ROOT}/"), folder, lit("/"), name)
    return when(length(path) < PATH_LENGTH_LIMIT, name).otherwise(
        format_string("attachment_%s.dat", position)
    )


def ledger_name(ledger_no: ColumnOrName) -> Column:
    """Return a ledger's table name in the register database: ``Dividend`` for 1, otherwise ``Dividend<n>``."""
    ledger_no = as_column(ledger_no)
    return concat(
        lit(LEDGER_PREFIX), when(ledger_no == 1, "").otherwise(ledger_no.cast("string"))
    )


def label_to_folder_name(label: ColumnOrName) -> Column:
    """Build a readable folder name that is unique per label, even on a case-insensitive file system."""
    slug = regexp_replace(substring(label, 1, 40), "[^A-Za-z0-9]+", "_")
    return concat_ws("-", slug, substring(sha2(label, 256), 1, 12))
