"""Shared writers for the tables and reports that several jobs publish."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from scripdesk.functions.columns import alias_columns, quoted
from scripdesk.functions.names import label_to_folder_name, report_file_name, safe_name
from scripdesk.operators.dividends import matching, updates
from scripdesk.operators.dividends.matching import PaymentColumns
from scripdesk.operators.dividends.updates import LEDGER_COLUMNS, UpdatePolicy
from scripdesk.operators.intake import mail
from scripdesk.operators.intake.exports import CALL_REPORT
from scripdesk.operators.shaping import union_labelled
from scripdesk.operators.telephony.cleaning import (
    DAILY_TABLE_FILTERS,
    CallRules,
    clean_calls,
    route_calls,
)
from scripdesk.operators.walkins.scorecard import order_by_score
from scripdesk.sources.csv_files import (
    ADDED_COLUMNS_FIELD,
    extract_csv_records,
    decode_csv,
)
from scripdesk.sources.store import Release, Store


def build_table_names(prefix: str, labels: Iterable[str]) -> dict[str, str]:
    """Map each label to its prefixed table name, such as ``scorecard_YTD`` or ``calls_incoming``."""
    return {label: f"{prefix}_{label}" for label in labels}


def read_table_group(
    store: Store, prefix: str, labels: Iterable[str], label_column: str
) -> DataFrame:
    """Read and union a group of published tables, adding each table's label as the first column."""
    return union_labelled(
        {
            label: store.read(name)
            for label, name in build_table_names(prefix, labels).items()
        },
        label_column,
    )


def write_scorecards(
    release: Release, scorecards: DataFrame, periods: Sequence[str]
) -> None:
    """Overwrite each period's scorecard table and CSV report, sorted by descending score."""
    ranked = order_by_score(release.cache(scorecards), "period_label")
    release.replace_split(
        build_table_names("scorecard", periods), ranked, "period_label"
    )
    release.replace_split(
        build_table_names("scorecard_report", periods), ranked, "period_label", "csv"
    )


def write_call_tables(
    release: Release, routed_calls: DataFrame, labels: Iterable[str]
) -> None:
    """Overwrite each call table with the calls routed to it by ``target_table``."""
    release.replace_split(
        build_table_names("calls", labels), routed_calls, "target_table"
    )


def write_archive(release: Release, messages: DataFrame) -> None:
    """Overwrite ``mail_archive`` with the files of messages assigned a folder, and report ``failed_attachments``."""
    message_files = mail.extract_message_files(messages)
    release.replace("mail_archive", mail.get_latest_files(message_files))
    release.report_errors("failed_attachments", mail.failed_attachments(message_files))


def write_mailed_calls(
    release: Release,
    messages: DataFrame,
    subject: str,
    report_date: date,
    rules: CallRules,
) -> None:
    """Archive the report emails and overwrite the three call tables from each mailbox's report for ``report_date``."""
    write_archive(release, mail.filter_by_subject(messages, subject))
    is_due_report = (col("file_name") == report_file_name(report_date)) & (
        col("folder") == safe_name(lit(subject))
    )
    report_files = (
        release.read("mail_archive")
        .filter(is_due_report)
        .select("mailbox_id", "content")
    )
    write_report_calls(
        release,
        report_files,
        messages.select("mailbox_id").distinct(),
        report_date,
        rules,
    )


def write_report_calls(
    release: Release,
    files: DataFrame,
    senders: DataFrame,
    report_date: date,
    rules: CallRules,
) -> None:
    """Overwrite the three call tables with the calls parsed from one CSV report per sender.

    Senders whose report is missing or was rejected are listed in ``report_errors``.
    """
    chunks = release.cache(decode_csv(files, CALL_REPORT))
    calls = clean_calls(
        extract_csv_records(chunks, CALL_REPORT, senders.columns).drop(
            ADDED_COLUMNS_FIELD
        ),
        rules,
    )
    write_call_tables(
        release, route_calls(calls, DAILY_TABLE_FILTERS), DAILY_TABLE_FILTERS
    )
    sender_reports = senders.join(
        chunks.filter("first_row = 0"), senders.columns, "left"
    )
    errors = sender_reports.filter("first_row IS NULL OR reason IS NOT NULL").select(
        *senders.columns,
        *alias_columns(
            file_name=lit(report_file_name(report_date)),
            reason="coalesce(reason, 'missing')",
        ),
    )
    release.report_errors("report_errors", errors)


def write_preview(
    release: Release, payments: DataFrame, keyed_payments: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Export each register's ``preview_report`` and return the preview rows.

    The report is partitioned by register and section (Matched or Unmatched); a register's whole partition serves as
    the All section. ``payment_matches`` stores the same data compactly: one row per payment, with its ledger row count.
    """
    matches = matching.match_payments(keyed_payments, ledger).select(
        *quoted(payments.columns), "ledger_rows"
    )
    release.replace("payment_matches", matches.hint("rebalance", "register_id"))
    preview = matching.build_preview_rows(release.read("payment_matches"))
    report = preview.withColumn("section", col("match_status"))
    release.replace("preview_report", report, ["register_id", "section"], "csv")
    return preview


def read_ledgers_for_update(
    ledger: DataFrame, ledger_numbers: Sequence[int]
) -> DataFrame:
    """Return the given ledgers' rows, ready to update and pass to ``write_ledgers``. Other partitions are pruned."""
    return updates.prepare_ledger_for_update(ledger).filter(
        col("ledger_no").isin(ledger_numbers)
    )


def write_ledgers(
    release: Release,
    ledger: DataFrame,
    ledger_numbers: Sequence[int],
    updated_ledger: DataFrame,
) -> None:
    """Publish ``dividend_ledger`` with the given ledgers updated, writing only their partitions if already published."""
    release.replace_parts(
        "dividend_ledger",
        ledger,
        "ledger_no",
        ledger_numbers,
        updates.restore_ledger_columns(updated_ledger, ledger),
    )


def write_outcomes(
    release: Release, payments: DataFrame, ledger: DataFrame, columns: PaymentColumns
) -> list[int]:
    """Write the outcome of each requested dividend number and return the numbers that have a ledger."""
    release.replace(
        "dividend_outcomes",
        matching.classify_dividend_numbers(payments, ledger, columns),
    )
    outcomes = release.read("dividend_outcomes")
    release.report_errors("failed_dividends", outcomes.filter("outcome <> 'applied'"))
    return [
        int(number)
        for (number,) in outcomes.filter("outcome = 'applied'")
        .select("requested")
        .distinct()
        .collect()
    ]


def write_ledger_update(
    release: Release,
    keyed_payments: DataFrame,
    ledger: DataFrame,
    ledger_numbers: Sequence[int],
    registers: DataFrame | None,
    policy: UpdatePolicy,
) -> DataFrame:
    """Apply keyed payments to the given ledgers in a single join and write ``update_counts``.

    The matched rows, each with its ``payment_rows`` count, are written to ``updated_rows`` and returned.
    """
    matches = matching.match_ledger(
        read_ledgers_for_update(ledger, ledger_numbers), keyed_payments
    )
    updated_ledger = release.share(updates.apply_payments(matches, registers, policy))
    write_ledgers(release, ledger, ledger_numbers, updated_ledger)
    release.replace(
        "updated_rows",
        updated_ledger.filter("payment_rows > 0").select(
            *LEDGER_COLUMNS, "payment_rows"
        ),
    )
    release.replace(
        "update_counts", updates.count_updates(updated_ledger.filter("requested"))
    )
    return release.read("updated_rows")


def write_flagged_payments(
    release: Release,
    payments: DataFrame,
    keyed_payments: DataFrame,
    updated_rows: DataFrame,
) -> DataFrame:
    """Overwrite ``payments``, flagging those matched by a ledger update, and return the unflagged payments."""
    flagged_payments = matching.flag_matched(
        matching.count_ledger_matches(keyed_payments, updated_rows)
    )
    release.replace("payments", flagged_payments.select(*quoted(payments.columns)))
    return matching.filter_unflagged_payments(release.read("payments"))


def export_leftovers(release: Release, unflagged_payments: DataFrame) -> None:
    """Overwrite ``leftover_reports``, one per register and ``method_label``. The original label is kept as a column."""
    report = unflagged_payments.withColumn(
        "method", label_to_folder_name("method_label")
    )
    release.export("leftover_reports", report, ["register_id", "method"])
