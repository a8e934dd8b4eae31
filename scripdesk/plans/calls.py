"""Batch jobs for the telephone reports that sites load into ``call_log``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from scripdesk.defaults import AS_OF
from scripdesk.functions.columns import alias_columns
from scripdesk.functions.names import get_due_report_date, report_file_name
from scripdesk.operators.ordering import filter_new_or_updated
from scripdesk.operators.telephony import cleaning, reports, service
from scripdesk.operators.telephony.cleaning import (
    CALL_COLUMNS,
    HISTORY_TABLE_FILTERS,
    DAILY_TABLE_FILTERS,
    CallRules,
)
from scripdesk.operators.telephony.reports import REPORT_KEY, SITE_MONTH_KEY
from scripdesk.plans.outputs import (
    read_table_group,
    write_call_tables,
    write_report_calls,
)
from scripdesk.sources.file_drops import read_landing_files
from scripdesk.sources.store import Store
from scripdesk.sources.tables import Source, read_table


def call_log_cleaning(
    spark: SparkSession, source: Source, *, rules: CallRules = CallRules()
) -> DataFrame:
    """Clean all report lines: drop internal, waiting, staff and meeting-line calls, and cast the columns."""
    return cleaning.clean_calls(
        read_table(spark, source, "call_log", keep_unknown=True), rules
    )


def staff_call_flags(
    spark: SparkSession, source: Source, *, rules: CallRules = CallRules()
) -> DataFrame:
    """Return one flag per staff call detection rule for every report line."""
    return read_table(spark, source, "call_log").select(
        "row_id", *alias_columns(**cleaning.build_staff_call_flags(rules))
    )


def call_rejection_audit(
    spark: SparkSession, source: Source, *, rules: CallRules = CallRules()
) -> DataFrame:
    """Count all report lines by outcome: kept, or dropped by a specific cleaning rule."""
    return cleaning.count_outcomes(read_table(spark, source, "call_log"), rules)


def daily_call_tables(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    as_of: datetime = AS_OF,
    rules: CallRules = CallRules(),
) -> DataFrame:
    """Overwrite the incoming, outgoing and all-calls tables with yesterday's report from every site.

    Sites without that report are listed in ``missing_reports``, with no fallback to another day. Calls in the
    incoming and outgoing tables include their row index in the source file.
    """
    lines = read_table(spark, source, "call_log", keep_unknown=True)
    due_date = get_due_report_date(as_of)
    routed_calls = cleaning.route_calls(
        cleaning.clean_calls(reports.get_lines_for_day(lines, due_date), rules),
        DAILY_TABLE_FILTERS,
    )
    routed_calls = routed_calls.withColumn(
        "source_row", expr("if(target_table = 'all', NULL, source_row)")
    )
    store = Store(spark, output)
    with store.release() as release:
        write_call_tables(release, routed_calls, DAILY_TABLE_FILTERS)
        release.report_errors(
            "missing_reports", reports.find_sites_missing_report(lines, due_date)
        )
    published_calls = read_table_group(
        store, "calls", DAILY_TABLE_FILTERS, "target_table"
    )
    return published_calls.select(
        "target_table", "row_id", "site_id", "source_row", *CALL_COLUMNS
    )


def report_folder_call_tables(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    *,
    as_of: datetime = AS_OF,
    rules: CallRules = CallRules(),
) -> DataFrame:
    """Overwrite the three call tables with yesterday's CSV reports from a folder partitioned as ``site_id=<n>``."""
    due_date = get_due_report_date(as_of)
    sites = (
        read_landing_files(spark, folder, "site_id", "*").select("site_id").distinct()
    )
    due_reports = read_landing_files(
        spark, folder, "site_id", report_file_name(due_date)
    ).select("site_id", "content")
    store = Store(spark, output)
    with store.release() as release:
        write_report_calls(release, due_reports, sites, due_date, rules)
    return store.read("calls_all")


def five_way_call_tables(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    rules: CallRules = CallRules(),
) -> DataFrame:
    """Publish the cleaned call history as five tables: answered, unanswered, inbound, outbound and all."""
    history = reports.call_history(
        read_table(spark, source, "call_log", keep_unknown=True), rules
    )
    store = Store(spark, output)
    with store.release() as release:
        write_call_tables(
            release,
            cleaning.route_calls(history, HISTORY_TABLE_FILTERS),
            HISTORY_TABLE_FILTERS,
        )
    return read_table_group(
        store, "calls", HISTORY_TABLE_FILTERS, "target_table"
    ).select(
        "target_table",
        "row_id",
        "site_id",
        "call_time",
        "direction",
        "status",
        "ringing_sec",
        "talking_min",
    )


def call_history_merge(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    rules: CallRules = CallRules(),
) -> DataFrame:
    """Upsert cumulative month-to-date reports into ``call_history`` without double-counting a month.

    A site's month is replaced only by a report dated later than the one recorded in ``history_reports``, so stale
    or duplicate reports have no effect. Misnamed files are listed in ``undated_reports``.
    """
    lines = read_table(spark, source, "call_log", keep_unknown=True)
    store = Store(spark, output)
    with store.release() as release:
        all_reports = release.cache(reports.list_reports(lines))
        latest_reports = reports.get_latest_reports(all_reports, SITE_MONTH_KEY)
        accepted_reports = filter_new_or_updated(
            store.find("history_reports"),
            latest_reports,
            SITE_MONTH_KEY,
            ["report_date"],
        )
        release.upsert("history_reports", accepted_reports, SITE_MONTH_KEY)
        release.upsert(
            "call_history",
            reports.get_report_calls(lines, accepted_reports, rules),
            SITE_MONTH_KEY,
            cleared=accepted_reports,
        )
        release.report_errors(
            "undated_reports",
            all_reports.filter("report_date IS NULL").select(*REPORT_KEY, "row_count"),
        )
    return store.read("call_history").select(
        "row_id", "site_id", "report_date", *CALL_COLUMNS
    )


def call_report_catalog(
    spark: SparkSession, source: Source, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Catalogue each site's reports by report date, flagging the due, latest, late-arriving and misnamed ones."""
    return reports.catalog_reports(
        read_table(spark, source, "call_log"), get_due_report_date(as_of)
    )


def call_history_gaps(
    spark: SparkSession, source: Source, *, as_of: datetime = AS_OF
) -> DataFrame:
    """List the months in which a site's call history is incomplete, so that their reports can be requested again."""
    return reports.find_gaps(
        read_table(spark, source, "call_log"), get_due_report_date(as_of)
    )


def call_report_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each month-to-date report with the previous one to detect late-arriving, changed and removed lines."""
    return reports.compare_reports(read_table(spark, source, "call_log"))


def daily_call_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise each site's telephone service per day: volumes, answer rate, ringing and talk time."""
    return service.summarise_daily_calls(_read_call_history(spark, source))


def missed_call_callbacks(
    spark: SparkSession, source: Source, *, within_sec: int = service.SECONDS_PER_DAY
) -> DataFrame:
    """Report whether and how soon each missed incoming call was returned, by default within a day."""
    return service.find_callbacks(_read_call_history(spark, source), within_sec)


def distinct_callers_estimate(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct callers per site and month, per month and overall."""
    return service.estimate_distinct_callers(
        cleaning.clean_calls(read_table(spark, source, "call_log"))
    )


def heavy_callers_estimate(
    spark: SparkSession,
    source: Source,
    *,
    share: float = service.HEAVY_CALLER_MIN_SHARE,
) -> DataFrame:
    """Find the callers who account for a large share of all incoming calls."""
    return service.find_heavy_callers(_read_call_history(spark, source), share)


def _read_call_history(spark: SparkSession, source: Source) -> DataFrame:
    return reports.call_history(read_table(spark, source, "call_log"))
