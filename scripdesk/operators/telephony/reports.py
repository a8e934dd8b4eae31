"""Track and compare telephone reports.

A report is one site's month-to-date file. It covers the month up to the date in its file name, so it supersedes that
month's earlier reports. Reports are selected using report-level metadata, which is tiny compared with the report
lines, and the result is then joined back to the lines.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    desc,
    explode,
    expr,
    lag,
    last_day,
    lead,
    least,
    lit,
    sequence,
    to_date,
    trunc,
)

from scripdesk.functions.columns import alias_columns
from scripdesk.functions.names import report_date, report_file_name
from scripdesk.functions.times import parse_timestamp
from scripdesk.operators.joins import lookup_join
from scripdesk.operators.ordering import get_latest_per_key, with_row_index
from scripdesk.operators.telephony.cleaning import CallRules, clean_calls

REPORT_KEY = ("site_id", "report_file")
SITE_MONTH_KEY = ("site_id", "report_month")

# Lines in consecutive reports are considered identical if they match on these columns.
COMPARED_COLUMNS = (
    "call_id",
    "call_time",
    "caller",
    "direction",
    "status",
    "ringing",
    "talking",
)


def list_reports(lines: DataFrame, report_key: Sequence[str] = REPORT_KEY) -> DataFrame:
    """Return each report's row count, first row ID, date and month. Date and month are null for a misnamed file."""
    reports = lines.groupBy(*report_key).agg(
        *alias_columns(row_count="count(*)", first_row_id="min(row_id)")
    )
    dated_reports = reports.withColumn("report_date", report_date("report_file"))
    return dated_reports.withColumn("report_month", trunc("report_date", "month"))


def get_latest_reports(reports: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the report with the latest date for each group of ``keys``, such as site or site and month."""
    dated_reports = reports.filter("report_date IS NOT NULL").drop(
        "row_count", "first_row_id"
    )
    return get_latest_per_key(dated_reports, keys, ["report_date"])


def get_report_calls(
    lines: DataFrame,
    reports: DataFrame,
    rules: CallRules,
    report_key: Sequence[str] = REPORT_KEY,
) -> DataFrame:
    """Return the cleaned calls from the given reports, each with its report's date and month."""
    return clean_calls(
        lookup_join(
            lines.drop("report_date", "report_month"), reports, report_key, "inner"
        ),
        rules,
    )


def call_history(lines: DataFrame, rules: CallRules = CallRules()) -> DataFrame:
    """Return the cleaned calls from the latest report per site and month, so that no month is double-counted."""
    return get_report_calls(
        lines, get_latest_reports(list_reports(lines), SITE_MONTH_KEY), rules
    )


def get_lines_for_day(lines: DataFrame, day: date) -> DataFrame:
    """Return one day's report lines, each with its zero-based index in its site's file as ``source_row``."""
    return with_row_index(
        lines.filter(col("report_file") == report_file_name(day)),
        ["site_id"],
        "row_id",
        "source_row",
    )


def find_sites_missing_report(lines: DataFrame, day: date) -> DataFrame:
    """Return the sites that have sent reports but none for the given day, with the missing file's name."""
    expected_file = report_file_name(day)
    sites = lines.groupBy("site_id").agg(
        *alias_columns(arrived=bool_or(col("report_file") == expected_file))
    )
    return sites.filter("NOT arrived").select(
        "site_id", *alias_columns(missing_file=lit(expected_file))
    )


def catalog_reports(lines: DataFrame, due_date: date) -> DataFrame:
    """Flag whether each report is due, is its site's latest, or was loaded after one with a later date."""
    # Each misnamed file gets its own window partition, which limits a site's partition to one row per calendar day.
    site_window = Window.partitionBy(
        "site_id", expr("nvl2(report_date, NULL, report_file)")
    ).orderBy(desc("report_date"))
    min_later_row_id = F.min("first_row_id").over(
        site_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flags = alias_columns(
        is_due=col("report_date").eqNullSafe(due_date),
        is_newest="report_date IS NOT NULL AND later_load IS NULL",
        arrived_late="coalesce(later_load < first_row_id, false)",
    )
    return (
        list_reports(lines)
        .withColumn("later_load", min_later_row_id)
        .select(*REPORT_KEY, "report_date", "row_count", *flags)
    )


def find_gaps(lines: DataFrame, due_date: date) -> DataFrame:
    """Return the months with incomplete report coverage, from each site's first report up to the due date."""
    latest_reports = get_latest_reports(list_reports(lines), SITE_MONTH_KEY).selectExpr(
        *SITE_MONTH_KEY, "report_date AS covered_through"
    )
    sites = (
        latest_reports.groupBy("site_id")
        .agg(*alias_columns(first_month="min(report_month)"))
        .filter(col("first_month") <= due_date)
    )
    month_range = sequence("first_month", lit(due_date), expr("INTERVAL 1 MONTH"))
    site_months = sites.select(
        "site_id", *alias_columns(report_month=explode(month_range))
    ).join(latest_reports, list(SITE_MONTH_KEY), "left")
    missing_days = F.day(least(last_day("report_month"), lit(due_date))) - expr(
        "coalesce(day(covered_through), 0)"
    )
    return site_months.withColumn("missing_days", missing_days).filter(
        "missing_days > 0"
    )


def compare_reports(lines: DataFrame) -> DataFrame:
    """Count the lines that each report keeps, adds and removes relative to the previous report of its month.

    Each line takes part in at most two comparisons: as the newer side for its own report and as the older side for
    the next. Identical lines are counted in one aggregation, so duplicates do not fan out as they would in a join.
    """
    month_window = Window.partitionBy(*SITE_MONTH_KEY).orderBy("report_date")
    adjacent_dates = alias_columns(
        before=lag("report_date").over(month_window),
        after=lead("report_date").over(month_window),
    )
    dated_reports = list_reports(lines).filter("report_date IS NOT NULL")
    reports = dated_reports.select(
        *REPORT_KEY, *alias_columns(own="report_date"), *adjacent_dates
    ).filter("coalesce(before, after) IS NOT NULL")
    lines_to_compare = lookup_join(
        lines.select(*REPORT_KEY, *COMPARED_COLUMNS), reports, REPORT_KEY, "inner"
    )

    comparison_key = ("site_id", "report_date", "previous_date")
    stack_expr = "stack(2, own, before, true, after, own, false) AS (report_date, previous_date, is_newer)"
    line_counts = (
        lines_to_compare.selectExpr("site_id", *COMPARED_COLUMNS, stack_expr)
        .filter("report_date IS NOT NULL AND previous_date IS NOT NULL")
        .groupBy(*comparison_key, *COMPARED_COLUMNS)
        .agg(*alias_columns(newer="count_if(is_newer)", older="count_if(NOT is_newer)"))
    )
    return (
        line_counts.withColumn("call_date", to_date(parse_timestamp("call_time")))
        .groupBy(*comparison_key)
        .agg(
            *alias_columns(
                kept_rows="sum(least(newer, older))",
                added_rows="sum(greatest(newer - older, 0))",
                removed_rows="sum(greatest(older - newer, 0))",
                late_rows="sum(if(newer > older AND call_date <= previous_date, newer - older, 0))",
            )
        )
    )
