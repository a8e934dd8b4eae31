"""The daily scheduled refresh job."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from scripdesk.defaults import AS_OF, REPORT_SUBJECT
from scripdesk.functions.columns import alias_columns
from scripdesk.functions.names import get_due_report_date
from scripdesk.operators.shaping import union_labelled
from scripdesk.operators.telephony.cleaning import DAILY_TABLE_FILTERS, CallRules
from scripdesk.operators.walkins.scorecard import (
    SCHEDULED_PERIODS,
    Weights,
    compute_period_totals,
    score_agents,
)
from scripdesk.plans.outputs import (
    build_table_names,
    write_mailed_calls,
    write_scorecards,
)
from scripdesk.sources.store import Release, Store
from scripdesk.sources.tables import Source, read_table, read_tables

log = logging.getLogger(__name__)

# The column summed to produce each table's control total.
CONTROL_COLUMNS = {
    **dict.fromkeys(
        build_table_names("scorecard", SCHEDULED_PERIODS).values(), "resolved_cases"
    ),
    **dict.fromkeys(
        build_table_names("calls", DAILY_TABLE_FILTERS).values(), "ringing_sec"
    ),
}


def scheduled_refresh(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    as_of: datetime = AS_OF,
    weights: Weights = Weights(),
    time_formats: Sequence[str] = (),
    subject: str = REPORT_SUBJECT,
    rules: CallRules = CallRules(),
) -> DataFrame:
    """Rebuild the five scorecard tables and the three call tables, and return a row count and control total for each.

    The scorecards and the calls are each published atomically. If one step fails the other still runs, and
    failures are raised at the end. To recover from an interrupted or failed run, rerun the job.
    """

    def scorecards(release: Release) -> None:
        visits, roster = read_tables(spark, source, "visits", "agent_roster")
        totals = compute_period_totals(
            visits, roster, SCHEDULED_PERIODS, as_of, time_formats
        )
        write_scorecards(
            release, score_agents(totals, "period_label", weights), SCHEDULED_PERIODS
        )

    def calls(release: Release) -> None:
        write_mailed_calls(
            release,
            read_table(spark, source, "mail_messages"),
            subject,
            get_due_report_date(as_of),
            rules,
        )

    store, failures = Store(spark, output), []
    for refresh in (scorecards, calls):
        try:
            with store.release() as release:
                refresh(release)
        except Exception as exc:
            log.exception("The %s were not refreshed", refresh.__name__)
            failures.append(exc)
    if failures:
        raise ExceptionGroup("The scheduled refresh is incomplete.", failures)
    return _compute_control_totals(store)


def _compute_control_totals(store: Store) -> DataFrame:
    totals = {
        table: store.read(table).agg(
            *alias_columns(
                row_count="count(*)", control_total=f"coalesce(sum({column}), 0)"
            )
        )
        for table, column in CONTROL_COLUMNS.items()
    }
    return union_labelled(totals, "table_name")
