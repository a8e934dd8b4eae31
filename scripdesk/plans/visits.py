"""Walk-in visit analysis jobs: listings, queue lengths, repeat visitors and staffing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, desc

from scripdesk.functions.numbers import is_finite
from scripdesk.operators.ordering import paginate_rows
from scripdesk.operators.shaping import explode_table_column, search_rows
from scripdesk.operators.telephony.reports import call_history
from scripdesk.operators.walkins import demand
from scripdesk.operators.walkins.visitors import cluster_names
from scripdesk.operators.walkins.visits import filter_by_roster, merge_history
from scripdesk.sources.store import Store
from scripdesk.sources.tables import Source, read_table, read_tables

# Arrival timestamp formats used by other systems.
EXTRACT_TIME_FORMATS = ("yyyy/MM/dd HH:mm:ss", "MM/dd/yyyy HH:mm:ss")


def visit_extract_expansion(spark: SparkSession, source: Source) -> DataFrame:
    """Explode each extract's nested visit array into one row per visit."""
    extracts = read_table(spark, source, "visit_extracts").select(
        "extract_id", "visit_rows"
    )
    return explode_table_column(extracts, "visit_rows", "element_no")


def visit_history_merge(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    time_formats: Sequence[str] = EXTRACT_TIME_FORMATS,
) -> DataFrame:
    """Merge live visits and all dashboard extracts into ``visit_history``, recovering unparseable arrival times.

    Extract rows without a ticket number are reported in ``unnumbered_elements``. Visits whose arrival time cannot be
    recovered remain in the history and are also reported in ``untimed_visits``.
    """
    visits, extracts = read_tables(spark, source, "visits", "visit_extracts")
    non_empty_extracts = extracts.filter("size(visit_rows) > 0").select(
        "extract_id", "visit_rows"
    )
    extract_rows = explode_table_column(non_empty_extracts, "visit_rows", "element_no")
    with Store(spark, output).release() as release:
        release.replace(
            "visit_history", merge_history(visits, extract_rows, time_formats)
        )
        missing_queue_no_df = extract_rows.filter("queue_no IS NULL").select(
            "extract_id", "element_no"
        )
        release.report_errors("unnumbered_elements", missing_queue_no_df)
        history = release.read("visit_history")
        missing_time_df = history.filter("arrived_at IS NULL").select(
            "queue_no", "visit_ts", "daily_date", "enter_time"
        )
        release.report_errors("untimed_visits", missing_time_df)
    return history.select(
        *(
            "queue_no",
            "extract_id",
            "copies",
            "arrived_at",
            "time_source",
            "username",
            "user_id",
            "counter_no",
        ),
        *("wait_min", "serve_min", "visitor_name", "details"),
    )


def visit_search(
    spark: SparkSession,
    source: Source,
    *,
    column: str = "details",
    term: str = "Cheque|Bank.*Mandate",
) -> DataFrame:
    """Return visits where a text column matches a case-insensitive regular expression."""
    matches = search_rows(read_table(spark, source, "visits"), column, term)
    return matches.select("queue_no", "visit_ts", "username", "visitor_name", "details")


def longest_waits_page(
    spark: SparkSession,
    source: Source,
    *,
    order: Sequence[str] = ("wait_min desc", "queue_no"),
    page: int = 3,
    page_size: int = 10,
) -> DataFrame:
    """Return one zero-indexed page of visits with a finite wait time, sorted longest first by default."""
    visits = read_table(spark, source, "visits").filter(is_finite("wait_min"))
    sort_keys = [
        desc(name.removesuffix(" desc")) if name.endswith(" desc") else asc(name)
        for name in order
    ]
    return paginate_rows(visits, sort_keys, page, page_size).select(
        "list_no", "queue_no", "wait_min", "username", "visit_ts"
    )


def peak_queue_length(spark: SparkSession, source: Source) -> DataFrame:
    """Find each day's peak queue length and the time the peak started."""
    return demand.find_peak_queue(read_table(spark, source, "visits"))


def agent_utilisation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each roster agent's share of the day spent serving visitors, to tell quiet days from slow agents."""
    return demand.compute_agent_busy_time(
        filter_by_roster(*read_tables(spark, source, "visits", "agent_roster"))
    )


def repeat_visit_rate(
    spark: SparkSession, source: Source, *, within_sec: int = demand.SECONDS_PER_WEEK
) -> DataFrame:
    """Compute the rate at which each agent's visitors return within ``within_sec`` (one week by default)."""
    return demand.compute_repeat_rates(
        *read_tables(spark, source, "visits", "agent_roster"), within_sec
    )


def contact_load_by_hour(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate walk-in and telephone demand by hour for staffing plans."""
    visits, call_log = read_tables(spark, source, "visits", "call_log")
    return demand.compute_hourly_contact_load(visits, call_history(call_log))


def visitor_name_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster spelling variants of visitor names so that a returning shareholder is counted as one person."""
    return cluster_names(read_table(spark, source, "visits"))
