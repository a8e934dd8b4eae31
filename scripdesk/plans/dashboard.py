"""Jobs that feed the walk-in dashboard. Metrics only include visits handled by agents on the roster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scripdesk.operators.walkins import dashboard
from scripdesk.operators.walkins.dashboard import DEFAULT_TOP_N
from scripdesk.operators.walkins.demand import compute_issuer_volumes
from scripdesk.operators.walkins.visits import filter_by_roster, cast_visit_columns
from scripdesk.sources.store import Store
from scripdesk.sources.tables import Source, read_tables


def dashboard_feed(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish the typed visit table for the dashboard. Invalid values become null and their rows are kept."""
    store = Store(spark, output)
    with store.release() as release:
        release.replace(
            "dashboard_feed", cast_visit_columns(_read_roster_visits(spark, source))
        )
    return store.read("dashboard_feed")


def dashboard_refresh(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    top: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Publish the dashboard feed and all tiles in a single release.

    The visit files are listed once, so both tables use the same snapshot even while new files are being added.
    """
    visits = _read_roster_visits(spark, source)
    store = Store(spark, output)
    with store.release() as release:
        release.replace("dashboard_feed", cast_visit_columns(visits))
        agent_totals = release.cache(dashboard.aggregate_by_agent(visits))
        release.replace(
            "dashboard_tiles", dashboard.dashboard_tiles(visits, agent_totals, top)
        )
    return store.read("dashboard_tiles")


def busiest_counters(
    spark: SparkSession, source: Source, *, top: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top counters by visit count."""
    return dashboard.get_top_counters(_read_roster_visits(spark, source), top)


def frequent_visitors(
    spark: SparkSession, source: Source, *, top: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top shareholders by visit count, grouped by name."""
    return dashboard.get_top_visitors(_read_roster_visits(spark, source), top)


def common_issues(
    spark: SparkSession, source: Source, *, top: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the most frequent visitor enquiries."""
    return dashboard.get_top_enquiries(_read_roster_visits(spark, source), top)


def busiest_hours(
    spark: SparkSession, source: Source, *, top: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the hours of the day with the most arrivals."""
    return dashboard.get_top_hours(_read_roster_visits(spark, source), top)


def average_wait(spark: SparkSession, source: Source) -> DataFrame:
    """Compute mean waiting time per agent and overall, from durations rounded to whole minutes as in the feed."""
    return dashboard.compute_mean_minutes(
        dashboard.aggregate_by_agent(_read_roster_visits(spark, source)), "wait_min"
    )


def average_serve(spark: SparkSession, source: Source) -> DataFrame:
    """Compute mean serving time per agent and overall, from durations rounded to whole minutes as in the feed."""
    return dashboard.compute_mean_minutes(
        dashboard.aggregate_by_agent(_read_roster_visits(spark, source)), "serve_min"
    )


def serving_time_measure(spark: SparkSession, source: Source) -> DataFrame:
    """Compute overall serving time as both the mean of per-agent means and the pooled mean."""
    return dashboard.compute_serving_time_means(
        dashboard.aggregate_by_agent(_read_roster_visits(spark, source))
    )


def visit_duration_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median and tail percentiles of waiting and serving times, which means alone do not capture."""
    return dashboard.estimate_duration_percentiles(_read_roster_visits(spark, source))


def issuer_enquiry_volumes(spark: SparkSession, source: Source) -> DataFrame:
    """Unpivot the issuer columns of the visit table into monthly volumes per issuer."""
    return compute_issuer_volumes(_read_roster_visits(spark, source))


def _read_roster_visits(spark: SparkSession, source: Source) -> DataFrame:
    return filter_by_roster(*read_tables(spark, source, "visits", "agent_roster"))
