"""Jobs that score the walk-in agents."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, expr, lit

from scripdesk.defaults import AS_OF
from scripdesk.functions.columns import alias_columns
from scripdesk.operators.walkins.scorecard import (
    ALL_TIME,
    SCHEDULED_PERIODS,
    Weights,
    compute_period_totals,
    build_rolling_scorecards,
    score_agents,
)
from scripdesk.operators.walkins.visits import audit_visits
from scripdesk.plans.outputs import read_table_group, write_scorecards
from scripdesk.sources.store import Store
from scripdesk.sources.tables import Source, read_tables

HISTORY_START = date(2024, 11, 1)


def agent_scorecard(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    period: str = ALL_TIME,
    as_of: datetime = AS_OF,
    weights: Weights = Weights(),
    roster: Sequence[str] | None = None,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Score each roster agent over one period on waiting time, serving time and cases, and publish the scorecard."""
    settings = {
        "as_of": as_of,
        "weights": weights,
        "roster": roster,
        "time_formats": time_formats,
    }
    return period_scorecards(spark, source, output, periods=[period], **settings).drop(
        "period_label"
    )


def period_scorecards(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    periods: Sequence[str] = SCHEDULED_PERIODS,
    as_of: datetime = AS_OF,
    weights: Weights = Weights(),
    roster: Sequence[str] | None = None,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Publish a scorecard table and a report for each period, from a single scan of the visits.

    ``roster`` lists the agents to score, overriding the ``agent_roster`` table. ``time_formats`` are Spark datetime
    patterns for parsing arrival times, in addition to ``yyyy-MM-dd HH:mm:ss``.
    """
    totals = compute_period_totals(
        *_read_visits_and_roster(spark, source, roster), periods, as_of, time_formats
    )
    store = Store(spark, output)
    with store.release() as release:
        write_scorecards(
            release, score_agents(totals, "period_label", weights), periods
        )
    return read_table_group(store, "scorecard", periods, "period_label")


def scorecard_backfill(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    first: date = HISTORY_START,
    last: date = AS_OF.date(),
    weeks: int = 4,
    weights: Weights = Weights(),
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Backfill the rolling scorecard as of the start of each day in a date range, to show every agent's trend.

    All dates in the range are overwritten in ``scorecard_history``, even if now empty. Other dates are preserved.
    """
    scorecards = build_rolling_scorecards(
        *_read_visits_and_roster(spark, source),
        first,
        last,
        7 * weeks,
        weights,
        time_formats,
    )
    dates = spark.range((last - first).days + 1).select(
        *alias_columns(as_of_date=date_add(lit(first), expr("INT(id)")))
    )
    store = Store(spark, output)
    with store.release() as release:
        release.upsert("scorecard_history", scorecards, ["as_of_date"], cleared=dates)
    return store.read("scorecard_history").filter(
        col("as_of_date").between(first, last)
    )


def visit_quality_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the visits excluded from the scorecard, by agent and reason."""
    return audit_visits(*_read_visits_and_roster(spark, source))


def _read_visits_and_roster(
    spark: SparkSession, source: Source, names: Sequence[str] | None = None
) -> list[DataFrame]:
    if names is None:
        return read_tables(spark, source, "visits", "agent_roster")
    roster = spark.createDataFrame([(name,) for name in names], "username STRING")
    return [*read_tables(spark, source, "visits"), roster]
