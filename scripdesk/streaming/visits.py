"""Streaming queries over queue tickets. They use no watermark, so late tickets are always counted."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, try_divide
from pyspark.sql.streaming import StreamingQuery

from scripdesk.functions.columns import alias_columns
from scripdesk.functions.numbers import valid_duration
from scripdesk.functions.times import hour_start
from scripdesk.operators.joins import equi_join
from scripdesk.operators.walkins.scorecard import (
    SCHEDULED_PERIODS,
    Weights,
    compute_period_totals,
    score_agents,
)
from scripdesk.operators.walkins.visits import get_timestamped_visits
from scripdesk.plans.outputs import build_table_names
from scripdesk.sources.store import Release, Store
from scripdesk.sources.tables import Source, read_table
from scripdesk.streaming.deliveries import (
    publish_stream,
    read_deliveries,
    get_rocksdb_state_config,
)

HOUR_AND_COUNTER = ("hour_start", "counter_no")

# Scorecard state is one row per roster agent and period, and visits are partially aggregated before the shuffle.
SMALL_STATE = {"spark.sql.shuffle.partitions": "2"}


def stream_scorecards(
    spark: SparkSession,
    landing: str,
    source: Source,
    output: str,
    *,
    as_of: datetime,
    periods: Sequence[str] = SCHEDULED_PERIODS,
    weights: Weights = Weights(),
    time_formats: Sequence[str] = (),
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that refreshes the scorecard tables as tickets arrive. The roster is read from ``source``.

    One visit can affect every score in its periods, so all agents are rescored after each delivery. The aggregation
    state is specific to ``as_of`` and the set of periods; changing either reprocesses the landing directory.
    ``as_of`` is required because defaulting to the current time would prevent resuming from a checkpoint.
    """
    visits_df = read_deliveries(spark, landing, "visits")
    totals_df = compute_period_totals(
        visits_df,
        read_table(spark, source, "agent_roster"),
        periods,
        as_of,
        time_formats,
    )

    def write_batch(release: Release, batch_df: DataFrame) -> None:
        scorecards_df = score_agents(batch_df, "period_label", weights)
        release.replace_split(
            build_table_names("scorecard", periods), scorecards_df, "period_label"
        )

    query_name = "-".join(["scorecards", f"{as_of:%Y%m%dT%H%M%S}", *sorted(periods)])
    store = Store(spark, output)
    return publish_stream(
        totals_df,
        store,
        write_batch,
        name=query_name,
        every=every,
        mode="complete",
        settings=SMALL_STATE,
    )


def stream_hourly_visits(
    spark: SparkSession,
    landing: str,
    output: str,
    *,
    state_partitions: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert arrival counts and wait times per hour and counter into ``hourly_visits``, deduplicating tickets.

    The state stores the timestamps of the first and last micro-batches containing each ticket; a ticket is new when
    they are equal. Unlike ``dropDuplicates``, this uses partial aggregation to merge duplicates before the shuffle.
    """
    store = Store(spark, output)
    raw_visits_df = read_deliveries(spark, landing, "visits")
    visits_df = get_timestamped_visits(
        raw_visits_df, "counter_no", *alias_columns(wait=valid_duration("wait_min"))
    )
    tickets_df = (
        visits_df.withColumn("batch_time", current_timestamp())
        .groupBy(
            "queue_no",
            *alias_columns(hour_start=hour_start("arrived_at")),
            "counter_no",
            "wait",
        )
        .agg(*alias_columns(first_seen="min(batch_time)", last_seen="max(batch_time)"))
    )

    def write_batch(release: Release, batch_df: DataFrame) -> None:
        upserts_df = _compute_hourly_upserts(
            store.find("hourly_visits"), batch_df.filter("first_seen = last_seen")
        )
        release.upsert("hourly_visits", upserts_df, HOUR_AND_COUNTER)

    settings = get_rocksdb_state_config(spark, state_partitions)
    return publish_stream(
        tickets_df,
        store,
        write_batch,
        name="hourly_visits",
        every=every,
        mode="update",
        settings=settings,
    )


def _compute_hourly_upserts(
    hours: DataFrame | None, new_tickets_df: DataFrame
) -> DataFrame:
    """Return the rows to upsert into the hourly table for one micro-batch of new tickets.

    A retried micro-batch keeps its original timestamp, so rows already refreshed at that timestamp are skipped
    to keep the upsert idempotent.
    """
    upserts_df = new_tickets_df.groupBy(*HOUR_AND_COUNTER).agg(
        *alias_columns(
            visit_count="count(*)",
            wait_count="count(wait)",
            total_wait_min="coalesce(sum(wait), 0)",
            max_wait_min="max(wait)",
            refreshed_at="max(last_seen)",
        )
    )
    if hours is not None:
        existing_df = hours.selectExpr(*HOUR_AND_COUNTER, "struct(*) AS old")
        joined_df = equi_join(
            upserts_df, existing_df, HOUR_AND_COUNTER, "left", nulls_match=True
        )
        upserts_df = joined_df.filter("NOT refreshed_at <=> old.refreshed_at").select(
            *HOUR_AND_COUNTER,
            *alias_columns(
                visit_count="visit_count + coalesce(old.visit_count, 0)",
                wait_count="wait_count + coalesce(old.wait_count, 0)",
                total_wait_min="total_wait_min + coalesce(old.total_wait_min, 0)",
                max_wait_min="greatest(max_wait_min, old.max_wait_min)",
            ),
            "refreshed_at",
        )
    return upserts_df.withColumn(
        "avg_wait_min", try_divide("total_wait_min", "wait_count")
    )
