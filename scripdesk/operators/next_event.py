"""A forward as-of join that finds the next event for each key without a self-join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr

from scripdesk.functions.columns import alias_columns


def find_next_events(
    timeline: DataFrame, key: Sequence[str], tolerance_sec: int
) -> DataFrame:
    """For each key and ``second`` in a timeline, find the key's next event within ``tolerance_sec`` seconds.

    Rows with an ``event_id`` are events; rows without one are only lookup probes. The result has one row per key
    and second with a strictly later event within the tolerance, giving its ``next_event_id`` and the gap as
    ``delay_sec``. Ties between simultaneous events are broken by the lowest ID.

    Rows are first deduplicated by key and second, then assigned to time buckets of ``tolerance_sec`` seconds. Each
    event is also replicated to the preceding bucket. This limits each window partition to ``2 * tolerance_sec``
    rows, regardless of key skew.
    """
    deduplicated_df = timeline.groupBy(*key, "second").agg(
        *alias_columns(event_id="min(event_id)")
    )
    replicated_df = deduplicated_df.withColumn(
        "spans_back", expr("explode(nvl2(event_id, array(0, 1), array(0)))")
    )
    bucket_window = Window.partitionBy(
        *key, expr(f"floor(second / {tolerance_sec}) - spans_back")
    ).orderBy(desc("second"))
    first_event = expr("min(nvl2(event_id, struct(second, event_id), NULL))")
    next_event_df = replicated_df.withColumn(
        "next",
        first_event.over(bucket_window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    matched_df = next_event_df.filter(
        f"spans_back = 0 AND next.second - second <= {tolerance_sec}"
    )
    return matched_df.select(
        *key,
        "second",
        *alias_columns(next_event_id="next.event_id", delay_sec="next.second - second"),
    )
