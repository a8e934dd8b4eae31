"""Service metrics computed from cleaned calls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from scripdesk.functions.columns import alias_columns
from scripdesk.functions.times import epoch_seconds
from scripdesk.operators.joins import lookup_join
from scripdesk.operators.next_event import find_next_events
from scripdesk.operators.shaping import rollup_with_total
from scripdesk.scratch import materialize

SECONDS_PER_DAY = 24 * 3600

# A caller with at least this share of all incoming calls is a heavy caller.
HEAVY_CALLER_MIN_SHARE = 0.0015

# HyperLogLog sketches with 2**14 buckets estimate a distinct count with a standard error of 0.8 percent.
HLL_LG_CONFIG_K = 14


def summarise_daily_calls(calls: DataFrame) -> DataFrame:
    """Aggregate call volumes, answer rate, ringing time and talk time per site and day.

    The answer and ringing metrics cover incoming calls only.
    """
    answered_count_expr = "count_if(is_incoming = 1 AND status = 'Answered')"
    return calls.groupBy("site_id", "call_date").agg(
        *alias_columns(
            call_count="count(*)",
            incoming_calls="count_if(is_incoming = 1)",
            outgoing_calls="count_if(direction = 'Outgoing')",
            answered_calls=answered_count_expr,
            missed_calls="count_if(is_incoming = 1 AND status = 'Unanswered')",
            answer_rate=f"try_divide({answered_count_expr}, count_if(is_incoming = 1))",
            avg_ringing_sec="avg(ringing_sec) FILTER (WHERE is_incoming = 1)",
            talk_min="coalesce(sum(rint(talking_min * 100)), 0) / 100",
        )
    )


def find_callbacks(calls: DataFrame, within_sec: int = SECONDS_PER_DAY) -> DataFrame:
    """Match each missed incoming call to the site's next call to that number within ``within_sec``, if any."""
    missed_or_outgoing = calls.filter(
        "is_incoming = 1 AND status = 'Unanswered' OR direction = 'Outgoing'"
    ).select(
        "row_id",
        "site_id",
        "call_time",
        *alias_columns(
            number="if(is_incoming = 1, caller, callee)",
            second=epoch_seconds("call_time"),
            event_id="if(is_incoming = 1, NULL, row_id)",
        ),
    )
    timeline = materialize(
        missed_or_outgoing.filter("number IS NOT NULL"), "call-timeline"
    )
    callbacks = find_next_events(timeline, ["site_id", "number"], within_sec)
    missed_calls = lookup_join(
        timeline.filter("event_id IS NULL"), callbacks, ["site_id", "number", "second"]
    )
    return missed_calls.selectExpr(
        "row_id",
        "site_id",
        "number AS caller",
        "call_time",
        "next_event_id AS callback_row_id",
        "delay_sec",
    )


def estimate_distinct_callers(calls: DataFrame) -> DataFrame:
    """Estimate distinct callers per site and month, per month and overall by merging site-month HLL sketches."""
    site_months = _filter_incoming_with_caller(calls).groupBy(
        "site_id", *alias_columns(month_start="trunc(call_date, 'month')")
    )
    # Hash the caller first, because HLL sketches ignore empty strings.
    sketches = site_months.agg(
        *alias_columns(callers=f"hll_sketch_agg(xxhash64(caller), {HLL_LG_CONFIG_K})")
    )
    estimate = alias_columns(
        caller_estimate="hll_sketch_estimate(hll_union_agg(callers, true))"
    )
    rollup = rollup_with_total(
        sketches,
        ["month_start", "site_id"],
        ["site_month", "month", "total"],
        *estimate,
    )
    return rollup.select("row_level", "site_id", "month_start", "caller_estimate")


def find_heavy_callers(
    calls: DataFrame, min_share: float = HEAVY_CALLER_MIN_SHARE
) -> DataFrame:
    """Return the callers who account for at least ``min_share`` of all incoming calls.

    The counts are exact. A frequency sketch would need a second pass that reruns the cleaning, which costs more than
    shuffling one partial count per caller and task.
    """
    calls_by_caller = _filter_incoming_with_caller(calls).groupBy("caller")
    counts = materialize(
        calls_by_caller.agg(*alias_columns(call_estimate="count(*)")), "caller-counts"
    )
    counts_with_total = counts.withColumn(
        "total_calls", counts.agg(F.sum("call_estimate")).scalar()
    )
    return counts_with_total.filter(
        col("call_estimate") >= col("total_calls") * min_share
    )


def _filter_incoming_with_caller(calls: DataFrame) -> DataFrame:
    return calls.filter("is_incoming = 1 AND caller IS NOT NULL")
