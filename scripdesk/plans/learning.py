"""Jobs that train models on historical data. A ``cutoff`` date splits training data from scoring data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from scripdesk.models.arrivals import forecast_arrivals
from scripdesk.models.case_mix import adjust_serve_times
from scripdesk.models.missed_calls import score_missed_call_risk
from scripdesk.models.serve_time import predict_serve_times
from scripdesk.models.topics import MIN_SHARE, learn_topics
from scripdesk.models.unclaimed import score_unclaimed_risk
from scripdesk.operators.telephony.reports import call_history
from scripdesk.operators.walkins.visits import filter_by_roster
from scripdesk.sources.tables import Source, read_table, read_tables

SCORING_START = date(2025, 2, 1)
FORECAST_START = date(2025, 2, 13)


def case_mix_adjusted_serve_time(spark: SparkSession, source: Source) -> DataFrame:
    """Adjust serving times for enquiry difficulty (case mix) so that agents can be compared fairly."""
    return adjust_serve_times(
        filter_by_roster(*read_tables(spark, source, "visits", "agent_roster"))
    )


def serve_time_prediction(
    spark: SparkSession, source: Source, *, cutoff: date = SCORING_START
) -> DataFrame:
    """Train a model on past visits and predict the serving time of new visits."""
    return predict_serve_times(read_table(spark, source, "visits"), cutoff)


def visit_volume_forecast(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = FORECAST_START,
    days: int = 14,
) -> DataFrame:
    """Forecast walk-in arrivals per opening hour for ``days`` days starting at ``cutoff``, for roster planning."""
    return forecast_arrivals(read_table(spark, source, "visits"), cutoff, days)


def missed_call_risk(
    spark: SparkSession, source: Source, *, cutoff: date = SCORING_START
) -> DataFrame:
    """Train a missed-call model on the time and site of past incoming calls, and score later calls."""
    return score_missed_call_risk(
        call_history(read_table(spark, source, "call_log")), cutoff
    )


def unclaimed_dividend_risk(spark: SparkSession, source: Source) -> DataFrame:
    """Train a model on earlier dividends and score each shareholder's risk of not claiming the latest one."""
    return score_unclaimed_risk(read_table(spark, source, "dividend_ledger"))


def enquiry_topics(
    spark: SparkSession, source: Source, *, min_share: float = MIN_SHARE
) -> DataFrame:
    """Cluster free-text enquiries into topics, so that differently worded issues are counted together."""
    return learn_topics(read_table(spark, source, "visits"), min_share)
