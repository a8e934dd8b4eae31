"""Missed-call risk model based on hour of day, weekday and site."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from scripdesk.functions.columns import alias_columns
from scripdesk.models.additive import fit_additive

FEATURES = ("hour_of_day", "weekday", "site_id")
LOWEST_RISK, HIGHEST_RISK = 0.01, 0.99


def score_missed_call_risk(calls: DataFrame, cutoff: date) -> DataFrame:
    """Train on cleaned calls before ``cutoff`` and predict the probability that each remaining incoming call is missed."""
    labelled_calls = calls.filter(
        "is_incoming = 1 AND status IN ('Answered', 'Unanswered')"
    ).select(
        "row_id",
        "site_id",
        "call_date",
        *alias_columns(
            hour_of_day="hour(call_time)",
            weekday="weekday(call_date)",
            missed="INT(status = 'Unanswered')",
        ),
    )
    is_training = col("call_date") < cutoff
    model = fit_additive(
        labelled_calls.filter(is_training),
        "missed",
        FEATURES,
        shrinkage=10.0,
        fallback=0.5,
    )
    risk = alias_columns(
        risk=f"least(greatest(prediction, {LOWEST_RISK}D), {HIGHEST_RISK}D)"
    )
    return model.predict(labelled_calls.filter(~is_training)).select(
        "row_id", "missed", *risk
    )
