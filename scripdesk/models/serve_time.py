"""Serving time prediction for walk-in visits."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date

from scripdesk.functions.columns import alias_columns
from scripdesk.functions.numbers import is_valid_duration
from scripdesk.functions.text import compact_key, tidy_text
from scripdesk.models.additive import fit_additive
from scripdesk.operators.walkins.visits import get_distinct_tickets

FEATURES = ("enquiry", "username")

# Caps the log-scale prediction so that expm1 cannot overflow, regardless of the training durations.
MAX_EXPONENT = 700


def predict_serve_times(visits: DataFrame, cutoff: date) -> DataFrame:
    """Train on tickets before ``cutoff`` and predict serving times for tickets on or after it.

    The enquiry determines the base duration and the agent's speed multiplies it, so the effects are additive on a
    log scale. The log transform also keeps a few very long visits from skewing the predictions.
    """
    enquiry = alias_columns(enquiry=compact_key(tidy_text("details")))
    tickets = get_distinct_tickets(
        visits.filter(is_valid_duration("serve_min")), "serve_min", "username", *enquiry
    )
    is_training = to_date("arrived_at") < cutoff
    model = fit_additive(
        tickets.filter(is_training),
        "log1p(serve_min)",
        FEATURES,
        shrinkage=1.0,
        fallback=0.0,
    )
    predictions = model.predict(tickets.filter(~is_training))
    minutes_expr = f"expm1(least(greatest(prediction, 0), {MAX_EXPONENT}))"
    return predictions.select(
        "queue_no", "serve_min", *alias_columns(predicted_serve_min=minutes_expr)
    )
