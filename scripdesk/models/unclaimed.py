"""Risk model for shareholders leaving the latest dividend unclaimed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, count_if, expr

from scripdesk.functions.columns import alias_columns
from scripdesk.operators.dividends.matching import HAS_MATCH_KEY, MATCH_KEY
from scripdesk.operators.joins import lookup_join
from scripdesk.scratch import materialize

# A shareholder's claim history counts held and unclaimed dividends over at most this many previous dividends.
LOOKBACK_DIVIDENDS = 6
HISTORY_FEATURES = ("held", "lapsed")

# Weight of the prior, in pseudo-observations. Rare histories are smoothed towards their own unclaimed rate.
PRIOR_EXAMPLES = 10


def score_unclaimed_risk(ledger: DataFrame) -> DataFrame:
    """Estimate the probability that each holder of a register's latest dividend leaves it unclaimed.

    Each earlier dividend is a training example pairing a claim history with an outcome, and the risk for a history
    is the smoothed unclaimed rate of its examples. Sub-accounts are aggregated first, so a shareholder's window
    partition has one row per dividend declared by the register.
    """
    valid_rows = ledger.filter(HAS_MATCH_KEY)
    latest_dividends = valid_rows.groupBy("register_id").agg(
        *alias_columns(newest_no="max(dividend_no)")
    )
    dividends = valid_rows.groupBy(*MATCH_KEY).agg(
        *alias_columns(unclaimed="INT(NOT bool_or(paid <=> 1))")
    )
    lookback_window = (
        Window.partitionBy("register_id", "shareholder_no")
        .orderBy("dividend_no")
        .rowsBetween(-LOOKBACK_DIVIDENDS, -1)
    )
    histories = lookup_join(dividends, latest_dividends, ["register_id"]).withColumns(
        {
            "held": count("*").over(lookback_window),
            "lapsed": count_if(expr("unclaimed = 1")).over(lookback_window),
        }
    )
    # Null out shareholder_no on training rows, so one aggregation pools them and keeps the latest dividend per holder.
    scoring_holder = alias_columns(
        shareholder_no="if(dividend_no = newest_no, shareholder_no, NULL)"
    )
    history_counts = materialize(
        histories.groupBy(
            "register_id", *scoring_holder, *HISTORY_FEATURES, "unclaimed"
        ).count(),
        "claim-records",
    )
    aggregates = alias_columns(examples="sum(count)", lapses="sum(count * unclaimed)")
    training_stats = (
        history_counts.filter("shareholder_no IS NULL")
        .groupBy(*HISTORY_FEATURES)
        .agg(*aggregates)
    )
    prior = "(lapsed + 1) / (held + 2)"
    risk = f"(coalesce(lapses, 0) + {PRIOR_EXAMPLES} * {prior}) / (coalesce(examples, 0) + {PRIOR_EXAMPLES})"
    scoring_rows = lookup_join(
        history_counts.filter("shareholder_no IS NOT NULL"),
        training_stats,
        HISTORY_FEATURES,
    )
    return scoring_rows.select(
        "register_id", "shareholder_no", "unclaimed", *alias_columns(risk=risk)
    )
