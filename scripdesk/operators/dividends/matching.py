"""Matching of payments to ledger rows.

A run requests the ledgers whose numbers appear as dividend numbers in its payments. A payment matches rows in its
register's requested ledgers on shareholder and dividend number. A row may be misfiled in another dividend's
ledger, in which case it matches only if some payment also requests that ledger. Null keys never match.

Both sides have duplicate join keys, and a nominee can account for much of a ledger under one hot key. One side
is therefore always aggregated to one row per key before joining, so no join in this module fans out.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit, when
from pyspark.sql.types import LongType

from scripdesk.functions.columns import (
    first_matching_label,
    alias_columns,
    evaluate_once,
)
from scripdesk.functions.names import ledger_name
from scripdesk.functions.numbers import parse_whole_number, whole_number_verdict
from scripdesk.operators.joins import (
    is_broadcastable,
    lookup_join,
    lookup_join_where,
    measured,
    prefilter_by_keys,
    split_by_bloom_filter,
)
from scripdesk.operators.shaping import repeat_rows

MATCH_KEY = ("register_id", "shareholder_no", "dividend_no")
LEDGER_KEY = ("register_id", "ledger_no")
HAS_MATCH_KEY = "shareholder_no IS NOT NULL AND dividend_no IS NOT NULL"


@dataclass(frozen=True)
class PaymentColumns:
    """Staging table column names for the shareholder number, dividend number and payment date."""

    shareholder: str = "sno"
    dividend: str = "divno"
    date: str = "pay_date"


def with_match_key(
    payments: DataFrame, columns: PaymentColumns = PaymentColumns()
) -> DataFrame:
    """Add the ledger's join key columns to payments. ``dividend_no`` is null where the raw value is invalid."""
    dividend_no = col(columns.dividend)
    if payments.schema[columns.dividend].dataType == LongType():
        dividend_no = when(dividend_no >= 0, dividend_no)
    else:
        dividend_no = parse_whole_number(dividend_no.cast("string"))
    return payments.withColumns(
        {
            "shareholder_no": col(columns.shareholder),
            "dividend_no": evaluate_once(dividend_no),
            "pay_date": col(columns.date),
        }
    )


def get_requested_ledgers(keyed_payments: DataFrame, *run_cols: str) -> DataFrame:
    """Return the distinct ledgers requested by the payments, per register and any columns that identify a run."""
    ledger_keys = keyed_payments.selectExpr(
        *run_cols, "register_id", "dividend_no AS ledger_no"
    ).distinct()
    # Unlike a null check, a comparison triggers dynamic partition pruning of the unrequested ledgers.
    return measured(ledger_keys).filter("ledger_no >= 0")


def filter_requested_rows(ledger: DataFrame, keyed_payments: DataFrame) -> DataFrame:
    """Return the rows that belong to a requested ledger."""
    return lookup_join(
        ledger, get_requested_ledgers(keyed_payments), LEDGER_KEY, "left_semi"
    )


def flag_requested(ledger: DataFrame, keyed_payments: DataFrame) -> DataFrame:
    """Add a ``requested`` flag indicating whether each row belongs to a requested ledger."""
    flagged_ledger = lookup_join(
        ledger,
        get_requested_ledgers(keyed_payments).withColumn("requested", lit(True)),
        LEDGER_KEY,
    )
    return flagged_ledger.withColumn("requested", isnotnull("requested"))


def aggregate_payments_by_key(keyed_payments: DataFrame, *run_cols: str) -> DataFrame:
    """Return the payment count and latest payment date per run and match key."""
    return (
        keyed_payments.filter(HAS_MATCH_KEY)
        .groupBy(*run_cols, *MATCH_KEY)
        .agg(*alias_columns(payment_rows="count(*)", pay_date="max(pay_date)"))
    )


def match_ledger(ledger: DataFrame, keyed_payments: DataFrame) -> DataFrame:
    """Return each ledger row once, with ``requested``, its ``payment_rows`` count and the latest ``pay_date``."""
    matched_ledger = lookup_join_where(
        flag_requested(ledger, keyed_payments),
        col("requested"),
        aggregate_payments_by_key(keyed_payments),
        MATCH_KEY,
    )
    return matched_ledger.fillna({"payment_rows": 0})


def match_requested(
    ledger: DataFrame, keyed_payments: DataFrame, how: str
) -> DataFrame:
    """Like ``match_ledger``, but for requested ledgers only. Unmatched rows are kept only if ``how`` is left."""
    return lookup_join(
        filter_requested_rows(ledger, keyed_payments),
        aggregate_payments_by_key(keyed_payments),
        MATCH_KEY,
        how,
    )


def match_payments(keyed_payments: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each keyed payment once, with its count of matching ``ledger_rows``."""
    candidate_rows = prefilter_ledger_by_payments(
        filter_requested_rows(ledger, keyed_payments), keyed_payments
    )
    return _with_ledger_row_counts(
        keyed_payments,
        aggregate_claimed_rows(candidate_rows, keyed_payments, ledger_rows="count(*)"),
    )


def prefilter_ledger_by_payments(
    ledger: DataFrame, keyed_payments: DataFrame
) -> DataFrame:
    """Drop most unmatched ledger rows with a Bloom filter before the shuffle, if the payment keys can't be broadcast."""
    payment_keys = keyed_payments.select(*MATCH_KEY)
    return (
        ledger
        if is_broadcastable(payment_keys)
        else split_by_bloom_filter(ledger, payment_keys)[0]
    )


def aggregate_claimed_rows(
    ledger: DataFrame, keyed_payments: DataFrame, **aggregates: str
) -> DataFrame:
    """Aggregate ledger rows per match key, keeping only the keys that have a payment."""
    payment_keys = keyed_payments.select(*MATCH_KEY)
    if is_broadcastable(payment_keys):
        return (
            prefilter_by_keys(ledger, payment_keys)
            .groupBy(*MATCH_KEY)
            .agg(*alias_columns(**aggregates))
        )
    # Spark may push a semi join below the aggregation, which would shuffle a hot key's rows without partial aggregation.
    return (
        ledger.groupBy(*MATCH_KEY)
        .agg(*alias_columns(**aggregates))
        .join(payment_keys.distinct(), list(MATCH_KEY), "inner")
    )


def count_ledger_matches(
    keyed_payments: DataFrame, matched_rows: DataFrame, *run_cols: str
) -> DataFrame:
    """Like ``match_payments``, but for ledger rows that are already known to match."""
    return _with_ledger_row_counts(
        keyed_payments,
        matched_rows.groupBy(*run_cols, *MATCH_KEY).agg(
            *alias_columns(ledger_rows="count(*)")
        ),
        *run_cols,
    )


def flag_matched(match_results: DataFrame) -> DataFrame:
    """Set ``matched_flag`` to 1 on payments that matched a ledger row. Existing flags are never cleared."""
    return match_results.withColumn(
        "matched_flag", expr("if(ledger_rows > 0, 1, matched_flag)")
    )


def filter_unflagged_payments(flagged_payments: DataFrame) -> DataFrame:
    """Return the payments that no run has flagged. Those with a pre-existing flag, even 0, are excluded."""
    return flagged_payments.filter("matched_flag IS NULL").drop("matched_flag")


def build_preview_rows(match_results: DataFrame) -> DataFrame:
    """Label payments with ``match_status``, emitting one Matched row per matching ledger row or one Unmatched row."""
    labelled = match_results.withColumns(
        {
            "match_status": expr("if(ledger_rows > 0, 'Matched', 'Unmatched')"),
            "ledger_rows": expr("greatest(ledger_rows, 1)"),
        }
    )
    return repeat_rows(labelled, "ledger_rows")


def count_preview_rows(match_results: DataFrame) -> DataFrame:
    """Count each register's preview rows without building the preview."""
    return match_results.groupBy("register_id").agg(
        *alias_columns(
            matched_rows="sum(ledger_rows)",
            matched_payments="count_if(ledger_rows > 0)",
            unmatched_rows="count_if(ledger_rows = 0)",
        )
    )


def explain_unmatched(payments: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the unmatched payments, each with the first ``reason`` that applies."""
    keyed_payments = with_match_key(payments)
    candidate_rows = prefilter_ledger_by_payments(
        flag_requested(ledger, keyed_payments), keyed_payments
    )
    requested_by_key = aggregate_claimed_rows(
        candidate_rows, keyed_payments, reachable="bool_or(requested)"
    )
    unmatched = lookup_join(keyed_payments, requested_by_key, MATCH_KEY).filter(
        "reachable IS NOT TRUE"
    )
    unmatched = _flag_existing_ledgers(
        unmatched, filter_requested_rows(ledger, keyed_payments)
    )
    reasons = {
        "no_dividend_no": isnull("divno"),
        "invalid_number": isnull("dividend_no"),
        "no_shareholder_no": isnull("sno"),
        "in_unrequested_ledger": isnotnull("reachable"),
        "missing_ledger": isnull("has_ledger"),
    }
    return unmatched.select(
        *payments.columns,
        *alias_columns(reason=first_matching_label(reasons, "not_in_ledger")),
    )


def validate_dividend_numbers(payments: DataFrame) -> DataFrame:
    """Validate each distinct raw dividend number. Payments are aggregated first, so each value is parsed once."""
    raw_counts = payments.groupBy("register_id", "divno").agg(
        *alias_columns(payment_rows="count(*)")
    )
    validation_cols = alias_columns(
        verdict=whole_number_verdict("divno"), dividend_no=parse_whole_number("divno")
    )
    return raw_counts.select("register_id", "divno", *validation_cols, "payment_rows")


def classify_dividend_numbers(
    payments: DataFrame, ledger: DataFrame, columns: PaymentColumns = PaymentColumns()
) -> DataFrame:
    """Classify each requested dividend number by ``outcome``: applied, missing_ledger or invalid_number."""
    raw_counts = payments.groupBy(
        "register_id", *alias_columns(typed=col(columns.dividend).cast("string"))
    ).count()
    dividend_numbers = measured(
        raw_counts.filter("typed IS NOT NULL")
        .withColumn("dividend_no", parse_whole_number("typed"))
        .groupBy(
            "register_id",
            "dividend_no",
            *alias_columns(requested="coalesce(CAST(dividend_no AS STRING), typed)"),
        )
        .agg(*alias_columns(payment_rows="sum(count)"))
    )
    failure_conditions = {
        "invalid_number": isnull("dividend_no"),
        "missing_ledger": isnull("has_ledger"),
    }
    outcome = first_matching_label(failure_conditions, "applied")
    return _flag_existing_ledgers(
        dividend_numbers, filter_requested_rows(ledger, dividend_numbers)
    ).select(
        "register_id",
        "requested",
        *alias_columns(outcome=outcome, ledger_name=ledger_name("dividend_no")),
        "payment_rows",
    )


def _with_ledger_row_counts(
    keyed_payments: DataFrame, counts: DataFrame, *run_cols: str
) -> DataFrame:
    return lookup_join(keyed_payments, counts, [*run_cols, *MATCH_KEY]).fillna(
        {"ledger_rows": 0}
    )


def _flag_existing_ledgers(df: DataFrame, ledger: DataFrame) -> DataFrame:
    existing_ledgers = ledger.selectExpr(
        "register_id", "ledger_no AS dividend_no", "true AS has_ledger"
    ).distinct()
    return lookup_join(df, existing_ledgers, ["register_id", "dividend_no"])
