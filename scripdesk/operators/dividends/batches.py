"""Set-based reconciliation of payment batches, equivalent to applying them sequentially.

Updates never change a ledger key, so each batch's matches are independent of earlier batches, and the last
matching batch determines a row's final state. The number of joins therefore doesn't grow with the number of batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, isnotnull

from scripdesk.functions.columns import alias_columns
from scripdesk.operators.dividends import matching
from scripdesk.operators.dividends.matching import HAS_MATCH_KEY, MATCH_KEY, LEDGER_KEY
from scripdesk.operators.dividends.updates import (
    UPDATABLE_COLUMNS,
    UpdatePolicy,
    update_rows,
)
from scripdesk.operators.joins import lookup_join, lookup_join_where, measured
from scripdesk.operators.ordering import get_latest_per_key

# The match key plus the ledger number. Ledger rows that share this key always receive the same updates.
LEDGER_MATCH_KEY = (*MATCH_KEY, "ledger_no")
BATCH_ORDER = ("received_at", "batch_id")
WORKBOOK_ORDER = ("received_at", "workbook_id", "pay_date")


def match_batches(
    keyed_payments: DataFrame, batches: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return one row per listed batch and matched ``LEDGER_MATCH_KEY``. Each batch requests its own ledgers."""
    candidate_rows = matching.prefilter_ledger_by_payments(
        matching.filter_requested_rows(ledger, keyed_payments), keyed_payments
    )
    # The collected set stays small: a key is nearly always in one ledger, and at most in every ledger of its register.
    ledgers_by_key = matching.aggregate_claimed_rows(
        candidate_rows, keyed_payments, ledgers="collect_set(ledger_no)"
    )
    key_matches = measured(
        lookup_join(
            matching.aggregate_payments_by_key(keyed_payments, "batch_id").drop(
                "payment_rows"
            ),
            ledgers_by_key,
            MATCH_KEY,
            "inner",
        )
    )
    ledger_matches = key_matches.withColumn("ledger_no", explode("ledgers")).drop(
        "ledgers"
    )
    requested_matches = lookup_join(
        ledger_matches,
        matching.get_requested_ledgers(keyed_payments, "batch_id"),
        ["batch_id", *LEDGER_KEY],
        "left_semi",
    )
    return lookup_join(
        requested_matches,
        batches.withColumnRenamed("method_code", "batch_method"),
        ["batch_id"],
        "inner",
    )


def match_last_batch(ledger: DataFrame, matches: DataFrame) -> DataFrame:
    """Add ``last_batch_id``, that batch's values and ``times_updated`` to each ledger row from ``match_batches`` output."""
    latest_matches = get_latest_per_key(
        matches, LEDGER_MATCH_KEY, BATCH_ORDER, *alias_columns(times_updated="count(*)")
    )
    flagged_ledger = lookup_join(
        ledger,
        matches.selectExpr(*LEDGER_KEY, "true AS touched").distinct(),
        LEDGER_KEY,
    )
    matched_ledger = lookup_join_where(
        flagged_ledger, col("touched"), latest_matches, LEDGER_MATCH_KEY
    )
    return matched_ledger.fillna({"times_updated": 0}).withColumnRenamed(
        "batch_id", "last_batch_id"
    )


def apply_batches(
    ledger: DataFrame, matches: DataFrame, registers: DataFrame
) -> DataFrame:
    """Apply ``match_batches`` output and return every ledger row with the ``last_batch_id`` that updated it."""
    matched_ledger = match_last_batch(ledger, matches)
    return update_rows(
        matched_ledger,
        isnotnull("last_batch_id"),
        col("batch_method"),
        registers,
        UpdatePolicy(),
    )


def build_version_history(
    ledger: DataFrame, matches: DataFrame, registers: DataFrame
) -> DataFrame:
    """Build each ledger row's SCD Type 2 history from ``match_batches`` output, starting at ``version_no`` 0.

    After a row's first batch, further changes don't depend on its original values. Changes are therefore computed
    once per key, however many rows share it, and each row only checks whether the first update is a no-op.
    """
    matches_with_policy = lookup_join(
        matches, registers.select("register_id", "keeps_method"), ["register_id"]
    )
    update_expr = "struct(received_at, batch_id, struct(pay_date, if(keeps_method, NULL, batch_method) AS method) AS sets)"
    ordered_updates = matches_with_policy.groupBy(*LEDGER_MATCH_KEY).agg(
        *alias_columns(steps=f"sort_array(collect_list({update_expr}))")
    )
    changes = ordered_updates.withColumn(
        "steps",
        expr("filter(steps, (s, at) -> NOT s.sets <=> get(steps, at - 1).sets)"),
    )
    flagged_ledger = lookup_join(
        ledger,
        matches.selectExpr(*LEDGER_KEY, "true AS touched").distinct(),
        LEDGER_KEY,
    )

    initial_state = "struct(payment_date, method_code, paid)"
    updated_state = "struct(s.sets.pay_date AS payment_date, coalesce(s.sets.method, method_code) AS method_code, 1 AS paid)"
    later_versions = f"""transform(filter(coalesce(steps, array()), (s, at) -> at > 0 OR {updated_state} <> {initial_state}),
                          s -> struct({updated_state} AS state, s.batch_id, s.received_at AS since))"""
    initial_version = f"struct({initial_state} AS state, NULL::BIGINT AS batch_id, NULL::TIMESTAMP_NTZ AS since)"
    versions = f"array_prepend({later_versions}, {initial_version})"
    versioned_ledger = lookup_join_where(
        flagged_ledger, col("touched"), changes, LEDGER_MATCH_KEY
    ).withColumn("versions", expr(versions))
    versions_with_valid_to = "transform(versions, (own, at) -> struct(own AS own, get(versions, at + 1).since AS until))"
    return versioned_ledger.selectExpr(
        "*", f"posexplode({versions_with_valid_to}) AS (place, version)"
    ).selectExpr(
        *(name for name in ledger.columns if name not in UPDATABLE_COLUMNS),
        "BIGINT(place) AS version_no",
        "version.own.state.*",
        "version.own.batch_id",
        "version.own.since AS valid_from",
        "version.until AS valid_to",
    )


def flag_batch_payments(keyed_payments: DataFrame, matches: DataFrame) -> DataFrame:
    """Flag the keyed payments that matched within their own batch."""
    return matching.flag_matched(
        matching.count_ledger_matches(keyed_payments, matches, "batch_id")
    )


def summarise_batches(flagged_payments: DataFrame, batches: DataFrame) -> DataFrame:
    """Summarise ``flag_batch_payments`` output for each listed batch. Empty batches get zero totals."""
    totals = flagged_payments.groupBy("batch_id").agg(
        *alias_columns(
            payment_rows="count(*)",
            matched_payments="count_if(ledger_rows > 0)",
            leftover_rows="count_if(matched_flag IS NULL)",
            leftover_amount="sum(amount) FILTER (WHERE matched_flag IS NULL)",
        )
    )
    zero_filled_cols = alias_columns(
        **{name: f"coalesce({name}, 0)" for name in totals.columns[1:]}
    )
    return batches.join(totals, "batch_id", "left").select(
        *batches.columns, *zero_filled_cols
    )


def match_last_workbook(ledger: DataFrame, keyed_payments: DataFrame) -> DataFrame:
    """Add ``payment_rows`` to each ledger row, along with the date from the last matching workbook received."""
    workbook_payments = keyed_payments.filter(HAS_MATCH_KEY).select(
        *MATCH_KEY, *WORKBOOK_ORDER
    )
    return lookup_join(
        ledger,
        get_latest_per_key(
            workbook_payments,
            MATCH_KEY,
            WORKBOOK_ORDER,
            *alias_columns(payment_rows="count(*)"),
        ),
        MATCH_KEY,
    )
