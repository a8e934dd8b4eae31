"""Data quality checks on ledgers and payments, and reports on outstanding dividends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr

from scripdesk.functions.columns import alias_columns
from scripdesk.operators.dividends.matching import (
    HAS_MATCH_KEY,
    MATCH_KEY,
    LEDGER_KEY,
    aggregate_payments_by_key,
    flag_requested,
    filter_requested_rows,
)
from scripdesk.operators.joins import lookup_join, prefilter_by_keys

# A shareholder is dormant after this many consecutive unclaimed dividends.
DORMANT_AFTER = 3


def audit_ledgers(ledger: DataFrame, methods: DataFrame) -> DataFrame:
    """Count, per ledger, the data quality issues that cause reconciliation to miss, duplicate or overwrite rows."""
    known_methods = methods.selectExpr("code AS method_code", "true AS known_method")
    return (
        lookup_join(ledger, known_methods, ["method_code"])
        .groupBy(*LEDGER_KEY)
        .agg(
            *alias_columns(
                row_count="count(*)",
                null_key_rows="count(*) - count(shareholder_no, dividend_no)",
                misfiled_rows="count_if(dividend_no <> ledger_no)",
                surplus_rows="count(shareholder_no, dividend_no) - count(DISTINCT shareholder_no, dividend_no)",
                paid_without_date="count_if(paid = 1 AND payment_date IS NULL)",
                dated_not_paid="count_if(NOT paid <=> 1 AND payment_date IS NOT NULL)",
                unknown_method_rows="count(method_code) - count(known_method)",
            )
        )
    )


def find_duplicate_payments(keyed_payments: DataFrame) -> DataFrame:
    """Return the keys with multiple payments, which a ledger update would collapse into a single date."""
    totals = (
        keyed_payments.filter(HAS_MATCH_KEY)
        .groupBy("register_id", "sno", "dividend_no")
        .agg(
            *alias_columns(
                payment_rows="count(*)",
                batch_count="count(DISTINCT batch_id)",
                date_count="count(DISTINCT pay_date)",
                first_pay_date="min(pay_date)",
                last_pay_date="max(pay_date)",
                total_amount="coalesce(sum(amount), 0)",
            )
        )
    )
    return totals.filter("payment_rows > 1")


def find_amount_mismatches(keyed_payments: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the matched keys whose total paid amount differs from the total owed in the ledger."""
    candidate_rows = prefilter_by_keys(
        filter_requested_rows(ledger, keyed_payments), keyed_payments.select(*MATCH_KEY)
    )
    owed_totals = candidate_rows.groupBy(*MATCH_KEY).agg(
        *alias_columns(ledger_rows="count(*)", owed_amount="coalesce(sum(amount), 0)")
    )
    paid_totals = keyed_payments.groupBy(*MATCH_KEY).agg(
        *alias_columns(payment_rows="count(*)", paid_amount="coalesce(sum(amount), 0)")
    )
    differences = owed_totals.join(paid_totals, list(MATCH_KEY)).withColumn(
        "difference", expr("paid_amount - owed_amount")
    )
    return differences.filter("difference <> 0")


def total_outstanding(matched_ledger: DataFrame) -> DataFrame:
    """Total the unpaid rows of a matched ledger per dividend, split into cleared by payments and still outstanding."""
    is_cleared = "NOT paid <=> 1 AND payment_rows > 0"
    is_outstanding = "NOT paid <=> 1 AND payment_rows = 0"
    return matched_ledger.groupBy("register_id", "dividend_no").agg(
        *alias_columns(
            ledger_rows="count(*)",
            cleared_rows=f"count_if({is_cleared})",
            cleared_amount=f"coalesce(sum(if({is_cleared}, amount, NULL)), 0)",
            outstanding_rows=f"count_if({is_outstanding})",
            outstanding_amount=f"coalesce(sum(if({is_outstanding}, amount, NULL)), 0)",
            outstanding_holders=f"count(DISTINCT if({is_outstanding}, shareholder_no, NULL))",
        )
    )


def find_dormant_shareholders(
    keyed_payments: DataFrame, ledger: DataFrame, dormant_after: int = DORMANT_AFTER
) -> DataFrame:
    """Return the shareholders whose latest ``dormant_after`` dividends are all unpaid and have no matching payment.

    Only a shareholder's latest paid dividend matters, so the window partition has that row plus one per unpaid
    dividend. Payments are unioned with unpaid rows in the aggregation that sums sub-accounts, avoiding a sort-merge join.
    """
    holder_key = ("register_id", "shareholder_no")
    valid_rows = ledger.filter(HAS_MATCH_KEY)
    last_paid = (
        valid_rows.filter("paid = 1")
        .groupBy(*holder_key)
        .agg(*alias_columns(dividend_no="max(dividend_no)", claimed="true"))
    )
    unpaid_rows = flag_requested(
        valid_rows.filter("NOT paid <=> 1"), keyed_payments
    ).select(*MATCH_KEY, "requested", "amount")
    dividends = (
        unpaid_rows.unionByName(
            aggregate_payments_by_key(keyed_payments).selectExpr(
                *MATCH_KEY, "true AS has_payment"
            ),
            allowMissingColumns=True,
        )
        .groupBy(*MATCH_KEY)
        .agg(
            *alias_columns(
                requested="bool_or(requested)",
                has_payment="bool_or(has_payment)",
                amount="sum(amount)",
            )
        )
        .filter("requested IS NOT NULL")
        .selectExpr(*MATCH_KEY, "amount", "requested AND has_payment AS claimed")
        .unionByName(last_paid, allowMissingColumns=True)
    )
    last_claimed = expr("max(if(claimed, dividend_no, NULL))").over(
        Window.partitionBy(*holder_key)
    )
    unclaimed_streaks = (
        dividends.withColumn("last_claimed_no", last_claimed)
        .filter("last_claimed_no IS NULL OR dividend_no > last_claimed_no")
        .groupBy(*holder_key, "last_claimed_no")
        .agg(
            *alias_columns(
                first_unclaimed_no="min(dividend_no)",
                unclaimed_dividends="count(*)",
                unclaimed_amount="CAST(coalesce(sum(amount), 0) AS DECIMAL(24, 2))",
            )
        )
    )
    return unclaimed_streaks.filter(col("unclaimed_dividends") >= dormant_after)
