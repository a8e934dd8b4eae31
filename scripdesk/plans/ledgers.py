"""Jobs that audit the ledgers and payments and report paid and outstanding dividends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scripdesk.operators.dividends import audits, methods, tracing
from scripdesk.operators.dividends.matching import match_ledger, with_match_key
from scripdesk.sources.tables import Source, read_table, read_tables


def canonical_payment_methods(spark: SparkSession, source: Source) -> DataFrame:
    """List payment methods by description, each with its canonical code (the lowest with the same description)."""
    return methods.list_methods(read_table(spark, source, "payment_methods"))


def paid_dividends_by_method(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate paid dividends by register and payment method, merging codes that share a description."""
    return methods.total_paid_by_method(
        *read_tables(spark, source, "dividend_ledger", "payment_methods")
    )


def ledger_integrity_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Check every ledger for null keys, misfiled rows, duplicate keys and inconsistent paid flags."""
    return audits.audit_ledgers(
        *read_tables(spark, source, "dividend_ledger", "payment_methods")
    )


def duplicate_payment_report(spark: SparkSession, source: Source) -> DataFrame:
    """Find the dividends that were paid more than once to a shareholder."""
    return audits.find_duplicate_payments(
        with_match_key(read_table(spark, source, "payments"))
    )


def payment_amount_variance(spark: SparkSession, source: Source) -> DataFrame:
    """Find the matched dividends where the amount paid differs from the amount owed."""
    payments, ledger = read_tables(spark, source, "payments", "dividend_ledger")
    return audits.find_amount_mismatches(with_match_key(payments), ledger)


def outstanding_dividends(spark: SparkSession, source: Source) -> DataFrame:
    """Report the amount cleared by staged payments and the outstanding balance for each dividend."""
    payments, ledger = read_tables(spark, source, "payments", "dividend_ledger")
    return audits.total_outstanding(match_ledger(ledger, with_match_key(payments)))


def dormant_shareholders(
    spark: SparkSession, source: Source, *, dormant_after: int = audits.DORMANT_AFTER
) -> DataFrame:
    """Find the shareholders whose latest dividends remain unclaimed after applying the staged payments."""
    payments, ledger = read_tables(spark, source, "payments", "dividend_ledger")
    return audits.find_dormant_shareholders(
        with_match_key(payments), ledger, dormant_after
    )


def linked_shareholder_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Group shareholders linked by shared bank accounts to detect duplicate holdings and diverted payments."""
    return tracing.link_holders(read_table(spark, source, "payments"))
