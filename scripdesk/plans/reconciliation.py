"""Jobs that preview, run and report on a dividend reconciliation.

Unless a job says otherwise, all of a register's staged payments form one run. Inputs are never modified: the updated
``dividend_ledger`` and ``payments`` are published to ``output``, where the next run can read them. Both preserve
any columns outside the known schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from scripdesk.functions.columns import quoted
from scripdesk.operators.dividends import batches, matching, tracing, updates
from scripdesk.operators.dividends.matching import PaymentColumns, with_match_key
from scripdesk.operators.dividends.methods import describe_method
from scripdesk.operators.dividends.updates import (
    DATE_AND_METHOD,
    LEDGER_COLUMNS,
    UpdatePolicy,
)
from scripdesk.operators.joins import lookup_join, measured
from scripdesk.plans.outputs import (
    export_leftovers,
    read_ledgers_for_update,
    write_flagged_payments,
    write_ledger_update,
    write_ledgers,
    write_outcomes,
    write_preview,
)
from scripdesk.sources.store import Store
from scripdesk.sources.tables import Source, read_table, read_tables

LIGHT_POLICY = UpdatePolicy(set_columns=DATE_AND_METHOD, spare_registers=False)


def reconciliation_preview(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Label every staged payment Matched or Unmatched and export the report, without updating ledgers or payments.

    Requested ledgers that don't exist are listed in ``missing_ledgers``.
    """
    payments = read_table(spark, source, "payments", keep_unknown=True)
    ledger = read_table(spark, source, "dividend_ledger")
    with Store(spark, output).release() as release:
        outcomes = matching.classify_dividend_numbers(payments, ledger)
        release.report_errors(
            "missing_ledgers", outcomes.filter("outcome = 'missing_ledger'")
        )
        return write_preview(
            release, payments, measured(with_match_key(payments)), ledger
        )


def dividend_reconciliation(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    policy: UpdatePolicy = UpdatePolicy(),
) -> DataFrame:
    """Apply the staged payments to the ledgers, flag the matched ones, and report counts and unflagged payments.

    The updated ledger is published atomically with the flagged payments, then returned. Invalid dividend numbers
    and missing ledgers are reported and don't fail the run.
    """
    payments, ledger = read_tables(
        spark, source, "payments", "dividend_ledger", keep_unknown=True
    )
    registers, methods = read_tables(spark, source, "registers", "payment_methods")
    store = Store(spark, output)
    with store.release() as release:
        keyed_payments = measured(with_match_key(payments))
        ledger_numbers = write_outcomes(
            release, keyed_payments, ledger, PaymentColumns()
        )
        updated_rows = write_ledger_update(
            release, keyed_payments, ledger, ledger_numbers, registers, policy
        )
        unflagged_payments = write_flagged_payments(
            release, payments, keyed_payments, updated_rows
        )
        unflagged_with_method = unflagged_payments.withColumn(
            "method_code", lit(policy.method_code)
        )
        export_leftovers(release, describe_method(unflagged_with_method, methods))
    return store.read("dividend_ledger")


def date_and_method_update(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    policy: UpdatePolicy = LIGHT_POLICY,
    columns: PaymentColumns = PaymentColumns(),
) -> DataFrame:
    """Update only the payment date and method code of matched ledger rows, leaving paid flags and payments unchanged.

    The full ledger is published and the matched rows are returned. ``columns`` specifies the payment columns to
    join on, and ``policy`` the ledger columns to update.
    """
    payments = read_table(
        spark, source, "payments", keep_unknown=columns != PaymentColumns()
    )
    ledger = read_table(spark, source, "dividend_ledger", keep_unknown=True)
    registers = (
        read_table(spark, source, "registers") if policy.spare_registers else None
    )
    with Store(spark, output).release() as release:
        keyed_payments = measured(
            with_match_key(payments, columns).select(*matching.MATCH_KEY, "pay_date")
        )
        ledger_numbers = write_outcomes(release, payments, ledger, columns)
        return write_ledger_update(
            release, keyed_payments, ledger, ledger_numbers, registers, policy
        ).drop("payment_rows")


def batch_by_batch_reconciliation(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Process the backlog of payment batches in arrival order, each as a separate run with its own payment method.

    The final ledger and the flagged payments are published atomically. Batches not in ``payment_batches`` are ignored.
    """
    payments, ledger = read_tables(
        spark, source, "payments", "dividend_ledger", keep_unknown=True
    )
    payment_batches, registers = read_tables(
        spark, source, "payment_batches", "registers"
    )
    store = Store(spark, output)
    with store.release() as release:
        keyed_payments = measured(with_match_key(payments))
        release.replace(
            "batch_matches",
            batches.match_batches(
                keyed_payments, payment_batches, ledger.select(*LEDGER_COLUMNS)
            ),
        )
        matches = release.read("batch_matches")
        ledger_numbers = [
            number for (number,) in matches.select("ledger_no").distinct().collect()
        ]
        updated_ledger = batches.apply_batches(
            read_ledgers_for_update(ledger, ledger_numbers), matches, registers
        )
        write_ledgers(release, ledger, ledger_numbers, updated_ledger)
        release.replace(
            "payments",
            batches.flag_batch_payments(keyed_payments, matches).select(
                *quoted(payments.columns)
            ),
        )
    final_ledger = batches.match_last_batch(
        store.read("dividend_ledger").select(*LEDGER_COLUMNS), matches
    )
    return final_ledger.select(*LEDGER_COLUMNS, "last_batch_id", "times_updated")


def ledger_version_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of each ledger row, for tracing overwritten payments or restoring a ledger.

    Version 0 is the input row. Each batch that changes it adds a version, valid from the batch's arrival until the
    next version starts. The open-ended versions equal the ledger produced by ``batch_by_batch_reconciliation``.
    """
    payments, ledger = _read_payments_and_ledger(spark, source)
    payment_batches, registers = read_tables(
        spark, source, "payment_batches", "registers"
    )
    store = Store(spark, output)
    with store.release() as release:
        matches = release.cache(
            batches.match_batches(with_match_key(payments), payment_batches, ledger)
        )
        release.replace(
            "ledger_history", batches.build_version_history(ledger, matches, registers)
        )
    return store.read("ledger_history")


def payment_match_flags(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish a copy of the staged payments, flagging those that match a ledger row."""
    payments = read_table(spark, source, "payments", keep_unknown=True)
    ledger = read_table(spark, source, "dividend_ledger")
    flagged_payments = matching.flag_matched(
        matching.match_payments(with_match_key(payments), ledger)
    )
    store = Store(spark, output)
    with store.release() as release:
        release.replace("payments", flagged_payments.select(*quoted(payments.columns)))
    return store.read("payments")


def leftover_payments_export(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export the payments still unflagged after their own batch's run, in one report per register and method."""
    payments = read_table(spark, source, "payments", keep_unknown=True)
    ledger = read_table(spark, source, "dividend_ledger")
    payment_batches, registers, methods = read_tables(
        spark, source, "payment_batches", "registers", "payment_methods"
    )
    keyed_payments = with_match_key(payments)
    unflagged_payments = matching.filter_unflagged_payments(
        batches.flag_batch_payments(
            keyed_payments,
            batches.match_batches(keyed_payments, payment_batches, ledger),
        )
    )
    unflagged_with_method = describe_method(
        lookup_join(unflagged_payments, payment_batches, ["batch_id"], "inner"), methods
    )
    enriched_payments = lookup_join(unflagged_with_method, registers, ["register_id"])
    columns = [
        "register_name",
        "method_label",
        *(name for name in payments.columns if name != "matched_flag"),
    ]
    store = Store(spark, output)
    with store.release() as release:
        release.replace("leftover_payments", enriched_payments.select(*quoted(columns)))
        export_leftovers(release, release.read("leftover_payments"))
    return store.read("leftover_payments")


def payment_batch_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise the match counts and total unflagged amount of each payment batch, treated as a separate run."""
    payments, payment_batches, ledger = read_tables(
        spark, source, "payments", "payment_batches", "dividend_ledger"
    )
    keyed_payments = with_match_key(payments)
    flagged_payments = batches.flag_batch_payments(
        keyed_payments, batches.match_batches(keyed_payments, payment_batches, ledger)
    )
    return batches.summarise_batches(
        flagged_payments,
        describe_method(payment_batches, read_table(spark, source, "payment_methods")),
    )


def dividend_number_validation(spark: SparkSession, source: Source) -> DataFrame:
    """Validate the raw dividend numbers of the staged payments, giving a rejection reason for each invalid one."""
    return matching.validate_dividend_numbers(read_table(spark, source, "payments"))


def dividend_update_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Route each requested dividend number to its ledger and report it as applied, missing or invalid."""
    return matching.classify_dividend_numbers(*_read_payments_and_ledger(spark, source))


def ledger_update_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the ledger rows that a reconciliation updates, per ledger, per register and in total."""
    payments, ledger = _read_payments_and_ledger(spark, source)
    return updates.count_updates(
        matching.match_requested(ledger, with_match_key(payments), "left")
    )


def preview_match_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the matched and unmatched counts that an operator checks before approving a register's update."""
    payments, ledger = _read_payments_and_ledger(spark, source)
    return matching.count_preview_rows(
        matching.match_payments(with_match_key(payments), ledger)
    )


def match_rate_estimate(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the match rate of each register's staged payments, without building the preview.

    The rate is exact, since sampling the payments would require the same ledger scan.
    """
    counts = preview_match_counts(spark, source).withColumn(
        "payment_rows", expr("matched_payments + unmatched_rows")
    )
    return counts.selectExpr(
        "register_id", "payment_rows", "matched_payments / payment_rows AS match_rate"
    )


def unmatched_payment_reasons(spark: SparkSession, source: Source) -> DataFrame:
    """List the payments that match no ledger row, each with the reason, so that they can be corrected."""
    return matching.explain_unmatched(*_read_payments_and_ledger(spark, source))


def leftover_match_suggestions(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest the intended shareholder for unmatched payments whose shareholder number has one wrong digit."""
    payments, ledger = _read_payments_and_ledger(spark, source)
    return tracing.suggest_shareholders(with_match_key(payments), ledger)


def ledger_change_log(
    spark: SparkSession, source: Source, *, policy: UpdatePolicy = UpdatePolicy()
) -> DataFrame:
    """Return the old and new values of each ledger row that a reconciliation changes."""
    payments, ledger, registers = read_tables(
        spark, source, "payments", "dividend_ledger", "registers"
    )
    return updates.list_changes(
        matching.match_requested(ledger, with_match_key(payments), "inner"),
        registers,
        policy,
    )


def _read_payments_and_ledger(spark: SparkSession, source: Source) -> list[DataFrame]:
    return read_tables(spark, source, "payments", "dividend_ledger")
