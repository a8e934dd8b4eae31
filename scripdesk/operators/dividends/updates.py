"""Apply matched payments to the dividend ledger.

These operators take a matched ledger: one row per ledger row, with the number of matching payments in
``payment_rows`` and their resolved ``pay_date``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from scripdesk.defaults import METHOD_CODE
from scripdesk.functions.columns import first_matching_label, alias_columns
from scripdesk.operators.dividends.matching import LEDGER_KEY
from scripdesk.operators.joins import lookup_join
from scripdesk.operators.shaping import rollup_with_total
from scripdesk.sources.schemas import SCHEMAS

LEDGER_COLUMNS = SCHEMAS["dividend_ledger"].names
UPDATABLE_COLUMNS = ("payment_date", "method_code", "paid")
DATE_AND_METHOD = ("payment_date", "method_code")


@dataclass(frozen=True)
class UpdatePolicy:
    """Configuration for updating matched ledger rows.

    If ``spare_registers`` is set, registers flagged ``keeps_method`` retain their existing method code.
    """

    method_code: int = METHOD_CODE
    set_columns: Sequence[str] = UPDATABLE_COLUMNS
    spare_registers: bool = True

    def __post_init__(self) -> None:
        if unknown := set(self.set_columns) - set(UPDATABLE_COLUMNS):
            raise ValueError(f"An update cannot set {', '.join(sorted(unknown))}.")


def prepare_ledger_for_update(ledger: DataFrame) -> DataFrame:
    """Rename columns outside the ledger schema to placeholders to avoid collisions with temporary columns."""
    return ledger.toDF(
        *(
            name if name in LEDGER_COLUMNS else f"_other_{i}"
            for i, name in enumerate(ledger.columns)
        )
    )


def restore_ledger_columns(
    updated_df: DataFrame, ledger: DataFrame, *extra_cols: str
) -> DataFrame:
    """Restore the original columns after ``prepare_ledger_for_update(ledger)``, keeping only those and ``extra_cols``."""
    return updated_df.select(
        *prepare_ledger_for_update(ledger).columns, *extra_cols
    ).toDF(*ledger.columns, *extra_cols)


def apply_payments(
    matched_df: DataFrame, registers: DataFrame | None, policy: UpdatePolicy
) -> DataFrame:
    """Update matched rows, including those already paid. Clear the payment date if no matching payment has one.

    ``registers`` is required only when ``policy.spare_registers`` is set.
    """
    return update_rows(
        matched_df,
        F.expr("payment_rows > 0"),
        lit(policy.method_code),
        registers,
        policy,
    )


def update_rows(
    ledger: DataFrame,
    is_matched: Column,
    method_code: Column,
    registers: DataFrame | None,
    policy: UpdatePolicy,
) -> DataFrame:
    """Write ``pay_date``, a per-row method code and the paid flag to matched rows, subject to the policy."""
    if policy.spare_registers:
        ledger = lookup_join(
            ledger, registers.select("register_id", "keeps_method"), ["register_id"]
        )
        method_code = when(col("keeps_method"), col("method_code")).otherwise(
            method_code
        )
    new_values = {
        "payment_date": col("pay_date"),
        "method_code": method_code,
        "paid": lit(1),
    }
    updates = {
        name: when(is_matched, new_values[name]).otherwise(col(name))
        for name in policy.set_columns
    }
    return ledger.withColumns(updates).drop("keeps_method")


def list_changes(
    matched_df: DataFrame, registers: DataFrame, policy: UpdatePolicy
) -> DataFrame:
    """Return the ledger rows whose values an update changes, with old and new values and the change type."""
    before_df = matched_df.filter("payment_rows > 0").withColumn(
        "old", struct(*UPDATABLE_COLUMNS)
    )
    changed_df = apply_payments(before_df, registers, policy).filter(
        col("old") != struct(*UPDATABLE_COLUMNS)
    )
    diff_exprs = [
        expr
        for name in UPDATABLE_COLUMNS
        for expr in (f"old.{name} AS old_{name}", f"{name} AS new_{name}")
    ]
    change_conditions = {
        "newly_paid": F.expr("NOT old_paid <=> 1 AND new_paid = 1"),
        "date_cleared": F.expr(
            "old_payment_date IS NOT NULL AND new_payment_date IS NULL"
        ),
    }
    change_log = changed_df.selectExpr(
        *LEDGER_KEY, "shareholder_no", "dividend_no", *diff_exprs
    )
    return change_log.withColumn(
        "change_kind", first_matching_label(change_conditions, "overwritten")
    )


def count_updates(matched_df: DataFrame) -> DataFrame:
    """Count updated rows per ledger, per register and overall, including ledgers in ``matched_df`` with no updates."""
    ledger_counts = matched_df.groupBy(*LEDGER_KEY).agg(
        *alias_columns(updated="count_if(payment_rows > 0)")
    )
    levels = ["ledger", "register", "total"]
    return rollup_with_total(
        ledger_counts,
        LEDGER_KEY,
        levels,
        *alias_columns(rows_updated="coalesce(sum(updated), 0)"),
    )
