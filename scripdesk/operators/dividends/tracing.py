"""Fuzzy matching of mistyped shareholder numbers and record linkage through shared bank accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, expr

from scripdesk.functions.columns import alias_columns
from scripdesk.operators.components import with_component
from scripdesk.operators.dividends.matching import HAS_MATCH_KEY, match_payments
from scripdesk.operators.joins import lookup_join
from scripdesk.scratch import materialize


def suggest_shareholders(keyed_payments: DataFrame, ledger: DataFrame) -> DataFrame:
    """Suggest shareholder numbers one digit off for unmatched payments, from unpaid rows of the same dividend and amount.

    Both sides are joined on the shareholder number with one position masked. Each pattern matches at most one number
    per digit value, which avoids pairwise comparison of payments and ledger rows that share a common amount.
    """
    blocking_key = ["register_id", "dividend_no", "amount"]

    def explode_patterns(df: DataFrame, column: str) -> DataFrame:
        positions = df.withColumn(
            "place", expr(f"explode(sequence(1, length(STRING({column}))))")
        )
        return positions.selectExpr(
            *blocking_key, column, f"overlay(STRING({column}), '?', place) AS pattern"
        )

    unmatched = match_payments(keyed_payments, ledger).filter(
        f"ledger_rows = 0 AND {HAS_MATCH_KEY} AND amount IS NOT NULL"
    )
    unmatched_keys = materialize(
        unmatched.select(*blocking_key, "sno").distinct(), "unmatched-payments"
    )
    unpaid_rows = lookup_join(
        ledger.filter("NOT paid <=> 1"),
        unmatched_keys.select(*blocking_key).distinct(),
        blocking_key,
        "left_semi",
    )
    candidates = unpaid_rows.selectExpr(
        *blocking_key, "shareholder_no AS suggested_no"
    ).distinct()
    # Force a sort-merge join: Spark underestimates the patterns' size from their compressed input and would broadcast them.
    suggestions = (
        explode_patterns(unmatched_keys, "sno")
        .hint("merge")
        .join(explode_patterns(candidates, "suggested_no"), [*blocking_key, "pattern"])
    )
    suggestion_count = count("*").over(Window.partitionBy(*blocking_key, "sno"))
    return suggestions.filter("suggested_no <> sno").select(
        "register_id",
        "sno",
        "dividend_no",
        "amount",
        "suggested_no",
        *alias_columns(suggestion_count=suggestion_count),
    )


def link_holders(payments: DataFrame) -> DataFrame:
    """Group holders, across registers, that are transitively connected by shared bank accounts.

    All holders of an account are linked to one anchor holder, so the edge count is linear in the number of holders.
    """
    holder_accounts = payments.filter("sno IS NOT NULL").selectExpr(
        "register_id",
        "sno",
        "concat_ws('/', register_id, sno) AS node",
        "nullif(bank_account, '') AS bank_account",
    )
    non_null_accounts = holder_accounts.filter("bank_account IS NOT NULL")
    node_bounds = non_null_accounts.groupBy("bank_account").agg(
        *alias_columns(anchor="min(node)", other="max(node)")
    )
    anchors = node_bounds.filter("anchor <> other").drop("other")
    edges = (
        lookup_join(non_null_accounts, anchors, ["bank_account"], "inner")
        .select("node", "anchor")
        .distinct()
    )
    holders = with_component(holder_accounts.drop("bank_account").distinct(), edges)
    groups = holders.groupBy("component").agg(
        *alias_columns(leader="min(struct(register_id, sno))", group_size="count(*)")
    )
    return lookup_join(holders, groups, ["component"]).selectExpr(
        "register_id",
        "sno",
        "leader.register_id AS group_register_id",
        "leader.sno AS group_sno",
        "group_size",
    )
