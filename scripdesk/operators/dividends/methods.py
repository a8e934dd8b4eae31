"""Payment methods, a small lookup table in which several codes may share a description."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, row_number

from scripdesk.functions.columns import alias_columns
from scripdesk.operators.joins import lookup_join


def with_canonical_code(methods: DataFrame) -> DataFrame:
    """Add ``canonical_code``, the lowest code with an identical description."""
    return methods.withColumn(
        "canonical_code", F.min("code").over(Window.partitionBy("description"))
    )


def list_methods(methods: DataFrame) -> DataFrame:
    """Return the operator's selection list of methods, numbered by description and then by code."""
    list_no = row_number().over(Window.orderBy("description", "code"))
    return with_canonical_code(methods).withColumn("list_no", list_no)


def describe_method(df: DataFrame, methods: DataFrame) -> DataFrame:
    """Add ``method_label`` for ``method_code``, falling back to the code when it has no description."""
    labelled = lookup_join(
        df,
        methods.selectExpr("code AS method_code", "description AS method_label"),
        ["method_code"],
    )
    return labelled.withColumn(
        "method_label", expr("coalesce(method_label, CAST(method_code AS STRING))")
    )


def total_paid_by_method(ledger: DataFrame, methods: DataFrame) -> DataFrame:
    """Count and sum the paid rows per register and method, merging the codes that share a description."""
    aggregates = alias_columns(paid="count(*)", amount="sum(amount)")
    totals_by_code = (
        ledger.filter("paid = 1").groupBy("register_id", "method_code").agg(*aggregates)
    )
    canonical_codes = with_canonical_code(methods.filter("description IS NOT NULL"))
    mapped_totals = lookup_join(
        totals_by_code,
        canonical_codes.selectExpr("code AS method_code", "canonical_code"),
        ["method_code"],
    )
    return (
        describe_method(
            mapped_totals.withColumn(
                "method_code", coalesce("canonical_code", "method_code")
            ),
            methods,
        )
        .groupBy("register_id", "method_code", "method_label")
        .agg(
            *alias_columns(
                paid_rows="sum(paid)",
                paid_amount="CAST(coalesce(sum(amount), 0) AS DECIMAL(24, 2))",
            )
        )
    )
