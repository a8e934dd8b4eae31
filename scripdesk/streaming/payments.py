"""Streaming job for payment files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from scripdesk.functions.columns import alias_columns, quoted
from scripdesk.operators.dividends import batches
from scripdesk.operators.dividends.batches import LEDGER_MATCH_KEY
from scripdesk.operators.dividends.matching import filter_requested_rows, with_match_key
from scripdesk.operators.dividends.updates import (
    restore_ledger_columns,
    prepare_ledger_for_update,
)
from scripdesk.operators.joins import lookup_join
from scripdesk.scratch import materialize
from scripdesk.sources.store import Release, Store
from scripdesk.sources.tables import Source, read_table, read_tables
from scripdesk.streaming.deliveries import publish_stream, read_deliveries


def stream_payment_batches(
    spark: SparkSession,
    landing: str,
    source: Source,
    output: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Apply payment batches to ``dividend_ledger`` as they arrive, and record their flagged ``payments``.

    ``source`` provides the initial ledger, the batch metadata and the registers. A payment batch must not span
    deliveries. ``batch_matches`` stores every batch's matches, so the ledger rows affected by a delivery are
    recomputed from all batches that match them. After the first delivery, only those rows are written.
    """
    store = Store(spark, output)

    def write_batch(release: Release, payments: DataFrame) -> None:
        ledger = read_table(spark, source, "dividend_ledger", keep_unknown=True).drop(
            "last_batch_id"
        )
        payment_batches, registers = read_tables(
            spark, source, "payment_batches", "registers"
        )
        keyed_payments = with_match_key(payments)
        prepared_ledger = prepare_ledger_for_update(ledger)
        matches = materialize(
            batches.match_batches(keyed_payments, payment_batches, prepared_ledger),
            "batch-matches",
        )

        if (existing_matches := store.find("batch_matches")) is None:
            upserts = batches.apply_batches(prepared_ledger, matches, registers).hint(
                "rebalance", "ledger_no"
            )
        else:
            overlapping_matches = lookup_join(
                existing_matches,
                matches.select(*LEDGER_MATCH_KEY).distinct(),
                LEDGER_MATCH_KEY,
                "left_semi",
            )
            recomputed = batches.apply_batches(
                filter_requested_rows(prepared_ledger, keyed_payments),
                matches.unionByName(overlapping_matches),
                registers,
            )
            upserts = recomputed.filter("last_batch_id IS NOT NULL")
        upserts = restore_ledger_columns(upserts, ledger, "last_batch_id")
        release.upsert(
            "dividend_ledger", upserts, LEDGER_MATCH_KEY, partition_by=["ledger_no"]
        )
        release.upsert("batch_matches", matches, ["batch_id"])

        latest_deliveries = payments.groupBy("batch_id").agg(
            *alias_columns(delivery="max(delivery)")
        )
        flagged = batches.flag_batch_payments(
            lookup_join(
                keyed_payments,
                latest_deliveries,
                latest_deliveries.columns,
                "left_semi",
            ),
            matches,
        )
        release.upsert(
            "payments",
            flagged.select(*quoted(payments.columns)).drop("delivery"),
            ["batch_id"],
        )

    deliveries = read_deliveries(spark, landing, "payments", keep_unknown=True)
    return publish_stream(
        deliveries, store, write_batch, name="payment_batches", every=every
    )
