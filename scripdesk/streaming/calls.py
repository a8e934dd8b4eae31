"""Streaming jobs for telephone call reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from scripdesk.functions.columns import alias_columns, evaluate_once
from scripdesk.functions.names import report_date
from scripdesk.operators.ordering import get_latest_per_key, filter_new_or_updated
from scripdesk.operators.telephony.cleaning import DAILY_TABLE_FILTERS, CallRules
from scripdesk.operators.telephony.reports import (
    REPORT_KEY,
    get_report_calls,
    list_reports,
)
from scripdesk.plans.outputs import build_table_names
from scripdesk.sources.store import Release, Store
from scripdesk.streaming.deliveries import (
    publish_stream,
    read_deliveries,
    get_rocksdb_state_config,
)

SITE = ("site_id",)
CALL = ("site_id", "call_id")


def stream_call_tables(
    spark: SparkSession,
    landing: str,
    output: str,
    *,
    rules: CallRules = CallRules(),
    every: str | None = None,
) -> StreamingQuery:
    """Keep the three call tables in sync with each site's latest report.

    A report must not span deliveries. ``published_reports`` tracks the source report for each site, so older or
    duplicate reports are ignored and a newer report replaces the site's rows even if it is empty.
    """
    store = Store(spark, output)
    report_delivery_key = (*REPORT_KEY, "delivery")

    def write_batch(release: Release, batch_df: DataFrame) -> None:
        dated_reports = (
            list_reports(batch_df, report_delivery_key)
            .filter("report_date IS NOT NULL")
            .select(*report_delivery_key, "report_date")
        )
        latest_reports = get_latest_per_key(
            dated_reports, SITE, ["report_date", "delivery"]
        )
        new_reports = release.cache(
            filter_new_or_updated(
                store.find("published_reports"), latest_reports, SITE, ["report_date"]
            )
        )
        calls = release.cache(
            get_report_calls(batch_df, new_reports, rules, report_delivery_key).drop(
                "delivery"
            )
        )
        for label, name in build_table_names("calls", DAILY_TABLE_FILTERS).items():
            release.upsert(
                name,
                calls.filter(DAILY_TABLE_FILTERS[label]),
                SITE,
                cleared=new_reports,
            )
        release.upsert("published_reports", new_reports, SITE)

    return publish_stream(
        read_deliveries(spark, landing, "call_log"),
        store,
        write_batch,
        name="call_tables",
        every=every,
    )


def stream_current_calls(
    spark: SparkSession,
    landing: str,
    output: str,
    *,
    state_partitions: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the latest record for each external call in ``current_calls``, with its first and last report dates.

    Reports may arrive out of order, so calls are kept in streaming state without a watermark. Each delivery
    upserts only the calls that it contains.
    """
    call_log = (
        read_deliveries(spark, landing, "call_log")
        .filter("call_id IS NOT NULL AND direction IN ('Inbound', 'Outbound')")
        .withColumn("reported", evaluate_once(report_date("report_file")))
        .select(
            *CALL, "row_id", "call_time", "direction", "status", "talking", "reported"
        )
        .filter("reported IS NOT NULL")
    )
    date_range_aggs = alias_columns(
        first_reported="min(reported)", last_reported="max(reported)"
    )
    calls = get_latest_per_key(
        call_log, CALL, ["reported", "row_id"], *date_range_aggs
    ).drop("reported")

    def write_batch(release: Release, batch_df: DataFrame) -> None:
        release.upsert("current_calls", batch_df, CALL)

    store = Store(spark, output)
    settings = get_rocksdb_state_config(spark, state_partitions)
    return publish_stream(
        calls,
        store,
        write_batch,
        name="current_calls",
        every=every,
        mode="update",
        settings=settings,
    )
