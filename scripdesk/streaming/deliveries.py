"""Helpers for streaming from a landing directory and publishing one release per micro-batch.

A delivery is a Parquet file or directory that appears atomically in the landing directory. The producer writes
it under a name starting with ``_`` or ``.`` and renames it when it is complete. Names must not be reused.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from scripdesk.scratch import scratch_scope
from scripdesk.session import get_shuffle_partitions, temporary_settings
from scripdesk.sources.folders import Folder
from scripdesk.sources.schemas import SCHEMAS
from scripdesk.sources.store import Release, Store
from scripdesk.sources.tables import with_unknown_fields

ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# By default Spark skips files a week older than the newest it has seen, and renaming a delivery preserves its mtimes.
LANDING_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "365000d"}


def get_rocksdb_state_config(
    spark: SparkSession, num_partitions: int | None
) -> dict[str, str]:
    """Return Spark settings for unbounded state: RocksDB on executor disks, with changelog checkpointing.

    ``num_partitions`` defaults to the session's shuffle partition count and is fixed by a stream's first run.
    """
    return {
        "spark.sql.shuffle.partitions": str(
            num_partitions or get_shuffle_partitions(spark)
        ),
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }


def read_deliveries(
    spark: SparkSession, landing: str, table_name: str, *, keep_unknown: bool = False
) -> DataFrame:
    """Stream an input table with its declared schema, adding a ``delivery`` column that names each row's delivery.

    If ``keep_unknown`` is set, also read the undeclared columns found in the files present at stream startup.
    """
    schema = SCHEMAS[table_name]
    if (
        keep_unknown
        and spark.read.schema(schema)
        .options(**LANDING_OPTIONS)
        .parquet(landing)
        .inputFiles()
    ):
        schema = with_unknown_fields(
            schema,
            spark.read.options(**LANDING_OPTIONS, mergeSchema=True).parquet(landing),
        )
    stream_df = (
        spark.readStream.schema(schema).options(**LANDING_OPTIONS).parquet(landing)
    )
    return stream_df.withColumn("delivery", Folder(spark, landing).entry_of_row())


def publish_stream(
    stream_df: DataFrame,
    store: Store,
    write_batch: Callable[[Release, DataFrame], None],
    *,
    name: str,
    every: str | None,
    mode: str = "append",
    settings: dict[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``write_batch`` within its own store release.

    Each micro-batch is published atomically. It is replayed if the job stops between publishing and
    checkpointing, so ``write_batch`` must be idempotent.
    """

    def publish_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope(store.spark), store.release() as release:
            write_batch(release, batch_df)

    writer = stream_df.writeStream.foreachBatch(publish_batch).outputMode(mode)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with temporary_settings(stream_df.sparkSession, settings or {}):
        return writer.start(checkpointLocation=store.root.path(f"checkpoints/{name}"))
