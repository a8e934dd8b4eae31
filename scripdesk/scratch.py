"""Scratch storage shared by all executors, used to materialize intermediate tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from scripdesk.session import temporary_settings

# Skip the _SUCCESS marker file, since nothing here reads it.
NO_SUCCESS_FILE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
# Delete a query's shuffle files when it ends. Spark otherwise keeps them until the next garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scratch_scope: ContextVar[list[str]] = ContextVar("scratch_scope")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Name a new folder under the shared location in ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder. On a cluster such a folder would be
    invisible to the executors, so the missing setting is an error there.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        base_dir = _get_local_temp_dir().name
    return f"{base_dir.rstrip('/')}/scripdesk/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate size statistics.
    """
    scratch_dir = new_scratch_path(rows.sparkSession, purpose)
    rows.write.options(**NO_SUCCESS_FILE_OPTIONS).parquet(scratch_dir)
    _scratch_scope.get([]).append(scratch_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_dir)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories that ``materialize`` created inside the ``with`` block."""
    scratch_dirs: list[str] = []
    token = _scratch_scope.set(scratch_dirs)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for scratch_dir in scratch_dirs:
            path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize_steps(
    spark: SparkSession, build_df: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Materialize the result of ``build_df``, then clean up its intermediate tables and shuffle files."""
    scratch_dir = new_scratch_path(spark, purpose)
    with scratch_scope(spark), temporary_settings(spark, SHUFFLE_CLEANUP_CONF):
        df = build_df()
        df.write.options(**NO_SUCCESS_FILE_OPTIONS).parquet(scratch_dir)
    _scratch_scope.get([]).append(scratch_dir)
    return spark.read.schema(df.schema).parquet(scratch_dir)


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a temporary directory that exists for the lifetime of this process."""
    return tempfile.TemporaryDirectory(prefix="scripdesk-", ignore_cleanup_errors=True)
