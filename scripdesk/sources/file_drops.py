"""Readers for landing directories partitioned by sender, e.g. ``site_id=7``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_landing_files(
    spark: SparkSession, landing_dir: str, partition_column: str, pattern: str
) -> DataFrame:
    """Return one row per file matching a glob pattern. ``content`` is read only by queries that use it."""
    schema = f"path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY, {partition_column} BIGINT"
    return spark.read.load(
        landing_dir, "binaryFile", schema, pathGlobFilter=pattern
    ).selectExpr(
        partition_column,
        "CAST(modificationTime AS TIMESTAMP_NTZ) AS received_at",
        "substring_index(path, '/', -1) AS file_name",
        "content",
    )


def read_workbook_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the XLSX files in ``register_id=<n>`` partitions as a ``workbooks`` table with deterministic IDs."""
    files = read_landing_files(spark, landing_dir, "register_id", "*.[xX][lL][sS][xX]")
    return files.selectExpr(
        "shiftrightunsigned(xxhash64(register_id, file_name), 1) AS workbook_id", "*"
    )
