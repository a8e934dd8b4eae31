"""Read ledgers in the source system's layout, with one directory per register and one Parquet table per dividend::

    <folder>/Register3/Payments
    <folder>/Register3/Dividend
    <folder>/Register3/Dividend2

Name matching is case-insensitive. A table outside a register directory must have a ``register_id`` column.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, struct

from scripdesk.functions.names import LEDGER_PREFIX
from scripdesk.operators.joins import lookup_join
from scripdesk.sources.folders import Folder
from scripdesk.sources.schemas import SCHEMAS

# Ledger 1 has no numeric suffix. Names such as Dividend1, Dividend07 or DividendPaymentMethods are not ledgers.
LEDGER_NAME_PATTERN = (
    rf"(?i){LEDGER_PREFIX}(?!1(?![0-9]))(|0|-?[1-9][0-9]*)(?:\.parquet)?"
)
PAYMENTS_NAME_PATTERN = r"(?i)Payments()(?:\.parquet)?"
REGISTER_NAME_PATTERN = r"(?i)Register(0|-?[1-9][0-9]*)"

LEDGER_SCHEMA = SCHEMAS["dividend_ledger"]
MAX_PARALLEL_CHECKS = 8


@dataclass(frozen=True)
class LedgerColumns:
    """Source column names for a reconciliation's join keys and the fields it updates."""

    shareholder_no: str = "shareholder_no"
    dividend_no: str = "dividend_no"
    payment_date: str = "payment_date"
    method_code: str = "method_code"
    paid: str = "paid"

    def of_row(self) -> dict[str, Column]:
        """Map each canonical column name to its field in the ``row`` struct, cast to the ledger schema's type."""
        return {
            name: col("row")[field].cast(LEDGER_SCHEMA[name].dataType)
            for name, field in asdict(self).items()
        }


@dataclass(frozen=True)
class TableInfo:
    """A discovered table's relative name, full path, and the register ID and ledger number parsed from its name."""

    name: str
    path: str
    register_id: int | None
    ledger_no: int


@dataclass(frozen=True)
class TableScan:
    """A single scan over tables that share a schema.

    Each row contains ``table_no`` (its table's index in ``tables``), ``register_id``, ``ledger_no`` and a ``row``
    struct holding the source columns.
    """

    tables: Sequence[TableInfo]
    rows: DataFrame


def find_ledgers(spark: SparkSession, location: str) -> list[TableInfo]:
    """Find the ledger tables in a directory and its register subdirectories."""
    return _find_tables(spark, location, LEDGER_NAME_PATTERN)


def find_payments(spark: SparkSession, location: str) -> list[TableInfo]:
    """Find the payment tables in a directory and its register subdirectories."""
    return _find_tables(spark, location, PAYMENTS_NAME_PATTERN)


def scan_tables(
    spark: SparkSession, tables: Sequence[TableInfo], required_columns: Sequence[str]
) -> list[TableScan]:
    """Validate that each table has the required columns, and return one scan per distinct schema."""

    def inspect_table(table: TableInfo) -> tuple[str, list[str]]:
        df = spark.read.parquet(table.path)
        expected_columns = [
            *required_columns,
            *["register_id"] * (table.register_id is None),
        ]
        if missing := [
            name
            for name in expected_columns
            if name.lower() not in map(str.lower, df.columns)
        ]:
            raise ValueError(
                f"{table.name} lacks the ledger columns {', '.join(missing)}."
            )
        return df.schema.toDDL(), df.inputFiles()

    tables_by_schema = defaultdict(dict)
    with ThreadPoolExecutor(MAX_PARALLEL_CHECKS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(inspect_table), table)
            for table in tables
        ]
        for table, future in zip(tables, futures):
            schema, files = future.result()
            tables_by_schema[schema][table] = files
    return [
        _scan_ledger_files(spark, schema, files_by_table)
        for schema, files_by_table in tables_by_schema.items()
    ]


def read_ledger_tables(
    spark: SparkSession,
    tables: Sequence[TableInfo],
    columns: LedgerColumns,
    required_columns: Sequence[str] = (),
) -> DataFrame:
    """Union tables into one ledger with canonical column names. Extra columns are appended, null where missing."""
    ledger = spark.createDataFrame([], LEDGER_SCHEMA).limit(0)
    source_columns = list(asdict(columns).values())
    for scan in scan_tables(spark, tables, [*source_columns, *required_columns]):
        known_columns = {"register_id", "ledger_no", *map(str.lower, source_columns)}
        extra_columns = [
            name
            for name in scan.rows.schema["row"].dataType.names
            if name.lower() not in known_columns
        ]
        df = scan.rows.withColumns(columns.of_row()).select(
            "register_id",
            "ledger_no",
            *columns.of_row(),
            *(col("row")[name].alias(name) for name in extra_columns),
        )
        ledger = ledger.unionByName(df, allowMissingColumns=True)
    return ledger


def _find_tables(spark: SparkSession, location: str, pattern: str) -> list[TableInfo]:
    root = Folder(spark, location)
    prefixes = {None: ""} | {
        int(number): f"{name}/"
        for number, name in _index_entries_by_number(
            root, REGISTER_NAME_PATTERN
        ).items()
    }
    return [
        TableInfo(
            prefix + name, root.path(prefix + name), register_id, int(number or 1)
        )
        for register_id, prefix in prefixes.items()
        for number, name in _index_entries_by_number(
            Folder(spark, root.path(prefix)), pattern
        ).items()
    ]


def _index_entries_by_number(folder: Folder, pattern: str) -> dict[str, str]:
    """Return the entry names matching ``pattern``, keyed by the captured number."""
    entries: dict[str, str] = {}
    for match in filter(None, (re.fullmatch(pattern, name) for name in folder.names())):
        if entries.setdefault(match[1], match[0]) != match[0]:
            raise ValueError(
                f"{entries[match[1]]} and {match[0]} name the same ledger, register or payments."
            )
    return entries


def _scan_ledger_files(
    spark: SparkSession, schema: str, files_by_table: dict[TableInfo, list[str]]
) -> TableScan:
    # Normalise the join key: URIs without a host have three slashes in inputFiles() but one in _metadata.file_path.
    file_metadata = [
        {
            "file": file.replace(":///", ":/"),
            "table_no": index,
            "home": table.register_id,
            "ledger_no": table.ledger_no,
        }
        for index, table in enumerate(files_by_table)
        for file in files_by_table[table]
    ]
    metadata_schema = "file string, table_no int, home bigint, ledger_no bigint"
    metadata_df = spark.createDataFrame(
        pa.Table.from_pylist(file_metadata), metadata_schema
    )
    df = spark.read.schema(schema).parquet(*(table.path for table in files_by_table))
    file_path = replace("_metadata.file_path", lit(":///"), lit(":/"))
    joined_df = lookup_join(
        df.select(struct("*").alias("row"), file_path.alias("file")),
        metadata_df,
        ["file"],
    )
    register_expr = (
        "coalesce(home, row.register_id)"
        if "register_id" in map(str.lower, df.columns)
        else "home"
    )
    return TableScan(
        list(files_by_table),
        joined_df.selectExpr(
            "table_no", f"{register_expr} AS register_id", "ledger_no", "row"
        ),
    )
