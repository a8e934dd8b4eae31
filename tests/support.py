"""Shared test helpers for building small tables and comparing results."""

from __future__ import annotations

import csv
import io
import math
import os
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scripdesk.sources.schemas import SCHEMAS
from scripdesk.sources.tables import Inputs


def get_data_folder(name: str) -> str:
    """Return the path of the named test dataset under TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def create_duckdb_connection(folder: str) -> duckdb.DuckDBPyConnection:
    """Create a DuckDB connection with a view for each input table in a folder."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(folder, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Missing fields default to null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[name]))


def write_tables(folder: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write input tables to a folder as Parquet and return the folder path."""
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def make_inputs(spark: SparkSession, **tables: Iterable[Mapping]) -> Inputs:
    """Build input tables from the given rows. Omitted tables are empty."""
    return Inputs(
        tables={
            name: spark.createDataFrame(
                make_arrow_table(name, tables.get(name, [])), SCHEMAS[name]
            )
            for name in SCHEMAS
        }
    )


def make_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
        ),
        schema,
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort tuples with nulls first and NaN last."""
    return sorted(
        rows,
        key=lambda row: [
            (0,) if value is None else (2,) if value != value else (1, value)
            for value in row
        ],
    )


def read_table_rows(folder: str, name: str) -> list[dict]:
    """Read an input table from a folder as a list of dicts."""
    return pq.read_table(Path(folder, f"{name}.parquet")).to_pylist()


def read_report_rows(folder: str | Path) -> list[dict]:
    """Recursively read the records of all CSV files in a folder, in file path order."""
    files = sorted(Path(folder).rglob("*.csv"))
    return [
        record
        for file in files
        for record in csv.DictReader(
            io.StringIO(file.read_bytes().decode(), newline="")
        )
    ]


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the query and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(node.children().apply(index))
            for index in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns, types and rows, in any row order and within float tolerance."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for found, wanted in zip(_to_sorted_rows(actual), _to_sorted_rows(expected)):
        assert found == wanted or all(
            map(_is_close, found, wanted)
        ), f"{found} instead of {wanted}"


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-12) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
