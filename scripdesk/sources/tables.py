"""Readers that apply the declared schemas to a job's input tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scripdesk.functions.columns import quoted
from scripdesk.sources.schemas import SCHEMAS

# Columns that are filled with nulls when missing from the input.
OPTIONAL_COLUMNS = frozenset({"matched_flag", "bank_account", "charge"})


@dataclass(frozen=True)
class Inputs:
    """Input tables from multiple sources.

    ``tables`` supplies some of them as DataFrames, such as a catalog table, a database scan or the ledger that
    the previous reconciliation published. The others are read from ``folder``. A job may scan a table more than
    once, so use ``materialize`` to snapshot any table that can change during the run.
    """

    folder: str | None = None
    tables: Mapping[str, DataFrame] = field(default_factory=dict)


# Either a directory containing each table as <name>.parquet (a file or a partitioned dataset), or an Inputs instance.
Source = str | Inputs


def read_table(
    spark: SparkSession, source: Source, name: str, *, keep_unknown: bool = False
) -> DataFrame:
    """Read an input table with its declared schema, appending any undeclared columns if ``keep_unknown`` is set."""
    inputs = source if isinstance(source, Inputs) else Inputs(str(source))
    schema = SCHEMAS[name]
    if name in inputs.tables:
        return conform_to_schema(inputs.tables[name], schema, keep_unknown=keep_unknown)
    if inputs.folder is None:
        raise ValueError(f"No location was given for the input table {name}.")
    path = f"{inputs.folder.rstrip('/')}/{name}.parquet"
    if keep_unknown:
        schema = with_unknown_fields(schema, spark.read.parquet(path))
    df = spark.read.schema(schema).parquet(path)
    return df if df.columns == schema.names else df.select(*quoted(schema.names))


def read_tables(
    spark: SparkSession, source: Source, *names: str, keep_unknown: bool = False
) -> list[DataFrame]:
    """Read several input tables, in the order given."""
    return [
        read_table(spark, source, name, keep_unknown=keep_unknown) for name in names
    ]


def read_csv_table(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a common header as strings, normalizing column names: ``Div No`` becomes ``divno``."""
    df = spark.read.csv(
        path, header=True, escape='"', multiLine=True, enforceSchema=False
    )
    normalized_names = [name.strip().replace(" ", "").lower() for name in df.columns]
    if len(set(normalized_names)) < len(normalized_names):
        raise ValueError(f"Two headers of {path} differ only in spaces or case.")
    return df.toDF(*normalized_names)


def conform_to_schema(
    df: DataFrame, schema: StructType, *, keep_unknown: bool = False
) -> DataFrame:
    """Apply the schema's column names, order and types to a DataFrame. Names are matched case-insensitively."""
    missing = missing_columns(df, schema)
    if missing_required := [name for name in missing if name not in OPTIONAL_COLUMNS]:
        raise ValueError(f"The table lacks the columns {', '.join(missing_required)}.")
    cast_exprs = [
        f"CAST({'NULL' if column.name in missing else column.name} AS {column.dataType.simpleString()}) AS {column.name}"
        for column in schema
    ]
    unknown_columns = (
        with_unknown_fields(schema, df).names[len(schema) :] if keep_unknown else []
    )
    return df.selectExpr(*cast_exprs, *quoted(unknown_columns))


def missing_columns(df: DataFrame, schema: StructType) -> list[str]:
    """Return the schema columns missing from ``df``, ignoring case."""
    existing_columns = {name.lower() for name in df.columns}
    return [name for name in schema.names if name not in existing_columns]


def with_unknown_fields(schema: StructType, df: DataFrame) -> StructType:
    """Return ``schema`` extended with the undeclared fields of ``df``."""
    return StructType(
        [
            *schema,
            *(
                column
                for column in df.schema
                if column.name.lower() not in schema.names
            ),
        ]
    )
