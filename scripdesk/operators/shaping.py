"""Operators for reshaping DataFrames: flattening, row replication, routing, searching and rollups."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    explode,
    expr,
    get,
    grouping_id,
    isnotnull,
    lit,
    lower,
    posexplode_outer,
    when,
)

from scripdesk.functions.text import contains_pattern
from scripdesk.session import get_shuffle_partitions

# Maximum number of copies of a row generated from one chunk, to limit the work done in a single task.
COPIES_PER_CHUNK = 4096


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def union_labelled(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames by column name, adding each one's label as the first column."""
    return union_all(
        df.select(lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def route_rows(
    df: DataFrame, routes: Mapping[str, Column], label_col: str
) -> DataFrame:
    """Emit each row once per matching route, with the route's label in ``label_col``.

    This evaluates overlapping filters in a single scan.
    """
    labels = array(*(when(condition, label) for label, condition in routes.items()))
    return df.withColumn(label_col, explode(labels)).filter(isnotnull(label_col))


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row by the count in ``count_col``, which must be at least 1, then drop that column.

    Rows with large counts are first split into chunks and repartitioned. Other rows are not shuffled.
    """
    chunks = (
        df.filter(f"{count_col} > {COPIES_PER_CHUNK}")
        .withColumn(
            count_col, expr(f"explode(sequence({count_col}, 1, -{COPIES_PER_CHUNK}))")
        )
        .repartition(get_shuffle_partitions(df.sparkSession))
    )
    chunked_df = df.filter(f"{count_col} <= {COPIES_PER_CHUNK}").unionByName(chunks)
    return chunked_df.withColumn(
        count_col, expr(f"explode(sequence(1, least({count_col}, {COPIES_PER_CHUNK})))")
    ).drop(count_col)


def explode_table_column(df: DataFrame, column: str, position_col: str) -> DataFrame:
    """Flatten an array of structs, numbering its elements from 1. An empty or null array produces a row of nulls."""
    other_cols = [name for name in df.columns if name != column]
    exploded_df = df.select(
        *other_cols, posexplode_outer(column).alias("_index", "_element")
    )
    return exploded_df.select(
        *other_cols, (col("_index") + 1).alias(position_col), "_element.*"
    )


def search_rows(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Return rows where ``column`` contains a match for the regex ``pattern``, after lowercasing both."""
    return df.filter(contains_pattern(lower(column), pattern.lower()))


def rollup_with_total(
    df: DataFrame, key: Sequence[str], levels: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Roll up by ``key`` with subtotals and a grand total, labelling each level in ``row_level``.

    Unlike a plain rollup, this returns a grand total even for empty input. It does so by adding an all-null row,
    so the aggregates must ignore nulls.
    """
    dummy_row = df.sparkSession.range(0, 1, numPartitions=1).select()
    padded_df = df.withColumn("_real", lit(True)).unionByName(
        dummy_row, allowMissingColumns=True
    )
    depth = bit_count(grouping_id())
    rollup_df = padded_df.rollup(*key).agg(
        *aggregates, depth.alias("_depth"), count("_real").alias("_rows")
    )
    level = get(lit(list(levels)), col("_depth"))
    return rollup_df.filter(f"_rows > 0 OR _depth = {len(key)}").select(
        level.alias("row_level"), *rollup_df.columns[:-2]
    )
