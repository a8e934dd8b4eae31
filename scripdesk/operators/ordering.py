"""Row numbering, ranking and pagination without sorting an entire group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    get,
    isnotnull,
    lit,
    max_by,
    percentile_approx,
    row_number,
    split,
    struct,
    when,
)

from scripdesk.functions.columns import ColumnOrName, alias_columns
from scripdesk.operators.joins import equi_join, prefilter_by_keys
from scripdesk.session import get_shuffle_partitions

# Use several blocks per shuffle partition so that hash partitioning distributes rows evenly.
BLOCKS_PER_PARTITION = 8


def with_row_index(
    df: DataFrame, group_cols: Sequence[str], id_col: str, output_col: str
) -> DataFrame:
    """Add a zero-based row index within each group, ordered by a unique integer ID."""
    blocked_df = with_range_block(df, id_col, "_block")
    return with_exclusive_prefix_sum(
        blocked_df, group_cols, col("_block"), [id_col], lit(1), output_col
    )


def with_range_block(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Add a block number that increases with an integer column, using binary search. Nulls are assigned to block 0.

    Block boundaries are quantiles of the column, so blocks are roughly equal in size however the values are spaced.
    """
    num_blocks = BLOCKS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    probabilities = _array_literal(
        [i / num_blocks for i in range(1, num_blocks)], "double"
    )
    boundaries = sorted(
        set(
            df.agg(percentile_approx(column, probabilities, 4 * num_blocks)).first()[0]
            or [0]
        )
    )
    df = df.withColumn(output_col, lit(0))
    for step in (1 << bit for bit in reversed(range(len(boundaries).bit_length()))):
        exceeds_boundary = get(
            _array_literal(boundaries, "bigint"), col(output_col) + (step - 1)
        ) < col(column)
        df = df.withColumn(
            output_col, col(output_col) + when(exceeds_boundary, step).otherwise(0)
        )
    return df


def with_exclusive_prefix_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    block: Column,
    order_by: Sequence[ColumnOrName],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``amount`` over the preceding rows in each group, ordered by ``block`` and then ``order_by``.

    Each block is summed independently. Only a group's block totals are processed in a single task, to compute
    the starting offset of each block.
    """
    key = [*group_cols, "_block"]
    df = df.withColumns({"_block": block, "_amount": amount})
    block_totals = df.groupBy(*key).agg(*alias_columns(_total="sum(_amount)"))
    running_total = F.sum("_total").over(
        Window.partitionBy(*group_cols).orderBy("_block")
    )
    block_offsets = block_totals.select(
        *key, (running_total - col("_total")).alias("_start")
    )
    running_window = (
        Window.partitionBy(*key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined_df = equi_join(
        df.withColumn("_within", F.sum("_amount").over(running_window)),
        block_offsets,
        key,
        "inner",
    )
    return joined_df.withColumn(output_col, expr("_start + _within - _amount")).drop(
        "_block", "_amount", "_start", "_within"
    )


def get_latest_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[ColumnOrName],
    *aggregates: Column,
) -> DataFrame:
    """Return the last row per key when sorted by ``order_by`` (nulls first), plus any ``aggregates``.

    Uses an aggregation, so each task shuffles at most one candidate row per key.
    """
    value_struct = struct(*(name for name in df.columns if name not in key))
    latest_df = df.groupBy(*key).agg(
        max_by(value_struct, struct(*order_by)).alias("_latest"), *aggregates
    )
    return latest_df.select(*key, "_latest.*", *latest_df.columns[len(key) + 1 :])


def filter_new_or_updated(
    existing_df: DataFrame | None,
    incoming_df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    """Return incoming rows that have a new key or sort after the existing row. Both inputs must be unique by key."""
    if existing_df is None:
        return incoming_df
    version = struct(*order_by)
    existing_versions = prefilter_by_keys(
        existing_df.select(*key, version.alias("_stored")), incoming_df.select(*key)
    )
    joined_df = incoming_df.join(existing_versions, list(key), "left")
    return joined_df.filter(coalesce(version > col("_stored"), lit(True))).select(
        *incoming_df.columns
    )


def paginate_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], page: int, page_size: int
) -> DataFrame:
    """Return one page of sorted rows, with each row's overall index as ``list_no``. Pages and indexes are zero-based.

    Each task keeps only the rows up to the end of the page, which avoids a global sort.
    """
    if page < 0 or page_size < 1:
        raise ValueError("The page must be at least 0 and the page size at least 1.")
    offset = page * page_size
    page_df = df.orderBy(*order_by).offset(offset).limit(page_size)
    row_index = row_number().over(Window.orderBy(*order_by)).cast("bigint") + (
        offset - 1
    )
    return page_df.select(row_index.alias("list_no"), "*")


def get_most_frequent(
    df: DataFrame, column: str, top_n: int, count_col: str
) -> DataFrame:
    """Return the ``top_n`` most frequent non-null values of a column, ranked from 1. Ties rank the lower value first."""
    counts = (
        df.groupBy(column).agg(count("*").alias(count_col)).filter(isnotnull(column))
    )
    top_df = paginate_rows(counts, [desc(count_col), column], page=0, page_size=top_n)
    return top_df.select(
        column, count_col, *alias_columns(rank_no="CAST(list_no + 1 AS INT)")
    )


def _array_literal(values: Sequence[float], element_type: str) -> Column:
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")
