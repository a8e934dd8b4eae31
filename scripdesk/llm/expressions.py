"""Column expressions and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    coalesce,
    col,
    concat_ws,
    from_json,
    inline,
    length,
    lit,
    pmod,
    regexp_replace,
    sequence,
    shiftright,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from scripdesk.functions.columns import ColumnOrName, as_column
from scripdesk.operators.ordering import BLOCKS_PER_PARTITION, with_exclusive_prefix_sum
from scripdesk.session import get_shuffle_partitions


def null_to_empty(text: ColumnOrName = "text") -> Column:
    """Replace null text with an empty string."""
    return coalesce(as_column(text), lit(""))


def texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return documents.select(col("doc_id").cast("bigint"), null_to_empty().alias("text"))


def words(text: ColumnOrName = "text") -> Column:
    """Split text into words on ASCII whitespace."""
    return array_remove(
        split(regexp_replace(null_to_empty(text), r"[\t-\r]", " "), " "), ""
    )


def word_count(text: ColumnOrName = "text") -> Column:
    """Count the words in the text."""
    return F.size(words(text)).cast("bigint")


def row_as_struct() -> Column:
    """Pack all columns into a struct named ``row`` to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def row_key(*content_cols: str) -> Column:
    """Build a non-null ``row_key`` from ``doc_id`` and a content hash, since ids may be null or duplicated."""
    content_hash = xxhash64(*(xxhash64(name) for name in content_cols))
    return concat_ws(":", col("doc_id").cast("string"), F.hex(content_hash)).alias(
        "row_key"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is used inside a higher-order array function."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive prefix scan with an associative operator, such as sum or max, in O(n log n)."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), length(F.bin(F.size(array))) - 1), array, scan_step
        )

    return let(values, scan)


def nested_literal(value: Sequence | Mapping, data_type: str) -> Column:
    """Encode a nested Python value, such as model weights, as a single literal."""
    return from_json(lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows. Unlike ``createDataFrame``, reading it starts no Python worker."""
    return spark.range(1, numPartitions=1).select(
        inline(nested_literal(rows, f"array<struct<{schema}>>"))
    )


def bounded_sample(df: DataFrame, limit: int, *key_cols: ColumnOrName) -> DataFrame:
    """Sample about ``limit`` rows, never more, by key hash. Keep all rows if there are at most ``limit``."""
    key_hash = xxhash64(*key_cols)
    fraction = min(1.0, limit / max(df.count(), 1))
    return (
        df.filter(pmod(key_hash, lit(1 << 52)) < fraction * (1 << 52))
        .orderBy(key_hash)
        .limit(limit)
    )


def with_shuffled_offsets(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_hash: Column,
    tiebreakers: Sequence[ColumnOrName],
    size: Column,
    name: str,
) -> DataFrame:
    """Add each row's start offset in its group: the exclusive prefix sum of ``size`` in 64-bit ``sort_hash`` order."""
    block_bits = (
        BLOCKS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    ).bit_length()
    return with_exclusive_prefix_sum(
        df,
        group_cols,
        shiftright(sort_hash, 64 - block_bits),
        [sort_hash, *tiebreakers],
        size,
        name,
    )
