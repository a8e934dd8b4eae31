"""Joins with size-based broadcasting and skew handling that avoids shuffling hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit, pmod, when, xxhash64

from scripdesk.functions.columns import alias_columns, quoted
from scripdesk.scratch import materialize
from scripdesk.session import get_shuffle_partitions

BROADCAST_SETTING = "spark.scripdesk.broadcastBytes"
BROADCAST_BYTES = 10 * 1024 * 1024

# A key is hot if it accounts for at least HOT_SHARE of the sampled rows or would fill HOT_PARTITIONS shuffle partitions.
# This caps the number of hot keys at 100 or half the partition count, whichever is larger.
HOT_SHARE = 0.01
HOT_PARTITIONS = 2
SAMPLE_BYTES = 16 * 1024 * 1024

# Blocked Bloom filter with BLOCK_WORDS 64-bit words per block. Its size is capped at 32 MB, or 21 million keys.
BLOCK_WORDS = 8
KEYS_PER_BLOCK = 40
MAX_BLOCKS = 2**19


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    sparse: bool = False,
) -> DataFrame:
    """Join ``df``, which may be heavily skewed, to ``lookup_df``, which must have at most one row per join key.

    The lookup table is broadcast if its inputs are small. Otherwise it is materialised to scratch storage to
    determine its actual size, and broadcast if it fits. If it is still too large, rows with hot keys use a
    broadcast join against their matching lookup rows, and only the remaining rows use a shuffle join.
    Set ``sparse`` when most rows have no match, so that a Bloom filter excludes them from the shuffle too.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. The columns of ``df`` come first.
    """
    lookup_df = measured(lookup_df)
    if is_broadcastable(lookup_df):
        return equi_join(df, broadcast(lookup_df), key, how, nulls_match)
    if not sparse or df.isStreaming:
        return _skew_join(df, lookup_df, key, how, nulls_match)
    matchable_df = (
        lookup_df
        if nulls_match
        else lookup_df.filter(
            " AND ".join(f"{name} IS NOT NULL" for name in quoted(key))
        )
    )
    candidate_df, unmatched_df = split_by_bloom_filter(
        df, matchable_df.select(*quoted(key))
    )
    return equi_join(unmatched_df, lookup_df.limit(0), key, how).unionByName(
        _skew_join(candidate_df, lookup_df, key, how, nulls_match)
    )


def lookup_join_where(
    df: DataFrame, condition: Column, lookup_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Apply a sparse left ``lookup_join`` to rows that satisfy ``condition``.

    Other rows pass through unmatched: their join key is masked to null, which also excludes them from the shuffle.
    """
    masked_keys = {f"_sought_{name}": when(condition, col(name)) for name in key}
    renamed_df = lookup_df.withColumnsRenamed(dict(zip(key, masked_keys)))
    return lookup_join(
        df.withColumns(masked_keys), renamed_df, list(masked_keys), sparse=True
    ).drop(*masked_keys)


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join to ``keys`` if it is broadcastable, to reduce a later join's shuffle. Otherwise return ``df``."""
    return (
        equi_join(df, broadcast(keys.distinct()), keys.columns, "left_semi")
        if is_broadcastable(keys)
        else df
    )


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches and definite non-matches for ``keys``.

    Broadcasts a Bloom filter for key sets too large to broadcast directly. The first result contains every
    matching row (using null-safe equality). The false positive rate is below 1% until the filter is saturated.
    """
    # Skip columns with mismatched types or a collation, because equal values may hash differently.
    hash_cols = [
        name
        for name, dtype in keys.dtypes
        if (name, dtype) in df.dtypes and "collate" not in dtype
    ]
    key_hash = xxhash64(lit(0), *quoted(hash_cols))
    # Make the block count a multiple of the partition count so ``distinct`` co-locates all hashes of a block.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    block_id = pmod(
        F.hash("_code"),
        num_partitions
        * (min(keys.count() // KEYS_PER_BLOCK, MAX_BLOCKS) // num_partitions + 1),
    )
    bit_masks = {
        f"_word_{i}": f"shiftleft(1L, INT(shiftright(_code, {6 * i}) & 63))"
        for i in range(BLOCK_WORDS)
    }

    word_aggs = alias_columns(
        **{word: f"bit_or({mask})" for word, mask in bit_masks.items()}
    )
    bloom_df = materialize(
        keys.select(*alias_columns(_code=key_hash))
        .distinct()
        .groupBy(*alias_columns(_block=block_id))
        .agg(*word_aggs),
        "sieve",
    )
    hashed_df = df.withColumn("_code", key_hash).withColumn("_block", block_id)
    probed_df = equi_join(hashed_df, broadcast(bloom_df), ["_block"], "left")
    might_contain = expr(
        " AND ".join(f"({word} & {mask}) <> 0" for word, mask in bit_masks.items())
    ).eqNullSafe(True)
    temp_cols = ("_code", "_block", *bit_masks)
    return probed_df.filter(might_contain).drop(*temp_cols), probed_df.filter(
        ~might_contain
    ).drop(*temp_cols)


def hot_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Detect hot keys from a sample of ``df``. They affect only the join plan, never the join result."""
    fraction = min(1.0, SAMPLE_BYTES / max(estimate_input_bytes(df), 1))
    counts = (
        df.select(*key)
        .sample(fraction, seed=0)
        .groupBy(*key)
        .agg(count("*").alias("_rows"))
    )
    total = counts.agg(F.sum("_rows")).scalar()
    threshold = min(HOT_SHARE, HOT_PARTITIONS / get_shuffle_partitions(df.sparkSession))
    return materialize(
        counts.filter(col("_rows") >= total * threshold).select(*key), "hot-keys"
    )


def measured(df: DataFrame) -> DataFrame:
    """Return ``df`` if it is broadcastable, otherwise a materialised copy that has a known size and is cheap to reuse."""
    return df if is_broadcastable(df) else materialize(df, "measured")


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether the total input size of ``df`` is within the ``spark.scripdesk.broadcastBytes`` threshold."""
    return estimate_input_bytes(df) <= int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(BROADCAST_BYTES))
    )


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the stored size of a DataFrame's distinct inputs without executing it. Unknown sizes count as very large."""
    leaves = df._jdf.queryExecution().withCachedData().collectLeaves()
    inputs = []
    for leaf in map(leaves.apply, range(leaves.size())):
        if not any(leaf.sameResult(other) for other in inputs):
            inputs.append(leaf)
    return sum(int(leaf.stats().sizeInBytes()) for leaf in inputs)


def equi_join(
    left_df: DataFrame,
    right_df: DataFrame,
    key: Sequence[str],
    how: str,
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join on ``key``, optionally with null-safe equality, preserving the column order of ``left_df``."""
    right_keys = {name: f"_their_{name}" for name in key}
    operator = "<=>" if nulls_match else "="
    condition = expr(
        " AND ".join(
            f"`{name}` {operator} `{alias}`" for name, alias in right_keys.items()
        )
    )
    return left_df.join(right_df.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def _skew_join(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str, nulls_match: bool
) -> DataFrame:
    hot_keys_df = None if df.isStreaming else hot_keys(df, key)
    if hot_keys_df is None or hot_keys_df.isEmpty():
        return equi_join(df, lookup_df, key, how, nulls_match)

    def join_hot_keys(input_df: DataFrame, join_type: str) -> DataFrame:
        return equi_join(
            input_df, broadcast(hot_keys_df), key, join_type, nulls_match=True
        )

    hot_joined_df = equi_join(
        join_hot_keys(df, "left_semi"),
        broadcast(join_hot_keys(lookup_df, "left_semi")),
        key,
        how,
        nulls_match,
    )
    return hot_joined_df.unionByName(
        equi_join(join_hot_keys(df, "left_anti"), lookup_df, key, how, nulls_match)
    )
