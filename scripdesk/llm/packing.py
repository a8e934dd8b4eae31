"""Build token-budget batches from length buckets whose boundaries minimise padding.

Every sequence is padded to its bucket's upper boundary, so a training job sees only a few batch shapes. The
boundaries come from dynamic programming over the length histogram of the whole corpus.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    when,
    xxhash64,
)

from scripdesk.functions.columns import alias_columns, evaluate_once
from scripdesk.llm.expressions import (
    nested_literal,
    with_shuffled_offsets,
    texts,
    row_as_struct,
    word_count,
)

MAX_LENGTH = 4096
BUCKETS = 16
BATCH_TOKENS = 65_536


def pack_documents(
    documents: DataFrame,
    max_length: int = MAX_LENGTH,
    buckets: int = BUCKETS,
    batch_tokens: int = BATCH_TOKENS,
) -> DataFrame:
    """Split the texts into sequences with ``split_texts``, then batch them with ``assign_batches``."""
    if not 1 <= max_length <= batch_tokens:
        raise ValueError(
            "A sequence must hold at least one token, and a batch at least one sequence."
        )
    return assign_batches(split_texts(documents, max_length), buckets, batch_tokens)


def split_texts(documents: DataFrame, max_length: int = MAX_LENGTH) -> DataFrame:
    """Split texts into sequences of at most ``max_length`` words, one row per sequence.

    Returns ``doc_id``, a zero-based ``piece``, ``n_tokens`` and ``text``. Nothing is truncated: concatenating a
    document's chunks in order reproduces its text. A null or empty text yields one sequence with zero tokens.
    """
    with_word_counts = texts(documents).withColumn("total", evaluate_once(word_count()))
    regex_chunks = regexp_extract_all(
        "text", lit(rf"\s*+(?:\S++\s*+){{1,{max_length}}}+"), 0
    )
    chunks = when(col("total") <= max_length, array("text")).otherwise(regex_chunks)
    return with_word_counts.select(
        "doc_id", "total", posexplode(chunks).alias("piece", "text")
    ).select(
        "doc_id",
        "piece",
        *alias_columns(n_tokens=f"least(total - piece * {max_length}L, {max_length})"),
        "text",
    )


def assign_batches(
    sequences: DataFrame,
    buckets: int = BUCKETS,
    batch_tokens: int = BATCH_TOKENS,
    seed: int = 0,
) -> DataFrame:
    """Add ``bucket``, ``padded_length``, ``batch_id`` and ``slot`` to rows of ``doc_id``, ``piece`` and ``n_tokens``.

    Other columns, such as token ids, are passed through; a column with the same name as an added one is replaced.
    A null length counts as 0. Each bucket uses the fewest batches that fit its padded sequences within
    ``batch_tokens`` each. Sequences are assigned round-robin in a seeded random order, so batch sizes are balanced and
    duplicate rows are spread across batches.
    """
    rows = sequences.select(
        row_as_struct(), *alias_columns(length="greatest(n_tokens, 0)")
    )
    # Oversized sequences share one bin, so the token budget bounds the histogram size.
    histogram = dict(
        rows.groupBy(least("length", lit(batch_tokens + 1))).count().collect()
    )
    if batch_tokens + 1 in histogram:
        raise ValueError(
            f"{histogram[batch_tokens + 1]} sequences are longer than a batch."
        )

    plan = nested_literal(
        _plan_buckets(histogram, buckets, batch_tokens),
        "array<struct<bucket int, padded_length bigint, batches bigint, first_batch bigint>>",
    )
    eligible_buckets = F.filter(
        plan, lambda bucket: bucket["padded_length"] >= col("length")
    )
    bucketed = rows.select("row", inline(F.slice(eligible_buckets, 1, 1)))
    shuffle_key = xxhash64("row.doc_id", "row.piece", "row.n_tokens", lit(seed))
    with_offsets = with_shuffled_offsets(
        bucketed.withColumn("lot", shuffle_key),
        ["bucket"],
        col("lot"),
        [],
        lit(1),
        "place",
    )
    batch_columns = {
        "bucket": "bucket",
        "padded_length": "padded_length",
        "batch_id": "first_batch + place % batches",
        "slot": "place DIV batches",
    }
    passthrough_columns = [
        col("row")[name].alias(name)
        for name in sequences.columns
        if name.lower() not in batch_columns
    ]
    return with_offsets.select(*passthrough_columns, *alias_columns(**batch_columns))


def find_optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most ``buckets`` ascending upper boundaries that minimise padding. Ties favour lower boundaries."""
    if buckets < 1:
        raise ValueError("At least one bucket is needed.")
    lengths = sorted(histogram)
    cumulative_counts = np.cumsum(
        [0, *(histogram[length] for length in lengths)], dtype=np.float64
    )
    # cost[k, n] is the minimum padded size of the n shortest lengths in at most k buckets; the last starts at start[k, n].
    cost = np.full((buckets + 1, len(lengths) + 1), np.inf)
    cost[:, 0] = 0
    start = np.zeros(cost.shape, dtype=np.int64)
    for end, length in enumerate(lengths, start=1):
        candidate_costs = cost[:-1, :end] + length * (
            cumulative_counts[end] - cumulative_counts[:end]
        )
        cost[1:, end], start[1:, end] = candidate_costs.min(
            axis=1
        ), candidate_costs.argmin(axis=1)

    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(lengths[end - 1])
        end = start[buckets + 1 - len(boundaries), end]
    return boundaries[::-1]


def _plan_buckets(
    histogram: Mapping[int, int], buckets: int, batch_tokens: int
) -> list[dict]:
    plan, first_batch = [], 0
    for bucket, (lower, upper) in enumerate(
        pairwise([-1, *find_optimal_boundaries(histogram, buckets)])
    ):
        num_sequences = sum(
            count for length, count in histogram.items() if lower < length <= upper
        )
        num_batches = math.ceil(num_sequences / (batch_tokens // max(upper, 1)))
        plan.append(
            {
                "bucket": bucket,
                "padded_length": upper,
                "batches": num_batches,
                "first_batch": first_batch,
            }
        )
        first_batch += num_batches
    return plan
