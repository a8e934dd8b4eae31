from __future__ import annotations

import math
import random
from collections import defaultdict
from itertools import combinations

import pytest

from scripdesk.llm.packing import (
    assign_batches,
    find_optimal_boundaries,
    pack_documents,
)
from tests.llm.corpora import (
    make_corpus,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import make_df, collect_sorted_tuples


def padded_size(histogram, boundaries):
    return sum(
        count * min(upper for upper in boundaries if upper >= length)
        for length, count in histogram.items()
    )


def test_bucket_boundaries_minimize_padding():
    rng = random.Random(0)
    for _ in range(200):
        histogram = {
            length: rng.randint(1, 9)
            for length in rng.sample(range(30), rng.randint(1, 9))
        }
        num_buckets, (*shorter_lengths, max_length) = rng.randint(1, 5), sorted(
            histogram
        )
        candidates = combinations(
            shorter_lengths, min(num_buckets - 1, len(shorter_lengths))
        )
        boundaries = find_optimal_boundaries(histogram, num_buckets)
        assert len(boundaries) <= num_buckets
        assert padded_size(histogram, boundaries) == min(
            padded_size(histogram, [*splits, max_length]) for splits in candidates
        )


def test_packing_minimizes_batch_count_within_token_budget_and_preserves_text(spark):
    rows = [
        (n, generate_text(n, n % 7 * 20 + n % 3), None) for n in range(200)
    ] + make_edge_case_rows()
    packed_rows = (
        pack_documents(
            make_corpus(spark, rows), max_length=100, buckets=4, batch_tokens=450
        )
        .orderBy("piece")
        .collect()
    )
    batches = defaultdict(list)
    reassembled_texts = defaultdict(str)
    for row in packed_rows:
        assert row.n_tokens == len(split_words(row.text)) <= row.padded_length <= 100
        batches[row.batch_id].append(row)
        reassembled_texts[row.doc_id] += row.text
    assert all(
        reassembled_texts[doc_id] == (text or "")
        for doc_id, text, _ in rows
        if doc_id not in (None, -6)
    )
    assert sum(map(len, reassembled_texts.values())) == sum(
        len(text or "") for _, text, _ in rows
    )

    assert sorted(batches) == list(range(len(batches)))
    batch_sizes_by_length = defaultdict(list)
    for batch in batches.values():
        (length,) = {row.padded_length for row in batch}
        assert sorted(row.slot for row in batch) == list(range(len(batch)))
        assert len(batch) * length <= 450
        assert len({(row.doc_id, row.text) for row in batch}) == len(batch)
        batch_sizes_by_length[length].append(len(batch))
    for length, sizes in batch_sizes_by_length.items():
        assert (
            len(sizes) == math.ceil(sum(sizes) / (450 // max(length, 1)))
            and max(sizes) - min(sizes) <= 1
        )


def test_packing_is_independent_of_input_partitioning(spark):
    documents_df = make_corpus(spark, [(n, generate_text(n, n)) for n in range(50)])
    assert collect_sorted_tuples(
        pack_documents(documents_df, 20, 3, 60)
    ) == collect_sorted_tuples(pack_documents(documents_df.repartition(5), 20, 3, 60))


def test_assign_batches_accepts_arbitrary_sequences_within_token_budget(spark):
    sequences_df = make_df(
        spark,
        "doc_id bigint, piece int, n_tokens int, slot string, row int",
        [(1, 0, None, "x", 7)],
    )
    assert collect_sorted_tuples(
        assign_batches(sequences_df), "row", "padded_length", "batch_id", "slot"
    ) == [(7, 0, 0, 0)]
    with pytest.raises(ValueError, match="longer than a batch"):
        assign_batches(sequences_df.fillna(11), batch_tokens=10)


def test_empty_table(spark):
    assert pack_documents(make_corpus(spark, [])).count() == 0
