from __future__ import annotations

import random
from dataclasses import replace
from fractions import Fraction
from itertools import combinations

import numpy as np

from scripdesk.llm.jaccard import SimilarityConfig, drop_near_duplicates, jaccard_join
from scripdesk.llm.tiles import partition_into_tiles
from tests.llm.corpora import (
    make_corpus,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import make_df, sort_rows, collect_sorted_tuples


def mutate_text(text, num_edits, seed):
    rng = random.Random(seed)
    words = split_words(text)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_near_duplicate_rows():
    """Return rows for testing near-duplicate detection.

    Covers dense and sparse clusters, a transitive chain, a shared passage, and pairs on both sides of the threshold.
    """
    words = [f"w{number}" for number in range(400)]
    texts = [
        *(mutate_text(generate_text("tight", 300), n % 3, n) for n in range(60)),
        *(mutate_text(generate_text("tight", 300), 5 + n % 6, n) for n in range(15)),
        *(mutate_text(generate_text("loose", 120), n % 6, n) for n in range(50)),
        *(" ".join(words[start : start + 100]) for start in range(100, 300, 8)),
        *(generate_text("passage", 90) + " " + generate_text(n, 25) for n in range(30)),
        *(" ".join(words[:length]) for length in (54, 44, 35)),
        generate_text("case", 30),
        generate_text("case", 30).upper().replace(" ", "\t "),
    ]
    return [
        (1000 - n, text, None) for n, text in enumerate(texts)
    ] + make_edge_case_rows()


def reference_similarity_join(rows):
    """Compare all pairs and return each row's match count and cluster (a set of row indices)."""
    tokenized_docs = [split_words((text or "").lower()) for _, text, _ in rows]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in tokenized_docs
    ]
    degrees = [0] * len(rows)
    clusters = [frozenset({n}) for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if 5 * overlap >= 4 * (len(shingles[a]) + len(shingles[b]) - overlap):
            degrees[a], degrees[b], merged = (
                degrees[a] + 1,
                degrees[b] + 1,
                clusters[a] | clusters[b],
            )
            for member in merged:
                clusters[member] = merged
    return degrees, clusters


def get_min_id(rows, members):
    return min(
        (rows[member][0] for member in members if rows[member][0] is not None),
        default=None,
    )


def test_join_matches_brute_force_when_groups_are_split(spark, without_broadcasts):
    rows = make_near_duplicate_rows()
    expected = [
        (row[0], get_min_id(rows, members), count)
        for row, count, members in zip(rows, *reference_similarity_join(rows))
    ]
    assert collect_sorted_tuples(
        jaccard_join(
            make_corpus(spark, rows), replace(SimilarityConfig(), block_load=6000)
        )
    ) == sort_rows(expected)


def test_deduplication_keeps_one_unmodified_row_per_cluster(spark):
    rows = make_near_duplicate_rows()
    documents_df = make_corpus(spark, rows)
    deduplicated = collect_sorted_tuples(drop_near_duplicates(documents_df))
    assert [row[:1] for row in deduplicated] == sort_rows(
        (get_min_id(rows, members),)
        for members in set(reference_similarity_join(rows)[1])
    )
    assert set(deduplicated) <= set(collect_sorted_tuples(documents_df))


def test_skips_pairwise_comparisons_within_dense_cluster(spark):
    dense_cluster = [(0, node, 1, [*range(100), 1000 + node]) for node in range(500)]
    members_df = make_df(
        spark,
        "`group` long, node long, copies long, items array<long>",
        [*dense_cluster, (0, 500, 1, [1])],
    )
    tiles_df, core_df = partition_into_tiles(
        members_df, "items", Fraction(9, 10), block_load=6010
    )
    assert collect_sorted_tuples(core_df) == [(node, 0, 499) for node in range(500)]
    assert tiles_df.count() == 500 + 51


def test_pruning_bounds_match_posterior():
    config = SimilarityConfig()
    grid = np.linspace(0, 1, 200_001)

    def compute_posterior(num_matches, num_compared):
        density = grid**num_matches * (1 - grid) ** (num_compared - num_matches)
        return density[grid >= 0.8].sum() / density.sum()

    for hash_range, min_matches in config.looks():
        assert (
            compute_posterior(min_matches - 1, hash_range.stop)
            < config.tolerance
            <= compute_posterior(min_matches, hash_range.stop)
        )


def test_empty_table(spark):
    assert drop_near_duplicates(make_corpus(spark, [])).count() == 0
