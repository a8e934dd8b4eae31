from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from scripdesk.llm import language_model
from scripdesk.llm.queries import language_model_scores
from tests.llm.corpora import (
    make_corpus,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import get_data_folder, sort_rows, collect_sorted_tuples

ROWS = [
    (
        n,
        generate_text(n % 90, 40, vocabulary=30) + " " + generate_text(n, 9).title(),
        None,
    )
    for n in range(120)
] + make_edge_case_rows()


def extract_trigrams(text):
    tokens = [0, 0, *(word.encode().lower() for word in split_words(text)), 1]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def count_ngrams(grams):
    """Count the n-grams of every order and their contexts."""
    return Counter(
        key
        for gram in grams
        for i in range(3)
        for key in (gram[i:], ("context", *gram[i:-1]))
    )


def compute_interpolation_components(gram, get_count, vocab_size):
    context_counts = [get_count(("context", *gram[i:-1])) for i in (2, 1, 0)]
    max_order = sum(context_count > 0 for context_count in context_counts)
    bucket = max_order * language_model.FREQUENCY_BUCKETS + (
        context_counts[max_order - 1].bit_length() - 1 if max_order > 1 else 0
    )
    estimates = [
        get_count(gram[i:]) / max(context_count, 1)
        for i, context_count in zip((2, 1, 0), context_counts)
    ]
    return bucket, [1 / (vocab_size + 1), *estimates]


@pytest.mark.parametrize(
    ("chunk_bytes", "bucket_tokens"), [(3000, 5000), (1, 50)], ids=["direct", "relayed"]
)
def test_scores_and_weights_match_reference_model(spark, chunk_bytes, bucket_tokens):
    ngram_counts = language_model.count_ngrams(
        make_corpus(spark, ROWS), col("doc_id") % 4 != 0, 3, chunk_bytes, bucket_tokens
    )
    weights = language_model.fit_weights(ngram_counts)

    train_trigrams = [
        extract_trigrams(text) for doc_id, text, _ in ROWS if doc_id and doc_id % 4
    ]
    counts = count_ngrams(gram for grams in train_trigrams for gram in grams)
    num_tokens = counts["context",]
    vocab_size = len({gram[2] for grams in train_trigrams for gram in grams})
    expected = []
    for doc_id, text, _ in ROWS:
        unigram_counts = [counts[gram[2:]] for gram in extract_trigrams(text)]
        components = (
            compute_interpolation_components(gram, counts.__getitem__, vocab_size)
            for gram in extract_trigrams(text)
        )
        unigram_score = sum(
            math.log10((count + 1) / (num_tokens + vocab_size + 1))
            for count in unigram_counts
        )
        score = sum(
            math.log10(weights[bucket] @ estimates) for bucket, estimates in components
        )
        expected.append(
            (
                doc_id,
                len(unigram_counts),
                sum(map(bool, unigram_counts)),
                num_tokens,
                unigram_score,
                score,
            )
        )
    scored_df = language_model.score(ngram_counts, weights)
    actual = collect_sorted_tuples(
        scored_df,
        "doc_id",
        "n_tokens",
        "n_known",
        "train_tokens",
        "unigram_score",
        "score",
    )
    assert actual == [pytest.approx(row) for row in sort_rows(expected)]

    leave_one_out_estimates = defaultdict(list)
    for grams in train_trigrams:
        doc_counts = count_ngrams(grams)
        for bucket, estimates in (
            compute_interpolation_components(
                gram, lambda key: counts[key] - doc_counts[key], vocab_size
            )
            for gram in grams
        ):
            leave_one_out_estimates[bucket].append(estimates)
    assert weights.sum(axis=1) == pytest.approx(1)
    for bucket, estimates in leave_one_out_estimates.items():
        weighted_probs = weights[bucket] * estimates
        em_update = (weighted_probs / weighted_probs.sum(axis=1, keepdims=True)).sum(
            axis=0
        ) + (weights[bucket] > 0)
        assert em_update / em_update.sum() == pytest.approx(weights[bucket], abs=0.03)
        assert not weights[
            bucket, bucket // language_model.FREQUENCY_BUCKETS + 1 :
        ].any()


def test_model_outperforms_unigram_baseline_on_held_out_texts(spark):
    held_out_df = language_model_scores(spark, get_data_folder("sf0.001")).filter(
        "held_out"
    )
    assert held_out_df.selectExpr(
        "sum(score) > sum(base_score) AND max(score) < 0"
    ).first()[0]


@pytest.mark.parametrize("rows", [[], [(1, "never trained on"), (2, None)]])
def test_all_tokens_are_out_of_vocabulary_without_training_rows(spark, rows):
    scored_df = language_model.score_texts(
        make_corpus(spark, rows), lit(False), order=2
    )
    assert collect_sorted_tuples(
        scored_df, "doc_id", "n_known", "unigram_score", "score"
    ) == [(row[0], 0, 0, 0) for row in rows]
