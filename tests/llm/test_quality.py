from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace

from scripdesk.llm import quality
from scripdesk.llm.queries import quality_verdicts, read_corpus
from tests.llm.corpora import (
    assert_no_python_workers,
    make_corpus,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import (
    get_data_folder,
    get_executed_plan,
    sort_rows,
    collect_sorted_tuples,
)

# Synthetic low-quality texts, keyed by the rule each one must fail.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 49),
    "repeated_phrases": "buy it now " * 40,
    "repeated_lines": "\n".join(
        [generate_text(2, 60).replace("\n", " "), *["subscribe newsletter"] * 20]
    ),
    "many_symbols": " | ".join(split_words(generate_text(3, 80))),
    "few_letters": " ".join(str(number**3) for number in range(100)) + ".",
    "shouting": generate_text(4, 80).upper(),
    "broken_characters": generate_text(5, 80).replace("é", "�"),
}


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices("ab#  \n\t", k=rng.randrange(60))), None)
        for n in range(300)
    ] + make_edge_case_rows()
    metrics_df = quality.quality_ledger(make_corpus(spark, rows))
    actual = collect_sorted_tuples(
        metrics_df,
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert actual == sort_rows(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text, _ in rows
    )


def test_policies_and_ablations_use_precomputed_metrics(spark):
    metrics_df = quality.quality_ledger(
        make_corpus(
            spark, enumerate([*LOW_QUALITY_TEXTS.values(), generate_text(6, 50)])
        )
    )
    *low_quality_rows, clean_row = (
        quality.apply_policy(metrics_df).orderBy("doc_id").collect()
    )
    assert clean_row.kept and clean_row.failures == 0
    for rule, row in zip(LOW_QUALITY_TEXTS, low_quality_rows):
        assert not row.kept and rule in row.failed_rules.split(",")

    def count_passing(policy):
        return quality.apply_policy(metrics_df, policy).filter("kept").count()

    assert (
        count_passing(quality.BASIC_POLICY)
        > count_passing(quality.STANDARD_POLICY)
        == 1
    )
    for row in quality.ablate_rules(metrics_df).collect():
        assert row.failing_documents == sum(
            row.rule in document.failed_rules.split(",")
            for document in low_quality_rows
        )
        if row.rule in LOW_QUALITY_TEXTS:
            ablated_policy = replace(
                quality.STANDARD_POLICY,
                fatal=tuple(set(quality.STANDARD_POLICY.fatal) - {row.rule}),
            )
            assert row.rescued_documents == count_passing(ablated_policy) - 1


def test_policy_allows_at_most_one_minor_failure(spark):
    lines = [" ".join(split_words(generate_text(n, 10))) for n in range(10)]
    bullets = "\n".join(f"- {line}." for line in lines)
    truncated_bullets = "\n".join(f"- {line}..." for line in lines)
    assert collect_sorted_tuples(
        quality.filter_by_policy(
            make_corpus(spark, [(1, bullets), (2, truncated_bullets)])
        ),
        "doc_id",
    ) == [(1,)]


def test_filter_preserves_passing_rows_without_shuffle(spark):
    documents_df = make_corpus(spark, make_edge_case_rows())
    filtered_df = quality.filter_by_policy(documents_df)
    assert collect_sorted_tuples(filtered_df) == [
        row
        for row in collect_sorted_tuples(documents_df)
        if len(split_words(row[1])) >= 50
    ]
    assert_no_python_workers(get_executed_plan(filtered_df))
    assert "Exchange" not in get_executed_plan(filtered_df)


def test_empty_table(spark):
    metrics_df = quality.quality_ledger(make_corpus(spark, []))
    assert (
        quality.apply_policy(metrics_df).count()
        == quality.ablate_rules(metrics_df).count()
        == 0
    )


def test_verdicts_match_labels(spark):
    folder = get_data_folder("sf0.01")
    labeled_verdicts = (
        quality_verdicts(spark, folder)
        .join(read_corpus(spark, folder, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.kept == (row.quality == 1 and not row.base_failed)
        for row in labeled_verdicts
    )
