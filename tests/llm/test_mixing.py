from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from scripdesk.llm import mixing
from scripdesk.llm.queries import standard_mix
from tests.llm.corpora import (
    assert_no_python_workers,
    make_corpus,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import get_executed_plan, make_df, collect_sorted_tuples

SOURCES = ["a", "a", "a", "a", "B", "b", "é", None, "z", "z"]
ROWS = [(n, generate_text(n, 5 + n * 7 % 90), SOURCES[n % 10]) for n in range(400)]


def reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights, capped = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}, {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        targets = {
            name: remaining_budget * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        if not (
            newly_capped := {
                name: 2 * sizes[name]
                for name in targets
                if targets[name] > 2 * sizes[name]
            }
        ):
            return capped | targets
        capped |= newly_capped


def test_each_source_is_sampled_within_half_a_document_of_target(spark):
    documents_df = make_corpus(spark, [*ROWS, (400, None, "silent")])
    sampled_df = standard_mix(documents_df).taken()
    assert_no_python_workers(get_executed_plan(sampled_df))
    by_source = defaultdict(list)
    for row in (rows := sampled_df.collect()):
        assert row.taken in (0, row.size, 2 * row.size)
        by_source[SOURCES[row.doc_id % 10] if row.doc_id < 400 else "silent"].append(
            row
        )
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        source_rows = by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )

    repartitioned_mix = mixing.plan_mix(
        documents_df.repartition(3),
        mixing.round_robin_weights([3, 1, 2]),
        1.5,
        shards=3,
        block_words=16,
    )
    assert collect_sorted_tuples(
        repartitioned_mix.taken(), "doc_id", "taken"
    ) == sorted((row.doc_id, row.taken) for row in rows)


def test_gather_preserves_all_columns_and_handles_edge_case_rows(spark):
    documents_df = make_corpus(
        spark, [*make_edge_case_rows(), (1, "left out", "unweighted")]
    )
    mix = mixing.plan_mix(
        documents_df,
        mixing.weights_by_source({"unweighted": 0}, otherwise=1),
        scale=5,
        shards=2,
    )
    expected = [
        row
        for row in collect_sorted_tuples(documents_df)
        if split_words(row[1]) and row[0] != 1
        for _ in range(2)
    ]
    assert collect_sorted_tuples(mix.gather(documents_df)) == expected
    assert mix.taken().count() == documents_df.count()


def test_split_quotas_assigns_each_block_once_and_balances_shards(spark):
    quotas = {0: 5000, 1: 1, 2: 0, 3: 777}
    block_ranges = mixing.split_quotas(
        make_df(spark, "source_no int, quota bigint", quotas.items()), 37
    ).collect()
    block_indices = defaultdict(list)
    blocks_per_shard = Counter()
    for row in block_ranges:
        block_indices[row.source_no] += range(row["first"], row["first"] + row["count"])
        blocks_per_shard[row.shard] += row["count"]
    assert all(
        sorted(block_indices[source]) == list(range(quota))
        for source, quota in quotas.items()
    )
    assert sorted(blocks_per_shard) == list(range(37))
    assert max(blocks_per_shard.values()) - min(blocks_per_shard.values()) <= 1


@pytest.mark.parametrize(
    ("marked", "pool", "draws"), [(7, 20, 16), (400, 1000, 300), (5, 5, 2)]
)
def test_samples_follow_hypergeometric_distribution(spark, marked, pool, draws):
    sample_col = mixing.sample_hypergeometric(
        *(lit(n).cast("bigint") for n in (marked, pool, draws)), col("id")
    )
    observed = dict(spark.range(5000).groupBy(sample_col).count().collect())
    for outcome in range(draws + 1):
        prob = (
            math.comb(marked, outcome)
            * math.comb(pool - marked, draws - outcome)
            / math.comb(pool, draws)
        )
        assert abs(observed.get(outcome, 0) - 5000 * prob) <= 4 * math.sqrt(
            5000 * prob
        ) + 2 * (prob > 0)


def test_empty_table(spark):
    mix = standard_mix(make_corpus(spark, []))
    assert mix.taken().count() == mix.gather(make_corpus(spark, [])).count() == 0
