from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import desc, expr, spark_partition_id

from scripdesk.functions.columns import alias_columns
from scripdesk.operators import components
from scripdesk.operators.intake.exports import CALL_REPORT
from scripdesk.operators.joins import (
    BROADCAST_SETTING,
    hot_keys,
    estimate_input_bytes,
    lookup_join,
    lookup_join_where,
)
from scripdesk.operators.next_event import find_next_events
from scripdesk.operators.ordering import (
    get_latest_per_key,
    get_most_frequent,
    filter_new_or_updated,
    with_row_index,
    paginate_rows,
    with_range_block,
)
from scripdesk.operators.shaping import COPIES_PER_CHUNK, repeat_rows, rollup_with_total
from scripdesk.operators.walkins.visitors import find_single_edit_edges
from scripdesk.session import temporary_settings
from scripdesk.sources import decoding
from scripdesk.sources.csv_files import decode_csv
from tests.support import get_executed_plan, make_df, sort_rows, collect_sorted_tuples


@pytest.fixture
def skewed(spark):
    """Return 9,000 skewed rows: a third have key 0, and a tenth of the rest have a null key."""
    return spark.range(0, 9000, numPartitions=6).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 10 > 0 THEN id END AS key"
    )


@pytest.fixture
def partners(spark):
    return spark.range(0, 9000, 2).selectExpr("nullif(id, 2) AS key", "-id AS value")


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skewed_lookup_join_matches_standard_join(
    skewed, partners, without_broadcasts, how, nulls_match
):
    condition = expr("key <=> other" if nulls_match else "key = other")
    expected_df = skewed.join(
        partners.withColumnRenamed("key", "other"), condition, how
    ).drop("other")
    assert collect_sorted_tuples(
        lookup_join(skewed, partners, ["key"], how, nulls_match=nulls_match)
    ) == collect_sorted_tuples(expected_df)


def test_lookup_join_distributes_hot_keys_across_partitions(
    skewed, partners, without_broadcasts
):
    assert collect_sorted_tuples(hot_keys(skewed, ["key"])) == [(None,), (0,)]
    partition_sizes = Counter(
        partition_id
        for partition_id, _ in collect_sorted_tuples(
            lookup_join(skewed, partners, ["key"]).select(spark_partition_id(), "value")
        )
    )
    assert max(partition_sizes.values()) < 1000


def test_lookup_join_where_does_not_shuffle_rows_failing_predicate(
    skewed, partners, without_broadcasts
):
    joined_df = lookup_join_where(skewed, expr("id < 1000"), partners, ["key"])
    rows = collect_sorted_tuples(joined_df.select("id", "value", spark_partition_id()))
    expected_df = skewed.join(partners, "key", "left").selectExpr(
        "id", "if(id < 1000, value, NULL)"
    )
    assert [row[:2] for row in rows] == collect_sorted_tuples(expected_df)
    assert all(
        partition_id == row_id // 1500
        for row_id, _, partition_id in rows
        if row_id >= 1000
    )


def test_lookup_join_broadcasts_small_aggregate_of_large_input(spark, skewed):
    aggregated_df = spark.range(100_000).groupBy(*alias_columns(key="id % 5")).count()
    with temporary_settings(spark, {BROADCAST_SETTING: "20000"}):
        plan = get_executed_plan(lookup_join(skewed, aggregated_df, ["key"]))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_row_index_is_contiguous_across_blocks(spark):
    ids = [-(2**63), 2**63 - 1, *random.Random(1).sample(range(-100_000, 100_000), 500)]
    df = make_df(spark, "site INT, id BIGINT", [(row_id % 3, row_id) for row_id in ids])
    expected = [
        (site, row_id, row_index)
        for site in range(3)
        for row_index, row_id in enumerate(sorted(i for i in ids if i % 3 == site))
    ]
    assert (
        collect_sorted_tuples(with_row_index(df, ["site"], "id", "place")) == expected
    )


def test_pagination_has_no_overlaps_or_gaps(spark):
    df = spark.range(0, 23, numPartitions=4)
    pages = [
        collect_sorted_tuples(paginate_rows(df, [desc("id")], page, 10))
        for page in range(4)
    ]
    assert [len(page) for page in pages] == [10, 10, 3, 0]
    assert [row for page in pages for row in page] == [
        (row_index, 22 - row_index) for row_index in range(23)
    ]
    assert "TakeOrderedAndProject" in get_executed_plan(
        paginate_rows(df, [desc("id")], 1, 10)
    )
    with pytest.raises(ValueError, match="page"):
        paginate_rows(df, ["id"], -1, 10)


def test_most_frequent_breaks_ties_by_lowest_value(spark):
    df = make_df(
        spark,
        "value STRING",
        [(value,) for value in ["c", "b", "a", "c", None, None, None]],
    )
    assert collect_sorted_tuples(get_most_frequent(df, "value", 2, "n")) == [
        ("a", 1, 2),
        ("c", 2, 1),
    ]


def test_latest_per_key_prefers_non_null_versions(spark):
    df = make_df(
        spark,
        "key INT, version INT, value STRING",
        [(1, None, "x"), (1, 0, None), (2, None, "y")],
    )
    assert collect_sorted_tuples(
        get_latest_per_key(df, ["key"], ["version"], *alias_columns(n="count(*)"))
    ) == [
        (1, 0, None, 2),
        (2, None, "y", 1),
    ]


def test_filter_new_or_updated_keeps_only_new_keys_and_later_versions(spark):
    existing_df = make_df(
        spark, "key INT, version INT", [(1, 5), (2, 5), (3, 5), (4, None)]
    )
    incoming_df = make_df(
        spark, "key INT, version INT", [(1, 4), (2, 5), (3, 6), (4, 0), (5, None)]
    )
    assert collect_sorted_tuples(
        filter_new_or_updated(existing_df, incoming_df, ["key"], ["version"])
    ) == [(3, 6), (4, 0), (5, None)]


def test_repeat_rows_distributes_large_counts_across_partitions(
    spark, without_broadcasts
):
    counts = {"one": 1, "piece": COPIES_PER_CHUNK, "many": 8 * COPIES_PER_CHUNK + 1}
    repeated_df = repeat_rows(
        make_df(spark, "name STRING, times BIGINT", counts.items()), "times"
    )
    rows = collect_sorted_tuples(repeated_df.select("name", spark_partition_id()))
    assert Counter(name for name, _ in rows) == counts
    assert len({partition_id for name, partition_id in rows if name == "many"}) > 4


def test_rollup_always_includes_grand_total_distinct_from_null_keys(spark):
    df = make_df(spark, "key INT, value INT", [(None, 1), (7, 2)])
    rollup_args = (["key"], ["key", "total"], *alias_columns(total="sum(value)"))
    assert collect_sorted_tuples(rollup_with_total(df, *rollup_args)) == [
        ("key", None, 1),
        ("key", 7, 2),
        ("total", None, 3),
    ]
    assert collect_sorted_tuples(
        rollup_with_total(df.filter("value > 9"), *rollup_args)
    ) == [("total", None, None)]


def test_find_next_events_matches_brute_force_search(spark):
    rng = random.Random(2)
    rows = [
        (
            rng.choice("aab"),
            rng.randrange(-300, 300),
            rng.choice([None, None, event_id]),
        )
        for event_id in range(400)
    ]
    expected = set()
    for key, second, _ in rows:
        candidates = [
            (event_second - second, event_id)
            for event_key, event_second, event_id in rows
            if event_key == key
            and event_id is not None
            and 0 < event_second - second <= 10
        ]
        expected.update(
            (key, second, event_id, delay) for delay, event_id in sorted(candidates)[:1]
        )
    timeline_df = make_df(spark, "key STRING, second BIGINT, event_id BIGINT", rows)
    assert collect_sorted_tuples(
        find_next_events(timeline_df, ["key"], 10)
    ) == sort_rows(expected)


def test_connected_components_handles_long_chain_star_and_isolated_pair(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "EDGES_PER_MERGE", 50)
    chain = random.Random(3).sample(range(1000), 1000)
    edges = [
        *zip(chain, chain[1:]),
        *((2999, leaf) for leaf in range(2000, 2500)),
        (5001, 5000),
        (5000, 5001),
        (7, 7),
    ]
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "25",
    }
    with temporary_settings(spark, settings):
        component_by_node = dict(
            collect_sorted_tuples(
                components.connected_components(
                    make_df(spark, "a BIGINT, b BIGINT", edges)
                )
            )
        )
    assert component_by_node == {
        **dict.fromkeys(range(1, 1000), 0),
        **dict.fromkeys([*range(2001, 2500), 2999], 2000),
        5001: 5000,
    }


def test_estimate_input_bytes_counts_each_distinct_input_once(spark, tmp_path):
    for name in "ab":
        spark.range(100, numPartitions=1).write.parquet(str(tmp_path / name))
    first_df, duplicate_df, other_df = (
        spark.read.parquet(str(tmp_path / name)) for name in "aab"
    )
    assert estimate_input_bytes(
        first_df.union(other_df).union(duplicate_df)
    ) == 2 * estimate_input_bytes(first_df)


def test_more_shuffle_partitions_lower_hot_key_threshold(spark):
    df = spark.range(0, 10_000, numPartitions=1).selectExpr("if(id < 90, 0, id) AS key")
    assert hot_keys(df, ["key"]).isEmpty()
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "1000"}):
        assert collect_sorted_tuples(hot_keys(df, ["key"])) == [(0,)]


def test_range_blocks_are_balanced_for_unevenly_spaced_ids(spark):
    df = spark.range(6400).selectExpr("if(id < 3200, id, shiftleft(id, 40)) AS id")
    block_sizes = [
        size
        for _, size in with_range_block(df, "id", "block")
        .groupBy("block")
        .count()
        .collect()
    ]
    assert len(block_sizes) <= 64 and max(block_sizes) <= 200


def test_single_edit_edges_handle_long_empty_and_unicode_strings(spark):
    long_text = "".join(random.Random(0).choices("abcdé😀", k=100_000))
    groups = [
        [
            long_text,
            long_text[:500] + "x" + long_text[501:],
            long_text[:-1],
            "y" + long_text,
        ],
        ["xx" + long_text[2:]],
        ["a😀b", "ab", "a😁b"],
        ["ba"],
        ["", "z"],
    ]
    rows = [
        (f"{group_id}-{index}", text)
        for group_id, group in enumerate(groups)
        for index, text in enumerate(group)
    ]
    texts_df = make_df(spark, "node STRING, text STRING", rows)
    components_df = components.with_component(
        texts_df.select("node"), find_single_edit_edges(texts_df, "text")
    )
    assert collect_sorted_tuples(components_df, "node", "component") == [
        (node, f"{node[0]}-0") for node, _ in rows
    ]


def test_decode_csv_repartitions_only_when_scan_parallelism_is_low(spark, monkeypatch):
    files_df = make_df(
        spark, "file_no INT, content BINARY", [(1, b"Call Time\n1\n"), (2, None)]
    )
    shuffled_df = decode_csv(files_df, CALL_REPORT)
    monkeypatch.setattr(decoding, "SPLIT_BYTES", 1)
    unshuffled_df = decode_csv(files_df, CALL_REPORT)
    assert "Exchange" in get_executed_plan(
        shuffled_df
    ) and "Exchange" not in get_executed_plan(unshuffled_df)
    assert collect_sorted_tuples(unshuffled_df) == collect_sorted_tuples(shuffled_df)
