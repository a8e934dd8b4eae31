"""Pairwise comparison within groups, using bounded-size tasks and without materializing a row per pair.

Oversized groups are split into blocks, and each tile compares two blocks. Members similar to the group's consensus
set form its core and are never compared with each other, so a large group of near duplicates costs
O(size * outliers). A group without a core has quadratic cost, distributed across many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    ceil,
    col,
    collect_list,
    expr,
    flatten,
    lit,
    size,
    sort_array,
    when,
)

from scripdesk.functions.columns import alias_columns, evaluate_once
from scripdesk.llm.arrays import concat_ranges, chunk_bounds_by_size
from scripdesk.operators.joins import lookup_join
from scripdesk.scratch import materialize
from scripdesk.session import get_shuffle_partitions

# Fixed overhead added to each member's item count. Limits the rows per block and therefore the pairs per tile.
MEMBER_LOAD = 500
PAIRS_PER_BATCH = 100_000
# Approximate number of members sampled for an oversized group's consensus. Affects performance only, not results.
CONSENSUS_SAMPLE_SIZE = 15
# A member's side in a tile: ALONE when a block is compared with itself, otherwise LEFT or RIGHT.
ALONE, LEFT, RIGHT = range(3)


def partition_into_tiles(
    members: DataFrame, items_col: str, min_similarity: Fraction, block_load: int
) -> tuple[DataFrame, DataFrame]:
    """Assign materialized rows of ``group``, ``node``, ``copies`` and the array column ``items_col`` to tiles.

    Returns the rows partitioned by ``tile`` and sorted by ``tile`` and ``side``, and the core members. An oversized
    group's consensus is the set of items shared by most members. Core members have a Jaccard similarity to it of at
    least ``min_similarity``. Each gets the smallest core node as ``parent`` and the other core members' total copies
    as ``links``. Every pair in a group with at least one non-core member appears in exactly one tile.
    """
    load = size(items_col) + MEMBER_LOAD
    group_sizes = members.groupBy("group").agg(
        *alias_columns(members="count(*)", load=F.sum(load))
    )
    oversized_groups = materialize(
        group_sizes.filter(col("load") > block_load).drop("load"), "crowded-groups"
    )
    members_to_split = materialize(
        _flag_core_members(
            lookup_join(members, oversized_groups, ["group"], "inner"),
            items_col,
            min_similarity,
        ),
        "crowd",
    )

    def count_blocks(condition: str) -> Column:
        return ceil(F.sum(when(expr(condition), load).otherwise(0)) / block_load)

    block_layout = members_to_split.groupBy("group").agg(
        *alias_columns(
            loose_blocks=count_blocks("NOT core"), core_blocks=count_blocks("core")
        ),
        *alias_columns(
            parent="min(node) FILTER (WHERE core)",
            core_copies="sum(copies) FILTER (WHERE core)",
        ),
    )
    members_to_split = lookup_join(
        members_to_split, materialize(block_layout, "crowd-layout"), ["group"], "inner"
    )
    replicated = members_to_split.filter("loose_blocks > 0").selectExpr(
        "*",
        "if(core, loose_blocks + pmod(hash(node), core_blocks), pmod(hash(node), loose_blocks)) AS block",
        "explode(sequence(0, loose_blocks + if(core, 0, core_blocks) - 1)) AS other",
    )
    side_expr = f"CASE WHEN block = other THEN {ALONE} WHEN block < other THEN {LEFT} ELSE {RIGHT} END"
    tile_expr = "xxhash64(`group`, least(block, other), greatest(block, other))"
    split_rows = replicated.select(
        *members.columns, *alias_columns(tile=tile_expr, side=side_expr)
    )
    unsplit_rows = lookup_join(
        members, oversized_groups, ["group"], "left_anti"
    ).select("*", *alias_columns(tile="`group`", side=lit(ALONE)))
    partitioned = (
        unsplit_rows.unionByName(split_rows)
        .drop("group")
        .repartition(get_shuffle_partitions(members.sparkSession), "tile")
    )
    core_members = members_to_split.filter("core").select(
        "node", "parent", *alias_columns(links="core_copies - copies")
    )
    return partitioned.sortWithinPartitions("tile", "side"), core_members


def rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup a partition's Arrow batches so that no tile spans multiple batches."""
    buffered = []
    for batch in batches:
        table = pa.concat_tables([*buffered, pa.table(batch)])
        tiles = table["tile"].to_numpy()
        if last_tile_start := np.searchsorted(tiles, tiles[-1]):
            yield table.slice(0, last_tile_start)
        buffered = [table.slice(last_tile_start)]
    yield from buffered


def iter_tile_pairs(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index pairs to compare in bounded batches. ``table`` must contain only complete tiles."""
    tiles = table["tile"].to_numpy()
    sides = table["side"].to_numpy()
    row_indices = np.arange(len(tiles))
    tile_end = np.searchsorted(tiles, tiles, side="right")
    first_right = np.searchsorted(3 * tile_end + sides, 3 * tile_end + RIGHT)
    pair_start = np.select(
        [sides == ALONE, sides == LEFT], [row_indices + 1, first_right], tile_end
    )
    pair_counts = tile_end - pair_start
    for low, high in chunk_bounds_by_size(pair_counts, PAIRS_PER_BATCH):
        yield np.repeat(row_indices[low:high], pair_counts[low:high]), concat_ranges(
            pair_start[low:high], pair_counts[low:high]
        )


def _flag_core_members(
    members: DataFrame, items_col: str, min_similarity: Fraction
) -> DataFrame:
    sample = members.filter(f"pmod(xxhash64(node), members) < {CONSENSUS_SAMPLE_SIZE}")
    sampled_items = sample.groupBy("group").agg(
        *alias_columns(
            half="int(count(*) DIV 2)", held=flatten(collect_list(items_col))
        )
    )
    # In the sorted array, a majority item also appears at an offset of half the sample size.
    majority_items = expr(
        "array_distinct(filter(held, (item, at) -> item = get(held, at + half)))"
    )
    consensus = sampled_items.withColumn(
        "held", evaluate_once(sort_array("held"))
    ).select("group", majority_items.alias("consensus"))
    intersection_size = array_size(array_intersect(items_col, "consensus")).cast(
        "bigint"
    )
    total_size = (array_size(items_col) + array_size("consensus")).cast("bigint")
    is_core = (
        intersection_size * (min_similarity.denominator + min_similarity.numerator)
        >= total_size * min_similarity.numerator
    )
    return (
        lookup_join(members, consensus, ["group"])
        .withColumn("core", is_core.eqNullSafe(True))
        .drop("members", "consensus")
    )
