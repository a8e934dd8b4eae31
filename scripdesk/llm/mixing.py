"""Mix sources to target weights using a tree of multivariate hypergeometric splits.

Each source's documents are concatenated in random order, once per epoch, and split into blocks of equal word
count. The source's target determines its block quota. The range of output shards is bisected recursively, and each
split divides the quotas by sampling one half's blocks without replacement. The per-shard source counts are therefore
distributed as in a global shuffle, and sum exactly to the quotas. Each shard then takes its own range of every
source's permuted blocks and shuffles their documents locally.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from scripdesk.functions.columns import alias_columns, evaluate_once
from scripdesk.llm.expressions import (
    nested_literal,
    let,
    row_key,
    with_shuffled_offsets,
    row_as_struct,
    word_count,
)
from scripdesk.operators.joins import lookup_join
from scripdesk.scratch import materialize
from scripdesk.session import get_shuffle_partitions

BLOCK_WORDS = 2048
# Materialize and repartition the tree's nodes after this many levels.
LEVELS_PER_PASS = 5
# Hypergeometric sampling considers outcomes within this many standard deviations; the tails are below rounding error.
MAX_STANDARD_DEVIATIONS = 9


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a data mix. Contains no document text.

    ``sized`` has one row per input row, with ``doc_id``, ``size`` and its source's ``source_size`` and ``target``.
    ``draws`` has one row each time a document is sampled, with its ``epoch``, ``shard`` and local sort key ``turn``.
    """

    sized: DataFrame
    draws: DataFrame
    shards: int

    def taken(self) -> DataFrame:
        """Return one row per input row, with its sampled word count (``taken``) and comma-separated ``shards``."""
        shards_by_row = self.draws.groupBy("row_no").agg(
            *alias_columns(shards="sort_array(collect_list(shard))")
        )
        totals = alias_columns(
            taken="size * coalesce(array_size(shards), 0)",
            shards="concat_ws(',', shards::ARRAY<STRING>)",
        )
        return self.sized.join(shards_by_row, "row_no", "left").select(
            "doc_id", "size", "source_size", "target", *totals
        )

    def gather(self, documents: DataFrame) -> DataFrame:
        """Return the sampled rows of the plan's input table with all columns, shuffled, in one partition per shard.

        Input rows with the same id, source and text are all represented by one of them.
        """
        deduplicated = documents.select(
            row_key("source", "text"), row_as_struct()
        ).dropDuplicates(["row_key"])
        sampled = self.draws.select("row_key", "shard", "turn").join(
            deduplicated, "row_key"
        )
        return (
            sampled.repartitionById(self.shards, "shard")
            .sortWithinPartitions("turn")
            .select("row.*")
        )


def weights_by_source(weights: Mapping[str, float], otherwise: float = 0.0) -> Column:
    """Look up weights by source name. Unlisted sources and the null source default to ``otherwise``."""
    return coalesce(
        nested_literal(weights, "map<string, double>")[col("source")], lit(otherwise)
    )


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to the sources in code point order, nulls last."""
    return nested_literal(weights, "array<double>")[col("source_no") % len(weights)]


def plan_mix(
    documents: DataFrame,
    weight: Column,
    scale: float = 1.0,
    max_epochs: float = 2.0,
    shards: int | None = None,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``scale`` times the corpus word count, allocated across ``source`` values by ``weight``.

    Each target is capped at ``max_epochs`` times its source's size; the excess is redistributed by weight.
    Documents are sampled whole, so a source misses its target by at most half a document, and no document repeats
    until its source is exhausted. Null is treated as a separate source. Texts without words are never sampled, and
    duplicate rows count as separate documents. The same input and seed give the same mix on any partitioning.
    ``shards`` defaults to the session's shuffle partition count and does not affect which documents are sampled.
    """
    if scale < 0 or max_epochs <= 0 or block_words < 1:
        raise ValueError(
            "The scale must not be negative, and the epochs and block size must be positive."
        )
    shards = shards or get_shuffle_partitions(documents.sparkSession)
    derived_columns = alias_columns(
        size=word_count(), lot=xxhash64("doc_id", "text", lit(seed))
    )
    sizes = documents.select(
        "doc_id",
        col("source").cast("string"),
        row_key("source", "text"),
        *derived_columns,
    )
    sizes = materialize(
        sizes.withColumn("row_no", monotonically_increasing_id()), "mix-sizes"
    )
    targets = materialize(
        compute_source_targets(sizes, weight, scale, max_epochs), "mix-targets"
    )
    with_targets = lookup_join(sizes, targets, ["source"], nulls_match=True)

    quotas = targets.select(
        "source_no", ceil(col("target") / block_words).alias("quota")
    )
    blocks = _assign_blocks_to_shards(split_quotas(quotas, shards, seed), seed)
    with_offsets = with_shuffled_offsets(
        with_targets.filter("size > 0"),
        ["source_no"],
        col("lot"),
        ["row_key"],
        col("size"),
        "start",
    )
    epoch_copies = with_offsets.withColumn(
        "epoch", explode(lit(list(range(math.ceil(max_epochs)))))
    )
    midpoint = expr("epoch * source_size + start + size / 2")
    sampled = epoch_copies.filter(midpoint < col("target")).withColumn(
        "block", floor(midpoint / block_words)
    )
    draws = sampled.join(blocks, ["source_no", "block"]).select(
        "row_no",
        "doc_id",
        "row_key",
        "source",
        "size",
        "epoch",
        "shard",
        *alias_columns(turn="xxhash64(lot, epoch, shard)"),
    )
    return MixPlan(with_targets, draws, shards)


def compute_source_targets(
    sizes: DataFrame, weight: Column, scale: float, max_epochs: float
) -> DataFrame:
    """Return one row per ``source``, with ``source_no`` in name order and ``source_size`` and ``target`` in words.

    Uses water-filling: sources reach their caps in order of cap-to-weight ratio. Capping any prefix of that order
    leaves a level of words per unit weight for the rest, and redistribution converges to the highest such level.
    """
    sources = sizes.groupBy("source").agg(*alias_columns(source_size="sum(size)"))
    sources = sources.withColumn(
        "source_no", row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    )
    sources = sources.withColumns(
        {
            "weight": greatest(weight, lit(0.0)),
            "ceiling": col("source_size") * float(max_epochs),
        }
    )
    cap_window = Window.orderBy(
        try_divide("ceiling", "weight").asc_nulls_last(), "source_no"
    )
    capped_words = F.sum("ceiling").over(cap_window) - col("ceiling")
    uncapped_weight = (
        F.sum("weight").over(Window.partitionBy())
        - F.sum("weight").over(cap_window)
        + col("weight")
    )
    budget = F.sum("source_size").over(Window.partitionBy()) * float(scale)
    levels = sources.withColumn(
        "level",
        when(col("weight") > 0, try_divide(budget - capped_words, uncapped_weight)),
    )
    words_per_weight = coalesce(F.max("level").over(Window.partitionBy()), lit(0.0))
    target = least("ceiling", words_per_weight * col("weight"))
    return levels.select("source", "source_no", "source_size", target.alias("target"))


def split_quotas(quotas: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Split each ``source_no``'s block ``quota`` across shards so that shard totals differ by at most one.

    Each output row assigns a ``shard`` ``count`` positions, starting at ``first``, in the source's block permutation.
    Each tree node is one row, with one entry per source that has blocks in the node.
    """
    source_ranges_sql = (
        "sort_array(collect_list(struct(source_no, 0L AS first, quota AS count)))"
    )
    nodes = quotas.filter("quota > 0").agg(
        *alias_columns(
            shard="0", width=f"{shards}", total="sum(quota)", urn=source_ranges_sql
        )
    )
    for level in range((shards - 1).bit_length()):
        if level and level % LEVELS_PER_PASS == 0:
            num_partitions = min(
                1 << (level - LEVELS_PER_PASS),
                get_shuffle_partitions(quotas.sparkSession),
            )
            nodes = materialize(nodes, "mix-tree").repartition(num_partitions)
        nodes = _bisect_shard_ranges(nodes, seed)
    return nodes.selectExpr("shard", "inline(urn)")


def _bisect_shard_ranges(nodes: DataFrame, seed: int) -> DataFrame:
    """Split each node (``width`` shards starting at ``shard``) in half, dropping halves with no blocks."""
    nodes = nodes.withColumn("left_width", expr("CAST(width DIV 2 AS INT)"))
    nodes = nodes.withColumn("left_total", expr("total * left_width DIV width"))

    def sample_source(state: Column, entry: Column) -> Column:
        random_key = xxhash64("shard", "width", entry["source_no"], lit(seed))

        def update_state(num_drawn: Column) -> Column:
            remaining = alias_columns(
                pool=state["pool"] - entry["count"], draws=state["draws"] - num_drawn
            )
            return struct(
                *remaining, array_append(state["drawn"], num_drawn).alias("drawn")
            )

        return let(
            sample_hypergeometric(
                entry["count"], state["pool"], state["draws"], random_key
            ),
            update_state,
        )

    initial_state = expr(
        "struct(total AS pool, left_total AS draws, array()::ARRAY<BIGINT> AS drawn)"
    )
    nodes = nodes.withColumn(
        "drawn", evaluate_once(aggregate("urn", initial_state, sample_source)["drawn"])
    )
    left = "zip_with(urn, drawn, (e, n) -> struct(e.source_no, e.first, n AS count))"
    right = "zip_with(urn, drawn, (e, n) -> struct(e.source_no, e.first + n AS first, e.count - n AS count))"
    children = nodes.selectExpr(
        f"""stack(2, shard, left_width, left_total, filter({left}, e -> e.count > 0),
                  shard + left_width, width - left_width, total - left_total, filter({right}, e -> e.count > 0)
            ) AS (shard, width, total, urn)"""
    )
    return children.filter("total > 0")


def sample_hypergeometric(
    successes: Column, population: Column, draws: Column, random_key: Column
) -> Column:
    """Sample the number of ``successes`` in ``draws`` from a non-empty ``population``, seeded by ``random_key``.

    Iterates over the outcomes, deriving each probability from the previous one, and selects one by weighted
    reservoir sampling. The number of steps is proportional to the standard deviation, and no factorials are needed.
    """
    success_rate = successes / population
    max_deviation = MAX_STANDARD_DEVIATIONS * (
        sqrt(draws * success_rate * (1 - success_rate) * (1 - draws / population)) + 1
    )
    lower_bound = greatest(
        floor(draws * success_rate - max_deviation),
        draws - (population - successes),
        lit(0),
    )
    upper_bound = least(ceil(draws * success_rate + max_deviation), successes, draws)

    def update_reservoir(state: Column, outcome: Column) -> Column:
        total_weight = state["seen"] + state["odds"]
        uniform = shiftrightunsigned(xxhash64(random_key, outcome), 11) / float(1 << 53)
        pmf_ratio = (
            (successes - outcome)
            / (outcome + 1)
            * (draws - outcome)
            / (population - successes - draws + outcome + 1)
        )
        selected = when(uniform * total_weight < state["odds"], outcome).otherwise(
            state["winner"]
        )
        return struct(
            *alias_columns(
                odds=state["odds"] * pmf_ratio, seen=total_weight, winner=selected
            )
        )

    initial_state = expr("struct(1D AS odds, 0D AS seen, 0L AS winner)")
    return aggregate(
        sequence(lower_bound, upper_bound), initial_state, update_reservoir
    )["winner"]


def _assign_blocks_to_shards(block_ranges: DataFrame, seed: int) -> DataFrame:
    """Assign every ``block`` of each source to a ``shard``."""
    positions = block_ranges.selectExpr(
        "source_no", "shard", "explode(sequence(first, first + count - 1)) AS place"
    )
    positions = materialize(positions, "mix-places")
    blocks = positions.select("source_no", col("place").alias("block"))
    shuffle_key = xxhash64("source_no", "block", lit(seed))
    permuted = with_shuffled_offsets(
        blocks, ["source_no"], shuffle_key, ["block"], lit(1), "place"
    )
    return permuted.join(positions, ["source_no", "place"]).drop("place")
