"""Fuzzy matching to identify spelling variants of the same visitor's name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    asc,
    bit_xor,
    coalesce,
    col,
    desc,
    expr,
    first,
    lit,
    posexplode,
    split,
    struct,
    when,
    xxhash64,
)

from scripdesk.functions.columns import alias_columns
from scripdesk.functions.text import compact_key
from scripdesk.operators.components import with_component
from scripdesk.operators.joins import lookup_join
from scripdesk.operators.walkins.visits import with_visitor
from scripdesk.scratch import materialize
from scripdesk.session import get_shuffle_partitions


def cluster_names(visits: DataFrame) -> DataFrame:
    """Cluster names linked by chains of single-character edits. Label each cluster with its most frequent spelling."""
    counts = (
        with_visitor(visits)
        .groupBy("visitor")
        .agg(*alias_columns(visit_count="count(DISTINCT queue_no)"))
    )
    names = materialize(
        counts.withColumn("node", compact_key("visitor")), "visitor-names"
    )
    members = with_component(names, find_single_edit_edges(names, "visitor"))
    clusters = members.groupBy("component").agg(
        *alias_columns(
            cluster_name="min(struct(-visit_count, visitor)).visitor",
            cluster_visits="sum(visit_count)",
        )
    )
    return lookup_join(members, clusters, ["component"]).drop("node", "component")


def find_single_edit_edges(df: DataFrame, text_col: str) -> DataFrame:
    """Return edges between the ``node`` keys of distinct strings one insertion, deletion or substitution apart.

    The blocking keys are each full string and its single-character deletion variants. A full string is one edit from
    every other string in its block, as are two strings in a block with the same deletion position. Each such group
    is linked to one representative instead of pairwise, and the alphabet size bounds how many can share a position.
    """
    variant_window = Window.partitionBy("remainder").orderBy("place")
    full_string_node = first(expr("if(place = 0, node, NULL)")).over(variant_window)
    same_position_node = F.min("node").over(
        variant_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    return _hash_deletion_variants(df, text_col).select(
        "node", *alias_columns(partner=coalesce(full_string_node, same_position_node))
    )


def _hash_deletion_variants(df: DataFrame, text_col: str) -> DataFrame:
    """Compute a 128-bit hash of each string and each of its single-character deletion variants.

    ``place`` is the one-based position of the deleted character, or 0 for the full string. A string's hash is the
    XOR of its (position, character) hashes, so prefix and suffix XORs give every variant's hash without building
    the variant strings.
    """

    def build_hash64(seed: int) -> Column:
        def cumulative_xor(sort_order: Column, offset: int) -> Column:
            char_hash = when(
                col("letter") != "", xxhash64(lit(seed), col("at") - offset, "letter")
            )
            preceding_window = (
                Window.partitionBy("node")
                .orderBy(sort_order)
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            return coalesce(bit_xor(char_hash).over(preceding_window), lit(0))

        return cumulative_xor(asc("at"), 0).bitwiseXOR(cumulative_xor(desc("at"), 1))

    repartitioned = df.repartition(get_shuffle_partitions(df.sparkSession), "node")
    characters = repartitioned.select(
        "node", posexplode(array_append(split(text_col, ""), "")).alias("at", "letter")
    )
    variant_hash = struct(*alias_columns(high=build_hash64(0), low=build_hash64(1)))
    return characters.select(
        "node",
        *alias_columns(place="if(letter = '', 0, at + 1)", remainder=variant_hash),
    )
