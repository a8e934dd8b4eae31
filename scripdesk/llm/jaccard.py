"""A self-join on the Jaccard similarity of word n-grams, with Bayesian pruning of candidate pairs.

The method is BayesLSH-Lite (Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity
Search", 2012):

1. Texts with identical words are deduplicated into one node. Nodes that share a MinHash band are candidate pairs.
2. Each pair's MinHash values are compared in rounds. A pair is pruned as soon as the posterior probability that it
   meets the threshold falls below the tolerance.
3. The remaining pairs group the nodes into connected components. Only those nodes' texts are read again, and within
   each component the remaining pairs are verified against their full n-gram sets.

Pairs are never materialized outside a task. Tasks return only link counts and a spanning forest.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from scripdesk.functions.columns import alias_columns
from scripdesk.llm.arrays import (
    combine_hashes,
    dictionary_encode_words,
    flat,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_run_bounds,
    split_batches_by_size,
)
from scripdesk.llm.expressions import null_to_empty, row_key, row_as_struct
from scripdesk.llm.tiles import partition_into_tiles, iter_tile_pairs, rebatch_by_tile
from scripdesk.operators.components import connected_components, merge_roots
from scripdesk.operators.joins import lookup_join
from scripdesk.scratch import materialize, materialize_steps

SUB_BATCH_BYTES = 1 << 19
# Exact verification processes bitsets in chunks of about this many 64-bit words.
WORDS_PER_CHUNK = 1 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH search parameters.

    With the defaults, the false negative rate is about 1 in 100,000 for pairs exactly at the threshold, and far lower
    for more similar pairs. A lower threshold needs more bands or fewer rows. ``block_load`` only affects task size.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)
    bands: int = 32
    band_rows: int = 5
    hashes_per_look: int = 32
    tolerance: float = 1e-6
    block_load: int = 500_000

    @property
    def hashes(self) -> int:
        """The length of a MinHash signature."""
        return self.bands * self.band_rows

    def looks(self) -> list[tuple[slice, int]]:
        """Return each pruning round's signature slice and the minimum cumulative matches needed to keep a pair.

        Under a uniform prior, the posterior probability that m matches in n values come from a similarity of at
        least t equals the probability of at most m successes in n + 1 trials with success probability t.
        """
        prob, rounds = float(self.threshold), []
        for start, end in pairwise(
            [*range(0, self.hashes, self.hashes_per_look), self.hashes]
        ):
            terms = (
                math.comb(end + 1, m) * prob**m * (1 - prob) ** (end + 1 - m)
                for m in range(end)
            )
            rounds.append(
                (
                    slice(start, end),
                    sum(posterior < self.tolerance for posterior in accumulate(terms)),
                )
            )
        return rounds


def jaccard_join(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``n_links`` (the number of other similar rows) for each input row.

    A class is a connected component of the similarity graph. Its id is its lowest ``doc_id``, null only if all are
    null. Words are compared in lower case. A text shorter than a shingle forms a single shingle, so it only matches
    texts with identical words. Null, empty and blank texts match each other. Duplicate rows count as separate copies.
    """
    return _cluster_documents(documents, similarity).select(
        "doc_id", "class_id", "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per ``jaccard_join`` class, choosing one with the lowest ``doc_id``."""
    leader_flags = (
        _cluster_documents(documents, similarity)
        .where("n_links > 0")
        .select("row_key", "leads")
        .distinct()
    )
    flagged = lookup_join(
        documents.select(row_key("text"), row_as_struct()),
        materialize(leader_flags, "verdicts"),
        ["row_key"],
    )
    leaders = flagged.where("leads").dropDuplicates(["row_key"])
    return flagged.where("leads IS NULL").unionByName(leaders).select("row.*")


def _cluster_documents(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def assign_clusters() -> DataFrame:
        rows = documents.select(
            col("doc_id").cast("bigint"), row_key("text"), null_to_empty().alias("text")
        )
        schema = (
            "doc_id bigint, row_key string, digest binary, signature array<smallint>"
        )
        sketches = materialize(
            rows.mapInArrow(partial(_compute_sketches, similarity), schema), "sketches"
        )
        nodes = sketches.groupBy("digest").agg(
            *alias_columns(copies="count(*)", signature="any_value(signature)"),
            *alias_columns(
                first="min(struct(doc_id IS NULL AS unnamed, doc_id, row_key))"
            ),
        )
        nodes = materialize(
            nodes.withColumn("node", monotonically_increasing_id()), "nodes"
        )
        edges = _find_verified_edges(
            rows,
            nodes.join(_find_candidate_groups(nodes, similarity), "node"),
            similarity,
        )
        return lookup_join(
            sketches.drop("signature"), _build_clusters(nodes, edges), ["digest"]
        ).select(
            "doc_id",
            "row_key",
            *alias_columns(
                class_id="coalesce(leader.doc_id, doc_id)",
                n_links="coalesce(n_links, 0)",
            ),
            *alias_columns(leads="leader.row_key = row_key"),
        )

    return materialize_steps(documents.sparkSession, assign_clusters, "jaccard-classes")


def _find_candidate_groups(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the ``group`` of every ``node`` that is still in a candidate pair after pruning."""
    band_size = similarity.band_rows
    starts = range(1, similarity.hashes + 1, band_size)
    band_exprs = ", ".join(
        f"xxhash64({start}, slice(signature, {start}, {band_size}))" for start in starts
    )
    node_bands = nodes.selectExpr("node", f"explode(array({band_exprs})) AS `group`")
    shared_bands = materialize(
        node_bands.groupBy("group").count().where("count > 1").drop("count"),
        "shared-bands",
    )
    members = lookup_join(node_bands, shared_bands, ["group"], "left_semi").join(
        nodes.select("node", "copies", "signature"), "node"
    )
    # Signatures that match in a fraction t of their positions have a Jaccard similarity of t / (2 - t).
    min_similarity = similarity.threshold / (2 - similarity.threshold)
    tiles, core_edges = partition_into_tiles(
        materialize(members, "candidates"),
        "signature",
        min_similarity,
        similarity.block_load,
    )
    forest = tiles.mapInArrow(
        partial(_prune_candidates, similarity), "node bigint, parent bigint"
    )
    components = connected_components(forest.unionByName(core_edges.drop("links")))
    return components.selectExpr(
        "explode(array(node, component)) AS node", "component AS `group`"
    ).distinct()


def _find_verified_edges(
    rows: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``node`` to ``parent`` edges within each class. A node's ``links`` sum to its links to other nodes."""
    candidates = materialize(
        candidates.select("first.row_key", "group", "node", "copies", "signature"),
        "neighbours",
    )
    candidate_texts = lookup_join(
        rows.drop("doc_id"), candidates.select("row_key"), ["row_key"], "left_semi"
    )
    members = (
        candidate_texts.dropDuplicates(["row_key"])
        .join(candidates, "row_key")
        .drop("row_key")
    )
    schema = "`group` bigint, node bigint, copies bigint, signature array<smallint>, shingles array<bigint>"
    members = materialize(
        members.mapInArrow(partial(_build_shingle_sets, similarity), schema),
        "shingle-sets",
    )
    # Jaccard distance obeys the triangle inequality, so sets within half the allowed distance of one set are linked.
    tiles, core_edges = partition_into_tiles(
        members, "shingles", (1 + similarity.threshold) / 2, similarity.block_load
    )
    verified = tiles.mapInArrow(
        partial(_verify_candidates, similarity),
        "node bigint, parent bigint, links bigint",
    )
    return materialize(verified.unionByName(core_edges), "verified-links")


def _build_clusters(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """For each ``digest`` with links, return its link count and the first row of its class as ``leader``."""
    link_counts = edges.groupBy("node").agg(*alias_columns(links="sum(links)"))
    linked = nodes.join(link_counts, "node", "left").join(
        connected_components(edges.drop("links")), "node", "left"
    )
    cluster_columns = alias_columns(
        component="coalesce(component, node)", n_links="copies - 1 + coalesce(links, 0)"
    )
    linked = materialize(
        linked.select("digest", "first", *cluster_columns).where("n_links > 0"),
        "linked-nodes",
    )
    return lookup_join(
        linked,
        linked.groupBy("component").agg(*alias_columns(leader="min(first)")),
        ["component"],
    ).drop("first")


def _hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of shingle hashes and each text's offset into it. Short texts are padded to one shingle."""
    vocabulary, codes, lengths = dictionary_encode_words(pc.utf8_lower(texts))
    padded_lengths = np.maximum(lengths, shingle_size)
    offsets = lengths_to_offsets(padded_lengths)
    word_hashes = np.zeros(offsets[-1], dtype=np.uint64)
    word_hashes[concat_ranges(offsets[:-1], lengths)] = vocabulary[codes]
    shingles = word_hashes
    for shift in range(1, shingle_size):
        shingles = combine_hashes(shingles[:-1], word_hashes[shift:])
    return shingles[
        concat_ranges(offsets[:-1], padded_lengths - shingle_size + 1)
    ], lengths_to_offsets(padded_lengths - shingle_size + 1)


def _compute_sketches(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # An odd multiplier permutes the 32-bit integers. The low 16 bits of each minimum are enough for equality checks.
    multipliers = pd.util.hash_array(np.arange(1, similarity.hashes + 1)).astype(
        np.uint32
    ) | np.uint32(1)
    for batch in split_batches_by_size(batches, SUB_BATCH_BYTES):
        shingles, offsets = _hash_shingles(batch["text"], similarity.shingle_words)
        digests = [
            hashlib.blake2b(shingles[start:end], digest_size=16).digest()
            for start, end in pairwise(offsets)
        ]
        hashes32 = (shingles >> np.uint64(32)).astype(np.uint32)
        minhashes = np.column_stack(
            [
                np.minimum.reduceat(hashes32 * multiplier, offsets[:-1])
                for multiplier in multipliers
            ]
        )
        signatures = to_list_array(
            minhashes.astype(np.int16).ravel(), np.full(len(batch), similarity.hashes)
        )
        sketches = batch.append_column("digest", pa.array(digests)).append_column(
            "signature", signatures
        )
        yield sketches.drop_columns("text")


def _build_shingle_sets(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, SUB_BATCH_BYTES):
        shingles, offsets = _hash_shingles(batch["text"], similarity.shingle_words)
        shingle_sets = [
            pd.unique(shingles[start:end].view(np.int64))
            for start, end in pairwise(offsets)
        ]
        yield batch.drop_columns("text").append_column(
            "shingles", pa.array(shingle_sets)
        )


def _filter_candidate_pairs(
    tiles: pa.Table, rounds: list[tuple[slice, int]]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of the pairs in ``tiles`` that pass every pruning round."""
    signatures = flat(tiles["signature"]).reshape(len(tiles), -1)
    for left, right in iter_tile_pairs(tiles):
        matches = np.zeros(len(left), dtype=np.int64)
        for hash_slice, min_matches in rounds:
            matches += (
                signatures[left, hash_slice] == signatures[right, hash_slice]
            ).sum(axis=1)
            is_candidate = matches >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            matches = matches[is_candidate]
        yield left, right


def _prune_candidates(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rounds = similarity.looks()
    for tiles in rebatch_by_tile(batches):
        nodes, node_indices = np.unique(tiles["node"].to_numpy(), return_inverse=True)
        roots = np.arange(len(nodes))
        for left, right in _filter_candidate_pairs(tiles, rounds):
            roots = merge_roots(roots, node_indices[left], node_indices[right])
        yield pa.record_batch({"node": nodes, "parent": nodes[roots]}).filter(
            nodes != nodes[roots]
        )


def _verify_candidates(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rounds = similarity.looks()
    threshold = similarity.threshold
    for tiles in rebatch_by_tile(batches):
        nodes = tiles["node"].to_numpy()
        copies = tiles["copies"].to_numpy()
        parents = nodes.copy()
        link_counts = np.zeros(len(tiles), dtype=np.int64)
        for start, end in find_run_bounds(tiles["tile"].to_numpy()):
            tile = tiles.slice(start, end - start)
            roots = np.arange(end - start)
            sizes, bitsets = _build_bitsets(tile["shingles"])
            for left, right in _filter_candidate_pairs(tile, rounds):
                intersection = _intersection_sizes(bitsets, left, right)
                is_match = (
                    intersection * threshold.denominator
                    >= (sizes[left] + sizes[right] - intersection) * threshold.numerator
                )
                left, right = left[is_match], right[is_match]
                np.add.at(link_counts, start + left, copies[start + right])
                np.add.at(link_counts, start + right, copies[start + left])
                roots = merge_roots(roots, left, right)
            parents[start:end] = nodes[start + roots]
        yield pa.record_batch(
            {"node": nodes, "parent": parents, "links": link_counts}
        ).filter(link_counts > 0)


def _build_bitsets(shingle_sets: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's size and its bitset over the shingles that occur in at least two sets."""
    sizes = pc.list_value_length(shingle_sets).to_numpy().astype(np.int64)
    codes, _ = pd.factorize(flat(shingle_sets))
    is_shared = np.bincount(codes) > 1
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[is_shared[codes]]
    bit_indices = np.cumsum(is_shared)[codes[is_shared[codes]]]
    bitsets = np.zeros((len(sizes), is_shared.sum() // 64 + 1), dtype=np.int64)
    np.add.at(
        bitsets.ravel(),
        set_indices * bitsets.shape[1] + bit_indices // 64,
        1 << bit_indices % 64,
    )
    return sizes, bitsets.view(np.uint64)


def _intersection_sizes(
    bitsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    num_chunks = len(left) * bitsets.shape[1] // WORDS_PER_CHUNK + 1
    chunks = zip(np.array_split(left, num_chunks), np.array_split(right, num_chunks))
    return np.concatenate(
        [
            np.bitwise_count(bitsets[a] & bitsets[b]).sum(axis=1, dtype=np.int64)
            for a, b in chunks
        ]
    )
