"""Suffix array over one shard of a host's pages. ``extraction`` aggregates the shard counts into host totals."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from scripdesk.llm.arrays import (
    combine_hashes,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from scripdesk.llm.page_tokens import ARTICLE, FURNITURE, PLAIN, Block, parse_page

# Sentinel key for the distinct page count. Region and substring counts are keyed by their hashes.
PAGE_COUNT_KEY = -1


@dataclass(frozen=True)
class BoilerplateConfig:
    """Thresholds for classifying repeated text as boilerplate.

    A block is dropped if at least the fraction ``covered`` of its words lies in substrings of ``tokens`` or more tags
    and words that occur on two distinct pages. In a region of mostly unique text they must occur on the fraction
    ``template`` of the pages, and in content marked up as an article also on at least ``article_pages`` pages. If
    ``trust_markup`` is false, only repetition is considered.
    """

    tokens: int = 8
    covered: float = 0.7
    template: float = 0.8
    article_pages: int = 5
    trust_markup: bool = True


def tokenize_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``html`` with the compressed ``tokens``, their uncompressed ``size`` and the ``blocks``.

    Each page ends with its digest as a sentinel token, so repeated substrings cannot span page boundaries.
    """

    def tokenize(html: bytes) -> tuple[bytes, int, bytes]:
        tokens, blocks = parse_page(html.decode(errors="replace"))
        token_bytes = "\n".join([*tokens, ""]).encode()
        block_bytes = np.array(blocks, dtype=np.uint32).tobytes()
        token_bytes += (
            hashlib.blake2b(token_bytes + block_bytes, digest_size=8)
            .hexdigest()
            .encode()
        )
        return (
            pa.compress(token_bytes, "zstd", asbytes=True),
            len(token_bytes),
            block_bytes,
        )

    for batch in filter(len, batches):
        rows = batch.drop_columns("html")
        parsed = zip(*(tokenize(html.as_py()) for html in batch["html"]))
        yield pa.record_batch(
            [*rows.columns, *map(pa.array, parsed)],
            [*rows.schema.names, "tokens", "size", "blocks"],
        )


def build_suffix_array(codes: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` tokens using prefix doubling, and return them with their interval ids.

    Suffixes with the same prefix form one interval and stay in text order. Sorting deeper is unnecessary, since a
    longer repeat is a run of repeats of this length.
    """
    ranks = pd.factorize(codes)[0]
    prefix_length = 1
    size = len(codes)
    while prefix_length < depth:
        step = min(prefix_length, depth - prefix_length)
        shifted_ranks = np.concatenate(
            [ranks[step:] + 1, np.zeros(min(step, size), dtype=np.int64)]
        )
        ranks = np.unique(ranks * (size + 1) + shifted_ranks, return_inverse=True)[1]
        prefix_length += step
    intervals, suffixes = np.divmod(np.sort(ranks * size + np.arange(size)), size)
    return suffixes, intervals


def count_pages_per_interval(
    codes: np.ndarray, page_sizes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the interval id of the suffix at each token, and the distinct page count of each interval."""
    suffixes, intervals = build_suffix_array(codes, depth)
    page_ids = np.repeat(np.arange(len(page_sizes)), page_sizes)[suffixes]
    is_new_page = (np.diff(intervals, prepend=-1) != 0) | (
        np.diff(page_ids, prepend=-1) != 0
    )
    token_intervals = np.empty_like(intervals)
    token_intervals[suffixes] = intervals
    return token_intervals, np.bincount(intervals[is_new_page])


class Shard:
    """One shard of a host's tokenized pages.

    ``host_counts`` holds the host-level ``total`` for each ``key`` where it differs from the shard's count. A null
    total requests the shard's count for that key.
    """

    def __init__(
        self, pages: pa.Table, host_counts: pa.Table | None, config: BoilerplateConfig
    ) -> None:
        self._repeats, self._notes = config, host_counts
        self._page_of, _ = pd.factorize(pages["tokens"].to_numpy())
        distinct_pages = pages.take(
            np.unique(self._page_of, return_index=True)[1]
        ).to_pylist()
        streams = [
            pa.decompress(page["tokens"], page["size"], "zstd", asbytes=True)
            for page in distinct_pages
        ]
        streams = pc.split_pattern(pa.array(streams, pa.string()), "\n")
        self._tokens = streams.flatten()
        self._page_sizes = streams.value_lengths().to_numpy()

        blocks = [
            np.frombuffer(page["blocks"], np.uint32).reshape(-1, len(Block._fields))
            for page in distinct_pages
        ]
        self._block_page = np.repeat(np.arange(len(blocks)), list(map(len, blocks)))
        block_starts, self._sizes, self._region, self._kind = (
            np.concatenate(blocks).astype(np.int64).T
        )
        self._kind = (
            self._kind if config.trust_markup else np.full_like(self._kind, PLAIN)
        )
        self._words = concat_ranges(
            lengths_to_offsets(self._page_sizes)[self._block_page] + block_starts,
            self._sizes,
        )

        # Include the block kind in each word's hash so that words only match within the same kind of block.
        encoded = self._tokens.dictionary_encode()
        hashes = pd.util.hash_array(
            encoded.dictionary.to_numpy(zero_copy_only=False), categorize=False
        )[encoded.indices]
        hashes[self._words] += np.repeat(self._kind, self._sizes).astype(np.uint64)
        self._interval_at, self._interval_pages = count_pages_per_interval(
            hashes, self._page_sizes, config.tokens
        )
        prefix_hashes = hashes
        for offset in range(1, config.tokens):
            prefix_hashes = combine_hashes(prefix_hashes, np.roll(hashes, -offset))
        self._interval_keys = np.empty(len(self._interval_pages), dtype=np.int64)
        self._interval_keys[self._interval_at] = prefix_hashes.view(np.int64)

    def first_counts(self) -> pa.Table:
        """Return the distinct page count, and the page count of each substring covering a word in a ``PLAIN`` block.

        Other substrings matter only if they reach the template threshold for the host, which implies that they reach
        it in some shard. These are emitted with a null ``amount``, which requests a count from every shard.
        """
        is_plain = np.zeros(len(self._tokens), dtype=bool)
        is_plain[self._words] = np.repeat(self._kind == PLAIN, self._sizes)
        covers_plain = np.zeros(len(self._interval_keys), dtype=bool)
        covers_plain[self._interval_at] = self._spread(is_plain[::-1])[::-1]
        should_emit = covers_plain | (
            self._interval_pages / len(self._page_sizes) >= self._repeats.template
        )
        counts = np.append(self._interval_pages[should_emit], len(self._page_sizes))
        counts = pa.array(counts, mask=np.append(~covers_plain[should_emit], False))
        return pa.table(
            {
                "key": np.append(self._interval_keys[should_emit], PAGE_COUNT_KEY),
                "amount": counts,
            }
        )

    def second_counts(self) -> pa.Table:
        """Return the requested counts, and each region's unique word count minus its repeated word count."""
        is_requested = np.isin(
            self._interval_keys,
            self._notes["key"].filter(self._notes["total"].is_null()),
        )
        regions, _, net_unique_words = self._regions(self._support())
        keys = np.append(self._interval_keys[is_requested], regions)
        counts = np.append(self._interval_pages[is_requested], net_unique_words)
        return pa.table({"key": keys, "amount": counts})

    def texts(self) -> pa.Array:
        """Return each page's text with boilerplate removed, one line per block."""
        config, support = self._repeats, self._support()
        regions, region_indices, net_unique_words = self._regions(support)
        (num_pages,) = self._host_totals(
            np.array([PAGE_COUNT_KEY]), np.array([len(self._page_sizes)])
        )
        template_pages = max(2, math.ceil(config.template * num_pages))
        min_support = np.select(
            [
                self._kind == FURNITURE,
                self._kind == ARTICLE,
                self._host_totals(regions, net_unique_words)[region_indices] > 0,
            ],
            [1, max(template_pages, config.article_pages), template_pages],
            default=2,
        )
        is_content = (
            self._covered_words(support, min_support) < config.covered * self._sizes
        )
        lines = pc.binary_join(
            to_list_array(self._tokens.take(self._words), self._sizes), " "
        ).filter(is_content)
        lines_per_page = np.bincount(
            self._block_page[is_content], minlength=len(self._page_sizes)
        )
        return pc.binary_join(to_list_array(lines, lines_per_page), "\n").take(
            self._page_of
        )

    def _support(self) -> np.ndarray:
        """Return, for each word, the maximum host-level page count of any substring that covers it."""
        page_counts = self._host_totals(self._interval_keys, self._interval_pages)
        return self._spread(page_counts[self._interval_at])[self._words]

    def _regions(
        self, support: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        regions, region_indices = np.unique(self._region, return_inverse=True)
        net_unique_words = self._sizes - 2 * self._covered_words(
            support, np.full(len(self._sizes), 2)
        )
        return (
            regions,
            region_indices,
            np.bincount(
                region_indices, net_unique_words * (self._kind == PLAIN)
            ).astype(np.int64),
        )

    def _covered_words(
        self, support: np.ndarray, min_support: np.ndarray
    ) -> np.ndarray:
        return np.add.reduceat(
            support >= np.repeat(min_support, self._sizes),
            lengths_to_offsets(self._sizes)[:-1],
            dtype=np.int64,
        )

    def _spread(self, values: np.ndarray) -> np.ndarray:
        """Return, for each token, the maximum value among the substrings that cover it (a trailing rolling maximum)."""
        rolling_max = values.copy()
        for lag in range(1, self._repeats.tokens):
            np.maximum(rolling_max[lag:], values[:-lag], out=rolling_max[lag:])
        return rolling_max

    def _host_totals(self, keys: np.ndarray, shard_counts: np.ndarray) -> np.ndarray:
        host_counts = self._notes.drop_null()
        return pc.coalesce(
            host_counts["total"].take(
                pc.index_in(keys, host_counts["key"].combine_chunks())
            ),
            shard_counts,
        ).to_numpy()
