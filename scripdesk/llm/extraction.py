"""Main-content extraction from web pages using per-host suffix arrays.

A host's token streams are concatenated and their suffixes sorted, making all occurrences of a long repeated substring
adjacent. Text covered by substrings that recur across distinct pages is removed as boilerplate, and unique spans are
kept. Articles also quote and copy each other, so text in a host's article region is removed only if it recurs on
nearly all pages. Content marked up as a menu, ad or comment is removed whether or not it repeats.

Large hosts are split into shards, each with its own suffix array. Shards exchange counts twice, so every decision
uses all of the host's pages and the result does not depend on the sharding. Pages are parsed and shuffled once, and
all three passes reuse the shuffle output.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, expr, length, lower, regexp_extract, xxhash64

from scripdesk.functions.columns import alias_columns
from scripdesk.llm.expressions import null_to_empty
from scripdesk.llm.page_suffixes import BoilerplateConfig, Shard, tokenize_pages
from scripdesk.operators.joins import lookup_join
from scripdesk.session import get_shuffle_partitions

HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)"
SHARD_BYTES = 2 << 20
# Per-page overhead added to the HTML size, which bounds the number of rows per shard.
PAGE_BYTES = 256

SHARD_KEY = ("host", "shard")
COUNTS_SCHEMA = "key bigint, amount bigint, host bigint, shard bigint, shards bigint"


def extract_text(
    pages: DataFrame,
    config: BoilerplateConfig = BoilerplateConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Extract the main text from ``html``, returning ``page_id``, ``url`` and ``text`` for each input row.

    Each retained block is one line of ``text``. Null or empty pages produce empty text. Pages without a URL are
    grouped as one host. Pages with identical tokens are counted once, so duplicate pages or rows never cause content
    to be removed as boilerplate. Other columns are ignored.
    """

    def count_first_pass(shard_pages: pa.Table) -> pa.Table:
        return _build_shard_counts(
            shard_pages, lambda: Shard(shard_pages, None, config).first_counts()
        )

    def count_second_pass(shard_pages: pa.Table, totals: pa.Table) -> pa.Table:
        return _build_shard_counts(
            shard_pages, lambda: Shard(shard_pages, totals, config).second_counts()
        )

    def extract_shard_text(shard_pages: pa.Table, totals: pa.Table) -> pa.Table:
        page_texts = (
            Shard(shard_pages, totals, config).texts()
            if len(shard_pages)
            else pa.array([], pa.string())
        )
        return shard_pages.select(["page_id", "url"]).append_column("text", page_texts)

    shards = _shard_pages(pages, shard_bytes).groupBy(*SHARD_KEY)
    first_totals = _distribute_host_totals(
        shards.applyInArrow(count_first_pass, COUNTS_SCHEMA)
    )
    second_totals = _distribute_host_totals(
        shards.cogroup(first_totals.groupBy("to_host", "to_shard")).applyInArrow(
            count_second_pass, COUNTS_SCHEMA
        )
    )
    shards_with_totals = shards.cogroup(
        first_totals.unionByName(second_totals).groupBy("to_host", "to_shard")
    )
    return shards_with_totals.applyInArrow(
        extract_shard_text, "page_id bigint, url string, text string"
    )


def _shard_pages(pages: DataFrame, shard_bytes: int) -> DataFrame:
    """Tokenize pages and shard each host by content hash so that duplicates are co-located."""
    host = xxhash64(lower(regexp_extract(null_to_empty("url"), HOST_PATTERN, 1)))
    html = null_to_empty("html").cast("binary")
    keyed_pages = pages.select(
        *alias_columns(
            page_id="bigint(page_id)", url="string(url)", host=host, html=html
        )
    )
    num_shards = ceil(F.sum(length("html") + PAGE_BYTES) / shard_bytes)
    large_hosts = (
        keyed_pages.groupBy("host").agg(num_shards.alias("shards")).filter("shards > 1")
    )
    schema = "page_id bigint, url string, host bigint, shards bigint, tokens binary, size bigint, blocks binary"
    tokenized = (
        lookup_join(keyed_pages, large_hosts, ["host"])
        .fillna({"shards": 1})
        .mapInArrow(tokenize_pages, schema)
    )
    sharded = tokenized.withColumn("shard", expr("pmod(xxhash64(tokens), shards)"))
    return sharded.repartition(get_shuffle_partitions(pages.sparkSession), *SHARD_KEY)


def _build_shard_counts(
    shard_pages: pa.Table, compute_counts: Callable[[], pa.Table]
) -> pa.Table:
    """Return a shard's counts tagged with its shard key. Single-shard hosts need no exchange and return no rows."""
    empty_array = pa.array([], pa.int64())
    is_split = len(shard_pages) and shard_pages["shards"][0].as_py() > 1
    counts = (
        compute_counts()
        if is_split
        else pa.table({"key": empty_array, "amount": empty_array})
    )
    for name in (*SHARD_KEY, "shards"):
        counts = counts.append_column(
            name,
            pa.repeat(shard_pages[name][0], len(counts)) if is_split else empty_array,
        )
    return counts


def _distribute_host_totals(counts: DataFrame) -> DataFrame:
    """Route each host total to the shards with a partial count, and keys with a null total to all the host's shards."""
    key_window = Window.partitionBy("host", "key")
    totals = counts.withColumns(
        {
            "total": F.sum("amount").over(key_window),
            "first": F.min("shard").over(key_window),
        }
    )
    target_shards = """explode(CASE WHEN total <> amount THEN array(shard)
                                 WHEN total IS NULL AND shard = first THEN sequence(0, shards - 1) END)"""
    return totals.select(
        "key", "total", *alias_columns(to_host="host", to_shard=target_shards)
    )
