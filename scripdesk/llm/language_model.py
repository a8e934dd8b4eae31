"""An n-gram language model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability interpolates a uniform distribution with the maximum-likelihood estimates of every order. The
mixture weights depend on the frequency of its longest known context. They are learned by expectation-maximisation on
leave-one-out counts: each training text in turn is subtracted from the counts and predicted from all the others.

The count table is as large as the corpus, so it is never collected or broadcast. The corpus is stored in chunks. For
one order at a time, each chunk sends its distinct n-grams, as 64-bit hashes, to their hash buckets, and each bucket
replies with the global counts. A frequent n-gram is therefore shuffled once per chunk rather than once per occurrence.
Buckets that are still skewed are salted across relays, which pre-aggregate the chunks' requests.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from scripdesk.functions.columns import alias_columns
from scripdesk.llm.arrays import (
    to_binary_array,
    combine_hashes,
    dictionary_encode_words,
    flat,
    from_binary_array,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    split_batches_by_size,
)
from scripdesk.llm.expressions import null_to_empty
from scripdesk.operators.joins import lookup_join
from scripdesk.scratch import materialize, materialize_steps
from scripdesk.session import get_shuffle_partitions

ORDER = 3
MAX_ORDER = 6
CHUNK_BYTES = 1 << 21
BUCKET_TOKENS = 500_000
# Most counts are small, so each is encoded as one byte. This sentinel means the count is the next value in ``large``.
COUNT_OVERFLOW_MARKER = 255
MESSAGE_SCHEMA = "bucket bigint, chunk bigint, counts binary, large array<bigint>"
REQUEST = f"{MESSAGE_SCHEMA}, keys binary"
REPLY = f"{MESSAGE_SCHEMA}, seen bigint"
NO_RELAY = -1
# For fitting, estimates are quantized to 256 log-scale levels, this many per halving. The last level represents zero.
LEVELS_PER_HALVING = 2
ZERO_LEVEL = 255
FREQUENCY_BUCKETS = 64
MAX_ITERATIONS = 200


@dataclass(frozen=True)
class Totals:
    """The model's order and the counts of training texts, tokens and distinct tokens."""

    order: int
    texts: int
    tokens: int
    vocabulary: int


@dataclass(frozen=True)
class CountedCorpus:
    """The materialized chunks of a corpus and the training counts of each chunk's n-grams."""

    chunks: DataFrame
    replies: DataFrame
    totals: Totals


class _Chunk:
    """The decoded tokens of a stored chunk: each text's word hashes followed by an end-of-text token."""

    END, START = np.uint64(1), np.uint64(2)

    def __init__(self, rows: pa.Table | pa.RecordBatch, row_index: int = 0) -> None:
        self.ids = rows["ids"][row_index].values
        self.trains, self.lengths = (
            np.asarray(rows[name][row_index].values) for name in ("trains", "lengths")
        )
        self.starts = lengths_to_offsets(self.lengths)[:-1]
        self.text_no = np.repeat(np.arange(len(self.lengths)), self.lengths)
        word_positions = concat_ranges(self.starts, self.lengths - 1)
        byte_planes = np.frombuffer(
            pa.decompress(
                rows["codes"][row_index].as_buffer(), 4 * len(word_positions), "zstd"
            ),
            np.uint8,
        )
        codes = byte_planes.reshape(4, -1).T.ravel().view(np.int32)
        self.tokens = np.full(len(self.text_no), self.END)
        self.tokens[word_positions] = np.frombuffer(
            rows["vocabulary"][row_index].as_py(), np.uint64
        )[codes]

    def ngrams(self, order: int) -> np.ndarray:
        """Return the hash of the n-gram that ends at each token."""
        keys = previous_tokens = self.tokens
        for _ in range(1, order):
            previous_tokens = self.shifted(previous_tokens, self.START)
            keys = combine_hashes(keys, previous_tokens)
        return keys

    def shifted(self, values: np.ndarray, fill_value: ArrayLike) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` at the start of each text."""
        values = np.roll(values, 1)
        values[self.starts] = fill_value
        return values


def score_texts(
    documents: DataFrame, is_training: Column, order: int = ORDER
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score every row.

    Tokens are the ASCII-lowercased words plus one end-of-text token, which is the only token of a null or empty text.
    The result has ``doc_id``, ``trains``, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``, and two log10
    probabilities of the text: ``unigram_score`` with add-one smoothing, and the model's ``score``. Duplicate rows are
    counted separately. With no training rows, every token is the single unknown word and both scores are 0.
    """

    def fit_and_score() -> DataFrame:
        corpus = count_ngrams(documents, is_training, order)
        return score(corpus, fit_weights(corpus))

    return materialize_steps(documents.sparkSession, fit_and_score, "text-scores")


def count_ngrams(
    documents: DataFrame,
    is_training: Column,
    order: int = ORDER,
    chunk_bytes: int = CHUNK_BYTES,
    bucket_tokens: int = BUCKET_TOKENS,
) -> CountedCorpus:
    """Count all n-grams in the training rows, with no frequency cut-off. The size parameters only affect task size."""
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 1 to {MAX_ORDER}.")
    rows = documents.select(
        col("doc_id").cast("bigint"),
        *alias_columns(trains=is_training.eqNullSafe(True), text=null_to_empty()),
    )
    schema = "ids array<bigint>, trains array<boolean>, lengths array<bigint>, vocabulary binary, codes binary"
    chunks = rows.mapInArrow(partial(_encode_chunks, chunk_bytes), schema)
    chunks = materialize(
        chunks.withColumn("chunk", monotonically_increasing_id()), "token-chunks"
    )
    agg_exprs = (
        "sum(lengths)",
        "count_if(trains)",
        "sum(lengths) FILTER (WHERE trains)",
    )
    total_tokens, train_texts, train_tokens = (
        chunks.selectExpr("inline(arrays_zip(trains, lengths))")
        .selectExpr(*agg_exprs)
        .first()
    )
    num_buckets = (total_tokens or 0) // bucket_tokens + 1
    # An n-gram is sent once per chunk, so a hot key can exceed the bucket size only if the chunk count does.
    may_be_skewed = chunks.count() > bucket_tokens

    def count_for_order(n: int) -> DataFrame:
        requests = chunks.mapInArrow(
            partial(_build_count_requests, n, num_buckets), REQUEST
        )
        replies = (
            _compute_relayed_replies(requests, 2 * bucket_tokens)
            if may_be_skewed
            else _compute_direct_replies(requests)
        )
        return materialize(replies, "ngram-counts").withColumn("n", lit(n))

    # The highest order has the largest shuffle, so run it before any materialized replies take up space.
    replies = [count_for_order(n) for n in range(order, 0, -1)]
    vocabulary_size = replies[-1].agg(F.sum("seen")).first()[0]
    totals = Totals(order, train_texts, train_tokens or 0, vocabulary_size or 0)
    return CountedCorpus(chunks, reduce(DataFrame.unionByName, replies), totals)


def fit_weights(corpus: CountedCorpus) -> np.ndarray:
    """Fit the mixture weights: one row per context bucket, with the uniform component first and then each order.

    A bucket with no held-out tokens falls back to the weights of the next less frequent one, or else equal weights.
    """
    totals, order = corpus.totals, corpus.totals.order
    histogram = _map_chunks(
        corpus, partial(_build_held_out_histogram, totals), "cell bigint, tokens bigint"
    )
    histogram = histogram.groupBy(
        "cell", shiftright("cell", 8 * order).alias("bucket")
    ).agg(*alias_columns(tokens="sum(tokens)"))
    schema = "bucket bigint, weights array<double>"
    fitted = histogram.groupBy("bucket").applyInArrow(
        lambda rows: _fit_bucket_weights(totals, rows), schema
    )
    weights_by_bucket = dict(fitted.collect())
    weights = []
    for known_order in range(order + 1):
        row = (np.arange(order + 1) <= known_order) / (known_order + 1)
        for frequency_bucket in range(FREQUENCY_BUCKETS):
            weights.append(
                row := weights_by_bucket.get(
                    known_order * FREQUENCY_BUCKETS + frequency_bucket, row
                )
            )
    return np.array(weights)


def score(corpus: CountedCorpus, weights: np.ndarray) -> DataFrame:
    """Score the corpus with the given mixture weights. See ``score_texts`` for the output columns."""
    schema = "doc_id bigint, trains boolean, n_tokens bigint, n_known bigint, unigram_score double, score double"
    scored = _map_chunks(corpus, partial(_score_chunk, corpus.totals, weights), schema)
    return scored.withColumn("train_tokens", lit(corpus.totals.tokens).cast("bigint"))


def _compute_direct_replies(requests: DataFrame) -> DataFrame:
    return requests.groupBy("bucket").applyInArrow(_build_count_replies, REPLY)


def _compute_relayed_replies(requests: DataFrame, max_ngrams: int) -> DataFrame:
    """Compute the same replies as the direct path, salting buckets with over ``max_ngrams`` n-grams across relays."""
    relay_counts = requests.groupBy("bucket").agg(
        *alias_columns(relays=f"ceil(sum(length(counts)) / {max_ngrams})")
    )
    salted = lookup_join(
        requests,
        materialize(relay_counts.filter("relays > 1"), "crowded-buckets"),
        ["bucket"],
    )
    salted = salted.withColumn(
        "relay", expr(f"coalesce(pmod(xxhash64(chunk), relays), {NO_RELAY})")
    ).drop("relays")
    groups = salted.repartition(
        get_shuffle_partitions(requests.sparkSession), "bucket", "relay"
    ).groupBy("bucket", "relay")
    relay_replies = _compute_direct_replies(groups.applyInArrow(_pool, REQUEST))
    return groups.cogroup(relay_replies.groupBy("bucket", "chunk")).applyInArrow(
        _forward_relay_reply, REPLY
    )


def _map_chunks(corpus: CountedCorpus, func: partial, schema: str) -> DataFrame:
    """Call ``func`` with each chunk and, per order, the training count of the n-gram that ends at each token."""
    order = corpus.totals.order

    def process_chunk(encoded_chunk: pa.Table, replies: pa.Table) -> pa.Table:
        chunk, counts = _Chunk(encoded_chunk), []
        reply_counts = _unpack_counts(
            replies.sort_by([("n", "ascending"), ("bucket", "ascending")])
        )
        for n in range(1, order + 1):
            keys, inverse = np.unique(chunk.ngrams(n), return_inverse=True)
            counts.append(reply_counts[inverse])
            reply_counts = reply_counts[len(keys) :]
        return func(chunk, np.array(counts))

    return (
        corpus.chunks.groupBy("chunk")
        .cogroup(corpus.replies.groupBy("chunk"))
        .applyInArrow(process_chunk, schema)
    )


def _encode_chunks(
    chunk_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, chunk_bytes):
        vocabulary, codes, lengths = dictionary_encode_words(
            pc.ascii_lower(batch["text"])
        )
        # Split the codes into byte planes so the high bytes form long runs that compress to almost nothing.
        compressed_codes = pa.compress(
            codes.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True
        )
        per_text = {
            "ids": batch["doc_id"],
            "trains": batch["trains"],
            "lengths": lengths + 1,
        }
        columns = {
            name: to_list_array(values, np.array([len(batch)]))
            for name, values in per_text.items()
        }
        yield pa.record_batch(
            {
                **columns,
                "vocabulary": [vocabulary.tobytes()],
                "codes": [compressed_codes],
            }
        )


def _build_count_requests(
    order: int, buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Range-partition each chunk's n-grams by hash, so its replies in bucket order match its n-grams in hash order."""
    for batch in batches:
        for row_index, chunk_id in enumerate(batch["chunk"].to_pylist()):
            chunk = _Chunk(batch, row_index)
            keys, inverse = np.unique(chunk.ngrams(order), return_inverse=True)
            counts = np.bincount(
                inverse[chunk.trains[chunk.text_no]], minlength=len(keys)
            )
            bucket_ids, sizes = np.unique(
                ((keys >> 32) * buckets >> 32).astype(np.int64), return_counts=True
            )
            routing_columns = {
                "bucket": bucket_ids,
                "chunk": np.full(len(bucket_ids), chunk_id),
            }
            yield pa.record_batch(
                {
                    **routing_columns,
                    **_pack_counts(counts, sizes),
                    "keys": to_binary_array(keys, sizes),
                }
            )


def _build_count_replies(requests: pa.Table) -> pa.Table:
    """Return each request's totals. The first reply's ``seen`` counts the bucket's distinct training n-grams."""
    _, totals, inverse = _sum_ngram_counts(requests)
    return _build_reply_table(requests, totals[inverse], np.count_nonzero(totals))


def _pool(requests: pa.Table) -> pa.Table:
    """Pre-aggregate a relay's requests into a single request. Return no rows for an unsalted bucket."""
    keys, totals, _ = _sum_ngram_counts(requests)
    sizes = np.array([len(keys)])
    routing_columns = {"bucket": requests["bucket"][:1], "chunk": requests["relay"][:1]}
    merged = pa.table(
        {
            **routing_columns,
            **_pack_counts(totals, sizes),
            "keys": to_binary_array(keys, sizes),
        }
    )
    return merged.filter(pc.not_equal(merged["chunk"], NO_RELAY))


def _forward_relay_reply(requests: pa.Table, reply: pa.Table) -> pa.Table:
    """Build replies from the relay's reply, or aggregate the requests directly if there is no relay."""
    if not len(reply):
        return _build_count_replies(requests)
    _, _, inverse = _sum_ngram_counts(requests)
    return _build_reply_table(
        requests, _unpack_counts(reply)[inverse], reply["seen"][0].as_py()
    )


def _sum_ngram_counts(requests: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams, their total counts, and each requested n-gram's index into those arrays."""
    keys, inverse = np.unique(
        from_binary_array(requests["keys"], np.uint64), return_inverse=True
    )
    return (
        keys,
        np.bincount(inverse, _unpack_counts(requests)).astype(np.int64),
        inverse,
    )


def _build_reply_table(
    requests: pa.Table, totals: np.ndarray, num_seen: int
) -> pa.Table:
    packed_counts = _pack_counts(
        totals, pc.binary_length(requests["counts"]).to_numpy()
    )
    seen_in_first_row = num_seen * (np.arange(len(requests)) == 0)
    return pa.table(
        {
            "bucket": requests["bucket"],
            "chunk": requests["chunk"],
            **packed_counts,
            "seen": seen_in_first_row,
        }
    )


def _pack_counts(counts: np.ndarray, sizes: np.ndarray) -> dict[str, pa.Array]:
    is_overflow = counts >= COUNT_OVERFLOW_MARKER
    overflow_sizes = np.add.reduceat(
        is_overflow, lengths_to_offsets(sizes)[:-1], dtype=np.int64
    )
    clipped_counts = np.minimum(counts, COUNT_OVERFLOW_MARKER).astype(np.uint8)
    return {
        "counts": to_binary_array(clipped_counts, sizes),
        "large": to_list_array(counts[is_overflow], overflow_sizes),
    }


def _unpack_counts(messages: pa.Table) -> np.ndarray:
    counts = from_binary_array(messages["counts"], np.uint8).astype(np.int64)
    counts[counts == COUNT_OVERFLOW_MARKER] = flat(messages["large"])
    return counts


def _estimate_probabilities(
    chunk: _Chunk, counts: np.ndarray, num_tokens: ArrayLike, num_texts: ArrayLike
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's maximum-likelihood estimate per order, and its context bucket.

    An n-gram's context is the (n-1)-gram that ends at the previous token, so its count needs no extra lookup.
    """
    context_counts = np.array(
        [
            num_tokens,
            *(
                chunk.shifted(lower_order_counts, num_texts)
                for lower_order_counts in counts[:-1]
            ),
        ]
    )
    known_order = np.count_nonzero(context_counts > 0, axis=0)
    frequency = np.where(
        known_order > 1, context_counts[known_order - 1, np.arange(len(known_order))], 1
    )
    return counts / np.maximum(
        context_counts, 1
    ), known_order * FREQUENCY_BUCKETS + np.log2(frequency).astype(np.int64)


def _build_held_out_histogram(
    totals: Totals, chunk: _Chunk, counts: np.ndarray
) -> pa.Table:
    """Count training tokens by bucket and quantized estimates, leaving each token's own text out of the counts."""
    is_training = chunk.trains[chunk.text_no]
    for n in range(1, totals.order + 1):
        _, text_ngram_ids = np.unique(
            combine_hashes(chunk.ngrams(n), chunk.text_no.astype(np.uint64)),
            return_inverse=True,
        )
        counts[n - 1] -= np.bincount(text_ngram_ids)[text_ngram_ids] * is_training
    remaining_tokens = totals.tokens - chunk.lengths[chunk.text_no] * is_training
    estimates, buckets = _estimate_probabilities(
        chunk, counts, remaining_tokens, totals.texts - chunk.trains
    )
    cells = buckets[is_training]
    for estimate in estimates[:, is_training]:
        neg_log_prob = -np.log2(
            estimate, where=estimate > 0, out=np.full(len(estimate), -np.inf)
        )
        cells = cells << 8 | np.minimum(
            np.rint(LEVELS_PER_HALVING * neg_log_prob), ZERO_LEVEL
        ).astype(np.int64)
    return pa.table(list(np.unique(cells, return_counts=True)), ["cell", "tokens"])


def _fit_bucket_weights(totals: Totals, histogram: pa.Table) -> pa.Table:
    """Run expectation-maximisation for one bucket. One pseudocount per active component keeps its weight positive."""
    histogram = histogram.sort_by("cell")
    bucket = histogram["bucket"][0].as_py()
    token_counts = histogram["tokens"].to_numpy()
    levels = (
        histogram["cell"].to_numpy()[:, None] >> 8 * np.arange(totals.order)[::-1]
        & ZERO_LEVEL
    )
    estimates = np.where(levels < ZERO_LEVEL, 0.5 ** (levels / LEVELS_PER_HALVING), 0)
    components = np.column_stack(
        [np.full(len(histogram), 1 / (totals.vocabulary + 1)), estimates]
    )
    is_active = np.arange(totals.order + 1) <= bucket // FREQUENCY_BUCKETS
    weights = is_active / is_active.sum()
    for _ in range(MAX_ITERATIONS):
        expected_counts = (
            weights * (token_counts / (components @ weights) @ components) + is_active
        )
        weights = expected_counts / expected_counts.sum()
    return pa.table({"bucket": [bucket], "weights": [weights]})


def _score_chunk(
    totals: Totals, weights: np.ndarray, chunk: _Chunk, counts: np.ndarray
) -> pa.Table:
    estimates, buckets = _estimate_probabilities(
        chunk, counts, np.full(len(chunk.tokens), totals.tokens), totals.texts
    )
    interpolated = weights[buckets, 0] / (totals.vocabulary + 1) + np.einsum(
        "tn,nt->t", weights[buckets, 1:], estimates
    )
    per_token = {
        "n_known": (counts[0] > 0).astype(np.int64),
        "unigram_score": np.log10(
            (counts[0] + 1) / (totals.tokens + totals.vocabulary + 1)
        ),
        "score": np.log10(interpolated),
    }
    per_text = {
        name: np.add.reduceat(values, chunk.starts)
        for name, values in per_token.items()
    }
    return pa.table(
        {
            "doc_id": chunk.ids,
            "trains": chunk.trains,
            "n_tokens": chunk.lengths,
            **per_text,
        }
    )
