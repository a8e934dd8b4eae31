"""Executor-side decoding of files stored in a binary column."""

from __future__ import annotations

import itertools
import sys
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scripdesk.operators.joins import estimate_input_bytes
from scripdesk.session import get_shuffle_partitions

# Maximum number of chunks in each Arrow batch returned to Spark.
PIECES_PER_BATCH = 64
# At this many input bytes per shuffle partition, the scan already has as much parallelism as a shuffle would provide.
SPLIT_BYTES = 128 * 1024 * 1024


def decode_files(
    files: DataFrame,
    decoder: Callable[..., Iterable[tuple]],
    chunk_schema: str,
    **options,
) -> DataFrame:
    """Replace the ``content`` column with the chunks produced by ``decoder``, one row per chunk.

    The other columns are repeated for every chunk. Decoders only parse the file format and split large files
    into bounded chunks; headers, types and all other rules are handled by Spark expressions. Small inputs are
    rebalanced across the cluster first, while large inputs are decoded without a shuffle.
    """
    # Pickle the decoder's module by value so executors don't need this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[decoder.__module__])
    chunk_fields = StructType.fromDDL(chunk_schema)
    chunk_type = pa.struct(list(to_arrow_schema(chunk_fields)))
    passthrough_fields = files.drop("content").schema

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = (
                (row_index, chunk)
                for row_index, content in enumerate(batch["content"])
                for chunk in decoder(content.as_py(), **options)
            )
            for chunk_batch in itertools.batched(chunks, PIECES_PER_BATCH):
                row_indices, values = zip(*chunk_batch)
                passthrough_batch = batch.drop_columns("content").take(
                    pa.array(row_indices)
                )
                columns = (
                    passthrough_batch.columns + pa.array(values, chunk_type).flatten()
                )
                yield pa.record_batch(
                    columns, names=passthrough_batch.schema.names + chunk_type.names
                )

    is_large = not files.isStreaming and estimate_input_bytes(
        files
    ) >= SPLIT_BYTES * get_shuffle_partitions(files.sparkSession)
    input_df = files if is_large else files.hint("rebalance")
    return input_df.mapInArrow(
        decode_batches, StructType([*passthrough_fields, *chunk_fields])
    )
