"""Parse CSV files stored as bytes, such as email attachments.

Spark's built-in CSV reader requires files on disk with the same column order, and it cannot reject an entire file.
"""

from __future__ import annotations

import csv
import io
import itertools
import re
import sys
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_join,
    coalesce,
    concat_ws,
    explode,
    expr,
    get,
    lit,
    size,
    transform,
    when,
    zip_with,
)

from scripdesk.functions.columns import make_unique_names
from scripdesk.sources.decoding import decode_files

CHUNK_SCHEMA = "reason STRING, header ARRAY<STRING>, first_row BIGINT, records ARRAY<ARRAY<STRING>>"
RECORDS_PER_CHUNK = 1000
ADDED_COLUMNS_FIELD = "added_columns"


@dataclass(frozen=True)
class CsvLayout:
    """Required and optional CSV headers, mapped to column names. Each required header must appear exactly once.

    With ``keeps_others``, extra headers also become columns, named to avoid the ``reserved`` names used downstream.
    """

    required: Mapping[str, str]
    optional: Mapping[str, str] = field(default_factory=dict)
    keeps_others: bool = False
    reserved: Sequence[str] = ()


def decode_csv(files: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse files into chunks of records. ``reason`` holds the rejection reason, or null for a valid file."""
    required_headers = lit(list(layout.required))
    matched_headers = F.filter(
        "header", lambda name: array_contains(required_headers, name)
    )
    reason = coalesce(
        "reason",
        when(size(array_except(required_headers, "header")) > 0, "missing_header"),
        when(size(matched_headers) > len(layout.required), "repeated_header"),
    )
    return decode_files(files, _pieces, CHUNK_SCHEMA).withColumn("reason", reason)


def extract_csv_records(
    chunks: DataFrame, layout: CsvLayout, file_columns: Sequence[str]
) -> DataFrame:
    """Return valid files' records as strings, with a zero-based ``source_row``. Empty and missing fields are null.

    If ``layout.keeps_others`` is set, the result also includes ``added_columns``: each record's non-required values
    as semicolon-separated ``header=value`` pairs, in the file's column order.
    """
    valid_chunks = chunks.filter("reason IS NULL")
    fields = {
        name: (header, 0)
        for header, name in {**layout.required, **layout.optional}.items()
    }
    if layout.keeps_others:
        extra_headers = [
            entry
            for entry in _collect_headers(valid_chunks)
            if entry not in fields.values()
        ]
        base_names = (
            re.sub(r"\W+", "_", header.lower()).strip("_") or "unnamed"
            for header, _ in extra_headers
        )
        fields |= dict(
            zip(
                make_unique_names(
                    base_names,
                    [
                        *fields,
                        *file_columns,
                        "source_row",
                        ADDED_COLUMNS_FIELD,
                        *layout.reserved,
                    ],
                ),
                extra_headers,
            )
        )

    indices = array(
        *(
            _find_header_index(header, occurrence)
            for header, occurrence in fields.values()
        )
    )
    records = valid_chunks.withColumn("places", indices).selectExpr(
        "*", "posexplode(records) AS (place, record)"
    )
    values = [
        expr(f"nullif(get(record, places[{index}]), '')").alias(name)
        for index, name in enumerate(fields)
    ]
    if layout.keeps_others:
        values.append(_format_added_values(layout).alias(ADDED_COLUMNS_FIELD))
    return records.select(
        *file_columns, expr("first_row + place AS source_row"), *values
    )


def find_rejected_csv_files(
    chunks: DataFrame, file_columns: Sequence[str]
) -> DataFrame:
    """Return one row per rejected file, with the rejection reason."""
    return chunks.filter("reason IS NOT NULL AND first_row = 0").select(
        *file_columns, "reason"
    )


def _collect_headers(valid_chunks: DataFrame) -> list[tuple[str, int]]:
    """Collect distinct ``(header, occurrence)`` pairs across files, numbering occurrences from 0 within each file."""
    headers_df = (
        valid_chunks.select("header").distinct().withColumn("name", explode("header"))
    )
    max_counts = (
        headers_df.groupBy("header", "name").count().groupBy("name").max("count")
    )
    return sorted(
        (name, occurrence)
        for name, count in max_counts.collect()
        for occurrence in range(count)
    )


def _find_header_index(header: str, occurrence: int) -> Column:
    return get(
        array_compact(
            transform("header", lambda name, index: when(name == header, index))
        ),
        occurrence,
    )


def _format_added_values(layout: CsvLayout) -> Column:
    def format_pair(header: Column, value: Column) -> Column:
        return when(
            ~header.isin(*layout.required) & (value != ""),
            concat_ws("=", header, value),
        )

    return array_join(zip_with("header", "record", format_pair), ";")


def _pieces(content: bytes | None) -> Iterator[tuple]:
    """Yield a file's records in chunks, after a validation pass so that a late error rejects the entire file."""
    if reason := _get_rejection_reason(content):
        yield reason, None, 0, None
        return
    records = _parse_records(content)
    header = next(records, [])
    chunks = itertools.batched(records, RECORDS_PER_CHUNK)
    for chunk_index, chunk in enumerate(itertools.chain([next(chunks, ())], chunks)):
        yield None, header, chunk_index * RECORDS_PER_CHUNK, chunk


def _get_rejection_reason(content: bytes | None) -> str | None:
    if content is None:
        return "no_content"
    try:
        field_counts = map(len, _parse_records(content))
        header_field_count = next(field_counts, 0)
        return (
            "record_too_long"
            if max(field_counts, default=0) > header_field_count
            else None
        )
    except (UnicodeDecodeError, csv.Error):
        return "malformed"


def _parse_records(content: bytes) -> Iterator[list[str]]:
    csv.field_size_limit(sys.maxsize)
    lines = io.TextIOWrapper(io.BytesIO(content), encoding="utf-8-sig", newline="")
    return filter(None, csv.reader(lines, strict=True))
