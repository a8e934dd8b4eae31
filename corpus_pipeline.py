"""Pipeline from raw documents to training batches: filter, deduplicate, redact, mix and pack.

Each stage takes the session, the previous stage's output and the input directory. All stages except the last
preserve the input schema. See ``scripdesk.llm`` for how nulls, duplicates and empty tables are handled.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from scripdesk.llm import jaccard, packing, pii, quality
from scripdesk.llm.queries import read_corpus, standard_mix
from scripdesk.scratch import materialize_steps


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy, including those with null or empty text."""
    return quality.filter_by_policy(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one lowest-id row per near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return jaccard.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders, keeping every row. Null text stays null."""
    return pii.redact(docs, pii.fit_span_model(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0-2 times using the standard mix, preserving ids and excluding documents with no words."""
    return standard_mix(docs).gather(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's text into sequences and assign each a slot in a length-bucketed batch."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in shared scratch storage."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_steps(spark, partial(stage, spark, docs, sf_dir), name)
    return docs
