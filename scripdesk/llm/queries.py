"""Queries that run each corpus operator on a full table with its production settings.

``source`` is a directory containing ``documents.parquet``, plus ``labels.parquet`` or ``pages.parquet`` where needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    expr,
    format_string,
    length,
    lit,
    sha2,
    transform,
)

from scripdesk.functions.columns import alias_columns
from scripdesk.llm import (
    extraction,
    jaccard,
    language_model,
    licences,
    mixing,
    packing,
    pii,
    quality,
    toxicity,
)
from scripdesk.llm.pii_spans import CERTAIN_KINDS

MIX_WEIGHTS = (3, 1, 2)
MIX_SCALE = 1.5
MIX_EPOCHS = 2
TOXICITY_THRESHOLD = 0.7


def read_corpus(
    spark: SparkSession, source: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet corpus table from the ``source`` directory."""
    return spark.read.parquet(f"{str(source).rstrip('/')}/{table_name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether a row is in ``fold``, using the CRC-32 of ``doc_id`` as a string. Null IDs belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def near_duplicate_classes(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and count the documents similar to it."""
    return jaccard.jaccard_join(read_corpus(spark, source))


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality metrics and its results under the basic and standard policies."""
    evaluated = quality.apply_policy(quality.quality_ledger(read_corpus(spark, source)))
    return evaluated.withColumn(
        "base_failed", ~quality.BASIC_POLICY.keeps(col("failures"))
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *("policy", "failures", "failed_rules"),
    )


def quality_rule_ablations(spark: SparkSession, source: str) -> DataFrame:
    """Report each rule's failure count and the additional text retained without it, per policy version."""
    ledger = quality.quality_ledger(read_corpus(spark, source))
    return quality.ablate_rules(ledger, quality.BASIC_POLICY).unionByName(
        quality.ablate_rules(ledger, quality.STANDARD_POLICY)
    )


def licence_scan(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's most likely confirmed licence family (or ``unknown``) and all its confirmed families."""
    documents = read_corpus(spark, source)
    scanned = licences.scan_licences(documents, licences.train_licence_model(documents))
    scanned = scanned.withColumn("confirmed", expr("filter(notices, n -> n.confirmed)"))
    best_match = expr(
        "array_max(transform(confirmed, n -> struct(n.probability, n.family, n.overlap, n.paragraph_no)))"
    )
    return scanned.withColumn("best", best_match).select(
        "doc_id",
        *alias_columns(licence=coalesce("best.family", lit(licences.UNKNOWN))),
        *("best.probability", "best.overlap", "best.paragraph_no"),
        *alias_columns(
            families="array_join(array_sort(array_distinct(confirmed.family)), ',')"
        ),
        *alias_columns(
            n_confirmed="size(confirmed)",
            n_unconfirmed="size(notices) - size(confirmed)",
        ),
    )


def packed_batches(spark: SparkSession, source: str) -> DataFrame:
    """Split documents into sequences and assign each sequence a length bucket, batch and slot."""
    return packing.pack_documents(read_corpus(spark, source))


def standard_mix(documents: DataFrame) -> mixing.MixPlan:
    """Plan a mix of 150% of the corpus word count, with round-robin weights 3, 1, 2 and up to two epochs per source."""
    return mixing.plan_mix(
        documents, mixing.round_robin_weights(MIX_WEIGHTS), MIX_SCALE, MIX_EPOCHS
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's sampled word count and shard assignments under the standard mix."""
    return standard_mix(read_corpus(spark, source)).taken()


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels from lexicon training."""
    documents = read_corpus(spark, source)
    is_held_out = in_fold(1, 3)
    lexicon = toxicity.learn_lexicon(
        documents, read_corpus(spark, source, "labels").filter(~is_held_out)
    )
    return toxicity.score_toxicity(documents, lexicon).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        *alias_columns(predicted=f"int(score >= {TOXICITY_THRESHOLD}D)"),
        "terms",
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document with a trigram model and a unigram baseline, holding out a seventh from training."""
    scored = language_model.score_texts(read_corpus(spark, source), ~in_fold(2, 7))
    count_cols = ("n_tokens", "n_known", "train_tokens")
    return scored.selectExpr(
        "doc_id",
        "NOT trains AS held_out",
        *count_cols,
        "unigram_score AS base_score",
        "score",
    )


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Count and hash each document's ``certain`` PII spans, and list all its spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        labels = transform(
            spans,
            lambda span: format_string(
                "%s:%d:%d", span["kind"], span["start"], span["end"]
            ),
        )
        return array_join(labels, ",")

    documents = read_corpus(spark, source)
    detections = pii.find_spans(documents, pii.fit_span_model(documents))
    detections = detections.withColumn(
        "certain", expr("filter(spans, span -> span.certain)")
    )
    counts = {
        f"n_{kind}": f"bigint(size(filter(certain, span -> span.kind = '{kind}')))"
        for kind in CERTAIN_KINDS
    }
    digest = sha2(format_spans(col("certain")), 256)
    return detections.select(
        "doc_id",
        *alias_columns(**counts, base_sha256=digest, spans=format_spans(col("spans"))),
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of every web page."""
    extracted = extraction.extract_text(read_corpus(spark, source, "pages"))
    return extracted.withColumn("n_chars", length("text").cast("bigint"))
