"""Detect and redact personally identifiable information (PII) using weak supervision.

Regex, gazetteer and context labelers vote on candidate spans. Spark counts every combination of votes in the corpus.
From those counts, expectation-maximisation estimates each labeler's accuracy, which gives each combination a
soft label, and a logistic span classifier is trained on the soft labels. No hand-labelled spans are needed. The
number of combinations is bounded by the number of labelers and span features, regardless of corpus size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    element_at,
    exp,
    format_string,
    get,
    greatest,
    inline_outer,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    zip_with,
)

from scripdesk.functions.columns import alias_columns, evaluate_once
from scripdesk.llm.expressions import (
    nested_literal,
    let,
    null_to_empty,
    prefix_scan,
    row_as_struct,
)
from scripdesk.llm.logistic import fit_logistic, logit, sigmoid
from scripdesk.llm.pii_spans import KINDS, LABELERS, SPAN_FEATURES, candidates

# Weight of each labeler's prior reliability, as a pseudo-count of votes.
PRIOR_VOTES = 50
MAX_ITERATIONS = 200
# Log-odds of a candidate with no positive votes.
NO_EVIDENCE_LOG_ODDS = -6.0


@dataclass(frozen=True)
class SpanModel:
    """Estimated labeler reliabilities and classifier parameters: a bias per kind and a weight per vote and feature."""

    reliabilities: dict[str, float]
    biases: dict[str, float]
    weights: list[float]

    def probability(self, span: Column) -> Column:
        """Return the probability that a candidate span is PII."""
        features = concat(
            span["votes"],
            span["traits"],
            array((array_max(span["votes"]) > 0).cast("int")),
        )
        terms = zip_with(
            features,
            nested_literal(self.weights, "array<double>"),
            lambda value, weight: value * weight,
        )
        bias = nested_literal(self.biases, "map<string, double>")[span["kind"]]
        return 1 / (1 + exp(-aggregate(terms, bias, lambda acc, term: acc + term)))


def fit_span_model(documents: DataFrame) -> SpanModel:
    """Fit the model on the candidate spans of all documents. Falls back to the priors if there are none."""
    spans = documents.select(inline_outer(candidates(null_to_empty()))).filter(
        "kind IS NOT NULL"
    )
    groups = sorted(
        spans.groupBy("kind", "certain", "votes", "traits")
        .agg(*alias_columns(spans="count(*)"))
        .collect()
    )
    counts, is_certain = (
        np.array([group[name] for group in groups], dtype=float)
        for name in ("spans", "certain")
    )
    votes = np.reshape([group.votes for group in groups], (-1, len(LABELERS)))
    reliabilities, labels = estimate_reliabilities(votes, is_certain, counts)

    span_features = np.reshape(
        [group.traits for group in groups], (-1, len(SPAN_FEATURES))
    )
    one_hot_kinds = np.reshape(
        [[group.kind == kind for kind in KINDS] for group in groups], (-1, len(KINDS))
    )
    features = np.column_stack(
        [one_hot_kinds, votes, span_features, (votes > 0).any(axis=1)]
    )
    # Where the corpus provides no evidence, the classifier falls back to the weighted vote.
    prior = [
        *[NO_EVIDENCE_LOG_ODDS] * len(KINDS),
        *logit(reliabilities),
        *[0.0] * len(SPAN_FEATURES),
        -NO_EVIDENCE_LOG_ODDS,
    ]
    coefficients = fit_logistic(features, labels, counts, np.array(prior)).tolist()
    return SpanModel(
        dict(zip(LABELERS, reliabilities.tolist())),
        dict(zip(KINDS, coefficients)),
        coefficients[len(KINDS) :],
    )


def estimate_reliabilities(
    votes: np.ndarray, is_certain: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy when it does not abstain, and a soft label for each row of votes.

    Assumes labeler errors are independent. Rows flagged by ``is_certain`` are known PII and anchor the estimate.
    """
    priors = reliabilities = np.array(
        [reliability for _, reliability in LABELERS.values()]
    )
    for _ in range(MAX_ITERATIONS):
        log_odds = votes @ logit(reliabilities) + NO_EVIDENCE_LOG_ODDS * ~(
            votes > 0
        ).any(axis=1)
        labels = np.maximum(sigmoid(log_odds), is_certain)
        expected_correct = (counts * labels) @ (votes > 0) + (counts * (1 - labels)) @ (
            votes < 0
        )
        previous = reliabilities
        reliabilities = (expected_correct + PRIOR_VOTES * priors) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        if np.allclose(previous, reliabilities, rtol=0, atol=1e-7):
            break
    return reliabilities, labels


def find_spans(
    documents: DataFrame, model: SpanModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` for each input row. The array is empty for PII-free, empty or null text.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, the classifier's ``probability``, and
    a ``certain`` flag. Spans flagged ``certain`` are always included; the others must reach ``threshold``.
    """
    return documents.select(
        "doc_id",
        evaluate_once(_detect_spans(null_to_empty(), model, threshold)).alias("spans"),
    )


def redact(documents: DataFrame, model: SpanModel, threshold: float = 0.5) -> DataFrame:
    """Return all documents with each PII span replaced by a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first, or of the longest if they share a start offset.
    ``n_chars``, if present, is updated to match the new text. Rows without spans, including null texts, are unchanged.
    """
    with_spans = documents.select(
        row_as_struct(),
        evaluate_once(_detect_spans(null_to_empty(), model, threshold)).alias("spans"),
    )
    masked = when(size("spans") > 0, _mask_spans(col("row.text"), col("spans")))
    row = col("row").withField("text", coalesce("masked", "row.text"))
    if "n_chars" in documents.columns:
        length = F.length("masked").cast(documents.schema["n_chars"].dataType)
        row = row.withField("n_chars", coalesce(length, "row.n_chars"))
    return (
        with_spans.select("row", evaluate_once(masked).alias("masked"))
        .select(row.alias("row"))
        .select("row.*")
    )


def _detect_spans(text: Column, model: SpanModel, threshold: float) -> Column:
    def score_span(span: Column) -> Column:
        fields = (
            span[name].alias(name) for name in ("kind", "start", "end", "certain")
        )
        return struct(*fields, model.probability(span).alias("probability"))

    spans = transform(candidates(text), score_span)
    return F.filter(
        spans, lambda span: span["certain"] | (span["probability"] >= threshold)
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    def to_sort_key(span: Column) -> Column:
        return struct(
            *alias_columns(
                start=span["start"],
                shortness=-span["end"],
                end=span["end"],
                kind=span["kind"],
            )
        )

    def build_masked_text(context: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(
                F.slice(context["characters"], start + 1, end - start), ""
            )

        def mask_span(span: Column, index: Column) -> Column:
            previous_end = coalesce(get(context["covered"], index - 1), lit(0))
            placeholder = format_string("[%s]", upper(span["kind"]))
            return when(
                span["start"] >= previous_end,
                concat(slice_text(previous_end, span["start"]), placeholder),
            )

        trailing_text = slice_text(
            element_at(context["covered"], -1), size(context["characters"])
        )
        return concat(
            array_join(transform(context["spans"], mask_span), ""), trailing_text
        )

    # Indexing into a string requires a linear scan, so split the text into a character array once.
    sorted_spans = sort_array(transform(spans, to_sort_key))
    context_fields = alias_columns(
        characters=split(text, ""),
        spans=sorted_spans,
        covered=prefix_scan(sorted_spans["end"], greatest),
    )
    return let(struct(*context_fields), build_masked_text)
