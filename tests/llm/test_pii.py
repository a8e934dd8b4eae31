"""All names, numbers, addresses and credentials in this module are synthetic test data."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from scripdesk.llm import pii
from scripdesk.llm.pii_spans import LABELERS
from tests.llm.corpora import assert_no_python_workers, make_corpus, make_edge_case_rows
from tests.support import get_executed_plan, collect_sorted_tuples

REDACTION_CASES = {
    "😀 write to ann.lee@mail.example.com, thanks": "😀 write to [EMAIL], thanks",
    "card 4111 1111 1111 1111 from 10.0.0.255": "card [CARD] from [IP]",
    "+1 (555) 555-0100 or 555-555-0199": "[PHONE] or [LOCAL_PHONE]",
    "+1 (555) 555-0100 1.2.3.4 end": "[PHONE] end",
    "4111111111111111 5500000000000004 end": "[LISTED_CARD] [LISTED_CARD] end",
    "+1 (555) 555-0100 190.137.223.204 end": "[LOCAL_PHONE] [IP] end",
    'token = "0b96a8c8d79c4a5085c919698889f59b"': 'token = "[SECRET]"',
    "ask Maria Garcia or Dr. Quillon Vex today": "ask [NAME] or Dr. [NAME] today",
    "SSN 123-45-6789, born on 1980-02-03": "SSN [NATIONAL_ID], born on [BIRTH_DATE]",
    "pay GB82 WEST 1234 5698 7654 32 at 12 Elm Street": "pay [IBAN] at [STREET]",
}
NON_PII_TEXTS = [
    "Licensed under the Apache License, Version 2.0.",
    "a number 4111111111111112 that fails its check, and 1.2.3.256",
    "commit 0b96a8c8d79c4a5085c919698889f59b of 2020-01-02",
    "The Quick Brown fox saw George Washington University",
]


def reference_pii_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_luhn_valid(digits):
        return (
            sum(
                sum(divmod(digit * (1 + index % 2), 10))
                for index, digit in enumerate(digits[::-1])
            )
            % 10
            == 0
        )

    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: all(int(octet) <= 255 for octet in match.split(".")),
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 13 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit_span_model(
        make_corpus(spark, enumerate([*REDACTION_CASES, *NON_PII_TEXTS]))
    )


def test_certain_spans_match_reference_implementation(spark, model):
    rng = random.Random(0)
    fragments = [
        *"@..-+ _(é😀\n",
        *"a a@b.c 0 12 255. 256 007. 1.2. +1 4111111111111111 5550100".split(),
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)]
    spans_df = pii.find_spans(make_corpus(spark, enumerate(texts)), model)
    assert_no_python_workers(get_executed_plan(spans_df))
    for row in spans_df.collect():
        certain_spans = [
            (span.kind, span.start, span.end) for span in row.spans if span.certain
        ]
        assert certain_spans == reference_pii_spans(texts[row.doc_id])


def test_redaction_masks_only_pii(spark, model):
    redacted_df = pii.redact(
        make_corpus(spark, enumerate([*REDACTION_CASES, *NON_PII_TEXTS])), model
    )
    assert collect_sorted_tuples(redacted_df) == collect_sorted_tuples(
        make_corpus(spark, enumerate([*REDACTION_CASES.values(), *NON_PII_TEXTS]))
    )


def test_edge_case_rows_are_unchanged(spark):
    documents_df = make_corpus(spark, make_edge_case_rows())
    assert collect_sorted_tuples(
        pii.redact(documents_df, pii.fit_span_model(documents_df))
    ) == collect_sorted_tuples(documents_df)


def test_redaction_scales_to_long_repetitive_texts_and_many_spans(spark, model):
    texts = [
        "a" * 200_000 + "@",
        "7" * 200_000,
        "1 " * 100_000,
        "x@y" + ".z" * 100_000,
        "é a@b.org " * 10_000,
    ]
    redacted_rows = collect_sorted_tuples(
        pii.redact(make_corpus(spark, enumerate(texts)), model), "doc_id", "text"
    )
    assert [text for _, text in redacted_rows] == [
        *texts[:3],
        "[EMAIL]",
        "é [EMAIL] " * 10_000,
    ]


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    true_reliabilities = np.linspace(0.95, 0.6, len(LABELERS))
    votes = np.where(
        rng.random((50_000, len(true_reliabilities))) < true_reliabilities, 1, -1
    ) * rng.choice([1, -1], (50_000, 1))
    votes, counts = np.unique(
        votes * (rng.random(votes.shape) < 0.7), axis=0, return_counts=True
    )
    estimated, _ = pii.estimate_reliabilities(votes, np.zeros(len(votes)), counts)
    assert estimated == pytest.approx(true_reliabilities, abs=0.02)


def test_empty_table_keeps_prior_reliabilities(spark):
    model = pii.fit_span_model(make_corpus(spark, []))
    assert model.reliabilities == pytest.approx(
        {name: prior for name, (_, prior) in LABELERS.items()}
    )
    assert pii.find_spans(make_corpus(spark, []), model).count() == 0
