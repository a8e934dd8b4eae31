"""The abusive and obfuscated sentences in this module are synthetic test data."""

from __future__ import annotations

import random
import re

import pytest

from scripdesk.llm.queries import read_corpus, toxicity_scores
from scripdesk.llm.toxicity import (
    EXTRA_WORDS,
    Lexicon,
    LexiconMatcher,
    fold,
    learn_lexicon,
    score_toxicity,
)
from tests.llm.corpora import make_corpus, make_edge_case_rows, generate_text
from tests.support import get_data_folder, make_df, collect_sorted_tuples

EXPECTED_MATCHES = {
    "You IDIOT!!": "idiot*",
    "you 1d10t, you l0$er": "idiot*,loser*",
    "what a 1oser": "loser*",
    "you ѕсum and mοr​on": "moron*,scum*",
    "ＳＴＵＰＩＤ###": "stupid*",
    "shut\n up": "shut up",
    "an oxymoron in 1337": "",
    "put it in the trash can, it is idiot-proof": "",
    "trash can trash": "trash",
}


def test_matches_obfuscated_terms_and_skips_exceptions(spark):
    scored_rows = (
        score_toxicity(make_corpus(spark, enumerate(EXPECTED_MATCHES)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.terms for row in scored_rows] == list(EXPECTED_MATCHES.values())
    assert all((row.score >= 0.7) == bool(row.terms) for row in scored_rows)


def test_matcher_densities_match_per_term_regex_search():
    terms = ["a", "ab*", "a b", "b a b", "bb"]
    rng = random.Random(0)
    matcher = LexiconMatcher(Lexicon(dict.fromkeys(terms, 1.0), ()))
    for _ in range(300):
        text = fold("".join(rng.choices("aab  ", k=40)) + " padding" * 500)
        counts = [
            len(re.findall(f"(?= {term.replace('*', '[ab]*')} )", text))
            for term in terms
        ]
        smoothed_length = len(text.split()) + EXTRA_WORDS
        assert matcher.densities(text) == {
            n: 100 * count / smoothed_length for n, count in enumerate(counts) if count
        }


def test_scores_are_normalised_by_length_and_defined_for_edge_cases(spark):
    rows = [
        (1, "idiot " + generate_text(1, 2000)),
        (2, "idiot " * 40 + generate_text(1, 2000)),
        *make_edge_case_rows(),
    ]
    scores = collect_sorted_tuples(
        score_toxicity(make_corpus(spark, rows)), "doc_id", "score"
    )
    assert [score for _, score in scores[:-2]] == pytest.approx(
        [0.001] * len(make_edge_case_rows()), abs=1e-4
    )
    assert scores[-2][1] < 0.01 < 0.99 < scores[-1][1]


def test_stem_learning_is_robust_to_duplicate_documents(spark):
    def make_text(n):
        return generate_text(n, 80) + (
            f" grawl{'aeiou'[n % 5]}x{n % 7 * 'z'} grawlish" if n % 4 == 0 else ""
        )

    rows = (
        [(n, make_text(n)) for n in range(300)]
        + [(n, make_text(0)) for n in range(400, 600, 4)]
        + make_edge_case_rows()
    )
    labels = [(row[0], int(row[0] % 4 == 0)) for row in rows[100:350]]
    labels += [(None, 1), (-1, 0), (-6, 0), (-6, 0), (5, None)]
    lexicon = learn_lexicon(
        make_corpus(spark, rows), make_df(spark, "doc_id bigint, toxic int", labels)
    )
    held_out_rows = score_toxicity(make_corpus(spark, rows[:100]), lexicon).collect()
    assert all((row.score >= 0.7) == (row.doc_id % 4 == 0) for row in held_out_rows)


def test_empty_tables_yield_default_lexicon(spark):
    assert (
        learn_lexicon(
            make_corpus(spark, []), make_df(spark, "doc_id bigint, toxic int", [])
        )
        == Lexicon()
    )
    assert score_toxicity(make_corpus(spark, [])).count() == 0


def test_accuracy_on_held_out_labels(spark):
    folder = get_data_folder("sf0.01")
    held_out_df = (
        toxicity_scores(spark, folder)
        .filter("held_out")
        .join(read_corpus(spark, folder, "labels"), "doc_id")
    )
    recall, false_positive_rate = held_out_df.selectExpr(
        *(f"avg(predicted) FILTER (WHERE toxic = {label})" for label in (1, 0))
    ).first()
    assert recall >= 0.8 and false_positive_rate <= 0.02
