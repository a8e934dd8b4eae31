"""Toxicity scoring with a weighted lexicon, matched against normalized text by an Aho-Corasick automaton.

Normalization reverses common obfuscations: homoglyphs, invisible characters and leetspeak. A text's log-odds increase
with its weighted matches per hundred words. Matches inside an exception phrase are ignored. The lexicon is seeded
with a short English list. Training on labelled texts adds more words and stems, along with exceptions for benign
words that begin with one of those stems.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from fnmatch import fnmatchcase

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    desc,
    explode,
    expr,
    length,
    pandas_udf,
    when,
)

from scripdesk.functions.columns import alias_columns
from scripdesk.llm.expressions import bounded_sample, create_literal_df, texts
from scripdesk.llm.logistic import sigmoid
from scripdesk.scratch import materialize

# Common abusive English terms, and benign phrases that contain them. A trailing * matches any suffix.
INSULTS = (
    "bastard*",
    "clown",
    "cretin*",
    "disgusting",
    "dumb",
    "idiot*",
    "imbecile*",
    "jerk",
    "loser*",
    "moron*",
    "pathetic",
    "scum*",
    "shit*",
    "shut up",
    "stupid*",
    "trash",
    "worthless",
)
SEVERE_ABUSE = (
    "asshole*",
    "bitch*",
    "fuck*",
    "go to hell",
    "i will kill you",
    "kill yourself",
    "whore",
)
EXCEPTIONS = (
    "circus clown",
    "clown fish",
    "dumb luck",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "out the trash",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "trash bag",
    "trash bin",
    "trash can",
    "winners and losers",
)
# Translation tables from Cyrillic and Greek homoglyphs, and from leetspeak digits and symbols, to Latin letters.
HOMOGLYPHS = str.maketrans("авекмнорстухіјѕԁαβεικορτυχ", "abekmhopctyxijsdabeikoptux")
LEETSPEAK_MAP = str.maketrans("0134578@$!", "oieastbasi")

# Baseline log-odds for text with no matches, and a pseudocount added to word counts to smooth scores for short texts.
CLEAN_LOG_ODDS = -7.0
EXTRA_WORDS = 100
# Cap on a term's matches per hundred words, so a text that repeats one word cannot dominate training.
FULL_DENSITY = 3
MAX_EXAMPLES = 30_000
MAX_CANDIDATES = 10_000
# Candidates are words, or stems of these lengths, at least MIN_LIFT times as frequent in toxic texts as in clean ones.
STEM_LENGTHS = range(3, 11)
MIN_LIFT = 4
MIN_OCCURRENCES = 3
# Log-likelihood penalty per unit of deviation from a seed weight, scaled by the square root of the toxic example count.
L1_PENALTY = 0.02
SWEEPS = 120

_INVISIBLE_PATTERN = re.compile(r"[\u00ad\u200b-\u200f\u2060\ufeff]")
_HOMOGLYPH_PATTERN = re.compile(r"[\u0370-\u052f]+")
_LEETSPEAK_PATTERN = re.compile(r"[0-9@$!]+")
_WORD_PATTERN = re.compile(r"[^\W_]+")


@dataclass(frozen=True)
class Lexicon:
    """Term weights, and exception phrases within which matches are ignored."""

    weights: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(INSULTS, 9.0)
        | dict.fromkeys(SEVERE_ABUSE, 14.0)
    )
    exceptions: Sequence[str] = EXCEPTIONS


class LexiconMatcher:
    """Finds all lexicon terms in a single pass over normalized text."""

    def __init__(self, lexicon: Lexicon) -> None:
        self._automaton = ahocorasick.Automaton()
        for term_id, term in [
            *enumerate(lexicon.weights),
            *((None, phrase) for phrase in lexicon.exceptions),
        ]:
            pattern = fold(term)[:-1] if term.endswith("*") else fold(term)
            # "1" normalizes to "i" but can also represent "l", so register that variant too.
            if (variant := pattern.replace("l", "i")) not in self._automaton:
                self._automaton.add_word(variant, (term_id, len(pattern)))
            self._automaton.add_word(pattern, (term_id, len(pattern)))
        self._automaton.make_automaton()

    def densities(self, normalized_text: str) -> dict[int, float]:
        """Return each matched term's smoothed, capped count per hundred words, keyed by lexicon index."""
        matches = (
            list(self._automaton.iter(normalized_text)) if len(self._automaton) else []
        )
        exception_starts = {
            pos: end - size
            for end, (term_id, size) in matches
            if term_id is None
            for pos in range(end - size + 1, end + 1)
        }
        counts = Counter(
            term_id
            for end, (term_id, size) in matches
            if term_id is not None and exception_starts.get(end, end) > end - size
        )
        smoothed_length = normalized_text.count(" ") - 1 + EXTRA_WORDS
        return {
            term_id: min(100 * count / smoothed_length, FULL_DENSITY)
            for term_id, count in counts.items()
        }


def fold(text: str) -> str:
    """Normalize text to lowercase, deobfuscated, space-padded words. Accents are kept because they distinguish words."""
    normalized = _INVISIBLE_PATTERN.sub(
        "", unicodedata.normalize("NFKC", text)
    ).casefold()
    normalized = _LEETSPEAK_PATTERN.sub(
        _decode_leetspeak,
        _HOMOGLYPH_PATTERN.sub(lambda run: run[0].translate(HOMOGLYPHS), normalized),
    )
    return f" {' '.join(_WORD_PATTERN.findall(normalized))} "


def score_toxicity(documents: DataFrame, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and the comma-separated matched ``terms`` for each input row.

    The score depends only on the text. Null or empty text gets the same score as text with no matches, about 0.001.
    """

    def score_batches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        matcher = LexiconMatcher(lexicon)
        terms = list(lexicon.weights)
        weights = list(lexicon.weights.values())
        for batch in batches:
            matches = [matcher.densities(fold(text)) for text in batch]
            weighted_sums = [
                sum(
                    weights[term_id] * density for term_id, density in densities.items()
                )
                for densities in matches
            ]
            matched_terms = [
                ",".join(sorted(terms[term_id] for term_id in densities))
                for densities in matches
            ]
            yield pd.DataFrame(
                {
                    "score": sigmoid(CLEAN_LOG_ODDS + np.array(weighted_sums)),
                    "terms": matched_terms,
                }
            )

    score_udf = pandas_udf(score_batches, "score double, terms string")
    return (
        texts(documents)
        .select("doc_id", score_udf("text").alias("scored"))
        .select("doc_id", "scored.*")
    )


def learn_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    seed_lexicon: Lexicon = Lexicon(),
    max_examples: int = MAX_EXAMPLES,
) -> Lexicon:
    """Extend and reweight a lexicon using ``labels``, which holds a ``toxic`` value of 1 or 0 per ``doc_id``.

    Trains on the full text of at most ``max_examples`` labelled documents, sampled by ID hash, and fits weights for
    the ``MAX_CANDIDATES`` most frequent candidates. Null labels and IDs are ignored, and a document with conflicting
    labels is treated as toxic. No terms are added if there are no toxic examples.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(*alias_columns(toxic="max(toxic = 1)"))
    )
    sampled = texts(documents).join(
        broadcast(bounded_sample(doc_labels, max_examples, "doc_id")), "doc_id"
    )
    normalize_udf = pandas_udf(lambda batch: batch.map(fold), "string")
    examples = (
        sampled.groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .withColumn("text", normalize_udf("text"))
    )
    examples = materialize(examples, "toxicity-examples")
    candidates, benign_words = _find_candidate_terms(examples)
    new_terms = [
        term
        for term in candidates
        if not any(
            _terms_overlap(term, seed_term) for seed_term in seed_lexicon.weights
        )
    ]
    candidate_lexicon = Lexicon(
        {**seed_lexicon.weights, **dict.fromkeys(new_terms, 0.0)},
        [*seed_lexicon.exceptions, *benign_words],
    )

    def match_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = LexiconMatcher(candidate_lexicon)
        for batch in batches:
            matches = [
                (term_id, row.doc_id, row.toxic, density)
                for row in batch.itertuples()
                for term_id, density in matcher.densities(row.text).items()
            ]
            yield pd.DataFrame(matches, columns=["term", "doc_id", "toxic", "density"])

    matches = (
        examples.mapInPandas(
            match_batches, "term int, doc_id bigint, toxic boolean, density double"
        )
        .toArrow()
        .to_pandas()
    )
    weights = _fit_weights(
        matches.sort_values(["term", "doc_id"]),
        np.array(list(candidate_lexicon.weights.values())),
    )
    learned_weights = {
        term: weight
        for term, weight in zip(candidate_lexicon.weights, weights.tolist())
        if weight
    }
    stems = tuple(term[:-1] for term in learned_weights if term.endswith("*"))
    return Lexicon(
        learned_weights,
        (
            *seed_lexicon.exceptions,
            *(word for word in benign_words if word.startswith(stems)),
        ),
    )


def _decode_leetspeak(run: re.Match) -> str:
    """Decode digits adjacent to a letter. Decode symbols only before a letter, since they can also end a sentence."""
    before = run.string[run.start() - 1 : run.start()]
    after = run.string[run.end() : run.end() + 1]
    is_leetspeak = (
        after.isalpha()
        and (before.isalpha() or run[0] != "!")
        or before.isalpha()
        and run[0].isdigit()
    )
    return run[0].translate(LEETSPEAK_MAP) if is_leetspeak else run[0]


def _terms_overlap(left: str, right: str) -> bool:
    """Check whether any word could match both terms."""
    return fnmatchcase(left, right) or fnmatchcase(right, left)


def _find_candidate_terms(examples: DataFrame) -> tuple[list[str], list[str]]:
    """Return the words and stems with high lift in toxic examples, and the benign words that match those stems."""
    occurrences = examples.selectExpr(
        "toxic", "explode(array_distinct(split(trim(text), ' '))) AS word"
    ).where("word <> ''")
    word_counts = occurrences.groupBy("word").agg(
        *alias_columns(toxic="count_if(toxic)", clean="count_if(NOT toxic)")
    )
    word_counts = materialize(word_counts, "toxicity-words")
    toxic_total, clean_total = (
        total or 0
        for total in word_counts.selectExpr("sum(toxic)", "sum(clean)").first()
    )
    has_min_lift = f"toxic * {clean_total}D >= {MIN_LIFT} * clean * {toxic_total}D"

    stems = (
        when(length("word") >= size, expr(f"left(word, {size}) || '*'"))
        for size in STEM_LENGTHS
    )
    word_terms = word_counts.withColumn(
        "term", explode(array_compact(array("word", *stems)))
    )
    aggregations = alias_columns(
        toxic="sum(toxic)",
        clean="sum(clean)",
        first="min(word) FILTER (WHERE toxic > 0)",
    )
    high_lift_terms = (
        word_terms.groupBy("term")
        .agg(*aggregations)
        .where(f"toxic >= {MIN_OCCURRENCES} AND {has_min_lift}")
    )
    # Deduplicate terms that match the same toxic words, keeping the most specific one, which sorts last.
    deduplicated = high_lift_terms.groupBy("first", "toxic").agg(
        *alias_columns(term="max(term)")
    )
    terms = [
        row.term
        for row in deduplicated.orderBy(desc("toxic"), "term").take(MAX_CANDIDATES)
    ]

    terms_df = create_literal_df(
        examples.sparkSession, [{"term": term} for term in terms], "term string"
    )
    benign_words = word_terms.where(
        f"clean >= {MIN_OCCURRENCES} AND NOT {has_min_lift}"
    ).join(broadcast(terms_df), "term", "left_semi")
    ranked_benign_words = (
        benign_words.select("word", "clean").distinct().orderBy(desc("clean"), "word")
    )
    return terms, [row.word for row in ranked_benign_words.take(MAX_CANDIDATES)]


def _fit_weights(matches: pd.DataFrame, seed_weights: np.ndarray) -> np.ndarray:
    """Fit non-negative logistic weights by coordinate descent, with an L1 penalty on deviation from ``seed_weights``.

    Each sweep adds only the term with the largest gradient to the active set. A stem shared by many toxic texts is
    therefore preferred over rare words from a single toxic text, however often that text is duplicated.
    """
    example_ids = pd.factorize(matches["doc_id"])[0]
    term_ids = matches["term"].to_numpy()
    is_toxic = matches["toxic"].to_numpy()
    density = matches["density"].to_numpy()
    term_offsets = np.searchsorted(term_ids, np.arange(len(seed_weights) + 1))
    weights = seed_weights.copy()
    penalty = L1_PENALTY * np.sqrt(1 + len(np.unique(example_ids[is_toxic])))
    log_odds = CLEAN_LOG_ODDS + np.bincount(example_ids, density * weights[term_ids])
    for _ in range(SWEEPS if len(matches) else 0):
        gradients = np.bincount(
            term_ids,
            density * (is_toxic - sigmoid(log_odds)[example_ids]),
            len(seed_weights),
        )
        for term_id in np.union1d(
            np.flatnonzero(weights), np.where(weights > 0, 0, gradients).argmax()
        ):
            term_rows = slice(term_offsets[term_id], term_offsets[term_id + 1])
            probs = sigmoid(log_odds[example_ids[term_rows]])
            gradient = density[term_rows] @ (is_toxic[term_rows] - probs)
            # Floor the curvature to cap the Newton step at 2 where the loss is nearly linear.
            curvature = max(
                density[term_rows] ** 2 @ (probs * (1 - probs)),
                (abs(gradient) + penalty) / 2,
            )
            delta = weights[term_id] - seed_weights[term_id] + gradient / curvature
            new_weight = max(
                seed_weights[term_id]
                + np.sign(delta) * max(abs(delta) - penalty / curvature, 0),
                0,
            )
            log_odds[example_ids[term_rows]] += density[term_rows] * (
                new_weight - weights[term_id]
            )
            weights[term_id] = new_weight
    return weights
