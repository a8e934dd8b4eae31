"""Document quality rules, with results stored in a ledger of failure bitmasks.

The corpus is scanned once to compute text metrics and set one bit per failed rule. Policies and ablations read only
the ledger, which is a tiny fraction of the corpus size, so evaluating another policy requires no rescan.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    bit_and,
    bit_count,
    bit_or,
    col,
    concat_ws,
    expr,
    flatten,
    getbit,
    length,
    lit,
    ltrim,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from scripdesk.functions.columns import alias_columns, evaluate_once
from scripdesk.llm.expressions import let, null_to_empty, row_as_struct, words
from scripdesk.scratch import materialize

# Failure condition for each rule. A rule's index is its bit position in stored ledgers, so only append new rules.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines AND 100 * dup_line_chars > 30 * word_chars",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "few_letters": "100 * n_letters < 70 * word_chars",
    "shouting": "100 * n_capitals > 60 * n_letters",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 14 * n_words",
    "broken_characters": "100 * n_broken > word_chars",
    "mostly_bullets": "100 * n_bullet_lines > 90 * n_lines",
    "cut_off_lines": "100 * n_cut_lines > 30 * n_lines",
    "no_sentences": "NOT has_sentence",
    "very_long": "n_words > 100000",
}


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects a document that fails any ``fatal`` rule, or more than ``tolerated`` of the ``minor`` rules."""

    version: str
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerated: int = 1

    def keeps(self, failures: Column) -> Column:
        """Check whether a document with this failure bitmask passes the policy."""
        minor_failures = bit_count(failures.bitwiseAND(rule_mask(self.minor)))
        return (failures.bitwiseAND(rule_mask(self.fatal)) == 0) & (
            minor_failures <= self.tolerated
        )


BASIC_POLICY = QualityPolicy("v1", fatal=("too_short", "repeated_phrases"))
STANDARD_POLICY = QualityPolicy(
    "v2",
    fatal=(
        *BASIC_POLICY.fatal,
        "repeated_lines",
        "many_symbols",
        "few_letters",
        "shouting",
        "broken_characters",
    ),
    minor=(
        "odd_word_length",
        "mostly_bullets",
        "cut_off_lines",
        "no_sentences",
        "very_long",
    ),
)


def rule_mask(rules: Iterable[str]) -> int:
    """Return the bitmask for the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


def quality_ledger(documents: DataFrame) -> DataFrame:
    """Materialize and return ``doc_id``, text metrics and the ``failures`` bitmask for each input row.

    Null or empty text has all-zero metrics and fails ``too_short``. No shuffle is required.
    """
    return materialize(_evaluate_rules(documents, col("doc_id")), "quality-ledger")


def apply_policy(
    ledger: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add the ``kept`` flag, the ``policy`` version and the comma-separated ``failed_rules``."""
    failed_rules = [
        when(getbit("failures", lit(bit)) == 1, rule) for bit, rule in enumerate(RULES)
    ]
    return ledger.withColumns(
        {
            "kept": policy.keeps(col("failures")),
            "policy": lit(policy.version),
            "failed_rules": concat_ws(",", *failed_rules),
        }
    )


def ablate_rules(
    ledger: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Count each rule's failures and the additional documents and words the policy would keep without it.

    ``ever_with`` is the bitmask of other rules that fail on any of the rule's failing documents. ``always_with`` covers
    those that fail on all of them, which makes the rule redundant. Both are null for a rule that never fails.
    """
    mask_counts = ledger.groupBy("failures").agg(
        *alias_columns(documents="count(*)", words="sum(n_words)")
    )
    per_rule = mask_counts.select(
        "*", posexplode(lit(list(RULES))).alias("bit", "rule")
    )
    failures = col("failures")
    other_failures = expr("failures & ~shiftleft(1L, bit)")
    fails_rule = failures != other_failures
    newly_accepted = policy.keeps(other_failures) & ~policy.keeps(failures)
    return per_rule.groupBy(lit(policy.version).alias("policy"), "bit", "rule").agg(
        *alias_columns(
            failing_documents=F.sum(when(fails_rule, col("documents")).otherwise(0)),
            rescued_documents=F.sum(
                when(newly_accepted, col("documents")).otherwise(0)
            ),
            rescued_words=F.sum(when(newly_accepted, col("words")).otherwise(0)),
            ever_with=bit_or(when(fails_rule, other_failures)),
            always_with=bit_and(when(fails_rule, other_failures)),
        )
    )


def filter_by_policy(
    documents: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the documents that pass the policy. Rules are evaluated per row to avoid joining or shuffling text."""
    return (
        _evaluate_rules(documents, row_as_struct())
        .filter(policy.keeps(col("failures")))
        .select("row.*")
    )


def _evaluate_rules(documents: DataFrame, passthrough_col: Column) -> DataFrame:
    metrics = documents.select(
        passthrough_col,
        evaluate_once(_compute_text_metrics(null_to_empty())).alias("measured"),
    )
    bits = [
        shiftleft(expr(condition).cast("bigint"), bit)
        for bit, condition in enumerate(RULES.values())
    ]
    return metrics.select(metrics.columns[0], "measured.*").withColumn(
        "failures", sum(bits)
    )


def _compute_text_metrics(text: Column) -> Column:
    def count_chars(strings: Column) -> Column:
        return length(array_join(strings, ""))

    def count_matches(column: Column, pattern: str) -> Column:
        return regexp_count(column, lit(pattern))

    def build_metrics(parts: Column) -> Column:
        lines = parts["lines"]
        remaining_text = parts["marks"]
        word_chars = count_chars(parts["words"])
        counts = {
            "n_words": size(parts["words"]),
            "word_chars": word_chars,
            "n_symbols": count_matches(remaining_text, "[#*$%&|<>]"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(parts["words"]),
            "n_lines": size(lines),
            "dup_line_chars": count_chars(lines) - count_chars(array_distinct(lines)),
            "n_letters": word_chars - count_matches(remaining_text, r"[^\p{L}\p{M}]"),
            "n_capitals": count_matches(remaining_text, r"\p{Lu}"),
            "n_broken": count_matches(remaining_text, r"[\p{Cc}\uFFFD]"),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: ltrim(line).substr(1, 1).isin(*"-*•‣◦"))
            ),
            "n_cut_lines": size(
                F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
            ),
        }
        has_sentence = remaining_text.rlike("[.!?。！？।؟]").alias("has_sentence")
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items()),
            has_sentence,
        )

    # Most characters are lowercase ASCII letters. Strip them and whitespace once so later patterns scan less text.
    remaining_text = regexp_replace(text, r"[a-z\s]+", "")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(
        struct(*alias_columns(words=words(text), lines=lines, marks=remaining_text)),
        build_metrics,
    )


def _count_repeated_words(word_list: Column) -> Column:
    """Count the words covered by a repeated trigram. Trigrams are sorted so that duplicates are adjacent."""
    n_trigrams = size(word_list) - 2
    shifted = {
        name: F.slice(word_list, start, n_trigrams)
        for start, name in enumerate(("a", "b", "c"), start=1)
    }
    sorted_trigrams = sort_array(
        arrays_zip(*alias_columns(**shifted, place=sequence(lit(1), n_trigrams)))
    )

    def is_equal(left: Column, right: Column) -> Column:
        return (
            (left["c"] == right["c"])
            & (left["b"] == right["b"])
            & (left["a"] == right["a"])
        )

    def count_covered_words(trigrams: Column) -> Column:
        duplicate_indices = F.filter(
            sequence(lit(1), n_trigrams - 1),
            lambda i: is_equal(trigrams[i], trigrams[i - 1]),
        )
        positions = transform(
            duplicate_indices,
            lambda i: array(
                *(
                    trigrams[i - lag]["place"] + offset
                    for lag in (0, 1)
                    for offset in range(3)
                )
            ),
        )
        return size(array_distinct(flatten(positions)))

    return when(n_trigrams < 2, 0).otherwise(let(sorted_trigrams, count_covered_words))
