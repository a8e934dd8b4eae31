"""Candidate PII span extraction and the labeling functions that vote on each span.

The patterns deliberately favor recall; ``pii`` decides which candidates to accept. All run in linear time: possessive
quantifiers on repeated groups avoid recursion in Java's regex engine, and lookbehinds prevent restarts within a run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_overlap,
    coalesce,
    conv,
    flatten,
    forall,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from scripdesk.functions.columns import alias_columns
from scripdesk.llm.expressions import let, prefix_scan

CONTEXT_CHARS = 32
LOCAL_PHONE = r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"

# Gazetteers: common names, words that indicate a non-person entity, and common identifier prefixes and suffixes.
GIVEN_NAMES = """
    ahmed alice amina ana andrea anna anne antonio barbara carlos carmen charles chen daniel david elena elizabeth emily
    emma fatima francisco hans ivan james jane jean jennifer john jose joseph juan julia karen laura linda luis maria
    marie mary michael mohammed olga patricia paul peter pierre priya richard robert sarah sophie susan thomas
    wei william
""".split()
SURNAMES = """
    ali anderson bernard brown davis doe dubois fernandez fischer garcia gonzalez hernandez ivanov johnson jones khan
    kim kumar lee lopez martin martinez meyer miller moore müller nguyen patel perez rodriguez rossi sanchez schmidt
    schneider silva singh smith taylor wang weber williams wilson zhang
""".split()
NON_PERSON_WORDS = """
    airport avenue bank church city college commons company county foundation hospital hotel institute lake licence
    license museum park public river road school software square station street the university
""".split()
TOP_LEVEL_DOMAINS = "au br ca ch cn co com de edu es eu fr gov in info io it jp ke net nl org ru uk us".split()
CARD_ISSUER_PATTERN = "^(?:4|5[1-5]|2[2-7]|3[457]|6[025])"
KEY_PREFIX_PATTERN = "^(?:AKIA|ASIA|AIza|gh[opsu]_|sk[-_]|xox[abp]-)"
# Context keywords indicating that the following number or code is not PII.
NON_PII_CUES = "build|checksum|commit|digest|hash|invoice|isbn|md5|order|release|revision|serial|sha[0-9]*|version"


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    ``pattern`` only runs on text that passes the ``trigger`` prefilter from ``_evaluate_triggers``. A ``well_formed``
    match is certain if its kind is in ``CERTAIN_KINDS``. ``cues`` are context keywords that typically precede a match.
    """

    pattern: str
    trigger: str
    cues: str
    well_formed: Callable[[Column], Column] | None = None


def _extract_digits(span: Column) -> Column:
    return regexp_replace(span, "[^0-9]+", "")


def _is_ip_address(span: Column) -> Column:
    return forall(
        split(span, r"\."),
        lambda octet: octet.rlike(r"^0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9]?)$"),
    )


def _is_card(span: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    def passes_luhn(digits: Column) -> Column:
        values = transform(regexp_extract_all(reverse(digits), lit("."), 0), luhn_value)
        return length(digits).between(13, 19) & (
            aggregate(values, lit(0), lambda acc, x: acc + x) % 10 == 0
        )

    return let(_extract_digits(span), passes_luhn)


def _is_iban(span: Column) -> Column:
    rotated = regexp_extract_all(
        regexp_replace(span, "^(....)(.*)", "$2$1"), lit("[^ ]"), 0
    )
    values = transform(rotated, lambda character: conv(character, 36, 10).cast("int"))
    return (
        aggregate(
            values,
            lit(0),
            lambda acc, x: (acc * when(x < 10, 10).otherwise(100) + x) % 97,
        )
        == 1
    )


KINDS = {
    "email": PiiKind(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "at",
        "e-?mail|mail|contact|write to",
        lambda span: lit(True),
    ),
    "ip": PiiKind(
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        "digit",
        "ip|host|client|address",
        _is_ip_address,
    ),
    "card": PiiKind(
        r"[0-9](?:[ -]?[0-9])++", "digit", "card|visa|mastercard|amex", _is_card
    ),
    "phone": PiiKind(
        r"\+[0-9][ ().0-9-]+[0-9]",
        "digit",
        "call|fax|mobile|phone|tel|telephone",
        lambda span: length(_extract_digits(span)).between(9, 15),
    ),
    # The two patterns above greedily consume an adjacent number and then fail validation. The next two cover that case.
    "listed_card": PiiKind(
        r"(?<![0-9])(?:(?<=[0-9][ -])[0-9]{13,19}(?![0-9])|[0-9]{13,19}(?=[ -][0-9]))",
        "digit",
        "cards",
        _is_card,
    ),
    "local_phone": PiiKind(
        rf"(?<![\w.+-])(?:(?<![0-9] ){LOCAL_PHONE}(?![\w-])|(?:\+[0-9]{{1,3}} )?{LOCAL_PHONE}(?= [0-9]))",
        "digit",
        "call|fax|mobile|phone|tel|telephone",
        lambda span: when(span.rlike(r"^\+|^\(?[2-9].*[.-]"), True),
    ),
    "national_id": PiiKind(
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        "digit",
        "ssn|social security|national id",
        lambda span: ~span.rlike("^(?:000|666|9)|-00-|-0000"),
    ),
    "iban": PiiKind(
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
        "digit",
        "account|iban|transfer",
        _is_iban,
    ),
    "secret": PiiKind(
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+",
        "digit",
        "bearer|key|passwd|password|secret|token",
    ),
    "birth_date": PiiKind(
        r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
        "digit",
        "birth|birthday|born|dob",
    ),
    "street": PiiKind(
        r"\b[0-9]{1,5} (?:\p{Lu}\p{Ll}++ ){1,3}(?:Avenue|Ave|Boulevard|Drive|Lane|Road|Rd|Street|St)\b",
        "digit",
        "address|lives|resides",
        lambda span: lit(True),
    ),
    "name": PiiKind(
        r"[A-Z](?<!\p{L}.)\p{Ll}++(?: [A-Z]\p{Ll}++){1,3}+(?!\p{L})",
        "always",
        "dear|dr|mr|mrs|ms|name|prof|signed",
    ),
}
CERTAIN_KINDS = ("email", "ip", "card", "phone")


def _vote(is_positive: Column, is_negative: Column | None = None) -> Column:
    vote = when(is_positive, 1)
    return (vote if is_negative is None else vote.when(is_negative, -1)).otherwise(0)


def _by_kind(span: Column, values: dict[str, Column]) -> Column:
    return coalesce(
        *(when(span["kind"] == kind, value) for kind, value in values.items())
    )


def _matches_gazetteer(span: Column, gazetteer: Sequence[str]) -> Column:
    has_match = arrays_overlap(
        split(lower(span["text"]), " "), split(lit(" ".join(gazetteer)), " ")
    )
    return (span["kind"] == "name") & has_match


def _follows_cue(span: Column, cues: str) -> Column:
    """Check whether a cue precedes the span, with at most two filler words in between."""
    return span["before"].rlike(
        rf"(?i)(?<![a-z])(?:{cues})(?:\W+(?:at|is|me|no|number|on|to|us|was)){{0,2}}\W+\z"
    )


def _format_vote(span: Column) -> Column:
    checks = {
        name: kind.well_formed(span["text"])
        for name, kind in KINDS.items()
        if kind.well_formed
    }
    return coalesce(2 * _by_kind(span, checks).cast("int") - 1, lit(0))


def _affix_vote(span: Column) -> Column:
    checks = {
        "email": lower(substring_index(span["text"], ".", -1)).isin(TOP_LEVEL_DOMAINS),
        "card": span["text"].rlike(CARD_ISSUER_PATTERN)
        & length(span["text"]).between(13, 23),
        "secret": when(span["text"].rlike(KEY_PREFIX_PATTERN), True),
    }
    return coalesce(2 * _by_kind(span, checks).cast("int") - 1, lit(0))


def _cue_vote(span: Column) -> Column:
    return _vote(
        _by_kind(
            span, {name: _follows_cue(span, kind.cues) for name, kind in KINDS.items()}
        )
    )


# Each entry pairs a labeling function (1 = PII, -1 = not PII, 0 = abstain) with its prior accuracy.
LABELERS: dict[str, tuple[Callable[[Column], Column], float]] = {
    "regex_format": (_format_vote, 0.97),
    "regex_filler": (
        lambda span: -_vote(span["text"].rlike(r"^(\w)(?:\1|\W)*+$|^(\p{L}++) \2\b")),
        0.85,
    ),
    "gazetteer_affix": (_affix_vote, 0.7),
    "gazetteer_given_name": (
        lambda span: _vote(_matches_gazetteer(span, GIVEN_NAMES)),
        0.8,
    ),
    "gazetteer_surname": (lambda span: _vote(_matches_gazetteer(span, SURNAMES)), 0.7),
    "gazetteer_impersonal": (
        lambda span: -_vote(_matches_gazetteer(span, NON_PERSON_WORDS)),
        0.95,
    ),
    "context_cue": (_cue_vote, 0.9),
    "context_impersonal": (lambda span: -_vote(_follows_cue(span, NON_PII_CUES)), 0.9),
}

# Features not used by any labeling function. The span classifier learns their weights.
SPAN_FEATURES: dict[str, Callable[[Column], Column]] = {
    "assigned": lambda span: span["before"].rlike(r"[:=][ \"']*\z"),
    "quoted": lambda span: span["after"].rlike(r"^[\"'>)]"),
    "starts_sentence": lambda span: span["before"].rlike(r"(?:^|[.!?]\s+|\n)\z"),
    "long": lambda span: length(span["text"]) >= 13,
}


def candidates(text: Column) -> Column:
    """Return an array of candidate spans with ``kind``, ``start``, ``end``, ``certain``, ``votes`` and ``traits``.

    Offsets are zero-based code point positions, with an exclusive end. Spans are in ``KINDS`` order, then by start.
    Matches of the same kind are leftmost and non-overlapping.
    """

    def extract_spans(triggers: Column) -> Column:
        matches = [
            when(triggers[kind.trigger], _find_matches(text, name, kind.pattern))
            for name, kind in KINDS.items()
        ]
        return flatten(F.filter(array(*matches), lambda spans: spans.isNotNull()))

    def annotate_span(span: Column) -> Column:
        def build_candidate(votes: Column) -> Column:
            is_certain = span["kind"].isin(*CERTAIN_KINDS) & (
                votes[list(LABELERS).index("regex_format")] == 1
            )
            features = array(
                *(feature(span).cast("int") for feature in SPAN_FEATURES.values())
            )
            span_cols = alias_columns(
                kind=span["kind"], start=span["start"], end=span["end"]
            )
            return struct(
                *span_cols,
                *alias_columns(certain=is_certain, votes=votes, traits=features),
            )

        return let(
            array(*(labeler(span) for labeler, _ in LABELERS.values())), build_candidate
        )

    return transform(let(_evaluate_triggers(text), extract_spans), annotate_span)


def _evaluate_triggers(text: Column) -> Column:
    return struct(
        *alias_columns(at=text.contains("@"), digit=text.rlike("[0-9]"), always="true")
    )


def _find_matches(text: Column, kind: str, pattern: str) -> Column:
    """Return regex matches with their offsets and surrounding context, or null if there are none.

    Spark does not return offsets with the matches, so they are computed as a prefix sum of match and gap lengths.
    """

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            span_cols = alias_columns(
                kind=lit(kind), start=end - length(matches[i]), end=end
            )
            context_cols = alias_columns(
                before=right(gaps[i], lit(CONTEXT_CHARS)),
                after=gaps[i + 1].substr(1, CONTEXT_CHARS),
            )
            return struct(*span_cols, matches[i].alias("text"), *context_cols)

        segment_lengths = transform(
            matches, lambda match, i: length(gaps[i]) + length(match)
        )
        return transform(prefix_scan(segment_lengths, lambda a, b: a + b), build_span)

    def locate_if_matched(matches: Column) -> Column:
        return when(
            size(matches) > 0,
            let(split(text, pattern), lambda gaps: locate_matches(matches, gaps)),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), locate_if_matched)
