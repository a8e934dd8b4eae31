"""Numeric parsing, validation and rounding."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, substring_index, trim, when

from scripdesk.functions.columns import ColumnOrName, as_column, first_matching_label
from scripdesk.functions.text import is_full_match

COUNT_PATTERN = r"[0-9]{1,18}"
WHOLE_NUMBER_PATTERN = COUNT_PATTERN + r"(?:\.0+)?"
BIGINT_LIMIT = 2.0**63


def parse_count(text: ColumnOrName) -> Column:
    """Parse a string containing only ASCII digits as a bigint."""
    return when(is_full_match(text, COUNT_PATTERN), as_column(text).try_cast("bigint"))


def parse_whole_number(text: ColumnOrName) -> Column:
    """Parse a hand-entered or spreadsheet-formatted integer: ``81``, ``" 081"`` and ``81.0`` all return 81."""
    digits = substring_index(text, ".", 1)
    return when(
        is_full_match(text, f" *{WHOLE_NUMBER_PATTERN} *"), digits.try_cast("bigint")
    )


def whole_number_verdict(text: ColumnOrName) -> Column:
    """Classify text as valid if ``parse_whole_number`` succeeds, else missing, negative, fractional or malformed."""
    text = coalesce(trim(text), lit(""))
    patterns = {
        "missing": "",
        "valid": WHOLE_NUMBER_PATTERN,
        "negative": r"-[0-9]+(?:\.[0-9]+)?",
        "fractional": COUNT_PATTERN + r"\.[0-9]+",
    }
    return first_matching_label(
        {status: is_full_match(text, pattern) for status, pattern in patterns.items()},
        "malformed",
    )


def is_finite(value: ColumnOrName) -> Column:
    """Check whether a number is neither infinite nor NaN. Null input returns null."""
    return F.abs(value) <= sys.float_info.max


def is_valid_duration(minutes: ColumnOrName) -> Column:
    """Check whether a duration is finite and non-negative. Null input returns null."""
    return as_column(minutes).between(0.0, sys.float_info.max)


def valid_duration(minutes: ColumnOrName) -> Column:
    """Replace invalid durations with null so that aggregations ignore them."""
    minutes = as_column(minutes)
    return when(is_valid_duration(minutes), minutes)


def nearest_integer(value: ColumnOrName) -> Column:
    """Round half to even. Return null for NaN and values outside the bigint range."""
    value = as_column(value)
    return when(
        (value >= -BIGINT_LIMIT) & (value < BIGINT_LIMIT),
        rint(value).try_cast("bigint"),
    )


def two_decimals(value: ColumnOrName) -> Column:
    """Round to two decimals using the rule for published figures: scale by 100, round half to even, scale back."""
    return rint(as_column(value) * 100) / 100
