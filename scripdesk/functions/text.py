"""Pattern matching and normalization for free text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    rlike,
    sha2,
    trim,
    when,
)

from scripdesk.functions.columns import ColumnOrName, as_column

# Regex flags: match Unicode digits and whitespace, and treat only a line feed as a line terminator.
UNICODE_FLAGS = "(?Ud)"

SHA256_HEX_LENGTH = 64

# Patterns for parsing regex syntax: a character class, a fixed-width token, such tokens up to a wildcard like .* or
# .+?, one alternative without nested groups, and the flags and backreferences that prevent rewriting.
_CHAR_CLASS_PATTERN = r"\[(?:\\.|[^\[\]\\])+\]"
_FIXED_WIDTH_PATTERN = rf"(?:\\[dswDSWnt]|\\\W|{_CHAR_CLASS_PATTERN}|[^\\\[\](){{}}|*+?^$])(?:\{{([0-9]+)\}})?"
_WILDCARD_SEGMENT_PATTERN = (
    rf"(?P<part>(?:{_FIXED_WIDTH_PATTERN})*?)\.(?P<gap>[*+])\??+(?!\+)"
)
_ALTERNATIVE_PATTERN = rf"\|((?:\\.|{_CHAR_CLASS_PATTERN}|\((?:\\.|{_CHAR_CLASS_PATTERN}|[^()\[\\])*\)|[^|()\[\\])*)"
_UNSUPPORTED_SYNTAX_PATTERN = r"\(\?[a-zA-Z-]|\\[1-9kQG]"


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the pattern matches the entire text, including any trailing newline."""
    return rlike(text, lit(rf"\A(?:{pattern})\z"))


def contains_pattern(text: ColumnOrName, pattern: str) -> Column:
    """Check whether a Unicode-aware search finds the pattern. Null text returns false, never null."""
    return coalesce(
        rlike(text, lit(UNICODE_FLAGS + linearize_pattern(pattern))), lit(False)
    )


def linearize_pattern(pattern: str) -> str:
    """Rewrite a search pattern so that fixed-width segments separated by ``.*`` or ``.+`` match in linear time.

    The original backtracks through every combination of segment positions. Wildcards cannot cross a newline, so only
    a segment's first occurrence on each line and occurrences spanning the line end matter. The equivalent rewritten
    pattern tries only those. Alternatives of any other form are left unchanged.
    """
    alternatives = re.findall(_ALTERNATIVE_PATTERN, f"|{pattern}")
    if "|".join(alternatives) != pattern or re.search(
        _UNSUPPORTED_SYNTAX_PATTERN, pattern
    ):
        return pattern
    return "|".join(map(_linearize_alternative, alternatives))


def strip_whitespace(text: ColumnOrName) -> Column:
    """Strip all leading and trailing whitespace, including the tabs and non-breaking spaces that ``trim`` leaves."""
    return regexp_replace(text, UNICODE_FLAGS + r"\A\s+|(?<!\s)\s++\z", "")


def tidy_text(text: ColumnOrName) -> Column:
    """Normalize text for comparison by lowercasing, trimming and collapsing repeated spaces."""
    trimmed = trim(text)
    # Repeated spaces are rare, and checking for them is much cheaper than the regex replacement.
    return lower(
        when(trimmed.contains("  "), regexp_replace(trimmed, "  +", " ")).otherwise(
            trimmed
        )
    )


def normalize_header(header: ColumnOrName) -> Column:
    """Convert a spreadsheet header to a column name: ``" Div No"`` becomes ``divno``."""
    return lower(replace(strip_whitespace(header), lit(" ")))


def compact_key(text: ColumnOrName) -> Column:
    """Build a bounded-size join key: the text itself if short, otherwise its SHA-256 digest."""
    text = as_column(text)
    return when(octet_length(text) < SHA256_HEX_LENGTH, text).otherwise(sha2(text, 256))


def _linearize_alternative(pattern: str) -> str:
    prefix = ""
    while match := re.match(_WILDCARD_SEGMENT_PATTERN, pattern):
        segment, pattern = (
            match["part"] + "." * (match["gap"] == "+"),
            pattern[match.end() :],
        )
        width = sum(
            int(repeat_count or 1)
            for repeat_count in re.findall(_FIXED_WIDTH_PATTERN, segment)
        )
        prefix += rf"(?>.*?(?={segment}))(?:.+?(?=.{{0,{width}}}\n))??{segment}"
    return rf"(?<!.){prefix}.*?{pattern}" if prefix else pattern
