"""DuckDB expressions shared by the jobs' reference queries.

The queries favour readability over performance and share no logic with the Spark code.
"""

# Match Unicode whitespace explicitly, since \s is ASCII-only in DuckDB's regex dialect.
WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"

ROSTER_VISITS = (
    "(SELECT * FROM visits WHERE username IN (SELECT username FROM agent_roster))"
)

_CLOCK_TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def timestamp(expr: str) -> str:
    """Return SQL that parses ``yyyy-MM-dd HH:mm:ss`` with a space or ``T`` separator, or null if invalid."""
    matches_format = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T]{_CLOCK_TIME_PATTERN}') AND {expr} NOT LIKE '0000%'"
    return f"(CASE WHEN {matches_format} THEN try_strptime(replace({expr}, 'T', ' '), '%Y-%m-%d %H:%M:%S') END)"


def parse_duration(expr: str, pattern: str = "[0-9]{1,4}:[0-5][0-9]:[0-5][0-9]") -> str:
    """Return SQL that parses an ``H:MM:SS`` duration into seconds, or null if invalid."""
    hours, minutes, seconds = (
        f"TRY_CAST(split_part({expr}, ':', {part}) AS BIGINT)" for part in (1, 2, 3)
    )
    return f"(CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {hours} * 3600 + {minutes} * 60 + {seconds} END)"


def parse_clock_time(expr: str) -> str:
    """Return SQL that parses an ``HH:mm:ss`` time into seconds since midnight, or null if invalid."""
    return f"CAST({parse_duration(expr, _CLOCK_TIME_PATTERN)} AS INTEGER)"


def valid(minutes: str) -> str:
    """Return a SQL predicate that checks a duration is non-null, finite and non-negative."""
    return f"coalesce(isfinite({minutes}) AND {minutes} >= 0, false)"


def round_half_even(expr: str) -> str:
    """Return SQL that rounds to the nearest integer, with ties to even (banker's rounding)."""
    return f"(CASE WHEN abs(({expr}) - trunc({expr})) = 0.5 THEN 2 * round(({expr}) / 2) ELSE round({expr}) END)"


def to_whole_minutes(minutes: str) -> str:
    """Return SQL that rounds a duration to whole minutes as a BIGINT, or null if the cast fails."""
    return f"TRY_CAST({round_half_even(minutes)} AS BIGINT)"


def round_two_decimals(expr: str) -> str:
    """Return SQL that rounds half-even to two decimal places, matching the published values."""
    return f"({round_half_even(f'({expr}) * 100')} / 100)"


def normalise_text(expr: str) -> str:
    """Return SQL that lowercases text, trims outer spaces and collapses repeated spaces."""
    return f"lower(trim(regexp_replace({expr}, ' +', ' ', 'g'), ' '))"
