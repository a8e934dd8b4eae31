"""Helpers for building column lists and expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, explode, expr, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def alias_columns(**expressions: Column | str) -> list[Column]:
    """Build aliased columns for ``select`` or ``agg`` from ``name=column`` or ``name="SQL expression"``."""
    return [
        expr(f"{value} AS `{name}`") if isinstance(value, str) else value.alias(name)
        for name, value in expressions.items()
    ]


def quoted(names: Iterable[str]) -> list[str]:
    """Backtick-quote column names so that Spark treats dots and spaces literally."""
    return ["`" + name.replace("`", "``") + "`" for name in names]


def make_unique_names(
    requested_names: Iterable[str], existing_names: Iterable[str]
) -> list[str]:
    """Append underscores to names that collide, case-insensitively, with each other or with ``existing_names``."""
    unique_names = []
    used_names = {"", *map(str.lower, existing_names)}
    for name in requested_names:
        while name.lower() in used_names:
            name += "_"
        unique_names.append(name)
        used_names.add(name.lower())
    return unique_names


def evaluate_once(value: Column) -> Column:
    """Evaluate an expensive expression once per row, even if downstream filters reference it.

    Predicate pushdown would otherwise inline the expression into each filter. The generator prevents this.
    """
    return explode(array(value))


def first_matching_label(conditions: Mapping[str, Column], default: str) -> Column:
    """Return the label of the first true condition, or ``default``. Null conditions are treated as false."""
    (label, condition), *rest = conditions.items()
    case_expr = when(condition, label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def recode(value: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Replace the values listed in ``mapping`` and keep all others."""
    value = as_column(value)
    return coalesce(*(when(value == old, new) for old, new in mapping.items()), value)
