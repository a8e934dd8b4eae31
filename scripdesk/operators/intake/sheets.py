"""Convert decoded sheets of any layout to tables: header normalisation, validation and type inference.

These operators take the chunks produced by ``sources.xlsx.decode_sheets``. Each chunk includes its sheet's headers,
so validating a sheet and resolving its column names require no join or shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    format_string,
    get,
    isnull,
    lit,
    map_filter,
    map_keys,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import StructType

from scripdesk.functions.cells import cell_as, format_cell_as_text
from scripdesk.functions.columns import (
    first_matching_label,
    make_unique_names,
    alias_columns,
)
from scripdesk.functions.numbers import nearest_integer
from scripdesk.functions.text import normalize_header

CELL_VALUES = (
    "cell.text AS text_value",
    "cell.number AS number_value",
    "cell.bool AS bool_value",
    "cell.is_date",
)

# Minimum fraction of a wide-table column's cells that must match a type. Otherwise the column falls back to string.
TYPE_INFERENCE_THRESHOLD = 0.8


def validate_sheets(chunks: DataFrame) -> DataFrame:
    """Add the normalised column names as ``names`` and the validation status as ``verdict``.

    The status is the decoding error if there is one, ``bad_header`` for non-text headers or duplicate names,
    and ``ok`` otherwise.
    """

    def get_column_name(column_no: Column, header: Column) -> Column:
        text = when(isnull(header), format_string("Unnamed: %s", column_no)).otherwise(
            header.text
        )
        return normalize_header(text)

    distinct_name_count = "size(array_distinct(array_compact(map_values(names))))"
    status = expr(
        f"coalesce(fault, if({distinct_name_count} < size(names), 'bad_header', 'ok'))"
    )
    return chunks.withColumn(
        "names", transform_values("headers", get_column_name)
    ).withColumn("verdict", status)


def verdicts(validated_df: DataFrame) -> DataFrame:
    """Return one validation result per workbook."""
    return validated_df.filter("piece_no = 0").drop("rows")


def rejected_workbooks(validated_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return workbooks that cannot be loaded, with the ``reason``. Having no data rows does not cause rejection."""
    rejected_df = verdicts(validated_df).filter("verdict NOT IN ('ok', 'no_rows')")
    return rejected_df.selectExpr(
        "workbook_id", "file_name", *extra_cols, "verdict AS reason"
    )


def find_unreadable_workbooks(chunks: DataFrame) -> DataFrame:
    """Return workbooks whose sheet could not be decoded, with the ``reason``."""
    return chunks.filter("fault IS NOT NULL").selectExpr(
        "workbook_id", "file_name", "fault AS reason"
    )


def extract_named_cells(validated_df: DataFrame) -> DataFrame:
    """Return one row per cell of the valid sheets, with its normalised column name. Supports mixed layouts."""
    cells = _explode_cells(validated_df.filter("verdict = 'ok'"), "names")
    return cells.selectExpr(
        "workbook_id", "row_no", "names[column_no] AS column_name", *CELL_VALUES
    )


def extract_raw_cells(chunks: DataFrame) -> DataFrame:
    """Return one row per cell with its raw header, plus a null-valued row per column for sheet row 1."""
    header_row = "array(named_struct('row_no', 1, 'cells', transform_values(headers, (place, header) -> NULL)))"
    rows = expr(f"if(piece_no = 0, concat({header_row}, rows), rows)")
    cells = _explode_cells(chunks.withColumn("rows", rows), "headers")
    name_expr = "coalesce(headers[column_no].text, concat('Unnamed: ', column_no)) AS column_name"
    return cells.selectExpr(
        "workbook_id", "row_no", "column_no", name_expr, *CELL_VALUES
    )


def infer_column_types(
    cells: DataFrame, group_cols: Sequence[str], threshold: float = 1.0
) -> DataFrame:
    """Count each column's values and infer the narrowest type matching at least a ``threshold`` fraction of them."""
    counts = cells.groupBy(*group_cols).agg(
        *alias_columns(
            filled_cells="count_if(row_no > 1)",
            booleans="count(bool_value)",
            dates="count_if(is_date)",
            wholes=count_if(nearest_integer("number_value") == col("number_value")),
            numbers="count(number_value)",
        )
    )
    type_counts = {
        "empty": "0",
        "boolean": "booleans",
        "timestamp": "dates",
        "bigint": "if(wholes = numbers, wholes, 0)",
        "double": "numbers",
    }
    type_conditions = {
        name: expr(f"{count} >= {threshold} * filled_cells")
        for name, count in type_counts.items()
    }
    inferred_type = first_matching_label(type_conditions, "string")
    return counts.select(
        *group_cols, "filled_cells", *alias_columns(inferred_type=inferred_type)
    )


def extract_sheet_rows(
    sheets: DataFrame, names: Sequence[str]
) -> tuple[DataFrame, list[Column]]:
    """Return the exploded sheet rows and a cell expression for each name, which is null if the cell is missing.

    Column positions are resolved once per chunk rather than once per row.
    """

    def find_column_no(name: Column) -> Column:
        return get(map_keys(map_filter("names", lambda _, header: header == name)), 0)

    indexed_df = sheets.withColumn(
        "places", transform(lit(list(names)), find_column_no)
    )
    cells = [expr(f"cells[places[{index}]]") for index in range(len(names))]
    return indexed_df.selectExpr("*", "inline(rows)").drop("rows"), cells


def resolve_column_types(
    validated_df: DataFrame, schema_ddl: str = ""
) -> dict[str, str]:
    """Map each normalised column name in the valid sheets to its type, sorted by name.

    Types declared in ``schema_ddl`` override inferred types. The default is string.
    """
    names_df = (
        verdicts(validated_df)
        .filter("verdict = 'ok'")
        .selectExpr("explode(map_values(names)) AS column_name")
        .distinct()
    )
    inferred_df = infer_column_types(
        extract_named_cells(validated_df), ["column_name"], TYPE_INFERENCE_THRESHOLD
    )
    types_df = names_df.join(inferred_df, "column_name", "left")
    types = dict(
        types_df.selectExpr(
            "column_name", "coalesce(inferred_type, 'string')"
        ).collect()
    )
    if schema_ddl:
        types |= {
            field.name.lower(): field.dataType.simpleString()
            for field in StructType.fromDDL(schema_ddl)
        }
    return dict(sorted(types.items()))


def sheets_to_table(validated_df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Combine the rows of all valid sheets into one table, adding an underscore to blank or conflicting column names."""
    rows, cells = extract_sheet_rows(validated_df.filter("verdict = 'ok'"), list(types))
    key_cols = ["workbook_id", "row_no"]
    return rows.select(*key_cols, *map(cell_as, cells, types.values())).toDF(
        *key_cols, *make_unique_names(types, key_cols)
    )


def misfit_cells(validated_df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Return cells that ``sheets_to_table`` sets to null due to a type mismatch, with their values as text."""
    cell = col("cell")
    mismatch_conditions = {
        dtype: col("column_name").isin([name for name in types if types[name] == dtype])
        & cell_as(cell, dtype).isNull()
        for dtype in sorted({"string", *types.values()})
    }
    cells = _explode_cells(validated_df.filter("verdict = 'ok'"), "names").withColumn(
        "column_name", expr("names[column_no]")
    )
    mismatch_cols = alias_columns(
        expected=first_matching_label(mismatch_conditions, ""),
        value=format_cell_as_text(cell),
    )
    return cells.select("workbook_id", "row_no", "column_name", *mismatch_cols).filter(
        "expected <> ''"
    )


def _explode_cells(chunks: DataFrame, header_col: str) -> DataFrame:
    rows = chunks.selectExpr("workbook_id", header_col, "inline(rows)")
    return rows.selectExpr(
        "workbook_id", header_col, "row_no", "explode(cells) AS (column_no, cell)"
    )
