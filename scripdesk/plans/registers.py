"""Reconcile registers in their source system's table layout, as described in ``sources.ledger_family``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from scripdesk.operators.dividends import matching
from scripdesk.operators.dividends.matching import MATCH_KEY, LEDGER_KEY, PaymentColumns
from scripdesk.operators.dividends.updates import UpdatePolicy, apply_payments
from scripdesk.operators.joins import lookup_join
from scripdesk.operators.shaping import union_all
from scripdesk.plans.outputs import write_outcomes
from scripdesk.sources.ledger_family import (
    LedgerColumns,
    TableScan,
    TableInfo,
    find_ledgers,
    find_payments,
    read_ledger_tables,
    scan_tables,
)
from scripdesk.sources.store import Release, Store
from scripdesk.sources.tables import Source, read_table

# Ledger column names in the source system.
SOURCE_COLUMNS = LedgerColumns(
    "ShareholderNo",
    "DividendNo",
    "DividendPaymentDate",
    "DividendPaymentMethodCode",
    "DividendPaid",
)


def update_registers(
    spark: SparkSession,
    folder: str,
    source: Source,
    output: str | None = None,
    *,
    columns: LedgerColumns = SOURCE_COLUMNS,
    policy: UpdatePolicy = UpdatePolicy(),
) -> DataFrame:
    """Reconcile every register in a folder, overwrite only the requested dividend tables, and return their rows.

    Each table is published with its original name (e.g. ``Register3/Dividend2``) and columns, and takes precedence
    over the copy in ``folder`` on later runs. The flagged payment tables, each with a ``-preview`` and a
    ``-leftovers`` report, are published in the same release. ``source`` provides the ``registers`` table.
    """
    store = Store(spark, output)
    payment_scans = scan_tables(
        spark, find_payments(spark, folder), list(asdict(PaymentColumns()).values())
    )
    if not payment_scans:
        return read_ledger_tables(spark, [], columns)
    registers = (
        read_table(spark, source, "registers") if policy.spare_registers else None
    )

    with store.release() as release:
        keyed_payment_dfs = [
            release.cache(_build_keyed_payments(scan)) for scan in payment_scans
        ]
        keyed_payments = union_all(
            df.select(*MATCH_KEY, "pay_date", col("divno").cast("string"))
            for df in keyed_payment_dfs
        )
        requested_tables = _find_requested_tables(
            spark, find_ledgers(spark, folder), keyed_payments
        )
        ledger = read_ledger_tables(spark, [], columns).select(*MATCH_KEY, "ledger_no")
        for scan in scan_tables(
            spark, _current(store, requested_tables), list(asdict(columns).values())
        ):
            df = scan.rows.withColumns(columns.of_row())
            updated_ledger = apply_payments(
                lookup_join(
                    df, matching.aggregate_payments_by_key(keyed_payments), MATCH_KEY
                ),
                registers,
                policy,
            )
            column_to_field = {
                name: getattr(columns, name) for name in policy.set_columns
            }
            _write_per_table(
                release, scan, _set_fields(updated_ledger, column_to_field)
            )
            ledger = ledger.unionByName(df.select(*ledger.columns))

        ledger = release.cache(ledger.groupBy(*ledger.columns).count())
        write_outcomes(release, keyed_payments, ledger, PaymentColumns())
        ledger_row_counts = ledger.groupBy(*MATCH_KEY).agg(
            F.sum("count").alias("ledger_rows")
        )
        for scan, df in zip(payment_scans, keyed_payment_dfs):
            matches = lookup_join(df, ledger_row_counts, MATCH_KEY).fillna(
                {"ledger_rows": 0}
            )
            flagged_payments = _set_fields(
                matching.flag_matched(matches), {"matched_flag": "matched_flag"}
            )
            preview = _set_fields(
                matching.build_preview_rows(matches), {"match_status": "match_status"}
            )
            _write_per_table(release, scan, flagged_payments)
            _write_per_table(release, scan, preview, "-preview", "csv")
            _write_per_table(
                release,
                scan,
                matching.filter_unflagged_payments(flagged_payments),
                "-leftovers",
                "csv",
            )
    return read_ledger_tables(spark, _current(store, requested_tables), columns)


def _build_keyed_payments(payments: TableScan) -> DataFrame:
    has_flag = "matched_flag" in map(
        str.lower, payments.rows.schema["row"].dataType.names
    )
    flag_expr = "INT(row.matched_flag)" if has_flag else "INT(NULL)"
    field_exprs = (
        "BIGINT(row.sno) AS sno",
        "row.divno",
        "DATE(row.pay_date) AS pay_date",
        f"{flag_expr} AS matched_flag",
    )
    return matching.with_match_key(
        payments.rows.selectExpr("table_no", "register_id", "row", *field_exprs)
    )


def _find_requested_tables(
    spark: SparkSession, tables: Sequence[TableInfo], keyed: DataFrame
) -> list[TableInfo]:
    """Return the tables referenced by any payment. Only the keys of existing tables are collected to the driver."""
    if tables_without_register := [
        table.name for table in tables if table.register_id is None
    ]:
        raise ValueError(
            f"{tables_without_register[0]} lies outside any register's folder."
        )
    existing_keys = spark.createDataFrame(
        [(table.register_id, table.ledger_no) for table in tables], "a long, b long"
    )
    requested_keys = set(
        matching.get_requested_ledgers(keyed)
        .join(existing_keys.toDF(*LEDGER_KEY), list(LEDGER_KEY))
        .collect()
    )
    return [
        table
        for table in tables
        if (table.register_id, table.ledger_no) in requested_keys
    ]


def _current(store: Store, tables: Sequence[TableInfo]) -> list[TableInfo]:
    published_paths = store.paths()
    return [
        replace(table, path=published_paths.get(table.name, table.path))
        for table in tables
    ]


def _set_fields(df: DataFrame, column_to_field: dict[str, str]) -> DataFrame:
    """Copy columns into fields of the ``row`` struct, preserving the name casing and data type of existing fields."""
    row = col("row")
    existing_fields = {field.name.lower(): field for field in df.schema["row"].dataType}
    for column, field_name in column_to_field.items():
        target_field = existing_fields.get(field_name.lower(), df.schema[column])
        row = row.withField(
            f"`{target_field.name}`", col(column).cast(target_field.dataType)
        )
    return df.withColumn("row", row)


def _write_per_table(
    release: Release,
    scan: TableScan,
    df: DataFrame,
    suffix: str = "",
    format: str = "parquet",
) -> None:
    """Flatten the ``row`` structs and publish one table or report per scanned table, in a single pass."""
    output_names = {
        str(table_no): table.name + suffix for table_no, table in enumerate(scan.tables)
    }
    release.replace_split(
        output_names,
        df.selectExpr("table_no AS `source-table`", "row.*"),
        "source-table",
        format,
    )
