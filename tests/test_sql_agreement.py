"""Compare each job's output with its reference SQL query, for jobs that can be expressed in SQL."""

from __future__ import annotations

import importlib
import importlib.util

import pytest

from scripdesk.cli import discover_jobs
from tests.support import assert_same_rows, create_duckdb_connection


def _load_sql_statements() -> dict[str, str]:
    statements = {}
    for job_name, job in discover_jobs().items():
        module_name = f"{job.__module__}_sql"
        if importlib.util.find_spec(module_name) and (
            sql := getattr(importlib.import_module(module_name), job_name.upper(), None)
        ):
            statements[job_name] = sql
    return statements


SQL_STATEMENTS = _load_sql_statements()

# Together, these jobs cover every join type that uses a different query plan for large tables.
JOBS_WITH_JOINS = [
    "batch_by_batch_reconciliation",
    "call_report_changes",
    "dividend_reconciliation",
    "ledger_change_log",
    "ledger_version_history",
    "leftover_match_suggestions",
    "linked_shareholder_accounts",
    "mailed_call_history",
    "missed_call_callbacks",
    "reconciliation_preview",
    "repeat_visit_rate",
    "unmatched_payment_reasons",
    "visitor_name_clusters",
]


def _assert_job_matches_sql(spark, job_name: str, input_dir: str) -> None:
    assert_same_rows(
        discover_jobs()[job_name](spark, input_dir).toArrow(),
        create_duckdb_connection(input_dir)
        .sql(SQL_STATEMENTS[job_name])
        .to_arrow_table(),
    )


@pytest.mark.parametrize("tables", ["ordinary", "awkward", "empty"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_reference_sql(spark, folders, name, tables):
    _assert_job_matches_sql(spark, name, folders[tables])


@pytest.mark.parametrize("name", JOBS_WITH_JOINS)
def test_job_matches_reference_sql_without_broadcast_joins(
    spark, folders, without_broadcasts, name
):
    _assert_job_matches_sql(spark, name, folders["awkward"])


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_reference_sql_returns_rows_for_edge_case_dataset(folders, name):
    assert (
        create_duckdb_connection(folders["awkward"])
        .sql(SQL_STATEMENTS[name])
        .to_arrow_table()
        .num_rows
        > 0
    )
