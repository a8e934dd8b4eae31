"""Test that joins on large tables with few matches avoid shuffling unmatched rows without changing results."""

from __future__ import annotations

import pytest

from scripdesk.operators import joins
from scripdesk.operators.dividends import batches, matching
from scripdesk.sources.store import Store
from scripdesk.sources.tables import read_tables
from tests.samples import make_payment_batch, january, make_ledger_row, payment
from tests.support import (
    make_df,
    make_inputs,
    count_shuffled_rows,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.usefixtures("without_broadcasts")


@pytest.fixture
def rows(spark):
    """Return 3,000 skewed rows: a third have key 0, and a tenth of the rest have a null key."""
    return spark.range(3000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 10 > 0 THEN id END AS key"
    )


@pytest.fixture
def partners(spark):
    return spark.range(0, 9000, 7).selectExpr("nullif(id, 7) AS key", "-id AS value")


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_sparse_lookup_join_matches_standard_join(rows, partners, how, nulls_match):
    joined_df = joins.lookup_join(
        rows, partners, ["key"], how, nulls_match=nulls_match, sparse=True
    )
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        joins.equi_join(rows, partners, ["key"], how, nulls_match)
    )


def test_saturated_bloom_filter_does_not_change_join_result(
    rows, partners, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BLOCKS", 1)
    joined_df = joins.lookup_join(rows, partners, ["key"], sparse=True)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        joins.equi_join(rows, partners, ["key"], "left")
    )


@pytest.mark.parametrize(
    ("own", "theirs"),
    [
        ("5", "5L"),
        ("0D", "DOUBLE('-0')"),
        ("'a' COLLATE UTF8_LCASE", "'A' COLLATE UTF8_LCASE"),
    ],
)
def test_bloom_filter_keeps_equal_keys_with_different_representations(
    spark, own, theirs
):
    candidates_df, unmatched_df = joins.split_by_bloom_filter(
        *(spark.range(1).selectExpr(f"{key_expr} AS key") for key_expr in (own, theirs))
    )
    assert (candidates_df.count(), unmatched_df.count()) == (1, 0)


def test_batch_update_does_not_shuffle_unmatched_ledger_rows(spark, monkeypatch):
    source = make_inputs(
        spark,
        dividend_ledger=[
            make_ledger_row(shareholder_no, 1) for shareholder_no in range(3000)
        ],
        payments=[payment(5, "1", 2)],
        payment_batches=[make_payment_batch(1, 10, 7)],
    )
    shuffled_row_counts = []
    original_materialize = joins.materialize

    def count_and_materialize(df, purpose):
        shuffled_row_counts.append(count_shuffled_rows(df))
        return original_materialize(df, purpose)

    monkeypatch.setattr(joins, "materialize", count_and_materialize)
    ledger_df, payments_df = read_tables(spark, source, "dividend_ledger", "payments")
    batches_df, registers_df = read_tables(
        spark, source, "payment_batches", "registers"
    )
    matches_df = batches.match_batches(
        matching.with_match_key(payments_df), batches_df, ledger_df
    )
    updated_df = batches.apply_batches(
        ledger_df, count_and_materialize(matches_df, "matches"), registers_df
    )
    assert max(*shuffled_row_counts, count_shuffled_rows(updated_df)) < 100
    expected = [
        (shareholder_no, january(2) if shareholder_no == 5 else None)
        for shareholder_no in range(3000)
    ]
    assert (
        collect_sorted_tuples(updated_df, "shareholder_no", "payment_date") == expected
    )


def test_read_after_upsert_does_not_shuffle_unchanged_rows(spark, output):
    store = Store(spark, output)
    with store.release() as release:
        release.replace(
            "table",
            spark.range(3000).selectExpr("nullif(id, 0) AS key", "'old' AS value"),
        )
    with store.release() as release:
        updates_df = make_df(
            spark, "key BIGINT, value STRING", [(None, "new"), (1, "new")]
        )
        release.upsert(
            "table", updates_df, ["key"], cleared=make_df(spark, "key BIGINT", [(2,)])
        )
    merged_df = store.read("table")
    assert count_shuffled_rows(merged_df) < 100
    assert collect_sorted_tuples(merged_df) == [
        (None, "new"),
        (1, "new"),
        *((key, "old") for key in range(3, 3000)),
    ]
