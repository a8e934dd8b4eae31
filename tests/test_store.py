from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from scripdesk.scratch import materialize, new_scratch_path, scratch_scope
from scripdesk.sources import store as store_module
from scripdesk.sources.folders import Folder
from scripdesk.sources.store import Store
from scripdesk.sources.tables import Inputs, read_table
from tests.support import make_df, read_report_rows, collect_sorted_tuples


def make_key_value_df(spark, *rows):
    return make_df(spark, "key INT, value STRING", rows)


def test_release_replaces_only_written_tables(spark, output):
    with Store(spark, output).release() as release:
        release.replace("first", make_key_value_df(spark, (1, "a")))
        release.replace("second", make_key_value_df(spark, (2, "b")))
    store = Store(spark, output)
    with store.release() as release:
        release.replace(
            "first", store.read("first").union(make_key_value_df(spark, (3, "c")))
        )
    assert store.names() == ["first", "second"]
    assert collect_sorted_tuples(Store(spark, output).read("first")) == [
        (1, "a"),
        (3, "c"),
    ]
    assert collect_sorted_tuples(store.read("second")) == [(2, "b")]
    assert store.find("third") is None


def test_failed_write_leaves_published_tables_and_files_intact(spark, output):
    store = Store(spark, output)
    with store.release() as release:
        release.replace("first", make_key_value_df(spark, (1, "old")))
    existing_files = {path for path in Path(output).rglob("*") if path.is_file()}
    with pytest.raises(PySparkException, match="stopped"), store.release() as release:
        release.replace("first", make_key_value_df(spark, (1, "new")))
        release.replace(
            "second",
            spark.range(1).selectExpr("STRING(raise_error('stopped')) AS value"),
        )
    assert store.names() == ["first"]
    assert collect_sorted_tuples(store.read("first")) == [(1, "old")]
    assert all(path.exists() for path in existing_files)


def test_only_one_concurrent_release_commits(spark, output):
    with pytest.raises(FileExistsError), Store(spark, output).release() as slow_release:
        slow_release.replace("table", make_key_value_df(spark, (1, "slow")))
        with Store(spark, output).release() as fast_release:
            fast_release.replace("table", make_key_value_df(spark, (1, "quick")))
    assert collect_sorted_tuples(Store(spark, output).read("table")) == [(1, "quick")]


def test_upserts_replace_all_rows_per_key_and_trigger_compaction(
    spark, output, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_CHANGE_SETS", 2)
    steps = [
        (
            [(None, "n"), (1, "a"), (1, "a"), (2, "b"), (3, "c")],
            [],
            [(None, "n"), (1, "a"), (1, "a"), (2, "b"), (3, "c")],
        ),
        ([(None, "m"), (1, "x")], [2], [(None, "m"), (1, "x"), (3, "c")]),
        ([(2, "y"), (2, "y")], [1], [(None, "m"), (2, "y"), (2, "y"), (3, "c")]),
        ([(4, "d")], [None], [(2, "y"), (2, "y"), (3, "c"), (4, "d")]),
        ([], [], [(2, "y"), (2, "y"), (3, "c"), (4, "d")]),
    ]
    for rows, deleted_keys, expected in steps:
        with Store(spark, output).release() as release:
            release.upsert(
                "table",
                make_key_value_df(spark, *rows),
                ["key"],
                cleared=make_df(spark, "key INT", zip(deleted_keys)),
            )
        assert collect_sorted_tuples(Store(spark, output).read("table")) == expected
    assert (
        collect_sorted_tuples(spark.read.parquet(Store(spark, output).path("table")))
        == expected
    )


def test_small_upserts_are_compacted_without_rewriting_large_base_table(
    spark, output, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_CHANGE_SETS", 2)
    store = Store(spark, output)
    with store.release() as release:
        release.replace(
            "table",
            spark.range(5000).selectExpr("int(id) AS key", "md5(string(id)) AS value"),
        )
    base_path = store.path("table")
    unchanged_rows = collect_sorted_tuples(store.read("table").filter("key > 2"))
    steps = [
        ([(0, "a"), (None, "n")], [1], [(None, "n"), (0, "a")]),
        ([(0, "b"), (0, "b")], [2], [(None, "n"), (0, "b"), (0, "b")]),
        ([], [None], [(0, "b"), (0, "b")]),
        ([(1, "c")], [1], [(0, "b"), (0, "b"), (1, "c")]),
        ([(None, "m")], [0], [(None, "m"), (1, "c")]),
    ]
    for rows, deleted_keys, expected in steps:
        with store.release() as release:
            release.upsert(
                "table",
                make_key_value_df(spark, *rows),
                ["key"],
                cleared=make_df(spark, "key INT", zip(deleted_keys)),
            )
        assert (
            collect_sorted_tuples(
                Store(spark, output).read("table").filter("key IS NULL OR key < 2")
            )
            == expected
        )
        assert len(release.entries["table"].changes) <= 2
    assert store.path("table") == base_path
    assert collect_sorted_tuples(store.read("table")) == [*expected, *unchanged_rows]


def test_manifests_are_listed_only_when_another_run_has_published(
    spark, output, monkeypatch
):
    store = Store(spark, output)
    for writer, value in ((store, "own"), (Store(spark, output), "other")):
        with writer.release() as release:
            release.replace("table", make_key_value_df(spark, (1, value)))
        assert collect_sorted_tuples(store.read("table")) == [(1, value)]
    monkeypatch.setattr(
        Folder, "last_name", lambda *_: pytest.fail("The manifests were listed.")
    )
    with store.release() as release:
        release.replace(
            "table", store.read("table").union(make_key_value_df(spark, (2, "more")))
        )
    assert collect_sorted_tuples(store.read("table")) == [(1, "other"), (2, "more")]


def test_upsert_allows_new_columns_but_rejects_key_change(spark, output):
    store = Store(spark, output)
    for df in (
        make_key_value_df(spark, (1, "a")),
        make_key_value_df(spark, (2, "b")).selectExpr("*", "7 AS extra"),
    ):
        with store.release() as release:
            release.upsert("table", df, ["key"])
    assert collect_sorted_tuples(store.read("table")) == [(1, "a", None), (2, "b", 7)]
    with pytest.raises(ValueError, match="by the key key"), store.release() as release:
        release.upsert("table", df, ["value"])


def test_superseded_lists_unreferenced_releases(spark, output):
    store = Store(spark, output)
    assert store.superseded() == []
    for table_name in ("kept", "replaced", "replaced"):
        with store.release() as release:
            release.replace(table_name, spark.range(1))
    assert [Path(folder).name[:9] for folder in store.superseded()] == ["000000002"]


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    outer_df = materialize(spark.range(3), "outside")
    with scratch_scope(spark):
        inner_dir = Path(
            materialize(outer_df, "inside").inputFiles()[0].removeprefix("file://")
        ).parent
        assert inner_dir.exists()
    assert not inner_dir.exists()
    assert outer_df.count() == 3


def test_replace_split_overwrites_tables_that_receive_no_rows(spark, output):
    store = Store(spark, output)
    for rows in ([(1, "a"), (2, "b")], [(3, "a")]):
        with store.release() as release:
            release.replace_split(
                {"a": "table_a", "b": "table_b"},
                make_key_value_df(spark, *rows),
                "value",
            )
    assert collect_sorted_tuples(store.read("table_a")) == [(3,)]
    assert spark.read.parquet(store.path("table_b")).columns == ["key"]
    assert store.read("table_b").isEmpty()


def test_reports_preserve_spaces_quotes_and_newlines(spark, output):
    store, text = Store(spark, output), ' a,"b"\nc '
    with store.release() as release:
        release.export(
            "report", make_key_value_df(spark, (1, text), (2, "other")), ["key"]
        )
    assert read_report_rows(f"{store.path('report')}/key=1") == [{"value": text}]
    assert collect_sorted_tuples(store.read("report")) == [(1, text), (2, "other")]


def test_report_errors_publishes_all_rows_and_logs_a_sample(spark, output, caplog):
    store = Store(spark, output)
    with store.release() as release:
        release.report_errors("skipped", spark.range(50))
    assert store.read("skipped").count() == 50
    assert (
        sum(record.levelname == "ERROR" for record in caplog.records)
        == store_module.LOGGED_ERRORS + 1
    )


def test_scratch_path_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert new_scratch_path(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "test")


def test_input_dataframes_are_conformed_to_declared_schema(spark):
    schema = "DivNo DOUBLE, SNO INT, batch_id INT, register_id INT, pay_date DATE, amount INT, `a.note` STRING"
    source = Inputs(
        tables={
            "payments": make_df(spark, schema, [(81.0, 5, 1, 2, None, 10, "kept")]),
            "visits": spark.range(1),
        }
    )
    assert collect_sorted_tuples(
        read_table(spark, source, "payments", keep_unknown=True)
    ) == [(1, 2, 5, "81.0", None, None, 10, None, "kept")]
    with pytest.raises(ValueError, match="queue_no"):
        read_table(spark, source, "visits")
    with pytest.raises(ValueError, match="registers"):
        read_table(spark, source, "registers")
