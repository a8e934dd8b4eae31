from __future__ import annotations

from pathlib import Path

import pytest

from scripdesk import cli
from scripdesk.sources.store import Store
from scripdesk.sources.tables import read_table
from tests.awkward import make_csv_file
from tests.support import collect_sorted_tuples


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.discover_jobs())


def test_options_are_passed_to_job(spark, folders, output, tmp_path):
    (tmp_path / "options").write_text('--weights\n{"wait": 0, "serve": 0, "cases": 0}')
    args = [
        "--source",
        folders["ordinary"],
        "--output",
        output,
        "--periods",
        "2_weeks",
        "--as-of",
        "2025-02-27T12:00",
    ]
    cli.main(["period_scorecards", *args, f"@{tmp_path / 'options'}"])
    assert set(
        collect_sorted_tuples(
            Store(spark, output).read("scorecard_2_weeks"), "score_pct"
        )
    ) == {(0,)}


def test_job_reads_published_output_of_upstream_job(spark, folders, output, capsys):
    cli.main(
        ["payment_match_flags", "--source", folders["ordinary"], "--output", output]
    )
    validation_args = [
        "dividend_number_validation",
        "--input",
        f"payments=published:{output}",
    ]
    cli.main(validation_args)
    assert "verdict" in capsys.readouterr().out
    cli.main([*validation_args, "--output", output])
    assert Store(spark, output).names() == ["dividend_number_validation", "payments"]


def test_unknown_input_kind_error_lists_supported_kinds():
    with pytest.raises(SystemExit, match="Kinds: parquet"):
        cli.main(["dividend_number_validation", "--input", "payments=tape:1"])


def test_invalid_connection_settings_do_not_leak_credentials(capsys):
    # The credentials are synthetic test data.
    with pytest.raises(SystemExit):
        cli.main(
            [
                "dividend_number_validation",
                "--database",
                '{"url": "jdbc:example:db", "password": "secret"}',
            ]
        )
    stderr = capsys.readouterr().err
    assert "--database" in stderr and "secret" not in stderr


def test_reads_inputs_from_json_and_catalog(spark, folders, tmp_path, output):
    messages_df = read_table(spark, folders["ordinary"], "mail_messages")
    messages_df.write.json(str(tmp_path / "mail"))
    messages_df.createOrReplaceTempView("inbox")
    expected = collect_sorted_tuples(
        cli.discover_jobs()["attachment_naming"](spark, folders["ordinary"])
    )
    for input_spec in (f"json:{tmp_path / 'mail'}", "catalog:inbox"):
        cli.main(
            [
                "attachment_naming",
                "--input",
                f"mail_messages={input_spec}",
                "--output",
                output,
            ]
        )
        assert (
            collect_sorted_tuples(Store(spark, output).read("attachment_naming"))
            == expected
        )


def test_reads_payments_from_csv_with_unnormalised_headers(spark, tmp_path, output):
    header = ["batch_id", "Register_ID", " S No", "Div No ", "pay_date", "Amount"]
    records = [
        header,
        [1, 7, 5, "81.0", "2025-01-09", "1.50"],
        [1, 7, 6, 'a "b",\nc', None, None],
    ]
    (tmp_path / "paid.csv").write_bytes(
        make_csv_file(records, line_end="\r\n", mark=True)
    )
    cli.main(
        [
            "dividend_number_validation",
            "--input",
            f"payments=csv:{tmp_path / 'paid.csv'}",
            "--output",
            output,
        ]
    )
    verdicts = collect_sorted_tuples(
        Store(spark, output).read("dividend_number_validation")
    )
    assert verdicts == [
        (7, "81.0", "valid", 81, 1),
        (7, 'a "b",\nc', "malformed", None, 1),
    ]


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in cli.discover_jobs() if f"| `{name}` |" not in readme] == []


def test_scorecard_stream_requires_as_of_to_be_resumable(capsys):
    with pytest.raises(SystemExit):
        cli.main(["stream_scorecards", "--landing", "in", "--output", "out"])
    assert "required: --as-of" in capsys.readouterr().err
