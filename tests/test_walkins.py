from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pytest

from scripdesk.defaults import AS_OF
from scripdesk.operators.walkins.scorecard import (
    SCHEDULED_PERIODS,
    Weights,
    compute_period_totals,
)
from scripdesk.plans import dashboard, scorecards, visits
from scripdesk.sources.store import Store
from scripdesk.sources.tables import Inputs, read_tables
from tests.support import (
    get_executed_plan,
    make_inputs,
    read_report_rows,
    collect_sorted_tuples,
)


def make_visit_inputs(spark, *rows: dict):
    """Build visits and a roster of agents a, b and c, defaulting to one-minute durations and unique queue numbers."""
    defaults = {"username": "a", "user_id": 1, "wait_min": 1.0, "serve_min": 1.0}
    visit_rows = [
        {**defaults, "queue_no": queue_no, **row} for queue_no, row in enumerate(rows)
    ]
    return make_inputs(
        spark, visits=visit_rows, agent_roster=[{"username": name} for name in "abcc"]
    )


@pytest.fixture
def three_agents(spark):
    visit_durations = [
        ("a", 1, 10),
        ("a", 2, 10),
        ("a", 3, 10),
        ("a", -1, 5),
        ("b", 4, 4),
        ("b", 4, 8),
        ("b", None, 1),
        ("c", 6, 2),
        ("A", 0, 0),
    ]
    rows = [
        {"username": name, "wait_min": wait_min, "serve_min": serve_min}
        for name, wait_min, serve_min in visit_durations
    ]
    return make_visit_inputs(
        spark, *rows, {"username": "c", "wait_min": 6, "serve_min": 2, "user_id": None}
    )


def test_scorecard_matches_hand_calculated_values(spark, three_agents):
    assert collect_sorted_tuples(scorecards.agent_scorecard(spark, three_agents)) == [
        ("a", 2, 10, 3, 70),
        ("b", 4, 6, 2, 50),
        ("c", 6, 2, 1, 30),
    ]


def test_weights_and_roster_are_configurable(spark, three_agents):
    scorecard_df = scorecards.agent_scorecard(
        spark, three_agents, weights=Weights(0, 1, 0), roster=["a", "b"]
    )
    assert collect_sorted_tuples(scorecard_df, "username", "score_pct") == [
        ("a", 0),
        ("b", 100),
    ]


def test_equal_means_normalize_to_one_despite_floating_point_error(spark):
    source = make_visit_inputs(
        spark, *[{"wait_min": 0.1}] * 3, {"username": "b", "wait_min": 0.1}
    )
    assert collect_sorted_tuples(
        scorecards.agent_scorecard(spark, source), "username", "score_pct"
    ) == [("a", 100), ("b", 50)]


def test_period_bounds_and_empty_periods(spark, output):
    timestamps = [
        "2024-01-23 12:00:00",
        "2024-01-23 11:59:59",
        "2023-12-31 23:59:59",
        "2024-02-10 00:00:00",
        "n/a",
    ]
    source = make_visit_inputs(
        spark, *({"visit_ts": timestamp} for timestamp in timestamps)
    )
    scorecards.period_scorecards(spark, source, output, as_of=datetime(2024, 1, 24))
    scorecard_df = scorecards.period_scorecards(
        spark, source, output, as_of=datetime(2024, 1, 30, 12)
    )
    expected = [
        ("1_weeks", 2, 100),
        ("4_weeks", 3, 100),
        ("YTD", 3, 100),
        ("all_", 5, 100),
    ]
    assert (
        collect_sorted_tuples(
            scorecard_df, "period_label", "resolved_cases", "score_pct"
        )
        == expected
    )
    (report_path,) = Path(Store(spark, output).path("scorecard_report_yesterday")).glob(
        "*.csv"
    )
    assert (
        report_path.read_text()
        == "username,avg_waiting_time,avg_serving_time,resolved_cases,score_pct\n"
    )


def test_rejects_unknown_period(spark, three_agents):
    with pytest.raises(ValueError, match="Unknown period"):
        scorecards.agent_scorecard(spark, three_agents, period="monthly")


def test_multi_period_scores_match_single_period_scores_after_repartition(
    spark, folders
):
    multi_period_rows = collect_sorted_tuples(
        scorecards.period_scorecards(spark, folders["awkward"])
    )
    (visits_df,) = read_tables(spark, folders["awkward"], "visits")
    repartitioned_source = Inputs(
        folders["awkward"], {"visits": visits_df.repartition(7)}
    )
    single_period_rows = [
        (period, *row)
        for period in sorted(SCHEDULED_PERIODS)
        for row in collect_sorted_tuples(
            scorecards.agent_scorecard(spark, repartitioned_source, period=period)
        )
    ]
    assert multi_period_rows == single_period_rows
    assert all(0 <= row[-1] <= 100 for row in multi_period_rows)


def test_reports_are_sorted_by_score_descending(spark, folders, output):
    scorecards.period_scorecards(spark, folders["ordinary"], output)
    for period in SCHEDULED_PERIODS:
        scores = [
            float(row["score_pct"])
            for row in read_report_rows(
                Store(spark, output).path(f"scorecard_report_{period}")
            )
        ]
        assert scores and scores == sorted(scores, reverse=True)


def test_period_totals_scan_visits_once_with_column_pruning(spark, folders):
    plan = get_executed_plan(
        compute_period_totals(
            *read_tables(spark, folders["ordinary"], "visits", "agent_roster"),
            SCHEDULED_PERIODS,
            AS_OF,
        )
    )
    assert plan.count("FileScan parquet [wait_min") == 1
    assert plan.count("FileScan") == 2
    assert "details" not in plan


def test_backfill_overwrites_only_requested_dates(spark, output):
    jan_2, jan_3, jan_4 = (date(2025, 1, day) for day in (2, 3, 4))
    scorecards.scorecard_backfill(
        spark,
        make_visit_inputs(spark, {"visit_ts": "2025-01-01 23:59:59"}),
        output,
        first=date(2025, 1, 1),
        last=jan_4,
    )
    scorecards.scorecard_backfill(
        spark,
        make_visit_inputs(spark, {"visit_ts": "2025-01-03 00:00:00", "username": "b"}),
        output,
        first=jan_3,
        last=jan_4,
    )
    assert collect_sorted_tuples(
        Store(spark, output).read("scorecard_history"), "as_of_date", "username"
    ) == [
        (jan_2, "a"),
        (jan_4, "b"),
    ]


def test_serving_time_definitions_give_different_results(spark):
    source = make_visit_inputs(
        spark,
        {"serve_min": 2.5},
        {"serve_min": -0.5},
        {"serve_min": -3},
        {"username": "b", "serve_min": 7},
    )
    assert collect_sorted_tuples(dashboard.serving_time_measure(spark, source)) == [
        (2, 3, 4, 3)
    ]


def test_feed_and_tiles_are_published_in_one_release(spark, three_agents, output):
    dashboard.dashboard_refresh(spark, three_agents, output)
    assert Store(spark, output).names() == ["dashboard_feed", "dashboard_tiles"]
    assert len(list(Path(output, "manifests").glob("*.json"))) == 1


def test_visitors_without_a_name_are_not_ranked(spark):
    names = [" ", None, "NO  NAME GIVEN", "Mira Holt", " mira  holt"]
    source = make_visit_inputs(spark, *({"visitor_name": name} for name in names))
    assert collect_sorted_tuples(dashboard.frequent_visitors(spark, source)) == [
        ("mira holt", 2, 1)
    ]


def test_names_are_normalized_once_per_row(spark, folders):
    assert (
        get_executed_plan(
            dashboard.frequent_visitors(spark, folders["ordinary"])
        ).count("lower(")
        == 1
    )


def test_search_accepts_column_and_term(spark):
    source = make_visit_inputs(
        spark, {"visitor_name": "Mira HOLT"}, {"details": "holt"}
    )
    assert collect_sorted_tuples(
        visits.visit_search(spark, source, column="visitor_name", term="H.lt$"),
        "queue_no",
    ) == [(0,)]


def test_pagination_accepts_sort_order_and_page_size(spark):
    source = make_visit_inputs(
        spark, *({"serve_min": minutes} for minutes in (5, 9, 7, 1))
    )
    page_df = visits.longest_waits_page(
        spark, source, order=["serve_min desc"], page=1, page_size=2
    )
    assert collect_sorted_tuples(page_df, "list_no", "queue_no") == [(2, 0), (3, 3)]


def test_queue_exit_and_entry_in_same_second_do_not_overlap(spark):
    wait_intervals = [
        ("00:00:10", "00:00:20"),
        ("00:00:20", "00:00:40"),
        ("00:00:30", "00:00:35"),
        ("00:00:36", "00:00:39"),
    ]
    source = make_visit_inputs(
        spark,
        *(
            {
                "daily_date": datetime(2025, 1, 6),
                "enter_time": start,
                "callout_time": end,
            }
            for start, end in wait_intervals
        ),
    )
    assert collect_sorted_tuples(visits.peak_queue_length(spark, source)) == [
        (date(2025, 1, 6), 4, 2, 30)
    ]


def test_dashboard_scans_visits_three_times(spark, folders, output):
    visits_df, roster_df = read_tables(
        spark, folders["ordinary"], "visits", "agent_roster"
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    source = Inputs(
        tables={
            "visits": visits_df.mapInArrow(count_rows, visits_df.schema),
            "agent_roster": roster_df,
        }
    )
    dashboard.dashboard_refresh(spark, source, output)
    assert rows_read.value == 3 * visits_df.count()


def test_scorecards_accept_custom_timestamp_formats(spark):
    source = make_visit_inputs(spark, {"visit_ts": "26.02.2025 09:30"})
    assert scorecards.agent_scorecard(spark, source, period="yesterday").count() == 0
    assert (
        scorecards.period_scorecards(
            spark, source, time_formats=["dd.MM.yyyy HH:mm"]
        ).count()
        == 5
    )


def test_search_does_not_hang_on_very_long_enquiry(spark):
    enquiries = [
        {"details": "bank " * 100_000 + suffix}
        for suffix in ("", "\nmandate", "MANDATE")
    ]
    assert collect_sorted_tuples(
        visits.visit_search(spark, make_visit_inputs(spark, *enquiries)), "queue_no"
    ) == [(2,)]
