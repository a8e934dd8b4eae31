"""Compare estimates with exact results and evaluate trained models on held-out data."""

from __future__ import annotations

import bisect
import random
from collections import defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from scripdesk.models.case_mix import adjust_serve_times
from scripdesk.models.topics import OTHER_TOPIC
from scripdesk.plans import calls, dashboard, learning, reconciliation
from scripdesk.plans.calls_sql import CALL_HISTORY_MERGE, CALL_LOG_CLEANING
from scripdesk.plans.common_sql import ROSTER_VISITS, normalise_text, valid
from scripdesk.plans.reconciliation_sql import PREVIEW_MATCH_COUNTS
from scripdesk.plans.visits_sql import TICKETS
from scripdesk.sources.tables import Inputs, read_table
from tests.support import (
    assert_same_rows,
    get_data_folder,
    sort_rows,
    make_inputs,
    create_duckdb_connection,
    collect_sorted_tuples,
)


@pytest.fixture(params=["ordinary", "awkward", "empty"])
def folder(request, folders) -> str:
    return (
        get_data_folder("sf0.01")
        if request.param == "ordinary"
        else folders[request.param]
    )


@pytest.fixture
def history() -> str:
    return get_data_folder("sf0.01")


def query(folder: str, sql: str) -> list[tuple]:
    return sort_rows(create_duckdb_connection(folder).sql(sql).fetchall())


def override_input_columns(
    spark, folder: str, table: str, **column_exprs: str
) -> Inputs:
    return Inputs(
        folder,
        {
            table: read_table(spark, folder, table).withColumns(
                {name: expr(sql) for name, sql in column_exprs.items()}
            )
        },
    )


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positive_count = labels.sum()
    return (
        scores.rank()[labels == 1].sum() - positive_count * (positive_count + 1) / 2
    ) / (positive_count * (len(labels) - positive_count))


def test_approximate_percentiles_are_within_rank_tolerance(spark, folder):
    groups = defaultdict(list)
    for metric in ("wait", "serve"):
        for value, agent in query(
            folder,
            f"SELECT {metric}_min, username FROM {ROSTER_VISITS} WHERE {valid(f'{metric}_min')}",
        ):
            groups[metric, "agent", agent].append(value)
            groups[metric, "overall", None].append(value)
    rows = collect_sorted_tuples(dashboard.visit_duration_percentiles(spark, folder))
    assert [row[:4] for row in rows] == sort_rows(
        (*group, len(values)) for group, values in groups.items()
    )
    for row in rows:
        values = groups[row[:3]]
        for quantile, value in zip((0.5, 0.9, 0.99), row[4:]):
            min_rank = bisect.bisect_left(values, value) + 1
            max_rank = bisect.bisect_right(values, value)
            tolerance = 0.001 * len(values) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_distinct_caller_estimates_are_within_tolerance(spark, folder):
    exact_counts = query(
        folder,
        f"""SELECT site_id, CAST(date_trunc('month', call_date) AS DATE) AS month_start, count(DISTINCT caller)
            FROM ({CALL_LOG_CLEANING}) WHERE is_incoming = 1 AND caller IS NOT NULL
            GROUP BY ROLLUP (month_start, site_id)""",
    )
    estimates = collect_sorted_tuples(
        calls.distinct_callers_estimate(spark, folder),
        "site_id",
        "month_start",
        "caller_estimate",
    )
    assert estimates == [
        (site, month, pytest.approx(count, rel=0.03, abs=1))
        for site, month, count in exact_counts
    ]


def test_match_rates_of_small_registers_are_exact(spark, folder):
    total_expr = "matched_payments + unmatched_rows"
    rates_sql = f"SELECT register_id, {total_expr}, matched_payments / ({total_expr}) FROM ({PREVIEW_MATCH_COUNTS})"
    assert collect_sorted_tuples(
        reconciliation.match_rate_estimate(spark, folder)
    ) == query(folder, rates_sql)


def test_sampled_match_rate_is_within_tolerance_despite_key_skew(spark):
    ledger_df = spark.range(0, 300_000, 4).selectExpr(
        "id AS shareholder_no",
        *(f"1L AS {name}" for name in ("register_id", "ledger_no", "dividend_no")),
    )
    payments_df = spark.range(300_000).selectExpr(
        "if(id < 100000, 0, id) AS sno", "1L AS register_id", "'1' AS divno"
    )
    empty_tables = make_inputs(spark).tables
    tables = {
        name: empty_tables[name].unionByName(df, allowMissingColumns=True)
        for name, df in [("dividend_ledger", ledger_df), ("payments", payments_df)]
    }
    first_run, second_run = (
        collect_sorted_tuples(
            reconciliation.match_rate_estimate(spark, Inputs(tables=tables))
        )
        for _ in range(2)
    )
    assert first_run == second_run == [(1, 300_000, pytest.approx(0.5, abs=0.01))]


def fit_least_squares_levels(visits: list[tuple[str, str, float]]) -> dict[str, float]:
    """Fit agent effects by dense least squares, with a heavily weighted constraint that enquiry effects average 0."""
    agents, enquiries, minutes = (pd.Series(column) for column in zip(*visits))
    agent_dummies = pd.get_dummies(agents)
    enquiry_dummies = pd.get_dummies(enquiries)
    design_matrix = np.vstack(
        [
            np.hstack([agent_dummies, enquiry_dummies]),
            [0] * agent_dummies.shape[1] + list(enquiry_dummies.sum()),
        ]
    )
    return dict(
        zip(
            agent_dummies.columns,
            np.linalg.lstsq(design_matrix.astype(float), [*minutes, 0])[0],
        )
    )


def test_adjusted_serve_times_match_least_squares_fit(spark, folder):
    visits = query(
        folder,
        f"SELECT username, coalesce({normalise_text('details')}, ''), serve_min FROM {ROSTER_VISITS} WHERE {valid('serve_min')}",
    )
    adjusted_times = dict(
        collect_sorted_tuples(
            learning.case_mix_adjusted_serve_time(spark, folder),
            "username",
            "adjusted_serve_min",
        )
    )
    assert adjusted_times == pytest.approx(
        fit_least_squares_levels(visits) if visits else {}, rel=1e-9
    )


def test_disconnected_agent_groups_are_fitted_independently(spark):
    rng = random.Random(4)
    components = [
        ["ap", "bp", "bq", "cq", "cr", "dr"],
        ["es", "fs", "ft"],
        ["gu", "gv"],
    ]
    groups = [
        [(*rng.choice(component), rng.uniform(1, 30)) for _ in range(60)]
        for component in components
    ]
    rows = [
        {"username": agent, "details": enquiry, "serve_min": minutes}
        for group in groups
        for agent, enquiry, minutes in group
    ]
    adjusted_df = adjust_serve_times(make_inputs(spark, visits=rows).tables["visits"])
    expected = {
        agent: effect
        for group in groups
        for agent, effect in fit_least_squares_levels(group).items()
    }
    assert dict(
        collect_sorted_tuples(adjusted_df, "username", "adjusted_serve_min")
    ) == pytest.approx(expected, rel=1e-9)


def test_every_held_out_visit_has_finite_non_negative_prediction(spark, folder):
    predictions = collect_sorted_tuples(learning.serve_time_prediction(spark, folder))
    assert [row[:2] for row in predictions] == query(
        folder,
        f"SELECT queue_no, serve_min FROM ({TICKETS}) WHERE arrived_at >= '2025-02-01' AND {valid('serve_min')}",
    )
    assert all(0 <= minutes < np.inf for _, _, minutes in predictions)


def test_serve_time_prediction_beats_median_baseline_without_leakage(spark, history):
    ((median,),) = query(
        history,
        f"SELECT median(serve_min) FROM ({TICKETS}) WHERE arrived_at < '2025-02-01' AND {valid('serve_min')}",
    )
    predictions_df = learning.serve_time_prediction(spark, history)
    visits = predictions_df.toPandas()
    assert (visits.serve_min - visits.predicted_serve_min).abs().mean() < 0.7 * (
        visits.serve_min - median
    ).abs().mean()
    perturbed_inputs = override_input_columns(
        spark,
        history,
        "visits",
        serve_min="if(visit_ts >= '2025-02', serve_min * 9, serve_min)",
    )
    assert_same_rows(
        learning.serve_time_prediction(spark, perturbed_inputs)
        .drop("serve_min")
        .toArrow(),
        predictions_df.drop("serve_min").toArrow(),
    )


def test_forecast_covers_every_opening_hour(spark, folder):
    forecast_rows = collect_sorted_tuples(learning.visit_volume_forecast(spark, folder))
    assert len(forecast_rows) == 14 * 9 and all(
        0 <= row[3] < np.inf for row in forecast_rows
    )
    assert [row[:3] for row in forecast_rows if row[2]] == query(
        folder,
        f"""SELECT CAST(arrived_at AS DATE) AS day, hour(arrived_at) AS hour, count(*) FROM ({TICKETS})
            WHERE day BETWEEN '2025-02-13' AND '2025-02-26' AND hour BETWEEN 8 AND 16 GROUP BY ALL""",
    )


def test_forecast_beats_constant_baseline_without_leakage(spark, history):
    forecast_df = learning.visit_volume_forecast(spark, history)
    hourly_volumes = forecast_df.toPandas()
    baseline_mae = (
        (hourly_volumes.actual_visits - hourly_volumes.actual_visits.median())
        .abs()
        .mean()
    )
    assert (
        hourly_volumes.actual_visits - hourly_volumes.forecast_visits
    ).abs().mean() < 0.6 * baseline_mae
    pre_cutoff_inputs = override_input_columns(
        spark, history, "visits", visit_ts="if(visit_ts < '2025-02-13', visit_ts, NULL)"
    )
    assert_same_rows(
        learning.visit_volume_forecast(spark, pre_cutoff_inputs)
        .drop("actual_visits")
        .toArrow(),
        forecast_df.drop("actual_visits").toArrow(),
    )


def test_every_held_out_call_has_risk_score(spark, folder):
    scored_rows = collect_sorted_tuples(learning.missed_call_risk(spark, folder))
    assert all(0 <= risk <= 1 for _, _, risk in scored_rows)
    assert [row[:2] for row in scored_rows] == query(
        folder,
        f"""SELECT row_id, CAST(status = 'Unanswered' AS INTEGER) FROM ({CALL_HISTORY_MERGE})
            WHERE is_incoming = 1 AND status IN ('Answered', 'Unanswered') AND call_date >= '2025-02-01'""",
    )


def test_missed_call_risk_exceeds_auc_threshold_without_leakage(spark, history):
    scored_df = learning.missed_call_risk(spark, history)
    held_out_calls = scored_df.toPandas()
    assert compute_roc_auc(held_out_calls.missed, held_out_calls.risk) > 0.65
    relabeled_inputs = override_input_columns(
        spark,
        history,
        "call_log",
        status="if(call_time >= '2025-02' AND status = 'Unanswered', 'Answered', status)",
    )
    assert_same_rows(
        learning.missed_call_risk(spark, relabeled_inputs).drop("missed").toArrow(),
        scored_df.drop("missed").toArrow(),
    )


def test_every_shareholder_of_latest_dividend_has_risk_score(spark, folder):
    scored_rows = collect_sorted_tuples(learning.unclaimed_dividend_risk(spark, folder))
    assert all(0 <= row[3] <= 1 for row in scored_rows)
    assert [row[:3] for row in scored_rows] == query(
        folder,
        """SELECT register_id, shareholder_no, min(CAST(paid IS DISTINCT FROM 1 AS INTEGER)) FROM (
               FROM dividend_ledger WHERE shareholder_no IS NOT NULL
               QUALIFY dividend_no = max(dividend_no) OVER (PARTITION BY register_id)
           ) GROUP BY ALL""",
    )


def test_unclaimed_dividend_risk_exceeds_auc_threshold_without_leakage(spark, history):
    scored_df = learning.unclaimed_dividend_risk(spark, history)
    shareholders = scored_df.toPandas()
    assert compute_roc_auc(shareholders.unclaimed, shareholders.risk) > 0.68
    relabeled_inputs = override_input_columns(
        spark,
        history,
        "dividend_ledger",
        paid="if(dividend_no = max(dividend_no) OVER (PARTITION BY register_id), 1, paid)",
    )
    assert_same_rows(
        learning.unclaimed_dividend_risk(spark, relabeled_inputs)
        .drop("unclaimed")
        .toArrow(),
        scored_df.drop("unclaimed").toArrow(),
    )


@pytest.mark.parametrize(
    ("job", "fallback"),
    [
        (learning.serve_time_prediction, 0),
        (learning.visit_volume_forecast, 0),
        (learning.missed_call_risk, 0.5),
    ],
)
def test_models_fall_back_without_training_data(spark, folders, job, fallback):
    assert {
        row[-1]
        for row in collect_sorted_tuples(
            job(spark, folders["ordinary"], cutoff=date(2020, 1, 1))
        )
    } == {fallback}


def test_topics_cover_every_enquiry(spark, folder):
    topics = learning.enquiry_topics(spark, folder).toPandas()
    enquiry_counts = query(
        folder,
        f"SELECT {normalise_text('details')} AS enquiry, count(*) FROM visits WHERE enquiry <> '' GROUP BY ALL",
    )
    assert sorted(zip(topics.enquiry, topics.visit_count)) == enquiry_counts
    assert (
        topics.groupby("topic").visit_count.transform("sum") == topics.topic_visits
    ).all()


def test_misspelt_and_annotated_enquiries_map_to_expected_topic(spark):
    # The misspellings are synthetic test data.
    variants = {
        "estate transfer": [
            "estate tranfer",
            "estate tranfer",
            "estate transfer: the holder lost the tax slip last week.",
        ],
        "private transfer": ["privte transfer"],
        "tax slip": ["tax skip", "tax slip; asked about an estate transfer, again"],
        OTHER_TOPIC: ["qqq", "!!!"],
    }
    texts = [
        *list(variants)[:3] * 60,
        *(text for texts in variants.values() for text in texts),
    ]
    topic_by_enquiry = dict(
        collect_sorted_tuples(
            learning.enquiry_topics(
                spark, make_inputs(spark, visits=[{"details": text} for text in texts])
            ),
            "enquiry",
            "topic",
        )
    )
    assert all(
        topic_by_enquiry[text] == topic
        for topic, texts in variants.items()
        for text in texts
    )


SUBJECTS = [
    "lost share certificate",
    "dividend cheque reissue",
    "change of postal address",
]


def get_enquiry_topics(spark, texts):
    inputs = make_inputs(spark, visits=[{"details": text} for text in texts])
    return dict(
        collect_sorted_tuples(
            learning.enquiry_topics(spark, inputs), "enquiry", "topic"
        )
    )


@pytest.mark.parametrize(
    "wording",
    [
        "{subject} ref {number}",
        "please help me with {subject} for {name}",
        "{opener} {subject} {name} {number}",
    ],
)
def test_topics_are_detected_without_exact_duplicates(spark, wording):
    rng = random.Random(0)
    openers = [
        "about",
        "asks about a",
        "came in for",
        "needs",
        "urgent",
        "query on",
        "wants",
        "second visit for",
    ]
    subject_by_enquiry = {
        wording.format(
            subject=subject,
            number=number,
            opener=rng.choice(openers),
            name="".join(rng.choices("aeiknorsu", k=7)),
        ): subject
        for subject in SUBJECTS
        for number in range(300)
    }
    topic_by_enquiry = get_enquiry_topics(spark, subject_by_enquiry)
    assert (
        len(
            {
                (subject, topic_by_enquiry[text])
                for text, subject in subject_by_enquiry.items()
            }
        )
        == 3
    )
    assert len(set(topic_by_enquiry.values()) - {OTHER_TOPIC}) == 3


def test_subject_with_many_variants_does_not_displace_other_topics(spark):
    variants = [f"{SUBJECTS[0]} {number}" for number in range(70)]
    topic_by_enquiry = get_enquiry_topics(spark, variants * 30 + SUBJECTS[1:] * 25)
    assert len({topic_by_enquiry[text] for text in variants} - {OTHER_TOPIC}) == 1
    assert [topic_by_enquiry[subject] for subject in SUBJECTS[1:]] == SUBJECTS[1:]
