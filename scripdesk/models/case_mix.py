"""Case-mix adjustment of each agent's serving time.

Serving time is fitted by least squares as an agent effect plus an enquiry effect. The number of enquiries is
unbounded, but each enquiry effect is just a mean residual, so they are eliminated in Spark. This leaves one equation
per roster agent: their effect must differ from their peers' on the same enquiries by as much as their times do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from scripdesk.functions.columns import alias_columns
from scripdesk.functions.numbers import is_valid_duration
from scripdesk.functions.text import compact_key, tidy_text
from scripdesk.scratch import materialize

TOLERANCE = 1e-11


def adjust_serve_times(visits: DataFrame) -> DataFrame:
    """Compute each agent's raw mean and case-mix adjusted serving time from the visits of roster agents.

    Agent effects start at the raw means, and the solver preserves the visit-weighted mean of each group of agents
    connected by shared enquiries. This constrains the enquiry effects to average 0 within each group.
    """
    enquiry = alias_columns(
        enquiry=compact_key(coalesce(tidy_text("details"), lit("")))
    )
    grouped_visits = visits.filter(is_valid_duration("serve_min")).groupBy(
        *enquiry, "username"
    )
    agent_enquiry_stats = materialize(
        grouped_visits.agg(*alias_columns(visits="count(*)", value="avg(serve_min)")),
        "agent-enquiries",
    )
    agent_stats = _compare_with_peers(agent_enquiry_stats)
    usernames = agent_stats["username"].combine_chunks()
    visit_counts, raw_means, residual_sums = (
        agent_stats[name].to_numpy() for name in ("visits", "mean", "excess")
    )
    agent_effects = _solve_agent_effects(
        _build_overlap_matrix(agent_enquiry_stats, usernames),
        visit_counts,
        raw_means,
        residual_sums,
    )
    fitted = {
        "username": usernames,
        "visit_count": visit_counts,
        "raw_serve_min": raw_means,
        "adjusted_serve_min": agent_effects,
    }
    return visits.sparkSession.createDataFrame(pa.table(fitted))


def _compare_with_peers(agent_enquiry_stats: DataFrame) -> pa.Table:
    """Return each agent's visit count, mean value and sum of residuals from the enquiry means, sorted by username."""
    enquiry_window = Window.partitionBy("enquiry")
    with_baseline = agent_enquiry_stats.withColumn(
        "usual",
        expr("sum(visits * value)").over(enquiry_window)
        / F.sum("visits").over(enquiry_window),
    )
    aggregates = alias_columns(
        visits="sum(visits)",
        mean="sum(visits * value) / sum(visits)",
        excess="sum(visits * (value - usual))",
    )
    return (
        with_baseline.groupBy("username").agg(*aggregates).toArrow().sort_by("username")
    )


def _build_overlap_matrix(
    agent_enquiry_stats: DataFrame, usernames: pa.Array
) -> np.ndarray:
    """Build the pairwise agent overlap matrix: ``visits_i * visits_j / total_visits``, summed over enquiries."""
    num_agents = len(usernames)

    def compute_partial_overlaps(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        overlap = np.zeros((num_agents, num_agents))
        for batch in batches:
            username, visits = batch["agents"].flatten().flatten()
            visit_matrix = np.zeros((batch.num_rows, num_agents))
            visit_matrix[
                pc.list_parent_indices(batch["agents"]),
                pc.index_in(username, usernames),
            ] = visits
            overlap += visit_matrix.T @ (
                visit_matrix / visit_matrix.sum(axis=1, keepdims=True)
            )
        nonzero_indices = np.flatnonzero(overlap)
        yield pa.record_batch(
            {"place": nonzero_indices, "overlap": overlap.flat[nonzero_indices]}
        )

    enquiries = agent_enquiry_stats.groupBy("enquiry").agg(
        *alias_columns(agents="collect_list(struct(username, visits))")
    )
    shared_enquiries = enquiries.filter("size(agents) > 1").select("agents")
    partial_overlaps = shared_enquiries.mapInArrow(
        compute_partial_overlaps, "place BIGINT, overlap DOUBLE"
    )
    totals = (
        partial_overlaps.groupBy("place")
        .agg(*alias_columns(overlap="sum(overlap)"))
        .toArrow()
    )
    overlaps = np.zeros((num_agents, num_agents))
    overlaps.flat[totals["place"].to_numpy()] = totals["overlap"].to_numpy()
    np.fill_diagonal(overlaps, 0)
    return overlaps


def _solve_agent_effects(
    overlaps: np.ndarray,
    visit_counts: np.ndarray,
    raw_means: np.ndarray,
    residual_sums: np.ndarray,
) -> np.ndarray:
    """Solve for the agent effects, choosing the solution with the least visit-weighted distance from the raw means."""
    laplacian = np.diag(overlaps.sum(axis=1)) - overlaps
    scale = 1 / np.sqrt(visit_counts)
    pseudoinverse = np.linalg.pinv(
        laplacian * np.outer(scale, scale), rcond=TOLERANCE, hermitian=True
    )
    return raw_means + scale * (
        pseudoinverse @ (scale * (residual_sums - laplacian @ raw_means))
    )
