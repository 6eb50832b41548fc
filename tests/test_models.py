"""Tests for model holdout accuracy, target leakage and detection of injected anomalies."""

from datetime import date
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from meshgauge.kpis.summary import core_summary
from meshgauge.models import (
    anomalies,
    kpi_shift,
    patterns,
    predictions,
    queries,
    segments,
)
from meshgauge.plain_sql import resolve_sql
from meshgauge.session import materialize
from meshgauge.sources.snapshot import DEFAULT_SPLIT_DAY, change_outcomes, staged_runs
from tests.support.records import make_df, home_profile, node, outcome, radio, run
from tests.support.results import assert_same_rows, collect_rows, run_sql

LABELLED_RUNS = resolve_sql("labelled_runs")
TIMED_RUNS = resolve_sql("timed_runs")


def query_new_runs(snapshot, statement, column):
    runs = run_sql(snapshot, statement).to_pylist()
    return sorted((row["optimizationid"], row[column]) for row in runs if row["is_new"])


def area_under_roc(scored_pdf):
    ranks = scored_pdf.failure_probability.rank()
    failed = scored_pdf.failed == 1
    return (ranks[failed].mean() - (failed.sum() + 1) / 2) / (~failed).sum()


@pytest.mark.parametrize(
    ("snapshot", "least"), [("medium_snapshot", 0.60), ("large_snapshot", 0.68)]
)
def test_failure_model_meets_minimum_holdout_auc(spark, request, snapshot, least):
    scored_pdf = queries.rollout_failure_model(
        spark, request.getfixturevalue(snapshot)
    ).toPandas()
    assert area_under_roc(scored_pdf) >= least


def test_failure_model_scores_all_new_runs_without_target_leakage(
    spark, messy_snapshot
):
    scored_df = queries.rollout_failure_model(spark, messy_snapshot)
    expected = query_new_runs(messy_snapshot, LABELLED_RUNS, "failed")
    assert collect_rows(scored_df, "optimizationid", "failed") == expected

    is_new = F.col("optimizationid").isin([run_id for run_id, _ in expected])
    status = F.when(is_new, "failed").otherwise(F.col("topology_change_status"))
    relabelled_df = change_outcomes(spark, messy_snapshot).withColumn(
        "topology_change_status", status
    )
    runs_df = staged_runs(spark, messy_snapshot)
    rescored_df = predictions.rollout_failure_model(
        runs_df, relabelled_df, DEFAULT_SPLIT_DAY
    )
    before, after = (
        dict(collect_rows(df.drop("failed"))) for df in (scored_df, rescored_df)
    )
    assert after == pytest.approx(before, abs=1e-6)
    assert all(0 < probability < 1 for probability in before.values())


def test_runtime_model_beats_geometric_mean_baseline_on_holdout(spark, medium_snapshot):
    runs_pdf = run_sql(medium_snapshot, TIMED_RUNS).to_pandas()
    predicted_pdf = queries.runtime_model(spark, medium_snapshot).toPandas()
    actual = np.log(predicted_pdf.runtime)
    baseline_error = (
        (actual - np.log(runs_pdf.runtime[~runs_pdf.is_new]).mean()).abs().mean()
    )
    assert (
        actual - np.log(predicted_pdf.predicted_runtime)
    ).abs().mean() <= 0.7 * baseline_error


def test_runtime_model_scores_all_new_runs_without_target_leakage(
    spark, messy_snapshot
):
    scored_df = queries.runtime_model(spark, messy_snapshot)
    expected = query_new_runs(messy_snapshot, TIMED_RUNS, "runtime")
    assert collect_rows(scored_df, "optimizationid", "runtime") == expected

    requests_df = staged_runs(spark, messy_snapshot).drop("status", "optimizedtopology")
    requests_df = requests_df.withColumn("info", F.struct("info.optimizer_e2e_runtime"))
    rescored_df = predictions.runtime_model(requests_df, DEFAULT_SPLIT_DAY)
    before, after = (
        dict(collect_rows(df.drop("runtime"))) for df in (scored_df, rescored_df)
    )
    assert after == pytest.approx(before)
    assert all(0 < seconds < np.inf for seconds in before.values())


def test_models_return_defaults_without_training_data(staged, outcomes):
    runs_df = staged(run(info={"optimizer_e2e_runtime": "3"}))
    scored_df = predictions.rollout_failure_model(
        runs_df, outcomes(outcome()), DEFAULT_SPLIT_DAY
    )
    assert collect_rows(scored_df) == [("r1", 0, 0.5)]
    assert collect_rows(predictions.runtime_model(runs_df, DEFAULT_SPLIT_DAY)) == [
        ("r1", 3.0, 1.0)
    ]


@pytest.mark.parametrize(
    "snapshot", ["messy_snapshot", "medium_snapshot", "large_snapshot"]
)
def test_segmentation_converges_to_compact_clusters(spark, request, snapshot):
    snapshot_dir = request.getfixturevalue(snapshot)
    segmented = queries.home_segments(spark, snapshot_dir).toArrow()
    profiles = run_sql(snapshot_dir, resolve_sql("home_profiles"))
    assert_same_rows(segmented.drop_columns("segment"), profiles)

    homes_pdf = segmented.to_pandas()
    shares = homes_pdf.failure_share, homes_pdf.change_share
    features = [np.log(homes_pdf.row_count), np.log1p(homes_pdf.avg_nodes), *shares]
    points = np.column_stack([(col - col.mean()) / col.std(ddof=0) for col in features])
    assert set(homes_pdf.segment) == set(range(6))
    centroids = np.array(
        [points[homes_pdf.segment == segment].mean(axis=0) for segment in range(6)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(homes_pdf)), homes_pdf.segment]
    assert assigned_sq_distances.sum() <= 0.6 * (points**2).sum()
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95


@pytest.mark.parametrize(("failing", "kinds"), [("", 1), ("ab", 2)])
def test_identical_homes_are_assigned_same_segment(staged, failing, kinds):
    statuses = dict.fromkeys("abcde", "succeeded") | dict.fromkeys(failing)
    rows = (run(locationid=home, status=status) for home, status in statuses.items())
    segmented_df = segments.home_segments(staged(*rows))
    assert len(set(collect_rows(segmented_df, "failure_share", "segment"))) == kinds
    assert len(set(collect_rows(segmented_df, "segment"))) == kinds


@pytest.fixture(scope="module")
def planted_summary(spark):
    """Summarize three otherwise identical days, with backhaul mismatches injected on the last.

    The mismatches affect one partner's fast runs and all radar-triggered runs.
    """

    def make_run(day, i):
        partner = f"p{i % 3}"
        optimization_type = ("fast", "full")[i // 3 % 2]
        trigger = "radar" if i // 6 % 10 == 0 else "scheduled"
        inject_fault = day == 5 and (
            (partner, optimization_type) == ("p1", "fast") or trigger == "radar"
        )
        link = radio(channel="44" if inject_fault or i % 17 == 0 else "36", parent="g")
        return run(
            f"{day}/{i}",
            f"2025-03-0{day} 10:00",
            topology=[node("g", gateway=True), node("x", link)],
            locationprofile=home_profile(partner),
            optimizationtype=optimization_type,
            triggers=[trigger],
        )

    rows = (make_run(day, i) for day in (3, 4, 5) for i in range(180))
    return materialize(core_summary(make_df(spark, "staged_runs", rows)))


def test_kpi_shift_is_attributed_to_overlapping_root_cause_slices(planted_summary):
    report = (
        kpi_shift.explain_kpi_shift(planted_summary).toPandas().sort_values("place")
    )
    assert list(map(list, report["slice"])) == [
        ["optimizationtype=fast", "partnerid=p1"],
        ["trigger_type=radar"],
    ]
    assert set(zip(report.kpi, report.source_day)) == {("bhmismatch", date(2025, 3, 5))}
    assert report.z_score[0] > 3
    assert list(report.runs_after) == [30, 18]
    assert list(report.slice_after) == [1, 1]
    assert report.contribution.sum() == pytest.approx(
        report.kpi_after[0] - report.kpi_before[0]
    )
    assert report.explained_share.max() == pytest.approx(1)


def test_most_significant_archived_kpi_shift_is_mostly_explained(
    spark, medium_snapshot
):
    report = queries.explain_archived_kpi_shift(spark, medium_snapshot).toPandas()
    assert abs(report.z_score[0]) > 4 and report.explained_share.max() >= 0.9
    assert ((report.slice_after - report.slice_before) * report.z_score > 0).all()


def test_explain_kpi_shift_is_empty_for_day_without_shift(planted_summary):
    assert (
        kpi_shift.explain_kpi_shift(planted_summary, day=date(2025, 3, 4)).count() == 0
    )


def test_fault_patterns_exclude_irrelevant_items(planted_summary):
    actual = collect_rows(
        patterns.fault_patterns(planted_summary, min_lift=Fraction(5, 2)), "pattern"
    )
    assert (["optimizationtype=fast", "partnerid=p1"],) in actual
    assert (["trigger_type=radar"],) in actual
    assert not any("status=succeeded" in pattern for (pattern,) in actual)


def test_injected_anomalies_outrank_large_normal_home(staged):
    def make_proposal(run_id, region, channel, parent="g", extenders=1):
        def make_topology(parent_id):
            link = radio(channel=channel, parent=parent_id)
            extender_nodes = (node(f"x{i}", link) for i in range(extenders))
            return [node("g", radio(channel=channel), gateway=True), *extender_nodes]

        topologies = {
            "topology": make_topology("g"),
            "optimizedtopology": make_topology(parent),
        }
        return run(run_id, locationprofile=home_profile(region=region), **topologies)

    normal_configs = [("US", "149"), ("US", "36"), ("EU", "36"), ("EU", "44")]
    rows = [make_proposal(f"usual{i}", *normal_configs[i % 4]) for i in range(200)]
    rows += [
        make_proposal("large", "US", "36", extenders=30),
        make_proposal("wrong_region", "EU", "149"),
        make_proposal("own_parent", "US", "36", parent="x0"),
    ]
    ranked_df = anomalies.unusual_proposals(staged(*rows))
    assert collect_rows(ranked_df, "place", "optimizationid", "reasons") == [
        (1, "own_parent", ["uplink [extender 5G]: to itself (1 of 203)"]),
        (2, "wrong_region", ["channel [EU 5G]: 149 (1 of 101)"]),
    ]


def test_all_anomalous_runs_are_ranked_by_dropped_node_count(staged):
    def make_run(run_id, num_dropped):
        retained_nodes = [node(f"k{i}") for i in range(4)]
        dropped_nodes = [node(f"l{i}") for i in range(num_dropped)]
        return run(
            run_id,
            topology=retained_nodes + dropped_nodes,
            optimizedtopology=retained_nodes,
        )

    rows = [make_run(f"usual{i}", 0) for i in range(1500)] + [make_run("thirty", 30)]
    rows += [make_run(f"three{i:03}", 3) for i in range(150)]
    ranked = collect_rows(
        anomalies.unusual_proposals(staged(*rows)), "place", "optimizationid"
    )
    assert ranked == list(
        enumerate(["thirty", *(f"three{i:03}" for i in range(150))], 1)
    )


def test_second_trigger_affects_runtime_prediction(staged):
    def make_timed_run(run_id, day, *extra_triggers):
        info = {"optimizer_e2e_runtime": "100" if extra_triggers else "10"}
        return run(
            run_id,
            f"2025-03-0{day} 10:00",
            triggers=["scheduled", *extra_triggers],
            info=info,
        )

    rows = [make_timed_run(f"old{i}", 1, *["radar"] * (i % 2)) for i in range(20)]
    rows += [make_timed_run("plain", 5), make_timed_run("with_radar", 5, "radar")]
    predicted_df = predictions.runtime_model(staged(*rows), DEFAULT_SPLIT_DAY)
    seconds = [
        value
        for _, value in collect_rows(
            predicted_df, "optimizationid", "predicted_runtime"
        )
    ]
    assert seconds == pytest.approx([10, 100], rel=0.05)


@pytest.mark.parametrize(
    "query", [queries.explain_kpi_shift, queries.unusual_proposals]
)
def test_reports_return_consecutive_ranks_on_dirty_data(spark, messy_snapshot, query):
    ranks = [rank for (rank,) in collect_rows(query(spark, messy_snapshot), "place")]
    assert ranks and ranks == list(range(1, len(ranks) + 1))
