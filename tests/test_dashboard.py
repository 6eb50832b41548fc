"""Tests for the dashboard tables, using small inputs with hand-computed results."""

import math

import pytest

from meshgauge.dashboard import partners, runtimes, saved_views, selections, trends
from meshgauge.dashboard.dimensions import DIMENSIONS
from meshgauge.kpis.outcomes import merge_outcome_flags, daily_outcomes
from meshgauge.kpis.summary import core_summary
from meshgauge.operators.joins import join_nulls_equal
from meshgauge.session import materialize
from tests.support.records import (
    cluster,
    make_df,
    home_profile,
    minutes_after_start,
    node,
    outcome,
    radio,
    run,
    view,
)
from tests.support.results import collect_rows

CHANNEL_CHANGE_FIELDS = {"optimizedtopology": [node("g", radio(channel="44"))]}


def make_solver_fields(version, seconds):
    return {
        "cluster_0": cluster(["g"], version, [seconds]),
        "optimizer_e2e_runtime": seconds,
    }


@pytest.fixture(scope="module")
def summary(spark):
    """Summarize two release 1 runs with a channel change and one release 2 run with islanding."""
    rows = [
        run(
            "radar",
            triggers=["radar", "radar"],
            info=make_solver_fields("1", "1"),
            **CHANNEL_CHANGE_FIELDS,
        ),
        run(
            "unknown",
            triggers=None,
            info=make_solver_fields("1", "2"),
            **CHANNEL_CHANGE_FIELDS,
        ),
        run("faulty", topology=[node("x")], info=make_solver_fields("2", "6")),
    ]
    return materialize(core_summary(make_df(spark, "staged_runs", rows)))


@pytest.fixture(scope="module")
def views(spark):
    filters = [
        {},
        {"trigger_type": "radar"},
        {"solver_version": "s1"},
        {"partnerid": "nobody"},
    ]
    return make_df(
        spark, "dashboard_views", [view(i, **spec) for i, spec in enumerate(filters)]
    )


def test_hourly_trend_computes_change_and_rollout_rates(summary, outcomes):
    daily_outcomes_df = daily_outcomes(
        outcomes(outcome("radar"), outcome("faulty", "timeout"))
    )
    assert collect_rows(
        trends.hourly_kpi_trend(merge_outcome_flags(summary, daily_outcomes_df))
    ) == [("2025-03-05 10", 3, 2, 1, 1, 0, 0, 1, 0, 0, 2 / 3, 0.5, 3.0, 3.0)]


def test_selection_tuples_preserve_arrays_and_filter_values_count_runs_once(summary):
    tuples = collect_rows(selections.selection_tuples(summary), "triggers", "runs")
    assert tuples == [(None, 1), (["radar", "radar"], 1), (["scheduled"], 1)]
    kpis_df = trends.kpis_by_filter_value(summary).filter(
        "dimension IN ('trigger_type', 'status')"
    )
    expected = [("radar", 1, 1), ("scheduled", 1, 0), ("succeeded", 3, 2)]
    assert collect_rows(kpis_df, "value", "runs", "changed_runs") == expected


def test_release_comparison_uses_other_releases_as_baseline(summary):
    first, second = (
        row[2:] for row in collect_rows(trends.release_comparison(summary))
    )
    assert first == ("s1", 2, 0, 1, 1, 1.5, -1.0, pytest.approx(-math.sqrt(3)))
    assert second == ("s2", 1, 1, 2, 0, 6.0, 1.0, pytest.approx(math.sqrt(3)))


def test_kpi_cube_matches_saved_view_kpis_with_null_triggers(summary, views):
    columns = ("view_id", "runs", "changed_runs")
    computed = collect_rows(
        saved_views.kpis_for_saved_views(summary, views), *columns, "distinct_nodes"
    )
    assert computed == [(0, 3, 2, 2), (1, 1, 1, 1), (2, 2, 2, 1), (3, 0, 0, 0)]
    joined_df = join_nulls_equal(views, selections.selection_kpis(summary), DIMENSIONS)
    assert collect_rows(joined_df, *columns) == [row[:3] for row in computed if row[1]]


def test_unmatched_filter_returns_options_only_for_its_own_dimension(summary, views):
    options_df = saved_views.cascading_filter_options(summary, views)
    filtered_df = options_df.filter(
        "view_id = 3 OR view_id = 2 AND dimension = 'trigger_type'"
    )
    assert collect_rows(filtered_df) == [
        (2, "trigger_type", "radar", 1),
        (3, "partnerid", "p0", 2),
    ]


def test_rollup_distinguishes_null_keys_from_subtotals(staged):
    runs_df = staged(
        run(**CHANNEL_CHANGE_FIELDS),
        run(**CHANNEL_CHANGE_FIELDS),
        run("r2", locationprofile=home_profile(None)),
    )
    totals_df = partners.partner_kpi_rollup(runs_df).filter("rolled_up IN (3, 7)")
    assert collect_rows(totals_df.drop("regulatory_domain", "dfsstate")) == [
        (3, None, 1, 1, 1, 1, 0),
        (3, "p0", 2, 1, 1, 1, 1),
        (7, None, 3, 2, 1, 1, 1),
    ]


def test_funnel_stage_requires_all_previous_stages(staged, outcomes):
    changed_runs = [
        run(run_id, **CHANNEL_CHANGE_FIELDS)
        for run_id in ("silent", "failed", "applied", "too_early")
    ]
    runs_df = staged(
        run("empty", optimizedtopology=[]), run("unchanged"), *changed_runs
    )
    outcomes_df = outcomes(
        outcome("unchanged"),
        outcome("failed", "rolled_back"),
        outcome("applied", at=minutes_after_start(1.5)),
        outcome("applied", at=minutes_after_start(9)),
        outcome("too_early", at=minutes_after_start(-1)),
    )
    assert collect_rows(partners.rollout_funnel(runs_df, outcomes_df)) == [
        ("p0", 6, 5, 4, 3, 2, 90.0)
    ]


def test_failure_alerts_use_previous_24_hours_as_baseline(staged):
    def make_runs(hour, num_failed, num_succeeded):
        statuses = ["failed"] * num_failed + ["succeeded"] * num_succeeded + [None]
        return [run(slot=f"{hour}:00", status=status) for status in statuses]

    rows = (
        make_runs("2025-03-04 09", 5, 0)
        + make_runs("2025-03-04 10", 1, 9)
        + make_runs("2025-03-05 10", 4, 0)
    )
    assert collect_rows(
        partners.hourly_failure_alerts(staged(*rows)).drop("partnerid")
    ) == [
        ("2025-03-04 09", 5, 5, 0, 0, None, False),
        ("2025-03-04 10", 10, 1, 5, 5, None, False),
        ("2025-03-05 10", 4, 4, 10, 1, 6.0, True),
    ]


def test_percentiles_use_nearest_rank_and_slowest_runs_break_ties_by_id(staged):
    seconds = [*"123456789", "20", "20", "-1", "inf"]
    runs_df = staged(
        *(
            run(f"r{i:02}", info=make_solver_fields("1", runtime))
            for i, runtime in enumerate(seconds)
        )
    )
    assert collect_rows(runtimes.runtime_percentiles(runs_df)) == [
        ("full", 1, 11, 6.0, 20.0, 20.0, 20.0)
    ]
    slowest = collect_rows(
        runtimes.slowest_runs(runs_df.union(runs_df)), "place", "optimizationid"
    )
    assert slowest == list(
        enumerate(["r09", "r10", *(f"r0{i}" for i in range(8, 0, -1))], 1)
    )
