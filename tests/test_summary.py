"""Tests for the core summary against a hand-calculated example run and its variations."""

import copy

import pytest
from pyspark.sql import functions as F

from meshgauge.dashboard.selections import selection_cube
from meshgauge.kpis.runs import cluster_unpivot, run_attributes
from meshgauge.kpis.summary import SUMMARY_COLUMNS, core_summary
from meshgauge.settings import KpiRules
from meshgauge.sources.snapshot import staged_runs
from tests.support.records import cluster, make_df, node, radio, run
from tests.support.results import collect_single_row, collect_rows

BOTH_VAPS = ["home", "backhaul"]


def make_example_run(band_24g="2.4G", **overrides):
    """Build a run with gateway g, extender x1, gateway-flagged pod x2 and unoptimized node x3."""

    def make_topology(g, x1, x2):
        return [
            node("g", *g, model="GW-0", gateway=True, firmware="fw0"),
            node("x1", *x1),
            node("x2", *x2, model="PodX-1", gateway=True),
        ]

    current = make_topology(
        g=[radio(band_24g, "1", "20"), radio("5G", "36", vaps=BOTH_VAPS)],
        x1=[radio(band_24g, "1", "20"), radio("5G", "36")],
        x2=[radio("6G", "5", "160", vaps=[])],
    )
    proposed = make_topology(
        g=[radio(band_24g, "6", "20"), radio("5G", "52", vaps=BOTH_VAPS)],
        x1=[radio(band_24g, "1", "20", vaps=[]), radio("5G", "44", parent="g")],
        x2=[radio("6G", "5", "160", vaps=[])],
    )
    base_run = run(
        nodes=dict.fromkeys(["g", "x1", "x2", "x3"], "{}"),
        topology=[*current, node("x3", model="EX-1", firmware="fw9")],
        optimizedtopology=proposed,
        nol=[{"channel": "52", "state": "not_started"}],
        info={
            "cluster_0": cluster(["g"], "0", ["9", "1.5"]),
            "cluster_1": cluster(["x1", "x2"], "1", ["2.25"]),
            "cluster_2": cluster(["x2", "x3"], "2", ["4", "n/a"]),
            "optimizer_e2e_runtime": "5.5",
        },
    )
    return base_run | overrides


EXAMPLE_KPIS = dict.fromkeys(SUMMARY_COLUMNS, 0) | {
    "optimizationid": "r1",
    "node_count": 4,
    "timewindow": "2025-03-05 10",
    "source_hour": "2025-03-05 10",
    "status": "succeeded",
    "optimizationtype": "full",
    "partnerid": "p0",
    "dfsstate": "auto",
    "regulatory_domain": "US",
    "triggers": ["scheduled"],
    "solver_version": "s1",
    "app_version": "a1",
    "solver_runtime": 3.75,
    "optimizer_e2e_runtime": 5.5,
    "nodemac": ["g", "x1", "x2"],
    "device_firmwareversion": ["fw0", "fw1"],
    "gateway_model": ["GW-0"],
    "extender_model": ["EX-0"],
    "channelchange24g": 1,
    "channelchange5g": 1,
    "channelchangeall": 1,
    "dormantall": 2,
    "dormant6g": 1,
    "bhtype": ["5G"],
    "bhrecomm5g": 1,
    "bhrecomm": 1,
    "islanded_nodes": 1,
    "dfsbadrecomm": 1,
    "bhmismatch": 1,
    "bandcount": 5,
    "fhvaps": 4,
}


def changed(record, *path, to):
    """Return a deep copy of the record with the nested value at `path` replaced."""
    record = container = copy.deepcopy(record)
    for key in path[:-1]:
        container = container[key]
    container[path[-1]] = to
    return record


def with_proposed_radio(node_index, radio_index, field, to):
    path = ("optimizedtopology", node_index, "wifiConfig", radio_index, field)
    return changed(make_example_run(), *path, to=to)


VARIATIONS = {
    "as worked out": (make_example_run(), {}),
    "the undotted band counts as dormant only": (
        make_example_run("24G"),
        {"dormant24g": 1, "channelchange24g": 0},
    ),
    "a pod that admits to being an extender": (
        changed(make_example_run(), "topology", 2, "isGateway", to=False),
        {"extender_model": ["EX-0", "PodX-1"]},
    ),
    "an unknown parent is not dormancy": (
        with_proposed_radio(2, 0, "parentId", to=None),
        {"dormantall": 1, "dormant6g": 0},
    ),
    "an absent parent is a mismatch": (
        with_proposed_radio(1, 1, "parentId", to="gone"),
        {},
    ),
    "an unknown channel is neither change nor mismatch": (
        with_proposed_radio(0, 0, "channel", to=None),
        {"bhmismatch": 0, "channelchange24g": 0},
    ),
    "a cluster without passes takes no time": (
        changed(make_example_run(), "info", "cluster_0", "solver_runtime", to=[]),
        {"solver_runtime": 2.25},
    ),
    "a late record keeps its creation hour": (
        make_example_run(hour="11"),
        {"source_hour": "2025-03-05 11"},
    ),
}


@pytest.fixture(scope="module")
def summarized_variations(spark):
    records = (record | {"id": name} for name, (record, _) in VARIATIONS.items())
    summary_rows = (
        core_summary(make_df(spark, "staged_runs", records)).toArrow().to_pylist()
    )
    return {row["optimizationid"]: row for row in summary_rows}


@pytest.mark.parametrize("name", VARIATIONS)
def test_summary_matches_expected_kpis(summarized_variations, name):
    expected = EXAMPLE_KPIS | VARIATIONS[name][1] | {"optimizationid": name}
    assert summarized_variations[name] == expected


def test_excludes_runs_without_matching_optimized_nodes(staged):
    runs_df = staged(
        make_example_run(id="a", optimizedtopology=None),
        make_example_run(id="b", optimizedtopology=[]),
        make_example_run(id="c", optimizedtopology=[node("stranger")]),
    )
    assert core_summary(runs_df).count() == 0


def test_duplicate_record_doubles_sums_and_quadruples_band_count(staged):
    row = collect_single_row(
        core_summary(staged(make_example_run(), make_example_run()))
    )
    assert (row["bandcount"], row["fhvaps"], row["bhmismatch"]) == (20, 8, 2)
    assert (row["islanded_nodes"], row["channelchangeall"]) == (1, 1)


def test_joins_radios_across_records_with_same_run_id(staged):
    linked_run = with_proposed_radio(2, 0, "parentId", to="g") | {"status": "timeout"}
    summary_df = core_summary(staged(make_example_run(), linked_run))
    expected = [("succeeded", 10, 0), ("timeout", 10, 0)]
    assert collect_rows(summary_df, "status", "bandcount", "islanded_nodes") == expected


def test_applies_custom_band_spelling_pod_and_dfs_rules(staged):
    mixed_run = make_example_run(
        optimizedtopology=make_example_run("24G")["optimizedtopology"]
    )
    rules = KpiRules(pod_pattern="GW-", merge_24g_spellings=True, dfs_channels=("100",))
    expected = {"dormant24g": 1, "gateway_model": ["PodX-1"], "dfsbadrecomm": 0}
    assert (
        collect_single_row(core_summary(staged(mixed_run), rules))
        == EXAMPLE_KPIS | expected
    )


def test_summary_is_independent_of_row_node_and_radio_order(spark, messy_snapshot):
    def reverse_radios(node_col):
        return node_col.withField("wifiConfig", F.reverse(node_col["wifiConfig"]))

    runs_df = staged_runs(spark, messy_snapshot)
    reordered_df = runs_df.repartition(5).withColumns(
        {
            "topology": F.transform("topology", reverse_radios),
            "optimizedtopology": F.reverse("optimizedtopology"),
        }
    )
    assert collect_rows(core_summary(reordered_df)) == collect_rows(
        core_summary(runs_df)
    )


def test_discovers_clusters_from_schema_in_numeric_order(staged):
    info = F.struct(
        F.col("info.cluster_1").alias("cluster_10"),
        "info.cluster_2",
        "info.optimizer_e2e_runtime",
    )
    df = staged(make_example_run()).withColumn("info", info)
    assert collect_rows(run_attributes(df), "solver_version", "solver_runtime") == [
        ("s2", 2.25)
    ]
    assert collect_rows(cluster_unpivot(df), "cluster_no", "dominant") == [
        (2, True),
        (10, False),
    ]


@pytest.mark.parametrize(
    ("triggers", "size"), [(["scheduled"], 12_288), ([], 6_144), (None, 0)]
)
def test_selection_cube_row_count(staged, triggers, size):
    assert (
        selection_cube(
            core_summary(staged(make_example_run(triggers=triggers)))
        ).count()
        == size
    )
