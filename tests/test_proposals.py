"""Test the drill-downs and proposal reports against hand-computed results on small inputs."""

import pytest

from meshgauge.kpis import runs, topology
from meshgauge.proposals import channels, convergence, coverage, links
from tests.support.records import cluster, node, radio, run
from tests.support.results import collect_rows

RUN_KEY = ("optimizationid", "source_hour")


def proposal(current, proposed, **fields):
    return run(topology=current, optimizedtopology=proposed, **fields)


@pytest.fixture
def small_home(staged):
    """A proposal that relinks a pod mislabeled as a gateway on an unchecked channel and drops a node."""
    current = [
        node("p", radio(vaps=["home", "home"]), model="PodX-2", gateway=True),
        node("x"),
    ]
    proposed = [node("p", radio(channel="52", parent="gone"), radio("6G", vaps=None))]
    return staged(
        proposal(current, proposed, nol=[{"channel": "52", "state": "not_started"}])
    )


def test_flattened_nodes_and_radios_include_both_topologies(small_home):
    assert collect_rows(topology.device_roles(small_home).drop(*RUN_KEY)) == [
        ("p", "fw1", False, None, None),
        ("x", "fw1", False, None, "EX-0"),
    ]
    nodes = collect_rows(
        topology.explode_nodes(small_home), "side", "node_pos", "nodemac", "radios"
    )
    assert nodes == [
        ("current", 0, "p", 1),
        ("current", 1, "x", 1),
        ("proposed", 0, "p", 2),
    ]
    radios_df = topology.topology_radios(small_home).filter("side = 'proposed'")
    expected = [(0, "gone", ["home"]), (1, "", None)]
    assert collect_rows(radios_df, "radio_pos", "parentid", "vaps") == expected


def test_pairing_keeps_only_nodes_and_radios_in_both_topologies(small_home):
    nodes_df = topology.node_pairing(small_home).drop(*RUN_KEY, "model", "firmware")
    assert collect_rows(nodes_df) == [("p", ["5G"], [], ["5G", "6G"], ["gone"])]
    radios_df = topology.radio_pairing(small_home)
    channel_changes = collect_rows(
        radios_df, "freqband", "current_channel", "proposed_channel"
    )
    assert channel_changes == [("5G", "36", "52")]
    flags_df = topology.radio_kpi_flags(small_home).drop(*RUN_KEY)
    assert collect_rows(flags_df) == [("p", "5G", 2, "5G", 0, 1, 1, 1)]
    status_df = topology.node_link_status(small_home.union(small_home)).drop(*RUN_KEY)
    assert collect_rows(status_df) == [("p", 2, "5G", 4, True, False)]


def test_first_cluster_is_dominant_when_sizes_tie(staged):
    info = {
        "cluster_1": cluster(None, "1", None),
        "cluster_2": cluster(["a", None], "2", ["1", "n/a"]),
        "cluster_5": cluster(["a", "b"], "5", ["9", "-2.5"]),
    }
    clusters_df = runs.cluster_unpivot(staged(run(info=info)))
    assert collect_rows(
        clusters_df, "cluster_no", "ap_count", "passes", "last_runtime", "dominant"
    ) == [
        (1, None, 0, None, False),
        (2, 2, 2, None, True),
        (5, 2, 2, -2.5, False),
    ]


def test_transition_shares_sum_to_one_per_source_channel(staged):
    targets = [
        radio(),
        radio(width="160"),
        radio(channel="036"),
        radio(channel="036", width=None),
    ]
    rows = [
        proposal([node("g")], [node("g", target)])
        for target in [*targets, radio(channel=None)]
    ]
    assert collect_rows(channels.channel_transition_matrix(staged(*rows))) == [
        ("US", "5G", "36", "036", 2, 0, 0.5),
        ("US", "5G", "36", "36", 2, 1, 0.5),
    ]


def test_radar_entry_from_any_node_marks_channel_unchecked(staged):
    node_entry = {
        "nodeId": "a",
        "freqBand": "5G",
        "channel": "52",
        "state": "not_started",
    }
    entries = [
        node_entry | {"radarsPerHour": "3"},
        node_entry | {"radarsPerHour": "n/a"},
        {"channel": "100"},
    ]
    nodes = [node(name, radio(channel="52")) for name in "ab"]
    row = run(topology=nodes, nol=[*entries, {"channel": "36"}])
    risks_df = channels.dfs_risk_by_channel(staged(row))
    assert collect_rows(risks_df) == [
        ("US", "100", 0, 0, 0, 1, None),
        ("US", "52", 2, 2, 1, 2, 3.0),
    ]


def test_band_shifts_merge_duplicate_node_entries(staged):
    duplicate_nodes = [node("a", radio(band, parent="g")) for band in ("5G", "6G")]
    current = [*duplicate_nodes, node("b"), node("c")]
    proposed = [node("a", radio(parent="g")), node("b", radio(parent="a"))]
    assert collect_rows(
        links.backhaul_band_shifts(staged(proposal(current, proposed)))
    ) == [
        ("p0", "", "5G", 1, 1),
        ("p0", "5G+6G", "5G", 1, 0),
    ]


def test_backhaul_mismatch_reports_first_matching_cause(staged):
    parents = ("unknown", "dropped", "moved", "other", "fine")
    children = [node(f"to_{parent}", radio(parent=parent)) for parent in parents]
    mismatched_radio = radio(channel="44")
    common_nodes = [
        *children,
        node("other", mismatched_radio),
        node("fine", radio("6G")),
    ]
    row = proposal(
        [*common_nodes, node("dropped"), node("moved")],
        [*common_nodes, node("moved", mismatched_radio)],
    )
    causes_df = links.backhaul_mismatch_causes(staged(row))
    assert collect_rows(causes_df, "parentid", "parent_channels", "cause") == [
        ("dropped", [], "parent_dropped"),
        ("moved", ["44"], "parent_moved"),
        ("other", ["44"], "wrong_channel"),
        ("unknown", [], "parent_unknown"),
    ]


def test_dormant_radio_breakdown_counts_deactivations_and_reactivations(staged):
    current = [node("a", radio("24G")), node("b", radio("2.4G", vaps=[]))]
    dormant_radio = radio("24G", vaps=[None, ""])
    null_parent_radio = radio("2.4G", parent=None, vaps=[])
    proposed = [node("a", dormant_radio), node("b", null_parent_radio)]
    breakdown_df = coverage.dormant_radio_breakdown(staged(proposal(current, proposed)))
    assert collect_rows(breakdown_df) == [(None, "EX-0", "2.4G", 2, 1, 1, 1, 1)]


def test_unpaired_nodes_and_bands_report_topology_side(staged):
    row = proposal(
        [node("a"), node("gone"), node(None)], [node("a", radio("5g"), radio(None))]
    )
    assert collect_rows(
        coverage.unpaired_equipment(staged(row, row, run(optimizedtopology=[])))
    ) == [
        ("r1", "a", "5G", "current"),
        ("r1", "a", "5g", "proposed"),
        ("r1", "gone", None, "current"),
    ]


def test_fronthaul_loss_is_reported_per_node_and_band(staged):
    non_serving_radios = [radio(vaps=[]), radio("6G", vaps=["guest"])]
    current = [node("a", radio(), radio("6G")), node("b"), node("unknown")]
    proposed = [
        node("a", *non_serving_radios),
        node("b"),
        node("unknown", radio(vaps=None)),
    ]
    loss_df = coverage.fronthaul_loss(staged(proposal(current, proposed)))
    assert collect_rows(loss_df, "scope", "target", "lost_radios") == [
        ("band", "6G", 1),
        ("node", "a", 2),
    ]


def test_convergence_aligns_solver_arrays_by_pass_index(staged):
    solved_cluster = cluster([], "1", ["1", "3"]) | {
        "solver_status": ["limit", "optimal"],
        "solver_mipgap": ["0.5"],
        "solver_objvalue": ["9", "10"],
    }
    info = {"cluster_0": solved_cluster, "cluster_1": cluster([], "1", ["n/a"])}
    assert collect_rows(convergence.cluster_convergence(staged(run(info=info)))) == [
        ("s1", 1, 2, 0, 1, 1.0, 0.5, 0),
        ("s1", 2, 1, 1, 1, 3.0, None, 1),
    ]
