"""Tests for the backhaul analyses against a brute-force search and on long chains and rings."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meshgauge.graphs import backhaul, routes
from meshgauge.operators.networks import Network, map_networks
from tests.support.records import node, radio, run
from tests.support.results import collect_rows

NODES = st.sampled_from("abcdefgh")
TARGET_SETS = st.sets(NODES, max_size=2) | st.sets(NODES, min_size=1, max_size=1)
NETWORKS = st.builds(
    Network,
    st.fixed_dictionaries(dict.fromkeys("abcdefgh", TARGET_SETS)),
    st.sets(NODES),
)


def all_pairs_distances(adjacency):
    """Return the shortest path length, at least one hop, for each reachable (source, target)."""
    hops = {}
    for source, frontier in adjacency.items():
        for distance in range(1, len(adjacency) + 1):
            hops = {(source, target): distance for target in frontier} | hops
            frontier = set().union(*(adjacency[target] for target in frontier))
    return hops


@settings(deadline=None, max_examples=400)
@given(NETWORKS)
def test_route_analyses_match_brute_force_on_small_networks(network):
    hops = all_pairs_distances(network.targets)
    nodes = sorted(network.targets)

    def find_nearest_gateway(source):
        candidates = [
            (0 if g == source else hops.get((source, g)), g) for g in network.marked
        ]
        return min(
            (route for route in candidates if route[0] is not None),
            default=(None, None),
        )

    assert sorted(routes.nearest_gateways(network)) == [
        (v, *find_nearest_gateway(v)) for v in nodes
    ]

    components = {
        tuple(b for b in nodes if (a, b) in hops and (b, a) in hops) for a in nodes
    } - {()}
    assert sorted(routes.loops(network)) == [
        (
            c[0],
            list(c),
            len(c),
            any((c[0], other) in hops for other in set(nodes) - set(c)),
        )
        for c in sorted(components)
    ]

    descendant_depths = {
        b: [hops[a, b] for a in nodes if a != b and (a, b) in hops] for b in nodes
    }
    loads = [
        (v, depths.count(1), len(depths), max(depths))
        for v, depths in descendant_depths.items()
        if depths
    ]
    assert sorted(routes.loads(network)) == loads


@pytest.mark.parametrize(
    "analyse", [routes.nearest_gateways, routes.loops, routes.loads]
)
def test_long_chains_and_rings_take_linear_time(analyse):
    ring = {f"r{i}": {f"r{(i + 1) % 30_000}"} for i in range(30_000)}
    chain = {f"c{i}": {f"c{i - 1}" if i else "r0"} for i in range(30_000)}
    start_time = time.process_time()
    assert list(analyse(Network(ring | chain, {"r0"})))
    assert time.process_time() - start_time < 10


def test_backhaul_analyses_handle_5000_node_chain_and_ring(staged):
    def make_topology(get_parent):
        return [
            node(str(i), radio(parent=get_parent(i)), gateway=i == 0)
            for i in range(5000)
        ]

    ring = make_topology(lambda i: str((i - 1) % 5000))
    runs_df = staged(
        run("chain", optimizedtopology=make_topology(lambda i: str(i - 1))),
        *(
            run("ring", optimizedtopology=ring[start:][:1250])
            for start in range(0, 5000, 1250)
        ),
    )
    last_node_df = backhaul.gateway_reachability(runs_df).filter("nodemac = '4999'")
    assert collect_rows(last_node_df) == [
        ("chain", "4999", 4999, "0"),
        ("ring", "4999", 4999, "0"),
    ]
    assert collect_rows(backhaul.backhaul_loops(runs_df).drop("members")) == [
        ("ring", "0", 5000, False)
    ]
    loads = collect_rows(
        backhaul.relay_load(runs_df).filter("nodemac = '4000'").drop("nodemac")
    )
    assert loads == [("chain", 1, 999, 999), ("ring", 1, 4999, 4999)]


def test_map_networks_processes_connected_components_separately(spark):
    vertex = "struct(string(id % 500) AS node, false AS marked, array(string(id % 500)) AS targets)"
    subgraphs_df = spark.range(2000).selectExpr(
        "'reused' AS graph", f"array({vertex}) AS vertices"
    )
    sizes_df = map_networks(
        subgraphs_df, lambda network: [(len(network.targets),)], "size int"
    )
    assert collect_rows(sizes_df.agg(F.count("*"), F.max("size"))) == [(500, 1)]
