"""Graph algorithms for a single network, with edges directed from each node to its parents."""

from __future__ import annotations

import math
import sys
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from itertools import accumulate

from pyspark import cloudpickle

from meshgauge.operators.networks import Network

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Edges = Mapping[str, set[str]]


def nearest_gateways(network: Network) -> Iterator[tuple[str, int | None, str | None]]:
    """Yield each node with its hop count and nearest gateway, breaking ties by smallest id.

    Uses a single multi-source BFS from the marked nodes over the reversed edges.
    """
    nearest = {gateway: (0, gateway) for gateway in network.marked}
    for hops, level in enumerate(
        _bfs_levels(_reverse_edges(network.targets), network.marked), 1
    ):
        nearest |= {
            node: (
                hops,
                min(nearest[p][1] for p in network.targets[node] if p in nearest),
            )
            for node in level
        }
    return ((node, *nearest.get(node, (None, None))) for node in network.targets)


def loops(network: Network) -> Iterator[tuple[str, list[str], int, bool]]:
    """Yield each loop's smallest node id, members, size and whether it has an outgoing edge."""
    for members in _find_cyclic_components(network.targets):
        has_exit = any(not network.targets[node] <= members for node in members)
        yield min(members), sorted(members), len(members), has_exit


def loads(network: Network) -> Iterator[tuple[str, int, int, int]]:
    """Yield each parent node with its child count, descendant count and maximum descendant depth.

    *Junctions* are nodes in a cycle or with multiple parents. Removing their outgoing edges
    leaves a forest, which is aggregated bottom-up. Only junctions then need an ancestor
    traversal, which adds their subtree size to each ancestor.
    """
    parents = {node: targets - {node} for node, targets in network.targets.items()}
    cycles = list(_find_cyclic_components(parents))
    junctions = {node for node in parents if len(parents[node]) > 1}.union(*cycles)
    forest = {
        node: parents[node]
        for node in parents
        if parents[node] and node not in junctions
    }

    subtree_size = dict.fromkeys(parents, 1)
    height = dict.fromkeys(parents, 0)
    for level in reversed(
        list(_bfs_levels(_reverse_edges(forest), parents.keys() - forest))
    ):
        for node in level:
            (parent,) = parents[node]
            subtree_size[parent] += subtree_size[node]
            height[parent] = max(height[parent], height[node] + 1)

    total_size, depth = dict(subtree_size), dict(height)
    rings = [
        members
        for members in cycles
        if all(len(parents[node]) == 1 for node in members)
    ]
    for ring in rings:
        total_size |= dict.fromkeys(ring, sum(subtree_size[node] for node in ring))
        depth |= _ring_depths(ring, parents, height)
    for junction in junctions.difference(*rings):
        for hops, level in enumerate(_bfs_levels(parents, [junction]), 1):
            for ancestor in level:
                total_size[ancestor] += subtree_size[junction]
                depth[ancestor] = max(depth[ancestor], height[junction] + hops)

    child_counts = Counter(parent for targets in parents.values() for parent in targets)
    return (
        (node, count, total_size[node] - 1, depth[node])
        for node, count in child_counts.items()
    )


def _ring_depths(
    ring: set[str], parents: Edges, height: Mapping[str, int]
) -> dict[str, int]:
    """Return each node's maximum descendant depth in a simple cycle, including attached trees."""
    start = min(ring)
    order = [start, *(node for (node,) in _bfs_levels(parents, [start]))]
    offsets = [height[node] - index for index, node in enumerate(order)]
    prefix_max = accumulate(offsets, max)
    suffix_max = reversed(
        list(accumulate(reversed(offsets[1:]), max, initial=-math.inf))
    )
    max_offsets = (
        max(direct, wrapped + len(ring))
        for direct, wrapped in zip(prefix_max, suffix_max)
    )
    return {
        node: index + offset
        for index, (node, offset) in enumerate(zip(order, max_offsets))
    }


def _find_cyclic_components(edges: Edges) -> Iterator[set[str]]:
    """Yield the strongly connected components that contain a cycle, using Kosaraju's algorithm."""
    postorder = []
    visited = set()
    stack = [(None, iter(edges))]
    while stack:
        node = next((target for target in stack[-1][1] if target not in visited), None)
        if node is None:
            postorder.append(stack.pop()[0])
        else:
            visited.add(node)
            stack.append((node, iter(edges[node])))

    reversed_edges = _reverse_edges(edges)
    assigned = set()
    for node in reversed(postorder[:-1]):
        if node not in assigned:
            members = {node}.union(*_bfs_levels(reversed_edges, [node], assigned))
            if len(members) > 1 or node in edges[node]:
                yield members


def _bfs_levels(
    edges: Edges, sources: Iterable[str], visited: set[str] | None = None
) -> Iterator[set[str]]:
    """Yield the unvisited nodes 1, 2, ... hops from ``sources``, updating ``visited`` in place."""
    level, visited = set(sources), set() if visited is None else visited
    visited |= level
    while level := {
        target for node in level for target in edges[node] if target not in visited
    }:
        visited |= level
        yield level


def _reverse_edges(edges: Edges) -> Edges:
    reversed_edges = defaultdict(set)
    for node, targets in edges.items():
        for target in targets:
            reversed_edges[target].add(node)
    return reversed_edges
