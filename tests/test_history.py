"""Tests for home and device history, using small inputs with hand-computed results."""

from meshgauge.graphs.shared_devices import linked_homes
from meshgauge.history import devices, homes
from tests.support.records import (
    created,
    minutes_after_start,
    node,
    outcome,
    radio,
    run,
)
from tests.support.results import collect_rows


def at(minutes, run_id="r1", **fields):
    return run(run_id, createdat=created(minutes), **fields)


def test_burst_requires_three_runs_at_most_30_minutes_apart(staged):
    failed_run = at(30, "b", status="timeout", triggers=["radar"])
    burst = [at(0, "a"), failed_run, at(60, "c", status=None)]
    below_threshold = [at(91, "d"), at(92, "d"), at(93, "e")]
    assert collect_rows(
        homes.optimization_bursts(staged(*burst, *below_threshold))
    ) == [
        (
            "home",
            minutes_after_start(0),
            minutes_after_start(60),
            3,
            1,
            ["radar", "scheduled"],
        )
    ]


def test_adoption_uses_next_run_regardless_of_reported_outcome(staged, outcomes):
    def make_topology(*channels):
        return [
            node(name, radio(channel=channel)) for name, channel in zip("ab", channels)
        ]

    first = at(
        0,
        "z",
        topology=make_topology("36", "36"),
        optimizedtopology=make_topology("44", "48"),
    )
    last = at(
        5,
        "y",
        topology=make_topology("44", "36"),
        optimizedtopology=make_topology("44", "48"),
    )
    assert collect_rows(
        homes.proposal_adoption(staged(last, first, first), outcomes(outcome("y")))
    ) == [
        ("home", "y", 1, None, None, True),
        ("home", "z", 2, "y", 1, False),
    ]


def test_rollback_starts_new_firmware_period(staged):
    observations = [(0, "1"), (10, "1"), (90, "1"), (90, "2"), (200, "1"), (300, None)]
    rows = (
        at(minutes, topology=[node("g", firmware=version)])
        for minutes, version in observations
    )
    assert collect_rows(devices.node_firmware_history(staged(*rows))) == [
        ("g", 1, "1", 2, minutes_after_start(0), minutes_after_start(90), False),
        ("g", 2, "2", 1, minutes_after_start(90), minutes_after_start(200), False),
        ("g", 3, "1", 1, minutes_after_start(200), None, True),
    ]


def test_flapping_requires_channel_to_revert_within_24_hours(staged):
    def make_runs(name, channels, times):
        return [
            at(t, topology=[node(name, radio(channel=c))])
            for c, t in zip(channels, times)
        ]

    rows = make_runs("busy", "ABBAB", range(0, 250, 50))
    rows += make_runs("just", "ABA", (0, 1, 1441)) + make_runs(
        "slow", "ABA", (0, 1, 1442)
    )
    expected = [("busy", "5G", 5, 3, 2), ("just", "5G", 3, 2, 1)]
    assert collect_rows(devices.channel_flapping(staged(*rows))) == expected


def test_islanded_streak_ends_when_node_reconnects(staged):
    parents = ["", "", "", "g", "", "", "g", "", "", "", ""]
    rows = (
        at(100 * i, topology=[node("x", radio(parent=p))])
        for i, p in enumerate(parents)
    )
    assert collect_rows(devices.islanded_streaks(staged(*rows))) == [
        ("x", minutes_after_start(0), minutes_after_start(200), 3, False),
        ("x", minutes_after_start(700), minutes_after_start(1000), 4, True),
    ]


def test_shared_devices_link_homes_transitively(staged):
    devices_by_home = {
        "h1": "a",
        "h2": "abc",
        "h3": "b",
        "h4": "d",
        "h5": "",
        None: "d",
    }
    rows = (
        run(locationid=home, topology=list(map(node, ids)))
        for home, ids in devices_by_home.items()
    )
    assert collect_rows(linked_homes(staged(*rows))) == [
        ("h1", "h1", 3, 1),
        ("h2", "h1", 3, 2),
        ("h3", "h1", 3, 1),
        ("h4", "h4", 1, 0),
        ("h5", "h5", 1, 0),
    ]
