"""Generate a synthetic snapshot with a high rate of edge cases and invalid values.

Values come from low-cardinality pools, so run ids, nodes, bands and timestamps collide frequently,
and any field, struct or list element may be null. Malformed lines are intentional.
"""

from __future__ import annotations

import copy
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

from meshgauge.functions.times import QUARTERS
from tests.support import records

_HOURS = (
    "2025-02-26 23",
    "2025-03-02 23",
    "2025-03-03 00",
    "2025-03-05 09",
    "2025-03-05 10",
)
_NODE_IDS = ("a", "b", "c", "d", "A", "é", "\U0001f4f6", "～", "", None)
_NUMBERS = (
    "1.5",
    "2.25",
    "40",
    " 3 ",
    "-1",
    "0",
    "1e-1",
    ".5",
    "+2.",
    "n/a",
    "inf",
    "",
    None,
)


class _MessyRecordGenerator(random.Random):
    def mostly(self, default, *alternatives, rate=0.15):
        return self.choice(alternatives) if self.random() < rate else default

    def some(self, factory, max_size, min_size=1):
        values = [
            self.mostly(factory(), None, rate=0.03)
            for _ in range(self.randint(min_size, max_size))
        ]
        return self.mostly(values, None, [], rate=0.08)

    def node_id(self):
        return self.mostly(self.choice(_NODE_IDS[:4]), *_NODE_IDS)

    def channel(self):
        return self.mostly(self.choice(("36", "52")), "100", "052", "auto", None)

    def band(self):
        default = self.choice(("2.4G", "5G", "5G"))
        return self.mostly(
            default, "24G", "24G", "5GL", "5GU", "6G", "5g", "", None, rate=0.3
        )

    def radio(self):
        return records.radio(
            self.band(),
            self.channel(),
            self.mostly("80", "40", None),
            self.mostly(self.choice(("", "", self.node_id())), "gone", None),
            self.mostly(
                ["home"], [], [], [""], [None], ["", ""], ["home"] * 2, None, rate=0.5
            ),
        )

    def node(self):
        return {
            "id": self.node_id(),
            "model": self.mostly("EX-0", "Mini PODX", "All", None),
            "isGateway": self.mostly(self.random() < 0.3, None),
            "firmwareVersion": self.mostly("5.2", "5.10", None),
            "wifiConfig": self.some(self.radio, 3),
        }

    def proposal(self, topology):
        nodes = [copy.deepcopy(node) for node in topology or [] if self.random() < 0.9]
        for node in filter(None, nodes):
            node["nickname"] = self.choice(('Küche "1"', "back\\slash", None))
            for radio in filter(None, node["wifiConfig"] or []):
                changes = self.radio().items()
                radio.update(
                    {key: value for key, value in changes if self.random() < 0.3}
                )
        nodes += self.mostly([], [self.node()])
        self.shuffle(nodes)
        return self.mostly(nodes, None, [], rate=0.08)

    def numbers(self):
        return self.some(lambda: self.choice(_NUMBERS), 3)

    def cluster(self):
        version = self.mostly("1", "2", None, rate=0.25)
        return records.cluster(self.some(self.node_id, 2), version, self.numbers()) | {
            "solver_status": self.some(lambda: self.choice(("optimal", "Optimal")), 3),
            "solver_mipgap": self.numbers(),
            "solver_objvalue": self.numbers(),
        }

    def radar_entry(self):
        return {
            "nodeId": self.node_id(),
            "freqBand": self.band(),
            "channel": self.channel(),
            "state": self.mostly(
                "finished", "not_started", "not_started", None, rate=0.3
            ),
            "radarsPerHour": self.choice(_NUMBERS),
        }

    def near(self, slot):
        start = datetime.fromisoformat(slot).replace(tzinfo=timezone.utc)
        return start + timedelta(
            minutes=self.mostly(self.randrange(3), -30, 90, -1440, -3000, 360)
        )

    def created_at(self, slot):
        ts = self.near(slot).strftime("%Y-%m-%dT%H:%M:%S")
        valid = (f"{ts}.000001Z", f"{ts}.5+02:00", f"{ts}-00:30")
        invalid = (ts, f" {ts}Z", f"{ts}.1234567Z", "2025-02-30T10:00:00Z", "", None)
        return self.mostly(f"{ts}Z", *valid, *invalid, rate=0.2)

    def run_id(self, slot):
        return self.mostly(f"{slot[8:13]}/{self.randrange(25)}", "again", "", None)

    def slot(self):
        hour = self.mostly(self.choice(_HOURS), "2025-03-04 12", rate=0.02)
        return f"{hour}:{self.choice(QUARTERS if hour in _HOURS else QUARTERS[1:])}"

    def run(self, slot):
        topology = self.some(self.node, 3)
        profile = records.home_profile(
            self.mostly("p0", "P0", None), self.mostly("US", None)
        )
        profile["features"]["powerManagement"] = self.mostly({"mode": "eco"}, {}, None)
        info = {
            f"cluster_{i}": self.cluster() for i in (0, 3, 9) if self.random() < 0.6
        }
        info["optimizer_e2e_runtime"] = self.choice(_NUMBERS)
        triggers = (
            None,
            [],
            ["radar", "radar"],
            ["radar", None],
            ["radar", "scheduled"],
        )
        return records.run(
            self.run_id(slot),
            slot,
            createdat=self.created_at(slot),
            status=self.mostly(
                "succeeded", "failed", "failed", "Succeeded", None, rate=0.3
            ),
            nodes=self.mostly({"a": "{}", "b": "1"}, {}, None),
            topology=topology,
            optimizationtype=self.mostly("full", None, rate=0.05),
            optimizedtopology=self.proposal(topology),
            locationprofile=self.mostly(profile, {"region": "EU"}, None, rate=0.05),
            triggers=self.mostly(["scheduled"], *triggers),
            info=self.mostly(info, None, rate=0.05),
            nol=self.some(self.radar_entry, 3),
            locationid=self.mostly(
                "busy", "quiet", "", f"h{self.randrange(30)}", None, rate=0.5
            ),
            filename=self.choice(("a.json", "b.json")),
        )

    def redelivery(self, row):
        changes = (
            {},
            {"filename": "again.json"},
            {"nodes": dict(reversed((row["nodes"] or {}).items()))},
            {"status": "timeout"},
            {"optimizedtopology": self.proposal(row["topology"])},
        )
        return row | self.choice(changes)

    def line(self, slot):
        row = self.run(slot)
        valid = records.as_json(
            row, planGain=self.choice((0.5, None)), gatewayNodes=["a", "b"]
        )
        return self.mostly(
            valid,
            valid[: len(valid) // 2],
            f"[{valid},{valid}]",
            f"{valid} trailing",
            f"  {valid}\t",
            records.as_json(row, triggers="radar", nol=7),
            records.as_json(row, optimizedTopology="none", locationProfile=[1]),
            records.as_json(row, id=42, ID="upper", extra={"a": [1, True]}, flag=False),
            records.as_json(
                row, info={"cluster_1": self.cluster(), "cluster_12": self.cluster()}
            ),
            *(
                "",
                " \t",
                "gateway timeout",
                "null",
                "17",
                "{}",
                "[]",
                "{'id': 'quoted'}",
            ),
            rate=0.5,
        )

    def outcome(self):
        slot = self.slot()
        reported_at = self.near(slot) + timedelta(
            minutes=self.choice((0, 1, 5, 360, 361))
        )
        return records.outcome(
            self.mostly(self.run_id(slot), "unknown", rate=0.05),
            self.mostly(self.choice(("succeeded", "failed")), "Succeeded", None),
            self.mostly(reported_at.date(), None, rate=0.05),
            self.mostly(reported_at, None, rate=0.05),
            self.mostly("MESH", "mesh", "MESH ", None),
        )


def write_messy_snapshot(folder: Path, seed: int) -> str:
    """Write the snapshot generated from ``seed`` and return its path."""
    generator = _MessyRecordGenerator(seed)
    runs = [generator.run(generator.slot()) for _ in range(260)]
    runs += [generator.redelivery(row) for row in generator.choices(runs, k=50)]
    # Add valid runs as a baseline for detecting faults.
    runs += [
        records.run(f"sound/{n}", generator.slot(), locationid=f"s{n % 9}")
        for n in range(120)
    ]

    new_hour_slots = [f"2025-03-05 11:{minute}" for minute in QUARTERS]
    loaded_slot = "2025-03-05 10:45"
    gap_slot = "2025-03-04 12:00"
    slots = (
        *new_hour_slots,
        loaded_slot,
        gap_slot,
        "2025-02-20 08:15",
        "2025-03-09 00:00",
    )
    lines = []
    for slot in slots:
        for name in ("a.json", "late 1+1%.json", "_tmp", ".hidden", "nested/a.json"):
            payloads = [
                generator.line(slot) for _ in range(6 if name.endswith(".json") else 1)
            ]
            lines += records.make_landing_lines(
                records.slot_path(slot, name), *payloads
            )
    for slot in ("2025-03-05 11:07", "2025-02-30 11:00", "2025-03-05 24:00"):
        lines += records.make_landing_lines(
            records.slot_path(slot), generator.line(new_hour_slots[0])
        )
    lines += records.make_landing_lines(
        f"backup/{records.slot_path(new_hour_slots[0])}", "{}"
    )
    lines += records.make_landing_lines(records.slot_path("2025-03-06 01:00"), " ", "")

    view_filters = (
        {},
        {"status": "failed"},
        {"partnerid": None},
        {"trigger_type": None},
        {"bhtype": "5G", "node_count": "2"},
        {"bhtype": "5G", "node_count": "2"},
        {"gateway_model": "nothing", "status": "succeeded"},
        {"gateway_model": "nothing", "status": "nothing"},
        {"extender_model": "EX-0", "trigger_type": "radar", "solver_version": None},
    )
    finished = ("2025-02-01 00", "2025-03-02 23", "2025-03-02 23", "2025-03-03 00 ")
    return records.write_snapshot(
        folder,
        staged_runs=runs,
        landing_lines=lines,
        change_outcomes=[generator.outcome() for _ in range(300)],
        finished_hours=[
            {"source_hour": hour, "finished_at": records.START} for hour in finished
        ],
        dashboard_views=[
            records.view(i, **filters) for i, filters in enumerate(view_filters)
        ],
    )
