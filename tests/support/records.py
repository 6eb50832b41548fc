"""Builders for synthetic test records, tables and snapshots."""

from __future__ import annotations

import json
import re
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from meshgauge.dashboard.dimensions import (
    ALL,
    DIMENSIONS,
    LIST_DIMENSIONS,
    SCALAR_DIMENSIONS,
)
from meshgauge.functions.times import QUARTERS, SLOT_COLUMNS
from meshgauge.models.kpi_shift import DASHBOARD_KPIS
from meshgauge.sources.landing import slot_folder
from meshgauge.sources.schemas import STAGED_LAYOUT

_TIMESTAMP = pa.timestamp("us", tz="UTC")
_STRING = pa.string()

SCHEMAS = {
    "staged_runs": to_arrow_schema(STAGED_LAYOUT.staging_schema),
    "landing_lines": pa.schema(
        {
            "path": _STRING,
            "line_no": pa.int64(),
            "landed_at": _TIMESTAMP,
            "payload": _STRING,
        }
    ),
    "change_outcomes": pa.schema(
        {
            "optimizationid": _STRING,
            "dt": pa.date32(),
            "source_type": _STRING,
            "topology_change_status": _STRING,
            "reported_at": _TIMESTAMP,
        }
    ),
    "finished_hours": pa.schema({"source_hour": _STRING, "finished_at": _TIMESTAMP}),
    "dashboard_views": pa.schema(
        {"view_id": pa.int64(), **dict.fromkeys(DIMENSIONS, _STRING)}
    ),
    "summary_archive": pa.schema(
        {
            "source_day": pa.date32(),
            **dict.fromkeys(LIST_DIMENSIONS.values(), pa.list_(_STRING)),
            **dict.fromkeys(SCALAR_DIMENSIONS, _STRING),
            **dict.fromkeys(DASHBOARD_KPIS, pa.int64()),
        }
    ),
}

START = datetime(2025, 3, 5, 10, tzinfo=timezone.utc)


def minutes_after_start(minutes: float = 0) -> datetime:
    """Return :data:`START` offset by the given number of minutes."""
    return START + timedelta(minutes=minutes)


def created(minutes: float = 0) -> str:
    """Return :func:`minutes_after_start` in the optimizer's timestamp format."""
    return minutes_after_start(minutes).strftime("%Y-%m-%dT%H:%M:%S.%fZ")


def slot_parts(slot: str) -> tuple[str, ...]:
    return tuple(re.split("[- :]", slot))


def radio(band="5G", channel="36", width="80", parent="", vaps=("home",)):
    return {
        "freqBand": band,
        "channel": channel,
        "channelWidth": width,
        "parentId": parent,
        "vaps": vaps,
    }


def node(node_id, *radios, model="EX-0", gateway=False, firmware="fw1"):
    return {
        "id": node_id,
        "model": model,
        "isGateway": gateway,
        "firmwareVersion": firmware,
        "wifiConfig": list(radios) or [radio()],
    }


def cluster(aps, version, runtimes):
    return {
        "ap_list": aps,
        "solver_version": version and f"s{version}",
        "app_version": version and f"a{version}",
        "solver_runtime": runtimes,
    }


def home_profile(partner="p0", region="US", dfs_mode="auto"):
    return {"region": region, "features": {"partnerId": partner, "dfsMode": dfs_mode}}


def run(run_id="r1", slot="2025-03-05 10:00", **overrides):
    """Build a staged row, defaulting to a single gateway and no proposed topology change."""
    topology = overrides.get("topology", [node("g", model="GW-0", gateway=True)])
    return {
        "id": run_id,
        "createdat": slot.replace(" ", "T") + ":00Z",
        "status": "succeeded",
        "nodes": {"g": "{}"},
        "topology": topology,
        "optimizationtype": "full",
        "optimizedtopology": topology,
        "locationprofile": home_profile(),
        "triggers": ["scheduled"],
        "locationid": "home",
        "filename": "a.json",
        **dict(zip(SLOT_COLUMNS, slot_parts(slot))),
        **overrides,
    }


def make_full_hour_runs(hour: str, **overrides):
    """Build one run per slot of a source hour, using the slot as the run id."""
    return [
        run(f"{hour}:{minute}", f"{hour}:{minute}", **overrides) for minute in QUARTERS
    ]


def outcome(
    run_id="r1", status="succeeded", day=date(2025, 3, 5), at=START, source="MESH"
):
    return {
        "optimizationid": run_id,
        "dt": day,
        "source_type": source,
        "topology_change_status": status,
        "reported_at": at,
    }


def view(view_id, **filters):
    return {"view_id": view_id, **dict.fromkeys(DIMENSIONS, ALL), **filters}


def as_json(staged_row, **overrides) -> str:
    """Serialize a staged row to the JSON line it would be parsed from."""
    keys = STAGED_LAYOUT.json_schema.names
    return json.dumps(
        {**{key: staged_row.get(key.lower()) for key in keys}, **overrides}
    )


def slot_path(slot: str, name: str = "a.json") -> str:
    return f"{slot_folder(slot_parts(slot))}/{name}"


def make_landing_lines(path: str, *payloads: str):
    return [
        {"path": path, "line_no": line_no, "landed_at": START, "payload": payload}
        for line_no, payload in enumerate(payloads, start=1)
    ]


def write_landing_file(root: Path, path: str, *payloads: str) -> None:
    """Write a file to the landing folder, one payload per line."""
    (root / path).parent.mkdir(parents=True, exist_ok=True)
    (root / path).write_text(
        "".join(f"{line}\n" for line in payloads), encoding="utf-8"
    )


def make_df(spark, table: str, rows):
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), SCHEMAS[table]))


def write_snapshot(folder: Path, **tables) -> str:
    """Write a snapshot with the given rows; unspecified tables are empty."""
    for name, schema in SCHEMAS.items():
        rows = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(rows, folder / f"{name}.parquet")
    return str(folder)
