"""Tests for landing-to-staging ingestion, schema evolution and retention."""

import json
from datetime import date
from pathlib import Path

import pytest

from meshgauge.audits.landed_lines import validate_lines
from meshgauge.operators import joins
from meshgauge.plans import ingest
from meshgauge.plans.progress import ingest_cursor
from meshgauge.settings import Calendar
from meshgauge.sources import landing
from meshgauge.sources.schemas import DECLARED_LAYOUT, STAGED_LAYOUT, RecordLayout
from meshgauge.sources.snapshot import landing_lines
from tests.support.records import (
    as_json,
    cluster,
    make_landing_lines,
    make_df,
    write_landing_file,
    node,
    run,
    slot_parts,
    slot_path,
)
from tests.support.results import data_files, collect_single_row, collect_rows

CALENDAR = Calendar(date(2025, 3, 6))


def write_run_file(root, slot, filename="a.json"):
    write_landing_file(root, slot_path(slot, filename), as_json(run(slot)))


def test_record_layout_has_expected_field_counts_and_validates_extra_keys():
    assert len(DECLARED_LAYOUT.json_schema) == 31
    assert len(STAGED_LAYOUT.staging_schema) == 18
    with pytest.raises(ValueError, match="plangain"):
        RecordLayout(extra_keys=("plangain",))


@pytest.mark.parametrize(
    ("newest", "first_day"),
    [
        (None, date(2025, 2, 27)),
        ("2025-01-01 00:00", date(2025, 2, 27)),
        ("2025-03-04 23:30", date(2025, 3, 3)),
        ("2025-03-04 23:45", date(2025, 3, 4)),
        ("2025-03-08 00:00", None),
    ],
)
def test_days_to_load(newest, first_day):
    days = ingest.days_to_load({slot_parts(newest)} if newest else set(), CALENDAR)
    assert days[:1] + days[-1:] == ([first_day, CALENDAR.as_of] if first_day else [])


def test_cursor_advances_after_last_slot_of_day(staged):
    last_slot = "2025-02-28 23:45"
    runs_df = staged(
        run(slot=last_slot), run(slot=last_slot), run(slot="2025-02-01 00:00")
    )
    assert collect_rows(ingest_cursor(runs_df, CALENDAR.as_of)) == [
        (last_slot, 2, date(2025, 3, 1), 5)
    ]


def test_load_new_slots_is_incremental_and_idempotent(tmp_path, warehouse, staged):
    staging = warehouse.staging
    staging.append(staged(run("old", "2025-03-04 23:30")))
    expected_slots = ["2025-03-03 00:00", "2025-03-05 00:00", "2025-03-06 23:45"]
    for slot in [
        *expected_slots,
        "2025-03-02 23:45",
        "2025-03-04 23:30",
        "2025-03-07 00:00",
    ]:
        write_run_file(tmp_path, slot, "new.json")

    assert ingest.load_new_slots(str(tmp_path), staging, CALENDAR) == set(
        map(slot_parts, expected_slots)
    )
    assert collect_rows(staging.read(), "id") == [
        (run_id,) for run_id in [*expected_slots, "old"]
    ]

    files_before = data_files(staging)
    assert ingest.load_new_slots(str(tmp_path), staging, CALENDAR) == set()
    assert data_files(staging) == files_before


def test_load_overwrites_orphan_files_from_interrupted_load(
    tmp_path, warehouse, staged
):
    staging = warehouse.staging
    slot = "2025-03-05 10:00"
    staging.create(STAGED_LAYOUT.staging_schema)
    unregistered_path = f"{staging.location()}/{landing.slot_folder(slot_parts(slot))}"
    staged(run("first")).drop(*staging.partition_by).write.parquet(unregistered_path)
    write_landing_file(
        tmp_path, slot_path(slot), as_json(run("first")), as_json(run("second"))
    )

    ingest.load_new_slots(str(tmp_path), staging, CALENDAR)
    assert collect_rows(staging.read(), "id") == [("first",), ("second",)]


def test_malformed_lines_yield_null_rows_and_type_mismatches_yield_null_fields(
    tmp_path, warehouse
):
    # Intentionally malformed lines, with directory and file names that need escaping.
    root = tmp_path / "landing [1]"
    valid = as_json(run("good"))
    mistyped = as_json(
        run("mistyped", topology=[node("n", gateway="true")]), triggers="radar"
    )
    lines = [
        valid,
        valid,
        "",
        valid[:-1],
        f"[{valid},{valid}]",
        mistyped,
        '{"id": 7, "STATUS": "x"}',
    ]
    write_landing_file(root, slot_path("2025-03-05 10:00", "a+b c%.json"), *lines)

    ingest.load_new_slots(str(root), warehouse.staging, CALENDAR)
    stored_df = warehouse.staging.read()
    assert collect_rows(stored_df.select("filename").distinct()) == [("a+b c%.json",)]
    assert collect_rows(
        stored_df, "id", "status", "triggers", "topology.isGateway"
    ) == [
        (None, None, None, None),
        (None, None, None, None),
        ("7", None, None, None),
        ("good", "succeeded", ["scheduled"], [True]),
        ("good", "succeeded", ["scheduled"], [True]),
        ("mistyped", "succeeded", None, [None]),
    ]


def test_parse_lines_preserves_numeric_literals_verbatim(spark):
    numbers = "2.10 1e2 4.100 -0 -0.0 1E+400 0.0001 12345678.5 0.1234567890123456789 7 2.0".split()
    nested = '{"g":[1.50,"1.50",-2E3]}'
    line = (
        f'{{"id": "a\\"1.10,", "triggers": [{" , ".join(numbers)}], "nodes": {{"n": {nested}}}, '
        '"topology": 1.50, "info": {"cluster_0": {"solver_version": 2.10}}}'
    )
    parsed_df = landing.parse_lines(
        make_df(spark, "landing_lines", make_landing_lines("a", line))
    )
    columns = ("id", "triggers", "nodes.n", "topology", "info.cluster_0.solver_version")
    assert collect_rows(parsed_df, *columns) == [
        ('a"1.10,', numbers, nested, None, "2.10")
    ]


def test_malformed_lines_cannot_break_out_of_json_wrapper(spark):
    # Intentionally malformed lines.
    malformed = [
        '{"id":"a"}],"x":[1',
        '{"id":"a"}]}',
        '{"id":"a"},{}',
        '{"id":"a","x":[1',
        "{1.50:1}",
    ]
    malformed += ['{"id":01.50}', '{"id":1.}', '{"id":"a"}],"line":[{"id":"b"}']
    lines_df = make_df(
        spark,
        "landing_lines",
        make_landing_lines(slot_path("2025-03-05 10:00"), *malformed),
    )
    assert collect_rows(validate_lines(lines_df), "reason") == [("malformed",)] * len(
        malformed
    )
    assert collect_rows(landing.parse_lines(lines_df), "id") == [(None,)] * len(
        malformed
    )


def test_parse_lines_matches_python_json_parser(spark, large_snapshot):
    def parse_json(text):
        return json.loads(text, parse_int=str, parse_float=str)

    def assert_matches(actual, expected, data_type):
        type_name = data_type.typeName()
        if type_name == "string" and not isinstance(expected, str | None):
            assert parse_json(actual) == expected
        elif type_name == "struct" and isinstance(expected, dict):
            for field in data_type:
                assert_matches(
                    actual[field.name], expected.get(field.name), field.dataType
                )
        elif type_name == "map" and isinstance(expected, dict):
            for key, value in expected.items():
                assert_matches(dict(actual)[key], value, data_type.valueType)
        elif type_name == "array" and isinstance(expected, list):
            for pair in zip(actual, expected, strict=True):
                assert_matches(*pair, data_type.elementType)
        else:
            type_matches = type_name == "string" or (
                type_name == "boolean" and isinstance(expected, bool)
            )
            assert actual == (expected if type_matches else None)

    lines_df = landing_lines(spark, large_snapshot).selectExpr(
        "payload", "payload AS line"
    )
    schema = DECLARED_LAYOUT.json_schema
    for row in landing.parse_lines(lines_df, DECLARED_LAYOUT).toArrow().to_pylist():
        try:
            record = parse_json(row["line"])
        except ValueError:
            record = None
        fields = {key: row[key.lower()] for key in schema.names}
        assert_matches(fields, record if isinstance(record, dict) else {}, schema)


def test_landing_files_round_trip(spark, tmp_path):
    plain_path = slot_path("2025-03-05 10:00")
    gzip_path = slot_path("2025-03-05 10:00", "b.json.gz")
    lines = [
        *reversed(make_landing_lines(plain_path, "é", "", "3")),
        *make_landing_lines(gzip_path, "4"),
    ]
    landing.write_files(make_df(spark, "landing_lines", lines), str(tmp_path))
    assert (tmp_path / plain_path).read_text(encoding="utf-8") == "é\n\n3\n"
    actual = collect_rows(
        landing.read_lines(spark, str(tmp_path)), "filename", "payload"
    )
    assert actual == [
        ("a.json", ""),
        ("a.json", "3"),
        ("a.json", "é"),
        ("b.json.gz", "4"),
    ]


def test_write_files_rejects_path_traversal(spark, tmp_path):
    lines_df = make_df(
        spark, "landing_lines", make_landing_lines("../outside.json", "{}")
    )
    with pytest.raises(Exception, match="leaves the landing folder"):
        landing.write_files(lines_df, str(tmp_path / "root"))
    assert not (tmp_path / "outside.json").exists()


@pytest.mark.parametrize(
    "limit", [0, joins.MOST_BROADCAST_KEYS], ids=["shuffled", "broadcast"]
)
def test_schema_evolution_preserves_existing_files(
    monkeypatch, tmp_path, warehouse, staged, limit
):
    monkeypatch.setattr(joins, "MOST_BROADCAST_KEYS", limit)
    staging = warehouse.staging
    layout = RecordLayout(clusters=12, extra_keys=("planGain",))
    staging.append(staged(run("old")))
    files_before = data_files(staging)
    extended_json = as_json(
        run("wide", info={"cluster_11": cluster(["g"], "1", ["2"])}), planGain=0.5
    )
    for slot in ("2025-03-05 10:00", "2025-03-05 10:15"):
        write_landing_file(tmp_path, slot_path(slot), extended_json)

    ingest.widen_staging(str(tmp_path), staging, layout)
    widened_df = staging.read()
    columns = ("id", "minute", "plangain", "info.cluster_11.solver_version")
    assert collect_rows(widened_df, *columns) == [
        ("old", "00", None, None),
        ("wide", "15", "0.5", "s1"),
    ]
    assert files_before < data_files(staging)

    staging.append(staged(run("narrow")))
    expected = [("narrow", None), ("old", None), ("wide", "0.5")]
    assert collect_rows(staging.read(), "id", "plangain") == expected


def test_expire_staging_drops_only_expired_partitions_and_their_files(
    warehouse, staged
):
    staging = warehouse.staging
    slots = [
        "2024-12-31 10:00",
        "2025-02-26 23:45",
        "2025-02-27 00:00",
        "2025-03-09 00:00",
    ]
    staging.append(staged(*(run(slot, slot) for slot in slots)))
    retained_dirs = {Path(slot_path(slot)).parent for slot in slots[2:]}
    retained_files = {
        path for path in data_files(staging) if path.parent in retained_dirs
    }

    assert ingest.expire_staging(staging, CALENDAR) == set(map(slot_parts, slots[:2]))
    assert data_files(staging) == retained_files
    assert collect_single_row(staging.read().groupBy().count()) == {"count": 2}
    assert ingest.expire_staging(staging, CALENDAR) == set()


def test_load_preserves_partitions_of_externally_created_table(
    spark, tmp_path, warehouse, staged
):
    staging = warehouse.staging
    staged(run("old")).write.partitionBy(*staging.partition_by).saveAsTable(
        staging.name
    )
    write_run_file(tmp_path, "2025-03-05 10:15")

    ingest.load_new_slots(str(tmp_path), staging, CALENDAR)
    assert collect_rows(staging.read(), "id") == [("2025-03-05 10:15",), ("old",)]
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == "STATIC"
