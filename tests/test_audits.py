"""Test the audits on small inputs against hand-computed results. Invalid lines are synthetic."""

from datetime import date

from meshgauge.audits import landed_lines, staged_rows
from meshgauge.audits.band_spellings import band_spelling_impact
from meshgauge.settings import Calendar
from tests.support.records import (
    created,
    make_landing_lines,
    make_df,
    node,
    outcome,
    radio,
    run,
    slot_path,
)
from tests.support.results import collect_rows

DAY = date(2025, 3, 5)
SLOT = "2025-03-05 10:00"
NEXT_SLOT = "2025-03-05 10:15"


def test_each_line_is_accepted_or_quarantined_with_first_failure_reason(
    spark, warehouse
):
    payloads = ['{"id":0,"x":1}', " \t", '{"id":', '{"nol":{}}']
    payloads += ['{"id":"","nol":null}', '{"ID":"a"}']
    lines = make_landing_lines(slot_path(SLOT), *payloads) + make_landing_lines(
        slot_path(SLOT, "_x"), "broken"
    )
    quarantined_df = landed_lines.quarantine_lines(
        make_df(spark, "landing_lines", lines), warehouse
    )
    expected = [
        (1, "stray_file"),
        (3, "malformed"),
        (4, "wrong_type"),
        (5, "no_id"),
        (6, "no_id"),
    ]
    assert collect_rows(quarantined_df, "line_no", "reason") == expected
    assert collect_rows(warehouse.table("accepted_lines").read()) == [
        (slot_path(SLOT), 1, payloads[0])
    ]


def test_schema_drift_uses_last_value_of_duplicate_key(spark):
    lines = make_landing_lines(
        slot_path(SLOT), '{"id":1,"id":"a","ID":null}', '{"cut":1'
    )
    lines += make_landing_lines(
        slot_path(NEXT_SLOT), '{"id":"b","info":{"cluster_10":[],"baseline":1}}'
    )
    assert collect_rows(
        landed_lines.landing_schema_drift(make_df(spark, "landing_lines", lines))
    ) == [
        ("info", "baseline", "number", True, 1, NEXT_SLOT, NEXT_SLOT),
        ("info", "cluster_10", "array", False, 1, NEXT_SLOT, NEXT_SLOT),
        ("top", "ID", "null", False, 1, SLOT, SLOT),
        ("top", "id", "string", True, 2, SLOT, NEXT_SLOT),
        ("top", "info", "object", True, 1, NEXT_SLOT, NEXT_SLOT),
    ]


def test_classifies_slots_as_late_new_loaded_or_missing(spark, staged):
    lines = make_landing_lines(slot_path(SLOT), "1") + make_landing_lines(
        slot_path(SLOT, "b.json"), ""
    )
    lines += make_landing_lines(slot_path(NEXT_SLOT), "1", "1")
    staged_df = staged(run(), run(slot="2025-03-05 10:30"))
    slots = collect_rows(
        landed_lines.slot_discovery(
            make_df(spark, "landing_lines", lines), staged_df, Calendar(DAY)
        )
    )
    assert len(slots) == 8 * 96
    assert [slot for slot in slots if slot[-1] != "missing"] == [
        (SLOT, 2, 1, 1, 1, "late"),
        (NEXT_SLOT, 1, 2, 1, 0, "new"),
        ("2025-03-05 10:30", 0, 0, 0, 1, "loaded"),
    ]


def test_row_can_fail_multiple_quality_checks(staged):
    valid = run(triggers=[], info={"optimizer_e2e_runtime": " 0 "})
    empty = run(
        None, createdat=None, locationprofile=None, triggers=None, topology=None
    )
    negative_runtime = {"optimizer_e2e_runtime": "-1"}
    invalid = run(
        topology=[node("g", radio(), radio())], nodes={}, info=negative_runtime
    )
    report = staged_rows.staging_quality_report(staged(valid, empty, invalid, invalid))
    failed_once = (
        "no_id",
        "no_creation_time",
        "no_partner",
        "null_triggers",
        "no_radio_pair",
    )
    expected = dict.fromkeys(failed_once, 1) | {
        "bad_runtime": 3,
        "node_count_off": 2,
        "repeated_band": 2,
    }
    assert collect_rows(report) == [
        (DAY, check, 4, expected[check]) for check in sorted(expected)
    ]


def test_version_count_depends_on_list_order_but_not_map_order(staged):
    first = run(nodes={"a": "1", "b": "2"}, triggers=["x", "y"])
    later = first | {"hour": "11", "nodes": {"b": "2", "a": "1"}}
    staged_df = staged(
        first,
        later,
        first | {"triggers": ["y", "x"]},
        run("once"),
        run(None),
        run(None),
    )
    expected = [("r1", 3, 2, 2, 2, SLOT, "2025-03-05 11:00")]
    assert collect_rows(staged_rows.repeated_run_audit(staged_df)) == expected


def test_lag_buckets_have_inclusive_upper_bounds(staged):
    times = [
        *map(created, (15, 14.9, -15, -15.1, -60, -1440, -1441)),
        "2025-03-05T11:00:00+01:00",
    ]
    staged_df = staged(*(run(createdat=text) for text in [*times, "soon", None]))
    assert [
        row[1:] for row in collect_rows(staged_rows.arrival_lag_profile(staged_df))
    ] == [
        ("early", 1, -15, 0),
        ("older", 1, 1455, 1),
        ("on_time", 3, 15, 2),
        ("unknown", 2, None, 1),
        ("within_day", 1, 1440, 1),
        ("within_hour", 2, 60, 2),
    ]


def test_flags_conflicting_and_unmatched_outcomes(staged, outcomes):
    reports = [
        outcome(),
        outcome(),
        outcome(status=None),
        outcome(day=None),
        outcome("stranger"),
    ]
    audit = staged_rows.outcome_match_audit(
        outcomes(*reports, outcome(source="mesh")), staged(run(), run())
    )
    assert collect_rows(audit) == [
        ("r1", None, "succeeded", 1, False, "other_day"),
        ("r1", DAY, "failed", 1, True, "same_day"),
        ("r1", DAY, "succeeded", 2, True, "same_day"),
        ("stranger", DAY, "succeeded", 1, False, "unknown_run"),
    ]


def test_normalizing_band_names_matches_an_additional_radio(staged):
    current = radio("24G", "1")
    proposed = radio("2.4G", "6")
    row = run(
        topology=[node("g", radio(), current)],
        optimizedtopology=[node("g", radio(), proposed)],
    )
    changed_kpis_df = band_spelling_impact(staged(row)).filter("difference <> 0")
    expected = [
        ("bandcount", 1, 2),
        ("channelchange24g", 0, 1),
        ("channelchangeall", 0, 1),
    ]
    assert collect_rows(changed_kpis_df, "kpi", "as_stored", "if_merged") == expected
