"""Landing directory audits over rows of ``path``, ``line_no`` and ``payload``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meshgauge.functions import json_text, profile, times
from meshgauge.functions.times import QUARTERS
from meshgauge.functions.values import (
    bind,
    flag,
    flat_map,
    holds,
    named,
    record,
    sum_columns,
)
from meshgauge.operators.nested import unnest
from meshgauge.session import materialize
from meshgauge.settings import Calendar
from meshgauge.sources import landing
from meshgauge.sources.schemas import DECLARED_LAYOUT, FILE_COLUMNS
from meshgauge.sources.warehouse import Warehouse

# Expected JSON type of each complex top-level field.
_EXPECTED_KINDS = {
    "array": ("topology", "optimizedTopology", "triggers", "nol"),
    "object": ("nodes", "info", "locationProfile"),
}


def parse_landing_records(lines_df: DataFrame) -> DataFrame:
    """Parse slot file lines with the declared schema, keeping the source path and line number."""
    records_df = landing.parse_lines(
        landing.filter_slot_files(lines_df), DECLARED_LAYOUT
    )
    return records_df.select(
        "path",
        "line_no",
        times.slot().alias("slot"),
        "filename",
        F.col("id").alias("optimizationid"),
        "createdat",
        "status",
        "locationid",
        profile.partner().alias("partnerid"),
        "triggers",
        *named(
            node_count=profile.node_count(),
            current_nodes=F.array_size("topology"),
            radar_entries=F.array_size("nol"),
            nicknames=F.col("optimizedtopology.nickname"),
            proposed_channels=flat_map(
                F.col("optimizedtopology"), lambda node: node["wifiConfig"]["channel"]
            ),
            optimizer_e2e_runtime=profile.e2e_runtime(),
        ),
    )


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Tag each non-blank line with its first quarantine ``reason``, or null if it is valid.

    Reasons:
        stray_file: The file is ignored by ingestion.
        malformed: The line is not a single JSON object and would be staged as nulls.
        wrong_type: An array or object field has the wrong type and would be staged as null.
        no_id: The record has no run ID, so it cannot be joined to an outcome.
    """

    def has_wrong_type(member: Column) -> Column:
        expected_type = F.coalesce(
            *(
                F.when(member["key"].isin(*keys), json_type)
                for json_type, keys in _EXPECTED_KINDS.items()
            )
        )
        return holds((member["kind"] != "null") & (member["kind"] != expected_type))

    def is_run_id(member: Column) -> Column:
        return holds(
            (member["key"] == "id") & (member["value"] != json_text.EMPTY_STRING)
        )

    def get_failure_reason(members: Column) -> Column:
        return (
            F.when(members.isNull(), "malformed")
            .when(F.exists(members, has_wrong_type), "wrong_type")
            .when(~F.exists(members, is_run_id), "no_id")
        )

    reason = F.when(~landing.is_slot_file("path"), "stray_file").otherwise(
        bind(json_text.members("payload"), get_failure_reason)
    )
    return lines_df.filter(~json_text.is_blank("payload")).select(
        "path", "line_no", reason.alias("reason"), "payload"
    )


def quarantine_lines(lines_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite ``quarantined_lines`` and ``accepted_lines``, and return the quarantined rows."""
    validated_df = materialize(validate_lines(lines_df))
    is_valid = F.col("reason").isNull()
    quarantine = warehouse.table("quarantined_lines")
    accepted = warehouse.table("accepted_lines")
    quarantine.overwrite(validated_df.filter(~is_valid))
    accepted.overwrite(validated_df.filter(is_valid).drop("reason"), regroup=False)
    return quarantine.read()


def landing_schema_drift(lines_df: DataFrame) -> DataFrame:
    """Report each top-level and ``info`` key by JSON type, and whether the schema declares it.

    Undeclared keys are dropped on load. A key listed with multiple types is written
    inconsistently by the optimizer.
    """

    def describe_keys(level: str, members: Column) -> Column:
        return F.transform(
            members,
            lambda m: record(level=F.lit(level), key_name=m["key"], kind=m["kind"]),
        )

    def extract_keys(top_members: Column) -> Column:
        info = F.filter(
            top_members, lambda m: (m["key"] == "info") & (m["kind"] == "object")
        )
        info_members = flat_map(info, lambda m: json_text.nested_members(m["value"]))
        return F.concat(
            describe_keys("top", top_members), describe_keys("info", info_members)
        )

    keys_df = unnest(
        landing.filter_slot_files(lines_df),
        bind(json_text.members("payload"), extract_keys),
        slot=times.slot(),
    )
    key, layout = F.col("key_name"), DECLARED_LAYOUT
    in_top_schema = key.isin(layout.json_schema.names)
    in_info_schema = key.isin(layout.info_schema.names)
    is_declared = F.when(F.col("level") == "top", in_top_schema).otherwise(
        in_info_schema
    )
    # Pre-aggregate by slot to keep most of the work in a hash aggregation.
    per_slot_df = keys_df.groupBy("level", "key_name", "kind", "slot").count()
    return per_slot_df.groupBy(
        "level", "key_name", "kind", is_declared.alias("declared")
    ).agg(
        *named(lines=F.sum("count"), first_slot=F.min("slot"), last_slot=F.max("slot"))
    )


def slot_discovery(
    lines_df: DataFrame, staged_df: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return the ``state`` of every 15-minute slot in the retention period, including empty ones.

    States:
        loaded: All of the slot's files are staged.
        late: The slot has staged rows, plus late-arriving files that are not yet staged.
        new: The slot has files but has not been loaded.
        missing: The slot has no files and no staged rows.
    """
    landed_df = landing.filter_slot_files(lines_df).select(
        *FILE_COLUMNS,
        *named(
            landed=F.lit(1),
            lines=flag(~json_text.is_blank("payload")),
            staged_rows=F.lit(0),
        ),
    )
    loaded_df = staged_df.select(*FILE_COLUMNS, F.lit(0), F.lit(0), F.lit(1))
    sum_exprs = sum_columns("landed", "lines", "staged_rows")
    per_file_df = landed_df.union(loaded_df).groupBy(*FILE_COLUMNS).agg(*sum_exprs)
    per_slot_df = per_file_df.groupBy(times.slot().alias("slot")).agg(
        F.expr("count_if(landed > 0) AS files"),
        *sum_columns("lines"),
        F.expr("count_if(staged_rows = 0) AS unstaged_files"),
        *sum_columns("staged_rows"),
    )
    is_staged = F.col("staged_rows") > 0
    state = (
        F.when(is_staged & (F.col("unstaged_files") > 0), "late")
        .when(is_staged, "loaded")
        .when(F.col("files") > 0, "new")
        .otherwise("missing")
    )
    all_slots_df = _retention_slots(lines_df.sparkSession, calendar)
    return (
        all_slots_df.join(per_slot_df, "slot", "left")
        .fillna(0)
        .withColumn("state", state)
    )


def _retention_slots(spark: SparkSession, calendar: Calendar) -> DataFrame:
    slots_per_day = 24 * len(QUARTERS)
    day_expr = (
        f"date_add(DATE '{calendar.first_kept_day}', int(id div {slots_per_day}))"
    )
    return spark.range((calendar.retention_days + 1) * slots_per_day).selectExpr(
        f"format_string('%s %02d:%02d', string({day_expr}), id div 4 % 24, id % 4 * 15) AS slot"
    )
