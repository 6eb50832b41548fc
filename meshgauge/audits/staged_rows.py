"""Audits of staging table quality and of how outcomes match staged runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meshgauge.functions import profile, radios, times
from meshgauge.functions.radios import CURRENT, PROPOSED
from meshgauge.functions.values import holds, named
from meshgauge.kpis.outcomes import labelled_day, optimizer_outcomes
from meshgauge.operators.joins import broadcast_if_small
from meshgauge.session import materialize
from meshgauge.sources.schemas import STAGED_LAYOUT


def staging_quality_report(staged_df: DataFrame) -> DataFrame:
    """Count invalid rows that are excluded from or distort the KPIs, by source day and check."""

    def has_duplicate_band(topology_col: str) -> Column:
        def node_has_duplicate_band(node_radios: Column) -> Column:
            bands = F.array_compact(node_radios["freqBand"])
            return F.array_size(F.array_distinct(bands)) < F.array_size(bands)

        return F.exists(f"{topology_col}.wifiConfig", node_has_duplicate_band)

    checks = {
        "no_id": F.col("id").isNull(),
        "no_creation_time": times.creation_time().isNull(),
        "no_partner": profile.partner().isNull(),
        "null_triggers": F.col("triggers").isNull(),
        "no_radio_pair": F.array_size(radios.map_radio_pairs(lambda _: F.lit(1))) == 0,
        "bad_runtime": ~holds(profile.e2e_runtime() >= 0),
        "node_count_off": profile.node_count() != F.array_size(f"{CURRENT}.id"),
        "repeated_band": has_duplicate_band(CURRENT) | has_duplicate_band(PROPOSED),
    }
    return (
        staged_df.select(times.source_day().alias("source_day"), *named(**checks))
        .groupBy("source_day")
        .agg(
            F.count("*").alias("row_count"),
            *(F.count_if(name).alias(name) for name in checks),
        )
        .unpivot(
            ["source_day", "row_count"], list(checks), "check_name", "failing_rows"
        )
        .select("source_day", "check_name", "row_count", "failing_rows")
    )


def repeated_run_audit(staged_df: DataFrame) -> DataFrame:
    """Find runs with duplicate deliveries, which inflate additive KPIs.

    ``versions`` counts distinct payloads by SHA-256 hash and is 1 for exact duplicates.
    Duplicate IDs are found in a first pass, so only their rows need to be serialized.
    """
    id_counts_df = staged_df.select("id").dropna().groupBy("id").count()
    duplicate_ids_df = materialize(id_counts_df.filter("count > 1").select("id"))
    duplicates_df = staged_df.join(
        broadcast_if_small(duplicate_ids_df, duplicate_ids_df.count()),
        "id",
        "left_semi",
    )

    field_names = (name for name in STAGED_LAYOUT.json_schema.names if name != "nodes")
    content = F.struct(
        *field_names, F.sort_array(F.map_entries("nodes")).alias("nodes")
    )
    deliveries_df = duplicates_df.groupBy(
        *named(
            optimizationid=F.col("id"),
            source_hour=times.source_hour(),
            slot=times.slot(),
        ),
        "filename",
        F.sha2(F.to_json(content), 256).alias("content"),
    ).count()
    return deliveries_df.groupBy("optimizationid").agg(
        *named(
            deliveries=F.sum("count"),
            files=F.count_distinct("slot", "filename"),
            source_hours=F.count_distinct("source_hour"),
            versions=F.count_distinct("content"),
            first_slot=F.min("slot"),
            last_slot=F.max("slot"),
        )
    )


def arrival_lag_profile(staged_df: DataFrame) -> DataFrame:
    """Summarize the lag between record creation and arrival, by source day.

    Lag is measured from the 15-minute creation interval to the arrival slot. ``other_hour_rows``
    counts rows whose hour on the dashboard differs from their arrival hour.
    """
    arrival_period = times.period_number(times.slot_start(times.slot()), 15)
    creation_period = times.period_number(times.creation_time(), 15)
    lag_df = staged_df.select(
        *named(
            source_day=times.source_day(),
            lag=(arrival_period - creation_period) * 15,
            other_hour=times.creation_hour_label() != times.source_hour(),
        )
    )
    lag = F.col("lag")
    lag_class = (
        F.when(lag.isNull(), "unknown")
        .when(lag < 0, "early")
        .when(lag <= 15, "on_time")
        .when(lag <= 60, "within_hour")
        .when(lag <= 24 * 60, "within_day")
        .otherwise("older")
    )
    return lag_df.groupBy("source_day", lag_class.alias("lag_class")).agg(
        *named(
            row_count=F.count("*"),
            max_lag_minutes=F.max(lag),
            other_hour_rows=F.count_if("other_hour"),
        )
    )


def outcome_match_audit(outcomes_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Count optimizer outcomes by run, day and status, flagging conflicting and unmatched ones.

    ``match_kind`` is ``same_day`` if the merge into the summary would match the run,
    ``other_day`` if the run is staged but would not match, and ``unknown_run`` if it is not staged.
    """
    outcome_counts_df = (
        optimizer_outcomes(outcomes_df)
        .groupBy("optimizationid", "dt")
        .agg(
            *named(
                succeeded=F.count_if("succeeded"),
                failed=F.count_if(~F.col("succeeded")),
            )
        )
        .withColumn("day", F.col("dt").cast("string"))
    )
    runs_df = staged_df.select(
        *named(
            optimizationid=F.col("id"), day=labelled_day(times.creation_hour_label())
        )
    )
    run_ids_df = runs_df.select("optimizationid", F.lit(True).alias("known")).distinct()
    run_days_df = runs_df.withColumn("known_that_day", F.lit(True)).distinct()
    match_kind = (
        F.when(F.col("known_that_day"), "same_day")
        .when(F.col("known"), "other_day")
        .otherwise("unknown_run")
    )
    return (
        outcome_counts_df.join(run_days_df, ["optimizationid", "day"], "left")
        .join(run_ids_df, "optimizationid", "left")
        .select(
            "optimizationid",
            "dt",
            F.expr(
                "stack(2, 'succeeded', succeeded, 'failed', failed) AS (cc_status, reports)"
            ),
            *named(
                conflicting=F.least("succeeded", "failed") > 0, match_kind=match_kind
            ),
        )
        .filter(F.col("reports") > 0)
    )
