"""Partner reports: fleet counts, the rollout funnel and failure alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meshgauge.functions import profile, radios, times
from meshgauge.functions.values import holds, named, or_empty, record, sum_columns
from meshgauge.kpis.outcomes import run_outcomes
from meshgauge.operators.nested import unnest


def partner_kpi_rollup(staged_df: DataFrame) -> DataFrame:
    """Compute exact run, home and device counts by partner, region and DFS mode, with subtotals.

    ``rolled_up`` is a bitmask of the columns a subtotal omits: 4, 2 and 1, respectively.

    A cube with four distinct counts would replicate every row 40 times before the shuffle.
    Instead, IDs are deduplicated first, then expanded to all grouping sets within their
    partition.
    """
    group_cols = {
        "partnerid": profile.partner(),
        "regulatory_domain": profile.region(),
        "dfsstate": profile.dfs_mode(),
    }

    def build_entity(
        entity_type: str, key: Column, changed: Column | bool = False
    ) -> Column:
        return record(kind=F.lit(entity_type), key=key, changed=F.lit(changed))

    entities = F.concat(
        F.array(
            build_entity("run", F.col("id"), radios.has_retuned_pair()),
            build_entity("home", F.col("locationid")),
        ),
        F.transform(
            or_empty("topology.id"), lambda node_id: build_entity("device", node_id)
        ),
    )
    entity_counts_df = (
        unnest(staged_df, entities, **group_cols)
        .groupBy("kind", "key", *group_cols)
        .agg(*named(seen=F.count("*"), changed=F.max("changed")))
    )
    bits = dict(zip(group_cols, (4, 2, 1), strict=True))
    masked_cols = {
        name: F.expr(f"IF(rolled_up & {bits[name]} = 0, {name}, NULL)")
        for name in group_cols
    }
    subtotals_df = (
        entity_counts_df.repartition("kind", "key")
        .withColumn("rolled_up", F.explode(F.lit(list(range(8)))))
        .withColumns(masked_cols)
        .groupBy("kind", "key", "rolled_up", *group_cols)
        .agg(*sum_columns("seen"), F.max("changed").alias("changed"))
    )
    return subtotals_df.groupBy("rolled_up", *group_cols).agg(
        F.expr("sum(seen) FILTER (WHERE kind = 'run') AS row_count"),
        F.expr("count(key) FILTER (WHERE kind = 'run') AS runs"),
        F.expr("count(key) FILTER (WHERE kind = 'home') AS homes"),
        F.expr("count(key) FILTER (WHERE kind = 'device') AS devices"),
        F.expr("count(key) FILTER (WHERE changed) AS changed_runs"),
    )


def rollout_funnel(staged_df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
    """Count each partner's runs by funnel stage: proposed, radio changed, attempted and applied.

    Each stage counts only runs that passed the earlier ones. ``avg_seconds_to_apply`` measures
    the time from run creation to first success, excluding negative delays caused by clock skew.
    """
    runs_df = (
        staged_df.filter(F.col("id").isNotNull())
        .select(
            *named(
                optimizationid=F.col("id"),
                partnerid=profile.partner(),
                proposed=radios.has_proposal(),
                changed=radios.has_retuned_pair(),
                created_at=times.creation_time(),
            )
        )
        .groupBy("optimizationid", "partnerid")
        .agg(
            *named(
                proposed=F.max("proposed"),
                changed=F.max("changed"),
                created_at=F.min("created_at"),
            )
        )
    )
    is_changed = F.col("changed")
    is_applied = is_changed & F.col("applied")
    delay_us = F.unix_micros("first_applied_at") - F.unix_micros("created_at")
    seconds_to_apply = F.when(
        is_applied & (delay_us >= 0), delay_us / times.MICROS_PER_SECOND
    )
    return (
        runs_df.join(run_outcomes(outcomes_df), "optimizationid", "left")
        .groupBy("partnerid")
        .agg(
            *named(
                runs=F.count("*"),
                proposed=F.count_if("proposed"),
                changed=F.count_if(is_changed),
                attempted=F.count_if(is_changed & F.col("applied").isNotNull()),
                applied=F.count_if(is_applied),
                avg_seconds_to_apply=F.avg(seconds_to_apply),
            )
        )
    )


def hourly_failure_alerts(
    staged_df: DataFrame,
    baseline_hours: int = 24,
    min_z_score: float = 3.0,
    min_failures: int = 3,
) -> DataFrame:
    """Compare each partner's failures per source hour with its trailing baseline failure rate.

    An hour raises an ``alert`` if its binomial ``z_score`` exceeds ``min_z_score`` and it has
    at least ``min_failures``. Runs are aggregated by partner and hour before the window is applied.
    """
    hourly_df = (
        staged_df.filter(F.col("status").isNotNull())
        .groupBy(*named(partnerid=profile.partner(), source_hour=times.source_hour()))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("status") != profile.SUCCEEDED).alias("failures"),
        )
    )
    hour_index = times.period_number(times.hour_start("source_hour"), 60)
    baseline_window = (
        Window.partitionBy("partnerid")
        .orderBy(hour_index)
        .rangeBetween(-baseline_hours, -1)
    )
    baseline_df = hourly_df.withColumns(
        {
            "base_rows": F.coalesce(F.sum("row_count").over(baseline_window), F.lit(0)),
            "base_failures": F.coalesce(
                F.sum("failures").over(baseline_window), F.lit(0)
            ),
        }
    )
    rate = F.try_divide("base_failures", "base_rows")
    expected = F.col("row_count") * rate
    z_score = F.try_divide(F.col("failures") - expected, F.sqrt(expected * (1 - rate)))
    return baseline_df.withColumn("z_score", F.round(z_score, 6)).withColumn(
        "alert",
        holds((F.col("z_score") > min_z_score) & (F.col("failures") >= min_failures)),
    )
