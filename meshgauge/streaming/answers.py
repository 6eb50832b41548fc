"""Match proposals to outcomes (reported attempts to apply them) within a time window.

Either stream may be days ahead of the other, and unmatched proposals must be included. Spark's
stream-stream outer join requires a watermark, which would drop late rows. Instead, both streams
are appended to one event table, and each micro-batch recomputes the runs that it affects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from meshgauge.functions import radios, times
from meshgauge.functions.values import flag, named
from meshgauge.kpis.outcomes import optimizer_outcomes
from meshgauge.operators.joins import lookup
from meshgauge.sources.folded import MergeOnReadTable
from meshgauge.sources.warehouse import Warehouse
from meshgauge.streaming.runner import for_each_batch

# In ascending precedence: a proposal's verdict never reverts to an earlier value.
_VERDICTS = ["none", "failed", "succeeded"]


def stream_run_outcome_join(
    staged: DataFrame, outcomes: DataFrame, warehouse: Warehouse, within_hours: int = 6
) -> DataStreamWriter:
    """Incrementally update ``proposal_answers`` from the record and outcome streams.

    Events are partitioned into event-time blocks of ``within_hours``, so a micro-batch reads only
    the blocks around its own events rather than the full history. The event table is append-only.
    """
    if within_hours < 1:
        raise ValueError("answers are looked for within one hour or more")
    event_table = warehouse.table("rollout_events", "block_number")
    block_minutes = 60 * within_hours

    def process_batch(batch_df: DataFrame, _: int) -> None:
        # A replayed batch appends its events again, which is safe: matching deduplicates them.
        event_table.append(batch_df.distinct())
        batch_blocks = {int(block) for (block,) in event_table.partitions_of(batch_df)}
        # A match can span two blocks: the proposal in one and its outcome in the next.
        proposal_blocks = batch_blocks | {block - 1 for block in batch_blocks}
        events_df = event_table.read_partitions(
            [(str(b + n),) for b in proposal_blocks for n in (0, 1)]
        )
        run_ids_df = batch_df.select("optimizationid").distinct()
        matched_df = match_proposal_outcomes(
            lookup(events_df, run_ids_df, ["optimizationid"]), within_hours
        )
        has_full_window = times.period_number("created_at", block_minutes).isin(
            sorted(proposal_blocks)
        )
        _proposal_outcomes_table(warehouse).add(matched_df.filter(has_full_window))

    block_number = times.period_number("at", block_minutes).alias("block_number")
    return for_each_batch(
        rollout_events(staged, outcomes).select("*", block_number), process_batch
    )


def proposal_answers(warehouse: Warehouse) -> DataFrame:
    """Read the stored outcome summaries, one row per proposal."""
    return _proposal_outcomes_table(warehouse).read()


def _proposal_outcomes_table(warehouse: Warehouse) -> MergeOnReadTable:
    def merge_versions(versions_df: DataFrame) -> DataFrame:
        verdict_rank = F.array_position(F.lit(_VERDICTS), F.col("verdict"))
        return versions_df.groupBy("optimizationid", "created_at").agg(
            *named(
                attempts=F.max("attempts"),
                first_reported_at=F.min("first_reported_at"),
                verdict=F.max_by("verdict", verdict_rank),
            )
        )

    return MergeOnReadTable(warehouse, "proposal_answers", merge_versions)


def rollout_events(staged: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Union proposals and outcomes as rows of run ID, ``at``, ``is_proposal`` and ``succeeded``."""
    proposals_df = staged.filter(radios.has_proposal()).select(
        *named(
            optimizationid=F.col("id"),
            at=times.creation_time(),
            is_proposal=F.lit(True),
            succeeded=F.lit(False),
        )
    )
    outcome_events_df = optimizer_outcomes(outcomes).selectExpr(
        "optimizationid", "reported_at AS at", "false AS is_proposal", "succeeded"
    )
    return proposals_df.unionByName(outcome_events_df).dropna(
        subset=["optimizationid", "at"]
    )


def match_proposal_outcomes(events_df: DataFrame, within_hours: int) -> DataFrame:
    """Compute each proposal's ``attempts``, ``first_reported_at`` and ``verdict`` from events.

    This avoids joining proposals to outcomes, which would be quadratic for a skewed run ID.
    Event time is split into blocks of ``within_hours``, so a match window spans the end of one
    block and the start of the next. Each proposal emits a probe row into both blocks, and running
    aggregates over a block's outcomes give the results for all of its probes.
    """
    block_micros = within_hours * times.MICROS_PER_HOUR
    deduped_df = events_df.groupBy("optimizationid", "at", "is_proposal").agg(
        F.max("succeeded").alias("succeeded")
    )
    offset = F.pmod(F.unix_micros("at"), F.lit(block_micros))
    looks_back = F.col("looks_back")
    probes_df = deduped_df.withColumn(
        "looks_back", F.explode(F.lit([False, True]))
    ).withColumns(
        {
            "block": times.period_number("at", within_hours * 60)
            + (F.col("is_proposal") & looks_back).cast("int"),
            # Sort key: a probe matches the outcomes whose key is less than or equal to its own.
            "reach": F.when(looks_back, offset).otherwise(-offset),
            "attempts": flag(~F.col("is_proposal")),
            "reported_at": F.when(~F.col("is_proposal"), F.col("at")),
        }
    )
    partial_aggs_df = _with_running_counts(probes_df).filter("is_proposal")
    attempts = F.sum("attempts")
    verdict = (
        F.when(F.max("succeeded"), "succeeded")
        .when(attempts > 0, "failed")
        .otherwise("none")
    )
    return partial_aggs_df.groupBy(
        "optimizationid", F.col("at").alias("created_at")
    ).agg(
        *named(
            attempts=attempts, first_reported_at=F.min("reported_at"), verdict=verdict
        )
    )


def _with_running_counts(df: DataFrame) -> DataFrame:
    """Compute running aggregates of each block's outcomes, ordered by ``reach``.

    Blocks are subpartitioned by second to spread a skewed run ID over many tasks: one second has
    at most a million distinct timestamps. An extra row carries the aggregates of all earlier
    seconds into each subpartition.
    """
    aggs = {
        "attempts": F.sum("attempts"),
        "reported_at": F.min("reported_at"),
        "succeeded": F.max("succeeded"),
    }

    def aggregate_over(window: WindowSpec) -> dict[str, Column]:
        return {name: agg.over(window) for name, agg in aggs.items()}

    block_keys = ["optimizationid", "block", "looks_back"]
    df = df.withColumn("second", F.floor(F.col("reach") / times.MICROS_PER_SECOND))
    block_window = Window.partitionBy(*block_keys).orderBy("second")
    carry_df = (
        df.groupBy(*block_keys, "second")
        .agg(*named(reach=F.min("reach"), is_probed=F.max("is_proposal"), **aggs))
        .withColumns(
            aggregate_over(block_window.rowsBetween(Window.unboundedPreceding, -1))
        )
        .filter("is_probed AND attempts > 0")
        .drop("is_probed")
    )
    per_second_window = Window.partitionBy(*block_keys, "second").orderBy("reach")
    return df.unionByName(carry_df, allowMissingColumns=True).withColumns(
        aggregate_over(per_second_window)
    )
