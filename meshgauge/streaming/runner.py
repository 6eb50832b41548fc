"""Helpers for running streaming jobs and replaying stored tables through them."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from meshgauge.session import materialize, new_scratch_path

# Default number of batches a table is split into for replay.
DEFAULT_REPLAY_BATCHES = 3

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def configure_state_store(stream: DataFrame) -> None:
    """Set the session's state store provider to RocksDB unless one is already configured.

    No job evicts state, so Spark's default store would eventually exhaust the executor heaps.
    """
    conf = stream.sparkSession.conf
    if conf.get(_STATE_STORE_PROVIDER_KEY, None) is None:
        conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)


def for_each_batch(
    stream: DataFrame, func: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls ``func`` with each micro-batch's new or changed rows and its id.

    The batch is materialized first, so ``func`` can use it more than once.
    """
    return stream.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: func(materialize(batch_df), batch_id)
    )


def run_available_now(writer: DataStreamWriter, checkpoint: str) -> None:
    """Resume a streaming query from its checkpoint, process all available data, and stop."""
    query = (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


@dataclass(frozen=True)
class Feed:
    """Stored rows to replay. Rows with the same integer ``parcel`` key arrive in the same batch."""

    rows: DataFrame
    parcel: Column

    def delivery(self, batch_index: int, deliveries: int) -> DataFrame:
        """Return one of ``deliveries`` batches, assigning ``parcel`` keys round-robin."""
        return self.rows.filter(
            F.pmod(F.coalesce(self.parcel, F.lit(0)), deliveries) == batch_index
        )


def replay(
    job: Callable[..., DataStreamWriter],
    *feeds: Feed,
    deliveries: int = DEFAULT_REPLAY_BATCHES,
) -> None:
    """Replay full tables through a streaming job in ``deliveries`` batches.

    The job receives one stream per feed. It is stopped after each batch and resumed from its
    checkpoint for the next.
    """
    spark = feeds[0].rows.sparkSession
    scratch_dir = new_scratch_path(spark)
    feeds_by_path = {
        f"{scratch_dir}/inbox_{index}": feed for index, feed in enumerate(feeds)
    }
    for batch_index in range(deliveries):
        streams = []
        for input_path, feed in feeds_by_path.items():
            feed.delivery(batch_index, deliveries).write.mode("append").parquet(
                input_path
            )
            streams.append(
                spark.readStream.schema(feed.rows.schema).parquet(input_path)
            )
        run_available_now(job(*streams), f"{scratch_dir}/checkpoint")
