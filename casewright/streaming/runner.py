"""Run a streaming query so that each micro-batch is published exactly once."""

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from casewright.session import is_local, unless_set
from casewright.sources.folders import ScratchDir
from casewright.sources.releases import ReleaseManager

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# A query copies the session config when it starts, so config overrides must be serialized.
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a streaming query.

    Attributes:
        every: A processing-time interval, such as ``"1 minute"``, at which to poll for new files
            until the query is stopped. If unset, the job processes all available files and exits.
        files_per_batch: The maximum number of files per table in one micro-batch.
    """

    every: str | None = None
    files_per_batch: int | None = 10_000


def _get_state_store_config(spark: SparkSession) -> dict[str, str]:
    """Return the config for RocksDB with changelog checkpointing, since state never expires."""
    config = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }
    if is_local(spark):
        # Spark never coalesces state partitions, and the default of 200 overloads a single machine.
        config["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return config


def run_micro_batches(
    stream_df: DataFrame,
    releases: ReleaseManager,
    publish_batch: Callable[[DataFrame, str], object],
    trigger_config: TriggerConfig,
    output_mode: str = "append",
) -> None:
    """Call ``publish_batch(batch_df, batch_label)`` once per micro-batch and await termination.

    ``publish_batch`` must commit a release to ``releases`` with ``batch_label`` as its ``delivery``
    note. After a restart Spark replays at most the last batch, and that note shows whether it was
    already published. Each batch is materialized to a scratch table, so ``publish_batch`` can read
    it repeatedly without recomputing it.
    """
    spark = stream_df.sparkSession

    def publish_once(batch_df: DataFrame, batch_id: int) -> None:
        batch_label = f"batch {batch_id}"
        with ScratchDir(spark) as scratch:
            # Even a replayed batch has to be consumed, or its state would not be committed.
            materialized_df = scratch.hold(batch_df)
            last_release = releases.current()
            if (
                last_release is None
                or last_release.notes.get("delivery") != batch_label
            ):
                publish_batch(materialized_df, batch_label)

    trigger = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(publish_once)
    with _QUERY_START_LOCK, unless_set(spark, _get_state_store_config(spark)):
        query = writer.trigger(**trigger).start(
            checkpointLocation=f"{releases.root}/_checkpoint"
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
