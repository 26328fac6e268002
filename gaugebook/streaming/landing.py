"""Helpers for streaming files from landing directories and replaying archives through streaming jobs."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from gaugebook.sources.scratch import scratch_scope
from gaugebook.sources.store import Store


@dataclass(frozen=True)
class TriggerSettings:
    """Trigger configuration for a streaming query.

    Attributes:
        max_files: Maximum number of files to read from a directory per micro-batch.
        interval: Processing-time trigger interval, such as ``"5 minutes"``. If unset, the query
            processes all available files and stops, to be restarted by a scheduler.
    """

    max_files: int = 10_000
    interval: str | None = None


AVAILABLE_NOW = TriggerSettings()


def read_landing_stream(
    store: Store, path: str, schema: str, settings: TriggerSettings
) -> DataFrame:
    """Read the Parquet files in a landing directory as a stream."""
    return (
        store.spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", settings.max_files)
        .parquet(path)
    )


def start(
    store: Store,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[Store, DataFrame, int], None],
    settings: TriggerSettings,
) -> StreamingQuery:
    """Start a streaming query, or resume it from its checkpoint in the store.

    An interrupted micro-batch is reprocessed, so ``process_batch`` must be idempotent.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark):
            process_batch(store, batch_df, batch_id)

    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(run_batch)
        .outputMode("update")
        .option("checkpointLocation", f"{store.root}/streams/{name}")
        .trigger(**trigger)
        .start()
    )


def replay(
    store: Store,
    job: Callable[..., StreamingQuery],
    archives: Mapping[str, DataFrame],
    num_buckets: int = 3,
) -> None:
    """Replay archived tables through a streaming job to backfill a store or test the job.

    Rows are hashed into buckets regardless of run order, and each row lands once, unchanged.
    The job starts after each bucket is written and stops when it has caught up.

    Args:
        job: Takes the store and one landing directory per archive, in the order of ``archives``.
        archives: The tables to replay, keyed by landing directory name.
    """
    landing_dirs = {name: f"{store.root}/landing/{name}" for name in archives}
    bucket = pmod(xxhash64("run_ts", "location_name"), num_buckets)
    for bucket_id in range(num_buckets):
        for name, df in archives.items():
            df.filter(bucket == bucket_id).write.mode("append").parquet(
                landing_dirs[name]
            )
        job(store, *landing_dirs.values()).awaitTermination()
