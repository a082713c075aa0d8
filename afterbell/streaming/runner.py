"""Helpers for streaming queries that write to a lake with ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from afterbell.session import checkpointed
from afterbell.sources.lake import Lake

_ROWS_PER_TASK = 50_000


def start_stream(
    stream_df: DataFrame,
    lake: Lake,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that triggers every ``interval`` or, without one, processes all available data and stops.

    The checkpoint is stored in the lake, alongside the tables it tracks. Spark can replay the last micro-batch
    after a restart, so ``process_batch`` must be idempotent.
    """
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", lake.path("checkpoints", name))
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )


def read_stream_state(lake: Lake, name: str, batch_number: int) -> DataFrame:
    """Read the ``key`` and ``value`` of each group in a stream's state store, as of a completed micro-batch."""
    return (
        lake.spark.read.format("statestore")
        .option("batchId", batch_number)
        .load(lake.path("checkpoints", name))
    )


def coalesce_batch(batch_df: DataFrame) -> DataFrame:
    """Checkpoint a stateful stream's micro-batch and coalesce it according to its row count.

    Adaptive query execution is disabled in stateful streams, so writes would otherwise produce one file per state
    partition.
    """
    batch_df = checkpointed(batch_df)
    return batch_df.coalesce(1 + batch_df.count() // _ROWS_PER_TASK)
