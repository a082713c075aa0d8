"""Streaming jobs that log and count row-level change events."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from afterbell.operators.change_log import build_change_events, daily_change_counts
from afterbell.plans.changes import append_events
from afterbell.run import Run
from afterbell.sources.lake import Lake
from afterbell.streaming.runner import coalesce_batch, start_stream


def stream_events(
    changes: DataFrame, lake: Lake, run: Run | None = None, interval: str | None = None
) -> StreamingQuery:
    """Append each change event to the log exactly once, stamped with ``run`` or, by default, the processing time."""

    def append_batch(batch_df: DataFrame, _: int) -> None:
        append_events(lake, batch_df, run or Run.now())

    return start_stream(changes, lake, "events", append_batch, interval)


def stream_daily_counts(
    changes: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Maintain the ``daily_change_counts`` table. The streaming state grows by at most nine rows per day."""

    def write_counts(counts: DataFrame, _: int) -> None:
        lake.table("daily_change_counts").replace(coalesce_batch(counts))

    counts = daily_change_counts(build_change_events(changes, Run.now()))
    return start_stream(
        counts, lake, "daily_counts", write_counts, interval, output_mode="complete"
    )
