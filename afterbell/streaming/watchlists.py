"""Streaming updates to watchlists from add and remove requests."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from afterbell.plans.workspace import record_rejected, update_watchlists
from afterbell.session import run_concurrently
from afterbell.sources.lake import Lake
from afterbell.streaming.runner import start_stream


def stream_watchlist_calls(
    calls: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``watchlists``, with the same result as applying all additions and removals in event-time order."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        run_concurrently(
            lake.spark,
            [
                partial(job, lake, batch_df)
                for job in (update_watchlists, record_rejected)
            ],
        )

    watchlist_calls = calls.filter(
        "tool IN ('add_to_watchlist', 'remove_from_watchlist')"
    ).select("call_id", "user_email", "called_at", "tool", "ticker", "watchlist_name")
    return start_stream(watchlist_calls, lake, "watchlists", process_batch, interval)
