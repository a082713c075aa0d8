"""Apply logged write requests to the stored user tables."""

from functools import partial

from pyspark.sql import DataFrame

from afterbell.operators.merge import filter_new_rows
from afterbell.operators.unions import union_all
from afterbell.operators.workspace import (
    USER_TABLES,
    build_watchlist_entries,
    build_notes,
    build_reports,
    rejected_calls,
    removal_calls,
    remove_from_watchlist,
    write_summary,
)
from afterbell.operators.workspace_events import (
    EVENT_KEYS,
    event_summary,
    build_write_events,
)
from afterbell.plans.reports import log_report, store_report
from afterbell.plans.writes import append_new_rows
from afterbell.run import Run
from afterbell.session import checkpointed, run_concurrently
from afterbell.sources.lake import Lake

_USER_TICKER_KEYS = ["user_email", "ticker"]


def record_rejected(lake: Lake, calls: DataFrame) -> None:
    """Record the write calls rejected for a missing ticker."""
    table = lake.table("rejected_calls")
    table.update(rejected_calls(calls))
    log_report("Rejected calls", table.read().groupBy("tool").count())


def update_watchlists(lake: Lake, calls: DataFrame, ignore_case: bool = True) -> None:
    """Apply watchlist additions and removals in event-time order, even if they arrive out of order.

    Removals are kept as tombstones because they may cancel a late-arriving addition. Only changed rows
    are written.
    """
    watchlists = lake.table("watchlists")
    removal_history = lake.table("watchlist_removals")
    requests = [build_watchlist_entries(calls), removal_calls(calls).distinct()]
    additions, removals = run_concurrently(
        lake.spark, [partial(checkpointed, df) for df in requests]
    )
    all_removals = (
        removals.unionByName(removal_history.lookup(additions, _USER_TICKER_KEYS))
        if removal_history.exists()
        else removals
    )
    delete_candidates = watchlists.lookup(removals, _USER_TICKER_KEYS)
    rows_to_delete = filter_new_rows(
        remove_from_watchlist(delete_candidates, removals, ignore_case),
        delete_candidates,
        ["id"],
    )
    run_concurrently(
        lake.spark,
        [
            partial(
                watchlists.update,
                remove_from_watchlist(additions, all_removals, ignore_case),
                deleted=rows_to_delete,
            ),
            partial(removal_history.update, removals),
        ],
    )


def save_notes(lake: Lake, calls: DataFrame) -> None:
    """Append new research notes from the calls."""
    append_new_rows(lake.table("research_notes"), build_notes(calls), ["id"])


def save_reports(lake: Lake, calls: DataFrame, model: str) -> None:
    """Append new analysis reports from the calls, tagged with the model that generated them."""
    append_new_rows(lake.table("analysis_reports"), build_reports(calls, model), ["id"])


def apply_write_calls(lake: Lake, calls: DataFrame, model: str) -> DataFrame:
    """Apply all write calls to the three user tables, and return each table's row count and last write time.

    This is idempotent: after a failure, rerun it with the same calls.
    """
    for name in USER_TABLES:
        lake.table(name).create_if_missing()
    run_concurrently(
        lake.spark,
        [
            partial(update_watchlists, lake, calls),
            partial(save_notes, lake, calls),
            partial(save_reports, lake, calls, model),
            partial(record_rejected, lake, calls),
        ],
    )
    return store_report(
        lake, "workspace_sizes", write_summary(lake.read_all(*USER_TABLES))
    )


def capture_write_calls(
    lake: Lake, calls: DataFrame, model: str, run: Run
) -> DataFrame:
    """Run ``apply_write_calls`` and log each inserted or deleted row to ``workspace_events``.

    Events are written first, while the rows to be deleted still exist. Events already in the log are skipped,
    so the job is safe to rerun after a failure.
    """
    event_log = lake.table("workspace_events")
    removal_history = lake.table("watchlist_removals")
    requests = [build_watchlist_entries(calls), removal_calls(calls).distinct()]
    additions, removals = run_concurrently(
        lake.spark, [partial(checkpointed, df) for df in requests]
    )
    existing_entries = filter_new_rows(
        additions, lake.table("watchlists").lookup(removals, _USER_TICKER_KEYS), ["id"]
    )
    if removal_history.exists():
        removals = removals.unionByName(
            removal_history.lookup(additions, _USER_TICKER_KEYS)
        )
    inserts_by_table = {
        "watchlists": additions,
        "research_notes": build_notes(calls),
        "analysis_reports": build_reports(calls, model),
    }
    events = build_write_events(
        inserts_by_table,
        checkpointed(union_all([additions, existing_entries])),
        removals,
    )
    append_new_rows(
        event_log, events.withColumn("captured_at", run.timestamp), EVENT_KEYS
    )

    write_event_summary = partial(
        lake.table("workspace_event_summary").replace,
        run.stamp(event_summary(event_log.read())),
    )
    return run_concurrently(
        lake.spark,
        [partial(apply_write_calls, lake, calls, model), write_event_summary],
    )[0]
