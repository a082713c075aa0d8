"""Maintain the change event log, its watermarks and its summary.

Events are written before watermarks advance, so a failure between the two writes loses no events. Retries create
no duplicates: feed events are deduplicated by id, and silver table events are committed together with the source
versions they cover, which later runs resume from.
"""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterbell.functions.text import row_hash
from afterbell.operators.change_log import (
    RECORD_COLUMNS,
    SOURCES,
    advance_watermarks,
    build_change_events,
    change_summary,
    get_pending_changes,
    snapshot_events,
    summarize_totals,
    aggregate_ticker_totals,
)
from afterbell.operators.changes import replay_changes, diff_snapshots
from afterbell.operators.merge import evolve_schema, filter_new_rows
from afterbell.operators.unions import union_with_table_name
from afterbell.run import Run
from afterbell.session import checkpointed
from afterbell.sources.lake import Lake, with_run_columns_for_version

# Columns that change on every run even when the record itself is unchanged.
_RUN_COLUMNS = ("processed_at", "article_age_days")


def bootstrap_log(lake: Lake, silver_tables: Mapping[str, DataFrame], run: Run) -> None:
    """Seed the log, if it is empty, with an insert event for every silver table row, in a single commit."""
    log = lake.table("cdf_events")
    log.create_if_missing()
    lake.table("cdf_watermarks").create_if_missing()
    if log.read().isEmpty():
        # Avoid a union: it would allocate tasks by byte size, leaving too few for the many small price bar rows.
        log.append(
            *(snapshot_events(df, name, run) for name, df in silver_tables.items())
        )


def append_events(lake: Lake, changes: DataFrame, run: Run) -> None:
    """Append events for ``changes``, deduplicating only against logged events in the same version ranges."""
    log = lake.table("cdf_events")
    events = build_change_events(changes, run)
    if log.exists():
        version_filter = F.lit(False)
        version_ranges = events.groupBy("source_table").agg(
            F.min("commit_version"), F.max("commit_version")
        )
        for source, min_version, max_version in version_ranges.collect():
            version_filter |= (F.col("source_table") == source) & F.col(
                "commit_version"
            ).between(min_version, max_version)
        events = filter_new_rows(
            log.read().filter(version_filter), events, ["event_id"]
        )
    log.append(events)


def plan_watermark_updates(lake: Lake, changes: DataFrame, run: Run) -> DataFrame:
    """Compute and checkpoint the watermark updates, so changes that arrive later are deferred to the next run."""
    return checkpointed(advance_watermarks(lake.read("cdf_watermarks"), changes, run))


def store_watermarks(lake: Lake, watermark_updates: DataFrame) -> None:
    """Write the watermarks computed by ``plan_watermark_updates``."""
    lake.table("cdf_watermarks").replace(
        watermark_updates.select("source_table", "last_version", "updated_at")
    )


def store_summary(lake: Lake, events: DataFrame, run: Run) -> None:
    """Overwrite the summary of events per source and operation."""
    lake.table("cdf_summary").replace(run.stamp(change_summary(events)))


def refresh_summary(lake: Lake, run: Run) -> None:
    """Refresh the summary from the log, using running totals per ticker to avoid rescanning earlier events."""
    log = lake.table("cdf_events")
    totals = lake.table("cdf_ticker_totals")
    version = log.version()
    previous_version = totals.notes().get("log_version")
    if (
        previous_version
        and not log.read_difference(previous_version, version).inputFiles()
    ):
        totals.replace(
            aggregate_ticker_totals(
                log.read_difference(version, previous_version), totals.read()
            ),
            log_version=version,
        )
    else:
        totals.replace(aggregate_ticker_totals(log.read()), log_version=version)
    lake.table("cdf_summary").replace(run.stamp(summarize_totals(totals.read())))


def capture_feed(lake: Lake, changes: DataFrame, run: Run) -> None:
    """Log feed changes newer than each source's watermark, then advance the watermarks and refresh the summary."""
    watermark_updates = plan_watermark_updates(lake, changes, run)
    append_events(lake, get_pending_changes(changes, watermark_updates), run)
    store_watermarks(lake, watermark_updates)
    refresh_summary(lake, run)


def capture_silver(lake: Lake, run: Run) -> None:
    """Log changes to the lake's silver tables since their watermarks, or bootstrap the log if it is empty.

    Watermarks here are versions of the stored tables, so a lake must not use both this and ``capture_feed``.
    """
    versions = {
        "source_table": list(SOURCES),
        "_commit_version": [lake.table(name).version() for name in SOURCES],
    }
    watermark_updates = plan_watermark_updates(
        lake, lake.spark.createDataFrame(pa.table(versions)), run
    )
    if lake.read("cdf_events").isEmpty():
        # Writing the snapshot marks the bootstrap as complete, so the watermarks must be written first.
        store_watermarks(lake, watermark_updates)
        bootstrap_log(lake, lake.read_all(*SOURCES), run)
    else:
        log = lake.table("cdf_events")
        logged_versions = log.notes().get("logged_versions", {})
        changes = {}
        for update in watermark_updates.filter("outcome = 'ADVANCED'").collect():
            name, end_version = update.source_table, update.last_version
            if (
                start_version := max(
                    update.previous_version, logged_versions.get(name, 0)
                )
            ) < end_version:
                changes[name], logged_versions[name] = (
                    _diff_versions(lake, name, start_version, end_version, run),
                    end_version,
                )
        if changes:
            log.append(
                build_change_events(
                    union_with_table_name(changes, "source_table"), run
                ),
                logged_versions=logged_versions,
            )
        store_watermarks(lake, watermark_updates)
    refresh_summary(lake, run)


def rebuild_replica(lake: Lake, changes: DataFrame) -> None:
    """Overwrite the replica with the current rows of every source, rebuilt solely by replaying the change feed."""
    lake.table("replica").replace(
        replay_changes(changes, ["source_table", *RECORD_COLUMNS])
    )


def _diff_versions(
    lake: Lake, name: str, old_version: int, new_version: int, run: Run
) -> DataFrame:
    """Return the changes between two versions of a silver table, reading only the files that differ.

    Columns not recorded in events are compared by hash to avoid shuffling them.
    """
    table, source = lake.table(name), SOURCES[name]
    after = with_run_columns_for_version(
        table, new_version, table.read_difference(new_version, old_version)
    )
    before = evolve_schema(
        with_run_columns_for_version(
            table, old_version, table.read_difference(old_version, new_version)
        ),
        after,
    )
    event_columns = [
        column
        for column in after.columns
        if column in (*source.keys, *source.snapshot_columns)
    ]
    hashed_columns = [
        column
        for column in after.columns
        if column not in (*event_columns, *_RUN_COLUMNS)
    ]
    before, after = (
        df.select(*event_columns, row_hash(*hashed_columns).alias("_others"))
        for df in (before, after)
    )
    return diff_snapshots(
        before, after, new_version, run, source.keys, _RUN_COLUMNS
    ).drop("_others")
