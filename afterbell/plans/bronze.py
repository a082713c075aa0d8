"""Ingest responses into the raw tables and remove duplicates left by earlier loads."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from afterbell.operators.audits import (
    batch_lineage,
    batch_rows,
    audit_keys,
    update_batch_row_counts,
)
from afterbell.operators.dedup import keep_earliest
from afterbell.operators.feeds import FEEDS, Feed, parse_responses, classify_responses
from afterbell.operators.merge import new_columns
from afterbell.plans.reports import log_report, logger, store_report
from afterbell.plans.writes import append_new_rows, distinct_days, upsert_days
from afterbell.schemas import RAW_KEYS
from afterbell.session import checkpointed, run_concurrently
from afterbell.sources.lake import Lake


def merge_feed(
    lake: Lake, feed: Feed, responses: DataFrame, registry: DataFrame
) -> None:
    """Merge one feed's usable responses into its raw table, evolving the schema to include any new columns."""
    table = lake.table(feed.table)
    table.create_if_missing()
    batch = feed.batch(responses, registry)
    if added_columns := new_columns(table.read(), batch):
        logger.info("%s gains the columns %s", feed.table, added_columns)
    if feed.newest_wins:
        batch = checkpointed(batch)
        upsert_days(table, batch, feed.keys, distinct_days(batch, table.partition_by))
    else:
        append_new_rows(table, batch, feed.keys)


def record_skipped(lake: Lake, responses: DataFrame, registry: DataFrame) -> None:
    """Record which responses were skipped in this load, and why."""
    table = lake.table("skipped_responses")
    table.replace(
        classify_responses(responses, registry)
        .filter("outcome != 'usable'")
        .drop("result_count")
    )
    log_report("Skipped responses", table.read().groupBy("feed", "outcome").count())


def ingest_responses(
    lake: Lake, responses: DataFrame, registry: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> None:
    """Merge the responses of every feed into the raw tables, and record those that were skipped."""
    responses = checkpointed(parse_responses(responses))
    merge_tasks = [
        partial(merge_feed, lake, feed, responses, registry) for feed in feeds
    ]
    run_concurrently(
        lake.spark, [*merge_tasks, partial(record_skipped, lake, responses, registry)]
    )


def refresh_batch_report(lake: Lake) -> DataFrame:
    """Write and return raw row counts per batch, reading only files added or removed since the last refresh."""
    report = lake.table("raw_batches")
    raw_tables = {name: lake.table(name) for name in RAW_KEYS}
    previous_versions = report.notes().get("raw_versions")
    versions = {name: table.version() for name, table in raw_tables.items()}
    if previous_versions is None:
        batch_counts = batch_rows(lake.read_all(*RAW_KEYS))
    else:
        added = {
            name: table.read_difference(versions[name], previous_versions[name])
            for name, table in raw_tables.items()
        }
        removed = {
            name: table.read_difference(previous_versions[name], versions[name])
            for name, table in raw_tables.items()
        }
        batch_counts = update_batch_row_counts(report.read(), added, removed)
    return store_report(lake, "raw_batches", batch_counts, raw_versions=versions)


def dedup_raw_tables(lake: Lake) -> dict[str, int]:
    """Deduplicate the raw tables, keeping the earliest ingested row per key, and verify no key is duplicated or lost.

    Returns the table versions from before deduplication, for use with ``restore_raw_tables``.
    """
    versions = {name: lake.table(name).version() for name in RAW_KEYS}
    raw_tables = lake.read_all(*RAW_KEYS)
    initial_audit = store_report(
        lake, "keys_before_cleanup", audit_keys(raw_tables, RAW_KEYS)
    )
    lake.replace_all(
        {
            name: keep_earliest(raw_tables[name], keys, "ingested_at")
            for name, keys in RAW_KEYS.items()
        }
    )

    expected_counts = {
        audit.table_name: audit.distinct_keys for audit in initial_audit.collect()
    }
    for audit in audit_keys(lake.read_all(*RAW_KEYS), RAW_KEYS).collect():
        if (
            not audit.row_count
            == audit.distinct_keys
            == expected_counts[audit.table_name]
        ):
            restore_raw_tables(lake, versions)
            raise RuntimeError(
                f"the cleanup was undone, because {expected_counts[audit.table_name]} keys became {audit}"
            )
    store_report(
        lake, "news_after_cleanup", batch_lineage(lake.read("raw_news_articles"))
    )
    return versions


def restore_raw_tables(lake: Lake, versions: Mapping[str, int]) -> None:
    """Roll back the raw tables to their versions from before ``dedup_raw_tables``."""
    for name, version in versions.items():
        lake.table(name).restore(version)
