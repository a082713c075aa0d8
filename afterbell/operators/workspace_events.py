"""Build change events for the rows that write calls insert into and delete from the user tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from afterbell.operators.joins import null_safe_join
from afterbell.operators.unions import union_all
from afterbell.operators.workspace import USER_TABLES

EVENT_KEYS = ("source_table", "origin", "operation")

_MICROS_PER_SLICE = 3_600_000_000
# Pre-existing rows sort before all calls. They are hashed into this many time slices, starting at this timestamp.
_STORED_SLICES, _BEFORE_ALL_CALLS = 64, -(2**62)


def build_write_events(
    inserted: Mapping[str, DataFrame], entries: DataFrame, removals: DataFrame
) -> DataFrame:
    """Build an INSERT event per new user table row and a DELETE event per watchlist entry matched by a removal."""
    inserts = [
        _build_events(
            df, name, "INSERT", F.col("call_id"), F.col(USER_TABLES[name].written_at)
        )
        for name, df in inserted.items()
    ]
    removed = entries.join(first_removals(entries, removals), "id")
    deletes = _build_events(
        removed,
        "watchlists",
        "DELETE",
        F.col("removal.call"),
        F.timestamp_micros("removal.micros"),
    )
    return union_all([*inserts, deletes])


def first_removals(entries: DataFrame, removals: DataFrame) -> DataFrame:
    """Return the ``id`` of each entry matched by a later removal, along with the earliest such ``removal``.

    Entries and removals are unioned into one timeline per user, ticker and list to avoid a pairwise join. Each
    timeline is partitioned into hourly slices, so that a skewed key is still distributed across many tasks.
    """
    keys = ["user_email", "ticker", "list"]
    synthetic_micros = f"{_BEFORE_ALL_CALLS} + pmod(xxhash64(id), {_STORED_SLICES}) * {_MICROS_PER_SLICE}"
    entry_events = entries.selectExpr(
        "id",
        "user_email",
        "ticker",
        "explode(array_distinct(array('', lower(coalesce(watchlist, ''))))) AS list",
        f"struct(if(call_id IS NULL, {synthetic_micros}, unix_micros(added_at)) AS micros, call_id AS call) AS at",
    )
    removal_events = removals.selectExpr(
        "user_email",
        "ticker",
        "lower(coalesce(watchlist_name, '')) AS list",
        "struct(unix_micros(called_at) AS micros, call_id AS call) AS at",
    )
    timeline = union_all([entry_events, removal_events]).withColumn(
        "slice", F.expr(f"at.micros DIV {_MICROS_PER_SLICE}")
    )
    earliest_removal = F.min(F.when(F.col("id").isNull(), F.col("at")))

    rest_of_slice = (
        Window.partitionBy(*keys, "slice")
        .orderBy(F.desc("at"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    later_slices = (
        Window.partitionBy(*keys)
        .orderBy(F.desc("slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    within_slice = timeline.withColumn(
        "near", earliest_removal.over(rest_of_slice)
    ).filter("id IS NOT NULL")
    across_slices = timeline.groupBy(*keys, "slice").agg(
        F.min(earliest_removal).over(later_slices).alias("far")
    )
    entry_removals = (
        null_safe_join(within_slice, across_slices, [*keys, "slice"])
        .groupBy("id")
        .agg(F.min(F.coalesce("near", "far")).alias("removal"))
    )
    return entry_removals.filter("removal IS NOT NULL")


def event_summary(events: DataFrame) -> DataFrame:
    """Return the event count, distinct user count and first and last timestamps per user table and operation."""
    return events.groupBy("source_table", "operation").agg(
        F.expr("count(*) AS event_count"),
        F.expr("count(DISTINCT user_email) AS distinct_users"),
        F.expr("min(commit_ts) AS first_event_ts"),
        F.expr("max(commit_ts) AS last_event_ts"),
    )


def _build_events(
    df: DataFrame, table_name: str, operation: str, call_id: Column, commit_ts: Column
) -> DataFrame:
    return df.select(
        F.lit(table_name).alias("source_table"),
        F.expr("coalesce('call:' || call_id, id) AS origin"),
        F.lit(operation).alias("operation"),
        call_id.alias("call_id"),
        commit_ts.alias("commit_ts"),
        "user_email",
        "ticker",
        F.col(USER_TABLES[table_name].content).alias("content"),
    )
