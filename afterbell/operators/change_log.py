"""Change data capture (CDC) for the silver tables: the event log, version watermarks and reports."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from afterbell.functions.text import digest
from afterbell.functions.times import utc_date
from afterbell.operators.changes import to_change_feed
from afterbell.operators.ranking import top_n_rows
from afterbell.run import Run


@dataclass(frozen=True)
class CdcSource:
    """A CDC source table's unique key, event record key column and snapshot columns."""

    keys: tuple[str, ...]
    record_key: str
    snapshot_columns: tuple[str, ...]


SOURCES = {
    "companies": CdcSource(
        ("ticker",),
        "ticker",
        ("ticker", "name", "exchange_name", "market_cap_billions"),
    ),
    "price_snapshots": CdcSource(
        ("ticker", "snapshot_date"),
        "ticker",
        ("ticker", "snapshot_date", "open", "close", "daily_return_pct"),
    ),
    "news_articles": CdcSource(
        ("article_id",),
        "article_id",
        ("ticker", "title", "sentiment", "article_age_days"),
    ),
}

# Composite key that identifies a record in any source. Columns that a source lacks are null.
RECORD_COLUMNS = {"ticker": "string", "snapshot_date": "date", "article_id": "string"}

# Maps each running total to the aggregate function used to merge it.
_TOTAL_AGGREGATES = {
    "event_count": "sum",
    "first_event_ts": "min",
    "last_event_ts": "max",
    "first_version": "min",
    "latest_version": "max",
}

# 2**14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14


def build_change_events(changes: DataFrame, run: Run) -> DataFrame:
    """Build one event per change to a CDC source, excluding update preimages.

    The event ID is a hash of the source, version, change type and record keys, so it is stable on reprocessing.
    Snapshot columns missing from ``changes`` are omitted.
    """

    def case_by_source(build_expr: Callable[[CdcSource], Column]) -> Column:
        cases = [
            F.when(F.col("source_table") == name, build_expr(source))
            for name, source in SOURCES.items()
        ]
        return F.coalesce(*cases)

    def serialize_snapshot(source: CdcSource) -> Column:
        available_columns = [
            column for column in source.snapshot_columns if column in changes.columns
        ]
        return F.to_json(F.struct(*available_columns), {"ignoreNullFields": "true"})

    missing_columns = {
        name: F.lit(None).cast(dtype)
        for name, dtype in RECORD_COLUMNS.items()
        if name not in changes.columns
    }
    captured = changes.filter(F.col("source_table").isin(*SOURCES)).filter(
        "_change_type != 'update_preimage'"
    )
    return captured.withColumns(missing_columns).select(
        digest(
            "source_table", "_commit_version", "_change_type", *RECORD_COLUMNS
        ).alias("event_id"),
        "source_table",
        F.expr(
            """CASE _change_type WHEN 'insert' THEN 'INSERT' WHEN 'delete' THEN 'DELETE'
                WHEN 'update_postimage' THEN 'UPDATE' END AS operation"""
        ),
        "ticker",
        case_by_source(lambda source: F.col(source.record_key)).alias("record_key"),
        "snapshot_date",
        case_by_source(serialize_snapshot).alias("record_snapshot"),
        F.expr("_commit_version AS commit_version"),
        F.expr("_commit_timestamp AS commit_ts"),
        run.timestamp.alias("captured_at"),
    )


def snapshot_events(df: DataFrame, source_table: str, run: Run) -> DataFrame:
    """Build an insert event at version 0 for every current row, to bootstrap the log."""
    return build_change_events(
        to_change_feed(df, "insert", 0, run).withColumn(
            "source_table", F.lit(source_table)
        ),
        run,
    )


def advance_watermarks(
    watermarks: DataFrame, changes: DataFrame, run: Run
) -> DataFrame:
    """Compute each source's watermark after capture, with outcome STARTED, ADVANCED or UNCHANGED.

    Watermarks never decrease. ``previous_version`` is the old watermark, and ``pending_rows`` counts the changes
    between the old and new watermarks.
    """
    versions = changes.filter(F.col("source_table").isin(*SOURCES)).groupBy(
        "source_table", "_commit_version"
    )
    progress = (
        versions.count()
        .join(
            watermarks.withColumnRenamed("last_version", "previous_version"),
            "source_table",
            "full",
        )
        .groupBy("source_table", "previous_version", "updated_at")
        .agg(
            F.expr("greatest(max(_commit_version), previous_version) AS last_version"),
            F.expr(
                "sum(if(_commit_version > previous_version, count, 0)) AS pending_rows"
            ),
        )
    )
    is_unchanged = F.expr("last_version <=> previous_version")
    return progress.select(
        "source_table",
        F.when(is_unchanged, "UNCHANGED")
        .when(F.col("previous_version").isNull(), "STARTED")
        .otherwise("ADVANCED")
        .alias("outcome"),
        "previous_version",
        "last_version",
        F.when(is_unchanged, F.col("updated_at"))
        .otherwise(run.timestamp)
        .alias("updated_at"),
        "pending_rows",
    )


def get_pending_changes(changes: DataFrame, watermark_updates: DataFrame) -> DataFrame:
    """Filter changes to the version ranges from ``advance_watermarks``. A newly started source has none pending.

    There is at most one range per CDC source. Inlining the ranges as literals lets the scan skip older files.
    """
    is_pending = F.lit(False)
    for watermark in watermark_updates.filter("outcome = 'ADVANCED'").collect():
        in_range = F.col("_commit_version").between(
            watermark.previous_version + 1, watermark.last_version
        )
        is_pending |= (F.col("source_table") == watermark.source_table) & in_range
    return changes.filter(is_pending)


def change_summary(events: DataFrame) -> DataFrame:
    """Return the event count, distinct ticker count, and time and version ranges per source and operation."""
    return summarize_totals(aggregate_ticker_totals(events))


def aggregate_ticker_totals(
    events: DataFrame, previous_totals: DataFrame | None = None
) -> DataFrame:
    """Aggregate event counts and time and version ranges per source, operation and ticker.

    If given, ``previous_totals`` is merged into the result.
    """
    group_keys = ["source_table", "operation", "ticker"]
    event_values = events.selectExpr(
        *group_keys, "1L", "commit_ts", "commit_ts", "commit_version", "commit_version"
    )
    partial_totals = event_values.toDF(*group_keys, *_TOTAL_AGGREGATES)
    return (
        (
            partial_totals
            if previous_totals is None
            else partial_totals.unionByName(previous_totals)
        )
        .groupBy(group_keys)
        .agg(*_total_merge_exprs())
    )


def summarize_totals(totals: DataFrame) -> DataFrame:
    """Roll up ``aggregate_ticker_totals`` output into the ``change_summary`` report."""
    count_expr, *range_exprs = _total_merge_exprs()
    return totals.groupBy("source_table", "operation").agg(
        count_expr, F.count("ticker").alias("distinct_tickers"), *range_exprs
    )


def _total_merge_exprs() -> list[Column]:
    return [
        F.expr(f"{agg_func}({name}) AS {name}")
        for name, agg_func in _TOTAL_AGGREGATES.items()
    ]


def count_changes(events: DataFrame) -> DataFrame:
    """Count events by source and operation."""
    counts = change_summary(events).select("source_table", "operation", "event_count")
    return counts.orderBy("source_table", "operation")


def get_change_version_ranges(events: DataFrame) -> DataFrame:
    """Return the first and latest version per source and operation, ordered by descending event count."""
    version_ranges = change_summary(events).drop(
        "distinct_tickers", "first_event_ts", "last_event_ts"
    )
    return version_ranges.orderBy(F.desc("event_count"), "source_table", "operation")


def changes_by_ticker(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` tickers by event count."""
    counts = (
        events.filter("ticker IS NOT NULL")
        .groupBy("ticker")
        .agg(F.count("*").alias("event_count"))
    )
    return top_n_rows(counts, [F.desc("event_count"), "ticker"], limit)


def recent_changes(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return the ``limit`` most recent events."""
    display_columns = ["source_table", "operation", "ticker", "commit_version"]
    order_by = [F.desc("commit_ts"), *map(F.asc_nulls_last, display_columns)]
    return top_n_rows(events.select(*display_columns, "commit_ts"), order_by, limit)


def daily_change_counts(events: DataFrame) -> DataFrame:
    """Count events per source, operation and UTC day, with the latest timestamp and version. Supports streaming."""
    return events.groupBy(
        "source_table", "operation", utc_date("commit_ts").alias("commit_date")
    ).agg(
        F.expr("count(*) AS event_count"),
        F.expr("max(commit_ts) AS last_event_ts"),
        F.expr("max(commit_version) AS latest_version"),
    )


def estimate_distinct_tickers(events: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct ticker counts per source and UTC day.

    Only one HyperLogLog sketch per source, day and task is shuffled, and the running total merges sketches.
    """
    # Hash the ticker first because sketches ignore empty strings.
    ticker_hash = F.expr("if(ticker IS NULL, NULL, xxhash64(ticker))")
    daily_sketches = events.groupBy(
        "source_table", utc_date("commit_ts").alias("commit_date")
    ).agg(
        F.count("*").alias("event_count"),
        F.hll_sketch_agg(ticker_hash, _HLL_PRECISION).alias("sketch"),
    )
    cumulative_window = Window.partitionBy("source_table").orderBy("commit_date")
    return daily_sketches.withColumns(
        {
            "day_tickers": F.hll_sketch_estimate("sketch"),
            "tickers_to_date": F.hll_sketch_estimate(
                F.hll_union_agg("sketch").over(cumulative_window)
            ),
        }
    ).drop("sketch")
