"""Change data capture (CDC) queries and event log reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterbell.operators import change_log
from afterbell.operators.changes import count_net_changes, diff_snapshots
from afterbell.operators.corpus import sync_actions
from afterbell.operators.unions import union_all
from afterbell.plans.changes import (
    bootstrap_log,
    capture_feed,
    capture_silver,
    plan_watermark_updates,
    rebuild_replica,
    store_summary,
    store_watermarks,
)
from afterbell.plans.daily import refresh_lake
from afterbell.plans.silver import rebuild_silver
from afterbell.queries.defaults import (
    DAY_BEFORE,
    PREVIOUS_RUN,
    DEFAULT_RUN,
    open_market,
)
from afterbell.run import Run
from afterbell.session import scratch_folder
from afterbell.sources.inputs import Inputs
from afterbell.sources.lake import Lake


def change_log_bootstrap(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Bootstrap an empty event log with an insert event for every current silver row."""
    market = open_market(spark, data_dir, run)
    lake = Lake.scratch(spark)
    silver_tables = {
        "companies": market.companies,
        "price_snapshots": market.prices,
        "news_articles": market.news,
    }
    bootstrap_log(lake, silver_tables, run)
    return lake.read("cdf_events").drop("captured_at")


def change_capture(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Capture changes after each source's watermark, advance the watermarks, and return the new events."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    lake.adopt(inputs, "cdf_watermarks")
    capture_feed(lake, inputs.read("change_feed"), run)
    return lake.read("cdf_events").drop("captured_at")


def pending_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed rows after each source's watermark, which have not been captured yet."""
    inputs = Inputs(spark, data_dir)
    changes = inputs.read("change_feed")
    watermark_updates = change_log.advance_watermarks(
        inputs.read("cdf_watermarks"), changes, DEFAULT_RUN
    )
    return change_log.get_pending_changes(changes, watermark_updates)


def change_watermark_advance(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Advance each source's watermark to its latest version and return the watermark updates."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    lake.adopt(inputs, "cdf_watermarks")
    watermark_updates = plan_watermark_updates(lake, inputs.read("change_feed"), run)
    store_watermarks(lake, watermark_updates)
    return watermark_updates


def silver_rewrite_changes(
    spark: SparkSession,
    data_dir: str,
    since: Run = PREVIOUS_RUN,
    run: Run = DEFAULT_RUN,
    version: int = 15,
) -> DataFrame:
    """Return the changes from overwriting an earlier run's silver companies table.

    Every old row appears as a delete and every new row as an insert.
    """
    market = open_market(spark, data_dir, run)
    columns = ("ticker", "name", "exchange_name", "market_cap_billions", "ingested_at")
    before = market.before(since).companies
    return diff_snapshots(
        before.select(*columns), market.companies.select(*columns), version, run
    )


def silver_keyed_changes(
    spark: SparkSession,
    data_dir: str,
    since: Run = PREVIOUS_RUN,
    run: Run = DEFAULT_RUN,
    version: int = 15,
) -> DataFrame:
    """Diff the silver price bars against an earlier run by key, and return the inserts, updates and deletes."""
    market = open_market(spark, data_dir, run)
    before, after = (
        snapshot.prices.drop("processed_at")
        for snapshot in (market.before(since), market)
    )
    return diff_snapshots(
        before, after, version, run, change_log.SOURCES["price_snapshots"].keys
    )


def silver_change_capture(
    spark: SparkSession,
    data_dir: str,
    since: Run = PREVIOUS_RUN,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Bootstrap the event log from an earlier run's silver tables, rebuild them, and return the new events."""
    market = open_market(spark, data_dir, run)
    lake = Lake.scratch(spark)
    rebuild_silver(lake, market.before(since).raw, since)
    capture_silver(lake, since)
    rebuild_silver(lake, market.raw, run)
    capture_silver(lake, run)
    return lake.read("cdf_events").filter("commit_version > 0").drop("captured_at")


def change_summary(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Write and return a summary of events, distinct tickers, timestamps and versions per source and operation."""
    lake = Lake.scratch(spark)
    store_summary(lake, _load_change_events(spark, data_dir), run)
    return lake.read("cdf_summary").drop("processed_at")


def change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return change event counts, sorted by source and operation."""
    return change_log.count_changes(_load_change_events(spark, data_dir))


def change_version_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last version per source and operation, ordered by descending event count."""
    return change_log.get_change_version_ranges(_load_change_events(spark, data_dir))


def changes_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten tickers with the most change events."""
    return change_log.changes_by_ticker(_load_change_events(spark, data_dir))


def recent_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent change events."""
    return change_log.recent_changes(_load_change_events(spark, data_dir))


def change_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and cumulative distinct count of changed tickers for each source."""
    return change_log.estimate_distinct_tickers(_load_change_events(spark, data_dir))


def change_net_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count net changes per source and version, separating them from rows that were rewritten unchanged."""
    return count_net_changes(
        Inputs(spark, data_dir).read("change_feed"), list(change_log.RECORD_COLUMNS)
    )


def change_feed_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return a replica of every source's current rows using only the change feed."""
    lake = Lake.scratch(spark)
    rebuild_replica(lake, Inputs(spark, data_dir).read("change_feed"))
    return lake.read("replica")


def daily_refresh_next_day(
    spark: SparkSession,
    data_dir: str,
    first: Run = DAY_BEFORE,
    second: Run = DEFAULT_RUN,
) -> DataFrame:
    """Run the daily job for two dates and return the second run's change events and search index changes."""
    responses = Inputs(spark, data_dir).read("feed_responses")
    lake_root = scratch_folder(spark)
    is_first_batch = responses.ingested_at < first.timestamp
    lake = refresh_lake(
        spark, data_dir, lake_root, first, responses=responses.filter(is_first_batch)
    )
    event_log = lake.table("cdf_events")
    index = lake.table("search_index")
    prev_log_version = event_log.version()
    prev_index_version = index.version()
    refresh_lake(
        spark, data_dir, lake_root, second, responses=responses.filter(~is_first_batch)
    )

    record_schema = """ticker string, name string, exchange_name string, market_cap_billions double, open double,
        close double, daily_return_pct double, title string, sentiment string, article_age_days int"""
    events = event_log.read_difference(event_log.version(), prev_log_version).filter(
        F.col("commit_ts") == second.timestamp
    )
    events = events.withColumn("record", F.from_json("record_snapshot", record_schema))
    events = events.select(
        "source_table",
        "operation",
        "record_key",
        "snapshot_date",
        "record.*",
        "commit_ts",
    )
    removed_entries = index.read_difference(prev_index_version, index.version())
    added_entries = index.read_difference(index.version(), prev_index_version)
    index_changes = sync_actions(removed_entries, added_entries).filter(
        "sync_action != 'KEPT'"
    )
    event_exprs = (
        "'search_index' AS source_table",
        "sync_action AS operation",
        "article_id AS record_key",
    )
    return union_all(
        [
            events,
            index_changes.selectExpr(
                *event_exprs, "ticker", "sentiment", "search_text"
            ),
        ]
    )


def _load_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return change_log.build_change_events(
        Inputs(spark, data_dir).read("change_feed"), DEFAULT_RUN
    )
