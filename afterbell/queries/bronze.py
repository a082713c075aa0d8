"""Queries that ingest feed responses into the raw tables and maintain those tables."""

from pyspark.sql import DataFrame, SparkSession

from afterbell.operators import merge, news
from afterbell.operators.audits import batch_rows, with_key_part
from afterbell.operators.dedup import latest_rows
from afterbell.operators.feeds import (
    COMPANIES,
    FEEDS,
    NEWS,
    PRICES,
    Feed,
    extend_price_feed,
    classify_responses,
)
from afterbell.operators.unions import union_with_table_name
from afterbell.plans.bronze import dedup_raw_tables, ingest_responses, merge_feed
from afterbell.schemas import RAW_KEYS
from afterbell.session import scratch_folder
from afterbell.sources.inputs import Inputs
from afterbell.sources.lake import Lake
from afterbell.sources.landing import land_responses, read_responses


def response_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the responses as JSON Lines and classify each as usable or rejected, with the rejection reason."""
    inputs = Inputs(spark, data_dir)
    landing_dir = scratch_folder(spark)
    land_responses(inputs.read("feed_responses"), landing_dir)
    return classify_responses(
        read_responses(spark, landing_dir), inputs.read("ticker_config")
    )


def bronze_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all three feeds into the raw tables and return row counts by table and batch."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    lake.adopt(inputs, *RAW_KEYS)
    ingest_responses(lake, inputs.read("feed_responses"), inputs.read("ticker_config"))
    return batch_rows(lake.read_all(*RAW_KEYS))


def bronze_ingest_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert landed company profiles by ticker and run date, and return the raw table."""
    return _ingest_feed(spark, data_dir, COMPANIES)


def bronze_ingest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert landed price bars by ticker and date, and return the raw table."""
    return _ingest_feed(spark, data_dir, PRICES)


def bronze_ingest_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert landed articles with a new (article, ticker) key, and return the raw table."""
    return _ingest_feed(spark, data_dir, NEWS)


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw price bars after a merge that adds the feed's new ``otc`` flag to the schema."""
    evolved_prices = _ingest_feed(spark, data_dir, extend_price_feed(otc="boolean"))
    return evolved_prices.select(
        "batch_id", "ticker", "snapshot_date", "close", "ingested_at", "otc"
    )


def merge_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that merging the responses would read, deduplicate, update and insert for each raw table."""
    inputs = Inputs(spark, data_dir)
    responses = inputs.read("feed_responses")
    registry = inputs.read("ticker_config")

    def compute_metrics(feed: Feed) -> DataFrame:
        batch = feed.parse(responses, registry)
        return merge.merge_metrics(
            inputs.read(feed.table), batch, feed.keys, update_existing=feed.newest_wins
        )

    return union_with_table_name({feed.table: compute_metrics(feed) for feed in FEEDS})


def bronze_backlog_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each raw table, keeping the earliest ingested row per key, and return the remaining rows."""
    lake = Lake.scratch(spark)
    lake.adopt(Inputs(spark, data_dir), *RAW_KEYS)
    dedup_raw_tables(lake)
    deduplicated = union_with_table_name(
        {name: with_key_part(lake.read(name), name) for name in RAW_KEYS}
    )
    return deduplicated.select(
        "table_name", "ticker", "key_part", "batch_id", "ingested_at", "raw_json"
    )


def latest_day_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw price bars for each ticker's latest date, including duplicates."""
    latest = latest_rows(
        Inputs(spark, data_dir).read("raw_price_snapshots"), "ticker", "snapshot_date"
    )
    return latest.select(
        "ticker", "snapshot_date", "batch_id", "open", "close", "volume", "ingested_at"
    )


def news_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's ten most recent articles, using a one-week lookback from the latest run."""
    return news.news_lookback(Inputs(spark, data_dir).read("raw_news_articles"))


def _ingest_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    lake.adopt(inputs, feed.table)
    merge_feed(lake, feed, inputs.read("feed_responses"), inputs.read("ticker_config"))
    return lake.read(feed.table).drop("raw_json", "response_id")
