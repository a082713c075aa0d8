"""Streaming jobs that each run until all available input files have been processed."""

from pyspark.sql import DataFrame, SparkSession

from afterbell.functions.models import DEFAULT_ENCODER
from afterbell.operators.audits import with_key_part
from afterbell.operators.corpus import build_company_documents, build_index_entries
from afterbell.operators.unions import union_with_table_name
from afterbell.operators.workspace import with_origin
from afterbell.queries.defaults import DEFAULT_RUN, open_market
from afterbell.run import Run
from afterbell.schemas import RAW_KEYS
from afterbell.sources.inputs import Inputs
from afterbell.sources.lake import Lake
from afterbell.streaming.bronze import stream_ingest
from afterbell.streaming.changes import stream_daily_counts, stream_events
from afterbell.streaming.news import current_sentiment, stream_index, stream_sentiment
from afterbell.streaming.prices import stream_latest_prices
from afterbell.streaming.watchlists import stream_watchlist_calls


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge incoming feed responses into the three raw tables and return the union of their rows."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    lake.adopt(inputs, *RAW_KEYS)
    stream_ingest(
        inputs.stream("feed_responses"), inputs.read("ticker_config"), lake
    ).awaitTermination()
    raw_df = union_with_table_name(
        {name: with_key_part(lake.read(name), name) for name in RAW_KEYS}
    )
    return raw_df.select(
        "table_name",
        "ticker",
        "key_part",
        "batch_id",
        "ingested_at",
        "market_cap",
        "close",
        "title",
    )


def stream_change_events(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Log an event for each incoming change, with exactly-once semantics."""
    lake = Lake.scratch(spark)
    stream_events(
        Inputs(spark, data_dir).stream("change_feed"), lake, run
    ).awaitTermination()
    return lake.read("cdf_events").drop("captured_at")


def stream_change_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily event counts per source table and operation as changes arrive."""
    lake = Lake.scratch(spark)
    stream_daily_counts(
        Inputs(spark, data_dir).stream("change_feed"), lake
    ).awaitTermination()
    return lake.read("daily_change_counts")


def stream_latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each ticker's latest valid bar and price move flag as bars and corrections arrive."""
    lake = Lake.scratch(spark)
    stream_latest_prices(
        Inputs(spark, data_dir).stream("raw_price_snapshots"), lake
    ).awaitTermination()
    return lake.read("latest_prices")


def stream_ticker_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each ticker's article counts and sentiment signal as new and revised articles arrive."""
    lake = Lake.scratch(spark)
    stream_sentiment(
        Inputs(spark, data_dir).stream("raw_news_articles"), lake
    ).awaitTermination()
    return current_sentiment(lake)


def stream_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the company profiles, then update the index as new and revised articles arrive."""
    market = open_market(spark, data_dir)
    lake = Lake.scratch(spark)
    profiles = build_index_entries(
        build_company_documents(market.companies, market.run)
    )
    lake.table("search_index").replace(profiles, encoder=DEFAULT_ENCODER.name)
    stream_index(market.inputs.stream("raw_news_articles"), lake).awaitTermination()
    return lake.read("search_index").select(
        "article_id", "ticker", "sentiment", "search_text", "embedding"
    )


def stream_watchlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply incoming watchlist additions and removals in call order."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    lake.adopt(inputs, "watchlists")
    stream_watchlist_calls(inputs.stream("tool_calls"), lake).awaitTermination()
    return with_origin(lake.read("watchlists"))
