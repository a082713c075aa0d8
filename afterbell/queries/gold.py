"""Queries for the gold market tables and their history."""

from pyspark.sql import DataFrame, SparkSession

from afterbell.operators import gold, history
from afterbell.operators.joins import null_safe_join
from afterbell.operators.news import sentiment_from_payloads
from afterbell.plans.daily import refresh_lake
from afterbell.plans.gold import backfill_history, rebuild_gold
from afterbell.queries.defaults import DEFAULT_RUN, open_market
from afterbell.run import Run
from afterbell.session import scratch_folder
from afterbell.sources.inputs import Inputs
from afterbell.sources.lake import Lake


def latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest silver price bar for each ticker."""
    return gold.latest_price(open_market(spark, data_dir).prices).drop("processed_at")


def resolve_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each company's sector from the registry, falling back to its industry.

    Includes companies without price data.
    """
    market = open_market(spark, data_dir)
    return gold.resolve_sector(market.companies, market.registry)


def ticker_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return article counts and the mean sentiment score for each ticker with news, even if it has no prices."""
    return gold.ticker_sentiment(open_market(spark, data_dir).news)


def ticker_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each ticker's latest close and daily return with its company, sector and news sentiment."""
    return open_market(spark, data_dir).summary.drop("processed_at")


def sector_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sectors by total market cap, including mean return, mean sentiment, news volume and tickers."""
    return open_market(spark, data_dir).sectors.drop("processed_at")


def sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify news sentiment as bullish, bearish or neutral, with a confidence level, for each ticker with prices."""
    return open_market(spark, data_dir).sentiment.drop("processed_at")


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all tickers by latest daily return and classify each as a gainer, a loser or flat."""
    return open_market(spark, data_dir).movers.drop("processed_at")


def market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each ticker's latest close and daily return, numbered in descending order of return."""
    return gold.market_summary(latest_price(spark, data_dir))


def best_pick_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gainers with positive sentiment, unless an equally well covered ticker is better on both metrics."""
    return gold.best_pick_candidates(open_market(spark, data_dir).sentiment)


def sentiment_from_raw_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment from the ticker-specific insights in raw payloads.

    An article that covers multiple tickers counts toward each of them.
    """
    return sentiment_from_payloads(
        Inputs(spark, data_dir).read_spread("raw_news_articles")
    )


def ticker_summary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a history row per silver price bar, with that day's market cap, trailing-week news and return rank."""
    market = open_market(spark, data_dir)
    lake = Lake.scratch(spark)
    backfill_history(lake, market.prices, market.read("raw_companies"), market.news)
    return lake.read("ticker_summary_history")


def sector_rankings_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sector rankings for each trading day."""
    market = open_market(spark, data_dir)
    daily_metrics = history.build_daily_ticker_metrics(
        market.prices, market.read("raw_companies"), market.news
    )
    return history.sector_rankings_history(
        daily_metrics, gold.resolve_sector(market.companies, market.registry)
    )


def gold_aggregates(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Rebuild the four gold tables and return their joined metrics for each ticker."""
    market = open_market(spark, data_dir, run)
    lake = Lake.scratch(spark)
    rebuild_gold(
        lake, market.prices, market.companies, market.news, market.registry, run
    )
    return _join_gold_tables(lake).select(
        "ticker",
        "sector",
        "snapshot_date",
        "close",
        "daily_return_pct",
        "sentiment_signal",
        "sentiment_confidence",
        "return_rank",
        "mover_type",
        "sector_rank",
        "sector_ticker_count",
    )


def daily_refresh(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Run the full daily pipeline and return each ticker's metrics from the resulting gold tables."""
    lake = refresh_lake(spark, data_dir, scratch_folder(spark), run)
    return _join_gold_tables(lake).select(
        "ticker",
        "name",
        "sector",
        "market_cap_billions",
        "snapshot_date",
        "close",
        "daily_return_pct",
        "news_count",
        "avg_sentiment_score",
        "sentiment_signal",
        "return_rank",
        "mover_type",
        "sector_rank",
    )


def _join_gold_tables(lake: Lake) -> DataFrame:
    signals = lake.read("sentiment_summary").select(
        "ticker", "sentiment_signal", "sentiment_confidence"
    )
    movers = lake.read("top_movers").select("ticker", "return_rank", "mover_type")
    sectors = lake.read("sector_rankings").selectExpr(
        "sector", "sector_rank", "ticker_count AS sector_ticker_count"
    )
    tickers = (
        lake.read("ticker_daily_summary")
        .join(signals, "ticker", "left")
        .join(movers, "ticker", "left")
    )
    return null_safe_join(tickers, sectors, ["sector"], "left")
