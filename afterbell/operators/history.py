"""Historical ticker summaries and sector rankings for every trading day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from afterbell.functions.signals import to_billions, mean_sentiment
from afterbell.functions.times import utc_date
from afterbell.operators.gold import sector_aggs, sector_rank
from afterbell.operators.ranking import with_rank
from afterbell.operators.unions import union_all

NEWS_WINDOW_DAYS = 7


def build_daily_ticker_metrics(
    prices: DataFrame,
    raw_companies: DataFrame,
    news: DataFrame,
    lookback_days: int = NEWS_WINDOW_DAYS,
) -> DataFrame:
    """Enrich each cleaned price bar with its point-in-time market cap and trailing news metrics through that day.

    Bars, profiles and news are each reduced to one row per ticker and day, then unioned. Window functions over
    the union replace an as-of join and a range join, and process at most three rows per ticker and day.
    """
    bars = prices.selectExpr(
        "ticker", "snapshot_date", "close", "daily_return_pct", "true AS is_bar"
    )
    # Wrap the market cap in a struct so that a null still overrides the previous value in the forward fill.
    profiles = raw_companies.groupBy(
        "ticker", F.col("run_date").alias("snapshot_date")
    ).agg(
        F.expr("named_struct('market_cap', max_by(market_cap, ingested_at)) AS profile")
    )
    daily_news = news.groupBy(
        "ticker", utc_date("published_ts").alias("snapshot_date")
    ).agg(
        F.expr("count(*) AS articles"),
        F.expr(
            "count_if(sentiment = 'positive') - count_if(sentiment = 'negative') AS balance"
        ),
    )
    # Articles with a null date sort first and fall outside the trailing window of every dated row.
    ticker_window = Window.partitionBy("ticker").orderBy("day")
    as_of_window = ticker_window.rangeBetween(Window.unboundedPreceding, 0)
    trailing_window = ticker_window.rangeBetween(-lookback_days, 0)
    news_count = F.sum("articles").over(trailing_window)
    timeline = union_all([bars, profiles, daily_news]).withColumn(
        "day", F.unix_date("snapshot_date")
    )
    windowed = timeline.select(
        *bars.columns,
        to_billions(
            F.last("profile", ignorenulls=True).over(as_of_window).market_cap
        ).alias("market_cap_billions"),
        news_count.alias("news_count"),
        mean_sentiment(F.sum("balance").over(trailing_window), news_count).alias(
            "avg_sentiment_score"
        ),
    )
    return windowed.filter("is_bar").drop("is_bar")


def ticker_summary_history(daily_metrics: DataFrame) -> DataFrame:
    """Rank the output of ``build_daily_ticker_metrics`` by return within each day."""
    return with_rank(
        daily_metrics,
        "daily_return_pct",
        "return_rank",
        unique="ticker",
        within=["snapshot_date"],
    )


def sector_rankings_history(daily_metrics: DataFrame, sectors: DataFrame) -> DataFrame:
    """Rank sectors per day from the output of ``build_daily_ticker_metrics``, using each ticker's current sector."""
    return (
        daily_metrics.join(sectors.select("ticker", "sector"), "ticker", "left")
        .groupBy("snapshot_date", "sector")
        .agg(*sector_aggs())
        .withColumn("sector_rank", sector_rank("snapshot_date"))
    )
