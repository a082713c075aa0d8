"""Gold market tables: the per-ticker summary and the rankings and signals derived from it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from afterbell.functions.numbers import exact_mean, exact_sum
from afterbell.functions.signals import (
    mean_sentiment,
    mover_type,
    sentiment_confidence,
    sentiment_signal,
)
from afterbell.operators.dedup import keep_latest
from afterbell.operators.joins import null_safe_join
from afterbell.operators.ranking import with_position, with_rank
from afterbell.run import Run
from afterbell.session import checkpointed

SENTIMENT_LABELS = ("positive", "negative", "neutral")

COMPANY_COLUMNS = ("name", "exchange_name", "sector", "market_cap_billions")
BAR_COLUMNS = ("snapshot_date", "open", "high", "low", "close", "volume", "vwap")
MOVE_COLUMNS = ("daily_return_pct", "price_range", "is_up_day")
NEWS_COLUMNS = (
    "news_count",
    "avg_sentiment_score",
    "positive_count",
    "negative_count",
    "neutral_count",
)


def latest_price(prices: DataFrame) -> DataFrame:
    """Return the latest cleaned price bar for each ticker. Snapshot dates may differ between tickers."""
    return keep_latest(prices, ["ticker"], "snapshot_date")


def resolve_sector(companies: DataFrame, registry: DataFrame) -> DataFrame:
    """Assign each company its registry sector (the first in sort order if several), falling back to its industry."""
    sectors = registry.groupBy("ticker").agg(F.min("sector").alias("sector"))
    joined = companies.join(sectors, "ticker", "left")
    return joined.withColumn("sector", F.coalesce("sector", "sic_description")).select(
        "ticker", *COMPANY_COLUMNS
    )


def sentiment_count_aggs() -> list[Column]:
    """Return aggregate expressions for the total article count and the count per sentiment label."""
    label_counts = [
        F.expr(f"count_if(sentiment = '{label}') AS {label}_count")
        for label in SENTIMENT_LABELS
    ]
    return [F.expr("count(*) AS news_count"), *label_counts]


def with_sentiment_score(counts: DataFrame) -> DataFrame:
    """Add the mean sentiment score, counting positive articles as 1, negative as -1 and all others as 0."""
    score = mean_sentiment(
        F.expr("positive_count - negative_count"), F.col("news_count")
    )
    return counts.withColumn("avg_sentiment_score", score)


def with_sentiment_signal(scored: DataFrame) -> DataFrame:
    """Add the sentiment signal, based on the mean score, and its confidence, based on the article count."""
    return scored.withColumns(
        {
            "sentiment_signal": sentiment_signal(F.col("avg_sentiment_score")),
            "sentiment_confidence": sentiment_confidence(F.col("news_count")),
        }
    )


def ticker_sentiment(news: DataFrame) -> DataFrame:
    """Compute article counts and the mean sentiment score for each ticker that has news."""
    return with_sentiment_score(news.groupBy("ticker").agg(*sentiment_count_aggs()))


def ticker_daily_summary(
    prices: DataFrame,
    companies: DataFrame,
    news: DataFrame,
    registry: DataFrame,
    run: Run,
) -> DataFrame:
    """Enrich each ticker's latest price bar with company, sector and news sentiment data where available.

    Each input is reduced to one row per ticker first, so the joins reuse that partitioning and avoid skew.
    """
    joined = (
        latest_price(prices)
        .join(resolve_sector(companies, registry), "ticker", "left")
        .join(ticker_sentiment(news), "ticker", "left")
    )
    return run.stamp(
        joined.selectExpr(
            "ticker", *COMPANY_COLUMNS, *BAR_COLUMNS, *MOVE_COLUMNS, *NEWS_COLUMNS
        )
    )


def sentiment_summary(summary: DataFrame) -> DataFrame:
    """Return each ticker in the summary with its sentiment signal and confidence."""
    columns = ["ticker", "name", "close", "daily_return_pct", *NEWS_COLUMNS]
    return with_sentiment_signal(summary).selectExpr(
        *columns, "sentiment_signal", "sentiment_confidence", "processed_at"
    )


def top_movers(summary: DataFrame) -> DataFrame:
    """Rank all tickers by their latest daily return and classify each as a gainer, a loser or flat."""
    movers = summary.select(
        "ticker",
        "name",
        "sector",
        "close",
        "daily_return_pct",
        "price_range",
        "volume",
        mover_type(F.col("daily_return_pct")).alias("mover_type"),
        "avg_sentiment_score",
        "snapshot_date",
        "processed_at",
    )
    ranked = with_rank(movers, "daily_return_pct", "return_rank", unique="ticker")
    return ranked.select("return_rank", *movers.columns)


def sector_aggs() -> list[Column]:
    """Return aggregate expressions for ticker count, total market cap, and unweighted mean return and sentiment."""
    return [
        F.count("*").alias("ticker_count"),
        exact_sum("market_cap_billions", 2).alias("total_market_cap_billions"),
        exact_mean("daily_return_pct", 4).alias("avg_daily_return_pct"),
        exact_mean("avg_sentiment_score", 4).alias("avg_sentiment_score"),
    ]


def sector_rank(*partition_cols: str) -> Column:
    """Rank sectors by total market cap. A regular window is sufficient because it has only one row per sector."""
    return F.rank().over(
        Window.partitionBy(*partition_cols).orderBy(
            F.desc_nulls_last("total_market_cap_billions")
        )
    )


def sector_rankings(summary: DataFrame, run: Run) -> DataFrame:
    """Rank sectors by total market cap and list their tickers. Tickers with a null sector form their own group."""
    sectors = summary.groupBy("sector").agg(
        *sector_aggs(),
        exact_mean("market_cap_billions", 2).alias("avg_market_cap_billions"),
        F.sum("news_count").alias("total_news_count"),
        F.sort_array(F.collect_list("ticker")).alias("tickers"),
    )
    ranked = sectors.select(
        "sector",
        "ticker_count",
        "total_market_cap_billions",
        "avg_market_cap_billions",
        "avg_daily_return_pct",
        "avg_sentiment_score",
        "total_news_count",
        "tickers",
        sector_rank().alias("sector_rank"),
    )
    return run.stamp(ranked)


def sector_rankings_live(registry: DataFrame, summary: DataFrame) -> DataFrame:
    """Aggregate the summary's active tickers by registry sector, sorted by total market cap descending."""
    ticker_sectors = registry.filter("active").select("ticker", "sector").distinct()
    sectors = (
        ticker_sectors.join(summary.drop("sector"), "ticker")
        .groupBy("sector")
        .agg(*sector_aggs(), F.sum("news_count").alias("total_news_count"))
    )
    return sort_sectors(sectors)


def sort_sectors(sectors: DataFrame) -> DataFrame:
    """Sort and number sectors by total market cap descending, then by name."""
    window = Window.orderBy(
        F.desc_nulls_last("total_market_cap_billions"), F.asc_nulls_last("sector")
    )
    return sectors.select(F.row_number().over(window).alias("position"), "*").orderBy(
        "position"
    )


def market_summary(latest_prices: DataFrame) -> DataFrame:
    """Build the market overview from one bar per ticker: close and return, numbered by return descending."""
    bars = latest_prices.select("ticker", "close", "daily_return_pct", "is_up_day")
    return with_position(
        bars, [F.desc_nulls_last("daily_return_pct"), "ticker"]
    ).selectExpr(
        "position",
        "ticker",
        "close",
        "coalesce(round(daily_return_pct, 2), 0D) AS return_pct",
        "coalesce(is_up_day, false) AS is_up_day",
    )


def best_pick_candidates(sentiment: DataFrame) -> DataFrame:
    """Select the positive-sentiment gainers on the Pareto frontier of return and score for each confidence level."""
    join_keys = ["sentiment_confidence", "avg_sentiment_score", "daily_return_pct"]
    candidates = checkpointed(
        sentiment.filter("daily_return_pct > 0 AND avg_sentiment_score > 0").select(
            "ticker",
            "name",
            "daily_return_pct",
            "avg_sentiment_score",
            "news_count",
            "sentiment_confidence",
        )
    )
    # Scores are in (0, 1] with 4 decimal places, so this yields at most 10,000 rows for each of 3 confidence levels.
    max_returns = candidates.groupBy(join_keys[:2]).agg(
        F.max("daily_return_pct").alias("daily_return_pct")
    )
    higher_scores_window = (
        Window.partitionBy("sentiment_confidence")
        .orderBy(F.desc("avg_sentiment_score"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    frontier = max_returns.withColumn(
        "to_beat", F.max("daily_return_pct").over(higher_scores_window)
    ).filter("to_beat IS NULL OR daily_return_pct > to_beat")
    return null_safe_join(candidates, F.broadcast(frontier), join_keys, "left_semi")
