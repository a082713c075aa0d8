"""Views of the raw news that count an article once for every ticker it was ingested for."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterbell.functions.payloads import parse_json_object
from afterbell.functions.times import parse_timestamp, utc_date
from afterbell.operators.dedup import keep_earliest, keep_latest, top_n_per_key
from afterbell.operators.gold import sentiment_count_aggs, with_sentiment_score
from afterbell.operators.silver import VALID_ARTICLE_CONDITION
from afterbell.schemas import RAW_KEYS

_KEYS = RAW_KEYS["raw_news_articles"]


def news_lookback(
    raw_news: DataFrame, as_of: date | None = None, days: int = 7, limit: int = 10
) -> DataFrame:
    """Return each ticker's latest articles published no earlier than ``days`` days before ``as_of``.

    Duplicates resolve to the earliest ingested record. ``as_of`` defaults to the latest run date in the table.
    """
    as_of_date = (
        raw_news.select(F.max("run_date")).scalar() if as_of is None else F.lit(as_of)
    )
    deduplicated = keep_earliest(
        raw_news.filter("article_id IS NOT NULL"), _KEYS, "ingested_at"
    )
    recent = deduplicated.withColumn(
        "published_ts", parse_timestamp(F.col("published_utc"))
    ).filter(utc_date("published_ts") >= F.date_sub(as_of_date, days))
    latest_articles = top_n_per_key(
        recent, ["ticker"], [F.desc("published_ts"), "article_id"], limit
    )
    return latest_articles.select(
        "ticker", "position", "article_id", "title", "published_ts"
    )


def sentiment_from_payloads(raw_news: DataFrame) -> DataFrame:
    """Compute each ticker's sentiment from the insights for that ticker instead of each article's first insight."""
    insights = F.transform(
        parse_json_object(F.col("raw_json"), "insights: array<string>").insights,
        lambda insight_json: F.from_json(
            insight_json, "ticker string, sentiment string"
        ),
    )
    ticker_insight = F.get(
        F.filter(insights, lambda insight: insight.ticker == F.col("ticker")), 0
    )
    # Extract the labels before deduplicating to avoid shuffling the payloads.
    labelled = raw_news.filter(VALID_ARTICLE_CONDITION).select(
        *_KEYS, "ingested_at", F.lower(ticker_insight.sentiment).alias("sentiment")
    )
    news_count, *label_counts = sentiment_count_aggs()
    counts = (
        keep_latest(labelled, _KEYS, "ingested_at")
        .groupBy("ticker")
        .agg(news_count, F.count("sentiment").alias("labelled_count"), *label_counts)
    )
    return with_sentiment_score(counts)
