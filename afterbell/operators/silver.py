"""Clean and deduplicate the raw tables to one valid row per company, price bar and article."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterbell.functions.signals import exchange_name, to_billions, return_pct
from afterbell.functions.times import parse_timestamp, parse_local_date
from afterbell.operators.dedup import keep_first, keep_latest
from afterbell.run import Run

VALID_BAR_CONDITION = "close IS NOT NULL AND close > 0"
VALID_ARTICLE_CONDITION = "article_id IS NOT NULL AND title IS NOT NULL"

_RAW_ONLY_COLUMNS = ("batch_id", "response_id", "raw_json")


def winning_profiles(raw: DataFrame) -> DataFrame:
    """Return the most recently ingested profile per ticker, breaking ties by latest ``run_date``."""
    return keep_latest(raw, ["ticker"], "ingested_at", "run_date")


def dedup_bars(raw: DataFrame) -> DataFrame:
    """Return the most recently ingested bar per ticker and day, without validating it."""
    return keep_latest(raw, ["ticker", "snapshot_date"], "ingested_at")


def winning_articles(copies: DataFrame) -> DataFrame:
    """Return the most recently ingested record per article, breaking ties by ascending ticker."""
    return keep_first(copies, ["article_id"], [F.desc("ingested_at"), "ticker"])


def clean_companies(raw: DataFrame, run: Run) -> DataFrame:
    """Return the latest profile per ticker, with a readable exchange name and the market cap in billions."""
    return winning_profiles(raw.drop(*_RAW_ONLY_COLUMNS)).withColumns(
        {
            "exchange_name": exchange_name(F.col("exchange")),
            "market_cap_billions": to_billions(F.col("market_cap")),
            "processed_at": run.timestamp,
        }
    )


def clean_prices(raw: DataFrame, run: Run) -> DataFrame:
    """Return the latest bar per ticker and day, with its daily return, price range and up-day flag.

    Deduplication runs before validation, so a correction without a positive close removes that day's bar.
    Metrics are computed from the raw prices, before those are rounded to 4 decimal places.
    """
    bars = dedup_bars(raw.drop("timestamp_ms", *_RAW_ONLY_COLUMNS)).filter(
        VALID_BAR_CONDITION
    )
    return bars.withColumns(
        {
            "daily_return_pct": return_pct(F.col("open"), F.col("close")),
            "price_range": F.expr("round(high - low, 4)"),
            "is_up_day": F.expr("close >= open"),
            **{
                price: F.round(price, 4)
                for price in ("open", "high", "low", "close", "vwap")
            },
            "processed_at": run.timestamp,
        }
    )


def clean_news(raw: DataFrame, run: Run) -> DataFrame:
    """Return deduplicated articles with their publication time, age and lowercase sentiment.

    Validation runs before deduplication, so an update with a null title does not remove the article.
    """
    articles = winning_articles(
        raw.drop(*_RAW_ONLY_COLUMNS).filter(VALID_ARTICLE_CONDITION)
    )
    return articles.withColumn(
        "published_ts", parse_timestamp(F.col("published_utc"))
    ).withColumns(
        {
            "article_age_days": _article_age(run),
            "description_length": F.length("description"),
            "has_sentiment": F.expr("sentiment IS NOT NULL"),
            "sentiment": F.lower("sentiment"),
            "processed_at": run.timestamp,
        }
    )


def with_run_columns(df: DataFrame, run: Run) -> DataFrame:
    """Recompute ``processed_at`` and, if present, ``article_age_days`` on cleaned rows for the given run."""
    if "article_age_days" in df.columns:
        df = df.withColumn("article_age_days", _article_age(run))
    return run.stamp(df)


def _article_age(run: Run) -> Column:
    return F.when(
        F.expr("published_ts IS NOT NULL"),
        F.datediff(F.lit(run.day), parse_local_date(F.col("published_utc"))),
    )
