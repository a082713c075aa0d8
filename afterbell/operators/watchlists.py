"""User-facing watchlist views: entries, price move alerts and a digest."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterbell.functions.numbers import exact_mean
from afterbell.functions.signals import NOTABLE_MOVE_PCT, direction
from afterbell.operators.joins import null_safe_join
from afterbell.operators.ranking import with_position


def watchlist_view(watchlists: DataFrame, user_email: str | None = None) -> DataFrame:
    """Return distinct entries for one user or all users, numbered per user by ticker and then watchlist."""
    if user_email is not None:
        watchlists = watchlists.filter(F.col("user_email") == user_email)
    entries = watchlists.select("user_email", "ticker", "watchlist").distinct()
    ranked = with_position(
        entries, ["ticker", F.asc_nulls_last("watchlist")], within=["user_email"]
    )
    return ranked.select("user_email", "position", "ticker", "watchlist")


def move_alerts(
    watchlists: DataFrame, signals: DataFrame, threshold_pct: float = NOTABLE_MOVE_PCT
) -> DataFrame:
    """Return one alert per user and watched ticker whose latest absolute daily return meets the threshold.

    ``signals`` is the ticker summary with its sentiment signal.
    """
    daily_return = F.col("daily_return_pct")
    large_moves = signals.filter(F.abs(daily_return) >= threshold_pct).select(
        "ticker",
        "snapshot_date",
        "close",
        daily_return,
        direction(daily_return).alias("direction"),
        "sentiment_signal",
    )
    return null_safe_join(
        watchlists.select("user_email", "ticker").distinct(), large_moves, ["ticker"]
    )


def watchlist_digest(watchlists: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Summarize the latest returns, news sentiment and top performer of each watchlist's distinct tickers."""
    entries = watchlists.select("user_email", "watchlist", "ticker").distinct()
    signals = sentiment.select("ticker", "daily_return_pct", "sentiment_signal")
    return (
        null_safe_join(entries, signals, ["ticker"], "left")
        .groupBy("user_email", "watchlist")
        .agg(
            F.expr("count(*) AS ticker_count"),
            F.expr("count(sentiment_signal) AS priced_count"),
            F.expr("count_if(daily_return_pct > 0) AS gainer_count"),
            F.expr("count_if(daily_return_pct < 0) AS loser_count"),
            F.expr("count_if(sentiment_signal = 'BULLISH') AS bullish_count"),
            F.expr("count_if(sentiment_signal = 'BEARISH') AS bearish_count"),
            exact_mean("daily_return_pct", 4).alias("avg_daily_return_pct"),
            F.expr(
                "min_by(ticker, (-daily_return_pct, ticker)) FILTER (WHERE daily_return_pct IS NOT NULL)"
            ).alias("best_ticker"),
        )
    )
