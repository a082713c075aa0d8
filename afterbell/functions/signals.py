"""Metrics and labels for the market tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display names for exchange codes.
EXCHANGE_NAMES = {"XNAS": "NASDAQ", "XNYS": "NYSE", "XASE": "AMEX", "ARCX": "NYSE Arca"}

# Thresholds: the mean sentiment score for a bullish or bearish signal, the minimum article counts for high and
# medium confidence, and the daily return (in percent) at which a price move is flagged.
SIGNAL_THRESHOLD = 0.3
HIGH_CONFIDENCE_ARTICLES = 8
MEDIUM_CONFIDENCE_ARTICLES = 4
NOTABLE_MOVE_PCT = 2.0


def exchange_name(code: Column) -> Column:
    """Map an exchange code to its display name, leaving unknown codes unchanged."""
    names_by_code = F.create_map(
        [F.lit(text) for pair in EXCHANGE_NAMES.items() for text in pair]
    )
    return F.coalesce(names_by_code[code], code)


def to_billions(amount: Column) -> Column:
    """Convert an amount to billions, rounded to 2 decimal places."""
    return F.round(amount / 1e9, 2)


def return_pct(open_price: Column, close_price: Column) -> Column:
    """Compute the open-to-close percentage return to 4 decimal places, or null if the open is zero."""
    return F.round(F.try_divide(close_price - open_price, open_price) * 100, 4)


def mean_sentiment(net_sentiment: Column, articles: Column) -> Column:
    """Compute the mean score to 4 decimal places. ``net_sentiment`` is the positive minus negative article count."""
    return F.round(F.try_divide(net_sentiment, articles), 4)


def sentiment_signal(score: Column, threshold: float = SIGNAL_THRESHOLD) -> Column:
    """Classify a score as BULLISH above ``threshold``, BEARISH below ``-threshold``, or NEUTRAL otherwise."""
    return (
        F.when(score > threshold, "BULLISH")
        .when(score < -threshold, "BEARISH")
        .otherwise("NEUTRAL")
    )


def sentiment_confidence(articles: Column) -> Column:
    """Classify a signal's confidence as HIGH, MEDIUM or LOW based on its article count."""
    return (
        F.when(articles >= HIGH_CONFIDENCE_ARTICLES, "HIGH")
        .when(articles >= MEDIUM_CONFIDENCE_ARTICLES, "MEDIUM")
        .otherwise("LOW")
    )


def mover_type(change: Column) -> Column:
    """Classify a price change as GAINER, LOSER or FLAT (zero or null)."""
    return F.when(change > 0, "GAINER").when(change < 0, "LOSER").otherwise("FLAT")


def direction(change: Column) -> Column:
    """Classify a price change as UP, DOWN or FLAT (zero or null)."""
    return F.when(change > 0, "UP").when(change < 0, "DOWN").otherwise("FLAT")
