"""Batch-process logged research requests against the market tables."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterbell.functions.numbers import clamp, parse_double
from afterbell.functions.signals import NOTABLE_MOVE_PCT, direction
from afterbell.operators.calls import (
    READ_TOOLS,
    WRITE_TOOLS,
    get_tool_calls,
    requested_ticker,
)
from afterbell.operators.dedup import with_row_number, top_n_per_key
from afterbell.operators.gold import sort_sectors, sector_rankings_live
from afterbell.operators.joins import broadcast_if_small, null_safe_join
from afterbell.operators.ranking import top_n_rows
from afterbell.operators.unions import union_all
from afterbell.session import checkpointed

# Default and maximum size of a movers list, and the maximum number of moves that a market scan returns.
DEFAULT_MOVERS = 5
MAX_MOVERS = 25
MAX_FLAGGED_MOVES = 10

_PRICE_FIELDS = (
    "name",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "daily_return_pct",
    "price_range",
    "is_up_day",
    "market_cap_billions",
    "sector",
)
_COMPARISON_FIELDS = (
    "name",
    "close",
    "daily_return_pct",
    "market_cap_billions",
    "avg_sentiment_score",
    "news_count",
    "is_up_day",
)
_MOVER_FIELDS = (
    "return_rank",
    "ticker",
    "name",
    "close",
    "daily_return_pct",
    "mover_type",
    "avg_sentiment_score",
)
_SECTOR_FIELDS = (
    "sector",
    "ticker_count",
    "total_market_cap_billions",
    "avg_daily_return_pct",
    "avg_sentiment_score",
    "total_news_count",
)


def get_price_data(summary: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the ticker's latest bar, market cap and sector for each price request, with a ``found`` flag."""
    return _lookup_by_ticker(
        summary.select("ticker", *_PRICE_FIELDS), calls, "get_price_data"
    )


def get_sentiment(sentiment: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the ticker's sentiment row for each sentiment request, with a ``found`` flag."""
    return _lookup_by_ticker(sentiment.drop("processed_at"), calls, "get_sentiment")


def compare_tickers(summary: DataFrame, calls: DataFrame) -> DataFrame:
    """Rank the distinct known tickers in each comparison request by descending daily return."""
    exploded = calls.withColumn("ticker", F.explode("tickers")).filter("ticker != ''")
    requests = get_tool_calls(exploded, "compare_tickers", requested_ticker())
    joined = null_safe_join(
        requests, summary.select("ticker", *_COMPARISON_FIELDS), ["ticker"]
    )
    ranked = with_row_number(
        joined, ["call_id"], [F.desc_nulls_last("daily_return_pct"), "ticker"]
    )
    return ranked.select("call_id", "position", "ticker", *_COMPARISON_FIELDS)


def get_top_movers(movers: DataFrame, calls: DataFrame) -> DataFrame:
    """Return ``gainers`` and ``losers`` in rank order, and ``worst_losers`` in reverse, for each movers request."""
    list_names = "CASE mover_type WHEN 'GAINER' THEN array('gainers') WHEN 'LOSER' THEN array('losers', 'worst_losers') END"
    exploded = movers.selectExpr(f"explode({list_names}) AS list_name", *_MOVER_FIELDS)
    order_by = [
        F.expr("if(list_name = 'worst_losers', -return_rank, return_rank)"),
        "ticker",
    ]
    top_movers = top_n_per_key(exploded, ["list_name"], order_by, MAX_MOVERS)
    limit = clamp(F.col("max_results"), DEFAULT_MOVERS, 1, MAX_MOVERS)
    positions = _explode_positions(
        get_tool_calls(calls, "get_top_movers", "max_results"), limit
    )
    results = positions.join(F.broadcast(top_movers), "position")
    return results.select("call_id", "list_name", "position", *_MOVER_FIELDS)


def sector_view(
    rankings: DataFrame | None, registry: DataFrame, summary: DataFrame
) -> DataFrame:
    """Return the stored sector rankings in rank order or, if missing or empty, live totals without the tickers."""
    if rankings is None or rankings.isEmpty():
        return sector_rankings_live(registry, summary)
    return sort_sectors(rankings.drop("processed_at"))


def format_sector_answer(sectors: DataFrame) -> DataFrame:
    """Select the ``sector_view`` columns included in the response to a sector request."""
    return sectors.select("position", *_SECTOR_FIELDS)


def get_sector_rankings(sectors: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the totals of every sector in a ``sector_view`` for each sector request."""
    sectors = checkpointed(format_sector_answer(sectors))
    positions = _explode_positions(
        get_tool_calls(calls, "get_sector_rankings"), F.lit(max(sectors.count(), 1))
    )
    return null_safe_join(positions, broadcast_if_small(sectors), ["position"])


def flag_price_moves(sentiment: DataFrame, calls: DataFrame) -> DataFrame:
    """For each price move request without a ticker, return the largest moves that meet its threshold.

    For any threshold, the result is a prefix of the same market-wide list of largest moves.
    """
    abs_return = F.abs("daily_return_pct")
    moves = _select_price_moves(sentiment.filter("daily_return_pct IS NOT NULL"))
    top_moves = top_n_rows(moves, [abs_return.desc(), "ticker"], MAX_FLAGGED_MOVES)
    requests = get_tool_calls(
        calls.filter("coalesce(ticker, '') = ''"), "flag_price_moves", _threshold()
    )
    results = _explode_positions(requests, F.lit(MAX_FLAGGED_MOVES)).join(
        F.broadcast(top_moves), "position"
    )
    return results.filter(abs_return >= F.col("threshold")).select(
        "call_id", "position", "threshold", *moves.columns
    )


def check_price_move(sentiment: DataFrame, calls: DataFrame) -> DataFrame:
    """For each price move request with a known ticker, return its latest move and whether it meets the threshold."""
    requests = get_tool_calls(
        calls.filter("ticker != ''"),
        "flag_price_moves",
        _threshold(),
        requested_ticker(),
    )
    results = null_safe_join(requests, _select_price_moves(sentiment), ["ticker"])
    return results.selectExpr("*", "abs(daily_return_pct) >= threshold AS flagged")


def request_outcomes(calls: DataFrame, results: Iterable[DataFrame]) -> DataFrame:
    """Return the result row count and outcome (OK, NO_DATA or UNKNOWN_TOOL) of each non-write call."""
    row_counts = (
        union_all(df.select("call_id") for df in results).groupBy("call_id").count()
    )
    requests = (
        calls.filter(~F.col("tool").isin(*WRITE_TOOLS))
        .select("call_id", "tool")
        .distinct()
    )
    outcome = (
        F.when(~F.col("tool").isin(*READ_TOOLS), "UNKNOWN_TOOL")
        .when(F.col("count").isNull(), "NO_DATA")
        .otherwise("OK")
    )
    return requests.join(row_counts, "call_id", "left").select(
        "call_id",
        "tool",
        outcome.alias("outcome"),
        F.coalesce("count", F.lit(0)).alias("result_rows"),
    )


def _lookup_by_ticker(table: DataFrame, calls: DataFrame, tool: str) -> DataFrame:
    requests = get_tool_calls(calls, tool, requested_ticker())
    results = null_safe_join(
        requests, table.selectExpr("true AS found", "*"), ["ticker"], "left"
    )
    return results.withColumn("found", F.expr("found IS NOT NULL"))


def _explode_positions(requests: DataFrame, limit: Column) -> DataFrame:
    """Explode each request into one row per result ``position``, from 1 to ``limit``."""
    return requests.withColumn("position", F.explode(F.sequence(F.lit(1), limit)))


def _threshold() -> Column:
    return F.coalesce(
        F.abs(parse_double(F.col("threshold_pct"))), F.lit(NOTABLE_MOVE_PCT)
    ).alias("threshold")


def _select_price_moves(sentiment: DataFrame) -> DataFrame:
    return sentiment.select(
        "ticker",
        "name",
        "close",
        F.expr("coalesce(daily_return_pct, 0D) AS daily_return_pct"),
        direction(F.col("daily_return_pct")).alias("direction"),
        "sentiment_signal",
    )
