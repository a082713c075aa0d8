"""Helpers for the request log. Each row is one tool call, and the log may contain duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

READ_TOOLS = (
    "get_price_data",
    "get_sentiment",
    "compare_tickers",
    "get_top_movers",
    "get_sector_rankings",
    "flag_price_moves",
    "search_news",
)
WRITE_TOOLS = (
    "add_to_watchlist",
    "remove_from_watchlist",
    "save_research_note",
    "save_analysis_report",
)


def get_tool_calls(calls: DataFrame, tool: str, *arguments: Column | str) -> DataFrame:
    """Return the deduplicated calls to a tool, with ``call_id`` and the given argument columns."""
    return calls.filter(F.col("tool") == tool).select("call_id", *arguments).distinct()


def requested_ticker() -> Column:
    """Return the ticker argument uppercased to match the tables, with no other normalization."""
    return F.upper("ticker").alias("ticker")
