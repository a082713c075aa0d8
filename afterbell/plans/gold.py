"""Rebuild the gold-layer market tables."""

from pyspark.sql import DataFrame

from afterbell.operators.audits import count_table_rows
from afterbell.operators.gold import (
    sector_rankings,
    sentiment_summary,
    ticker_daily_summary,
    top_movers,
)
from afterbell.operators.history import (
    build_daily_ticker_metrics,
    ticker_summary_history,
)
from afterbell.plans.reports import store_report
from afterbell.run import Run
from afterbell.session import run_concurrently
from afterbell.sources.lake import Lake

GOLD_TABLES = (
    "ticker_daily_summary",
    "sector_rankings",
    "sentiment_summary",
    "top_movers",
)


def rebuild_gold(
    lake: Lake,
    prices: DataFrame,
    companies: DataFrame,
    news: DataFrame,
    registry: DataFrame,
    run: Run,
) -> DataFrame:
    """Overwrite the four gold tables and return their row counts.

    The ticker summary is materialized once and the other tables are derived from it, so all four are consistent.
    """
    lake.table("ticker_daily_summary").replace(
        ticker_daily_summary(prices, companies, news, registry, run)
    )
    summary = lake.read("ticker_daily_summary")
    run_concurrently(
        lake.spark,
        [
            lambda: lake.table("top_movers").replace(top_movers(summary)),
            lambda: lake.table("sector_rankings").replace(
                sector_rankings(summary, run)
            ),
            lambda: lake.table("sentiment_summary").replace(sentiment_summary(summary)),
        ],
    )
    return store_report(
        lake, "gold_sizes", count_table_rows(lake.read_all(*GOLD_TABLES))
    )


def backfill_history(
    lake: Lake, prices: DataFrame, raw_companies: DataFrame, news: DataFrame
) -> None:
    """Recompute and overwrite the daily history of the ticker summary."""
    history = ticker_summary_history(
        build_daily_ticker_metrics(prices, raw_companies, news)
    )
    lake.table("ticker_summary_history").replace(history, rebalance=True)
