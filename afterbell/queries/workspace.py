"""Queries for user watchlists, research notes and analysis reports."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterbell.operators import watchlists, workspace
from afterbell.operators.gold import with_sentiment_signal
from afterbell.operators.unions import union_with_table_name
from afterbell.operators.workspace import USER_TABLES, with_origin
from afterbell.plans.workspace import (
    apply_write_calls,
    capture_write_calls,
    record_rejected,
)
from afterbell.queries.defaults import DEFAULT_RUN, open_market
from afterbell.run import Run
from afterbell.session import run_concurrently
from afterbell.sources.inputs import Inputs
from afterbell.sources.lake import Lake

REPORT_MODEL = "desk-model-2"


def watchlist_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all logged watchlist additions and write the updated table."""
    return with_origin(
        _apply_tool_calls(
            spark,
            data_dir,
            "add_to_watchlist",
            "watchlists",
            workspace.add_to_watchlist,
        )
    )


def watchlist_remove(
    spark: SparkSession, data_dir: str, ignore_case: bool = True
) -> DataFrame:
    """Apply all logged watchlist removals and write the updated table."""
    remove = partial(workspace.remove_from_watchlist, ignore_case=ignore_case)
    return _apply_tool_calls(
        spark, data_dir, "remove_from_watchlist", "watchlists", remove
    )


def research_note_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add all logged notes to the notes table, truncated to 500 characters."""
    save = workspace.save_research_note
    return with_origin(
        _apply_tool_calls(spark, data_dir, "save_research_note", "research_notes", save)
    )


def analysis_report_save(
    spark: SparkSession, data_dir: str, model: str = REPORT_MODEL
) -> DataFrame:
    """Add all logged reports to the reports table, truncated to 1,000 characters and tagged with the model name."""
    save = partial(workspace.save_analysis_report, model=model)
    return with_origin(
        _apply_tool_calls(
            spark, data_dir, "save_analysis_report", "analysis_reports", save
        )
    )


def workspace_change_capture(
    spark: SparkSession,
    data_dir: str,
    model: str = REPORT_MODEL,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Apply all logged writes and return a change event for each row inserted into or deleted from a user table."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    lake.adopt(inputs, *USER_TABLES)
    capture_write_calls(lake, inputs.read("tool_calls"), model, run)
    return lake.read("workspace_events").drop("captured_at")


def workspace_writes(
    spark: SparkSession, data_dir: str, model: str = REPORT_MODEL
) -> DataFrame:
    """Apply all logged writes in call order and return the union of the three user tables."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    lake.adopt(inputs, *USER_TABLES)
    apply_write_calls(lake, inputs.read("tool_calls"), model)
    return union_with_table_name(
        {
            name: with_origin(lake.read(name)).selectExpr(
                "origin",
                "user_email",
                "ticker",
                f"{table.content} AS content",
                f"{table.written_at} AS written_at",
            )
            for name, table in USER_TABLES.items()
        }
    )


def rejected_write_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged write calls that are rejected for a missing ticker."""
    return workspace.rejected_calls(Inputs(spark, data_dir).read("tool_calls"))


def watchlist_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's deduplicated watchlist entries, numbered in ticker and watchlist order."""
    return watchlists.watchlist_view(Inputs(spark, data_dir).read("watchlists"))


def watchlist_move_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's watchlist tickers that moved at least 2% on their latest trading day."""
    market = open_market(spark, data_dir)
    return watchlists.move_alerts(
        market.read("watchlists"), with_sentiment_signal(market.summary)
    )


def watchlist_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the latest performance and sentiment of each watchlist."""
    market = open_market(spark, data_dir)
    return watchlists.watchlist_digest(market.read("watchlists"), market.sentiment)


def recent_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent rows of each user table, with report text shown as a preview."""
    return workspace.recent_writes(Inputs(spark, data_dir).read_all(*USER_TABLES))


def write_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and last write time of each user table."""
    return workspace.write_summary(Inputs(spark, data_dir).read_all(*USER_TABLES))


def _apply_tool_calls(
    spark: SparkSession,
    data_dir: str,
    tool: str,
    name: str,
    change: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Apply one tool's calls to a user table, write the result and record any rejected calls."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    calls = inputs.read("tool_calls").filter(F.col("tool") == tool)
    write_table = partial(lake.table(name).replace, change(inputs.read(name), calls))
    run_concurrently(spark, [write_table, partial(record_rejected, lake, calls)])
    return lake.read(name)
