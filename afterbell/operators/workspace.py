"""Apply logged write calls to the watchlists, notes and reports of all users.

Inserts are idempotent because each row's id is derived from the call that created it. Rows also store the
``call_id``, which breaks ties between calls with the same timestamp. Rows without one sort before all calls.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterbell.functions.text import stable_uuid
from afterbell.operators.calls import WRITE_TOOLS, get_tool_calls, requested_ticker
from afterbell.operators.dedup import keep_latest
from afterbell.operators.joins import null_safe_join
from afterbell.operators.merge import insert_if_absent
from afterbell.operators.ranking import top_n_rows
from afterbell.operators.unions import union_with_table_name

# The watchlist used when a call specifies none, and the maximum stored text lengths, in code points.
DEFAULT_WATCHLIST = "My Watchlist"
MAX_NOTE_LENGTH = 500
MAX_REPORT_LENGTH = 1000


@dataclass(frozen=True)
class UserTable:
    """A user table's content and timestamp column names, and the preview length used in listings."""

    content: str
    written_at: str
    preview_length: int | None = None


USER_TABLES = {
    "watchlists": UserTable("watchlist", "added_at"),
    "research_notes": UserTable("note", "created_at"),
    "analysis_reports": UserTable("report_text", "generated_at", preview_length=200),
}


def rejected_calls(calls: DataFrame) -> DataFrame:
    """Return the write calls that cannot be applied because their ticker is null."""
    rejected = calls.filter(F.col("tool").isin(*WRITE_TOOLS) & F.col("ticker").isNull())
    return rejected.select("call_id", "user_email", "called_at", "tool").distinct()


def build_watchlist_entries(calls: DataFrame) -> DataFrame:
    """Build watchlist rows from the add calls. Unknown and already listed tickers are accepted."""
    watchlist = F.coalesce("watchlist_name", F.lit(DEFAULT_WATCHLIST)).alias(
        "watchlist"
    )
    return _build_rows_from_calls(
        calls, "add_to_watchlist", "added_at", watchlist, requested_ticker()
    )


def build_notes(
    calls: DataFrame, max_length: int | None = MAX_NOTE_LENGTH
) -> DataFrame:
    """Build note rows from the calls, truncating the text to ``max_length`` unless it is ``None``."""
    note = _truncate_content(max_length).alias("note")
    return _build_rows_from_calls(
        calls, "save_research_note", "created_at", requested_ticker(), note
    )


def build_reports(
    calls: DataFrame, model: str, max_length: int | None = MAX_REPORT_LENGTH
) -> DataFrame:
    """Build report rows, truncated like notes and tagged with each call's model, falling back to ``model``."""
    model_name = (
        F.coalesce("model", F.lit(model)) if "model" in calls.columns else F.lit(model)
    )
    report = _truncate_content(max_length).alias("report_text")
    agent_model = model_name.alias("agent_model")
    return _build_rows_from_calls(
        calls,
        "save_analysis_report",
        "generated_at",
        requested_ticker(),
        report,
        agent_model,
    )


def removal_calls(calls: DataFrame) -> DataFrame:
    """Return the ticker removal calls, with only the columns needed to apply them."""
    removals = calls.filter("tool = 'remove_from_watchlist' AND ticker IS NOT NULL")
    return removals.select(
        "call_id",
        "user_email",
        "called_at",
        "tool",
        requested_ticker(),
        "watchlist_name",
    )


def add_to_watchlist(watchlists: DataFrame, calls: DataFrame) -> DataFrame:
    """Return ``watchlists`` with the new entries from ``calls`` inserted."""
    return insert_if_absent(watchlists, build_watchlist_entries(calls), ["id"])


def remove_from_watchlist(
    watchlists: DataFrame, calls: DataFrame, ignore_case: bool = True
) -> DataFrame:
    """Drop entries matched by a later removal. A removal with no list name applies to all of the user's lists.

    Only the latest removal per user, ticker and list matters. Removals with and without a list name are joined
    separately, so each row matches at most one removal per join, however often it was added or removed.
    """
    normalize_name = F.lower if ignore_case else F.col
    removals = removal_calls(calls).select(
        "user_email",
        "ticker",
        F.coalesce(normalize_name("watchlist_name"), F.lit("")).alias("_list"),
        F.expr("called_at AS _removed_at"),
        F.expr("call_id AS _removed_by"),
    )
    latest_removals = keep_latest(
        removals, ["user_email", "ticker", "_list"], "_removed_at", "_removed_by"
    )
    removed_later = F.expr(
        "call_id IS NULL OR _removed_at > added_at OR _removed_at = added_at AND _removed_by > call_id"
    )
    df = _with_call_id(watchlists).withColumn("_list", normalize_name("watchlist"))
    df = null_safe_join(
        df,
        latest_removals.filter("_list = ''").drop("_list"),
        ["user_email", "ticker"],
        "left_anti",
        removed_later,
    )
    df = null_safe_join(
        df,
        latest_removals.filter("_list != ''"),
        ["user_email", "ticker", "_list"],
        "left_anti",
        removed_later,
    )
    return df.select(watchlists.columns)


def apply_watchlist_calls(
    watchlists: DataFrame, calls: DataFrame, ignore_case: bool = True
) -> DataFrame:
    """Apply all additions and removals, with the same result as replaying them in chronological order."""
    return remove_from_watchlist(
        add_to_watchlist(watchlists, calls), calls, ignore_case
    )


def save_research_note(
    notes: DataFrame, calls: DataFrame, max_length: int | None = MAX_NOTE_LENGTH
) -> DataFrame:
    """Return ``notes`` with the new notes from ``calls`` inserted."""
    return insert_if_absent(notes, build_notes(calls, max_length), ["id"])


def save_analysis_report(
    reports: DataFrame,
    calls: DataFrame,
    model: str,
    max_length: int | None = MAX_REPORT_LENGTH,
) -> DataFrame:
    """Return ``reports`` with the new reports from ``calls`` inserted."""
    return insert_if_absent(reports, build_reports(calls, model, max_length), ["id"])


def with_origin(df: DataFrame) -> DataFrame:
    """Replace a user table's ids with a leading ``origin`` column: ``call:<call_id>`` if set, otherwise ``id``."""
    origin = "coalesce('call:' || call_id, id) AS origin"
    return _with_call_id(df).selectExpr(origin, "* EXCEPT (id, call_id)")


def recent_writes(tables: Mapping[str, DataFrame], limit: int = 10) -> DataFrame:
    """Return the latest ``limit`` rows of each user table, across all users."""

    def get_latest_rows(df: DataFrame, table: UserTable) -> DataFrame:
        content = (
            F.substring(table.content, 1, table.preview_length)
            if table.preview_length
            else table.content
        )
        previews = df.select("id", "user_email", "ticker", content, table.written_at)
        previews = previews.toDF("id", "user_email", "ticker", "content", "written_at")
        return top_n_rows(previews, [F.desc("written_at"), "id"], limit)

    return union_with_table_name(
        {name: get_latest_rows(df, USER_TABLES[name]) for name, df in tables.items()}
    )


def write_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and last write timestamp of each user table."""
    summaries = {
        name: df.selectExpr(
            "count(*) AS row_count",
            f"max({USER_TABLES[name].written_at}) AS last_write",
        )
        for name, df in tables.items()
    }
    return union_with_table_name(summaries, "write_table")


def _build_rows_from_calls(
    calls: DataFrame, tool: str, timestamp_column: str, *columns: Column
) -> DataFrame:
    valid_calls = calls.filter("ticker IS NOT NULL")
    df = get_tool_calls(
        valid_calls,
        tool,
        "user_email",
        *columns,
        F.col("called_at").alias(timestamp_column),
    )
    return df.select(
        stable_uuid("'call'", "call_id").alias("id"), *df.columns[1:], "call_id"
    )


def _truncate_content(max_length: int | None) -> Column:
    content = F.expr("coalesce(content, '')")
    return content if max_length is None else F.substring(content, 1, max_length)


def _with_call_id(df: DataFrame) -> DataFrame:
    return (
        df if "call_id" in df.columns else df.selectExpr("*", "bigint(NULL) AS call_id")
    )
