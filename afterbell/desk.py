"""Interactive API for calling the research tools on a refreshed lake from a notebook or an assistant."""

import secrets
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from afterbell.functions.models import Encoder
from afterbell.operators import research, search
from afterbell.operators.gold import market_summary
from afterbell.operators.unions import union_all
from afterbell.operators.watchlists import watchlist_view
from afterbell.operators.workspace import apply_watchlist_calls
from afterbell.plans.models import current_encoder
from afterbell.plans.research import stored_sector_view
from afterbell.plans.search import search_lake
from afterbell.run import Run
from afterbell.schemas import INPUT_SCHEMAS
from afterbell.sources.inbox import post_call, read_posted_calls
from afterbell.sources.lake import Lake


@dataclass(frozen=True)
class Desk:
    """Per-user client for a lake. Calls use the same operators as logged tool calls.

    ``encoder`` is required only if the index was not built with the lake's own encoder. Writes are queued in the
    lake's inbox for ``apply-calls``, so any number of clients can write concurrently.
    """

    lake: Lake
    user_email: str
    encoder: Encoder | None = None

    def get_price_data(self, ticker: str) -> DataFrame:
        """Return the ticker's latest bar, market cap and sector, or no rows if the ticker is unknown."""
        summary_df = self._rows_of("ticker_daily_summary", [ticker])
        return _filter_found(
            research.get_price_data(
                summary_df, self._call("get_price_data", ticker=ticker)
            )
        )

    def get_sentiment(self, ticker: str) -> DataFrame:
        """Return the ticker's signal, confidence and article counts, or no rows if the ticker is unknown."""
        sentiment_df = self._rows_of("sentiment_summary", [ticker])
        return _filter_found(
            research.get_sentiment(
                sentiment_df, self._call("get_sentiment", ticker=ticker)
            )
        )

    def compare_tickers(self, tickers: Sequence[str]) -> DataFrame:
        """Compare the given tickers, highest return first. Unknown tickers are omitted."""
        summary_df = self._rows_of("ticker_daily_summary", tickers)
        return _sort_by_position(
            research.compare_tickers(
                summary_df, self._call("compare_tickers", tickers=list(tickers))
            )
        )

    def get_top_movers(self, limit: int | None = None) -> DataFrame:
        """Return the tickers with the largest gains, the smallest losses and the largest losses."""
        result_df = research.get_top_movers(
            self.lake.read("top_movers"),
            self._call("get_top_movers", max_results=limit),
        )
        return _sort_by_position(result_df, "list_name")

    def get_sector_rankings(self) -> DataFrame:
        """Return the stored sector rankings, falling back to totals computed over the lake's registry."""
        return stored_sector_view(self.lake, self.lake.read("ticker_config"))

    def flag_price_moves(
        self, ticker: str | None = None, threshold_pct: float | str | None = None
    ) -> DataFrame:
        """Check if a ticker's latest move reaches the threshold. Without a ticker, list the largest moves that do."""
        call_df = self._call(
            "flag_price_moves", ticker=ticker, threshold_pct=str(threshold_pct)
        )
        if ticker:
            return research.check_price_move(
                self._rows_of("sentiment_summary", [ticker]), call_df
            ).drop("call_id")
        return _sort_by_position(
            research.flag_price_moves(self.lake.read("sentiment_summary"), call_df)
        )

    def search_news(self, query: str, num_results: int | None = None) -> DataFrame:
        """Return the index entries most similar to the query, falling back to keyword search if there is no index."""
        call_df = self._call("search_news", content=query, max_results=num_results)
        if not self.lake.table("search_index").exists():
            return _sort_by_position(
                search.keyword_search(self.lake.read("news_articles"), call_df)
            )
        return _sort_by_position(
            search_lake(self.lake, call_df, self.encoder or current_encoder(self.lake))
        )

    def market_summary(self) -> DataFrame:
        """List the latest close and return for every ticker, highest return first."""
        return _sort_by_position(market_summary(self.lake.read("ticker_daily_summary")))

    def watchlist(self) -> DataFrame:
        """Return the user's deduplicated watchlist entries, including changes still pending in the inbox."""
        removals = self.lake.table("watchlist_removals")
        user_filter = F.col("user_email") == self.user_email
        calls_df = union_all(
            [
                read_posted_calls(self.lake),
                *([removals.read()] if removals.exists() else []),
            ]
        )
        entries_df = apply_watchlist_calls(
            self.lake.read("watchlists").where(user_filter), calls_df.where(user_filter)
        )
        return _sort_by_position(watchlist_view(entries_df, self.user_email))

    def add_to_watchlist(self, ticker: str, watchlist_name: str | None = None) -> None:
        """Add a ticker to a watchlist (``My Watchlist`` by default)."""
        self._post("add_to_watchlist", ticker=ticker, watchlist_name=watchlist_name)

    def remove_from_watchlist(
        self, ticker: str, watchlist_name: str | None = None
    ) -> None:
        """Remove a ticker from a watchlist (all of the user's watchlists by default)."""
        self._post(
            "remove_from_watchlist", ticker=ticker, watchlist_name=watchlist_name
        )

    def save_research_note(self, ticker: str, note: str) -> None:
        """Save a short research note on a ticker."""
        self._post("save_research_note", ticker=ticker, content=note)

    def save_analysis_report(self, ticker: str, report_text: str, model: str) -> None:
        """Save a report on a ticker, labelled with the model that generated it."""
        self._post(
            "save_analysis_report", ticker=ticker, content=report_text, model=model
        )

    def _rows_of(self, table_name: str, tickers: Sequence[str]) -> DataFrame:
        # Filter explicitly for predicate pushdown to the Parquet scan; the join with the call would not trigger it.
        return self.lake.read(table_name).where(
            F.col("ticker").isin([F.upper(F.lit(ticker)) for ticker in tickers])
        )

    def _request(self, tool: str, arguments: dict[str, object]) -> dict[str, object]:
        call_metadata = {
            "call_id": secrets.randbits(63),
            "user_email": self.user_email,
            "called_at": Run.now().time,
        }
        return {**call_metadata, "tool": tool, **arguments}

    def _call(self, tool: str, **arguments: object) -> DataFrame:
        schema = to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS["tool_calls"]))
        return self.lake.spark.createDataFrame(
            pa.Table.from_pylist([self._request(tool, arguments)], schema)
        )

    def _post(self, tool: str, **arguments: object) -> None:
        post_call(self.lake, self._request(tool, arguments))


def _filter_found(result_df: DataFrame) -> DataFrame:
    return result_df.where("found").drop("call_id", "found")


def _sort_by_position(result_df: DataFrame, *group_cols: str) -> DataFrame:
    return result_df.drop("call_id").orderBy(*group_cols, "position")
