"""Process a batch of logged read requests against a single snapshot of the tables."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from afterbell.functions.models import DEFAULT_ENCODER, Encoder
from afterbell.operators import research
from afterbell.operators.calls import READ_TOOLS
from afterbell.operators.search import search_with_fallback
from afterbell.operators.unions import union_all
from afterbell.plans.reports import store_report
from afterbell.plans.search import search_lake
from afterbell.session import run_concurrently
from afterbell.sources.lake import Lake
from afterbell.sources.tables import Table


@dataclass(frozen=True)
class ResearchTables:
    """Source tables for the read tools. ``sectors`` is the output of ``sector_view``.

    Searches use ``vectors`` from an external model if set, falling back to ``search_by_text``, then keyword search.
    """

    summary: DataFrame
    sentiment: DataFrame
    movers: DataFrame
    sectors: DataFrame
    news: DataFrame
    corpus: DataFrame
    vectors: DataFrame | None
    search_by_text: Callable[[DataFrame], DataFrame] | None = None

    @classmethod
    def stored(
        cls,
        lake: Lake,
        registry: DataFrame,
        vectors: DataFrame | None = None,
        encoder: Encoder = DEFAULT_ENCODER,
    ) -> "ResearchTables":
        """Load a snapshot of a refreshed lake's tables. Later writes do not affect the snapshot."""
        return cls(
            summary=lake.read("ticker_daily_summary"),
            sentiment=lake.read("sentiment_summary"),
            movers=lake.read("top_movers"),
            sectors=stored_sector_view(lake, registry),
            news=lake.read("news_articles"),
            corpus=lake.read("news_for_search"),
            vectors=vectors,
            search_by_text=(
                partial(search_lake, lake, encoder=encoder)
                if lake.table("search_index").exists()
                else None
            ),
        )

    def answer(self, tool: str, calls: DataFrame) -> DataFrame:
        """Return the results of all calls to one read tool, keyed by ``call_id``."""
        match tool:
            case "get_price_data":
                return research.get_price_data(self.summary, calls).filter("found")
            case "get_sentiment":
                return research.get_sentiment(self.sentiment, calls).filter("found")
            case "compare_tickers":
                return research.compare_tickers(self.summary, calls)
            case "get_top_movers":
                return research.get_top_movers(self.movers, calls).filter(
                    "list_name IN ('gainers', 'losers')"
                )
            case "get_sector_rankings":
                return research.get_sector_rankings(self.sectors, calls)
            case "flag_price_moves":
                market_wide = research.flag_price_moves(self.sentiment, calls)
                return union_all(
                    [market_wide, research.check_price_move(self.sentiment, calls)]
                )
            case "search_news" if self.vectors is None and self.search_by_text:
                return self.search_by_text(calls)
            case "search_news":
                return search_with_fallback(self.corpus, self.news, self.vectors, calls)
        raise ValueError(f"{tool} is not one of the read tools {READ_TOOLS}")


def stored_sector_view(lake: Lake, registry: DataFrame) -> DataFrame:
    """Return the stored sector rankings, falling back to totals computed over the registry's active tickers."""
    rankings = (
        lake.read("sector_rankings") if lake.table("sector_rankings").exists() else None
    )
    return research.sector_view(rankings, registry, lake.read("ticker_daily_summary"))


def answer_table(lake: Lake, tool: str) -> Table:
    """Return the table that stores a tool's results."""
    return Table(lake.spark, lake.path("answers", tool))


def answer_read_calls(
    lake: Lake, tables: ResearchTables, calls: DataFrame
) -> DataFrame:
    """Write the results of all seven read tools, keyed by ``call_id``, and return each call's outcome."""

    def write_results(tool: str) -> DataFrame:
        table = answer_table(lake, tool)
        table.replace(tables.answer(tool, calls))
        return table.read()

    results = run_concurrently(
        lake.spark, [partial(write_results, tool) for tool in READ_TOOLS]
    )
    return store_report(
        lake, "request_outcomes", research.request_outcomes(calls, results)
    )
