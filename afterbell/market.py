"""Silver, gold and search tables computed directly from the inputs, without persisting them."""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame

from afterbell.operators.corpus import search_corpus
from afterbell.operators.gold import (
    sector_rankings,
    sentiment_summary,
    ticker_daily_summary,
    top_movers,
)
from afterbell.operators.silver import clean_companies, clean_news, clean_prices
from afterbell.run import Run
from afterbell.schemas import RAW_KEYS
from afterbell.sources.inputs import Inputs


@dataclass(frozen=True)
class Market:
    """All tables derived from a directory of input tables, as DataFrames built lazily on first access."""

    inputs: Inputs
    run: Run
    cutoff: Run | None = None

    def before(self, cutoff: Run) -> "Market":
        """Return a point-in-time view that excludes raw rows ingested at or after ``cutoff``."""
        return replace(self, cutoff=cutoff)

    def read(self, table: str) -> DataFrame:
        """Read an input table, applying the ingestion cutoff, if any, to raw tables."""
        df = self.inputs.read(table)
        return (
            df.filter(df.ingested_at < self.cutoff.timestamp)
            if self.cutoff and table in RAW_KEYS
            else df
        )

    @cached_property
    def raw(self) -> dict[str, DataFrame]:
        """The three raw tables, keyed by name."""
        return {table: self.read(table) for table in RAW_KEYS}

    @cached_property
    def registry(self) -> DataFrame:
        """The ticker registry."""
        return self.read("ticker_config")

    @cached_property
    def calls(self) -> DataFrame:
        """The tool call log."""
        return self.read("tool_calls")

    @cached_property
    def vectors(self) -> DataFrame:
        """The search document embeddings, produced by an external model."""
        return self.read("article_vectors")

    @cached_property
    def companies(self) -> DataFrame:
        """The cleaned company profiles."""
        return clean_companies(self.read("raw_companies"), self.run)

    @cached_property
    def prices(self) -> DataFrame:
        """The cleaned price bars."""
        return clean_prices(self.read("raw_price_snapshots"), self.run)

    @cached_property
    def news(self) -> DataFrame:
        """The cleaned news articles."""
        return clean_news(self.read("raw_news_articles"), self.run)

    @cached_property
    def corpus(self) -> DataFrame:
        """The search documents."""
        return search_corpus(self.news, self.companies, self.run)

    @cached_property
    def summary(self) -> DataFrame:
        """The latest daily summary for each ticker."""
        return ticker_daily_summary(
            self.prices, self.companies, self.news, self.registry, self.run
        )

    @cached_property
    def sentiment(self) -> DataFrame:
        """The sentiment signal for each ticker."""
        return sentiment_summary(self.summary)

    @cached_property
    def movers(self) -> DataFrame:
        """All tickers ranked by return."""
        return top_movers(self.summary)

    @cached_property
    def sectors(self) -> DataFrame:
        """The sector rankings."""
        return sector_rankings(self.summary, self.run)
