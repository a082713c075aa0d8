"""Queries that answer logged research requests."""

from pyspark.sql import DataFrame, SparkSession

from afterbell.operators import research
from afterbell.operators.gold import sector_rankings, sentiment_summary, top_movers
from afterbell.plans.research import ResearchTables, answer_read_calls
from afterbell.queries.defaults import open_market
from afterbell.session import checkpointed
from afterbell.sources.lake import Lake


def price_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticker's latest price bar, market cap and sector for each price request."""
    market = open_market(spark, data_dir)
    return research.get_price_data(market.summary, market.calls)


def sentiment_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticker's signal, confidence and article counts for each sentiment request."""
    market = open_market(spark, data_dir)
    return research.get_sentiment(market.sentiment, market.calls)


def compare_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the tickers in each comparison request, in descending order of daily return."""
    market = open_market(spark, data_dir)
    return research.compare_tickers(market.summary, market.calls)


def top_movers_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gainers, smallest losers and biggest losers for each top movers request."""
    market = open_market(spark, data_dir)
    return research.get_top_movers(market.movers, market.calls)


def sector_rankings_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sector totals in descending order of market cap. All sector requests share this response."""
    market = open_market(spark, data_dir)
    rankings = checkpointed(market.sectors.drop("tickers"))
    return research.format_sector_answer(
        research.sector_view(rankings, market.registry, market.summary)
    )


def sector_rankings_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate active tickers by registry sector, as the fallback when no rankings are stored."""
    market = open_market(spark, data_dir)
    return research.sector_view(None, market.registry, market.summary)


def flag_price_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to ten of the largest price moves that meet each market-wide request's threshold."""
    market = open_market(spark, data_dir)
    return research.flag_price_moves(market.sentiment, market.calls)


def check_price_move(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price move for each single-ticker request and whether it meets the threshold."""
    market = open_market(spark, data_dir)
    return research.check_price_move(market.sentiment, market.calls)


def research_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write responses to all read requests from a consistent snapshot and return each call's outcome."""
    market = open_market(spark, data_dir)
    summary = checkpointed(market.summary)
    tables = ResearchTables(
        summary=summary,
        sentiment=sentiment_summary(summary),
        movers=top_movers(summary),
        sectors=research.sector_view(
            sector_rankings(summary, market.run), market.registry, summary
        ),
        news=market.news,
        corpus=market.corpus,
        vectors=market.vectors,
    )
    return answer_read_calls(Lake.scratch(spark), tables, market.calls)
