"""Queries that build the search corpus and its indexes, and run logged search requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterbell.functions.models import DEFAULT_ENCODER, Encoder
from afterbell.operators import search
from afterbell.operators.cells import build_approximate_index, build_kmeans_index
from afterbell.operators.corpus import (
    build_company_documents,
    build_index_entries,
    index_drift,
    sync_actions,
    usable_vectors,
)
from afterbell.plans.search import (
    load_cell_index,
    refresh_approximate_index,
    refresh_index,
    search_lake,
    store_cell_index,
)
from afterbell.queries.defaults import PREVIOUS_RUN, DEFAULT_RUN, open_market
from afterbell.run import Run
from afterbell.sources.inputs import Inputs
from afterbell.sources.lake import Lake


def search_corpus(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Combine silver articles and company profiles into one table of search documents."""
    return open_market(spark, data_dir, run).corpus.drop("ingested_at", "processed_at")


def search_index_build(
    spark: SparkSession, data_dir: str, encoder: Encoder = DEFAULT_ENCODER
) -> DataFrame:
    """Write the corpus and a search index containing an embedding of each document's full text."""
    lake = Lake.scratch(spark)
    refresh_index(lake, open_market(spark, data_dir).corpus, encoder)
    return lake.read("search_index").select(
        "article_id", "ticker", "search_text", "embedding"
    )


def search_index_sync(
    spark: SparkSession, data_dir: str, since: Run = PREVIOUS_RUN
) -> DataFrame:
    """Sync an earlier run's index with the current corpus and return the sync action for each entry."""
    market = open_market(spark, data_dir)
    lake = Lake.scratch(spark)
    refresh_index(lake, market.before(since).corpus)
    previous_index = lake.read("search_index")
    refresh_index(lake, market.corpus)
    actions = sync_actions(previous_index, lake.read("search_index"))
    return actions.select(
        "article_id", "sync_action", "ticker", "sentiment", "search_text"
    )


def search_index_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find externally generated embeddings that are missing, stale or invalid for the current corpus."""
    market = open_market(spark, data_dir)
    return index_drift(market.corpus, market.vectors)


def keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each search, return the latest articles whose title or description contains the query text."""
    market = open_market(spark, data_dir)
    return search.keyword_search(market.news, market.calls)


def title_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each search, return the latest articles whose title matches the query text as a wildcard pattern."""
    market = open_market(spark, data_dir)
    return search.title_search(market.news, market.calls)


def semantic_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an exact nearest-neighbor search over articles and profiles for each request with a query vector."""
    market = open_market(spark, data_dir)
    return search.semantic_search(market.corpus, market.vectors, market.calls)


def search_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a vector search for each request, falling back to keyword search if it has no valid query vector."""
    market = open_market(spark, data_dir)
    vectors = market.vectors if market.inputs.has("article_vectors") else None
    results = search.search_with_fallback(
        market.corpus, market.news, vectors, market.calls
    )
    return results.drop("description", "published_utc")


def text_search(
    spark: SparkSession, data_dir: str, encoder: Encoder = DEFAULT_ENCODER
) -> DataFrame:
    """Run each search by embedding its query text with the same encoder as the documents."""
    market = open_market(spark, data_dir)
    return search.text_search(
        build_index_entries(market.corpus, encoder), market.calls, encoder
    )


def synced_index_search(
    spark: SparkSession,
    data_dir: str,
    encoder: Encoder = DEFAULT_ENCODER,
    since: Run = PREVIOUS_RUN,
) -> DataFrame:
    """Refresh an earlier run's approximate index, then search it with each request's query text."""
    market = open_market(spark, data_dir)
    lake = Lake.scratch(spark)
    for snapshot in (market.before(since), market):
        refresh_index(lake, snapshot.corpus, encoder)
        refresh_approximate_index(lake, encoder)
    indexed_count = F.lit(lake.read("search_index").count()).cast("bigint")
    return search_lake(lake, market.calls, encoder).withColumn(
        "indexed_documents", indexed_count
    )


def company_theme_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each search, return the companies whose profiles match best, with their latest price move and signal."""
    market = open_market(spark, data_dir)
    profiles = build_company_documents(market.companies, market.run)
    return search.company_theme_search(
        profiles, market.vectors, market.sentiment, market.calls
    )


def semantic_search_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an approximate nearest-neighbor index and search it by probing a few cells near each query vector."""
    market = open_market(spark, data_dir)
    lake = Lake.scratch(spark)
    vectors = search.searchable_vectors(
        market.corpus, market.inputs.read_spread("article_vectors")
    )
    store_cell_index(lake, build_approximate_index(vectors))
    results = search.approximate_search(
        market.corpus, load_cell_index(lake), market.calls
    )
    return results.select(
        "call_id", "position", "article_id", "score", "ticker", "title"
    )


def company_related_news_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top three articles for each company profile using approximate nearest-neighbor search."""
    return search.related_news(Inputs(spark, data_dir).read_spread("article_vectors"))


def vector_index_cells(
    spark: SparkSession, data_dir: str, cells: int = 32
) -> DataFrame:
    """Cluster valid vectors with k-means until convergence and write the resulting index.

    Return each vector's cell and its distance to that cell's centroid.
    """
    lake = Lake.scratch(spark)
    vectors = usable_vectors(Inputs(spark, data_dir).read_spread("article_vectors"))
    store_cell_index(lake, build_kmeans_index(vectors, cells))
    return lake.read("cell_vectors").select("article_id", "cell_id", "distance")
