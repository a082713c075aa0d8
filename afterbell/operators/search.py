"""Process logged search requests using vector similarity or text matching.

Searches repeat heavily, so each distinct query is run once and its hits are joined back to its calls. Every
result has a ``call_id``, a 1-based ``position`` and an ``article_id``.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterbell.functions.models import DEFAULT_ENCODER, Encoder
from afterbell.functions.numbers import clamp
from afterbell.functions.text import words
from afterbell.functions.vectors import MODEL_DIMENSIONS, fingerprint, is_valid_vector
from afterbell.operators.cells import CellIndex, find_nearest_neighbours, search_cells
from afterbell.operators.corpus import IS_PROFILE, profile_vectors, usable_vectors
from afterbell.operators.dedup import top_n_per_key
from afterbell.operators.joins import broadcast_if_small, null_safe_join, restrict_to
from afterbell.operators.matchers import COSINE
from afterbell.operators.scans import MAX_HITS, scan_documents
from afterbell.operators.text_match import text_matches
from afterbell.operators.unions import union_all
from afterbell.session import checkpointed, run_concurrently

DEFAULT_HITS = 3

_DISPLAY_FIELDS = ("ticker", "title", "description", "sentiment", "published_utc")


def keyword_search(news: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the latest articles whose title or description contains the search text, ignoring case."""
    return _find_latest_matches(
        news, calls, ("title", "description"), _DISPLAY_FIELDS, wildcards=False
    )


def title_search(news: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the latest articles whose title matches the search text, ignoring case; ``%`` and ``_`` are wildcards."""
    return _find_latest_matches(
        news, calls, ("title",), ("ticker", "title", "sentiment"), wildcards=True
    )


def searchable_vectors(
    corpus: DataFrame, vectors: DataFrame, dimensions: int = MODEL_DIMENSIONS
) -> DataFrame:
    """Return the valid vectors whose document is in the corpus. If few vectors are stale, only ids are shuffled."""
    stale_ids = checkpointed(
        vectors.select("article_id").join(corpus, "article_id", "left_anti")
    )
    return usable_vectors(vectors, dimensions).join(
        broadcast_if_small(stale_ids), "article_id", "left_anti"
    )


def semantic_search(
    corpus: DataFrame,
    vectors: DataFrame,
    calls: DataFrame,
    dimensions: int = MODEL_DIMENSIONS,
) -> DataFrame:
    """Return the exact nearest neighbours of each valid query vector, with cosine similarity as ``score``."""
    requests = _build_vector_requests(calls, dimensions)
    candidates = searchable_vectors(corpus, vectors, dimensions)
    hits = scan_documents(_distinct_queries(requests, "embedding"), candidates, COSINE)
    return _join_hits_to_requests(requests, with_display_fields(hits, corpus))


def approximate_search(
    corpus: DataFrame,
    index: CellIndex,
    calls: DataFrame,
    dimensions: int = MODEL_DIMENSIONS,
) -> DataFrame:
    """Like ``semantic_search``, but probe only the index cells near each query."""
    requests = _build_vector_requests(calls, dimensions)
    hits = search_cells(index, _distinct_queries(requests, "embedding"))
    return _join_hits_to_requests(requests, with_display_fields(hits, corpus))


def text_search(
    index: DataFrame, calls: DataFrame, encoder: Encoder = DEFAULT_ENCODER
) -> DataFrame:
    """Return exact nearest neighbours for each search text containing a word. ``encoder`` must match the index."""
    vectors = index.select("article_id", "embedding")
    return search_by_text(
        calls, encoder, lambda queries: scan_documents(queries, vectors, COSINE)
    )


def search_by_text(
    calls: DataFrame, encoder: Encoder, search_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Embed each distinct search text containing a word, run ``search_fn`` and join the hits back to the calls."""
    requests = _build_text_requests(calls)
    queries = _distinct_queries(requests, "text").filter(
        F.array_size(words(F.col("text"))) > 0
    )
    return _join_hits_to_requests(requests, search_fn(encoder.embed(queries, "text")))


def search_with_fallback(
    corpus: DataFrame,
    news: DataFrame,
    vectors: DataFrame | None,
    calls: DataFrame,
    dimensions: int = MODEL_DIMENSIONS,
) -> DataFrame:
    """Run ``semantic_search``, falling back to ``keyword_search`` for invalid query vectors or missing ``vectors``."""
    if vectors is None:
        methods = {
            "keyword": lambda: keyword_search(news, calls).withColumn(
                "score", F.expr("double(NULL)")
            )
        }
    else:
        methods = {
            "semantic": lambda: semantic_search(corpus, vectors, calls, dimensions),
            "keyword": lambda: keyword_search(
                news, calls.filter(~is_valid_vector("query_vector", dimensions))
            ),
        }
    results = run_concurrently(calls.sparkSession, methods.values())
    combined = union_all(
        df.withColumn("method", F.lit(name)) for name, df in zip(methods, results)
    )
    return combined.select(
        "call_id", "position", "method", "article_id", "score", *_DISPLAY_FIELDS
    )


def company_theme_search(
    profiles: DataFrame, vectors: DataFrame, sentiment: DataFrame, calls: DataFrame
) -> DataFrame:
    """Return the companies whose profiles best match each query, with their latest price move and sentiment signal."""
    hits = semantic_search(profiles, vectors.filter(IS_PROFILE), calls)
    companies = hits.selectExpr(
        "call_id", "position", "ticker", "title AS name", "score"
    )
    market_data = sentiment.select(
        "ticker", "close", "daily_return_pct", "sentiment_signal"
    )
    return null_safe_join(companies, market_data, ["ticker"], "left")


def related_news(
    vectors: DataFrame, k: int = DEFAULT_HITS, dimensions: int = MODEL_DIMENSIONS
) -> DataFrame:
    """Return the approximate ``k`` nearest articles to each company profile, regardless of the articles' tickers."""
    if not 0 < k <= MAX_HITS:
        raise ValueError(f"k must be between 1 and {MAX_HITS}")
    articles = usable_vectors(vectors.filter(f"NOT {IS_PROFILE}"), dimensions)
    profiles = profile_vectors(vectors, dimensions)
    requests = checkpointed(
        profiles.withColumns({"query_id": fingerprint("embedding"), "k": F.lit(k)})
    )
    return _join_hits_to_requests(
        requests,
        find_nearest_neighbours(articles, _distinct_queries(requests, "embedding")),
        "ticker",
    )


def with_display_fields(
    hits: DataFrame, documents: DataFrame, fields: tuple[str, ...] = _DISPLAY_FIELDS
) -> DataFrame:
    """Add the display fields to each hit, fetching only the matched documents."""
    hits = checkpointed(hits)
    matched_documents = restrict_to(
        documents.select("article_id", *fields), hits, ["article_id"]
    )
    return null_safe_join(hits, matched_documents, ["article_id"])


def _find_latest_matches(
    news: DataFrame,
    calls: DataFrame,
    search_fields: tuple[str, ...],
    display_fields: tuple[str, ...],
    wildcards: bool,
) -> DataFrame:
    requests = _build_text_requests(calls)
    lowercase_fields = (
        f"lower(coalesce({field}, '')) AS {field}" for field in search_fields
    )
    news = checkpointed(news.select("article_id", "published_ts", *display_fields))
    documents = news.selectExpr("article_id", "published_ts", *lowercase_fields)
    matches = text_matches(
        _distinct_queries(requests, "text"), documents, search_fields, wildcards
    )
    hits = top_n_per_key(
        matches,
        ["query_id"],
        [F.desc_nulls_last("published_ts"), "article_id"],
        MAX_HITS,
    )
    return _join_hits_to_requests(
        requests, with_display_fields(hits.drop("published_ts"), news, display_fields)
    )


def _build_requests(calls: DataFrame, query_id: Column, query: Column) -> DataFrame:
    """Return the search calls, including duplicates, with their query id and requested number of hits."""
    k = clamp(F.col("max_results"), DEFAULT_HITS, 1, MAX_HITS)
    return calls.filter("tool = 'search_news'").select(
        "call_id", query_id.alias("query_id"), k.alias("k"), query
    )


def _build_text_requests(calls: DataFrame) -> DataFrame:
    text = F.expr("lower(coalesce(content, ''))")
    return _build_requests(calls, F.sha2(text, 256), text.alias("text"))


def _build_vector_requests(calls: DataFrame, dimensions: int) -> DataFrame:
    valid_calls = calls.filter(is_valid_vector("query_vector", dimensions))
    return _build_requests(
        valid_calls, fingerprint("query_vector"), F.expr("query_vector AS embedding")
    )


def _distinct_queries(requests: DataFrame, query_column: str) -> DataFrame:
    return requests.groupBy("query_id", query_column).agg(F.max("k").alias("k"))


def _join_hits_to_requests(
    requests: DataFrame, hits: DataFrame, request_key: str = "call_id"
) -> DataFrame:
    """Deduplicate the requests and join each one to the top ``k`` hits for its query."""
    deduplicated = requests.select(request_key, "query_id", "k").distinct()
    hit_columns = [
        column for column in hits.columns if column not in ("query_id", "position")
    ]
    return null_safe_join(
        deduplicated, hits, ["query_id"], where=F.expr("position <= k")
    ).select(request_key, "position", *hit_columns)
