"""Build the search corpus of articles and company profiles, and maintain its embedding index."""

from datetime import UTC, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterbell.functions.models import DEFAULT_ENCODER, Encoder
from afterbell.functions.text import FIELD_SEPARATOR, row_hash
from afterbell.functions.vectors import MODEL_DIMENSIONS, is_valid_vector
from afterbell.operators.joins import null_safe_join
from afterbell.run import Run
from afterbell.sources.tables import KeyedTable

PROFILE_PREFIX = "company_"
IS_PROFILE = f"startswith(article_id, '{PROFILE_PREFIX}')"

_DOCUMENT_COLUMNS = (
    "article_id",
    "ticker",
    "title",
    "description",
    f"concat_ws('{FIELD_SEPARATOR}', ticker, title, coalesce(description, '')) AS search_text",
    "publisher_name",
    "sentiment",
    "published_utc",
    "published_ts",
    "article_age_days",
    "has_sentiment",
    "ingested_at",
    "processed_at",
)


def build_news_documents(news: DataFrame) -> DataFrame:
    """Build one search document per cleaned article."""
    return news.selectExpr(*_DOCUMENT_COLUMNS)


def build_company_documents(companies: DataFrame, run: Run) -> DataFrame:
    """Build one search document per company with a description, as a neutral article published on the run date."""
    profiles = companies.filter("description IS NOT NULL").withColumns(
        {
            "article_id": F.concat(F.lit(PROFILE_PREFIX), "ticker"),
            "title": F.col("name"),
            "publisher_name": F.lit("Company Profile"),
            "sentiment": F.lit("neutral"),
            "published_utc": F.lit(run.day.isoformat()),
            "published_ts": F.lit(datetime.combine(run.day, time(), UTC)),
            "article_age_days": F.lit(0),
            "has_sentiment": F.lit(False),
        }
    )
    return profiles.selectExpr(*_DOCUMENT_COLUMNS)


def search_corpus(news: DataFrame, companies: DataFrame, run: Run) -> DataFrame:
    """Union the search documents for all cleaned articles and company profiles."""
    return build_news_documents(news).unionByName(
        build_company_documents(companies, run)
    )


def usable_vectors(vectors: DataFrame, dimensions: int = MODEL_DIMENSIONS) -> DataFrame:
    """Return the ``article_id`` and ``embedding`` of the vectors that are valid for search."""
    return vectors.select("article_id", "embedding").filter(
        is_valid_vector("embedding", dimensions)
    )


def profile_vectors(
    vectors: DataFrame, dimensions: int = MODEL_DIMENSIONS
) -> DataFrame:
    """Return the ``ticker`` and ``embedding`` of the valid company profile vectors."""
    ticker_expr = f"substring(article_id, {len(PROFILE_PREFIX) + 1}) AS ticker"
    return usable_vectors(vectors.filter(IS_PROFILE), dimensions).selectExpr(
        ticker_expr, "embedding"
    )


def document_counts(documents: DataFrame) -> DataFrame:
    """Return a single row with the news and profile document counts."""
    return documents.selectExpr(
        f"count_if(NOT {IS_PROFILE}) AS news_documents",
        f"count_if({IS_PROFILE}) AS profile_documents",
    )


def build_index_entries(
    corpus: DataFrame,
    encoder: Encoder = DEFAULT_ENCODER,
    table: KeyedTable | None = None,
) -> DataFrame:
    """Build index entries with each document's display fields and the embedding of its full search text.

    If a target ``table`` is given, the output is repartitioned to match it, with bounded task sizes.
    """
    return _embed_entries(_entries(corpus, encoder), encoder, table)


def sync_embeddings(
    index: DataFrame,
    corpus: DataFrame,
    encoder: Encoder = DEFAULT_ENCODER,
    table: KeyedTable | None = None,
) -> DataFrame:
    """Return the same entries as ``build_index_entries``, reusing embeddings from ``index`` for unchanged text."""
    join_keys = ["article_id", "text_digest"]
    entries = _entries(corpus, encoder)
    reused = null_safe_join(entries, index.select(*join_keys, "embedding"), join_keys)
    to_embed = null_safe_join(entries, index.select(*join_keys), join_keys, "left_anti")
    return (reused if table is None else table.rebalanced(reused)).unionByName(
        _embed_entries(to_embed, encoder, table)
    )


def outdated_ids(
    index: DataFrame, corpus: DataFrame, encoder: Encoder = DEFAULT_ENCODER
) -> DataFrame:
    """Return the IDs whose index entry is missing, orphaned or differs in any field. No text or vector is shuffled."""
    entries = _entries(corpus, encoder)
    content_hash = row_hash(*entries.drop("search_text").columns)
    expected = entries.select("article_id", content_hash.alias("wanted"))
    stored = index.select("article_id", content_hash.alias("stored"))
    return (
        expected.join(stored, "article_id", "full")
        .filter("wanted IS DISTINCT FROM stored")
        .select("article_id")
    )


def sync_actions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each ID in either index snapshot as ADDED, REMOVED, REEMBEDDED or KEPT, with its entry from ``after``."""
    previous_digests = before.selectExpr("article_id", "text_digest AS earlier_digest")
    action = F.expr(
        """CASE WHEN earlier_digest IS NULL THEN 'ADDED' WHEN text_digest IS NULL THEN 'REMOVED'
            WHEN text_digest = earlier_digest THEN 'KEPT' ELSE 'REEMBEDDED' END"""
    )
    return (
        after.join(previous_digests, "article_id", "full")
        .withColumn("sync_action", action)
        .drop("earlier_digest")
    )


def index_drift(
    corpus: DataFrame, vectors: DataFrame, dimensions: int = MODEL_DIMENSIONS
) -> DataFrame:
    """Find documents with a MISSING or UNUSABLE vector, and STALE vectors with no matching document."""
    vector_validity = vectors.select(
        "article_id", is_valid_vector("embedding", dimensions).alias("usable")
    )
    documents = corpus.selectExpr("article_id", "ticker", "true AS in_corpus")
    audited = documents.join(vector_validity, "article_id", "full").selectExpr(
        "article_id",
        """CASE WHEN in_corpus IS NULL THEN 'STALE' WHEN usable IS NULL THEN 'MISSING'
            WHEN NOT usable THEN 'UNUSABLE' END AS problem""",
        "ticker",
    )
    return audited.filter("problem IS NOT NULL")


def _entries(corpus: DataFrame, encoder: Encoder) -> DataFrame:
    # Include the encoder name in the digest so that switching encoders invalidates every embedding.
    digest = F.sha2(F.concat(F.lit(f"{encoder.name}\n"), "search_text"), 256)
    return corpus.drop("article_age_days", "has_sentiment", "processed_at").withColumn(
        "text_digest", digest
    )


def _embed_entries(
    entries: DataFrame, encoder: Encoder, table: KeyedTable | None
) -> DataFrame:
    if table is None:
        return encoder.embed(entries, "search_text")
    if not encoder.by_row:
        return table.rebalanced(encoder.embed(entries, "search_text"))
    # Shuffle before embedding: vectors are much larger than their text, and each task sorts everything it writes.
    return encoder.embed(table.sliced(entries), "search_text")
