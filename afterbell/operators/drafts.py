"""Generate a draft analysis report for each watchlist ticker from its price, sentiment and most relevant news."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterbell.functions.models import TextModel
from afterbell.functions.text import stable_uuid
from afterbell.functions.vectors import cosine_similarity
from afterbell.operators.corpus import profile_vectors, usable_vectors
from afterbell.operators.dedup import top_n_per_key
from afterbell.operators.joins import null_safe_join
from afterbell.run import Run


def select_relevant_headlines(
    news: DataFrame, vectors: DataFrame, limit: int = 3
) -> DataFrame:
    """Return each ticker's top headlines by cosine similarity to its profile, or by recency if vectors are missing."""
    profiles = profile_vectors(vectors).withColumnRenamed("embedding", "profile")
    headlines = news.select("ticker", "article_id", "title", "published_ts")
    articles = headlines.join(usable_vectors(vectors), "article_id", "left")
    relevance = F.round(cosine_similarity(F.col("embedding"), F.col("profile")), 6)
    scored = null_safe_join(articles, profiles, ["ticker"], "left").withColumn(
        "relevance", relevance
    )
    top_n = top_n_per_key(
        scored,
        ["ticker"],
        [F.desc("relevance"), F.desc("published_ts"), "article_id"],
        limit,
    )
    return top_n.groupBy("ticker").agg(
        F.expr("sort_array(collect_list((position, title))).title AS headlines")
    )


def build_report_briefs(
    watchlists: DataFrame, signals: DataFrame, news: DataFrame, vectors: DataFrame
) -> DataFrame:
    """Build a text ``brief`` for each watchlist ticker. ``signals`` is the ticker summary with sentiment signals."""
    watched_tickers = watchlists.select("ticker").distinct()
    headlines = select_relevant_headlines(
        null_safe_join(news, watched_tickers, ["ticker"], "left_semi"), vectors
    )
    enriched = watched_tickers.join(signals, "ticker", "left").join(
        headlines, "ticker", "left"
    )
    return enriched.selectExpr(
        "ticker",
        r"""concat_ws('\n',
            concat_ws(', ', ticker, name, sector),
            coalesce('Close on ' || snapshot_date || ': ' || close, 'No price on record'),
            'Move from the open: ' || daily_return_pct || '%',
            'Market cap: $' || market_cap_billions || ' billion',
            'Sentiment: ' || sentiment_signal || ', ' || sentiment_confidence || ' confidence, mean score '
                || avg_sentiment_score || ', articles: ' || news_count,
            coalesce('Headlines:\n- ' || array_join(headlines, '\n- '), 'No news on record')
        ) AS brief""",
    )


def build_draft_requests(
    briefs: DataFrame, model: TextModel, author: str, run: Run
) -> DataFrame:
    """Build report rows with a ``brief`` in place of the report text. IDs are stable when a run is replayed."""
    requests = briefs.select(
        F.lit(author).alias("user_email"),
        "ticker",
        "brief",
        F.lit(model.name).alias("agent_model"),
        run.timestamp.alias("generated_at"),
    )
    report_id = stable_uuid(
        "user_email", "ticker", "agent_model", "unix_micros(generated_at)"
    )
    return requests.select(report_id.alias("id"), "*")


def generate_drafts(requests: DataFrame, model: TextModel) -> DataFrame:
    """Replace each ``brief`` with the ``report_text`` that the model generates from it."""
    return requests.withColumn("brief", model.apply(F.col("brief"))).withColumnRenamed(
        "brief", "report_text"
    )
