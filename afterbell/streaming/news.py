"""Streaming updates to ticker sentiment and the search index from new and edited articles."""

from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from afterbell.functions.models import DEFAULT_ENCODER, Encoder
from afterbell.operators.corpus import (
    build_index_entries,
    build_news_documents,
    sync_embeddings,
)
from afterbell.operators.gold import (
    SENTIMENT_LABELS,
    with_sentiment_score,
    with_sentiment_signal,
)
from afterbell.operators.joins import null_safe_join, restrict_to
from afterbell.operators.silver import VALID_ARTICLE_CONDITION, clean_news
from afterbell.operators.unions import union_all
from afterbell.plans.search import check_encoder, refresh_approximate_index
from afterbell.run import Run
from afterbell.session import checkpointed
from afterbell.sources.lake import Lake
from afterbell.streaming.runner import coalesce_batch, start_stream

_COUNT_COLUMNS = ("news_count", *(f"{label}_count" for label in SENTIMENT_LABELS))
# Deduplication keeps the version of each article that sorts first by these columns.
_ARTICLE_STATE_COLUMNS = ("age", "ticker", "sentiment")


def stream_sentiment(
    articles: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``ticker_sentiment`` from a stream of raw articles. Read it with ``current_sentiment``.

    The state store holds each article's candidate versions, and only changes to the latest version are emitted.
    There is no watermark because edits must be applied no matter how late they arrive.
    """
    versions = articles.where(VALID_ARTICLE_CONDITION).selectExpr(
        "article_id",
        "-unix_micros(ingested_at) AS age",
        "ticker",
        "coalesce(lower(sentiment), '') AS sentiment",
    )
    changes = _update_article_state(
        versions.mapInPandas(_dedup_within_batches, versions.schema)
    )
    return start_stream(
        changes,
        lake,
        "ticker_sentiment",
        partial(_apply_count_deltas, lake),
        interval,
        "update",
    )


def current_sentiment(lake: Lake) -> DataFrame:
    """Return the sentiment counts, score and signal for each ticker that has articles."""
    return lake.read("ticker_sentiment").where("news_count > 0").drop("last_batch")


def _dedup_within_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Deduplicate each pandas batch before the shuffle so that a hot key cannot overload a task or the state store."""
    return (
        pdf.sort_values(["age", "ticker"]).drop_duplicates("article_id")
        for pdf in batches
    )


def _update_article_state(versions: DataFrame) -> DataFrame:
    """When an article's latest version changes, emit it with sign 1 and retract any previous one with sign -1."""
    # In a stream this is the micro-batch timestamp, which distinguishes new versions from those already in state.
    batch_time = F.current_timestamp()
    incoming = versions.select(
        "article_id",
        F.struct(*_ARTICLE_STATE_COLUMNS, batch_time.alias("batch")).alias("copy"),
    )
    state = incoming.groupBy("article_id").agg(F.collect_set("copy").alias("copies"))
    prior_versions = F.filter("copies", lambda version: version["batch"] != batch_time)
    transitions = state.select(
        F.array_min("copies").alias("best"),
        F.array_min(prior_versions).alias("displaced"),
    )
    updated = transitions.where("best IS DISTINCT FROM displaced")
    changes = updated.selectExpr(
        "stack(2, best, 1L, displaced, -1L) AS (copy, sign)"
    ).where("copy IS NOT NULL")
    return changes.select("copy.ticker", "copy.sentiment", "sign")


def _apply_count_deltas(lake: Lake, changes: DataFrame, batch_number: int) -> None:
    """Apply a micro-batch's deltas to the totals of the affected tickers, without recounting earlier articles.

    Each row records the last batch applied to it, so replaying a batch after a restart is idempotent.
    """
    table = lake.table("ticker_sentiment")
    label_exprs = (
        f"if(sentiment = '{label}', sign, 0) AS {label}_count"
        for label in SENTIMENT_LABELS
    )
    counts = _sum_counts_by_ticker(
        [changes.selectExpr("ticker", "sign AS news_count", *label_exprs)]
    )
    if table.exists():
        counts = coalesce_batch(counts)
        existing_df = table.lookup(counts, ["ticker"])
        pending_deltas = counts.join(
            existing_df.where(F.col("last_batch") == batch_number),
            "ticker",
            "left_anti",
        )
        counts = _sum_counts_by_ticker([existing_df, pending_deltas])
    table.update(
        with_sentiment_signal(with_sentiment_score(counts)).withColumn(
            "last_batch", F.lit(batch_number)
        )
    )


def stream_index(
    articles: DataFrame,
    lake: Lake,
    encoder: Encoder = DEFAULT_ENCODER,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the articles in ``search_index`` from a stream of raw articles."""
    return start_stream(
        articles,
        lake,
        "search_index",
        lambda batch_df, _: index_articles(lake, batch_df, encoder),
        interval,
    )


def index_articles(
    lake: Lake, articles: DataFrame, encoder: Encoder = DEFAULT_ENCODER
) -> None:
    """Upsert the latest version of each article into the search index, embedding only new or changed text."""
    index = lake.table("search_index")
    check_encoder(index, encoder)
    documents = checkpointed(build_news_documents(clean_news(articles, Run.now())))
    if index.exists():
        existing_df = checkpointed(index.lookup(documents, ["article_id"]))
        upserts = checkpointed(_filter_superseding_rows(documents, existing_df))
        superseded_df = checkpointed(
            existing_df.join(upserts, "article_id", "left_semi")
        )
        entries = sync_embeddings(superseded_df, upserts, encoder, index)
        # The index no longer matches a version of the silver news, so the next daily job does a full comparison.
        index.exchange(superseded_df, entries, rebalance=False, news_version=None)
    else:
        index.replace(
            build_index_entries(documents, encoder, index), encoder=encoder.name
        )
    if encoder.lexical and lake.table("search_postings").exists():
        refresh_approximate_index(lake, encoder)


def _filter_superseding_rows(
    incoming_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Return the incoming rows that are new or that ``winning_articles`` would choose over the existing version."""
    existing_versions = existing_df.selectExpr(
        "article_id", "ingested_at AS rival_time", "ticker AS rival_ticker"
    )
    keep_existing = F.expr(
        "rival_time > ingested_at OR rival_time = ingested_at AND rival_ticker <= ticker"
    )
    return null_safe_join(
        incoming_df, existing_versions, ["article_id"], "left_anti", keep_existing
    )


def _sum_counts_by_ticker(dfs: list[DataFrame]) -> DataFrame:
    return (
        union_all(dfs)
        .groupBy("ticker")
        .agg(*(F.sum(column).alias(column) for column in _COUNT_COLUMNS))
    )
