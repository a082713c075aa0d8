"""Queries that train models and build the fact sheets used to draft reports."""

from pyspark.sql import DataFrame, SparkSession

from afterbell.operators.drafts import build_report_briefs
from afterbell.operators.gold import with_sentiment_signal
from afterbell.plans.models import fill_sentiment, load_encoder, train_encoder
from afterbell.queries.defaults import PREVIOUS_RUN, DEFAULT_RUN, open_market
from afterbell.run import Run
from afterbell.session import checkpointed
from afterbell.sources.lake import Lake


def text_encoder_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a 64-dimensional text encoder using only the corpus, then embed every document."""
    lake = Lake.scratch(spark)
    corpus = checkpointed(
        open_market(spark, data_dir).corpus.select(
            "article_id", "ticker", "search_text"
        )
    )
    train_encoder(lake, corpus)
    lake.table("document_vectors").replace(
        load_encoder(lake).embed(corpus, "search_text").drop("search_text")
    )
    return lake.read("document_vectors").select("article_id", "ticker", "embedding")


def sentiment_fill_model(
    spark: SparkSession, data_dir: str, test_from: Run = PREVIOUS_RUN
) -> DataFrame:
    """Train and save a sentiment model on labeled articles before ``test_from``, then predict every article's label."""
    lake = Lake.scratch(spark)
    fill_sentiment(lake, open_market(spark, data_dir).news, test_from.day)
    return lake.read("predicted_sentiment")


def ticker_fact_sheets(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Build an analyst brief with the price, sentiment and most relevant headlines for each watchlist ticker."""
    market = open_market(spark, data_dir, run)
    return build_report_briefs(
        market.read("watchlists"),
        with_sentiment_signal(market.summary),
        market.news,
        market.vectors,
    )
