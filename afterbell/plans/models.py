"""Train, persist and apply the text models."""

from datetime import date

from pyspark.sql import DataFrame

from afterbell.functions.models import DEFAULT_ENCODER, Encoder, TextModel
from afterbell.operators.drafts import build_draft_requests, generate_drafts
from afterbell.operators.sentiment_model import (
    accuracy_by_role,
    predict_sentiment,
    train_sentiment_model,
    with_train_test_split,
)
from afterbell.operators.word_vectors import WordVectorEncoder, train_word_vectors
from afterbell.plans.reports import store_report
from afterbell.plans.writes import exclude_existing_keys
from afterbell.run import Run
from afterbell.session import checkpointed
from afterbell.sources.lake import Lake

_TRAINED_ENCODER_PREFIX = "learnt-word-vectors-v"


def train_encoder(lake: Lake, corpus: DataFrame) -> None:
    """Train word vectors on the corpus and write them to the lake."""
    lake.table("word_vectors").replace(train_word_vectors(corpus))


def load_encoder(lake: Lake, version: int | None = None) -> Encoder:
    """Load an encoder for both documents and queries from the stored word vectors."""
    table = lake.table("word_vectors")
    version = version or table.version()
    return WordVectorEncoder(f"{_TRAINED_ENCODER_PREFIX}{version}", table.read(version))


def current_encoder(lake: Lake) -> Encoder:
    """Return the trained encoder that built the search index, falling back to the default encoder.

    Custom encoders cannot be loaded from the lake, so callers must supply them explicitly.
    """
    encoder_name = lake.table("search_index").notes().get("encoder", "")
    return (
        load_encoder(lake, int(encoder_name.removeprefix(_TRAINED_ENCODER_PREFIX)))
        if encoder_name.startswith(_TRAINED_ENCODER_PREFIX)
        else DEFAULT_ENCODER
    )


def fill_sentiment(lake: Lake, news: DataFrame, test_start_date: date) -> DataFrame:
    """Train and persist a sentiment model, write predictions for all silver articles, and return its accuracy.

    Labelled articles ingested on or after ``test_start_date`` are held out as the test set.
    """
    columns = ("article_id", "ticker", "role", "label", "title", "description")
    articles = checkpointed(
        with_train_test_split(news, test_start_date).select(*columns)
    )
    lake.table("sentiment_model").replace(
        train_sentiment_model(articles.filter("role = 'train'"))
    )
    predictions = predict_sentiment(lake.read("sentiment_model"), articles)
    lake.table("predicted_sentiment").replace(predictions.drop("title", "description"))
    return store_report(
        lake, "sentiment_accuracy", accuracy_by_role(lake.read("predicted_sentiment"))
    )


def draft_reports(
    lake: Lake, briefs: DataFrame, text_model: TextModel, author: str, run: Run
) -> None:
    """Generate and append a report for each brief. Reruns send only unprocessed briefs to the model."""
    reports = lake.table("analysis_reports")
    pending_requests = exclude_existing_keys(
        reports, build_draft_requests(briefs, text_model, author, run), ["id"]
    )
    # Briefs are small but inference is slow, so size-based partitioning would create far too few tasks.
    repartitioned = pending_requests.repartition(
        lake.spark.sparkContext.defaultParallelism, "id"
    )
    reports.append(generate_drafts(repartitioned, text_model))
