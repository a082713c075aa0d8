"""Train a sentiment classifier on labelled articles to impute missing or invalid labels in the feed."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterbell.functions.text import distinct_words
from afterbell.operators.gold import SENTIMENT_LABELS
from afterbell.operators.word_tables import QUANTIZATION_STEP, sum_word_vectors
from afterbell.session import checkpointed

# Order matters: ties resolve to the first label.
_LABELS = ("neutral", "positive", "negative")


def with_train_test_split(news: DataFrame, test_start_date: date) -> DataFrame:
    """Add ``label`` (null if invalid) and ``role``: unlabelled, train, or test from ``test_start_date`` onwards."""
    labelled = news.withColumn(
        "label", F.when(F.col("sentiment").isin(*SENTIMENT_LABELS), F.col("sentiment"))
    )
    role = (
        F.when(F.col("label").isNull(), "unlabelled")
        .when(F.col("run_date") < F.lit(test_start_date), "train")
        .otherwise("test")
    )
    return labelled.withColumn("role", role)


def train_sentiment_model(labelled: DataFrame) -> DataFrame:
    """Train Naive Bayes on all title and description words, returning each word's log-likelihood per label.

    The class log-priors are stored in the row whose ``word`` is the empty string.
    """
    examples = checkpointed(
        labelled.select("label", distinct_words(_text()).alias("words"))
    )
    tokens = examples.select("label", F.explode("words").alias("word"))
    counts = checkpointed(
        tokens.groupBy("word").agg(F.count("*").alias("documents"), *_counts_by_label())
    )
    vocab_size, *totals = counts.agg(
        F.count("*"), *(F.coalesce(F.sum(label), F.lit(0)) for label in _LABELS)
    ).first()

    log_likelihoods = (
        F.log((F.col(label) + 1) / max(total + vocab_size, 1))
        for label, total in zip(_LABELS, totals)
    )
    vector = F.array(
        *(
            F.rint(value / QUANTIZATION_STEP) * QUANTIZATION_STEP
            for value in log_likelihoods
        )
    )
    log_priors = [
        math.log1p(num_articles)
        for num_articles in examples.agg(*_counts_by_label()).first()
    ]
    prior_row = labelled.sparkSession.range(1, numPartitions=1).select(
        F.lit(""), "id", F.lit(log_priors)
    )
    return counts.select("word", "documents", vector.alias("vector")).union(prior_row)


def predict_sentiment(model: DataFrame, articles: DataFrame) -> DataFrame:
    """Add the ``predicted`` label and its posterior probability as ``confidence``."""
    log_priors = F.lit(model.filter("word = ''").first().vector)
    scored = sum_word_vectors(articles, _text(), model, len(_LABELS), "_odds")
    scores = F.col("_odds")
    max_score = F.array_max("_odds")
    return scored.withColumn(
        "_odds", F.zip_with(scores, log_priors, lambda score, prior: score + prior)
    ).select(
        *articles.columns,
        F.element_at(
            F.lit(list(_LABELS)), F.array_position(scores, max_score).cast("int")
        ).alias("predicted"),
        (
            1
            / F.aggregate(
                scores, F.lit(0.0), lambda acc, score: acc + F.exp(score - max_score)
            )
        ).alias("confidence"),
    )


def accuracy_by_role(predictions: DataFrame) -> DataFrame:
    """Compute prediction accuracy for the train and test splits."""
    return (
        predictions.filter("label IS NOT NULL")
        .groupBy("role")
        .agg(
            F.expr("count(*) AS articles"),
            F.expr("avg(int(predicted = label)) AS accuracy"),
        )
    )


def _text() -> Column:
    return F.concat_ws(" ", "title", "description")


def _counts_by_label() -> list[Column]:
    return [F.count_if(F.col("label") == label).alias(label) for label in _LABELS]
