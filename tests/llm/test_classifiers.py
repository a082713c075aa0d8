import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from afterbell.llm.logistic import Logistic, sigmoid
from afterbell.llm.quality import CoTrainingConfig, score_quality
from afterbell.llm.quality_views import extract_page_metadata
from afterbell.llm.queries import quality_scores, toxicity_scores
from afterbell.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.support import (
    roc_auc,
    collect_by_doc_id,
    create_documents_df,
    random_words,
    random_sentence,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id long, quality int, toxic int"
# Insults made up for these tests.
INSULTS = ["grubwit", "snarfle", "dolt", "blurgheaded", "fopdoodle"]


def random_comment(seed, length, num_insults=0):
    rng = random.Random(seed)
    words = rng.choices(random_words(0, 400), k=length) + rng.choices(
        INSULTS, k=num_insults
    )
    rng.shuffle(words)
    return " ".join(words)


def collect_scores_with_labels(spark, data_dir, scores_df, label_column):
    return (
        scores_df.join(spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id")
        .select("score", label_column)
        .collect()
    )


@pytest.fixture(scope="module")
def toxicity(spark):
    rows = [
        (seed, random_comment(seed, 150, 4 * (seed % 5 == 0))) for seed in range(400)
    ] + [(None, "dolt"), (900, None)]
    labels = [(seed, 1, int(seed % 5 == 0)) for seed in range(400)] + [
        (None, 1, 1),
        (900, 1, 0),
        (1, 1, None),
    ]
    labels = with_clashing_columns(spark.createDataFrame(labels * 2, LABEL_SCHEMA))
    return train_toxicity(
        with_clashing_columns(create_documents_df(spark, rows + rows[:9])), labels
    )


def test_logistic_regression_recovers_true_weights():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(20_000, 2))
    model = Logistic.fit(
        features, rng.random(20_000) < sigmoid(features @ [2, -1] + 0.5)
    )
    assert [*model.weights, model.bias] == pytest.approx([2, -1, 0.5], abs=0.1)


def test_detects_toxic_passage_at_end_of_long_text(spark, toxicity):
    long_text = random_comment(1000, 50_000)
    texts = {
        1: long_text,
        2: f"{long_text} {random_comment(1001, 100, 8)}",
        3: random_comment(1002, 80, 4).upper(),
        4: None,
        5: "",
        None: "!",
    }
    rows_by_id = collect_by_doc_id(
        score_toxicity(
            with_clashing_columns(create_documents_df(spark, texts)), toxicity
        )
    )
    assert {doc_id for doc_id, row in rows_by_id.items() if row.predicted} == {2, 3}
    assert (
        0 <= rows_by_id[4].score == rows_by_id[5].score == rows_by_id[None].score < 0.1
    )


def test_drop_toxic_preserves_columns_and_duplicates(spark, toxicity):
    docs_df = with_clashing_columns(
        create_documents_df(
            spark, [(1, "fine"), (1, "fine"), (2, random_comment(1, 50, 5))]
        )
    )
    assert (
        drop_toxic(docs_df, toxicity).collect()
        == docs_df.filter("doc_id = 1").collect()
    )
    assert score_toxicity(create_documents_df(spark, []), toxicity).count() == 0


@pytest.mark.parametrize("labels", [[], [(1, 1, 0)]])
def test_drops_no_rows_when_trained_without_toxic_examples(spark, labels):
    docs_df = create_documents_df(spark, [(1, "fine"), (2, "dolt")])
    assert (
        drop_toxic(
            docs_df,
            train_toxicity(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA)),
        ).count()
        == 2
    )


def test_toxicity_is_accurate_on_held_out_documents(spark, large_dir):
    scores_df = toxicity_scores(spark, large_dir)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scores_df.drop("score").take(99)
    )
    held_out = collect_scores_with_labels(
        spark, large_dir, scores_df.filter("held_out"), "toxic"
    )
    assert roc_auc(held_out) > 0.96
    assert sum((score >= 0.3) == label for score, label in held_out) > 0.98 * len(
        held_out
    )


def test_quality_is_accurate_and_calibrated_on_held_out_documents(spark, large_dir):
    docs_df, labels_df = (
        spark.read.parquet(f"{large_dir}/{table}.parquet")
        for table in ("documents", "labels")
    )
    scores_df = score_quality(
        docs_df, docs_df.drop("text"), labels_df.filter("doc_id % 3 != 0")
    )
    held_out = collect_scores_with_labels(
        spark, large_dir, scores_df.filter("doc_id % 3 = 0"), "quality"
    )
    assert roc_auc(held_out) > 0.98
    assert sum((score - label) ** 2 for score, label in held_out) < 0.02 * len(held_out)


def test_co_training_lets_content_view_detect_unlabelled_spam_type(spark):
    # Generate two types of synthetic spam. Both come from one site, but only the first is ever labelled.
    text_transforms = [
        str,
        lambda text: text.replace(" ", "$$$ "),
        str,
        lambda text: text.replace("e", "3").replace("o", "0"),
    ]
    docs_df = create_documents_df(
        spark,
        [
            (seed, text_transforms[seed % 4](random_sentence(seed, 60)))
            for seed in range(1600)
        ],
    )
    metadata_df = docs_df.select(
        "doc_id", F.expr("if(doc_id % 2 = 1, 'junk.example', 'news.example') AS site")
    )
    labels_df = spark.createDataFrame(
        [(seed, 1 - seed % 2, 0) for seed in range(800) if seed % 4 < 2], LABEL_SCHEMA
    )

    def score_unlabelled_spam_content(rounds):
        scores_df = score_quality(
            docs_df, metadata_df, labels_df, CoTrainingConfig(rounds=rounds)
        )
        return scores_df.filter("doc_id % 4 = 3").agg(F.avg("content_score")).first()[0]

    assert (
        score_unlabelled_spam_content(0) > 0.5
        and score_unlabelled_spam_content(2) < 0.1
    )


@pytest.mark.parametrize(
    "labels",
    [[], [(1, 1, 0), (2, 0, 0), (2, None, 0), (None, 0, 0), (3, 0, 0), (3, 1, 0)]],
)
def test_scores_quality_for_every_edge_case_row(spark, labels):
    rows = [
        (1, random_sentence(1, 50_000)),
        (2, None),
        (3, ""),
        (None, "no id"),
        (4, "twice"),
        (4, "twice"),
    ]
    pages = [
        (1, None, None),
        (4, "nonsense", "<title></title>"),
        (4, "https://a.example/", ""),
        (None, "", ""),
    ]
    metadata_df = extract_page_metadata(
        spark.createDataFrame(pages, "doc_id long, url string, html string")
    )
    input_dfs = (
        create_documents_df(spark, rows),
        metadata_df,
        spark.createDataFrame(labels, LABEL_SCHEMA),
    )
    result = score_quality(
        *map(with_clashing_columns, input_dfs), CoTrainingConfig(rounds=1)
    ).collect()
    assert len(result) == len(rows) and all(
        0 <= row.score <= 1 and (row.keep or labels) for row in result
    )
    assert (
        score_quality(
            input_dfs[0].limit(0), *input_dfs[1:], CoTrainingConfig(rounds=1)
        ).count()
        == 0
    )


def test_quality_query_scores_every_document(spark, sample_dir):
    scores_df = quality_scores(spark, sample_dir)
    assert (
        len(collect_by_doc_id(scores_df))
        == spark.read.parquet(f"{sample_dir}/documents.parquet").count()
    )
    assert (
        roc_auc(collect_scores_with_labels(spark, sample_dir, scores_df, "quality"))
        > 0.97
    )
