import json
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from afterbell import Inputs
from afterbell.functions.models import TextModel, chat_writer, pretrained_encoder
from afterbell.functions.onnx_encoder import onnx_encoder
from afterbell.market import Market
from afterbell.operators import word_tables
from afterbell.operators.drafts import select_relevant_headlines
from afterbell.operators.sentiment_model import (
    accuracy_by_role,
    predict_sentiment,
    train_sentiment_model,
    with_train_test_split,
)
from afterbell.operators.word_vectors import WordVectorEncoder, train_word_vectors
from afterbell.plans.models import draft_reports, load_encoder, train_encoder
from afterbell.queries.catalog import QUERIES
from afterbell.queries.pretrained import (
    analysis_report_drafts,
    pretrained_corpus_embeddings,
)
from tests.onnx_model import save_lookup_model
from tests.support import (
    RUN,
    assert_same_result,
    at,
    to_multiset,
    day,
    embed,
    create_input_df,
    collect_records,
    run_sql,
    values,
)


def create_articles_df(spark, rows):
    return spark.createDataFrame(rows, "title string, description string, label string")


def test_every_document_gets_a_64_dimensional_unit_or_zero_embedding(spark, data_dir):
    result = QUERIES["text_encoder_train"](spark, data_dir).toArrow()
    assert to_multiset(result, "article_id", "ticker") == to_multiset(
        run_sql("search_corpus", data_dir), "article_id", "ticker"
    )
    for (vector,) in values(result, "embedding"):
        assert len(vector) == 64 and (
            not any(vector) or np.linalg.norm(vector) == pytest.approx(1, abs=1e-5)
        )


def test_nearest_neighbours_share_a_topic_without_training_on_topic_labels(
    spark, sample_dir
):
    keywords = values(run_sql("silver_news", sample_dir), "article_id", "keywords")
    topic_by_id = {
        article_id: json.loads(text)[0]
        for article_id, text in keywords
        if json.loads(text)
    }
    rows = [
        row
        for row in collect_records(QUERIES["text_encoder_train"](spark, sample_dir))
        if row["article_id"] in topic_by_id
    ]
    vectors = np.array([row["embedding"] for row in rows])
    topics = np.array([topic_by_id[row["article_id"]] for row in rows])
    neighbour_indices = np.argmax(vectors @ vectors.T - 2 * np.eye(len(rows)), axis=1)
    random_baseline = np.mean(topics[:, None] == topics[None, :])
    assert np.mean(topics[neighbour_indices] == topics) >= max(3 * random_baseline, 0.7)


def test_word_vectors_span_the_leading_singular_vectors(spark):
    texts = [
        "sun panel grid",
        "sun panel",
        "panel grid",
        "loan bank rate",
        "bank rate",
        "loan bank",
        "sun bank",
    ]
    corpus = spark.createDataFrame([(text,) for text in texts], "search_text string")
    model = dict(values(train_word_vectors(corpus, dimensions=2), "word", "vector"))
    doc_term_matrix = np.array(
        [[word in text.split() for word in model] for text in texts], float
    )
    idf = np.log1p(len(texts) / doc_term_matrix.sum(axis=0))
    tfidf = (
        doc_term_matrix
        * idf
        / np.linalg.norm(doc_term_matrix * idf, axis=1, keepdims=True)
    )
    expected = np.linalg.svd(tfidf).Vh[:2].T
    actual = np.array(list(model.values())) / idf[:, None]
    assert actual @ actual.T == pytest.approx(expected @ expected.T, abs=1e-5)


def test_block_vocabularies_are_deduplicated_and_block_size_does_not_affect_vectors(
    spark, monkeypatch
):
    texts = [f"t{i // 10:02} | shared topic{i % 7} kind{i % 3}" for i in range(200)] + [
        "",
        None,
    ]
    corpus = spark.createDataFrame([(text,) for text in texts], "search_text string")
    single_block = dict(values(train_word_vectors(corpus), "word", "vector"))

    monkeypatch.setattr(word_tables, "MAX_BLOCK_BYTES", 4000)
    blocks = word_tables.TextBlocks(corpus.toDF("text"))
    assert (
        len(to_multiset(blocks.texts, "block")) == 5
        and blocks.vocabularies.count() <= 5 * 11 + 20 + 4
    )
    model = train_word_vectors(corpus)
    multi_block = dict(values(model, "word", "vector"))
    expected, actual = (
        np.array([vectors[word] for word in single_block])
        for vectors in (single_block, multi_block)
    )
    assert actual @ actual.T == pytest.approx(expected @ expected.T, abs=1e-5)

    sums = word_tables.sum_word_vectors(
        corpus, F.col("search_text"), model, 64, "total"
    )
    for text, total in values(sums):
        assert total == tuple(
            sum(
                (np.array(multi_block.get(word, 0)) for word in (text or "").split()),
                np.zeros(64),
            )
        )
    assert not embed(
        spark, ["wholly unheard"], WordVectorEncoder("learnt", model)
    ).any()


def test_persisted_encoder_is_independent_of_case_and_partitioning(
    spark, awkward_dir, lake
):
    corpus = Market(Inputs(spark, awkward_dir), RUN).corpus
    train_encoder(lake, corpus)
    texts = ["Solar margins", "SOLAR MARGINS", "wholly unheard vocabulary"]
    vectors = embed(spark, texts, load_encoder(lake))
    assert (
        vectors[0].any() and (vectors[0] == vectors[1]).all() and not vectors[2].any()
    )
    repartitioned_encoder = WordVectorEncoder(
        "reordered", lake.read("word_vectors").repartition(3)
    )
    assert (vectors == embed(spark, texts, repartitioned_encoder)).all()


def test_encoder_covers_a_large_vocabulary_and_retrieves_rare_tickers(spark):
    rng = np.random.default_rng(1)
    texts = [
        " ".join(
            [
                f"T{i}",
                *(f"own{i}x{j}" for j in range(8)),
                *map(str, rng.choice(60, 12, replace=False)),
            ]
        )
        for i in range(12_000)
    ]
    model = train_word_vectors(
        spark.createDataFrame([(text,) for text in texts], "search_text string")
    )
    assert (
        model.filter("exists(vector, value -> value != 0)").count() == 9 * 12_000 + 60
    )
    vectors = embed(
        spark,
        texts + [f"t{i}" for i in range(11_000, 11_200)],
        WordVectorEncoder("learnt", model),
    )
    assert (
        np.mean(
            np.argmax(vectors[12_000:] @ vectors[:12_000].T, axis=1)
            == np.arange(11_000, 11_200)
        )
        >= 0.95
    )


def test_sentiment_model_covers_a_large_vocabulary(spark):
    labelled = spark.range(120_000).selectExpr(
        "'word' || id AS title",
        "'' AS description",
        "elt(int(id % 3) + 1, 'positive', 'negative', 'neutral') AS label",
    )
    assert (
        predict_sentiment(train_sentiment_model(labelled), labelled)
        .filter("predicted != label")
        .isEmpty()
    )


def test_sentiment_model_beats_the_majority_class_baseline_on_held_out_articles(
    spark, sample_dir
):
    rows = collect_records(QUERIES["sentiment_fill_model"](spark, sample_dir))
    ((majority_label, _),) = Counter(
        row["label"] for row in rows if row["role"] == "train"
    ).most_common(1)
    held_out = [row for row in rows if row["role"] == "test"]
    accuracy = np.mean([row["predicted"] == row["label"] for row in held_out])
    assert (
        accuracy >= np.mean([row["label"] == majority_label for row in held_out]) + 0.1
    )


def test_sentiment_model_reaches_minimum_accuracy_with_a_small_training_set(
    spark, sample_dir
):
    news = with_train_test_split(Market(Inputs(spark, sample_dir), RUN).news, day(22))
    model = train_sentiment_model(
        news.filter("role = 'train'").orderBy("article_id").limit(500)
    )
    ((_, _, accuracy),) = values(
        accuracy_by_role(predict_sentiment(model, news.filter("role = 'test'")))
    )
    assert accuracy >= 0.65


def test_every_article_gets_a_role_and_a_prediction(spark, data_dir):
    labels = ("positive", "negative", "neutral")
    articles_by_id = {
        row["article_id"]: row
        for row in collect_records(run_sql("silver_news", data_dir))
    }
    rows = collect_records(QUERIES["sentiment_fill_model"](spark, data_dir))
    predictions_by_text = {}
    assert sorted(row["article_id"] for row in rows) == sorted(articles_by_id)
    for row in rows:
        article = articles_by_id[row["article_id"]]
        prediction = (row["predicted"], row["confidence"])
        label = article["sentiment"] if article["sentiment"] in labels else None
        role = "train" if article["run_date"].isoformat() < "2025-02-22" else "test"
        assert (row["label"], row["role"]) == (label, role if label else "unlabelled")
        assert row["predicted"] in labels and 0 < row["confidence"] <= 1
        assert (
            predictions_by_text.setdefault(
                (article["title"], article["description"] or ""), prediction
            )
            == prediction
        )


def test_sentiment_model_predicts_only_training_labels_or_defaults_to_neutral(spark):
    unseen = create_articles_df(spark, [("Profits collapse", None, None)])
    assert values(
        predict_sentiment(train_sentiment_model(create_articles_df(spark, [])), unseen),
        "predicted",
    ) == [("neutral",)]
    negative_only_model = train_sentiment_model(
        create_articles_df(spark, [("Sales collapse", "", "negative")] * 5)
    )
    assert values(predict_sentiment(negative_only_model, unseen), "predicted") == [
        ("negative",)
    ]


def test_latest_persisted_sentiment_model_reproduces_predictions(spark, lake):
    with pytest.raises(FileNotFoundError):
        lake.read("sentiment_model")
    labelled = create_articles_df(
        spark,
        [("Sales surge", None, "positive"), ("Update", "sales collapse", "negative")]
        * 5,
    )
    model = train_sentiment_model(labelled)
    lake.table("sentiment_model").replace(train_sentiment_model(labelled.limit(0)))
    lake.table("sentiment_model").replace(model)
    predictions = predict_sentiment(lake.read("sentiment_model"), labelled)
    assert_same_result(predictions, predict_sentiment(model, labelled))
    assert predictions.filter("predicted != label").isEmpty()


def test_index_build_accepts_a_custom_encoder(spark, awkward_dir):
    encoder = pretrained_encoder(
        "lengths",
        lambda: lambda texts: np.array([[len(text), 1] for text in texts]),
        16,
    )
    for text, vector in values(
        QUERIES["search_index_build"](spark, awkward_dir, encoder),
        "search_text",
        "embedding",
    ):
        assert vector == pytest.approx(
            np.array([len(text), 1]) / np.hypot(len(text), 1)
        )


def test_onnx_encoder_pools_every_window_of_a_long_text(spark):
    model_files = save_lookup_model(
        spark, {"chips": [1.0, 0.0], "needle": [0.0, 400.0]}, width=2
    )
    encoder = onnx_encoder(spark, "two words", *model_files, window_tokens=8)
    vectors = embed(
        spark, ["chips " * 300 + "NEEDLE", "needle", "", "unknown"], encoder
    )
    assert vectors == pytest.approx(np.array([[0.6, 0.8], [0, 1], [0, 0], [0, 0]]))


def test_corpus_can_be_embedded_with_pretrained_model_files(spark, awkward_dir):
    index = pretrained_corpus_embeddings(
        spark, awkward_dir, *save_lookup_model(spark, {"solar": [3.0]}, width=1)
    )
    assert to_multiset(index, "article_id") == to_multiset(
        run_sql("search_corpus", awkward_dir), "article_id"
    )
    assert set(values(index, "embedding")) == {((0.0,),), ((1.0,),)}


def test_writer_generates_a_report_for_each_fact_sheet(spark, awkward_dir):
    reports = analysis_report_drafts(
        spark, awkward_dir, TextModel("backwards", F.reverse), "desk@example.com"
    )
    fact_sheets = QUERIES["ticker_fact_sheets"](spark, awkward_dir)
    assert to_multiset(
        reports.select("ticker", F.reverse("report_text"))
    ) == to_multiset(fact_sheets)


def test_every_watchlist_ticker_gets_one_fact_sheet_matching_its_summary(
    spark, data_dir
):
    fact_sheets = values(
        QUERIES["ticker_fact_sheets"](spark, data_dir), "ticker", "brief"
    )
    watchlist_tickers = {
        ticker for (ticker,) in values(run_sql("watchlist_view", data_dir), "ticker")
    }
    assert sorted(ticker for ticker, _ in fact_sheets) == sorted(watchlist_tickers)
    summaries = {
        row["ticker"]: row
        for row in collect_records(run_sql("sentiment_summary", data_dir))
    }
    for ticker, text in fact_sheets:
        assert text.startswith(ticker) and ("No price on record" in text) == (
            ticker not in summaries
        )
        if ticker in summaries and summaries[ticker]["news_count"]:
            assert (
                f"Sentiment: {summaries[ticker]['sentiment_signal']}" in text
                and "Headlines:" in text
            )


def test_headlines_are_ranked_by_profile_similarity_then_recency(spark):
    def make_vector_row(article_id, x, y):
        return dict(article_id=article_id, embedding=[x, y] + [0.0] * 62)

    rows = [
        ("AAA", "far", 3),
        ("AAA", "near", 1),
        ("AAA", "unknown", 4),
        ("BBB", "old", 1),
        ("BBB", "new", 2),
    ]
    news = spark.createDataFrame(
        [
            (ticker, article_id, article_id, at(day_number))
            for ticker, article_id, day_number in rows
        ],
        "ticker string, article_id string, title string, published_ts timestamp",
    )
    vectors = [
        make_vector_row("company_AAA", 1.0, 0.0),
        make_vector_row("near", 1.0, 0.1),
        make_vector_row("far", 0.0, 1.0),
    ]
    headlines = select_relevant_headlines(
        news, create_input_df(spark, "article_vectors", vectors), limit=2
    )
    assert dict(values(headlines)) == {"AAA": ("near", "far"), "BBB": ("new", "old")}


def test_chat_model_is_called_once_per_brief_across_reruns(spark, lake):
    # Stub the chat model; its responses are synthetic.
    writer = chat_writer(
        "echo",
        lambda: lambda prompts: [prompt.upper() for prompt in prompts],
        "Assess:",
    )
    briefs = spark.createDataFrame(
        [("AAA", "rose"), ("BBB", "fell")], "ticker string, brief string"
    )
    draft_reports(lake, briefs, writer, "desk@example.com", RUN)
    failing_writer = TextModel(
        "echo", lambda brief: F.raise_error(brief).cast("string")
    )
    draft_reports(lake, briefs, failing_writer, "desk@example.com", RUN)
    assert sorted(
        values(lake.read("analysis_reports"), "report_text", "agent_model")
    ) == [
        ("ASSESS:\n\nFELL", "echo"),
        ("ASSESS:\n\nROSE", "echo"),
    ]
