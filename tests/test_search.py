import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from afterbell import Inputs, Run
from afterbell.functions.matrices import to_vectors, normalize_rows
from afterbell.functions.models import DEFAULT_ENCODER, TextModel, hashing_encoder
from afterbell.market import Market
from afterbell.operators import joins, scans
from afterbell.operators.corpus import build_index_entries, sync_actions
from afterbell.operators.matchers import COSINE
from afterbell.operators.postings import search_postings, build_word_postings
from afterbell.operators.search import (
    keyword_search,
    search_with_fallback,
    text_search,
    title_search,
)
from afterbell.operators.silver import clean_news
from afterbell.operators.text_match import text_matches
from afterbell.plans.models import load_encoder, train_encoder
from afterbell.plans.search import (
    EncoderMismatchError,
    refresh_approximate_index,
    refresh_index,
    search_lake,
)
from afterbell.queries.catalog import QUERIES
from afterbell.session import checkpointed
from afterbell.sources import tables
from tests.support import (
    RUN,
    Stopped,
    assert_same_result,
    at,
    to_multiset,
    embed,
    get_final_plan,
    create_input_df,
    collect_records,
    run_sql,
    values,
)


def extract_words(text):
    return set(re.findall(r"[^\W_]+", (text or "").lower()))


@pytest.fixture
def market(spark, awkward_dir):
    return Market(Inputs(spark, awkward_dir), RUN)


@pytest.mark.parametrize("name", ["keyword_search", "title_search", "semantic_search"])
def test_search_falls_back_to_a_shuffle_when_queries_exceed_the_broadcast_limit(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(scans, "MAX_TILE_ROWS", 9)
    assert_same_result(QUERIES[name](spark, awkward_dir), run_sql(name, awkward_dir))


@pytest.mark.parametrize("name", ["keyword_search", "title_search", "semantic_search"])
def test_hits_do_not_depend_on_partitioning_or_batch_size(
    spark, awkward_dir, configure, name
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "4",
        }
    )
    assert_same_result(QUERIES[name](spark, awkward_dir), run_sql(name, awkward_dir))


def test_near_identical_vectors_are_ranked_with_double_precision(spark):
    rng = np.random.default_rng(2)
    doc_vectors = (rng.normal(size=64) + rng.normal(size=(3000, 64)) * 4e-6).astype(
        np.float32
    )
    query_vectors = rng.normal(size=(70, 64)).astype(np.float32)
    documents = pa.table(
        {
            "article_id": [f"{i:04d}" for i in range(3000)],
            "embedding": to_vectors(doc_vectors),
        }
    )
    queries = pa.table(
        {
            "query_id": [f"{i:02d}" for i in range(70)],
            "embedding": to_vectors(query_vectors),
        }
    )
    hits = scans.scan_documents(
        spark.createDataFrame(queries).withColumn("k", F.lit(20)),
        spark.createDataFrame(documents),
        COSINE,
    )

    scores = np.round(
        normalize_rows(query_vectors.astype(float))
        @ normalize_rows(doc_vectors.astype(float)).T,
        6,
    )
    expected = np.argsort(-scores, axis=1, kind="stable")[:, :20]
    actual = values(hits.orderBy("query_id", "position"), "article_id")
    assert [int(article_id) for (article_id,) in actual] == expected.ravel().tolist()


def test_pattern_with_many_wildcards_does_not_backtrack(spark, market):
    calls = create_input_df(
        spark,
        "tool_calls",
        [dict(call_id=1, tool="search_news", content="chips%" * 40 + "_z")],
    )
    assert title_search(market.news, calls).isEmpty()


def test_search_falls_back_to_keywords_without_vectors(market):
    hits = search_with_fallback(market.corpus, market.news, None, market.calls)
    assert set(values(hits, "method", "score")) == {("keyword", None)}
    assert_same_result(
        hits.drop("method", "score"), keyword_search(market.news, market.calls)
    )


def test_default_encoder_ignores_case_and_does_not_truncate(spark):
    long_text = "chips " * 20_000
    vectors = embed(
        spark,
        [
            "Café margins",
            "CAFÉ, MARGINS!",
            "?! 😀",
            "",
            long_text,
            long_text + "needle",
        ],
    )
    assert np.linalg.norm(vectors, axis=1) == pytest.approx(
        [1, 1, 0, 0, 1, 1], abs=1e-6
    )
    assert (vectors[0] == vectors[1]).all() and (
        vectors[0] == embed(spark, ["café margins"])[0]
    ).all()
    assert (vectors[4] != vectors[5]).any()
    assert not embed(spark, ["", "..."]).any()


def test_ticker_query_retrieves_a_document_for_that_ticker(spark, large_dir):
    tickers, texts = zip(
        *values(run_sql("search_corpus", large_dir), "ticker", "search_text")
    )
    query_tickers = sorted(set(tickers))
    top_indices = np.argmax(embed(spark, query_tickers) @ embed(spark, texts).T, axis=1)
    assert (
        np.mean([tickers[i] == ticker for ticker, i in zip(query_tickers, top_indices)])
        >= 0.9
    )


def test_hashing_encoder_returns_a_unit_vector_when_word_hashes_cancel_out(spark):
    texts = [f"a{i} b{i}" for i in range(200)]
    assert np.linalg.norm(
        embed(spark, texts, hashing_encoder(4)), axis=1
    ) == pytest.approx(np.ones(200))


@pytest.mark.parametrize("name", ["search_index_build", "stream_search_index"])
def test_index_contains_every_document_with_its_embedding(spark, data_dir, name):
    index = QUERIES[name](spark, data_dir).toArrow()
    columns = ("article_id", "ticker", "search_text")
    assert to_multiset(index, *columns) == to_multiset(
        run_sql("search_corpus", data_dir), *columns
    )
    assert (
        index["embedding"].to_pylist()
        == embed(spark, index["search_text"].to_pylist()).tolist()
    )


def test_text_search_matches_brute_force_ranking_and_finds_query_words(spark, data_dir):
    documents = sorted(
        values(run_sql("search_corpus", data_dir), "article_id", "search_text")
    )
    calls = [
        call
        for call in collect_records(run_sql("search_requests", data_dir))
        if extract_words(call["text"])
    ]
    hits_by_call = defaultdict(list)
    for call_id, _, article_id, score in sorted(
        values(QUERIES["text_search"](spark, data_dir))
    ):
        hits_by_call[call_id].append((article_id, score))
    assert hits_by_call.keys() == {call["call_id"] for call in calls}

    vectors = embed(spark, [text for _, text in documents])
    words_by_doc = {doc_id: extract_words(text) for doc_id, text in documents}
    misses = []
    for call, query in zip(calls, embed(spark, [call["text"] for call in calls])):
        scores = np.round(
            vectors
            @ query
            / np.maximum(np.linalg.norm(vectors, axis=1) * np.linalg.norm(query), 0.5),
            6,
        )
        top_indices = np.argsort(-scores, kind="stable")[: call["k"]]
        assert hits_by_call[call["call_id"]] == [
            (documents[i][0], scores[i]) for i in top_indices
        ]
        if any(
            extract_words(call["text"]) <= doc_words
            for doc_words in words_by_doc.values()
        ):
            misses.append(
                not extract_words(call["text"])
                & words_by_doc[documents[top_indices[0]][0]]
            )
    assert sum(misses) <= 0.1 * len(misses)


@pytest.mark.parametrize(
    "limit", [joins.MAX_BROADCAST_BYTES, 0], ids=["few changes", "many changes"]
)
def test_sync_encodes_only_new_and_changed_texts(
    market, lake, stop_at, monkeypatch, limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)

    def make_constant_encoder(value, name="marker"):
        return TextModel(name, lambda text: F.array(F.lit(value).cast("float")))

    corpus = market.corpus
    added_id, removed_id, reembedded_id, relabelled_id = (
        key for (key,) in sorted(values(corpus, "article_id"))[:4]
    )
    refresh_index(
        lake, corpus.filter(corpus.article_id != added_id), make_constant_encoder(1)
    )
    before = lake.read("search_index")

    updated_corpus = corpus.filter(corpus.article_id != removed_id).withColumns(
        {
            "search_text": F.when(
                corpus.article_id == reembedded_id, F.concat("search_text", F.lit(" "))
            ).otherwise(corpus.search_text),
            "sentiment": F.when(
                corpus.article_id == relabelled_id, "revised"
            ).otherwise(corpus.sentiment),
        }
    )
    stop_at("search_index")
    with pytest.raises(Stopped):
        refresh_index(lake, updated_corpus, make_constant_encoder(2))
    assert_same_result(lake.read("search_index"), before)

    refresh_index(lake, updated_corpus, make_constant_encoder(2))
    after = lake.read("search_index")
    assert to_multiset(after.filter("embedding[0] = 2"), "article_id") == {
        (added_id,): 1,
        (reembedded_id,): 1,
    }
    assert_same_result(
        after.drop("embedding"),
        build_index_entries(updated_corpus, make_constant_encoder(2)).drop("embedding"),
    )
    actions = dict(values(sync_actions(before, after), "article_id", "sync_action"))
    assert [
        actions[key] for key in (added_id, removed_id, reembedded_id, relabelled_id)
    ] == ["ADDED", "REMOVED", "REEMBEDDED", "KEPT"]

    with pytest.raises(EncoderMismatchError):
        refresh_index(lake, corpus, make_constant_encoder(3, name="another encoder"))
    assert_same_result(lake.read("search_index"), after)
    refresh_index(
        lake,
        updated_corpus,
        make_constant_encoder(3, name="another encoder"),
        rebuild=True,
    )
    assert set(values(lake.read("search_index"), "embedding")) == {((3.0,),)}


def test_encoder_with_the_same_name_but_different_dimensions_is_rejected(market, lake):
    def make_encoder(dimensions):
        return TextModel(
            "model", lambda text: F.array_repeat(F.lit(1).cast("float"), dimensions)
        )

    refresh_index(lake, market.corpus, make_encoder(2))
    with pytest.raises(EncoderMismatchError, match="2 values"):
        refresh_index(lake, market.corpus, make_encoder(3))
    with pytest.raises(EncoderMismatchError, match="2 values"):
        search_lake(lake, market.calls, make_encoder(3))
    assert (
        lake.table("search_index").version()
        == lake.table("news_for_search").version()
        == 1
    )


def test_small_sync_writes_only_changed_entries(spark, market, lake):
    refresh_index(lake, market.corpus.filter("article_id != 'a7'"))
    files_before = set(lake.read("search_index").inputFiles())
    refresh_index(lake, market.corpus)
    files_after = set(lake.read("search_index").inputFiles())
    assert files_before < files_after and set(
        values(spark.read.parquet(*(files_after - files_before)), "article_id")
    ) == {("a7",)}


def test_index_build_and_sync_split_a_large_daily_partition_across_tasks(
    spark, lake, configure, monkeypatch
):
    configure({"spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"})
    monkeypatch.setattr(tables, "MAX_SLICE_ROWS", 100)

    def make_corpus(size):
        columns = (
            "string(id) AS article_id",
            "'word' || id AS search_text",
            "timestamp'2025-02-01' AS ingested_at",
        )
        return spark.range(size).selectExpr(*columns)

    for size in (400, 900):
        refresh_index(lake, make_corpus(size))
        assert (
            max(
                pq.read_metadata(file).num_rows
                for file in lake.read("search_index").inputFiles()
            )
            <= 150
        )
    assert_same_result(lake.read("search_index"), build_index_entries(make_corpus(900)))


def create_search_calls_df(spark, texts):
    calls = [
        dict(call_id=call_id, tool="search_news", content=text)
        for call_id, text in enumerate(texts)
    ]
    return create_input_df(spark, "tool_calls", calls)


def load_company_names(data_dir):
    names = values(run_sql("silver_companies", data_dir), "name")
    return sorted({name.split()[0] for (name,) in names if extract_words(name)})


@pytest.mark.parametrize(("search", "column"), [(keyword_search, 0), (title_search, 1)])
def test_wildcards_backslashes_and_line_breaks_are_matched_in_the_jvm(
    spark, search, column
):
    titles = {
        "a": "50% UP",
        "b": "snake_case",
        "c": "C:\\Temp (x)",
        "d": "two\nlines",
        "e": "😀",
        "f": "",
    }
    rows = [
        dict(article_id=key, title=title, description="aside", ingested_at=at(1))
        for key, title in titles.items()
    ]
    expected = {
        "": ("abc", "abc"),
        "%": ("a", "abc"),
        "_": ("b", "abc"),
        "___________": ("", "c"),
        "0% up": ("a", "a"),
        "s%e_": ("", "b"),
        "\\": ("c", "c"),
        "\\_emp (_)": ("", "c"),
        "o\nl": ("d", "d"),
        "two_li%s": ("", "d"),
        "😀": ("e", "e"),
        "😀_": ("", ""),
        "s.ake": ("", ""),
        "side": ("abc", ""),
        "upaside": ("", ""),
    }
    results = search(
        clean_news(create_input_df(spark, "raw_news_articles", rows), RUN),
        create_search_calls_df(spark, expected),
    )
    hits = sorted(values(results, "call_id", "position", "article_id"))
    actual = {
        text: "".join(key for call_id, _, key in hits if call_id == i)
        for i, text in enumerate(expected)
    }
    assert actual == {
        text: ids_by_search[column] for text, ids_by_search in expected.items()
    }


def test_text_matching_avoids_python_udfs_and_cross_joins(market):
    queries = (
        market.calls.selectExpr("content AS query_id", "content AS text")
        .dropna()
        .distinct()
    )
    plan = get_final_plan(
        text_matches(
            queries,
            market.news.select("article_id", "title"),
            ["title"],
            wildcards=True,
        )
    )
    assert not re.search("Python|Arrow|NestedLoop|Cartesian", plan)


@pytest.mark.parametrize("times", [1, 10])
def test_company_names_and_rare_words_outrank_hash_collisions(spark, large_dir, times):
    texts = [
        text for (text,) in values(run_sql("search_corpus", large_dir), "search_text")
    ]
    doc_freq = Counter(word for text in texts for word in extract_words(text))
    names = load_company_names(large_dir)[::4]
    rare_words = [word for word, count in doc_freq.items() if count <= 3][::2]
    # Scale up the corpus with copies that keep the structure of the originals but use different words.
    suffixes = ["", *"bcdfghjkl"][:times]
    scaled_texts = (
        re.sub(r"(?<=\w)\b", f"{tag}ß" * bool(tag), text)
        for tag in suffixes
        for text in texts
    )
    corpus = spark.createDataFrame(
        pa.table({"search_text": list(scaled_texts)})
    ).repartition(8)
    index = DEFAULT_ENCODER.embed(corpus, "search_text").selectExpr(
        "search_text AS article_id", "embedding"
    )
    hits = text_search(index, create_search_calls_df(spark, names + rare_words))
    top_hits = dict(values(hits.filter("position = 1"), "call_id", "article_id"))
    misses = [
        not extract_words(query) & extract_words(top_hits[call_id])
        for call_id, query in enumerate(names + rare_words)
    ]
    assert np.mean(misses[: len(names)]) < 0.1 and np.mean(misses[len(names) :]) < 0.1


def assert_high_recall(approximate, exact):
    approx_hits, exact_hits = (
        sorted(values(result, "call_id", "position", "score", "article_id"))
        for result in (approximate, exact)
    )
    assert [row[:2] for row in approx_hits] == [row[:2] for row in exact_hits]
    assert len({(row[0], row[3]) for row in approx_hits}) == len(approx_hits)
    cutoff_scores = {call_id: score for call_id, _, score, _ in exact_hits}
    assert sum(
        score >= cutoff_scores[call_id] for call_id, _, score, _ in approx_hits
    ) >= 0.92 * len(approx_hits)


def test_synced_index_search_has_high_recall(spark, data_dir):
    hits = QUERIES["synced_index_search"](spark, data_dir).toArrow()
    assert_high_recall(hits, QUERIES["text_search"](spark, data_dir))
    corpus = run_sql("search_corpus", data_dir)
    display_columns = ("article_id", "ticker", "title", "sentiment", "published_utc")
    assert set(values(hits, *display_columns)) <= set(values(corpus, *display_columns))
    assert set(values(hits, "indexed_documents")) <= {(len(corpus),)}


def test_synced_index_search_has_high_recall_with_a_dense_encoder(
    spark, large_dir, lake
):
    train_encoder(lake, Market(Inputs(spark, large_dir), RUN).corpus)
    encoder = load_encoder(lake)
    assert_high_recall(
        *(
            QUERIES[name](spark, large_dir, encoder)
            for name in ("synced_index_search", "text_search")
        )
    )


def test_index_stays_searchable_after_a_failed_sync_and_has_high_recall_after_retry(
    spark, large_dir, lake, stop_at
):
    market = Market(Inputs(spark, large_dir), RUN)
    calls = create_search_calls_df(spark, load_company_names(large_dir))
    refresh_index(lake, market.before(Run.at("2025-02-22")).corpus)
    refresh_approximate_index(lake)
    hits_before = search_lake(lake, calls.filter("call_id = 7")).toArrow()

    refresh_index(lake, market.corpus)
    stop_at("search_postings")
    with pytest.raises(Stopped):
        refresh_approximate_index(lake)
    assert_same_result(search_lake(lake, calls.filter("call_id = 7")), hits_before)
    refresh_approximate_index(lake)
    assert_high_recall(
        search_lake(lake, calls), text_search(lake.read("search_index"), calls)
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_every_document_with_a_common_word_is_scored(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    # The common word has the same weight in every synthetic text, so only the embeddings determine the ranking.
    text_expr = "concat_ws(' ', array('terminal', 'platform', 'other')[id % 3], 'name' || id, 'kind' || id, 'site' || id)"
    corpus = spark.range(6000).selectExpr(
        "string(id) AS article_id", f"{text_expr} AS text"
    )
    vectors = checkpointed(DEFAULT_ENCODER.embed(corpus, "text").drop("text"))
    query_rows = [
        (text, scans.MAX_HITS, text)
        for text in ("terminal", "platform", "platform name4", "name5", "absent")
    ]
    queries = spark.createDataFrame(query_rows, "query_id string, k int, text string")
    queries = checkpointed(DEFAULT_ENCODER.embed(queries, "text"))
    hits = search_postings(build_word_postings(corpus, "text"), vectors, queries)
    assert_same_result(hits, scans.scan_documents(queries, vectors, COSINE).toArrow())
