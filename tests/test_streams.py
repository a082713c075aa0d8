"""Check that each stream matches its batch equivalent given out-of-order micro-batches and mid-batch failures."""

import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from afterbell import Inputs
from afterbell.market import Market
from afterbell.operators.corpus import build_company_documents, build_index_entries
from afterbell.operators.feeds import COMPANIES, PRICES
from afterbell.operators.joins import restrict_to
from afterbell.operators.workspace import with_origin
from afterbell.schemas import RAW_KEYS
from afterbell.sources.landing import land_responses, stream_responses
from afterbell.streaming import bronze
from afterbell.streaming.bronze import stream_ingest
from afterbell.streaming.changes import stream_daily_counts, stream_events
from afterbell.streaming.news import current_sentiment, stream_index, stream_sentiment
from afterbell.streaming.prices import stream_latest_prices
from afterbell.streaming.runner import read_stream_state
from afterbell.streaming.watchlists import stream_watchlist_calls
from tests.support import (
    RUN,
    create_arrow_table,
    assert_same_result,
    at,
    to_multiset,
    day,
    get_final_plan,
    run_sql,
    values,
)


@pytest.fixture
def inputs(spark, awkward_dir):
    return Inputs(spark, awkward_dir)


@pytest.fixture
def deliver(spark, awkward_dir, tmp_path, stop_at):
    """Stream a table in random batches, restarting for each and injecting failures on writes to the given tables."""

    def run(table, start_query, fail_before_write, fail_after_write=()):
        rows = pq.read_table(f"{awkward_dir}/{table}.parquet")
        shuffled_indices = random.Random(7).sample(range(len(rows)), len(rows))
        source_dir = tmp_path / "arrivals" / f"{table}.parquet"
        source_dir.mkdir(parents=True)
        stream = Inputs(spark, str(source_dir.parent)).stream(table)
        failure_schedule = [None, *fail_before_write, *fail_after_write, None]
        for part, failing_table in enumerate(failure_schedule):
            pq.write_table(
                rows.take(shuffled_indices[part :: len(failure_schedule)]),
                source_dir / f"part-{part}.parquet",
            )
            if failing_table:
                stop_at(failing_table, after=part > len(fail_before_write))
                with pytest.raises(StreamingQueryException, match="Stopped"):
                    start_query(stream).awaitTermination()
            start_query(stream).awaitTermination()

    return run


def test_responses_merge_into_the_raw_tables(inputs, lake, deliver):
    lake.adopt(inputs, *RAW_KEYS)
    registry = inputs.read("ticker_config")
    deliver(
        "feed_responses",
        lambda df: stream_ingest(df, registry, lake),
        ["raw_companies"],
    )
    for name, feed in zip(RAW_KEYS, ("companies", "prices", "news")):
        expected = run_sql(f"bronze_ingest_{feed}", inputs.folder)
        assert_same_result(lake.read(name).drop("raw_json", "response_id"), expected)


@pytest.mark.parametrize("feed", [COMPANIES, PRICES], ids=lambda feed: feed.name)
def test_price_and_company_merges_prune_date_partitions(
    inputs, lake, monkeypatch, feed
):
    plans = []

    def restrict_to_spy(target_df, *args):
        plans.append(get_final_plan(target_df))
        return restrict_to(target_df, *args)

    monkeypatch.setattr(bronze, "restrict_to", restrict_to_spy)
    lake.adopt(inputs, feed.table)
    bronze.merge_arrivals(
        lake, feed, inputs.read("feed_responses"), inputs.read("ticker_config")
    )
    assert re.search(r"PartitionFilters: \[[^]]*_date", plans[0])


def test_landed_json_streams_into_an_empty_lake(spark, inputs, lake, tmp_path):
    landing_dir = str(tmp_path / "landing")
    land_responses(inputs.read("feed_responses"), landing_dir)
    stream_ingest(
        stream_responses(spark, landing_dir), inputs.read("ticker_config"), lake
    ).awaitTermination()
    parsed = run_sql("parsed_articles", inputs.folder)
    expected = parsed.filter(parsed["wins"]).drop_columns("wins")
    assert_same_result(
        lake.read("raw_news_articles").drop("raw_json", "response_id"), expected
    )


def test_changes_are_logged_exactly_once(inputs, lake, deliver):
    deliver("change_feed", lambda df: stream_events(df, lake), ["cdf_events"])
    columns = (
        "source_table",
        "operation",
        "ticker",
        "record_key",
        "snapshot_date",
        "commit_version",
    )
    assert to_multiset(lake.read("cdf_events"), *columns) == to_multiset(
        run_sql("feed_events", inputs.folder), *columns
    )


def test_daily_counts_include_late_rows(inputs, lake, deliver):
    deliver(
        "change_feed", lambda df: stream_daily_counts(df, lake), ["daily_change_counts"]
    )
    assert_same_result(
        lake.read("daily_change_counts"),
        run_sql("stream_change_monitor", inputs.folder),
    )
    assert len(lake.read("daily_change_counts").inputFiles()) == 1


def test_latest_prices_reflect_corrections(inputs, lake, deliver):
    deliver(
        "raw_price_snapshots",
        lambda df: stream_latest_prices(df, lake),
        ["latest_prices"],
        ["latest_prices"],
    )
    assert_same_result(
        lake.read("latest_prices"), run_sql("stream_latest_price", inputs.folder)
    )
    expected_state_keys = (
        inputs.read("raw_price_snapshots").select("ticker", "snapshot_date").distinct()
    )
    assert_same_result(
        read_stream_state(lake, "latest_prices", batch_number=3).select("key.*"),
        expected_state_keys,
    )


def test_invalidated_price_bar_falls_back_to_an_earlier_valid_day_if_any(
    spark, lake, tmp_path
):
    def ingest_and_get_latest(day_number, hour, close):
        bar = dict(
            ticker="AAA",
            snapshot_date=day(day_number),
            ingested_at=at(20, hour),
            open=10.0,
            close=close,
        )
        pq.write_to_dataset(
            create_arrow_table("raw_price_snapshots", [bar]),
            tmp_path / "raw_price_snapshots.parquet",
        )
        stream_latest_prices(
            Inputs(spark, str(tmp_path)).stream("raw_price_snapshots"), lake
        ).awaitTermination()
        return values(lake.read("latest_prices"), "snapshot_date", "flagged")

    assert ingest_and_get_latest(4, hour=1, close=11.0) == [(day(4), True)]
    assert ingest_and_get_latest(3, hour=1, close=10.1) == [(day(4), True)]
    assert ingest_and_get_latest(4, hour=3, close=0.0) == [(day(3), False)]
    assert ingest_and_get_latest(4, hour=2, close=12.0) == [(day(3), False)]
    assert ingest_and_get_latest(3, hour=2, close=None) == []


@pytest.fixture
def count_copies(spark, lake, tmp_path):
    """Run the sentiment stream on a new file of (article_id, hour, ticker, title, sentiment) records."""
    source_dir = tmp_path / "raw_news_articles.parquet"
    source_dir.mkdir()

    def run(*records):
        rows = [
            dict(
                article_id=article_id,
                ingested_at=at(20, hour),
                ticker=ticker,
                title=title,
                sentiment=sentiment,
            )
            for article_id, hour, ticker, title, sentiment in records
        ]
        pq.write_table(
            create_arrow_table("raw_news_articles", rows),
            source_dir / f"part-{len(list(source_dir.iterdir()))}.parquet",
        )
        query = stream_sentiment(
            Inputs(spark, str(tmp_path)).stream("raw_news_articles"), lake
        )
        query.awaitTermination()
        return query

    return run


def test_sentiment_counts_deduplicate_articles_and_skip_invalid_records(
    lake, count_copies
):
    def ingest_and_get_counts(*records):
        count_copies(*records)
        return sorted(
            values(
                current_sentiment(lake),
                "ticker",
                "news_count",
                "positive_count",
                "negative_count",
            )
        )

    invalid = [(None, 1, "AAA", "title", "positive"), ("a", 9, "AAA", None, "negative")]
    valid = ("a", 2, "BBB", "title", "Positive")
    blank = ("", 1, "BBB", "", None)
    assert ingest_and_get_counts(*invalid) == []
    assert ingest_and_get_counts(valid, valid, blank) == [("BBB", 2, 1, 0)]
    assert ingest_and_get_counts() == [("BBB", 2, 1, 0)]
    assert ingest_and_get_counts(
        valid, blank, ("a", 1, "AAA", "title", "negative"), *invalid
    ) == [("BBB", 2, 1, 0)]
    assert ingest_and_get_counts(("a", 2, "AAA", "title", "negative")) == [
        ("AAA", 1, 0, 1),
        ("BBB", 1, 0, 0),
    ]
    assert ingest_and_get_counts(
        ("a", 3, "CCC", "title", "positive"), ("a", 4, "BBB", "title", "odd")
    ) == [("BBB", 2, 0, 0)]


def test_sentiment_state_uses_a_built_in_aggregation_and_stays_bounded_for_a_hot_key(
    lake, count_copies
):
    count_copies(
        ("calm", 1, "AAA", "title", None),
        *(("hot", 1, f"T{n}", "title", None) for n in range(25_000)),
    )
    (state,) = count_copies(
        ("hot", 2, "BBB", "title", None)
    ).lastProgress.stateOperators
    assert (state.operatorName, state.numRowsTotal, state.numRowsUpdated) == (
        "stateStoreSave",
        2,
        1,
    )
    assert all(
        len(row.buf) < 1_000
        for row in read_stream_state(lake, "ticker_sentiment", 1)
        .select("value.buf")
        .collect()
    )
    assert sorted(values(current_sentiment(lake), "ticker", "news_count")) == [
        ("AAA", 1),
        ("BBB", 1),
    ]


def test_streaming_index_matches_a_full_rebuild(inputs, lake, deliver):
    market = Market(inputs, RUN)
    lake.table("search_index").replace(
        build_index_entries(build_company_documents(market.companies, RUN))
    )
    deliver("raw_news_articles", lambda df: stream_index(df, lake), ["search_index"])
    assert_same_result(lake.read("search_index"), build_index_entries(market.corpus))


def test_watchlist_calls_are_applied_in_event_order(inputs, lake, deliver):
    lake.adopt(inputs, "watchlists")
    deliver(
        "tool_calls",
        lambda df: stream_watchlist_calls(df, lake),
        ["watchlists", "watchlist_removals"],
    )
    assert_same_result(
        with_origin(lake.read("watchlists")),
        run_sql("stream_watchlists", inputs.folder),
    )
