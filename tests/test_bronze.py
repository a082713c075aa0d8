import json

import pytest

from afterbell import Inputs
from afterbell.operators.audits import count_table_rows
from afterbell.operators.feeds import PRICES, classify_responses
from afterbell.operators.registry import set_active
from afterbell.plans.bronze import (
    dedup_raw_tables,
    ingest_responses,
    merge_feed,
    restore_raw_tables,
)
from afterbell.plans.registry import load_registry, set_tracking
from afterbell.schemas import RAW_KEYS
from afterbell.sources.landing import land_responses, read_responses
from tests.support import (
    RUN,
    assert_same_result,
    at,
    to_multiset,
    day,
    create_input_df,
    run_sql,
    values,
)


def make_response(feed, results, response_id=1, status=200):
    body = json.dumps({"results": results})
    lineage = dict(batch_id="new", run_date=day(19), ingested_at=at(19))
    return dict(
        lineage,
        response_id=response_id,
        feed=feed,
        ticker="T00",
        status=status,
        body=body,
    )


def read_raw_tables(lake):
    return {name: to_multiset(lake.read(name)) for name in RAW_KEYS}


@pytest.fixture
def inputs(spark, awkward_dir):
    return Inputs(spark, awkward_dir)


def test_initial_load_creates_tables_and_preserves_full_payloads(spark, inputs, lake):
    payloads = {
        "raw_companies": {"name": "Café", "branding": {"logo": ["a", None]}},
        "raw_price_snapshots": {"c": 1.5, "otc": True},
        "raw_news_articles": {
            "id": "a1",
            "title": "😀",
            "image_url": "https://example.com/a.png",
        },
    }
    responses = [
        make_response("companies", payloads["raw_companies"], 1),
        make_response("prices", [payloads["raw_price_snapshots"]], 2),
        make_response("news", [payloads["raw_news_articles"]], 3),
        make_response("news", [], 4, status=500),
    ]
    ingest_responses(
        lake,
        create_input_df(spark, "feed_responses", responses),
        inputs.read("ticker_config"),
    )
    for name, payload in payloads.items():
        assert [
            json.loads(raw_json) for (raw_json,) in values(lake.read(name), "raw_json")
        ] == [payload]
    assert values(lake.read("skipped_responses"), "response_id", "outcome") == [
        (4, "bad_status")
    ]
    assert sorted(values(count_table_rows(lake.read_all(*RAW_KEYS), "new"))) == [
        (name, 1, 1) for name in sorted(RAW_KEYS)
    ]


def test_ingestion_is_idempotent(inputs, lake):
    lake.adopt(inputs, *RAW_KEYS)
    ingest_responses(lake, inputs.read("feed_responses"), inputs.read("ticker_config"))
    after_first_load = read_raw_tables(lake)
    ingest_responses(lake, inputs.read("feed_responses"), inputs.read("ticker_config"))
    assert read_raw_tables(lake) == after_first_load


def test_merge_rewrites_only_date_partitions_in_batch(spark, inputs, lake):
    lake.adopt(inputs, PRICES.table)
    files_before = set(lake.read(PRICES.table).inputFiles())
    responses_df = create_input_df(
        spark, "feed_responses", [make_response("prices", [{"c": 1}])]
    )
    merge_feed(lake, PRICES, responses_df, inputs.read("ticker_config"))
    changed_files = files_before ^ set(lake.read(PRICES.table).inputFiles())
    assert changed_files and all(
        "snapshot_date=2025-02-19" in path for path in changed_files
    )


def test_landed_responses_round_trip_and_malformed_line_is_skipped(
    spark, inputs, tmp_path
):
    responses_df = inputs.read("feed_responses")
    landing_dir = tmp_path / "landing"
    land_responses(responses_df, str(landing_dir))
    assert_same_result(read_responses(spark, str(landing_dir)), responses_df)
    assert_same_result(
        read_responses(spark, str(landing_dir), "news"),
        responses_df.filter("feed = 'news'"),
    )
    # This JSON record is intentionally truncated.
    (landing_dir / "damaged.json").write_text('{"response_id": 9000, "fe\n')
    outcomes_df = classify_responses(
        read_responses(spark, str(landing_dir)), inputs.read("ticker_config")
    )
    assert values(outcomes_df.filter("feed IS NULL"), "outcome") == [("unknown_feed",)]


def test_raw_table_deduplication_is_idempotent_and_reversible(inputs, lake):
    lake.adopt(inputs, *RAW_KEYS)
    original = read_raw_tables(lake)
    versions = dedup_raw_tables(lake)
    deduplicated = read_raw_tables(lake)
    assert all(deduplicated[name] < original[name] for name in RAW_KEYS)
    assert_same_result(
        lake.read("keys_before_cleanup"), run_sql("bronze_key_audit", inputs.folder)
    )
    news_counts = values(lake.read("news_after_cleanup"), "row_count")
    assert (
        sum(row_count for (row_count,) in news_counts)
        == deduplicated["raw_news_articles"].total()
    )
    dedup_raw_tables(lake)
    assert read_raw_tables(lake) == deduplicated
    restore_raw_tables(lake, versions)
    assert read_raw_tables(lake) == original


def test_load_registry_overwrites_table_and_rejects_incomplete_rows(spark, lake):
    with pytest.raises(FileNotFoundError):
        set_tracking(lake, True)
    schema = "ticker string, active boolean"
    for _ in range(2):
        load_registry(lake, spark.createDataFrame([("AAA", True)], schema), RUN)
    for incomplete_row in ((None, True), ("BBB", None)):
        with pytest.raises(ValueError, match="needs a ticker"):
            load_registry(lake, spark.createDataFrame([incomplete_row], schema), RUN)
    assert values(lake.read("ticker_config")) == [
        ("AAA", None, None, True, RUN.time, None)
    ]


def test_set_active_updates_all_tickers(inputs):
    assert set(values(set_active(inputs.read("ticker_config"), False), "active")) == {
        (False,)
    }


def test_ingestion_reads_each_response_once(spark, awkward_dir, lake):
    inputs = Inputs(spark, awkward_dir)
    rows_read = spark.sparkContext.accumulator(0)
    responses_df = inputs.read("feed_responses")

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    ingest_responses(
        lake,
        responses_df.mapInArrow(count_rows, responses_df.schema),
        inputs.read("ticker_config"),
    )
    assert rows_read.value == responses_df.count()
