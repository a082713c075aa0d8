import json
from collections import Counter

import pytest

from afterbell import Inputs, Run
from afterbell.operators.audits import batch_rows
from afterbell.operators.change_log import SOURCES, change_summary
from afterbell.plans.bronze import refresh_batch_report
from afterbell.plans.daily import refresh_lake
from afterbell.plans.gold import GOLD_TABLES
from afterbell.plans.silver import CLEAN_TABLES, refresh_silver, silver_sizes
from afterbell.queries.catalog import QUERIES
from afterbell.schemas import RAW_KEYS
from afterbell.sources.lake import PROFILE_PARTITION
from afterbell.sources.tables import Table
from tests.support import (
    RUN,
    Stopped,
    assert_same_result,
    at,
    to_multiset,
    day,
    get_final_plan,
    create_input_df,
    collect_records,
    values,
)

TABLES = (*RAW_KEYS, *GOLD_TABLES, "cdf_events", "cdf_summary", "search_index")


def snapshot_tables(lake):
    return {name: to_multiset(lake.read(name)) for name in TABLES}


@pytest.fixture(scope="module")
def undisturbed(spark, awkward_dir, tmp_path_factory):
    return snapshot_tables(
        refresh_lake(spark, awkward_dir, str(tmp_path_factory.mktemp("lake")), RUN)
    )


def test_interrupted_run_resumes_from_failed_stage(
    spark, awkward_dir, lake, stop_at, undisturbed
):
    def run_with_failure_at(table_name):
        stop_at(table_name)
        with pytest.raises(Stopped):
            refresh_lake(spark, awkward_dir, lake.root, RUN)

    run_with_failure_at("skipped_responses")
    assert not lake.table("companies").exists()
    run_with_failure_at("news_articles")
    assert not any(
        lake.table(name).exists()
        for name in ("ticker_daily_summary", "cdf_events", "search_index")
    )
    raw_version = lake.table("raw_companies").version()
    run_with_failure_at("cdf_events")
    run_with_failure_at("cdf_summary")
    refresh_lake(spark, awkward_dir, lake.root, RUN)
    assert snapshot_tables(lake) == undisturbed
    assert lake.table("raw_companies").version() == raw_version


def test_rerun_is_idempotent_and_later_runs_log_each_change_exactly_once(
    spark, awkward_dir, lake, undisturbed, stop_at
):
    for _ in range(2):
        refresh_lake(spark, awkward_dir, lake.root, RUN)
    assert snapshot_tables(lake) == undisturbed

    price_response = dict(
        response_id=9000, batch_id="next", feed="prices", ticker="T00", status=200
    )
    price_response.update(
        run_date=day(27),
        ingested_at=at(27),
        body=json.dumps({"results": [{"o": 10, "c": 12}]}),
    )
    responses_df = create_input_df(spark, "feed_responses", [price_response])
    next_run = Run.at("2025-03-06")
    files_before = {
        name: set(lake.read(name).inputFiles())
        for name in ("price_snapshots", "news_articles", "search_index")
    }
    stop_at("cdf_watermarks")
    with pytest.raises(Stopped):
        refresh_lake(spark, awkward_dir, lake.root, next_run, responses=responses_df)
    refresh_lake(
        spark, awkward_dir, lake.root, Run.at("2025-03-07"), responses=responses_df
    )

    rewritten_files = {
        file
        for name, files in files_before.items()
        for file in files - set(lake.read(name).inputFiles())
    }
    assert all(
        f"={PROFILE_PARTITION}/" in file or "=2025-02-27/" in file
        for file in rewritten_files
    )
    assert_same_result(
        lake.read("cdf_summary").drop("processed_at"),
        change_summary(lake.read("cdf_events")),
    )
    events_df = lake.read("cdf_events").filter("commit_version > 0")
    assert values(
        events_df, "source_table", "operation", "ticker", "snapshot_date", "commit_ts"
    ) == [("price_snapshots", "INSERT", "T00", day(27), next_run.time)]
    assert values(
        lake.read("top_movers").filter("ticker = 'T00'"), "daily_return_pct"
    ) == [(20.0,)]


def test_incremental_load_matches_full_load_and_reports_changes(
    spark, sample_dir, tmp_path
):
    responses_df = Inputs(spark, sample_dir).read("feed_responses")
    first_run = Run.at("2025-03-04")
    in_first_batch = responses_df.ingested_at < first_run.timestamp
    root = str(tmp_path / "daily")
    lake = refresh_lake(
        spark,
        sample_dir,
        root,
        first_run,
        responses=responses_df.filter(in_first_batch),
    )
    tables_before = lake.read_all(*SOURCES, "search_index")
    refresh_lake(
        spark, sample_dir, root, RUN, responses=responses_df.filter(~in_first_batch)
    )
    full_load_lake = refresh_lake(spark, sample_dir, str(tmp_path / "whole"), RUN)
    for name in (
        *RAW_KEYS,
        *SOURCES,
        *GOLD_TABLES,
        "news_for_search",
        "search_index",
        "search_postings",
    ):
        assert_same_result(lake.read(name), full_load_lake.read(name))

    def diff_table(name, keys, compare_columns, operations):
        snapshots = collect_records(tables_before[name]), collect_records(
            lake.read(name)
        )
        old, new = (
            {tuple(map(row.get, keys)): row for row in rows} for rows in snapshots
        )
        for key in old.keys() | new.keys():
            if (
                key not in old
                or key not in new
                or any(
                    old[key][column] != new[key][column] for column in compare_columns
                )
            ):
                yield name, operations[(key in old) + 2 * (key in new) - 1], *(
                    *key,
                    None,
                )[:2]

    expected = Counter(
        diff_table(
            "search_index",
            ["article_id"],
            ["search_text"],
            ("REMOVED", "ADDED", "REEMBEDDED"),
        )
    )
    for name, source in SOURCES.items():
        compare_columns = (
            tables_before[name].drop("processed_at", "article_age_days").columns
        )
        expected.update(
            diff_table(
                name, source.keys, compare_columns, ("DELETE", "INSERT", "UPDATE")
            )
        )
    changes_df = QUERIES["daily_refresh_next_day"](spark, sample_dir)
    assert (
        to_multiset(
            changes_df, "source_table", "operation", "record_key", "snapshot_date"
        )
        == expected
    )
    assert (
        len(
            {
                file.rsplit("/", 1)[0]
                for file in changes_df.inputFiles()
                if "/cdf_events/" in file
            }
        )
        == 1
    )
    rescanned_files = [
        file
        for file in changes_df.inputFiles()
        if "/search_index/_write=v00000001-" in file
    ]
    assert len(rescanned_files) < len(tables_before["search_index"].inputFiles())


def test_raw_deletes_propagate_to_silver_tables(spark, awkward_dir, lake):
    lake.adopt(Inputs(spark, awkward_dir), *RAW_KEYS)
    refresh_silver(lake, Run.at("2025-03-01"))
    for raw_table in map(lake.table, RAW_KEYS):
        partitions = sorted(raw_table.partitions_of(raw_table.read()))[-3:]
        raw_table.replace_partitions(
            raw_table.read(partitions=partitions).filter(
                "hash(ticker, ingested_at) % 2 = 0"
            ),
            partitions,
        )
    refresh_silver(lake, RUN)
    for name, (source, transform) in CLEAN_TABLES.items():
        assert_same_result(lake.read(name), transform(lake.read(source), RUN))


def test_batch_report_refreshes_without_rescanning_unchanged_files(
    spark, lake, monkeypatch
):
    def create_articles_df(*batches):
        rows = [
            dict(batch_id=batch_id, run_date=day(day_number))
            for batch_id, day_number in batches
        ]
        return create_input_df(spark, "raw_news_articles", rows)

    def spy_replace(table, rows, **metadata):
        scanned_files.update(rows.inputFiles())
        original_replace(table, rows, **metadata)

    for raw_table in map(lake.table, RAW_KEYS):
        raw_table.create_if_missing()
    assert refresh_batch_report(lake).isEmpty()
    news_table = lake.table("raw_news_articles")
    news_table.append(
        create_articles_df(("kept", 1), ("kept", 1), (None, 1), (None, 2), ("gone", 2))
    )
    refresh_batch_report(lake)

    news_table.replace_partitions(create_articles_df(("new", 2), ("kept", 2)), [day(2)])
    scanned_files = set()
    original_replace = Table.replace
    monkeypatch.setattr(Table, "replace", spy_replace)
    for _ in range(2):
        assert_same_result(
            refresh_batch_report(lake), batch_rows(lake.read_all(*RAW_KEYS))
        )
    assert scanned_files and scanned_files.isdisjoint(
        news_table.read(partitions=[day(1)]).inputFiles()
    )


def test_silver_row_counts_reuses_raw_counts_and_handles_empty_tables_and_null_tickers(
    spark, lake
):
    tickers_by_table = {
        "companies": [],
        "price_snapshots": [],
        "news_articles": ["AAA", "AAA", "", None],
    }
    for name, tickers in tickers_by_table.items():
        rows = [(ticker, "id", day(1), at(1)) for ticker in tickers]
        schema = "ticker string, article_id string, snapshot_date date, ingested_at timestamp"
        lake.table(name).replace(spark.createDataFrame(rows, schema))
    raw_counts = [
        ("raw_news_articles", 4),
        ("raw_news_articles", 4),
        ("raw_price_snapshots", 2),
    ]
    counts_df = silver_sizes(
        lake, spark.createDataFrame(raw_counts, "table_name string, row_count long")
    )
    assert sorted(values(counts_df)) == [
        ("companies", 0, 0, 0),
        ("news_articles", 8, 4, 2),
        ("price_snapshots", 2, 0, 0),
    ]
    assert "Join" not in get_final_plan(counts_df)
