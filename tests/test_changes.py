from collections import Counter

import pyarrow.parquet as pq
import pytest

from afterbell import Inputs
from afterbell.operators.change_log import (
    SOURCES,
    count_changes,
    build_change_events,
    get_change_version_ranges,
)
from afterbell.operators.changes import to_change_feed, replay_changes, diff_snapshots
from afterbell.plans.changes import bootstrap_log, capture_feed
from afterbell.queries.catalog import QUERIES
from afterbell.queries.defaults import PREVIOUS_RUN
from afterbell.schemas import RAW_KEYS
from tests.support import (
    RUN,
    Stopped,
    assert_same_result,
    to_multiset,
    collect_records,
    run_sql,
    values,
    write_inputs,
)


def test_diff_reports_unchanged_rows_only_without_keys(spark):
    df = spark.range(20)
    assert to_multiset(diff_snapshots(df, df, 2, RUN), "_change_type") == {
        ("delete",): 20,
        ("insert",): 20,
    }
    snapshots = [
        df.selectExpr("id", f"{processed_at} AS processed_at")
        for processed_at in (1, 2)
    ]
    assert diff_snapshots(*snapshots, 2, RUN, keys=["id"]).isEmpty()


@pytest.mark.parametrize("keys", [None, ["key"]])
def test_replay_changes_reconstructs_latest_snapshot(spark, keys):
    schema = "key string, value int"
    before_df = spark.createDataFrame(
        [("same", None), ("gone", 1), ("set", None), ("unset", 1), (None, 1)], schema
    )
    after_df = spark.createDataFrame(
        [("same", None), ("new", None), ("set", 1), ("unset", None), (None, 2)], schema
    )
    feed_df = to_change_feed(before_df, "insert", 1, RUN).unionByName(
        diff_snapshots(before_df, after_df, 2, RUN, keys)
    )
    assert_same_result(
        replay_changes(feed_df.union(feed_df), ["key"]).drop("commit_version"), after_df
    )


def test_added_column_counts_as_change_only_when_non_null(spark):
    after_df = spark.range(2).selectExpr("id", "if(id = 1, true, NULL) AS otc")
    changes_df = diff_snapshots(spark.range(2), after_df, 2, RUN, ["id"])
    expected = [("update_preimage", 1, None), ("update_postimage", 1, True)]
    assert to_multiset(changes_df, "_change_type", "id", "otc") == Counter(expected)


@pytest.mark.parametrize("stopped_table", ["cdf_events", "cdf_watermarks"])
def test_restarted_capture_logs_each_event_exactly_once(
    spark, awkward_dir, lake, stop_at, stopped_table
):
    inputs = Inputs(spark, awkward_dir)
    lake.adopt(inputs, "cdf_watermarks")
    stop_at(stopped_table)
    with pytest.raises(Stopped):
        capture_feed(lake, inputs.read("change_feed"), RUN)
    assert_same_result(lake.read("cdf_watermarks"), inputs.read("cdf_watermarks"))

    columns = (
        "source_table",
        "operation",
        "ticker",
        "record_key",
        "snapshot_date",
        "commit_version",
    )
    expected = to_multiset(run_sql("pending_events", awkward_dir), *columns)
    for _ in range(2):
        capture_feed(lake, inputs.read("change_feed"), RUN)
        assert to_multiset(lake.read("cdf_events"), *columns) == expected
    watermarks = run_sql("change_watermark_advance", awkward_dir).select(
        ["source_table", "last_version", "updated_at"]
    )
    assert_same_result(lake.read("cdf_watermarks"), watermarks)
    assert (
        sum(count for (count,) in values(lake.read("cdf_summary"), "event_count"))
        == expected.total()
    )


def test_rebuild_logs_diff_between_silver_snapshots(spark, data_dir, tmp_path):
    def get_silver_rows_by_key(input_dir, query_name, keys):
        return {
            tuple(row[key] for key in keys): row
            for row in collect_records(run_sql(query_name, input_dir))
        }

    cutoff_filters = [("ingested_at", "<", PREVIOUS_RUN.time)]
    previous_inputs = {
        name: pq.read_table(
            f"{data_dir}/{name}.parquet", filters=cutoff_filters
        ).to_pylist()
        for name in RAW_KEYS
    }
    previous_dir = write_inputs(tmp_path, **previous_inputs)
    expected = Counter()
    for (name, source), query_name in zip(
        SOURCES.items(), ("silver_companies", "silver_prices", "silver_news")
    ):
        before, after = (
            get_silver_rows_by_key(input_dir, query_name, source.keys)
            for input_dir in (previous_dir, data_dir)
        )
        for key, row in (before | after).items():
            if before.get(key) != after.get(key):
                operation = (
                    "INSERT"
                    if key not in before
                    else "UPDATE" if key in after else "DELETE"
                )
                expected[
                    name,
                    operation,
                    row["ticker"],
                    row[source.record_key],
                    row.get("snapshot_date"),
                ] += 1

    events_df = QUERIES["silver_change_capture"](spark, data_dir)
    assert (
        to_multiset(
            events_df,
            "source_table",
            "operation",
            "ticker",
            "record_key",
            "snapshot_date",
        )
        == expected
    )


def test_bootstrap_is_skipped_when_log_has_events(spark, lake):
    for ticker in ("AAA", "BBB"):
        bootstrap_log(
            lake,
            {
                "companies": spark.createDataFrame(
                    [(ticker, None)], "ticker string, name string"
                )
            },
            RUN,
        )
    assert values(lake.read("cdf_events"), "record_snapshot", "captured_at") == [
        ('{"ticker":"AAA"}', RUN.time)
    ]
    assert lake.table("cdf_watermarks").exists()


def test_change_counts_and_version_ranges_are_sorted(spark, awkward_dir):
    events_df = build_change_events(Inputs(spark, awkward_dir).read("change_feed"), RUN)
    summary = run_sql("change_summary", awkward_dir)
    assert values(count_changes(events_df)) == sorted(
        values(summary, "source_table", "operation", "event_count")
    )
    version_ranges = values(
        summary,
        "source_table",
        "operation",
        "event_count",
        "first_version",
        "latest_version",
    )
    assert values(get_change_version_ranges(events_df)) == sorted(
        version_ranges, key=lambda row: (-row[2], row)
    )
