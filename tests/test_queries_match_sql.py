"""Check that each exact query returns the same columns, types and rows as its reference SQL statement."""

import json
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from afterbell.queries import sql
from afterbell.queries.catalog import QUERIES
from tests.support import assert_same_result, collect_records, run_sql

EVENT_STATEMENTS = {
    "change_log_bootstrap": "snapshot_events",
    "change_capture": "pending_events",
    "stream_change_events": "feed_events",
}


@pytest.fixture(scope="module")
def results(spark, data_dir, request):
    """Yield a future for each selected query. Queries run concurrently because a single one leaves most cores idle."""
    selected_tests = [
        item for item in request.session.items if "results" in item.fixturenames
    ]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in query_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EVENT_STATEMENTS)
def test_events_match_reference_sql_and_have_unique_ids(spark, data_dir, name):
    events = QUERIES[name](spark, data_dir).toArrow()
    assert len(events["event_id"].drop_null().unique()) == len(events)
    expected = run_sql(EVENT_STATEMENTS[name], data_dir)
    assert_same_result(
        _normalize_snapshots(events.drop_columns("event_id")),
        _normalize_snapshots(expected, drop_nulls=True),
    )


def test_approximate_change_reach_is_within_tolerance_of_exact_counts(spark, data_dir):
    def key_by_table_and_date(result):
        return {
            (row["source_table"], row["commit_date"]): row
            for row in collect_records(result)
        }

    estimated = key_by_table_and_date(QUERIES["change_reach_approx"](spark, data_dir))
    exact = key_by_table_and_date(run_sql("exact_change_reach", data_dir))
    assert estimated.keys() == exact.keys()
    for key, row in exact.items():
        assert estimated[key]["event_count"] == row["event_count"]
        for column in ("day_tickers", "tickers_to_date"):
            assert estimated[key][column] == pytest.approx(row[column], rel=0.05, abs=2)


def _normalize_snapshots(events, drop_nulls=False):
    """Return the events with consistently formatted JSON snapshots, optionally dropping null fields."""
    snapshots = [
        json.dumps(
            {
                name: value
                for name, value in json.loads(text).items()
                if value is not None or not drop_nulls
            }
        )
        for text in events["record_snapshot"].to_pylist()
    ]
    column_index = events.column_names.index("record_snapshot")
    return events.set_column(
        column_index, "record_snapshot", pa.array(snapshots, pa.string())
    )
