"""Test workspace operations with synthetic users and requests."""

import pytest

from afterbell import Inputs, Run
from afterbell.operators.constraints import (
    ForeignKey,
    Unique,
    cascade_delete,
    count_constraint_violations,
    find_orphan_rows,
)
from afterbell.operators.relational import COMPANY_TABLES
from afterbell.operators.workspace import (
    USER_TABLES,
    apply_watchlist_calls,
    build_notes,
    remove_from_watchlist,
    with_origin,
)
from afterbell.plans.deletes import delete_untracked_companies
from afterbell.plans.workspace import apply_write_calls, capture_write_calls
from tests.support import (
    Stopped,
    assert_same_result,
    at,
    to_multiset,
    create_input_df,
    run_sql,
    values,
)


def make_tool_call(call_id, tool, hour, name=None, **arguments):
    base_fields = dict(
        call_id=call_id,
        user_email="ana@example.com",
        called_at=at(24, hour),
        ticker="aaa",
    )
    return dict(base_fields, tool=tool, watchlist_name=name, **arguments)


def stored(spark, *watchlist_names):
    entry = dict(user_email="ana@example.com", ticker="AAA", added_at=at(28))
    return create_input_df(
        spark,
        "watchlists",
        [dict(entry, id=str(name), watchlist=name) for name in watchlist_names],
    )


def test_calls_apply_after_existing_rows_in_timestamp_then_id_order(spark):
    calls = [
        make_tool_call(1, "add_to_watchlist", hour=12),
        make_tool_call(2, "add_to_watchlist", hour=10),
        make_tool_call(3, "remove_from_watchlist", hour=10),
        make_tool_call(4, "add_to_watchlist", hour=10),
        make_tool_call(5, "add_to_watchlist", hour=8),
    ]
    result_df = apply_watchlist_calls(
        stored(spark, "Chips"), create_input_df(spark, "tool_calls", calls)
    )
    assert sorted(values(with_origin(result_df), "origin")) == [
        ("call:1",),
        ("call:4",),
    ]


@pytest.mark.parametrize(
    ("ignore_case", "left"), [(True, {"None"}), (False, {"None", "CHIPS"})]
)
def test_watchlist_name_matching_respects_ignore_case(spark, ignore_case, left):
    calls_df = create_input_df(
        spark, "tool_calls", [make_tool_call(1, "remove_from_watchlist", 1, "Chips")]
    )
    remaining_df = remove_from_watchlist(
        stored(spark, "Chips", "CHIPS", None), calls_df, ignore_case
    )
    assert {entry_id for (entry_id,) in values(remaining_df, "id")} == left


def test_note_is_not_truncated_when_max_length_is_none(spark):
    calls_df = create_input_df(
        spark,
        "tool_calls",
        [make_tool_call(1, "save_research_note", 1, content="😀" * 600)],
    )
    assert values(build_notes(calls_df, max_length=None), "note") == [("😀" * 600,)]


def test_apply_write_calls_is_idempotent_after_restart(
    spark, awkward_dir, lake, stop_at
):
    inputs = Inputs(spark, awkward_dir)
    lake.adopt(inputs, *USER_TABLES)
    stop_at("research_notes")
    with pytest.raises(Stopped):
        apply_write_calls(lake, inputs.read("tool_calls"), "desk-model-2")
    summary_df = apply_write_calls(lake, inputs.read("tool_calls"), "desk-model-2")

    query_names = ("stream_watchlists", "research_note_save", "analysis_report_save")
    for table_name, query_name in zip(USER_TABLES, query_names):
        expected = run_sql(query_name, awkward_dir)
        assert_same_result(with_origin(lake.read(table_name)), expected)
        assert len(set(values(lake.read(table_name), "id"))) == len(expected)
        assert (table_name, len(expected)) in values(
            summary_df, "write_table", "row_count"
        )
    assert_same_result(
        lake.read("rejected_calls"), run_sql("rejected_write_calls", awkward_dir)
    )


def test_interrupted_company_delete_completes_on_rerun(
    spark, awkward_dir, lake, stop_at
):
    inputs = Inputs(spark, awkward_dir)
    lake.adopt(inputs, *COMPANY_TABLES)
    stop_at("raw_news_articles")
    with pytest.raises(Stopped):
        delete_untracked_companies(
            lake, lake.read_all(*COMPANY_TABLES), inputs.read("ticker_config")
        )
    assert_same_result(lake.read("raw_companies"), inputs.read("raw_companies"))

    delete_untracked_companies(
        lake, lake.read_all(*COMPANY_TABLES), inputs.read("ticker_config")
    )
    expected = values(
        run_sql("cascade_delete_companies", awkward_dir),
        "table_name",
        "ticker",
        "rows_after",
    )
    for table_name in COMPANY_TABLES:
        expected_counts = {
            (ticker,): row_count
            for table, ticker, row_count in expected
            if table == table_name and row_count
        }
        assert to_multiset(lake.read(table_name), "ticker") == expected_counts


def test_null_foreign_key_is_not_an_orphan_and_survives_cascade_delete(spark):
    tables = {
        "parents": spark.createDataFrame(
            [("a", 1), ("b", 2), (None, 1)], "id string, kind int"
        ),
        "children": spark.createDataFrame(
            [("a",), ("a",), ("b",), ("lost",), (None,), (None,)], "parent string"
        ),
    }
    foreign_key = ForeignKey("children", "parent", "parents", "id")
    assert values(find_orphan_rows(tables, foreign_key)) == [("lost",)]
    remaining = cascade_delete(
        tables, [foreign_key], "parents", spark.createDataFrame([(1,)], "kind int")
    )
    assert to_multiset(remaining["children"]) == {("b",): 1, ("lost",): 1, (None,): 2}
    assert values(
        count_constraint_violations(tables["children"], [Unique("parent")])
    ) == [("unique", "parent", 1)]


def test_each_write_is_logged_exactly_once_across_restarts(
    spark, awkward_dir, lake, stop_at
):
    inputs = Inputs(spark, awkward_dir)
    lake.adopt(inputs, *USER_TABLES)
    for table_name in ("workspace_events", "research_notes"):
        stop_at(table_name)
        with pytest.raises(Stopped):
            capture_write_calls(
                lake, inputs.read("tool_calls"), "desk-model-2", Run.at("2025-03-05")
            )
    capture_write_calls(
        lake, inputs.read("tool_calls"), "desk-model-2", Run.at("2025-03-06")
    )
    expected = run_sql("workspace_change_capture", awkward_dir)
    assert_same_result(lake.read("workspace_events").drop("captured_at"), expected)
    assert sum(
        count
        for (count,) in values(lake.read("workspace_event_summary"), "event_count")
    ) == len(expected)
