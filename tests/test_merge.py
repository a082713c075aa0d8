from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from afterbell.operators.dedup import (
    dedup_batch,
    keep_earliest,
    keep_latest,
    latest_rows,
)
from afterbell.operators.merge import (
    evolve_schema,
    insert_if_absent,
    merge_metrics,
    upsert,
)
from tests.support import to_multiset, collect_records

KEYS = st.sampled_from(["a", "A", "", "b", None])
VALUES = st.sampled_from([0, 1, None])


def table(spark, pairs):
    schema = pa.schema([("key", pa.string()), ("value", pa.int64())])
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(key=key, value=value) for key, value in pairs], schema
        )
    )


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    existing=st.lists(st.tuples(KEYS, VALUES), max_size=8),
    incoming=st.dictionaries(KEYS, VALUES),
)
def test_merges_match_reference_model_and_are_idempotent(spark, existing, incoming):
    target_df = table(spark, existing)
    batch_df = table(spark, incoming.items())
    inserted = [
        (key, value) for key, value in incoming.items() if key not in dict(existing)
    ]
    updated = [(key, incoming.get(key, value)) for key, value in existing]
    for merge_fn, expected in (
        (upsert, updated + inserted),
        (insert_if_absent, existing + inserted),
    ):
        merged_df = merge_fn(target_df, batch_df, ["key"])
        assert (
            to_multiset(merged_df)
            == to_multiset(merge_fn(merged_df, batch_df, ["key"]))
            == Counter(expected)
        )


def test_upsert_preserves_columns_from_both_schemas(spark):
    target_df = spark.createDataFrame(
        [("a", 1, "kept"), ("b", 1, "kept")], "key string, value int, note string"
    )
    batch_df = spark.createDataFrame(
        [("a", None, True), ("c", 3, False)], "key string, value int, otc boolean"
    )
    assert evolve_schema(target_df, batch_df).columns == ["key", "value", "note", "otc"]
    expected = [
        ("a", None, "kept", True),
        ("b", 1, "kept", None),
        ("c", 3, None, False),
    ]
    assert to_multiset(upsert(target_df, batch_df, ["key"])) == Counter(expected)


def test_merge_metrics_counts_each_duplicate_target_row_as_updated(spark):
    batch_df = table(spark, [(str(i), 1) for i in range(20)])
    assert collect_records(
        merge_metrics(batch_df.union(batch_df), batch_df, ["key"])
    ) == [
        dict(
            source_rows=20,
            collapsed_rows=0,
            updated_rows=40,
            inserted_rows=0,
            rows_after=40,
        )
    ]


def test_dedup_operators_select_expected_rows_per_key(spark):
    df = table(
        spark,
        [("a", 2), ("a", None), ("a", 1), ("a", 2), (None, 5), (None, 6), ("b", None)],
    )
    assert to_multiset(keep_latest(df, ["key"], "value")) == Counter(
        [("a", 2), (None, 6), ("b", None)]
    )
    assert to_multiset(keep_earliest(df, ["key"], "value")) == Counter(
        [("a", 1), (None, 5), ("b", None)]
    )
    assert to_multiset(dedup_batch(df.repartition(5), ["key"])) == to_multiset(
        keep_earliest(df, ["key"], "value")
    )
    assert to_multiset(latest_rows(df, "key", "value")) == Counter([("a", 2), ("a", 2)])
