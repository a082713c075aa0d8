"""Scalability tests for skew handling, broadcast size limits, column pruning and predicate pushdown."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from afterbell.operators import joins
from afterbell.operators.constraints import ForeignKey, cascade_delete
from afterbell.operators.dedup import keep_latest
from afterbell.operators.merge import upsert
from afterbell.operators.postings import with_vectors
from afterbell.operators.ranking import with_position, with_rank
from afterbell.queries.catalog import QUERIES
from afterbell.session import checkpointed, run_concurrently, scratch_folder
from afterbell.sources import inputs
from tests.support import assert_same_result, get_final_plan

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "13",
}
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4KB",
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows share one key and a third share one value."""
    return spark.range(30_000, numPartitions=8).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 50 != 1 THEN string(id % 400) END AS key",
        "CASE WHEN id % 9 < 3 THEN 0D WHEN id % 7 != 0 THEN hash(id) % 500 / 10 END AS value",
    )


@pytest.mark.parametrize("within", [[], ["key"]])
def test_distributed_ranking_matches_window_functions(configure, skewed, within):
    configure(MANY_PARTITIONS_CONF)
    window = Window.partitionBy(*within).orderBy(F.desc_nulls_last("value"))
    ranked = with_rank(skewed, "value", "rank", unique="id", within=within)
    assert_same_result(ranked, skewed.withColumn("rank", F.rank().over(window)))

    order_by = [F.desc_nulls_last("value"), "id"]
    numbered = with_position(skewed, order_by, within)
    assert_same_result(
        numbered,
        skewed.withColumn("position", F.row_number().over(window.orderBy(*order_by))),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_applies_when_the_other_side_is_grouped_by_the_join_key(
    configure, skewed, how
):
    configure(NO_BROADCAST_CONF | LOW_SKEW_THRESHOLD_CONF)
    aggregated = skewed.groupBy("key").agg(F.max("id").alias("last"))
    assert "skew=true" in get_final_plan(
        joins.null_safe_join(skewed, aggregated, ["key"], how)
    )


def test_upsert_uses_a_skew_join_for_a_skewed_target(configure, skewed):
    configure(NO_BROADCAST_CONF | LOW_SKEW_THRESHOLD_CONF)
    assert "skew=true" in get_final_plan(
        upsert(skewed, keep_latest(skewed, ["key"], "id"), ["key"])
    )


def test_deduplication_applies_a_partial_group_limit_before_the_shuffle(skewed):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_final_plan(keep_latest(skewed, ["key"], "id")),
    )


def test_keys_are_broadcast_only_within_the_size_limit(configure, skewed, monkeypatch):
    configure(NO_BROADCAST_CONF)
    filter_keys = checkpointed(skewed.filter("id < 100"))
    broadcast = joins.restrict_to(skewed, filter_keys, ["key"])
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    shuffled = joins.restrict_to(skewed, filter_keys, ["key"])
    assert "Broadcast" in get_final_plan(
        broadcast
    ) and "Broadcast" not in get_final_plan(shuffled)
    assert_same_result(broadcast, shuffled)


@pytest.mark.parametrize(
    "limit", [0, 5000], ids=["many ids", "few ids with many words"]
)
def test_joining_postings_to_vectors_shuffles_each_side_once_without_sorting(
    spark, configure, monkeypatch, limit
):
    configure(NO_BROADCAST_CONF)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    documents = spark.range(200).selectExpr(
        "string(id) AS article_id",
        "array(float(id)) AS embedding",
        "array_repeat('word', 20) AS words",
    )
    candidates = documents.filter("int(article_id) % 2 = 0")
    joined = with_vectors(
        checkpointed(candidates.drop("embedding")),
        checkpointed(documents.drop("words")),
    )
    assert re.findall(r"\b(Exchange|Sort) ", get_final_plan(joined)) == [
        "Exchange",
        "Exchange",
    ]
    assert_same_result(joined, candidates)


def test_small_key_filter_is_pushed_below_deduplication(skewed):
    filter_keys = checkpointed(skewed.filter("id < 3"))
    filtered = joins.restrict_to(
        keep_latest(skewed, ["key"], "id"), filter_keys, ["key"]
    )
    plan = get_final_plan(filtered)
    assert plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")
    assert {row.key for row in filtered.collect()} == {"hot", None, "2"}


def test_restrict_to_supports_repeated_self_joins(skewed):
    join_columns = ["key", "id"]
    filter_keys = checkpointed(skewed.groupBy("key").agg(F.max("id").alias("id")))
    for _ in range(2):
        filter_keys = checkpointed(joins.restrict_to(skewed, filter_keys, join_columns))
        assert_same_result(filter_keys, keep_latest(skewed, ["key"], "id"))


def test_small_cascade_delete_does_not_shuffle_the_child_table(configure, skewed):
    configure(NO_BROADCAST_CONF)
    tables = {"parents": skewed.select("key").distinct(), "children": skewed}
    foreign_keys = [ForeignKey("children", "key", "parents", "key")]
    children = cascade_delete(
        tables, foreign_keys, "parents", skewed.filter("id = 0").select("key")
    )["children"]
    assert (
        "hashpartitioning" not in get_final_plan(children)
        and children.count() == 20_000
    )


def test_daily_summary_runs_in_the_jvm_and_prunes_unused_columns(
    spark, configure, sample_dir
):
    configure(NO_BROADCAST_CONF | {"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_final_plan(QUERIES["ticker_daily_summary"](spark, sample_dir))
    assert not re.search("Python|Arrow|SinglePartition|NestedLoop|Cartesian", plan)
    assert not re.search(r"ReadSchema: .*[<,](raw_json|description|keywords):", plan)
    # Expect two shuffles each for price bars and articles, one each for profiles and the registry, and none for joins.
    assert len(re.findall(r"- Exchange ", plan)) == 6


def test_request_filters_are_pushed_down_to_the_scan(spark, configure, sample_dir):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    assert "EqualTo(tool,get_price_data)" in get_final_plan(
        QUERIES["price_lookup"](spark, sample_dir)
    )


def test_only_large_unsplittable_files_are_repartitioned_across_all_cores(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    tables = inputs.Inputs(spark, sample_dir)
    assert "Exchange" not in get_final_plan(tables.read_spread("feed_responses"))
    monkeypatch.setattr(inputs, "MIN_ROWS_TO_SPREAD", 100)
    repartitioned = tables.read_spread("feed_responses")
    assert repartitioned.select(F.spark_partition_id()).distinct().count() == 8
    assert_same_result(repartitioned, tables.read("feed_responses"))


def test_scratch_folder_is_under_the_shared_checkpoint_directory(spark):
    assert scratch_folder(spark).startswith(
        spark.conf.get("spark.checkpoint.dir") + "/"
    )


def test_concurrent_tasks_all_finish_before_a_failure_is_raised(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: finished.append(spark.range(5).count())]
        )
    assert finished == [5]
