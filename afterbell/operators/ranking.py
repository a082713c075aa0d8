"""Distributed ranking and row numbering for groups too large for one task.

A window function sorts a whole group in a single task. Here the rows are range-partitioned by the sort order
instead. Each partition (a slice) is numbered independently and then offset by the row count of the preceding slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from afterbell.operators.dedup import SortOrder
from afterbell.operators.joins import null_safe_join
from afterbell.session import checkpointed


def top_n_rows(df: DataFrame, order: SortOrder, limit: int) -> DataFrame:
    """Return the first ``limit`` rows in the given order, with a 1-based ``position`` as the first column."""
    position = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(limit).select(position.alias("position"), "*")


def with_position(
    df: DataFrame, order: SortOrder, within: Sequence[str] = ()
) -> DataFrame:
    """Add a consecutive, 1-based ``position`` within each group. ``order`` should have no ties."""
    numbered = _number_within_slices(
        df.repartitionByRange(*within, *order), F.row_number(), within, order
    )
    joined = _join_slice_offsets(numbered, _slice_offsets(numbered, within), within)
    return joined.select(
        *df.columns, F.expr("int(_number + coalesce(_ahead, 0)) AS position")
    )


def with_rank(
    df: DataFrame,
    value_col: str,
    rank_col: str,
    unique: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add each row's rank within its group by ``value_col``, descending with nulls last.

    Ties share a rank and leave gaps. ``unique`` names a column that distinguishes tied rows, so that
    even a heavily skewed value is spread across many slices.
    """
    order = [F.desc_nulls_last(value_col)]
    numbered = _number_within_slices(
        df.repartitionByRange(*within, *order, unique), F.rank(), within, order
    )

    # A tie that spans slice boundaries keeps the rank from the slice where it starts.
    slices = _slice_offsets(
        numbered,
        within,
        F.max_by(value_col, "_number").alias("_last_value"),
        F.max("_number").alias("_last_number"),
    )
    last_rank = F.expr("min(_ahead + _last_number)").over(
        Window.partitionBy(*within, "_last_value")
    )
    window = Window.partitionBy(*within).orderBy("_slice")
    offsets = slices.withColumn("_last_rank", last_rank).withColumns(
        {
            "_tied_value": F.lag("_last_value").over(window),
            "_tied_rank": F.lag("_last_rank").over(window),
        }
    )
    rank = F.expr(
        f"""CASE WHEN _ahead IS NULL THEN _number WHEN `{value_col}` <=> _tied_value THEN _tied_rank
            ELSE _ahead + _number END"""
    )
    return _join_slice_offsets(numbered, offsets, within).select(
        *df.columns, rank.cast("int").alias(rank_col)
    )


def _number_within_slices(
    df: DataFrame, rank_expr: Column, within: Sequence[str], order: SortOrder
) -> DataFrame:
    sliced = df.withColumn("_slice", F.spark_partition_id())
    slice_window = Window.partitionBy("_slice", *within).orderBy(*order)
    # Range boundaries are sampled, so checkpoint to keep them consistent for all downstream steps.
    return checkpointed(sliced.withColumn("_number", rank_expr.over(slice_window)))


def _slice_offsets(
    numbered: DataFrame, within: Sequence[str], *aggs: Column
) -> DataFrame:
    """Return one row per slice and group, with the given aggregates and the group's row count in preceding slices."""
    preceding_window = (
        Window.partitionBy(*within)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slices = numbered.groupBy("_slice", *within).agg(F.count("*").alias("_size"), *aggs)
    return slices.withColumn(
        "_ahead", F.coalesce(F.sum("_size").over(preceding_window), F.lit(0))
    )


def _join_slice_offsets(
    numbered: DataFrame, offsets: DataFrame, within: Sequence[str]
) -> DataFrame:
    # Only a slice's first group can continue from the previous slice, so at most one row per slice is broadcast.
    return null_safe_join(
        numbered, F.broadcast(offsets.filter("_ahead > 0")), ["_slice", *within], "left"
    )
