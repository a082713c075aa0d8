"""Merge a batch into a table by key. Key comparison is null-safe, so replaying a batch never adds rows.

``upsert``, ``insert_if_absent`` and ``filter_new_rows`` require a batch with one row per key; see
``dedup_batch`` and ``keep_latest``. The target may contain duplicate keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterbell.operators.joins import null_safe_join
from afterbell.operators.unions import union_all


def new_columns(target: DataFrame, batch: DataFrame) -> list[str]:
    """Return the names of the batch columns that are missing from the target."""
    return [column for column in batch.columns if column not in target.columns]


def evolve_schema(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Add the batch's new columns to the target, filled with nulls."""
    null_columns = {
        name: F.lit(None).cast(batch.schema[name].dataType)
        for name in new_columns(target, batch)
    }
    return target.withColumns(null_columns)


def filter_new_rows(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not in the target."""
    return null_safe_join(batch, target.select(*keys).distinct(), keys, "left_anti")


def insert_if_absent(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Append only the batch rows with new keys to the target, preserving the lineage of existing rows."""
    return union_all([target, filter_new_rows(target, batch, keys)])


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Update matching target rows from the batch and insert the batch rows with new keys.

    Every matching target row takes all the batch's values, including nulls. Target-only columns keep their
    values. This uses a left join and an anti join because Spark cannot split skewed partitions in a full outer join.
    """
    evolved_target = evolve_schema(target, batch)
    updates = batch.selectExpr(*(f"`{key}`" for key in keys), "struct(*) AS _update")
    columns = [
        (
            f"if(_update IS NULL, `{name}`, _update.`{name}`) AS `{name}`"
            if name in batch.columns
            else f"`{name}`"
        )
        for name in evolved_target.columns
    ]
    updated = null_safe_join(evolved_target, updates, keys, "left").selectExpr(*columns)
    return union_all([updated, filter_new_rows(target, batch, keys)])


def merge_metrics(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    update_existing: bool = True,
) -> DataFrame:
    """Compute one row of merge metrics without performing the merge. The batch may contain duplicate keys."""
    tagged_keys = [
        target.select(*keys).selectExpr("*", "false AS _in_batch"),
        batch.select(*keys).selectExpr("*", "true AS _in_batch"),
    ]
    key_counts = (
        union_all(tagged_keys)
        .groupBy(*keys)
        .agg(
            F.expr("count_if(_in_batch) AS _arrived"),
            F.expr("count_if(NOT _in_batch) AS _stored"),
        )
    )
    return key_counts.selectExpr(
        "coalesce(sum(_arrived), 0) AS source_rows",
        "coalesce(sum(_arrived), 0) - count_if(_arrived > 0) AS collapsed_rows",
        f"coalesce(sum(if({update_existing} AND _arrived > 0, _stored, 0)), 0) AS updated_rows",
        "count_if(_stored = 0) AS inserted_rows",
        "coalesce(sum(_stored), 0) + count_if(_stored = 0) AS rows_after",
    )
