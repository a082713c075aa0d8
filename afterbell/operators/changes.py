"""Change feed operations: diff table snapshots, replay changes and count net changes.

A change feed row has the table's columns plus ``_change_type``, ``_commit_version`` and ``_commit_timestamp``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterbell.functions.text import row_hash
from afterbell.operators.dedup import keep_first
from afterbell.operators.merge import evolve_schema
from afterbell.operators.unions import union_all
from afterbell.run import Run

_CHANGE_COLUMNS = ("_change_type", "_commit_version", "_commit_timestamp")

# Priorities for selecting a record's preimage and postimage within a version. Higher values take precedence.
_PREIMAGE_PRIORITY = (
    "CASE _change_type WHEN 'update_preimage' THEN 2 WHEN 'delete' THEN 1 END"
)
_POSTIMAGE_PRIORITY = (
    "CASE _change_type WHEN 'update_postimage' THEN 2 WHEN 'insert' THEN 1 END"
)


def to_change_feed(
    df: DataFrame, change_type: str, version: int, run: Run
) -> DataFrame:
    """Convert rows to changes of the given type, using the run timestamp as the commit timestamp."""
    return df.select(
        F.lit(change_type).alias("_change_type"), *_commit_columns(version, run), "*"
    )


def diff_snapshots(
    before: DataFrame,
    after: DataFrame,
    version: int,
    run: Run,
    keys: Sequence[str] | None = None,
    ignore_columns: Sequence[str] = ("processed_at",),
) -> DataFrame:
    """Compute the change feed between two snapshots of a table.

    Without ``keys``, this is treated as an overwrite: every old row is deleted and every new row inserted. With
    ``keys``, which must be unique in both snapshots, only rows that differ outside ``ignore_columns`` are emitted.
    Null keys never match, so those rows are emitted as deletes and inserts.
    """
    if keys is None:
        return union_all(
            [
                to_change_feed(before, "delete", version, run),
                to_change_feed(after, "insert", version, run),
            ]
        )
    before = evolve_schema(before, after)
    row_struct = F.struct(before.columns)
    old_df = before.select(*keys, row_struct.alias("old"))
    new_df = evolve_schema(after, before).select(*keys, row_struct.alias("new"))
    unchanged_condition = " AND ".join(
        f"old.`{column}` <=> new.`{column}`"
        for column in before.columns
        if column not in ignore_columns
    )
    changed_rows = old_df.join(new_df, list(keys), "full").selectExpr(
        "old",
        "new",
        f"""explode(CASE WHEN old IS NULL THEN array('insert') WHEN new IS NULL THEN array('delete')
            WHEN NOT ({unchanged_condition}) THEN array('update_preimage', 'update_postimage') END) AS _change_type""",
    )
    row_images = changed_rows.selectExpr(
        "_change_type", f"if({_POSTIMAGE_PRIORITY} IS NULL, old, new) AS image"
    )
    return row_images.select("_change_type", *_commit_columns(version, run), "image.*")


def replay_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rebuild the current table from a change feed, with the ``commit_version`` that last wrote each row.

    The latest version of each key takes precedence. A delete and insert in the same version is a rewrite,
    so the record is retained.
    """
    latest_changes = keep_first(
        changes,
        keys,
        [F.desc("_commit_version"), F.expr(_POSTIMAGE_PRIORITY).desc_nulls_last()],
    )
    current_rows = latest_changes.filter(f"{_POSTIMAGE_PRIORITY} IS NOT NULL")
    return current_rows.withColumn("commit_version", F.col("_commit_version")).drop(
        *_CHANGE_COLUMNS
    )


def count_net_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the records added, removed, modified or rewritten unchanged, per source and version.

    Row images are compared by a 64-bit hash to avoid shuffling or sorting their text columns.
    """
    commit_keys = ["source_table", "_commit_version"]
    value_columns = [
        column
        for column in changes.columns
        if column not in (*commit_keys, *keys, *_CHANGE_COLUMNS)
    ]
    return (
        changes.withColumn("image", row_hash(*value_columns))
        .groupBy(*commit_keys, *keys)
        .agg(
            F.expr(f"max_by(image, {_PREIMAGE_PRIORITY}) AS old"),
            F.expr(f"max_by(image, {_POSTIMAGE_PRIORITY}) AS new"),
        )
        .groupBy("source_table", F.col("_commit_version").alias("commit_version"))
        .agg(
            F.expr("count_if(old IS NULL) AS added"),
            F.expr("count_if(new IS NULL) AS removed"),
            F.expr("count_if(old != new) AS modified"),
            F.expr("count_if(old = new) AS unchanged"),
        )
    )


def _commit_columns(version: int, run: Run) -> list[Column]:
    return [
        F.lit(version).cast("bigint").alias("_commit_version"),
        run.timestamp.alias("_commit_timestamp"),
    ]
