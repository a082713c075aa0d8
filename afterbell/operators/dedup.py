"""Deduplication and top-N selection by key.

Spark plans a limit on ``row_number`` as a partial limit before the shuffle, so each task shuffles only its
local top N rows per key, even for skewed keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from afterbell.operators.joins import restrict_to
from afterbell.session import checkpointed

SortOrder = Sequence[Column | str]


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    output_column: str = "position",
) -> DataFrame:
    """Add a 1-based row number within each key. For keys with unbounded row counts, see ``ranking``."""
    return df.withColumn(
        output_column, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    limit: int,
    output_column: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows per key in the given order, with a 1-based row number."""
    return with_row_number(df, keys, order_by, output_column).filter(
        f"{output_column} <= {limit:d}"
    )


def keep_first(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Keep the first row per key in the given order."""
    return top_n_per_key(df, keys, order_by, 1, "_position").drop("_position")


def keep_latest(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the largest ``order_by`` values."""
    return keep_first(df, keys, [F.desc_nulls_last(column) for column in order_by])


def keep_earliest(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the smallest ``order_by`` values."""
    return keep_first(df, keys, [F.asc_nulls_last(column) for column in order_by])


def dedup_batch(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate an unordered batch by key, breaking ties on non-key columns so retries are deterministic."""
    non_key_columns = [column for column in batch.columns if column not in keys]
    return (
        keep_earliest(batch, keys, *non_key_columns)
        if non_key_columns
        else batch.distinct()
    )


def latest_rows(df: DataFrame, key: str, date_column: str) -> DataFrame:
    """Return the rows with the latest date per key, including ties. Rows with a null key or date are dropped."""
    non_null_df = df.dropna(subset=[key, date_column])
    latest_dates = non_null_df.groupBy(key).agg(F.max(date_column).alias(date_column))
    return restrict_to(non_null_df, checkpointed(latest_dates), [key, date_column])
