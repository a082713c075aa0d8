"""Join helpers that tolerate key skew and check the data size before broadcasting."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
_MAX_ISIN_VALUES = 200


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join on shared key columns using null-safe equality. ``right`` should have few rows per key.

    The left side may be skewed. Adaptive query execution splits a skewed join partition only if both sides
    come directly from a shuffle, which is not the case for a side already grouped by the key. Null-safe keys
    force a new shuffle, so the optimization always applies. The result keeps the left side's key columns, and
    ``where`` is an additional join condition.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(
            f"`{key}` <=> `{right_key}`" for key, right_key in right_keys.items()
        )
    )
    if where is not None:
        condition &= where
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def restrict_to(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter ``df`` to the keys in ``lookup``, which should be checkpointed because the size check evaluates it.

    A small key set is broadcast and filters ``df`` during the scan, so that a small batch never shuffles a large
    table. Above ``MAX_BROADCAST_BYTES``, this falls back to a shuffle join.
    """
    lookup = lookup.select(*keys)
    if not fits_broadcast(lookup):
        return null_safe_join(df, lookup.distinct(), keys, "left_semi")
    # Catalyst can push a subquery, unlike a semi join, below a deduplication in the plan of ``df``.
    # The aliases and fresh column IDs avoid self-join ambiguity when ``lookup`` is derived from ``df``.
    broadcast_keys = F.broadcast(lookup.toDF(*keys)).alias("wanted")
    condition = reduce(
        and_,
        (
            F.col(f"wanted.`{key}`").eqNullSafe(F.col(f"rows.`{key}`").outer())
            for key in keys
        ),
    )
    return df.alias("rows").filter(broadcast_keys.filter(condition).exists())


def filter_by_key(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Like ``restrict_to`` for one non-null key. Small key sets use ``isin`` to enable Parquet predicate pushdown."""
    values = [
        value for (value,) in lookup.select(key).distinct().take(_MAX_ISIN_VALUES + 1)
    ]
    return (
        df.filter(F.col(key).isin(values))
        if len(values) <= _MAX_ISIN_VALUES
        else restrict_to(df, lookup, [key])
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the broadcast size limit. ``df`` should be checkpointed."""
    return F.broadcast(df) if fits_broadcast(df) else df


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` to check whether its estimated uncompressed size is at most ``MAX_BROADCAST_BYTES``."""
    row_bytes = " + ".join(
        f"16L + coalesce({_field_size_expr(field)}, 0)" for field in df.schema
    )
    return (
        df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]
        <= MAX_BROADCAST_BYTES
    )


def _field_size_expr(field: StructField) -> str:
    match field.dataType:
        case StringType():
            return f"octet_length(`{field.name}`)"
        case ArrayType(elementType=NumericType()):
            return f"8L * array_size(`{field.name}`)"
        case ArrayType() | StructType():
            return f"octet_length(to_json(`{field.name}`))"
        case _:
            return "0"
