"""Helpers for unioning DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_table_name(
    tables: Mapping[str, DataFrame], name_column: str = "table_name"
) -> DataFrame:
    """Union the tables, prepending a column with each row's source table name."""
    return union_all(
        df.select(F.lit(name).alias(name_column), "*") for name, df in tables.items()
    )
