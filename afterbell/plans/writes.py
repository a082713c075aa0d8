"""Merge batches into stored tables at a cost that scales with batch size rather than table size."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterbell.operators.joins import restrict_to
from afterbell.operators.merge import filter_new_rows, upsert
from afterbell.session import checkpointed
from afterbell.sources.tables import Table


def distinct_days(df: DataFrame, *columns: str) -> list[date]:
    """Return the sorted distinct dates in the given columns. Dates have low cardinality, so collecting is safe."""
    dates = df.select(F.explode(F.array(*columns)).alias("day")).dropna().distinct()
    return sorted(row.day for row in dates.collect())


def upsert_days(
    table: Table, batch: DataFrame, keys: Sequence[str], dates: Sequence[date]
) -> None:
    """Upsert a batch into the given date partitions, which must cover all batch rows and the rows they match."""
    table.replace_partitions(upsert(table.read(partitions=dates), batch, keys), dates)


def exclude_existing_keys(
    table: Table, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not in the table. Only the table's key columns are read."""
    batch = checkpointed(batch)
    return filter_new_rows(restrict_to(table.read(), batch, keys), batch, keys)


def append_new_rows(table: Table, batch: DataFrame, keys: Sequence[str]) -> None:
    """Append the batch rows whose key is not already in the table."""
    table.append(exclude_existing_keys(table, batch, keys))
