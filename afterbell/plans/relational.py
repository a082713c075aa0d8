"""Load the silver and user tables into the relational model."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from afterbell.operators.audits import find_duplicate_keys, count_table_rows
from afterbell.operators.constraints import ForeignKey, find_orphan_rows
from afterbell.operators.relational import (
    MODEL_FOREIGN_KEYS,
    MODEL_UNIQUE_KEYS,
    validate_rows,
    build_model_tables,
    build_quarantine,
)
from afterbell.session import checkpointed, run_concurrently
from afterbell.sources.lake import Lake
from afterbell.sources.tables import Table


def load_relational_model(
    lake: Lake, sources: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write, verify and return the eight model tables and a ``quarantine`` table of rejected rows."""
    validated = validate_rows(sources)
    validated = dict(
        zip(
            validated,
            run_concurrently(
                lake.spark, [partial(checkpointed, df) for df in validated.values()]
            ),
        )
    )
    tables = build_model_tables(validated) | {"quarantine": build_quarantine(validated)}
    return store_and_verify(lake, tables, MODEL_FOREIGN_KEYS, MODEL_UNIQUE_KEYS)


def store_and_verify(
    lake: Lake,
    tables: Mapping[str, DataFrame],
    foreign_keys: Sequence[ForeignKey],
    unique_keys: Mapping[str, Sequence[str]],
) -> dict[str, DataFrame]:
    """Overwrite tables in the ``relational`` layer and read them back.

    Raise ``RuntimeError`` if the written data violates a foreign key or unique constraint.
    """
    targets = {
        name: Table(lake.spark, lake.path("relational", name)) for name in tables
    }
    run_concurrently(
        lake.spark, [partial(targets[name].replace, df) for name, df in tables.items()]
    )

    written = {name: table.read() for name, table in targets.items()}
    violations = {
        f"{key.child} without {key.parent}": find_orphan_rows(written, key)
        for key in foreign_keys
    }
    violations |= {
        f"repeated keys of {name}": find_duplicate_keys(written[name], keys)
        for name, keys in unique_keys.items()
    }
    if failed_checks := count_table_rows(violations).filter("row_count > 0").collect():
        raise RuntimeError(f"the stored tables break the model: {failed_checks}")
    return written
