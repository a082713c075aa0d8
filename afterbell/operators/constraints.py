"""Relational constraints, validated and enforced with joins and aggregations."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterbell.operators.audits import find_duplicate_keys
from afterbell.operators.joins import broadcast_if_small, null_safe_join
from afterbell.operators.unions import union_all
from afterbell.session import checkpointed


@dataclass(frozen=True)
class Check:
    """A row-level constraint. ``broken_if`` is a SQL predicate that is true for rows that violate it."""

    rule: str
    column: str
    broken_if: str


@dataclass(frozen=True)
class Unique:
    """A unique constraint on a column, scoped to the ``within`` columns. Nulls are exempt, as in SQL."""

    column: str
    within: tuple[str, ...] = ()


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key constraint: values in the child column must exist in the parent column."""

    child: str
    column: str
    parent: str
    parent_column: str


def not_null(column: str) -> Check:
    """Require the column to be non-null."""
    return Check("not_null", column, f"`{column}` IS NULL")


def max_length(column: str, code_points: int) -> Check:
    """Require the string length to be at most ``code_points``."""
    return Check("max_length", column, f"length(`{column}`) > {code_points:d}")


def decimal_range(column: str, precision: int, scale: int) -> Check:
    """Require the integer part of the value to fit ``DECIMAL(precision, scale)``."""
    return Check("decimal_range", column, f"abs(`{column}`) >= 1e{precision - scale:d}")


def count_constraint_violations(
    df: DataFrame, constraints: Sequence[Check | Unique]
) -> DataFrame:
    """Count the rows that violate each constraint. All row-level checks share one table scan."""
    checks = [constraint for constraint in constraints if isinstance(constraint, Check)]
    unique_reports = [
        _count_unique_violations(df, constraint)
        for constraint in constraints
        if isinstance(constraint, Unique)
    ]
    return union_all(
        [_count_check_violations(df, checks), *unique_reports]
        if checks
        else unique_reports
    )


def find_orphan_rows(
    tables: Mapping[str, DataFrame], foreign_key: ForeignKey
) -> DataFrame:
    """Return the child rows with no matching parent. Null foreign keys are ignored."""
    child_df = tables[foreign_key.child].dropna(subset=[foreign_key.column])
    return null_safe_join(
        child_df,
        _parent_keys(tables[foreign_key.parent], foreign_key).distinct(),
        [foreign_key.column],
        "left_anti",
    )


def cascade_delete(
    tables: Mapping[str, DataFrame],
    foreign_keys: Sequence[ForeignKey],
    root_table: str,
    delete_keys: DataFrame,
) -> dict[str, DataFrame]:
    """Return the tables after a cascading delete of the ``root_table`` rows that match ``delete_keys``.

    ``delete_keys`` has a subset of the root table's columns. The foreign keys must not form a cycle. If the set
    of deleted parent keys is small, it is broadcast so child tables are filtered without a shuffle.
    """
    remaining = {
        **tables,
        root_table: null_safe_join(
            tables[root_table], delete_keys, delete_keys.columns, "left_anti"
        ),
    }
    child_foreign_keys = [
        foreign_key for foreign_key in foreign_keys if foreign_key.parent == root_table
    ]
    if child_foreign_keys:
        referenced_columns = sorted(
            {foreign_key.parent_column for foreign_key in child_foreign_keys}
        )
        deleted = null_safe_join(
            tables[root_table], delete_keys, delete_keys.columns, "left_semi"
        )
        deleted = broadcast_if_small(
            checkpointed(deleted.select(referenced_columns).distinct())
        )
        for foreign_key in child_foreign_keys:
            remaining = cascade_delete(
                remaining,
                foreign_keys,
                foreign_key.child,
                _parent_keys(deleted, foreign_key),
            )
    return remaining


def _parent_keys(parent_df: DataFrame, foreign_key: ForeignKey) -> DataFrame:
    return parent_df.select(
        F.col(foreign_key.parent_column).alias(foreign_key.column)
    ).dropna()


def _count_check_violations(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    violation_exprs = [
        F.struct(
            F.lit(check.rule), F.lit(check.column), F.count_if(F.expr(check.broken_if))
        )
        for check in checks
    ]
    counts = df.agg(F.array(violation_exprs).alias("results"))
    return counts.select(F.inline("results").alias("rule", "column_name", "violations"))


def _count_unique_violations(df: DataFrame, constraint: Unique) -> DataFrame:
    keys = [*constraint.within, constraint.column]
    return find_duplicate_keys(df.dropna(subset=keys), keys).select(
        F.lit("unique").alias("rule"),
        F.lit(constraint.column).alias("column_name"),
        F.expr("coalesce(sum(copies - 1), 0) AS violations"),
    )
