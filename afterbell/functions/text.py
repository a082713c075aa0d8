"""Tokenization, hashing and deterministic IDs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delimiter between the ticker, title and description fields of a search text.
FIELD_SEPARATOR = " | "


def words(text: Column) -> Column:
    """Tokenize ``text`` into lowercase runs of Unicode letters or digits. Null yields an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), 0
    )


def distinct_words(text: Column) -> Column:
    """Tokenize ``text`` with ``words`` and remove duplicates."""
    return F.array_distinct(words(text))


def row_hash(*columns: str) -> Column:
    """Compute a 64-bit hash for detecting row differences without shuffling the column values."""
    # xxhash64 skips nulls, so also hash an is-null flag for each column.
    return F.xxhash64(*columns, *map(F.isnull, columns))


def digest(*exprs: str) -> Column:
    """Hash SQL expressions with SHA-256 and return the first 128 bits as hex.

    Values are length-prefixed to distinguish null from an empty string, and ``('a', 'bc')`` from ``('ab', 'c')``.
    """
    concat_args = ", ".join(
        f"coalesce(octet_length(string({expr})) || ':' || {expr}, '-')"
        for expr in exprs
    )
    return F.expr(f"left(sha2(concat({concat_args}), 256), 32)")


def stable_uuid(*exprs: str) -> Column:
    """Derive a deterministic UUID (version 8) from SQL expressions, so a retried write produces the same ID."""
    return F.regexp_replace(
        digest(*exprs), "^(.{8})(.{4}).(.{3}).(.{3})", "$1-$2-8$3-8$4-"
    )
