"""Build the silver tables and refresh them incrementally from the raw tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterbell.operators.joins import null_safe_join
from afterbell.operators.silver import (
    clean_companies,
    clean_news,
    clean_prices,
    winning_articles,
    winning_profiles,
)
from afterbell.operators.unions import union_with_table_name, union_all
from afterbell.run import Run
from afterbell.schemas import RAW_KEYS
from afterbell.session import checkpointed, run_concurrently
from afterbell.sources.lake import Lake

# Maps each silver table to its raw source table and cleaning function.
CLEAN_TABLES = {
    "companies": ("raw_companies", clean_companies),
    "price_snapshots": ("raw_price_snapshots", clean_prices),
    "news_articles": ("raw_news_articles", clean_news),
}
_DEDUP_FUNCTIONS = {"companies": winning_profiles, "news_articles": winning_articles}


def rebuild_silver(lake: Lake, raw_tables: Mapping[str, DataFrame], run: Run) -> None:
    """Rebuild the three silver tables from the given raw tables, overwriting both data and schema."""
    lake.replace_all(
        {
            name: clean(raw_tables[source], run)
            for name, (source, clean) in CLEAN_TABLES.items()
        }
    )


def refresh_silver(lake: Lake, run: Run) -> None:
    """Refresh the silver tables incrementally, with the same result as a full rebuild from the lake's raw tables.

    Each table records the last raw table version it processed, so only later changes are cleaned.
    """
    run_concurrently(
        lake.spark, [partial(_refresh_table, lake, name, run) for name in CLEAN_TABLES]
    )


def silver_sizes(lake: Lake, raw_counts: DataFrame) -> DataFrame:
    """Return the source row count, row count and distinct ticker count for each stored silver table.

    ``raw_counts`` holds the ``table_name`` and ``row_count`` of each raw table. Partial counts are summed.
    """
    raw_to_silver = {source: name for name, (source, _) in CLEAN_TABLES.items()}
    source_counts = raw_counts.selectExpr(
        "table_name", "row_count AS source_rows"
    ).replace(raw_to_silver, subset="table_name")
    silver_rows = union_with_table_name(
        {
            name: lake.read(name).selectExpr("ticker", "true AS written")
            for name in CLEAN_TABLES
        }
    )
    # Placeholder rows ensure that empty tables still appear in the report.
    zero_counts = union_with_table_name(
        dict.fromkeys(CLEAN_TABLES, lake.spark.sql("SELECT 0L AS source_rows"))
    )
    return (
        union_all([zero_counts, source_counts, silver_rows])
        .groupBy("table_name")
        .agg(
            F.expr("sum(source_rows) AS source_rows"),
            F.expr("count(written) AS row_count"),
            F.expr("count(DISTINCT ticker) AS ticker_count"),
        )
    )


def _refresh_table(lake: Lake, name: str, run: Run) -> None:
    source, clean = CLEAN_TABLES[name]
    raw, silver = lake.table(source), lake.table(name)
    since_version = silver.notes().get("raw_version")
    notes = {"raw_version": raw.version(), "run_time": run.time.isoformat()}
    if since_version is None:
        silver.replace(clean(raw.read(), run), rebalance=True, **notes)
    elif name in _DEDUP_FUNCTIONS:
        silver.exchange(*_resolve_changed_keys(lake, name, since_version, run), **notes)
    else:
        changed_dates = raw.changed_partitions(since_version)
        silver.replace_partitions(
            clean(raw.read(partitions=changed_dates), run), changed_dates, **notes
        )


def _resolve_changed_keys(
    lake: Lake, name: str, since_version: int, run: Run
) -> tuple[DataFrame, DataFrame]:
    """Return the existing silver rows and their deduplicated replacements for keys whose raw rows changed.

    New raw rows only need to be deduplicated against the existing silver row. Older raw rows are reread only
    for keys where that row is no longer a candidate.
    """
    source, clean = CLEAN_TABLES[name]
    raw = lake.table(source)
    silver = lake.table(name)
    join_keys = [*RAW_KEYS[source], "ingested_at"]
    added = raw.read_difference(raw.version(), since_version)
    removed = raw.read_difference(since_version, raw.version())
    changed_keys = checkpointed(
        added.select(join_keys).union(removed.select(join_keys))
    )
    existing = checkpointed(silver.lookup(changed_keys, silver.keys))
    incoming = checkpointed(clean(added, run))
    candidates = [
        incoming,
        null_safe_join(existing, changed_keys, join_keys, "left_anti"),
    ]

    invalidated = null_safe_join(existing, changed_keys, join_keys, "left_semi")
    orphaned = checkpointed(
        null_safe_join(invalidated, incoming.select(join_keys), join_keys, "left_anti")
    )
    if not orphaned.isEmpty():
        candidates.append(clean(raw.lookup(orphaned, silver.keys), run))
    return existing, _DEDUP_FUNCTIONS[name](union_all(candidates))
