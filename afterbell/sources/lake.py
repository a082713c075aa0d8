"""Locations, partitioning and keys of the data lake's tables."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from afterbell.operators.corpus import IS_PROFILE
from afterbell.operators.silver import with_run_columns
from afterbell.run import Run
from afterbell.schemas import SCHEMAS
from afterbell.session import run_concurrently, scratch_folder
from afterbell.sources.inputs import Inputs
from afterbell.sources.tables import BucketedTable, KeyedTable, Table

LAYERS = {
    "config": ("ticker_config",),
    "bronze": (
        "raw_companies",
        "raw_price_snapshots",
        "raw_news_articles",
        "skipped_responses",
    ),
    "silver": ("companies", "price_snapshots", "news_articles", "news_for_search"),
    "gold": (
        "ticker_daily_summary",
        "sector_rankings",
        "sentiment_summary",
        "top_movers",
        "ticker_summary_history",
    ),
    "changes": (
        "cdf_events",
        "cdf_watermarks",
        "cdf_summary",
        "cdf_ticker_totals",
        "daily_change_counts",
        "replica",
    ),
    "search": (
        "search_index",
        "search_postings",
        "cell_centres",
        "cell_tree",
        "cell_vectors",
    ),
    "models": (
        "word_vectors",
        "document_vectors",
        "sentiment_model",
        "predicted_sentiment",
    ),
    "workspace": (
        "watchlists",
        "research_notes",
        "analysis_reports",
        "watchlist_removals",
        "rejected_calls",
        "workspace_events",
        "workspace_event_summary",
    ),
    "live": ("latest_prices", "ticker_sentiment"),
    "reports": (
        "active_tickers",
        "inactive_tickers",
        "raw_batches",
        "keys_before_cleanup",
        "news_after_cleanup",
        "silver_sizes",
        "gold_sizes",
        "index_sizes",
        "workspace_sizes",
        "request_outcomes",
        "sentiment_accuracy",
    ),
}

# Articles are partitioned by ingestion day. Company profiles change on every run, so they get their own partition.
PROFILE_PARTITION = -(2**31)
INGESTION_DAY = f"bigint(if({IS_PROFILE}, {PROFILE_PARTITION}, unix_seconds(ingested_at) DIV 86400))"

# Tables partitioned by day, so that an update rewrites only the affected partitions.
PARTITION_BY = {
    "raw_companies": "run_date",
    "raw_price_snapshots": "snapshot_date",
    "raw_news_articles": "run_date",
    "price_snapshots": "snapshot_date",
    "ticker_summary_history": "snapshot_date",
    "news_articles": INGESTION_DAY,
    "news_for_search": INGESTION_DAY,
    "search_index": INGESTION_DAY,
    "search_postings": INGESTION_DAY,
}

# Bucket columns for tables with no date to partition by.
BUCKET_BY = {
    "companies": "ticker",
    "watchlists": "user_email, ticker",
    "watchlist_removals": "user_email, ticker",
    "rejected_calls": "call_id",
    "latest_prices": "ticker",
    "ticker_sentiment": "ticker",
}

# Unique keys of the incrementally updated tables.
TABLE_KEYS = {
    "companies": ("ticker",),
    "news_articles": ("article_id",),
    "search_index": ("article_id",),
    "watchlists": ("id",),
    "watchlist_removals": ("call_id",),
    "rejected_calls": ("call_id",),
    "latest_prices": ("ticker",),
    "ticker_sentiment": ("ticker",),
}

_LAYER_BY_TABLE = {table: layer for layer, tables in LAYERS.items() for table in tables}


@dataclass(frozen=True)
class Lake:
    """A data lake that stores each table at ``<root>/<layer>/<table>``."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the shared scratch directory."""
        return cls(spark, scratch_folder(spark))

    def table(self, name: str) -> Table:
        """Return the named table, which must be listed in ``LAYERS``."""
        table_args = (
            self.spark,
            self.path(_LAYER_BY_TABLE[name], name),
            SCHEMAS.get(name),
        )
        if name in BUCKET_BY:
            return BucketedTable(*table_args, BUCKET_BY[name], TABLE_KEYS[name])
        return (
            KeyedTable(*table_args, PARTITION_BY[name], TABLE_KEYS[name])
            if name in TABLE_KEYS
            else Table(*table_args, PARTITION_BY.get(name))
        )

    def path(self, *parts: str) -> str:
        """Build a path under the lake root."""
        return "/".join([self.root.rstrip("/"), *parts])

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table."""
        table = self.table(name)
        version = table.version()
        return with_run_columns_for_version(table, version, table.read(version))

    def read_all(self, *names: str) -> dict[str, DataFrame]:
        """Read the current versions of several tables into a dict keyed by table name."""
        return {name: self.read(name) for name in names}

    def create_views(self) -> None:
        """Register the current version of every existing table as a temporary view of the same name."""
        for name in _LAYER_BY_TABLE:
            if self.table(name).exists():
                self.read(name).createOrReplaceTempView(name)

    def replace_all(self, tables: dict[str, DataFrame]) -> None:
        """Overwrite several tables concurrently, rebalancing the rows of day-partitioned tables first."""
        writes = [
            partial(self.table(name).replace, df, name in PARTITION_BY)
            for name, df in tables.items()
        ]
        run_concurrently(self.spark, writes)

    def adopt(self, inputs: Inputs, *names: str) -> None:
        """Initialize missing tables from the input tables of the same name, where available."""
        missing_names = [
            name for name in names if not self.table(name).exists() and inputs.has(name)
        ]
        self.replace_all({name: inputs.read(name) for name in missing_names})


def with_run_columns_for_version(
    table: Table, version: int, df: DataFrame
) -> DataFrame:
    """Recompute a silver table's run columns from the run time of ``version``. Other tables pass through unchanged.

    A run rewrites only changed data, so columns derived from the run time are refreshed on read.
    """
    run_time = table.notes(version).get("run_time")
    return (
        with_run_columns(df, Run.at(run_time))
        if run_time and "processed_at" in df.columns
        else df
    )
