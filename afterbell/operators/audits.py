"""Data quality audits for the raw tables and reconciliation against the silver layer."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from afterbell.functions.signals import return_pct
from afterbell.functions.times import utc_date
from afterbell.operators.silver import (
    VALID_ARTICLE_CONDITION,
    VALID_BAR_CONDITION,
    winning_articles,
    dedup_bars,
    winning_profiles,
)
from afterbell.operators.unions import union_with_table_name, union_all
from afterbell.schemas import RAW_KEYS

Tables = Mapping[str, DataFrame]


def with_key_part(df: DataFrame, raw_table: str) -> DataFrame:
    """Add ``key_part``, the raw table's non-ticker key column, cast to string so tables can be unioned."""
    return df.withColumn("key_part", F.col(RAW_KEYS[raw_table][1]).cast("string"))


def count_table_rows(tables: Tables, batch_id: Column | str | None = None) -> DataFrame:
    """Count the rows in each table and, if ``batch_id`` is given, the rows written by that batch."""
    counts = [F.count("*").alias("row_count")]
    if batch_id is not None:
        counts.append(F.count_if(F.col("batch_id") == batch_id).alias("batch_rows"))
    return union_with_table_name({name: df.agg(*counts) for name, df in tables.items()})


def get_latest_batch_id(tables: Tables) -> Column:
    """Return the most recently ingested batch ID across the raw tables as a scalar subquery."""
    lineage = union_all(df.select("batch_id", "ingested_at") for df in tables.values())
    batches = lineage.groupBy("batch_id").agg(F.max("ingested_at").alias("ingested_at"))
    return batches.select(
        F.max_by("batch_id", F.struct("ingested_at", "batch_id"))
    ).scalar()


def compare_row_counts(before: Tables, after: Tables, column: str) -> DataFrame:
    """Count rows before and after a change, grouped by table and ``column``."""
    snapshots = [
        union_with_table_name(
            {
                name: df.selectExpr(column, f"{is_before} AS earlier")
                for name, df in tables.items()
            }
        )
        for tables, is_before in ((before, True), (after, False))
    ]
    return (
        union_all(snapshots)
        .groupBy("table_name", column)
        .agg(
            F.expr("count_if(earlier) AS rows_before"),
            F.expr("count_if(NOT earlier) AS rows_after"),
        )
    )


def audit_keys(tables: Tables, keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """Compare each table's row count with its distinct key count. Keys containing nulls are included."""
    return union_with_table_name(
        {
            name: _count_by_key(df, keys[name]).selectExpr(
                "coalesce(sum(copies), 0) AS row_count",
                "count(*) AS distinct_keys",
                "coalesce(sum(copies), 0) - count(*) AS surplus_rows",
            )
            for name, df in tables.items()
        }
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their row count in ``copies``."""
    return _count_by_key(df, keys).filter("copies > 1")


def batch_lineage(raw: DataFrame) -> DataFrame:
    """Return the first run date and row count of each batch in a raw table."""
    return raw.groupBy("batch_id").agg(
        F.min("run_date").alias("first_run"), F.count("*").alias("row_count")
    )


def batch_rows(tables: Tables) -> DataFrame:
    """Count rows per raw table and batch, alongside each table's total row count."""
    batches = union_with_table_name(
        {name: df.select("batch_id") for name, df in tables.items()}
    )
    return _with_total_rows(
        batches.groupBy("table_name", "batch_id").agg(F.count("*").alias("batch_rows"))
    )


def update_batch_row_counts(
    previous_counts: DataFrame, inserted: Tables, deleted: Tables
) -> DataFrame:
    """Incrementally update a ``batch_rows`` result with the rows inserted and deleted since."""
    deltas = [
        union_with_table_name(
            {
                name: df.selectExpr("batch_id", f"{sign}L AS batch_rows")
                for name, df in tables.items()
            }
        )
        for tables, sign in ((inserted, 1), (deleted, -1))
    ]
    counts = (
        union_all([previous_counts, *deltas])
        .groupBy("table_name", "batch_id")
        .agg(F.sum("batch_rows").alias("batch_rows"))
    )
    return _with_total_rows(counts.filter("batch_rows > 0"))


def _with_total_rows(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "total_rows", F.sum("batch_rows").over(Window.partitionBy("table_name"))
    )


def ingestion_gaps(registry: DataFrame, raw_prices: DataFrame) -> DataFrame:
    """Find the run dates on which a ticker's price bar is MISSING or INVALID, since it became active.

    Each ticker's dates are compared as arrays, whose size is bounded by the calendar, so only gaps are exploded.
    """
    run_dates = (
        raw_prices.select("snapshot_date")
        .distinct()
        .select(F.collect_list("snapshot_date"))
        .scalar()
    )
    active_tickers = (
        registry.filter("active")
        .groupBy("ticker")
        .agg(utc_date(F.min("added_at")).alias("since"))
    )
    ingested_dates = (
        dedup_bars(raw_prices)
        .groupBy("ticker")
        .agg(
            F.expr(
                f"collect_list(if({VALID_BAR_CONDITION}, snapshot_date, NULL)) AS clean_days"
            ),
            F.expr(
                f"collect_list(if({VALID_BAR_CONDITION}, NULL, snapshot_date)) AS invalid_days"
            ),
        )
    )
    gaps = F.array_except(run_dates, F.expr("coalesce(clean_days, array())"))
    return (
        active_tickers.join(ingested_dates, "ticker", "left")
        .withColumn("snapshot_date", F.explode(gaps))
        .filter("since IS NULL OR snapshot_date >= since")
        .selectExpr(
            "ticker",
            "snapshot_date",
            "if(array_contains(invalid_days, snapshot_date), 'INVALID', 'MISSING') AS reason",
        )
    )


def silver_reconciliation(
    raw_companies: DataFrame, raw_prices: DataFrame, raw_news: DataFrame
) -> DataFrame:
    """Count the rows that silver cleaning keeps, rejects as invalid or supersedes, per raw table and batch."""
    valid_news = raw_news.filter(VALID_ARTICLE_CONDITION)
    flags_by_table = {
        "raw_companies": [
            _select_reconciliation_counts(raw_companies, raw="true"),
            _select_reconciliation_counts(winning_profiles(raw_companies), kept="true"),
        ],
        "raw_price_snapshots": [
            _select_reconciliation_counts(raw_prices, raw="true"),
            _select_reconciliation_counts(
                dedup_bars(raw_prices),
                kept=VALID_BAR_CONDITION,
                invalid=f"NOT ({VALID_BAR_CONDITION})",
            ),
        ],
        "raw_news_articles": [
            _select_reconciliation_counts(
                raw_news, raw="true", invalid=f"NOT ({VALID_ARTICLE_CONDITION})"
            ),
            _select_reconciliation_counts(winning_articles(valid_news), kept="true"),
        ],
    }
    return (
        union_with_table_name(
            {name: union_all(dfs) for name, dfs in flags_by_table.items()}
        )
        .groupBy("table_name", "batch_id")
        .agg(
            *(
                F.count_if(flag).alias(f"{flag}_rows")
                for flag in ("raw", "kept", "invalid")
            )
        )
        .selectExpr("*", "raw_rows - kept_rows - invalid_rows AS superseded_rows")
    )


def backlog_cleanup_impact(raw_prices: DataFrame) -> DataFrame:
    """Find the silver bars that would be LOST, GAINED or CHANGED by keeping only the oldest raw row per key.

    Cleaning uses the latest row per key, so one aggregation of the latest and oldest rows gives both outcomes.
    """

    def clean_bar_exprs(agg_func: str, suffix: str) -> list[Column]:
        open_price = F.expr(f"{agg_func}(open, ingested_at)")
        close_price = F.expr(f"{agg_func}(close, ingested_at)")
        return [
            F.when(close_price > 0, F.round(close_price, 4)).alias(f"close_{suffix}"),
            F.when(close_price > 0, return_pct(open_price, close_price)).alias(
                f"return_{suffix}"
            ),
        ]

    comparison = raw_prices.groupBy("ticker", "snapshot_date").agg(
        *clean_bar_exprs("max_by", "before"), *clean_bar_exprs("min_by", "after")
    )
    return comparison.filter(
        "NOT (close_before <=> close_after AND return_before <=> return_after)"
    ).selectExpr(
        "ticker",
        "snapshot_date",
        """CASE WHEN close_after IS NULL THEN 'LOST' WHEN close_before IS NULL THEN 'GAINED'
            ELSE 'CHANGED' END AS effect""",
        "close_before",
        "close_after",
        "return_before",
        "return_after",
    )


def _count_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.count("*").alias("copies"))


def _select_reconciliation_counts(
    df: DataFrame, raw: str = "false", kept: str = "false", invalid: str = "false"
) -> DataFrame:
    return df.selectExpr(
        "batch_id", f"{raw} AS raw", f"{kept} AS kept", f"{invalid} AS invalid"
    )
