"""The registry of tracked tickers. No unique key is enforced, so a ticker may have multiple rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterbell.run import Run


def seed_registry(tickers: DataFrame, run: Run) -> DataFrame:
    """Build registry rows with ``added_at`` set to the run timestamp. Name, sector and notes are optional."""
    missing_columns = [
        name for name in ("name", "sector", "notes") if name not in tickers.columns
    ]
    with_defaults = tickers.withColumns(
        {name: F.lit(None).cast("string") for name in missing_columns}
    )
    return with_defaults.select(
        "ticker", "name", "sector", "active", run.timestamp.alias("added_at"), "notes"
    )


def list_tickers(registry: DataFrame, active: bool | None = True) -> DataFrame:
    """List active or inactive tickers, sorted by sector and ticker. ``None`` lists all tickers, active first."""
    filtered = (
        registry if active is None else registry.filter(F.col("active") == active)
    )
    tickers = filtered.select("active", "sector", "ticker", "name")
    return tickers.orderBy(F.desc("active"), F.asc_nulls_last("sector"), "ticker")


def active_tickers(registry: DataFrame) -> DataFrame:
    """Return the distinct tickers that have at least one active row."""
    return registry.filter("active").select("ticker").distinct()


def untracked_tickers(registry: DataFrame) -> DataFrame:
    """Return the distinct registered tickers that have no active row."""
    active_flags = registry.groupBy("ticker").agg(F.bool_or("active").alias("active"))
    return active_flags.filter("NOT active").select("ticker")


def set_active(
    registry: DataFrame,
    active: bool,
    sector: str | None = None,
    ticker: str | None = None,
) -> DataFrame:
    """Set the ``active`` flag on rows matching the sector and ticker filters, or on all rows if neither is given."""
    condition = F.lit(True)
    if sector is not None:
        condition &= F.col("sector") == sector
    if ticker is not None:
        condition &= F.col("ticker") == ticker
    return registry.withColumn(
        "active", F.when(condition, active).otherwise(F.col("active"))
    )
