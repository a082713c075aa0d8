"""Queries for the ticker registry."""

from pyspark.sql import DataFrame, SparkSession

from afterbell.operators import registry
from afterbell.plans.registry import load_registry, set_tracking
from afterbell.queries.defaults import DEFAULT_RUN
from afterbell.run import Run
from afterbell.sources.inputs import Inputs
from afterbell.sources.lake import Lake


def registry_setup(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Load the ticker list into the registry with ``added_at`` set to the run time."""
    lake = Lake.scratch(spark)
    load_registry(lake, Inputs(spark, data_dir).read("ticker_config"), run)
    return lake.read("ticker_config")


def registry_set_active(
    spark: SparkSession,
    data_dir: str,
    track_sector: str = "Finance",
    pause_ticker: str = "OVZUNT",
) -> DataFrame:
    """Enable tracking for one sector, then disable it for one ticker, and return the updated registry."""
    lake = Lake.scratch(spark)
    lake.adopt(Inputs(spark, data_dir), "ticker_config")
    set_tracking(lake, True, sector=track_sector)
    set_tracking(lake, False, ticker=pause_ticker)
    return lake.read("ticker_config")


def list_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all registry rows, ordered by status (active first), sector and ticker."""
    return registry.list_tickers(
        Inputs(spark, data_dir).read("ticker_config"), active=None
    )
