"""Default run timestamps for the queries."""

from pyspark.sql import SparkSession

from afterbell.market import Market
from afterbell.run import Run
from afterbell.sources.inputs import Inputs

DEFAULT_RUN = Run.at("2025-03-05")
DAY_BEFORE = Run.at("2025-03-04")

# Queries that compare against an earlier snapshot build it from the rows ingested before this cutoff.
PREVIOUS_RUN = Run.at("2025-02-22")


def open_market(spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN) -> Market:
    """Create a ``Market`` from a directory of input tables."""
    return Market(Inputs(spark, data_dir), run)
