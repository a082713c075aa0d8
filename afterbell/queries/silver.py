"""Queries for the cleaned silver tables."""

from pyspark.sql import DataFrame, SparkSession

from afterbell.operators.audits import count_table_rows
from afterbell.plans.silver import rebuild_silver, silver_sizes
from afterbell.queries.defaults import DEFAULT_RUN, open_market
from afterbell.run import Run
from afterbell.schemas import RAW_KEYS
from afterbell.sources.inputs import Inputs
from afterbell.sources.lake import Lake


def silver_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's most recently ingested profile, with its exchange name and market cap in billions."""
    return open_market(spark, data_dir).companies.drop("processed_at")


def silver_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest bar per ticker and date if its close is valid, with daily return, range and up-day flag."""
    return open_market(spark, data_dir).prices.drop("processed_at")


def silver_news(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the latest valid record for each article, with its publication time, age and normalized sentiment."""
    return open_market(spark, data_dir, run).news.drop("processed_at")


def silver_transform(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Rebuild the three silver tables and return their row counts alongside the raw row counts."""
    lake = Lake.scratch(spark)
    raw_tables = Inputs(spark, data_dir).read_all(*RAW_KEYS)
    rebuild_silver(lake, raw_tables, run)
    return silver_sizes(lake, count_table_rows(raw_tables))
