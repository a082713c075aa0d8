"""Queries for data quality audits, relational constraints and cascading deletes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterbell.operators import audits, constraints
from afterbell.operators.audits import with_key_part
from afterbell.operators.relational import (
    COMPANY_FOREIGN_KEYS,
    COMPANY_TABLES,
    RULES,
    list_row_keys,
    normalize_user_tables,
)
from afterbell.operators.unions import union_with_table_name
from afterbell.operators.workspace import USER_TABLES
from afterbell.plans.deletes import delete_idle_users, delete_untracked_companies
from afterbell.plans.relational import load_relational_model
from afterbell.queries.defaults import open_market
from afterbell.schemas import RAW_KEYS
from afterbell.sources.inputs import Inputs
from afterbell.sources.lake import Lake

# The column that identifies a row within a ticker, for each table that references a company.
_ROW_KEYS = {
    "raw_price_snapshots": "snapshot_date",
    "raw_news_articles": "article_id",
    "research_notes": "id",
    "analysis_reports": "id",
}


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw table's total rows and the rows written by the latest ingestion batch."""
    raw_tables = Inputs(spark, data_dir).read_all(*RAW_KEYS)
    return audits.count_table_rows(raw_tables, audits.get_latest_batch_id(raw_tables))


def bronze_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row and distinct key counts in each raw table to measure the duplicate backlog."""
    return audits.audit_keys(Inputs(spark, data_dir).read_all(*RAW_KEYS), RAW_KEYS)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the duplicate keys in each raw table."""
    inputs = Inputs(spark, data_dir)
    duplicates = {
        name: with_key_part(audits.find_duplicate_keys(inputs.read(name), keys), name)
        for name, keys in RAW_KEYS.items()
    }
    return union_with_table_name(duplicates).select(
        "table_name", "ticker", "key_part", "copies"
    )


def batch_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ingestion batches that contributed rows to each raw table."""
    inputs = Inputs(spark, data_dir)
    return union_with_table_name(
        {name: audits.batch_lineage(inputs.read(name)) for name in RAW_KEYS}
    )


def ingestion_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dates on which an active ticker has no valid price bar and needs a backfill."""
    inputs = Inputs(spark, data_dir)
    return audits.ingestion_gaps(
        inputs.read("ticker_config"), inputs.read("raw_price_snapshots")
    )


def silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw and silver tables by counting kept, invalid and superseded rows per batch."""
    raw_tables = map(
        Inputs(spark, data_dir).read,
        ("raw_companies", "raw_price_snapshots", "raw_news_articles"),
    )
    return audits.silver_reconciliation(*raw_tables)


def backlog_cleanup_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the silver price bars that deduplicating the raw table would remove, add or change."""
    return audits.backlog_cleanup_impact(
        Inputs(spark, data_dir).read("raw_price_snapshots")
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the silver and user tables that violate each relational constraint."""
    tables = _load_model_sources(spark, data_dir)
    return union_with_table_name(
        {
            name: constraints.count_constraint_violations(tables[name], rules)
            for name, rules in RULES.items()
        }
    )


def relational_model_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the eight tables of the relational model and return each row's load status or rejection reason."""
    tables = load_relational_model(
        Lake.scratch(spark), _load_model_sources(spark, data_dir)
    )
    quarantined = tables.pop("quarantine").drop("record")
    return list_row_keys(tables, F.lit("loaded").alias("outcome")).unionByName(
        quarantined
    )


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the price bars, articles, notes and reports whose ticker has no company profile."""
    tables = Inputs(spark, data_dir).read_all(*COMPANY_TABLES)
    orphans = {
        foreign_key.child: constraints.find_orphan_rows(tables, foreign_key).selectExpr(
            "ticker", f"string({_ROW_KEYS[foreign_key.child]}) AS row_key"
        )
        for foreign_key in COMPANY_FOREIGN_KEYS
    }
    return (
        union_with_table_name(orphans)
        .groupBy("table_name", "ticker", "row_key")
        .agg(F.count("*").alias("copies"))
    )


def cascade_delete_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cascade-delete untracked companies and return row counts per ticker before and after."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    before = inputs.read_all(*COMPANY_TABLES)
    delete_untracked_companies(lake, before, inputs.read("ticker_config"))
    return audits.compare_row_counts(before, lake.read_all(*before), "ticker")


def cascade_delete_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cascade-delete users with no logged tool calls and return row counts per user before and after."""
    inputs = Inputs(spark, data_dir)
    before = normalize_user_tables(inputs.read_all(*USER_TABLES))
    after = delete_idle_users(Lake.scratch(spark), before, inputs.read("tool_calls"))
    return audits.compare_row_counts(before, after, "user_email")


def _load_model_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    market = open_market(spark, data_dir)
    silver_tables = {
        "companies": market.companies,
        "price_snapshots": market.prices,
        "news_articles": market.news,
    }
    return silver_tables | market.inputs.read_all(*USER_TABLES)
