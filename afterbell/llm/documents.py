"""Shared helpers for corpus operators: reading tables, deduplicating by id and checkpointing intermediate results."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterbell.llm.expressions import text_or_empty
from afterbell.operators.dedup import keep_first
from afterbell.operators.joins import fits_broadcast
from afterbell.session import checkpointed

T = TypeVar("T")

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the Parquet file or directory ``<table>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def materialize(df: DataFrame) -> DataFrame:
    """Reliably checkpoint ``df`` and delete its upstream shuffle files immediately instead of waiting for GC."""
    # A DataFrame captures this setting when it is created.
    with _temporary_conf(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        df_with_cleanup = df.select("*")
    return checkpointed(df_with_cleanup)


def materialize_by_key(df: DataFrame, key: str) -> DataFrame:
    """Checkpoint ``df`` partitioned and sorted by ``key``, so that a join on that key shuffles only the other side."""
    # Disable AQE because checkpointing an adaptive plan loses its output partitioning and ordering.
    with _temporary_conf(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        return materialize(df.repartition(key).sortWithinPartitions(key))


@contextmanager
def _temporary_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def broadcast_value(spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast a value of bounded size and return a function that loads it in a task.

    Unlike a plain broadcast, this does not require the library to be installed on executors.
    """
    payload = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: cloudpickle.loads(payload.value)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` with nulls replaced by empty strings."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row with the greatest text. Rows with a null id are all kept.

    Only the ids are shuffled unless duplicates exist.
    """
    docs_with_id = docs.filter("doc_id IS NOT NULL")
    if docs_with_id.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    order_by = [F.desc_nulls_last("text"), F.to_json(F.struct("*"))]
    return keep_first(docs_with_id, ["doc_id"], order_by).union(
        docs.filter("doc_id IS NULL")
    )


class TextLookup:
    """Looks up texts by unique ``doc_id``, shuffling the full corpus at most once across all lookups.

    If the requested ids are small enough to broadcast, they filter the texts during the scan. Otherwise the texts are
    checkpointed, partitioned and sorted by id, so that each lookup shuffles only the requesting rows.
    """

    def __init__(self, texts: DataFrame) -> None:
        self.identified = texts.select("doc_id", "text").filter("doc_id IS NOT NULL")

    def with_text(self, rows: DataFrame) -> DataFrame:
        """Add the ``text`` column to ``rows`` with an inner join on ``doc_id``."""
        rows = materialize(rows)
        ids = rows.select("doc_id")
        if fits_broadcast(ids):
            return self.identified.join(F.broadcast(ids), "doc_id", "left_semi").join(
                rows, "doc_id"
            )
        return self._by_id.join(rows.hint("merge"), "doc_id")

    @cached_property
    def _by_id(self) -> DataFrame:
        return materialize_by_key(self.identified, "doc_id")


def sample_labels(labels: DataFrame, label_col: str, limit: int) -> DataFrame:
    """Return ``doc_id`` and a boolean ``label`` for at most ``limit`` documents, sampled by a hash of the id."""
    return (
        resolve_labels(labels, label_col)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )


def resolve_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one boolean ``label`` per ``doc_id``. Nulls are dropped, and conflicting labels resolve to true."""
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col(label_col).cast("boolean").alias("label")
    ).dropna()
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
