"""Versioned Parquet tables that stay readable while they are being rewritten.

Spark cannot overwrite a folder that the same job reads, and an interrupted overwrite loses the old rows.
Each write therefore goes to a new folder and is then committed with a numbered manifest listing the table's
folders. Data files are immutable, and a read is a plain scan. Concurrent writers to a table are not supported.
"""

import json
import math
import uuid
from collections.abc import Iterable, Sequence
from datetime import date
from functools import partial
from itertools import chain
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, StructType

from afterbell.operators.joins import broadcast_if_small, null_safe_join, restrict_to
from afterbell.operators.unions import union_all
from afterbell.session import checkpointed, run_concurrently
from afterbell.sources.files import Folder

# Payloads and vectors take about half the space that they do with Snappy, and are written about as fast.
COMPRESSION = "zstd"
ROWS_PER_BUCKET = 100_000
MIN_SLICE_ROWS = 1_000
MAX_SLICE_ROWS = 20_000

Partitions = Iterable[date | int | str]


class _Snapshot(NamedTuple):
    schema: StructType
    folders: list[str]
    notes: dict[str, Any]


class Table:
    """A versioned table, optionally partitioned by a date or integer column or SQL expression.

    With a declared ``schema`` it reads as empty until the first write. A write may include metadata (``notes``),
    such as the source version, which is committed atomically with its rows. Each entry persists until it is
    overwritten or the whole table is replaced.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        partition_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self._declared_schema = schema
        self._pointers = Folder(spark, f"{path}/_versions")

    def version(self) -> int:
        """Return the current version, which is the number of committed writes."""
        return int((self._pointers.last_name("*.json") or "0").removesuffix(".json"))

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version() > 0

    def notes(self, version: int | None = None) -> dict[str, Any]:
        """Return the metadata of the current or given version, or an empty dict before the first write."""
        return self._contents(version).notes if self.exists() else {}

    def read(
        self, version: int | None = None, partitions: Partitions | None = None
    ) -> DataFrame:
        """Read the current or given version, optionally pruned to ``partitions``. Later writes do not affect it."""
        snapshot = self._contents(version)
        if partitions is not None:
            suffixes = self._suffixes(partitions)
            snapshot = snapshot._replace(
                folders=[
                    folder for folder in snapshot.folders if folder.endswith(suffixes)
                ]
            )
        return self._scan(snapshot)

    def read_difference(self, version: int, other_version: int) -> DataFrame:
        """Read the files that are in ``version`` but not in ``other_version``."""
        snapshot = self._contents(version)
        excluded = set(self._contents(other_version).folders)
        return self._scan(
            snapshot._replace(
                folders=[
                    folder for folder in snapshot.folders if folder not in excluded
                ]
            )
        )

    def changed_partitions(self, since_version: int) -> list[str]:
        """Return the partitions written or dropped after ``since_version``."""
        changed_folders = set(self._contents(since_version).folders) ^ set(
            self._contents().folders
        )
        return sorted({folder.rsplit("=", 1)[1] for folder in changed_folders})

    def partitions_of(self, rows: DataFrame) -> list[date | int]:
        """Return the distinct partition values of ``rows``."""
        return [
            value
            for (value,) in rows.selectExpr(self.partition_by).distinct().collect()
        ]

    def lookup(self, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose key is in ``keys_df``, which should be checkpointed.

        Only the keys are read from partitions without a match.
        """
        matching_partitions = self.partitions_of(
            restrict_to(self.read(), keys_df, keys)
        )
        return restrict_to(self.read(partitions=matching_partitions), keys_df, keys)

    def create_if_missing(self) -> None:
        """Create an empty table with the declared schema if the table does not exist."""
        if not self.exists():
            self._publish(1, self._contents())

    def replace(self, rows: DataFrame, rebalance: bool = False, **notes: Any) -> None:
        """Overwrite all rows and the schema. ``rows`` is computed once and may be derived from this table.

        Each task writes one file per table partition in its data, so set ``rebalance`` to avoid small files when
        partitions are spread across tasks.
        """
        version = self.version() + 1
        folders = self._write(self.rebalanced(rows) if rebalance else rows, version)
        self._publish(version, _Snapshot(rows.schema, folders, notes))

    def append(self, *dfs: DataFrame, **notes: Any) -> None:
        """Append all DataFrames atomically, creating the table if needed. New columns are null in existing rows."""
        self._extend(
            [self.rebalanced(df) if self.partition_by else df for df in dfs], [], notes
        )

    def replace_partitions(
        self, rows: DataFrame, values: Partitions, rebalance: bool = True, **notes: Any
    ) -> None:
        """Overwrite the partitions in ``values`` with ``rows``, leaving the other partitions unchanged."""
        self._extend([self.rebalanced(rows) if rebalance else rows], values, notes)

    def restore(self, version: int) -> None:
        """Restore an earlier version by committing its snapshot as a new version."""
        self._publish(self.version() + 1, self._contents(version))

    def compact(self) -> None:
        """Compact the table into a small number of evenly sized files."""
        self.replace(self.read(), rebalance=True, **self.notes())

    def rebalanced(self, rows: DataFrame) -> DataFrame:
        """Rebalance ``rows`` by table partition. Unlike repartitioning, this splits skewed partitions across tasks."""
        if self.partition_by is None:
            return rows.hint("rebalance")
        return (
            rows.withColumn("_group", F.expr(self.partition_by))
            .hint("rebalance", "_group")
            .drop("_group")
        )

    @property
    def _partition_column(self) -> str:
        return self.partition_by if self.partition_by.isidentifier() else "_part"

    def _suffixes(self, partitions: Partitions) -> tuple[str, ...]:
        return tuple(f"/{self._partition_column}={value}" for value in partitions)

    def _contents(self, version: int | None = None) -> _Snapshot:
        if version := self.version() if version is None else version:
            manifest = json.loads(self._pointers.read_text(f"{version:08d}.json"))
            return _Snapshot(
                StructType.fromJson(manifest["schema"]),
                manifest["folders"],
                manifest.get("notes", {}),
            )
        if self._declared_schema is None:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        return _Snapshot(StructType.fromDDL(self._declared_schema), [], {})

    def _scan(self, snapshot: _Snapshot) -> DataFrame:
        if not snapshot.folders:
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in snapshot.schema
            ]
            return self.spark.range(1).select(null_columns).limit(0)
        reader = self.spark.read.schema(snapshot.schema).option("basePath", self.path)
        df = reader.parquet(*(f"{self.path}/{folder}" for folder in snapshot.folders))
        return df.selectExpr(*(f"`{name}`" for name in snapshot.schema.names))

    def _extend(
        self,
        dfs: Sequence[DataFrame],
        dropped_partitions: Partitions,
        notes: dict[str, Any],
    ) -> None:
        version = self.version()
        schema, folders, previous_notes = (
            self._contents(version) if version else (StructType(), [], {})
        )
        for df in dfs:
            schema = _widened(schema, df.schema)
        dropped_suffixes = self._suffixes(dropped_partitions)
        retained_folders = [
            folder for folder in folders if not folder.endswith(dropped_suffixes)
        ]
        new_folders = run_concurrently(
            self.spark, [partial(self._write, df, version + 1) for df in dfs]
        )
        self._publish(
            version + 1,
            _Snapshot(
                schema,
                list(chain(retained_folders, *new_folders)),
                previous_notes | notes,
            ),
        )

    def _write(self, rows: DataFrame, version: int) -> list[str]:
        # Use a Hive-style partition name so that one scan can span the folders of many writes.
        folder = f"_write=v{version:08d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.path}/{folder}"
        options = _write_options(rows.schema)
        if self.partition_by is None:
            rows.write.options(**options).parquet(path)
            return [folder]
        column = self._partition_column
        output_df = rows.withColumn(column, F.expr(self.partition_by))
        output_df.write.options(**options).parquet(path, partitionBy=column)
        return [
            f"{folder}/{name}" for name in Folder(self.spark, path).names(f"{column}=*")
        ]

    def _publish(self, version: int, snapshot: _Snapshot) -> None:
        manifest = snapshot._asdict() | {
            "schema": snapshot.schema.toNullable().jsonValue()
        }
        self._pointers.publish_text(f"{version:08d}.json", json.dumps(manifest))


class KeyedTable(Table):
    """A partitioned table with one row per key. Only partitions with updated or deleted rows are rewritten."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None,
        partition_by: str,
        keys: Sequence[str],
    ):
        super().__init__(spark, path, schema, partition_by)
        self.keys = list(keys)

    def sliced(self, rows: DataFrame) -> DataFrame:
        """Range-partition ``rows``, sizing tasks by row count rather than bytes.

        Use this instead of ``rebalanced`` for rows that will grow before they are written. The keys are counted
        and sampled first, so ``rows`` should be cheap to compute.
        """
        row_count = rows.count()
        parallelism = self.spark.sparkContext.defaultParallelism
        num_tasks = max(
            math.ceil(row_count / MAX_SLICE_ROWS),
            min(row_count // MIN_SLICE_ROWS, parallelism),
            1,
        )
        return rows.repartitionByRange(num_tasks, F.expr(self.partition_by), *self.keys)

    def exchange(
        self, old_df: DataFrame, new_df: DataFrame, rebalance: bool = True, **notes: Any
    ) -> None:
        """Atomically delete the keys in ``old_df`` and insert ``new_df``, which must not duplicate a retained key.

        ``old_df`` should be checkpointed and must include the partitioning columns. If it is small enough to
        broadcast, the retained rows are copied without a shuffle.
        """
        partitions = self.partitions_of(old_df)
        deleted_keys_df = broadcast_if_small(old_df.select(self.keys))
        retained_df = null_safe_join(
            self.read(partitions=partitions), deleted_keys_df, self.keys, "left_anti"
        )
        self._extend(
            [
                union_all(
                    [retained_df, self.rebalanced(new_df) if rebalance else new_df]
                )
            ],
            partitions,
            notes,
        )


class BucketedTable(KeyedTable):
    """A keyed table, hash-bucketed by columns that are immutable for a given key.

    Each full write, such as ``compact``, recomputes the bucket count to target ``ROWS_PER_BUCKET`` rows per bucket.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None,
        bucket_by: str,
        keys: Sequence[str],
    ):
        super().__init__(spark, path, schema, "0", keys)
        self._bucket_by = bucket_by
        self._use_buckets(self.notes().get("buckets", 1))

    def replace(self, rows: DataFrame, rebalance: bool = True, **notes: Any) -> None:
        rows = checkpointed(rows)
        num_buckets = max(math.ceil(rows.count() / ROWS_PER_BUCKET), 1)
        self._use_buckets(num_buckets)
        super().replace(rows, rebalance=True, **notes | {"buckets": num_buckets})

    def restore(self, version: int) -> None:
        super().restore(version)
        self._use_buckets(self.notes().get("buckets", 1))

    def partitions_of(self, rows: DataFrame) -> list[date | int]:
        return [0] if self._buckets == 1 else super().partitions_of(rows)

    def lookup(self, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Look up rows as in ``Table.lookup``, with bucket pruning. ``keys`` must include the bucket columns."""
        return restrict_to(
            self.read(partitions=self.partitions_of(keys_df)), keys_df, keys
        )

    def update(self, rows: DataFrame, deleted: DataFrame | None = None) -> None:
        """Atomically delete the rows in ``deleted`` and then upsert ``rows``, which must have unique keys."""
        if not self.exists() or not self._contents().folders:
            self.replace(rows)
            return
        rows = checkpointed(rows)
        self.exchange(
            rows if deleted is None else checkpointed(union_all([rows, deleted])), rows
        )

    def _use_buckets(self, buckets: int) -> None:
        self._buckets, self.partition_by = (
            buckets,
            f"pmod(xxhash64({self._bucket_by}), {buckets:d})",
        )


def _write_options(schema: StructType) -> dict[str, str]:
    """Return the Parquet write options, with dictionary encoding disabled for vector columns.

    A dictionary lookup for each value is slow, and the bit-packed indices compress less well.
    """
    array_fields = [field for field in schema if isinstance(field.dataType, ArrayType)]
    vector_columns = [
        field.name
        for field in array_fields
        if field.dataType.elementType == FloatType()
    ]
    encoding_options = {
        f"parquet.enable.dictionary#{name}.list.element": "false"
        for name in vector_columns
    }
    return {"compression": COMPRESSION, **encoding_options}


def _widened(stored: StructType, incoming: StructType) -> StructType:
    """Merge the schemas by appending new ``incoming`` columns to ``stored``. Raise ``TypeError`` on a type change."""
    stored_types = {field.name: field.dataType.simpleString() for field in stored}
    for field in incoming:
        if (
            field.name in stored_types
            and stored_types[field.name] != field.dataType.simpleString()
        ):
            raise TypeError(
                f"column {field.name} is stored as {stored_types[field.name]} and cannot change type"
            )
    return StructType(
        [*stored, *(field for field in incoming if field.name not in stored_types)]
    )
