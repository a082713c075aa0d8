"""Reader for a directory of input tables with declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterbell.schemas import INPUT_SCHEMAS
from afterbell.sources.files import Folder

# Repartition only if the largest partition exceeds both this row count and this multiple of the mean rows per core.
MIN_ROWS_TO_SPREAD = 50_000
_MAX_SKEW_RATIO = 2


@dataclass(frozen=True)
class Inputs:
    """An input directory where each table is a Parquet file or directory named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def has(self, table: str) -> bool:
        """Return whether the table exists in the input directory."""
        return bool(Folder(self.spark, self.folder).names(f"{table}.parquet"))

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(INPUT_SCHEMAS[table]).parquet(
            f"{self.folder}/{table}.parquet"
        )

    def read_spread(self, table: str) -> DataFrame:
        """Read a table for expensive per-row work, repartitioning if a few unsplittable files cause skew."""
        df = self.read(table)
        parallelism = self.spark.sparkContext.defaultParallelism
        if len(df.inputFiles()) >= parallelism:
            return df
        partition_sizes = df.groupBy(F.spark_partition_id()).count()
        max_rows, total_rows = partition_sizes.selectExpr(
            "coalesce(max(count), 0)", "coalesce(sum(count), 0)"
        ).first()
        return (
            df.repartition(parallelism)
            if max_rows
            > max(_MAX_SKEW_RATIO * total_rows / parallelism, MIN_ROWS_TO_SPREAD)
            else df
        )

    def read_all(self, *tables: str) -> dict[str, DataFrame]:
        """Read several tables into a dict keyed by table name."""
        return {table: self.read(table) for table in tables}

    def stream(self, table: str, files_per_batch: int = 1000) -> DataFrame:
        """Read a table as a stream that picks up new files as they arrive."""
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[table]).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # The file stream source treats a plain path as a directory. A glob can also match a single file.
        return reader.parquet(f"{self.folder}/{{{table}.parquet}}")
