"""Test helpers for building small input tables and comparing results."""

from collections import Counter
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from afterbell import Run
from afterbell.functions.matrices import to_matrix
from afterbell.functions.models import DEFAULT_ENCODER
from afterbell.queries import sql
from afterbell.schemas import INPUT_SCHEMAS

RUN = Run.at("2025-03-05")

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<float>": pa.list_(pa.float32()),
}


class Stopped(Exception):
    """Raised to deliberately interrupt a job."""


def day(day_of_month):
    """Return a date in February 2025."""
    return date(2025, 2, day_of_month)


def at(day_of_month, hour=0, microsecond=0):
    """Return a UTC timestamp in February 2025."""
    return datetime(2025, 2, day_of_month, hour, 0, 0, microsecond, UTC)


def create_arrow_table(table_name, records):
    """Build an Arrow table from dicts using the named input schema. Missing columns default to null."""
    fields = [field.split() for field in INPUT_SCHEMAS[table_name].split(",")]
    return pa.Table.from_pylist(
        list(records),
        pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields]),
    )


def create_input_df(spark, table_name, records):
    return spark.createDataFrame(create_arrow_table(table_name, records))


def write_inputs(data_dir, **tables):
    """Write every input table to ``data_dir`` as Parquet. Tables that are not provided are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for table_name in INPUT_SCHEMAS:
        pq.write_table(
            create_arrow_table(table_name, tables.get(table_name, [])),
            Path(data_dir) / f"{table_name}.parquet",
        )
    return str(data_dir)


def run_sql(query_name, data_dir):
    """Run one of the library's SQL queries in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in INPUT_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return pa.table(connection.sql(sql.build_statement(query_name)))


def collect_records(result):
    """Return the rows of a DataFrame or Arrow table as dicts."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def values(result, *columns):
    """Return the rows as tuples of the given columns (all by default), preserving order."""
    return [
        tuple(
            tuple(row[name]) if isinstance(row[name], list) else row[name]
            for name in columns or row
        )
        for row in collect_records(result)
    ]


def to_multiset(result, *columns):
    """Return the rows as a multiset for order-insensitive comparison."""
    return Counter(values(result, *columns))


def assert_same_result(actual, expected):
    """Assert that both results have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert [_describe_field(field) for field in actual.schema] == [
        _describe_field(field) for field in expected.schema
    ]
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    assert not (
        actual_rows - expected_rows or expected_rows - actual_rows
    ), f"unexpected: {list(actual_rows - expected_rows)[:3]}\nmissing: {list(expected_rows - actual_rows)[:3]}"


def embed(spark, texts, encoder=DEFAULT_ENCODER):
    """Return an embedding matrix with one row per text."""
    texts_df = spark.createDataFrame(
        pa.table({"row": np.arange(len(texts)), "text": pa.array(texts, pa.string())})
    )
    return to_matrix(
        encoder.embed(texts_df, "text").toArrow().sort_by("row")["embedding"]
    )


def get_final_plan(df):
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _describe_field(field):
    return (
        field.name,
        str(
            field.type.value_type if pa.types.is_list(field.type) else field.type
        ).split("[")[0],
    )
