"""The landing zone: API responses stored as JSON Lines, one response per line."""

from pyspark.sql import DataFrame, SparkSession

from afterbell.schemas import INPUT_SCHEMAS

# Spark's default timestamp format truncates to milliseconds, which could reorder two responses.
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "lineSep": "\n",
}


def land_responses(responses: DataFrame, landing_dir: str) -> None:
    """Append responses to a landing directory."""
    responses.write.mode("append").options(**_JSON_OPTIONS).json(landing_dir)


def read_responses(
    spark: SparkSession, landing_dir: str, feed: str | None = None
) -> DataFrame:
    """Read landed responses, optionally filtered by feed. A malformed line becomes a row of nulls."""
    responses = (
        spark.read.schema(INPUT_SCHEMAS["feed_responses"])
        .options(**_JSON_OPTIONS)
        .json(landing_dir)
    )
    return responses if feed is None else responses.filter(responses.feed == feed)


def stream_responses(
    spark: SparkSession, landing_dir: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read the responses in a landing directory as a stream."""
    reader = spark.readStream.schema(INPUT_SCHEMAS["feed_responses"])
    return reader.options(maxFilesPerTrigger=files_per_batch, **_JSON_OPTIONS).json(
        landing_dir
    )
