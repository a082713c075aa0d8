"""Streaming merge of landed responses into the bronze tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from afterbell.operators.feeds import FEEDS, Feed
from afterbell.operators.joins import null_safe_join, restrict_to
from afterbell.operators.merge import evolve_schema
from afterbell.plans.writes import distinct_days, upsert_days
from afterbell.session import checkpointed, run_concurrently
from afterbell.sources.lake import Lake
from afterbell.streaming.runner import start_stream


def stream_ingest(
    responses: DataFrame, registry: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Stream responses into the bronze tables, with the same result as merging them all in a single batch."""

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        run_concurrently(
            lake.spark,
            [partial(merge_arrivals, lake, feed, batch_df, registry) for feed in FEEDS],
        )

    return start_stream(responses, lake, "ingest", merge_batch, interval)


def merge_arrivals(
    lake: Lake, feed: Feed, responses: DataFrame, registry: DataFrame
) -> None:
    """Merge responses that may arrive out of order into the feed's bronze table.

    An existing row with a ``response_id`` is compared with the incoming row as if both were in the same batch.
    Legacy rows without one follow the batch merge rules: bars and profiles are overwritten and articles are kept.
    """
    table, keys = lake.table(feed.table), feed.keys
    batch_df = checkpointed(feed.batch(responses, registry))
    existing_df = table.read()
    if table.partition_by in keys:
        existing_df = existing_df.filter(
            F.col(table.partition_by).isin(
                list(map(str, table.partitions_of(batch_df)))
            )
        )
    existing_versions = (
        restrict_to(evolve_schema(existing_df, batch_df), batch_df, keys)
        .groupBy(*keys)
        .agg(
            F.expr(
                f"max(struct(ingested_at, response_id, {table.partition_by} AS day)) AS holder"
            )
        )
    )
    incoming_order = "(ingested_at, response_id)"
    existing_order = "(holder.ingested_at, holder.response_id)"
    if feed.newest_wins:
        upsert_condition = (
            f"holder.response_id IS NULL OR {incoming_order} > {existing_order}"
        )
    else:
        upsert_condition = f"holder IS NULL OR holder.response_id IS NOT NULL AND {incoming_order} < {existing_order}"
    upserts = checkpointed(
        null_safe_join(batch_df, existing_versions, keys, "left").filter(
            upsert_condition
        )
    )

    if upserts.filter("holder IS NOT NULL").isEmpty():
        table.append(upserts.drop("holder"))
    else:
        upsert_days(
            table,
            upserts.drop("holder"),
            keys,
            distinct_days(upserts, table.partition_by, "holder.day"),
        )
