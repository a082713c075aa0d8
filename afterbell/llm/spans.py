"""Byte ranges of documents. A span has a ``doc_id`` and UTF-8 byte offsets ``start`` and ``stop`` (exclusive)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from afterbell.llm.documents import TextLookup
from afterbell.llm.expressions import let


def with_span_text(spans: DataFrame, texts: TextLookup) -> DataFrame:
    """Add a ``text`` column with each span's bytes. Each document is fetched once, regardless of its span count."""
    span_columns = [name for name in spans.columns if name != "doc_id"]
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.collect_list(F.struct(*span_columns)).alias("spans")
    )
    docs = texts.with_text(spans_by_doc).select(
        "doc_id", "spans", F.col("text").cast("binary").alias("whole")
    )
    exploded = docs.select("doc_id", "whole", F.inline("spans"))
    return exploded.select(
        *spans.columns,
        _slice_bytes(F.col("whole"), F.col("start"), F.col("stop")).alias("text")
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans into a sorted ``spans`` array per ``doc_id``."""
    window = Window.partitionBy("doc_id").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_stop, F.lit(True))
    )
    runs = flagged.withColumn("run", F.count_if("opens").over(window)).groupBy(
        "doc_id", "run"
    )
    runs = runs.agg(
        F.struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
            "span"
        )
    )
    return runs.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )


def spans_or_empty(spans: Column) -> Column:
    """Replace a null array of merged spans with an empty array."""
    return F.coalesce(spans, F.array().cast("array<struct<start: long, stop: long>>"))


def covered_bytes(spans: Column) -> Column:
    """Return the total length of merged spans in bytes."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove the merged ``spans`` from ``text`` and return the remaining bytes."""

    def concat_gaps(data: Column) -> Column:
        starts = F.array_prepend(spans["stop"], F.lit(0).cast("long"))
        stops = F.array_append(spans["start"], F.octet_length(data).cast("long"))
        # array_join requires strings. The casts preserve every byte, even when a span boundary splits a character.
        gaps = F.zip_with(
            starts,
            stops,
            lambda start, stop: _slice_bytes(data, start, stop).cast("string"),
        )
        return F.array_join(gaps, "").cast("binary")

    return let(text.cast("binary"), concat_gaps)


def _slice_bytes(data: Column, start: Column, stop: Column) -> Column:
    return data.substr((start + 1).cast("int"), (stop - start).cast("int"))
