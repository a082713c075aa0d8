"""Bulk matching of search queries against documents, executed in the JVM.

A matching document must contain every n-gram of the query's literal parts. Each query is therefore indexed by its
rarest n-gram, which is used as the join key to generate candidate pairs. Only candidates get the full match check.
A query with no literal part is indexed by the empty n-gram, which every document contains.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterbell.operators.dedup import keep_first
from afterbell.operators.joins import broadcast_if_small, null_safe_join
from afterbell.session import checkpointed

_NGRAM_LENGTH = 4
# Fraction of documents sampled to estimate n-gram frequencies. Affects the candidate pairs, but never the result.
_SAMPLE_FRACTION = 0.05


def text_matches(
    queries: DataFrame, documents: DataFrame, fields: Sequence[str], wildcards: bool
) -> DataFrame:
    """Return every query-document pair where the query's ``text`` occurs in one of the non-null ``fields``.

    ``query_id`` must be unique. With ``wildcards``, ``%`` matches any sequence of characters and ``_`` matches
    exactly one. The result contains ``query_id`` and the document columns not listed in ``fields``.
    """
    text = F.col("text")
    literals = F.split(text, "[%_]+") if wildcards else F.array(text)
    queries = queries.select("query_id", "text", literals.alias("parts"))
    length = F.least(
        F.array_max(F.transform("parts", F.length)), F.lit(_NGRAM_LENGTH)
    ).alias("length")
    parts = queries.select("query_id", length, F.explode("parts").alias("part"))
    ngrams = F.array_distinct(_extract_ngrams(F.col("part"), F.col("length")))
    query_ngrams = checkpointed(
        parts.select("query_id", "length", F.explode(ngrams).alias("gram"))
    )

    # Count only full-length n-grams: queries with shorter ones have too few alternatives to benefit.
    sampled = _explode_ngrams(
        documents.sample(_SAMPLE_FRACTION, seed=0), fields, [_NGRAM_LENGTH]
    )
    counts = (
        sampled.join(broadcast_if_small(query_ngrams), "gram", "left_semi")
        .groupBy("gram")
        .count()
    )
    rarest = keep_first(
        query_ngrams.join(counts, "gram", "left"),
        ["query_id"],
        [F.asc_nulls_first("count"), "gram"],
    )
    query_index = checkpointed(
        queries.join(rarest.drop("count"), "query_id").withColumn(
            "pattern", _wildcards_to_regex(text)
        )
    )

    lengths = [row.length for row in query_index.select("length").distinct().collect()]
    candidates = null_safe_join(
        _explode_ngrams(documents, fields, lengths),
        broadcast_if_small(query_index),
        ["gram"],
    )
    is_match = _matches_pattern if wildcards else lambda field: field.contains(text)
    matches = candidates.filter(
        reduce(or_, (is_match(F.col(field)) for field in fields))
    )
    return matches.select(
        "query_id", *(name for name in documents.columns if name not in fields)
    )


def _extract_ngrams(text: Column, length: Column) -> Column:
    return F.regexp_extract_all(
        text, F.concat(F.lit("(?s)(?=(.{"), length, F.lit("})).?")), 1
    )


def _explode_ngrams(
    documents: DataFrame, fields: Sequence[str], lengths: Sequence[int]
) -> DataFrame:
    ngram_arrays = [
        _extract_ngrams(F.col(field), F.lit(length))
        for field in fields
        for length in lengths
        if length
    ]
    empty_ngram = F.array_repeat(F.lit(""), int(0 in lengths))
    return documents.withColumn(
        "gram", F.explode(F.array_distinct(F.concat(empty_ngram, *ngram_arrays)))
    )


def _wildcards_to_regex(text: Column) -> Column:
    escaped = F.translate(
        F.regexp_replace(text, r"[\p{Punct}&&[^%_]]", r"\\$0"), "_", "."
    )
    # The leftmost match of each segment is always optimal, so atomic groups can safely prevent backtracking.
    return F.concat(
        F.lit(r"(?s)\A(?>.*?"), F.regexp_replace(escaped, "%+", ")(?>.*?"), F.lit(")")
    )


def _matches_pattern(field: Column) -> Column:
    """Test for a wildcard match. The regex is recompiled per pair, so cheap checks resolve most pairs first."""
    text = F.col("text")
    return (
        F.when(F.size("parts") == 1, field.contains(text))
        .when(
            F.col("length") == 0,
            F.length(field) >= F.length(F.replace(text, F.lit("%"))),
        )
        .when(
            F.forall("parts", lambda part: field.contains(part)),
            F.rlike(field, F.col("pattern")),
        )
        .otherwise(False)
    )
