"""An inverted index for approximate search with encoders whose similarity comes from word overlap.

These vectors do not cluster: a one-word query is nearest to the documents that contain the word, regardless of their
topic. Documents are therefore indexed by word. A query reads the posting lists of its words and scores every
document in them. If none of its words occurs in enough documents, it falls back to a full scan.

A document can be missed only if it shares no word with the query and is similar purely through hash collisions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterbell.functions.text import distinct_words
from afterbell.operators.joins import fits_broadcast, null_safe_join, filter_by_key
from afterbell.operators.matchers import COSINE, COSINE_BY_WORD
from afterbell.operators.scans import scan_documents
from afterbell.session import checkpointed

_POSTINGS_PER_TASK = 50_000


def build_word_postings(df: DataFrame, text_col: str) -> DataFrame:
    """Explode ``text_col`` into one row per distinct ``word`` in each text."""
    return (
        df.withColumn("word", F.explode_outer(distinct_words(F.col(text_col))))
        .drop(text_col)
        .filter("word IS NOT NULL")
    )


def search_postings(
    postings: DataFrame, vectors: DataFrame, queries: DataFrame
) -> DataFrame:
    """Find approximate nearest neighbors for checkpointed queries (``query_id``, ``k``, ``text``, ``embedding``)."""
    terms = checkpointed(
        build_word_postings(queries.select("query_id", "k", "text"), "text")
    )
    matched_postings = filter_by_key(postings, terms, "word")
    doc_freqs = null_safe_join(
        terms,
        matched_postings.groupBy("word").agg(F.count("*").alias("documents")),
        ["word"],
    )
    covered_ids = checkpointed(doc_freqs.filter("documents >= k").select("query_id"))

    index_queries, fallback_queries = (
        null_safe_join(queries, covered_ids, ["query_id"], how)
        for how in ("left_semi", "left_anti")
    )
    candidates = checkpointed(
        matched_postings.groupBy("article_id").agg(
            F.collect_list("word").alias("words")
        )
    )
    candidate_vectors = with_vectors(candidates, vectors)
    hits = scan_documents(
        index_queries.withColumn("words", distinct_words(F.col("text"))),
        candidate_vectors,
        COSINE_BY_WORD,
    )
    return (
        hits
        if fallback_queries.isEmpty()
        else hits.unionByName(scan_documents(fallback_queries, vectors, COSINE))
    )


def with_vectors(documents: DataFrame, vectors: DataFrame) -> DataFrame:
    """Join checkpointed documents to their vectors. Vectors are large, so they are never sorted or shuffled twice."""
    if fits_broadcast(documents.select("article_id")):
        vectors = filter_by_key(vectors, documents, "article_id")
        if fits_broadcast(documents):
            return vectors.join(F.broadcast(documents), "article_id")
    # A hash join cannot spill, so scale the partition count with the number of build-side rows.
    num_partitions = max(
        documents.count() // _POSTINGS_PER_TASK + 1,
        documents.sparkSession.sparkContext.defaultParallelism,
    )
    vectors, documents = (
        df.repartition(num_partitions, "article_id") for df in (vectors, documents)
    )
    return vectors.join(documents.hint("shuffle_hash"), "article_id")
