"""Predefined corpus queries. Each takes a Spark session and a directory of input tables, and processes full tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from afterbell.llm.decontamination import find_leaks
from afterbell.llm.documents import read_table
from afterbell.llm.licenses import scan_licenses
from afterbell.llm.near_dedup import find_near_duplicates
from afterbell.llm.packing import pack_documents
from afterbell.llm.paragraph_dedup import remove_repeated_text
from afterbell.llm.quality import score_quality
from afterbell.llm.quality_views import extract_page_metadata
from afterbell.llm.sketches import Sketcher
from afterbell.llm.spans import covered_bytes
from afterbell.llm.suffix_dedup import remove_repeated_bytes
from afterbell.llm.toxicity import score_toxicity, train_toxicity
from afterbell.operators.dedup import dedup_batch

END_OF_DOCUMENT = 2


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE file, located through the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, adding metadata from a page whose URL path ends in the document's id."""
    docs = read_table(spark, data_dir, "documents")
    url_doc_id = F.regexp_extract(
        "url", r"^[^?#]*/(\d+)(?:/|\.\w+)?(?:[?#]|$)", 1
    ).try_cast("long")
    pages = extract_page_metadata(
        read_table(spark, data_dir, "pages")
        .withColumn("doc_id", url_doc_id)
        .dropna(subset="doc_id")
    )
    metadata = docs.select("doc_id", "lang", "source", "n_chars").join(
        dedup_batch(pages, ["doc_id"]), "doc_id", "left"
    )
    return score_quality(docs, metadata, read_table(spark, data_dir, "labels"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and token id checksum."""
    chunks = pack_documents(
        read_table(spark, data_dir, "documents"), default_tokenizer(), END_OF_DOCUMENT
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's licence matches, both for base phrases (with positions) and for all templates."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    matches = F.col("matches")
    base_matches = F.filter("matches", lambda match: match["verbatim"])
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches["score"]), F.lit(0.0)).alias("score"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a similarity threshold of 0.8."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), Sketcher(shingle_words=4)
    )


def repeated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate paragraphs and passages of 50 or more words, keeping the first occurrence."""
    deduplicated = remove_repeated_text(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", (F.size("spans") > 0).alias("has_repeats"), *_removal_counts(), "text"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels for a quarter of the ids during training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and return per-document removal stats and a digest of the remaining bytes.

    A 50-word passage is often shorter than 400 bytes and so is not removed. The last two columns report whether and
    how much of a document is covered by passages of 50 or more words that occur earlier, removed or not.
    """
    deduplicated = remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), passage_words=50
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        *_removal_counts(),
        F.sha2("kept", 256).alias("kept_sha256"),
        (F.size("spans") > 0).alias("has_repeats"),
        (F.size("passages") > 0).alias("repeats_passage"),
        covered_bytes(F.col("passages")).alias("n_passage_bytes"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: a flag, the match count, the highest similarity and the item ids."""
    leaks = find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return leaks.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        F.coalesce(F.array_max("leaks.similarity"), F.lit(0.0)).alias("similarity"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
    )


def _removal_counts() -> list[Column]:
    return [
        covered_bytes(F.col("spans")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
    ]
