"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the input table directory. All stages except the
last preserve the input schema, including extra columns, and return empty output for empty input. Null and empty
texts pass every filter, as do rows with a null id unless their text fails it. From the second stage on, rows with
the same id are treated as one document. See the operator docstrings for details.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterbell.llm.decontamination import drop_contaminated
from afterbell.llm.documents import read_table
from afterbell.llm.near_dedup import drop_near_duplicates
from afterbell.llm.packing import pack_documents
from afterbell.llm.paragraph_dedup import cut_repeated_text
from afterbell.llm.queries import END_OF_DOCUMENT, default_tokenizer
from afterbell.llm.toxicity import drop_toxic, train_toxicity
from afterbell.session import scratch_folder


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents in ``sf_dir`` and drop the documents it flags."""
    model = train_toxicity(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (5-word shingles, similarity >= 0.8), keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicates of earlier paragraphs and passages, recompute ``n_chars`` and drop documents left blank."""
    return cut_repeated_text(docs, length_column="n_chars")


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 1,024-token sequences, returning each chunk's token ids and position."""
    return pack_documents(docs, default_tokenizer(), END_OF_DOCUMENT).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = scratch_folder(spark)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
