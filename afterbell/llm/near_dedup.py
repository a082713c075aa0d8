"""Near-duplicate detection with MinHash LSH and odd sketches. See ``sketches`` and ``linking`` for the algorithm."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from afterbell.llm.batches import rebatch_by_text_size
from afterbell.llm.documents import (
    TextLookup,
    select_id_and_text,
    deduplicate_by_id,
    materialize_by_key,
)
from afterbell.llm.linking import cluster_by_similarity
from afterbell.llm.sketches import SKETCH_SCHEMA, Sketcher
from afterbell.llm.words import Words


def find_near_duplicates(
    docs: DataFrame, sketcher: Sketcher = Sketcher(), tile_places: int = 1024
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per document.

    Text is split on ASCII whitespace, with A to Z lowercased. Each document is represented by the distinct shingles
    of its full text, or by a single shingle of all its words if it is too short. Two documents are linked if their
    exact Jaccard similarity meets the threshold. ``component_id`` is the smallest id in the connected component,
    and only the document with that id is ``kept``. A task compares about ``tile_places`` documents at a time.

    Null, empty and blank texts have no shingles. These rows and rows with a null id are never linked and are always
    kept. Rows that share an id are deduplicated, keeping the greatest text. Empty input gives empty output. Other
    columns are ignored.
    """
    return _cluster_documents(
        deduplicate_by_id(select_id_and_text(docs)), sketcher, tile_places
    )


def drop_near_duplicates(
    docs: DataFrame, sketcher: Sketcher = Sketcher(), tile_places: int = 1024
) -> DataFrame:
    """Return the documents that ``find_near_duplicates`` marks as kept, preserving all columns."""
    docs = deduplicate_by_id(docs)
    dropped = (
        _cluster_documents(select_id_and_text(docs), sketcher, tile_places)
        .filter("NOT kept")
        .select("doc_id")
        .toDF("dropped")
    )
    return docs.join(
        dropped, docs["doc_id"].eqNullSafe(dropped["dropped"]), "left_anti"
    )


def _cluster_documents(
    texts: DataFrame, sketcher: Sketcher, tile_places: int
) -> DataFrame:
    def sketch_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            words = Words.between_spaces(batch["text"])
            yield pa.record_batch(
                {
                    "node": batch["doc_id"],
                    **sketcher.sketch(words.hashes(), words.bounds),
                }
            )

    def with_text(assignments: DataFrame) -> DataFrame:
        return lookup.with_text(
            assignments.withColumnRenamed("node", "doc_id")
        ).withColumnRenamed("doc_id", "node")

    lookup = TextLookup(texts)
    items = materialize_by_key(
        texts.mapInArrow(sketch_documents, f"node long, {SKETCH_SCHEMA}"), "node"
    )
    clustered = cluster_by_similarity(items, with_text, sketcher, tile_places)
    return clustered.selectExpr(
        "node AS doc_id",
        "n_shingles",
        "component AS component_id",
        "node <=> component AS kept",
    )
