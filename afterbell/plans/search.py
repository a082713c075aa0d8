"""Build and refresh the search corpus and its indexes, and run text searches against them."""

from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterbell.functions.models import DEFAULT_ENCODER, Encoder
from afterbell.operators.cells import CellIndex, build_approximate_index, search_cells
from afterbell.operators.corpus import (
    document_counts,
    build_index_entries,
    outdated_ids,
    sync_embeddings,
)
from afterbell.operators.joins import restrict_to
from afterbell.operators.matchers import COSINE
from afterbell.operators.postings import search_postings, build_word_postings
from afterbell.operators.scans import scan_documents
from afterbell.operators.search import search_by_text, with_display_fields
from afterbell.plans.reports import store_report
from afterbell.session import checkpointed, run_concurrently
from afterbell.sources.lake import Lake
from afterbell.sources.tables import KeyedTable, Partitions, Table


class EncoderMismatchError(ValueError):
    """Raised when an encoder's embeddings are incompatible with those in the index."""


def check_encoder(index: Table, encoder: Encoder, version: int | None = None) -> None:
    """Raise if an existing index was built with a different encoder name or embedding dimension."""
    index_encoder_name = index.notes(version).get("encoder", encoder.name)
    if index_encoder_name != encoder.name:
        raise EncoderMismatchError(
            f"the index was built by {index_encoder_name}, not {encoder.name}: use that encoder, or rebuild it"
        )
    # The default encoder's name includes its dimension, but a custom encoder may reuse a name for a different model.
    if encoder is DEFAULT_ENCODER or not index.exists():
        return
    probe = index.spark.range(1, numPartitions=1).selectExpr("'probe ' || id AS text")
    index_dim = _get_vector_dimensions(index.read(version))
    encoder_dim = _get_vector_dimensions(encoder.embed(probe, "text"))
    if index_dim not in (None, encoder_dim):
        raise EncoderMismatchError(
            f"the index has vectors of {index_dim} values, but {encoder.name} gives {encoder_dim}: rebuild it"
        )


def refresh_index(
    lake: Lake,
    corpus: DataFrame,
    encoder: Encoder = DEFAULT_ENCODER,
    rebuild: bool = False,
    partitions: Partitions | None = None,
    **notes: Any,
) -> None:
    """Overwrite the stored corpus and sync the index with it, creating the index if it is missing.

    If ``partitions`` is set, ``corpus`` must contain only their documents, and no other documents are read or
    written. Unless ``rebuild`` is set, an encoder that does not match the index is rejected before any write.
    """
    documents = lake.table("news_for_search")
    index = lake.table("search_index")
    if not rebuild:
        check_encoder(index, encoder)
    if partitions is None:
        documents.replace(corpus, rebalance=True, **notes)
    else:
        documents.replace_partitions(corpus, partitions, **notes)
    if rebuild or not index.exists():
        index.replace(
            build_index_entries(documents.read(), encoder, index),
            encoder=encoder.name,
            **notes,
        )
    else:
        _sync_index(
            index,
            index.read(partitions=partitions),
            documents.read(partitions=partitions),
            encoder,
            notes,
        )
    store_report(lake, "index_sizes", document_counts(index.read()))


def refresh_approximate_index(lake: Lake, encoder: Encoder = DEFAULT_ENCODER) -> None:
    """Sync the approximate index with the search index. Until then, ``search_lake`` uses the last synced version.

    Lexical encoders use word postings, where only changed date partitions are rewritten. Other encoders use
    k-means cells, which are fully rebuilt from the stored vectors.
    """
    index = lake.table("search_index")
    postings = lake.table("search_postings")
    index_version = index.version()
    last_synced_version = postings.notes().get("index_version")
    if not encoder.lexical:
        vectors = index.read().select("article_id", "embedding")
        store_cell_index(
            lake, build_approximate_index(vectors), index_version=index_version
        )
        return
    changed_dates = (
        None
        if last_synced_version is None
        else index.changed_partitions(last_synced_version)
    )
    documents = postings.rebalanced(
        index.read(partitions=changed_dates).select(
            "article_id", "ingested_at", "search_text"
        )
    )
    new_postings = build_word_postings(documents, "search_text").sortWithinPartitions(
        F.expr(postings.partition_by), "word"
    )
    if changed_dates is None:
        postings.replace(new_postings, index_version=index_version)
    else:
        postings.replace_partitions(
            new_postings, changed_dates, rebalance=False, index_version=index_version
        )


def search_lake(
    lake: Lake, calls: DataFrame, encoder: Encoder = DEFAULT_ENCODER
) -> DataFrame:
    """Run text searches against the approximate index, falling back to an exact scan if there is none."""
    index = lake.table("search_index")
    approx_index = lake.table("search_postings" if encoder.lexical else "cell_centres")
    approx_version = approx_index.version()
    index_version = approx_index.notes(approx_version).get("index_version")
    check_encoder(index, encoder, index_version)
    entries = index.read(index_version)

    def run_search(queries: DataFrame) -> DataFrame:
        if index_version is None:
            hits = scan_documents(
                queries, entries.select("article_id", "embedding"), COSINE
            )
        elif encoder.lexical:
            hits = search_postings(
                approx_index.read(approx_version),
                entries.select("article_id", "embedding"),
                queries,
            )
        else:
            hits = search_cells(load_cell_index(lake, approx_version), queries)
        return with_display_fields(hits, entries)

    return search_by_text(
        calls, encoder, lambda queries: run_search(checkpointed(queries))
    )


def store_cell_index(lake: Lake, index: CellIndex, **notes: Any) -> None:
    """Write an approximate index: first its vectors, clustered by cell, then its centroids.

    The centroids are written last and reference the other tables' versions, so an interrupted write leaves the
    previous index intact.
    """
    vectors = lake.table("cell_vectors")
    subcells = lake.table("cell_tree")
    vectors.replace(
        index.vectors.hint("rebalance", "cell_id").sortWithinPartitions("cell_id")
    )
    if index.subcells is not None:
        subcells.replace(index.subcells)
        notes["tree_version"] = subcells.version()
    lake.table("cell_centres").replace(
        index.centres, vectors_version=vectors.version(), **notes
    )


def load_cell_index(lake: Lake, version: int | None = None) -> CellIndex:
    """Load the stored approximate index."""
    centroids = lake.table("cell_centres")
    version = version or centroids.version()
    notes = centroids.notes(version)
    subcells = (
        lake.table("cell_tree").read(notes["tree_version"])
        if "tree_version" in notes
        else None
    )
    return CellIndex(
        centroids.read(version),
        lake.table("cell_vectors").read(notes.get("vectors_version")),
        subcells,
    )


def _get_vector_dimensions(df: DataFrame) -> int | None:
    first_row = df.select(F.array_size("embedding")).first()
    return first_row[0] if first_row else None


def _sync_index(
    index: KeyedTable,
    entries: DataFrame,
    corpus: DataFrame,
    encoder: Encoder,
    notes: dict,
) -> None:
    """Embed only new and changed documents, and rewrite only date partitions with deleted or replaced entries."""
    stale_ids = checkpointed(outdated_ids(entries, corpus, encoder))
    checkpoint_tasks = [
        partial(checkpointed, restrict_to(df, stale_ids, ["article_id"]))
        for df in (entries, corpus)
    ]
    entries, corpus = run_concurrently(index.spark, checkpoint_tasks)
    index.exchange(
        entries,
        sync_embeddings(entries, corpus, encoder, index),
        rebalance=False,
        **notes,
    )
