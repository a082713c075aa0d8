"""Train a dense text encoder on the corpus alone, using latent semantic analysis (LSA).

Word vectors come from the leading right singular vectors of the TF-IDF matrix, so words that co-occur in
documents get similar vectors. They are computed by randomized subspace iteration (Halko, Martinsson and
Tropp, 2011). The vocabulary is not truncated: the model is a table, applied by joining it to the words of each
text block. Only one small Gram matrix per iteration is collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterbell.functions.matrices import (
    sum_rows_by_group,
    to_matrix,
    to_vectors,
    normalize_rows,
)
from afterbell.functions.models import EMBEDDING_TYPE
from afterbell.functions.text import distinct_words
from afterbell.functions.vectors import MODEL_DIMENSIONS, vector_sum
from afterbell.operators.word_tables import (
    QUANTIZATION_STEP,
    TextBlocks,
    sum_word_vectors,
    find_word_occurrences,
)
from afterbell.session import checkpointed

_OVERSAMPLING_DIMENSIONS = 8
# Components whose squared singular value is below this fraction of the largest are treated as rounding noise.
_EPSILON = 1e-12
_MODEL_SCHEMA = "word string, documents bigint, vector array<double>"


@dataclass(frozen=True)
class WordVectorEncoder:
    """An encoder that sums the vectors of a text's distinct in-vocabulary words and L2-normalizes the result."""

    name: str
    word_vectors: DataFrame
    dimensions: int = MODEL_DIMENSIONS
    lexical = by_row = False

    def embed(self, df: DataFrame, text_column: str) -> DataFrame:
        """Add an ``embedding`` column computed from ``text_column``."""

        def normalize(sums: pa.Array) -> pa.Array:
            return to_vectors(normalize_rows(to_matrix(sums)).astype(np.float32))

        summed = sum_word_vectors(
            df, F.col(text_column), self.word_vectors, self.dimensions, "embedding"
        )
        return summed.withColumn(
            "embedding", F.arrow_udf(normalize, EMBEDDING_TYPE)("embedding")
        )


def train_word_vectors(
    corpus: DataFrame, dimensions: int = MODEL_DIMENSIONS, iterations: int = 2
) -> DataFrame:
    """Train on the corpus's search texts, returning each ``word`` with its ``documents`` count and ``vector``."""
    width = dimensions + _OVERSAMPLING_DIMENSIONS
    blocks = TextBlocks(corpus.selectExpr("search_text AS text"))
    doc_frequency = F.sum("documents").alias("documents")
    idf = F.log1p(blocks.text_count / F.col("documents"))

    def multiply_block(texts: pa.Table, words: pa.Table) -> pa.Table:
        # Compute A.T @ A @ basis, where the rows of A are the block's L2-normalized TF-IDF vectors.
        text_indices, word_indices = find_word_occurrences(texts, words)
        squared_norms = np.bincount(
            text_indices, words["rarity"].to_numpy()[word_indices] ** 2, len(texts)
        )
        projected = sum_rows_by_group(
            to_matrix(words["vector"]), word_indices, text_indices, len(texts)
        )
        sums = sum_rows_by_group(
            projected / np.where(squared_norms > 0, squared_norms, 1)[:, None],
            text_indices,
            word_indices,
            len(words),
        )
        counts = np.bincount(word_indices, minlength=len(words))
        return pa.table(
            {"word": words["word"], "documents": counts, "vector": to_vectors(sums)}
        )

    random_vector = F.expr(
        f"transform(sequence(1, {width}), axis -> xxhash64(word, axis) / {2.0**63}D)"
    )
    model = (
        blocks.vocabularies.groupBy("word")
        .agg(doc_frequency)
        .withColumn("vector", random_vector)
    )
    for _ in range(iterations):
        partials = blocks.apply(
            model.select("word", "vector", idf.alias("rarity")),
            multiply_block,
            _MODEL_SCHEMA,
        )
        product = partials.groupBy("word").agg(
            doc_frequency, vector_sum("vector", width).alias("vector")
        )
        model = checkpointed(
            _weighted_basis(checkpointed(product.withColumn("rarity", idf)), width)
        )
    return model.withColumn("vector", F.slice("vector", 1, dimensions))


def _weighted_basis(product: DataFrame, width: int) -> DataFrame:
    """Return the left singular vectors of the ``rarity * vector`` matrix, reweighting rows by ``rarity`` (IDF)."""

    def weight_by_idf(batch: pa.RecordBatch, power: int) -> np.ndarray:
        return to_matrix(batch["vector"]) * batch["rarity"].to_numpy()[:, None] ** power

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for matrix in (weight_by_idf(batch, 1) for batch in batches):
            total += matrix.T @ matrix
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    cells = (
        product.mapInArrow(compute_partial_gram, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    gram = np.bincount(cells["cell"], cells["sum(value)"], width * width).reshape(
        width, width
    )
    eigenvectors, eigenvalues, _ = np.linalg.svd(gram)
    whitening_matrix = eigenvectors / np.sqrt(
        np.where(eigenvalues > _EPSILON * eigenvalues[0], eigenvalues, np.inf)
    )

    def project_and_quantize(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = (
                np.rint(weight_by_idf(batch, 2) @ whitening_matrix / QUANTIZATION_STEP)
                * QUANTIZATION_STEP
            )
            yield batch.select(["word", "documents"]).append_column(
                "vector", to_vectors(vectors)
            )

    return product.mapInArrow(project_and_quantize, _MODEL_SCHEMA)
