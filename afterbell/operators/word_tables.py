"""Apply a model stored as an arbitrarily large table of ``word``, ``vector`` and ``documents`` (document frequency).

Texts are partitioned into blocks, and each block receives a word's vector once, no matter how many of its texts
contain the word. Vector shuffle volume therefore scales with block vocabulary size, not with word occurrences.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterbell.functions.matrices import sum_rows_by_group, to_matrix, to_vectors
from afterbell.functions.text import distinct_words
from afterbell.operators.joins import null_safe_join
from afterbell.session import checkpointed

# Model weights are integer multiples of this step, so their sums are exact and independent of row order.
QUANTIZATION_STEP = 2.0**-30
# Larger blocks duplicate fewer words across blocks, but each task holds its block's texts and vectors in memory.
MIN_BLOCK_BYTES = 1 << 18
MAX_BLOCK_BYTES = 1 << 22
_ROW_BYTES = 64
_PREFIX_LENGTH = 32


class TextBlocks:
    """Rows range-partitioned into blocks by ``text`` prefix, which co-locates texts such as those of one ticker.

    ``texts`` holds each row's ``block``, with the text replaced by its distinct ``words``. ``vocabularies`` holds
    one row per ``block`` and ``word``, with the word's document frequency within the block in ``documents``.
    """

    def __init__(self, rows: DataFrame) -> None:
        rows = checkpointed(rows.withColumn("_row", F.monotonically_increasing_id()))
        self.text_count, text_bytes = rows.selectExpr(
            "count(*)", "coalesce(sum(octet_length(text)), 0)"
        ).first()
        total_bytes = text_bytes + _ROW_BYTES * self.text_count
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        self._blocks = max(
            math.ceil(total_bytes / MAX_BLOCK_BYTES),
            min(total_bytes // MIN_BLOCK_BYTES, parallelism),
            1,
        )

        partitioned = rows.repartitionByRange(
            self._blocks, F.substring("text", 1, _PREFIX_LENGTH), "_row"
        )
        tokenized = partitioned.withColumns(
            {"block": F.spark_partition_id(), "words": distinct_words(F.col("text"))}
        )
        self.texts = checkpointed(tokenized.drop("text", "_row"))
        occurrences = self.texts.select("block", F.explode("words").alias("word"))
        self.vocabularies = checkpointed(
            occurrences.groupBy("block", "word").agg(F.count("*").alias("documents"))
        )

    def apply(
        self,
        model: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block's texts, cogrouped with the model rows for the block's vocabulary."""
        block_vectors = null_safe_join(
            self.vocabularies.select("block", "word").toDF("block", "word"),
            model,
            ["word"],
        )
        texts, words = (
            df.repartitionById(self._blocks, "block").groupBy("block")
            for df in (self.texts, block_vectors)
        )
        return texts.cogroup(words).applyInArrow(func, schema)


def find_word_occurrences(
    texts: pa.Table, model: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices into ``texts`` and ``model`` for each in-vocabulary word occurrence in a block."""
    words = texts["words"].combine_chunks()
    word_indices = pc.index_in(words.flatten(), model["word"].combine_chunks())
    return (
        pc.list_parent_indices(words).filter(word_indices.is_valid()).to_numpy(),
        word_indices.drop_null().to_numpy(),
    )


def sum_word_vectors(
    rows: DataFrame, text: Column, model: DataFrame, width: int, name: str
) -> DataFrame:
    """Add a column with the vector sum of each text's distinct words, or zeros if all are out of vocabulary."""

    def sum_block_vectors(texts: pa.Table, words: pa.Table) -> pa.Table:
        text_indices, word_indices = find_word_occurrences(texts, words)
        sums = sum_rows_by_group(
            to_matrix(words["vector"]).reshape(len(words), width),
            word_indices,
            text_indices,
            len(texts),
        )
        return pa.table({"_text": texts["_text"], "_sum": to_vectors(sums)})

    hashed = rows.withColumn("_text", F.unhex(F.sha2(text, 256)))
    blocks = TextBlocks(hashed.select("_text", text.alias("text")).distinct())
    sums = blocks.apply(
        model.select("word", "vector"),
        sum_block_vectors,
        "_text binary, _sum array<double>",
    )
    return (
        null_safe_join(hashed, sums, ["_text"], "left")
        .withColumn(name, F.col("_sum"))
        .drop("_text", "_sum")
    )
