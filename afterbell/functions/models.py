"""Text models as column expressions: encoders for embeddings and writers for text generation."""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, StringType

from afterbell.functions.matrices import to_vectors, normalize_rows
from afterbell.functions.text import FIELD_SEPARATOR, distinct_words

EMBEDDING_TYPE = ArrayType(FloatType())

ANALYST_INSTRUCTION = (
    "Write a short analysis of this stock for a research desk. Use only the facts below. "
    "The price is the last daily close, so do not present it as a live quote."
)

_HASHES_PER_WORD = 16
# Word weights for the ticker, title and description fields of a search text.
_FIELD_WEIGHTS = (1.5, 1.25, 1.0)
# Outside the ticker field, words up to this length get half weight because they are mostly stop words.
_SHORT_WORD_LENGTH = 3


class Encoder(Protocol):
    """Interface for text embedding models. ``lexical`` means that similarity comes from word overlap alone, and
    ``by_row`` means that rows are embedded without a shuffle."""

    name: str
    lexical: bool
    by_row: bool

    def embed(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add an ``embedding`` column computed from ``text_col``."""


@dataclass(frozen=True)
class TextModel:
    """A model applied to a text column. ``name`` is stored with the output and must change if the output would."""

    name: str
    apply: Callable[[Column], Column]
    lexical: bool = False
    by_row = True

    def embed(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add the model output as an ``embedding`` column, implementing the ``Encoder`` protocol."""
        return df.withColumn("embedding", self.apply(F.col(text_col)))


def word_weights(text: Column) -> Column:
    """Return each distinct ``word`` of a search text with its ``weight`` in the default encoder."""
    ticker_weight, title_weight, description_weight = _FIELD_WEIGHTS

    def to_weighted_word(word: Column, field_weight: Column) -> Column:
        weight = F.coalesce(field_weight, F.lit(description_weight))
        weight = F.when(
            (F.length(word) <= _SHORT_WORD_LENGTH) & (weight < ticker_weight),
            weight / 2,
        ).otherwise(weight)
        return F.struct(word.alias("word"), weight.alias("weight"))

    # Distinct words are ordered by first occurrence, so ticker and title words come first.
    ticker_end, title_end = (
        F.size(distinct_words(F.substring_index(text, FIELD_SEPARATOR, n)))
        for n in (1, 2)
    )
    field_weights = F.concat(
        F.array_repeat(F.lit(ticker_weight), ticker_end),
        F.array_repeat(F.lit(title_weight), title_end - ticker_end),
    )
    return F.zip_with(distinct_words(text), field_weights, to_weighted_word)


def hashing_encoder(dimensions: int = 1024) -> TextModel:
    """Build a feature-hashing encoder. It needs no training, and texts that share words get similar embeddings.

    Each distinct word adds its signed weight to 16 hash buckets, one per segment of the vector. With few buckets
    per word, the best random collision in a large corpus would outscore a text that actually contains the word.
    """
    num_hashes = min(_HASHES_PER_WORD, dimensions)
    if dimensions <= 0 or dimensions % num_hashes:
        raise ValueError(
            f"dimensions must be positive, and a multiple of {_HASHES_PER_WORD} if more"
        )
    segment_size = dimensions // num_hashes

    def embed(texts: pa.Array) -> pa.Array:
        words, weights = pc.list_flatten(texts).flatten()
        tokens = words.dictionary_encode()
        digests = b"".join(
            hashlib.blake2b(word.encode(), digest_size=4 * num_hashes).digest()
            for word in tokens.dictionary.to_pylist()
        )
        hashes = np.frombuffer(digests, "<u4").reshape(-1, num_hashes).astype(np.int64)
        buckets = (hashes >> 1) % segment_size + np.arange(num_hashes) * segment_size
        signs = 1 - 2 * (hashes & 1)
        rows = pc.list_parent_indices(texts).to_numpy()
        ids = tokens.indices.to_numpy()
        # Weights are multiples of 1/8, so their sums are exact in float32.
        sums = np.zeros((len(texts), dimensions), np.float32)
        terms = signs[ids] * weights.to_numpy()[:, None]
        np.add.at(
            sums.reshape(-1),
            (rows[:, None] * dimensions + buckets[ids]).ravel(),
            terms.astype(np.float32).ravel(),
        )
        # Signed weights can cancel out exactly, but only a text without words may map to the zero vector.
        sums[rows[~sums.any(axis=1)[rows]], 0] = 1
        return to_vectors(normalize_rows(sums))

    def encode(text: Column) -> Column:
        return F.arrow_udf(embed, EMBEDDING_TYPE)(word_weights(text))

    return TextModel(f"weighted-hashed-words-{dimensions}", encode, lexical=True)


DEFAULT_ENCODER = hashing_encoder()


def pretrained_encoder(
    name: str,
    load_model: Callable[[], Callable[[list[str]], np.ndarray]],
    batch_size: int = 64,
) -> TextModel:
    """Wrap a user-supplied model as an encoder that returns L2-normalized embeddings.

    ``load_model`` runs once per Python worker and returns a function that maps texts to a matrix, one row per text.
    """

    def make_predictor() -> Callable[[np.ndarray], np.ndarray]:
        embed = load_model()
        return lambda texts: normalize_rows(
            np.asarray(embed(texts.tolist()), np.float64)
        ).astype(np.float32)

    def encode(text: Column) -> Column:
        return predict_batch_udf(
            make_predictor, return_type=EMBEDDING_TYPE, batch_size=batch_size
        )(text)

    return TextModel(name, encode)


def chat_writer(
    name: str,
    load_model: Callable[[], Callable[[list[str]], Sequence[str]]],
    instruction: str = ANALYST_INSTRUCTION,
    batch_size: int = 8,
) -> TextModel:
    """Wrap a user-supplied chat model as a text generator that prepends ``instruction`` to each input.

    ``load_model`` runs once per Python worker and returns a function that generates one reply per prompt.
    """

    def make_predictor() -> Callable[[np.ndarray], np.ndarray]:
        chat = load_model()
        return lambda texts: np.array(
            chat([f"{instruction}\n\n{text}" for text in texts]), dtype=object
        )

    def generate(text: Column) -> Column:
        return predict_batch_udf(
            make_predictor, return_type=StringType(), batch_size=batch_size
        )(text)

    return TextModel(name, generate)
