"""A minimal synthetic ONNX model and tokenizer for tests."""

import uuid

import numpy as np
from pyspark.sql import SparkSession
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

from afterbell.session import scratch_folder
from afterbell.sources.files import Folder

_FLOAT, _INT64 = 1, 7


def save_lookup_model(
    spark: SparkSession, word_vectors: dict[str, list[float]], width: int
) -> tuple[str, str]:
    """Write an embedding lookup model and its tokenizer to the shared scratch folder and return their paths."""
    tokenizer = Tokenizer(
        models.WordLevel(
            {word: token_id for token_id, word in enumerate(["?", *word_vectors])}, "?"
        )
    )
    tokenizer.normalizer = normalizers.Lowercase()
    tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(r"[^\p{L}\p{N}]+"), "removed")
    embeddings = np.array([[0.0] * width, *word_vectors.values()], "<f4")

    scratch_dir = scratch_folder(spark)
    model_name = uuid.uuid4().hex
    folder = Folder(spark, scratch_dir)
    folder.publish_bytes(f"{model_name}.onnx", _build_lookup_model(embeddings))
    folder.publish_text(f"{model_name}.json", tokenizer.to_str())
    return f"{scratch_dir}/{model_name}.onnx", f"{scratch_dir}/{model_name}.json"


def _build_lookup_model(embeddings: np.ndarray) -> bytes:
    """Serialize an ONNX model with one Gather node. Uses raw protobuf field numbers as ``onnx`` is not installed."""

    def encode_value_info(name: str, element_type: int) -> bytes:
        return _encode_message(
            (1, name), (2, _encode_message((1, _encode_message((1, element_type)))))
        )

    vocab_size, width = embeddings.shape
    graph = _encode_message(
        (
            1,
            _encode_message(
                (1, "table"), (1, "input_ids"), (2, "tokens"), (4, "Gather")
            ),
        ),
        (2, "lookup"),
        (
            5,
            _encode_message(
                (1, vocab_size),
                (1, width),
                (2, _FLOAT),
                (8, "table"),
                (9, embeddings.tobytes()),
            ),
        ),
        (11, encode_value_info("input_ids", _INT64)),
        (12, encode_value_info("tokens", _FLOAT)),
    )
    return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
