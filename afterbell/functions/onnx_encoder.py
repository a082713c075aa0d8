"""ONNX inference for pretrained sentence encoders. Requires ``onnxruntime`` and ``tokenizers``."""

import posixpath
from collections.abc import Callable

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from afterbell.functions.models import TextModel, pretrained_encoder

_WINDOWS_PER_CALL = 32


def onnx_encoder(
    spark: SparkSession,
    name: str,
    model_file: str,
    tokenizer_file: str,
    window_tokens: int = 256,
) -> TextModel:
    """Build an encoder that mean-pools a transformer's token embeddings over the whole text.

    The model takes ``input_ids``, optionally also ``attention_mask`` and ``token_type_ids``, and returns one
    embedding per token as its first output. Text longer than ``window_tokens`` is split into multiple windows.
    Spark distributes both files to the executors, so their names must be unique within the application.
    """
    spark.sparkContext.addFile(model_file)
    spark.sparkContext.addFile(tokenizer_file)
    model_name = posixpath.basename(model_file)
    tokenizer_name = posixpath.basename(tokenizer_file)
    return pretrained_encoder(
        name,
        lambda: _load_model(
            SparkFiles.get(model_name), SparkFiles.get(tokenizer_name), window_tokens
        ),
        512,
    )


def _load_model(
    model_file: str, tokenizer_file: str, window_tokens: int
) -> Callable[[list[str]], np.ndarray]:
    import onnxruntime
    from tokenizers import Tokenizer

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(model_file, options)
    input_names = [model_input.name for model_input in session.get_inputs()]
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_padding()
    tokenizer.enable_truncation(window_tokens)

    def sum_token_embeddings(windows: list[list[int]]) -> np.ndarray:
        lengths = np.array([len(window) for window in windows])
        mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
        input_ids = np.zeros(mask.shape, np.int64)
        input_ids[mask] = [token for window in windows for token in window]
        inputs = {
            "input_ids": input_ids,
            "attention_mask": mask.astype(np.int64),
            "token_type_ids": input_ids * 0,
        }
        token_embeddings = session.run(None, {key: inputs[key] for key in input_names})[
            0
        ]
        return (token_embeddings * mask[:, :, None]).sum(axis=1)

    def embed(texts: list[str]) -> np.ndarray:
        encodings = [tokenizer.encode(text) for text in texts]
        windows = [
            (row, window.ids)
            for row, enc in enumerate(encodings)
            for window in (enc, *enc.overflowing)
        ]
        # Batch windows of similar length together to minimize padding.
        row_ids, token_ids = zip(*sorted(windows, key=lambda window: len(window[1])))
        batch_starts = range(0, len(token_ids), _WINDOWS_PER_CALL)
        sums = np.vstack(
            [
                sum_token_embeddings(token_ids[start : start + _WINDOWS_PER_CALL])
                for start in batch_starts
            ]
        )
        embeddings = np.zeros((len(texts), sums.shape[1]))
        np.add.at(embeddings, list(row_ids), sums)
        return embeddings

    return embed
