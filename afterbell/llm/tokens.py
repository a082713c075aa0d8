"""Turning batches of texts into token ids with a ``tokenizers`` file.

For byte-level BPE there is a shortcut that gives the same ids. No token reaches across the space before a word, so
each distinct word of a batch is encoded only once. Plain words, which are nearly all, go through ``tiktoken`` with
the file's vocabulary in a single call.
"""

import json
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from afterbell.llm.batches import (
    binary_array,
    byte_lengths,
    flatten_bytes,
    list_array,
    counts_to_offsets,
    split_by_weight,
)

# How byte-level BPE splits a text before merging, and the bytes that its vocabulary spells as themselves.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# Bytes that cannot begin a white-space character in UTF-8.
_IS_WORD_START_BYTE = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)
# A plain word is short, and has only characters below U+0800, whose classes no recent Unicode version has changed.
_PLAIN_LENGTH, _PLAIN_BELOW = 64, 0xE0
# ``tokenizers`` keeps several hundred bytes per token, so it is handed only this much text at a time.
_BYTES_PER_CALL = 1 << 16


@dataclass(frozen=True)
class TokenizerFile:
    """The ``definition`` in a file and, if the shortcut holds for it, the id of each token's bytes as ``ranks``."""

    definition: str
    ranks: dict[bytes, int] | None

    @classmethod
    def parse(cls, definition: str) -> "TokenizerFile":
        """Read the JSON text of a file."""
        spec = json.loads(definition)
        if not _is_plain_byte_level(spec):
            return cls(definition, None)
        hidden = (byte for byte in range(256) if byte not in _VISIBLE_BYTES)
        unspell = dict(enumerate(hidden, 256))
        added = {token["content"] for token in spec["added_tokens"]}
        ordinary = {
            token: number
            for token, number in spec["model"]["vocab"].items()
            if token not in added
        }
        return cls(
            definition,
            {
                token.translate(unspell).encode("latin-1"): ordinary[token]
                for token in ordinary
            },
        )


class BatchTokenizer:
    """Encodes batches of texts inside a task."""

    def __init__(self, file: TokenizerFile) -> None:
        self._tokenizer = Tokenizer.from_str(file.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = file.ranks is not None
        if self._by_word:
            self._fast = tiktoken.Encoding(
                "",
                pat_str=_SPLIT_PATTERN,
                mergeable_ranks=file.ranks,
                special_tokens={},
            )
            self._token_bytes = np.bincount(
                list(file.ranks.values()), list(map(len, file.ranks))
            ).astype(np.int64)
            self._unusual = np.arange(256) >= _PLAIN_BELOW
            for added in self._tokenizer.get_added_tokens_decoder().values():
                self._unusual[added.content.encode()[0]] = True

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, without added special tokens, and the bounds that divide them."""
        if not self._by_word:
            encoded = self._encode_each(texts)
            return encoded.values.to_numpy(), encoded.offsets.to_numpy()
        data, origins = flatten_bytes(texts)
        is_cut = _word_boundary_mask(data)
        is_cut[origins] = True
        cuts = np.flatnonzero(is_cut)
        words = binary_array(data, cuts).dictionary_encode()
        encoded = self._encode_words(words.dictionary.cast(pa.string())).take(
            words.indices
        )
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(cuts, origins)],
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, bounds = flatten_bytes(words)
        unusual = np.diff(counts_to_offsets(self._unusual[data])[bounds]) > 0
        plain = (
            _word_boundary_mask(data)[bounds[:-1]]
            & ~unusual
            & (np.diff(bounds) <= _PLAIN_LENGTH)
        )

        joined, joined_bounds = flatten_bytes(words.filter(plain))
        ids = self._fast.encode_to_numpy(joined.tobytes().decode())
        quick = list_array(
            ids,
            np.searchsorted(counts_to_offsets(self._token_bytes[ids]), joined_bounds),
        )
        both = pa.concat_arrays([quick, self._encode_each(words.filter(~plain))])
        return both.take(
            np.where(plain, np.cumsum(plain), len(quick) + np.cumsum(~plain)) - 1
        )

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        ids, counts = [np.empty(0, np.uint32)], []
        for start, stop in split_by_weight(byte_lengths(texts), _BYTES_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                texts[start:stop].to_pylist(), add_special_tokens=False
            )
            lists = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(lists), np.uint32))
            counts.extend(map(len, lists))
        return list_array(np.concatenate(ids), counts_to_offsets(counts))


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """For each offset up to the end, whether a space and then a word start there."""
    found = np.zeros(len(data) + 1, bool)
    found[:-2] = (data[:-1] == 0x20) & _IS_WORD_START_BYTE[data[1:]]
    return found


def _is_plain_byte_level(spec: dict) -> bool:
    """Whether a tokenizer is byte-level BPE without options, whose ids follow the order of its merges."""
    splitter = spec.get("pre_tokenizer") or {}
    model = spec["model"]
    if (
        [splitter.get(key) for key in ("type", "use_regex", "add_prefix_space")]
        != ["ByteLevel", True, False]
        or spec.get("normalizer")
        or model.get("type") != "BPE"
        or any(
            model.get(key)
            for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        or any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in spec["added_tokens"]
        )
    ):
        return False
    merged = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return all(earlier < later for earlier, later in zip(merged, merged[1:]))
