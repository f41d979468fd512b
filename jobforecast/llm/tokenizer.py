"""Byte-level BPE tokenization within Spark tasks.

These tokenizers never merge across a transition from non-whitespace to whitespace. Text can
therefore be encoded word by word, and each word's token ids can be cached.
"""

import json
import os
import re
from itertools import repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from jobforecast.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    take_rows,
)
from jobforecast.llm.words import is_space

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
MAX_FILE_BYTES = 64 << 20

# Each task clears its word cache once it exceeds this many tokens, to bound memory use.
MAX_CACHED_TOKENS = 2_000_000

_WORDS_PER_CALL = 256

# Second-to-last bytes of the UTF-8 encodings of non-ASCII whitespace characters.
_UNICODE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Read and validate a tokenizer file on the driver, then broadcast its JSON definition.

    ``path`` defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``.
    """
    file_path = (
        Path(path)
        if path
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    if file_path.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{file_path} is too large to be sent to every executor")
    definition = file_path.read_text(encoding="utf-8")
    if not _supports_per_word_encoding(json.loads(definition)):
        raise ValueError(f"{file_path} is not a plain byte-level BPE tokenizer")
    return spark.sparkContext.broadcast(definition)


def _supports_per_word_encoding(spec: dict) -> bool:
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    return (
        spec["model"]["type"] == "BPE"
        and not spec["model"].get("dropout")
        and not spec.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"] or token["rstrip"] or re.search(r"[\s.,]", token["content"])
            for token in spec["added_tokens"]
        )
    )


def token_bytes_by_id(definition: str) -> dict[int, bytes]:
    """Return a mapping from token id to the token's raw bytes."""
    # Printable Latin-1 bytes map to themselves; the rest map to code points from U+0100 upwards.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(0x100)) - set(printable))
    codepoint_to_byte = {0x100 + i: byte for i, byte in enumerate(non_printable)}
    spec = json.loads(definition)
    vocabulary = spec["model"]["vocab"]
    token_bytes = {
        token_id: piece.translate(codepoint_to_byte).encode("latin-1")
        for piece, token_id in vocabulary.items()
    }
    return token_bytes | {
        token["id"]: token["content"].encode() for token in spec["added_tokens"]
    }


class Encoder:
    """A caching tokenizer wrapper that encodes without special tokens, truncation or padding."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        token_bytes = token_bytes_by_id(definition)
        self.piece_lengths = np.zeros(max(token_bytes) + 1, np.int64)
        self.piece_lengths[list(token_bytes)] = list(map(len, token_bytes.values()))
        self._forget()

    def _forget(self) -> None:
        self._slots: dict[bytes, int] = {}
        self._ids, self._bounds = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words, returning flattened token ids and per-word offsets.

        Words with a leading space and no trailing whitespace cannot merge with each other, so they
        are concatenated, encoded in batches and split again by byte length.
        """
        is_batchable = np.array(
            [word[0] == " " and not word[-1].isspace() for word in words], bool
        )
        order = np.argsort(is_batchable, kind="stable")
        ordered_words = [words[i] for i in order.tolist()]
        n_unbatched = len(words) - is_batchable.sum()
        batch_starts = range(n_unbatched, len(words), _WORDS_PER_CALL)
        token_ids = []
        for text in ordered_words[:n_unbatched] + [
            "".join(ordered_words[i : i + _WORDS_PER_CALL]) for i in batch_starts
        ]:
            token_ids += self.tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )[0].ids
        token_ids = np.array(token_ids, np.int32)
        byte_offsets = lengths_to_offsets(
            np.array([len(word.encode()) for word in ordered_words], np.int64)
        )
        token_offsets = np.searchsorted(
            lengths_to_offsets(self.piece_lengths[token_ids]), byte_offsets
        )
        return take_rows(token_ids, token_offsets, np.argsort(order))

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode whole texts, returning flattened token ids and per-text offsets."""
        words, word_offsets = pretokenize(texts)
        dict_encoded = words.dictionary_encode()
        cache_slots = self._remember(
            dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        token_ids, token_offsets = take_rows(
            self._ids, self._bounds, cache_slots[dict_encoded.indices.to_numpy()]
        )
        return token_ids, token_offsets[word_offsets]

    def _remember(self, words: np.ndarray) -> np.ndarray:
        """Return the cache slots of the given distinct words, encoding and caching any misses."""
        if len(self._ids) > MAX_CACHED_TOKENS:
            self._forget()
        cache_slots = np.fromiter(
            map(self._slots.get, words, repeat(-1)), np.int64, len(words)
        )
        misses = np.flatnonzero(cache_slots < 0)
        cache_slots[misses] = len(self._slots) + np.arange(len(misses))
        self._slots.update(
            zip(words[misses], cache_slots[misses].tolist(), strict=True)
        )
        token_ids, token_offsets = self.encode_words(
            [word.decode() for word in words[misses]]
        )
        self._bounds = np.append(self._bounds, len(self._ids) + token_offsets[1:])
        self._ids = np.append(self._ids, token_ids)
        return cache_slots


def pretokenize(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return the flattened words of ``texts``, with leading whitespace, and per-text offsets.

    Splits occur only where whitespace unambiguously follows non-whitespace, and before a period or
    comma that follows a lowercase ASCII letter. The tokenizer also splits at these positions,
    regardless of its Unicode version.
    """
    data, text_offsets = flatten_bytes(texts)
    is_whitespace = is_space(data)
    is_split = np.zeros(len(data) + 1, bool)
    whitespace_starts = np.flatnonzero(is_whitespace[1:] & ~is_whitespace[:-1]) + 1
    is_split[whitespace_starts] = (data[whitespace_starts - 1] < 0x80) | ~np.isin(
        data[whitespace_starts - 2], _UNICODE_SPACE_BYTES
    )
    punct_indices = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    is_split[punct_indices] = (data[punct_indices - 1] >= ord("a")) & (
        data[punct_indices - 1] <= ord("z")
    )
    is_split[text_offsets] = True
    split_offsets = np.flatnonzero(is_split)
    return to_binary_array(data, split_offsets), np.searchsorted(
        split_offsets, text_offsets
    )
