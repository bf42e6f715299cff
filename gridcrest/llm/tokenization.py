"""Tokenize text with the `tokenizers` library, caching the token IDs of each distinct piece of text."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from gridcrest.llm.batches import (
    to_binary_array,
    bounded_ranges,
    flatten_bytes,
    lengths_to_offsets,
)

# Binary columns store token IDs as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

ENCODE_BATCH_BYTES = 4 << 20
LIBRARY_CALL_BYTES = 16 << 10
PIECES_PER_TEXT = 64
MAX_MEMO_BYTES = 48 << 20


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE vocabulary in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class SharedEncoder:
    """Broadcasts a tokenizer file to the executors, where tasks in the same Python worker share one `TextEncoder`."""

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        self._shipped = spark.sparkContext.broadcast(
            {"definition": Path(tokenizer_file).read_text("utf-8")}
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs, with `end_id` after each text, and the per-text offsets."""
        worker_state = self._shipped.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = TextEncoder(worker_state["definition"])
        token_ids, offsets = worker_state["encoder"].encode(texts)
        return np.insert(token_ids, offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )


class TokenIdCache:
    """Caches token IDs by text piece in flat arrays, limited to about `max_bytes` (default `MAX_MEMO_BYTES`)."""

    def __init__(self, max_bytes: int | None = None):
        self._max_bytes = max_bytes
        self._pieces = self._ids = pa.array([], pa.large_binary())

    def ids_of(
        self, distinct_pieces: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the token IDs for each of `distinct_pieces`, passing only cache misses to `encode`."""
        if self._pieces.nbytes + self._ids.nbytes > (self._max_bytes or MAX_MEMO_BYTES):
            # Evict the newer half, since frequent pieces tend to be cached first.
            n_retained = len(self._pieces) // 2
            self._pieces, self._ids = self._pieces[:n_retained], self._ids[:n_retained]
        input_indices = (
            pc.index_in(self._pieces, value_set=distinct_pieces)
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_pieces), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        new_pieces = distinct_pieces.take(misses)
        token_ids = pa.concat_arrays([self._ids, encode(new_pieces)])
        self._pieces, self._ids = (
            pa.concat_arrays([self._pieces, new_pieces]),
            token_ids,
        )
        return token_ids.take(cache_indices)


class TextEncoder:
    """Produces the same IDs as `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    Byte-level BPE never merges across pre-tokenization boundaries, so texts are split there and each piece's token
    IDs are stored in a bounded cache. Other tokenizer types receive unsplit texts.
    """

    def __init__(self, definition: str, max_cache_bytes: int | None = None):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._may_cut = _splits_by_byte_level_pattern(json.loads(definition))
        # Each character of a byte-level token represents one byte.
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)
        self._memo = TokenIdCache(max_cache_bytes)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the per-text offsets. Null texts are treated as empty."""
        data, text_offsets = flatten_bytes(texts)
        if not self._may_cut:
            return self._ask_library(data, text_offsets)
        is_split_point = _find_safe_split_points(data, text_offsets)
        is_split_point[text_offsets] = True
        split_points = np.flatnonzero(is_split_point)
        pieces = to_binary_array(data, split_points).dictionary_encode()
        id_bytes, offsets = flatten_bytes(
            self._memo.ids_of(pieces.dictionary, self._encode_pieces).take(
                pieces.indices
            )
        )
        return (
            id_bytes.view(TOKEN_ID_DTYPE),
            offsets[np.searchsorted(split_points, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces, concatenating space-prefixed ones to amortize the per-text overhead (about one word's cost)."""
        data, piece_offsets = flatten_bytes(pieces)
        starts = piece_offsets[:-1]
        is_text_start = (data[starts] != ord(" ")) | ~_find_safe_split_points(
            data, piece_offsets
        )[starts]
        is_text_start[::PIECES_PER_TEXT] = True
        token_ids, _ = self._ask_library(
            data, np.append(starts[is_text_start], len(data))
        )
        return to_binary_array(
            token_ids,
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[token_ids]), piece_offsets
            ),
        )

    def _ask_library(
        self, data: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        texts = to_binary_array(data, text_offsets).cast(pa.large_string())
        token_ids = []
        for start, stop in bounded_ranges(text_offsets, LIBRARY_CALL_BYTES):
            encodings = self._tokenizer.encode_batch_fast(
                texts[start:stop].to_pylist(), add_special_tokens=False
            )
            token_ids += [
                np.array(encoding.ids, TOKEN_ID_DTYPE) for encoding in encodings
            ]
        return np.concatenate(
            [np.empty(0, TOKEN_ID_DTYPE), *token_ids]
        ), lengths_to_offsets(list(map(len, token_ids)))


def _find_safe_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of UTF-8 byte offsets where the byte-level regex starts a new match regardless of wider context.

    These occur before the last space in a whitespace run, on both sides of a newline that ends such a run, and
    between an ASCII letter and punctuation.
    """
    # Non-ASCII whitespace starts with byte C2, E1, E2 or E3, and special tokens start with "<".
    is_regular_byte = (
        (data > 0x20) & (data != 0xC2) & (data - 0xE1 > 2) & (data != ord("<"))
    )
    # The first byte of a text must not act as lookahead for the previous text.
    is_regular_byte[text_offsets[text_offsets < len(data)]] = False
    is_last_newline = (data[:-1] == ord("\n")) & is_regular_byte[1:]
    is_last_space = (data[:-1] == ord(" ")) & is_regular_byte[1:]
    is_punctuation = data[1:] - ord("!") <= ord("/") - ord("!")
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[: len(is_last_newline)] = is_last_newline | is_last_space
    is_split_point[1 : len(data)] |= is_last_newline | (
        ((data[:-1] | 0x20) - ord("a") < 26) & is_punctuation
    )
    return is_split_point


def _splits_by_byte_level_pattern(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]

    def is_split_safe(token: dict) -> bool:
        special_token_match = re.fullmatch(r"<[\w|]+>", token["content"], re.ASCII)
        return bool(special_token_match) and not (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )

    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and all(map(is_split_safe, definition.get("added_tokens", ())))
    )
