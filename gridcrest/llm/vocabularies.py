"""A common interface over tokenizer libraries for encoding texts and mapping token IDs back to bytes."""

from __future__ import annotations

import json
import re
from abc import ABC, abstractmethod
from array import array
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from gridcrest.llm.batches import to_binary_array, flatten_bytes
from gridcrest.llm.tokenization import TOKEN_ID_DTYPE, TokenIdCache, TextEncoder

# Bytes that a byte-level vocabulary maps to themselves. All others map to code points starting at 256.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# Keep caches small: a Python worker holds several vocabularies, and growing a cache temporarily doubles its memory.
MEMO_BYTES = 12 << 20


class Vocabulary(ABC):
    """A tokenizer that treats special-token strings as plain text."""

    def __init__(self, token_bytes: Sequence[bytes]):
        self._spellings = pa.array(token_bytes, pa.large_binary())
        self.widths = np.array(list(map(len, token_bytes)))

    @staticmethod
    def load(model: bytes) -> Vocabulary:
        """Load a vocabulary from the contents of a byte-level `tokenizers` JSON file or a SentencePiece model."""
        return (
            ByteLevelVocabulary(model)
            if re.match(rb'\s*\{\s*"', model)
            else SentencePieceVocabulary(model)
        )

    @abstractmethod
    def encode(self, prefixed_texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the per-text offsets. Each text must be empty or space-prefixed."""

    def spells(
        self, token_ids: np.ndarray, offsets: np.ndarray, texts: pa.Array
    ) -> np.ndarray:
        """Return a mask indicating whether each text's token IDs decode back to that text."""
        data, byte_offsets = flatten_bytes(self._spellings.take(token_ids))
        matches = pc.equal(
            to_binary_array(data, byte_offsets[offsets]), texts.cast(pa.large_binary())
        )
        return matches.to_numpy(zero_copy_only=False)


class ByteLevelVocabulary(Vocabulary):
    def __init__(self, model: bytes):
        definition = json.loads(model) | {"added_tokens": []}
        non_printable_bytes = [
            byte for byte in range(256) if byte not in PRINTABLE_BYTES
        ]
        code_point_to_byte = dict(enumerate(non_printable_bytes, 256))
        token_to_id = definition["model"]["vocab"]
        super().__init__(
            [
                token.translate(code_point_to_byte).encode("latin-1")
                for token in sorted(token_to_id, key=token_to_id.get)
            ]
        )
        self._encoder = TextEncoder(json.dumps(definition), MEMO_BYTES)

    def encode(self, prefixed_texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self._encoder.encode(prefixed_texts)


class SentencePieceVocabulary(Vocabulary):
    """SentencePiece tokenizer that caches token IDs per word, provided no piece spans a word and the following space."""

    def __init__(self, model: bytes):
        self._model = SentencePieceProcessor(model_proto=model)
        token_bytes = [
            self._spelling(token_id) for token_id in range(self._model.get_piece_size())
        ]
        super().__init__(token_bytes)
        self._may_cut = not any(b" " in token.lstrip(b" ") for token in token_bytes)
        self._memo = TokenIdCache(MEMO_BYTES)

    def encode(self, prefixed_texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_bytes(prefixed_texts)
        is_space = data == ord(" ")
        is_split_point = np.zeros(len(data) + 1, bool)
        if self._may_cut:
            is_split_point[1:-2] = is_space[1:-1] & ~is_space[:-2] & ~is_space[2:]
        is_split_point[text_offsets] = True
        split_points = np.flatnonzero(is_split_point)
        words = to_binary_array(data, split_points).dictionary_encode()
        id_bytes, offsets = flatten_bytes(
            self._memo.ids_of(words.dictionary, self._encode_words).take(words.indices)
        )
        return (
            id_bytes.view(TOKEN_ID_DTYPE),
            offsets[np.searchsorted(split_points, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        # Strip the leading space because SentencePiece adds it back.
        stripped_words = [
            word[1:]
            for word in words.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        ]
        encoded = self._model.encode(stripped_words, num_threads=1)
        return pa.array(
            [array("I", token_ids).tobytes() for token_ids in encoded],
            pa.large_binary(),
        )

    def _spelling(self, token_id: int) -> bytes:
        piece = self._model.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if self._model.is_byte(token_id)
            else piece.replace(SPACE_MARKER, " ").encode()
        )
