"""Word n-gram sets, MinHash band hashes and exact intersection sizes, computed within tasks."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from gridcrest.llm.batches import GOLDEN_GAMMA, expand_lengths, mix64, hash_words

SIGNATURE_BATCH_NGRAMS = 512
MAX_MATRIX_CELLS = 1 << 22


def ngram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Return each text's distinct word n-grams as sorted 64-bit hashes. A text of 1 to n - 1 words yields one hash."""
    words, offsets = hash_words(texts)
    # Zero-pad each text so that n-grams don't cross text boundaries.
    padded = np.insert(words, np.repeat(offsets[1:], n), 0)
    ngrams = np.zeros(len(padded) - n + 1, np.uint64)
    for shift in range(n):
        ngrams = ngrams * GOLDEN_GAMMA + padded[shift : shift + len(ngrams)]
    ngrams = mix64(ngrams)
    sets = []
    for text_idx, (start, stop) in enumerate(pairwise(offsets.tolist())):
        count = max(stop - start - n + 1, min(stop - start, 1))
        sorted_hashes = np.sort(ngrams[start + text_idx * n :][:count])
        sets.append(
            np.delete(
                sorted_hashes, np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1])
            )
        )
    return sets


@dataclass(frozen=True)
class MinHashBanding:
    """An LSH scheme that splits a MinHash signature into `bands` bands of `rows` values each."""

    bands: int
    rows: int

    @classmethod
    def for_recall(
        cls, threshold: float, recall: float, max_hashes: int
    ) -> MinHashBanding:
        """Return the most selective banding within `max_hashes` that achieves `recall` at similarity `threshold`."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes can't reach a recall of {recall} at similarity {threshold}."
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity collide in at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def buckets(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one bucket hash per band for each set."""
        seeds = np.arange(1, self.bands * self.rows + 1, dtype=np.uint64)
        # The n-grams are already hashed, so multiplying by odd numbers permutes them well enough.
        multipliers = mix64(seeds * GOLDEN_GAMMA).astype(np.uint32) | 1
        signatures = np.full((len(sets), len(seeds)), 2**32 - 1, np.uint32)
        for signature, ngrams in zip(signatures, sets):
            for start in range(0, len(ngrams), SIGNATURE_BATCH_NGRAMS):
                permuted = (
                    ngrams[start : start + SIGNATURE_BATCH_NGRAMS, None].astype(
                        np.uint32
                    )
                    * multipliers
                )
                np.minimum(signature, permuted.min(axis=0), out=signature)
        return (
            mix64(seeds << 32 | signatures)
            .reshape(len(sets), self.bands, self.rows)
            .sum(axis=2)
            .view(np.int64)
        )


def intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each set indexed by `left` with every other set indexed by `right`.

    Computed as a product of incidence matrices, in chunks of shared values to bound memory use.
    """
    values = np.concatenate(sets)
    order = np.argsort(values)
    values = values[order]
    set_ids = expand_lengths(np.array([len(s) for s in sets]))[0][order]
    is_duplicate = np.zeros(len(values) + 1, bool)
    is_duplicate[1:-1] = values[1:] == values[:-1]
    is_shared = is_duplicate[:-1] | is_duplicate[1:]
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~is_duplicate[:-1][is_shared]) - 1

    n_columns = columns.max(initial=-1) + 1
    chunk_size = math.ceil(MAX_MATRIX_CELLS / len(sets))
    counts = np.zeros((len(left), len(right)))
    for start in range(0, n_columns, chunk_size):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        incidence = np.zeros(
            (len(sets), min(chunk_size, n_columns - start)), np.float32
        )
        incidence[set_ids[chunk], columns[chunk] - start] = 1
        counts += incidence[left] @ incidence[right].T
    return counts
