"""Executor-side word feature hashing and FTRL-Proximal updates (McMahan et al., 2013)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from gridcrest.llm.batches import GOLDEN_GAMMA, mix64, hash_words

INTERCEPT = 0

# Prior log-odds: an untrained model predicts a 5% positive rate.
PRIOR_MARGIN = math.log(1 / 19)

# Feature values are scaled down for texts with more distinct word forms than this.
UNDAMPED_FORMS = 100


@dataclass(frozen=True)
class HashedFeatures:
    """Hashed presence features for unigrams and for word pairs (bigrams and skip-grams) at the given `distances`.

    Each word also contributes a stem, truncated to `stem_bytes`, so that unseen inflections are recognised.
    Unigrams and pairs use separate halves of the `2**bits` buckets, so the far more numerous pairs can't collide with
    unigrams. A unigram has the value 1 and a pair `pair_value`, regardless of frequency. For long texts, values are
    scaled down with the fourth root of the vocabulary size, so that many small weights don't dominate the prediction.
    """

    bits: int = 22
    distances: tuple[int, ...] = (1, 2, 3)
    pair_value: float = 0.25
    stem_bytes: int = 6

    def extract(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the distinct buckets and their values for each full text. The first bucket is always the intercept."""
        word_hashes, offsets = hash_words(texts)
        half = 1 << self.bits - 1
        stem_hashes, _ = hash_words(texts, self.stem_bytes)
        features = [
            (0, np.maximum(hashes & half - 1, 1).astype(np.int32))
            for hashes in (word_hashes, stem_hashes)
        ]
        for distance in self.distances:
            pair_hashes = mix64(
                (word_hashes[:-distance] + distance) * GOLDEN_GAMMA
                + word_hashes[distance:]
            )
            features.append(
                (distance, (pair_hashes & half - 1 | half).astype(np.int32))
            )
        intercept = np.array([INTERCEPT], np.int32)
        for start, stop in pairwise(offsets.tolist()):
            text_features = [
                bucket_ids[start : max(start, stop - distance)]
                for distance, bucket_ids in features
            ]
            buckets = np.sort(np.concatenate([intercept, *text_features]))
            buckets = buckets[np.diff(buckets, prepend=np.int32(-1)) > 0]
            vocab_size = int(buckets.searchsorted(half))
            values = np.full(
                len(buckets), min(1, UNDAMPED_FORMS / vocab_size) ** 0.25, np.float32
            )
            values[0] = 1
            values[vocab_size:] *= self.pair_value
            yield buckets, values


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser. Each coordinate tracks `z` (adjusted gradient sum) and `n` (sum of squared gradients).

    A coordinate's learning rate is `alpha / (beta + sqrt(n))`, and its weight is exactly 0 while `|z| <= l1`.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.0

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def update(
        self,
        state: np.ndarray,
        buckets: np.ndarray,
        values: np.ndarray,
        label: int,
        importance: float,
    ) -> None:
        """Update `state` in place from one training example; `state` has one (z, n) row per bucket."""
        active_state = state.take(buckets, axis=0)
        z, n = active_state.T
        weights = self.weights(z, n)
        gradient = importance * (probability(weights, values) - label) * values
        z += gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) / self.alpha * weights
        n += gradient**2
        state[buckets] = active_state


def probability(weights: np.ndarray, values: np.ndarray) -> float:
    return (1 + math.tanh((PRIOR_MARGIN + float(weights @ values)) / 2)) / 2
