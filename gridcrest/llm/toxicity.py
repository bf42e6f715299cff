"""Toxicity classifier using sparse logistic regression over hashed word features, trained with FTRL-Proximal."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from gridcrest.llm.batches import slice_text_batches
from gridcrest.llm.corpus import select_texts, deduplicate_texts
from gridcrest.llm.execution import ScratchSpace, running_totals
from gridcrest.llm.ftrl import Ftrl, HashedFeatures, probability
from gridcrest.session import checkpoint

DECISION_THRESHOLD = 0.5

# A shard updates millions of buckets, so its state is shuffled as arrays, one row per block of this many buckets.
BLOCK_BUCKETS = 1 << 13
STATE_BLOCK_SCHEMA = (
    "block long, shard long, slots array<short>, z array<float>, n array<float>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse model of the `buckets` with nonzero `weights`: at most `2**features.bits`, and far fewer after L1."""

    features: HashedFeatures
    buckets: np.ndarray
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row's full `text`, returning `doc_id`, `score` (0 to 1) and `predicted` (1 if score >= 0.5).

        Null or empty texts are scored using only the intercept. Each input row produces one output row, even if its
        ID is null or duplicated. Other columns are ignored. Empty input produces an empty result.
        """
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(
            (self.buckets, self.weights)
        )
        scored = select_texts(docs).mapInArrow(
            partial(_score_batches, self.features, broadcast_weights),
            "doc_id long, score double",
        )
        return scored.withColumn(
            "predicted", (col("score") >= DECISION_THRESHOLD).cast("int")
        )


@dataclass(frozen=True)
class ToxicityTrainer:
    """Trains a toxicity model using iterative parameter mixing (McDonald et al., 2010).

    Examples are hash-partitioned into shards of about `shard_examples`. In each epoch, every shard runs online
    updates over its examples, and the shard states are then merged. The L1 threshold applies to the combined state,
    so a word that is rare in every shard can still get a weight. Only coordinates with nonzero weights carry over to
    the next epoch, so a feature from a single document cannot cross the threshold through repeated passes. Sharding
    and ordering depend only on document IDs, so the model is independent of the cluster configuration.

    At most `max_examples` labelled documents are used, sampled by ID hash. Toxic examples are weighted by
    `toxic_importance` to compensate for L1 shrinkage.
    """

    features: HashedFeatures = HashedFeatures()
    learner: Ftrl = Ftrl()
    epochs: int = 4
    toxic_importance: float = 2.0
    shard_examples: int = 15_000
    max_examples: int = 5_000_000

    def fit(self, docs: DataFrame, labels: DataFrame) -> ToxicityModel:
        """Train on the full text of the `docs` that have a match in `labels` (`doc_id`, `toxic` as 0 or 1).

        Null labels are dropped, and the maximum label is used for each ID. See `deduplicate_documents` for null and
        duplicate document ID handling. With no training examples, the model predicts non-toxic for every document.
        """
        valid_labels = (
            labels.dropna(subset=["doc_id", "toxic"])
            .groupBy("doc_id")
            .agg(F.max("toxic").alias("toxic"))
        )
        with ScratchSpace(docs.sparkSession, "toxicity-training") as scratch:
            sampled_labels = scratch.lookup(
                self._bounded(scratch.store(valid_labels), scratch)
            )
            n_shards = max(1, math.ceil(sampled_labels.count() / self.shard_examples))
            id_hash = xxhash64("doc_id")
            shards = checkpoint(
                deduplicate_texts(docs)
                .join(sampled_labels, "doc_id")
                .withColumn("shard", pmod(id_hash, lit(n_shards)).cast("int"))
                .repartitionById(n_shards, "shard")
                .sortWithinPartitions("shard", id_hash, "doc_id")
            )
        buckets = np.empty(0, np.int64)
        state = np.empty((0, 2), np.float32)
        for _ in range(self.epochs):
            buckets, state = self._epoch(
                shards, docs.sparkSession.sparkContext.broadcast((buckets, state))
            )
        weights = self.learner.weights(*state.T)
        return ToxicityModel(
            self.features, buckets[weights != 0], weights[weights != 0]
        )

    def _bounded(self, labels: DataFrame, scratch: ScratchSpace) -> DataFrame:
        ranked = running_totals(
            labels.withColumn("lot", xxhash64("doc_id")),
            ["lot", "doc_id"],
            scratch,
            n=lit(1),
        )
        return ranked.filter(col("n") <= self.max_examples).select(labels.columns)

    def _epoch(
        self, shards: DataFrame, initial_state: Broadcast
    ) -> tuple[np.ndarray, np.ndarray]:
        def merge_states(states: pa.Table) -> pa.Table:
            return self._pool(initial_state, states)

        blocks = shards.mapInArrow(
            partial(self._learn, initial_state), STATE_BLOCK_SCHEMA
        ).groupBy("block")
        merged = (
            blocks.applyInArrow(merge_states, "bucket long, z float, n float")
            .toArrow()
            .sort_by("bucket")
        )
        return merged["bucket"].to_numpy(), np.column_stack([merged["z"], merged["n"]])

    def _pool(self, initial_state: Broadcast, states: pa.Table) -> pa.Table:
        """Merge the shard states for one block, keeping the buckets whose summed `z` exceeds the L1 threshold.

        Like the noise in that sum, the threshold scales with the square root of the number of shards that updated the
        bucket. The excess of `z`, which determines the weight, is averaged: each shard fits the feature independently,
        so summing would overshoot. A feature with zero weight in every shard starts small and grows in later epochs.
        """
        # Sort by shard because floating-point rounding depends on summation order.
        states = states.sort_by("shard")
        first_bucket = states["block"][0].as_py() * BLOCK_BUCKETS
        l1 = self.learner.l1
        slots, z, n = (
            states[name].combine_chunks().flatten().to_numpy()
            for name in ("slots", "z", "n")
        )
        shard_excess = z - np.clip(z, -l1, l1)
        z, shard_excess, n, n_shards = (
            np.bincount(slots, values, BLOCK_BUCKETS)
            for values in (z, shard_excess, n, None)
        )
        # Every shard starts a carried-over bucket at the threshold; don't count that as independent evidence.
        prev_buckets, prev_state = initial_state.value
        block_slice = slice(
            *prev_buckets.searchsorted([first_bucket, first_bucket + BLOCK_BUCKETS])
        )
        prev_slots = prev_buckets[block_slice] - first_bucket
        z[prev_slots] -= (n_shards - np.sqrt(n_shards))[prev_slots] * np.clip(
            prev_state[block_slice, 0], -l1, l1
        )
        merged_excess = np.abs(z) - l1 * np.sqrt(n_shards)
        active = np.flatnonzero(merged_excess > 0)
        sign = np.sign(z[active])
        n_shards = n_shards[active]
        z = sign * (
            l1
            + np.maximum(sign * shard_excess[active], merged_excess[active] / n_shards)
            / n_shards
        )
        n = n[active] / n_shards
        return pa.table(
            {
                "bucket": first_bucket + active,
                "z": z.astype(np.float32),
                "n": n.astype(np.float32),
            }
        )

    def _learn(
        self, initial_state: Broadcast, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        examples = (
            example
            for batch in slice_text_batches(batches)
            for example in zip(
                batch["shard"].tolist(),
                batch["toxic"].tolist(),
                self.features.extract(batch["text"]),
            )
        )
        for shard_id, shard_rows in groupby(examples, itemgetter(0)):
            state = np.zeros((1 << self.features.bits, 2), np.float32)
            is_updated = np.zeros(len(state), bool)
            prev_buckets, prev_state = initial_state.value
            state[prev_buckets] = prev_state
            for _, toxic, (buckets, values) in shard_rows:
                self.learner.update(
                    state,
                    buckets,
                    values,
                    toxic,
                    self.toxic_importance if toxic else 1.0,
                )
                is_updated[buckets] = True
            yield _pack_state_blocks(shard_id, np.flatnonzero(is_updated), state)


def _pack_state_blocks(
    shard_id: int, buckets: np.ndarray, state: np.ndarray
) -> pa.RecordBatch:
    blocks, starts = np.unique(buckets // BLOCK_BUCKETS, return_index=True)
    offsets = pa.array([*starts, len(buckets)], pa.int32())
    flat_columns = {
        "slots": (buckets % BLOCK_BUCKETS).astype(np.int16),
        "z": state[buckets, 0],
        "n": state[buckets, 1],
    }
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in flat_columns.items()
    }
    return pa.record_batch(
        {"block": blocks, "shard": np.full(len(blocks), shard_id), **list_columns}
    )


def _score_batches(
    features: HashedFeatures, model: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    weights = np.zeros(1 << features.bits, np.float32)
    active_buckets, active_weights = model.value
    weights[active_buckets] = active_weights
    for batch in slice_text_batches(batches):
        scores = [
            probability(weights[buckets], values)
            for buckets, values in features.extract(batch["text"])
        ]
        yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})
