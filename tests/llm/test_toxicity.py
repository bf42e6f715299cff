import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from gridcrest.llm import queries
from gridcrest.llm.toxicity import ToxicityTrainer
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    create_corpus_df,
    read_rows,
    generate_text,
    make_text_table,
    write_data_dir,
)

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def examples():
    """Synthetic labelled rows: "blorp" and the skip-gram "you ... snark" are toxic; "you" or "snark" alone is not."""
    rng = random.Random(8)
    vocabulary = generate_text(1, 200).split()
    suffix_labels = {
        "blorp": 1,
        "you {} snark": 1,
        "snark {} you": 0,
        "you": 0,
        "snark": 0,
        "": 0,
    }
    rows = []
    for doc_id, suffix in enumerate(rng.choices(list(suffix_labels), k=3000)):
        text = " ".join(
            [*rng.choices(vocabulary, k=12), suffix.format(rng.choice(vocabulary))]
        )
        rows.append((doc_id, text, suffix_labels[suffix]))
    return rows


def fit(spark, trainer, examples, partitions=3):
    docs_df = create_corpus_df(
        spark, examples, "doc_id long, text string, toxic int", partitions
    )
    return trainer.fit(docs_df, docs_df)


def reference_features(text: str) -> dict[object, float]:
    """Return the features of a short lowercase text, keyed by name instead of hash bucket."""
    words = text.split()
    skip_grams = {
        (distance, *pair): 0.25
        for distance in (1, 2, 3)
        for pair in zip(words, words[distance:])
    }
    return (
        dict.fromkeys([None, *words, *(word[:6] for word in words)], 1.0) | skip_grams
    )


def reference_score(weights: dict, features: dict) -> float:
    return 1 / (
        1
        + 19
        * math.exp(
            -sum(weights.get(name, 0) * value for name, value in features.items())
        )
    )


def reference_ftrl_weights(examples, epochs: int) -> dict[object, float]:
    """Return the weights learned by sequential FTRL, pruning zero-weight coordinates after each epoch."""

    def compute_weight(z: float, n: float) -> float:
        return (
            0.0 if abs(z) <= 3 else (math.copysign(3, z) - z) / ((1 + math.sqrt(n)) / 2)
        )

    state = {}
    for _ in range(epochs):
        state = defaultdict(lambda: (0.0, 0.0), state)
        for _, text, toxic in examples:
            features = reference_features(text)
            weights = {name: compute_weight(*state[name]) for name in features}
            error = (1 + toxic) * (reference_score(weights, features) - toxic)
            for name, value in features.items():
                (z, n), gradient = state[name], error * value
                sigma = (math.sqrt(n + gradient**2) - math.sqrt(n)) / 2
                state[name] = z + gradient - sigma * weights[name], n + gradient**2
        state = {name: pair for name, pair in state.items() if compute_weight(*pair)}
    return {name: compute_weight(*pair) for name, pair in state.items()}


def test_single_shard_matches_sequential_ftrl_and_multiple_shards_approximate_it(
    spark, examples
):
    ordered_examples = [
        examples[row.id] for row in spark.range(2700).orderBy(xxhash64("id")).collect()
    ]
    weights = reference_ftrl_weights(ordered_examples, epochs=4)
    test_df = create_corpus_df(spark, [row[:2] for row in examples[2700:]])
    expected = np.array(
        [
            reference_score(weights, reference_features(text))
            for _, text, _ in examples[2700:]
        ]
    )
    for n_shards, tolerance in {1: 1e-6, 4: 0.02, 15: 0.08}.items():
        model = fit(
            spark, ToxicityTrainer(shard_examples=2700 // n_shards), examples[:2700]
        )
        scores = np.array(
            [row.score for row in model.score(test_df).orderBy("doc_id").collect()]
        )
        assert np.abs(scores - expected).mean() <= tolerance
        assert list(scores >= 0.5) == list(expected >= 0.5)


def test_sharded_fit_learns_sparse_word_and_skip_gram_weights_regardless_of_partitioning(
    spark, examples
):
    trainer = ToxicityTrainer(shard_examples=1000)
    model = fit(spark, trainer, examples[:2700])
    repartitioned_model = fit(spark, trainer, examples[2699::-1], partitions=7)
    assert np.array_equal(
        model.buckets, repartitioned_model.buckets
    ) and np.array_equal(model.weights, repartitioned_model.weights)
    assert len(model.weights) < 1000
    scored = collect_by_id(
        model.score(create_corpus_df(spark, [row[:2] for row in examples[2700:]]))
    )
    assert (
        np.mean(
            [scored[doc_id].predicted == toxic for doc_id, _, toxic in examples[2700:]]
        )
        >= 0.99
    )


def test_learns_rare_word_that_occurs_once_per_shard(spark, examples):
    # "zonkwaffle" is a synthetic toxic word that appears in one document in each of the ten shards.
    shard_doc_ids = (
        spark.range(5000, 5200)
        .groupBy(pmod(xxhash64("id"), lit(10)))
        .agg(F.min("id"))
        .collect()
    )
    rare_word_rows = [
        (doc_id, f"{generate_text(doc_id, 5)} zonkwaffle", 1)
        for _, doc_id in shard_doc_ids
    ]
    model = fit(
        spark, ToxicityTrainer(shard_examples=271), examples[:2700] + rare_word_rows
    )
    test_rows = [
        (-1, "zonkwaffle"),
        (-2, ""),
        (-3, generate_text(rare_word_rows[0][0], 5)),
    ]
    scored = collect_by_id(
        model.score(
            create_corpus_df(spark, test_rows + [row[:2] for row in examples[2700:]])
        )
    )
    assert scored[-1].predicted == 1 and scored[-2].predicted == 0
    assert scored[-3].score == scored[-2].score
    assert (
        np.mean(
            [scored[doc_id].predicted == toxic for doc_id, _, toxic in examples[2700:]]
        )
        >= 0.99
    )


def test_max_examples_limits_training_set(spark, examples):
    assert (
        len(fit(spark, ToxicityTrainer(max_examples=1, epochs=1), examples).weights)
        == 0
    )


def test_edge_case_rows(spark, examples):
    edge_case_examples = [
        (doc_id, text, label) for doc_id, text in EDGE_CASE_ROWS for label in (0, None)
    ]
    model = fit(
        spark,
        ToxicityTrainer(epochs=2),
        [row for row in examples[:800] if "you" not in row[1]] + edge_case_examples,
    )
    rows = [(1, "harmless " * 50_000 + "BLORP!"), *EDGE_CASE_ROWS]
    result = model.score(create_corpus_df(spark, rows)).collect()
    assert Counter((row.doc_id, row.predicted) for row in result) == Counter(
        (key, int(key == 1)) for key, _ in rows
    )
    assert len({row.score for row in result if row.doc_id in (-3, -2, -1, 900)}) == 1


def test_empty_tables(spark):
    model = ToxicityTrainer(epochs=1).fit(
        create_corpus_df(spark, []), create_corpus_df(spark, [], LABELS_SCHEMA)
    )
    assert (
        model.score(create_corpus_df(spark, [(1, "anything")])).first().predicted == 0
    )
    assert model.score(create_corpus_df(spark, [])).count() == 0


def test_held_out_accuracy_without_label_leakage(spark, medium_dir, tmp_path):
    labels = dict(read_rows(medium_dir, "labels", "doc_id", "toxic"))
    held_out_ids = [
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    flipped_labels = labels | {doc_id: 1 - labels[doc_id] for doc_id in held_out_ids}
    data_dir = write_data_dir(
        tmp_path,
        documents=make_text_table(read_rows(medium_dir, "documents", "doc_id", "text")),
        labels=(
            list(flipped_labels.items()),
            {"doc_id": pa.int64(), "toxic": pa.int32()},
        ),
    )
    result = collect_by_id(queries.toxicity_scores(spark, data_dir))
    assert [doc_id for doc_id in labels if result[doc_id].held_out] == held_out_ids
    toxic_scores, clean_scores = (
        np.array([result[key].score for key in held_out_ids if labels[key] == label])
        for label in (1, 0)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() >= 0.85
    assert (toxic_scores >= 0.5).mean() >= 0.6 and (clean_scores >= 0.5).mean() <= 0.03
