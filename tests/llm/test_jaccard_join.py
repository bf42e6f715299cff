import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gridcrest.llm import queries
from gridcrest.llm.batches import hash_words
from gridcrest.llm.components import connected_components
from gridcrest.llm.execution import ScratchSpace
from gridcrest.llm.jaccard_join import JaccardJoin
from gridcrest.llm.shingles import MinHashBanding
from gridcrest.session import create_local_dataframe
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_id,
    create_corpus_df,
    read_rows,
    reference_words,
    generate_text,
    texts_by_id,
)


def reference_similar_pairs(texts):
    shingles = {}
    for doc_id, text in texts.items():
        if words := reference_words((text or "").lower()):
            shingles[doc_id] = {
                hash(tuple(words[start : start + 5]))
                for start in range(max(len(words) - 4, 1))
            }
    overlaps = {
        (left, right): len(shingles[left] & shingles[right])
        for left, right in combinations(shingles, 2)
    }
    similarity = {
        (left, right): n / (len(shingles[left]) + len(shingles[right]) - n)
        for (left, right), n in overlaps.items()
    }
    return {pair: value for pair, value in similarity.items() if value >= 0.8}


def reference_clusters(texts, edges):
    clusters = {doc_id: {doc_id} for doc_id in texts}
    degrees = dict.fromkeys(texts, 0)
    for left, right in edges:
        degrees[left], degrees[right] = degrees[left] + 1, degrees[right] + 1
        clusters.update(
            dict.fromkeys(
                clusters[left] | clusters[right], clusters[left] | clusters[right]
            )
        )
    return {
        doc_id: (doc_id, min(clusters[doc_id]), degrees[doc_id]) for doc_id in texts
    }


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    base_words = generate_text(30, 110).split()
    chain_words = generate_text(31, 300).split()
    variants = [
        [word if rng.random() > 0.012 else f"x{i}" for word in base_words]
        for i in range(120)
    ]
    texts = [" ".join(words) for words in variants] + [
        " ".join(chain_words[start : start + 100]) for start in range(0, 200, 8)
    ]
    # Sharing 80 of 100 n-grams is exactly at the Jaccard threshold; 79 is just below it.
    texts += [
        " ".join(generate_text(32, 104).split()[:length]) for length in (104, 84, 83)
    ]
    texts += ["Two words", "two, WORDS!", "two words more", "?"]
    texts += [LONG_TEXT[:-3000], LONG_TEXT[:200_000] + generate_text(33, 30_000)]
    return [*zip(rng.sample(range(500), len(texts)), texts), *EDGE_CASE_ROWS]


def test_clusters_and_degrees_match_brute_force_across_many_tiles(spark, rows):
    texts = texts_by_id(rows)
    actual = collect_by_id(
        JaccardJoin(block_docs=16).classes(create_corpus_df(spark, rows))
    )
    assert {doc_id: tuple(row) for doc_id, row in actual.items()} == reference_clusters(
        texts, reference_similar_pairs(texts)
    )


def test_leader_first_clustering_matches_brute_force(spark, rows):
    texts = texts_by_id(rows)
    expected = {
        doc_id: row[1]
        for doc_id, row in reference_clusters(
            texts, reference_similar_pairs(texts)
        ).items()
    }
    assert (
        dict(JaccardJoin(block_docs=16).groups(create_corpus_df(spark, rows)).collect())
        == expected
    )


def make_instrumented_join(spark, **settings):
    """Return a `JaccardJoin` and an accumulator counting the rows passed to tile verification."""
    tile_row_count = spark.sparkContext.accumulator(0)

    class CountingJoin(JaccardJoin):
        def _verify(self, tile):
            tile_row_count.add(len(tile))
            return super()._verify(tile)

    return CountingJoin(**settings), tile_row_count


def test_clustering_many_near_duplicates_avoids_all_pairs_comparison(spark):
    join, tile_row_count = make_instrumented_join(spark, block_docs=30)
    near_duplicates = [
        (doc_id, f"{generate_text(34, 100)} variant{doc_id}") for doc_id in range(3000)
    ]
    assert {
        row.class_id
        for row in join.groups(create_corpus_df(spark, near_duplicates)).collect()
    } == {0}
    # Comparing all pairs of the 100 blocks would take 100 rows per document and leader.
    assert tile_row_count.value < 4 * len(near_duplicates)


def test_counting_edges_in_large_cluster_avoids_all_pairs_comparison(spark):
    join, tile_row_count = make_instrumented_join(spark, block_docs=30)
    near_duplicates = [
        (doc_id, f"{generate_text(34, 100)} variant{doc_id % 2500}")
        for doc_id in range(3000)
    ]
    assert {
        (row.class_id, row.n_links)
        for row in join.classes(create_corpus_df(spark, near_duplicates)).collect()
    } == {(0, 2999)}
    assert tile_row_count.value < 2 * len(near_duplicates)


def test_overlapping_cliques_and_non_members_match_brute_force(spark):
    rng = random.Random(5)
    words = generate_text(35, 320).split()
    starts = [*range(120), *rng.choices(range(120), k=40)]
    texts = dict(
        zip(
            rng.sample(range(500), len(starts)),
            (" ".join(words[start : start + 200]) for start in starts),
        )
    )
    actual = collect_by_id(
        JaccardJoin(block_docs=16, crowd_docs=2).classes(
            create_corpus_df(spark, texts.items())
        )
    )
    assert {doc_id: tuple(row) for doc_id, row in actual.items()} == reference_clusters(
        texts, reference_similar_pairs(texts)
    )


def test_pairs_and_membership_preserve_all_edges(spark, rows):
    edges, members = JaccardJoin().pairs(create_corpus_df(spark, rows))
    representatives = dict(members.collect())
    expected = {
        (*sorted((representatives[left], representatives[right])), similarity)
        for (left, right), similarity in reference_similar_pairs(
            texts_by_id(rows)
        ).items()
        if similarity < 1
    }
    assert any(similarity == 0.8 for *_, similarity in expected)
    assert sorted(map(tuple, edges.collect())) == sorted(expected)


def test_empty_corpus_has_no_clusters(spark):
    clusters = JaccardJoin().classes(create_corpus_df(spark, []))
    assert (clusters.columns, clusters.count()) == (
        ["doc_id", "class_id", "n_links"],
        0,
    )


def test_query_matches_brute_force(spark, medium_dir):
    texts = texts_by_id(read_rows(medium_dir, "documents", "doc_id", "text"))
    actual = collect_by_id(queries.near_duplicate_classes(spark, medium_dir))
    assert {doc_id: tuple(row) for doc_id, row in actual.items()} == reference_clusters(
        texts, reference_similar_pairs(texts)
    )


@pytest.mark.parametrize("shared", [80, 50])
def test_band_collision_rate_matches_expected_recall(shared):
    banding = MinHashBanding.for_recall(0.8, 0.999, 256)
    assert banding.recall(0.8) >= 0.999 and banding.recall(0.3) < 0.01
    shingle_sets = np.random.default_rng(0).integers(0, 2**64, (3000, 100), np.uint64)
    collides = (
        banding.buckets(list(shingle_sets))
        == banding.buckets(list(shingle_sets[:, :shared]))
    ).any(axis=1)
    assert collides.mean() == pytest.approx(
        banding.recall(shared / 100), abs=0.003 if shared == 80 else 0.03
    )


@given(st.lists(st.none() | st.text("ab Z9é.\n", max_size=60), max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes, offsets = hash_words(pa.array(["sliced off", *texts], pa.string())[1:])
    words_per_text = [reference_words(text) for text in texts]
    assert np.diff(offsets).tolist() == [len(words) for words in words_per_text]
    all_words = [word for words in words_per_text for word in words]
    assert (
        len(set(all_words))
        == len(set(hashes.tolist()))
        == len(set(zip(all_words, hashes.tolist())))
    )


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(300, 400)),
        (700, 700),
    ]
    with ScratchSpace(spark, "test") as scratch:
        roots = dict(
            connected_components(
                create_local_dataframe(spark, edges, "one long, other long"), scratch
            ).collect()
        )
    assert roots == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(301, 400), 500], 300
    )
