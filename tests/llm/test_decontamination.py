import hashlib
import random
from collections import Counter

import pytest

from gridcrest.llm import queries
from gridcrest.llm.decontamination import Decontaminator
from gridcrest.llm.execution import ScratchSpace
from gridcrest.llm.positional_index import PositionalIndex
from gridcrest.llm.queries_sql import BENCHMARK_CONTAMINATION_SQL
from gridcrest.session import create_local_dataframe
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_id,
    create_corpus_df,
    reference_words,
    generate_text,
    make_text_table,
    texts_by_id,
    write_data_dir,
)

ITEMS_SCHEMA = "item_id long, text string"


def reference_contamination(text, items, ngram_size):
    words = reference_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = reference_words(item)
        ngrams = {
            tuple(item[offset : offset + ngram_size])
            for offset in range(max(len(item) - ngram_size + 1, 1))
        } - {()}
        length = min(ngram_size, len(item))
        for start in range(len(words)):
            if tuple(words[start : start + length]) in ngrams:
                hit_positions.update(range(start, start + length))
                matched_ids.add(item_id)
    return (
        len(words),
        hit_positions,
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


def reference_phrase_matches(texts, phrases, slop):
    """Yield (phrase_id, doc_id, start, distance) per match, anchoring each phrase at every occurrence of its rarest term."""
    documents = {doc_id: reference_words(text) for doc_id, text in texts.items()}
    term_counts = Counter(word for words in documents.values() for word in words)
    for doc_id, words in documents.items():
        positions = {}
        for pos, word in enumerate(words):
            positions.setdefault(word, []).append(pos)
        for phrase_id, terms in enumerate(phrases):
            if not terms or not positions.keys() >= set(terms):
                continue
            rarest_term = min(terms, key=term_counts.get)
            for start in (
                pos - terms.index(rarest_term) for pos in positions[rarest_term]
            ):
                distances = [
                    min(abs(pos - expected_pos) for pos in positions[term])
                    for expected_pos, term in enumerate(terms, start)
                ]
                if max(distances) <= slop:
                    yield phrase_id, doc_id, start, max(distances)


def create_phrases_df(spark, phrases):
    return create_local_dataframe(
        spark, list(enumerate(phrases)), "phrase_id long, terms array<string>"
    )


@pytest.mark.parametrize("broadcast_bytes", [2**24, 0])
def test_contamination_report_matches_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr("gridcrest.llm.execution.MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(5)
    question = generate_text(10, 13)
    items = [
        (item_id, " ".join(rng.choices("ab", k=rng.randint(9, 30))))
        for item_id in range(8, 14)
    ]
    items += [
        (1, question),
        (1, question),
        (20, question),
        (2, "Short, item"),
        (3, None),
        (4, "?"),
        (None, "no id"),
    ]
    items += [(5, LONG_TEXT[-400:]), (6, "ÜNÏ"), (7, "Ünï")]
    rows = [(i, " ".join(rng.choices("ab", k=rng.randint(5, 400)))) for i in range(40)]
    rows += [
        (50, f"{generate_text(11, 247)} {question.upper()}"),
        (51, f"{generate_text(12, 248)} {question}"),
        (52, question[4:]),
    ]
    rows += [(53, "short\nITEM! short"), (54, "item no id"), *EDGE_CASE_ROWS]

    report = collect_by_id(
        Decontaminator().report(
            create_corpus_df(spark, rows), create_corpus_df(spark, items, ITEMS_SCHEMA)
        )
    )
    assert report.keys() == texts_by_id(rows).keys()
    for doc_id, text in texts_by_id(rows).items():
        row, (n_words, hit_positions, matched_ids) = report[
            doc_id
        ], reference_contamination(text, items, 13)
        assert (row.n_words, row.n_hit, row.item_ids) == (
            n_words,
            len(hit_positions),
            matched_ids,
        )
        assert [pos for span in row.spans for pos in range(*span)] == sorted(
            hit_positions
        )
    assert [
        doc_id for doc_id in (50, 51, 52, 53, 902, -3) if report[doc_id].contaminated
    ] == [50, 53]


def test_proximity_search_tolerates_moved_words(spark, tmp_path):
    rows = [
        (1, "the quick brown fox"),
        (2, "the quick and brown fox"),
        (3, "the brown quick fox"),
        (4, "quick is not what you call a brown fox"),
        (5, "quick brown quick brown"),
    ]
    PositionalIndex.build(create_corpus_df(spark, rows), str(tmp_path / "index"))
    phrases = create_local_dataframe(
        spark,
        [(7, ["quick", "brown", "fox"]), (8, [])],
        "phrase_id long, terms array<string>",
    )
    matches = PositionalIndex(spark, str(tmp_path / "index")).search(phrases, slop=1)
    assert sorted(map(tuple, matches.collect())) == [(7, 1, 1), (7, 2, 2), (7, 3, 1)]


def test_proximity_results_and_distances_match_brute_force(spark, tmp_path):
    rng = random.Random(8)
    rows = [
        (doc_id, " ".join(rng.choices("abcde", [9, 7, 5, 3, 1], k=rng.randint(1, 90))))
        for doc_id in range(30)
    ]
    phrases = [rng.choices("abcde", k=rng.randint(1, 9)) for _ in range(60)] + [
        [],
        ["a", "unknown"],
        ["e", "e"],
    ]
    index = PositionalIndex.build(
        create_corpus_df(spark, rows), str(tmp_path / "index")
    )
    expected = sorted(reference_phrase_matches(dict(rows), phrases, 2))
    assert {distance for *_, distance in expected} == {0, 1, 2}
    assert (
        sorted(
            map(
                tuple,
                index.matches(create_phrases_df(spark, phrases), slop=2).collect(),
            )
        )
        == expected
    )


def test_digit_phrase_search_materializes_no_more_rows_than_postings(
    spark, tmp_path, monkeypatch
):
    def store_and_count(scratch, df, original_store=ScratchSpace.store):
        stored_df = original_store(scratch, df)
        row_counts.append(stored_df.count())
        return stored_df

    rng, row_counts = random.Random(9), []
    documents = [rng.choices("0123456789", k=200) for _ in range(50)]
    phrases = [
        digits[start : start + 13] for digits in documents for start in range(20)
    ]
    index = PositionalIndex.build(
        create_corpus_df(spark, enumerate(map(" ".join, documents))),
        str(tmp_path / "index"),
    )
    monkeypatch.setattr(ScratchSpace, "store", store_and_count)
    matches = index.search(create_phrases_df(spark, phrases)).collect()
    assert sorted(map(tuple, matches)) == [
        (phrase_id, *divmod(phrase_id, 20)) for phrase_id in range(1000)
    ]
    assert max(row_counts) <= 50 * 200


def test_query_distinguishes_near_matches_from_exact_matches(spark, tmp_path):
    question = reference_words(generate_text(13, 20))
    other_item = reference_words(generate_text(14, 13))
    items = [(9, " ".join(question)), (10, " ".join(other_item))]
    variants = [
        question + other_item,
        [*question[:10], "well", *question[10:]],
        [*question[:9], question[10], question[9], *question[11:], *other_item],
        [*question[:10], "far", "too", "many", *question[10:]],
    ]
    rows = [*enumerate(map(" ".join, variants)), *EDGE_CASE_ROWS]
    data_dir = write_data_dir(
        tmp_path,
        documents=make_text_table(rows),
        benchmark=make_text_table(items, "item_id"),
    )
    phrases = [question[offset : offset + 13] for offset in range(8)] + [other_item]
    phrase_item_ids = [9] * 8 + [10]
    matches = list(reference_phrase_matches(texts_by_id(rows), phrases, 2))

    result = collect_by_id(queries.benchmark_contamination(spark, data_dir))
    for doc_id, text in texts_by_id(rows).items():
        row, (n_words, hit_positions, matched_ids) = result[
            doc_id
        ], reference_contamination(text, items, 13)
        doc_matches = [
            (phrase_item_ids[phrase_id], start)
            for phrase_id, match_doc_id, start, _ in matches
            if match_doc_id == doc_id
        ]
        near_positions = {
            pos
            for _, start in doc_matches
            for pos in range(start, start + 13)
            if 0 <= pos < n_words
        }
        assert (row.n_hit, row.items_sha256) == (
            len(hit_positions),
            hashlib.sha256(",".join(matched_ids).encode()).hexdigest(),
        )
        assert (row.n_near, row.n_near_items) == (
            len(near_positions),
            len({item_id for item_id, _ in doc_matches}),
        )
    assert [(result[n].n_items, result[n].n_near_items) for n in range(4)] == [
        (2, 2),
        (0, 1),
        (1, 2),
        (0, 0),
    ]


def test_empty_benchmark_reports_no_contamination(spark):
    report = Decontaminator().report(
        create_corpus_df(spark, [(1, "some text")]),
        create_corpus_df(spark, [], ITEMS_SCHEMA),
    )
    assert [tuple(row) for row in report.collect()] == [(1, 2, 0, [], [], False)]


def test_query_matches_reference_sql(spark, medium_dir):
    expected = run_sql(BENCHMARK_CONTAMINATION_SQL, medium_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(
        queries.benchmark_contamination(spark, medium_dir).toArrow(), expected
    )
