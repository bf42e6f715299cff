import zlib
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from gridcrest.llm import language_id, queries
from gridcrest.llm.language_id import LanguageProfiles, NgramCounter
from tests.llm.corpora import EDGE_CASE_ROWS, collect_by_id, create_corpus_df, read_rows

EXAMPLES_SCHEMA = "lang string, text string"
SENTENCES = {
    "en": "the weather is nice and the children are playing with their friends in the garden",
    "de": "das wetter ist schön und die kinder spielen mit ihren freunden im garten",
    "ru": "погода хорошая и дети играют со своими друзьями в саду",
}
COUNTER = NgramCounter()


def reference_ngram_counts(text):
    words = "".join(
        character if character.isalpha() else " " for character in text.lower()
    ).split()
    padded = [f" {word} " for word in words]
    ngrams = [
        word[start : start + n]
        for word in padded
        for n in (1, 2, 3)
        for start in range(len(word) - n + 1)
    ]
    return Counter(
        sum(ord(c) << 21 * i for i, c in enumerate(reversed(ngram)))
        for ngram in ngrams
        if ngram != " "
    )


def reference_ngram_ranks(text, profile_size):
    counts = reference_ngram_counts(text)
    return {
        ngram: rank
        for rank, ngram in enumerate(
            sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:profile_size]
        )
    }


@given(st.text("abÉß世𝒜 1.\n", max_size=40))
def test_ngram_counts_match_brute_force_across_chunks(text):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(language_id, "COUNTING_CHARS", 7)
        ngrams, counts = COUNTER.count(text)
    assert dict(zip(ngrams.tolist(), counts.tolist())) == reference_ngram_counts(text)


def test_profiles_match_brute_force_with_per_salt_pruning(spark, monkeypatch):
    monkeypatch.setattr(language_id, "RANKING_SALTS", 3)
    profiles = LanguageProfiles.fit(
        create_corpus_df(spark, SENTENCES.items(), EXAMPLES_SCHEMA), size=20
    )
    ranks = {
        language: reference_ngram_ranks(text, 20)
        for language, text in SENTENCES.items()
    }
    expected = [
        (language, ngram, rank + 1)
        for language in ranks
        for ngram, rank in ranks[language].items()
    ]
    assert sorted(map(tuple, profiles.table.collect())) == sorted(expected)


def test_distance_uses_out_of_place_measure(spark):
    texts = ["the garden is nice", "die kinder im garten", "дети в саду"]
    profiles = LanguageProfiles.fit(
        create_corpus_df(spark, SENTENCES.items(), EXAMPLES_SCHEMA), size=60
    )
    predictions = collect_by_id(
        profiles.identify(create_corpus_df(spark, enumerate(texts)), document_size=25)
    )
    for doc_id, (text, language) in enumerate(zip(texts, SENTENCES)):
        language_ranks, doc_ranks = reference_ngram_ranks(
            SENTENCES[language], 60
        ), reference_ngram_ranks(text, 25)
        distance = sum(
            abs(rank - language_ranks[ngram]) if ngram in language_ranks else 60
            for ngram, rank in doc_ranks.items()
        )
        assert (predictions[doc_id].lang_pred, predictions[doc_id].distance) == (
            language,
            pytest.approx(distance / 60 / 25),
        )


def test_handles_edge_case_rows(spark):
    examples = [
        *SENTENCES.items(),
        ("zz", SENTENCES["en"]),
        (None, "no language"),
        ("xx", None),
        ("yy", "123"),
    ]
    rows = [
        (1, "the children"),
        (2, SENTENCES["en"] * 20 + SENTENCES["ru"] * 9000),
        (3, "12 + 3"),
        (4, "世界"),
    ]
    rows += EDGE_CASE_ROWS
    # A single sentence has fewer distinct n-grams than a typical document profile.
    profiles = LanguageProfiles.fit(create_corpus_df(spark, examples, EXAMPLES_SCHEMA))
    result = profiles.identify(
        create_corpus_df(spark, rows), document_size=100
    ).collect()
    assert Counter(row.doc_id for row in result) == Counter(
        doc_id for doc_id, _ in rows
    )
    predictions = {row.doc_id: (row.lang_pred, row.score) for row in result}
    assert [predictions[doc_id] for doc_id in (-3, -2, -1, 900, 3)] == [("und", 0)] * 5
    assert (predictions[1], predictions[2][0], predictions[4]) == (
        ("en", 0),
        "ru",
        ("de", 0),
    )


def test_handles_empty_tables(spark):
    profiles = LanguageProfiles.fit(create_corpus_df(spark, [], EXAMPLES_SCHEMA))
    assert (
        profiles.identify(create_corpus_df(spark, [(1, "words")])).first().lang_pred
        == "und"
    )
    assert profiles.identify(create_corpus_df(spark, [])).count() == 0


def test_held_out_accuracy(spark, medium_dir):
    languages = dict(read_rows(medium_dir, "documents", "doc_id", "lang"))
    result = collect_by_id(queries.document_languages(spark, medium_dir))
    held_out_ids = [
        doc_id for doc_id in languages if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    assert {doc_id for doc_id, row in result.items() if row.held_out} == set(
        held_out_ids
    )
    assert sum(
        result[doc_id].lang_pred == languages[doc_id] for doc_id in held_out_ids
    ) >= 0.98 * len(held_out_ids)
    assert all(0 <= row.score <= 1 for row in result.values())
