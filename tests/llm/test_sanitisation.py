"""Tests for PII sanitisation. All names, addresses, card numbers and phone numbers are synthetic."""

import hashlib
import math
import random
import re
from collections import defaultdict

import pytest

from gridcrest.llm import queries
from gridcrest.llm.personal_data import STANDARD_KINDS, EntityKind
from gridcrest.llm.sanitisation import Sanitiser, make_generaliser
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    EDGE_CASE_ROWS,
    collect_by_id,
    create_corpus_df,
    read_rows,
    reference_words,
    generate_text,
    make_text_table,
    texts_by_id,
    write_data_dir,
)

CARD_NUMBER = "4111 1111 1111 1111"


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(value)[::-1])
    )
    return 13 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pii_spans(text: str | None) -> list[str]:
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_pii_spans_match_reference_regexes(spark, medium_dir, tmp_path):
    rng = random.Random(5)
    fragments = [
        "a@b.c",
        "@",
        ".",
        "-",
        " ",
        "+",
        "_",
        "(",
        "1",
        "0",
        "255",
        "256",
        "1.2.3",
        "+1 23456",
        CARD_NUMBER,
        "🙂",
        "\n",
    ]
    fuzz_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(4000)
    ]
    rows = [
        *read_rows(medium_dir, "documents", "doc_id", "text"),
        *EDGE_CASE_ROWS,
        *enumerate(fuzz_texts, 10_000),
    ]
    result = collect_by_id(
        queries.personal_data_spans(
            spark, write_data_dir(tmp_path, documents=make_text_table(rows))
        )
    )
    assert set(result) == set(texts_by_id(rows))
    for doc_id, text in texts_by_id(rows).items():
        row, expected = result[doc_id], reference_pii_spans(text)
        assert re.sub(",?term:.*", "", row.spans) == ",".join(expected), text
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(span.startswith(kind) for span in expected)
            for kind in REFERENCE_PII_RULES
        ]
    assert all(
        sum(row[f"n_{kind}"] for row in result.values()) > 50
        for kind in REFERENCE_PII_RULES
    )
    pii_free_ids = [
        doc_id
        for doc_id, text in texts_by_id(rows).items()
        if doc_id < 10_000 and not reference_pii_spans(text)
    ]
    assert (
        sum(result[doc_id].spans != "" for doc_id in pii_free_ids)
        <= len(pii_free_ids) / 100
    )


def test_handles_long_runs_and_many_matches_without_truncation(spark):
    runs = [
        "7" * 300_000,
        "a" * 300_000 + "@",
        "1-" * 150_000,
        "+1" + " " * 300_000,
        "a@b" + ".c" * 150_000,
    ]
    cleaned = collect_by_id(
        Sanitiser().clean(
            create_corpus_df(spark, enumerate([*runs, "é 10.0.0.1 " * 30_000]))
        )
    )
    assert [cleaned[doc_id].text for doc_id in range(6)] == [
        *runs[:4],
        "[email]",
        "é [ip] " * 30_000,
    ]


def test_disclosure_scores_match_reference(spark):
    rng = random.Random(3)
    vocabulary = [*"abcdefghijklmnopqrstuvwxyz", "Ann@x.org", "ann@x.org", "bo@y.org"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 9))) for _ in range(150)]
    texts += texts[:30]
    cooccurrences = defaultdict(set)
    texts_by_entity = defaultdict(set)
    for doc_id, text in enumerate(texts):
        parts = re.split(r"(\S+@\S+)", text)
        for left_context, entity, right_context in zip(
            parts[0::2], map(str.lower, parts[1::2]), parts[2::2]
        ):
            texts_by_entity[entity].add(text)
            for term in (
                reference_words(left_context)[-2:] + reference_words(right_context)[:2]
            ):
                cooccurrences[term, entity].add(doc_id)
    expected = {}
    for (term, entity), doc_ids in cooccurrences.items():
        if (support := len({texts[doc_id] for doc_id in doc_ids})) >= 3:
            n_other_docs = sum(term in reference_words(text) for text in texts) - len(
                doc_ids
            )
            prior = len(texts_by_entity[entity]) / len(texts)
            expected[term, entity, support] = math.log(
                support / (support + n_other_docs) / prior
            ) / -math.log(prior)
    actual = (
        Sanitiser(reach=2)
        .disclosures(create_corpus_df(spark, enumerate(texts)))
        .collect()
    )
    assert len(expected) > 10
    assert {
        (row.term, row.entity, row.support): row.disclosure for row in actual
    } == pytest.approx(expected)


def test_generalises_or_redacts_quasi_identifiers_corpus_wide_and_preserves_common_terms(
    spark,
):
    pii_texts = [
        f"{word} to Zörb in Tinyton 90210, ann@x.org"
        for word in ("Write", "Talk", "Reply")
    ]
    pii_free_texts = [
        f"{generate_text(i, 5)} to all in Bigton 902{i + 20}" for i in range(30)
    ]
    duplicates = ["Quux knows bo@y.org"] * 5
    texts = [
        *pii_texts,
        "🙂 ZöRB was seen.",
        "see zorb@x.org or 90210@x.org",
        *duplicates,
        *pii_free_texts,
    ]
    generaliser = make_generaliser(
        {"tinyton": ["a hamlet", "a place"], "bigton": ["a city", "a place"]}
    )
    sanitiser = Sanitiser(threshold=0.8, broader=generaliser)
    docs_df = create_corpus_df(spark, enumerate(texts))
    cleaned = collect_by_id(sanitiser.clean(docs_df))
    assert cleaned[0].text == "Write to [removed] in a place 902**, [email]"
    assert cleaned[3].text == "🙂 [removed] was seen."
    assert cleaned[4].text == "see [email] or [email]"
    assert [cleaned[doc_id].text for doc_id in range(5, len(texts))] == [
        "Quux knows [email]"
    ] * 5 + pii_free_texts
    spans = {
        doc_id: [(s.kind, s.start, s.end) for s in row.spans]
        for doc_id, row in collect_by_id(sanitiser.report(docs_df)).items()
    }
    assert (spans[3], spans[4]) == (
        [("term", 2, 6)],
        [("email", 4, 14), ("email", 18, 29)],
    )


def test_clean_handles_overlapping_spans_listed_entities_and_edge_cases(spark):
    kinds = (*STANDARD_KINDS, EntityKind.listed("person", ["Ann", "Ann Roe"]))
    rows = [
        (1, "+4222222222222 x"),
        (2, f"{CARD_NUMBER}@b.c!"),
        (3, "ANN ROE, Ann, Anne"),
        (4, "1.2.3.4+123456789"),
    ]
    rows += EDGE_CASE_ROWS
    cleaned = collect_by_id(Sanitiser(kinds).clean(create_corpus_df(spark, rows)))
    expected = {
        1: "[phone] x",
        2: "[card]!",
        3: "[person], [person], Anne",
        4: "[ip][phone]",
    }
    assert {doc_id: row.text for doc_id, row in cleaned.items()} == texts_by_id(
        rows
    ) | expected
    assert {row[name] for row in cleaned.values() for name in CLASHING_COLUMNS} == {
        "extra"
    }


def test_empty_corpus_returns_no_rows(spark):
    assert (
        Sanitiser().report(create_corpus_df(spark, [])).isEmpty()
        and Sanitiser().clean(create_corpus_df(spark, [])).isEmpty()
    )
