import random
import re
from collections import Counter
from dataclasses import replace

import pytest

from gridcrest.llm import queries
from gridcrest.llm.quality_rules import (
    BASE_POLICY,
    RULES,
    STANDARD_POLICY,
    QualityLedger,
    rule_mask,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    create_corpus_df,
    read_rows,
    generate_text,
    make_text_table,
    write_data_dir,
)

# Synthetic low-quality texts, one per rule.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 49),
    "repeated_phrases": f"{generate_text(2, 30, 30)} " * 2,
    "symbols": generate_text(3, 60).replace(" ", "# "),
    "shouting": generate_text(4, 60).upper(),
    "few_letters": " ".join(map(str, range(1000, 1060))),
    "odd_word_length": generate_text(5, 240, 4).replace(" ", ""),
    "repeated_lines": generate_text(6, 60, 30)
    + "\nsupercalifragilistic expialidocious" * 12,
    "bullet_list": "- " + generate_text(7, 60).replace("\n", "\n  • "),
    "teasers": generate_text(8, 60).replace("\n", "...\r\n"),
    "too_long": generate_text(9, 100_001),
}


def reference_quality_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    texts = [
        *LOW_QUALITY_TEXTS.values(),
        generate_text(10, 50),
        "- " + generate_text(11, 60).replace("\n", "...\n- "),
        "TOO SHORT",
    ]
    return QualityLedger.record(
        create_corpus_df(spark, enumerate(texts)),
        str(tmp_path_factory.mktemp("quality") / "ledger"),
    )


def test_quality_metrics_match_reference(spark, small_dir, tmp_path):
    rng = random.Random(4)
    tokens = [
        "a",
        "b",
        "B",
        "é🙂",
        "#|",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\x0b",
        "\x85",
        "\xa0",
    ]
    rows = [
        (1000 + i, "".join(rng.choices(tokens, k=rng.randint(0, 400))))
        for i in range(200)
    ]
    rows += [
        (2000, "a a a"),
        (2001, "a a a a"),
        (2002, "spam " * 50_000),
        *EDGE_CASE_ROWS,
    ]
    rows += read_rows(small_dir, "documents", "doc_id", "text")
    result = queries.quality_verdicts(
        spark, write_data_dir(tmp_path, documents=make_text_table(rows))
    ).collect()
    assert Counter(tuple(row[:7]) for row in result) == Counter(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in rows
    )
    assert not any(row.kept and row.base_failed for row in result)


def test_each_low_quality_text_fails_only_its_target_rule(ledger):
    rows = collect_by_id(ledger.apply())
    assert [rows[doc_id].failed_rules for doc_id in range(len(RULES) + 1)] == [
        [name] for name in LOW_QUALITY_TEXTS
    ] + [[]]
    # One warning is tolerated, two are not.
    assert [doc_id for doc_id, row in sorted(rows.items()) if row.kept] == [
        6,
        7,
        8,
        9,
        10,
    ]


def test_ablation_matches_applying_policy_without_each_rule(ledger):
    ablation = collect_by_id(ledger.ablate(), "rule")
    n_kept = ledger.apply().filter("kept").count()
    for rule in RULES:
        remaining_rules = {
            severity: tuple(set(getattr(STANDARD_POLICY, severity)) - {rule.name})
            for severity in ("fatal", "warnings")
        }
        ablated_df = ledger.apply(replace(STANDARD_POLICY, **remaining_rules))
        assert (
            ablation[rule.name].n_regained == ablated_df.filter("kept").count() - n_kept
        )
    assert (ablation["shouting"].n_failed, ablation["shouting"].implied) == (
        2,
        rule_mask(["shouting"]),
    )


def test_compares_policies_without_document_text(ledger):
    changes = {
        tuple(row[:2]): row.n_documents
        for row in ledger.compare(BASE_POLICY, STANDARD_POLICY).collect()
    }
    assert changes == {(True, True): 5, (True, False): 5, (False, False): 3}


def test_non_base_rules_agree_with_quality_labels(spark, medium_dir):
    verdicts = collect_by_id(queries.quality_verdicts(spark, medium_dir))
    labelled = [
        (verdicts[doc_id], label)
        for doc_id, label in read_rows(medium_dir, "labels", "doc_id", "quality")
    ]
    predictions = [
        (row.kept, label == 1) for row, label in labelled if not row.base_failed
    ]
    assert sum(
        predicted == expected for predicted, expected in predictions
    ) >= 0.99 * len(predictions)


def test_empty_corpus_produces_empty_ledger(spark, tmp_path):
    empty_ledger = QualityLedger.record(
        create_corpus_df(spark, []), str(tmp_path / "ledger")
    )
    assert empty_ledger.apply().count() == empty_ledger.ablate().count() == 0
