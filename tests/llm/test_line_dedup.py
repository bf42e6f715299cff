import random
from itertools import combinations, takewhile

import pytest

import corpus_pipeline
from gridcrest.llm import lcp_intervals, queries
from gridcrest.llm.execution import ScratchSpace, running_totals
from gridcrest.llm.line_dedup import LineDeduplicator
from gridcrest.llm.suffix_array import build_suffix_array
from gridcrest.session import create_local_dataframe, session_settings
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_id,
    create_corpus_df,
    read_rows,
    generate_text,
    make_text_table,
    texts_by_id,
    write_data_dir,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def reference_line_dedup(texts, min_lines, min_chars, max_run_lines=40):
    """Return each document's non-blank lines after removing duplicate runs that reach `min_lines` or `min_chars`."""
    seen, remaining = set(), {}
    for doc_id, text in texts.items():
        lines, removed = nonblank_lines(text), set()
        for start in range(len(lines)):
            for end in range(start + 1, min(start + max_run_lines, len(lines)) + 1):
                run = tuple(lines[start:end])
                if run in seen and (
                    len(run) >= min_lines or sum(map(len, run)) >= min_chars
                ):
                    removed.update(range(start, end))
                seen.add(run)
        remaining[doc_id] = [line for i, line in enumerate(lines) if i not in removed]
    return remaining


def reference_duplicate_runs(texts):
    """Return each document's maximal duplicate runs as (start, n_lines, first doc_id, first start)."""
    first_occurrences, maximal_runs = {}, {}
    for doc_id, text in texts.items():
        lines, duplicates = nonblank_lines(text), {}
        for start, end in combinations(range(len(lines) + 1), 2):
            first = first_occurrences.setdefault(
                tuple(lines[start:end]), (doc_id, start)
            )
            if first != (doc_id, start):
                duplicates[start, end] = first
        maximal_runs[doc_id] = [
            (start, end - start, *first)
            for (start, end), first in duplicates.items()
            if (start - 1, end) not in duplicates and (start, end + 1) not in duplicates
        ]
    return maximal_runs


def nonblank_lines(text):
    return [
        line.strip(" \t\r") for line in (text or "").split("\n") if line.strip(" \t\r")
    ]


def test_suffix_array_and_lcp_match_reference(spark):
    rng = random.Random(3)
    shared_prefix = rng.choices(range(2), k=23)
    sequences = [rng.choices(range(3), k=rng.randint(1, 12)) for _ in range(20)]
    sequences += [
        [5] * 15,
        shared_prefix + [0],
        shared_prefix + [1, 1],
        shared_prefix,
        shared_prefix,
    ]
    # Two sequences per document, with a gap between their slots.
    positions = [(i // 2, i % 2 * 100) for i in range(len(sequences))]
    suffixes = sorted(
        (symbols[offset:], doc_id, start_slot + offset)
        for (doc_id, start_slot), symbols in zip(positions, sequences)
        for offset in range(len(symbols))
    )
    rows = [(doc_id, slot, suffix[0]) for suffix, doc_id, slot in suffixes]
    with session_settings(spark, NO_COALESCE_CONF), ScratchSpace(
        spark, "test"
    ) as scratch:
        symbols_df = create_local_dataframe(
            spark, rows, "doc_id long, slot int, symbol long"
        )
        actual = build_suffix_array(symbols_df, scratch).orderBy("index").collect()

    expected, previous_suffix = [], []
    for index, (suffix, doc_id, slot) in enumerate(suffixes, 1):
        lcp = len(
            list(
                takewhile(lambda pair: pair[0] == pair[1], zip(previous_suffix, suffix))
            )
        )
        expected.append((doc_id, slot, len(suffix), index, lcp))
        previous_suffix = suffix
    assert [tuple(row) for row in actual] == expected


@pytest.mark.parametrize(("min_lines", "min_chars"), [(3, 50), (1, 50)])
def test_deduplicated_lines_match_reference(spark, small_dir, min_lines, min_chars):
    rng = random.Random(7)
    lines = [
        "a",
        "b",
        " b\r",
        "",
        "c" * 30,
        "d" * 25,
        "e" * 50,
        "f" * 49,
        *map(str, range(12)),
    ]
    rows = [
        (1000 + i, "\n".join(rng.choices(lines, k=rng.randint(1, 14))))
        for i in range(150)
    ]
    rows += [
        (2000, "same\n" * 9),
        (2001, LONG_TEXT[-500:] + "\nnew end"),
        *EDGE_CASE_ROWS,
    ]
    rows += read_rows(small_dir, "documents", "doc_id", "text")
    texts = texts_by_id(rows)

    report = collect_by_id(
        LineDeduplicator(min_lines, min_chars).report(create_corpus_df(spark, rows))
    )
    remaining = {doc_id: nonblank_lines(row.text) for doc_id, row in report.items()}
    assert remaining == reference_line_dedup(texts, min_lines, min_chars)
    for doc_id, row in report.items():
        assert row.n_removed_lines == len(nonblank_lines(texts[doc_id])) - len(
            nonblank_lines(row.text)
        )
        assert row.n_removed_lines or row.text == texts[doc_id]
    assert report[2000].text == "same"
    cleaned = collect_by_id(
        LineDeduplicator(min_lines, min_chars).clean(create_corpus_df(spark, rows))
    )
    expected = {
        doc_id: row.text
        for doc_id, row in report.items()
        if remaining[doc_id] or not row.n_removed_lines
    }
    assert {doc_id: row.text for doc_id, row in cleaned.items()} == expected


def test_maximal_runs_and_first_occurrences_match_reference(spark):
    rng = random.Random(11)
    nested = ["ab", "abcd", "abcdef", "abc", "xabcdey", "cdefxab", "z" * 20]
    passage = [f"line {i}" for i in range(25)]
    excerpts = [passage[rng.randrange(4) : rng.randint(5, 25)] for _ in range(40)]
    random_docs = [rng.choices("pqr", k=rng.randint(1, 25)) for _ in range(60)]
    texts = dict(enumerate(map("\n".join, nested + excerpts + random_docs))) | {
        500: None,
        501: "",
    }
    with session_settings(spark, NO_COALESCE_CONF):
        report = collect_by_id(
            LineDeduplicator().report(create_corpus_df(spark, texts.items()))
        )
    runs = {doc_id: list(map(tuple, row.runs)) for doc_id, row in report.items()}
    assert runs == reference_duplicate_runs(texts)
    assert (runs[3], runs[5], runs[6]) == (
        [(0, 3, 1, 0)],
        [(0, 4, 2, 2), (4, 3, 4, 0)],
        [(1, 19, 6, 0)],
    )


def test_deeply_nested_lcp_intervals_take_logarithmic_passes(spark, monkeypatch):
    def running_totals_spy(df, *args, **kwargs):
        row_counts.append(df.count())
        return running_totals(df, *args, **kwargs)

    row_counts, n_suffixes = [], 257
    monkeypatch.setattr(lcp_intervals, "running_totals", running_totals_spy)
    # Suffix array of a single repeated line.
    rows = [
        (1, n_suffixes - index, index, index - 1) for index in range(1, n_suffixes + 1)
    ]
    with ScratchSpace(spark, "test") as scratch:
        suffixes_df = create_local_dataframe(
            spark, rows, "doc_id long, slot int, index long, lcp int"
        )
        factors = lcp_intervals.longest_previous_factors(suffixes_df, scratch).collect()
    assert sorted(map(tuple, factors)) == [
        (1, slot, n_suffixes - slot, (1, 0)) for slot in range(1, n_suffixes)
    ]
    # One pass to find the 256 depths, eight to bisect them, and a final pass to resolve them.
    assert len(row_counts) == 1 + 8 + 1 and max(row_counts) <= 2 * n_suffixes


def test_empty_corpus_returns_empty_report(spark):
    assert LineDeduplicator().report(create_corpus_df(spark, [])).collect() == []


def test_clean_preserves_columns_and_drops_fully_duplicated_documents(spark):
    passage = generate_text(20, 24)
    rows = [
        (1, passage),
        (2, f"intro\n\n{passage}\n\noutro\n"),
        (3, f"\n{passage}"),
        (4, None),
        (5, ""),
    ]
    docs_df = create_corpus_df(spark, rows)
    cleaned_df = LineDeduplicator().clean(docs_df)
    assert cleaned_df.columns == docs_df.columns
    texts = {doc_id: row.text for doc_id, row in collect_by_id(cleaned_df).items()}
    assert texts == {1: passage, 2: "intro\n\noutro\n", 4: None, 5: ""}


def test_short_lines_are_deduplicated_regardless_of_document_frequency(spark, tmp_path):
    footer = "Subscribe to our weekly letter"
    bodies = [generate_text(100 + i, 8) for i in range(300)]
    rows = [(doc_id, f"{body}\n{footer}") for doc_id, body in enumerate(bodies)]
    rows += [(300, "one\nHi"), (301, "Hi\ntwo")]
    expected = dict(enumerate(bodies)) | {0: rows[0][1], 300: "one\nHi", 301: "two"}
    data_dir = write_data_dir(tmp_path, documents=make_text_table(rows))
    cleaned_df = corpus_pipeline.drop_repeated_lines(
        spark, create_corpus_df(spark, rows), data_dir
    )
    for result_df in (queries.deduplicated_lines(spark, data_dir), cleaned_df):
        assert {
            doc_id: row.text for doc_id, row in collect_by_id(result_df).items()
        } == expected
