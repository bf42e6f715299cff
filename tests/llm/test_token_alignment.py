import hashlib
import os
import re
import tracemalloc
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gridcrest.llm import queries
from gridcrest.llm.token_alignment import (
    TokenAligner,
    coalesce_intervals,
    count_links,
    score_links,
)
from gridcrest.llm.vocabularies import Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    create_corpus_df,
    read_rows,
    make_text_table,
    texts_by_id,
    write_data_dir,
)

EDGE_CASE_TEXTS = [
    "a <|endoftext|> b <s></s><unk> <0x41>",
    "one ▁ two",
    " ",
    "a  b   c ",
    "  lead",
    "x\n\n y\t",
    "1234567 ß",
]


def files() -> list[str]:
    return [
        f"{os.environ['TOKENIZER_DIR']}/{name}"
        for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
    ]


@cache
def libraries():
    tokenizer_a = Tokenizer.from_file(files()[0])
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(model_file=files()[1])


@cache
def vocabularies():
    return [Vocabulary.load(Path(path).read_bytes()) for path in files()]


def reference_alignment_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    """Encode the full text with both tokenizers and split the token IDs into groups at shared byte offsets."""
    if not text:
        return []
    tokenizer_a, tokenizer_b = libraries()
    encoding_a = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    ids_b = tokenizer_b.encode(text)
    pieces = [
        (
            bytes([int(piece[1:-1], 16)])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )
        for piece in tokenizer_b.id_to_piece(ids_b)
    ]
    if b"".join(pieces) != f" {text}".encode():
        return []
    end_offsets = [
        list(accumulate(map(len, tokens))) for tokens in (encoding_a.tokens, pieces)
    ]
    boundaries = sorted(set(end_offsets[0]) & set(end_offsets[1]))
    groups = [([], []) for _ in boundaries]
    for side, ids in enumerate((encoding_a.ids, ids_b)):
        for token_id, group_index in zip(
            ids, np.searchsorted(boundaries, end_offsets[side])
        ):
            groups[group_index][side].append(token_id)
    return groups


def serialize_groups(groups) -> str:
    return ";".join(
        "|".join(",".join(map(str, side)) for side in group) for group in groups
    )


def reference_alignment_report(rows) -> dict[int, tuple]:
    groups = {
        doc_id: reference_alignment_groups(text)
        for doc_id, text in texts_by_id(rows).items()
    }
    links = {
        doc_id: [pair for group in doc_groups for pair in product(*group)]
        for doc_id, doc_groups in groups.items()
    }
    counts = Counter(pair for doc_links in links.values() for pair in set(doc_links))
    max_counts = defaultdict(int)
    for (token_a, _), count in counts.items():
        max_counts[token_a] = max(max_counts[token_a], count)
    return {
        doc_id: (
            doc_id,
            *(sum(len(group[side]) for group in doc_groups) for side in (0, 1)),
            len(doc_groups),
            len(links[doc_id]),
            sum(counts[pair] == max_counts[pair[0]] for pair in links[doc_id]),
            sum(counts[pair] for pair in links[doc_id]),
            (
                hashlib.sha256(serialize_groups(doc_groups).encode()).hexdigest()
                if doc_groups
                else ""
            ),
        )
        for doc_id, doc_groups in groups.items()
    }


def test_token_alignments_match_reference(spark, small_dir, tmp_path):
    rows = [
        *read_rows(small_dir, "documents", "doc_id", "text"),
        *EDGE_CASE_ROWS,
        *enumerate(EDGE_CASE_TEXTS * 2, 1000),
    ]
    result = collect_by_id(
        queries.token_alignments(
            spark, write_data_dir(tmp_path, documents=make_text_table(rows))
        )
    )
    assert {
        doc_id: tuple(row) for doc_id, row in result.items()
    } == reference_alignment_report(rows)
    assert {tuple(result[doc_id])[1:] for doc_id in (-3, -2, 1001)} == {
        (0, 0, 0, 0, 0, 0, "")
    }


@pytest.mark.parametrize("max_common_pairs", [1, 40])
def test_link_scores_are_independent_of_broadcast_size(spark, max_common_pairs):
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "the strawberries",
                "the strawberry 1234",
                "the end",
                None,
            ]
        )
    )
    aligned_df = TokenAligner(*files()).align(create_corpus_df(spark, rows))
    scored = collect_by_id(score_links(aligned_df, max_common_pairs))
    assert {doc_id: (row.n_best, row.count_sum) for doc_id, row in scored.items()} == {
        doc_id: row[5:7] for doc_id, row in reference_alignment_report(rows).items()
    }
    assert {doc_id: row.groups for doc_id, row in scored.items()} == {
        doc_id: serialize_groups(reference_alignment_groups(text))
        for doc_id, text in rows
    }


def test_large_group_is_counted_without_materializing_links(spark):
    # One tokenizer splits this as "er er ..." and the other as "re re ...", so their token boundaries never align.
    text = "er" * 100_000
    row = TokenAligner(*files()).align(create_corpus_df(spark, [(1, text)])).first()
    assert (
        row.n_links
        == sum(link.n for link in row.links)
        == sum(len(a) * len(b) for a, b in reference_alignment_groups(text))
    )
    assert row.n_links > 10**9 and len(row.links) < 50


def test_handles_empty_corpus_and_documents_without_tokens(spark):
    aligner = TokenAligner(*files())
    assert score_links(aligner.align(create_corpus_df(spark, []))).isEmpty()
    no_tokens_df = aligner.align(
        create_corpus_df(spark, [(1, None), (2, ""), (3, "▁")])
    )
    assert count_links(no_tokens_df).isEmpty()
    assert {tuple(row)[1:] for row in score_links(no_tokens_df).collect()} == {
        (0, 0, 0, 0, "", 0, 0)
    }


def test_groups_split_only_at_shared_token_boundaries():
    groups = coalesce_intervals(np.array([2, 2, 2, 1, 3]), np.array([1, 2, 3, 1, 1, 2]))
    assert [side.tolist() for side in groups] == [[0, 0, 0, 1, 2], [0, 0, 0, 1, 2, 2]]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(" \n\tab.'s1é世🙂\N{NO-BREAK SPACE}", max_size=12), max_size=4))
def test_per_word_encoding_matches_full_text_encoding(texts):
    tokenizer_a, tokenizer_b = libraries()
    prefixed_texts = [text and f" {text}" for text in texts]
    expected = [
        tokenizer_a.encode(text, add_special_tokens=False).ids
        for text in prefixed_texts
    ], [tokenizer_b.encode(text) for text in texts]
    for vocabulary, expected_ids in zip(vocabularies(), expected):
        ids, offsets = vocabulary.encode(pa.array(prefixed_texts, pa.string()))
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == expected_ids


@pytest.mark.parametrize("side", [0, 1])
def test_vocabulary_cache_bounds_memory_and_preserves_token_ids(side, monkeypatch):
    texts = [
        pa.array(["".join(f" {n}" for n in range(start, start + 1000))])
        for start in range(0, 30_000, 500)
    ]
    expected = [vocabularies()[side].encode(text)[0].tolist() for text in texts]
    monkeypatch.setattr("gridcrest.llm.vocabularies.MEMO_BYTES", 50_000, raising=False)
    vocabulary = Vocabulary.load(Path(files()[side]).read_bytes())
    baseline_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    matches = [
        vocabulary.encode(text)[0].tolist() == ids for text, ids in zip(texts, expected)
    ]
    retained_bytes = (
        tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - baseline_bytes
    )
    tracemalloc.stop()
    assert all(matches) and retained_bytes < 300_000
