import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridcrest.llm import queries, tokenization
from gridcrest.llm.packing import HarmonicPacker
from gridcrest.llm.pfor import BLOCK_SIZE, HEADER_DTYPE, decode_blocks, encode_blocks
from gridcrest.llm.token_files import ShardReader, read_token_files, write_token_files
from gridcrest.llm.tokenization import (
    TOKEN_ID_DTYPE,
    TextEncoder,
    default_tokenizer_file,
)
from gridcrest.session import session_settings
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus_df, read_rows, texts_by_id

FRAGMENTS = [*"aZ7 \n\t\r.,'!<|-é世🙂\x00\x1c\x7f\x85\xa0\u1680\u2003\u3000"]
FRAGMENTS += [" ", "\n", "'s", "'ll", " the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_file())


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(Path(default_tokenizer_file()).read_text())


@pytest.fixture(scope="module")
def rows(small_dir):
    return [*read_rows(small_dir, "documents", "doc_id", "text"), *EDGE_CASE_ROWS]


def reference_token_ids(tokenizer, rows, end_id):
    texts = texts_by_id(rows)
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts.values()], add_special_tokens=False
    )
    return {
        doc_id: [*encoding.ids, end_id] for doc_id, encoding in zip(texts, encodings)
    }


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def assert_encoder_matches_tokenizer(tokenizer, encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ] == expected


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        max_size=4,
    )
)
def test_splitting_and_caching_preserve_token_ids(tokenizer, encoder, texts):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokenization, "MAX_MEMO_BYTES", 3000)
        assert_encoder_matches_tokenizer(tokenizer, encoder, texts)


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_json = (
        Path(default_tokenizer_file()).with_name("word_bpe_49k.json").read_text()
    )
    assert_encoder_matches_tokenizer(
        Tokenizer.from_str(tokenizer_json),
        TextEncoder(tokenizer_json),
        ["It's  Mixed,\n\ncase.", None, ""],
    )


@settings(deadline=None)
@given(
    st.integers(0, 700),
    st.integers(0, 32),
    st.sampled_from([0, 0.05, 0.5]),
    st.sampled_from([0, 50, 90, 100]),
)
def test_pfor_blocks_round_trip(length, bits, outlier_fraction, percentile):
    rng = np.random.default_rng(length)
    inliers = rng.integers(0, 2**bits, length)
    outliers = rng.integers(0, 2**32, length)
    values = np.where(rng.random(length) < outlier_fraction, outliers, inliers).astype(
        TOKEN_ID_DTYPE
    )
    data, offsets = encode_blocks(values, percentile)
    assert np.array_equal(decode_blocks(data, offsets[:-1])[:length], values)


def test_outlier_is_stored_as_pfor_exception_without_increasing_bit_width():
    values = np.array(
        [1000 + i % 8 for i in range(BLOCK_SIZE - 1)] + [50_000], TOKEN_ID_DTYPE
    )
    data, _ = encode_blocks(values)
    assert data[: HEADER_DTYPE.itemsize].view(HEADER_DTYPE).tolist() == [
        (1000, 3, 1, 2)
    ]
    assert len(data) == HEADER_DTYPE.itemsize + BLOCK_SIZE * 3 // 8 + 3


def test_token_files_round_trip_across_multiple_shards(
    spark, tokenizer, rows, tmp_path
):
    output_dir = tmp_path / "token files"
    expected = reference_token_ids(tokenizer, rows, end_id=2)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            create_corpus_df(spark, rows),
            str(output_dir),
            default_tokenizer_file(),
            end_id=2,
        )
    shards = sorted((output_dir / "shards").glob("*.pfor"))
    # Simulate a partial shard left by a failed task.
    (output_dir / "shards" / "lost.pfor").write_bytes(shards[0].read_bytes()[:100])

    stream = []
    documents = read_token_files(spark, str(output_dir)).orderBy("doc_id").collect()
    assert len(shards) > 3 and [row.doc_id for row in documents] == list(expected)
    for row in documents:
        assert (row.start, np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist()) == (
            len(stream),
            expected[row.doc_id],
        )
        stream += expected[row.doc_id]
    assert sum(shard.stat().st_size for shard in shards) < 2.1 * len(stream)
    assert (
        ShardReader(pa.memory_map(str(shards[0]))).read(200, 1000).tolist()
        == stream[200:1000]
    )
    with pytest.raises(ValueError, match="no complete token shard"):
        ShardReader(pa.memory_map(str(output_dir / "shards" / "lost.pfor")))
    with pytest.raises(FileExistsError):
        write_token_files(
            create_corpus_df(spark, rows),
            str(output_dir),
            default_tokenizer_file(),
            end_id=2,
        )


def test_stored_tokens_match_reference_tokenizer(spark, tokenizer, small_dir):
    expected, start = [], 0
    for doc_id, ids in reference_token_ids(
        tokenizer, read_rows(small_dir, "documents", "doc_id", "text"), end_id=2
    ).items():
        expected.append((doc_id, start, len(ids), checksum(ids)))
        start += len(ids)
    assert (
        sorted(map(tuple, queries.stored_tokens(spark, small_dir).collect()))
        == expected
    )


@pytest.mark.parametrize("max_slack", [4, 128])
def test_packing_includes_each_token_once_and_respects_size_classes(
    spark, tokenizer, rows, max_slack
):
    packer = HarmonicPacker(
        default_tokenizer_file(),
        capacity=128,
        pad_id=9,
        max_slack=max_slack,
        shard_docs=80,
    )
    sequences = sorted(packer.pack(create_corpus_df(spark, rows)).collect())
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        assert (
            sorted(
                packer.pack(create_corpus_df(spark, rows[::-1], partitions=5)).collect()
            )
            == sequences
        )

    chunks_by_doc, n_merged = defaultdict(dict), 0
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, TOKEN_ID_DTYPE).tolist()
        offset = 0
        for chunk in sequence.pieces:
            assert chunk.offset == offset
            chunks_by_doc[chunk.doc_id][chunk.start] = ids[
                offset : offset + chunk.length
            ]
            offset += chunk.length
        assert offset == sequence.n_tokens and ids[offset:] == (
            [] if offset.bit_count() == 1 else [9] * (128 - offset)
        )
        n_merged += {128 // chunk.length for chunk in sequence.pieces} != {
            len(sequence.pieces)
        }
    documents = {
        doc_id: [token_id for start in sorted(chunks) for token_id in chunks[start]]
        for doc_id, chunks in chunks_by_doc.items()
    }
    assert documents == reference_token_ids(tokenizer, rows, end_id=0)
    assert n_merged <= 3 * 12


def test_sequences_match_reference_harmonic_packer(spark, tokenizer, rows):
    expected, open_bins = [], defaultdict(list)
    for doc_id, ids in reference_token_ids(tokenizer, rows, end_id=0).items():
        for start in range(0, len(ids), 1024):
            length = min(len(ids) - start, 1024)
            size_class = next(k for k in range(1, 1025) if length * (k + 1) > 1024)
            open_bins[size_class].append((doc_id, start, length))
            if len(open_bins[size_class]) == size_class:
                expected.append(open_bins.pop(size_class))
    packed_df = (
        HarmonicPacker(default_tokenizer_file(), max_slack=1024)
        .pack(create_corpus_df(spark, rows))
        .orderBy("sequence_id")
    )
    sequences = [
        [tuple(chunk)[:3] for chunk in row.pieces] for row in packed_df.collect()
    ]
    assert sequences[: len(expected)] == expected
    # Bins still open at the end are merged into shared sequences, but are never split.
    assert all(
        any(set(open_bin) <= set(merged) for merged in sequences[len(expected) :])
        for open_bin in open_bins.values()
    )


def test_packed_chunks_have_low_padding_overhead(spark, tokenizer, medium_dir):
    expected = reference_token_ids(
        tokenizer, read_rows(medium_dir, "documents", "doc_id", "text"), end_id=0
    )
    chunks = queries.packed_chunks(spark, medium_dir).collect()
    for chunk in chunks:
        ids = expected[chunk.doc_id]
        assert (chunk.ids_crc32, chunk.doc_tokens) == (
            checksum(ids[chunk.start :][: chunk.length]),
            len(ids),
        )
    n_tokens = sum(chunk.length for chunk in chunks)
    assert n_tokens == sum(map(len, expected.values()))
    assert n_tokens >= 0.99 * 1024 * len({chunk.sequence_id for chunk in chunks})


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    write_token_files(
        create_corpus_df(spark, []), str(tmp_path), default_tokenizer_file(), end_id=2
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0
    assert (
        HarmonicPacker(default_tokenizer_file())
        .pack(create_corpus_df(spark, []))
        .count()
        == 0
    )


def test_invalid_utf8_bytes_become_replacement_characters(spark, tokenizer):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    [sequence] = HarmonicPacker(default_tokenizer_file()).pack(docs_df).collect()
    ids = np.frombuffer(sequence.ids, TOKEN_ID_DTYPE)[: sequence.n_tokens - 1]
    assert tokenizer.decode(ids) == "a\N{REPLACEMENT CHARACTER}b"
