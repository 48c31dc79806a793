from __future__ import annotations

import math
import os
import random
import struct
from collections import defaultdict
from pathlib import Path
from zlib import crc32

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from edgeloom.llm import jobs, packing, tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_near_duplicate_corpus,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, dataset, table


def tokenizer_file(name: str = jobs.TOKENIZER_FILE) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def reference_pieces(
    rows, capacity: int, tokenizer_name: str = jobs.TOKENIZER_FILE
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(tokenizer_file(tokenizer_name)))
    pieces = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = token_ids[start : start + capacity]
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(piece_tokens),
                    struct.pack(f"<{len(piece_tokens)}I", *piece_tokens),
                )
            )
    return pieces


def sequence_lengths(packed_rows, capacity: int) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous and fit within capacity."""
    lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert all(length <= capacity for length in lengths.values())
    return list(lengths.values())


@pytest.fixture(scope="module")
def encoders():
    return tokens.Encoder(tokenizer_file().read_text()), Tokenizer.from_file(
        str(tokenizer_file())
    )


FRAGMENTS = st.sampled_from([*" \n\v\x1c\x85\xa0e\u0301Σİ1", "'s", "<|endoftext|>"])


@settings(deadline=None)
@given(st.lists(st.lists(FRAGMENTS | st.text(max_size=3)).map("".join), min_size=1))
def test_cached_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    token_ids, counts = encoder.encode(pa.array(texts))
    assert list(token_ids) == [
        token for text_tokens in expected for token in text_tokens
    ] and list(counts) == list(map(len, expected))


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_tokenize_and_chunk_matches_reference(spark, monkeypatch, name):
    monkeypatch.setattr(tokens, "SLICE_BYTES", 2000)
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_IDS", 2000)
    rows = [
        *generate_near_duplicate_corpus(1, 40),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, "a " * 63),
        (5, "a " * 64),
    ]
    pieces_df = tokens.tokenize_and_chunk(
        with_conflicting_columns(documents(spark, rows), "piece"),
        str(tokenizer_file(name)),
        64,
    )
    assert_same_rows(pieces_df, reference_pieces(rows, 64, name))


@pytest.mark.parametrize("limit", [1, 3, 50])
def test_bin_packing_matches_reference_best_fit(limit):
    rng, bins, free_spaces = random.Random(limit), packing.OpenBins(100, limit), []
    for length in rng.choices(range(1, 101), k=3000):
        space = min((space for space in free_spaces if space >= length), default=100)
        if space < 100:
            free_spaces.remove(space)
        free_spaces = sorted(filter(None, [*free_spaces, space - length]))[-limit:]
        assert bins.place(length)[1] == 100 - space


def test_sequences_contain_their_pieces_regardless_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(packing, "LANE_PIECES", 200)
    rows = [*generate_near_duplicate_corpus(2, 60), (None, "no id")]
    pieces_df = tokens.tokenize_and_chunk(
        documents(spark, rows), str(tokenizer_file()), 128
    )
    packed_df = packing.pack_pieces(
        with_conflicting_columns(pieces_df, "offset", "lane"), 128, open_bins=16
    )
    assert packed_df.columns == [*pieces_df.columns, "lane", "sequence_id", "offset"]
    assert_same_rows(
        packed_df.drop("lane"),
        packing.pack_pieces(pieces_df.repartition(5), 128, open_bins=16),
    )
    packed_rows = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    assert sorted(sequence_lengths(packed_rows, 128)) == sorted(
        len(row.ids) // 4 for row in sequences.values()
    )
    for row in packed_rows:
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset :].startswith(row.ids)
        assert (row.offset, row.doc_id) in zip(sequence.offsets, sequence.doc_ids)


def test_packs_all_duplicate_and_edge_case_rows(spark):
    rows = [(1, text) for text in EDGE_CASE_TEXTS] * 2
    packed_rows = jobs.packing_plan(documents(spark, rows)).collect()
    assert sum(sequence_lengths(packed_rows, 2048)) == sum(
        piece[3] for piece in reference_pieces(rows, 2048)
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        packing.pack_pieces(
            table(spark, [(1, 0, length)], "doc_id bigint, piece int, length bigint"),
            10,
        )


def test_empty_table(spark):
    assert jobs.packing_plan(documents(spark, [])).collect() == []


def test_pack_documents_is_near_optimal_on_sample(spark):
    pieces = reference_pieces(
        read_sample_rows("documents", "doc_id", "text", folder="sf0.01"), 2048
    )
    packed_rows = jobs.pack_documents(spark, dataset("sf0.01")).collect()
    assert_same_rows(
        [row[:5] for row in packed_rows],
        [(*piece[:4], crc32(piece[4])) for piece in pieces],
    )
    lengths = sequence_lengths(packed_rows, 2048)
    assert len(lengths) <= 1.005 * math.ceil(sum(lengths) / 2048)


def test_packing_respects_shuffle_partitions_without_changing_results(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "LANE_PIECES", 40)
    rows = [(doc_id, 0, 1 + doc_id * 7 % 30, "lane") for doc_id in range(500)]
    results = []
    for n_partitions in (1, 5):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", n_partitions)
        session.conf.set(
            "spark.sql.execution.arrow.maxRecordsPerBatch", 17 * n_partitions
        )
        pieces_df = table(
            session, rows, "doc_id bigint, piece int, length bigint, lane string"
        )
        packed_df = packing.pack_pieces(pieces_df, capacity=32, open_bins=8)
        assert packed_df.rdd.getNumPartitions() == n_partitions
        results.append(packed_df.collect())
    assert_same_rows(*results)
    assert_same_rows([row[:4] for row in results[0]], rows)
    assert sum(sequence_lengths(results[0], 32)) == sum(
        length for _, _, length, _ in rows
    )


@pytest.mark.parametrize(
    "words",
    [["\x01", "a\x01", "\x01\x01b"], ["\u0301e", "İ", "\xa0", "<|endoftext|>", "'s"]],
)
def test_batch_encoding_preserves_word_token_ids(words):
    texts = [*words, *[f"word{i}" for i in range(600)]]
    token_ids, counts = tokens.Encoder(tokenizer_file().read_text()).encode(
        pa.array(texts)
    )
    expected = Tokenizer.from_file(str(tokenizer_file())).encode_batch(
        texts, add_special_tokens=False
    )
    assert list(counts) == [len(encoded.ids) for encoded in expected]
    assert list(token_ids) == [token for encoded in expected for token in encoded.ids]
