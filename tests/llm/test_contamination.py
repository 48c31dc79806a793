from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256

import pyarrow as pa
import pytest

from edgeloom.llm import contamination, jobs
from edgeloom.llm.words import NOT_ALPHANUMERIC, TokenizedTexts
from tests.llm.corpora import (
    documents,
    generate_near_duplicate_corpus,
    lowercase_ascii,
    generate_words,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, dataset, table


def items(spark, rows):
    return table(spark, rows, "item_id bigint, text string")


def reference_tokenize(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text)))


def reference_contamination_search(rows, benchmark, width: int = 10) -> list[tuple]:
    """Return each row's document ID, word count, matched word positions and matched benchmark item IDs."""
    ngram_index, results = defaultdict(set), []
    for item_id, text in benchmark:
        if words := reference_tokenize(text):
            for start in range(max(1, len(words) - width + 1)):
                ngram_index[words[start : start + width]].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = reference_tokenize(text)
        hit_positions = set()
        item_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in ngram_index:
                    hit_positions.update(range(start, start + length))
                    item_ids |= ngram_index[words[start : start + length]]
        results.append(
            (doc_id, len(words), sorted(hit_positions), sorted(item_ids - {None}))
        )
    return results


@pytest.mark.parametrize(
    ("vocabulary", "width", "part_bytes"),
    [(500, 10, 1 << 20), (5, 6, 1 << 20), (40, 2, 3000)],
)
def test_finds_all_ngram_matches(spark, monkeypatch, vocabulary, width, part_bytes):
    monkeypatch.setattr(contamination, "SLICE_BYTES", 5000)
    rng = random.Random(width)
    rows = generate_near_duplicate_corpus(width, vocabulary=vocabulary) * 2 + [
        (None, "TWO-words")
    ]
    benchmark = [
        (doc_id, (text or "")[rng.randrange(60) :][: rng.randrange(300)].upper())
        for doc_id, text in rows[:40]
    ]
    benchmark += [
        (7, "two, words"),
        (7, "la la"),
        (None, "one"),
        (8, None),
        (9, "?!"),
        (10, "é ß"),
        (11, "la " * 12),
    ]
    result_df = contamination.mark_contamination(
        documents(spark, rows), items(spark, benchmark), width, part_bytes
    )
    actual = []
    for row in result_df.collect():
        hit_positions = [
            position
            for start, length in row.hit_spans
            for position in range(start, start + length)
        ]
        assert row.n_hit == len(hit_positions) and not any(
            start - 1 in hit_positions for start, _ in row.hit_spans
        )
        actual.append((row.doc_id, row.n_words, hit_positions, row.item_ids))
    assert_same_rows(actual, reference_contamination_search(rows, benchmark, width))


def test_most_positions_are_skipped(monkeypatch):
    rng, probe_counts = random.Random(0), []
    (patterns,) = contamination._compile_patterns(
        [" ".join(generate_words(rng, 30)) for _ in range(100)], 10
    )
    original_lookup = patterns._last_block_slots
    monkeypatch.setattr(
        patterns,
        "_last_block_slots",
        lambda words, positions: probe_counts.append(len(positions))
        or original_lookup(words, positions),
    )
    patterns.unskipped(
        TokenizedTexts(
            pa.array([" ".join(generate_words(rng, 50_000))]), NOT_ALPHANUMERIC
        )
    )
    assert sum(probe_counts) < 50_000 / 6


def test_ngrams_do_not_cross_document_boundaries(spark):
    result_df = contamination.mark_contamination(
        documents(spark, [(1, "a b"), (2, "c d")]), items(spark, [(1, "b c")])
    )
    assert [row.n_hit for row in result_df.collect()] == [0, 0]


def test_drop_contaminated_preserves_clean_rows_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, [(1, "a b c"), (2, "a c"), (3, None)]), "n_hit", "item_ids"
    )
    clean_df = contamination.drop_contaminated(
        docs, with_conflicting_columns(items(spark, [(1, "B c")]), "size")
    )
    assert_same_rows(
        clean_df, [(2, "a c", "n_hit", "item_ids"), (3, None, "n_hit", "item_ids")]
    )


def test_empty_tables(spark):
    assert (
        contamination.mark_contamination(
            documents(spark, []), items(spark, [(1, "a")])
        ).collect()
        == []
    )
    result_df = contamination.mark_contamination(
        documents(spark, [(1, "a b")]), items(spark, [])
    )
    assert_same_rows(result_df, [(1, "a b", 2, 0, [], [])])


def test_job_matches_reference_on_sample_data(spark):
    rows = read_sample_rows("documents", "doc_id", "text", folder="sf0.01")
    benchmark = read_sample_rows("benchmark", "item_id", "text", folder="sf0.01")
    expected = [
        (
            doc_id,
            n_words,
            len(hit_positions),
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            bool(hit_positions),
        )
        for doc_id, n_words, hit_positions, item_ids in reference_contamination_search(
            rows, benchmark
        )
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(jobs.find_contamination(spark, dataset("sf0.01")), expected)
