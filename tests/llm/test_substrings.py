from __future__ import annotations

from hashlib import sha256

import pytest

from edgeloom.llm import jobs
from edgeloom.llm.substrings import remove_repeated_passages
from tests.llm.corpora import (
    documents,
    generate_near_duplicate_corpus,
    read_sample_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, dataset


def reference_deduplicate_substrings(rows, width: int = 20) -> dict[int, list[str]]:
    seen_windows, retained_words = set(), {}
    for doc_id, text in sorted(rows):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            if window in seen_windows:
                removed_positions.update(range(start, start + width))
            seen_windows.add(window)
        retained_words[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
    return retained_words


@pytest.mark.parametrize(
    ("seed", "vocabulary", "width"), [(1, 500, 20), (2, 3, 7), (3, 500, 1), (4, 9, 4)]
)
def test_factors_cover_exactly_the_repeated_windows(crowded, seed, vocabulary, width):
    rows = generate_near_duplicate_corpus(seed, vocabulary=vocabulary)
    expected = reference_deduplicate_substrings(rows, width)
    words = {doc_id: split_words(text) for doc_id, text in rows}
    actual = remove_repeated_passages(documents(crowded, rows), width).collect()
    assert {row.doc_id: split_words(row.text) for row in actual} == expected
    for row in actual:
        assert (row.n_words, row.n_words - row.n_removed) == (
            len(words[row.doc_id]),
            len(expected[row.doc_id]),
        )
        assert row.n_removed or row.text == dict(rows)[row.doc_id]
        for start, length, source_id, source_start in row.factors:
            assert (source_id, source_start) < (row.doc_id, start)
            assert (
                words[row.doc_id][start : start + length]
                == words[source_id][source_start : source_start + length]
            )


def test_detects_duplicate_across_factor_boundary(spark):
    rows = [(1, "a b c d"), (2, "c d e"), (3, "a b c d e f")]
    last_doc = (
        remove_repeated_passages(documents(spark, rows), 3).filter("doc_id = 3").first()
    )
    assert (last_doc.text, [tuple(factor) for factor in last_doc.factors]) == (
        "f",
        [(0, 4, 1, 0), (4, 1, 2, 2)],
    )


def test_preserves_whitespace_around_removed_passage(spark):
    rows = [(1, "a b c"), (2, " x\n\na b\tc y  z\n"), (3, "x y\na b c\n")]
    deduped_df = remove_repeated_passages(documents(spark, rows), 3).select(
        "doc_id", "text"
    )
    assert_same_rows(deduped_df, [(1, "a b c"), (2, " x\n\ny  z\n"), (3, "x y")])


def test_duplicate_rows_null_ids_and_conflicting_columns(crowded):
    rows = [(4, "a b c"), (4, "a b c"), (None, "a b c d"), (5, None)]
    docs_df = with_conflicting_columns(
        documents(crowded, rows), "block", "N_Words", "tiebreak"
    )
    deduped_df = remove_repeated_passages(docs_df, 3)
    assert deduped_df.columns == [
        "doc_id",
        "text",
        "block",
        "tiebreak",
        "n_words",
        "n_removed",
        "factors",
    ]
    expected = [
        (4, "a b c", "block", 0),
        (4, "", "block", 3),
        (None, "d", "block", 3),
        (5, None, "block", 0),
    ]
    assert_same_rows(
        deduped_df.select("doc_id", "text", "block", "n_removed"), expected
    )


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_dedup_substrings_on_sample_shuffles_text_once(spark):
    rows = read_sample_rows("documents", "doc_id", "text", folder="sf0.01")
    word_counts = {doc_id: len(split_words(text)) for doc_id, text in rows}
    expected = [
        (
            doc_id,
            word_counts[doc_id],
            word_counts[doc_id] - len(retained_words),
            sha256(" ".join(retained_words).encode()).hexdigest(),
        )
        for doc_id, retained_words in reference_deduplicate_substrings(rows).items()
    ]
    result_df = jobs.dedup_substrings(spark, dataset("sf0.01"))
    assert_same_rows(result_df, expected)
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert final_plan.count("FileScan") == 1 and "hashpartitioning" not in final_plan
