from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_words,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.llm.test_packing import sequence_lengths
from tests.support import assert_same_rows, dataset, table

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
CONFLICTING_COLUMNS = (
    "score",
    "lang_pred",
    "component_id",
    "n_words",
    "n_removed",
    "n_hit",
    "piece",
    "block",
)


def corpus(spark, rows: list[tuple], lang: str | None = "en"):
    return table(
        spark,
        [(doc_id, text, lang, None, text and len(text) or 0) for doc_id, text in rows],
        SCHEMA,
    )


def test_each_stage_returns_expected_rows_and_preserves_schema(spark):
    rng = random.Random(1)
    data_dir = dataset("sf0.001")
    first, second, third, fourth, shared_passage = (
        " ".join(generate_words(rng, 100)) for _ in range(5)
    )
    benchmark_text = read_sample_rows("benchmark", "text")[0][0]
    texts = {
        1: f"{first}\n{shared_passage}",
        2: f"{first}\n{shared_passage} and more",
        3: f"{second}\n{shared_passage}\n{third}",
        4: f"{fourth} {benchmark_text}",
        5: "12345 !!!",
        6: None,
        7: shared_passage,
        8: "short and clean",
    }
    deduped_texts = texts | {3: f"{second}\n{third}"}
    expected = [
        (texts, [1, 2, 3, 4, 7, 8, 8]),
        (texts, [1, 3, 4, 7, 8]),
        (deduped_texts, [1, 3, 4, 8]),
        (deduped_texts, [1, 3, 8]),
    ]
    docs_df = with_conflicting_columns(
        corpus(spark, [*texts.items(), (8, texts[8])]), *CONFLICTING_COLUMNS
    )
    for (_, stage), (expected_texts, expected_ids) in zip(
        corpus_pipeline.STAGES, expected
    ):
        result_df = stage(spark, docs_df, data_dir)
        assert result_df.dtypes == docs_df.dtypes
        docs_df = with_conflicting_columns(
            corpus(
                spark, [(doc_id, expected_texts[doc_id]) for doc_id in expected_ids]
            ),
            *CONFLICTING_COLUMNS,
        )
        assert_same_rows(result_df, docs_df)
    assert {
        row.doc_id
        for row in corpus_pipeline.pack_sequences(spark, docs_df, data_dir).collect()
    } == {1, 3, 8}


def test_language_filter_drops_text_in_unseen_script(spark):
    labelled_df = corpus(spark, [(1, "the cat sat on the mat")])
    unlabelled_df = corpus(
        spark, [(2, "the mat"), (3, "猫がマットの上に座っていました")], lang=None
    )
    result_df = corpus_pipeline.keep_known_languages(
        spark, labelled_df.union(unlabelled_df), dataset("sf0.001")
    )
    assert_same_rows(result_df.select("doc_id"), [(1,), (2,)])


@pytest.mark.parametrize(
    "stage", dict(corpus_pipeline.STAGES).values(), ids=dict(corpus_pipeline.STAGES)
)
def test_empty_tables_and_edge_case_rows_with_null_ids_and_labels(spark, stage):
    assert stage(spark, corpus(spark, []), dataset("sf0.001")).collect() == []
    result_df = stage(
        spark,
        corpus(spark, [(None, text) for text in EDGE_CASE_TEXTS], lang=None),
        dataset("sf0.001"),
    )
    assert result_df.count() >= sum(
        any(map(str.isalpha, text or "")) for text in EDGE_CASE_TEXTS
    )


def test_pipeline_end_to_end_on_sample(spark):
    texts = dict(read_sample_rows("documents", "doc_id", "text"))
    packed_rows = corpus_pipeline.run(spark, dataset("sf0.001")).collect()
    retained_ids = {row.doc_id for row in packed_rows}
    assert (
        0.7 * len(texts)
        < len(retained_ids)
        == len({texts[doc_id] for doc_id in retained_ids})
        < len(texts)
    )
    assert sum(sequence_lengths(packed_rows, 2048)) == sum(
        row.length for row in packed_rows
    )
