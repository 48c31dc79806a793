from __future__ import annotations

import math
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from edgeloom.llm import jobs, language
from edgeloom.llm.language import LanguageModel
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, dataset, table

# Synthetic training sentences.
TRAINING = [
    (1, "the cat sat on the mat with the other cat", "en"),
    (2, "that is the way of the weather", "en"),
    (3, "die Katze saß auf der Matte mit der anderen Katze", "de"),
    (4, "le chat était sur le tapis avec l'été", "fr"),
    (5, "zzz unlabelled zzz", None),
    (6, None, "xx"),
    (None, "", "yy"),
]


def create_labelled_df(spark, rows):
    return table(spark, rows, "doc_id bigint, text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(create_labelled_df(spark, TRAINING), order=3)


def reference_code_length(
    training_texts: list[str], text: str | None, order: int
) -> float:
    """Return the code length in bits under byte-level PPM, using escape method C with exclusions."""

    def extract_ngrams(text):
        padded = b"\xff" * order + (text or "").encode()
        return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]

    counts_by_context = defaultdict(Counter)
    bits = 0.0
    for context, byte in (
        ngram
        for training_text in training_texts
        for ngram in extract_ngrams(training_text)
    ):
        for start in range(order + 1):
            counts_by_context[context[start:]][byte] += 1
    for (context, byte), occurrences in Counter(extract_ngrams(text)).items():
        excluded = set()
        for counts in filter(
            None, (counts_by_context[context[start:]] for start in range(order + 1))
        ):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += occurrences * math.log2(total / counts.get(byte, len(counts)))
            if byte in counts:
                break
            excluded.update(counts)
        else:
            bits += occurrences * math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("stretch", [997, 1 << 20])
def test_code_lengths_match_reference(model, monkeypatch, stretch):
    monkeypatch.setattr(language, "STRETCH_BYTES", stretch)
    texts = [*EDGE_CASE_TEXTS, "the other weather", "der Kater", None]
    actual = language.code_lengths(list(model.trees.values()), pa.array(texts))
    for lang, bits in zip(model.trees, actual):
        training_texts = [text for _, text, label in TRAINING if label == lang]
        assert list(bits) == pytest.approx(
            [reference_code_length(training_texts, text, 3) for text in texts]
        )


@pytest.mark.parametrize("context", [b"the", b"\xff\xff\xff", b"zat", b"???"])
def test_probabilities_sum_to_one(model, context):
    ngrams = np.array(
        [int.from_bytes(context + bytes([byte]), "little") for byte in range(256)]
    )
    assert np.exp2(
        -language.ngram_code_lengths(model.trees["en"], ngrams)
    ).sum() == pytest.approx(1)


def test_edge_case_rows_and_conflicting_columns(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "the cat"),
        (None, "the cat"),
        (3, "die Katze"),
    ]
    result_df = model.identify(
        with_conflicting_columns(documents(spark, rows), "score", "lang", "carried_0")
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        "lang",
        "carried_0",
        "lang_pred",
        "score",
        "bits_per_byte",
    ]
    assert_same_rows(result_df.select("doc_id", "text"), rows)
    for row in result_df.collect():
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (["de", "en", "fr"] if has_letter else ["und"])
        assert 1 / 3 <= row.score <= 1 if has_letter else row.score == 0
        assert {"the cat": "en", "die Katze": "de"}.get(
            row.text, row.lang_pred
        ) == row.lang_pred


def test_ties_are_broken_alphabetically(spark):
    docs_df = create_labelled_df(spark, [(1, "same", "b"), (2, "same", "a")])
    assert_same_rows(
        LanguageModel.fit(docs_df).identify(docs_df).select("lang_pred", "score"),
        [("a", 0.5)] * 2,
    )


def test_empty_tables(spark, model):
    assert model.identify(documents(spark, [])).collect() == []
    untrained = LanguageModel.fit(create_labelled_df(spark, []))
    assert_same_rows(
        untrained.identify(documents(spark, [(1, "a")])), [(1, "a", "und", 0.0, None)]
    )


def test_training_sample_is_bounded_and_keeps_rare_languages(spark):
    rows = [
        *((doc_id, f"text {doc_id:05}", "en") for doc_id in range(3000)),
        (-1, "selten", "de"),
    ]
    trees = LanguageModel.fit(create_labelled_df(spark, rows), sample_bytes=1000).trees
    assert {lang: tree[0].totals[0] for lang, tree in trees.items()} == {
        "de": 6,
        "en": 500,
    }


def test_held_out_accuracy_on_sample(spark):
    labels = dict(read_sample_rows("documents", "doc_id", "lang", folder="sf0.01"))
    predictions = jobs.identify_languages(spark, dataset("sf0.01")).collect()
    assert_same_rows(
        [row[:2] for row in predictions],
        [(doc_id, crc32(b"%d" % doc_id) % 4 == 2) for doc_id in labels],
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.97
    )
