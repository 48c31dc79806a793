from __future__ import annotations

import math
from collections import Counter, defaultdict
from functools import cache
from zlib import crc32

import pytest

from edgeloom.llm import jobs, katz
from edgeloom.llm.katz import KatzModel, good_turing_discounts
from tests.llm.corpora import (
    documents,
    generate_near_duplicate_corpus,
    lowercase_ascii,
    read_sample_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, dataset

END_TOKEN = " "
OOV_TOKEN = "never seen"


def tokenize(text: str | None) -> list[str]:
    return [*split_words(lowercase_ascii(text)), END_TOKEN]


class ReferenceKatzModel:
    """Dictionary-based reference implementation of the Katz backoff model."""

    def __init__(self, texts, order: int):
        self.order = order
        self.after = defaultdict(Counter)
        for text in texts:
            for context, word in self.events(text):
                for start in range(len(context) + 1):
                    self.after[context[start:]][word] += 1
        frequencies = defaultdict(Counter)
        for context, counts in self.after.items():
            frequencies[len(context)].update(counts.values())
        self.cuts = [
            dict(enumerate(good_turing_discounts(frequencies[length])))
            for length in range(order)
        ]
        self.total_and_weight = cache(self.total_and_weight)

    def events(self, text):
        tokens = [END_TOKEN, *tokenize(text)]
        return [
            (tuple(tokens[max(0, i - self.order + 1) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]

    def total_and_weight(self, context: tuple) -> tuple[int, float]:
        counts = self.after[context]
        total_discount = sum(
            self.cuts[len(context)].get(count, 0) for count in counts.values()
        )
        total = counts.total() + (total_discount == 0)
        lower_order_mass = (
            sum(self.probability(context[1:], word) for word in counts)
            if context
            else 0
        )
        return total, (total_discount or 1) / total / (1 - lower_order_mass)

    def probability(self, context: tuple, word: str) -> float:
        total, backoff_weight = self.total_and_weight(context)
        if count := self.after[context][word]:
            return (count - self.cuts[len(context)].get(count, 0)) / total
        return backoff_weight * (self.probability(context[1:], word) if context else 1)

    def scores(self, rows) -> list[tuple]:
        unigrams = self.after[()]
        smoothed_total = unigrams.total() + len(unigrams) + 1
        return [
            (
                doc_id,
                len(tokenize(text)),
                sum(token in unigrams for token in tokenize(text)),
                sum(
                    math.log10((unigrams[token] + 1) / smoothed_total)
                    for token in tokenize(text)
                ),
                sum(
                    math.log10(self.probability(*event)) for event in self.events(text)
                ),
            )
            for doc_id, text in rows
        ]


def test_total_discount_equals_singleton_count():
    frequencies = {1: 2000, 2: 500, 3: 220, 4: 120, 5: 75, 6: 50, 40: 3}
    discounts = good_turing_discounts(frequencies)
    assert 1 - discounts[1] == pytest.approx(
        (2 * 500 / 2000 - 6 * 50 / 2000) / (1 - 6 * 50 / 2000)
    )
    assert sum(
        discount * frequencies.get(count, 0) for count, discount in enumerate(discounts)
    ) == pytest.approx(2000)


@pytest.mark.parametrize(
    "frequencies", [{}, {1: 5}, {2: 7}, {1: 10, 2: 3, 3: 1, 4: 9}, {1: 1, 2: 50}]
)
def test_discounted_counts_stay_positive_with_sparse_frequencies(frequencies):
    assert all(
        0 <= discount < count
        for count, discount in enumerate(good_turing_discounts(frequencies))
        if count
    )


def test_reference_probabilities_sum_to_one_in_every_context():
    reference = ReferenceKatzModel(
        [text for _, text in generate_near_duplicate_corpus(1, 40, vocabulary=30)], 3
    )
    words = [*reference.after[()], OOV_TOKEN]
    for context in [*reference.after, (OOV_TOKEN, "la")]:
        assert sum(
            reference.probability(context, word) for word in words
        ) == pytest.approx(1, abs=1e-12)


@pytest.mark.parametrize(("order", "vocabulary"), [(2, 500), (3, 25), (4, 6)])
def test_scores_match_reference(crowded, monkeypatch, order, vocabulary):
    monkeypatch.setattr(katz, "LANE_TOKENS", 20)
    rows = [
        *generate_near_duplicate_corpus(order, vocabulary=vocabulary),
        (None, "no id"),
        (7, "twice"),
        (7, "twice"),
    ]
    training_rows = rows[::3] + rows[1::3]
    model = KatzModel.fit(
        with_conflicting_columns(documents(crowded, training_rows), "block", "word"),
        order,
    )
    scored_df = model.score(
        with_conflicting_columns(documents(crowded, rows), "block", "score")
    )
    assert_same_rows(
        scored_df,
        ReferenceKatzModel([text for _, text in training_rows], order).scores(rows),
    )


def test_save_and_load_preserves_scores(spark, tmp_path):
    docs_df = documents(spark, generate_near_duplicate_corpus(5, 30))
    model = KatzModel.fit(docs_df)
    model.save(str(tmp_path))
    assert_same_rows(
        KatzModel.load(spark, str(tmp_path)).score(docs_df), model.score(docs_df)
    )


def test_empty_tables(spark):
    model = KatzModel.fit(documents(spark, []))
    assert model.score(documents(spark, [])).collect() == []
    assert_same_rows(model.score(documents(spark, [(1, "a b")])), [(1, 3, 0, 0.0, 0.0)])


def test_score_documents_matches_reference_on_sample(spark):
    rows = read_sample_rows("documents", "doc_id", "text")
    held_out = {doc_id: crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in rows}
    reference = ReferenceKatzModel(
        [text for doc_id, text in rows if not held_out[doc_id]], katz.ORDER
    )
    n_training_tokens = reference.after[()].total()
    expected = [
        (doc_id, held_out[doc_id], *row[:2], n_training_tokens, *row[2:])
        for doc_id, *row in reference.scores(rows)
    ]
    assert_same_rows(jobs.score_documents(spark, dataset("sf0.001")), expected)
