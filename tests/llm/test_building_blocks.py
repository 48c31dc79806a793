"""Test the array helpers, tokenizer and record packing against pure Python references."""

from __future__ import annotations

from operator import mul

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from edgeloom.llm.arrays import classify, stable_argsort
from edgeloom.llm.parcels import pack, unpack
from edgeloom.llm.words import TokenizedTexts, window_hashes
from tests.llm.corpora import split_words

NUMBERS = (
    st.integers(0, 3) | st.integers(0, 2**64 - 1) | st.integers(2**64 - 4, 2**64 - 1)
)
TEXTS = st.lists(st.none() | st.text("ab \n\0é😀", max_size=40) | st.text())


@settings(deadline=None)
@given(st.lists(NUMBERS))
def test_stable_argsort_and_classify_match_reference(values):
    array = np.array(values, np.uint64)
    distinct = sorted(set(values))
    assert list(stable_argsort(array)) == sorted(
        range(len(values)), key=values.__getitem__
    )
    assert list(map(list, classify(array))) == [
        list(map(values.index, distinct)),
        list(map(distinct.index, values)),
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.builds(
            mul, st.lists(st.tuples(NUMBERS, NUMBERS)), st.sampled_from([1, 400])
        ),
        min_size=1,
    )
)
def test_pack_unpack_round_trip(batches):
    tables = []
    for sender, records in enumerate(batches):
        keys, values = np.array(records, np.uint64).reshape(-1, 2).T
        tables.append(pack(sender, np.zeros(len(records), int), keys, [values]))
    senders, keys, (values,) = unpack(pa.concat_tables(tables[::-1]), 1)
    expected = [
        (sender, *record)
        for sender, records in enumerate(batches)
        for record in records
    ]
    assert list(zip(senders, keys, values.view(np.uint64))) == expected


@settings(deadline=None)
@given(TEXTS, st.integers(1, 6))
def test_window_hashes_match_iff_words_match(texts, width):
    tokenized = TokenizedTexts(pa.array(texts, pa.string()))
    expected_words = [word for text in texts for word in split_words(text)]
    assert [
        word.decode()
        for word in tokenized.spelled(np.arange(len(expected_words))).to_pylist()
    ] == expected_words
    assert list(tokenized.counts) == [len(split_words(text)) for text in texts]
    windows = [
        tuple(expected_words[start : start + width])
        for start in range(len(expected_words) - width + 1)
    ]
    hashes = window_hashes(tokenized.hashes, width)
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )
