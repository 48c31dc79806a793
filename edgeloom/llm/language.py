"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984; Teahan, 2000).

Each language has a byte-level context tree built from its training text. A text is assigned to the language whose
static tree encodes it in the fewest bits. The model uses escape method C with exclusion: bytes ruled out by a longer
context are excluded from shorter ones. Probabilities thus sum to one in every context, giving valid code lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    map_from_arrays,
    octet_length,
    regexp_like,
    when,
)

from edgeloom.functions import random
from edgeloom.llm.arrays import (
    find_sorted,
    concat_bytes,
    read_integers,
    split_text_batches,
)
from edgeloom.llm.rows import (
    extend_schema,
    alias_passthrough_columns,
    restore_passthrough_columns,
)

UNDETERMINED = "und"
ORDER = 4
SAMPLE_BYTES = 16 << 20

# Number of bytes encoded per chunk, regardless of individual text lengths.
STRETCH_BYTES = 4 << 20

# This byte never occurs in UTF-8, so it is safe to use as start-of-text padding.
_START = 0xFF
_MIN_DRAWN_ROWS = 64
_RESULTS = "lang_pred string, score double, bits_per_byte double"


class ContextTreeLevel(NamedTuple):
    """The context tree nodes at one depth, with their next-byte counts.

    A context is packed into an integer with its oldest byte least significant; an n-gram adds the next byte as the
    most significant. ``excluded`` is the total count of a node's next bytes in its parent, which is the same context
    without the oldest byte.
    """

    contexts: np.ndarray
    totals: np.ndarray
    distinct: np.ndarray
    excluded: np.ndarray
    grams: np.ndarray
    counts: np.ndarray


def _ngram_context(grams: np.ndarray, depth: int) -> np.ndarray:
    return grams & ((1 << 8 * depth) - 1)


def build_context_tree(
    full_grams: np.ndarray, occurrences: np.ndarray, order: int
) -> list[ContextTreeLevel]:
    """Build the tree levels, root first, from n-grams of ``order`` + 1 bytes and their occurrence counts."""
    tree: list[ContextTreeLevel] = []
    for depth in range(order + 1):
        grams, inverse = np.unique(
            full_grams >> 8 * (order - depth), return_inverse=True
        )
        contexts, nodes = np.unique(_ngram_context(grams, depth), return_inverse=True)
        counts = np.bincount(inverse, occurrences)
        parent_counts = (
            tree[-1].counts[find_sorted(tree[-1].grams, grams >> 8)]
            if tree
            else np.zeros(len(grams))
        )
        node_stats = (
            np.bincount(nodes, counts),
            np.bincount(nodes),
            np.bincount(nodes, parent_counts),
        )
        tree.append(ContextTreeLevel(contexts, *node_stats, grams, counts))
    return tree


def ngram_code_lengths(tree: list[ContextTreeLevel], grams: np.ndarray) -> np.ndarray:
    """Return the code length of each n-gram's last byte, including escapes from contexts where it is unseen."""
    bits = np.zeros(len(grams))
    excluded = np.zeros(len(grams))
    pending = np.arange(len(grams))
    for depth, level in reversed(list(enumerate(tree))):
        node = find_sorted(level.contexts, _ngram_context(grams, depth))
        child = find_sorted(level.grams, grams)
        count = np.where(child >= 0, level.counts[child], level.distinct[node])
        total = level.totals[node] - excluded + level.distinct[node]
        bits[pending] += np.where(node >= 0, np.log2(total / count), 0)
        excluded = np.where(node >= 0, level.excluded[node], 0)[child < 0]
        grams = grams[child < 0] >> 8
        pending = pending[child < 0]
    bits[pending] += np.log2(256 - len(tree[0].grams))
    return bits


def _iter_ngram_chunks(
    texts: pa.Array | pa.ChunkedArray, order: int
) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """For each chunk, yield the n-gram ending at each byte, the first text's index and the text start offsets."""
    content, bounds = concat_bytes(texts, bytes([_START]) * order)
    for start in range(order, bounds[-1], STRETCH_BYTES):
        end = min(start + STRETCH_BYTES, bounds[-1])
        first, last = np.searchsorted(bounds, [start, end - 1], side="right") - 1
        grams = read_integers(
            content, np.arange(start - order, end - order), order + 1
        ).view(np.int64)
        yield grams, first, np.maximum(bounds[first : last + 1] - start, 0)


def code_lengths(trees: list[list[ContextTreeLevel]], texts: pa.Array) -> np.ndarray:
    """Return code lengths in bits, with shape (trees, texts). Each distinct n-gram is encoded once per chunk."""
    order = len(trees[0]) - 1
    bits = np.zeros((len(trees), len(texts)))
    for grams, first, offsets in _iter_ngram_chunks(texts, order):
        encoded = pc.dictionary_encode(grams)
        distinct = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy().astype(np.intp)
        for row, tree in zip(bits, trees):
            lengths = np.where(
                distinct >> 8 * order == _START, 0, ngram_code_lengths(tree, distinct)
            )
            row[first : first + len(offsets)] += np.add.reduceat(
                lengths[indices], offsets
            )
    return bits


def _count_ngrams(sample: pa.Table, order: int) -> pa.Table:
    tables = []
    for grams, _, _ in _iter_ngram_chunks(sample["text"], order):
        distinct, counts = np.unique(
            grams[grams >> 8 * order != _START], return_counts=True
        )
        tables.append(
            pa.table(
                {
                    "lang": pa.repeat(sample["lang"][0], len(counts)),
                    "gram": distinct,
                    "count": counts,
                }
            )
        )
    return pa.concat_tables(tables)


def _predict(
    batches: Iterator[pa.RecordBatch], trees: dict[str, list[ContextTreeLevel]]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, 4 * STRETCH_BYTES):
        bits = code_lengths(list(trees.values()), batch["text"])
        min_bits = bits.min(axis=0)
        results = {
            "lang_pred": pa.array(list(trees)).take(bits.argmin(axis=0)),
            "score": 1 / np.exp2(min_bits - bits).sum(axis=0),
            "bits_per_byte": min_bits
            / np.maximum(pc.binary_length(batch["text"]).fill_null(0).to_numpy(), 1),
        }
        yield pa.record_batch(dict(zip(batch.column_names, batch.columns)) | results)


def has_letter(text: Column | str = "text") -> Column:
    return coalesce(regexp_like(text, lit(r"\p{L}")), lit(False))


def _sample_per_language(labelled: DataFrame, sample_bytes: int) -> DataFrame | None:
    """Sample whole texts in a deterministic random order until each language has its equal share of the bytes."""
    sized = labelled.withColumns(
        {"size": octet_length("text"), "draw": random.uniform("text", col("doc_id"))}
    )
    totals = sized.groupBy("lang").agg(F.sum("size"), F.count("*")).collect()
    if not totals:
        return None
    bytes_per_lang = max(1, sample_bytes // len(totals))
    rates = [
        max(2 * bytes_per_lang / n_bytes, _MIN_DRAWN_ROWS / n_rows)
        for _, n_bytes, n_rows in totals
    ]
    rate = map_from_arrays(lit([lang for lang, _, _ in totals]), lit(rates))[
        col("lang")
    ]
    window = (
        Window.partitionBy("lang")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sampled = sized.filter(col("draw") < rate).withColumn(
        "before", F.sum("size").over(window) - col("size")
    )
    return sampled.filter(col("before") < bytes_per_lang).select("lang", "text")


@dataclass(frozen=True)
class LanguageModel:
    """A language identifier with one context tree per language, sorted by language name."""

    trees: dict[str, list[ContextTreeLevel]]

    @classmethod
    def fit(
        cls, docs: DataFrame, order: int = ORDER, sample_bytes: int = SAMPLE_BYTES
    ) -> LanguageModel:
        """Fit on rows with a non-null ``lang`` and a non-empty ``text``.

        The trees are shipped to every task, so training data is capped at ``sample_bytes`` plus one text per
        language. The same cap bounds the number of n-grams on each of the ``order`` + 1 levels.
        """
        if not 1 <= order <= 6:
            raise ValueError("The order must be from 1 to 6")
        labelled = docs.filter(isnotnull("lang") & (col("text") != "")).select(
            "doc_id", "lang", "text"
        )
        if (sample := _sample_per_language(labelled, sample_bytes)) is None:
            return cls({})
        schema = "lang string, gram bigint, count bigint"
        counts = (
            sample.groupBy("lang")
            .applyInArrow(lambda rows: _count_ngrams(rows, order), schema)
            .toArrow()
        )
        trees = {}
        for lang in sorted(counts["lang"].unique().to_pylist()):
            lang_counts = counts.filter(pc.equal(counts["lang"], lang))
            trees[lang] = build_context_tree(
                lang_counts["gram"].to_numpy(), lang_counts["count"].to_numpy(), order
            )
        return cls(trees)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``lang_pred``, ``score`` and ``bits_per_byte`` columns, using only ``text``.

        The score is the language's posterior probability under a uniform prior; ties go to the name that sorts first.
        If the text is null or has no letters, or the model is empty, the result is ``und`` with a score of 0 and a
        null ``bits_per_byte``.
        """
        df = alias_passthrough_columns(docs, "text")
        defaults = {"lang_pred": UNDETERMINED, "score": 0.0, "bits_per_byte": None}
        if self.trees:
            df = df.mapInArrow(
                partial(_predict, trees=self.trees), extend_schema(df, _RESULTS)
            )
            columns = {
                name: when(has_letter(), col(name)).otherwise(value)
                for name, value in defaults.items()
            }
        else:
            schema = extend_schema(df, _RESULTS)
            columns = {
                name: lit(value).cast(schema[name].dataType)
                for name, value in defaults.items()
            }
        return restore_passthrough_columns(
            df.withColumns(columns), docs.columns, list(defaults)
        )
