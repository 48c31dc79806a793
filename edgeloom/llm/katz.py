"""An n-gram language model with Katz backoff (Katz, 1987), fitted on a full corpus and stored in partitioned tables.

The probability of an n-gram seen r times is its Good-Turing discounted count divided by its context's total count.
Unseen n-grams back off to the shorter context, scaled by a weight that normalizes the distribution to exactly one.
The discounted unigram mass is assigned to the unknown word. If all counts in a context are too large to discount,
its total is incremented by one to reserve mass for unseen words, so no text has zero probability.

Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. The end token also serves as the
context of a text's first word. Null texts are treated as empty. Duplicate rows are counted each time they occur.

N-grams are sharded by first word, and frequent words are salted to limit skew. No task loads the full model: each
block of documents looks up its distinct n-grams in the shards and evaluates the backoff recursion on the responses.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from edgeloom.llm.arrays import (
    classify,
    stable_argsort,
    sorted_distinct,
    expand_ranges,
    split_text_batches,
    tuple_hashes,
)
from edgeloom.llm.blocks import MAX_BLOCK_BYTES, BlockLayout
from edgeloom.llm.parcels import MESSAGE_DDL, owner_blocks, pack, unpack
from edgeloom.llm.words import TokenizedTexts
from edgeloom.operators.ordering import number_rows
from edgeloom.session import eager_shuffle_cleanup
from edgeloom.storage import files
from edgeloom.storage.publish import StagedCommit
from edgeloom.storage.scratch import snapshot

ORDER = 2

# Counts above this threshold are considered reliable and are not discounted, following Katz.
MAX_DISCOUNTED = 5

# N-grams sharing a first word get one extra salt bucket per this many occurrences of that word.
LANE_TOKENS = 1 << 15

# Maximum number of n-grams per row of the stored tables.
PAGE_RECORDS = 2048

_END_HASH = 0
_LISTED_IDS = 1 << 18
_SCORES = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


def good_turing_discounts(frequencies: dict[int, int]) -> list[float]:
    """Return the discount to subtract from each count, starting at 0, given the number of n-grams with each count.

    With sparse data, a discounted count can fall outside (0, r]. The cutoff is lowered until all are in range. If no
    cutoff works, every small count is discounted by 0.5.
    """
    mass = [count * frequencies.get(count, 0) for count in range(MAX_DISCOUNTED + 2)]
    for cutoff in range(MAX_DISCOUNTED, 1, -1):
        if all(mass[1 : cutoff + 1]) and mass[cutoff + 1] < mass[1]:
            scale = 1 - mass[cutoff + 1] / mass[1]
            rates = [
                (1 - mass[count + 1] / mass[count]) / scale
                for count in range(1, cutoff + 1)
            ]
            if all(0 <= rate < 1 for rate in rates):
                return [count * rate for count, rate in enumerate([0.0, *rates])]
    return [0.0] + [0.5] * MAX_DISCOUNTED


@dataclass(frozen=True)
class ModelSummary:
    """Model metadata that is shipped to every task.

    Word ids start at 1 in descending count order; 0 is the unknown word. Unigram counts are therefore a step function
    of the id, with fewer than sqrt(2 * ``n_tokens``) steps. ``cuts`` holds the discounts for each order.
    """

    n_tokens: int
    n_words: int
    step_ids: list[int]
    step_counts: list[int]
    cuts: list[list[float]]
    n_shards: int
    lane_tokens: int

    def counts_of(self, ids: np.ndarray) -> np.ndarray:
        """Return unigram counts, using a dense lookup table for frequent words and binary search for the rest."""
        lengths = np.diff(np.minimum(self.step_ids, _LISTED_IDS), append=_LISTED_IDS)
        counts = np.repeat(self.step_counts, lengths).take(ids, mode="clip")
        rare = np.flatnonzero(ids >= _LISTED_IDS)
        counts[rare] = np.take(
            self.step_counts,
            np.searchsorted(self.step_ids, ids[rare], side="right") - 1,
        )
        return counts

    def given_up(self, order: int, counts: np.ndarray) -> np.ndarray:
        return np.array([*self.cuts[order - 1], 0.0]).take(counts, mode="clip")

    def unigram_probabilities(self, ids: np.ndarray) -> np.ndarray:
        reserved = np.diff(self.step_ids, append=self.n_words + 1) @ self.given_up(
            1, np.array(self.step_counts)
        )
        counts = self.counts_of(ids)
        return np.where(
            counts > 0, counts - self.given_up(1, counts), reserved or 1
        ) / (self.n_tokens + (reserved == 0))

    def shards_of(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        n_salts = self.counts_of(columns[0]) // self.lane_tokens + 1
        return owner_blocks(
            tuple_hashes([columns[0], tuple_hashes(columns) % n_salts.view(np.uint64)]),
            self.n_shards,
        )


class _DistinctNgrams:
    """Deduplicated n-grams from columns of word ids, sorted by destination shard and first word.

    A message's topic is n for n-gram counts, and -n for the totals and backoff weights of n-word contexts.
    """

    def __init__(self, columns: Sequence[np.ndarray], summary: ModelSummary):
        first_indices, inverse = classify(tuple_hashes(columns))
        distinct = [column[first_indices] for column in columns]
        shards = summary.shards_of(distinct)
        sort_indices = stable_argsort(shards * (summary.n_words + 1) + distinct[0])
        positions = np.empty_like(sort_indices)
        positions[sort_indices] = np.arange(len(sort_indices))
        self._shards = shards[sort_indices]
        self._columns = [column[sort_indices] for column in distinct]
        self.of_rows = positions[inverse]

    def sums(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.of_rows, values).astype(values.dtype)

    def parcels(
        self, sender: int, topic: int, *values: np.ndarray, max_size: int | None = None
    ) -> pa.Table:
        return pack(
            sender,
            self._shards,
            self._columns[0],
            [*self._columns[1:], *values],
            topic,
            max_size,
        )


def _read_topic(
    parcels: pa.Table, topic: int, n_values: int
) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Unpack a topic's messages into senders, word id columns and value columns."""
    senders, first_words, columns = unpack(parcels, abs(topic) - 1 + n_values, topic)
    return (
        senders,
        [first_words.view(np.int64), *columns[: abs(topic) - 1]],
        columns[abs(topic) - 1 :],
    )


def _build_lookup_requests(
    block: int, grams: Sequence[np.ndarray], summary: ModelSummary
) -> pa.Table:
    """Build requests for every n-gram count and context that :func:`_backoff_probabilities` may need."""
    requests = []
    for order in range(2, len(grams) + 1):
        requests.append(_DistinctNgrams(grams[-order:], summary).parcels(block, order))
        requests.append(
            _DistinctNgrams(grams[-order:-1], summary).parcels(block, 1 - order)
        )
    return pa.concat_tables(requests)


def _serve_lookups(
    shard: int, pages: pa.Table, questions: pa.Table, order: int
) -> pa.Table:
    """Serve a shard's lookup requests, returning zeros for unseen n-grams and contexts."""
    responses = []
    for topic in [*range(2, order + 1), *range(1 - order, 0)]:
        _, stored, values = _read_topic(pages, topic, 1 if topic > 0 else 2)
        senders, requested, _ = _read_topic(questions, topic, 0)
        indices = (
            pc.index_in(tuple_hashes(requested), pa.array(tuple_hashes(stored)))
            .fill_null(-1)
            .to_numpy()
        )
        responses.append(
            pack(
                shard,
                senders,
                None,
                [np.append(column, 0)[indices] for column in values],
                topic,
            )
        )
    return pa.concat_tables(responses)


def _backoff_probabilities(
    grams: Sequence[np.ndarray], answers: pa.Table | None, summary: ModelSummary
) -> np.ndarray:
    """Recursively compute the Katz backoff probability of each n-gram's last word given its context."""
    order = len(grams)
    if order == 1:
        return summary.unigram_probabilities(grams[0])
    counts = unpack(answers, 1, order).columns[0][
        _DistinctNgrams(grams, summary).of_rows
    ]
    context_indices = _DistinctNgrams(grams[:-1], summary).of_rows
    totals, weights = (
        column[context_indices] for column in unpack(answers, 2, 1 - order).columns
    )
    backed_off = np.where(
        totals > 0, weights.view(np.float64), 1.0
    ) * _backoff_probabilities(grams[1:], answers, summary)
    return np.where(
        counts > 0,
        (counts - summary.given_up(order, counts)) / np.maximum(totals, 1),
        backed_off,
    )


def _hash_tokens(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token hashes and the token count of each text, including end tokens."""
    words = TokenizedTexts(texts, lower=True)
    return np.insert(words.hashes, words.bounds[1:], _END_HASH), words.counts + 1


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, MAX_BLOCK_BYTES):
        words, counts = np.unique(_hash_tokens(batch["text"])[0], return_counts=True)
        yield pa.record_batch({"word": words.view(np.int64), "count": counts})


def _request_word_ids(block: int, docs: pa.Table, n_shards: int) -> pa.Table:
    words = sorted_distinct(_hash_tokens(docs["text"])[0])
    return pack(block, owner_blocks(words, n_shards), words)


def _lookup_word_ids(shard: int, vocabulary: pa.Table, questions: pa.Table) -> pa.Table:
    senders, words, _ = unpack(questions)
    ids = vocabulary["id"].take(pc.index_in(words.view(np.int64), vocabulary["word"]))
    return pack(shard, senders, None, [ids.fill_null(0).to_numpy()])


def _token_ngrams(
    docs: pa.Table, answers: pa.Table, order: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the word ids of the n-gram ending at each token, left-padded with 0, and each text's token count."""
    hashes, lengths = _hash_tokens(docs["text"])
    ids = unpack(answers, 1).columns[0][classify(hashes)[1]]
    positions = expand_ranges(np.zeros_like(lengths), lengths)
    return [
        np.where(positions >= lag - 1, np.roll(ids, lag), 0)
        for lag in reversed(range(order))
    ], lengths


def _count_ngrams(
    block: int, docs: pa.Table, answers: pa.Table, order: int, summary: ModelSummary
) -> pa.Table:
    columns = _token_ngrams(docs, answers, order)[0]
    messages = []
    for length in range(2, order + 1):
        grams = _DistinctNgrams(
            [column[columns[-length] > 0] for column in columns[-length:]], summary
        )
        messages.append(grams.parcels(block, length, np.bincount(grams.of_rows)))
    return pa.concat_tables(messages)


def _merge_counts(
    shard: int, parcels: pa.Table, order: int, summary: ModelSummary
) -> pa.Table:
    pages = []
    for length in range(2, order + 1):
        _, columns, (counts,) = _read_topic(parcels, length, 1)
        grams = _DistinctNgrams(columns, summary)
        pages.append(
            grams.parcels(shard, length, grams.sums(counts), max_size=PAGE_RECORDS)
        )
    return pa.concat_tables(pages)


def _counts_of_counts(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pages in pa.table(batch).to_batches(max_chunksize=256):
            _, _, (counts,) = _read_topic(pa.table(pages), order, 1)
            frequencies = np.bincount(counts[counts <= MAX_DISCOUNTED + 1])
            yield pa.record_batch(
                {"count": np.arange(len(frequencies)), "grams": frequencies}
            )


def _request_lower_order(
    shard: int, pages: pa.Table, order: int, summary: ModelSummary
) -> pa.Table:
    return _build_lookup_requests(shard, _read_topic(pages, order, 0)[1][1:], summary)


def _sum_by_context(
    shard: int,
    pages: pa.Table,
    answers: pa.Table | None = None,
    *,
    order: int,
    summary: ModelSummary,
) -> pa.Table:
    """Compute a shard's partial sums of counts, discounts and lower-order probabilities for each context."""
    _, grams, (counts,) = _read_topic(pages, order, 1)
    contexts = _DistinctNgrams(grams[:-1], summary)
    terms = (
        counts,
        summary.given_up(order, counts),
        _backoff_probabilities(grams[1:], answers, summary),
    )
    return contexts.parcels(shard, 1 - order, *map(contexts.sums, terms))


def _backoff_weights(
    shard: int, parcels: pa.Table, order: int, summary: ModelSummary
) -> pa.Table:
    _, columns, (counts, *masses) = _read_topic(parcels, 1 - order, 3)
    contexts = _DistinctNgrams(columns, summary)
    reserved, lower_order_mass = (
        contexts.sums(mass.view(np.float64)) for mass in masses
    )
    totals = contexts.sums(counts) + (reserved == 0)
    weights = np.where(reserved == 0, 1.0, reserved) / totals / (1 - lower_order_mass)
    return contexts.parcels(shard, 1 - order, totals, weights, max_size=PAGE_RECORDS)


def _request_ngrams(
    block: int, docs: pa.Table, answers: pa.Table, summary: ModelSummary
) -> pa.Table:
    return _build_lookup_requests(
        block, _token_ngrams(docs, answers, len(summary.cuts))[0], summary
    )


def _score_documents(
    block: int, docs: pa.Table, answers: pa.Table, summary: ModelSummary
) -> pa.Table:
    grams, lengths = _token_ngrams(docs, answers, len(summary.cuts))
    counts = summary.counts_of(grams[-1])
    starts = np.cumsum(lengths) - lengths
    per_token = {
        "n_known": np.minimum(counts, 1),
        "base_score": np.log10((counts + 1) / (summary.n_tokens + summary.n_words + 1)),
        "score": np.log10(_backoff_probabilities(grams, answers, summary)),
    }
    sums = {name: np.add.reduceat(values, starts) for name, values in per_token.items()}
    return pa.table({"doc_id": docs["doc_id"], "n_tokens": lengths, **sums})


@dataclass(frozen=True)
class KatzModel:
    """``vocabulary`` maps each ``word`` hash to its ``id``; ``pages`` stores counts and backoff weights by shard."""

    vocabulary: DataFrame
    pages: DataFrame | None
    summary: ModelSummary
    shards: BlockLayout

    @classmethod
    def fit(cls, docs: DataFrame, order: int = ORDER) -> KatzModel:
        """Fit on all n-grams in ``text``, without pruning. With an empty corpus, every token is unknown."""
        if order < 2:
            raise ValueError("A backoff model needs an order of at least two")
        with eager_shuffle_cleanup(docs.sparkSession):
            model = cls._of_unigrams(docs)
            kwargs = {"order": order, "summary": model.summary}
            block_counts = model.shards.meet(
                partial(_count_ngrams, **kwargs),
                *model._blocks_and_ids(docs, model.shards),
            )
            counts = snapshot(
                model.shards.each(partial(_merge_counts, **kwargs), block_counts)
            ).df
            for length in range(2, order + 1):
                model = model._extended(counts.filter(col("topic") == length), length)
        return model

    @classmethod
    def _of_unigrams(cls, docs: DataFrame) -> KatzModel:
        shards = BlockLayout.of(docs)
        batch_counts = docs.select("text").mapInArrow(
            _count_words, "word bigint, count bigint"
        )
        ranked = number_rows(
            batch_counts.groupBy("word").agg(F.sum("count").alias("count")),
            [desc("count")],
            "rank",
        )
        vocabulary = ranked.df.select("word", "count", (col("rank") + 1).alias("id"))
        steps = sorted(
            vocabulary.groupBy("count").agg(F.min("id"), F.count("*")).collect(),
            reverse=True,
        )
        summary = ModelSummary(
            n_tokens=sum(count * n_words for count, _, n_words in steps),
            n_words=ranked.rows,
            step_ids=[0, *[first_id for _, first_id, _ in steps]],
            step_counts=[0, *[count for count, _, _ in steps]],
            cuts=[
                good_turing_discounts({count: n_words for count, _, n_words in steps})
            ],
            n_shards=shards.n_blocks,
            lane_tokens=LANE_TOKENS,
        )
        return cls(vocabulary.drop("count"), None, summary, shards)

    def _extended(self, counts: DataFrame, order: int) -> KatzModel:
        """Return a model extended with the next order's discounts, counts and backoff weights."""
        frequencies = counts.mapInArrow(
            partial(_counts_of_counts, order=order), "count bigint, grams bigint"
        )
        discounts = good_turing_discounts(
            dict(frequencies.groupBy("count").sum("grams").collect())
        )
        summary = replace(self.summary, cuts=[*self.summary.cuts, discounts])

        def bind(func: Callable[..., pa.Table]) -> Callable[..., pa.Table]:
            return partial(func, order=order, summary=summary)

        if self.pages is None:
            pages = counts
            sums = self.shards.each(bind(_sum_by_context), counts)
        else:
            responses = self._answers(
                self.shards.each(bind(_request_lower_order), counts)
            )
            pages = self.pages.union(counts)
            sums = self.shards.meet(bind(_sum_by_context), counts, responses)
        weights = snapshot(self.shards.each(bind(_backoff_weights), sums)).df
        return replace(self, pages=pages.union(weights), summary=summary)

    def _blocks_and_ids(
        self, docs: DataFrame, layout: BlockLayout
    ) -> tuple[DataFrame, DataFrame]:
        """Return the documents partitioned into blocks, and the word id lookup responses for each block."""
        blocks = layout.deal(docs.select(col("doc_id").cast("long"), "text"))
        requests = layout.each(
            partial(_request_word_ids, n_shards=self.shards.n_blocks), blocks
        )
        sharded_vocabulary = self.vocabulary.withColumn(
            "block", self.shards.keeper("word")
        )
        return blocks, self.shards.meet(_lookup_word_ids, sharded_vocabulary, requests)

    def _answers(self, questions: DataFrame) -> DataFrame:
        return self.shards.meet(
            partial(_serve_lookups, order=len(self.summary.cuts)), self.pages, questions
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` and the log10 probability ``score`` per row; ids may repeat.

        ``base_score`` is a baseline from a unigram model with add-one smoothing. Other columns are ignored.
        """
        layout = BlockLayout.of(docs)
        blocks, ids = self._blocks_and_ids(docs, layout)
        responses = self._answers(
            layout.meet(partial(_request_ngrams, summary=self.summary), blocks, ids)
        )
        return layout.meet(
            partial(_score_documents, summary=self.summary),
            blocks,
            ids.union(responses),
            _SCORES,
        )

    def save(self, folder: str) -> None:
        """Save the model to ``folder``, overwriting any existing model."""
        staged_commit = StagedCommit(self.vocabulary.sparkSession, folder, "model")
        staged_commit.stage_tables({"vocabulary": self.vocabulary, "pages": self.pages})
        staged_commit.stage_text(
            "model.json", json.dumps([asdict(self.summary), asdict(self.shards)])
        )
        staged_commit.commit()

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> KatzModel:
        summary, shards = json.loads(
            files.read_text(spark, files.join(folder, "model.json"))
        )
        vocabulary = spark.read.parquet(files.join(folder, "vocabulary.parquet"))
        pages = spark.read.schema(MESSAGE_DDL).parquet(
            files.join(folder, "pages.parquet")
        )
        return cls(vocabulary, pages, ModelSummary(**summary), BlockLayout(**shards))
