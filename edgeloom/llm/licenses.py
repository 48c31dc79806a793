"""Detect license notices with a trained paragraph classifier, using only native Spark expressions.

A multinomial logistic regression on the word unigrams and bigrams of a paragraph predicts a license family or
``unknown``. It is trained on known notices augmented with word dropout and corpus paragraphs. Its temperature and
the bias of ``unknown`` are calibrated on held-out examples. A prediction is accepted only if the paragraph also
contains most of the bigrams of one of that family's templates.

Scanning is a projection, so it needs no shuffle and supports streaming. Model size is determined by the templates.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise, product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    array_sort,
    array_union,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    exists,
    exp,
    explode,
    from_json,
    greatest,
    inline,
    length,
    lit,
    log1p,
    lower,
    min_by,
    posexplode,
    regexp_extract_all,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from edgeloom.functions import random
from edgeloom.llm.license_notices import HARD_NEGATIVES, TEMPLATES
from edgeloom.storage.scratch import scratch_scope, snapshot

UNKNOWN = "unknown"
SAMPLE_PARAGRAPHS = 1024
MIN_SIMILARITY = 0.75

VARIANTS_PER_SEED = 40
WORD_DROPOUT_RATE = 0.08
HELD_OUT_FRACTION = 0.25
REGULARIZATION = 1e-4
MAX_ITERATIONS = 100
TEMPERATURES = (0.5, 0.65, 0.8, 1.0, 1.25, 1.6, 2.0, 3.0)
UNKNOWN_BIASES = (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0)

# A paragraph ends at a blank line or at a line break after a sentence; other breaks are treated as line wrapping.
_PARAGRAPH_END = r"\n(?<=[.!?\n]\r?\n)"
_MAX_SAMPLED_CHARACTERS = 4000


def _json_literal(value: object, kind: str) -> Column:
    return from_json(lit(json.dumps(value)), kind)


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(
        F.replace(lower(text), lit("licence"), lit("license")), lit(r"[\p{L}0-9]+"), 0
    )


def _ngrams(words: Column) -> Column:
    """Return the distinct unigrams and bigrams."""
    next_words = F.slice(words, 2, F.size(words))
    return array_union(
        words,
        zip_with(words, next_words, lambda left, right: concat_ws(" ", left, right)),
    )


def _bigrams(words: Sequence[str]) -> list[str]:
    return sorted(set(map(" ".join, pairwise(words))))


def _max_containment(templates: Column, ngrams: Column) -> Column:
    """Return the highest fraction of any template's bigrams contained in ``ngrams``."""
    return array_max(
        transform(
            templates,
            lambda bigrams: F.size(array_intersect(ngrams, bigrams)) / F.size(bigrams),
        )
    )


def _calibrate_logits(
    logits: Column, temperature: Column | float, unknown_bias: Column | float
) -> Column:
    return transform(
        logits,
        lambda logit, label: logit / temperature
        + (label == 0).cast("int") * unknown_bias,
    )


def _log_sum_exp(logits: Column) -> Column:
    def log_add_exp(acc: Column, logit: Column) -> Column:
        return greatest(acc, logit) + log1p(exp(-F.abs(acc - logit)))

    return aggregate(logits, lit(float("-inf")), log_add_exp)


def _sample_background(
    docs: DataFrame, size: int, templates: list[list[str]]
) -> DataFrame:
    """Sample at most one corpus paragraph for each of ``size`` slots, excluding those that match a template."""
    sampled_docs = docs.filter(random.uniform("text") < size / max(1, docs.count()))
    paragraphs = sampled_docs.select(
        explode(split("text", _PARAGRAPH_END)).alias("text")
    )
    slots = paragraphs.filter(length("text") <= _MAX_SAMPLED_CHARACTERS).groupBy(
        random.uniform_int(size, "text", 1)
    )
    candidates = slots.agg(_tokenize(min_by("text", random.shuffled("text", 2)))).toDF(
        "slot", "context"
    )
    similarity = _max_containment(
        _json_literal(templates, "array<array<string>>"), _ngrams(col("context"))
    )
    return candidates.filter(similarity < MIN_SIMILARITY)


def _generate_examples(
    seeds: DataFrame, background: DataFrame, n_slots: int, droppable_words: list[str]
) -> DataFrame:
    """Augment each seed with word dropout, appending a background paragraph to every second variant.

    The background paragraphs are also included on their own as negative examples.
    """
    variants = seeds.withColumn(
        "variant", explode(sequence(lit(1), lit(VARIANTS_PER_SEED)))
    )
    variants = variants.withColumn("draw", xxhash64("words", "variant"))
    slot = when(col("variant") % 2 == 0, random.uniform_int(n_slots, "draw"))
    with_context = variants.withColumn("slot", slot).join(
        broadcast(background), "slot", "left"
    )

    def should_keep_word(word: Column, position: Column) -> Column:
        return ~word.isin(droppable_words) | (
            random.uniform(position, col("draw")) >= WORD_DROPOUT_RATE
        )

    words = concat(
        F.filter("words", should_keep_word), coalesce("context", array())
    ).alias("words")
    examples = with_context.select("label", "draw", words).union(
        background.select(lit(0), "slot", "context")
    )
    held_out = random.uniform("draw", 3) < HELD_OUT_FRACTION
    return examples.select(
        "label",
        "draw",
        held_out.alias("held_out"),
        _ngrams(col("words")).alias("ngrams"),
    )


def _fit_logistic_regression(
    examples: DataFrame, vocabulary: list[str]
) -> tuple[dict[str, list[float]], list[float]]:
    """Fit a multinomial logistic regression and return the weights per n-gram and the class biases."""
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "ngrams", "features", binary=True
    )
    estimator = LogisticRegression(
        family="multinomial",
        regParam=REGULARIZATION,
        maxIter=MAX_ITERATIONS,
        standardization=False,
    )
    model = estimator.fit(vectorizer.transform(examples))
    weights = model.coefficientMatrix.toArray().T.round(4).tolist()
    return (
        dict(zip(vocabulary, weights)),
        model.interceptVector.toArray().round(4).tolist(),
    )


def _anchor_words(template: Sequence[str], frequencies: Mapping[str, int]) -> set[str]:
    """Select enough of a template's rarest words that a paragraph with none of them can't reach ``MIN_SIMILARITY``."""
    bigrams, anchors = set(pairwise(template)), set()
    for word in sorted(
        set(template), key=lambda word: (frequencies[word], -len(word), word)
    ):
        if sum(anchors.isdisjoint(bigram) for bigram in bigrams) < MIN_SIMILARITY * len(
            bigrams
        ):
            break
        anchors.add(word)
    return anchors


@dataclass(frozen=True)
class LicenseClassifier:
    """``families`` lists the classes, starting with ``unknown``. Each n-gram's ``weights``, the ``biases`` and the
    bigrams in ``templates`` use the same order. Any paragraph that matches a template contains one of the ``anchors``.
    """

    families: list[str]
    weights: dict[str, list[float]]
    biases: list[float]
    templates: list[list[list[str]]]
    anchors: list[str]
    temperature: float = 1.0
    unknown_bias: float = 0.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        templates: Mapping[str, Sequence[str]] = TEMPLATES,
        sample_paragraphs: int = SAMPLE_PARAGRAPHS,
    ) -> LicenseClassifier:
        """Fit on ``templates``, using up to ``sample_paragraphs`` paragraphs from ``docs`` as negative examples."""
        families = [UNKNOWN, *templates]
        texts = _json_literal(
            [HARD_NEGATIVES, *templates.values()], "array<array<string>>"
        )
        texts_by_label = docs.sparkSession.range(0, 1, 1, 1).select(
            posexplode(texts).alias("label", "texts")
        )
        seeds = texts_by_label.select(
            "label", explode(transform("texts", _tokenize)).alias("words")
        )
        seed_rows = seeds.collect()
        notices = [seed for seed in seed_rows if seed.label]
        if not notices or any(len(seed.words) < 2 for seed in notices):
            raise ValueError(
                "There must be a template, and each needs at least two words"
            )
        vocabulary = sorted(
            {
                ngram
                for seed in seed_rows
                for ngram in (*seed.words, *_bigrams(seed.words))
            }
        )
        # Never drop a word used by just one or two families, such as "lesser": it may be all that distinguishes them.
        family_counts = Counter(
            word
            for _, word in {
                (seed.label, word) for seed in notices for word in seed.words
            }
        )
        droppable_words = sorted(
            word for word in family_counts if family_counts[word] > 2
        )
        with scratch_scope():
            background = snapshot(
                _sample_background(
                    docs, sample_paragraphs, [_bigrams(seed.words) for seed in notices]
                )
            ).df
            frequencies = Counter(
                word for row in background.collect() for word in row.context
            )
            anchors = sorted(
                {
                    word
                    for seed in notices
                    for word in _anchor_words(seed.words, frequencies)
                }
            )
            bigrams = [
                [_bigrams(seed.words) for seed in notices if seed.label == label]
                for label in range(len(families))
            ]
            examples = _generate_examples(
                seeds, background, sample_paragraphs, droppable_words
            )
            examples = snapshot(examples.coalesce(1).sortWithinPartitions("draw")).df
            classifier = cls(
                families,
                *_fit_logistic_regression(examples.filter("NOT held_out"), vocabulary),
                bigrams,
                anchors,
            )
            return classifier._calibrated(examples.filter("held_out"))

    def _calibrated(self, examples: DataFrame) -> LicenseClassifier:
        """Return a copy with the temperature and ``unknown`` bias that minimize log loss on ``examples``."""
        grid = [
            {"temperature": temp, "bias": bias}
            for temp, bias in product(TEMPERATURES, UNKNOWN_BIASES)
        ]
        scored = snapshot(
            examples.select("label", self._logits(col("ngrams")).alias("logits"))
        ).df
        trials = scored.select(
            "*",
            inline(
                _json_literal(grid, "array<struct<temperature double, bias double>>")
            ),
        )
        logits = _calibrate_logits(col("logits"), col("temperature"), col("bias"))
        loss = F.round(avg(_log_sum_exp(logits) - logits[col("label")]), 9).alias(
            "loss"
        )
        best = (
            trials.groupBy("temperature", "bias")
            .agg(loss)
            .orderBy("loss", "temperature", "bias")
            .first()
        )
        return replace(self, temperature=best.temperature, unknown_bias=best.bias)

    def _logits(self, ngrams: Column) -> Column:
        """Compute class logits. Spark map lookups are linear scans, so weights are hash-bucketed into small maps."""
        buckets: list[dict[str, list[float]]] = [{} for _ in self.weights]
        for ngram, weights in self.weights.items():
            buckets[zlib.crc32(ngram.encode()) % len(buckets)][ngram] = weights
        table = _json_literal(buckets, "array<map<string, array<double>>>")
        weight_rows = transform(
            ngrams,
            lambda ngram: table[(crc32(ngram) % len(buckets)).cast("int")][ngram],
        )
        return aggregate(
            array_compact(weight_rows),
            lit(self.biases),
            lambda acc, row: zip_with(acc, row, lambda a, b: a + b),
        )

    def _verdict(self, paragraph: Column) -> Column:
        logits = _calibrate_logits(
            paragraph["logits"], self.temperature, self.unknown_bias
        )
        label = (array_position(logits, array_max(logits)) - 1).cast("int")
        templates = _json_literal(self.templates, "array<array<array<string>>>")[label]
        return struct(
            paragraph["number"].alias("paragraph"),
            lit(self.families)[label].alias("family"),
            exp(array_max(logits) - _log_sum_exp(logits)).alias("probability"),
            coalesce(_max_containment(templates, paragraph["ngrams"]), lit(0.0)).alias(
                "similarity"
            ),
        )

    def classify(self, text: Column, skip_hopeless: bool = False) -> Column:
        """Return the predicted ``family``, its ``probability`` and template ``similarity`` for each ``paragraph``.

        ``skip_hopeless`` filters out paragraphs with no anchor word, since they cannot match any template.
        """
        paragraphs = transform(
            split(coalesce(text, lit("")), _PARAGRAPH_END),
            lambda paragraph, index: struct(
                index.alias("number"), _tokenize(paragraph).alias("words")
            ),
        )
        if skip_hopeless:
            paragraphs = F.filter(
                paragraphs,
                lambda p: exists(p["words"], lambda word: word.isin(self.anchors)),
            )
        featurized = transform(
            paragraphs, lambda p: p.withField("ngrams", _ngrams(p["words"]))
        )
        scored = transform(
            featurized, lambda p: p.withField("logits", self._logits(p["ngrams"]))
        )
        return transform(scored, self._verdict)

    def scan(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``notices`` (confirmed matches in ``text``) and ``licenses`` (their distinct families).

        Both are empty for a null text. Rows are classified independently and none are dropped. Ties between classes
        go to ``unknown``, then to the family listed first.
        """
        predictions = self.classify(col("text"), skip_hopeless=True)
        with_notices = docs.withColumn(
            "notices",
            F.filter(predictions, lambda p: p["similarity"] >= MIN_SIMILARITY),
        )
        return with_notices.withColumn(
            "licenses", array_sort(array_distinct("notices.family"))
        )
