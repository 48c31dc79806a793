"""Predefined jobs for a dataset directory with the tables ``documents``, ``benchmark`` and ``embeddings``.

Each job applies one operator to a whole table and reports on every row. Texts and token ids are output as digests, so
that runs can be compared cheaply; the operators themselves return them in full.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_sort,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    transform,
    trim,
)

from edgeloom.llm import (
    contamination,
    jaccard,
    licenses,
    neighbours,
    packing,
    sharding,
    substrings,
    tokens,
)
from edgeloom.llm.katz import KatzModel
from edgeloom.llm.language import LanguageModel
from edgeloom.plans.dataset import read_table
from edgeloom.storage.scratch import frees_scratch

N_SHARDS = 8
N_NEIGHBOURS = 20
QUERY_SPACING = 20
LANGUAGE_FOLDS = 4
SCORING_FOLDS = 7
HELD_OUT_FOLD = 2
TOKENIZER_FILE = "word_bpe_49k.json"


def _text_or_empty() -> Column:
    return coalesce("text", lit(""))


def _is_held_out(n_folds: int) -> Column:
    """Check whether a document is held out from training for evaluation. Always false for a null id."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(HELD_OUT_FOLD)


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the smallest id in its cluster of exact and near-duplicates."""
    return jaccard.near_duplicate_classes(read_table(spark, data_dir, "documents"))


def packing_plan(
    docs: DataFrame, tokenizer_path: str | None = None, keep_ids: bool = False
) -> DataFrame:
    """Return each document chunk with its position in a sequence, a checksum of its token ids and optionally the ids.

    The default tokenizer is loaded from the local directory given by the ``TOKENIZER_DIR`` environment variable.
    """
    path = (
        tokenizer_path
        or f"file://{Path(os.environ['TOKENIZER_DIR'], TOKENIZER_FILE).absolute()}"
    )
    chunks = tokens.tokenize_and_chunk(
        docs.select("doc_id", "text"), path, packing.SEQUENCE_TOKENS
    )
    chunks = chunks.withColumn("ids_crc32", crc32("ids"))
    return packing.pack_pieces(chunks if keep_ids else chunks.drop("ids"))


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack the tokenized documents into sequences of 2048 tokens, splitting only those that are longer."""
    return packing_plan(read_table(spark, data_dir, "documents"), tokenizer_path)


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, excluding the query itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % QUERY_SPACING == 0), N_NEIGHBOURS
    )


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that match a benchmark passage, and the benchmark items they match."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    item_ids_csv = array_join(array_sort(col("item_ids").cast("array<string>")), ",")
    return contamination.mark_contamination(
        docs, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's most probable license, or ``unknown``, and all license families found in its notices."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    ranked = transform(
        "notices", lambda x: struct(x["probability"], x["similarity"], x["family"])
    )
    return (
        licenses.LicenseClassifier.fit(docs)
        .scan(docs)
        .select(
            "doc_id",
            coalesce(array_max(ranked)["family"], lit(licenses.UNKNOWN)).alias(
                "license"
            ),
            array_max(ranked)["probability"].alias("probability"),
            array_max(ranked)["similarity"].alias("similarity"),
            F.size("notices").cast("long").alias("n_notices"),
            array_join("licenses", ",").alias("licenses"),
        )
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a model trained on the labels of three of four folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(LANGUAGE_FOLDS)
    predictions = LanguageModel.fit(docs.filter(~held_out)).identify(
        docs.select("doc_id", "text")
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards, and report its shard after resharding to nine."""
    size = octet_length(_text_or_empty()).cast("long") + 1
    checksum = crc32(_text_or_empty())
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", size.alias("size"), checksum.alias("text_crc32")
    )
    new_shard = sharding.shard_for_key("doc_id", N_SHARDS + 1).alias("grown_shard")
    sharded = sharding.assign_shards(docs, N_SHARDS)
    return sharded.select(
        *docs.columns, lit("key").alias("law"), "shard", "slot", new_shard
    )


def dedup_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document as duplicates of earlier passages, and hash the remaining words."""
    cleaned = substrings.remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = trim(
        regexp_replace(_text_or_empty(), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


@frees_scratch
def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a Katz backoff language model trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(SCORING_FOLDS)
    model = KatzModel.fit(docs.filter(~held_out))
    train_tokens = lit(model.summary.n_tokens).cast("long").alias("train_tokens")
    scored = model.score(docs).withColumn("held_out", held_out)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


JOBS = {
    job.__name__: job
    for job in (
        identify_languages,
        find_near_duplicates,
        dedup_substrings,
        find_contamination,
        scan_licenses,
        score_documents,
        pack_documents,
        shard_documents,
        search_embeddings,
    )
}
