"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the dataset directory. All stages except the last
preserve their input columns. Run the full pipeline with ``spark-submit corpus_pipeline.py DATASET OUTPUT``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, octet_length

from edgeloom.llm import contamination, jaccard, jobs, language, substrings
from edgeloom.llm.rows import alias_passthrough_columns, restore_passthrough_columns
from edgeloom.plans.dataset import read_table
from edgeloom.session import build_session, eager_shuffle_cleanup
from edgeloom.storage.publish import publish_table
from edgeloom.storage.scratch import replace_snapshot, frees_scratch, scratch_scope

# The predicted language must be more probable than all other languages combined.
MIN_LANGUAGE_SCORE = 0.5

# Treat the language as unknown if a text's shortest encoding exceeds its raw size by more than this many bits.
MAX_EXCESS_BITS = 64


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on the labelled documents and keep texts confidently identified as a known language.

    Texts with no letters are always dropped. If no documents are labelled, this is the only filter applied.
    """
    model = language.LanguageModel.fit(docs)
    if not model.trees:
        return docs.filter(language.has_letter())
    excess_bits = (col("bits_per_byte") - 8) * octet_length("text")
    is_known = (col("score") > MIN_LANGUAGE_SCORE) & (excess_bits <= MAX_EXCESS_BITS)
    return restore_passthrough_columns(
        model.identify(alias_passthrough_columns(docs, "text")).filter(is_known),
        docs.columns,
        [],
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return jaccard.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each passage, update ``n_chars``, and drop documents that lose every word."""
    cleaned = substrings.remove_repeated_passages(
        alias_passthrough_columns(docs, "doc_id", "text", "n_chars")
    )
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn(
            "n_chars", expr("if(n_removed = 0, n_chars, length(text))")
        )
    return restore_passthrough_columns(
        cleaned.filter("n_removed = 0 OR n_removed < n_words"), docs.columns, []
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the dataset's benchmark table."""
    return contamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return each chunk with its token ids and its position in a 2048-token sequence."""
    return jobs.packing_plan(docs, keep_ids=True)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


@frees_scratch
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, checkpointing each result to Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = None
    for _, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        with eager_shuffle_cleanup(spark):
            docs = (checkpoint := replace_snapshot(checkpoint, result)).df
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "dataset", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="folder for pieces.parquet")
    args = parser.parse_args()
    with scratch_scope():
        publish_table(run(build_session(), args.dataset), args.output, "pieces")


if __name__ == "__main__":
    main()
