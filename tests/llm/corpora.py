"""Small synthetic text corpora for tests."""

from __future__ import annotations

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import dataset, table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "ONE",
    "two words",
    " Two\vwords\f",
    "É é ß   中文 😀 a\x00b",
    "x" * 70_000,
    "x" * 69_999 + "y",
    "la " * 300,
    "12345 !!! ???",
]


def documents(spark: SparkSession, rows) -> DataFrame:
    return table(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns, using each name as the value."""
    return docs.withColumns({name: lit(name) for name in names})


def read_sample_rows(
    table_name: str, *columns: str, folder: str = "sf0.001"
) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{dataset(folder)}/{table_name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng: random.Random, length: int, vocabulary: int = 500) -> list[str]:
    return [
        f"w{word_id}" * (1 + word_id % 7)
        for word_id in rng.choices(range(vocabulary), k=length)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], n_edits: int, vocabulary: int = 500
) -> list[str]:
    """Return a copy of ``words`` with random replacements, insertions and deletions."""
    edited = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(edited) + 1)
        edited[position : position + rng.randrange(3)] = generate_words(
            rng, rng.randrange(3), vocabulary
        )
    return edited


def generate_near_duplicate_corpus(
    seed: int, n_docs: int = 150, vocabulary: int = 500
) -> list[tuple[int, str | None]]:
    """Generate near-duplicates by copying, editing and splicing, add ``EDGE_CASE_TEXTS`` and assign random IDs."""
    rng, token_lists = random.Random(seed), []
    for _ in range(n_docs):
        random_value = rng.random()
        if len(token_lists) < 5 or random_value < 0.15:
            token_lists.append(generate_words(rng, rng.randrange(1, 120), vocabulary))
        elif random_value < 0.3:
            token_lists.append(
                rng.choice(token_lists)[: rng.randrange(80)]
                + rng.choice(token_lists)[rng.randrange(40) :]
            )
        else:
            token_lists.append(
                apply_random_edits(
                    rng, rng.choice(token_lists), rng.randrange(4), vocabulary
                )
            )
    texts = [
        "".join(word + rng.choice(" " * 9 + "\n\t") for word in words)
        for words in token_lists
    ] + EDGE_CASE_TEXTS
    ids = rng.sample(range(-50, 1000), len(texts) - 1) + [2**62]
    return list(zip(ids, rng.sample(texts, len(texts))))
