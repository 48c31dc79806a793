from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col

from edgeloom.llm import jobs
from edgeloom.llm.license_notices import TEMPLATES
from edgeloom.llm.licenses import MIN_SIMILARITY, LicenseClassifier
from edgeloom.plans.dataset import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, dataset

# Synthetic test texts; none is a training template.
UNSEEN_NOTICES = [
    ("This little tool is released under the MIT licence, so have fun.", ["MIT"]),
    (
        "/*\n * Licensed under the Apache\n * License, Version 2.0\n */\nint main() {}",
        ["Apache"],
    ),
    ("The photo is licensed under CC BY-SA 4.0 by its author.", ["CC-BY-SA"]),
    ("Content licensed under CC-BY 4.0 unless noted.", ["CC-BY"]),
    ("Our data are licensed under CC BY-NC-SA 4.0, see below.", ["CC-BY-NC"]),
    (
        "It is licensed under the GNU Lesser General Public License version 3 or later.",
        ["LGPL"],
    ),
    (
        "It is licensed under the GNU Affero General Public License version 3 or later.",
        ["AGPL"],
    ),
    (
        "It is licensed under the GNU General Public License version 2 or later.",
        ["GPL"],
    ),
    ("// SPDX-License-Identifier: MPL-2.0", ["MPL"]),
    (
        "© 2031 Nobody Ltd. ALL RIGHTS RESERVED\n\nSome words.\nParts are released under the BSD license.",
        ["BSD", "proprietary"],
    ),
    ("The pub is licensed under the local licensing act.", []),
    ("Released under the Frobnitz License.", []),
    ("Licensed under the Frobnitz License, Version 2.0.", []),
    ("MIT students wrote a paper about the Apache helicopter.", []),
    ("He reserved all the rights to the film for himself.", []),
]

SAMPLE_NOTICES = {
    "GNU General Public License": "GPL",
    "All rights reserved": "proprietary",
    "MIT License": "MIT",
    "CC BY-NC": "CC-BY-NC",
    "Apache License": "Apache",
}


@pytest.fixture(scope="module")
def classifier(spark):
    return LicenseClassifier.fit(read_table(spark, dataset("sf0.001"), "documents"))


def families(spark, classifier, texts) -> list[list[str]]:
    return [
        row.licenses
        for row in sorted(classifier.scan(documents(spark, enumerate(texts))).collect())
    ]


def test_classifies_unseen_notices(spark, classifier):
    texts = [text for text, _ in UNSEEN_NOTICES]
    assert list(zip(texts, families(spark, classifier, texts))) == UNSEEN_NOTICES


def test_detects_every_template_inside_long_paragraph(spark, classifier):
    filler = " ".join(
        read_sample_rows("documents", "text", folder="sf0.01")[6][0].split()
    )
    cases = [
        (f"{filler} {text} {filler}", [family])
        for family, texts in TEMPLATES.items()
        for text in texts
    ]
    assert families(spark, classifier, [text for text, _ in cases]) == [
        family for _, family in cases
    ]


def test_non_license_paragraphs_are_unknown_and_prefilter_drops_no_notices(
    spark, classifier
):
    docs_df = documents(
        spark,
        [
            *read_sample_rows("documents", "doc_id", "text")[:60],
            *enumerate(dict(UNSEEN_NOTICES)),
        ],
    )
    rows = (
        classifier.scan(docs_df)
        .withColumn("all", classifier.classify(col("text")))
        .collect()
    )
    assert all(
        row.notices == [pred for pred in row.all if pred.similarity >= MIN_SIMILARITY]
        for row in rows
    )
    non_license_preds = [
        pred for row in rows[:60] if not row.notices for pred in row.all
    ]
    assert sum(
        pred.probability for pred in non_license_preds if pred.family == "unknown"
    ) > 0.97 * len(non_license_preds)


def test_edge_case_rows_and_conflicting_columns(spark, classifier):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, "x" * 50_000 + " All rights reserved.")] * 2,
    ]
    result_df = classifier.scan(
        with_conflicting_columns(documents(spark, rows), "notices", "words")
    )
    expected = [
        (doc_id, "words", [] if doc_id is not None else ["proprietary"])
        for doc_id, _ in rows
    ]
    assert_same_rows(result_df.select("doc_id", "words", "licenses"), expected)


def test_custom_templates_with_empty_corpus(spark):
    empty_df = documents(spark, [])
    classifier = LicenseClassifier.fit(
        empty_df, {"Frobnitz": ["Shared under the Frobnitz Covenant."]}
    )
    assert classifier.scan(empty_df).collect() == []
    assert families(
        spark, classifier, ["shared under the frobnitz covenant", "under the sea"]
    ) == [["Frobnitz"], []]


def test_scan_licenses_on_sample_uses_no_python_udfs_or_shuffles(spark):
    result_df = jobs.scan_licenses(spark, dataset("sf0.01"))
    expected = [
        (
            doc_id,
            ",".join(
                sorted(
                    family
                    for phrase, family in SAMPLE_NOTICES.items()
                    if phrase in text
                )
            ),
        )
        for doc_id, text in read_sample_rows(
            "documents", "doc_id", "text", folder="sf0.01"
        )
    ]
    assert_same_rows(result_df.select("doc_id", "licenses"), expected)
    assert not re.search(
        "EvalPython|InPandas|InArrow|Exchange",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
