"""Tests for license scanning. The notices and copyright holders are synthetic."""

import random
from collections import Counter

from farelane.llm import licenses, queries
from tests.compare import collect_sorted_rows
from tests.llm.made_up import create_documents_df, generate_text, read_texts

# None of these notices matches a template verbatim.
HELD_OUT = {
    "(c) Ada Example. This library is released under the MIT license; see COPYING.": "MIT",
    '# Licensed under the Apache License, Version 2.0 (the "License");': "Apache",
    "Our code is distributed under the GNU General Public License v3 or later.": "GPL",
    "It is available under the terms of the GNU Lesser General Public License 2.1.": "LGPL",
    "The server is licensed under the GNU Affero General Public License.": "AGPL",
    "// Use of this source code is governed by a BSD-style license found in the root.": "BSD",
    "Photo by Ada Example, licensed under CC BY 4.0.": "CC-BY",
    "Text is released under CC BY-SA 4.0; other terms may apply.": "CC-BY-SA",
    "THIS DATASET IS LICENSED UNDER CC BY-NC 4.0": "CC-BY-NC",
    "Copyright 2024 Example Ltd. All Rights Reserved.": "proprietary",
    "You need a driving license to rent a car.": None,
    "MIT is a university, and the Apache are a people.": None,
    "The general public has reserved all the seats.": None,
    "Licensed under the Frobnicator License.": None,
    "The prisoner was released under the new law.": None,
}


def test_classifies_held_out_notices_and_ignores_hard_negatives(spark):
    rng = random.Random(15)
    texts = [f"{generate_text(rng, 30)}\n\n{notice}" for notice in HELD_OUT]
    texts += [generate_text(rng, 40) for _ in range(300)]
    docs = create_documents_df(spark, texts)
    actual = collect_sorted_rows(
        licenses.scan_licenses(docs, licenses.train(docs)),
        "doc_id",
        "licenses",
        "findings",
    )
    expected = [[family] if family else [] for family in HELD_OUT.values()] + [[]] * 300
    assert [families for _, families, _ in actual] == expected
    findings = [finding for *_, doc_findings in actual for finding in doc_findings]
    assert all(
        finding["paragraph"] == 2 and 0.5 <= finding["probability"] < 1
        for finding in findings
    )


def test_model_trained_on_empty_corpus_handles_edge_case_rows(spark):
    model = licenses.train(create_documents_df(spark, []))
    assert licenses.scan_licenses(create_documents_df(spark, []), model).isEmpty()
    multi_license_text = (
        "All rights reserved.\nReleased under the MIT License.\nAll rights reserved."
    )
    long_text = (
        f"{generate_text(random.Random(16), 100_000)} Released under the MIT License."
    )
    rows = [
        (1, None),
        (2, ""),
        (None, multi_license_text),
        (3, long_text),
        (3, long_text),
    ]
    result_df = licenses.scan_licenses(create_documents_df(spark, rows), model)
    assert collect_sorted_rows(result_df, "doc_id", "n_paragraphs", "licenses") == [
        (None, 3, ["MIT", "proprietary"]),
        (1, 1, []),
        (2, 1, []),
        *[(3, 1, ["MIT"])] * 2,
    ]


def test_license_report_matches_keyword_search(spark, tables):
    keywords = {
        "MIT License": "MIT",
        "Apache License": "Apache",
        "GNU General Public": "GPL",
        "CC BY-NC": "CC-BY-NC",
        "All rights reserved": "proprietary",
    }
    expected = [
        (
            doc_id,
            sorted(family for keyword, family in keywords.items() if keyword in text),
        )
        for doc_id, text in sorted(read_texts(tables / "sf0.01").items())
    ]
    assert len(
        Counter(family for _, families in expected for family in families)
    ) == len(keywords)
    report_df = queries.document_licenses(spark, str(tables / "sf0.01"))
    assert collect_sorted_rows(report_df, "doc_id", "licenses") == expected
