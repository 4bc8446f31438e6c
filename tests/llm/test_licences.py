"""Tests for the licence scanner on unseen notices and hard negatives. All examples are synthetic."""

import re

import pytest

from segmentry.llm import jobs, licences
from tests import plans
from tests.llm.corpus import (
    SAMPLE_DATA_DIR,
    EDGE_CASE_TEXTS,
    create_documents_df,
    load_sample_documents,
)

NOTICES = {
    "This library is made available under the MIT license, see the file COPYING.": "MIT",
    "Copyright 2031 Some Body. All rights reserved. Released under the MIT License.": "MIT",
    '# Licensed under the Apache License, Version 2.0 (the "License");': "Apache",
    "Distributed under the BSD 2-Clause License": "BSD",
    "This program is free software: you can redistribute it and/or modify\n"
    " * it under the terms of the GNU General Public License as published by\n"
    " * the Free Software Foundation, either version 3 of the License.": "GPL",
    "RELEASED UNDER THE GNU LESSER GENERAL PUBLIC LICENSE, VERSION 3": "LGPL",
    "// SPDX-License-Identifier: AGPL-3.0-or-later": "AGPL",
    "The code is available under the Mozilla Public License 2.0.": "MPL",
    "Photo by A. Person, licensed under CC BY 4.0": "CC-BY",
    "These notes are licensed under CC BY-SA 3.0.": "CC-BY-SA",
    "This article is licensed under CC BY-NC-ND 4.0.": "CC-BY-NC",
    "© 2031 Some Body Ltd. All Rights Reserved": "proprietary",
}
NON_LICENCE_TEXTS = [
    "My fishing license expires under the new rules.",
    "The Apache attack helicopter, version 2, flew over MIT.",
    "We reserved a table for all of us.",
    "The general public has rights.",
    "Er kam mit dem Zug.",
]


@pytest.fixture(scope="module")
def scanner(spark):
    return licences.train_scanner(spark)


def test_classifies_unseen_notices_and_rejects_hard_negatives(spark, scanner):
    expected = NOTICES | dict.fromkeys(NON_LICENCE_TEXTS, "unknown")
    rows = [
        (n, f"An opening line.\n{text}\nA closing line.")
        for n, text in enumerate(expected)
    ]
    actual = sorted(scanner.scan(create_documents_df(spark, rows)).collect())
    assert dict(zip(expected, (row.licence for row in actual))) == expected
    assert all(
        row.paragraph_no == 1 and row.probability > 0.5
        for row in actual[: len(NOTICES)]
    )


def test_model_defaults_to_unknown_without_content_words(scanner):
    assert scanner.classes[0] == "unknown" and scanner.intercepts[0] == max(
        scanner.intercepts
    )
    assert all(
        any(map(licences._is_content_word, ngram.split())) for ngram in scanner.weights
    )
    assert scanner.temperature != 1 and 0.5 <= scanner.min_probability < 0.95


def test_prediction_with_low_template_similarity_is_unconfirmed(spark, scanner):
    partial_notice = (
        "Permission is hereby granted, free of charge, to any person obtaining"
    )
    docs_df = create_documents_df(spark, [(1, partial_notice)])
    (notice,) = scanner.notices(docs_df).collect()
    assert (notice.family, notice.similarity, notice.confirmed) == (
        "MIT",
        10 / 19,
        False,
    )
    assert scanner.scan(docs_df).select("licence", "unconfirmed").first() == (
        "unknown",
        ["MIT"],
    )


def test_scan_handles_edge_case_rows(spark, scanner):
    trailing_notice_text = (
        f"All rights reserved.\n{EDGE_CASE_TEXTS[-1]}.\nLicensed under CC BY 4.0."
    )
    repeated_notice = "Released under the MIT License.\n" * 2
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, trailing_notice_text),
        (50, repeated_notice),
        (50, repeated_notice),
    ]
    actual = {
        row.doc_id: row
        for row in scanner.scan(create_documents_df(spark, rows)).collect()
    }
    assert len(actual) == len(rows) - 1
    assert all(
        actual[n][1:] == ("unknown", None, None, None, [], [])
        for n in range(len(EDGE_CASE_TEXTS))
    )
    assert (actual[None].licence, actual[None].families) == (
        "CC-BY",
        ["CC-BY", "proprietary"],
    )
    assert (actual[50].licence, actual[50].paragraph_no) == ("MIT", 0)
    assert scanner.scan(create_documents_df(spark, [])).collect() == []


def test_licence_scan_job_finds_all_notices_without_python_udfs(spark):
    with plans.capture_plans(spark) as executed_plans:
        actual = sorted(jobs.licence_scan(spark, SAMPLE_DATA_DIR).collect())
    markers = {
        "Apache": "Apache L",
        "CC-BY-NC": "BY-NC",
        "GPL": "GNU G",
        "MIT": "MIT L",
    }
    markers["proprietary"] = "rights reserved"
    assert [row.families for row in actual] == [
        [
            family
            for family, marker in markers.items()
            if re.search(f"{marker}(?![A-Z])", row["text"])
        ]
        for row in load_sample_documents()
    ]
    assert plans.find_python_operators(executed_plans) == []
