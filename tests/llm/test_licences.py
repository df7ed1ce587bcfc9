"""Tests for licence detection on held-out notices. All documents and rights holders are synthetic."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from tests.comparison import collect_sorted_rows
from tests.llm.made_up_texts import (
    EDGE_CASE_TEXTS,
    make_corpus,
    get_physical_plan,
    generate_prose,
)
from waybill.llm import queries
from waybill.llm.licence_model import fit_licence_model
from waybill.llm.licences import scan_licences
from waybill.llm.storage import read_table

NOTICES = {
    "Widget 4 is distributed under the MIT license; see COPYING.": "MIT",
    'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file': "Apache",
    "# SPDX-License-Identifier: BSD-3-Clause": "BSD",
    " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided"
    " that the following conditions\n * are met": "BSD",
    "You may share it under the terms of the GNU General Public License v2 or newer.": "GPL",
    "Our library is released under the GNU Lesser General Public License, version 2.1.": "LGPL",
    "The server is available under the GNU Affero General Public License.": "AGPL",
    "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": "MPL",
    "Photo by A. Example, licensed under CC BY 4.0.": "CC-BY",
    "Text is available under the Creative Commons Attribution-ShareAlike License; other terms may apply.": "CC-BY-SA",
    "THESE SLIDES ARE PUBLISHED UNDER CC BY-NC-SA 4.0": "CC-BY-NC",
    "The data set is provided under CC0 1.0 Universal.": "public-domain",
    "© 2031 Example Ltd. All Rights Reserved": "proprietary",
}
NO_NOTICES = [
    "MIT researchers visited the Apache reservation.",
    "A fishing license is available at the general store.",
    "The suspect was released under strict conditions.",
    "Licensed under the Imaginary Community License.",
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_licence_model(make_corpus(spark, []))


@pytest.fixture(scope="module")
def scanned(spark, model):
    """Licence scan results keyed by test case."""
    rng = Random(16)
    texts = {
        notice: f"{generate_prose(rng, 80)}\n\n{notice}\n\n{generate_prose(rng, 80)}"
        for notice in [*NOTICES, *NO_NOTICES]
    }
    texts |= {("odd", i): text for i, text in enumerate(EDGE_CASE_TEXTS)}
    texts["two"] = texts["two again"] = (
        "All rights reserved.\nPlain words.\nReleased under the ISC License."
    )
    texts["long"] = f"{generate_prose(rng, 100_000)} Released under the MIT License."
    texts["jumbled"] = "Affero GNU, Affero General, General Public: GNU Affero"
    result_df = scan_licences(make_corpus(spark, texts.values()), model)
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("Join", "EvalPython", "InArrow")
    )
    return dict(
        zip(texts, sorted(result_df.collect(), key=lambda row: row.doc_id), strict=True)
    )


def test_classifies_unseen_notices_and_labels_hard_negatives_unknown(scanned):
    expected = NOTICES | dict.fromkeys(NO_NOTICES, "unknown") | {"long": "MIT"}
    assert {name: scanned[name].licence for name in expected} == expected
    assert np.mean([(1 - scanned[name].probability) ** 2 for name in expected]) < 0.15


def test_named_licence_overrides_all_rights_reserved_and_both_are_reported(scanned):
    row = scanned["two"]
    assert (row.licence, row.template, row.similarity) == (
        "ISC",
        "Released under the ISC License",
        1.0,
    )
    assert [(finding.paragraph, finding.family) for finding in row.findings] == [
        (0, "proprietary"),
        (2, "ISC"),
    ]
    assert row[1:] == scanned["two again"][1:]


def test_prediction_without_template_match_leaves_licence_unknown(scanned):
    (finding,) = scanned["jumbled"].findings
    assert (finding.family, finding.confirmed, scanned["jumbled"].licence) == (
        "AGPL",
        False,
        "unknown",
    )


def test_edge_case_texts_are_unknown_and_empty_input_returns_no_rows(
    spark, model, scanned
):
    edge_case_rows = [scanned["odd", i] for i in range(len(EDGE_CASE_TEXTS))]
    assert all(
        row.licence == "unknown" and row.probability > 0.5 for row in edge_case_rows
    )
    assert [(row.n_paragraphs, row.probability) for row in edge_case_rows[:4]] == [
        (0, 1.0)
    ] * 4
    assert collect_sorted_rows(scan_licences(make_corpus(spark, []), model)) == []


def test_query_detects_all_notices_without_false_positives(spark, sample_dir):
    markers = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "General Public License",
    }
    markers |= {"MIT": "MIT License", "proprietary": "All rights reserved"}
    rows = collect_sorted_rows(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = {
        doc_id: ",".join(family for family, marker in markers.items() if marker in text)
        for doc_id, text in rows
    }
    assert (
        dict(
            collect_sorted_rows(
                queries.licence_scan(spark, sample_dir), "doc_id", "families"
            )
        )
        == expected
    )
