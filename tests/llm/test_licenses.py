"""Tests for license scanning on synthetic text. Some license texts are deliberately altered."""

import random

from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, random_words
from tests.support import assert_rows
from txflow.llm.license_templates import TEMPLATES
from txflow.llm.licenses import scan_licenses

MIT = next(template.wording for template in TEMPLATES if template.license == "MIT")


def embedded(statement, seed=0):
    rng = random.Random(seed)
    return " ".join([*random_words(rng, 80), statement, *random_words(rng, 80)])


def test_each_template_is_distinguished_from_similar_templates(spark):
    texts = [
        embedded(template.wording, seed) for seed, template in enumerate(TEMPLATES * 5)
    ]
    matches = scan_licenses(make_documents(spark, texts)).filter("bytes_saved > 0")
    expected = [
        (i, template.license, "exact") for i, template in enumerate(TEMPLATES * 5)
    ]
    assert_rows(matches.select("doc_id", "license", "wording"), expected)


def test_wording_differences_are_reported_and_classified(spark):
    texts = [
        MIT.upper().replace(" ", "\n * "),
        MIT.replace("free of charge", "free of cost"),
        MIT.replace("is hereby granted", "is hereby not granted"),
        "Licensed under the GNU General Public License, version 1.",
    ]
    matches = scan_licenses(make_documents(spark, map(embedded, texts)))
    diff_exprs = "wording", "size(missing_words)", "added_words"
    assert_rows(
        matches.selectExpr("doc_id", "left(license, 3)", *diff_exprs),
        [
            (0, "MIT", "exact", 0, []),
            (1, "MIT", "edited", 1, ["cost"]),
            (2, "MIT", "altered", 0, ["not"]),
            (3, "GPL", "altered", 1, []),
        ],
    )


def test_diff_covers_full_license_text(spark):
    mit, apache = (
        max(
            (template.wording for template in TEMPLATES if template.license == name),
            key=len,
        )
        for name in ("MIT", "Apache-2.0")
    )
    # These license modifications are synthetic test data.
    extra_clause = "The Software shall be used for Good, not Evil."
    texts = [
        mit,
        mit.replace(MIT, f"{MIT} {extra_clause}"),
        f"{mit} {extra_clause}",
        mit.replace("WITHOUT WARRANTY", "WITH WARRANTY"),
        f"{MIT} The authors accept all liability.",
        apache.replace("In no event", "In every event"),
    ]
    matches = scan_licenses(make_documents(spark, map(embedded, texts)))
    assert_rows(
        matches.selectExpr(
            "doc_id", "license", "wording", "missing_words", "size(added_words)"
        ),
        [
            (0, "MIT", "exact", [], 0),
            (1, "MIT", "altered", [], 9),
            (2, "MIT", "altered", [], 9),
            (3, "MIT", "altered", ["without"], 1),
            (4, "MIT", "altered", [], 5),
            (5, "Apache-2.0", "altered", ["no"], 1),
        ],
    )


def test_finds_all_statements_and_offsets_in_long_text(spark):
    text = (
        "é😀 " * 50_000 + "All rights reserved. Released under the MIT License. " * 150
    )
    matches = scan_licenses(
        make_documents(spark, [text, text], ids=[None, None])
    ).collect()
    snippets = [text[row.start : row.end] for row in matches]
    assert snippets == ["All rights reserved", "under the MIT License"] * 300


def test_unknown_licenses_do_not_match_similar_known_licenses(spark):
    texts = [
        "Licensed under the Eclipse Public License 2.0.",
        "Released under the Artistic License, Version 2.0.",
        "// SPDX-License-Identifier: EPL-2.0",
        "// SPDX-License-Identifier: MPL-2.0",
    ]
    matches = scan_licenses(make_documents(spark, map(embedded, texts)))
    assert_rows(matches.select("doc_id", "license"), [(3, "MPL-2.0")])


def test_incidental_mentions_and_edge_case_texts_do_not_match(spark):
    mentions = [
        "Her driving license was reserved for a software fair.",
        "MIT has all the rights.",
    ]
    assert scan_licenses(make_documents(spark, [*EDGE_CASE_TEXTS, *mentions])).isEmpty()
    assert scan_licenses(make_documents(spark, [])).isEmpty()
