"""Tests for license scanning: template matching, near-miss rejection and word diffs."""

import pytest

from clientlens.llm import jobs
from clientlens.llm.license_templates import standard_templates
from clientlens.llm.licenses import LicenseScanner, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    assign_doc_ids,
    get_executed_plan,
    generate_text,
    read_table_rows,
)
from tests.support.compare import assert_rows

SCANNER = LicenseScanner(standard_templates())
MIT_GRANT = standard_templates()[0][1]


def detect_licenses(text):
    return [notice.license for notice in SCANNER.notices(text)]


def test_every_template_is_uniquely_identified_within_surrounding_text():
    for seed, (license_id, template_text) in enumerate(standard_templates()):
        prefix, suffix = (
            generate_text(s, 60).translate({48 + n: 97 + n for n in range(10)})
            for s in (seed, 0)
        )
        assert detect_licenses(f"{prefix}\n{template_text.upper()}\n{suffix}") == [
            license_id
        ], template_text
        assert detect_licenses(template_text) == [license_id], template_text


@pytest.mark.parametrize(
    "text",
    [
        "Licensed under the Apache License, Version 1.1.",
        "This is not released under the MIT License.",
        "Released under the Example License.",
        "She lost her driving licence and reserved all her rights.",
        MIT_GRANT.replace("is hereby", "is not hereby"),
        MIT_GRANT[:200],
    ],
)
def test_rejects_near_misses(text):
    assert detect_licenses(text) == []


def test_fuzzy_match_reports_span_and_word_diff():
    grant = MIT_GRANT.replace("any person", "every human being").replace("merge, ", "")
    text = f"🙂 Préface. {grant} The end."
    (notice,) = SCANNER.notices(text)
    assert text[notice.start : notice.end] == grant.removesuffix(".")
    assert notice.missing_words == ["any", "person", "merge"]
    assert notice.added_words == ["every", "human", "being"]
    assert notice.bytes_saved > 150 and 0.9 < notice.similarity < 1


def test_template_with_best_compression_ranks_first():
    words = "this source code form is subject to the terms of the mozilla public license".split()
    (_, best_template), *_ = SCANNER.ranked(
        [*words, *"version 2 if a copy of the mpl".split()]
    )
    assert best_template.license == "MPL-2.0"


def test_detects_consecutive_notices_individually():
    notice_pair = "Licensed under CC BY-NC 4.0. Released under the MIT licence. "
    assert detect_licenses(notice_pair * 150) == ["CC-BY-NC-4.0", "MIT"] * 150


def test_edge_cases_custom_templates_and_tie_breaking(spark):
    rows = [
        *assign_doc_ids(EDGE_CASE_TEXTS),
        *[(None, f"{generate_text(1, 200_000)} Share it with a smile!")] * 2,
    ]
    templates = [
        ("first", "share it with a smile"),
        ("second", "Share it, with a smile"),
        ("none", None),
    ]
    result_df = scan_licenses(create_documents_df(spark, rows), templates).select(
        "doc_id", "licenses"
    )
    assert_rows(
        result_df, [(doc_id, ["first"] if doc_id is None else []) for doc_id, _ in rows]
    )
    assert_rows(
        scan_licenses(create_documents_df(spark, [(1, "All rights reserved")]), []),
        [(1, [], [])],
    )
    assert scan_licenses(create_documents_df(spark, [])).collect() == []


def test_job_matches_substring_search_without_shuffle(spark, medium_dir):
    phrases = {
        "Apache-2.0": "licensed under the apache license version 2 0",
        "CC-BY-NC-4.0": "licensed under cc by nc 4 0",
        "GPL-3.0": "licensed under the gnu general public license version 3",
        "LicenseRef-All-Rights-Reserved": "all rights reserved",
        "MIT": "released under the mit license",
    }

    def find_expected_licenses(text):
        normalised = " ".join(
            "".join(c if c.isalnum() else " " for c in text.lower()).split()
        )
        return [
            license_id for license_id, phrase in phrases.items() if phrase in normalised
        ]

    result_df = jobs.license_notices(spark, medium_dir).select("doc_id", "licenses")
    assert "Exchange" not in get_executed_plan(result_df)
    assert_rows(
        result_df,
        [
            (doc["doc_id"], find_expected_licenses(doc["text"]))
            for doc in read_table_rows(medium_dir, "documents")
        ],
    )
