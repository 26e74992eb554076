"""Tests for language ID: held-out accuracy, false-positive correction and edge cases."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clientlens.llm import jobs
from clientlens.llm.language_id import fit_language_filters, identify_language
from tests.llm.corpus import create_documents_df, assign_doc_ids
from tests.support.compare import assert_rows, collect_sorted_rows

# Synthetic languages. Use more than eight so that the bitmask spans multiple bytes.
ALPHABETS = ("abc", "def", "ghi", "jkl", "mno", "pqr", "stu", "éèà", "αβγ", "日本語")


def generate_language_sample(alphabet, seed, n_words=30):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 7))) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (n, generate_language_sample(alphabet, n), alphabet)
        for alphabet in ALPHABETS
        for n in range(10)
    ]
    edge_case_rows = [
        (None, generate_language_sample("xyz", 1), None),
        (1, None, "abc"),
        (2, "123", "silent"),
    ]
    return fit_language_filters(
        create_documents_df(spark, rows + edge_case_rows, "lang")
    )


def test_identifies_every_language_case_insensitively(spark, filters):
    docs_df = create_documents_df(
        spark,
        assign_doc_ids(
            generate_language_sample(alphabet, 99).upper() for alphabet in ALPHABETS
        ),
    )
    result_df = identify_language(docs_df, filters)
    assert collect_sorted_rows(
        result_df.filter("score > 0.9"), "doc_id", "lang_pred"
    ) == assign_doc_ids(ALPHABETS)
    assert sorted(filters.languages) == sorted(ALPHABETS)


def test_handles_edge_cases_and_does_not_truncate_long_text(spark, filters):
    long_text = f"{generate_language_sample('abc', 1, 100_000)} {generate_language_sample('αβγ', 1, 120_000)}"
    rows = [
        (1, None),
        (1, None),
        (None, ""),
        (2, "12 ½ — 🙂"),
        (3, "7é"),
        (4, long_text),
    ]
    result_df = identify_language(create_documents_df(spark, rows), filters)
    expected = [
        (1, "und"),
        (1, "und"),
        (None, "und"),
        (2, "und"),
        (3, "éèà"),
        (4, "αβγ"),
    ]
    assert_rows(result_df.select("doc_id", "lang_pred"), expected)
    assert identify_language(create_documents_df(spark, []), filters).collect() == []


def test_scores_are_corrected_for_high_false_positive_rate(spark):
    rows = [
        (1, generate_language_sample("abcdefghijkl", 1, 400), "large"),
        (2, generate_language_sample("mn", 1), "small"),
    ]
    filters = fit_language_filters(create_documents_df(spark, rows, "lang"), slots=4099)
    assert (
        filters.languages == ["large", "small"]
        and filters.false_positive_rates[0] > 0.3
    )
    mostly_unknown_text = f"{generate_language_sample('opqrstuvwxyz', 2, 4000)} {generate_language_sample('mn', 2, 1000)}"
    _, scores = filters.shares(pa.array([mostly_unknown_text]))
    assert scores[0] == pytest.approx([0, 0.2], abs=0.06)


@pytest.mark.parametrize(
    "known, expected",
    [
        ([], ("und", 0.0)),
        ([("word", "b"), ("word", "a")], ("a", 1.0)),
        ([("x", "a"), ("y y", "b")], ("b", 0.0)),
    ],
)
def test_tie_breaking_and_empty_training_set(spark, known, expected):
    filters = fit_language_filters(
        create_documents_df(spark, [(1, *row) for row in known], "lang")
    )
    assert_rows(
        identify_language(create_documents_df(spark, [(1, "word")]), filters),
        [(1, *expected)],
    )


def test_job_is_accurate_on_held_out_documents(spark, medium_dir):
    held_out_df = jobs.document_languages(spark, medium_dir).filter("held_out")
    evaluation_df = held_out_df.join(
        jobs.read_table(spark, medium_dir, "documents"), "doc_id"
    )
    assert (
        evaluation_df.agg(
            F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
        ).first()[0]
        > 0.98
    )
