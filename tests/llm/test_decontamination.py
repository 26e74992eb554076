"""Tests for benchmark decontamination against a brute-force reference."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clientlens.llm import jobs, statements
from clientlens.llm.decontamination import (
    PART_BYTES,
    WindowBloomFilter,
    WindowSet,
    compute_benchmark_overlap,
    decontaminate,
)
from clientlens.llm.words import Words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    assign_doc_ids,
    get_executed_plan,
    generate_text,
    run_sql,
)
from tests.support.compare import assert_rows, assert_same_table, collect_sorted_rows

BENCHMARK_TEXT = generate_text(1, 20)


def create_benchmark_df(spark, rows):
    return create_documents_df(spark, rows).withColumnRenamed("doc_id", "item_id")


def brute_force_contamination(text, items, window_words):
    def tokenize(string):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (string or "").encode().lower())

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        width = min(window_words, len(item_words))
        windows = {
            tuple(item_words[i : i + width]) for i in range(len(item_words) - width + 1)
        } - {()}
        for i in range(len(words)):
            if tuple(words[i : i + width]) in windows:
                hit_positions.update(range(i, i + width))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(matched_ids - {None}),
        0 < len(words) <= 20 * len(hit_positions),
    )


@pytest.mark.parametrize("part_bytes", [PART_BYTES, 60])
def test_overlap_matches_brute_force_regardless_of_benchmark_partitioning(
    spark, part_bytes
):
    rng = random.Random(3)

    def generate_random_text(max_words):
        return "".join(
            rng.choice("abCé") + rng.choice(" ,\n")
            for _ in range(rng.randint(3, max_words))
        )

    items = [
        *assign_doc_ids(generate_random_text(9) for _ in range(9)),
        (3, generate_random_text(6)),
        (None, "X"),
        (20, None),
        (21, "?"),
    ]
    rows = [
        *assign_doc_ids(
            [*EDGE_CASE_TEXTS, *(generate_random_text(50) for _ in range(60))]
        ),
        (None, "x"),
        (7, "x"),
        (7, "x"),
    ]
    overlap_df = compute_benchmark_overlap(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, items * 2),
        window_words=5,
        part_bytes=part_bytes,
    )
    expected = [
        (doc_id, *brute_force_contamination(text, items, 5)) for doc_id, text in rows
    ]
    assert_rows(overlap_df.drop("spans"), expected)


def test_contamination_requires_five_percent_overlap_and_thirteen_word_match(spark):
    window, too_short = (" ".join(BENCHMARK_TEXT.split()[:n]) for n in (13, 12))
    texts = [f"{'filler ' * n}{window}" for n in (247, 248, 300_000)] + [
        too_short,
        None,
    ]
    docs_df = create_documents_df(spark, assign_doc_ids(texts))
    benchmark_df = create_benchmark_df(spark, [(1, BENCHMARK_TEXT)])
    actual = collect_sorted_rows(
        compute_benchmark_overlap(docs_df, benchmark_df),
        "doc_id",
        "n_hit",
        "contaminated",
    )
    assert actual == [
        (0, 13, True),
        (1, 13, False),
        (2, 13, False),
        (3, 0, False),
        (4, 0, False),
    ]
    assert collect_sorted_rows(
        decontaminate(docs_df, benchmark_df)
    ) == collect_sorted_rows(docs_df.filter("doc_id > 0"))


def test_cut_spans_preserves_remaining_text_and_updates_n_chars(spark):
    rows = assign_doc_ids(
        [f"🙂é: {BENCHMARK_TEXT.upper()}! Ünd {BENCHMARK_TEXT}", "clean", None]
    )
    docs_df = create_documents_df(spark, rows).withColumn(
        "n_chars", F.lit(99).cast("bigint")
    )
    result_df = decontaminate(
        docs_df, create_benchmark_df(spark, [(1, BENCHMARK_TEXT)]), cut_spans=True
    )
    assert result_df.dtypes == docs_df.dtypes
    assert_rows(
        result_df.select("text", "n_chars"),
        [("🙂é: ! Ünd ", 10), ("clean", 99), (None, 99)],
    )


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        Words, "hashes", property(lambda words: np.ones(len(words.starts), "u8"))
    )
    windows = WindowSet(pa.array([1, 2]), pa.array(["a b", "c d"]), 13)
    hits = windows.scan(pa.array(["a d c", "d", "b c d"]))
    assert hits.field("item_ids").to_pylist() == [[], [], [2]]


def test_empty_tables(spark):
    assert (
        compute_benchmark_overlap(
            create_documents_df(spark, []),
            create_benchmark_df(spark, [(1, BENCHMARK_TEXT)]),
        ).count()
        == 0
    )
    assert (
        decontaminate(
            create_documents_df(spark, [(1, BENCHMARK_TEXT)]),
            create_benchmark_df(spark, []),
        ).count()
        == 1
    )


def test_job_matches_reference_sql_without_shuffle(spark, medium_dir):
    result_df = jobs.benchmark_contamination(spark, medium_dir)
    assert "Exchange" not in get_executed_plan(result_df)
    assert_same_table(
        result_df.toArrow(), run_sql(statements.BENCHMARK_CONTAMINATION, medium_dir)
    )
    assert result_df.filter("contaminated").count() > 0


@pytest.mark.parametrize(("n_bytes", "most_false"), [(120_000, 2), (8, 500)])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives_unless_saturated(
    n_bytes, most_false
):
    items = [*(generate_text(seed, 100) for seed in range(200)), "Two words"]
    bloom_filter = WindowBloomFilter(n_bytes)
    for part in (items[:90], items[90:]):
        bloom_filter.add(WindowSet(pa.array(range(len(part))), pa.array(part), 13))
    contaminated_texts = [
        f"x {' '.join(item.upper().split()[-13:])}!" for item in items
    ]
    clean_texts = [None, "", *(generate_text(seed, 300) for seed in range(1000, 1500))]
    assert all(bloom_filter.may_be_hit(pa.array(contaminated_texts)).to_pylist())
    assert sum(bloom_filter.may_be_hit(pa.array(clean_texts)).to_pylist()) <= most_false
