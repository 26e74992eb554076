"""Tests for source mixing: hand-computed targets, exact word budgets and sampled texts."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from clientlens.llm import jobs
from clientlens.llm.mixing import (
    allocate_word_budget,
    assign_round_robin_weights,
    mix_sources,
)
from tests.llm.corpus import assert_no_python_udfs, create_documents_df, generate_text
from tests.support.compare import assert_rows, collect_sorted_rows


def create_corpus_df(spark, words_per_source):
    sources = [
        source
        for source, n_words in words_per_source.items()
        for _ in range(n_words // 10)
    ]
    rows = [(n, generate_text(n, 10), source) for n, source in enumerate(sources)]
    return create_documents_df(
        spark, [*rows, (-1, None, "a"), (None, " \n", "a")], "source"
    )


def weights(spark, *source_weights):
    return spark.createDataFrame(list(source_weights), "source string, weight double")


def totals(allocation_df):
    return allocation_df.groupBy("source", "source_size", "target").agg(F.sum("taken"))


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs_df = create_documents_df(
        spark,
        [(1, "x", source) for source in (None, "é", "a", "Z", "🙂", "￮")],
        "source",
    )
    expected = [
        ("Z", 3.0),
        ("a", 1.0),
        ("é", 2.0),
        ("￮", 3.0),
        ("🙂", 1.0),
        (None, 2.0),
    ]
    assert_rows(assign_round_robin_weights(docs_df, (3, 1, 2)), expected)


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # Of 1,950 words, "a" would get 975 but is capped at 200. Null would then get 1,167 but is capped at 800.
    docs_df = create_corpus_df(spark, {"a": 100, "b": 800, None: 400})
    allocation_df = allocate_word_budget(
        docs_df, assign_round_robin_weights(docs_df, (3, 1, 2)), 1.5, 2
    )
    assert_no_python_udfs(allocation_df)
    expected = [("a", 100, 200.0, 200), ("b", 800, 950.0, 950), (None, 400, 800.0, 800)]
    assert_rows(totals(allocation_df), expected)


def test_mix_matches_allocated_word_counts_regardless_of_partitioning(spark):
    docs_df = create_corpus_df(spark, {"a": 300, "b": 300, "unlisted": 100, "void": 50})
    weights_df = weights(
        spark, ("a", 3.0), ("b", 1.0), ("b", 1.0), ("void", None), ("absent", 9.0)
    )
    allocation_df = allocate_word_budget(docs_df, weights_df, 0.656, 2)
    assert collect_sorted_rows(totals(allocation_df), "source", "sum(taken)") == [
        ("a", 369),
        ("b", 123),
        ("unlisted", 0),
        ("void", 0),
    ]
    mix_df = mix_sources(
        docs_df.withColumn("epoch", F.lit("old")).repartition(5), weights_df, 0.656, 2
    )
    assert mix_df.columns == [*docs_df.columns, "epoch", "taken"]
    word_counts = Counter()
    for row in mix_df.collect():
        assert len(row.text.split()) == row.taken and generate_text(
            row.doc_id, 10
        ).startswith(row.text)
        word_counts[row.doc_id] += row.taken
    assert word_counts == dict(
        collect_sorted_rows(allocation_df.filter("taken > 0"), "doc_id", "taken")
    )
    assert collect_sorted_rows(
        allocate_word_budget(docs_df, weights_df, 0.656, 2, seed=1)
    ) != collect_sorted_rows(allocation_df)


def test_duplicate_rows_at_budget_cutoff_are_truncated_equally(spark):
    docs_df = create_documents_df(
        spark, [(1, generate_text(1, 100_000), "a")] * 3, "source"
    )
    mix_df = mix_sources(docs_df, weights(spark, ("a", 1.0)), 200_000 / 300_000, 2)
    assert_rows(
        mix_df.select("text", "epoch", "taken"),
        [(generate_text(1, 66_666), 0, 66_666)] * 3,
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "", "a")]])
def test_allocation_is_zero_when_corpus_has_no_words(spark, rows):
    docs_df = create_documents_df(spark, rows, "source")
    allocation_df = allocate_word_budget(
        docs_df, assign_round_robin_weights(docs_df, (3, 1, 2)), 1.5, 2
    )
    assert_rows(
        allocation_df, [(doc_id, 0, 0, 0.0, 0, source) for doc_id, _, source in rows]
    )


def test_job_meets_every_source_target(spark, medium_dir):
    mix_df = jobs.source_mix(spark, medium_dir)
    source_totals = totals(mix_df).collect()
    assert all(
        abs(allocated - target) <= 0.5 and target <= 2 * size
        for _, size, target, allocated in source_totals
    )
    assert sum(row.target for row in source_totals) == pytest.approx(
        1.5 * sum(row.source_size for row in source_totals)
    )
    assert mix_df.filter("taken > 2 * size").count() == 0
