"""Tests that decoding fingerprints recovers the exact difference between paragraph sets."""

from pyspark.sql import functions as F

from clientlens.llm import jobs
from clientlens.llm.fingerprints import (
    NUM_HASHES,
    SKETCH_WIDTH,
    compare_versions,
    fingerprint_difference,
    fingerprint_documents,
    paragraph_digests,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    create_documents_df,
    assign_doc_ids,
    read_table_rows,
)
from tests.support.compare import assert_rows, collect_sorted_rows


def generate_paragraphs(start, stop):
    return "\n".join(f"paragraph {n}" for n in range(start, stop))


def test_decoding_recovers_all_differences_and_retries_with_larger_sketch(spark):
    pairs = [
        *(
            (generate_paragraphs(0, 3 * n), generate_paragraphs(n, 4 * n + 1))
            for n in range(30)
        ),
        *((text, "x") for text in EDGE_CASE_TEXTS),
        (generate_paragraphs(0, 20_000), generate_paragraphs(2, 20_001)),
        (generate_paragraphs(0, 30_000), generate_paragraphs(15_000, 45_000)),
    ]
    docs_df = create_documents_df(
        spark, [(None, *pair) for pair in pairs * 2], "later"
    ).withColumns(
        {
            "old": paragraph_digests(F.col("text")),
            "new": paragraph_digests(F.col("later")),
        }
    )
    diff_df = compare_versions(docs_df, ["later"], ["old", "new"])
    assert_no_python_udfs(diff_df)
    rows, cells_by_size = diff_df.collect(), {}
    assert len(rows) == 2 * len(pairs)
    for row in rows:
        old, new = set(row.old), set(row.new)
        assert (row.later.removed, row.later.added) == (
            sorted(old - new),
            sorted(new - old),
        )
        assert row.later.likeness == len(old & new) / len(old | new)
        cells_by_size[len(old)] = row.later.cells
    assert (
        cells_by_size[20_000] == NUM_HASHES * SKETCH_WIDTH
        and cells_by_size[30_000] > 30_000
    )


def test_jaccard_similarity_matches_known_values(spark):
    pairs = [
        ("a\nb\n\nc", "c\r\n  a\nd\na"),
        (None, " \n"),
        ("a", None),
        ("a b", "a  b"),
    ]
    docs_df = create_documents_df(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], "later"
    )
    result_df = compare_versions(docs_df, ["later"], ["doc_id"]).select(
        "doc_id", "later.likeness"
    )
    assert_rows(result_df, [(0, 0.5), (1, 1.0), (2, 0.0), (3, 0.0)])


def test_compares_stored_fingerprints_without_source_text(spark):
    rows = assign_doc_ids(
        [
            generate_paragraphs(0, 1000),
            generate_paragraphs(3, 1000),
            generate_paragraphs(500, 1500),
            None,
        ]
    )
    baseline, *others = (
        row[1]
        for row in collect_sorted_rows(
            fingerprint_documents(create_documents_df(spark, rows))
        )
    )
    pairs = [
        (baseline, baseline),
        *((baseline, other) for other in others),
        (others[-1], others[-1]),
    ]
    fingerprints_df = spark.createDataFrame(pairs, "old string, new string")
    actual = fingerprints_df.select(
        fingerprint_difference(F.col("old"), F.col("new")).likeness
    ).collect()
    assert [row[0] for row in actual] == [1.0, 0.997, None, None, 1.0]


def test_empty_input(spark):
    assert (
        compare_versions(
            create_documents_df(spark, [], "later"), ["later"], ["doc_id"]
        ).collect()
        == []
    )


def test_job_assigns_same_fingerprint_to_identical_texts(spark, small_dir):
    fingerprints = dict(jobs.document_fingerprints(spark, small_dir).collect())
    pairs = {
        (row["text"], fingerprints[row["doc_id"]])
        for row in read_table_rows(small_dir, "documents")
    }
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len(set(fingerprints.values()))
        < len(fingerprints)
    )
