"""Stage-by-stage pipeline tests on a synthetic corpus with one test case per stage."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import create_documents_df, assign_doc_ids, generate_text
from tests.support.compare import collect_sorted_rows

BENCHMARK_TEXT = generate_text(900, 30)


def write_tables(spark, data_dir, rows, toxicity_labels):
    docs_df = create_documents_df(spark, rows, "lang", "source").withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    label_columns = {
        "doc_id": pa.array(list(toxicity_labels), pa.int64()),
        "toxic": pa.array(toxicity_labels.values(), "int32"),
    }
    pq.write_table(pa.table(label_columns), data_dir / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_TEXT]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_stage_affects_only_targeted_rows(spark, tmp_path):
    # "grubblesnort" is a made-up stand-in for a toxic term.
    toxic_rows = assign_doc_ids(
        (f"{generate_text(n, 40)} grubblesnort" for n in range(100, 140)), 100
    )
    clean_rows = [
        *assign_doc_ids(generate_text(n, 40) for n in range(100)),
        (200, None),
        (None, generate_text(201, 50_000)),
    ]
    duplicate_rows = [
        (300, generate_text(0, 40)),
        (301, generate_text(1, 41)),
        (302, ""),
        clean_rows[2],
    ]
    contaminated_row = (400, f"{generate_text(400, 100)} {BENCHMARK_TEXT}")
    pii_row = (500, f"{generate_text(500, 40)} 10.1.2.3")
    rows = [*toxic_rows, *clean_rows, *duplicate_rows, contaminated_row, pii_row]
    labels = {n: int(n >= 100) for n in range(130)}
    data_dir = write_tables(
        spark, tmp_path, [(*row, None, "a") for row in rows], labels
    )

    expected_by_stage = [
        [*clean_rows, *duplicate_rows, contaminated_row, pii_row],
        [*clean_rows, contaminated_row, pii_row],
        [*clean_rows, pii_row],
        [*clean_rows, (500, f"{generate_text(500, 40)} [IP]")],
    ]
    docs_df = original_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for (name, stage), expected_rows in zip(corpus_pipeline.STAGES, expected_by_stage):
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        assert docs_df.dtypes == original_df.dtypes
        assert collect_sorted_rows(docs_df, "doc_id", "text") == collect_sorted_rows(
            create_documents_df(spark, expected_rows), "doc_id", "text"
        )
        assert docs_df.filter("n_chars != length(text)").count() == 0

    mix_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    n_words = sum(len((text or "").split()) for _, text in expected_by_stage[-1])
    assert (
        abs(sum(len(row.text.split()) for row in mix_df.collect()) - 1.5 * n_words)
        <= 0.5
    )


def test_empty_corpus_produces_empty_mix(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], {})).count() == 0
    )
