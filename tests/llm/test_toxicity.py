"""Test the toxicity model on held-out data, unseen misspellings and edge cases."""

import random
import tracemalloc
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clientlens.llm import jobs, toxicity
from clientlens.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    sample_labelled_texts,
    score_toxicity,
    train,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    assign_doc_ids,
    generate_text,
)
from tests.support.compare import assert_rows, collect_sorted_rows

# These insults are made up for the test.
INSULTS = ("grubblesnort", "fizzwomper")
FAST_TRAINING_CONFIG = TrainingConfig(buckets=1 << 16, steps=80)


def generate_toxic_text(seed, insult):
    words = generate_text(seed, 40).split()
    words[random.Random(seed).randrange(40)] = insult
    return " ".join(words)


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int").withColumn(
        "text", F.lit("extra")
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_toxic_text(n, INSULTS[n % 2]) if n < 60 else generate_text(n, 40)
        for n in range(300)
    ]
    labels = [*((n, int(n < 60)) for n in range(310)), (None, 1), (5, None)]
    return fit_toxicity(
        create_documents_df(spark, assign_doc_ids([*texts, *EDGE_CASE_TEXTS])),
        create_labels_df(spark, labels),
        FAST_TRAINING_CONFIG,
    )


def test_detects_unseen_misspellings(spark, model):
    spellings = ("GRUBBLESNORT!", "grubblesnorrt", "fizzw0mper", "fizzwompers")
    texts = [generate_toxic_text(1000 + n, word) for n, word in enumerate(spellings)]
    docs_df = create_documents_df(
        spark,
        assign_doc_ids([*texts, *(generate_text(2000 + n, 40) for n in range(20))]),
    )
    assert collect_sorted_rows(
        score_toxicity(docs_df, model), "doc_id", "predicted"
    ) == [(n, int(n < 4)) for n in range(24)]
    assert collect_sorted_rows(drop_toxic(docs_df, model)) == collect_sorted_rows(
        docs_df.filter("doc_id >= 4")
    )


def test_scores_edge_case_rows_and_toxic_suffix_of_long_text(spark, model):
    long_text = f"{generate_text(1, 200_000)} {'fizzwomper ' * 6000}"
    rows = [(1, None), (1, None), (None, ""), (2, "!!!"), (3, long_text)]
    scores_df = score_toxicity(create_documents_df(spark, rows), model)
    assert_rows(
        scores_df.filter("score = 0").select("doc_id"), [(1,), (1,), (None,), (2,)]
    )
    assert_rows(scores_df.filter("predicted = 1").select("doc_id"), [(3,)])
    assert (
        drop_toxic(create_documents_df(spark, rows), model, threshold=0.0).count() == 0
    )
    assert score_toxicity(create_documents_df(spark, []), model).collect() == []


def test_training_learns_beyond_prefix_of_long_examples():
    def generate_toxic_suffix(seed):
        return " ".join(
            generate_toxic_text(200 * seed + n, INSULTS[0]) for n in range(200)
        )

    clean = pa.array([generate_text(seed, 16_000) for seed in range(20)])
    toxic = pa.array(
        [
            f"{generate_text(seed, 8000)} {generate_toxic_suffix(seed)}"
            for seed in range(20, 40)
        ]
    )
    scores = train(clean, toxic, FAST_TRAINING_CONFIG).scorer()(
        pa.array([generate_toxic_suffix(99), generate_text(99, 8000)])
    )
    assert scores[0].as_py() > 0.9 and scores[1].as_py() < 0.5


def test_training_memory_is_bounded_for_large_vocabulary():
    # These random words are made up for the test.
    texts = pa.array(
        [random.Random(seed).randbytes(2000).hex(" ", 4) for seed in range(500)]
    )
    tracemalloc.start()
    try:
        train(texts[:250], texts[250:], TrainingConfig(dimensions=1, steps=1))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 80 << 20


def test_fit_releases_memory_after_freeing_sample(spark):
    docs_df = create_documents_df(
        spark, assign_doc_ids(generate_text(n, 2000) for n in range(2))
    )
    allocated_bytes = []

    def record_allocated_bytes():
        allocated_bytes.append(pa.total_allocated_bytes())

    with patch.object(toxicity, "release_free_memory", record_allocated_bytes):
        fit_toxicity(
            docs_df,
            create_labels_df(spark, [(0, 0), (1, 1)]),
            TrainingConfig(buckets=1 << 10, steps=1),
        )
    assert allocated_bytes[-1] < allocated_bytes[0]


def test_sampling_respects_limits_and_deduplicates_texts(spark):
    rows = [
        *assign_doc_ids(f"clean text {n:04}" for n in range(50)),
        (60, "tie"),
        (61, "tie"),
        (61, "tie"),
    ]
    labels_df = create_labels_df(
        spark, [*((n, 0) for n in range(50)), (60, 1), (60, 1), (61, 0)]
    )
    for limits, n_clean in [
        ({"max_texts_per_class": 7}, 7),
        ({"max_bytes_per_class": 50}, 3),
    ]:
        clean, toxic = sample_labelled_texts(
            create_documents_df(spark, rows), labels_df, TrainingConfig(**limits)
        )
        assert (len(clean), toxic.to_pylist()) == (n_clean, ["tie"])


@pytest.mark.parametrize("known, score", [([], 0.0), ([(1, 0)], 0.0), ([(1, 1)], 1.0)])
def test_score_is_constant_with_fewer_than_two_classes(spark, known, score):
    docs_df = create_documents_df(spark, [(1, "some words")])
    model = fit_toxicity(docs_df, create_labels_df(spark, known), FAST_TRAINING_CONFIG)
    assert_rows(score_toxicity(docs_df, model), [(1, score, int(score))])


def test_job_is_accurate_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    held_out_df = jobs.toxicity_scores(spark, data_dir).filter("held_out")
    labelled_df = held_out_df.join(jobs.read_table(spark, data_dir, "labels"), "doc_id")
    positive_rate_by_label = dict(
        labelled_df.groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.01
