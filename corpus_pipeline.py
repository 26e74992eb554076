"""Build a training mix from raw documents, removing toxicity, duplicates, benchmark text and PII.

Each stage consumes the previous stage's output. ``run`` materialises every stage as Parquet on the
cluster's shared storage and reads it back, so upstream stages are never recomputed.

Null and empty texts pass the filters, count as duplicates of each other, and add no words to the
mix. Long texts are not truncated. A null ID or source is treated as an ordinary value. Duplicate
rows are reduced to one, with tie-breaking documented in each operator's module. Empty input gives
an empty mix. Extra columns pass through, but mixing overwrites any named ``epoch`` or ``taken``.
"""

from pyspark.sql import DataFrame, SparkSession

from clientlens.llm import (
    decontamination,
    jobs,
    mixing,
    near_duplicates,
    sanitisation,
    toxicity,
)
from clientlens.workspace import generate_run_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop every document it flags."""
    model = toxicity.fit_toxicity(docs, jobs.read_table(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of at least 5% benchmark text."""
    return decontamination.decontaminate(
        docs, jobs.read_table(spark, sf_dir, "benchmark")
    )


def mask_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and the terms that reveal it with placeholders."""
    return sanitisation.sanitise(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fill each source's word budget, emitting one row each time a document is sampled."""
    weights = mixing.assign_round_robin_weights(docs, jobs.SOURCE_WEIGHTS)
    return mixing.mix_sources(docs, weights, jobs.MIX_SHARE, jobs.MIX_EPOCHS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_pii),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the materialised mix."""
    run_dir = generate_run_path(spark)
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{run_dir}/{name}")
        docs = spark.read.parquet(f"{run_dir}/{name}")
    return docs
