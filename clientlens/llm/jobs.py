"""Jobs that run each corpus operator on the tables in a directory with production parameters."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientlens.llm import (
    decontamination,
    fingerprints,
    identifiers,
    language_id,
    licenses,
    mixing,
    near_duplicates,
    sanitisation,
    suffix_tree,
    toxicity,
    warc,
)
from clientlens.workspace import generate_run_path

# Training mix: round-robin source weights, a budget of 150% of the corpus, and at most two epochs.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MIX_EPOCHS = 2

# One in N documents is held out from training for evaluation.
CLASSIFIER_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def held_out(num_folds: int) -> Column:
    """Flag holdout documents. A null id yields null, which also excludes the row from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds == 0).alias("held_out")


def _with_fold(scores: DataFrame, num_folds: int) -> DataFrame:
    return scores.select("doc_id", held_out(num_folds), *scores.columns[1:])


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under a suffix tree fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    model = suffix_tree.fit_suffix_tree(docs.filter(~held_out(LANGUAGE_MODEL_FOLDS)))
    return _with_fold(suffix_tree.score_texts(docs, model), LANGUAGE_MODEL_FOLDS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    docs = read_table(spark, data_dir, "documents")
    weights = mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    return mixing.allocate_word_budget(docs, weights, MIX_SHARE, MIX_EPOCHS)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate cluster."""
    return near_duplicates.near_duplicate_classes(
        read_table(spark, data_dir, "documents")
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document so that changes in a later version can be recovered."""
    return fingerprints.fingerprint_documents(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model fitted on the training split of the labels."""
    docs = read_table(spark, data_dir, "documents")
    train_labels = read_table(spark, data_dir, "labels").filter(
        ~held_out(CLASSIFIER_FOLDS)
    )
    scores = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, train_labels))
    return _with_fold(scores, CLASSIFIER_FOLDS)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with Bloom filters fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    filters = language_id.fit_language_filters(docs.filter(~held_out(CLASSIFIER_FOLDS)))
    return _with_fold(language_id.identify_language(docs, filters), CLASSIFIER_FOLDS)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the spans in each document that contain or indirectly reveal personal data (PII)."""
    pii_spans = sanitisation.find_personal_data_spans(
        read_table(spark, data_dir, "documents")
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
        )

    return pii_spans.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in identifiers.IDENTIFIER_KINDS
        ),
        F.sha2(format_spans(filter_spans(*identifiers.IDENTIFIER_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the web pages to WARC files in a new shared directory and read back the captures."""
    archive_dir = f"{generate_run_path(spark)}/archives"
    warc.write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, datetime.now(timezone.utc)
    )
    captures = warc.assemble_captures(
        warc.read_records(spark, archive_dir, response_payloads=False)
    )

    def extract_page_id(metadata_col: str) -> Column:
        id_fields = F.filter(
            f"{metadata_col}.fields", lambda field: field["name"] == "page-id"
        )
        return F.get(id_fields, 0).value.cast("bigint")

    def resolve_payload_field(name: str) -> Column:
        return F.coalesce(f"original.{name}", f"response.{name}").alias(name)

    return captures.select(
        extract_page_id("metadata").alias("page_id"),
        resolve_payload_field("payload_bytes"),
        resolve_payload_field("payload_digest"),
        "response.record_type",
        extract_page_id("original.metadata").alias("refers_to"),
        "url",
        F.substring_index("request.http_head", " ", 1).alias("request_method"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the licences that each document declares and the positions of their notices."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarise the matching items."""
    overlap = decontamination.compute_benchmark_overlap(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )
