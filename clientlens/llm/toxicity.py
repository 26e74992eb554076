"""Toxicity scores from a bag of subwords (after Joulin et al., 2017, and Bojanowski et al., 2017).

Every word and each of its character n-grams is hashed to an embedding. A text is represented by the
mean of those embeddings and classified by a linear softmax layer. Both layers are trained jointly.
An unseen misspelling still shares most n-grams, and so most embeddings, with the correct word.

The model is fitted on a sample of labelled texts, limited by ``TrainingConfig``; scoring reads
every text in full, without a shuffle. A null or wordless text scores 0, as does every text if there
are no toxic examples. Null ids and labels are ignored in training. Duplicate texts form a single
example, which is toxic if at least half of its labels are. Rows are scored independently, and a
score equal to the threshold is toxic. Empty input gives empty output. Other columns are never read,
regardless of their names.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientlens.llm.tasks import block_slices, map_text_column, release_free_memory
from clientlens.llm.vectors import list_sums, factorize, parent_indices
from clientlens.llm.words import Subwords
from clientlens.operators.joins import look_up
from clientlens.workspace import checkpoint_dataframe

NGRAM_ORDERS = (3, 4, 5, 6)
THRESHOLD = 0.5

_MIN_LEARNING_RATE_SCALE = 0.01
_ADAGRAD_EPSILON = 1e-8
# Subwords take about 50x the memory of the raw text, so the sample is counted in small blocks.
_COUNTING_BYTES = 128 << 10
_LEARNING_RATE_BUCKETS = 1 << 16


@dataclass(frozen=True)
class TrainingConfig:
    """Model size, training sample limits and optimiser hyperparameters."""

    buckets: int = 1 << 20
    dimensions: int = 8
    max_texts_per_class: int = 10_000
    max_bytes_per_class: int = 16 << 20
    steps: int = 400
    texts_per_class_and_step: int = 16
    # Each step crops longer texts to a random window, which estimates their mean well enough.
    bytes_per_text_and_step: int = 32 << 10
    embedding_rate: float = 10.0
    softmax_rate: float = 0.5
    seed: int = 0


class _NgramMatrix:
    """Sparse text-by-bucket matrix of relative feature frequencies."""

    def __init__(self, texts: pa.Array, buckets: int) -> None:
        self.subwords = subwords = Subwords.of(texts, NGRAM_ORDERS)
        features = np.concatenate([subwords.grams, subwords.word_hashes])
        self.buckets = (features % np.uint64(buckets)).view(np.int64)
        self.words = np.concatenate(
            [subwords.gram_words, np.arange(len(subwords.word_hashes))]
        )
        self.sizes = list_sums(
            (subwords.per_word() + 1)[subwords.tokens], subwords.bounds
        )

    def means(self, feature_values: np.ndarray) -> np.ndarray:
        """Return the per-text mean of ``feature_values``, which is aligned with ``buckets``."""
        word_sums = np.bincount(self.words, feature_values)
        text_sums = list_sums(word_sums[self.subwords.tokens], self.subwords.bounds)
        return text_sums / np.maximum(self.sizes, 1)

    def texts_using(self) -> np.ndarray:
        """Return the document frequency of the source word for each entry of ``buckets``."""
        tokens = self.subwords.tokens
        n_words = len(self.subwords.word_hashes)
        _, unique_idx = factorize(
            parent_indices(np.diff(self.subwords.bounds)) * n_words + tokens
        )
        return np.bincount(tokens[unique_idx]).astype(np.float32)[self.words]

    def spread(self, text_values: np.ndarray) -> np.ndarray:
        """Backpropagate per-text values to their features (the transpose of ``means``)."""
        token_values = np.repeat(
            text_values / np.maximum(self.sizes, 1), np.diff(self.subwords.bounds)
        )
        return np.bincount(self.subwords.tokens, token_values)[self.words]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class ToxicityModel:
    """Per-bucket embeddings and the softmax layer that classifies their mean as clean or toxic."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def scorer(self) -> "Scorer":
        return Scorer(
            np.ascontiguousarray((self.embeddings @ self.output).T), self.bias
        )


@dataclass(frozen=True)
class Scorer:
    """Inference model with the two linear layers fused, which is all that executors need."""

    bucket_logits: np.ndarray
    bias: np.ndarray

    def __call__(self, texts: pa.Array) -> pa.Array:
        matrix = _NgramMatrix(texts, self.bucket_logits.shape[1])
        logits = np.column_stack(
            [matrix.means(row[matrix.buckets]) for row in self.bucket_logits]
        )
        return pa.array(
            np.where(matrix.sizes > 0, _softmax(logits + self.bias)[:, 1], 0.0)
        )


def _compute_learning_rate_scales(
    clean: pa.Array, toxic: pa.Array, buckets: int
) -> np.ndarray:
    """Return a learning rate scale for each bucket, based on how well it separates the classes.

    The scale is the absolute log ratio of the per-class frequencies minus two standard errors. With
    a uniform rate, noise from common subwords would overwhelm the few discriminative ones.
    """
    doc_freqs = np.zeros((2, buckets), np.float32)
    for counts, texts in zip(doc_freqs, (clean, toxic)):
        for row_slice in block_slices(texts, _COUNTING_BYTES):
            matrix = _NgramMatrix(texts[row_slice], buckets)
            np.add.at(counts, matrix.buckets, matrix.texts_using())
    totals = np.maximum(doc_freqs.sum(axis=1, keepdims=True), 1)
    scales = []
    for start in range(0, buckets, _LEARNING_RATE_BUCKETS):
        smoothed = doc_freqs[:, start : start + _LEARNING_RATE_BUCKETS] + 0.5
        rel_freqs = smoothed / totals
        std_error = np.sqrt((1 / smoothed).sum(axis=0))
        scales.append(
            np.maximum(np.abs(np.log(rel_freqs[1] / rel_freqs[0])) - 2 * std_error, 0)
            + _MIN_LEARNING_RATE_SCALE
        )
    return np.concatenate(scales)


def _sample_minibatch(
    texts: pa.Array, rng: np.random.Generator, config: TrainingConfig
) -> Iterator[bytes]:
    for row in rng.integers(len(texts), size=config.texts_per_class_and_step):
        text = texts[row].as_buffer()
        max_bytes = config.bytes_per_text_and_step
        start = rng.integers(len(text) - max_bytes + 1) if len(text) > max_bytes else 0
        yield text[start : start + max_bytes].to_pybytes()


def train(
    clean: pa.Array, toxic: pa.Array, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Minimise cross-entropy with Adagrad on class-balanced minibatches."""
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((config.buckets, config.dimensions), np.float32)
    output = rng.normal(size=(config.dimensions, 2)).astype(np.float32)
    if not len(toxic) or not len(clean):
        single_class_bias = [-np.inf, 0.0] if len(toxic) else [0.0, -np.inf]
        return ToxicityModel(embeddings, output, np.array(single_class_bias))

    bias = np.zeros(2)
    targets = np.repeat(np.eye(2), config.texts_per_class_and_step, axis=0)
    grad_sq_sums = np.full(config.buckets, _ADAGRAD_EPSILON, np.float32)
    learning_rates = config.embedding_rate * _compute_learning_rate_scales(
        clean, toxic, config.buckets
    )
    output_grad_sq_sum = bias_grad_sq_sum = 1.0
    for _ in range(config.steps):
        minibatch = [
            text
            for texts in (clean, toxic)
            for text in _sample_minibatch(texts, rng, config)
        ]
        matrix = _NgramMatrix(pa.array(minibatch), config.buckets)
        codes, unique_idx = factorize(matrix.buckets)
        bucket_ids = matrix.buckets[unique_idx]
        vectors = embeddings[bucket_ids]

        logits = np.column_stack(
            [matrix.means(row[codes]) for row in (vectors @ output).T]
        )
        errors = (_softmax(logits + bias) - targets) / len(targets)
        # The errors of the two classes sum to zero, so only one needs to be backpropagated.
        logit_grads = np.outer(
            np.bincount(codes, matrix.spread(errors[:, 1])), [-1, 1]
        ).astype("f4")
        embedding_grads = logit_grads @ output.T
        output_grad = vectors.T @ logit_grads

        grad_sq_sums[bucket_ids] += np.einsum(
            "ij,ij->i", embedding_grads, embedding_grads
        )
        embeddings[bucket_ids] = (
            vectors
            - (learning_rates[bucket_ids] / np.sqrt(grad_sq_sums[bucket_ids]))[:, None]
            * embedding_grads
        )
        output_grad_sq_sum += np.square(output_grad).sum()
        output -= config.softmax_rate / np.sqrt(output_grad_sq_sum) * output_grad
        bias_grad_sq_sum += np.square(errors.sum(axis=0)).sum()
        bias -= config.softmax_rate / np.sqrt(bias_grad_sq_sum) * errors.sum(axis=0)
    return ToxicityModel(embeddings, output, bias)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> tuple[pa.Array, pa.Array]:
    """Sample untruncated clean and toxic texts in hash order, up to the per-class limits."""
    votes = (
        labels.filter(F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(
            F.sum(F.when(F.col("toxic").cast("boolean"), 1).otherwise(-1)).alias(
                "votes"
            )
        )
    )
    text_hash = F.xxhash64(F.lit(config.seed), "text").alias("key")
    texts = docs.select("doc_id", "text", text_hash).filter(F.col("text") != "")
    text_sizes = texts.select("doc_id", "key", F.octet_length("text").alias("size"))
    examples = checkpoint_dataframe(
        look_up(text_sizes, votes, ["doc_id"], "inner")
        .groupBy("key", "size")
        .agg((F.sum("votes") >= 0).alias("toxic"))
    )

    selected = []
    for toxic in (False, True):
        remaining_bytes = config.max_bytes_per_class
        class_examples = examples.filter(F.col("toxic") == toxic).orderBy("key")
        for example in class_examples.limit(config.max_texts_per_class).collect():
            if example.size <= remaining_bytes:
                selected.append({"key": example.key, "toxic": toxic})
                remaining_bytes -= example.size

    schema = pa.schema({"key": pa.int64(), "toxic": pa.bool_()})
    selected_df = docs.sparkSession.createDataFrame(
        pa.Table.from_pylist(selected, schema)
    )
    sample_df = texts.join(F.broadcast(selected_df), "key").dropDuplicates(["key"])
    sample = sample_df.select("key", "toxic", "text").toArrow()
    sorted_texts = sample.sort_by([("toxic", "ascending"), ("key", "ascending")])[
        "text"
    ]
    n_clean = sum(not example["toxic"] for example in selected)
    return (
        sorted_texts[:n_clean].combine_chunks(),
        sorted_texts[n_clean:].combine_chunks(),
    )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a toxicity model on the documents that appear in ``labels`` (``doc_id``, ``toxic``)."""
    sample = sample_labelled_texts(docs, labels, config)
    release_free_memory()
    model = train(*sample, config)
    del sample
    # Release the memory used for training so that it is not held for the rest of the job.
    release_free_memory()
    return model


def _build_score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    scorer_bc = docs.sparkSession.sparkContext.broadcast(model.scorer())
    release_free_memory()
    return map_text_column(lambda texts: scorer_bc.value(texts), "double", "text")


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each document's ``score`` (0 to 1) and ``predicted`` (1 at or above the threshold)."""
    scored_df = docs.select("doc_id", _build_score_column(docs, model).alias("score"))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below the threshold, unchanged."""
    return docs.filter(_build_score_column(docs, model) < threshold)
